"""Entry point for ``python -m margenta`` and for ``spark-submit``."""

from margenta.cli import main

if __name__ == "__main__":
    main()
