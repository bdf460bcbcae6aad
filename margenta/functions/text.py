"""Text clean-up as JVM expressions."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    translate,
    trim,
    when,
)

# Spanish letters with their plain forms, and the mark that a failed decode leaves behind.
ACCENTED = "áéíóúÁÉÍÓÚüÜñÑ"
UNACCENTED = "aeiouAEIOUuUnN"
REPLACEMENT_CHARACTER = "�"

LATIN_CAPITALS = "".join(letter for letter in map(chr, range(256)) if letter.isupper())

# Symbols that report fonts lack, with the text shown instead.
ASCII_SYMBOL_REPLACEMENTS = {
    **dict.fromkeys("┌┐└┘├┤┬┴┼", "+"),
    "─": "-",
    "│": "|",
    "▼": "v",
    "↓": "v",
    "▲": "^",
    "↑": "^",
    "►": ">",
    "◄": "<",
    "→": "->",
    "←": "<-",
    "✅": "[OK]",
    "❌": "[X]",
    "\N{WARNING SIGN}\N{VARIATION SELECTOR-16}": "[!]",
}


def quoted(column: str) -> str:
    """A column name in the form that SQL text and ``col`` take literally."""
    return "`" + column.replace("`", "``") + "`"


def is_ascii(text: Column) -> Column:
    """Whether each character is one byte: a cheap test that lets most text skip a costly one."""
    return octet_length(text) == length(text)


def without_accents(text: Column) -> Column:
    """Spanish accents folded and U+FFFD deleted; every other character stays."""
    folded = translate(text, ACCENTED + REPLACEMENT_CHARACTER, UNACCENTED)
    return when(is_ascii(text), text).otherwise(folded)


def has_accents(text: Column) -> Column:
    """Whether ``without_accents`` would change the text."""
    return ~is_ascii(text) & text.rlike(f"[{ACCENTED}{REPLACEMENT_CHARACTER}]")


def replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    """Every occurrence of each key replaced by its value, key after key."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def replace_symbols_with_ascii(text: Column) -> Column:
    """Box drawing, arrows and status marks spelt in ASCII."""
    return when(is_ascii(text), text).otherwise(
        replace_all(text, ASCII_SYMBOL_REPLACEMENTS)
    )


def normalize_label(text: Column) -> Column:
    """The form that spellings of one label share: no accents, a-z raised, single inner spaces."""
    raised = translate(
        without_accents(text), string.ascii_lowercase, string.ascii_uppercase
    )
    return trim(regexp_replace(raised, "[ \N{NO-BREAK SPACE}]+", " "))
