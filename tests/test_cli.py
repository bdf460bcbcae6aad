"""End-to-end tests for the command-line interface."""

from pathlib import Path

import pytest

from margenta.cli import main
from margenta.operators.fernet import KEY_ENV_VAR, resolve_key
from margenta.schema import COSTS_TABLE, SALES_TABLE
from margenta.session import DEFAULT_SETTINGS, set_defaults
from margenta.sources.downloads import URLS_VARIABLE
from tests.odd_data import make_export, make_zip
from tests.support import KEY, assert_rows_equal, cost, sale, sample_dir

EXPORT = make_export([cost(3.0), cost(1.0, ano=2023, nombre_cia="PEÑA"), sale(-12.0)])


@pytest.fixture
def run(spark, tmp_path, tmp_path_factory, monkeypatch):
    """Return a CLI runner that expands ``@name`` under ``tmp_path`` and can return output rows."""
    monkeypatch.setenv(KEY_ENV_VAR, KEY)
    monkeypatch.setattr("margenta.cli.get_session", lambda: spark)

    def run_command(command, *extra_args, result=False):
        output_path = str(tmp_path_factory.mktemp("output") / "rows")
        args = [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
        main([*args, *extra_args, *(["--output", output_path] if result else [])])
        return spark.read.parquet(output_path) if result else None

    return run_command


def put(path: Path, content: bytes) -> Path:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(content)
    return path


def test_pipeline_from_download_to_cost_share(run, tmp_path):
    put(tmp_path / "plain" / "cierre año.zip", make_zip(("ledger.csv", EXPORT)))
    run("seal @plain @published")
    (encrypted,) = (tmp_path / "published").rglob("*.enc")
    put(
        tmp_path / "urls.txt",
        f"{encrypted.as_uri()}\n\n{encrypted.as_uri()}\n".encode(),
    )
    for _ in range(2):
        fetched = run("fetch @urls.txt @landing", result=True)
    assert_rows_equal(
        fetched.select("file_name", "n_bytes"),
        [(encrypted.name, encrypted.stat().st_size)],
    )

    for _ in range(2):
        run("run @landing @staging @serving --overwrite")
    assert_rows_equal(
        run("tables @serving", result=True),
        [(COSTS_TABLE, 1, 24), (SALES_TABLE, 2, 12)],
    )
    shares = run("model @serving @model", result=True).filter("month(periodo) = 3")
    assert_rows_equal(
        shares.select("idperiodo", "share"), [("2023-03-01", 0.0), ("2024-03-01", 0.25)]
    )

    run("reload-year @staging @serving 2023")
    run(f"dedupe @serving {COSTS_TABLE}")
    run(f"drop @serving {SALES_TABLE}")
    min_ids = run(
        "sql @serving",
        f"SELECT ano, min(id) FROM {COSTS_TABLE} GROUP BY ano",
        result=True,
    )
    assert_rows_equal(min_ids, [(2023, 49), (2024, 26)])


@pytest.mark.parametrize("command", ["stage", "ingest"])
def test_plaintext_exports_are_staged_validated_and_reported(run, tmp_path, command):
    put(tmp_path / "exports" / "ledger.CSV", EXPORT)
    put(tmp_path / "exports" / "notes.txt", b"Ano\n2024\n")
    run(f"{command} @exports @staging")
    run("compact @staging")
    validation = run("validate @staging", result=True).select(
        "total", "march_cost", "march_sales"
    )
    assert_rows_equal(validation, [(3, 4.0, 12.0)])
    report = run(
        "report @staging --where Ano >= 2023 --where vr_may_sum > 0 --by nombre_cia"
        " --months MAYO --no-quarters",
        result=True,
    )
    assert_rows_equal(report, [("ACME", 3.0, 36.0), ("PENA", 1.0, 12.0)])


def test_archives_are_ingested_loaded_and_exposed_as_views(
    run, spark, tmp_path, fernet
):
    put(
        tmp_path / "landing" / "a.zip.enc",
        fernet.seal(make_zip(("ledger.csv", EXPORT))),
    )
    manifest = run("extract @landing @extracted", result=True)
    assert_rows_equal(
        manifest.select("member", "n_bytes"), [("ledger.csv", len(EXPORT))]
    )
    run("ingest @landing @staging --sealed")
    run("run @landing @staging @serving")
    run("expose @serving dashboards")
    assert_rows_equal(
        spark.table(f"dashboards.{SALES_TABLE}").select("total_mes"), [(12.0,)] * 12
    )


def test_files_are_encrypted_decrypted_and_transcoded(run, tmp_path):
    put(tmp_path / "exports" / "ledger.csv", EXPORT)
    for step in (
        "seal @exports @sealed",
        "unseal @sealed @opened",
        "transcode @opened @utf8",
    ):
        run(step)
    (transcoded,) = (tmp_path / "utf8").rglob("*-ledger.csv")
    assert transcoded.read_bytes().decode() == EXPORT.decode("latin-1")


def test_named_queries_are_listed_and_run(run, capsys):
    run("queries")
    assert "global_totals_long" in capsys.readouterr().out
    assert (
        run("query global_totals_long", sample_dir("sf0.001"), result=True).count()
        == 17
    )


def test_defaults_do_not_override_session_config(spark):
    assert set_defaults(spark, DEFAULT_SETTINGS) == []
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Bogota"


def test_new_key_command_prints_valid_key(run, capsys):
    run("new-key")
    assert resolve_key(capsys.readouterr().out.strip()) != resolve_key(KEY)


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("query nonesuch @data", "no query"),
        ("validate @nowhere", "no table"),
        ("report @nowhere --where ano = soon", "'soon' is not"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, command, message):
    with pytest.raises(SystemExit, match="1"):
        run(command)
    assert message in capsys.readouterr().err


def test_fetch_finishes_remaining_downloads_before_failing(
    run, tmp_path, monkeypatch, capsys
):
    existing = put(tmp_path / "a.enc", b"a")
    missing = tmp_path / "b.enc"
    monkeypatch.setenv(URLS_VARIABLE, f"{missing.as_uri()} {existing.as_uri()}")
    with pytest.raises(SystemExit):
        run("fetch @landing")
    assert "1 of 2 downloads failed" in capsys.readouterr().err
    assert [path.read_bytes() for path in (tmp_path / "landing").rglob("*.enc")] == [
        b"a"
    ]


def test_replayed_ledger_is_delivered_and_loaded(run, tmp_path):
    put(
        tmp_path / "exports" / "ledger.csv",
        make_export([cost(3.0), sale(-12.0, vr_ene_sum="(6)")]),
    )
    run("stage @exports @staging")
    assert_rows_equal(run("replay @staging", result=True), [("recovered", 1)])
    run("deliver @staging @outbox @proof --deliveries 1")
    for command in ("run @outbox @received", "resume", "reclaim"):
        run(f"{command} @serving")
    total = run(
        "sql @serving", f"SELECT sum(total_mes) FROM {SALES_TABLE}", result=True
    )
    assert_rows_equal(total, [(138.0,)])
