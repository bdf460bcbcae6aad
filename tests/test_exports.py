"""Tests for reading, profiling and staging exports, using Python's CSV reader as a reference."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from margenta.jobs.extraction import transcode, transcode_exports
from margenta.jobs.staging import (
    audit_and_quarantine_records,
    build_stage,
    export_quarantine,
    stage_compression,
    stage_exports,
)
from margenta.quality.exports import (
    export_encodings,
    export_header_names,
    export_null_tokens,
    export_type_inference,
)
from margenta.quality.ledger import validate_run
from margenta.schema import LEDGER_COLUMNS
from margenta.sources.exports import parse_exports, read_export_table, read_exports
from margenta.sources.files import read_files, sanitize_file_name
from margenta.sources.published import PublishedTable
from margenta.sources.stage import StagingArea
from margenta.sources.tables import read_table
from tests.brute_force import (
    NULL_TOKENS,
    NUMBER_PATTERN,
    accepted_rows,
    validate_export,
    read_export,
)
from tests.odd_data import MALFORMED_EXPORTS, make_export, generate_ledger_rows
from tests.support import (
    assert_rows_equal,
    cost,
    make_df,
    read_input_rows,
    records,
    sample_dir,
)


def read_export_contents(data_dir):
    return {
        row["file_id"]: row["content"]
        for row in read_input_rows(data_dir, "export_files")
    }


def column_values(content):
    header, rows = read_export(content)
    columns = [name.lower() for name in header]
    well_formed_rows = [record for record in rows if len(record) == len(columns)]
    values = {
        name: [record[n] for record in well_formed_rows]
        for n, name in enumerate(columns)
    }
    return values if len(values) == len(columns) else {}


def test_stage_contains_exactly_the_accepted_records(spark, data_dir):
    expected = [
        (file_id, *row.values())
        for file_id, content in read_export_contents(data_dir).items()
        for row in accepted_rows(content)
    ]
    assert_rows_equal(stage_exports(spark, data_dir), expected)


def test_accepted_and_rejected_counts_reconcile(spark, data_dir):
    expected = []
    for file_id, content in read_export_contents(data_dir).items():
        status_counts = Counter(status for status, _ in validate_export(content))
        counts = [
            status_counts[name]
            for name in ("accepted", "bad_header", "ragged", "bad_number")
        ]
        expected.append((file_id, status_counts.total(), *counts))
    assert_rows_equal(export_quarantine(spark, data_dir), expected)


def test_header_profile_reports_duplicate_missing_and_extra_columns(spark, data_dir):
    expected = []
    for file_id, content in read_export_contents(data_dir).items():
        header, _ = read_export(content)
        columns = {name.lower() for name in header}
        missing = [name for name in LEDGER_COLUMNS if name not in columns]
        extra = [name for name in header if name.lower() not in LEDGER_COLUMNS]
        expected.append((file_id, header, len(columns) < len(header), missing, extra))
    assert_rows_equal(export_header_names(spark, data_dir), expected)


def test_null_token_counts(spark, data_dir):
    columns = defaultdict(list)
    for content in read_export_contents(data_dir).values():
        for name, values in column_values(content).items():
            columns[name] += values
    expected = [
        (
            name,
            len(values),
            *map(values.count, NULL_TOKENS),
            sum(
                v not in NULL_TOKENS and v.strip(" ").lower() in ("", "null")
                for v in values
            ),
        )
        for name, values in columns.items()
        if values
    ]
    assert_rows_equal(export_null_tokens(spark, data_dir), expected)


def test_type_inference(spark, data_dir):
    expected = []
    for file_id, content in read_export_contents(data_dir).items():
        for name, values in column_values(content).items():
            values = [value for value in values if value not in NULL_TOKENS]
            inferred = "string"
            if values and all(map(NUMBER_PATTERN.fullmatch, values)):
                inferred = (
                    "double" if re.search("[.eE]", "".join(values)) else "integer"
                )
            applied = "double" if name.startswith("porc_distribucion") else inferred
            applied = (
                "string"
                if name in ("negocio", "cia", "objeto", "variaciones")
                else applied
            )
            zero_padded = any(re.match("0[0-9]", value) for value in values)
            expected.append(
                (file_id, name, inferred, applied, zero_padded and applied != "string")
            )
    assert_rows_equal(export_type_inference(spark, data_dir), expected)


def test_encoding_detection(spark, data_dir):
    expected = []
    for file_id, content in read_export_contents(data_dir).items():
        is_utf8 = content.decode(errors="ignore").encode() == content
        encoding = "ascii" if content.isascii() else "utf-8" if is_utf8 else "latin-1"
        has_bom = content.startswith("\ufeff".encode())
        expected.append(
            (file_id, encoding, sum(byte > 127 for byte in content), has_bom)
        )
    assert_rows_equal(export_encodings(spark, data_dir), expected)


def test_stage_is_smaller_than_raw_exports(spark):
    contents = read_export_contents(sample_dir()).values()
    (stats,) = records(stage_compression(spark, sample_dir()))
    assert stats["n_records"] == sum(
        len(read_export(content)[1]) for content in contents
    )
    assert stats["raw_bytes"] == sum(map(len, contents)) > stats["stage_bytes"] > 0
    size_ratio = stats["stage_bytes"] / stats["raw_bytes"]
    assert stats["saved_pct"] == pytest.approx(100 - 100 * size_ratio)


def test_transcoding(spark, data_dir, tmp_path):
    latin1 = read_export_contents(data_dir)
    utf8 = {
        file_id: content.decode("latin-1").encode()
        for file_id, content in latin1.items()
    }
    assert_rows_equal(
        transcode_exports(spark, data_dir),
        [
            (n, len(latin1[n]), len(utf8[n]), hashlib.sha256(utf8[n]).hexdigest())
            for n in latin1
        ],
    )
    transcode(read_table(spark, data_dir, "export_files"), tmp_path / "a b%20c")
    output_df = read_files(spark, tmp_path / "a b%20c").select("file_id", "content")
    assert_rows_equal(output_df, utf8.items())


def test_date_based_paths_are_not_parsed_as_file_ids(spark, tmp_path):
    for year in ("2023", "2024"):
        (tmp_path / year).mkdir()
        (tmp_path / year / "03-close.csv").write_bytes(b"Ano")
    file_rows = records(read_files(spark, tmp_path))
    assert [row["file_name"] for row in file_rows] == ["03-close.csv"] * 2
    assert file_rows[0]["file_id"] != file_rows[1]["file_id"]


def test_sanitized_names_are_unique_non_hidden_basenames():
    names = [
        "",
        "%",
        ".",
        "..",
        "../a",
        "a/b",
        "a%2Fb",
        "_x",
        "x._COPYING_",
        "ñ" * 99,
        "ñ" * 100,
    ]
    sanitized = [sanitize_file_name(name) for name in names]
    assert len(set(sanitized)) == len(names)
    assert all(re.fullmatch(r"[^._/][^/]{0,199}(?<!_)", name) for name in sanitized)


@pytest.mark.parametrize("piece_bytes", [7, 1000])
def test_large_files_are_split_at_record_boundaries(spark, tmp_path, piece_bytes):
    rows = generate_ledger_rows(random.Random(1), 25)
    rows[3] = rows[3] | {"variaciones": 'long "note"\n' * 400}
    for n, content in enumerate(
        [make_export(rows), b"\n" * 5000 + make_export(rows), *MALFORMED_EXPORTS]
    ):
        (tmp_path / f"{n}.csv").write_bytes(content)
    unsplit_df = read_exports(spark, tmp_path)
    split_df = read_exports(spark, tmp_path, "*", piece_bytes)
    assert split_df.count() > unsplit_df.count() + 10
    assert_rows_equal(parse_exports(split_df), parse_exports(unsplit_df))


@pytest.mark.parametrize("stray", [b'TUBO 5"', b'a"b"c"', b'"never closed'])
def test_stray_quote_does_not_prevent_splitting(spark, tmp_path, stray):
    trailing_record = b"1|plain\n" if stray.startswith(b'"') else b'1|"two\nlines"\n'
    (tmp_path / "a.csv").write_bytes(
        b"Ano|Nivel9\n1|" + stray + b"\n" + trailing_record * 1000
    )
    split_df = read_exports(spark, tmp_path, "*", 100)
    assert split_df.selectExpr("max(length(content))").first()[0] < 250
    assert_rows_equal(parse_exports(split_df).groupBy("reason").count(), [(None, 1001)])


@pytest.mark.parametrize("piece_bytes", [1, 3, 16])
def test_random_quoting_parses_identically_at_any_split_size(
    spark, tmp_path, piece_bytes
):
    rng = random.Random(piece_bytes)
    for n in range(150):
        random_bytes = bytes(rng.choices(b'"""|\n\n\ra1', k=rng.randint(0, 60)))
        (tmp_path / f"{n}.csv").write_bytes(b"Nivel9\n" * (n % 2) + random_bytes)
    unsplit_df = read_exports(spark, tmp_path)
    split_df = read_exports(spark, tmp_path, "*", piece_bytes)
    assert_rows_equal(parse_exports(split_df), parse_exports(unsplit_df))


def test_stages_hidden_files_but_skips_marker_and_checksum_files(spark, tmp_path):
    source = tmp_path / "_source"
    (source / "_late" / "deep").mkdir(parents=True)
    for name in (
        "a.csv",
        "_b.csv",
        ".c.csv",
        "_late/deep/d.csv",
        "_SUCCESS",
        ".a.csv.crc",
    ):
        (source / name).write_bytes(make_export([cost(1.0)]))
    assert build_stage(StagingArea(spark, tmp_path / "stage"), source).staged == 4


def test_large_table_rows_are_split_at_record_boundaries(spark, odd_dir):
    unsplit_df = read_export_table(spark, odd_dir)
    split_df = read_export_table(spark, odd_dir, 64)
    assert split_df.count() > unsplit_df.count() + 100
    assert_rows_equal(
        split_df.select("file_id").distinct(), unsplit_df.select("file_id")
    )
    assert_rows_equal(parse_exports(split_df), parse_exports(unsplit_df))


def test_stray_quote_or_carriage_return_is_parsed_literally(spark):
    files = make_df(
        spark, [{"content": b'Ano|Nivel9\n1|TUBO 5"\n2|a\rb\n'}], "content binary"
    )
    assert_rows_equal(
        parse_exports(files).select("ano", "nivel9"), [(1, 'TUBO 5"'), (2, "a\rb")]
    )


def test_quarantine_keeps_source_file_reason_and_raw_record(spark, tmp_path):
    content = b'Ano|Vr Ene SUM\r\n2024|1\r\n2024|"1,\n5"\r\nA\xd1O\r\n'
    rejected = [("bad_number", '2024|"1,\n5"'), ("ragged", "AÑO")]
    (tmp_path / "export.csv").write_bytes(content)
    stage = StagingArea(spark, tmp_path / "stage")
    report = build_stage(stage, tmp_path / "export.csv")
    assert (report.staged, report.rejected) == (1, 2)
    assert_rows_equal(stage.quarantine().select("reason", "record"), rejected)
    assert all(
        row["path"].endswith("export.csv") for row in records(stage.quarantine())
    )

    quarantine = PublishedTable(spark, tmp_path / "quarantine")
    files = make_df(
        spark, [{"file_id": 5, "content": content}], "file_id bigint, content binary"
    )
    audit_and_quarantine_records(files, quarantine)
    assert_rows_equal(quarantine.read(), [(5, *row) for row in rejected])


def test_stage_is_reused_only_if_complete_and_readable(spark, tmp_path):
    source = tmp_path / "exports"
    target = tmp_path / "stage"
    source.mkdir()

    def run_build(force=False):
        report = build_stage(StagingArea(spark, target), source, force=force)
        return report.action, report.staged

    def get_mtimes():
        return {path: path.stat().st_mtime_ns for path in target.rglob("*")}

    with pytest.raises(FileNotFoundError, match="no table"):
        StagingArea(spark, target).ledger()
    (source / "a.csv").write_bytes(make_export([cost(1.0)]))
    assert run_build() == ("built", 1)
    assert any(path.name.endswith(".zstd.parquet") for path in get_mtimes())

    (source / "b.csv").write_bytes(make_export([cost(2.0)]))
    mtimes_before = get_mtimes()
    assert run_build() == ("skipped", 1)
    assert get_mtimes() == mtimes_before
    assert run_build(force=True) == ("built", 2)

    interrupted_stage = StagingArea(spark, target)
    interrupted_stage.write(interrupted_stage.read().limit(1))
    assert StagingArea(spark, target).ledger().count() == 2
    assert [run_build(), run_build()] == [("built", 2), ("skipped", 2)]

    for path in target.rglob("*.parquet"):
        path.write_bytes(b"cut short")
    assert run_build() == ("built", 2)


def test_validation_rejects_schema_mismatch(spark):
    ledger = make_df(spark, [cost(1.0)])
    for invalid_df in (
        ledger.drop("cia"),
        ledger.withColumn("linea", ledger.linea.cast("int")),
    ):
        with pytest.raises(ValueError, match="differs from the ledger schema"):
            validate_run(invalid_df)
