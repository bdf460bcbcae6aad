"""Round-trip tests for encrypted ledger deliveries, using this package and independent readers."""

import random
import struct

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from margenta.jobs.delivery import (
    DeliveryReport,
    deliver,
    deliver_ledger,
    write_deliveries,
)
from margenta.jobs.etl import open_stage
from margenta.schema import LEDGER_COLUMNS
from margenta.sources.archives import zip_chunks
from tests.brute_force import STRIP_ACCENTS_TABLE, NULL_TOKENS, archive_rows, unzip
from tests.support import (
    KEY,
    assert_rows_equal,
    cost,
    make_df,
    read_input_rows,
    records,
)


def to_expected_rows(rows: list[dict]) -> list[dict]:
    def normalize(value):
        if not isinstance(value, str):
            return value
        latin1_text = (
            value.replace("�", "").encode("latin-1", "replace").decode("latin-1")
        )
        return (
            None
            if latin1_text in NULL_TOKENS
            else latin1_text.translate(STRIP_ACCENTS_TABLE)
        )

    valid_rows = (row for row in rows if 0 <= (row.get("ano") or 0) < 10**9)
    return [
        {name: normalize(row.get(name)) for name in LEDGER_COLUMNS}
        for row in valid_rows
    ]


def read_all_files(directory) -> list[bytes]:
    return [path.read_bytes() for path in directory.rglob("*") if path.is_file()]


def test_full_ledger_round_trips(spark, data_dir):
    expected = to_expected_rows(read_input_rows(data_dir, "ledger"))
    assert_rows_equal(deliver_ledger(spark, data_dir, KEY), expected)


@pytest.mark.parametrize("deliveries", [1, 3])
def test_edge_case_rows_round_trip_and_are_counted(spark, tmp_path, fernet, deliveries):
    # Synthetic notes; the last four contain characters that Latin-1 cannot encode.
    notes = ['"', '""', 'a|"b"', "\r", "a\r\n\nb", " NULL", "null", "", "Peña\x85\x00"]
    notes += ["NU�LL", "�", "→|😀", "é"]
    rows = [cost(1.0, nivel9=note, variaciones=note) for note in notes]
    rows += [{}, {}, cost(1.0, ano=0), cost(1.0, ano=-1), cost(1.0, ano=10**9)]
    report = deliver(
        make_df(spark, rows), tmp_path / "out", tmp_path / "proof", KEY, deliveries
    )
    assert report == DeliveryReport(exported=18, lossy_values=8, staged=16, rejected=2)
    assert_rows_equal(
        open_stage(spark, tmp_path / "proof").ledger().drop("file_id"),
        to_expected_rows(rows),
    )
    tokens = read_all_files(tmp_path / "out")
    assert len(tokens) == deliveries and all(map(fernet.open, tokens))
    assert_rows_equal(archive_rows(tokens, fernet), to_expected_rows(rows))


def test_amounts_round_trip_bit_for_bit(spark, tmp_path):
    random_doubles = struct.unpack("600d", random.Random(0).randbytes(4800))
    amounts = [
        -0.0,
        5e-324,
        1.7976931348623157e308,
        2e23,
        *(x for x in random_doubles if x - x == 0),
    ]
    ledger = make_df(spark, [{"vr_t1_sum": amount} for amount in amounts])
    deliver(ledger, tmp_path / "out", tmp_path / "proof", KEY)
    staged_rows = records(open_stage(spark, tmp_path / "proof").ledger())
    assert sorted(row["vr_t1_sum"].hex() for row in staged_rows) == sorted(
        map(float.hex, amounts)
    )


def test_failed_job_commits_nothing_and_non_empty_target_is_rejected(spark, tmp_path):
    ledger = make_df(spark, [cost(1.0, ano=year) for year in range(8)]).repartition(4)
    failing_df = ledger.withColumn(
        "cia", expr("IF(ano = 5, raise_error('made up'), cia)")
    )
    with pytest.raises(PySparkException, match="made up"):
        write_deliveries(failing_df, tmp_path, KEY)
    assert [path.name for path in tmp_path.iterdir()] == ["_temporary"]
    assert write_deliveries(ledger, tmp_path, KEY) == (8, 0)
    with pytest.raises(ValueError, match="not empty"):
        write_deliveries(ledger, tmp_path, KEY)


def test_missing_key_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="FERNET_KEY"):
        write_deliveries(make_df(spark, []), tmp_path)


def test_zip_archive_is_streamed_in_chunks():
    chunks = [random.Random(n).randbytes(2**17) for n in range(20)]
    parts = list(zip_chunks("a.csv", chunks))
    assert max(map(len, parts)) < 2**18
    assert unzip(b"".join(parts)) == ("ok", {"a.csv": b"".join(chunks)})
