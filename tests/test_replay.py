"""Tests for quarantine replay: recoverable amount formats and no lost or duplicated records."""

import re
from unittest.mock import Mock

import pytest

from margenta.jobs.replay import replay_quarantine, replay_rejected
from margenta.jobs.staging import write_stage
from margenta.sources import storage
from margenta.sources.stage import StagingArea
from tests.brute_force import NUMBER_PATTERN, validate_export
from tests.support import assert_rows_equal, make_df, read_input_rows

RECOVERABLE_AMOUNTS = {
    "1.204.330": 1204330.0,
    "1,5": 1.5,
    "1204,25": 1204.25,
    "-1.204,5": -1204.5,
    "$ 1.204": 1204.0,
    "(8500)": -8500.0,
    "(1.204)": -1204.0,
}
# These malformed amounts are synthetic test data.
UNRECOVERABLE_AMOUNTS = [
    "#N/D",
    "12%",
    " 1,5",
    "1,5 ",
    "$5",
    "$ -5",
    "(-5)",
    "(1.5)",
    "1.20.330",
    "1,",
    ",5",
]
UNRECOVERABLE_AMOUNTS += ["1234.567,8", "1,204.5", "+1,5", "(5", '"1,5\n"']


def staged(spark, root, *exports: str) -> StagingArea:
    files = [
        {"file_id": n, "path": f"{n}.csv", "content": text.encode("latin-1")}
        for n, text in enumerate(exports)
    ]
    schema = "file_id bigint, path string, content binary"
    write_stage(StagingArea(spark, root), make_df(spark, files, schema))
    return StagingArea(spark, root)


def plain_amount(text: str) -> str:
    for prefix, suffix, sign in (
        ("$ ", "", ""),
        ("-", "", "-"),
        ("(", ")", "-"),
        ("", "", ""),
    ):
        if (
            text.startswith(prefix)
            and text.endswith(suffix)
            and not NUMBER_PATTERN.fullmatch(text)
        ):
            unsigned = text.removeprefix(prefix).removesuffix(suffix)
            if re.fullmatch(r"(\d+|\d\d?\d?(\.\d\d\d)+)(,\d+)?", unsigned, re.ASCII):
                return sign + unsigned.replace(".", "").replace(",", ".")
    return text


def test_every_rejected_record_is_accounted_for(spark, data_dir):
    expected = [
        (
            file["file_id"],
            "recovered" if row else reason,
            *(row.values() if row else [None] * 37),
        )
        for file in read_input_rows(data_dir, "export_files")
        for (_, accepted), (reason, row) in zip(
            validate_export(file["content"]),
            validate_export(file["content"], plain_amount),
            strict=True,
        )
        if not accepted
    ]
    assert_rows_equal(replay_quarantine(spark, data_dir), expected)


def test_recovers_only_supported_amount_formats(spark, tmp_path):
    lines = [
        f'"Peña|\n(5)"|1.204|2024|{amount}'
        for amount in (*RECOVERABLE_AMOUNTS, *UNRECOVERABLE_AMOUNTS)
    ]
    export = "\r\n".join(
        ["Nivel9|Vr Feb SUM|Ano|Vr Ene SUM", *lines, "|1,5|2.024|", "1,5"]
    )
    stage = staged(spark, tmp_path, export, "Ano|ANO\n1|1")
    recovered = [
        ("Pena|\n(5)", 2024, amount, 1.204) for amount in RECOVERABLE_AMOUNTS.values()
    ]
    reasons = ["bad_number"] * (len(UNRECOVERABLE_AMOUNTS) + 1) + [
        "ragged",
        "bad_header",
    ]
    columns = ("nivel9", "ano", "vr_ene_sum", "vr_feb_sum")
    assert_rows_equal(
        replay_rejected(stage).select("status", *columns),
        [("recovered", *row) for row in recovered]
        + [(reason, *[None] * 4) for reason in reasons],
    )
    assert_rows_equal(stage.ledger().select(*columns), recovered)
    assert_rows_equal(stage.quarantine().select("reason"), zip(reasons))


def test_replay_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    stage = staged(
        spark, tmp_path, "Ano|Vr Ene SUM\n2024|1\n2024|2,5\n2024|2,5\n|(3)\n2024|?"
    )
    accepted_folders = {
        name for name in stage.version.folders if not name.endswith("rejected")
    }
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(
            storage, "publish_text", Mock(side_effect=OSError("made up for the test"))
        )
        replay_rejected(stage)
    assert StagingArea(spark, tmp_path).ledger().count() == 1
    assert [
        replay_rejected(StagingArea(spark, tmp_path)).count() for _ in range(2)
    ] == [4, 1]
    stage = StagingArea(spark, tmp_path)
    assert_rows_equal(stage.ledger().select("vr_ene_sum"), zip([1.0, 2.5, 2.5, -3.0]))
    assert_rows_equal(stage.quarantine(), [(0, "0.csv", "bad_number", "2024|?")])
    assert stage.is_whole() and stage.version.number == 2
    assert accepted_folders < stage.version.folders.keys()
