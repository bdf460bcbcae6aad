"""Tests for tokens, file encryption and extraction against an independent Fernet implementation."""

import base64
import hashlib
import random
import time
import tracemalloc

import pytest
from pyspark.errors import SparkRuntimeException

from margenta.jobs.encryption import (
    decrypt_archives,
    encrypt_column,
    decrypt_files,
    decrypt_text_column,
    rotate_archive_key,
    rotate_key,
    seal_exports,
    encrypt_files,
)
from margenta.jobs.etl import etl_full_run, open_stage, run_etl
from margenta.jobs.extraction import extract, extract_archives, extract_folder
from margenta.operators.fernet import (
    MissingKeyError,
    generate_key,
    resolve_key,
    seal,
    try_decrypt,
    unseal,
)
from margenta.schema import LINE_KEY
from margenta.sources import archives
from margenta.sources.files import list_files
from margenta.sources.tables import read_table
from tests.brute_force import Fernet, unzip
from tests.odd_data import make_export, make_zip
from tests.support import (
    KEY,
    KEY_BYTES,
    OTHER_KEY,
    OTHER_KEY_BYTES,
    assert_rows_equal,
    cost,
    make_df,
    read_input_rows,
    records,
    sample_dir,
)


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def token_length(plaintext_size):
    return 4 * -(-(73 + 16 * (plaintext_size // 16)) // 3)


def decrypt_input_archives(data_dir, fernet):
    encrypted_rows = read_input_rows(data_dir, "sealed_archives")
    return {row["archive_id"]: fernet.open(row["content"]) for row in encrypted_rows}


def read_all_files(directory):
    return sorted(path.read_bytes() for path in directory.rglob("*") if path.is_file())


def test_decrypts_fernet_spec_test_vector(spark):
    # The specification's public example key and token, not a real secret.
    key = "cw_0x689RpI-jtRR7oE8h_eQsKImvJapLeSbXpwF4e4="
    token = (
        "gAAAAAAdwJ6wAAECAwQFBgcICQoLDA0ODy021cpGVWKZ_eEwCGM4BLLF_5CV9dOPmrhuVUPgJobwOz7JcbmrR64jV"
        "mpU4IwqDA=="
    )
    assert_rows_equal(
        unseal(make_df(spark, [{"x": token}], "x string"), "x", "x", key), [(b"hello",)]
    )


def test_key_is_resolved_from_argument_or_env_var(monkeypatch):
    with pytest.raises(MissingKeyError):
        resolve_key()
    with pytest.raises(ValueError, match="32 bytes"):
        resolve_key("c2hvcnQ=")
    monkeypatch.setenv("FERNET_KEY", KEY)
    assert resolve_key().material == KEY_BYTES
    assert resolve_key(generate_key()) != resolve_key(generate_key())
    assert repr(resolve_key()) == "Key()"


@pytest.mark.parametrize(
    "job", [seal_exports, extract_archives, etl_full_run, encrypt_column]
)
def test_missing_key_raises(spark, job):
    with pytest.raises(MissingKeyError):
        job(spark, sample_dir("sf0.001"))


def test_key_does_not_leak_into_query_plans(spark, capsys):
    df = spark.range(3).selectExpr("string(id) AS text")
    result = unseal(seal(df, "text", "token", KEY), "token", "plain", KEY)
    result.collect()
    for mode in ("extended", "formatted", "codegen"):
        result.explain(mode=mode)
    explain_output = capsys.readouterr().out.lower()
    secrets = [
        KEY_BYTES[16:],
        *(bytes(b ^ pad for b in KEY_BYTES[:16]) for pad in (0, 54, 92)),
    ]
    assert "aesencrypt" in explain_output
    assert not any(
        text.lower() in explain_output for text in (KEY, *map(bytes.hex, secrets))
    )


def test_tokens_stay_valid_when_optimizer_inlines_projections(spark, settings, fernet):
    settings({"spark.sql.optimizer.collapseProjectAlwaysInline": True})
    encrypted_df = seal(
        spark.range(5).selectExpr("'same' AS text"), "text", "token", KEY
    )
    tokens = {row.token for row in encrypted_df.filter("token IS NOT NULL").collect()}
    assert [fernet.open(token) for token in tokens] == [b"same"] * 5


def test_rejects_wrong_key_or_tampered_token(spark, fernet):
    token = fernet.seal(b"ACME").decode()
    tampered = token[:30] + ("A" if token[30] != "A" else "B") + token[31:]
    for text, key in ((token, OTHER_KEY), (tampered, KEY)):
        df = make_df(spark, [{"x": text}], "x string")
        assert_rows_equal(try_decrypt(df, "x", "x", key), [(None,)])
        with pytest.raises(SparkRuntimeException, match="altered"):
            decrypt_text_column(df, "x", "x", key).collect()


def noncanonical_encodings(token):
    """Return variants of the token that a lenient Base64 decoder would treat as equivalent."""
    assert token.endswith("==")
    return [
        token.replace("-", "+"),
        token.replace("_", "/"),
        token[:-2],
        token[:-1],
        token[:-2] + "\r\n",
        token[:8] + "  " + token[8:-2],
        token[:8] + " " + token[8:-1],
        token[:8] + "????" + token[8:],
        token + "\n",
        token + "====",
    ]


def test_tokens_must_be_padded_url_safe_base64(spark, fernet):
    token = fernet.seal(bytes(4800)).decode()
    df = make_df(
        spark,
        [{"x": text} for text in (token, *noncanonical_encodings(token))],
        "x string",
    )
    decrypted_df = try_decrypt(df, "x", "plain", KEY).filter("plain IS NOT NULL")
    assert_rows_equal(decrypted_df, [(token, bytes(4800))])


def test_encrypted_exports_decrypt_to_original_content(spark, data_dir, fernet):
    encrypted_rows = records(seal_exports(spark, data_dir, KEY))
    assert_rows_equal(
        [row | {"token": fernet.open(row["token"])} for row in encrypted_rows],
        [
            (
                row["file_id"],
                row["file_name"] + ".enc",
                content,
                token_length(len(content)),
            )
            for row in read_input_rows(data_dir, "export_files")
            for content in [row["content"]]
        ],
    )
    raw_tokens = [base64.urlsafe_b64decode(row["token"]) for row in encrypted_rows]
    assert len({token[9:25] for token in raw_tokens}) == len(raw_tokens)
    assert all(
        abs(int.from_bytes(token[1:9]) - time.time()) < 600 for token in raw_tokens
    )


def test_encrypted_column_round_trips(spark, data_dir, fernet):
    ledger = read_input_rows(data_dir, "ledger")
    result = records(encrypt_column(spark, data_dir, KEY))
    assert_rows_equal(
        [[row[name] for name in (*LINE_KEY, "restored")] for row in result],
        [[row[name] for name in (*LINE_KEY, "nombre_cia")] for row in ledger],
    )
    non_null_rows = [row for row in result if row["token"] is not None]
    tokens = {row["token"] for row in non_null_rows}
    assert len(tokens) == sum(row["restored"] is not None for row in result)
    assert all(
        row["token_length"] == token_length(len(row["restored"].encode()))
        for row in non_null_rows
    )
    assert all(
        fernet.open(row["token"]).decode() == row["restored"]
        for row in non_null_rows[:50]
    )


def test_decryption_outputs_only_authenticated_files(spark, data_dir, fernet, tmp_path):
    plaintexts = decrypt_input_archives(data_dir, fernet)
    expected = []
    for archive_id, name, _, _ in map(
        dict.values, read_input_rows(data_dir, "sealed_archives")
    ):
        stem, dot, suffix = name.rpartition(".") if "." in name else (name, "", "")
        name = stem if suffix == "enc" else f"{stem}_decrypted{dot}{suffix}"
        content = plaintexts[archive_id]
        details = (
            (None,) * 3 if content is None else (name, len(content), sha256(content))
        )
        expected.append((archive_id, content is not None, *details))
    assert_rows_equal(decrypt_archives(spark, data_dir, KEY), expected)
    decrypt_files(read_table(spark, data_dir, "sealed_archives"), tmp_path, KEY)
    assert read_all_files(tmp_path) == sorted(
        data for data in plaintexts.values() if data is not None
    )


def test_rotated_archives_decrypt_only_with_new_key(spark, data_dir, fernet):
    plaintexts = decrypt_input_archives(data_dir, fernet)
    new_fernet = Fernet(spark, OTHER_KEY_BYTES)
    rotated = records(rotate_archive_key(spark, data_dir, KEY, OTHER_KEY))
    assert all(fernet.open(row["token"]) is None for row in rotated if row["token"])
    assert_rows_equal(
        [
            row | {"token": row["token"] and new_fernet.open(row["token"])}
            for row in rotated
        ],
        [
            (
                (archive_id, "bad_token", None, None, None)
                if plaintext is None
                else (
                    archive_id,
                    "rotated",
                    plaintext,
                    token_length(len(plaintext)),
                    sha256(plaintext),
                )
            )
            for archive_id, plaintext in plaintexts.items()
        ],
    )


def test_extraction_writes_members_of_valid_archives_only(
    spark, data_dir, fernet, tmp_path
):
    expected, expected_contents = [], []
    for archive_id, plaintext in decrypt_input_archives(data_dir, fernet).items():
        status, members = unzip(plaintext)
        member_rows = [
            (archive_id, name, status, len(x), sha256(x)) for name, x in members.items()
        ]
        expected += member_rows or [(archive_id, None, status, None, None)]
        expected_contents += members.values()
    assert_rows_equal(extract_archives(spark, data_dir, KEY), expected)
    extract(
        read_table(spark, data_dir, "sealed_archives"),
        tmp_path / "deep" / "target",
        KEY,
    )
    assert (
        read_all_files(tmp_path)
        == read_all_files(tmp_path / "deep" / "target")
        == sorted(expected_contents)
    )


@pytest.mark.parametrize("chunk_bytes", [161, 2**20])
def test_extraction_is_independent_of_chunk_size(
    spark, odd_dir, fernet, tmp_path, monkeypatch, chunk_bytes
):
    for module in ("archives", "sealed"):
        monkeypatch.setattr(f"margenta.sources.{module}.CHUNK_BYTES", chunk_bytes)
    tokens = [row["content"] for row in read_input_rows(odd_dir, "sealed_archives")]
    tokens += [
        text.encode()
        for text in noncanonical_encodings(fernet.seal(bytes(4800)).decode())
    ]
    source = tmp_path / "source"
    expected = []
    expected_contents = []
    source.mkdir()
    for n, token in enumerate(tokens):
        (source / f"{n}.enc").write_bytes(token)
        status, members = unzip(fernet.open(token))
        expected += [
            (f"file:{source}/{n}.enc", name, status) for name in members or [None]
        ]
        expected_contents += members.values()
    manifest = extract_folder(spark, source, tmp_path / "target", KEY)
    assert_rows_equal(manifest.select("path", "member", "status"), expected)
    assert read_all_files(tmp_path / "target") == sorted(expected_contents) != []


def test_multi_chunk_files_round_trip_through_key_rotation(spark, fernet, tmp_path):
    contents = [
        random.Random(size).randbytes(size) for size in (0, 16, 2**20, 3 * 2**20 + 5)
    ]
    (tmp_path / "plain").mkdir()
    for content in contents:
        (tmp_path / "plain" / f"_{len(content)}").write_bytes(content)

    def list_archives(directory):
        return list_files(spark, tmp_path / directory).withColumnRenamed(
            "file_id", "archive_id"
        )

    encrypt_files(list_files(spark, tmp_path / "plain"), tmp_path / "sealed", KEY)
    assert sorted(map(fernet.open, read_all_files(tmp_path / "sealed"))) == sorted(
        contents
    )
    rotate_key(list_archives("sealed"), tmp_path / "rotated", KEY, OTHER_KEY)
    decrypt_files(list_archives("rotated"), tmp_path / "opened", OTHER_KEY)
    assert read_all_files(tmp_path / "opened") == sorted(contents)


def test_ingests_archives_with_hidden_names_or_duplicate_ids(spark, fernet, tmp_path):
    amounts = {
        "jan/0/1-data.zip.enc": 1.0,
        "feb/0/1-data.zip.enc": 7.0,
        "_b.zip.enc": 3.0,
    }
    for name, amount in amounts.items():
        (file := tmp_path / "source" / name).parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(fernet.seal(make_zip(("a.csv", make_export([cost(amount)])))))
    run_etl(spark, tmp_path / "source", tmp_path / "staging", tmp_path / "serving", KEY)
    ledger = open_stage(spark, tmp_path / "staging").ledger()
    assert_rows_equal(
        ledger.select("vr_ene_sum"), [(amount,) for amount in amounts.values()]
    )
    assert ledger.select("file_id").distinct().count() == 3
    assert not read_all_files(tmp_path / "staging" / "extracted")
