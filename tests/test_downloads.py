"""Tests for atomic delivery downloads and failure reporting."""

import hashlib
import io
from pathlib import Path

import pytest

from margenta.sources import downloads
from margenta.sources.downloads import URLS_VARIABLE, load_delivery_urls, download
from margenta.sources.files import read_files
from tests.support import assert_rows_equal, records


def write_source_file(directory: Path, content: bytes) -> str:
    directory.mkdir(exist_ok=True)
    (directory / "datos.zip.enc").write_bytes(content)
    return (directory / "datos.zip.enc").as_uri()


def test_failures_are_reported_and_duplicate_file_names_do_not_collide(spark, tmp_path):
    contents = [b"", b"one", b"one", bytes(3 * 2**20)]
    content_by_url = {
        write_source_file(tmp_path / f"año {n}", content): content
        for n, content in enumerate(contents)
    }
    # Dummy URLs; none triggers a network request.
    invalid_urls = [
        (tmp_path / "absent").as_uri(),
        tmp_path.as_uri(),
        "data:,text",
        "http://[",
        "plain",
    ]
    urls = load_delivery_urls(
        spark, [*invalid_urls, *content_by_url, *content_by_url, None]
    )
    for _ in range(2):
        report = download(urls, tmp_path / "landing")
    assert_rows_equal(
        report.selectExpr("url", "status", "n_bytes", "sha256", "error IS NULL"),
        [
            (url, "landed", len(c), hashlib.sha256(c).hexdigest(), True)
            for url, c in content_by_url.items()
        ]
        + [(url, "failed", None, None, False) for url in invalid_urls],
    )
    assert_rows_equal(
        read_files(spark, tmp_path / "landing").select("content"), zip(contents)
    )


def test_failed_refresh_keeps_existing_file_and_reports_error(spark, tmp_path):
    urls = load_delivery_urls(spark, [write_source_file(tmp_path / "origin", b"first")])
    download(urls, tmp_path / "landing")
    (tmp_path / "origin" / "datos.zip.enc").unlink()
    (row,) = records(download(urls, tmp_path / "landing"))
    assert (row["status"], row["n_bytes"]) == ("landed", 5)
    assert "No such file" in row["error"]


class TruncatedResponse(io.BytesIO):
    headers = {"Content-Length": "10"}


class TimeoutResponse(TruncatedResponse):
    def read(self, size):
        if chunk := super().read(size):
            return chunk
        raise TimeoutError("silence made up for the test")


@pytest.mark.parametrize(
    ("response", "error"),
    [(TruncatedResponse, "4 of 10 bytes"), (TimeoutResponse, "TimeoutError")],
)
def test_incomplete_download_leaves_no_file(tmp_path, monkeypatch, response, error):
    monkeypatch.setattr(downloads, "urlopen", lambda url, timeout: response(b"half"))
    url_row = {"file_id": 1, "url": "https://example.invalid/a?signature=made/up"}
    (row,) = downloads._fetch(f"file:{tmp_path}", 1, url_row)
    assert (row["file_name"], row["status"]) == ("a", "failed") and error in row[
        "error"
    ]
    assert not any(path.is_file() for path in tmp_path.rglob("*"))


def test_urls_default_to_env_var_and_are_required(spark, monkeypatch):
    monkeypatch.setenv(URLS_VARIABLE, " file:///a\nfile:///b ")
    assert_rows_equal(load_delivery_urls(spark), [("file:///a",), ("file:///b",)])
    monkeypatch.delenv(URLS_VARIABLE)
    with pytest.raises(ValueError, match=URLS_VARIABLE):
        load_delivery_urls(spark)
