"""Single-machine reference implementations of the file formats, used to verify the Spark jobs."""

import base64
import csv
import hmac
import io
import os
import re
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

from py4j.protocol import Py4JJavaError

from margenta.schema import DOUBLE_COLUMNS, LEDGER_COLUMNS, MONTH_COLUMNS, MONTH_LABELS

NULL_TOKENS = ("NULL", "null", "")
NUMBER_PATTERN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
STRIP_ACCENTS_TABLE = str.maketrans("áéíóúÁÉÍÓÚüÜñÑ", "aeiouAEIOUuUnN", "�")


class Fernet:
    """A Fernet implementation using Python's HMAC and Java's AES, independent of the library."""

    def __init__(self, spark, key: bytes) -> None:
        self.crypto = spark._jvm.javax.crypto
        self.key = key

    def _aes(
        self, mode: int, iv: bytes, data: bytes, padding: str = "PKCS5Padding"
    ) -> bytes:
        cipher = self.crypto.Cipher.getInstance(f"AES/CBC/{padding}")
        spec = self.crypto.spec
        cipher.init(
            mode, spec.SecretKeySpec(self.key[16:], "AES"), spec.IvParameterSpec(iv)
        )
        return bytes(cipher.doFinal(data))

    def sign(self, payload: bytes) -> bytes:
        return base64.urlsafe_b64encode(
            payload + hmac.digest(self.key[:16], payload, "sha256")
        )

    def seal(self, plaintext: bytes, padding: str = "PKCS5Padding") -> bytes:
        iv = os.urandom(16)
        return self.sign(b"\x80" + bytes(8) + iv + self._aes(1, iv, plaintext, padding))

    def open(self, token: bytes | str) -> bytes | None:
        token = token.encode() if isinstance(token, str) else token
        try:
            payload = base64.urlsafe_b64decode(token)[:-32]
            if (
                payload[:1] != b"\x80"
                or len(payload) < 41
                or self.sign(payload) != token
            ):
                return None
            return self._aes(2, payload[9:25], payload[25:])
        except (ValueError, Py4JJavaError):
            return None


def unzip(plaintext: bytes | None) -> tuple[str, dict[str, bytes]]:
    """Return the status and the file members of a decrypted archive."""
    if plaintext is None:
        return "bad_token", {}
    try:
        archive = zipfile.ZipFile(io.BytesIO(plaintext))
        members = {info.filename: archive.read(info) for info in archive.infolist()}
    except (zipfile.BadZipFile, zlib.error):
        return "bad_zip", {}
    files = {
        name: content for name, content in members.items() if not name.endswith("/")
    }
    return "ok" if files else "empty", files


def read_export(content: bytes) -> tuple[list[str], list[list[str]]]:
    """Return the header names, with spaces replaced by underscores, and the data records."""
    text = io.StringIO(content.decode("latin-1"), newline="")
    header, *records = [
        record for record in csv.reader(text, delimiter="|") if record
    ] or [[]]
    return [name.replace(" ", "_") for name in header], records


def validate_export(
    content: bytes, normalize_number: Callable = str
) -> Iterator[tuple[str, dict | None]]:
    """Yield each record's validation status and, if it is accepted, its parsed ledger row."""
    names, records = read_export(content)
    columns = [name.lower() for name in names]
    for record in records:
        fields = dict(zip(columns, record, strict=False))
        non_null = {
            name: value for name, value in fields.items() if value not in NULL_TOKENS
        }
        non_null |= {
            name: normalize_number(non_null[name])
            for name in DOUBLE_COLUMNS
            if name in non_null
        }
        is_valid_year = re.fullmatch("[0-9]{1,9}", non_null.get("ano", "0"))
        if len(set(columns)) < len(columns):
            yield "bad_header", None
        elif len(record) != len(columns):
            yield "ragged", None
        elif is_valid_year and all(
            NUMBER_PATTERN.fullmatch(non_null.get(name, "0")) for name in DOUBLE_COLUMNS
        ):
            yield "accepted", {
                name: _parse_value(name, non_null.get(name)) for name in LEDGER_COLUMNS
            }
        else:
            yield "bad_number", None


def _parse_value(column: str, text: str | None):
    if text is None:
        return None
    if column == "ano":
        return int(text)
    return (
        float(text) if column in DOUBLE_COLUMNS else text.translate(STRIP_ACCENTS_TABLE)
    )


def accepted_rows(content: bytes) -> list[dict]:
    return [row for _, row in validate_export(content) if row]


def archive_rows(tokens: Iterable[bytes], fernet: Fernet) -> list[dict]:
    """Return the accepted ledger rows from the CSV members of encrypted archives."""
    return [
        row
        for token in tokens
        for name, content in unzip(fernet.open(token))[1].items()
        if name.lower().endswith(".csv")
        for row in accepted_rows(content)
    ]


def compute_long_totals(
    rows: Iterable[dict], account: str, keys: Sequence[str]
) -> list[tuple]:
    """Aggregate an account's actuals into ``(*keys, mes, total_mes)`` tuples, in ID order."""
    groups = defaultdict(list)
    for row in rows:
        is_actual = row["nombre_cia"] not in (None, "PRESUPUESTOS")
        if is_actual and row["nivel1"] == account and row["ano"] is not None:
            groups[tuple(row[key] for key in keys)].append(row)
    sorted_groups = sorted(
        groups, key=lambda group: [(value is not None, value) for value in group]
    )
    return [
        (*group, label, abs(sum(row[column] or 0.0 for row in groups[group])))
        for label, column in zip(MONTH_LABELS, MONTH_COLUMNS, strict=True)
        for group in sorted_groups
    ]
