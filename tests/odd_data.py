"""Small input tables covering edge cases and malformed data.

All data is synthetic, including the corrupted text, files and tokens.
"""

import csv
import io
import random
import warnings
import zipfile
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from margenta.schema import (
    AMOUNT_LABELS,
    AMOUNTS,
    COST_ACCOUNT,
    COST_KEYS,
    DOUBLE_COLUMNS,
    LEDGER_COLUMNS,
    LEVELS,
    SALES_ACCOUNT,
    SALES_KEYS,
    TERRITORY,
)
from tests.brute_force import Fernet
from tests.support import write_table

START = datetime(2026, 2, 13, 22, tzinfo=UTC)

COLUMN_CHOICES = {
    "ano": [2020, 2021, 2021, 2023, 2024, 2024, None],
    "negocio": ["0042", "0042", "0042", "0007", "42", "", None],
    "linea": ["011", "011", "9", "003", None],
    "cia": ["00001", "00001", None],
    "nombre_cia": ["ACME", "ACME", "PEÑA", "", "PRESUPUESTOS", "Presupuestos ", None],
    TERRITORY: ["NORTE", "NORTE", " nórte", "NOR�TE", "\U0001f30e", "Ａ", "", None],
    "objeto": ["100", "100", "101", "102", "A", None],
    "nivel1": [COST_ACCOUNT] * 4
    + [SALES_ACCOUNT] * 3
    + [COST_ACCOUNT.lower(), "A", None],
    **{
        level: ["A", "B", f"L{level}", "x\xa0 y", "X Y", None, None]
        for level in LEVELS[1:]
    },
    **dict.fromkeys(
        DOUBLE_COLUMNS, [None, 0.0, -0.0, *(n * 1.25 for n in range(-9, 30))]
    ),
    "variaciones": [
        None,
        "",
        "NÚLL",
        " NULL",
        "À Ç é",
        'a|"b"\r\n\nc\\',
        "┌─→ ⚠ ⚠️ ✅",
    ],
}

MALFORMED_EXPORTS = [
    b"",
    b"",
    b"\r\n\n",
    b"Ano|Negocio",
    b"Nombre Cia|NOMBRE_CIA\na|b\nragged too\n",
    b"A\xd1O|a\xf1o|Ano\n1|2|3\n",
    b'\n\n"Ano"|"Vr Ene SUM"|"N\xba de\nlote"|\r\n2024|1e3|007|\r\n\r\n"2023"|""|x|"|"',
    b"Ano|Vr Ene SUM\n2024|1,5\n2024|(85)\n2024|.5\n2024| 1\n+2024|1\n1234567890|1\n"
    b"Ano|Vr Ene SUM\n",
    b'Ano|Vr Ene SUM\n2024|"1\n"\n2024|NaN\n2024|1d\n2024\n2024|1|2\n|\n0007|-0.50E+1\nnull|NULL\n',
    b'Variaciones\n""\n \n""""\nNull\n null \n"NULL"\n',
    "Linea|Nivel1\n003|PÉRDIDA\n".encode(),
    "Ano|Linea\n2024|003\n".encode("utf-8-sig"),
]


def generate_ledger_rows(rng: random.Random, count: int) -> list[dict]:
    rows = [
        {name: rng.choice(COLUMN_CHOICES[name]) for name in LEDGER_COLUMNS}
        for _ in range(count)
    ]
    posting = rows[0] | {"objeto": "reversed", "nivel9": None}
    reversal = posting | {
        name: posting[name] and -posting[name] for name in DOUBLE_COLUMNS
    }
    return [
        *rows,
        *rows[: count // 10],
        posting,
        reversal,
        dict.fromkeys(LEDGER_COLUMNS),
    ]


def generate_feed_rows(rng: random.Random) -> list[dict]:
    rows = generate_ledger_rows(rng, 120)
    rows += [rows[1] | {"vr_ene_sum": float(n)} for n in range(60)]
    rng.shuffle(rows)
    changes = []
    for change_id, row in enumerate(rows, -3):
        exported_at = START + timedelta(hours=rng.randrange(50))
        received_at = exported_at + timedelta(
            seconds=rng.choice([-5, 0.25, 3600, 3600.5, 900_000])
        )
        timestamps = {
            "exported_at": rng.choice([exported_at] * 5 + [None]),
            "received_at": received_at,
        }
        changes.append(row | timestamps | {"change_id": change_id})
    feed_rows = changes + rng.choices(changes, k=30) + changes[:1] * 40
    rng.shuffle(feed_rows)
    return feed_rows


def make_export(rows: Iterable[dict], columns: Sequence[str] = LEDGER_COLUMNS) -> bytes:
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter="|")
    writer.writerow(name.title().replace("_", " ") for name in columns)
    writer.writerows([row.get(name) for name in columns] for row in rows)
    return buffer.getvalue().encode("latin-1", "replace")


def make_zip(
    *members: tuple[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_archive_tokens(exports: Sequence[bytes], fernet: Fernet) -> list[bytes]:
    first, second, third = exports
    uncompressed_zip = make_zip(
        ("ok.csv", first), ("bad.csv", b"checksum"), compression=zipfile.ZIP_STORED
    )
    overlong_name = "n" * 300 + ".csv"
    unsafe_names = [
        "../../up.csv",
        "/root.CSV",
        "_hidden.csv",
        ".csv",
        "añ:o [1]*.csv",
        overlong_name,
    ]
    plaintexts = [
        make_zip(
            ("dir/", b""), ("dir/a.csv", first), ("notes.txt", second), ("b.Csv", third)
        ),
        make_zip(
            ("twice.csv", first), ("twice.csv", second), ("a", b""), ("a/b.gz", b"x")
        ),
        make_zip(*[(name, third) for name in unsafe_names]),
        make_zip(
            *[(f"{n}.csv", content) for n, content in enumerate(MALFORMED_EXPORTS)]
        ),
        make_zip(),
        make_zip(("only/", b"")),
        uncompressed_zip.replace(b"checksum", b"CHECKSUM"),
        uncompressed_zip[:-30],
        b"",
    ]
    tokens = [fernet.seal(content) for content in plaintexts]
    valid_token = tokens[0]
    invalid_tokens = [
        b"",
        b"\xff\xfe no token!!",
        b"====",
        valid_token[:-4],
        valid_token[:40]
        + (b"A" if valid_token[40:41] != b"A" else b"B")
        + valid_token[41:],
        fernet.sign(b"\x81" + bytes(40)),
        fernet.sign(b"\x80" + bytes(24)),
        fernet.sign(b"\x80" + bytes(45)),
        fernet.seal(bytes(16), padding="NoPadding"),
    ]
    return [*tokens, valid_token, *invalid_tokens]


def deliveries(id_column: str, contents: Sequence[bytes]) -> list[dict]:
    file_names = [
        "a.zip.enc",
        "a.zip.enc",
        "Revisión 1.csv",
        "../x",
        "",
        ".enc",
        "b.ENC",
        "c",
        "d.e.gz",
    ]
    return [
        {
            id_column: 7919 * n - 20_000,
            "file_name": file_names[n % len(file_names)],
            "arrived_at": START + timedelta(days=n % 3),
            "content": content,
        }
        for n, content in enumerate(contents)
    ]


def generate_serving_rows(
    rng: random.Random, ledger: Sequence[dict], keys: Sequence[str]
) -> list[dict]:
    amounts = [None, 0.0, -3.5, 10.0, 250.25]
    key_rows = [
        {key: row[key] for key in keys}
        | {"ano": row["ano"] or rng.choice([1899, 10_000]), "mes": label}
        for row in rng.sample(ledger, 40)
        for label in rng.sample([*AMOUNT_LABELS, "Enero", ""], 6)
    ]
    key_rows += rng.choices(key_rows, k=80)
    return [
        key_row
        | {name: rng.choice(amounts) for name in ("total_mes", *AMOUNTS)}
        | {"id": row_id}
        for key_row, row_id in zip(
            key_rows, rng.sample(range(2**40), len(key_rows)), strict=True
        )
    ]


def report_specs() -> list[dict]:
    specs = [
        (None, None),
        ([("ano", ">", "2090")], []),
        ([("ano", ">", "2090")], ["ano"]),
        ([("ano", ">=", "+2021"), ("ano", "<", "9" * 30)], ["linea", "ano"]),
        ([("negocio", None, "42"), ("vr_ene_sum", "!=", "-0.0")], ["variaciones"]),
        ([("vr_feb_sum", "<=", "1.25e1"), (TERRITORY, ">", "Ａ")], [TERRITORY]),
        ([("nivel2", "!=", "it's \\ ${odd}")], ["nivel1"]),
        ([("Ano", "==", None)], ["ano", "ano"]),
        ([None], []),
        ([], [None]),
        ([("ano", "=", "x")], []),
        ([("ano", None, "2024.0")], ["vr_ene_sum"]),
        ([("vr_ene_sum", ">", "1e999")], []),
        ([("vr_ene_sum", ">", "NaN")], []),
        ([("linea", None, None)], []),
        ([], ["vr_t1_sum"]),
        ([], ["cia", "cia"]),
    ]
    flags = [None, True, False]
    return [
        {
            "spec_id": n - 1,
            "filters": filters,
            "group_keys": group_keys,
            "with_quarters": flags[n % 3],
            "with_annual": flags[n // 2 % 3],
        }
        for n, (filters, group_keys) in enumerate(specs)
    ]


def write_edge_case_tables(output_dir: Path, fernet: Fernet, seed: int = 7) -> None:
    rng = random.Random(seed)
    ledger = generate_ledger_rows(rng, 500)
    exports = [
        make_export(ledger[:60]),
        make_export(ledger[60:120], rng.sample([*LEDGER_COLUMNS, "extra"], 38)),
        make_export(ledger[120:180], LEDGER_COLUMNS[:20])
        .replace(b"\r\n", b"\n")
        .rstrip(b"\n"),
    ]
    tables = {
        "ledger": ledger,
        "ledger_feed": generate_feed_rows(rng),
        "export_files": deliveries(
            "file_id", [*exports, exports[0], *MALFORMED_EXPORTS]
        ),
        "sealed_archives": deliveries(
            "archive_id", make_archive_tokens(exports, fernet)
        ),
        "served_costs": generate_serving_rows(rng, ledger, COST_KEYS),
        "served_sales": generate_serving_rows(rng, ledger, SALES_KEYS),
        "served_wide": generate_serving_rows(rng, ledger, COST_KEYS),
        "report_specs": report_specs(),
    }
    for name, rows in tables.items():
        write_table(output_dir, name, rows)
