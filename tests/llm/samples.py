"""Small test corpora. All texts, credentials and chat turns are synthetic."""

import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.support import make_df

# Extra columns whose names collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "decision",
    "computed",
    "key",
    "row",
    "node",
    "size",
    "lines",
    "spans",
    "score",
    "label",
    "text_hash",
    "n_words",
    "n_tokens",
    "kept",
    "length",
    "offset",
    "message",
    "odd.name",
)
_EXTRA_COLUMNS_DDL = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
DOCUMENTS_SCHEMA = f"doc_id long, text string, n_chars long, {_EXTRA_COLUMNS_DDL}"
BENCHMARK_SCHEMA = "item_id long, text string, window string"
LABELS_SCHEMA = "doc_id long, toxic int, text string"

# Placeholder for an abusive word.
TOXIC_WORD = "zorblat"


def words(seed: int, count: int) -> list[str]:
    """Generate random words that are unlikely to overlap between seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(4, 11)))
        for _ in range(count)
    ]


def generate_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def make_document_rows(texts: Iterable) -> list[dict]:
    """Build rows from ``(doc_id, text)`` pairs or plain texts, whose ID is their 0-based index."""
    pairs = (
        item if isinstance(item, tuple) else (i, item) for i, item in enumerate(texts)
    )
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, "extra")
    return [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or ""), **extra_columns}
        for doc_id, text in pairs
    ]


def documents(spark: SparkSession, texts: Iterable) -> DataFrame:
    return make_df(spark, make_document_rows(texts), DOCUMENTS_SCHEMA).repartition(3)


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def token_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


FOOTER = "All rights reserved by Nobody"
EDGE_CASE_BENCHMARK = [
    {"item_id": 10, "text": generate_text(1, 30)},
    {"item_id": 10, "text": generate_text(1, 30)},
    {"item_id": 9, "text": generate_text(1, 14).upper() + "?"},
    {"item_id": 2, "text": "Short, item!"},
    {"item_id": 3, "text": "lonely"},
    {"item_id": 4, "text": "la " * 20},
    {"item_id": None, "text": generate_text(2, 13)},
    {"item_id": 5, "text": None},
    {"item_id": 6, "text": " ?! "},
]
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\n\r\n",
    "one",
    "ONE",
    "one two three",
    "\n\nshort item\x00lonely\x1f   x  y　\n z\u0085 İ É ß 🙂🙂 it's <|endoftext|> 12 ,'s",
    "la " * 300,
    f"{generate_text(3, 40)} {generate_text(1, 30)}\n{FOOTER}\n{FOOTER}",
    f"{generate_text(3, 40)} {generate_text(1, 29)}\n  {FOOTER.upper()}\r",
    f"{FOOTER}\n{generate_text(2, 13)}\n{'é' * 19}\n{'é' * 20}",
    f"{'é' * 19}\n{'é' * 20}",
    f"{'é' * 20}\n{'é' * 19}\n",
    f"🙂 Token = '{'0f1e2d3c' * 4}' AKIA{'Q7' * 8} AKIAQ7 token=token: abcdefg PASSWD:a.b-c/d",
    " ".join(f"secret={number:06d} {number:024x}" for number in range(300)),
    "\n".join(f"the {generate_text(100 + line, 40)} of" for line in range(700))
    + f"\n{generate_text(1, 13)}",
    "x" * 70_000,
    (9, f"{generate_text(3, 40)} {generate_text(1, 30)}\n{FOOTER}\n{FOOTER}"),
    (6, f"another text under the same id, {TOXIC_WORD}"),
    (None, f"{generate_text(4, 60)}\n{FOOTER}"),
    (None, None),
    (-7, f"{TOXIC_WORD} {generate_text(5, 55)}"),
]
EDGE_CASE_LABELS = [
    *({"doc_id": doc_id, "toxic": 0} for doc_id in range(14)),
    *({"doc_id": doc_id, "toxic": 1} for doc_id in (6, -7, -7, None, 999)),
    {"doc_id": 14, "toxic": None},
]
