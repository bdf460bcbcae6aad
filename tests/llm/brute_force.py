"""Pure-Python reference implementations of the corpus queries, operating on lists of rows."""

import hashlib
import math
import re
import string
import zlib
from collections import Counter, defaultdict
from itertools import combinations

WHITE_SPACE = " \t\n\v\f\r"
_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def in_fold(doc_id: int | None, num_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == 2


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWERCASE_TABLE)


def ngrams(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def shingles(words: list[str], n: int) -> set[tuple]:
    return set(ngrams(words, min(n, len(words)))) if words else set()


def unigram_scores(rows: list[dict]) -> list[tuple]:
    tokenized_docs = [
        (row["doc_id"], [*split(lowercase_ascii(row["text"])), None]) for row in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not in_fold(doc_id, 7)
        for token in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            in_fold(doc_id, 7),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]


def find_known_secrets(text: str | None) -> list[str]:
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def entropy(text: str) -> float:
    return -sum(
        n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
    )


def quality_counts(row: dict) -> tuple:
    text = row["text"] or ""
    words = split(text)
    lines = [line for line in text.split("\n") if split(line)]
    counts = Counter(trigrams := ngrams(words, 3))
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        row["doc_id"],
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def near_duplicates(
    rows: list[dict], shingle_size: int, threshold_percent: int = 80
) -> list[tuple]:
    shingle_sets = [
        shingles(split(lowercase_ascii(row["text"])), shingle_size) for row in rows
    ]
    clusters = [{index} for index in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and right
            and clusters[i] is not clusters[j]
            and 0.5 <= len(left) / len(right) <= 2
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap):
                for member in (merged := clusters[i] | clusters[j]):
                    clusters[member] = merged
    cluster_ids = [
        min({rows[index]["doc_id"] for index in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (row["doc_id"], len(shingle_set), cluster_id)
        for row, shingle_set, cluster_id in zip(
            rows, shingle_sets, cluster_ids, strict=True
        )
    ]


def deduplicate_lines(rows: list[dict], keeper=max) -> list[list[str]]:
    def normalize(line: str) -> str:
        return lowercase_ascii(line.strip(WHITE_SPACE))

    doc_lines = [(row["text"] or "").split("\n") for row in rows]
    doc_ids_by_line = defaultdict(set)
    for row, lines in zip(rows, doc_lines, strict=True):
        for line in lines:
            doc_ids_by_line[normalize(line)].add(row["doc_id"])

    def should_keep(line: str, doc_id: int | None) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 20
            or len(doc_ids) < 3
            or doc_id == keeper(doc_ids - {None})
        )

    return [
        [line for line in lines if should_keep(line, row["doc_id"])]
        for row, lines in zip(rows, doc_lines, strict=True)
    ]


def compute_contamination(rows: list[dict], benchmark: list[dict]) -> list[tuple]:
    def tokenize(row: dict) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(row["text"])
        )

    item_ids_by_ngram = defaultdict(set)
    for item in benchmark:
        for ngram in shingles(tokenize(item), 13):
            item_ids_by_ngram[ngram].add(item["item_id"])
    ngram_sizes = set(map(len, item_ids_by_ngram))
    results = []
    for row in rows:
        words = tokenize(row)
        matched_positions = set()
        matched_ids = set()
        for n in ngram_sizes:
            for i, ngram in enumerate(ngrams(words, n)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(i, i + n))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        digest = sha256(",".join(sorted(map(str, matched_ids))))
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        results.append(
            (
                row["doc_id"],
                len(words),
                len(matched_positions),
                len(matched_ids),
                digest,
                is_contaminated,
            )
        )
    return results
