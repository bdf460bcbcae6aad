"""Detect credentials in text using regex patterns and Shannon entropy.

The scan is a single projection of built-in functions, with no shuffle or Python UDFs.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    col,
    concat,
    instr,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from margenta.llm.corpus import select_texts
from margenta.llm.expressions import range_array, let, running_sums, expand_struct


@dataclass(frozen=True)
class SecretPattern:
    """Flags matches of ``pattern`` whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class EntropyRule:
    """Flags runs of ``alphabet`` where any ``window`` has at least ``min_bits`` per character.

    The run must also match every pattern in ``needs``, which excludes long words and numbers.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    needs: tuple[str, ...] = ()


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# About 99% of random strings of the window length meet these entropy thresholds.
ENTROPY_RULES = (
    EntropyRule("entropy_hex", string.hexdigits, 20, 2.8, ("[0-9]", "[A-Fa-f]")),
    EntropyRule(
        "entropy_base32", string.ascii_uppercase + "234567", 24, 3.4, ("[2-7]",)
    ),
    EntropyRule(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        24,
        3.85,
        ("[0-9]", "[A-Z]", "[a-z]"),
    ),
)

# Known high-entropy false positives: documentation placeholders, sequential characters,
# integrity digests, and base64-encoded PNG, JPEG and GIF headers.
ALLOW_LIST = (
    r"(?i)example|sample|placeholder|changeme|dummy",
    r"(?i)0123456789|1234567890|abcdefghij",
    r"^sha(256|384|512)-",
    r"^(iVBORw0KGgo|/9j/|R0lGOD)",
)

_MATCHES_TYPE = "array<struct<value:string,end:int>>"


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches and their end offsets.

    Each end offset is the cumulative length of the gaps and matches up to that point.
    """

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        lengths = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        matches = arrays_zip(values, running_sums(lengths)).cast(_MATCHES_TYPE)
        return when(size(values) > 0, matches).otherwise(array().cast(_MATCHES_TYPE))

    return let(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)


def peak_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a sliding window.

    ``value`` must have at least ``window`` characters, all from ``alphabet``. With character
    counts ``c``, the entropy is ``log2(window) - sum(c * log2(c)) / window``. Each step updates
    the sum incrementally, using only the terms for the outgoing and incoming characters.
    """
    terms = [count * math.log2(max(count, 1)) for count in range(window + 1)]
    term_deltas = lit(
        [curr - prev for prev, curr in zip(terms, terms[1:], strict=False)]
    )

    def scan_windows(codes: Column) -> Column:
        def advance_window(acc: Column, index: Column) -> Column:
            counts, incoming = acc["counts"], codes[index]
            outgoing = when(index >= window, codes[index - window]).otherwise(-1)
            decrement = when(
                index >= window, term_deltas[counts[outgoing] - 1]
            ).otherwise(0.0)
            increment = term_deltas[
                counts[incoming] - (incoming == outgoing).cast("int")
            ]
            total = acc["total"] - decrement + increment

            def update_count(count: Column, code: Column) -> Column:
                return (
                    count
                    + (code == incoming).cast("int")
                    - (code == outgoing).cast("int")
                )

            return struct(
                transform(counts, update_count).alias("counts"),
                total.alias("total"),
                when(index >= window - 1, least(acc["lowest"], total)).alias("lowest"),
            )

        initial_state = struct(
            array_repeat(lit(0), len(alphabet)).alias("counts"),
            lit(0.0).alias("total"),
            lit(None).cast("double").alias("lowest"),
        )
        min_total = aggregate(range_array(size(codes)), initial_state, advance_window)[
            "lowest"
        ]
        return math.log2(window) - min_total / window

    return let(
        transform(split(value, ""), lambda c: instr(lit(alphabet), c) - 1), scan_windows
    )


def _build_span(match: Column, rank: int, kind: str, entropy: Column) -> Column:
    return struct(
        (match["end"] - length(match["value"])).alias("start"),
        lit(rank).alias("rank"),
        match["end"].alias("end"),
        lit(kind).alias("kind"),
        entropy.cast("double").alias("entropy"),
    )


def _find_pattern_spans(text: Column, rule: SecretPattern, rank: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        captured = regexp_extract(match["value"], rule.pattern, rule.group)
        return length(captured if rule.group else match["value"]) >= rule.min_length

    matches = F.filter(_find_matches(text, rule.pattern), meets_min_length)
    return transform(
        matches, lambda match: _build_span(match, rank, rule.kind, lit(None))
    )


def _find_high_entropy_spans(
    text: Column, rule: EntropyRule, rank: int, allow_list: Sequence[str]
) -> Column:
    def is_candidate(match: Column) -> Column:
        condition = lit(True)
        for pattern in rule.needs:
            condition &= match["value"].rlike(pattern)
        for pattern in allow_list:
            condition &= ~match["value"].rlike(pattern)
        return condition

    def to_scored_span(match: Column) -> Column:
        entropy = peak_entropy(match["value"], rule.alphabet, rule.window)
        return _build_span(match, rank, rule.kind, entropy)

    runs = _find_matches(text, f"[{re.escape(rule.alphabet)}]{{{rule.window},}}+")
    spans = transform(F.filter(runs, is_candidate), to_scored_span)
    return F.filter(spans, lambda span: span["entropy"] >= rule.min_bits)


def scan_secrets(
    documents: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    entropy_rules: Sequence[EntropyRule] = ENTROPY_RULES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of ``(start, end, kind, entropy)``, for each row.

    Offsets are zero-based code point positions with an exclusive end. A pattern's span covers its
    full match. Spans of different kinds may overlap; they are sorted by start, with ties broken by
    rule order. The allow-list suppresses only entropy findings, never pattern matches, whose
    ``entropy`` is null.

    Null or empty text has no spans, and long text is not truncated. Each input row produces one
    output row, even with a null or duplicate id, so empty input gives empty output. Other columns
    are ignored.
    """
    text = col("text")
    span_arrays = [
        _find_pattern_spans(text, rule, rank) for rank, rule in enumerate(patterns)
    ]
    span_arrays += [
        _find_high_entropy_spans(text, rule, rank, allow_list)
        for rank, rule in enumerate(entropy_rules, len(patterns))
    ]
    spans = transform(
        sort_array(concat(*span_arrays)), lambda span: span.dropFields("rank")
    )
    return select_texts(documents).select(
        "doc_id", expand_struct(struct(spans.alias("spans")))
    )
