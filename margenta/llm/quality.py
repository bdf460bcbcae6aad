"""Evaluate text quality with threshold rules compiled into one projection of built-in functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from margenta.llm.corpus import select_texts
from margenta.llm.expressions import WORD_PATTERN, range_array, let, expand_struct

# The most common function words in each language.
STOP_WORDS = {
    "de": "das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as be by for from have in is it of on that the to was with",
    "es": "con de del el en la las los no para por que se su un una y",
    "fr": "au dans de des du en est et la le les par pas pour que qui sur un une",
}
ALL_STOP_WORDS = tuple(
    sorted({word for words in STOP_WORDS.values() for word in words.split()})
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a count, or on its ratio to the count named by ``per``.

    A ratio with a zero denominator always passes.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def broken(self, counts: Column) -> Column:
        """Return whether the ``counts`` struct violates this rule."""
        value = try_divide(counts[self.count], counts[self.per] if self.per else lit(1))
        out_of_bounds = (value < lit(self.at_least)) | (value > lit(self.at_most))
        return coalesce(out_of_bounds, lit(False))


TOO_SHORT = QualityRule("too_short", "n_words", at_least=50)
REPETITIVE = QualityRule("repetitive", "n_repeat_words", "n_words", at_most=0.5)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule("word_length", "word_chars", "n_words", at_least=2, at_most=12),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.1),
    QualityRule("few_stop_words", "n_stop_words", "n_words", at_least=0.02),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. Sorting makes equal n-grams adjacent."""

    def build_ngram(start: Column) -> Column:
        phrase = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(phrase.alias("phrase"), start.alias("at"))

    def count_covered_words(ngrams: Column) -> Column:
        def get_word_positions(i: Column) -> Column:
            starts = ngrams[i]["at"], ngrams[i + 1]["at"]
            return array(
                *(start + offset for start in starts for offset in range(REPEAT_WINDOW))
            )

        duplicate_indices = F.filter(
            range_array(size(ngrams) - 1),
            lambda i: ngrams[i]["phrase"] == ngrams[i + 1]["phrase"],
        )
        return size(
            array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
        )

    ngrams = transform(range_array(size(words) - (REPEAT_WINDOW - 1)), build_ngram)
    return let(sort_array(ngrams), count_covered_words)


def _counts(text: Column, stop_words: Sequence[str]) -> Column:
    """Return a struct of all counts that rules can reference. Lines without words are ignored."""

    def compute_counts(words: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(*stop_words))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": count_matching_lines(r"^\s*[-*•]\s"),
            "n_ellipsis_lines": count_matching_lines(r"(?s)^(?>.*\S)(?<=\.\.\.|…)"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: compute_counts(words, lines)),
    )


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the text's counts, ``failed_rules`` names and ``kept`` for each document.

    Words are split on ASCII whitespace. Bounds are inclusive. A null or empty text has all-zero
    counts, so it can only fail rules on absolute counts; long texts are not truncated. Each input
    row yields one output row, even with a null or duplicate id, so empty input yields no rows.
    Other columns are ignored.
    """

    def apply_rules(counts: Column) -> Column:
        rule_names = array(*(when(rule.broken(counts), rule.name) for rule in rules))
        failed_rules = array_compact(rule_names.cast("array<string>"))
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", size(failed_rules) == 0
        )

    result = let(_counts(col("text"), stop_words), apply_rules)
    return select_texts(documents).select("doc_id", expand_struct(result))
