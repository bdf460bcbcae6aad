from margenta.llm.quality import QualityRule, evaluate_quality
from margenta.llm.queries import quality_verdicts
from tests.llm import brute_force
from tests.llm.samples import documents, generate_text
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    make_df,
    read_input_rows,
    records,
)


def get_failed_rules(spark, texts, **options) -> list[list[str]]:
    results = records(
        evaluate_quality(documents(spark, texts), **options).orderBy("doc_id")
    )
    assert all(row["kept"] == (not row["failed_rules"]) for row in results)
    return [row["failed_rules"] for row in results]


def test_counts_match_brute_force(spark, corpus_dir):
    results = records(quality_verdicts(spark, corpus_dir))
    expected = map(brute_force.quality_counts, read_input_rows(corpus_dir, "documents"))
    assert_rows_equal([list(row.values())[:7] for row in results], expected)
    assert not any(row["kept"] and row["base_failed"] for row in results)


def test_each_rule_flags_only_its_own_violation(spark):
    lines = [f"The {generate_text(seed, 9)}" for seed in range(10)]
    clean_text = "\n".join(lines)
    violations = {
        "too_short": lines[0],
        "repetitive": " ".join(lines * 2),
        "word_length": f"{clean_text} {'x' * 900}",
        "symbols": f"{clean_text} {'#' * 11}",
        "few_stop_words": generate_text(0, 100),
        "duplicate_lines": clean_text + "\nmore" * 13,
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "cut_off_lines": "... \n".join(lines),
    }
    assert get_failed_rules(spark, [clean_text, *violations.values()]) == [
        [],
        *([name] for name in violations),
    ]


def test_boundary_values_and_zero_denominators_pass(spark):
    rules = [QualityRule("symbols", "n_symbols", "n_words", at_least=0.25, at_most=0.5)]
    texts = ["# a", "# a b c", "# a b c d", "# # a", "", None]
    assert get_failed_rules(spark, texts, rules=rules) == [
        [],
        [],
        ["symbols"],
        ["symbols"],
        [],
        [],
    ]


def test_filtered_plan_has_no_shuffle_python_udfs_or_repeated_rule_evaluation(
    spark, settings
):
    settings({"spark.sql.debug.maxToStringFields": 1000})
    quality_df = evaluate_quality(
        make_df(spark, [{"text": "x"}], "doc_id long, text string")
    )
    plan = get_final_plan(quality_df.filter("kept"))
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
    assert plan.count("sort_array") == 1
