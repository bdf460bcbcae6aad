"""All messages here are made up for the tests."""

import random
import textwrap

from pyspark.sql.functions import lit

from margenta.llm.quotations import format_chats, link_quotations, split_quoted_passages
from tests.llm.samples import generate_text
from tests.support import assert_rows_equal, make_df, records

MESSAGES_SCHEMA = (
    "conv_id long, turn long, role string, text string, message string, parent string"
)


def messages(spark, rows):
    columns = ("conv_id", "turn", "role", "text")
    return make_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], MESSAGES_SCHEMA
    )


def quote(text: str) -> str:
    return "\n".join(f"> {line}" for line in text.split("\n"))


def test_parses_nested_quotes_and_strips_attributions(spark):
    text = (
        "Hi\r\nAda wrote:\n> Bo wrote:\n> > one\n>>two\n> three\n1 > 0, she wrote:\nBye"
    )
    (passages,) = spark.range(1).select(split_quoted_passages(lit(text))).first()
    assert list(map(tuple, passages)) == [
        (0, "Hi"),
        (1, ""),
        (2, "one\ntwo"),
        (1, "three"),
        (0, "1 > 0, she wrote:\nBye"),
    ]


def test_forked_thread_splits_into_two_conversations_without_quotes(spark):
    thread = [
        (1, 0, "user", "Which oven is best? Mine burns the bread."),
        (1, 1, "user", "Does anyone sell flour?"),
        (1, 2, "assistant", "Ada wrote:\n> MINE BURNS\n> the bread\nTurn it down."),
        (1, 3, None, "> Which oven is best?\nA stone one."),
        (
            1,
            4,
            "user",
            "Thanks.\n> > Which oven is best? Mine burns the bread.\n> Turn it down.",
        ),
        (2, 5, "user", "> Turn it down.\nWrong thread."),
    ]
    first_chat = (
        "<|user|>\nWhich oven is best? Mine burns the bread.\n<|end|>\n"
        "<|assistant|>\nTurn it down.\n<|end|>\n<|user|>\nThanks.\n<|end|>"
    )
    expected = [
        (1, 0, 0, None, [0, 2, 4], first_chat),
        (1, 1, 0, None, [1], "<|user|>\nDoes anyone sell flour?\n<|end|>"),
        (1, 3, 0, 0, [3], "<|unknown|>\nA stone one.\n<|end|>"),
        (2, 5, 0, None, [5], "<|user|>\nWrong thread.\n<|end|>"),
    ]
    assert_rows_equal(format_chats(link_quotations(messages(spark, thread))), expected)


def test_reconstructs_large_reply_tree_from_quotes(spark, many_ranges, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(0)
    bodies = [
        f"{generate_text(turn, 12)}. {generate_text(turn + 999, 5)}!"
        for turn in range(300)
    ]
    parents = [None, *range(69)]
    parents += [rng.choice([0, rng.randrange(turn)]) for turn in range(70, 300)]
    rows, positions, expected = [], {}, []
    for turn, parent in enumerate(parents):
        text = bodies[turn]
        if parent is not None:
            nested_quote = (
                "" if parents[parent] is None else f"{quote(bodies[parents[parent]])}\n"
            )
            text = f"{quote(nested_quote + textwrap.fill(bodies[parent], 30))}\n{text}"
        is_first_reply = parent is not None and parents.index(parent) == turn
        positions[turn] = (
            (positions[parent][0], positions[parent][1] + 1)
            if is_first_reply
            else (turn, 0)
        )
        rows.append((7, turn, "user", text))
        expected.append((*positions[turn], turn, parent, bodies[turn]))
    linked_df = link_quotations(messages(spark, rows).repartition(3))
    assert_rows_equal(
        linked_df.selectExpr(
            "head.turn AS first", "position", "turn", "parent_turn", "text"
        ),
        expected,
    )
    parts = records(
        format_chats(linked_df, max_messages=32)
        .filter("first_turn = 0")
        .orderBy("part")
    )
    assert [part["turns"] for part in parts[:2]] == [
        list(range(32)),
        list(range(32, 64)),
    ]


def test_handles_nulls_duplicates_ties_and_missing_parents(spark):
    long_text = ". ".join(generate_text(seed, 8) for seed in range(3000))
    rows = [
        (None, 0, "user", "First words."),
        (None, 0, "user", "First words."),
        (None, 0, "user", "> First words.\nSame turn."),
        (None, None, "user", "> First words.\nNo turn."),
        (
            None,
            3,
            "user",
            "> > First words.\n> A lost message.\n> Later words.\nOrphan.",
        ),
        (None, 4, None, None),
        (None, 5, "user", "Later words."),
        (1, 0, "user", long_text),
        (1, 1, "user", quote(long_text[-200:])),
    ]
    expected = [
        (0, None, "First words."),
        (0, None, "Same turn."),
        (None, None, "No turn."),
        (3, 0, "Orphan."),
        (4, None, ""),
        (5, None, "Later words."),
        (0, None, long_text),
        (1, 0, ""),
    ]
    assert_rows_equal(
        link_quotations(messages(spark, rows)).select("turn", "parent_turn", "text"),
        expected,
    )


def test_empty_input_produces_no_conversations(spark):
    assert format_chats(link_quotations(messages(spark, []))).isEmpty()
