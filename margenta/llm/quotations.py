"""Reconstruct conversations from messages that quote each other, such as emails and forum posts.

Quoted passages are normalised, hashed per sentence, and joined to the earliest message containing
the original text. This identifies each reply's parent; reply chains form the conversations. Only
DataFrame functions are used, and no step collects an entire thread into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    format_string,
    get,
    inline,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from margenta.llm.corpus import text_or_empty
from margenta.llm.expressions import range_array, let, expand_struct
from margenta.operators.joins import null_safe_join, look_up
from margenta.sources.scratch import materialize, materialize_with_count

_QUOTE_MARKS = r"(?md)^[ \t]*>[ \t>]*"
# Matches attribution lines such as "On Monday, Ada wrote:" in English, French, German or Spanish.
_ATTRIBUTION = r"(?i)\b(wrote|writes|a écrit|schrieb[^:]{0,80}|escribió) ?:\s*$"
_SENTENCE_BREAK = r"[.!?\n](?:(?<!\n)\s|[ \t]*\n)"

# A message is keyed by its thread id and a struct of its turn and content hash.
_MESSAGE_KEYS = ["conv_id", "message"]


def split_quoted_passages(text: Column) -> Column:
    """Split text into an array of ``(level, body)``, grouping consecutive lines by ``>`` depth.

    Level 0 is unquoted text. Attribution lines that introduce a deeper quotation are dropped.
    """

    def parse_line(line: Column, body: Column) -> Column:
        prefix = left(line, octet_length(line) - octet_length(body))
        level = length(prefix) - length(replace(prefix, lit(">")))
        return struct(level.alias("level"), body.alias("body"))

    def group_lines(lines: Column) -> Column:
        def get_level(index: Column) -> Column:
            return coalesce(get(lines, index)["level"], lit(-1))

        def build_passage(start: Column, end: Column) -> Column:
            next_is_deeper = get_level(end) > get_level(start)
            has_attribution = next_is_deeper & lines[end - 1]["body"].rlike(
                _ATTRIBUTION
            )
            passage_lines = F.slice(
                lines, start + 1, end - start - has_attribution.cast("int")
            )
            return struct(
                get_level(start).alias("level"),
                concat_ws("\n", passage_lines["body"]).alias("body"),
            )

        def split_at_boundaries(boundaries: Column) -> Column:
            return transform(
                range_array(size(boundaries) - 1),
                lambda i: build_passage(boundaries[i], boundaries[i + 1]),
            )

        indices = range_array(size(lines) + 1)
        return let(
            F.filter(indices, lambda i: get_level(i) != get_level(i - 1)),
            split_at_boundaries,
        )

    text = replace(text, lit("\r\n"), lit("\n"))
    stripped_text = regexp_replace(text, _QUOTE_MARKS, "")
    return let(
        zip_with(split(text, "\n"), split(stripped_text, "\n"), parse_line), group_lines
    )


def _hash_sentences(passage: Column, min_length: int) -> Column:
    """Return ``(level, hash, length)`` per sentence, ignoring case, whitespace and punctuation."""
    normalised = transform(
        split(lower(passage["body"]), _SENTENCE_BREAK),
        lambda sentence: regexp_replace(
            replace(sentence, lit(" ")), r"[^\p{L}\p{N}]+", ""
        ),
    )
    return transform(
        F.filter(normalised, lambda sentence: length(sentence) >= min_length),
        lambda sentence: struct(
            passage["level"].alias("level"),
            xxhash64(sentence).alias("hash"),
            length(sentence).alias("length"),
        ),
    )


def _parse_messages(messages: DataFrame, min_length: int) -> DataFrame:
    def extract_fields(passages: Column) -> Column:
        unquoted_text = concat_ws(
            "\n", F.filter(passages, lambda passage: passage["level"] == 0)["body"]
        )
        sentences = transform(
            passages, lambda passage: _hash_sentences(passage, min_length)
        )
        return struct(
            btrim(unquoted_text, lit("\n")).alias("text"),
            array_max(passages["level"]).alias("quote_depth"),
            flatten(sentences).alias("sentences"),
        )

    turn = col("turn").cast("long")
    role = col("role").cast("string")
    message_key = struct(
        turn.alias("turn"), xxhash64(role, text_or_empty()).alias("content")
    )
    parsed = expand_struct(let(split_quoted_passages(text_or_empty()), extract_fields))
    return messages.select("conv_id", message_key.alias("message"), role, parsed)


def _find_parent_messages(parsed: DataFrame) -> DataFrame:
    """Return ``(conv_id, message, parent)`` for each message that quotes an earlier one."""
    sentences = parsed.filter("message.turn IS NOT NULL").select(
        *_MESSAGE_KEYS, inline("sentences")
    )
    first_occurrences = materialize(
        sentences.filter("level = 0")
        .groupBy("conv_id", "hash")
        .agg(F.min("message").alias("parent"))
    )
    return materialize(
        look_up(
            sentences.filter("level > 0"),
            first_occurrences,
            ["conv_id", "hash"],
            "inner",
        )
        .filter("parent.turn < message.turn")
        .groupBy(*_MESSAGE_KEYS, "parent", "level")
        .agg(F.sum("length").alias("quoted"))
        .groupBy(*_MESSAGE_KEYS)
        .agg(expr("max(struct(-level, quoted, parent)).parent AS parent"))
    )


def _build_reply_chains(parents: DataFrame) -> DataFrame:
    """Return ``(conv_id, message, head, position)`` for the first reply to each message.

    Uses pointer jumping to find each chain's head, so a chain of length ``n`` takes about log2(n)
    joins. No two unresolved messages point to the same ancestor.
    """
    first_replies = parents.groupBy("conv_id", col("parent").alias("head")).agg(
        F.min("message").alias("message"), lit(1).cast("long").alias("position")
    )
    chains, n_unresolved = materialize_with_count(
        first_replies.withColumn("moving", lit(True))
    )
    while n_unresolved:
        next_hops = chains.selectExpr(
            "conv_id", "message AS head", "struct(head, position, moving) AS next"
        )
        chains = chains.filter("NOT moving").unionByName(
            null_safe_join(
                chains.filter("moving"), next_hops, ["conv_id", "head"], "left"
            ).selectExpr(
                *_MESSAGE_KEYS,
                "coalesce(next.head, head) AS head",
                "position + coalesce(next.position, 0) AS position",
                "coalesce(next.moving, false) AS moving",
            )
        )
        chains, n_unresolved = materialize_with_count(chains, "moving")
    return chains.drop("moving")


def link_quotations(messages: DataFrame, min_length: int = 4) -> DataFrame:
    """Assign each ``(conv_id, turn, role, text)`` message to a conversation and strip quoted text.

    Returns ``(conv_id, head, position, turn, parent_turn, role, text, quote_depth)``. A message's
    parent is the earlier message in its ``conv_id`` that it quotes at the shallowest level, with
    ties broken by most quoted text, then recency. Sentences with fewer than ``min_length``
    alphanumeric characters are not matched. The first reply continues its parent's conversation at
    the next ``position``. Any other message is the ``head`` of a new conversation.

    Null texts are treated as empty, and long texts are not truncated. Rows with a null ``conv_id``
    form one thread; messages with a null turn are never linked. Exact duplicates are dropped.
    Distinct messages may share a turn but cannot then reply to each other. Empty input yields no
    rows, and other columns are ignored.
    """
    parsed = materialize(_parse_messages(messages, min_length))
    parents = _find_parent_messages(parsed)
    reply_links = null_safe_join(
        parents, _build_reply_chains(parents), _MESSAGE_KEYS, "left"
    )
    return null_safe_join(
        parsed.drop("sentences").distinct(), reply_links, _MESSAGE_KEYS, "left"
    ).selectExpr(
        "conv_id",
        "coalesce(head, message) AS head",
        "coalesce(position, 0) AS position",
        "message.turn",
        "parent.turn AS parent_turn",
        "role",
        "text",
        "quote_depth",
    )


def format_chats(linked_messages: DataFrame, max_messages: int = 64) -> DataFrame:
    """Format ``link_quotations`` output as one row per conversation, or per ``part`` of a long one.

    ``turns`` lists the messages in reply order, and ``replies_to`` is the first one's parent turn.
    ``chat`` renders each message as ``<|role|>``, its text and ``<|end|>`` on separate lines.
    A null role is rendered as ``unknown``.
    """
    message = struct("position", "turn", "parent_turn", "role", "text")
    formatted_messages = transform(
        "messages",
        lambda msg: format_string(
            "<|%s|>\n%s\n<|end|>", coalesce(msg["role"], lit("unknown")), msg["text"]
        ),
    )
    return (
        linked_messages.groupBy(
            "conv_id", "head", expr(f"position div {max_messages} AS part")
        )
        .agg(sort_array(collect_list(message)).alias("messages"))
        .select(
            "conv_id",
            col("head.turn").alias("first_turn"),
            "part",
            col("messages")[0]["parent_turn"].alias("replies_to"),
            col("messages.turn").alias("turns"),
            concat_ws("\n", formatted_messages).alias("chat"),
        )
    )
