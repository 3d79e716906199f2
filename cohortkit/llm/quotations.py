"""Turning threads that quote each other, as in mail and forums, into chats in reply order.

Only built-in functions are used. Conversations are counted first. The short ones are shuffled once,
and all later steps reuse that partitioning. A long one is never gathered in one task: its passages
are joined by their hashes across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    first,
    flatten,
    format_string,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    ltrim,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from cohortkit.llm.columns import deduplicate_by_key, whole_text
from cohortkit.llm.reply_order import order_long_threads, order_short_threads
from cohortkit.operators.joins import lookup_join
from cohortkit.runtime import staged

CHAT_TEMPLATE = "<|%s|>\n%s<|end|>\n"
UNKNOWN_ROLE = "unknown"
MIN_QUOTED_CHARS = 10
PART_MESSAGES = 512

_QUOTE_PREFIX = r"^[ \t>]*>"
_ATTRIBUTION = r"\n[^\n]* wrote:[ \t]*(?=\n\n?[ \t]*>)"
_CODE_FENCE = r"\n(?=```)"
_SORT_COLUMNS = ("lacks_turn", "turn", "digest")


def link_replies(
    messages: DataFrame,
    min_quoted_chars: int = MIN_QUOTED_CHARS,
    part_messages: int = PART_MESSAGES,
) -> DataFrame:
    """Find which message each one answers from what it quotes, and strip the quotes.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. A line
    that starts with ">" is quoted, once for each mark, unless it lies in a code fence. Quoted lines
    and sentences are compared without case, punctuation or spacing, and each is traced to the first
    message of the conversation that said it. The result has one row per message, with:

    - ``text``: what the message itself says, without quotes and their "... wrote:" lines.
    - ``quotes``: for each quote ``depth``, the earlier ``turn`` that most of it comes from, if that
      is at least ``min_quoted_chars``. A tie goes to the later turn.
    - ``reply_to``: the turn in the shallowest of those, or null.
    - ``place``: from 1 in the conversation. Every message is followed by its replies and theirs,
      and otherwise they go by turn.

    A null text is empty. Identical rows are one message. Different messages with the same turn all
    stay, in the order of a hash. A null turn comes last and is never linked, and the null
    ``conv_id`` is a conversation like any other. An empty table gives an empty result.
    ``part_messages`` is the most rows that count as a short conversation, and never changes the result.
    """
    return reduce(
        DataFrame.union,
        _link_by_conversation_size(messages, min_quoted_chars, part_messages),
    )


def build_chats(
    messages: DataFrame,
    template: str = CHAT_TEMPLATE,
    min_quoted_chars: int = MIN_QUOTED_CHARS,
    part_messages: int = PART_MESSAGES,
) -> DataFrame:
    """``link_replies`` and then ``format_chats``, with one shuffle of the short conversations for both."""
    linked = _link_by_conversation_size(messages, min_quoted_chars, part_messages)
    return reduce(
        DataFrame.union,
        (format_chats(share, template, part_messages) for share in linked),
    )


def format_chats(
    linked: DataFrame, template: str = CHAT_TEMPLATE, part_messages: int = PART_MESSAGES
) -> DataFrame:
    """The result of ``link_replies`` as one row per conversation: its ``messages`` in order, and its ``chat``.

    ``chat`` puts each role and text into ``template``, with "unknown" for a null role. A conversation
    of more than ``part_messages`` goes on in further rows, numbered from 0 in ``part``.
    """
    message = struct("place", "turn", "role", "text", "reply_to", "quotes")
    parts = linked.groupBy(
        "conv_id", expr(f"(place - 1) DIV {part_messages}").alias("part")
    )
    parts = parts.agg(
        count("*").alias("n_messages"),
        sort_array(collect_list(message)).alias("messages"),
    )

    def rendered(message: Column) -> Column:
        return format_string(
            template, coalesce(message.role, lit(UNKNOWN_ROLE)), message.text
        )

    return parts.withColumn("chat", array_join(transform("messages", rendered), ""))


def _link_by_conversation_size(
    messages: DataFrame, min_quoted_chars: int, part_messages: int
) -> Iterator[DataFrame]:
    """The linked messages of the short conversations, and those of the long ones if there are any."""
    messages = messages.select(
        "conv_id", "turn", "role", whole_text("text").alias("text")
    )
    long_ones = staged(
        messages.groupBy("conv_id")
        .count()
        .filter(col("count") > part_messages)
        .drop("count")
    )
    if not long_ones.isEmpty():
        yield _link_long_conversations(
            lookup_join(messages, long_ones, "conv_id", "semi", null_matches=True),
            min_quoted_chars,
        )
        messages = lookup_join(
            messages, long_ones, "conv_id", "anti", null_matches=True
        )
    yield _link_short_conversations(messages, min_quoted_chars)


def _link_short_conversations(messages: DataFrame, min_quoted_chars: int) -> DataFrame:
    """Passages meet their originals in a window over their hash. One more row per message carries its ``own`` words."""
    parsed = _parse_messages(messages.repartition("conv_id").distinct()).withColumn(
        "node", xxhash64("turn", "digest")
    )
    keys = ["conv_id", "turn", "digest", "node"]
    entries = array_append(_hash_passages(col("lines"), col("conv_id")), lit(None))
    own = when(
        isnull("entry"), struct("role", _unquoted_text(col("lines")).alias("text"))
    )
    passages = parsed.withColumn("entry", explode(entries)).select(
        *keys, "entry.*", own.alias("own")
    )

    said = expr("IF(depth = 0 AND turn IS NOT NULL, struct(turn, digest, node), NULL)")
    traced = passages.withColumn(
        "source", F.min(said).over(Window.partitionBy("conv_id", "passage"))
    )
    traced = traced.filter("own IS NOT NULL OR (depth > 0 AND source.turn < turn)")
    nodes = _with_parent(
        _resolve_quoted_messages(traced, keys, min_quoted_chars, carried=["own"])
    )
    return _select_linked_messages(
        order_short_threads(nodes, "conv_id", _SORT_COLUMNS).select("*", "own.*")
    )


def _link_long_conversations(messages: DataFrame, min_quoted_chars: int) -> DataFrame:
    """Hashes are joined and ordered without the texts, which come back at the end."""
    parsed = _parse_messages(messages).withColumn(
        "message", struct("conv_id", "turn", "digest")
    )
    hashed = parsed.select(
        "message", _hash_passages(col("lines"), col("conv_id")).alias("passages")
    )
    hashed = staged(hashed.withColumn("node", monotonically_increasing_id()))

    passages = hashed.filter("message.turn IS NOT NULL").select(
        "node", "message.*", inline("passages")
    )
    said = struct("conv_id", "turn", "digest", "node")
    first_said = staged(
        passages.filter("depth = 0").groupBy("passage").agg(F.min(said).alias("source"))
    )
    traced = lookup_join(passages.filter("depth > 0"), first_said, "passage", "inner")
    traced = traced.filter("source.conv_id <=> conv_id AND source.turn < turn")

    nodes = hashed.groupBy("message").agg(F.min("node").alias("node"))
    nodes = staged(
        nodes.join(
            _resolve_quoted_messages(traced, ["node"], min_quoted_chars), "node", "left"
        )
    )
    places = order_long_threads(
        _with_parent(nodes.select("node", "quotes", "message.*")),
        "conv_id",
        _SORT_COLUMNS,
    )
    own = parsed.select("message", "role", _unquoted_text(col("lines")).alias("text"))
    linked = deduplicate_by_key(own, "message").join(
        nodes.join(places, "node").hint("merge"), "message"
    )
    return _select_linked_messages(linked.select("*", "message.*"))


def _parse_messages(messages: DataFrame) -> DataFrame:
    return messages.withColumns(
        {"digest": xxhash64("role", "text"), "lines": _parse_lines(col("text"))}
    ).drop("text")


def _with_parent(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr(
        "*", "get(quotes, 0).original AS parent", "turn IS NULL AS lacks_turn"
    )


def _select_linked_messages(placed: DataFrame) -> DataFrame:
    return placed.selectExpr(
        "conv_id",
        "place",
        "turn",
        "role",
        "text",
        "get(quotes, 0).turn AS reply_to",
        "transform(coalesce(quotes, array()), quote -> struct(quote.depth AS depth, quote.turn AS turn)) AS quotes",
    )


def _parse_lines(text: Column) -> Column:
    """Each line's quote ``depth`` and its ``body`` after the marks."""

    def of_stretch(stretch: Column, number: Column) -> Column:
        def parsed(line: Column) -> Column:
            marks = regexp_extract(line, _QUOTE_PREFIX, 0)
            body = substring(line, length(marks) + 1, length(line))
            quoted = struct(
                regexp_count(marks, lit(">")).alias("depth"), body.alias("body")
            )
            own = struct(lit(0).alias("depth"), line.alias("body"))
            return when(
                (number % 2 == 0) & ltrim(line, lit(" \t")).startswith(">"), quoted
            ).otherwise(own)

        return transform(split(stretch, "\n"), parsed)

    text = concat(lit("\n"), replace(text, lit("\r\n"), lit("\n")))
    plain = when(
        text.contains(" wrote:"), regexp_replace(text, _ATTRIBUTION, "")
    ).otherwise(text)
    # Every second stretch lies inside a code fence.
    return flatten(transform(split(plain, _CODE_FENCE), of_stretch))


def _unquoted_text(lines: Column) -> Column:
    return btrim(
        array_join(F.filter(lines, lambda line: line.depth == 0)["body"], "\n"),
        lit("\n"),
    )


def _normalize_text(text: Column) -> Column:
    """Only letters in lower case, digits and line breaks, with a full stop where a sentence or paragraph ends."""
    unspaced = replace(lower(text), lit(" "))
    return regexp_replace(
        regexp_replace(unspaced, r"[!?。]|\n(?=\n)", "."), r"[^\p{L}\p{N}.\n]+", ""
    )


def _hash_passages(lines: Column, conversation: Column) -> Column:
    """The distinct normalised lines and sentences at each ``depth``, as a hash in ``passage`` and ``n_chars``."""

    def lines_and_sentences(normal: Column) -> Column:
        return concat(
            split(replace(normal, lit(".")), "\n"),
            split(replace(normal, lit("\n")), r"\."),
        )

    def at_depth(depth: Column) -> Column:
        body = array_join(
            transform(
                lines, lambda line: when(line.depth == depth, line.body).otherwise("")
            ),
            "\n",
        )
        passages = transform(array(_normalize_text(body)), lines_and_sentences)[0]
        return transform(
            array_except(passages, array(lit(""))),
            lambda passage: struct(
                depth.alias("depth"),
                xxhash64(conversation, passage).alias("passage"),
                length(passage).alias("n_chars"),
            ),
        )

    return flatten(transform(array_distinct(lines["depth"]), at_depth))


def _resolve_quoted_messages(
    traced: DataFrame,
    keys: Sequence[str],
    min_quoted_chars: int,
    carried: Sequence[str] = (),
) -> DataFrame:
    """For the message that ``keys`` name, ``quotes``: the ``turn`` and ``original`` node by rising ``depth``.

    Each ``carried`` column is filled in one of the message's rows, and keeps that value.
    """
    kept = [first(name, ignorenulls=True).alias(name) for name in carried]
    votes = traced.groupBy(*keys, "depth", "source").agg(
        F.sum("n_chars").alias("n_chars"), *kept
    )
    candidate = when(col("n_chars") >= min_quoted_chars, struct("n_chars", "source"))
    winners = votes.groupBy(*keys, "depth").agg(
        F.max(candidate)["source"].alias("source"), *kept
    )
    quote = when(
        isnotnull("source"),
        expr("struct(depth, source.turn AS turn, source.node AS original)"),
    )
    return winners.groupBy(*keys).agg(
        sort_array(collect_list(quote)).alias("quotes"), *kept
    )
