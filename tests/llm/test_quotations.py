"""All conversations in this file are synthetic test data."""

import random
import textwrap

import pytest
from pyspark.sql.functions import lit

from cohortkit.llm.quotations import build_chats, format_chats, link_replies
from tests.llm.samples import EDGE_CASE_TEXTS, get_physical_plan, generate_prose
from tests.support import table

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"

CODE = "Try this:\n```\n>>> 1 + 1\n```"
THREAD = [
    (0, "ann", "Shall we meet on Friday? I can bring the slides."),
    (1, "bob", "Something else entirely: the printer is broken."),
    (
        2,
        "cy",
        "On Monday, Ann wrote:\r\n> SHALL we meet\r\n> on Friday?\r\n\r\nFriday suits me very well.",
    ),
    (3, "ann", "> Something else entirely: the printer is broken.\n" + CODE),
    (
        4,
        "bob",
        "Agreed.\n >> I can bring the slides.\n > Friday suits me very well\nSee you.",
    ),
    (5, "cy", "> Nobody here has ever said this.\nSo they say."),
]


def test_quotes_are_linked_and_removed_and_replies_follow_parents(spark):
    rows = [(1, *message) for message in THREAD] + [
        (2, 9, "eve", "> Shall we meet on Friday?\nWrong thread.")
    ]
    linked = link_replies(table(spark, MESSAGES_SCHEMA, rows))
    assert [row[2:] for row in linked.orderBy("conv_id", "place").collect()] == [
        (*THREAD[0], None, []),
        (2, "cy", "Friday suits me very well.", 0, [(1, 0)]),
        (4, "bob", "Agreed.\nSee you.", 2, [(1, 2), (2, 0)]),
        (*THREAD[1], None, []),
        (3, "ann", CODE, 1, [(1, 1)]),
        (5, "cy", "So they say.", None, []),
        (9, "eve", "Wrong thread.", None, []),
    ]
    chats = format_chats(linked, part_messages=4)
    actual = chats.orderBy("conv_id", "part").collect()
    assert [[message.turn for message in row.messages] for row in actual] == [
        [0, 2, 4, 1],
        [3, 5],
        [9],
    ]
    assert actual[1].chat == f"<|ann|>\n{CODE}<|end|>\n<|cy|>\nSo they say.<|end|>\n"
    assert "Python" not in get_physical_plan(chats)


def test_short_and_long_threads_match_depth_first_traversal(spark, as_if_large):
    rng = random.Random(1)
    bodies = [generate_prose(24, seed) for seed in range(300)]
    parents = [
        None,
        *[
            rng.choice([None, 0, turn - 1, turn - 1, rng.randrange(turn)])
            for turn in range(1, 300)
        ],
    ]
    texts = []
    for text, parent in zip(bodies, parents):
        quoted = [] if parent is None else texts[parent].split("\n")
        lines = [
            part
            for line in quoted
            for part in ([line] if line.startswith(">") else textwrap.wrap(line, 40))
        ]
        texts.append("\n".join([*[f"> {line}" for line in lines], text]))

    def walk(parent, length):
        return [
            turn
            for child in range(length)
            if parents[child] == parent
            for turn in [child, *walk(child, length)]
        ]

    rows = [
        (length, turn, "user", texts[turn])
        for length in (200, 300)
        for turn in range(length)
    ]
    linked = link_replies(table(spark, MESSAGES_SCHEMA, rows), part_messages=200)
    assert sorted(
        linked.select("conv_id", "place", "turn", "reply_to", "text").collect()
    ) == [
        (length, position, turn, parents[turn], bodies[turn])
        for length in (200, 300)
        for position, turn in enumerate(walk(None, length), 1)
    ]


def test_build_chats_shuffles_short_conversations_once(spark):
    messages = table(
        spark,
        MESSAGES_SCHEMA,
        [(conv_id, *message) for conv_id in (1, 2) for message in THREAD],
    )
    chats = build_chats(messages)
    assert get_physical_plan(chats).count(
        "Exchange"
    ) == 1 and "Python" not in get_physical_plan(chats)
    assert sorted(chats.collect()) == sorted(
        format_chats(link_replies(messages, part_messages=1)).collect()
    )


@pytest.mark.parametrize("part_messages", [1, 512])
def test_short_quote_stays_unlinked_with_duplicate_rows(spark, part_messages):
    rows = [(1, 0, "ann", "Yes sir")] + [(1, 1, "bob", "> Yes sir\nGood.")] * 5
    linked = link_replies(
        table(spark, MESSAGES_SCHEMA, rows), part_messages=part_messages
    )
    assert sorted(linked.select("place", "text", "reply_to").collect()) == [
        (1, "Yes sir", None),
        (2, "Good.", None),
    ]


@pytest.mark.parametrize("part_messages", [1, 512])
def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark, part_messages):
    original = "Words that are said first."
    rows = [(None, 0, None, original)] * 3
    rows += [
        (None, 1, "a", None),
        (None, 1, "b", f"> {original}"),
        (None, None, "c", f">{original}"),
    ]
    rows += [(2, turn, "user", text) for turn, text in enumerate(EDGE_CASE_TEXTS)] + [
        (3, 0, "user", ">" * 50_000)
    ]
    colliding_cols = dict.fromkeys(["message", "place", "own", "count", "node"], lit(1))
    linked = link_replies(
        table(spark, MESSAGES_SCHEMA, rows).withColumns(colliding_cols),
        part_messages=part_messages,
    )
    chats = {row.conv_id: row for row in format_chats(linked).collect()}
    assert [message[:5] for message in chats[None].messages] == [
        (1, 0, None, original, None),
        (2, 1, "b", "", 0),
        (3, 1, "a", "", None),
        (4, None, "c", "", None),
    ]
    assert chats[None].chat.startswith(f"<|unknown|>\n{original}")
    assert [message.text for message in chats[2].messages][3:] == [
        text.strip("\n") for text in EDGE_CASE_TEXTS[3:]
    ]
    assert chats[3].messages[0].text == ""


def test_empty_table_produces_no_chats(spark):
    assert format_chats(link_replies(table(spark, MESSAGES_SCHEMA, []))).collect() == []
