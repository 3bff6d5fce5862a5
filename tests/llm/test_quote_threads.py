"""Tests for linking replies to the messages they quote. All messages are synthetic."""

import re
from random import Random

from civicmart.llm.quote_threads import format_chats, link_replies
from civicmart.llm.tree_order import depth_first_order
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import get_executed_plan, generate_prose, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"

THREAD = [
    "Where shall we meet? I like the old mill.\nBring:\nbread\ncheese",
    "Is Monday fine?",
    "On Friday, Kim wrote:\r\n> i like the OLD\r\n> mill\r\n\r\nThe mill is shut.",
    "That is a pity.",
    "> Is Monday fine?\nYes.",
    " > > Where shall we meet? I like the old mill.\n> The mill is shut.\nSince when?",
    ">cheese\nWhich kind?",
    "> Nobody here said this.\n> Good.\nTry\n```\n>>> 1 + 1\n```",
    "Good.",
]


def test_links_replies_to_quoted_messages_and_strips_quotes(spark):
    rows = [(1, 10 * turn, "user", text) for turn, text in enumerate(THREAD)]
    other_conv_rows = [
        (2, 0, "user", "Nobody here said this."),
        (2, 1, "assistant", "> Yes.\nNo."),
    ]
    messages_df = with_conflicting_columns(
        spark.createDataFrame(rows + other_conv_rows, SCHEMA), "lines", "node", "level"
    )
    replies_df = link_replies(messages_df)
    columns = (
        "position",
        "turn",
        "reply_to",
        "depth",
        "quote_levels",
        "linked",
        "text",
    )

    assert collect_sorted_rows(replies_df.where("conv_id = 1"), *columns) == [
        (0, 0, None, 0, 0, False, THREAD[0]),
        (1, 10, 0, 1, 0, False, "Is Monday fine?"),
        (2, 40, 10, 2, 1, True, "Yes."),
        (3, 20, 0, 1, 1, True, "The mill is shut."),
        (4, 30, 20, 2, 0, False, "That is a pity."),
        (5, 50, 20, 2, 2, True, "Since when?"),
        (6, 60, 0, 1, 1, True, "Which kind?"),
        (7, 70, 60, 2, 1, False, "Try\n```\n>>> 1 + 1\n```"),
        (8, 80, 70, 3, 0, False, "Good."),
    ]
    chats_df = format_chats(replies_df, part_messages=5)
    assert collect_sorted_rows(
        chats_df, "conv_id", "part", "turns", "n_quoting", "n_linked"
    ) == [
        (1, 0, [0, 10, 40, 20, 30], 2, 2),
        (1, 1, [50, 60, 70, 80], 3, 2),
        (2, 0, [0, 1], 1, 0),
    ]
    other_chat = chats_df.where("conv_id = 2").first()
    assert other_chat.text == "<|user|>\nNobody here said this.\n<|assistant|>\nNo."
    assert not re.search("EvalPython|InArrow|InPandas", get_executed_plan(chats_df))


def test_handles_nulls_duplicates_and_long_texts(spark):
    long_text = generate_prose(1, 60_000) + " The very end."
    rows = [
        *[(None, None, None, None)] * 2,
        (None, 1, "user", ""),
        (1, 0, "user", long_text),
        *[(1, 1, "user", "Twice.")] * 2,
        (1, 1, "user", "The same turn."),
        (1, 2, "assistant", ">" * 5_000 + " The very end."),
    ]
    chat_without_id, chat_with_id = collect_sorted_rows(
        format_chats(link_replies(spark.createDataFrame(rows, SCHEMA)))
    )
    assert chat_without_id == (
        None,
        0,
        [None, 1],
        [None, None],
        0,
        0,
        "<|unknown|>\n\n<|user|>\n",
    )
    assert chat_with_id[:-1] == (1, 0, [0, 1, 1, 2], [None, 0, 1, 0], 1, 1)
    assert chat_with_id[-1].startswith(f"<|user|>\n{long_text}\n")
    assert chat_with_id[-1].endswith("<|assistant|>\n")


def test_empty_input_returns_no_chats(spark):
    assert format_chats(link_replies(spark.createDataFrame([], SCHEMA))).collect() == []


def test_depth_first_order_on_deep_wide_and_random_trees(spark):
    rng = Random(2)
    parents = [None, *range(299), None, *[300] * 199, None]
    parents += [rng.randrange(500, node) for node in range(501, 700)]
    expected = []
    for root in (0, 300, 500):
        stack = [(root, 0)]
        while stack:
            node, depth = stack.pop()
            expected.append((node, len(expected) - root, depth))
            stack += [
                (child, depth + 1)
                for child in range(699, 0, -1)
                if parents[child] == node
            ]
    nodes_df = spark.createDataFrame(enumerate(parents), "node long, parent long")
    assert collect_sorted_rows(depth_first_order(nodes_df)) == sorted(expected)
