"""Tests for quote-based conversation threading. All chat turns are synthetic."""

from random import Random

import pytest

from lendloom.llm import documents
from lendloom.llm.quotations import format_threads, link_replies
from lendloom.operators.reshape import create_local_frame
from tests.llm.corpora import generate_text, with_colliding_columns
from tests.support import assert_rows

THREAD = [
    "Where do we meet? I would like the old harbour.",
    "Which day suits you all?",
    "On Monday, Ann wrote:\n> i would LIKE the\n> old harbour\n\nToo windy there.",
    "> Which day suits you all?\r\nFriday.",
    "> > I would like the old harbour.\n> Too windy there.\nBring a coat.",
    "> something nobody said\n>> Which day suits you all?\nNot Friday.",
    "> Later words.\n```\n>>> Friday.\n```\nIt runs.",
    "Later words.",
]


def messages(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_colliding_columns(create_local_frame(spark, rows, schema))


def test_threads_replies_under_quoted_message_and_strips_quotes(spark):
    rows = [(1, turn, "user", text) for turn, text in enumerate(THREAD)]
    rows += [
        (2, 0, "system", "Hello."),
        (2, 1, None, "> Too windy there.\nWho said that?"),
    ]
    first_thread, second_thread = (
        format_threads(messages(spark, rows[::-1])).orderBy("conv_id").collect()
    )
    assert [
        (msg.number, msg.reply_to, msg.quotes_parent, msg.text)
        for msg in first_thread.messages
    ] == [
        (1, None, False, THREAD[0]),
        (2, 1, False, THREAD[1]),
        (4, 2, True, "Friday."),
        (6, 2, True, "Not Friday."),
        (7, 6, False, "```\n>>> Friday.\n```\nIt runs."),
        (8, 7, False, "Later words."),
        (3, 1, True, "Too windy there."),
        (5, 3, True, "Bring a coat."),
    ]
    assert (
        first_thread.n_messages,
        first_thread.n_quote_links,
        second_thread.n_quote_links,
    ) == (8, 4, 0)
    assert second_thread.text == "<|system|>\nHello.\n<|unknown|>\nWho said that?"


def test_shared_lines_count_towards_every_candidate_parent(spark):
    # Synthetic threads: a shared footer, a parent that is neither first nor last, and random lines.
    footer = "this message is meant only for its addressee"
    rng = Random(0)
    lines = ["a", "b", "cc", "dd", "eee", "fffff"]
    threads = [
        [
            ([], ["hello", footer]),
            ([], ["yes", footer]),
            ([], [footer]),
            (["yes", footer], []),
        ],
        [*(([], list(body)) for body in ("a", "b", "ab", "a", "b")), (["a", "b"], [])],
        [(rng.sample(lines, i % 5), rng.sample(lines, i % 3 + 1)) for i in range(100)],
    ]
    rows, expected = [], []
    for conv_id, thread in enumerate(threads):
        for turn, (quoted_lines, body_lines) in enumerate(thread):
            rows.append(
                (
                    conv_id,
                    turn,
                    "user",
                    "\n\n".join([*(f"> {x}" for x in quoted_lines), *body_lines]),
                )
            )
            scores = [
                sum(map(len, set(quoted_lines) & set(prior_lines)))
                for _, prior_lines in thread[:turn]
            ]
            _, parent = max(zip(scores, range(1, turn + 1)), default=(0, None))
            expected.append((conv_id, turn, parent))
    assert (0, 3, 2) in expected and (1, 5, 3) in expected
    assert_rows(
        link_replies(messages(spark, rows)).select("conv_id", "turn", "reply_to"),
        expected,
    )


def test_splitting_long_conversation_preserves_reply_links(spark, as_if_large):
    rows = [
        (1, turn, "user", f"> line {turn // 2}\nline {turn}\nThanks!")
        for turn in range(300)
    ]
    parts = format_threads(messages(spark, rows), part_chars=5000).collect()
    assert len(parts) > 5 and max(part.n_messages for part in parts) <= 50
    links = sorted((msg.turn, msg.reply_to) for part in parts for msg in part.messages)
    assert links == [(0, None), *((turn, turn // 2 + 1) for turn in range(1, 300))]


@pytest.mark.parametrize("broadcast_rows", [0, 1000], ids=["joined", "broadcast"])
def test_texts_match_reply_links_for_duplicated_and_repartitioned_rows(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_ROWS", broadcast_rows)
    rows = [(1, turn, "user", f"> line {turn // 3}\nline {turn}") for turn in range(40)]
    linked_df = link_replies(messages(spark, rows * 3).repartition(5), part_chars=1000)
    assert_rows(
        linked_df.select("number", "reply_to", "text"),
        [
            (turn + 1, turn // 3 + 1 if turn else None, f"line {turn}")
            for turn in range(40)
        ],
    )


def test_handles_edge_case_messages(spark):
    long_text = "\n".join(generate_text(i, 10) for i in range(10_000))
    rows = [
        *[(1, 0, "user", long_text)] * 2,
        (1, 1, "user", None),
        (1, None, None, f"> {generate_text(9_999, 10)}"),
        (None, 5, "user", "tie"),
        (None, 5, "assistant", "tie"),
    ]
    assert_rows(
        link_replies(messages(spark, rows)).select(
            "conv_id", "number", "reply_to", "text"
        ),
        [
            (1, 1, None, long_text),
            (1, 2, 1, ""),
            (1, 3, 1, ""),
            (None, 1, None, "tie"),
            (None, 2, 1, "tie"),
        ],
    )
    assert format_threads(messages(spark, [])).collect() == []
