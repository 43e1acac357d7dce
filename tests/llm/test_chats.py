"""All chat turns in these tests are synthetic."""

import random
import re
from collections import Counter

from farelake.llm import queries
from farelake.llm.chats import format_chats
from tests.llm.support import stored_rows, table, add_conflicting_columns
from tests.support import get_physical_plan, values


def make_turns_df(spark, rows):
    return table(spark, "conv_id long, turn long, role string, text string", rows)


def format_chat_ml(*messages):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def reference_dedupe_chats(rows):
    chats = {}
    for conv_id, _, role, text in sorted(rows):
        chats[conv_id] = (*chats.get(conv_id, ()), (role, text))
    prefixes = {chat[:n] for chat in chats.values() for n in range(len(chat))}
    first_id_by_chat = {chat: conv_id for conv_id, chat in reversed(chats.items())}
    chat_counts = Counter(chat for chat in chats.values() if chat not in prefixes)
    return sorted(
        (first_id_by_chat[chat], n, format_chat_ml(*chat))
        for chat, n in chat_counts.items()
    )


def test_deduplicates_snapshots_across_segments_regardless_of_turn_numbers(spark):
    rng, rows = random.Random(2), []
    for conv_id in range(150):
        turn_numbers = sorted(rng.sample(range(-2, 12), rng.randint(1, 7)))
        for position, turn in enumerate(turn_numbers):
            rows.append(
                (conv_id, turn, ("user", "assistant")[position % 2], rng.choice("aaab"))
            )
    rows += [
        (conv_id, n, "user", "again") for conv_id in (200, 201) for n in range(conv_id)
    ]
    chat_texts = {}
    for row in sorted(
        format_chats(make_turns_df(spark, rows), segment_turns=3).collect()
    ):
        chat_texts[row.conv_id, row.n_copies] = (
            chat_texts.get((row.conv_id, row.n_copies), "") + row.text
        )
    assert [(*key, text) for key, text in chat_texts.items()] == reference_dedupe_chats(
        rows
    )


def test_segment_size_is_bounded_with_duplicate_or_null_turn_numbers(spark):
    turn_numbers = [None] * 300 + [2] * 600 + [*range(-20, 45)]
    rows = [
        (conv_id, turn, "user", f"turn {n}")
        for conv_id in (1, 2)
        for n, turn in enumerate(turn_numbers)
    ][1:]
    rows += [(3, -n, "user", f"before {n}") for n in range(500)]
    rows += [
        (4, turn, role, text)
        for conv_id, turn, role, text in rows
        if conv_id == 2 and (turn or 0) < 30
    ]
    turns_df = make_turns_df(spark, rows)
    full_texts = dict(values(format_chats(turns_df), "conv_id", "text"))
    segments = sorted(format_chats(turns_df, segment_turns=20).collect())
    assert {segment.conv_id for segment in segments} == full_texts.keys() == {1, 2, 3}
    assert max(segment.n_turns for segment in segments) <= 40
    for conv_id, text in full_texts.items():
        assert (
            "".join(segment.text for segment in segments if segment.conv_id == conv_id)
            == text
        )


def test_formats_edge_cases_and_limits_loss_spans_to_assistant_turns(spark):
    long_reply = "word " * 200_000
    rows = [
        (1, 0, "user", "Hi 😀"),
        (1, 1, "assistant", "Hello"),
        (1, 1, "assistant", "Hello"),
    ]
    rows += [
        (1, 2, None, None),
        (1, 3, "assistant", long_reply),
        (1, None, "system", ""),
    ]
    rows += [(None, 0, "user", "Lost"), (2, 0, "user", "tie"), (2, 0, "user", "TIE")]
    rows += [(3, 0, "user", "TIE"), (3, 0, "user", "tie"), (4, 0, "usert", "ie")]
    chats_df = format_chats(add_conflicting_columns(make_turns_df(spark, rows)))
    first, tied, other = sorted(chats_df.collect())
    leading_turns = (
        ("system", ""),
        ("user", "Hi 😀"),
        ("assistant", "Hello"),
        ("unknown", ""),
    )
    assert (first.n_turns, first.text) == (
        5,
        format_chat_ml(*leading_turns, ("assistant", long_reply)),
    )
    loss_texts = [first.text[start:end] for start, end in first.loss_spans]
    assert loss_texts == ["Hello<|im_end|>\n", f"{long_reply}<|im_end|>\n"]
    assert (tied.conv_id, tied.n_copies, tied.n_turns, tied.loss_spans) == (2, 2, 2, [])
    assert other.conv_id == 4
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(chats_df))


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_turns_df(spark, [])).count() == 0


def test_query_matches_reference_implementation(spark, data_dir):
    rows = stored_rows(data_dir, "conversations", "conv_id", "turn", "role", "text")
    actual = values(
        queries.formatted_chats(spark, data_dir), "conv_id", "n_copies", "text"
    )
    assert actual == reference_dedupe_chats(rows)
