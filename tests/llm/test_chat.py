"""Test chat snapshot deduplication against an all-pairs reference. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest

from exemptlake.llm import queries
from exemptlake.llm.chat import ChatTemplate, format_chats
from tests.support import get_physical_plan, read_input_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute_force(rows):
    chats = defaultdict(list)
    for conv_id, _, role, text in sorted(set(rows)):
        chats[conv_id].append((role, text))
    expected = []
    for conv_id, turns in chats.items():
        duplicate_ids = [other_id for other_id in chats if chats[other_id] == turns]
        is_strict_prefix = any(
            chat != turns and chat[: len(turns)] == turns for chat in chats.values()
        )
        if conv_id == min(duplicate_ids) and not is_strict_prefix:
            rendered = "".join(
                f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
            )
            trained_texts = [
                f"{text}<|im_end|>\n" for role, text in turns if role == "assistant"
            ]
            expected.append(
                (conv_id, len(duplicate_ids), len(turns), rendered, trained_texts)
            )
    return expected


def collect_with_trained_texts(df):
    return sorted(
        (
            r.conv_id,
            r.copies,
            r.n_turns,
            r.text,
            [r.text[start:end] for start, end in r.trained_spans],
        )
        for r in df.collect()
    )


@pytest.mark.parametrize("long_chats_are_split", [False, True])
def test_drops_prefixes_and_duplicates_but_keeps_branches(
    spark, request, long_chats_are_split
):
    if long_chats_are_split:
        request.getfixturevalue("split_small_groups")
    rng = random.Random(0)
    chats = [rng.choices(["yes", "no 🙂"], k=rng.randint(1, 6)) for _ in range(100)]
    chats += [["again"] * length for length in (39, 40, 40)]
    rows = [
        (conv_id, conv_id + 3 * turn, ("user", "assistant")[turn % 2], text)
        for conv_id, texts in enumerate(chats)
        for turn, text in enumerate(texts)
    ]
    rows += [rows[0]] * 100
    assert collect_with_trained_texts(
        format_chats(spark.createDataFrame(rows, TURN_SCHEMA))
    ) == brute_force(rows)


def test_sample_matches_brute_force_without_python_udfs(spark, sample):
    result_df = queries.formatted_chats(spark, sample)
    rows = [tuple(row.values()) for row in read_input_rows(sample, "conversations")]
    assert collect_with_trained_texts(result_df) == brute_force(rows)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_handles_edge_cases_and_splits_chats_into_parts(spark):
    long_text = "z" * 1_000_000
    rows = [
        (1, None, "bot", "last"),
        (1, 5, None, None),
        (1, -2, "user", long_text),
        (2, 0, "user", long_text),
        (None, 0, "user", "lost"),
        *(
            (conv_id, 0, "user", text)
            for conv_id, texts in ((3, "ab"), (4, "ba"))
            for text in texts
        ),
    ]
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA).selectExpr(
        "*", "0 position", "0 part", "0 end"
    )
    result_df = format_chats(
        turns_df, ChatTemplate("[", "]", ";", ["bot"]), turns_per_part=2
    )
    *parts, tied_chat = collect_with_trained_texts(result_df)
    assert parts == [
        (1, 1, 1, "[bot]last;", ["last;"]),
        (1, 1, 2, f"[user]{long_text};[unknown];", []),
    ]
    assert tied_chat[:3] == (3, 2, 2) and tied_chat[3] in (
        "[user]a;[user]b;",
        "[user]b;[user]a;",
    )


def test_empty_input_returns_no_rows(spark):
    assert format_chats(spark.createDataFrame([], TURN_SCHEMA)).count() == 0
