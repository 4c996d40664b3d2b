"""Tests for chat formatting. All conversations defined here are synthetic."""

import random
import re
import time

from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, run_sql, sample_dir
from voltfare.llm import chat, jobs, jobs_sql

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_formatted(formatted_df, *order_by):
    parsed_columns = {
        "turns": chat.parse_turns(F.col("formatted")),
        "masked": chat.extract_masked_text(F.col("formatted"), F.col("loss_spans")),
    }
    return collect_rows(formatted_df.withColumns(parsed_columns), *order_by)


def texts_of(row):
    return [turn["text"] for turn in row["turns"]]


def test_top_branches_match_exhaustive_search(spark):
    rng, messages, expected = random.Random(1), [], []
    for conv_id, size in enumerate([1, 2, 9, 40, 70]):
        parents = {
            n: rng.randrange(max(n - 4, 0), n) if n else None for n in range(size)
        }
        scores = {n: float(rng.randint(0, 2)) for n in parents}
        messages += [
            (conv_id, n, parents[n], "user", str(n), scores[n]) for n in parents
        ]
        paths = [[leaf] for leaf in parents if leaf not in parents.values()]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected += [
            (conv_id, rank, list(map(str, path)))
            for rank, path in enumerate(paths[:3], 1)
        ]

    formatted_df = chat.format_reply_trees(
        make_df(spark, MESSAGES_SCHEMA, messages), branches=3
    )
    assert not re.search(
        "Python|Arrow|Cartesian", formatted_df._jdf.queryExecution().toString()
    )
    rows = parse_formatted(formatted_df, "conv_id", "branch")
    assert [(row["conv_id"], row["branch"], texts_of(row)) for row in rows] == expected


def test_oversized_tree_is_not_collected_in_full(spark, monkeypatch):
    monkeypatch.setattr(chat, "GATHERED_ROWS", 100)
    large_tree = [
        (None, n, 0 if n else None, "user", str(n), float(n)) for n in range(1000)
    ]
    messages_df = make_df(
        spark,
        MESSAGES_SCHEMA,
        large_tree + large_tree[:1] * 500 + [(1, 0, None, "user", "small", 0.0)],
    )
    captured_dfs = []
    original_contents = chat._contents

    def spy_contents(*args):
        captured_dfs.append(original_contents(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(chat, "_contents", spy_contents)
    rows = parse_formatted(chat.format_reply_trees(messages_df), "conv_id")
    assert list(map(texts_of, rows)) == [["small"], ["0", "999"]]
    assert captured_dfs[0].count() == 3


def test_malformed_trees_produce_well_defined_paths(spark):
    messages = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "worse version", 1.0),
        (1, 2, 1, "assistant", "better version", 2.0),
        (1, 2, 1, "assistant", "better version", 2.0),
        (2, 1, 2, "user", "in a cycle", 9.0),
        (2, 2, 1, "user", "in a cycle", 9.0),
        (2, 3, 2, "user", "below a cycle", 9.0),
        (2, 4, 4, "user", "its own parent", 9.0),
        (2, None, None, None, None, float("nan")),
        (None, 1, None, "user", "no", 0.0),
        (None, 2, 1, "user", "conversation", 0.0),
    ]
    formatted_df = chat.format_reply_trees(
        with_conflicting_columns(make_df(spark, MESSAGES_SCHEMA, messages)), branches=5
    )
    assert [
        (row["score"], texts_of(row))
        for row in parse_formatted(formatted_df, "conv_id")
    ] == [
        (1.0, ["orphan", "better version"]),
        (0.0, [""]),
        (0.0, ["no", "conversation"]),
    ]


def test_roles_and_texts_round_trip_and_loss_mask_covers_only_assistant_turns(spark):
    rng = random.Random(2)
    fragments = [
        "<turn>",
        "</turn>\n",
        "<says>",
        "<",
        "\\",
        "/turn>",
        "says>",
        "\n",
        "😀",
        "$1",
    ]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(fragments, k=8)) for _ in range(200)]
    turns = [
        (conv_id, turn, role, text)
        for conv_id, text in enumerate(texts)
        for turn, role in [
            (0, text),
            (1, "assistant"),
            (1, "assistant"),
            (None, "user"),
        ]
    ]
    rows = parse_formatted(
        chat.format_turns(
            with_conflicting_columns(make_df(spark, TURNS_SCHEMA, turns))
        ),
        "conv_id",
    )
    for row, text in zip(rows, (text or "" for text in texts), strict=True):
        roles = [text, "assistant", "assistant", "user"]
        assert row["turns"] == [{"role": role, "text": text} for role in roles]
        assert row["masked"] == 2 * text
        assert [
            row["formatted"].count(marker) for marker in ("<turn>", "<says>", "</turn>")
        ] == [4] * 3


def test_empty_input_produces_no_conversations(spark):
    assert chat.format_turns(make_df(spark, TURNS_SCHEMA, [])).isEmpty()


def test_sample_conversations_round_trip(spark):
    data_dir = sample_dir("sf0.001")
    digests_df = jobs.conversation_digests(
        jobs.read_table(spark, data_dir, "conversations")
    )
    expected = run_sql(jobs_sql.CONVERSATION_DIGESTS, data_dir)
    assert_same_rows(digests_df.drop("formatted_chars"), expected)


def test_long_conversation_is_parsed_in_linear_time(spark):
    # A leading byte-order mark must be preserved as ordinary text.
    texts = [f"\ufeff{i} é😀 <says> " + "and so on " * 20 for i in range(50_000)]
    turns = [(1, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(texts)]
    digests_df = jobs.conversation_digests(make_df(spark, TURNS_SCHEMA, turns))
    start_time = time.monotonic()
    (row,) = collect_rows(digests_df)
    assert time.monotonic() - start_time < 150
    assert row["loss_sha256"] == brute_force.digest("".join(texts[1::2]))
    assert row["turns_sha256"] == brute_force.digest(
        "".join(f"{role}\n{text}\n" for *_, role, text in turns)
    )
