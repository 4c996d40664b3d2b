import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    collect_rows,
    run_sql,
    sample_dir,
)
from voltfare.llm import jobs, jobs_sql, substrings
from voltfare.llm.substrings import (
    SubstringDedupConfig,
    SketchShape,
    remove_repeated_spans,
)


@pytest.mark.parametrize(
    "settings",
    [
        SubstringDedupConfig(window=6, block_bytes=2000),
        SubstringDedupConfig(
            window=6, block_bytes=2000, depth=1, cells_per_window=0.001
        ),
        SubstringDedupConfig(window=1, depth=3),
    ],
    ids=["many blocks", "saturated sketch", "single words"],
)
def test_removes_exactly_the_repeated_windows(spark, settings):
    rng = random.Random(7)
    # The long words differ only in a byte that the sketch's fast hash skips, so they collide.
    parts = ["a ", "b\n", "c \t", "é  ", "12345678x12345678 ", "12345678y12345678 "]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)
    ]
    rows = collect_rows(
        remove_repeated_spans(make_documents(spark, texts), settings), "doc_id"
    )
    expected = brute_force.repeated_word_positions(texts, settings.window)
    for row, text, removed in zip(rows, texts, expected, strict=True):
        words = brute_force.split_words(text)
        spans = [
            range(span["start"], span["start"] + span["length"])
            for span in row["removed_spans"]
        ]
        assert [pos for span in spans for pos in span] == sorted(removed)
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        retained_words = [word for pos, word in enumerate(words) if pos not in removed]
        assert brute_force.split_words(row["text"]) == retained_words and (
            removed or row["text"] == text
        )


def test_preserves_whitespace_in_retained_text(spark):
    texts = ["x y z first", " Top.\n\nx\ty  z\nEnd. ", "last\nx y z\n", " x y z "]
    deduped_df = remove_repeated_spans(
        make_documents(spark, texts), SubstringDedupConfig(window=3)
    )
    assert collect_column(deduped_df, "text", "doc_id") == [
        "first",
        " Top.\n\nEnd. ",
        "last",
        "",
    ]


def test_ignores_doc_ids_and_preserves_other_columns(spark):
    long_text = generate_text(1, 200_000)
    passage = generate_text(2, 35)
    texts = [passage, passage, f"{long_text} {passage}", generate_text(2, 34)]
    input_df = with_conflicting_columns(make_documents(spark, texts, [1, 1, 2, None]))
    rows = collect_rows(
        remove_repeated_spans(input_df, SubstringDedupConfig(block_bytes=100_000)),
        "doc_id",
    )
    assert [(row["text"], row["n_removed"]) for row in rows] == [
        *[("", 35)] * 2,
        (long_text, 35),
        (texts[3], 0),
    ]
    assert {(row["others"], row["block"], str(row["a.b `c`"])) for row in rows} == {
        ("extra", "extra", "[('k', [1])]")
    }


@pytest.mark.parametrize("texts", [[], ["too short for a window"]])
def test_corpus_without_full_windows_is_unchanged(spark, texts):
    assert (
        collect_column(
            remove_repeated_spans(make_documents(spark, texts).select("text")), "text"
        )
        == texts
    )


def test_merged_sketches_have_no_false_negatives_and_few_false_positives():
    hashes = np.random.default_rng(8).integers(0, 2**64, 20_000, dtype=np.uint64)
    blocks = [hashes[:10_000], hashes[9_000:], hashes[:1].repeat(1000)]
    sketch = SketchShape(depth=2, shards=4, width=20_000)
    reports_by_shard = defaultdict(list)
    for block in blocks:
        for shard, report in sketch.reports(sketch.cells(block)):
            reports_by_shard[shard].append(report)
    cell_flags = np.concatenate(
        [sketch.merge(reports_by_shard[shard])[0] for shard in range(4)]
    )

    cells = sketch.cells(blocks[0])
    counts = Counter(np.concatenate(blocks).tolist())
    is_candidate = np.isin(cells, np.unique(cells)[cell_flags]).all(axis=0)
    is_repeated = np.array([counts[value] > 1 for value in blocks[0].tolist()])
    assert is_candidate[is_repeated].all() and is_candidate[~is_repeated].mean() < 0.07


def test_distinguishes_digests_with_same_first_half():
    block_digests = [
        np.array(halves, "<u8").tobytes()
        for halves in ([5, 1, 5, 2], [5, 2, 5, 3], [5, 1])
    ]
    duplicate_flags = substrings._flag_cross_block_duplicates(block_digests)
    assert [flags.tolist() for flags in duplicate_flags] == [
        [True, True],
        [True, False],
        [True],
    ]


def test_sample_data_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    expected = run_sql(jobs_sql.REPEATED_PASSAGES, data_dir)
    assert_same_rows(jobs.repeated_passages(spark, data_dir), expected)
