import re
import tracemalloc
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_column, collect_rows, sample_dir
from voltfare.llm import attention, jobs, passages
from voltfare.llm.attention import GatedAttention, TrainingConfig
from voltfare.llm.quality_classifier import fit_classifier, score_documents
from voltfare.llm.words import WordSpans

LABELS_SCHEMA = "doc_id long, label int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(10)
    model = GatedAttention(5, TrainingConfig(hidden=4, gates=3))
    model.weights = {
        name: rng.normal(size=values.shape) for name, values in model.weights.items()
    }
    instances = rng.normal(size=(9, 5))
    bounds = np.array([0, 1, 4, 9])
    labels = np.array([1, 0, 1])

    def loss():
        scores, _ = model.predict(instances, bounds)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(instances, bounds, labels).items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = loss()
        model.weights[name] += perturbation
        assert loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_chunked_weighted_gradients_match_duplicated_bags(monkeypatch):
    rng = np.random.default_rng(11)
    model = GatedAttention(5, TrainingConfig(hidden=4, gates=3))
    model.weights = {
        name: rng.normal(size=values.shape) for name, values in model.weights.items()
    }
    instances = rng.normal(size=(12, 5))
    labels = np.array([1, 1, 0])
    duplicated = np.vstack([instances[3:], instances[:1], instances[3:]])
    expected = model.gradients(duplicated, np.array([0, 9, 10, 19]), labels[[2, 0, 2]])
    monkeypatch.setattr(attention, "CHUNK_INSTANCES", 4)
    weighted = model.gradients(
        instances, np.array([0, 1, 3, 12]), labels, np.array([2, 0, 2])
    )
    assert all(
        weighted[name] == pytest.approx(expected[name]) for name in model.weights
    )


def test_training_memory_is_bounded_for_million_word_document():
    bag_sizes = [1_000_000 // passages.PASSAGE_WORDS, *[5] * 9]
    instances = (
        np.random.default_rng(12)
        .random((sum(bag_sizes), passages.NUM_FEATURES))
        .astype("f2")
    )
    config = TrainingConfig(steps=5)
    model = GatedAttention(passages.NUM_FEATURES, config)
    tracemalloc.start()
    model.fit(instances, np.cumsum([0, *bag_sizes]), np.arange(10) % 2, config)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 16 << 20


def reference_features(text):
    data = text.encode()
    matches = list(re.finditer(rb"[^\x20\x09-\x0D]+", data))
    words = [match.group() for match in matches]
    hashes = WordSpans(pa.array([text])).hashes.tolist()
    trigram_counts = Counter(brute_force.word_ngrams(words, 3))
    class_by_byte = {
        byte: n
        for n, byte_class in enumerate(passages.BYTE_CLASSES, 1)
        for byte in byte_class
    }
    class_bigrams = [
        8 * class_by_byte.get(a, 0) + class_by_byte.get(b, 0)
        for a, b in pairwise(b"\n" + data)
    ]

    def normalized_histogram(values, num_bins):
        return [values.count(value) / max(len(values), 1) for value in range(num_bins)]

    num_passages = max(-(-len(words) // 64), 1)
    word_bounds = [len(words) * i // num_passages for i in range(num_passages + 1)]
    byte_bounds = [
        0,
        *(matches[bound].start() for bound in word_bounds[1:-1]),
        len(data),
    ]
    for (start, end), byte_span in zip(pairwise(word_bounds), pairwise(byte_bounds)):
        is_repeated = [
            trigram_counts[tuple(words[pos : pos + 3])] > 1 for pos in range(start, end)
        ]
        features = [
            *normalized_histogram(class_bigrams[slice(*byte_span)], 64),
            *normalized_histogram(
                [min(len(word), 12) - 1 for word in words[start:end]], 12
            ),
            *normalized_histogram([value % 64 for value in hashes[start:end]], 64),
            len(set(words[start:end])) / max(end - start, 1),
            normalized_histogram(is_repeated, 2)[1],
            (end - start) / 64,
        ]
        yield [feature**0.5 for feature in features]


def test_features_and_scores_match_reference_implementation(spark):
    rng = np.random.default_rng(13)
    model = GatedAttention(passages.NUM_FEATURES, TrainingConfig(6, 4))
    model.weights = {
        name: rng.normal(0, 0.5, values.shape) for name, values in model.weights.items()
    }
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(3, 200, "fr"),
        f"{generate_text(4, 70)} ## {generate_text(4, 30)}",
    ]
    for text, row in zip(
        texts,
        collect_rows(score_documents(make_documents(spark, texts), model), "doc_id"),
    ):
        bag = list(reference_features(text or ""))
        assert passages.encode_passages(pa.array([text or ""]))[0] == pytest.approx(
            np.array(bag)
        )
        score, weights = brute_force.gated_attention_score(model.weights, bag)
        assert [row["score"], *row["attention"]] == pytest.approx(
            [score, *weights], abs=1e-6
        )


def test_passage_encoding_is_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(1, 64),
        generate_text(1, 65),
        "",
    ]
    features, bounds = passages.encode_passages(pa.array(texts))
    unbatched = [passages.encode_passages(pa.array([text]))[0] for text in texts]
    assert (
        np.array_equal(features, np.vstack(unbatched))
        and 0 <= features.min() <= features.max() <= 1
    )
    word_counts = (len(brute_force.split_words(text)) for text in texts)
    assert np.diff(bounds).tolist() == [
        max(-(-count // 64), 1) for count in word_counts
    ]


def test_attention_locates_corrupted_passage_from_document_labels(spark):
    def make_text(doc_id):
        # Even-numbered synthetic documents have one corrupted passage out of ten.
        parts = [generate_text(10 * doc_id + position, 64) for position in range(10)]
        if doc_id % 2 == 0:
            parts[doc_id // 2 % 10] = parts[doc_id // 2 % 10].replace(" ", "$$ ")
        return "\n".join(parts)

    corpus_df = make_documents(spark, [make_text(doc_id) for doc_id in range(200)])
    model = fit_classifier(
        corpus_df, make_df(spark, LABELS_SCHEMA, ((n, n % 2) for n in range(140)))
    )
    for row in collect_rows(score_documents(corpus_df.filter("doc_id >= 140"), model)):
        assert round(row["score"]) == row["doc_id"] % 2
        assert (
            row["doc_id"] % 2 or np.argmax(row["attention"]) == row["doc_id"] // 2 % 10
        )


def test_scores_every_document_with_edge_case_rows_and_labels(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        generate_text(2),
        generate_text(2),
        generate_text(2),
    ]
    input_df = with_conflicting_columns(
        make_documents(spark, texts, [*range(11), 10, None])
    )
    labels = [(0, 0), (8, 0), (8, 0), (9, 1), (10, 1), (3, 0), (3, 1)]
    labels += [(4, None), (None, 1), (99, 1)]
    model = fit_classifier(
        input_df,
        make_df(spark, LABELS_SCHEMA, labels),
        training=TrainingConfig(steps=30),
    )
    rows = collect_rows(score_documents(input_df, model), "doc_id")
    scores = [row["score"] for row in rows]
    assert len(scores) == 13 and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[8] < scores[10] == scores[11] == scores[12]
    assert [sum(row["attention"]) for row in rows] == pytest.approx([1] * 13)


@pytest.mark.parametrize("texts", [[], ["unlabelled"]])
def test_scores_are_neutral_without_labels(spark, texts):
    input_df = make_documents(spark, texts)
    model = fit_classifier(input_df, make_df(spark, LABELS_SCHEMA, []))
    assert collect_column(score_documents(input_df, model), "score") == [0.5] * len(
        texts
    )


@pytest.mark.parametrize(("bounds", "bags"), [((7, 1000), 7), ((30, 21), 10)])
def test_training_sample_respects_size_limits(spark, monkeypatch, bounds, bags):
    captured_args = []
    monkeypatch.setattr(
        GatedAttention, "fit", lambda _, *args: captured_args.extend(args[::2])
    )
    labels_df = make_df(spark, LABELS_SCHEMA, ((n, 1) for n in range(500)))
    fit_classifier(
        make_documents(spark, [generate_text(n) for n in range(40)]), labels_df, *bounds
    )
    assert list(map(len, captured_args)) == [2 * bags, bags]


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    def is_held_out(row):
        return zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0

    rows = collect_rows(jobs.quality_scores(spark, sample_dir("sf0.01")), "doc_id")
    scale_factor = "sf0.01"
    assert all(row["held_out"] == is_held_out(row) for row in rows)
    labels = {
        row["doc_id"]: row["quality"] for row in sample_rows("labels", scale_factor)
    }
    held_out_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in held_out_rows])
        > 0.97
    )

    true_labels = sample_rows("labels", scale_factor)
    flipped_labels = [
        row | {"quality": row["quality"] ^ is_held_out(row)} for row in true_labels
    ]
    documents = pa.Table.from_pylist(
        sample_rows("documents", scale_factor)[::-1]
    ).select(["doc_id", "text"])
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(documents, tmp_path / "documents.parquet")
    rerun_scores = collect_column(
        jobs.quality_scores(spark, str(tmp_path)), "score", "doc_id"
    )
    assert rerun_scores == pytest.approx([row["score"] for row in rows], abs=1e-8)
