import random
from collections import Counter

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_column, collect_rows, sample_dir
from voltfare.llm import jobs, quality_rules


def test_statistics_match_reference_counts(spark):
    rng = random.Random(5)
    parts = ["a", "b", "é😀", "#", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(1, 40_000)]
        + ["".join(rng.choices(parts, k=n)) for n in range(150)]
    )
    rows = collect_rows(
        quality_rules.evaluate_quality(
            with_conflicting_columns(make_documents(spark, texts))
        ),
        "doc_id",
    )
    for row, text in zip(rows, texts, strict=True):
        assert brute_force.base_statistics(text).items() <= row.items()
        words = brute_force.split_words(text)
        assert row["n_letters"] == sum(map(str.isalpha, text or "")) + (
            text or ""
        ).count("́")
        assert row["n_capitals"] == sum(map(str.isupper, text or ""))
        assert row["n_letterless_words"] == sum(
            not any(map(str.isalpha, word)) for word in words
        )
        assert row["n_sentences"] == sum(word.endswith(".") for word in words)
        assert row["base_failed"] == (
            len(words) < 50 or 2 * row["n_repeat_words"] > len(words)
        )
        assert 0 <= row["probability"] <= 1 and not (row["base_failed"] and row["kept"])


def test_label_model_recovers_rule_accuracies_from_votes():
    rng = np.random.default_rng(6)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.55, 0.97])
    accuracy_on_bad = np.array([0.9, 0.6, 0.8, 0.5, 0.3])
    is_good = rng.random((50_000, 1)) < 0.8
    is_correct = rng.random((50_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((50_000, 5)) < 0.8)
    model = quality_rules.fit_label_model(Counter(map(tuple, votes.tolist())), 5)
    assert model.good_share == pytest.approx(0.8, abs=0.02)
    assert model.on_good + model.on_bad == pytest.approx(
        [*accuracy_on_good, *accuracy_on_bad], abs=0.03
    )


def test_probabilities_and_decisions_match_reference_implementation(spark):
    # Several kinds of low-quality documents are synthesized by corrupting clean text.
    transforms = [
        str,
        str,
        str,
        str.upper,
        lambda text: text.replace(" ", " | ", 30),
        lambda t: t * 3,
    ]
    texts = [transforms[n % 6](generate_text(n, 30 + n)) for n in range(120)]
    rows = collect_rows(quality_rules.evaluate_quality(make_documents(spark, texts)))
    expected = brute_force.good_probabilities([row["votes"] for row in rows])
    assert [row["probability"] for row in rows] == pytest.approx(expected, abs=1e-5)
    expected_kept = [
        probability >= 0.5 and not row["base_failed"]
        for row, probability in zip(rows, expected)
    ]
    assert [row["kept"] for row in rows] == expected_kept and min(expected) < 0.5 < max(
        expected
    )


def test_filter_ignores_noisy_rule_and_rejects_when_rules_agree(spark):
    noisy_rule = quality_rules.Rule("coin", "word_chars % 2", (0, 0), (0, 0))
    policy = quality_rules.QualityPolicy((*quality_rules.RULES, noisy_rule))
    with_heading = (
        f"{generate_text(0, 12)}\n{generate_text(1, 48)}\n{generate_text(0, 12)}"
    )
    clean = [with_heading, *(generate_text(n) for n in range(1, 200))]
    # Low-quality documents are synthesized by corrupting clean text.
    corrupted = [
        generate_text(n).replace(" ", filler)
        for n in range(15)
        for filler in (" | ", "### ")
    ]
    texts = clean + clean[:2] + corrupted + [None]
    ids = [*range(200), 0, None, *range(30), None]
    input_df = with_conflicting_columns(make_documents(spark, texts, ids))
    filtered_df = quality_rules.filter_by_quality(input_df, policy)
    assert filtered_df.schema == input_df.schema
    assert sorted(collect_column(filtered_df, "text")) == sorted(clean + clean[:2])


@pytest.mark.parametrize("size", [0, 1, 60])
def test_filter_retains_all_rows_of_clean_corpus(spark, size):
    texts = [
        generate_text(n, 50 + 40 * n, ("en", "de", "fr")[n % 3]) for n in range(size)
    ]
    assert quality_rules.filter_by_quality(make_documents(spark, texts)).count() == size


def test_sample_data_decisions_agree_with_unseen_labels(spark):
    labels = {row["doc_id"]: row["quality"] for row in sample_rows("labels", "sf0.01")}
    rows = collect_rows(jobs.quality_verdicts(spark, sample_dir("sf0.01")), "doc_id")
    for row, document in zip(rows, sample_rows("documents", "sf0.01"), strict=True):
        assert brute_force.base_statistics(document["text"]).items() <= row.items()
    eval_rows = [
        row for row in rows if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert np.mean([row["kept"] == labels[row["doc_id"]] for row in eval_rows]) > 0.98
