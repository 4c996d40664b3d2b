"""Quality filtering by weak supervision, using only built-in DataFrame functions.

Each rule votes that a text is good or bad, or abstains. No labels are required: each rule's
accuracy on good and on bad texts is estimated from the agreement between rules, using
expectation-maximisation (Dawid and Skene, 1979). Texts are then filtered on their posterior
probability of being good, so a single unreliable rule cannot reject a text.

Fitting needs only the number of texts per vote pattern. Spark aggregates these counts over the
whole corpus, and there are at most ``3 ** len(rules)`` patterns regardless of its size.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltfare.llm.rows import filter_by_row_keys, row_key
from voltfare.llm.text_statistics import text_statistics
from voltfare.runtime import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12
MAX_EM_ITERATIONS = 500

# Prior accuracy of each rule on good and bad texts, weighted by this pseudocount per class.
PRIOR_ACCURACY_ON_GOOD = 0.95
PRIOR_ACCURACY_ON_BAD = 0.4
PRIOR_PSEUDOCOUNT = 10


@dataclass(frozen=True)
class Rule:
    """A labelling function based on ``measure``, a SQL expression over the text statistics.

    It votes good within the ``good`` range and bad outside the ``tolerated`` range. It abstains
    between the two, or when the measure is null.
    """

    name: str
    measure: str
    good: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self) -> Column:
        """Return a column that evaluates to :data:`GOOD`, :data:`BAD` or :data:`ABSTAIN`."""
        value = F.expr(self.measure)
        vote = F.when(value.between(*self.good), GOOD).when(
            ~value.between(*self.tolerated), BAD
        )
        return vote.otherwise(ABSTAIN)


RULES = (
    Rule("word_length", "try_divide(word_chars, n_words)", (3.5, 7), (3, 10)),
    Rule("symbols", "try_divide(n_symbols, n_words)", (0, 0.02), (0, 0.1)),
    Rule("letters", "try_divide(n_letters, word_chars)", (0.9, 1), (0.75, 1)),
    Rule(
        "letterless_words",
        "try_divide(n_letterless_words, n_words)",
        (0, 0.05),
        (0, 0.2),
    ),
    Rule("capitals", "try_divide(n_capitals, n_letters)", (0, 0.1), (0, 0.3)),
    Rule("sentence_length", "n_words / greatest(n_sentences, 1)", (5, 40), (2, 80)),
    Rule(
        "vocabulary",
        "try_divide(n_distinct_words, sqrt(n_words))",
        (5, math.inf),
        (3, math.inf),
    ),
    Rule(
        "repeated_lines",
        "if(n_lines > 4, n_dup_lines / n_lines, NULL)",
        (0, 0.1),
        (0, 0.3),
    ),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", (0, 0.1), (0, 0.5)),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Rules and thresholds for the quality filter.

    Attributes:
        rules: The rules that vote on each text.
        min_probability: The minimum posterior probability of being good.
        min_words, max_repeat_percent: Hard limits. Shorter or more repetitive texts are rejected
            regardless of the votes.
    """

    rules: Sequence[Rule] = RULES
    min_probability: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good texts and each rule's per-class accuracy, excluding abstentions."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def log_odds(self) -> tuple[float, list[dict[int, float]]]:
        """Return the prior log odds of a good text and the weight of each rule's votes.

        A rule that performs worse than chance gets zero weight instead of being inverted.
        """
        weights = [
            {
                GOOD: max(math.log(good / (1 - bad)), 0.0),
                BAD: min(math.log((1 - good) / bad), 0.0),
            }
            for good, bad in zip(self.on_good, self.on_bad)
        ]
        return math.log(self.good_share / (1 - self.good_share)), weights

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good, given its array of votes."""
        logit, weights = self.log_odds()
        for index, weight in enumerate(weights):
            logit += F.lit([weight[BAD], 0.0, weight[GOOD]])[votes[index] - BAD]
        return 1 / (1 + F.exp(-F.lit(logit)))


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], num_rules: int
) -> LabelModel:
    """Fit the label model by expectation-maximisation on the number of texts per vote pattern."""
    model = LabelModel(
        0.5, (PRIOR_ACCURACY_ON_GOOD,) * num_rules, (PRIOR_ACCURACY_ON_BAD,) * num_rules
    )

    def estimate_accuracies(
        counts: Mapping[tuple[int, ...], float], label: int, prior: float
    ) -> tuple:
        return tuple(
            (
                sum(n for votes, n in counts.items() if votes[rule] == label)
                + PRIOR_PSEUDOCOUNT * prior
            )
            / (
                sum(n for votes, n in counts.items() if votes[rule] != ABSTAIN)
                + PRIOR_PSEUDOCOUNT
            )
            for rule in range(num_rules)
        )

    for _ in range(MAX_EM_ITERATIONS):
        prior, weights = model.log_odds()
        good_counts, bad_counts = {}, {}
        for votes, count in sorted(pattern_counts.items()):
            evidence = sum(weight.get(vote, 0) for weight, vote in zip(weights, votes))
            odds = math.exp(prior + evidence)
            good_counts[votes], bad_counts[votes] = count * odds / (1 + odds), count / (
                1 + odds
            )
        previous = model
        model = LabelModel(
            (sum(good_counts.values()) + 1) / (sum(pattern_counts.values()) + 2),
            estimate_accuracies(good_counts, GOOD, PRIOR_ACCURACY_ON_GOOD),
            estimate_accuracies(bad_counts, BAD, PRIOR_ACCURACY_ON_BAD),
        )
        if (
            math.dist(
                *((m.good_share, *m.on_good, *m.on_bad) for m in (previous, model))
            )
            < 1e-7
        ):
            break
    return model


def evaluate_quality(
    documents: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Compute statistics on each full text, apply the rules and weight votes by estimated accuracy.

    A null text is treated as empty, so it has no words and fails the hard limits. Each input row
    produces one output row, including duplicates and null ids, and identical texts get identical
    results. The probability threshold is inclusive. Other columns do not affect the decision.

    Args:
        documents: ``doc_id`` and ``text``.
        policy: The rules and thresholds.

    Returns:
        ``doc_id``, ``row_key``, the :func:`text_statistics`, ``votes`` in the order of the rules,
        ``probability``, ``base_failed`` and ``kept``.
    """
    if len(policy.rules) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules can vote")
    stats_df = documents.select(
        row_key(documents), text_statistics(F.col("text")).alias("counts")
    )
    votes_df = materialize(stats_df).select("row_key.doc_id", "row_key", "counts.*")
    votes_df = votes_df.withColumn(
        "votes", F.array(*(rule.vote() for rule in policy.rules))
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in votes_df.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(policy.rules))

    word_count = F.col("n_words")
    too_repetitive = (
        100 * F.col("n_repeat_words") > policy.max_repeat_percent * word_count
    )
    quality_columns = {
        "probability": model.probability(F.col("votes")),
        "base_failed": (word_count < policy.min_words) | too_repetitive,
    }
    passes_filter = ~F.col("base_failed") & (
        F.col("probability") >= policy.min_probability
    )
    return votes_df.withColumns(quality_columns).withColumn("kept", passes_filter)


def filter_by_quality(
    documents: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality`, unchanged."""
    return filter_by_row_keys(
        documents, evaluate_quality(documents, policy).filter("NOT kept"), "anti"
    )
