"""Language identification by Bayesian fusion of text and document metadata.

    P(language | row)  ~  P(text | language) * P(declared | language) * P(language | address)

The text term is a naive Bayes model over byte trigrams. The other two are estimated from the input
corpus, where each row contributes a soft vote based on its text alone. The declared term is a
confusion matrix of declared versus predicted languages. The address term is a hierarchical prior
(corpus, suffix, domain, host) with each level shrunk towards its parent, so a small host falls back
to its domain and an unseen domain to its suffix. Address counts exclude the row's own vote.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltfare.functions.columns import alias_columns
from voltfare.llm.arrays import to_bytes_and_offsets, segment_sums
from voltfare.llm.rows import filter_by_row_keys, row_key
from voltfare.llm.workers import prepare_workers, make_text_udf, iter_text_slices
from voltfare.operators.skew import skew_left_join
from voltfare.runtime import materialize

UNDETERMINED = "und"
MIN_EXAMPLES = 5
MAX_LANGUAGES = 250
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS

# Expected fraction of a text that matches no language, such as names, code and quotations.
FOREIGN_SHARE = 0.2

# Second-level labels used under country-code TLDs, as in example.co.uk.
SECOND_LEVEL_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")

_LETTER_LOOKUP = np.array(
    [ord(chr(b).lower()) if chr(b).isalpha() else 0 for b in range(128)]
    + list(range(128, 256)),
    np.uint32,
)


@dataclass(frozen=True)
class FusionConfig:
    """Settings for weighting evidence and filtering rows.

    Attributes:
        wanted: Languages to keep. Defaults to all languages in the model.
        min_confidence: Minimum posterior probability required to keep a row.
        smoothing: Pseudo-count, in rows, that each prior level assigns to its parent level.
        declared_accuracy: Prior probability that a declared language is correct.
    """

    wanted: Sequence[str] | None = None
    min_confidence: float = 0.65
    smoothing: float = 20.0
    declared_accuracy: float = 0.9


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of hashed trigrams for each language.

    The last language is :data:`UNDETERMINED`. Its trigram distribution is uniform, so it scores
    highest on text that matches no other language.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def votes(self, texts: pa.Array) -> pa.Array:
        """Return each text's normalized language likelihoods, or zeros if it has no letters."""
        buckets, offsets = _hash_trigrams(texts)
        log_likelihoods = [
            segment_sums(row.astype(float)[buckets], offsets)
            for row in self.log_probabilities
        ]
        scores = np.stack(log_likelihoods, axis=1)
        # Each byte appears in three trigrams, so divide by 3 to avoid overcounting its evidence.
        odds = np.exp((scores - scores.max(axis=1, keepdims=True)) / 3)
        probs = odds / odds.sum(axis=1, keepdims=True) * (np.diff(offsets) > 0)[:, None]
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(log_likelihoods), probs.ravel()
        )


def fit_text_model(
    labelled_df: DataFrame,
    min_examples: int = MIN_EXAMPLES,
    max_languages: int = MAX_LANGUAGES,
) -> TextModel:
    """Fit a trigram model on ``text``, labelled by a ``lang`` tag such as ``en`` or ``pt-BR``.

    Rows whose tag is null, malformed or not selected as a language are excluded from training, but
    can still be classified. If no labelled text contains letters, the model has no known languages.

    Args:
        labelled_df: Training data with ``lang`` and ``text`` columns.
        min_examples: Minimum number of texts per tag. Rarer tags are treated as label noise.
        max_languages: Caps the model size (256 kB per language). The most frequent tags are kept.
    """
    prepare_workers(labelled_df.sparkSession)
    tagged_df = labelled_df.select(
        _primary_subtag(F.col("lang")).alias("lang"), "text"
    ).dropna()
    tag_counts_df = (
        tagged_df.filter(F.col("lang") != UNDETERMINED).groupBy("lang").count()
    )
    frequent_tags_df = tag_counts_df.filter(F.col("count") >= min_examples).orderBy(
        F.desc("count"), "lang"
    )
    training_df = tagged_df.filter(
        F.col("lang").isin([row.lang for row in frequent_tags_df.take(max_languages)])
    )
    trigram_counts_df = training_df.mapInArrow(
        _count_trigrams, "lang string, bucket long, n long"
    )
    table = (
        trigram_counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )

    languages = sorted(table["lang"].unique().to_pylist())
    probs = np.zeros((len(languages), BUCKETS))
    language_indices = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    probs[language_indices, table["bucket"].to_numpy()] = table["n"].to_numpy()
    probs /= probs.sum(axis=1, keepdims=True)
    probs = (1 - FOREIGN_SHARE) * probs + FOREIGN_SHARE / BUCKETS
    probs = np.vstack([probs, np.full(BUCKETS, 1 / BUCKETS)])
    return TextModel((*languages, UNDETERMINED), np.log(probs).astype(np.float32))


def extract_visible_text(html: Column) -> Column:
    """Strip markup, scripts, styles, comments and navigation from an HTML page.

    Entities are decoded. As in a browser, an unclosed comment, script or style extends to the end
    of the page. Unclosed navigation is kept, as it cannot be distinguished from the main content.
    """

    @F.arrow_udf("string")
    def decode_entities(texts: pa.Array) -> pa.Array:
        decoded = (
            text and unescape(text).replace("\xa0", " ") for text in texts.to_pylist()
        )
        return pa.array(decoded, pa.string())

    strip_patterns = (
        r"<!--.*?(?:-->|\z)",
        r"<(script|style)(?=[\s/>]).*?(?:</\1\s*>|\z)",
        r"<(nav|footer)(?=[\s/>])(?:[^<]++|<(?!/?\2[\s/>]))*+</\2\s*>",
        r"<[a-z/!?][^<>]*>",
        r"&#\d{20,};?",
    )
    return decode_entities(
        F.regexp_replace(html, f"(?is){'|'.join(strip_patterns)}", " ")
    )


def extract_declared_language(html: Column) -> Column:
    """Extract the declared language from the ``html`` tag, falling back to a ``meta`` tag."""
    value_pattern = r"""\s*=\s*["']?\s*([a-z]+)"""
    html_pattern = rf"(?i)<html\b[^<>]*?[\s:]lang{value_pattern}"
    meta_pattern = (
        rf"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent{value_pattern}"
    )
    return F.coalesce(
        _extract_or_null(html, html_pattern), _extract_or_null(html, meta_pattern)
    )


def predict_language(
    evidence_df: DataFrame, model: TextModel, config: FusionConfig = FusionConfig()
) -> DataFrame:
    """Predict each row's language from its full text, declared language and address.

    A null or malformed declaration or address adds no evidence. A text that is null or has no
    letters is :data:`UNDETERMINED` with confidence 0 and is not kept. Ties are broken
    alphabetically. If the model has no known languages, texts with letters are not rejected. Each
    input row, including duplicates, yields one output row and one vote. Other columns are ignored.

    Args:
        evidence_df: Rows with ``key`` (any type, passed through), ``text``, ``declared`` (a
            language tag) and ``address`` (a URL, host or source name).
        model: Model returned by :func:`fit_text_model`.
        config: Smoothing and filtering settings.

    Returns:
        ``key``, ``language``, ``confidence``, ``text_language`` (from the text alone) and ``kept``.
    """
    languages = F.lit(list(model.languages))
    num_languages = len(model.languages)
    declared_tag = _primary_subtag(F.col("declared"))
    host = _extract_or_null(
        F.lower("address"), r"^\s*(?:[a-z][\w+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
    )
    feature_cols = alias_columns(
        votes=make_text_udf(evidence_df.sparkSession, model.votes, "array<double>")(
            "text"
        ),
        declared=F.pmod(
            F.array_position(languages, declared_tag) - 1, num_languages
        ).cast("int"),
        host=F.nullif(F.rtrim(host, F.lit(".")), F.lit("")),
    )
    df = materialize(evidence_df.select("key", *feature_cols))

    corpus_prior, declared_given_language = _estimate_corpus_priors(
        df, num_languages, config
    )
    df = skew_left_join(
        df, _aggregate_address_votes(df, num_languages), ["host"], "rows"
    )
    df = df.withColumn("prior", F.lit(corpus_prior.tolist()))
    for level in ("suffix", "domain", "host"):
        other_votes = F.expr(
            f"zip_with({level}_votes, votes, (seen, own) -> greatest(seen - own, 0))"
        )
        smoothed = F.zip_with(
            other_votes,
            "prior",
            lambda observed, prior: observed + config.smoothing * prior,
        )
        df = df.withColumn("prior", F.coalesce(_normalize_weights(smoothed), "prior"))

    declared_likelihood = F.get(F.lit(declared_given_language.tolist()), "declared")
    joint = F.zip_with("votes", "prior", lambda likelihood, prior: likelihood * prior)
    joint = F.zip_with(
        joint,
        F.coalesce(declared_likelihood, F.lit([1.0] * num_languages)),
        lambda a, b: a * b,
    )
    df = df.withColumn("posterior", _normalize_weights(joint))

    def argmax_language(probs_col: str) -> Column:
        best = F.element_at(
            languages, F.array_position(probs_col, F.array_max(probs_col)).cast("int")
        )
        return F.when(F.array_max("votes") > 0, best).otherwise(UNDETERMINED)

    confidence = F.coalesce(F.array_max("posterior"), F.lit(0.0))
    allowed_languages = config.wanted or model.languages[:-1] or model.languages
    prediction_cols = alias_columns(
        language=argmax_language("posterior"),
        confidence=confidence,
        text_language=argmax_language("votes"),
    )
    should_keep = F.col("language").isin(*allowed_languages) & (
        F.col("confidence") >= config.min_confidence
    )
    return df.select("key", *prediction_cols).withColumn("kept", should_keep)


def filter_by_language(
    documents: DataFrame, model: TextModel, config: FusionConfig = FusionConfig()
) -> DataFrame:
    """Return the documents that :func:`predict_language` marks as kept, unchanged.

    ``lang`` is used as a document's declared language and ``source`` as its address.
    """
    key = row_key(documents).alias("key")
    metadata_cols = alias_columns(declared=F.col("lang"), address=F.col("source"))
    evidence_df = documents.select(key, "text", *metadata_cols)
    rejected_df = (
        predict_language(evidence_df, model, config)
        .filter("NOT kept")
        .selectExpr("key AS row_key")
    )
    return filter_by_row_keys(documents, materialize(rejected_df), "anti")


def _extract_or_null(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def _primary_subtag(tag: Column) -> Column:
    return _extract_or_null(F.lower(tag), r"^\s*([a-z]+)")


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter, and per-text bucket offsets.

    Letters are A to Z (lower-cased) and all non-ASCII bytes. Anything else is a word boundary.
    """
    data, offsets = to_bytes_and_offsets(texts)
    letters = _LETTER_LOOKUP.take(data)
    prev_letters, next_letters = np.zeros((2, len(data) + 1), np.uint32)
    prev_letters[1:], next_letters[:-1] = letters << 16, letters << 8
    prev_letters[offsets] = next_letters[offsets] = 0
    letter_positions = np.flatnonzero(letters > 0)
    trigrams = (prev_letters[:-1] | letters | next_letters[1:]).take(letter_positions)
    buckets = (trigrams * np.uint32(0x9E3779B1)) >> (32 - BUCKET_BITS)
    return buckets.astype(np.intp), np.searchsorted(letter_positions, offsets)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["lang"].dictionary_encode()
        for index, label in enumerate(labels.dictionary):
            texts = batch["text"].filter(labels.indices.to_numpy() == index)
            bucket_chunks = (
                _hash_trigrams(texts[text_slice])[0]
                for text_slice in iter_text_slices(texts)
            )
            counts = sum(
                np.bincount(buckets, minlength=BUCKETS) for buckets in bucket_chunks
            )
            nonzero_buckets = np.flatnonzero(counts)
            lang = pa.repeat(label, len(nonzero_buckets))
            yield pa.record_batch(
                {"lang": lang, "bucket": nonzero_buckets, "n": counts[nonzero_buckets]}
            )


def _sum_votes(votes_col: str, num_languages: int) -> Column:
    return F.array(*(F.sum(F.col(votes_col)[index]) for index in range(num_languages)))


def _normalize_weights(weights: Column) -> Column:
    def divide_by_total(total: Column) -> Column:
        return F.transform(weights, lambda weight: F.try_divide(weight, total))

    return F.aggregate(
        weights, F.lit(0.0), lambda total, weight: total + weight, divide_by_total
    )


def _estimate_corpus_priors(
    df: DataFrame, num_languages: int, config: FusionConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate P(language) and the matrix P(declared | language), one row per declared language."""
    totals = np.ones(num_languages)
    prior_confusion = (
        config.declared_accuracy * np.eye(num_languages)
        + (1 - config.declared_accuracy) / num_languages
    )
    confusion = config.smoothing * prior_confusion
    for declared, votes in (
        df.groupBy("declared").agg(_sum_votes("votes", num_languages)).collect()
    ):
        totals += votes
        if declared is not None:
            confusion[declared] += votes
    return totals / totals.sum(), confusion / confusion.sum(axis=0)


def _aggregate_address_votes(df: DataFrame, num_languages: int) -> DataFrame:
    """Return each ``host`` with its ``rows`` count and its host, domain and suffix vote totals."""

    def aggregate_level(
        input_df: DataFrame, level: str, votes_col: str, count_col: str
    ) -> DataFrame:
        vote_totals = _sum_votes(votes_col, num_languages).alias(f"{level}_votes")
        return input_df.groupBy(level).agg(vote_totals, F.count("*").alias(count_col))

    country_suffix_pattern = rf"(?:{'|'.join(SECOND_LEVEL_LABELS)})\.[a-z]{{2}}"
    level_cols = {
        "domain": _extract_or_null(
            F.col("host"), rf"(?:^|\.)([^.]+\.(?:{country_suffix_pattern}|[a-z][^.]*))$"
        ),
        "suffix": _extract_or_null(F.col("host"), r"\.([a-z][^.]*)$"),
    }
    hosts_df = enriched_df = materialize(
        aggregate_level(df, "host", "votes", "rows").withColumns(level_cols)
    )
    for level in level_cols:
        level_votes_df = aggregate_level(hosts_df, level, "host_votes", "hosts")
        enriched_df = skew_left_join(enriched_df, level_votes_df, [level], "hosts")
        enriched_df = enriched_df.drop(level, "hosts")
    return enriched_df
