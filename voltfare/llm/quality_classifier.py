"""Document quality scoring with attention-based multiple-instance learning.

Labels apply to whole documents, not to individual passages. Each document is a bag of passages, and
the model learns which ones to attend to, so a few bad passages can determine a long text's score.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltfare.llm.arrays import binary_array, to_bytes_and_offsets
from voltfare.llm.attention import GatedAttention, TrainingConfig
from voltfare.llm.passages import NUM_FEATURES, encode_passages
from voltfare.llm.rows import with_struct_fields
from voltfare.llm.workers import make_text_udf
from voltfare.models.validation import sample
from voltfare.runtime import materialize

MAX_DOCUMENTS = 10_000
MAX_PASSAGES = 250_000
_PASSAGE_DTYPE = np.dtype(("<f2", NUM_FEATURES))


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_passages: int = MAX_PASSAGES,
    training: TrainingConfig = TrainingConfig(),
) -> GatedAttention:
    """Train the classifier on a bounded random sample of labelled documents, without truncation.

    Spark samples and encodes the documents, then the optimizer runs on the driver. Labels with a
    null id or a value outside [0, 1] are skipped, and multiple labels for one id are averaged. If
    documents share an id, only one text is used. Without labelled documents, every score is 0.5.

    Args:
        documents: ``doc_id`` and ``text``.
        labels: ``doc_id`` and ``label``, where 1 means good.
        max_documents: The maximum number of documents to sample.
        max_passages: Limits the sample's memory use, at about 300 bytes per passage. The sample
            ends before the first document that would exceed the limit.
        training: Network and optimizer settings.
    """

    def serialize_passages(texts: pa.Array) -> pa.Array:
        features, offsets = encode_passages(texts)
        return binary_array(features.astype("<f2").ravel(), offsets * NUM_FEATURES)

    valid_labels = labels.filter("label BETWEEN 0 AND 1")
    labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    labels = materialize(
        labels.join(documents.select("doc_id").distinct(), "doc_id", "semi")
    )
    sampled_labels = sample(labels, ["doc_id"], max_documents, training.seed)
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    bag_udf = make_text_udf(documents.sparkSession, serialize_passages, "binary")
    bags = texts.withColumn("bag", bag_udf("text"))
    bags = bags.groupBy(F.xxhash64("doc_id").alias("draw"), "label").agg(
        F.max("bag").alias("bag")
    )
    bags = materialize(
        bags.filter(F.length("bag") <= max_passages * _PASSAGE_DTYPE.itemsize)
    )

    model = GatedAttention(NUM_FEATURES, training)
    sizes = (
        bags.select("draw", F.length("bag").alias("bytes")).toArrow().sort_by("draw")
    )
    within_budget = (
        np.cumsum(sizes["bytes"].to_numpy()) <= max_passages * _PASSAGE_DTYPE.itemsize
    )
    if within_budget.any():
        cutoff_hash = sizes["draw"].to_numpy()[within_budget][-1].item()
        examples = bags.filter(F.col("draw") <= cutoff_hash).toArrow().sort_by("draw")
        data, offsets = to_bytes_and_offsets(examples["bag"].combine_chunks())
        passages = np.frombuffer(data, _PASSAGE_DTYPE)
        offsets //= _PASSAGE_DTYPE.itemsize
        model.fit(passages, offsets, examples["label"].to_numpy(), training)
    return model


def score_documents(documents: DataFrame, model: GatedAttention) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``attention``, the weight of each passage in the full text.

    The score depends only on ``text``, so identical texts get identical scores. A null text is
    treated as empty, which is a single empty passage. All rows and columns are preserved, except
    that existing ``score`` and ``attention`` columns are overwritten.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        passages, offsets = encode_passages(texts)
        scores, attention = model.predict(passages, offsets)
        weights = pa.ListArray.from_arrays(offsets, attention)
        return pa.StructArray.from_arrays(
            [scores.round(9), weights], ["score", "attention"]
        )

    score_udf = make_text_udf(
        documents.sparkSession, score_batch, "score double, attention array<double>"
    )
    return with_struct_fields(documents, score_udf("text"))
