"""Pipeline that turns raw documents into packed training sequences using ``voltfare.llm``.

Each stage takes ``(spark, docs, sf_dir)``, and its output is written to Parquet before the next
stage reads it. Every stage except the last preserves its input columns. Nulls and duplicate rows
are handled as documented by each operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltfare.llm import language, packing, quality_rules, simhash, substrings
from voltfare.llm.stages import run_stages
from voltfare.sources.folder import Folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents not confidently identified as one of the languages in the ``lang`` column."""
    return language.filter_by_language(docs, language.fit_text_model(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or voted low quality by the rules."""
    return quality_rules.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages from ``text`` and recompute ``n_chars`` for the affected rows.

    No documents are dropped. The remaining text is unique, so it is kept regardless of length,
    and a document whose text becomes empty is packed as just the end-of-text token id.
    """
    return substrings.deduplicate_substrings(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum and its packed position."""
    return packing.pack(
        packing.tokenize_and_chunk(docs).withColumn("ids_crc32", F.crc32("token_ids"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written under the stage name in ``out_dir``, which defaults to a new
    directory under ``spark.checkpoint.dir``. Passing the directory of an interrupted run resumes it
    and skips completed stages. The directory is rejected if the documents or stages have changed.
    """
    return run_stages(STAGES, sf_dir, Folder(spark, out_dir))
