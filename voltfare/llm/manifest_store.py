"""Persist a Merkle manifest, validate a copy of the corpus against it, and upsert new deliveries.

An inclusion proof authenticates one document, but cannot detect documents that were deleted along
with their proofs. A stored manifest is therefore trusted only after its tree has been rebuilt from
its leaves. The rebuild reads no document text, and nothing in this module shuffles text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltfare.functions.columns import alias_columns
from voltfare.llm.merkle import LEAF_COLUMNS, Manifest, build_manifest_from_leaves
from voltfare.operators.skew import skew_left_join
from voltfare.sources.folder import Folder

LEAVES = "manifest_leaves"
SOURCES = "manifest_sources"


class UntrustedManifestError(ValueError):
    """Raised when the stored leaves do not hash to the expected root."""


def write(folder: Folder, manifest: Manifest) -> DataFrame:
    """Overwrite :data:`LEAVES`, then :data:`SOURCES`; return the latter with a ``root`` column."""
    folder.write(LEAVES, manifest.leaves)
    root = F.lit(manifest.root).cast("string")
    return folder.write(SOURCES, manifest.sources.withColumn("root", root))


def read_verified_leaves(folder: Folder, root: str | None = None) -> DataFrame:
    """Read the stored leaves and verify that they hash to ``root``.

    ``root`` defaults to the one stored with the manifest. That detects corruption and incomplete
    writes, but detecting tampering requires a root that was stored separately.
    """
    leaves_df = folder.spark.read.parquet(folder.path(LEAVES)).select(*LEAF_COLUMNS)
    if root is None:
        (root,) = (
            folder.spark.read.parquet(folder.path(SOURCES)).agg(F.max("root")).first()
        )
    if (computed_root := build_manifest_from_leaves(leaves_df).root) != root:
        raise UntrustedManifestError(
            f"the leaves in {folder.root} give {computed_root}, not {root}"
        )
    return leaves_df


def diff_leaves(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Compare expected and actual leaves, returning one row per ``doc_id`` in either input.

    ``n_listed`` and ``n_found`` count the id's expected and actual rows, and ``n_intact`` counts
    the matching ones. ``status`` is ``intact``, ``added`` (only extra rows), ``missing`` (only
    absent rows) or ``changed``. Duplicates are counted individually, null ids form one group, and
    other columns are ignored. Aggregating instead of joining keeps duplicates from causing skew.
    """
    combined_df = expected_df.selectExpr("doc_id", "leaf", "true AS is_listed").union(
        actual_df.selectExpr("doc_id", "leaf", "false")
    )
    leaf_aggs = alias_columns(
        n_listed=F.count_if("is_listed"), n_found=F.count_if(~F.col("is_listed"))
    )
    leaf_counts_df = combined_df.groupBy("doc_id", "leaf").agg(*leaf_aggs)
    doc_aggs = alias_columns(
        n_listed=F.sum("n_listed"),
        n_found=F.sum("n_found"),
        n_intact=F.sum(F.least("n_listed", "n_found")),
    )
    none_missing, none_added = (
        F.col("n_intact") == F.col(name) for name in ("n_listed", "n_found")
    )
    status = (
        F.when(none_missing & none_added, "intact")
        .when(none_missing, "added")
        .when(none_added, "missing")
        .otherwise("changed")
    )
    return leaf_counts_df.groupBy("doc_id").agg(*doc_aggs).withColumn("status", status)


def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert ``updates_df`` into ``existing_df`` by ``doc_id``. Null ids never match."""
    update_ids_df = updates_df.select("doc_id").distinct()
    matched_counts_df = (
        existing_df.groupBy("doc_id").count().join(update_ids_df, "doc_id")
    )
    unmatched_df = skew_left_join(
        existing_df, matched_counts_df, ["doc_id"], "count"
    ).filter(F.isnull("count"))
    return unmatched_df.drop("count").unionByName(updates_df)
