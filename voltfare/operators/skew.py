"""Salted join of per-key aggregates back to rows with skewed keys.

Spark's built-in skew handling uses compressed sizes, so it misses skew from many identical rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltfare.runtime import materialize

ROWS_PER_SALT = 10_000
MAX_SALTS = 4096

# Only this many of the most frequent keys are salted, which bounds the broadcast size. Any other
# key has less than a ten-thousandth of the rows and is joined without salting.
SALTED_KEYS = 10_000


def skew_left_join(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Left-join ``aggregates`` (one row per key), salting hot keys to spread them across tasks.

    Args:
        rows: Left side of the join. Rows with a null key match nothing.
        aggregates: Columns to add for each key. Materialized eagerly because it is used twice.
        keys: Join key columns.
        size: Column of ``aggregates`` with each key's row count in ``rows``.
    """
    num_salts = F.least(F.ceil(F.col(size) / ROWS_PER_SALT), F.lit(MAX_SALTS)).cast(
        "int"
    )
    right_df = materialize(
        aggregates.dropna(subset=list(keys)).withColumn("_salts", num_salts)
    )
    hot_keys_df = (
        right_df.filter("_salts > 1").orderBy(F.desc(size), *keys).limit(SALTED_KEYS)
    )
    replicated_df = right_df.withColumn(
        "_salt", F.explode(F.expr("sequence(0, _salts - 1)"))
    ).drop("_salts")

    # Salt by partition ID: only that distinguishes identical rows, and it is stable on task retry.
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salt = F.expr(
        f"spark_partition_id() % coalesce(_salts, if({has_null_key}, {MAX_SALTS}, 1))"
    )
    left_df = rows.join(
        F.broadcast(hot_keys_df.select(*keys, "_salts")), list(keys), "left"
    )
    salted_df = left_df.withColumn("_salt", salt).drop("_salts")
    return salted_df.join(replicated_df, [*keys, "_salt"], "left").drop("_salt")
