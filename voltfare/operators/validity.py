"""Validity intervals (SCD Type 2) and point-in-time joins.

Spark has no as-of join for large tables: an equi-join with a range condition compares every row
of a key with every version of that key. Here a time bucket is added to the join key. Each version
is replicated to the buckets it overlaps, so a row is compared only with versions in its own bucket.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltfare.functions.calendar import to_micros
from voltfare.runtime import materialize

WEEK = timedelta(weeks=1)

_BUCKET_COL = "_bucket"
_UNBOUNDED_BUCKET = 1 << 62


def add_valid_to(
    versions: DataFrame,
    keys: Sequence[str],
    bucket_size: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Add ``valid_to``: the next ``valid_from`` of the same key, or null for its latest version.

    Keys must be non-null and ``valid_from`` unique per key; a null ``valid_from`` is unbounded.
    Versions are sorted per time bucket, so a frequently updated key cannot overload one task.
    """
    bucket_keys = [*keys, _BUCKET_COL]
    bucketed_df = materialize(
        versions.withColumn(
            _BUCKET_COL, _time_bucket("valid_from", bucket_size, -_UNBOUNDED_BUCKET)
        )
    )
    bucket_starts_df = bucketed_df.groupBy(*bucket_keys).agg(
        F.min("valid_from").alias("valid_to")
    )
    next_bucket_start = F.lead("valid_to").over(
        Window.partitionBy(*keys).orderBy(_BUCKET_COL)
    )
    bucket_ends_df = bucket_starts_df.withColumn("valid_to", next_bucket_start)
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy(*bucket_keys).orderBy("valid_from")
    )
    joined_df = bucketed_df.join(bucket_ends_df.hint("merge"), bucket_keys)
    return joined_df.withColumn(
        "valid_to", F.coalesce(next_valid_from, "valid_to")
    ).drop(_BUCKET_COL)


def point_in_time_join(
    df: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bucket_size: timedelta = WEEK,
) -> DataFrame:
    """Inner-join each row to the intervals of its key that contain its ``time_col``.

    Intervals are ``[valid_from, valid_to)``; a null bound is unbounded. Rows with a null timestamp
    or no matching interval are dropped. Intervals are replicated only to buckets that have rows,
    so an outlier date adds just one bucket. The IDs of those buckets are collected to the driver:
    one per week by default.
    """
    bucketed_df = df.filter(F.isnotnull(time_col)).withColumn(
        _BUCKET_COL, _time_bucket(time_col, bucket_size, 0)
    )
    bucket_ids = [
        bucket_id
        for (bucket_id,) in bucketed_df.select(_BUCKET_COL).distinct().collect()
    ]
    bucket_bounds = {
        "_first": _time_bucket("valid_from", bucket_size, -_UNBOUNDED_BUCKET),
        "_last": _time_bucket("valid_to", bucket_size, _UNBOUNDED_BUCKET),
    }
    candidates_df = intervals.withColumns(bucket_bounds)
    candidates_df = candidates_df.withColumn(
        _BUCKET_COL, F.explode(F.lit(bucket_ids).cast("array<bigint>"))
    )
    replicated_df = candidates_df.filter(
        F.col(_BUCKET_COL).between(*map(F.col, bucket_bounds))
    ).drop(*bucket_bounds)

    has_started = F.isnull("valid_from") | (F.col("valid_from") <= F.col(time_col))
    not_expired = F.isnull("valid_to") | (F.col(time_col) < F.col("valid_to"))
    joined_df = bucketed_df.join(replicated_df.hint("merge"), [*keys, _BUCKET_COL])
    return joined_df.filter(has_started & not_expired).drop(_BUCKET_COL)


def _time_bucket(time_col: str, bucket_size: timedelta, if_null: int) -> Column:
    bucket_id = F.call_function(
        "div", to_micros(time_col), F.lit(bucket_size // timedelta.resolution)
    )
    return F.coalesce(bucket_id, F.lit(if_null))
