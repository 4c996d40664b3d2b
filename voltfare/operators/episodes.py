"""Split the panel into consecutive episodes with equal row counts.

Numbering every row would require a global sort, but only the last row of each episode is needed.
Row counts per timestamp identify the timestamps at which episodes end, and only the rows at those
few timestamps are ranked. Every other row is assigned by comparing its key with the boundaries.
"""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltfare.functions.calendar import timestamp_ntz_literal
from voltfare.operators.ordering import number_rows, sum_before
from voltfare.operators.panel import PANEL_KEY
from voltfare.runtime import create_small_df


class EpisodeEnd(NamedTuple):
    """The sort key of an episode's last row."""

    episode: int
    moment: datetime
    grid_id: int
    timestamp_idx: int


def _timestamp_nulls_last() -> Column:
    """Return ``timestamp`` with nulls replaced by ``datetime.max`` so that they sort last."""
    return F.coalesce("timestamp", timestamp_ntz_literal(datetime.max))


def episode_ends(
    panel: DataFrame, num_episodes: int, row_counts: DataFrame | None = None
) -> list[EpisodeEnd]:
    """Return each episode's end boundary, or an empty list if there are fewer rows than episodes.

    Args:
        panel: Panel rows, which are counted in order of time, district and slot.
        num_episodes: Number of episodes.
        row_counts: Optional ``timestamp`` and ``rows`` counts that sum to the panel's row count.
            Pass them if they are cheaper to obtain than by counting the panel.
    """
    if num_episodes < 1:
        raise ValueError("there must be at least one episode")
    keys_df = panel.select(_timestamp_nulls_last().alias("moment"), *PANEL_KEY)
    if row_counts is None:
        row_counts = panel.selectExpr("timestamp", "1 AS rows")

    # Both unpartitioned windows see only one row per calendar slot, regardless of district count.
    counts_df = row_counts.groupBy(_timestamp_nulls_last().alias("moment")).agg(
        F.sum("rows").alias("count")
    )
    offsets_df = counts_df.withColumns(
        {
            "before": sum_before("count", Window.orderBy("moment")),
            "all_rows": F.sum("count").over(Window.partitionBy()),
        }
    )
    boundaries_df = (
        offsets_df.withColumn(
            "episode", F.explode(F.sequence(F.lit(1), F.lit(num_episodes)))
        )
        .withColumn(
            "row_no", F.expr(f"episode * (all_rows DIV {num_episodes}) - before")
        )
        .filter("row_no BETWEEN 1 AND count")
        .select("episode", "moment", "row_no", "count")
    )
    boundaries = boundaries_df.collect()
    if not boundaries:
        return []

    lookup_df = create_small_df(
        panel.sparkSession, (row.asDict() for row in boundaries), boundaries_df.schema
    )
    candidates_df = keys_df.filter(
        F.col("moment").isin(
            *(timestamp_ntz_literal(row["moment"]) for row in boundaries)
        )
    )
    max_group_size = max(row["count"] for row in boundaries)
    ranked_df = number_rows(
        candidates_df, "row_no", PANEL_KEY, by=["moment"], largest_group=max_group_size
    )
    ends_df = ranked_df.join(F.broadcast(lookup_df), ["moment", "row_no"]).select(
        *EpisodeEnd._fields
    )
    return sorted(EpisodeEnd(*row) for row in ends_df.collect())


def label_episodes(
    df: DataFrame,
    ends: list[EpisodeEnd],
    unpivot: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``episode`` without a shuffle, dropping the remainder after the last episode.

    The timestamp alone determines the episode, except at a boundary. Rows at a boundary timestamp
    are exploded into one row per candidate episode, then filtered by key. ``df`` may therefore
    still be in wide format, provided ``unpivot`` converts it to panel rows between those two steps.
    """
    ends_sql = ", ".join(
        f"(TIMESTAMP_NTZ '{end.moment}', ({end.grid_id}L, {end.timestamp_idx}L))"
        for end in ends
    )
    struct_type = (
        "struct<moment timestamp_ntz, key struct<grid_id bigint, timestamp_idx bigint>>"
    )
    boundaries = F.expr(f"CAST(array({ends_sql}) AS array<{struct_type}>)")
    earliest = (
        F.size(
            F.filter(boundaries["moment"], lambda end: end < _timestamp_nulls_last())
        )
        + 1
    )
    latest = (
        F.size(
            F.filter(boundaries["moment"], lambda end: end <= _timestamp_nulls_last())
        )
        + 1
    )
    episode = F.col("episode")
    boundary_keys = boundaries["key"]
    candidates_df = (
        df.withColumns({"earliest": earliest, "latest": latest})
        .withColumn("episode", F.explode(F.sequence("earliest", "latest")))
        .filter(episode <= len(ends))
    )

    key = F.struct(*PANEL_KEY)
    within_lower_bound = (episode == F.col("earliest")) | (
        key > F.get(boundary_keys, episode - 2)
    )
    within_upper_bound = (episode == F.col("latest")) | (
        key <= F.get(boundary_keys, episode - 1)
    )
    panel = unpivot(candidates_df) if unpivot else candidates_df
    return panel.filter(within_lower_bound & within_upper_bound).drop(
        "earliest", "latest"
    )


def assign_episodes(panel: DataFrame, num_episodes: int) -> DataFrame:
    """Add a 1-based ``episode``, dropping the trailing remainder (fewer than ``num_episodes`` rows)."""
    return label_episodes(panel, episode_ends(panel, num_episodes))
