"""Data profiling jobs: data quality checks and summary statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltfare.functions.columns import alias_columns
from voltfare.operators import (
    district_reports,
    panel,
    profiles,
    session_reports,
    sessions,
    summaries,
)
from voltfare.plans.deliveries import DELIVERIES, arrival_spans
from voltfare.plans.network import Network
from voltfare.plans.preprocess import align_panel
from voltfare.plans.stores import SummaryStore
from voltfare.sources.folder import Folder, materialize_to_scratch

# Maps each cleaning stage to its row filter and the columns to profile.
SESSION_STAGES = {
    "raw": ("true", sessions.NUMERIC_COLUMNS),
    "parsed": (
        "verdict NOT IN ('missing_value', 'bad_time')",
        (
            "kwh_delivered",
            "session_duration_hr",
            "charging_duration_hr",
            "idle_time_hr",
        ),
    ),
    "clean": (f"verdict = '{sessions.CLEAN}'", ("charger_util_rate",)),
}

# Derived measure columns of the panel.
PANEL_MEASURES = (
    "charger_util_rate",
    "revenue_per_session",
    "energy_cost_per_kwh",
    "queue_length_proxy",
    "occupancy_density",
)


def _build_panel_with_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    panel_df = Network(spark, data_dir).utilization("price", "duration", "volume")
    return panel.add_session_revenue(panel_df)


def session_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the raw session export."""
    raw_df = Network(spark, data_dir).table("charging_sessions")
    return profiles.null_profile(raw_df).drop("column_no")


def session_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric session columns at the ``raw``, ``parsed`` and ``clean`` stages.

    The parsed stage still includes the invalid sessions that later cleaning rules drop.
    """
    sessions_df = sessions.add_durations(
        sessions.to_typed_sessions(Network(spark, data_dir).validated_sessions())
    )
    stage_exprs = (
        f"if({condition}, {column}, NULL) AS `{stage}:{column}`"
        for stage, (condition, columns) in SESSION_STAGES.items()
        for column in columns
    )
    profile_df = profiles.numeric_profile(sessions_df.selectExpr(*stage_exprs))
    name_parts = F.split("column_name", ":")
    return profile_df.select(
        *alias_columns(stage=name_parts[0], column_name=name_parts[1]),
        *profile_df.columns[1:],
    )


def session_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for the export's categorical columns and the congestion flag."""
    network = Network(spark, data_dir)
    raw_df = network.table("charging_sessions").select(
        "payment_required", "timezone", "cluster_id"
    )
    flags_df = network.session_table().select("is_congested")
    return profiles.rank_values(
        profiles.count_values(raw_df).union(profiles.count_values(flags_df))
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the session rows dropped by each cleaning rule and the rows remaining after it."""
    return sessions.cleaning_funnel(Network(spark, data_dir).validated_sessions())


def calibrate_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session averages per site and overall, to validate the pricing assumptions."""
    return session_reports.session_averages(Network(spark, data_dir).clean_sessions())


def panel_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column after joining the matrices, calendar and districts."""
    return profiles.null_profile(align_panel(spark, data_dir)).drop("column_no")


def panel_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the panel's derived measures, with exact quartiles."""
    return profiles.numeric_profile(
        _build_panel_with_measures(spark, data_dir).select(*PANEL_MEASURES)
    )


def approx_panel_profile(
    spark: SparkSession, data_dir: str, accuracy: int = 2500
) -> DataFrame:
    """Profile the panel's derived measures per day in one pass, with approximate quartiles."""
    dated_df = _build_panel_with_measures(spark, data_dir).filter(F.isnotnull("date"))
    return profiles.approx_numeric_profile(dated_df, PANEL_MEASURES, ["date"], accuracy)


def profile_date_ranges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DELIVERIES,
    range_days: Sequence[int] = (3, 7, 30),
) -> DataFrame:
    """Maintain daily summaries of the panel's measures and profile date ranges using only those.

    Rows are loaded into ``daily_summaries`` exactly once, in arrival order. Returns profiles of the
    trailing ``range_days`` windows ending on each stored date. Only the quartiles are approximate.
    """
    daily_df = _load_daily_summaries(spark, data_dir, out_dir, deliveries)
    return summaries.describe_ranges(daily_df, _ranges(daily_df, range_days))


def compare_date_ranges(
    spark: SparkSession,
    data_dir: str,
    summary_dir: str | None = None,
    range_days: Sequence[int] = (1, 3, 7),
    lag_days: int = 7,
) -> DataFrame:
    """Compute each panel measure's distribution drift against the same range ``lag_days`` earlier.

    If ``summary_dir`` is set, the summaries written there by :func:`profile_date_ranges` are used
    and no readings are scanned. A range is included if both it and the earlier range have values,
    so check their counts when interpreting the result.
    """
    if summary_dir is None:
        daily_df = _load_daily_summaries(spark, data_dir, None, deliveries=1)
    else:
        daily_df = SummaryStore(Folder(spark, summary_dir)).read()
    return summaries.compare_ranges(daily_df, _ranges(daily_df, range_days), lag_days)


def _load_daily_summaries(
    spark: SparkSession, data_dir: str, out_dir: str | None, deliveries: int
) -> DataFrame:
    network = Network(spark, data_dir)
    store = SummaryStore(Folder(spark, out_dir))
    readings_df = materialize_to_scratch(
        network.timed_sheets("price", "duration", "volume")
    )
    for batch_filter in arrival_spans([readings_df], "received_at", deliveries):
        store.load(
            readings_df.filter(batch_filter), network.district_headers(), PANEL_MEASURES
        )
    return store.read()


def _ranges(daily_df: DataFrame, range_days: Sequence[int]) -> DataFrame:
    range_length = F.explode(F.lit(list(range_days)))
    return daily_df.select(
        *alias_columns(end_date=F.col("date"), range_days=range_length)
    )


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each district for missing readings, which could be mistaken for idle chargers."""
    network = Network(spark, data_dir)
    panel_df = network.aligned("price", "duration", "volume")
    dimension_dfs = map(network.table, ["matrix_headers", "time_slots", "districts"])
    return district_reports.coverage_report(panel_df, *dimension_dfs)
