"""Jobs that detect and impute missing readings, so outages are not priced as idle chargers."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltfare.config import DEFAULT_ASSUMPTIONS, Assumptions
from voltfare.operators import demand, episodes, gap_reports, gaps, panel, tariffs
from voltfare.operators.demand import DECISION_KEY
from voltfare.plans.network import Network
from voltfare.plans.stage_inputs import PREDICTED_HOURS
from voltfare.runtime import repartition_for_rows
from voltfare.sources.folder import Folder
from voltfare.sources.schemas import MEASURES

_PRICED_BY = ("charger_count", "cbd", "dynamic_pricing")
_COMPARED = ("predicted_util", "pricing_action", "bandit_tariff_kwh")


def _select_district_headers(network: Network, *attributes: str) -> DataFrame:
    return network.district_headers().select(
        "grid_id", "sheet_id", "cell_no", *attributes
    )


def _filled(
    network: Network, longest_gap_hours: float | None, seasonal: bool, *measures: str
) -> DataFrame:
    measure_matrices = network.matrices(measures)
    headers_df = _select_district_headers(network, *_PRICED_BY)
    max_gap = None if longest_gap_hours is None else timedelta(hours=longest_gap_hours)
    filled_df = gaps.fill_gaps(
        measure_matrices,
        headers_df,
        network.table("time_slots"),
        max_gap,
        seasonal=seasonal,
    )
    return gaps.add_known_utilization(filled_df, network.assume)


def list_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every interval in which a district has no valid reading for a measure.

    The report shows meter operators what failed, when, for how long, and whether it is ongoing.
    """
    network = Network(spark, data_dir)
    headers_df = network.table("matrix_headers")
    time_slots_df = network.table("time_slots")
    return gap_reports.find_outages(network.matrices(), headers_df, time_slots_df)


def backtest_gap_filling(
    spark: SparkSession,
    data_dir: str,
    gap_slots: Sequence[int] = gap_reports.TRIAL_GAP_SLOTS,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Evaluate the accuracy of each imputation method on held-out readings.

    Use the results to choose ``seasonal`` and ``longest_gap_hours`` for the gap-filling jobs.
    """
    network = Network(spark, data_dir, assume)
    occupancy_df = network.table("occupancy_matrix")
    time_slots_df = network.table("time_slots")
    headers_df = _select_district_headers(network, "charger_count")
    return gap_reports.evaluate_imputation(
        occupancy_df, headers_df, time_slots_df, gap_slots, assume
    )


def fill_panel_gaps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    longest_gap_hours: float | None = None,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
    seasonal: bool = False,
) -> DataFrame:
    """Write a row per district and time slot, imputing missing readings from adjacent ones in time.

    In the unfilled panel an outage looks like idle chargers and triggers a discount. Here it is
    interpolated and flagged, unless it exceeds ``longest_gap_hours`` or is open-ended, in which
    case its zone is ``unknown``. Interpolation is linear or, if ``seasonal``, follows the
    district's daily profile. Overwrites ``filled_panel``.
    """
    filled_df = _filled(
        Network(spark, data_dir, assume), longest_gap_hours, seasonal, *MEASURES
    )
    return Folder(spark, out_dir).write("filled_panel", filled_df.drop(*_PRICED_BY))


def reprice_filled_gaps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    longest_gap_hours: float | None = None,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
    seasonal: bool = False,
) -> DataFrame:
    """Price each district-hour from gap-filled readings and compare with the unfilled baseline.

    Both sides use the unfilled panel's episode boundaries. ``filled_share`` is the fraction of the
    hour's occupancy readings that were imputed. Either side of the full outer join is null where it
    has no decision: the filled columns where utilization is still unknown, the ``plain_`` columns
    where the matrix has no rows. Pass ``out_dir`` as ``signal_dir`` to downstream stages to price
    the filled signal.
    """
    network = Network(spark, data_dir, assume)
    utilization = F.col("charger_util_rate")
    panel_df = panel.add_queue(
        _filled(network, longest_gap_hours, seasonal, "occupancy", "volume")
    )
    observed_df = panel_df.withColumns(
        {"hour": F.hour("timestamp"), "predicted_util": utilization}
    )
    hourly_df = demand.aggregate_district_hours(
        episodes.label_episodes(observed_df, network.episode_ends()),
        assume=assume,
        filled_share=F.avg(F.when(utilization.isNotNull(), F.col("occupancy_filled"))),
    )
    stored_df = Folder(spark, out_dir).write(PREDICTED_HOURS, hourly_df)

    filled_decisions_df = tariffs.recommend(
        demand.build_pricing_signal(stored_df), assume=assume
    )
    baseline_decisions_df = tariffs.recommend(network.hindsight_signal(), assume=assume)
    baseline_df = baseline_decisions_df.selectExpr(
        *DECISION_KEY, *(f"{name} AS plain_{name}" for name in _COMPARED)
    )
    repriced_df = filled_decisions_df.select(*DECISION_KEY, "filled_share", *_COMPARED)
    row_count = stored_df.count()
    repriced_df, baseline_df = (
        repartition_for_rows(df, row_count, *DECISION_KEY)
        for df in (repriced_df, baseline_df)
    )
    return repriced_df.join(baseline_df, list(DECISION_KEY), "full")
