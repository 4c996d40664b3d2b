"""Congestion jobs: incident paging, spare capacity allocation and charger capacity planning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from voltfare.config import DEFAULT_ASSUMPTIONS, Assumptions
from voltfare.operators import catchments, incidents
from voltfare.operators.nearby import RADIUS_KM
from voltfare.operators.ordering import sort_report
from voltfare.plans import reports
from voltfare.plans.network import Network
from voltfare.sources.folder import Folder
from voltfare.streaming.alerts import SPELLS


def congestion_incidents(
    spark: SparkSession,
    data_dir: str,
    hold_minutes: int = 15,
    calm_minutes: int = 30,
    alerts_dir: str | None = None,
) -> DataFrame:
    """Merge closely spaced congestion spells into incidents, with their page and clear times.

    If ``alerts_dir`` is set, spells are read from the streaming alert output there. Its two tables
    are consistent only between micro-batches, so do not run this while a batch is being written.
    """
    spells_df = _load_spells(spark, data_dir, alerts_dir)
    return incidents.group_spells_into_incidents(
        spells_df, [hold_minutes], [calm_minutes]
    ).drop(*incidents.RULE_KEY)


def backtest_paging_rules(
    spark: SparkSession,
    data_dir: str,
    hold_minutes: Sequence[int] = (0, 15, 30, 60),
    calm_minutes: Sequence[int] = (0, 30, 120),
    alerts_dir: str | None = None,
) -> DataFrame:
    """Score paging rules on historical spells by page frequency, coverage and detection delay."""
    spells_df = _load_spells(spark, data_dir, alerts_dir)
    scores_df = incidents.score_rules(
        incidents.group_spells_into_incidents(spells_df, hold_minutes, calm_minutes)
    )
    return sort_report(scores_df, *incidents.RULE_KEY)


def share_spare_capacity(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = RADIUS_KM,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Allocate nearby spare capacity among congested districts for each time slot."""
    network = Network(spark, data_dir, assume)
    sheets = network.timed_sheets()
    headers = network.district_headers()
    return catchments.allocate_spare_capacity(sheets, headers, radius_km, assume)


def charger_shortfalls(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = RADIUS_KM,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute each congested district's charger shortfall, with and without shared capacity."""
    return catchments.summarize_shortfalls(
        share_spare_capacity(spark, data_dir, radius_km, assume), assume
    )


def _load_spells(
    spark: SparkSession, data_dir: str, alerts_dir: str | None
) -> DataFrame:
    if alerts_dir is None:
        return reports.congestion_spells(spark, data_dir)
    alert_tables = Folder(spark, alerts_dir)
    return alert_tables.read("congestion_alerts", SPELLS).union(
        alert_tables.read_or_empty("closed_spells", SPELLS)
    )
