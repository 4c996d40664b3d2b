"""Jobs that compute the tables behind the exploratory charts.

Each report can be run by itself on the raw tables, where it reads only what it needs, and
:func:`write_reports` stores all of them from the processed tables.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from voltfare.operators import (
    district_reports,
    nearby,
    panel,
    panel_reports,
    session_reports,
    site_load,
)
from voltfare.plans.network import Network
from voltfare.plans.preprocess import processed_folder
from voltfare.runtime import run_concurrently, create_small_df
from voltfare.sources.folder import Folder

# The reports that are published, by the processed table that they read.
PUBLISHED_REPORTS = {
    "sessions": (
        session_reports.sessions_by_hour,
        session_reports.sessions_by_weekday,
        session_reports.energy_distribution,
        session_reports.charging_vs_idle,
        session_reports.idle_distribution,
        session_reports.revenue_distribution,
        session_reports.efficiency_by_hour,
        session_reports.sensitivity_distribution,
        session_reports.sensitivity_by_time_of_day,
    ),
    "panel": (
        panel_reports.utilization_heatmap,
        panel_reports.pricing_windows,
        panel_reports.utilization_distribution,
        panel_reports.cbd_vs_suburb,
        panel_reports.dynamic_vs_static,
        panel_reports.revenue_gain_by_hour,
        panel_reports.network_totals,
        panel_reports.hour_tiers,
        panel_reports.demand_volatility,
        panel_reports.queue_by_hour,
        panel_reports.price_distribution,
    ),
}


def write_reports(processed: Folder, out: Folder) -> DataFrame:
    """Replace every published report in ``out``, and list each with its input and output rows."""
    tables = {dataset: processed.read(dataset) for dataset in PUBLISHED_REPORTS}
    sizes = {dataset: table.count() for dataset, table in tables.items()}

    def publish(
        dataset: str, report: Callable[[DataFrame], DataFrame]
    ) -> dict[str, object]:
        stored = out.write(report.__name__, report(tables[dataset]))
        rows = {"source_rows": sizes[dataset], "report_rows": stored.count()}
        return {"report": report.__name__, "dataset": dataset, **rows}

    tasks = [
        partial(publish, d, r)
        for d, reports in PUBLISHED_REPORTS.items()
        for r in reports
    ]
    schema = "report string, dataset string, source_rows bigint, report_rows bigint"
    return create_small_df(out.spark, run_concurrently(out.spark, *tasks), schema)


def publish_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the table behind every exploratory chart from the two processed tables.

    ``data_dir`` holds either those tables or the raw ones from which they are then built.
    """
    out = Folder(spark, out_dir)
    return write_reports(processed_folder(data_dir, out), out)


def sessions_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per hour of day, marking the surge and discount hours."""
    return session_reports.sessions_by_hour(Network(spark, data_dir).clean_sessions())


def sessions_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per day of the week, weekdays against weekends."""
    return session_reports.sessions_by_weekday(
        Network(spark, data_dir).clean_sessions()
    )


def energy_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much energy sessions take, as a histogram with mean and median."""
    return session_reports.energy_distribution(
        Network(spark, data_dir).clean_sessions()
    )


def charging_vs_idle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hours spent charging and idling for each time of day."""
    return session_reports.charging_vs_idle(Network(spark, data_dir).clean_sessions())


def idle_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how long cars stay plugged in after charging, and what that costs in all."""
    return session_reports.idle_distribution(Network(spark, data_dir).clean_sessions())


def revenue_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what sessions earn at the flat tariff, as a histogram with mean and median."""
    return session_reports.revenue_distribution(
        Network(spark, data_dir).clean_sessions()
    )


def efficiency_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the flat tariff's revenue per kWh for each hour of day."""
    return session_reports.efficiency_by_hour(Network(spark, data_dir).clean_sessions())


def sensitivity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how price-sensitive sessions are, as a histogram with its mean."""
    return session_reports.sensitivity_distribution(
        Network(spark, data_dir).clean_sessions()
    )


def sensitivity_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean price sensitivity for each time of day."""
    return session_reports.sensitivity_by_time_of_day(
        Network(spark, data_dir).clean_sessions()
    )


def station_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by how many sessions meet a queue, to see where chargers are lacking."""
    return session_reports.station_congestion(Network(spark, data_dir).clean_sessions())


def idle_cost_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each site's monthly revenue against what it loses to idling cars."""
    return session_reports.idle_cost_by_site(Network(spark, data_dir).session_table())


def site_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn sessions into each site's occupancy, energy and peak number of cars per clock hour."""
    return site_load.hourly_load(Network(spark, data_dir).clean_sessions())


def utilization_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean charger utilization by hour of day and day of the week."""
    return panel_reports.utilization_heatmap(Network(spark, data_dir).utilization())


def pricing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show in which hours of the week surge and discount pricing would apply."""
    return panel_reports.pricing_windows(Network(spark, data_dir).utilization())


def utilization_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how utilization spreads over the pricing zones, as a histogram."""
    rows = panel.add_utilization(Network(spark, data_dir).aligned(timed=False))
    return panel_reports.utilization_distribution(rows)


def cbd_vs_suburb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly utilization in central business districts and in suburbs."""
    return panel_reports.cbd_vs_suburb(Network(spark, data_dir).utilization())


def dynamic_vs_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly utilization and revenue under dynamic and under static pricing."""
    rows = panel.add_session_revenue(
        Network(spark, data_dir).utilization("price", "duration")
    )
    return panel_reports.dynamic_vs_static(rows)


def revenue_gain_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which the prices charged earn more or less than the flat tariff."""
    rows = Network(spark, data_dir).aligned(
        "price", "duration", "volume", districts=False
    )
    return panel_reports.revenue_gain_by_hour(panel.add_revenue(rows))


def network_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the network's slots per pricing zone and its actual and flat-tariff revenue."""
    rows = Network(spark, data_dir).aligned("price", "duration", "volume", timed=False)
    return panel_reports.network_totals(panel.add_revenue(panel.add_utilization(rows)))


def utilization_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily demand curve: mean charger utilization per hour of day."""
    return panel_reports.utilization_by_hour(Network(spark, data_dir).utilization())


def hour_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the day into peak, shoulder and off-peak by their utilization."""
    return panel_reports.hour_tiers(Network(spark, data_dir).utilization())


def demand_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much utilization varies in the peak, shoulder and off-peak periods."""
    return panel_reports.demand_volatility(Network(spark, data_dir).utilization())


def queue_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean queue per hour of day, flagging the hours above average."""
    return panel_reports.queue_by_hour(Network(spark, data_dir).utilization("volume"))


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which price multipliers were charged, as a histogram."""
    rows = Network(spark, data_dir).aligned("price", timed=False, districts=False)
    return panel_reports.price_distribution(rows)


def approx_district_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much each district's utilization varies per period, from approximate quartiles."""
    return district_reports.utilization_volatility(
        Network(spark, data_dir).utilization()
    )


def district_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank districts by what their prices earn against the flat tariff."""
    rows = Network(spark, data_dir).aligned("price", "duration", "volume", timed=False)
    return district_reports.revenue_ranking(
        panel.add_revenue(panel.add_utilization(rows))
    )


def congestion_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each district's unbroken spells of congestion, with their queue and price."""
    rows = Network(spark, data_dir).utilization("price", "volume")
    return district_reports.congestion_spells(rows)


def nearby_spare_capacity(
    spark: SparkSession, data_dir: str, radius_km: float = nearby.RADIUS_KM
) -> DataFrame:
    """For every congested district and slot, find the free chargers nearby and the nearest ones."""
    network = Network(spark, data_dir)
    return nearby.spare_capacity(
        network.timed_sheets(), network.district_headers(), radius_km
    )
