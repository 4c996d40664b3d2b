"""Allocate nearby spare capacity among congested districts that compete for the same chargers.

:func:`voltfare.operators.nearby.spare_capacity` counts a free charger for every district in range.
Here it is allocated only once, using the two-step floating catchment area method (Luo and Wang,
2003): each uncongested site sums the overflow in range, then splits its capacity proportionally.

Both steps use the same grid-cell spatial join and aggregate within the join's partitions, so site
pairs are never shuffled or materialized. Uncongested sites are repartitioned once, for their
aggregation and both joins. If their coordinates are small enough to broadcast, they are joined back
afterwards instead of being shuffled with every reading.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltfare.config import DEFAULT_ASSUMPTIONS, Assumptions
from voltfare.functions import geo
from voltfare.functions.columns import alias_columns
from voltfare.functions.numeric import stable_round
from voltfare.operators import nearby
from voltfare.operators.matrices import count_long_rows
from voltfare.operators.nearby import MEETING, SITE_SLOT
from voltfare.runtime import repartition_for_rows, is_broadcastable

SLOTS_PER_HOUR = 12


def allocate_spare_capacity(
    wide_df: DataFrame,
    headers: DataFrame,
    radius_km: float = nearby.RADIUS_KM,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
    sites_per_partition: int = nearby.PART_SITES,
) -> DataFrame:
    """Estimate, per congested district and slot, the cars that can move without congesting another.

    All metrics are in cars and may be fractional. Districts without chargers or a valid reading
    contribute neither demand nor supply, and those without coordinates get no capacity. Unused
    allocations are not redistributed, so a central dispatcher could move slightly more cars.

    Args:
        wide_df: Wide-format rows with ``timestamp`` and an ``occupancy`` array.
        headers: The districts of each sheet, with ``charger_count``, ``lon`` and ``la``.
        radius_km: The maximum great-circle distance.
        assume: Business assumptions.
        sites_per_partition: The average number of sites per sub-partition of a grid cell. Does not
            affect the result.

    Returns:
        ``grid_id``, ``timestamp_idx`` and ``timestamp``; the ``overflow`` above the surge
        threshold; the nearby spare capacity below that threshold (``room_in_reach``) and this
        district's allocation of it (``room_share``); and the overflow split into ``movable`` and
        ``stranded``.
    """
    readings, site_cells = nearby.locate(
        wide_df, headers, headers.count(), radius_km, assume, sites_per_partition
    )
    overflow = (F.col("charger_util_rate") - assume.surge_above) * F.col(
        "charger_count"
    )
    valid_df = readings.filter("charger_count > 0 AND occupancy >= 0").withColumn(
        "overflow", overflow
    )
    congested = valid_df.filter("is_congested = 1")
    uncongested = valid_df.filter("is_congested = 0 AND site IS NOT NULL")
    uncongested = repartition_for_rows(
        uncongested, count_long_rows(wide_df, headers), *MEETING
    )
    if is_broadcastable(headers):
        site_coords = site_cells.select("site", *geo.AXES).distinct()
        uncongested = uncongested.drop(*geo.AXES).join(F.broadcast(site_coords), "site")

    coord_cols = {f"free_{axis}": F.col(axis) for axis in geo.AXES}
    supply = uncongested.groupBy(*MEETING, *alias_columns(**coord_cols)).agg(
        F.sum(-F.col("overflow")).alias("room")
    )
    demand = congested.groupBy(*SITE_SLOT).agg(F.sum("overflow").alias("wanted"))
    demand_cells = demand.join(site_cells, "site")

    ratio_aggs = alias_columns(
        room=F.max("room"), room_per_car=F.max("room") / F.sum("wanted")
    )
    supply_ratios = (
        nearby.meet(demand_cells, supply, radius_km)
        .groupBy(*MEETING, *coord_cols)
        .agg(*ratio_aggs)
    )
    sums = (F.sum(name).alias(name) for name in ("room", "room_per_car"))
    nearby_supply = (
        nearby.meet(demand_cells, supply_ratios, radius_km)
        .groupBy(*SITE_SLOT)
        .agg(*sums)
    )

    allocation = F.col("overflow") * F.coalesce("room_per_car", F.lit(0.0))
    movable = F.least("overflow", allocation)
    metrics = alias_columns(
        room_in_reach=F.coalesce("room", F.lit(0.0)),
        room_share=allocation,
        movable=movable,
        stranded=F.col("overflow") - movable,
    )
    joined_df = congested.join(nearby_supply, SITE_SLOT, "left")
    return joined_df.select(
        "grid_id", "timestamp_idx", "timestamp", "overflow", *metrics
    )


def summarize_shortfalls(
    allocations: DataFrame, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Aggregate the output of :func:`allocate_spare_capacity` into charger shortfalls per district.

    ``chargers_alone`` is the number of extra chargers needed to avoid congestion in the district's
    worst slot, and ``chargers_with_sharing`` is the number needed if movable cars are redirected.
    Readings exclude cars that queued or drove away, so actual demand may be higher.
    """

    def chargers_needed(cars_col: str) -> Column:
        return F.ceil(stable_round(F.max(cars_col) / assume.surge_above))

    aggs = alias_columns(
        congested_slots=F.count("*"),
        stranded_slots=F.count_if(stable_round("stranded") > 0),
        overflow_car_hours=F.sum("overflow") / SLOTS_PER_HOUR,
        stranded_car_hours=F.sum("stranded") / SLOTS_PER_HOUR,
        chargers_alone=chargers_needed("overflow"),
        chargers_with_sharing=chargers_needed("stranded"),
    )
    return allocations.groupBy("grid_id").agg(*aggs)
