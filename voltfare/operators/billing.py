"""Bill charging sessions at time-of-use tariffs.

Energy is assumed to be delivered at a constant rate, so billing uses the mean tariff over the
charging interval. This is derived from the difference of a cumulative sum at the two endpoints,
which avoids both a join and exploding to one row per hour.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltfare.config import DEFAULT_ASSUMPTIONS, Assumptions
from voltfare.operators.tariffs import demand_adjusted_tariff

HOURS = range(24)
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = len(HOURS) * SECONDS_PER_HOUR


def network_tariffs(
    decisions: DataFrame, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> list[float]:
    """Return the volume-weighted mean bandit tariff for each hour of day.

    Hours without volume fall back to the base tariff.
    """
    volume = F.sum("total_volume")
    revenue = F.sum(F.col("bandit_tariff_kwh") * F.col("total_volume"))
    by_hour = decisions.filter(F.col("hour").isin(*HOURS)).groupBy("hour")
    means = dict(
        by_hour.agg(F.when(volume > 0, revenue / volume).alias("mean"))
        .dropna()
        .collect()
    )
    return [means.get(hour, float(assume.base_tariff)) for hour in HOURS]


def time_weighted_mean(
    hourly_values: Sequence[float], start: Column, end: Column
) -> Column:
    """Return the time-weighted mean of hour-of-day values between ``start`` and ``end``.

    A zero-length interval takes the value at ``start``.
    """
    values = F.lit(list(hourly_values))
    prefix_sums = list(accumulate(hourly_values, initial=0.0))
    midnight = F.to_date(start).cast("timestamp_ntz")
    start_sec, end_sec = ((ts - midnight).cast("bigint") for ts in (start, end))

    def running_total(seconds: Column) -> Column:
        hour = F.floor(seconds % SECONDS_PER_DAY / SECONDS_PER_HOUR).cast("int")
        full_hours_sum = F.floor(seconds / SECONDS_PER_DAY) * prefix_sums[-1] + F.get(
            F.lit(prefix_sums), hour
        )
        return full_hours_sum * SECONDS_PER_HOUR + seconds % SECONDS_PER_HOUR * F.get(
            values, hour
        )

    is_same_hour = F.floor(start_sec / SECONDS_PER_HOUR) == F.floor(
        end_sec / SECONDS_PER_HOUR
    )
    mean = F.try_divide(
        running_total(end_sec) - running_total(start_sec), end_sec - start_sec
    )
    return F.when(is_same_hour, F.get(values, F.hour(start))).otherwise(mean)


def bill(
    sessions: DataFrame,
    hourly_tariffs: Sequence[float],
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Add each session's effective tariff and its flat, dynamic and demand-adjusted revenue.

    Only the time from connection to the end of charging is billed; idle time is free.
    """
    if len(hourly_tariffs) != len(HOURS):
        raise ValueError("there must be one tariff for each hour of day")
    interval = (F.col("connection_time"), F.col("done_charging_time"))
    energy = F.col("kwh_delivered")
    adjusted_tariffs = [
        demand_adjusted_tariff(tariff, assume) for tariff in hourly_tariffs
    ]
    return sessions.withColumn(
        "effective_tariff_kwh", time_weighted_mean(hourly_tariffs, *interval)
    ).withColumns(
        {
            "flat_revenue": assume.base_tariff * energy,
            "dynamic_revenue": F.col("effective_tariff_kwh") * energy,
            "responsive_revenue": time_weighted_mean(adjusted_tariffs, *interval)
            * energy,
        }
    )
