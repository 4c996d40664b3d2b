"""Select revenue-maximizing tariffs subject to a cap on each episode's mean tariff.

The cap couples all decisions in an episode. Lagrangian relaxation decouples them: with a *shadow
price* charged per unit of tariff, each decision can be optimized independently. Starting from its
lowest tariff, it takes every increment whose revenue gain per unit exceeds that price.

A radix search finds the lowest shadow price at which the increments fit under the cap, using one
aggregation per digit for all episodes and without shuffling the decisions. Only increments tied at
that price are then ranked and applied while budget remains. The relaxation also gives an upper
bound on revenue, and the optimality gap is less than the gain of one decision's increment.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from math import exp, floor, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltfare.config import ALLOWED_TARIFFS, DEFAULT_ASSUMPTIONS, Assumptions
from voltfare.functions.columns import alias_columns
from voltfare.functions.numeric import is_finite
from voltfare.operators.demand import DECISION_KEY
from voltfare.operators.ordering import (
    PART,
    PLACE,
    add_running_sums,
    sort_into_partitions,
)
from voltfare.operators.policy import allowed_tariffs
from voltfare.operators.tariffs import demand_adjusted_tariff
from voltfare.runtime import materialize, create_small_df

# An increment's level is the log of its gain per unit, quantized in steps of 2 ** -24. Per-unit
# gains on the same level differ by less than one part in ten million.
LEVELS_PER_UNIT = 1 << 24

# The radix search resolves the most significant bits first. Each pass sees at most 4,096 values.
DIGIT_SHIFTS = (24, 12, 0)

_MIN_LEVEL_SENTINEL = -(1 << 62)
_MARGIN_SCHEMA = "episode int, budget long, margin long, room long, shadow_price double"


class CapTooLowError(ValueError):
    """Raised when even the lowest allowed tariffs exceed the cap."""


class CappedTariffs(NamedTuple):
    """The selected tariffs and their per-episode summary.

    Attributes:
        decisions: The input rows with ``tariff_kwh`` and ``revenue`` added.
        episodes: Per-episode ``mean_tariff``, ``episode_revenue``, ``revenue_bound`` and
            ``shadow_price`` (the marginal revenue of one more unit of tariff budget).
    """

    decisions: DataFrame
    episodes: DataFrame


def tariff_increments(
    tariffs: Sequence[int], revenue_fn: Callable[[int], float]
) -> Iterator[tuple[int, float]]:
    """Yield ``(units, gain per unit)`` for each profitable increment from the lowest tariff.

    Increments follow the upper concave hull of the revenue curve, so per-unit gains decrease.
    """
    current = min(tariffs)
    while higher := [tariff for tariff in tariffs if tariff > current]:
        gain, best = max(
            ((revenue_fn(t) - revenue_fn(current)) / (t - current), t) for t in higher
        )
        if gain <= 0:
            return
        yield best - current, gain
        current = best


def optimize(
    decisions: DataFrame, cap: float, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> CappedTariffs:
    """Assign each decision a tariff allowed for its bin, accounting for price elasticity.

    Ties between increments are broken by district, then hour. A decision with zero, null or
    non-finite volume gets its lowest tariff. The result does not depend on input row order.

    Args:
        decisions: Rows with ``episode``, ``grid_id``, ``hour``, ``util_bin`` and ``total_volume``.
        cap: Maximum unweighted mean tariff per episode.
        assume: Business assumptions.

    Raises:
        CapTooLowError: If the cap is infeasible for any episode.
    """
    min_tariff = F.array_min(allowed_tariffs())
    rows = materialize(
        decisions.withColumns(
            {"lowest": min_tariff, "raises": _row_tariff_increments(assume)}
        )
    )
    margins = F.broadcast(
        create_small_df(rows.sparkSession, _find_margins(rows, cap), _MARGIN_SCHEMA)
    )

    def sum_units(predicate: Callable[[Column], Column]) -> Column:
        matching = F.filter("raises", lambda increment: predicate(increment.level))
        return F.aggregate(
            matching, F.lit(0), lambda acc, increment: acc + increment.units
        )

    provisional = rows.join(margins, "episode").withColumns(
        {
            "tariff_kwh": F.col("lowest")
            + sum_units(lambda level: level > F.col("margin")),
            "tied": sum_units(lambda level: level == F.col("margin")),
        }
    )
    sorted_ties = sort_into_partitions(provisional.filter("tied > 0"), DECISION_KEY)
    resolved_tariff = F.expr("tariff_kwh + if(tied_before + tied <= room, tied, 0)")
    ranked = add_running_sums(sorted_ties, ["episode"], PART, [PLACE], ["tied"])
    resolved_ties = ranked.withColumn("tariff_kwh", resolved_tariff).select(
        *provisional.columns
    )
    tariff = F.col("tariff_kwh").cast("double")
    priced = resolved_ties.unionByName(provisional.filter("tied = 0")).withColumns(
        {"tariff_kwh": tariff, "revenue": revenue_at(tariff, assume)}
    )
    return CappedTariffs(
        priced.select(*decisions.columns, "tariff_kwh", "revenue"),
        _summarize_with_upper_bound(priced, assume),
    )


def revenue_frontier(
    decisions: DataFrame,
    caps: Sequence[float],
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute each episode's revenue upper bound for each of ``caps``, using a single sort.

    ``revenue_bound`` applies increments in descending order of gain per unit, the last one
    fractionally. :func:`optimize` comes within one increment of it. ``shadow_price`` is the
    marginal revenue of one more unit of tariff, or 0 if the cap is not binding. Both are null where
    even the lowest tariffs exceed the cap. Null and non-finite volumes contribute no revenue.
    """
    volume = F.when(is_finite("total_volume"), F.col("total_volume")).otherwise(0.0)
    rows = materialize(
        decisions.select("episode", "util_bin", volume.alias("total_volume"))
    )
    min_tariff = F.array_min(allowed_tariffs())
    base_aggs = alias_columns(
        count=F.count("*"),
        lowest=F.sum(min_tariff),
        base=F.sum(revenue_at(min_tariff, assume)),
    )
    cap_values = F.explode(F.lit(sorted(set(map(float, caps)))).cast("array<double>"))
    slack = F.floor(F.col("cap").cast("decimal(18, 9)") * F.col("count")) - F.col(
        "lowest"
    )
    budgets = rows.groupBy("episode").agg(*base_aggs).withColumn("cap", cap_values)
    budgets = budgets.select(
        "episode", "cap", "base", slack.cast("bigint").alias("room")
    )

    increments = rows.select("episode", F.inline(_row_tariff_increments(assume)))
    level_aggs = alias_columns(
        units=F.sum("units"), gain=F.sum(F.col("units") * F.col("rate"))
    )
    levels = increments.groupBy("episode", "level").agg(*level_aggs)
    sorted_levels = sort_into_partitions(levels, ["episode", F.desc("level")])
    ranked = add_running_sums(
        sorted_levels, ["episode"], PART, [PLACE], ["units", "gain"]
    )

    remaining = F.col("room") - F.col("units_before")
    rate = F.col("gain") / F.col("units")
    marginal = ranked.join(F.broadcast(budgets), "episode")
    marginal = marginal.filter((remaining >= 0) & (remaining < F.col("units"))).select(
        "episode",
        "cap",
        *alias_columns(granted=F.col("gain_before") + remaining * rate, rate=rate),
    )
    uncapped_gains = sorted_levels.groupBy("episode").agg(
        F.sum("gain").alias("all_gains")
    )
    is_feasible = F.col("room") >= 0
    total_gain = F.coalesce("granted", "all_gains", F.lit(0.0))
    metrics = alias_columns(
        revenue_bound=F.when(is_feasible, F.col("base") + total_gain),
        shadow_price=F.when(is_feasible, F.coalesce("rate", F.lit(0.0))),
    )
    joined = budgets.join(marginal, ["episode", "cap"], "left").join(
        uncapped_gains, "episode", "left"
    )
    return joined.select("episode", "cap", *metrics)


def revenue_at(tariff: Column, assume: Assumptions) -> Column:
    """Return the revenue from ``total_volume`` at ``tariff``, adjusted for price elasticity."""
    return (
        demand_adjusted_tariff(tariff, assume)
        * assume.session_kwh
        * F.col("total_volume")
    )


def _row_tariff_increments(assume: Assumptions) -> Column:
    """Return the :func:`tariff_increments` of each row's bin, scaled by the row's volume.

    Each increment is a struct of ``units``, ``level`` and ``rate``.
    """

    def per_session_increments(sign: int) -> Column:
        def revenue(tariff: int) -> float:
            return sign * demand_adjusted_tariff(tariff, assume) * assume.session_kwh

        sql_by_bin = {
            name: ", ".join(
                f"({n}, {log(gain)}D)"
                for n, gain in tariff_increments(allowed, revenue)
            )
            for name, allowed in ALLOWED_TARIFFS.items()
        }
        cases = " ".join(
            f"WHEN '{name}' THEN array({increments})"
            for name, increments in sql_by_bin.items()
        )
        return F.expr(f"CASE util_bin {cases} END").cast(
            "array<struct<units: int, log: double>>"
        )

    volume = F.col("total_volume")
    log_volume = F.when(is_finite(volume), F.log(F.abs(volume)))

    def scale_by_volume(increment: Column) -> Column:
        level = F.floor((increment.log + log_volume) * LEVELS_PER_UNIT)
        return F.struct(
            *alias_columns(
                units=increment.units,
                level=level,
                rate=F.exp(increment.log + log_volume),
            )
        )

    return F.transform(
        F.when(volume > 0, per_session_increments(1)).otherwise(
            per_session_increments(-1)
        ),
        scale_by_volume,
    )


def _find_margins(rows: DataFrame, cap: float) -> list[dict]:
    """Find each episode's marginal level and the budget remaining for it (``room``).

    The marginal level is the highest one whose increments do not all fit in the budget.
    """
    budget, slack = {}, {}
    episodes = rows.groupBy("episode").agg(F.count("*"), F.sum("lowest"))
    for episode, count, min_tariff_sum in episodes.collect():
        budget[episode] = floor(Fraction(str(cap)) * count)
        slack[episode] = budget[episode] - min_tariff_sum
        if slack[episode] < 0:
            raise CapTooLowError(
                f"episode {episode} needs a cap of {min_tariff_sum / count:g} or more"
            )

    increments = rows.select("episode", F.inline("raises"))
    search_ranges = dict.fromkeys(slack, (_MIN_LEVEL_SENTINEL, -_MIN_LEVEL_SENTINEL))
    for shift in DIGIT_SHIFTS:
        histograms = _units_per_digit(increments, search_ranges, shift)
        search_ranges = {}
        for episode, histogram in histograms.items():
            for digit, units in sorted(histogram, reverse=True):
                if units > slack[episode]:
                    search_ranges[episode] = (digit << shift, (digit + 1) << shift)
                    break
                slack[episode] -= units

    margins = dict.fromkeys(slack, _MIN_LEVEL_SENTINEL) | {
        e: low for e, (low, _) in search_ranges.items()
    }
    return [
        dict(
            episode=episode,
            budget=budget[episode],
            margin=margin,
            room=slack[episode],
            shadow_price=exp(margin / LEVELS_PER_UNIT),
        )
        for episode, margin in margins.items()
    ]


def _units_per_digit(
    increments: DataFrame, ranges: dict[int, tuple[int, int]], shift: int
) -> dict[int, list[tuple[int, int]]]:
    """Sum increment units within each episode's level range, grouped by the level's high bits."""
    records = (
        dict(episode=episode, low=low, high=high)
        for episode, (low, high) in ranges.items()
    )
    ranges_df = create_small_df(
        increments.sparkSession, records, "episode int, low long, high long"
    )
    in_range = increments.join(F.broadcast(ranges_df), "episode").filter(
        "level >= low AND level < high"
    )
    sums = in_range.groupBy("episode", F.shiftright("level", shift)).sum("units")
    histograms = defaultdict(list)
    for episode, digit, units in sums.collect():
        histograms[episode].append((digit, units))
    return histograms


def _summarize_with_upper_bound(priced: DataFrame, assume: Assumptions) -> DataFrame:
    """Aggregate by episode. The bound evaluates all allowed tariffs, cross-checking the search."""

    def net_revenue(tariff: Column) -> Column:
        return (
            revenue_at(tariff.cast("double"), assume) - F.col("shadow_price") * tariff
        )

    regret = F.array_max(F.transform(allowed_tariffs(), net_revenue)) - net_revenue(
        F.col("tariff_kwh")
    )
    unused_budget = F.col("budget") - F.sum("tariff_kwh")
    metrics = alias_columns(
        mean_tariff=F.avg("tariff_kwh"),
        episode_revenue=F.sum("revenue"),
        revenue_bound=F.sum("revenue")
        + F.sum(regret)
        + F.col("shadow_price") * unused_budget,
    )
    return (
        priced.groupBy("episode", "budget", "shadow_price").agg(*metrics).drop("budget")
    )
