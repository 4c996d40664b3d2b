"""Build each tariff plan's price history and backtest it for every district and slot."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltfare.config import DEFAULT_ASSUMPTIONS, Assumptions
from voltfare.functions.columns import alias_columns
from voltfare.functions.numeric import (
    to_indicator,
    is_finite,
    percent_gain,
    stable_round,
    total,
)
from voltfare.operators.matrices import extract_cell_values
from voltfare.operators.ordering import number_rows
from voltfare.operators.tariffs import demand_adjusted_tariff
from voltfare.operators.validity import WEEK, add_valid_to, point_in_time_join
from voltfare.operators.versions import PLAN_KEY
from voltfare.runtime import materialize

# Days between a tariff's submission and its effective date.
NOTICE_DAYS = 14


def tariff_changes(entries: DataFrame, notice: timedelta) -> DataFrame:
    """Convert valid plan entries to open-ended intervals starting ``notice`` after submission."""
    validity_columns = alias_columns(
        valid_from=F.col("submitted_at") + F.lit(notice),
        valid_to=F.lit(None).cast("timestamp_ntz"),
    )
    return entries.select(*PLAN_KEY, "tariff_kwh", *validity_columns)


def settle(intervals: DataFrame) -> DataFrame:
    """Deduplicate intervals and close each one at the next ``valid_from`` for its key.

    Among intervals with the same key and start, the lowest tariff is kept. Existing ``valid_to``
    values are recomputed, so a late-arriving entry splits the interval that contains it.
    """
    deduplicated = intervals.groupBy(*PLAN_KEY, "valid_from").agg(
        F.min("tariff_kwh").alias("tariff_kwh")
    )
    return add_valid_to(deduplicated, PLAN_KEY).select(*intervals.columns)


def build_schedule(
    entries: DataFrame, districts: DataFrame, notice: timedelta, base_tariff: float
) -> DataFrame:
    """Build validity intervals with exactly one tariff per plan, district and hour at any time.

    An entry takes effect ``notice`` after submission, regardless of arrival time. If several take
    effect at once, the lowest tariff is used. Before the first entry, or if there is none, the flat
    ``base_tariff`` applies as an interval with a null ``valid_from``.

    Args:
        entries: Valid plan entries, including superseded and duplicate ones.
        districts: The ``grid_id`` values that every plan must cover.
        notice: Customer notice period before a new tariff takes effect.
        base_tariff: Default price where a plan has no entry.
    """
    default_intervals = _expand_by_plan(
        districts.select("grid_id"), entries
    ).withColumns(
        {
            "hour": F.explode(F.lit(list(range(24)))),
            "tariff_kwh": F.lit(float(base_tariff)),
        }
    )
    return settle(
        tariff_changes(entries, notice).unionByName(
            default_intervals, allowMissingColumns=True
        )
    )


def replay_schedule(
    intervals: DataFrame,
    sheets: DataFrame,
    headers: DataFrame,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
    bucket: timedelta = WEEK,
) -> DataFrame:
    """Return the effective tariff and revenue for each plan and timestamped panel row.

    The intervals carry the header mapping, so the as-of join also performs the unpivot. Its output,
    many times larger than the panel, is never shuffled. ``valid_from`` and ``valid_to`` are null
    where the flat tariff applies. Revenue assumes fixed volume and is null if the volume is null.

    Args:
        intervals: Output of :func:`build_schedule`.
        sheets: Wide rows with ``timestamp``, a ``volume`` array and an optional ``price`` array.
        headers: The districts in each sheet.
        assume: Business assumptions.
        bucket: Time bucket size for the as-of join. Does not affect the result.
    """
    with_hour = sheets.withColumn("hour", F.hour("timestamp"))
    sheet_intervals = intervals.join(headers, "grid_id")
    long_df = extract_cell_values(
        point_in_time_join(
            with_hour, sheet_intervals, ["sheet_id", "hour"], "timestamp", bucket
        )
    )
    return long_df.select(
        "plan_name",
        "grid_id",
        "timestamp_idx",
        "timestamp",
        "tariff_kwh",
        "valid_from",
        F.when(F.isnotnull("valid_from"), F.col("valid_to")).alias("valid_to"),
        (F.col("tariff_kwh") * assume.session_kwh * F.col("volume")).alias("revenue"),
        *(measure for measure in ("volume", "price") if measure in sheets.columns),
    )


def daily_scorecard(
    replayed: DataFrame, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Aggregate :func:`replay_schedule` output into coverage and revenue gain per plan and date.

    ``planned_share`` is the fraction of district slots priced by a plan entry. Gains are
    percentages of flat-tariff revenue, reported for both fixed and price-responsive volume.
    """
    energy = assume.session_kwh * F.col("volume")
    flat_revenue = total(assume.base_tariff * energy)
    fixed_revenue = total("revenue")
    responsive_revenue = total(
        demand_adjusted_tariff(F.col("tariff_kwh"), assume) * energy
    )
    metrics = alias_columns(
        slots=F.count("*"),
        planned_share=F.count("valid_from") / F.count("*"),
        mean_tariff=F.avg("tariff_kwh"),
        flat_revenue=flat_revenue,
        fixed_gain_pct=percent_gain(fixed_revenue, flat_revenue),
        responsive_gain_pct=percent_gain(responsive_revenue, flat_revenue),
    )
    return replayed.groupBy("plan_name", F.to_date("timestamp").alias("date")).agg(
        *metrics
    )


def compare_with_charged_prices(
    replayed: DataFrame, tolerance: float, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compare planned tariffs with the prices actually charged, per plan and district.

    Expects :func:`replay_schedule` output with ``price``. Only slots with a finite, non-negative
    price are compared. The above-plan and below-plan shares count slots whose charged price differs
    from the effective tariff by more than ``tolerance`` per kWh. Both revenues use actual volume.
    """
    priced = replayed.filter(is_finite("price") & (F.col("price") >= 0))
    charged_tariff = assume.base_tariff * F.col("price")
    difference = stable_round(charged_tariff - F.col("tariff_kwh"))
    metrics = alias_columns(
        slots=F.count("*"),
        planned_share=F.count("valid_from") / F.count("*"),
        above_plan_share=F.avg(to_indicator(difference > tolerance)),
        below_plan_share=F.avg(to_indicator(difference < -tolerance)),
        mean_difference=F.avg(F.abs(difference)),
        charged_revenue=total(charged_tariff * assume.session_kwh * F.col("volume")),
        planned_revenue=total("revenue"),
    )
    district_metrics = priced.groupBy("plan_name", "grid_id").agg(*metrics)
    return district_metrics.withColumn(
        "gain_pct", percent_gain("planned_revenue", "charged_revenue")
    )


def _expand_by_plan(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Replicate each row per ``plan_name``, without collecting or broadcasting the names."""
    plans = materialize(entries.select("plan_name").distinct())
    plan_count = plans.count()
    numbered = number_rows(plans, "plan_no", ["plan_name"], largest_group=plan_count)
    replicated = df.withColumn(
        "plan_no", F.explode(F.expr(f"sequence(1L, {plan_count}L)"))
    )
    return replicated.join(numbered, "plan_no").drop("plan_no")
