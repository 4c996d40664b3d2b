"""Reports on gaps in the readings and on the accuracy of their imputation.

Both reports build on :func:`voltfare.operators.gaps.find_nearest_readings`, so neither shuffles the
long panel nor puts a district's whole history into one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltfare.config import DEFAULT_ASSUMPTIONS, Assumptions
from voltfare.functions.calendar import from_micros
from voltfare.functions.columns import alias_columns
from voltfare.functions.numeric import to_indicator, stable_round, classify_price_zone
from voltfare.operators import gaps
from voltfare.operators.matrices import SLOTS_PER_GROUP
from voltfare.operators.ordering import sort_report

# Lengths of the synthetic gaps: five minutes, one hour, six hours and a day.
TRIAL_GAP_SLOTS = (1, 12, 72, 288)

# About one reading in this many is masked in a trial.
MASK_ONE_IN = 4

# Prime offset, in slots, that staggers the synthetic gaps of consecutive districts.
STAGGER_PRIME = 7919


def find_outages(
    matrices: Mapping[str, DataFrame],
    headers: DataFrame,
    time_slots: DataFrame,
    block_slots: int = SLOTS_PER_GROUP,
) -> DataFrame:
    """Return one row per district, ``measure`` and run of timestamped slots without a valid reading.

    A run's first slot carries the next valid reading, which bounds the run, so no grouping is needed.

    Returns:
        ``first_slot`` and its time ``outage_start``; ``outage_end``, the time of the next reading
        if there is one; the number of ``slots``; ``value_before`` and ``value_after``; and the
        ``kind``: ``interruption``, ``late_start``, ``ongoing`` or ``never_reported``.
    """
    spec = gaps.SeriesSpec(has_places=True)
    readings_df = gaps.find_nearest_readings(
        matrices, headers, time_slots, spec, block_slots
    )

    def build_outage_struct(measure: str) -> Column:
        before = F.col(f"{measure}_before")
        after = F.col(f"{measure}_after")
        position = F.col("place")
        closed_kind = F.when(before.isNull(), "late_start").otherwise("interruption")
        open_kind = F.when(before.isNull(), "never_reported").otherwise("ongoing")
        outage_fields = alias_columns(
            measure=F.lit(measure),
            first_slot=F.col("timestamp_idx"),
            outage_start=F.col("timestamp"),
            outage_end=from_micros(after.time),
            slots=F.coalesce(after.place, F.col("last_place") + 1) - position,
            value_before=before.value,
            value_after=after.value,
            kind=F.when(after.isNull(), open_kind).otherwise(closed_kind),
        )
        is_outage_start = F.isnull(measure) & (
            F.coalesce(before.place, F.lit(0)) == position - 1
        )
        return F.when(is_outage_start, F.struct(*outage_fields))

    outages_df = readings_df.select(
        "grid_id", F.inline(F.array(*map(build_outage_struct, matrices)))
    )
    return outages_df.filter(F.isnotnull("measure"))


def evaluate_imputation(
    occupancy: DataFrame,
    headers: DataFrame,
    time_slots: DataFrame,
    gap_slots: Sequence[int] = TRIAL_GAP_SLOTS,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Mask valid readings in gaps of each length, impute them, and compare with the actual values.

    Gaps recur throughout each district's history, with an odd period so that they cover all times
    of day. Masked readings are also excluded from the daily profile to prevent leakage. All methods
    are scored on the same readings: those with chargers and with a neighbour on both sides.

    Args:
        occupancy: The wide occupancy matrix.
        headers: The districts of each sheet, with their ``charger_count``.
        time_slots: The calendar.
        gap_slots: The gap lengths to evaluate, all in the same passes over the matrix.
        assumptions: Business assumptions, which provide the pricing zone thresholds.

    Returns:
        Per ``gap_slots`` and ``method`` (``idle``, as in the unimputed panel; the ``last`` reading;
        ``linear``; ``seasonal``): the ``mae``, ``rmse`` and ``bias`` of utilization, the shares
        of readings assigned to the wrong zone and wrongly discounted, and the rank by ``mae``.
    """
    if not gap_slots or min(gap_slots) < 1:
        raise ValueError("a trial needs gaps of at least one slot")
    period = MASK_ONE_IN * F.col("gap_slots") + 1
    phase = (F.col("place") + STAGGER_PRIME * F.pmod("grid_id", period)) % period
    spec = gaps.SeriesSpec(
        ["grid_id", "gap_slots"], True, hidden=phase < F.col("gap_slots")
    )
    trial_headers = headers.withColumn(
        "gap_slots", F.explode(F.lit(sorted(set(gap_slots))))
    )
    readings_df = gaps.find_nearest_readings(
        {"occupancy": occupancy}, trial_headers, time_slots, spec
    )

    imputations = {
        "idle": F.lit(0.0),
        "last": F.col("occupancy_before.value"),
        "linear": gaps.interpolate_linear("occupancy"),
        "seasonal": gaps.interpolate_seasonal("occupancy"),
    }
    masked_df = readings_df.filter(spec.hidden).withColumns(imputations)
    util_cols = {
        name: gaps.known_utilization(F.col(name))
        for name in ("occupancy", *imputations)
    }
    eval_df = masked_df.select("gap_slots", *alias_columns(**util_cols)).dropna(
        subset=["occupancy", "linear"]
    )
    method_metrics = F.array(
        *(_error_aggregates(method, assumptions) for method in imputations)
    ).alias("methods")
    errors_df = (
        eval_df.groupBy("gap_slots")
        .agg(method_metrics)
        .select("gap_slots", F.inline("methods"))
    )
    rank = F.rank().over(Window.partitionBy("gap_slots").orderBy(stable_round("mae")))
    return sort_report(
        errors_df.withColumn("mae_rank", rank), "gap_slots", "mae_rank", "method"
    )


def _error_aggregates(method: str, assumptions: Assumptions) -> Column:
    """Build a struct of error metrics comparing the ``method`` column with the actual utilization."""
    error = F.col(method) - F.col("occupancy")
    imputed_zone, actual_zone = (
        classify_price_zone(
            stable_round(name), assumptions.discount_below, assumptions.surge_above
        )
        for name in (method, "occupancy")
    )
    metrics = alias_columns(
        method=F.lit(method),
        readings=F.count("*"),
        mae=F.avg(F.abs(error)),
        rmse=F.sqrt(F.avg(error**2)),
        bias=F.avg(error),
        wrong_zone_share=F.avg(to_indicator(imputed_zone != actual_zone)),
        false_discount_share=F.avg(
            to_indicator((imputed_zone == "discount") & (actual_zone != "discount"))
        ),
    )
    return F.struct(*metrics)
