"""Impute missing readings from their nearest neighbours in time, for gaps of any length.

The calendar is split into blocks, and a task processes one block of one sheet at a time. A first
pass reduces each district's block to its first and last valid readings. This small result gives
each block the nearest readings beyond its boundaries, and is joined to the sheet as that block's
header. The matrices are therefore shuffled once, in wide format, and the long panel is never
shuffled. It is sorted within the partitions that produce it, so the partition count is derived
from its row count, and blocks are shortened if a sheet is so wide that one would overload a task.

Linear interpolation across a long gap misses the daily peak. Seasonal imputation follows the
district's daily profile instead, and interpolates only the residuals at both ends of the gap.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltfare.config import DEFAULT_ASSUMPTIONS, Assumptions
from voltfare.functions.calendar import to_micros
from voltfare.functions.columns import alias_columns
from voltfare.functions.numeric import (
    clip,
    to_indicator,
    is_finite,
    ratio_or_zero,
    stable_round,
    classify_price_zone,
)
from voltfare.operators.matrices import (
    SLOTS_PER_GROUP,
    max_rows_per_sheet,
    extract_cell_values,
    union_measures,
    time_index,
)
from voltfare.operators.ordering import number_rows
from voltfare.runtime import repartition_for_rows, materialize, chunks_per_task

# Measures that hold their value until changed, and so are forward-filled. All others are interpolated.
STEPWISE_MEASURES = ("price",)

_SHEET_BLOCK_KEY = ["sheet_id", "block"]


@dataclass(frozen=True)
class SeriesSpec:
    """How readings are grouped into time series, and which fields neighbouring readings carry.

    Attributes:
        key: The header columns that identify a series.
        is_seasonal: Whether to compute each series' daily profile.
        has_places: Whether neighbours also carry ``place``, their position in the calendar.
        hidden: Condition that masks a reading from neighbour lookups and the daily profile, as if
            it were missing.
    """

    key: Sequence[str] = ("grid_id",)
    is_seasonal: bool = False
    has_places: bool = False
    hidden: Column | None = None


def fill_gaps(
    matrices: Mapping[str, DataFrame],
    headers: DataFrame,
    time_slots: DataFrame,
    max_gap: timedelta | None = None,
    block_slots: int = SLOTS_PER_GROUP,
    seasonal: bool = False,
) -> DataFrame:
    """Return one row per district and timestamped slot, with missing readings imputed.

    Valid readings (finite and non-negative) are kept. All others are imputed from the district's
    nearest valid readings: :data:`STEPWISE_MEASURES` are forward-filled, and the rest are
    interpolated in time, which requires a reading on both sides. ``<measure>_filled`` is 1 where
    a value was imputed. Slots without a timestamp are neither filled nor used.

    Args:
        matrices: The wide matrix of each measure. These do not determine which rows are returned.
        headers: The districts of each sheet. Additional columns are passed through.
        time_slots: The calendar.
        max_gap: Maximum time between two readings to interpolate across.
        block_slots: Number of consecutive slots a task fills together. Does not affect the result.
        seasonal: Whether to use :func:`interpolate_seasonal` rather than :func:`interpolate_linear`.
    """
    readings_df = find_nearest_readings(
        matrices, headers, time_slots, SeriesSpec(is_seasonal=seasonal), block_slots
    )
    imputed = {name: _estimate(name, max_gap, seasonal) for name in matrices}
    value_cols = (F.coalesce(name, imputed[name]).alias(name) for name in matrices)
    filled_flags = {
        f"{name}_filled": to_indicator(F.isnull(name) & imputed[name].isNotNull())
        for name in matrices
    }
    attribute_cols = [
        name for name in headers.columns if name not in ("sheet_id", "cell_no")
    ]
    return readings_df.select(
        *attribute_cols,
        "timestamp_idx",
        "timestamp",
        *value_cols,
        *alias_columns(**filled_flags),
    )


def find_nearest_readings(
    matrices: Mapping[str, DataFrame],
    headers: DataFrame,
    time_slots: DataFrame,
    spec: SeriesSpec = SeriesSpec(),
    block_slots: int = SLOTS_PER_GROUP,
) -> DataFrame:
    """Return one row per header and timestamped slot, with the previous and next valid readings.

    Each measure holds its valid value or null. ``<measure>_before`` and ``<measure>_after`` hold
    the neighbour's ``value`` and ``time`` (in microseconds), regardless of distance, and are null
    if there is none. ``place`` numbers the slots in time order, from 1 to ``last_place``.
    """
    block_slots = min(block_slots, chunks_per_task(max_rows_per_sheet(headers)))
    timestamped_df = time_index(time_slots).dropna()
    num_slots = timestamped_df.count()
    slots_df = number_rows(
        timestamped_df, "place", ["timestamp", "timestamp_idx"], largest_group=num_slots
    )
    position_cols = {
        "block": F.expr(f"(place - 1) DIV {block_slots}"),
        "time": to_micros("timestamp"),
    }
    slots_df = materialize(slots_df.withColumns(position_cols))
    block_ids = F.expr(f"sequence(0L, {max(num_slots - 1, 0) // block_slots}L)")
    block_headers = headers.withColumn("block", F.explode(block_ids))

    sheets_df = _densify_sheets(
        matrices, block_headers, slots_df, headers.count() * num_slots
    )
    profiles_df = None
    if spec.is_seasonal:
        profiles_df = _build_daily_profiles(
            _unpivot_readings(sheets_df, block_headers, matrices, spec), matrices, spec
        )
    first_pass_df = _unpivot_readings(
        sheets_df, block_headers, matrices, spec, profiles_df
    )
    boundaries_df = _find_block_boundary_readings(
        first_pass_df, headers.columns, matrices, spec
    )
    readings_df = _unpivot_readings(
        sheets_df, boundaries_df, matrices, spec, profiles_df
    )

    partition_keys = ", ".join([*_SHEET_BLOCK_KEY, *spec.key])
    window_sql = f"IGNORE NULLS OVER (PARTITION BY {partition_keys} ORDER BY place)"
    nearest_cols = {
        f"{name}_{side}": F.coalesce(
            F.expr(f"{window_fn}({name}_told) {window_sql}"), f"{name}_{side}"
        )
        for name in matrices
        for side, window_fn in (("before", "lag"), ("after", "lead"))
    }
    return readings_df.withColumns(
        {**nearest_cols, "last_place": F.lit(num_slots).cast("bigint")}
    )


def interpolate_linear(measure: str, field: str = "value") -> Column:
    """Interpolate ``field`` in time between the two nearest readings; null if either is missing."""
    before = F.col(f"{measure}_before")
    after = F.col(f"{measure}_after")
    fraction = ratio_or_zero(F.col("time") - before.time, after.time - before.time)
    return before[field] + (after[field] - before[field]) * fraction


def interpolate_seasonal(measure: str) -> Column:
    """Return :func:`interpolate_linear` adjusted by the daily profile and clipped at zero.

    Falls back to linear interpolation for hours of day that have no profile value.
    """
    adjustment = F.coalesce(
        F.col(f"{measure}_usual") - interpolate_linear(measure, "usual"), F.lit(0.0)
    )
    return clip(interpolate_linear(measure) + adjustment, 0, inf)


def known_utilization(occupancy: Column) -> Column:
    """Return the share of chargers in use, or null if there is no reading or there are no chargers."""
    is_measured = F.isnotnull(occupancy) & (F.col("charger_count") > 0)
    return F.when(
        is_measured, F.least(F.try_divide(occupancy, "charger_count"), F.lit(1.0))
    )


def add_known_utilization(
    filled_df: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Add utilization and its pricing zone. Missing data yields ``unknown`` rather than a discount."""
    util = known_utilization(F.col("occupancy"))
    zone = classify_price_zone(
        stable_round(util), assumptions.discount_below, assumptions.surge_above
    )
    zone_or_unknown = F.when(F.isnotnull(util), zone).otherwise("unknown")
    return filled_df.withColumns(
        {"charger_util_rate": util, "pricing_zone": zone_or_unknown}
    )


def _densify_sheets(
    matrices: Mapping[str, DataFrame],
    block_headers: DataFrame,
    slots_df: DataFrame,
    num_long_rows: int,
) -> DataFrame:
    """Return one wide row per sheet and slot, with null for each matrix that lacks that row."""
    expected_df = (
        block_headers.select(*_SHEET_BLOCK_KEY).distinct().join(slots_df, "block")
    )
    observed_df = union_measures(matrices).join(slots_df, "timestamp_idx")
    combined_df = repartition_for_rows(
        expected_df.unionByName(observed_df, allowMissingColumns=True),
        num_long_rows,
        *_SHEET_BLOCK_KEY,
    )
    cells_by_measure = {
        measure: F.first(
            F.when(F.col("measure") == measure, F.col("cells")), ignorenulls=True
        )
        for measure in matrices
    }
    return combined_df.groupBy("sheet_id", *slots_df.columns).agg(
        *alias_columns(**cells_by_measure)
    )


def _unpivot_readings(
    sheets_df: DataFrame,
    block_headers: DataFrame,
    measures: Iterable[str],
    spec: SeriesSpec,
    profiles_df: DataFrame | None = None,
) -> DataFrame:
    """Unpivot to long rows, nulling invalid values and adding ``<measure>_told`` for neighbour lookups."""
    if profiles_df is not None:
        block_headers = block_headers.join(profiles_df, list(spec.key))
    long_df = extract_cell_values(
        sheets_df.join(block_headers.hint("merge"), _SHEET_BLOCK_KEY)
    )
    valid_cols = {
        name: F.when(is_finite(name) & (F.col(name) >= 0), F.col(name))
        for name in measures
    }
    profile_cols = {
        f"{name}_usual": _interpolate_daily_profile(F.col(f"{name}_day"))
        for name in measures
        if profiles_df is not None
    }

    def build_reading_struct(measure: str) -> Column:
        fields = alias_columns(value=F.col(measure), time=F.col("time"))
        fields += alias_columns(usual=F.col(f"{measure}_usual")) if profile_cols else []
        fields += ["place"] if spec.has_places else []
        is_unmasked = F.lit(True) if spec.hidden is None else ~spec.hidden
        return F.when(F.isnotnull(measure) & is_unmasked, F.struct(*fields))

    return long_df.withColumns(valid_cols | profile_cols).withColumns(
        {f"{m}_told": build_reading_struct(m) for m in measures}
    )


def _build_daily_profiles(
    readings_df: DataFrame, measures: Iterable[str], spec: SeriesSpec
) -> DataFrame:
    """Build ``<measure>_day`` for each series: a map from hour of day to mean reading."""
    means = (F.avg(f"{name}_told.value").alias(name) for name in measures)
    hourly_df = readings_df.groupBy(*spec.key, F.hour("timestamp").alias("hour")).agg(
        *means
    )
    profiles = {
        f"{m}_day": F.map_from_entries(F.collect_list(F.struct("hour", m)))
        for m in measures
    }
    return materialize(hourly_df.groupBy(*spec.key).agg(*alias_columns(**profiles)))


def _interpolate_daily_profile(profile: Column) -> Column:
    """Interpolate linearly between hourly means, anchoring each mean at the midpoint of its hour."""
    hour = F.hour("timestamp")
    minutes_from_midpoint = F.minute("timestamp") - 30
    current_mean = F.try_element_at(profile, hour)
    adjacent_mean = F.try_element_at(
        profile, (hour + F.when(minutes_from_midpoint < 0, 23).otherwise(1)) % 24
    )
    return (
        current_mean
        + F.coalesce(adjacent_mean - current_mean, F.lit(0.0))
        * F.abs(minutes_from_midpoint)
        / 60
    )


def _find_block_boundary_readings(
    readings_df: DataFrame,
    header_cols: Sequence[str],
    measures: Iterable[str],
    spec: SeriesSpec,
) -> DataFrame:
    """For each header and block, find the last valid reading before the block and the first after it."""
    boundary_aggs, neighbour_cols = {}, {}
    for measure in measures:
        reading, fields = (
            F.col(f"{measure}_told"),
            readings_df.schema[f"{measure}_told"].dataType.names,
        )
        position = F.when(reading.isNotNull(), F.col("place"))
        for side, agg_fn, order in (
            ("before", F.max_by, "ASC"),
            ("after", F.min_by, "DESC"),
        ):
            name = f"{measure}_{side}"
            window_sql = f"PARTITION BY {', '.join(spec.key)} ORDER BY block {order}"
            boundary_fields = (
                agg_fn(reading[field], position).alias(field) for field in fields
            )
            boundary_aggs[name] = F.when(
                F.count(position) > 0, F.struct(*boundary_fields)
            )
            neighbour_cols[name] = F.expr(
                f"lag({name}) IGNORE NULLS OVER ({window_sql})"
            )
    return (
        readings_df.groupBy(*header_cols, "block")
        .agg(*alias_columns(**boundary_aggs))
        .withColumns(neighbour_cols)
    )


def _estimate(measure: str, max_gap: timedelta | None, seasonal: bool) -> Column:
    before = F.col(f"{measure}_before")
    after = F.col(f"{measure}_after")
    if measure in STEPWISE_MEASURES:
        return before.value
    value = interpolate_seasonal(measure) if seasonal else interpolate_linear(measure)
    if max_gap is None:
        return value
    return F.when(after.time - before.time <= max_gap // timedelta.resolution, value)
