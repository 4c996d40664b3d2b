"""Schemas of the raw inputs and of the intermediate tables shared between jobs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIME = DateType(), TimestampNTZType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _fields_of_type(data_type: DataType, names: str) -> dict[str, DataType]:
    return dict.fromkeys(names.split(), data_type)


# The four measures recorded per district and five-minute slot, each delivered as its own matrix.
MEASURES = ("occupancy", "price", "duration", "volume")
ZONES = ("surge", "discount", "standard")
SESSION_TIME_COLUMNS = ("connection_time", "disconnect_time", "done_charging_time")

_SESSION_ID_FIELDS = _fields_of_type(STRING, "session_id station_id site_id space_id")
_REQUEST_FIELDS = {
    **_fields_of_type(
        DOUBLE, "wh_per_mile kwh_requested miles_requested minutes_available"
    ),
    "requested_departure": STRING,
}
_DISTRICT_FIELDS = {
    **_fields_of_type(LONG, "charger_count fast_count slow_count"),
    **_fields_of_type(DOUBLE, "area lon la"),
    **_fields_of_type(INT, "cbd dynamic_pricing"),
}

RAW_SESSIONS = struct(
    **_SESSION_ID_FIELDS,
    **dict.fromkeys(SESSION_TIME_COLUMNS, STRING),
    kwh_delivered=DOUBLE,
    user_id=STRING,
    **_REQUEST_FIELDS,
    **_fields_of_type(
        STRING, "export_meta export_end min_kwh export_site export_start export_items"
    ),
    **_fields_of_type(
        STRING, "record_id user_inputs payment_required timezone modified_at cluster_id"
    ),
    user_id_1=STRING,
    received_at=TIME,
)
MATRIX = struct(
    sheet_id=LONG, timestamp_idx=LONG, cells=ArrayType(DOUBLE), received_at=TIME
)
DISTRICTS = struct(grid_id=LONG, **_DISTRICT_FIELDS)
TIME_PARTS = ("year", "month", "day", "hour", "minute", "second")

SESSIONS = struct(
    **_SESSION_ID_FIELDS,
    **dict.fromkeys(SESSION_TIME_COLUMNS, TIME),
    **_fields_of_type(DOUBLE, "kwh_delivered revenue_per_kwh"),
    **_fields_of_type(DOUBLE, "session_duration_hr charging_duration_hr idle_time_hr"),
    **_fields_of_type(
        DOUBLE, "charger_util_rate revenue_per_session energy_cost_per_kwh"
    ),
    hour_slot=TIME,
    queue_length_proxy=LONG,
    is_congested=INT,
    daily_sessions=LONG,
    **_fields_of_type(DOUBLE, "occupancy_density idle_opportunity_cost"),
    date=DATE,
    **_fields_of_type(INT, "hour day_of_week month is_weekend is_peak_hour"),
    time_of_day=STRING,
    user_info_available=INT,
    user_id=STRING,
    user_inputs_available=INT,
    **_REQUEST_FIELDS,
    price_sensitivity=DOUBLE,
)

_READING_FIELDS = {
    "timestamp_idx": LONG,
    "timestamp": TIME,
    "grid_id": LONG,
    **dict.fromkeys(MEASURES, DOUBLE),
}
READINGS = struct(**_READING_FIELDS)
ALIGNED_PANEL = struct(**_READING_FIELDS, **_DISTRICT_FIELDS)
PANEL = struct(
    **_READING_FIELDS,
    **_DISTRICT_FIELDS,
    **_fields_of_type(INT, "hour minute day_of_week day_of_month month"),
    date=DATE,
    is_weekend=INT,
    time_of_day=STRING,
    is_peak_hr=INT,
    **_fields_of_type(
        DOUBLE, "charger_util_rate est_kwh_per_session actual_price revenue_per_session"
    ),
    **_fields_of_type(
        DOUBLE,
        "energy_cost_per_kwh demand_supply_ratio queue_length_proxy occupancy_density",
    ),
    **_fields_of_type(INT, "is_congested is_underutilized"),
    pricing_zone=STRING,
    rolling_3h_volume=DOUBLE,
    **_fields_of_type(
        DOUBLE, "actual_total_revenue baseline_total_revenue actual_vs_baseline"
    ),
)

ZONE_METRICS = struct(
    zones_count=LONG,
    **_fields_of_type(
        DOUBLE, "util_before util_after util_change mean_tariff revenue_gain_pct"
    ),
)
METRICS = struct(
    episode=INT,
    **_fields_of_type(
        DOUBLE, "revenue_gain_pct total_dynamic_revenue total_baseline_revenue"
    ),
    **_fields_of_type(
        DOUBLE, "charger_util_before charger_util_after charger_util_change"
    ),
    **{
        f"{zone}_{field.name}": field.dataType
        for zone in ZONES
        for field in ZONE_METRICS
    },
    **_fields_of_type(
        DOUBLE, "offpeak_sessions_before offpeak_sessions_after offpeak_uplift_pct"
    ),
    **_fields_of_type(DOUBLE, "queue_before queue_after wait_reduction_minutes"),
    **_fields_of_type(
        DOUBLE, "avg_price_change_pct customer_response_rate elasticity_assumption"
    ),
    **_fields_of_type(
        DOUBLE, "pricing_efficiency_score baseline_efficiency efficiency_improvement"
    ),
    evaluated_at=TIME,
)

# The six metrics that summarize an episode.
HEADLINE_METRICS = (
    "revenue_gain_pct",
    "charger_util_change",
    "offpeak_uplift_pct",
    "wait_reduction_minutes",
    "customer_response_rate",
    "pricing_efficiency_score",
)

TABLES = {
    "charging_sessions": RAW_SESSIONS,
    "session_exports": struct(export_id=LONG, body=STRING),
    **{f"{measure}_matrix": MATRIX for measure in MEASURES},
    "matrix_headers": struct(grid_id=LONG, sheet_id=LONG, cell_no=INT),
    "matrix_files": struct(file_id=LONG, measure=STRING, content=STRING),
    "districts": DISTRICTS,
    "time_slots": struct(timestamp_idx=LONG, **dict.fromkeys(TIME_PARTS, INT)),
    "tariff_plans": struct(
        grid_id=LONG, plan_name=STRING, hour=INT, tariff_kwh=DOUBLE, submitted_at=TIME
    ),
    "saved_runs": struct(
        run_id=LONG,
        saved_at=TIME,
        **_fields_of_type(STRING, "demand_state pricing_state monitor_state"),
    ),
    "sessions": SESSIONS,
    "panel": PANEL,
    "metrics": METRICS,
}


def subset(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named columns of ``schema``, in the given order."""
    return StructType([schema[name] for name in names])
