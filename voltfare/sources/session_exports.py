"""Parsing of nested JSON session exports, given as one ``(export_id, body)`` row per file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltfare.functions.text import is_json, json_fields, parse_json
from voltfare.sources.schemas import RAW_SESSIONS

# JSON field to column name mappings for exported sessions and customer requests.
SESSION_FIELDS = {
    "sessionID": "session_id",
    "stationID": "station_id",
    "siteID": "site_id",
    "spaceID": "space_id",
    "connectionTime": "connection_time",
    "disconnectTime": "disconnect_time",
    "doneChargingTime": "done_charging_time",
    "kWhDelivered": "kwh_delivered",
    "userID": "user_id",
}
REQUEST_FIELDS = {
    "WhPerMile": "wh_per_mile",
    "kWhRequested": "kwh_requested",
    "milesRequested": "miles_requested",
    "minutesAvailable": "minutes_available",
    "requestedDeparture": "requested_departure",
}


def _to_ddl(fields: dict[str, str]) -> str:
    return ", ".join(
        f"{f} {RAW_SESSIONS[c].dataType.simpleString()}" for f, c in fields.items()
    )


# Read arrays as strings and parse each element separately. Otherwise a single element of the
# wrong type would make Spark discard the whole array.
EXPORT_SCHEMA = "_items array<string>"
SESSION_SCHEMA = f"{_to_ddl(SESSION_FIELDS)}, userInputs array<string>"
REQUEST_SCHEMA = _to_ddl(REQUEST_FIELDS)


def flatten(exports_df: DataFrame) -> DataFrame:
    """Flatten exports to one raw row per session, including its first customer request."""
    exploded_items = F.posexplode(parse_json("body", EXPORT_SCHEMA)["_items"]).alias(
        "place", "text"
    )
    parsed_df = (
        exports_df.select("export_id", exploded_items)
        .withColumn("item", json_fields("text", SESSION_SCHEMA))
        .withColumn("request", json_fields(F.get("item.userInputs", 0), REQUEST_SCHEMA))
    )
    return parsed_df.select(
        "export_id",
        (F.col("place") + 1).alias("item_no"),
        *(
            F.col(f"item.{field}").alias(column)
            for field, column in SESSION_FIELDS.items()
        ),
        F.coalesce(F.array_size("item.userInputs"), F.lit(0)).alias("input_count"),
        *(
            F.col(f"request.{field}").alias(column)
            for field, column in REQUEST_FIELDS.items()
        ),
    )


def unreadable(exports_df: DataFrame) -> DataFrame:
    """Return the exports whose body is null or invalid JSON, with a ``reason`` column."""
    reason = F.when(F.isnull("body"), "missing").otherwise("invalid_json")
    return exports_df.filter(~is_json("body")).withColumn("reason", reason)
