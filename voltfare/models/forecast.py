"""Forecast utilization using only calendar features, district attributes and district history.

The panel is divided into periods, such as days or episodes. To avoid leakage, both a row's features
and the model that predicts its period use only earlier periods. Features are constant within a
clock hour, so the panel is aggregated to hourly rows, a twelfth of its size. Each hourly row is
weighted by its slot count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltfare.config import FORECAST_BOOSTING, BoostingConfig
from voltfare.functions.columns import alias_columns
from voltfare.functions.numeric import clip, stable_round
from voltfare.models import boosting

HOUR_KEY = ("grid_id", "date", "hour")
KNOWN_FUTURE_COLUMNS = ("is_weekend", "cbd", "dynamic_pricing", "charger_count")
FEATURES = (
    "hour",
    "is_weekend",
    "district_kind",
    "charger_count",
    "past_util",
    "past_hour_util",
    "past_like_day_util",
)
TARGET = "observed_util"

# Sentinel for missing features. It is below all valid values, so a tree split can isolate it.
MISSING_VALUE = -1.0


def _historical_mean(*keys: str) -> Column:
    """Return the district's mean utilization in earlier periods, per combination of ``keys``.

    The window size is bounded by the number of hours in the date range.
    """
    district_window = Window.partitionBy("grid_id", *keys).orderBy("period")
    history = district_window.rangeBetween(Window.unboundedPreceding, -1)
    return F.sum(F.col(TARGET) * F.col("slots")).over(history) / F.sum("slots").over(
        history
    )


def build_hourly_examples(panel: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Build one row of features and target per integer ``period``, district and clock hour.

    Any ``extra_aggs`` over the panel rows are computed in the same pass.
    """
    aggs = alias_columns(
        **{name: F.max(name) for name in KNOWN_FUTURE_COLUMNS},
        observed_util=F.avg("charger_util_rate"),
        slots=F.count("*"),
        **extra_aggs,
    )
    hourly_df = panel.groupBy("period", *HOUR_KEY).agg(*aggs).repartition("grid_id")
    overall_mean = F.coalesce(_historical_mean(), F.lit(MISSING_VALUE))
    hour_mean = F.coalesce(_historical_mean("hour"), overall_mean)
    hour_day_type_mean = F.coalesce(_historical_mean("hour", "is_weekend"), hour_mean)
    return hourly_df.withColumns(
        {
            "district_kind": F.coalesce(
                F.expr("2 * cbd + dynamic_pricing"), F.lit(MISSING_VALUE)
            ),
            "past_util": stable_round(overall_mean),
            "past_hour_util": stable_round(hour_mean),
            "past_like_day_util": stable_round(hour_day_type_mean),
        }
    )


def predict_period(
    examples: DataFrame, period: int, trees: BoostingConfig = FORECAST_BOOSTING
) -> DataFrame:
    """Return one period's rows from :func:`build_hourly_examples` with ``predicted_util`` added.

    The result is empty if earlier periods provide no training rows.
    """
    train_df = examples.filter(f"period < {period}")
    test_df = examples.filter(f"period = {period}")
    try:
        model = boosting.fit(train_df, FEATURES, TARGET, trees, weight="slots")
    except boosting.NoTrainingRowsError:
        return test_df.limit(0).withColumn("predicted_util", F.lit(None).cast("double"))
    util = clip(F.col("prediction"), 0, 1)
    return model.predict(test_df).withColumn("predicted_util", util).drop("prediction")
