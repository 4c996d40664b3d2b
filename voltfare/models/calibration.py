"""Calibrate utilization point forecasts into congestion probabilities and prediction intervals.

Both are fitted on held-out data. The probability comes from isotonic regression (Zadrozny and
Elkan, 2002), which models the observed congestion rate as a non-decreasing function of the
forecast. The interval uses split conformal prediction (Lei et al., 2018): its half-width is the
quantile of the absolute errors at the target coverage. That coverage holds for any model, as long
as new days are exchangeable with the calibration days.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from math import ceil
from typing import Self

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltfare.functions.columns import alias_columns
from voltfare.functions.numeric import clip
from voltfare.operators.demand import SURGE_SHARE
from voltfare.operators.ordering import sort_report
from voltfare.operators.statistics import value_frequencies, order_statistic
from voltfare.runtime import materialize, create_small_df

# Rounding forecasts to this many decimals caps the curve at 10,001 points regardless of data size.
FORECAST_DECIMALS = 4
COVERAGE = 0.9

_CALIBRATION_SCHEMA = "corners array<double>, chances array<double>, half_width double, congested_share double"


@dataclass(frozen=True)
class Calibration:
    """Fitted calibration parameters. ``corners`` is empty if there were no calibration rows.

    Attributes:
        corners, chances: Breakpoints of the isotonic curve and the congestion probability at each.
            The probability is linear between breakpoints and constant outside their range.
        half_width: Half-width of the prediction interval around a forecast.
        congested_share: Base rate of congestion, used as the constant baseline prediction.
    """

    corners: Sequence[float] = ()
    chances: Sequence[float] = ()
    half_width: float = 1.0
    congested_share: float = 0.0

    @classmethod
    def from_table(cls, df: DataFrame) -> Self:
        """Load the output of :meth:`as_table`, for use on later forecasts from the same model."""
        return cls(**df.first().asDict())

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the calibration as a single-row DataFrame."""
        return create_small_df(spark, [asdict(self)], _CALIBRATION_SCHEMA)

    def apply(self, forecasts: DataFrame) -> DataFrame:
        """Add ``congestion_prob``, ``util_low`` and ``util_high`` to rows with a forecast.

        The probability comes from a lookup table of every rounded ``predicted_util`` from 0 to 1.
        If ``corners`` is empty, there is no curve to apply and the result is empty.
        """
        num_steps = 10**FORECAST_DECIMALS
        util = F.col("predicted_util")
        util_grid = np.arange(num_steps + 1) / num_steps
        probs = np.interp(util_grid, self.corners, self.chances) if self.corners else ()
        rows = (
            {"_step": step, "congestion_prob": prob} for step, prob in enumerate(probs)
        )
        lookup_df = create_small_df(
            forecasts.sparkSession, rows, "_step long, congestion_prob double"
        )
        quantized = forecasts.withColumn(
            "_step", F.rint(clip(util, 0, 1) * num_steps).cast("bigint")
        )
        low, high = (clip(util + sign * self.half_width, 0, 1) for sign in (-1, 1))
        calibrated = quantized.join(F.broadcast(lookup_df), "_step").drop("_step")
        return calibrated.withColumns({"util_low": low, "util_high": high})

    def scores(
        self, test_df: DataFrame, surge_threshold: float, by: Sequence[str] = ()
    ) -> DataFrame:
        """Evaluate the output of :meth:`apply` on held-out rows, overall or per group.

        ``brier`` is the mean squared error of the probability. It should be below two baselines:
        ``brier_constant``, which always predicts the base rate, and ``brier_flag``, which treats a
        forecast above ``surge_threshold`` as certain congestion. ``precision`` and ``recall``
        evaluate the surges recommended by the probability, and their ``_flag`` variants those
        recommended by the flag. ``coverage`` is the fraction of intervals that contain the
        observation; it is only guaranteed overall, not per group.
        """
        prob = F.col("congestion_prob")
        label = F.col("is_congested")
        predictions = {
            "": prob,
            "_flag": (F.col("predicted_util") > surge_threshold).cast("double"),
        }
        metrics = {"test_rows": F.count("*")}
        for suffix, prediction in predictions.items():
            true_positives = F.count_if((prediction > SURGE_SHARE) & (label == 1))
            metrics[f"brier{suffix}"] = F.avg((prediction - label) ** 2)
            metrics[f"precision{suffix}"] = F.try_divide(
                true_positives, F.count_if(prediction > SURGE_SHARE)
            )
            metrics[f"recall{suffix}"] = F.try_divide(true_positives, F.sum(label))
        low, high = F.col("util_low"), F.col("util_high")
        metrics |= {
            "brier_constant": F.avg((self.congested_share - label) ** 2),
            "coverage": F.avg(
                F.col("charger_util_rate").between(low, high).cast("int")
            ),
            "mean_width": F.avg(high - low),
        }
        return test_df.groupBy(*by).agg(*alias_columns(**metrics))


def calibrate(df: DataFrame, coverage: float = COVERAGE) -> Calibration:
    """Fit a calibration on all rows, which must have a rounded ``predicted_util`` and the actuals.

    The half-width is the exact ``ceil(coverage * (n + 1))``-th smallest absolute error. If there
    are too few rows for that rank, it falls back to 1, which gives an uninformative interval.
    """
    if not 0 < coverage < 1:
        raise ValueError("coverage must lie between 0 and 1")
    aggregates = alias_columns(
        share=F.avg("is_congested"), rows=F.count("*"), congested=F.sum("is_congested")
    )
    points = materialize(df.groupBy("predicted_util").agg(*aggregates))
    num_rows, num_congested = points.agg(F.sum("rows"), F.sum("congested")).first()
    if not num_rows:
        return Calibration()

    estimator = IsotonicRegression(
        featuresCol="predicted_util", labelCol="share", weightCol="rows"
    )
    model = estimator.fit(points.coalesce(1))
    errors = df.select(
        F.abs(F.col("charger_util_rate") - F.col("predicted_util")).alias("error")
    )
    rank = ceil(Fraction(str(coverage)) * (num_rows + 1))
    half_width = (
        order_statistic(value_frequencies(errors, "error"), rank)
        if rank <= num_rows
        else 1.0
    )
    breakpoints = model.boundaries.tolist()
    probs = model.predictions.tolist()
    return Calibration(breakpoints, probs, half_width, num_congested / num_rows)


def reliability_table(test_df: DataFrame, bins: int = 10) -> DataFrame:
    """Compare the mean predicted probability with the observed congestion rate in each bin."""
    bin_start = (
        F.least(F.floor(F.col("congestion_prob") * bins), F.lit(bins - 1)) / bins
    )
    metrics = alias_columns(
        test_rows=F.count("*"),
        mean_prob=F.avg("congestion_prob"),
        congested_share=F.avg("is_congested"),
    )
    return sort_report(
        test_df.groupBy(bin_start.alias("prob_from")).agg(*metrics), "prob_from"
    )
