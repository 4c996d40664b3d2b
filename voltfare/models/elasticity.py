"""Estimate the price elasticity of demand by regressing log demand on log price.

The model has district and clock-hour fixed effects, with separate hour effects for business
districts and suburbs. The slope is therefore identified by hours in which a district's price moved
relative to its peers. The estimate is not causal: prices raised in response to high demand bias it
upward.
"""

from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltfare.functions.columns import alias_columns
from voltfare.models import fixed_effects
from voltfare.runtime import materialize, create_small_df

MEASURES = ("occupancy", "volume")
SEGMENTS = ("all", "cbd", "suburb")
FIT_KEY = ("measure", "segment")

# z-score for a two-sided 95% confidence interval.
CRITICAL_VALUE = 1.96

# Below these thresholds, the residual price variance and the standard error are rounding noise.
MIN_VARIANCE = 1e-10
MIN_STD_ERROR = 1e-6


def build_observations(panel: DataFrame) -> DataFrame:
    """Compute ``log_price`` and ``log_demand`` per measure, district and clock hour with demand.

    Both are logs of means over the same slots: those with a timestamp, a finite positive price and
    a finite non-negative reading, in districts where ``cbd`` is 0 or 1.
    """
    price = F.col("price")

    def log_means(measure: str) -> Column:
        reading = F.col(measure)
        is_valid = (reading >= 0) & (reading < inf)
        fields = alias_columns(
            measure=F.lit(measure),
            log_price=F.log(F.avg(F.when(is_valid, price))),
            log_demand=F.log(F.avg(F.when(is_valid, reading))),
        )
        return F.struct(*fields)

    valid_df = panel.filter(F.isnotnull("timestamp") & F.col("cbd").isin(0, 1))
    keys = ["grid_id", "cbd", "date", "hour"]
    by_hour = valid_df.filter((price > 0) & (price < inf)).groupBy(*keys)
    observations = by_hour.agg(F.array(*map(log_means, MEASURES)).alias("logs")).select(
        *keys, F.inline("logs")
    )
    return observations.filter(F.isnotnull("log_demand"))


def _district_moments(observations: DataFrame) -> DataFrame:
    """Sum residual cross-products per district, with a row for its segment and one for ``all``."""
    x, y = F.col("log_price"), F.col("log_demand")
    residuals = fixed_effects.residualize(
        observations,
        unit=["measure", "grid_id"],
        period=["measure", "cbd", "date", "hour"],
        values=["log_price", "log_demand"],
    )
    moments = alias_columns(n=F.count("*"), xx=F.sum(x * x), xy=F.sum(x * y))
    districts = materialize(
        residuals.groupBy("measure", "grid_id", "cbd").agg(*moments)
    )
    # The two segments share no fixed effects, so their residuals also apply to the pooled fit.
    segment = F.when(F.col("cbd") == 1, "cbd").otherwise("suburb")
    return districts.withColumn("segment", F.explode(F.array(segment, F.lit("all"))))


def estimate_elasticity(panel: DataFrame, assumed_elasticity: float) -> DataFrame:
    """Estimate the elasticity per measure and segment, and test it against ``assumed_elasticity``.

    Standard errors are clustered by district. The elasticity and its standard error are null if
    prices do not vary beyond the fixed effects. The standard error and ``assumption_rejected`` are
    also null if the standard error is effectively zero.
    """
    districts = _district_moments(build_observations(panel))
    count, sum_xx = F.sum("n"), F.sum("xx")
    slope = F.when(sum_xx / count >= MIN_VARIANCE, F.sum("xy") / sum_xx)
    slopes = districts.groupBy(*FIT_KEY).agg(slope.alias("elasticity"))

    score = F.col("xy") - F.col("elasticity") * F.col("xx")
    std_error = F.try_divide(F.sqrt(F.sum(score * score)), sum_xx)
    by_fit = districts.join(F.broadcast(slopes), list(FIT_KEY)).groupBy(
        *FIT_KEY, "elasticity"
    )
    fits = by_fit.agg(
        *alias_columns(
            observations=count, std_error=F.when(std_error >= MIN_STD_ERROR, std_error)
        )
    )

    key_rows = (
        {"measure": measure, "segment": segment}
        for measure in MEASURES
        for segment in SEGMENTS
    )
    all_fit_keys = create_small_df(
        panel.sparkSession, key_rows, "measure string, segment string"
    )
    is_rejected = F.abs(
        F.col("elasticity") - assumed_elasticity
    ) > CRITICAL_VALUE * F.col("std_error")
    return all_fit_keys.join(fits, list(FIT_KEY), "left").select(
        *FIT_KEY,
        F.coalesce("observations", F.lit(0)).alias("observations"),
        "elasticity",
        "std_error",
        is_rejected.cast("int").alias("assumption_rejected"),
    )
