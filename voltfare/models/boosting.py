"""Gradient-boosted regression trees on named columns, with reproducible training on any cluster.

Row subsampling is done per partition. Training rows are therefore repartitioned and sorted by value
first, so that the model depends only on the data and the configuration.

MLlib has less startup overhead per pass, while :mod:`voltfare.models.tree_growth` is much cheaper
per row, so the row count selects the backend. Both grow trees by the same rule, but draw different
random samples.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil

from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltfare.config import BoostingConfig
from voltfare.functions.columns import alias_columns
from voltfare.functions.numeric import stable_round
from voltfare.models import tree_growth
from voltfare.models.ensemble import as_mllib_model
from voltfare.models.leaf_tables import LeafTables, build_leaf_tables
from voltfare.models.levels import fit_bucketizer, subset_bucketizer
from voltfare.runtime import materialize
from voltfare.sources.folder import require_columns

# MLlib samples maxBins squared rows to find split candidates. This is the largest value whose square
# fits in an int32, so rare bins are not missed. MLlib only allocates bins for values that occur.
_SPLIT_SEARCH_BINS = 46_340

# Maximum number of training rows for which the MLlib backend is used.
MLLIB_ROWS = 1 << 20

# Maximum number of trees scored by traversing each one. Larger ensembles use leaf lookup tables.
WALKED_TREES = 64


class NoTrainingRowsError(ValueError):
    """Raised when there are no usable training rows."""


def _feature_vector(levels: Bucketizer) -> Column:
    return array_to_vector(F.array(*levels.getOutputCols())).alias("features")


def _bin_counts(levels: Bucketizer) -> list[int]:
    return [len(splits) - 1 for splits in levels.getSplitsArray()]


@dataclass(frozen=True)
class Regressor:
    """A fitted model: the feature bucketizer and the trees trained on its bins."""

    levels: Bucketizer
    trees: GBTRegressionModel

    @property
    def features(self) -> list[str]:
        """The model's input column names."""
        return self.levels.getInputCols()

    @cached_property
    def _tables(self) -> LeafTables | None:
        if self.trees.getNumTrees <= WALKED_TREES:
            return None
        return build_leaf_tables(
            SparkSession.active(), self.trees, _bin_counts(self.levels)
        )

    def predict(self, rows: DataFrame, name: str = "prediction") -> DataFrame:
        """Add the prediction as column ``name``, dropping rows with missing features."""
        require_columns(rows, self.features, "the model's input")
        binned = self.levels.transform(rows.dropna(subset=self.features))
        if leaf_tables := self._tables:
            prediction = leaf_tables.prediction(
                rows.sparkSession, self.levels.getOutputCols()
            )
            return binned.select(*rows.columns, prediction.alias(name))
        scored = self.trees.transform(
            binned.select(*rows.columns, _feature_vector(self.levels))
        )
        return scored.select(*rows.columns, F.col("prediction").alias(name))

    def unscorable(self, rows: DataFrame) -> DataFrame:
        """Return the rows that :meth:`predict` drops because of a null feature."""
        return rows.filter(" OR ".join(f"{name} IS NULL" for name in self.features))


def fit(
    rows: DataFrame,
    features: Sequence[str],
    target: str,
    boosting: BoostingConfig,
    weight: str | None = None,
    chosen: Bucketizer | None = None,
) -> Regressor:
    """Fit gradient-boosted trees on all rows with no missing feature or target.

    ``boosting.features``, if set, overrides ``features``. ``weight`` names a sample weight column.
    Pass a fitted bucketizer as ``chosen`` to reuse its bins across fits on the same rows.
    """
    features = boosting.features or features
    require_columns(rows, [*features, target], "the training table")
    label_and_weight = alias_columns(
        label=stable_round(target), weight=F.col(weight) if weight else F.lit(1)
    )
    valid_df = rows.dropna(subset=[*features, target]).select(
        *features, *label_and_weight
    )
    if not (num_rows := valid_df.count()):
        raise NoTrainingRowsError(
            "no row has all of the model's features and its target"
        )

    bucketizer = subset_bucketizer(
        features,
        chosen or fit_bucketizer(valid_df, num_rows, features, boosting.levels),
    )
    binned = bucketizer.transform(valid_df).drop(*features)
    num_partitions = ceil(num_rows / boosting.task_rows)
    if num_rows > MLLIB_ROWS:
        trees = tree_growth.fit_boosted_trees(
            binned, num_partitions, _bin_counts(bucketizer), boosting
        )
        return Regressor(
            bucketizer, as_mllib_model(rows.sparkSession, trees, len(features))
        )

    sorted_df = binned.repartition(
        num_partitions, *binned.columns
    ).sortWithinPartitions(*binned.columns)
    train_df = sorted_df.select(_feature_vector(bucketizer), "label", "weight")
    estimator = GBTRegressor(
        maxIter=boosting.trees,
        maxDepth=boosting.depth,
        stepSize=boosting.learning_rate,
        subsamplingRate=boosting.row_share,
        featureSubsetStrategy=str(float(boosting.feature_share)),
        maxBins=_SPLIT_SEARCH_BINS,
        weightCol="weight",
        seed=boosting.seed,
    )
    return Regressor(bucketizer, estimator.fit(materialize(train_df)))
