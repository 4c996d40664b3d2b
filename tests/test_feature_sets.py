import numpy as np
import pytest
from voltfare.config import BoostingConfig
from voltfare.plans import modelling
from voltfare.sources.folder import MissingColumnsError

SMALL_BOOSTING = BoostingConfig(trees=3)
KEY_COLUMNS = ["grid_id", "timestamp_idx"]


def split_by_feature_set(result_df):
    groups = result_df.toPandas().groupby("feature_set")
    return {name: rows.set_index(KEY_COLUMNS).sort_index() for name, rows in groups}


def test_rows_unusable_by_one_feature_set_are_excluded_from_all(spark, odd_dir):
    feature_sets = {"clock": ["hour"], "priced": ["hour", "price"]}
    results = split_by_feature_set(
        modelling.compare_demand_features(
            spark, odd_dir, None, feature_sets, SMALL_BOOSTING
        )
    )
    assert results["clock"].is_holdout.equals(results["priced"].is_holdout)


def test_rejects_feature_missing_from_panel(spark, odd_dir):
    with pytest.raises(MissingColumnsError, match="rainfall"):
        modelling.compare_demand_features(
            spark, odd_dir, feature_sets={"wet": ["rainfall"]}
        )


@pytest.mark.parametrize("lists", [{}, {"none": []}, {"../up": ["hour"]}])
def test_rejects_empty_feature_sets_and_invalid_names(spark, odd_dir, lists):
    with pytest.raises(ValueError, match="feature set"):
        modelling.compare_demand_features(spark, odd_dir, feature_sets=lists)
