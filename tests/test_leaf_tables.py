"""Leaf lookup tables must give the same predictions as tree traversal."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest

from tests.support import assert_same_rows, physical_plan
from voltfare.config import BoostingConfig
from voltfare.models import boosting
from voltfare.models.bundles import bundle_features
from voltfare.models.leaf_tables import MAX_LEAVES, LeafTables


@pytest.mark.parametrize(
    ("depth", "is_looked_up"), [(0, True), (3, True), (6, True), (7, False)]
)
def test_lookup_predictions_match_tree_traversal(
    spark, monkeypatch, depth, is_looked_up
):
    columns = ["id", "id % 2 AS a", "id DIV 2 % 7 AS b", "nullif(id % 301, 5) / 9 AS c"]
    df = spark.range(9000).selectExpr(*columns, "9 * a + 3 * b + c + sin(id) / 9 AS y")
    model = boosting.fit(
        df, ["a", "b", "c"], "y", BoostingConfig(trees=3, depth=depth, levels=300)
    )
    traversal_df = model.predict(df)
    assert "ArrowEvalPython" not in physical_plan(traversal_df)

    monkeypatch.setattr(boosting, "WALKED_TREES", 0)
    predictions_df = replace(model).predict(df)
    assert ("ArrowEvalPython" in physical_plan(predictions_df)) == is_looked_up
    assert_same_rows(predictions_df, traversal_df)
    assert (
        predictions_df.toPandas().groupby(["a", "b", "c"])["prediction"].nunique().max()
        == 1
    )


@pytest.mark.parametrize(("rows", "distinct"), [(0, 0), (1, 1), (5000, 4)])
def test_lookup_deduplicates_rows_with_identical_bins(monkeypatch, rows, distinct):
    leaf_masks = [
        np.array([[0b1111], [right_mask]], np.uint8) for right_mask in (0b1100, 0b1010)
    ]
    tables = LeafTables(
        bundle_features([2, 2], 2), leaf_masks, np.arange(float(MAX_LEAVES))[None]
    )
    bins_a, bins_b = np.random.default_rng(0).integers(2, size=(2, rows))
    monkeypatch.setattr(
        np, "bitwise_count", bitwise_count_spy := Mock(wraps=np.bitwise_count)
    )
    assert list(tables.look_up([bins_a, bins_b])) == list(2 * bins_a + bins_b)
    assert (
        sum(len(call.args[0]) for call in bitwise_count_spy.call_args_list) == distinct
    )
