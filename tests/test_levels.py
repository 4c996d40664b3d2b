"""Column-wise and cell-wise value counts must produce the same bucket splits."""

from voltfare.models import levels


def test_large_tables_use_column_wise_value_counts(spark, monkeypatch):
    columns = [
        "double(id % 7) AS a",
        "sqrt(id % 500) AS b",
        "(id % 3 - 1D) * (id % 2) AS zeros",
    ]
    df = spark.range(0, 50_000, 1, 2).selectExpr(*columns)
    expected = levels.fit_bucketizer(df, 50_000, df.columns, 16).getSplitsArray()
    monkeypatch.setattr(levels, "TASK_ROWS", 0)
    assert (
        levels.fit_bucketizer(df, 50_000, df.columns, 16).getSplitsArray() == expected
    )
    counts_df = levels._partial_counts(df, 50_000)
    assert tuple(counts_df.selectExpr("count(*)", "sum(rows)").first()) == (
        2 * 511,
        150_000,
    )
