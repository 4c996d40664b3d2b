"""Results must not change when key tables become too large to broadcast."""

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    largest_partition_share,
    physical_plan,
)
from voltfare.llm import rows, simhash
from voltfare.operators import skew
from voltfare.runtime import materialize


@pytest.mark.parametrize("limit", [0, rows.BROADCAST_ROWS])
def test_semi_and_anti_joins_match_exact_row_keys(spark, scattered, monkeypatch, limit):
    monkeypatch.setattr(rows, "BROADCAST_ROWS", limit)
    records = [
        (None, "a", "x", None, 1),
        (None, "a", None, "x", 1),
        (1, "a", "x", "x", 1),
    ] * 2
    input_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, records))
    keys_df = input_df.filter("lang IS NULL").select(rows.row_key(input_df))
    for how, condition in [("semi", "lang IS NULL"), ("anti", "lang = 'x'")]:
        filtered_df = rows.filter_by_row_keys(input_df, keys_df, how)
        assert ("Exchange hashpartitioning" in physical_plan(filtered_df)) == (
            not limit
        )
        assert filtered_df.dtypes == input_df.dtypes
        columns = ["doc_id", "lang", "source", "row_key"]
        assert_same_rows(
            filtered_df.select(*columns), input_df.filter(condition).select(*columns)
        )


def test_deduplicates_heavily_duplicated_input_without_broadcasting_keys(
    spark, scattered, monkeypatch
):
    monkeypatch.setattr(rows, "BROADCAST_ROWS", 0)
    input_df = make_documents(
        spark, [generate_text(n if n % 3 else 0, 30) for n in range(900)]
    )
    deduped_df = simhash.drop_near_duplicates(
        input_df, simhash.SimHashConfig(subtrie_keys=30)
    )
    assert collect_column(deduped_df, "doc_id", "doc_id") == [
        n for n in range(900) if n % 3 or n == 0
    ]


@pytest.mark.parametrize(
    ("how", "filter_words"), [("semi", rows.FILTER_WORDS), ("anti", 1)]
)
def test_hot_key_is_spread_across_partitions(
    spark, scattered, monkeypatch, how, filter_words
):
    monkeypatch.setattr(rows, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(rows, "FILTER_WORDS", filter_words)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 1000)
    columns = ["if(id % 3 = 0, 0, id) AS doc_id", "'a' AS text"]
    input_df = spark.range(0, 90_000, 1, 32).selectExpr(*columns)
    key_condition = "doc_id % 10 = 0" if how == "semi" else "doc_id % 10 > 0"
    keys_df = input_df.filter(key_condition).select(rows.row_key(input_df))
    filtered_df = materialize(rows.filter_by_row_keys(input_df, keys_df, how))
    assert_same_rows(filtered_df, input_df.filter("doc_id % 10 = 0"))
    assert largest_partition_share(filtered_df.filter("doc_id = 0")) < 0.35


def test_prefilter_flags_all_matches_with_few_false_positives(spark):
    input_df = spark.range(200_000).selectExpr("id AS doc_id", "string(id) AS text")
    keys_df = input_df.select(rows.row_key(input_df))
    candidates_df = rows.flag_candidate_rows(
        keys_df, keys_df.filter("row_key.doc_id < 49000"), 49_000
    ).filter("is_suspect")
    assert candidates_df.filter("row_key.doc_id < 49000").count() == 49_000
    assert candidates_df.count() - 49_000 < 0.02 * 151_000
