import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_column, physical_plan, collect_rows, sample_dir
from voltfare.llm import bitmap_rank, jobs, merkle
from voltfare.operators import skew
from voltfare.runtime import materialize

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
EDGE_IDS = [-(2**63), -4097, -4096, -65, -64, -1, 0, 63, 64, 4095, 4096, 2**63 - 1]


def assert_matches_reference_tree(manifest, rows, fanout):
    root, leaves = brute_force.merkle_manifest(rows, fanout)
    assert manifest.root == root
    assert sorted(collect_rows(manifest.leaves), key=repr) == sorted(leaves, key=repr)


def test_bitmaps_rank_dense_sparse_and_extreme_ids_without_sorting_rows(
    spark, scattered, monkeypatch
):
    monkeypatch.delattr(bitmap_rank, "number_rows")
    rng = random.Random(1)
    groups = {
        "dense": range(-5000, 9000),
        "mixed": rng.sample(range(50_000), 3000),
        "sparse": {rng.getrandbits(63) for _ in range(500)},
        None: EDGE_IDS,
    }
    df = make_df(
        spark,
        "name string, id long",
        ((name, id_) for name, ids in groups.items() for id_ in ids),
    )
    ranked_df = bitmap_rank.rank_rows(df, "name", "id", [])
    assert {tuple(row.values()) for row in collect_rows(ranked_df)} == {
        (name, id_, position, len(ids))
        for name, ids in groups.items()
        for position, id_ in enumerate(sorted(ids))
    }


def test_skewed_key_is_ranked_across_multiple_partitions(spark, scattered, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 500)
    columns = ["'all' AS name", "if(id % 3 = 0, 700, id) AS key", "id % 2 AS tie"]
    df = spark.range(0, 30_000, 1, 16).selectExpr(*columns)
    ranked_df = materialize(bitmap_rank.rank_rows(df, "name", "key", ["tie"]))
    actual = [
        (row["position"], (row["key"], row["tie"]))
        for row in collect_rows(ranked_df, "position")
    ]
    assert actual == list(
        enumerate(sorted((n if n % 3 else 700, n % 2) for n in range(30_000)))
    )
    assert (
        max(collect_column(ranked_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 9000
    )


@pytest.mark.parametrize("fanout", [3, merkle.FANOUT])
def test_trees_of_varying_shapes_match_reference(spark, fanout):
    # U+FF5E sorts before the emoji in UTF-8, and after it in UTF-16.
    sizes = {None: 1, "": 2, "a": 16, "B": 17, "～": 81, "😀": 257}
    sizes |= {f"site {i}": 1 for i in range(11)}
    ids = iter(random.Random(2).sample(range(-9000, 9000), sum(sizes.values())))
    rows = [
        (next(ids), source, "en", 3, "abc")
        for source, size in sizes.items()
        for _ in range(size)
    ]
    manifest = merkle.build_manifest(make_df(spark, DOCUMENTS_SCHEMA, rows), fanout)
    assert_matches_reference_tree(manifest, rows, fanout)
    assert all(collect_column(manifest.verify(F.col("leaf")), "verified"))


def test_proof_generation_uses_one_join_per_three_levels(spark, scattered):
    rows = [(n, "web" if n % 100 else "books", "en", 1, "a") for n in range(4200)]
    manifest = merkle.build_manifest(make_df(spark, DOCUMENTS_SCHEMA, rows))
    assert physical_plan(manifest.leaves).count("Join") == 2
    assert_matches_reference_tree(manifest, rows, merkle.FANOUT)


def test_nulls_ties_and_duplicate_rows_all_become_leaves(spark):
    rows = [
        (n // 2, "web", None, n, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "é" * 500_000])
    ]
    rows += [
        (None, "web", "", -1, "-"),
        (64, "web", "-", 0, ""),
        *rows[:3],
        *[(None,) * 5] * 2,
    ]
    manifest = merkle.build_manifest(
        with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    )
    assert_matches_reference_tree(manifest, rows, merkle.FANOUT)


def test_single_leaf_is_root_and_empty_input_has_no_root(spark):
    row = (5, "web", "en", 1, "a")
    assert_matches_reference_tree(
        merkle.build_manifest(make_df(spark, DOCUMENTS_SCHEMA, [row])), [row], 16
    )
    empty_df = make_df(spark, DOCUMENTS_SCHEMA, [])
    assert merkle.build_manifest(empty_df).root is None
    assert jobs.audit_texts(
        empty_df.withColumn("copy", F.col("text")), "copy"
    ).isEmpty()


def test_only_modified_texts_fail_proof_verification(spark):
    rows = [
        (n, f"site {n % 3}", "en", 4, "Text" if n % 10 else None) for n in range(60)
    ]
    # Simulate tampering with synthetic changes to three documents.
    tamper_expr = (
        "CASE doc_id WHEN 1 THEN 'text' WHEN 2 THEN NULL WHEN 10 THEN '' ELSE text END"
    )
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumn(
        "copy", F.expr(tamper_expr)
    )
    audit_rows = collect_rows(jobs.audit_texts(docs, "copy"), "doc_id")
    assert [row["doc_id"] for row in audit_rows if not row["verified"]] == [1, 2, 10]

    root, leaves = brute_force.merkle_manifest(rows, merkle.FANOUT)
    for row, leaf in zip(
        audit_rows, sorted(leaves, key=lambda leaf: leaf["doc_id"]), strict=True
    ):
        siblings = "".join(step["before"] + step["after"] for step in leaf["proof"])
        assert (row["root"], row["proof_sha256"]) == (
            root,
            brute_force.digest(siblings),
        )
    rows[1] = (*rows[1][:-1], "text")
    assert (
        audit_rows[1]["folded_root"]
        == brute_force.merkle_manifest(rows, merkle.FANOUT)[0]
    )


def test_stored_sample_proofs_reproduce_root(spark, out_dir):
    rows = [
        tuple(row[name] for name in merkle.HASHED_FIELDS)
        for row in sample_rows("documents")
    ]
    root, leaves = brute_force.merkle_manifest(rows, merkle.FANOUT)
    sources_df = jobs.write_manifest(spark, sample_dir("sf0.001"), out_dir)
    assert set(map(tuple, sources_df.collect())) == {
        (leaf["source"], leaf["subroot"], root) for leaf in leaves
    }
    stored_df = spark.read.parquet(f"{out_dir}/manifest_leaves.parquet")
    roots_df = stored_df.select(
        merkle.compute_root_from_proof(F.col("leaf"), F.col("proof")).alias("root")
    )
    assert Counter(collect_column(roots_df, "root")) == {root: len(rows)}
