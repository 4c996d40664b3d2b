"""Tests for stored manifests. The documents and all data and manifest corruption are synthetic."""

import pytest

from tests.llm import brute_force
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.llm.test_merkle import DOCUMENTS_SCHEMA
from tests.support import collect_rows
from voltfare.llm import jobs, manifest_store, merkle
from voltfare.sources.folder import Folder

ROWS = [(n, f"site {n % 2}", "en", 4, "Text" if n else None) for n in range(8)]
ROWS += [ROWS[7], (None, None, None, None, "no id")]


def write_documents(spark, path, rows):
    with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        f"{path}/documents.parquet"
    )
    return str(path)


@pytest.fixture(scope="module")
def manifest_dir(spark, tmp_path_factory):
    corpus_dir = write_documents(spark, tmp_path_factory.mktemp("corpus"), ROWS)
    jobs.write_manifest(spark, corpus_dir, corpus_dir)
    return corpus_dir


def test_verify_detects_changed_missing_and_added_documents(
    spark, tmp_path, manifest_dir
):
    modified_rows = [
        (*ROWS[0][:4], ""),
        ROWS[1],
        (2, "moved", *ROWS[2][2:]),
        ROWS[4],
        *ROWS[4:8],
        ROWS[9],
    ]
    data_dir = write_documents(
        spark, tmp_path, [*modified_rows, (8, "site 0", "en", 3, "new")]
    )
    root, _ = brute_force.merkle_manifest(ROWS, merkle.FANOUT)
    report = collect_rows(
        jobs.verify_manifest(spark, data_dir, manifest_dir, root), "doc_id"
    )
    assert [tuple(row.values()) for row in report] == [
        (0, 1, 1, 0, "changed"),
        (1, 1, 1, 1, "intact"),
        (2, 1, 1, 0, "changed"),
        (3, 1, 0, 0, "missing"),
        (4, 1, 2, 1, "added"),
        (5, 1, 1, 1, "intact"),
        (6, 1, 1, 1, "intact"),
        (7, 2, 1, 1, "missing"),
        (8, 0, 1, 0, "added"),
        (None, 1, 1, 1, "intact"),
    ]


def test_verify_raises_when_document_and_its_proof_are_both_deleted(
    spark, tmp_path, manifest_dir
):
    original = Folder(spark, manifest_dir)
    tampered = Folder(spark, tmp_path)
    tampered.write(
        manifest_store.SOURCES,
        spark.read.parquet(original.path(manifest_store.SOURCES)),
    )
    leaves_df = spark.read.parquet(original.path(manifest_store.LEAVES))
    tampered.write(manifest_store.LEAVES, leaves_df.filter("doc_id IS DISTINCT FROM 0"))
    with pytest.raises(manifest_store.UntrustedManifestError):
        jobs.verify_manifest(spark, write_documents(spark, tmp_path, ROWS[1:]))


def test_extended_manifest_matches_full_rebuild(spark, tmp_path, out_dir, manifest_dir):
    new_rows = [(7, "moved", "de", 1, "x"), (-1, "site 0", "en", 0, ""), (None,) * 5]
    data_dir = write_documents(spark, tmp_path, new_rows)
    sources_df = jobs.extend_manifest(spark, data_dir, out_dir, manifest_dir)
    merged_rows = [row for row in ROWS if row[0] != 7] + new_rows
    root, leaves = brute_force.merkle_manifest(merged_rows, merkle.FANOUT)
    assert {row["root"] for row in collect_rows(sources_df)} == {root}
    stored_df = spark.read.parquet(Folder(spark, out_dir).path(manifest_store.LEAVES))
    assert sorted(collect_rows(stored_df), key=repr) == sorted(leaves, key=repr)
    with pytest.raises(ValueError, match="folder of its own"):
        jobs.extend_manifest(spark, data_dir, f"file:{manifest_dir}/", manifest_dir)


def test_empty_manifest_reports_all_documents_as_added(spark, tmp_path, manifest_dir):
    empty_dir = write_documents(spark, tmp_path, [])
    jobs.write_manifest(spark, empty_dir, empty_dir)
    report = collect_rows(jobs.verify_manifest(spark, manifest_dir, empty_dir))
    assert {row["status"] for row in report} == {"added"}
