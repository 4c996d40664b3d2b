import zlib
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows, sample_dir, settings, stopping_at
from voltfare.llm import jobs, shards
from voltfare.llm.packing import SequenceConfig
from voltfare.llm.permutation import FeistelPermutation

SHORT_SEQUENCES = SequenceConfig(length=100)
SMALL_SHARDS = shards.ShardingConfig(shard_sequences=64, pad_id=7)
TEXTS = [*EDGE_CASE_TEXTS, generate_text(1, 8000), generate_text(2), generate_text(2)]


def read_shard_bytes(shard_dir):
    return [path.read_bytes() for path in sorted(Path(shard_dir).glob("*.bin"))]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    shard_dir = str(tmp_path_factory.mktemp("with space"))
    input_df = with_conflicting_columns(
        make_documents(spark, TEXTS, [None] * len(TEXTS))
    )
    return shard_dir, collect_rows(
        shards.write_shards(input_df, shard_dir, SHORT_SEQUENCES, SMALL_SHARDS), "slot"
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 65_537])
def test_permutation_is_bijective(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert np.array_equal(np.sort(slots), indices)
    assert np.array_equal(permutation.backward(slots), indices)
    with pytest.raises(ValueError, match="range"):
        permutation.forward([size])


def test_different_keys_give_uncorrelated_permutations_on_large_domain():
    indices = np.arange(10_000)
    first, second = (FeistelPermutation(10**13, key).forward(indices) for key in "ab")
    correlations = np.corrcoef([indices, first, np.roll(first, 1), second]) - np.eye(4)
    assert np.abs(correlations).max() < 0.05 and first.mean() == pytest.approx(
        5e12, rel=0.05
    )


def test_inverting_shuffle_restores_token_stream(written):
    shard_dir, index = written
    manifest = shards.read_manifest(shard_dir)
    records = list(shards.read_sequences(shard_dir))
    encoded = brute_force.token_ids(SHORT_SEQUENCES.tokenizer_path, TEXTS)
    stream = [id_ for ids in encoded for id_ in (*ids, 1)]
    slots = manifest.permutation().forward(range(manifest.sequences))
    padding = [7] * (-len(stream) % 100)
    assert (
        np.concatenate([records[slot] for slot in slots]).tolist() == stream + padding
    )
    assert (manifest.tokenizer, manifest.end_id) == ("word_bpe_49k.json", 1)
    assert (manifest.dtype, manifest.tokens) == (
        "<u2",
        sum(row["n_tokens"] for row in index),
    )

    shard_bytes = read_shard_bytes(shard_dir)
    assert len(shard_bytes) == manifest.shards > 3 and {
        len(data) for data in shard_bytes[:-1]
    } == {64 * 200}
    for slot, row in enumerate(index):
        record = shard_bytes[row["shard"]][row["byte_offset"] :][:200]
        assert row["slot"] == slot == slots[row["sequence_id"]]
        assert record == records[slot].tobytes() and row["crc32"] == zlib.crc32(record)


@pytest.mark.parametrize("first_slot", [1, 63, 64, 200, 10**6])
def test_reading_resumes_at_any_slot(written, first_slot):
    all_records, resumed = (
        list(shards.read_sequences(written[0], start)) for start in (0, first_slot)
    )
    assert np.array_equal(resumed, all_records[first_slot:])


def test_retry_overwrites_interrupted_write_but_not_completed_write(
    spark, out_dir, written
):
    input_df = make_documents(spark, TEXTS)
    with stopping_at(shards, "_new_file"):
        shards.write_shards(
            input_df, out_dir, SHORT_SEQUENCES, replace(SMALL_SHARDS, key="another")
        )
    assert read_shard_bytes(out_dir) != read_shard_bytes(written[0])
    shards.write_shards(input_df, out_dir, SHORT_SEQUENCES, SMALL_SHARDS)
    with pytest.raises(FileExistsError):
        shards.write_shards(input_df.limit(1), out_dir)
    assert read_shard_bytes(out_dir) == read_shard_bytes(written[0])


@pytest.mark.parametrize("split_bytes", ["4k", "1g"])
def test_shard_bytes_are_independent_of_input_splits(
    spark, tmp_path, out_dir, written, split_bytes
):
    (table_dir := tmp_path / "documents.parquet").mkdir()
    for name, texts in [("a.parquet", TEXTS[:5]), ("b.parquet", TEXTS[5:])]:
        pq.write_table(pa.table({"text": texts}), table_dir / name, row_group_size=2)
    split_conf = {"maxPartitionBytes": split_bytes, "openCostInBytes": "0"}
    with settings(
        spark, {f"spark.sql.files.{name}": value for name, value in split_conf.items()}
    ):
        jobs.write_training_shards(
            spark, str(tmp_path), out_dir, SHORT_SEQUENCES, SMALL_SHARDS
        )
    assert read_shard_bytes(out_dir) == read_shard_bytes(written[0])


def test_large_token_ids_use_four_bytes(spark, out_dir):
    shards.write_shards(
        make_documents(spark, [None]), out_dir, SequenceConfig(length=2, end_id=70_000)
    )
    assert [ids.tolist() for ids in shards.read_sequences(out_dir)] == [[70_000, 0]]


def test_empty_input_writes_empty_dataset(spark, out_dir):
    assert shards.write_shards(make_documents(spark, []), out_dir).isEmpty()
    assert list(shards.read_sequences(out_dir)) == []


def test_sample_data_round_trips_through_shards(spark, out_dir):
    index_df = jobs.write_training_shards(spark, sample_dir("sf0.001"), out_dir)
    index = collect_rows(index_df, "sequence_id")
    records = list(shards.read_sequences(out_dir))
    texts = [row["text"] for row in sample_rows("documents")]
    stream = np.concatenate([records[row["slot"]][: row["n_tokens"]] for row in index])
    expected = brute_force.token_ids(SHORT_SEQUENCES.tokenizer_path, texts)
    assert stream.tolist() == [id_ for ids in expected for id_ in (*ids, 1)]
