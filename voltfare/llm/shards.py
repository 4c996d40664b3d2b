"""Write a corpus as binary token shards, pre-shuffled into training order.

Documents are concatenated into one token stream, which is split into fixed-length sequences. A
keyed permutation assigns each sequence a slot (its position in the training order), and each task
writes one slot range to one file at a fixed stride. A trainer reads the files sequentially and can
resume from any step with a single seek.

A dataset is a directory of ``shard-NNNNNN.bin`` files, an ``index.parquet`` table and a
``manifest.json``, which is written last as the completion marker. It can be stored on any file
system that both Spark and PyArrow can access.
"""

import json
import os
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from hashlib import sha256
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voltfare.llm.arrays import iter_equal_runs
from voltfare.llm.packing import SequenceConfig
from voltfare.llm.permutation import FeistelPermutation
from voltfare.llm.rows import broadcast_if_small
from voltfare.llm.tokens import library_encoder, read_tokenizer, resolve_tokenizer_path
from voltfare.llm.workers import prepare_workers, iter_text_slices
from voltfare.operators.ordering import sum_before
from voltfare.runtime import materialize
from voltfare.sources import files
from voltfare.sources.folder import Folder

MANIFEST = "manifest.json"
INDEX = "slot long, sequence_id long, shard long, byte_offset long, n_tokens long, crc32 long"


@dataclass(frozen=True)
class ShardingConfig:
    """Shuffle order and file layout of a dataset.

    Attributes:
        key: Seed for the permutation. Use a different key for each epoch.
        shard_sequences: Number of sequences per shard file.
        pad_id: Token ID used to pad the last sequence of the stream.
    """

    key: str = "epoch-0"
    shard_sequences: int = 4096
    pad_id: int = 0


@dataclass(frozen=True)
class Manifest:
    """Metadata a reader needs to locate any slot and decode its token IDs.

    ``dtype`` is the NumPy dtype of the token IDs, and ``tokenizer`` is the tokenizer's file name.
    """

    tokens: int
    sequence_length: int
    dtype: str
    key: str
    shard_sequences: int
    pad_id: int
    end_id: int | None = None
    tokenizer: str | None = None
    tokenizer_sha256: str | None = None

    @property
    def sequences(self) -> int:
        """Number of sequences, which is also the number of slots."""
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        """Number of shard files."""
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    def permutation(self) -> FeistelPermutation:
        """Return the permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.sequences, self.key)


def write_shards(
    documents: DataFrame,
    out_dir: str | None = None,
    sequence_config: SequenceConfig = SequenceConfig(),
    sharding_config: ShardingConfig = ShardingConfig(),
    part: Column | None = None,
) -> DataFrame:
    """Tokenize ``text`` without truncation and write the dataset, using 16-bit IDs if they all fit.

    The token stream is ordered by ``part``, then by input row order. Rows with the same ``part``
    must be contiguous within a single partition. ``part`` defaults to the Spark partition ID; with
    :func:`file_order_key`, the same files and key produce byte-identical output on any cluster.

    A null or empty text produces only the end token. Duplicate rows are all written, and other
    columns are ignored. Empty input produces a dataset with no shards. Task retries are idempotent.

    Returns:
        The index, with one row per sequence: ``slot``, ``sequence_id`` (position in the stream),
        ``shard``, ``byte_offset``, ``n_tokens`` (excluding padding) and the ``crc32`` of its bytes.

    Raises:
        FileExistsError: If ``out_dir`` contains a complete dataset, which a trainer may be reading.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    root = files.qualify_path(spark, Folder(spark, out_dir).root)
    filesystem, base_path = _resolve_filesystem(root)
    if filesystem.get_file_info(f"{base_path}/{MANIFEST}").is_file:
        raise FileExistsError(f"{root} already holds a dataset")
    filesystem.create_dir(base_path)

    definition = read_tokenizer(sequence_config.tokenizer_path)
    vocabulary = Tokenizer.from_str(definition).get_vocab()
    max_token_id = max(
        *vocabulary.values(), sequence_config.end_id, sharding_config.pad_id
    )
    dtype = "<u2" if max_token_id < 1 << 16 else "<u4"
    tokenize = partial(
        _tokenize, definition=definition, end_id=sequence_config.end_id, dtype=dtype
    )
    part = F.spark_partition_id() if part is None else part
    texts_df = documents.select(
        "text", part.alias("part"), F.xxhash64(part).alias("part_hash")
    )
    chunk_schema = (
        f"part {dict(texts_df.dtypes)['part']}, before long, tokens long, ids binary"
    )
    chunks_df = materialize(texts_df.mapInArrow(tokenize, chunk_schema))

    # Per-part token totals are enough to compute every chunk's offset in the stream.
    part_totals_df = materialize(
        chunks_df.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    )
    num_parts, total_tokens = part_totals_df.agg(F.count("*"), F.sum("tokens")).first()
    tokenizer_path = resolve_tokenizer_path(sequence_config.tokenizer_path)
    manifest = Manifest(
        total_tokens or 0,
        sequence_config.length,
        dtype,
        **asdict(sharding_config),
        end_id=sequence_config.end_id,
        tokenizer=tokenizer_path.name,
        tokenizer_sha256=sha256(tokenizer_path.read_bytes()).hexdigest(),
    )
    part_offset = sum_before("tokens", Window.orderBy("part"))
    offsets_df = part_totals_df.select(
        F.xxhash64("part").alias("part_hash"), part_offset.alias("start")
    )
    offset_chunks_df = chunks_df.join(
        broadcast_if_small(offsets_df, num_parts),
        F.xxhash64("part") == F.col("part_hash"),
    )
    offset_chunks_df = offset_chunks_df.selectExpr("start + before AS start", "ids")

    split_chunks = partial(_split_into_fragments, manifest=manifest)
    fragments_df = offset_chunks_df.mapInArrow(
        split_chunks, "slot long, start long, ids binary"
    )
    # Slots are dense, so the range partition boundaries are known without sampling.
    shard = F.expr(f"int(slot DIV {manifest.shard_sequences})")
    partitioned_df = fragments_df.repartitionById(max(manifest.shards, 1), shard)
    partitioned_df = partitioned_df.sortWithinPartitions("slot", "start")
    index_df = partitioned_df.mapInArrow(
        partial(_write_shard_files, root=root, manifest=manifest), INDEX
    )
    index_df = Folder(spark, root).write("index", index_df)
    with _new_file(root, MANIFEST) as file:
        file.write(json.dumps(asdict(manifest), indent=2).encode())
    return index_df


def file_order_key() -> Column:
    """Return a ``part`` key that orders documents read directly from files by path and offset."""
    return F.struct("_metadata.file_path", "_metadata.file_block_start")


def read_manifest(root: str) -> Manifest:
    """Read the manifest of a complete dataset."""
    filesystem, base_path = _resolve_filesystem(root)
    with filesystem.open_input_stream(f"{base_path}/{MANIFEST}") as file:
        return Manifest(**json.loads(file.read()))


def read_sequences(root: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the padded sequences in training order, starting at ``first_slot``."""
    manifest, (filesystem, base_path) = read_manifest(root), _resolve_filesystem(root)
    first_shard, num_skipped = divmod(
        min(first_slot, manifest.sequences), manifest.shard_sequences
    )
    for shard in range(first_shard, manifest.shards):
        with filesystem.open_input_file(f"{base_path}/{shard_name(shard)}") as file:
            file.seek(num_skipped * manifest.stride if shard == first_shard else 0)
            while record := file.read(manifest.stride):
                yield np.frombuffer(record, manifest.dtype, manifest.sequence_length)


def shard_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:06d}.bin"


def _resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    if urlparse(root).scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(root.removeprefix("file:"))
    return fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))


@contextmanager
def _new_file(root: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so task attempts cannot interleave."""
    filesystem, base_path = _resolve_filesystem(root)
    temp_path = f"{base_path}/_{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    filesystem.move(temp_path, f"{base_path}/{name}")


def _tokenize(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, dtype: str
) -> Iterator[pa.RecordBatch]:
    """Yield compressed chunks of token IDs, each with its token offset within its part."""
    offsets = Counter()
    for batch in batches:
        for part_hash, row_slice in iter_equal_runs(batch["part_hash"].to_numpy()):
            texts = batch["text"][row_slice].fill_null("")
            part = batch["part"][row_slice][:1]
            for text_slice in iter_text_slices(texts):
                ids, _ = library_encoder(definition).encode_documents(
                    texts[text_slice], end_id
                )
                compressed = zstandard.compress(ids.astype(dtype).tobytes())
                yield pa.record_batch(
                    dict(
                        part=part,
                        before=[offsets[part_hash]],
                        tokens=[len(ids)],
                        ids=[compressed],
                    )
                )
                offsets[part_hash] += len(ids)


def _split_into_fragments(
    batches: Iterator[pa.RecordBatch], manifest: Manifest
) -> Iterator[pa.RecordBatch]:
    """Split chunks at sequence boundaries and tag each fragment with its sequence's slot."""
    length = manifest.sequence_length
    permutation = manifest.permutation()
    compress = zstandard.ZstdCompressor().compress
    for batch in batches:
        for start, chunk in zip(batch["start"].to_pylist(), batch["ids"]):
            ids = np.frombuffer(zstandard.decompress(chunk.as_py()), manifest.dtype)
            boundaries = np.array(
                [0, *range(length - start % length, len(ids), length), len(ids)]
            )
            yield pa.record_batch(
                {
                    "slot": permutation.forward((start + boundaries[:-1]) // length),
                    "start": start + boundaries[:-1],
                    "ids": [
                        compress(ids[a:b].tobytes()) for a, b in pairwise(boundaries)
                    ],
                }
            )


def _write_shard_files(
    batches: Iterator[pa.RecordBatch], root: str, manifest: Manifest
) -> Iterator[pa.RecordBatch]:
    """Stream slot-sorted fragments into shard files and yield each shard's index rows."""
    decompress = zstandard.ZstdDecompressor().decompress
    padding = np.full(manifest.sequence_length, manifest.pad_id, manifest.dtype)
    fragments = (fragment for batch in batches for fragment in batch.to_pylist())
    for shard, shard_fragments in groupby(
        fragments, lambda row: row["slot"] // manifest.shard_sequences
    ):
        index_rows = []
        with _new_file(root, shard_name(shard)) as file:
            for slot, slot_fragments in groupby(shard_fragments, itemgetter("slot")):
                record = b"".join(
                    decompress(fragment["ids"]) for fragment in slot_fragments
                )
                n_tokens = len(record) // padding.itemsize
                record += padding[n_tokens:].tobytes()
                index_rows.append((slot, file.tell(), n_tokens, zlib.crc32(record)))
                file.write(record)
        slots, offsets, n_tokens, checksums = np.array(index_rows).T
        yield pa.record_batch(
            {
                "slot": slots,
                "sequence_id": manifest.permutation().backward(slots),
                "shard": np.full(len(slots), shard),
                "byte_offset": offsets,
                "n_tokens": n_tokens,
                "crc32": checksums,
            }
        )
