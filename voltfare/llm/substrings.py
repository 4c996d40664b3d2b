"""Exact substring deduplication, using a count-min sketch as a prefilter.

The corpus is stored as compressed blocks of a few megabytes and processed in three passes:

1. Each block builds a sketch of its word windows (Cormode and Muthukrishnan, 2005). The sketches
   are merged, and each block is told which of its cells are saturated (have a count of at least 2).
2. A window whose cells are all saturated is a duplicate candidate. All other windows are unique,
   because a count-min sketch never undercounts. Only the candidates are grouped, by the 128-bit
   digest of their words.
3. The words in confirmed duplicate windows are removed.

The sketch scales with the corpus, so its false positive rate is the same at any size. It is never
collected on one node: it is sharded, and each shard is merged by one task. A block reports each
cell or digest once regardless of how often it occurs, so even a passage that appears in a third of
all documents costs only one entry per block.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltfare.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    iter_equal_runs,
    splitmix64,
)
from voltfare.llm.words import WordSpans
from voltfare.llm.workers import prepare_workers, release_memory, iter_text_slices
from voltfare.runtime import materialize

RESULT_COLUMN_TYPES = {
    "text": "string",
    "n_words": "long",
    "n_removed": "long",
    "removed_spans": "array<struct<start: long, length: long>>",
}
_BLOCKS_PER_TASK = 4
_DIGEST_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8")])

ShardMessages = Iterator[tuple[int, bytes]]


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Matching and partitioning settings. Only ``window`` affects the result.

    Attributes:
        window: Minimum number of consecutive words in a duplicate span.
        depth: Number of rows in the sketch.
        cells_per_window: Width of each sketch row, as a multiple of the corpus's window count.
        block_bytes: Bytes of text per block, capped at one Arrow batch. A task needs about 30 times
            this much memory.
        shard_windows: Number of windows per shard. A task needs up to 80 bytes per window. Every
            block sends a report to every shard, so increase both this and ``block_bytes`` for
            larger corpora as memory allows.
    """

    window: int = 35
    depth: int = 2
    cells_per_window: float = 4
    block_bytes: int = 3 << 20
    shard_windows: int = 2_000_000


@dataclass(frozen=True)
class SketchShape:
    """Dimensions of a count-min sketch. Each shard holds the same ``width`` columns of every row."""

    depth: int
    shards: int
    width: int

    def cells(self, hashes: np.ndarray) -> np.ndarray:
        """Return the cell index of each hash in each sketch row, numbered in shard-major order."""
        shard = hashes % self.shards
        return np.stack(
            [
                (shard * self.depth + row) * self.width
                + splitmix64(hashes + row) % self.width
                for row in range(self.depth)
            ]
        )

    def reports(self, cells: np.ndarray) -> ShardMessages:
        """Yield a block's sparse sketch per shard: delta-encoded cells, each with a duplicate bit."""
        distinct_cells, counts = np.unique(cells, return_counts=True)
        shards, offsets = np.divmod(distinct_cells, self.depth * self.width)
        for shard, shard_slice in iter_equal_runs(shards):
            deltas = np.diff(offsets[shard_slice], prepend=np.uint64(0))
            entries = (2 * deltas + (counts[shard_slice] > 1)).astype("<u4")
            yield shard, zstandard.compress(
                entries.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
            )

    def merge(self, reports: Iterable[bytes]) -> list[np.ndarray]:
        """Merge one shard's reports and return a mask of the saturated cells in each report."""
        counters = np.zeros(self.depth * self.width, np.uint8)
        report_offsets = []
        for report in reports:
            byte_planes = np.frombuffer(zstandard.decompress(report), np.uint8).reshape(
                4, -1
            )
            entries = np.ascontiguousarray(byte_planes.T).view("<u4").ravel()
            report_offsets.append(offsets := np.cumsum(entries >> 1, dtype=np.uint32))
            counters[offsets] = np.minimum(counters[offsets] + 1 + (entries & 1), 2)
        return [counters[offsets] == 2 for offsets in report_offsets]


class Block:
    """A batch of documents and their windows, deserialized deterministically on every pass."""

    def __init__(self, stored: pa.Buffer, window: int, sketch: SketchShape) -> None:
        self.rows = pa.ipc.open_stream(stored).read_next_batch()
        self.window, self.sketch = window, sketch
        self.words = WordSpans(self.rows["text"].fill_null(""))
        self.firsts = self.words.windows(window)
        self.cells = sketch.cells(self.words.window_hashes(self.firsts, window))

    def sketch_reports(self) -> ShardMessages:
        """Return this block's partial sketch, split by shard."""
        return self.sketch.reports(self.cells)

    def suspect_reports(self, is_saturated: np.ndarray) -> ShardMessages:
        """Return the distinct digests of candidate windows by shard, given the saturated cells."""
        digests, _, _ = self._group(self._suspects(is_saturated))
        shards = (digests["high"] >> 32) * self.sketch.shards >> 32
        return (
            (shard, digests[shard_slice].tobytes())
            for shard, shard_slice in iter_equal_runs(shards)
        )

    def repeated(
        self, is_saturated: np.ndarray, in_other_blocks: np.ndarray
    ) -> np.ndarray:
        """Return each duplicate window's start index, given which digests occur in other blocks."""
        candidates = self._suspects(is_saturated)
        _, group_ids, counts = self._group(candidates)
        return candidates[(in_other_blocks | (counts > 1))[group_ids]]

    def _suspects(self, is_saturated: np.ndarray) -> np.ndarray:
        sorted_hits = np.repeat(
            is_saturated, np.unique(self.cells, return_counts=True)[1]
        )
        hits = np.empty_like(sorted_hits)
        hits[np.argsort(self.cells, axis=None)] = sorted_hits
        return self.firsts[hits.reshape(self.cells.shape).all(axis=0)]

    def _group(
        self, window_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        digests = map(
            xxhash.xxh3_128_digest, self.words.phrases(window_starts, self.window)
        )
        return _group_digests(
            np.fromiter(digests, "V16", len(window_starts)).view(_DIGEST_DTYPE)
        )


def remove_repeated_spans(
    documents: DataFrame, settings: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in the corpus.

    All occurrences are removed, and duplicates are detected on the original input. Matching ignores
    whitespace differences, and the remaining text keeps its original whitespace. Texts without
    duplicates, including null and blank ones, are returned unchanged. Each input row produces one
    output row. IDs are ignored, so duplicate rows match each other and have their windows removed.
    A text is never split across blocks, regardless of its length.

    Args:
        documents: DataFrame with a ``text`` column. Other columns are passed through.
        settings: Window size and partitioning settings.

    Returns:
        The input with duplicate spans removed from ``text``, plus ``n_words`` (before removal),
        ``n_removed`` and ``removed_spans``, a list of zero-based ``(start, length)`` word ranges.
        These overwrite any input columns with the same names.
    """
    column_names = documents.withColumns(_null_result_columns()).columns
    columns = (
        name if name in RESULT_COLUMN_TYPES else F.col("others")[name].alias(name)
        for name in column_names
    )
    return _remove_spans_from_rows(documents, settings).select(*columns)


def deduplicate_substrings(
    documents: DataFrame, settings: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Like :func:`remove_repeated_spans`, but keep the input schema and update ``n_chars``."""
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("others.n_chars")
    )
    row = F.col("others").withField("text", F.col("text"))
    row = row.withField("n_chars", n_chars) if "n_chars" in documents.columns else row
    return (
        _remove_spans_from_rows(documents, settings)
        .select(row.alias("row"))
        .select("row.*")
    )


def _null_result_columns() -> dict[str, Column]:
    return {
        name: F.lit(None).cast(data_type)
        for name, data_type in RESULT_COLUMN_TYPES.items()
    }


def _remove_spans_from_rows(
    documents: DataFrame, settings: SubstringDedupConfig
) -> DataFrame:
    """Return the :data:`RESULT_COLUMN_TYPES` columns and ``others``, the row with an empty text."""
    spark = documents.sparkSession
    prepare_workers(spark)
    rows_df = documents.select(
        F.struct("*").withField("text", F.lit("")).alias("others"), "text"
    )
    blocks = rows_df.mapInArrow(
        partial(_pack_blocks, settings=settings), "windows long, stored binary"
    )
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()))

    num_blocks, num_windows = (
        n or 1 for n in blocks.agg(F.count("*"), F.sum("windows")).first()
    )
    min_partitions = min(num_blocks, 4 * spark.sparkContext.defaultParallelism)
    num_shards = max(ceil(num_windows / settings.shard_windows), min_partitions)
    sketch = SketchShape(
        settings.depth,
        num_shards,
        ceil(settings.cells_per_window * num_windows / num_shards),
    )
    load_block = partial(Block, window=settings.window, sketch=sketch)
    query_shards = partial(_query_shards, load=load_block, shards=num_shards)

    blocks = blocks.select("block", "stored")
    saturated_df = materialize(query_shards(blocks, Block.sketch_reports, sketch.merge))
    blocks = blocks.repartition(
        max(ceil(num_blocks / _BLOCKS_PER_TASK), min_partitions), "block"
    )
    blocks = blocks.join(
        saturated_df.toDF("block", "crowded").hint("merge"), "block", "left"
    )
    cross_block_df = query_shards(
        blocks, Block.suspect_reports, _flag_cross_block_duplicates
    )
    blocks = blocks.join(
        cross_block_df.toDF("block", "elsewhere").hint("merge"), "block", "left"
    )

    def remove_spans(_: int, block: Block, masks: list[np.ndarray]) -> pa.RecordBatch:
        results = _remove_spans_from_block(block, block.repeated(*masks))
        return pa.record_batch(
            [block.rows["others"], *results], ["others", *RESULT_COLUMN_TYPES]
        )

    return _map_blocks(
        blocks,
        load_block,
        remove_spans,
        rows_df.withColumns(_null_result_columns()).schema,
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], settings: SubstringDedupConfig
) -> Iterator[pa.RecordBatch]:
    write_options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], settings.block_bytes):
            rows = batch[row_slice]
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=write_options) as writer:
                writer.write_batch(rows)
            window_counts = np.maximum(
                WordSpans(rows["text"].fill_null("")).counts - settings.window + 1, 0
            )
            serialized = sink.getvalue().to_pybytes()
            yield pa.record_batch(
                {"windows": [window_counts.sum()], "stored": [serialized]}
            )


def _map_blocks(
    blocks: DataFrame,
    load: Callable[[pa.Buffer], Block],
    func: Callable[[int, Block, list[np.ndarray]], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to one block at a time, releasing memory before loading the next.

    ``func`` receives the block ID, the block and one boolean mask per previous pass, with a flag
    for each entry the block reported in that pass.
    """

    def unpack_mask(responses: list[dict] | None) -> np.ndarray:
        shard_masks = [
            np.unpackbits(
                np.frombuffer(response["bits"], np.uint8), count=response["size"]
            )
            for response in responses or ()
        ]
        return np.concatenate([np.zeros(0, np.uint8), *shard_masks]).view(bool)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, serialized, *pass_results in zip(*batch.columns):
                masks = [unpack_mask(result.as_py()) for result in pass_results]
                yield func(block_id.as_py(), load(serialized.as_buffer()), masks)
                release_memory()

    return blocks.mapInArrow(process_partition, schema)


def _query_shards(
    blocks: DataFrame,
    report: Callable[..., ShardMessages],
    answer: Callable[[list[bytes]], list[np.ndarray]],
    load: Callable[[pa.Buffer], Block],
    shards: int,
) -> DataFrame:
    """Shuffle block reports to their shards and collect the responses per block, in shard order."""
    report_schema = pa.schema(
        {"shard": pa.int32(), "block": pa.int64(), "report": pa.binary()}
    )

    def build_reports(
        block_id: int, block: Block, masks: list[np.ndarray]
    ) -> pa.RecordBatch:
        reports = dict(report(block, *masks))
        columns = [list(reports), [block_id] * len(reports), list(reports.values())]
        return pa.record_batch(columns, report_schema)

    def build_responses(shard_table: pa.Table) -> pa.Table:
        masks = answer(shard_table["report"].to_pylist())
        sizes = [len(mask) for mask in masks]
        bits = [np.packbits(mask).tobytes() for mask in masks]
        return pa.table(
            dict(
                shard=shard_table["shard"],
                block=shard_table["block"],
                size=sizes,
                bits=bits,
            )
        )

    reports_df = _map_blocks(
        blocks, load, build_reports, "shard int, block long, report binary"
    )
    by_shard = reports_df.repartitionById(shards, "shard").groupBy("shard")
    responses_df = by_shard.applyInArrow(
        build_responses, "shard int, block long, size long, bits binary"
    )
    sorted_responses = F.sort_array(F.collect_list(F.struct("shard", "size", "bits")))
    return responses_df.groupBy("block").agg(sorted_responses)


def _group_digests(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct digests, the inverse indices and the counts, like ``np.unique``."""
    order = np.argsort(digests["high"])
    high = digests["high"][order]
    low = digests["low"][order]
    if ((high[1:] == high[:-1]) & (low[1:] != low[:-1])).any():
        return np.unique(digests, return_inverse=True, return_counts=True)
    is_group_start = np.append(True, high[1:] != high[:-1])[: len(order)]
    group_ids = np.empty(len(order), np.intp)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return digests[order[is_group_start]], group_ids, np.bincount(group_ids)


def _flag_cross_block_duplicates(reports: list[bytes]) -> list[np.ndarray]:
    _, group_ids, counts = _group_digests(
        np.frombuffer(b"".join(reports), _DIGEST_DTYPE)
    )
    offsets = sizes_to_offsets(
        [len(report) // _DIGEST_DTYPE.itemsize for report in reports]
    )
    return np.split(counts[group_ids] > 1, offsets[1:-1])


def _remove_spans_from_block(
    block: Block, duplicate_starts: np.ndarray
) -> list[pa.Array]:
    """Compute a block's :data:`RESULT_COLUMN_TYPES` columns from its duplicate window starts."""
    words, texts = block.words, block.rows["text"]
    text_indices = np.searchsorted(words.bounds, duplicate_starts, "right") - 1
    is_boundary = np.ones(len(duplicate_starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(duplicate_starts) > block.window) | (
        np.diff(text_indices) > 0
    )
    span_starts = duplicate_starts[is_boundary[:-1]]
    span_ends = duplicate_starts[is_boundary[1:]] + block.window
    text_indices = text_indices[is_boundary[:-1]]
    span_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))

    # Remove each span's trailing whitespace too, or its leading whitespace if it ends the text.
    at_start = span_starts == words.bounds[text_indices]
    at_end = span_ends == words.bounds[text_indices + 1]
    prev_word_ends = np.where(
        at_start, words.text_bounds[text_indices], words.ends[span_starts - 1]
    )
    byte_starts = np.where(at_end, prev_word_ends, words.starts[span_starts])
    byte_ends = np.where(
        at_end,
        words.text_bounds[text_indices + 1],
        words.starts.take(span_ends, mode="clip"),
    )
    run_lengths = np.diff(
        np.stack([byte_starts, byte_ends], axis=1).ravel(),
        prepend=0,
        append=len(words.data),
    )
    output_bytes = words.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    output_offsets = (
        words.text_bounds - sizes_to_offsets(byte_ends - byte_starts)[span_offsets]
    )

    relative_starts = span_starts - words.bounds[text_indices]
    spans = pa.StructArray.from_arrays(
        [relative_starts, span_ends - span_starts], ["start", "length"]
    )
    return [
        pc.if_else(
            texts.is_valid(),
            binary_array(output_bytes, output_offsets).view(pa.string()),
            texts,
        ),
        pa.array(words.counts),
        pa.array(np.diff(sizes_to_offsets(span_ends - span_starts)[span_offsets])),
        pa.ListArray.from_arrays(span_offsets, spans),
    ]
