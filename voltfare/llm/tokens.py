"""Batch tokenization that encodes each distinct word only once.

Most words in a corpus repeat, so texts are split into segments at boundaries that no token spans,
and each Python worker keeps a bounded cache of token ids per segment.
"""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from voltfare.llm.arrays import binary_array, sizes_to_offsets, to_bytes_and_offsets
from voltfare.llm.memo import BoundedCache

TOKEN = np.dtype("<u4")
REMEMBERED_SEGMENTS = 1_000_000
LONGEST_REMEMBERED = 48
_SEGMENTS_AT_ONCE = 4096

# Pre-tokenization patterns used by common byte-level and word-level vocabularies.
BYTE_LEVEL_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_WORDWISE_SPLITTERS = (
    dict(type="ByteLevel", add_prefix_space=False, use_regex=True),
    dict(
        type="Split",
        pattern={"Regex": WORD_LEVEL_WORDS},
        behavior="Removed",
        invert=True,
    ),
)
_WORDWISE_NORMALIZERS = (
    dict(type="NFC"),
    dict(type="Lowercase"),
    dict(type="Replace", pattern={"Regex": r"\s+"}, content=" "),
)
_LOOKING_AROUND = ("lstrip", "rstrip", "single_word")

# Covers the leading UTF-8 byte of every Unicode whitespace character.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def resolve_tokenizer_path(path: str) -> Path:
    """Resolve a tokenizer file path, relative to ``$TOKENIZER_DIR`` if that is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path)


def read_tokenizer(path: str) -> str:
    """Read the tokenizer definition from the file located by :func:`resolve_tokenizer_path`.

    The contents are shipped to tasks, so the file only needs to exist on the driver.
    """
    return resolve_tokenizer_path(path).read_text(encoding="utf-8")


def supports_segment_encoding(definition: dict) -> bool:
    """Return whether encoding by segment is known to give the same ids as encoding whole texts.

    Segments are defined by :func:`find_segment_bounds`.
    """

    def get_steps(component: dict | None, sequence_key: str) -> list[dict]:
        return component.get(sequence_key, [component]) if component else []

    normalizers = get_steps(definition["normalizer"], "normalizers")
    first_step, *other_steps = get_steps(
        definition["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    return (
        any(splitter.items() <= first_step.items() for splitter in _WORDWISE_SPLITTERS)
        and all(step["type"] == "ByteLevel" for step in other_steps)
        and all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and not any(
            set(token["content"]) & set(" .,") or any(map(token.get, _LOOKING_AROUND))
            for token in definition["added_tokens"]
        )
    )


def find_segment_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets that split texts into segments.

    Texts are split before a space that precedes a word, and before a period or comma that follows
    a letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = ~_MAY_START_SPACE[data[spaces + 1]]
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punctuation] = _IS_LETTER[data[punctuation - 1]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class CachingEncoder:
    """Text encoder that caches token ids by segment and calls ``encode_fn`` on cache misses."""

    def __init__(
        self, encode_fn: Callable[[list[str]], list[list[int]]], wordwise: bool
    ) -> None:
        self._encode_new = encode_fn
        self._wordwise = wordwise
        self._known = BoundedCache(REMEMBERED_SEGMENTS)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        data, text_offsets = to_bytes_and_offsets(texts)
        bounds = (
            find_segment_bounds(data, text_offsets)
            if self._wordwise
            else np.unique(text_offsets)
        )
        segments = binary_array(data, bounds).dictionary_encode()
        ids, offsets = to_bytes_and_offsets(
            self._look_up(segments.dictionary).take(segments.indices)
        )
        return (
            ids.view(TOKEN),
            offsets[np.searchsorted(bounds, text_offsets)] // TOKEN.itemsize,
        )

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode like :meth:`encode`, appending ``end_id`` to each text."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _look_up(self, distinct: pa.Array) -> pa.Array:
        cached = self._known.get(distinct)
        if not cached.null_count:
            return cached
        misses = distinct.filter(cached.is_null())
        chunks = []
        for start in range(0, len(misses), _SEGMENTS_AT_ONCE):
            batch = misses[start : start + _SEGMENTS_AT_ONCE].to_numpy(
                zero_copy_only=False
            )
            id_lists = self._encode_new(
                [segment.decode(errors="replace") for segment in batch]
            )
            flat_ids = np.fromiter(chain.from_iterable(id_lists), TOKEN)
            chunks.append(
                binary_array(flat_ids, sizes_to_offsets(list(map(len, id_lists))))
            )
        encoded = pa.concat_arrays(chunks)
        is_cacheable = pc.less_equal(pc.binary_length(misses), LONGEST_REMEMBERED)
        self._known.add(misses.filter(is_cacheable), encoded.filter(is_cacheable))
        return pc.replace_with_mask(cached, cached.is_null(), encoded)


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> CachingEncoder:
    """Return this worker's cached encoder for any ``tokenizers`` definition.

    Truncation and padding are disabled.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(texts: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return CachingEncoder(
        encode_batch, supports_segment_encoding(json.loads(definition))
    )
