"""Byte-level byte-pair encoding (BPE) and decoding, using speculative tokenization.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair of tokens is
the encoding of that pair's bytes (Berglund and van der Merwe, 2023). Each word is therefore first
tokenized by greedy longest match, all adjacent pairs are validated in one vectorized pass, and only
words with an incompatible pair fall back to the merge loop.
"""

import heapq
import json
import re
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from voltfare.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    to_bytes_and_offsets,
    parent_indices,
)
from voltfare.llm.rows import with_struct_fields
from voltfare.llm.tokens import (
    BYTE_LEVEL_WORDS,
    CachingEncoder,
    supports_segment_encoding,
    read_tokenizer,
)
from voltfare.llm.workers import prepare_workers, make_text_udf

_NO_MERGE_RANK = np.iinfo(np.int32).max
_LATIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


class Vocabulary:
    """The tokens and merges of a byte-level model in the ``tokenizers`` JSON format."""

    def __init__(self, model: dict) -> None:
        # Printable bytes map to themselves; the rest map to code points starting at 256.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        unicode_to_byte = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
        vocab = model["vocab"]
        self.tokens = {
            id_: name.translate(unicode_to_byte).encode("latin-1")
            for name, id_ in vocab.items()
        }
        token_to_id = {token: id_ for id_, token in self.tokens.items()}
        self._byte_ids = [token_to_id[bytes([byte])] for byte in range(256)]

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
        ).reshape(-1, 3)
        lefts, rights, merged = merges.T
        self._size = max(self.tokens) + 1
        self._made = merged.tolist()
        self._born = np.full(self._size, -1)
        self._left, self._right = np.zeros((2, self._size), np.int64)
        self._born[merged], self._left[merged], self._right[merged] = (
            np.arange(len(merged)),
            lefts,
            rights,
        )
        out_of_order = (
            np.maximum(self._born[lefts], self._born[rights]) >= self._born[merged]
        )
        if len(set(self._made)) < len(merged) or out_of_order.any():
            raise ValueError("each merge must make a new token from earlier ones")

        keys = lefts * self._size + rights
        self._rank_of = dict(zip(keys.tolist(), range(len(keys))))
        self._keys = np.append(np.sort(keys), self._size**2)
        self._ranks = np.append(np.argsort(keys), _NO_MERGE_RANK)
        self._longest = self._prefix_table(merges)

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Encode each word greedily, falling back to exact merging if validation fails."""
        encoded = [self.propose(word) for word in words]
        ids = np.fromiter(chain.from_iterable(encoded), np.int64)
        word_indices = parent_indices(np.fromiter(map(len, encoded), np.int64))
        pair_starts = np.flatnonzero(word_indices[1:] == word_indices[:-1])
        incompatible = pair_starts[
            ~self.compatible(ids[pair_starts], ids[pair_starts + 1])
        ]
        for i in set(word_indices[incompatible].tolist()):
            encoded[i] = self.merge(words[i])
        return encoded

    def propose(self, word: bytes) -> list[int]:
        """Tokenize a word by greedy longest match."""
        prefix_table = self._longest
        ids = []
        start = 0
        size = len(word)
        while start < size:
            end = start + 1
            while end < size and word[start : end + 1] in prefix_table:
                end += 1
            ids.append(prefix_table[word[start:end]])
            start += len(self.tokens[ids[-1]])
        return ids

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return, per token pair, whether no merge ranked below ``rank_limit`` spans its boundary.

        The merges that produced the two tokens are undone in reverse order. At each step, the
        subtokens at the boundary must not have a merge that would precede the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            keys = left * self._size + right
            positions = np.searchsorted(self._keys, keys)
            crosses_boundary = (self._keys[positions] == keys) & (
                self._ranks[positions] < rank_limit
            )
            is_compatible[pair_indices[crosses_boundary]] = False
            active = ~crosses_boundary & (
                (self._born[left] >= 0) | (self._born[right] >= 0)
            )
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
            # Merges of equal rank are applied left to right.
            undo_left = self._born[left] > self._born[right]
            rank_limit = np.where(undo_left, self._born[left], self._born[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def merge(self, word: bytes) -> list[int]:
        """Run exact BPE in ``O(n log n)``, always merging the leftmost lowest-ranked pair."""
        vocab_size = self._size
        get_rank = self._rank_of.get
        end = len(word)
        ids = [self._byte_ids[byte] for byte in word]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        ranks = [
            get_rank(a * vocab_size + b, _NO_MERGE_RANK) for a, b in pairwise(ids)
        ] + [_NO_MERGE_RANK]
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE_RANK
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos] = self._made[rank], None
            ranks[pos] = ranks[removed_pos] = _NO_MERGE_RANK
            next_pos[pos] = successor = next_pos[removed_pos]
            prev_pos[successor] = pos
            for left, right in ((prev_pos[pos], pos), (pos, successor)):
                if left >= 0 and right < end:
                    ranks[left] = rank = get_rank(
                        ids[left] * vocab_size + ids[right], _NO_MERGE_RANK
                    )
                    if rank != _NO_MERGE_RANK:
                        heapq.heappush(heap, (rank, left))
        return [id_ for id_ in ids if id_ is not None]

    def _prefix_table(self, merges: np.ndarray) -> dict[bytes, int]:
        """Map each token prefix to the longest token it starts with that merging can produce."""
        is_compatible = self.compatible(
            merges[:, 0], merges[:, 1], np.arange(len(merges))
        )
        reachable_ids = set(self._byte_ids)
        for left, right, merged in merges[is_compatible].tolist():
            if left in reachable_ids and right in reachable_ids:
                reachable_ids.add(merged)
        table = {self.tokens[id_]: id_ for id_ in reachable_ids}
        for token in list(table):
            for end in range(2, len(token)):
                table.setdefault(token[:end], table[token[: end - 1]])
        return table


class Codec:
    """Encodes and decodes Arrow arrays, matching ``tokenizers`` output for the same definition."""

    def __init__(self, definition: dict) -> None:
        self.vocabulary = Vocabulary(definition["model"])
        self._special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Regex engines differ on recent Unicode letters, so split with the one in `tokenizers`.
        self._splitter = pre_tokenizers.Split(Regex(BYTE_LEVEL_WORDS), "isolated")
        self._encoder = CachingEncoder(self._encode_new, wordwise=True)
        id_to_bytes = self.vocabulary.tokens | {
            id_: text.encode() for text, id_ in self._special.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        ids, offsets = self._encoder.encode(texts)
        return pa.ListArray.from_arrays(offsets, ids.view(np.int32))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        sentinel_id = len(self._spellings) - 1
        lookup_ids = np.where((ids >= 0) & (ids < sentinel_id), ids, sentinel_id)
        data, offsets = to_bytes_and_offsets(self._spellings.take(lookup_ids))
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        raw_texts = binary_array(data, offsets[sizes_to_offsets(lengths)]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )

    def _split(self, segment: str) -> list[str]:
        if _LATIN_WORD_PATTERN.fullmatch(segment) and not self._special_pattern.search(
            segment
        ):
            return [segment]
        words = []
        for part in self._special_pattern.split(segment):
            is_special = part in self._special
            words += (
                [part]
                if is_special
                else [w for w, _ in self._splitter.pre_tokenize_str(part)]
            )
        return words

    def _encode_new(self, segments: list[str]) -> list[list[int]]:
        split_segments = [self._split(segment) for segment in segments]
        words = list(set(chain.from_iterable(split_segments)))
        word_to_ids = dict(
            zip(words, self.vocabulary.encode_words([word.encode() for word in words]))
        )
        word_to_ids |= {text: [id_] for text, id_ in self._special.items()}
        return [
            [id_ for word in segment for id_ in word_to_ids[word]]
            for segment in split_segments
        ]


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, replacing any existing column of that name.

    No tokens are added, and no truncation or padding is applied. Special token strings in the text
    map to their ids. Null or empty text yields an empty list. Rows are encoded independently, and
    other columns are preserved.
    """
    definition = _read_validated_definition(tokenizer_path)
    spark = documents.sparkSession
    encode_udf = make_text_udf(
        spark, lambda texts: _load_codec(definition).encode(texts), "array<int>"
    )
    return documents.withColumn("token_ids", encode_udf("text"))


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, replacing any existing column of that name.

    Special tokens are included in the output. Null and unknown ids are skipped, a null list yields
    an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    definition = _read_validated_definition(tokenizer_path)
    prepare_workers(encoded.sparkSession)

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _load_codec(definition).decode(id_lists)

    return encoded.withColumn("decoded", decode_udf("token_ids"))


def round_trip(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single Python UDF."""
    definition = _read_validated_definition(tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        codec = _load_codec(definition)
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.decode(ids)], ["token_ids", "decoded"]
        )

    schema = "token_ids array<int>, decoded string"
    round_trip_udf = make_text_udf(documents.sparkSession, encode_and_decode, schema)
    return with_struct_fields(documents, round_trip_udf("text"))


def _read_validated_definition(path: str) -> str:
    raw_json = read_tokenizer(path)
    definition = json.loads(raw_json)
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        not supports_segment_encoding(definition)
        or definition["normalizer"]
        or definition["pre_tokenizer"]["type"] != "ByteLevel"
        or definition["model"]["type"] != "BPE"
        or any(definition["model"].get(option) for option in unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return raw_json


@lru_cache(maxsize=1)
def _load_codec(definition: str) -> Codec:
    return Codec(json.loads(definition))
