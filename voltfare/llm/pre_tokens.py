"""Pre-tokenization: splitting text into spans that tokenize the same way in any context.

A text's tokens are the concatenation of its pre-tokens' tokens, so each pre-token can be counted
independently.
"""

import json
import os
from functools import lru_cache
from typing import Protocol

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from voltfare.llm.arrays import binary_array, to_bytes_and_offsets
from voltfare.llm.tokens import supports_segment_encoding, find_segment_bounds

# The character that SentencePiece uses to represent a space.
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# A serialized normalizer_spec that disables the character map, the leading space and the removal of
# extra spaces. Appending it to a SentencePiece model overrides the model's own spec.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class PreTokenizer(Protocol):
    """The tokenizer interface required for token counting."""

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens as a flat binary array, and each text's offsets into it."""

    def count_pieces(self, pre_tokens: list[str]) -> list[int]:
        """Return the number of tokens in each pre-token."""


class SentencePiecePreTokenizer:
    """Pre-tokenizer for a ``sentencepiece`` model.

    Normalized text is split between any two characters that are never adjacent in a vocabulary
    piece. No token can span such a boundary, regardless of the script or whether it uses spaces.
    """

    def __init__(self, model_proto: bytes) -> None:
        self._whole = SentencePieceProcessor(model_proto=model_proto)
        self._bare = processor = SentencePieceProcessor(
            model_proto=model_proto + _IDENTITY_NORMALIZER_SPEC
        )
        ids = range(processor.get_piece_size())
        text_piece_ids = (
            i for i in ids if not (processor.is_byte(i) or processor.is_control(i))
        )
        pieces = [_restore_spaces(processor.id_to_piece(i)) for i in text_piece_ids]

        # Without byte fallback, a run of unknown characters is one token and must not be split.
        if any(map(processor.is_byte, ids)):
            first_bytes = [*range(0x80), *range(0xC0, 0x100)]
        else:
            first_bytes = [piece[0] for piece in pieces if len(piece) == 1]
        self._separable = np.zeros((256, 256), bool)
        self._separable[:, first_bytes] = True
        data, offsets = to_bytes_and_offsets(pa.array(pieces))
        interior = np.setdiff1d(np.arange(len(data)), offsets, assume_unique=True)
        self._separable[data[interior - 1], data[interior]] = False

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """See :class:`PreTokenizer`."""
        normalized = [
            _restore_spaces(self._whole.normalize(text))
            for text in decode_strings(texts)
        ]
        data, offsets = to_bytes_and_offsets(pa.array(normalized, pa.binary()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        return _split_at_offsets(data, np.flatnonzero(is_boundary), offsets)

    def count_pieces(self, pre_tokens: list[str]) -> list[int]:
        """See :class:`PreTokenizer`."""
        return list(map(len, self._bare.encode(pre_tokens, num_threads=1)))


class WordPreTokenizer:
    """Pre-tokenizer for a ``tokenizers`` definition.

    Texts are split only if the tokenizer is known to split on word boundaries.
    """

    def __init__(self, definition: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._wordwise = supports_segment_encoding(json.loads(definition))
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """See :class:`PreTokenizer`."""
        data, offsets = to_bytes_and_offsets(texts)
        return _split_at_offsets(
            data,
            (
                find_segment_bounds(data, offsets)
                if self._wordwise
                else np.unique(offsets)
            ),
            offsets,
        )

    def count_pieces(self, pre_tokens: list[str]) -> list[int]:
        """See :class:`PreTokenizer`."""
        encoded = self._tokenizer.encode_batch_fast(
            pre_tokens, add_special_tokens=False
        )
        return list(map(len, encoded))


@lru_cache(maxsize=1)
def pre_tokenizer(suffix: str, content: bytes) -> PreTokenizer:
    """Load a pre-tokenizer from ``.json`` or ``.model`` file content, cached per worker."""
    return (
        WordPreTokenizer(content)
        if suffix == ".json"
        else SentencePiecePreTokenizer(content)
    )


def decode_strings(values: pa.Array) -> list[str]:
    """Decode non-null strings or bytes to Python strings, replacing invalid UTF-8 with U+FFFD."""
    raw = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [value.decode(errors="replace") for value in raw]


def _restore_spaces(text: str) -> bytes:
    return text.replace(SPACE_MARKER, " ").encode()


def _split_at_offsets(
    data: np.ndarray, split_offsets: np.ndarray, text_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    return binary_array(data, split_offsets), np.searchsorted(
        split_offsets, text_offsets
    )
