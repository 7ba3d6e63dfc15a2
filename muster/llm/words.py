"""Vectorized tokenization of text batches into 64-bit word hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from muster.llm.arrays import (
    flatten_binary,
    splitmix64_at,
    sliding_uint64_view,
    mix64,
    run_lengths,
    run_starts,
    expand_runs,
)

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_IS_NON_SPACE = np.array([byte > 127 or not chr(byte).isspace() for byte in range(256)])
_IS_ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# Non-ASCII punctuation as (UTF-8 lead byte, min second byte, max second byte, byte length). Covers
# the Latin-1 symbols, General Punctuation, and CJK Symbols and Punctuation.
_MULTIBYTE_PUNCTUATION = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0x81, 3),
    (0xE3, 0x80, 0x80, 3),
)
_ROW_BITS = np.uint64(16)
MAX_TEXTS = 1 << int(_ROW_BITS)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in ``data``; text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``prefix_bytes`` bytes."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        blocks = sliding_uint64_view(self.data)
        hashes = splitmix64_at(
            blocks[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)], 0
        )
        long_words = np.flatnonzero(lengths > 8)
        word_idx, block_idx = expand_runs((lengths[long_words] - 1) // 8)
        word_idx = long_words[word_idx]
        byte_offsets = 8 * (block_idx + 1)
        tail_blocks = (
            blocks[self.starts[word_idx] + byte_offsets]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        np.add.at(hashes, word_idx, splitmix64_at(mix64(tail_blocks), block_idx + 1))
        return hashes


def split_words(texts: pa.Array, keep_punctuation: bool = False) -> WordSpans:
    """Tokenize texts into lowercase alphanumeric words. With ``keep_punctuation``, split on whitespace only."""
    data, offsets = flatten_binary(
        pc.binary_join_element_wise(pc.utf8_lower(texts.cast(pa.string())), "", " ")
    )
    is_word_byte = (_IS_NON_SPACE if keep_punctuation else _IS_ALPHANUMERIC).take(data)
    for lead_byte, low, high, width in (
        () if keep_punctuation else _MULTIBYTE_PUNCTUATION
    ):
        positions = np.flatnonzero(data[:-width] == lead_byte)
        positions = positions[
            (data[positions + 1] >= low) & (data[positions + 1] <= high)
        ]
        is_word_byte[positions[:, None] + np.arange(width)] = False
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    return WordSpans(data, starts, ends - starts, np.searchsorted(starts, offsets))


def count_terms(
    hashes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term, row and count of each distinct (term, row) pair, sorted, for up to `MAX_TEXTS` rows.

    A term is the upper 48 bits of a hash, so each pair packs into one uint64 and a single sort groups them.
    """
    packed_pairs = np.sort(hashes >> _ROW_BITS << _ROW_BITS | rows.astype(np.uint64))
    pair_starts = run_starts(packed_pairs)
    distinct_pairs = packed_pairs[pair_starts]
    terms = distinct_pairs >> _ROW_BITS
    term_rows = distinct_pairs & np.uint64(MAX_TEXTS - 1)
    return (
        terms.view(np.int64),
        term_rows.view(np.int64),
        run_lengths(pair_starts, len(packed_pairs)),
    )
