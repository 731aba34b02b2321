"""Split a task's texts into size-bounded blocks, then tokenize each block and hash its words."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from spokehouse.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    to_binary,
)

# Intermediate arrays use roughly 20 times as much memory as the input text.
BLOCK_BYTES = 2 << 20

# Fixed per-row overhead, so that a block of empty texts is also bounded.
ROW_BYTES = 32

LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)

_IS_WHITESPACE = bytes(chr(byte) in string.whitespace for byte in range(256))
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, ending each block at the row that brings it to `block_bytes`."""
    buffered, remaining_bytes = [], block_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffered.append(batch[start:stop])
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], block_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def map_blocks(texts: pa.Array, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply `func` to `texts` one block at a time. It must return one result per text."""
    results = [
        func(block["text"]) for block in iter_blocks([pa.record_batch({"text": texts})])
    ]
    return pa.concat_arrays(results) if results else func(texts)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, usually split on ASCII whitespace.

    Word `i` is `data[starts[i]:starts[i] + lengths[i]]`, and `offsets` groups the words by text.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, translation: bytes | None = None
    ) -> Words:
        """Tokenize `texts` after applying the byte `translation` table. Nulls yield no words."""
        empty = pa.scalar(b"", pa.large_binary())
        space = pa.scalar(b" ", pa.large_binary())
        texts = texts.cast(pa.large_binary()).fill_null(empty)
        padded, bounds = from_binary(
            pc.binary_join_element_wise(empty, texts, space), "u1"
        )
        data = b"".join([padded, b" " * 8]).translate(translation)
        is_whitespace = np.frombuffer(data.translate(_IS_WHITESPACE), bool)
        edges = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        starts = edges[::2] + 1
        lengths = edges[1::2] - edges[::2]
        return cls(
            np.frombuffer(data, np.uint8),
            starts,
            lengths,
            np.searchsorted(starts, bounds),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, processed in eight-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(
            chunks[self.starts] & _PREFIX_BYTE_MASKS.take(self.lengths, mode="clip")
        )
        long_idx = np.flatnonzero(self.lengths > 8)
        n_tail_chunks = (self.lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_tail_chunks)
        byte_pos = 8 * concat_ranges(1, n_tail_chunks)
        tail = chunks[self.starts[word_idx] + byte_pos]
        tail &= _PREFIX_BYTE_MASKS.take(self.lengths[word_idx] - byte_pos, mode="clip")
        hashes[long_idx] += row_sums(
            mix64(mix64(tail) + byte_pos.view("u8")), lengths_to_offsets(n_tail_chunks)
        )
        hashes += self.lengths.view("u8") * GOLDEN_RATIO_64
        return hashes

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Factorize the words: return a code per word, and a hash and one word index per code."""
        codes, hashes = pd.factorize(self.hashes(), size_hint=len(self.starts) // 4 + 1)
        occurrences = np.empty(len(hashes), np.int64)
        occurrences[codes] = np.arange(len(codes))
        return codes, hashes, occurrences

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at `indices` as an Arrow string array."""
        lengths = self.lengths[indices]
        data = self.data.take(concat_ranges(self.starts[indices], lengths))
        return to_binary(data, lengths_to_offsets(lengths)).view(pa.string())

    def spelled(self, indices: np.ndarray) -> str:
        """Concatenate the words at `indices`, each followed by one space."""
        lengths = self.lengths[indices] + 1
        data = self.data[concat_ranges(self.starts[indices], lengths)]
        data[np.cumsum(lengths) - 1] = ord(" ")
        return data.tobytes().decode(errors="replace")
