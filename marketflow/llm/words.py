"""Vectorised tokenisation of text batches, and hashing of words and n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright

SPACE = ord(" ")

# A byte table maps each UTF-8 byte to its form inside a word, or to a space if it is a delimiter.
WHITESPACE_BYTE_TABLE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
ALPHANUMERIC_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
)

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SIEVE_CELLS = 1 << 20


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively across the whole batch."""

    # All words, each followed by one space.
    data: bytes
    # The byte offset of each word in ``data``, followed by the length of ``data``.
    starts: np.ndarray
    # The index of each text's first word, followed by the total word count.
    bounds: np.ndarray
    # For each word, the index of its text and its end byte offset within that text.
    owners: np.ndarray
    ends_in_text: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, byte_table: bytes) -> "Words":
        """Tokenise texts, which must be non-null. Pass ``byte_table.lower()`` to lowercase A-Z."""
        # Pad each text with a space on both sides so that no word spans two texts.
        padded = b" ".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b""])
        offsets = np.cumsum(np.append(1, pc.binary_length(texts).to_numpy() + 1))
        translated = np.frombuffer(padded.translate(byte_table), np.uint8)
        in_word = translated != SPACE
        word_starts, word_ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        bounds = np.searchsorted(word_starts, offsets)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
        data = translated[1:][in_word[1:] | in_word[:-1]].tobytes()
        starts = np.append(0, np.cumsum(word_ends - word_starts + 1))
        return cls(
            data, starts, bounds, text_indices, word_ends - offsets[text_indices]
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def lengths(self) -> np.ndarray:
        """Return the length of each word in bytes."""
        return np.diff(self.starts) - 1

    def room(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return self.bounds[1:][self.owners] - np.arange(len(self.owners))

    def place_in_text(self, word_indices: np.ndarray) -> np.ndarray:
        """Convert batch-wide word indices to positions within their own texts."""
        return word_indices - self.bounds[self.owners[word_indices]]

    def phrases(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> pa.StringArray:
        """Return the words of each end-exclusive range, joined by single spaces."""
        byte_starts = self.starts[start_indices]
        byte_ranges = zip(
            byte_starts.tolist(),
            np.maximum(self.starts[end_indices] - 1, byte_starts).tolist(),
        )
        joined = pa.array(
            [self.data[start:end] for start, end in byte_ranges], pa.binary()
        )
        return joined.view(pa.string())

    def hashes(self, trim: np.ndarray | int = 0) -> np.ndarray:
        """Hash each word to 64 bits, eight bytes at a time, ignoring its last ``trim`` bytes."""
        uint64_view = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)
        lengths = self.lengths() - trim
        hashes = splitmix64(
            uint64_view[self.starts[:-1]] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        group_ids, chunk_indices = enumerate_groups((lengths[long_words] - 1) // 8)
        word_indices = long_words[group_ids]
        byte_offsets = 8 * chunk_indices + 8
        chunks = uint64_view[self.starts[word_indices] + byte_offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        np.add.at(hashes, word_indices, splitmix64(chunks + splitmix64(byte_offsets)))
        return hashes + lengths.astype(np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 step, a bijective 64-bit mixing function."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN_GAMMA
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word. Invalid where it runs past the end of its text."""
    ngrams = hashes.copy()
    for step in range(1, ngram_size):
        ngrams *= _GOLDEN_GAMMA
        ngrams[:-step] += hashes[step:]
    return splitmix64(ngrams)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of the ``width`` values starting at each index, in log(width) passes."""
    minima, current_width = values.copy(), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima


def enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group id and offset in it, for contiguous groups of the given sizes."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - (np.cumsum(sizes) - sizes)[group_ids]


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the contiguous groups of rows delimited by ``bounds``. Empty groups sum to zero."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty])
    return sums


@dataclass(frozen=True)
class Sieve:
    """A fixed 8 MB single-hash Bloom filter. It allows false positives but no false negatives."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Sieve":
        cell = shiftright(column, 6).bitwiseAND(_SIEVE_CELLS - 1).alias("cell")
        bits = bit_or(expr(f"shiftleft(1L, int({column} & 63))")).alias("bits")
        cell_masks = df.groupBy(cell).agg(bits).toArrow()
        cells = np.zeros(_SIEVE_CELLS, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(cells)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        signed = hashes.view(np.int64)
        return (
            self.cells[(signed >> 6) & (_SIEVE_CELLS - 1)] >> (signed & 63)
        ) & 1 == 1
