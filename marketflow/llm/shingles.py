"""Documents as sorted arrays of hashed shingles, and size filtering for a Jaccard threshold."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from marketflow.llm.words import (
    WHITESPACE_BYTE_TABLE,
    Words,
    enumerate_groups,
    hash_ngrams,
    group_sums,
    splitmix64,
)

_MIN_BAND_RATIO = Fraction(13, 10)


@dataclass(frozen=True)
class ShingleSets:
    """One shingle set per text: sorted, distinct 64-bit hashes between consecutive ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Build shingle sets from whitespace-delimited words, with A-Z lowercased.

        A text shorter than ``shingle_size`` words becomes a single shingle.
        """
        words = Words.split(texts, WHITESPACE_BYTE_TABLE.lower())
        hashes = words.hashes()
        remaining_words = words.room()
        counts = words.counts()
        ngrams = hash_ngrams(hashes, shingle_size)
        is_valid = remaining_words >= shingle_size
        for start in words.bounds[:-1][(counts > 0) & (counts < shingle_size)].tolist():
            size = remaining_words[start]
            ngrams[start], is_valid[start] = (
                hash_ngrams(hashes[start : start + size], size)[0],
                True,
            )
        ngrams = ngrams[is_valid]
        text_indices = words.owners[is_valid]
        for text_ngrams in np.split(ngrams, np.flatnonzero(np.diff(text_indices)) + 1):
            text_ngrams.sort()
        is_first_seen = np.diff(text_indices, prepend=-1) != 0
        is_first_seen[1:] |= ngrams[1:] != ngrams[:-1]
        return cls(
            ngrams[is_first_seen],
            np.searchsorted(text_indices[is_first_seen], np.arange(len(texts) + 1)),
        )

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> "ShingleSets":
        """Return the sets at the given indices."""
        sizes = self.sizes()[indices]
        group_ids, offsets = enumerate_groups(sizes)
        hashes = self.hashes[self.bounds[indices][group_ids] + offsets]
        return ShingleSets(hashes, np.append(0, np.cumsum(sizes)))

    def digests(self) -> pa.Array:
        """Return a 128-bit digest per set. Equal sets have equal digests."""
        halves = [
            group_sums(hashes, self.bounds)
            for hashes in (self.hashes, splitmix64(self.hashes))
        ]
        return pa.array(
            [pair.tobytes() for pair in np.stack(halves, axis=1)], pa.binary()
        )

    def bitmaps(self, num_bits: int) -> np.ndarray:
        """Return a bitmap of ``num_bits`` (a multiple of 64) per set. Each shingle sets one bit."""
        bit_matrix = np.zeros((len(self.sizes()), num_bits), bool)
        bit_matrix[
            enumerate_groups(self.sizes())[0], self.hashes % np.uint64(num_bits)
        ] = True
        return np.packbits(bit_matrix, axis=1).view(np.uint64)

    def overlaps(self, query_idx: int, candidate_indices: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of a non-empty query set with each candidate set."""
        query = self.hashes[self.bounds[query_idx] : self.bounds[query_idx + 1]]
        candidates = self.take(candidate_indices)
        is_match = (
            query.take(np.searchsorted(query, candidates.hashes), mode="clip")
            == candidates.hashes
        )
        return group_sums(is_match.astype(np.int64), candidates.bounds)


class SizeBands:
    """Set size ranges, wide enough that matching sets fall in the same band or in adjacent bands.

    A pair belongs to the band of its smaller set. Each set is therefore assigned to its own band,
    and also to the band below if it is small enough to match a set there.
    """

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("The similarity threshold must be above 0 and at most 1.")
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        edges = [1]
        while edges[-1] < 1 << 31:
            next_edge = math.ceil(edges[-1] * max(self.threshold**-2, _MIN_BAND_RATIO))
            edges.append(min(next_edge, 1 << 31))
        self.edges = np.array(edges)

    def links(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return whether the Jaccard similarity meets the threshold, using exact arithmetic."""
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def of(self, sizes: np.ndarray) -> np.ndarray:
        """Return the band of each size, or -1 for an empty set."""
        return np.searchsorted(self.edges, sizes, side="right") - 1

    def seats(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all band assignments as parallel arrays of set indices and bands."""
        bands = self.of(sizes)
        own_band_indices = np.flatnonzero(bands >= 0)
        lower_band_indices = np.flatnonzero(
            (bands > 0) & self.links(self.edges[bands] - 1, sizes)
        )
        return np.append(own_band_indices, lower_band_indices), np.append(
            bands[own_band_indices], bands[lower_band_indices] - 1
        )

    def most_different(self, bands: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of matching sets, given the smaller's band."""
        max_diff_ratio = 1 / self.threshold - 1
        return (
            (self.edges[bands + 1] - 1)
            * max_diff_ratio.numerator
            // max_diff_ratio.denominator
        )
