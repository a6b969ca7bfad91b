"""Vectorized hashing of the words and word shingles in a chunk of texts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from plumeline.operators.kernels import concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB

# Maps word characters to positive integers and separators to 0.
CharMapper = Callable[[str], int]


def between_spaces(character: str) -> int:
    """Words lie between ASCII white space, and only A to Z are lowered."""
    if character in " \t\n\v\f\r":
        return 0
    return ord(character.lower() if character.isascii() else character) + 1


def letters_and_digits(character: str) -> int:
    """Map a character for tokenizing into case-insensitive Unicode alphanumeric runs."""
    return ord(character.lower()[0]) if character.isalnum() else 0


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def generate_odd_multipliers(count: int) -> np.ndarray:
    """Generate deterministic pseudo-random odd multipliers. Each permutes the 64-bit values."""
    return mix(
        np.arange(1, count + 1, dtype=np.uint64) * np.uint64(GOLDEN_RATIO_64)
    ) | np.uint64(1)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent polynomial hash of each ``values[start:end]``."""
    powers = np.full(len(values) + 1, GOLDEN_RATIO_64, np.uint64)
    np.cumprod(powers, out=powers)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, powers[:-1], out=prefix_sums[1:])
    np.cumsum(prefix_sums, out=prefix_sums)
    inverse_powers = powers[len(values) - starts] * np.uint64(
        pow(GOLDEN_RATIO_64, -len(values), 2**64)
    )
    return mix((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers)


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of the texts, appending a newline to each."""
    encoded = "\n".join([*texts, ""]).encode("utf-32-le")
    return np.frombuffer(encoded, np.uint32), counts_to_offsets(
        [len(text) + 1 for text in texts]
    )


def map_code_points(code_points: np.ndarray, char_mapper: CharMapper) -> np.ndarray:
    """Apply ``char_mapper`` to every code point, calling it once per distinct character."""
    code_points = code_points.astype(np.intp)
    lookup = np.bincount(code_points).astype(np.uint32)
    distinct_points = np.flatnonzero(lookup)
    lookup[distinct_points] = [
        char_mapper(chr(point)) for point in distinct_points.tolist()
    ]
    return lookup.take(code_points)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as flat arrays. Character offsets index into ``points``."""

    points: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_point: np.ndarray
    first_word: np.ndarray

    @classmethod
    def of(cls, texts: list[str], char_mapper: CharMapper = between_spaces) -> "Words":
        code_points, text_offsets = to_code_points(texts)
        values = map_code_points(code_points, char_mapper)
        boundaries = np.flatnonzero(np.diff(values != 0, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        hashes = hash_spans(values, starts, ends)
        return cls(
            code_points,
            hashes,
            starts,
            ends,
            text_offsets,
            np.searchsorted(starts, text_offsets),
        )

    def shingle_sets(self, size: int) -> "ShingleSets":
        """Return the shingle set of each text."""
        return ShingleSets.of(
            self.hashes, self.first_word[:-1], self.first_word[1:], size
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.first_word, word_indices, side="right") - 1


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingle hashes of each word range, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
    ):
        """Shingle each range. One shorter than ``size`` gives a single shingle, or none if empty."""
        counts = np.maximum(ends - starts - size + 1, np.minimum(ends - starts, 1))
        positions = concat_ranges(starts, counts)
        hashes = hash_spans(
            word_hashes,
            positions,
            np.minimum(positions + size, np.repeat(ends, counts)),
        )
        offsets = counts_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        unique_mask = np.ones(len(hashes), bool)
        unique_mask[1:] = hashes[1:] != hashes[:-1]
        unique_mask[offsets[:-1][counts > 0]] = True
        return cls(hashes[unique_mask], counts_to_offsets(unique_mask)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest identifying each set."""
        return self._reduced(np.add, [self.hashes, mix(~self.hashes)])

    def minhashes(self, num_perm: int) -> np.ndarray:
        """Return each set's MinHash signature, using ``num_perm`` permutations."""
        permuted = (
            self.hashes * multiplier
            for multiplier in generate_odd_multipliers(num_perm)
        )
        return mix(self._reduced(np.minimum, permuted))

    def _reduced(self, operation: np.ufunc, columns) -> np.ndarray:
        non_empty = self.sizes > 0
        starts = self.offsets[:-1][non_empty]
        values = np.array([operation.reduceat(column, starts) for column in columns])
        result = np.zeros((len(non_empty), len(values)), np.uint64)
        result[non_empty] = values.T
        return result
