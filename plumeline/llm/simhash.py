"""SimHash fingerprints of word windows, and an index for Hamming radius search."""

import numpy as np

from plumeline.llm.hashing import counts_to_offsets
from plumeline.operators.kernels import concat_ranges

# Vote counters are 16 bits wide, enough for MAX_WINDOW_WORDS words at MAX_WORD_WEIGHT.
MAX_WORD_WEIGHT = 7
MAX_WINDOW_WORDS = 4096

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16


class WindowHasher:
    """Compute the SimHash of any word window from prefix sums of weighted per-bit votes."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray):
        votes = np.zeros((len(hashes) + 1, 64), np.uint16)
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        np.multiply(bits, weights.astype(np.uint8)[:, None], out=votes[1:])
        # Pack four counters per uint64. Carries between them cancel when subtracting prefix sums.
        self._votes = np.cumsum(votes.view(np.uint64), axis=0)
        self._weights = counts_to_offsets(weights)

    def fingerprints(self, starts: np.ndarray, size: int) -> np.ndarray:
        votes = self._votes.take(starts + size, axis=0) - self._votes.take(
            starts, axis=0
        )
        return _majority_vote(
            votes, self._weights[starts + size] - self._weights[starts]
        )

    def all_fingerprints(self, size: int) -> np.ndarray:
        """Return the fingerprint of every window, using slices, which are faster than ``take``."""
        votes = self._votes[size:] - self._votes[:-size]
        return _majority_vote(votes, self._weights[size:] - self._weights[:-size])


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Each fingerprint is split into four 16-bit blocks whose radii sum to ``radius - 3``, so two
    fingerprints within ``radius`` are within the block radius in at least one block. Each entry is
    indexed under every value within each block's radius, so a search probes one bucket per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        for block_index, block in enumerate(
            _split_fingerprints(fingerprints)[: radius + 1]
        ):
            flip_masks = values[
                np.bitwise_count(values) <= (radius - block_index) // _BLOCKS
            ]
            keys = (block[:, None] ^ flip_masks).ravel()
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            offsets = counts_to_offsets(
                np.bincount(keys, minlength=_BLOCK_VALUES)
            ).astype(np.int32)
            self._tables.append((offsets[:-1], np.diff(offsets), entries))

    def search(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, entry) indices within the radius. A pair may appear once per block."""
        pairs = []
        for block, (starts, sizes, entries) in zip(
            _split_fingerprints(fingerprints), self._tables
        ):
            counts = sizes.take(block)
            hits = np.flatnonzero(counts)
            query_ids = np.repeat(hits, counts[hits])
            entry_ids = entries.take(
                concat_ranges(starts.take(block[hits]), counts[hits])
            )
            distances = np.bitwise_count(
                fingerprints.take(query_ids) ^ self._fingerprints.take(entry_ids)
            )
            matches = np.flatnonzero(distances <= self._radius)
            pairs.append((query_ids[matches], entry_ids[matches]))
        query_ids, entry_ids = zip(*pairs)
        return np.concatenate(query_ids), np.concatenate(entry_ids)


def _majority_vote(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    thresholds = (weights // 2).astype(np.uint16)
    return np.packbits(votes.view(np.uint16) > thresholds[:, None]).view(np.uint64)


def _split_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
