"""Exact phrase matching on word boundaries."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import replace

import numpy as np

from plumeline.llm.hashing import Words, map_code_points, letters_and_digits, hash_spans

# Sorted, half-open code point ranges of scripts written without spaces between words.
_UNSPACED_SCRIPT_RANGES = np.ravel(
    [
        (0x0E00, 0x10A0),  # Thai, Lao, Tibetan, Myanmar
        (0x1780, 0x1800),  # Khmer
        (0x1950, 0x1C00),  # Tai scripts, Buginese, Balinese, Sundanese, Batak
        (0x2E80, 0xA4D0),  # Han, kana, Bopomofo, Yi
        (0xA980, 0xAA00),  # Javanese, Myanmar extensions
        (0xF900, 0xFB00),  # Han variants
        (0xFF66, 0xFFA0),  # half-width kana
        (0x20000, 0x40000),  # rare Han
    ]
)


class PhraseIndex:
    """Index of phrases with at least ``min_chars`` letters and digits, by word count and hash.

    In scripts without spaces, each letter counts as a word, so a match may start and end anywhere.
    """

    def __init__(self, phrases: list[str], min_chars: int):
        words = _split_unspaced(Words.of(phrases, letters_and_digits))
        self._by_length = defaultdict(lambda: defaultdict(list))
        starts = words.first_word[:-1]
        ends = words.first_word[1:]
        keys = hash_spans(words.hashes, starts, ends).tolist()
        word_lengths = words.ends - words.starts
        for phrase_id, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
            if word_lengths[start:end].sum() >= max(min_chars, 1):
                self._by_length[end - start][keys[phrase_id]].append(phrase_id)
        self._openers = np.unique(words.hashes[starts[ends > starts]])

    def search(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, start, end, phrase index) per match, with offsets in code points."""
        if not self._by_length:
            return
        words = _split_unspaced(words)
        candidates = np.flatnonzero(np.isin(words.hashes, self._openers))
        remaining_words = words.first_word[words.text_of(candidates) + 1] - candidates
        for length, phrases_by_hash in self._by_length.items():
            first_words = candidates[remaining_words >= length]
            keys = hash_spans(words.hashes, first_words, first_words + length)
            is_match = np.isin(keys, np.fromiter(phrases_by_hash, np.uint64))
            first_words, text_indices = first_words[is_match], words.text_of(
                first_words[is_match]
            )
            starts = words.starts[first_words] - words.first_point[text_indices]
            ends = (
                words.ends[first_words + length - 1] - words.first_point[text_indices]
            )
            for *location, key in zip(
                *(x.tolist() for x in (text_indices, starts, ends, keys[is_match]))
            ):
                yield from (
                    (*location, phrase_id) for phrase_id in phrases_by_hash[key]
                )


def _split_unspaced(words: Words) -> Words:
    if words.points.max(initial=0) < _UNSPACED_SCRIPT_RANGES[0]:
        return words
    values = map_code_points(words.points, letters_and_digits)
    unspaced = np.flatnonzero(
        np.searchsorted(_UNSPACED_SCRIPT_RANGES, words.points, side="right") % 2
    )
    boundaries = np.unique(
        np.concatenate([words.starts, words.ends, unspaced, unspaced + 1])
    )
    is_word = values[boundaries[:-1]] != 0
    starts = boundaries[:-1][is_word]
    ends = boundaries[1:][is_word]
    return replace(
        words,
        hashes=hash_spans(values, starts, ends),
        starts=starts,
        ends=ends,
        first_word=np.searchsorted(starts, words.first_point),
    )
