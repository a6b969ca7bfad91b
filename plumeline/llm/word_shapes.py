"""Tokenize texts and extract the word shape features that a tagger uses instead of raw words."""

from dataclasses import dataclass

import numpy as np

from plumeline.llm.hashing import (
    Words,
    to_code_points,
    map_code_points,
    letters_and_digits,
    hash_spans,
)

# Cue words that indicate or rule out PII. Words in the same group share features.
CUES = (
    "mr mrs ms miss dr prof mme herr frau sra",
    "dear hello regards sincerely signed",
    "name named surname",
    "street road avenue lane drive boulevard",
    "phone tel mobile call fax",
    "card visa mastercard amex",
    "ssn passport",
    "version release build order invoice isbn page",
)

# Number of context tokens on each side of a token.
CONTEXT_RADIUS = 4

_SPACE = 0
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_MARK = 8
_CUE_HINT, _DIGIT_HINT, _AT_HINT = 1, 2, 4
_MAX_SHAPE_LENGTH = 23
_MARK_SHAPES = 129
_WORD_SHAPES = 16 * (_MAX_SHAPE_LENGTH + 1)
_SHAPES = 2 * (_MARK_SHAPES + _WORD_SHAPES + 2 * len(CUES))


@dataclass(frozen=True)
class Tokens:
    """Tokens (alphanumeric runs and single punctuation marks) of a batch of concatenated texts."""

    starts: np.ndarray
    ends: np.ndarray
    first_point: np.ndarray
    line_lengths: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Tokens":
        code_points, text_offsets = to_code_points(texts)
        char_classes = map_code_points(code_points, _classify_character).astype(
            np.uint8
        )
        in_word = (char_classes & 7) != 0
        continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])
        starts = np.flatnonzero((char_classes != _SPACE) & ~continues_word[:-1])
        ends = np.flatnonzero((char_classes != _SPACE) & ~continues_word[1:]) + 1
        line_lengths = np.diff(
            np.searchsorted(starts, np.flatnonzero(code_points == ord("\n"))), prepend=0
        )
        line_lengths = line_lengths[line_lengths > 0]
        shapes = _compute_token_shapes(code_points, char_classes, starts, ends)
        return cls(
            starts,
            ends,
            text_offsets,
            line_lengths,
            _build_context_features(shapes, line_lengths),
        )


def compute_feature_penalties() -> np.ndarray:
    """Return the regularization penalty for each feature's weights.

    The penalty grows with distance from the token, except for cue words. With a small training set,
    the model therefore favors token shapes and cues, and uses other context only when needed.
    """
    distances = np.abs([*range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1), 0])
    return 0.03 + 0.6 * np.outer(distances, _build_shape_flags() != _CUE_HINT).ravel()


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character.isalnum():
        return _DIGIT
    return _SPACE if character.isspace() else _MARK


def _compute_token_shapes(
    code_points: np.ndarray,
    char_classes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Return a shape id for each token.

    Punctuation is encoded by character and cue words by group. Other words are encoded by character
    classes, capitalization and, for numbers, length. Each id also records whether the token follows
    the previous one without whitespace.
    """
    first_class = char_classes[starts]
    class_mask = np.bitwise_or.reduceat(char_classes, starts).astype(np.int16)
    is_capitalized = first_class == _UPPER
    digit_counts = np.minimum(ends - starts, _MAX_SHAPE_LENGTH).astype(np.int16) * (
        class_mask == _DIGIT
    )
    shapes = (
        _MARK_SHAPES
        + (class_mask * 2 + is_capitalized) * (_MAX_SHAPE_LENGTH + 1)
        + digit_counts
    )
    punct_tokens = np.flatnonzero(first_class == _MARK)
    shapes[punct_tokens] = np.minimum(code_points[starts[punct_tokens]], 127) + 1

    cues = Words.of(list(CUES), letters_and_digits)
    hashes = hash_spans(map_code_points(code_points, letters_and_digits), starts, ends)
    candidates = np.flatnonzero(
        np.isin(hashes.astype(np.uint16), cues.hashes.astype(np.uint16))
    )
    candidate_idx, cue_idx = np.nonzero(hashes[candidates, None] == cues.hashes)
    cue_tokens = candidates[candidate_idx]
    shapes[cue_tokens] = (
        _MARK_SHAPES
        + _WORD_SHAPES
        + 2 * cues.text_of(cue_idx)
        + is_capitalized[cue_tokens]
    )
    return shapes * 2 + (char_classes[starts - 1] != _SPACE)


def _build_context_features(shapes: np.ndarray, line_lengths: np.ndarray) -> np.ndarray:
    """Build one feature row per context window slot, plus one flagging any cue, digit or @ in it.

    Shape 0 pads positions outside the token's line.
    """
    positions = np.arange(len(shapes)) + np.repeat(
        np.arange(len(line_lengths)) * CONTEXT_RADIUS, line_lengths
    )
    padded = np.zeros(len(shapes) + (len(line_lengths) + 2) * CONTEXT_RADIUS, np.int16)
    padded[positions + CONTEXT_RADIUS] = shapes
    flags = _build_shape_flags().take(padded)
    window_flags = np.bitwise_or.reduce(
        [np.roll(flags, -slot) for slot in range(2 * CONTEXT_RADIUS + 1)]
    )
    rows = [*(padded[slot:] for slot in range(2 * CONTEXT_RADIUS + 1)), window_flags]
    return np.array(
        [row.take(positions) + slot * _SHAPES for slot, row in enumerate(rows)]
    )


def _build_shape_flags() -> np.ndarray:
    """Return a bitmask per shape flagging cue words, words containing a digit, and @."""
    word_shape = np.arange(_SHAPES) // 2 - _MARK_SHAPES
    is_cue = word_shape >= _WORD_SHAPES
    has_digit = (word_shape >= 2 * _DIGIT * (_MAX_SHAPE_LENGTH + 1)) & ~is_cue
    is_at_sign = word_shape + _MARK_SHAPES == ord("@") + 1
    return (
        _CUE_HINT * is_cue + _DIGIT_HINT * has_digit + _AT_HINT * is_at_sign
    ).astype(np.int16)
