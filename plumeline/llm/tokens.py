"""Encode texts as token ids, caching results so each distinct word is tokenized once per task."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from plumeline.llm.hashing import counts_to_offsets

ID_TYPE = np.dtype("<u4")

# Per-task size limit of the word-to-ids cache, and the estimated overhead of each entry.
_MEMORY_BYTES = 96 << 20
_ENTRY_BYTES = 150
_CLOSING_MARKS = ".,;:!?"


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a ``tokenizers`` JSON definition from ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def splits_at_words(definition: str) -> bool:
    """Check that the tokenizer is byte-level and no token spans a ``_find_word_starts`` split."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    delimiters = set(f" \n{_CLOSING_MARKS}")
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or delimiters & set(token["content"])
            for token in config.get("added_tokens", [])
        )
    )


class Encoder:
    """Caching encoder whose output matches tokenizing whole texts without adding special tokens."""

    def __init__(self, definition: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._known: dict[bytes, bytes] = {}
        self._held = 0

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        utf8_texts = [text.encode() for text in texts]
        data = np.frombuffer(b"".join(utf8_texts), np.uint8)
        text_offsets = counts_to_offsets([len(text) for text in utf8_texts])
        is_split = np.zeros(len(data) + 1, bool)
        if self._by_word and len(data):
            is_split[1:-1] = _find_word_starts(data)
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ).dictionary_encode()
        ids = self._ids_of(words.dictionary.to_numpy(False).tolist()).take(
            words.indices
        )
        id_offsets = (
            counts_to_offsets(pc.binary_length(ids).to_numpy()) // ID_TYPE.itemsize
        )
        flat_ids = np.frombuffer(ids.buffers()[2] or b"", ID_TYPE, id_offsets[-1])
        return flat_ids, id_offsets[np.searchsorted(splits, text_offsets)]

    def _ids_of(self, words: list[bytes]) -> pa.Array:
        if self._held > _MEMORY_BYTES:
            self._known, self._held = {}, 0
        token_ids = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(token_ids) if ids is None]
        for batch_start in range(0, len(cache_misses), 512):
            indices = cache_misses[batch_start : batch_start + 512]
            for index, ids in zip(
                indices, self._tokenized([words[index] for index in indices])
            ):
                token_ids[index] = self._known[words[index]] = ids
                self._held += _ENTRY_BYTES + len(words[index]) + len(ids)
        return pa.array(token_ids, pa.large_binary())

    def _tokenized(self, words: list[bytes]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            [word.decode() for word in words],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, ID_TYPE).tobytes()
        bounds = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * ID_TYPE.itemsize
        )
        return [
            ids[start:end]
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist())
        ]


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask over ``data[1:]`` marking where byte-level BPE always starts a new token.

    A token starts at whitespace after a visible character and at closing punctuation after a
    letter. Only characters identifiable from two bytes are checked; a missed boundary is harmless.
    """
    previous, current = data[:-1], data[1:]
    after_visible = (previous > 0x20) & (previous < 0x7F)
    after_visible[1:] |= (previous[:-1] >= 0xC3) & (previous[:-1] <= 0xDF)
    after_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    is_punct = np.logical_or.reduce([current == ord(char) for char in _CLOSING_MARKS])
    return (after_visible & ((current == ord(" ")) | (current == ord("\n")))) | (
        after_letter & is_punct
    )
