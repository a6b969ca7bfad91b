"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1. An n-gram is encoded as the product of its
letter vectors, each rotated by its position, and a text as the sum of its n-gram vectors. A
language's prototype is the sum of its text vectors, and texts are classified by highest cosine
similarity (Joshi, Halseth and Kanerva, "Language geometry using random indexing", 2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.llm.corpus import iter_document_chunks, make_text_udf
from plumeline.llm.hashing import (
    GOLDEN_RATIO_64,
    to_code_points,
    map_code_points,
    mix,
    generate_odd_multipliers,
)

UNDETERMINED = "und"

# Limits on the texts and distinct n-grams processed in one matrix multiplication.
_CHUNK_LIMITS = {"chunk_bytes": 1 << 19, "chunk_rows": 256}
_BLOCK_SIZE = 512


@dataclass(frozen=True)
class LanguageProfiles:
    """Prototype vectors, stored as a matrix with one row per language."""

    languages: list[str]
    prototypes: np.ndarray
    gram_size: int

    @property
    def chance_score(self) -> float:
        """The cosine similarity that unrelated text rarely reaches: three standard deviations."""
        return 3 / self.prototypes.shape[1] ** 0.5


def learn_profiles(
    labelled_df: DataFrame,
    dimensions: int = 2048,
    gram_size: int = 3,
    max_languages: int = 1000,
) -> LanguageProfiles:
    """Aggregate ``text`` vectors into one prototype per ``lang``, shuffling only partial sums.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    The sums are integers, so they do not depend on partitioning. More than ``max_languages`` labels
    raises an error, which bounds the data collected to the driver and sent to the executors.
    """
    if dimensions % 64 or dimensions < 64 * gram_size:
        raise ValueError(
            "dimensions must be a multiple of 64, and 64 per letter of an n-gram"
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums: dict[str, np.ndarray] = {}
        for batch, texts in iter_document_chunks(batches, **_CHUNK_LIMITS):
            labels = batch["lang"].dictionary_encode()
            vectors = _bundle_text_vectors(
                texts, labels.indices.to_numpy(), dimensions, gram_size
            )
            for language, vector in zip(
                labels.dictionary.to_pylist(), vectors.astype(np.int64)
            ):
                partial_sums[language] = partial_sums.get(language, 0) + vector
            if len(partial_sums) > max_languages:
                raise ValueError(f"there are more than {max_languages} languages")
        for language, vector in partial_sums.items():
            if vector.any():
                names = [language] * dimensions
                axes = np.arange(dimensions)
                yield pa.record_batch({"lang": names, "axis": axes, "value": vector})

    sums = (
        labelled_df.select(F.col("lang").cast("string"), F.col("text").cast("string"))
        .filter(F.col("lang").isNotNull())
        .mapInArrow(aggregate_partition, "lang string, axis long, value long")
        .groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .limit(max_languages * dimensions + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("axis", "ascending")])
    )
    if sums.num_rows > max_languages * dimensions:
        raise ValueError(f"there are more than {max_languages} languages")
    prototypes = sums["value"].to_numpy().reshape(-1, dimensions).astype(float)
    prototypes /= np.linalg.norm(prototypes, axis=1, keepdims=True)
    return LanguageProfiles(
        sums["lang"].to_pylist()[::dimensions], prototypes, gram_size
    )


def detect_language(text: Column | str, profiles: LanguageProfiles) -> Column:
    """Return a struct of ``lang_pred`` and its cosine similarity ``score``, from 0 to 1.

    Long texts are not truncated. The result is ``und`` with score 0 if the text is null or has no
    letters, or if ``profiles`` is empty. Ties go to the first language in ``profiles``.
    """
    labels = pa.array([*profiles.languages, UNDETERMINED])
    dimensions = profiles.prototypes.shape[1]

    def predict(texts: list[str]) -> pa.Array:
        vectors = _bundle_text_vectors(
            texts, np.arange(len(texts)), dimensions, profiles.gram_size
        )
        norms = np.linalg.norm(vectors, axis=1)
        label_ids = np.full(len(texts), len(profiles.languages))
        scores = np.zeros(len(texts))
        if profiles.languages:
            nonzero = norms > 0
            cosines = vectors[nonzero] @ profiles.prototypes.T / norms[nonzero, None]
            label_ids[nonzero], scores[nonzero] = cosines.argmax(1), cosines.max(
                1
            ).clip(0, 1).round(9)
        return pa.StructArray.from_arrays(
            [labels.take(label_ids), scores], ["lang_pred", "score"]
        )

    return_type = "struct<lang_pred: string, score: double>"
    return make_text_udf(lambda: predict, return_type, **_CHUNK_LIMITS)(text)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, using ``detect_language``.

    Null and duplicate ids pass through, other columns are ignored, and empty input returns no rows.
    """
    predictions = docs.select(
        "doc_id", detect_language("text", profiles).alias("found")
    )
    return predictions.select("doc_id", "found.*")


def keep_known_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Keep rows whose language score is at least ``chance_score``, preserving all columns.

    If ``profiles`` is empty there is nothing to score against, so any text with a letter is kept.
    """
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(
        detect_language("text", profiles)["score"] >= profiles.chance_score
    )


def _normalize_letter(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else 0


def _bundle_text_vectors(
    texts: list[str], target_rows: np.ndarray, dimensions: int, gram_size: int
) -> np.ndarray:
    """Sum the text vectors into the output rows given by ``target_rows``.

    Each n-gram is weighted by the bit length of its count, so a frequently repeated line cannot
    dominate a text's vector.
    """
    letters, ngram_ids, text_ids, counts = _count_ngrams(texts, gram_size)
    weights = np.frexp(counts)[1]
    packed_bits = _encode_ngrams(letters, dimensions)
    num_rows = target_rows.max() + 1
    set_bits = np.zeros((num_rows, dimensions))
    for start in range(0, len(letters), _BLOCK_SIZE):
        block = np.unpackbits(packed_bits[start : start + _BLOCK_SIZE], axis=1).astype(
            np.float32
        )
        entries = slice(*np.searchsorted(ngram_ids, [start, start + _BLOCK_SIZE]))
        flat_indices = (
            target_rows[text_ids[entries]] * len(block) + ngram_ids[entries] - start
        )
        matrix = np.bincount(
            flat_indices, weights[entries], num_rows * len(block)
        ).astype(np.float32)
        set_bits += matrix.reshape(num_rows, -1) @ block
    return np.bincount(target_rows[text_ids], weights, num_rows)[:, None] - 2 * set_bits


def _count_ngrams(texts: list[str], gram_size: int) -> tuple[np.ndarray, ...]:
    """Return each distinct n-gram's letters, and (n-gram, text, count) arrays sorted by n-gram.

    Runs of non-letters collapse to one separator, and separators pad both ends of each text.
    """
    code_points, text_offsets = to_code_points(texts)
    letters = map_code_points(code_points, _normalize_letter)
    keep_mask = letters != 0
    keep_mask[1:] |= letters[:-1] != 0
    text_lengths = np.add.reduceat(keep_mask, text_offsets[:-1], dtype=np.int64)
    pad_positions = np.repeat(
        np.concatenate([[0], np.cumsum(text_lengths)]), gram_size - 1
    )
    letters = np.insert(letters[keep_mask], pad_positions, 0)
    text_ids = np.repeat(np.arange(len(texts)), text_lengths + gram_size - 1)

    hashes = np.zeros(len(text_ids), np.uint64)
    for position in range(gram_size):
        hashes *= np.uint64(GOLDEN_RATIO_64)
        hashes += letters[position : position + len(hashes)]
    starts = np.flatnonzero(hashes)
    encoded = pa.array(hashes[starts]).dictionary_encode()
    ngram_ids = encoded.indices.to_numpy().astype(np.int64)
    ngram_starts = np.empty(len(encoded.dictionary), np.int64)
    ngram_starts[ngram_ids] = starts
    pair_keys, counts = np.unique(
        ngram_ids * len(texts) + text_ids[starts], return_counts=True
    )
    return (
        letters[ngram_starts[:, None] + np.arange(gram_size)],
        *np.divmod(pair_keys, len(texts)),
        counts,
    )


def _encode_ngrams(ngrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each n-gram as a bit-packed vector. A set bit means -1, so multiplication is XOR."""
    alphabet, letter_ids = np.unique(ngrams, return_inverse=True)
    letter_vectors = mix(
        (alphabet[:, None] + np.uint64(1)) * generate_odd_multipliers(dimensions // 64)
    )
    ngram_vectors = np.zeros((len(ngrams), dimensions // 64), np.uint64)
    for position, column in enumerate(letter_ids.reshape(ngrams.shape).T):
        ngram_vectors ^= np.roll(letter_vectors, position, axis=1)[column]
    return ngram_vectors.view(np.uint8)
