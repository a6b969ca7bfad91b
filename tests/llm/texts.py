"""Helpers for building small test corpora. All words and documents are synthetic."""

import random
from collections.abc import Iterable
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally and that may collide with input columns.
CLASHING_COLUMNS = (
    "id group doc count kept score rank spans leaks length start end digest key owner found "
    "secrets position part speaker content payload original _row _rows"
).split()


def make_random_text(seed: int, num_words: int, alphabet: str = "aeinrstolmdk") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(3)}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None, **extra_columns
) -> DataFrame:
    texts = list(texts)
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{
            name: pa.array(column, pa.string())
            for name, column in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, 1)) if words else ()
    return {tuple(words[start : start + size]) for start in starts}


def brute_force_clusters(sets: list[set], threshold_pct: int = 80) -> list[int]:
    """Label each set with the lowest index in its connected component.

    Two non-empty sets are linked if their Jaccard similarity is at least ``threshold_pct`` percent.
    """
    labels = list(range(len(sets)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if (
            a
            and b
            and labels[i] != labels[j]
            and 100 * len(a & b) >= threshold_pct * len(a | b)
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels
