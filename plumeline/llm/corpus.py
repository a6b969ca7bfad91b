"""Shared helpers for document operators: input cleanup and size-bounded text batching."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.operators.lineage import materialize

# Array routines use tens of bytes per character. This chunk size keeps their data in the CPU cache.
CHUNK_BYTES = 1 << 18


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the maximum content value for each id.

    Only ids are shuffled to detect duplicates, and only duplicate rows to resolve them.
    """
    valid_df = df.filter(F.col(id_col).isNotNull())
    duplicate_ids = (
        valid_df.groupBy(id_col)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .select(id_col)
    )
    if duplicate_ids.count() == 0:
        return valid_df
    duplicate_ids = materialize(duplicate_ids)
    row_struct = F.struct(*(F.col(f"`{name}`") for name in df.columns))
    deduplicated_df = (
        valid_df.join(duplicate_ids, id_col, "semi")
        .groupBy(id_col)
        .agg(
            F.max_by(row_struct, F.struct(content_col, F.to_json(row_struct))).alias(
                "_row"
            )
        )
        .select("_row.*")
    )
    return deduplicated_df.unionByName(valid_df.join(duplicate_ids, id_col, "anti"))


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` and deduplicate them with ``deduplicate_by_id``."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )


def sample_by_hash(
    df: DataFrame, id_col: str, row_count: int, sample_size: int
) -> DataFrame:
    """Deterministically sample at most ``sample_size`` of ``row_count`` rows by hashing their ids.

    Rows are pre-filtered because a plain top-k would collect ``sample_size`` rows from every task.
    """
    id_hash = F.xxhash64(id_col)
    filtered_df = df.filter(
        F.pmod(id_hash, F.lit(row_count // (2 * sample_size) + 1)) == 0
    )
    return filtered_df.orderBy(id_hash).limit(sample_size)


def iter_text_chunks(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES, chunk_rows: int = 4096
) -> Iterator[tuple[slice, list[str]]]:
    """Yield (row slice, texts) chunks of about ``chunk_bytes``, without splitting any text.

    Nulls become empty strings, and invalid UTF-8 is replaced.
    """
    raw = column.cast(pa.large_binary())
    end_offsets = np.cumsum(pc.binary_length(raw).fill_null(0).to_numpy())
    start = 0
    while start < len(raw):
        stop = int(
            np.searchsorted(end_offsets, end_offsets[start] + chunk_bytes, side="right")
        )
        row_slice = slice(start, min(stop, start + chunk_rows))
        yield row_slice, [
            (text or b"").decode(errors="replace")
            for text in raw[row_slice].to_pylist()
        ]
        start = row_slice.stop


def iter_document_chunks(
    batches: Iterable[pa.RecordBatch], **limits: int
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Split batches with ``iter_text_chunks`` and yield each chunk with its decoded texts."""
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"], **limits):
            yield batch[row_slice], texts


def make_text_udf(
    make_processor: Callable[[], Callable[[list[str]], pa.Array]],
    return_type: str,
    **limits: int,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF over a text column.

    Each task calls ``make_processor`` once and applies the returned function to every chunk.
    """

    @F.arrow_udf(return_type)
    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process = make_processor()
        for column in columns:
            yield pa.concat_arrays(
                [process(texts) for _, texts in iter_text_chunks(column, **limits)]
            )

    # The UDF is deterministic, but marking it otherwise stops the optimizer evaluating it twice.
    return apply.asNondeterministic()


def to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert each matrix row to a single binary value."""
    arrow_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(arrow_type, len(matrix), buffers).cast(pa.binary())


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert each row of a matrix of 64-bit hashes to an ``array<bigint>`` value."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel().view(np.int64))
