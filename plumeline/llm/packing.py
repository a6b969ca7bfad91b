"""Pack tokenized documents into training sequences by solving a cutting-stock problem.

Each document is split into full-length pieces and one remainder. Only the histogram of piece
lengths is passed to the linear program in ``cutting_stock``. The resulting patterns define
numbered slots for each length, and pieces of that length are assigned to them by rank.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeline.llm.corpus import iter_document_chunks, deduplicate_documents
from plumeline.llm.cutting_stock import Pattern, plan_patterns
from plumeline.llm.hashing import counts_to_offsets
from plumeline.llm.tokens import ID_TYPE, Encoder, splits_at_words
from plumeline.operators.kernels import concat_ranges
from plumeline.operators.lineage import materialize

# Pieces of the same length are ranked in shards so a common length does not become a hot key.
_MIN_SHARD_ROWS = 256
_MAX_SHARDS = 1_000_000

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "position",
    "side_by_side",
    "stride",
)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 1024,
    eos_id: int = 0,
    max_padding: float = 0.05,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    ``tokenizer`` is a definition from ``read_tokenizer``. Every document ends with ``eos_id``.
    If a pattern's padding fraction would exceed ``max_padding``, its pieces are instead
    concatenated and split at sequence boundaries. With ``max_padding=1``, no remainder is split.

    Output columns: ``doc_id``; ``start``, the piece's token offset in the document; ``length``;
    ``ids`` as little-endian uint32 values; ``doc_tokens``; ``sequence_id``; and ``offset`` within
    the sequence, where pieces are contiguous from 0.

    A null or empty text yields only the EOS token, and long texts are not truncated. Identical
    texts are all packed. Rows with a null id are dropped, duplicate ids keep the greatest text,
    extra columns are ignored, and empty input returns an empty result. The result does not depend
    on partitioning.
    """
    pieces = materialize(
        _pieces(deduplicate_documents(docs), tokenizer, capacity, eos_id)
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    slot_runs = _iter_slot_runs(
        plan_patterns(histogram, capacity), capacity, max_padding
    )
    slot_matrix = np.array(list(slot_runs), np.int64).reshape(-1, len(_SLOT_COLUMNS))
    slots = docs.sparkSession.createDataFrame(
        pa.table(list(slot_matrix.T.copy()), _SLOT_COLUMNS)
    )

    # Safe to broadcast: with only a few patterns per length, capacity bounds the slot table size.
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    assigned = _rank_within_length(pieces, histogram).join(
        F.broadcast(slots), join_condition
    )
    slot_index = "(rank - first_rank)"
    position = F.expr(
        f"position + {slot_index} DIV side_by_side * stride + {slot_index} % side_by_side * length"
    )
    return _split_at_sequence_boundaries(
        assigned.withColumn("position", position), capacity
    )


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into one row per ``sequence_id``, with ``ids``, ``tokens`` and ``offsets``.

    Token ids are padded to ``capacity`` unless the token count is already a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("tokens")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = (
        F.when(F.bit_count("tokens") == 1, F.col("tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    pad_bytes = F.lit(np.array([pad_id], ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        F.call_function(
            "rpad", token_ids, padded_length * ID_TYPE.itemsize, pad_bytes
        ).alias("ids"),
        "tokens",
        F.col("pieces.offset").alias("offsets"),
    )


def _pieces(texts: DataFrame, tokenizer: str, capacity: int, eos_id: int) -> DataFrame:
    by_word = splits_at_words(tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch, chunk in iter_document_chunks(batches, chunk_bytes=1 << 21):
            encoder = encoder or Encoder(tokenizer, by_word)
            ids, offsets = encoder.encode(chunk)
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
            lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
            byte_offsets = (counts_to_offsets(lengths) * ID_TYPE.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                    "doc_tokens": doc_lengths[doc_indices],
                }
            )

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    return texts.mapInArrow(tokenize_and_split, schema)


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` among pieces of the same length."""
    shard_rows = max(_MIN_SHARD_ROWS, sum(histogram.values()) // _MAX_SHARDS + 1)
    piece_counts = (
        histogram.get(length, 0) for length in range(max(histogram, default=0) + 1)
    )
    shard_counts = ", ".join(str(count // shard_rows + 1) for count in piece_counts)
    shard = F.pmod(
        F.xxhash64("doc_id", "start"), F.expr(f"array({shard_counts})[int(length)]")
    )
    sharded = pieces.withColumn("shard", shard)

    # The broadcast offsets have one row per shard: at most _MAX_SHARDS, plus one per length.
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    shard_offsets = (
        sharded.groupBy("length", "shard").count().withColumn("before", rank_offset)
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("doc_id", "start")
    )
    numbered = sharded.withColumn("place", local_rank).join(
        F.broadcast(shard_offsets), ["length", "shard"]
    )
    return numbered.withColumn("rank", F.col("before") + F.col("place") - 1)


def _iter_slot_runs(
    plan: list[tuple[Pattern, int]], capacity: int, max_padding: float
) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOT_COLUMNS`` rows. Positions are token offsets from the first sequence's start."""

    def count_tokens(pattern: Pattern) -> int:
        return sum(length * num_pieces for length, num_pieces in pattern.items())

    next_rank, position = Counter(), 0
    for pattern, num_sequences in sorted(
        plan, key=lambda entry: -count_tokens(entry[0])
    ):
        exceeds_max_padding = count_tokens(pattern) < capacity * (1 - max_padding)
        stride = count_tokens(pattern) if exceeds_max_padding else capacity
        slot_position = position
        for length, num_pieces in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + num_pieces * num_sequences, slot_position, num_pieces, stride
            next_rank[length] += num_pieces * num_sequences
            slot_position += length * num_pieces
        position += stride * num_sequences


def _split_at_sequence_boundaries(pieces: DataFrame, capacity: int) -> DataFrame:
    head_length = F.least("length", capacity - F.col("position") % capacity)
    parts = F.array(
        F.struct(F.lit(0).cast("long").alias("skipped"), head_length.alias("size")),
        F.struct(
            head_length.alias("skipped"), (F.col("length") - head_length).alias("size")
        ),
    )
    part_offset = F.col("skipped")
    part_length = F.col("size")
    byte_offset, byte_count = (
        (tokens * ID_TYPE.itemsize).cast("int") for tokens in (part_offset, part_length)
    )
    return (
        pieces.select("*", F.inline(parts))
        .filter(part_length > 0)
        .select(
            "doc_id",
            (F.col("start") + part_offset).alias("start"),
            part_length.alias("length"),
            F.col("ids").substr(byte_offset + 1, byte_count).alias("ids"),
            "doc_tokens",
            F.expr(f"(position + skipped) DIV {capacity}").alias("sequence_id"),
            ((F.col("position") + part_offset) % capacity).alias("offset"),
        )
    )
