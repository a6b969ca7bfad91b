"""Queries that run each corpus operator on a full input table, called as (spark, folder)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.llm import chat, contamination, language, packing, pii, secret_scan, warc
from plumeline.llm.near_duplicates import cluster_near_duplicates
from plumeline.llm.neighbours import find_nearest_neighbours
from plumeline.llm.paragraphs import remove_repeated_text
from plumeline.llm.pii_patterns import PATTERN_KINDS
from plumeline.llm.spans import format_spans, filter_spans_by_kind
from plumeline.llm.tokens import read_tokenizer
from plumeline.operators.lineage import materialize
from plumeline.sources.files import create_scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document."""
    deduplicated = remove_repeated_text(read_table(spark, folder, "documents"))
    spans = F.transform(
        "removed", lambda span: F.format_string("%d:%d", span.start, span.end)
    )
    return deduplicated.select(
        "doc_id",
        (F.col("repeated_words") > 0).alias("has_repeats"),
        "repeated_words",
        "removed_words",
        F.array_join(spans, ",").alias("removed_spans"),
        "text",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions = language.identify_languages(
        docs, language.learn_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    docs = read_table(spark, folder, "documents")
    pieces = packing.pack_documents(docs, read_tokenizer(TOKENIZER_FILE, tokenizers))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose ID is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates using four-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=4
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report secrets per document, treating sources as owners and documents as repositories."""
    findings = secret_scan.scan_secrets(read_table(spark, folder, "documents"))

    def count_verdict(verdict: str) -> Column:
        return F.size(
            F.filter("secrets", lambda secret: secret.verdict == verdict)
        ).cast("long")

    return findings.select(
        "doc_id",
        *_build_span_report(F.col("secrets"), secret_scan.HIGH_CONFIDENCE_KINDS),
        *(
            count_verdict(verdict).alias(f"n_{verdict}")
            for verdict in ("live", "shared", "example")
        ),
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation from every speaker's perspective, with its loss mask spans."""
    perspectives = chat.rotate_perspectives(read_table(spark, folder, "conversations"))
    mask = F.transform(
        "mask", lambda span: F.format_string("%d:%d", span.start, span.end)
    )
    return perspectives.select(
        "conv_id",
        "part",
        "perspective",
        F.size("messages").alias("n_turns"),
        F.size("mask").alias("n_own_turns"),
        "text",
        F.array_join(mask, ",").alias("mask"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report the benchmark items found in each document, formatted as ``item:start:end``."""
    docs, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    spans = F.transform(
        "leaks", lambda x: F.format_string("%d:%d:%d", x.item_id, x.start, x.end)
    )
    return contamination.find_leaks(docs, items).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        F.array_join(spans, ",").alias("leaks"),
    )


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII detected in each document."""
    docs = read_table(spark, folder, "documents")
    tagger = pii.train_tagger(
        pii.load_labelled_examples(spark).union(pii.sample_corpus_examples(docs))
    )
    findings = pii.find_personal_data(docs, tagger)
    return findings.select("doc_id", *_build_span_report(F.col("spans"), PATTERN_KINDS))


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the record metadata.

    Archives are written to ``output``, or to a scratch folder by default. Unreadable byte ranges
    are logged in ``_quarantine`` alongside the archives.
    """
    if output is None:
        scratch = create_scratch_folder(spark, "archives")
        scratch.remove_at_exit()
        output = scratch.path
    warc.write_archives(read_table(spark, folder, "pages"), output)
    records = materialize(
        warc.read_archives(spark, output).drop("payload", "fields", "url")
    )
    warc.get_quarantined_ranges(records).write.parquet(f"{output}/_quarantine")
    return warc.resolve_revisits(records, "payload_bytes").select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def _build_span_report(spans: Column, base_kinds: tuple[str, ...]) -> list[Column]:
    """Build report columns: counts and a digest of the pattern-only spans, then all spans."""
    return [
        *(
            F.size(filter_spans_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans_by_kind(spans, *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
        F.size(spans).cast("long").alias("n_spans"),
    ]
