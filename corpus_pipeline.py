"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage is written as
Parquet and read back by the next, so losing an executor never recomputes an earlier stage.

See each stage's operator for how it handles null, empty and long texts, extra columns and empty
tables. Rows with a null or duplicate id are dropped during near-duplicate removal.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from plumeline.llm.contamination import drop_contaminated
from plumeline.llm.language import keep_known_languages, learn_profiles
from plumeline.llm.near_duplicates import drop_near_duplicates
from plumeline.llm.packing import pack_documents
from plumeline.llm.queries import TOKENIZER_FILE, read_table
from plumeline.llm.secret_scan import redact_secrets
from plumeline.llm.tokens import read_tokenizer
from plumeline.operators.lineage import materialize, temporary_steps
from plumeline.session import start_session


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages."""
    return keep_known_languages(docs, learn_profiles(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of near duplicates, by five-word shingles and 0.8."""
    return drop_near_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except widely copied examples, and recompute ``n_chars``."""
    return redact_secrets(docs, length_column="n_chars")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the chunks into sequences of 1,024 tokens."""
    return pack_documents(docs, read_tokenizer(TOKENIZER_FILE))


STAGES = [
    ("language_id", known_languages),
    ("near_dedup", distinct_documents),
    ("decontamination", decontaminated),
    ("secret_scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    If ``output`` is set, each stage is saved to ``output/<stage name>``. Otherwise stages are
    written to scratch storage, and only the final one is retained after this call.
    """
    docs = read_table(spark, sf_dir, "documents")
    with temporary_steps() as materialize_temp:
        for name, stage in STAGES:
            result = stage(spark, docs, sf_dir)
            if output:
                result.write.parquet(f"{output}/{name}")
                docs = spark.read.parquet(f"{output}/{name}")
            else:
                docs = (
                    materialize(result)
                    if name == STAGES[-1][0]
                    else materialize_temp(result)
                )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and pack a corpus.")
    parser.add_argument("tables")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(start_session("corpus"), arguments.tables, arguments.output)
