"""Tests for the corpus queries on sample and empty tables, and for the corpus pipeline."""

import hashlib
import re
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from plumeline.llm import queries
from plumeline.llm.statements import ARCHIVED_PAGES_SQL, NEAR_DUPLICATES_SQL
from tests.compare import assert_tables_equal
from tests.llm import test_packing, test_pii, test_secret_scan
from tests.llm.texts import (
    make_documents_df,
    apply_random_edits,
    make_random_text,
    shingles,
    with_clashing_columns,
)
from tests.rows import collect_records, values

TABLES = ("documents", "embeddings", "pages", "benchmark", "conversations")


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def folder(medium_network) -> str:
    return medium_network


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_rows(folder, "documents")}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicates, NEAR_DUPLICATES_SQL),
        (queries.archived_pages, ARCHIVED_PAGES_SQL),
    ],
    ids=["near duplicates", "archived pages"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        assert_tables_equal(query(spark, folder), connection.sql(sql).to_arrow_table())


def test_repeated_fifty_word_spans_are_flagged_and_deduplicated(spark, folder, texts):
    def find_overlapping_docs(corpus: dict[int, str], size: int) -> set[int]:
        docs_by_shingle = defaultdict(set)
        for doc_id, text in corpus.items():
            for shingle in shingles(text, size):
                if len(shingle) == size:
                    docs_by_shingle[hash(shingle)].add(doc_id)
        return set().union(
            *(doc_ids for doc_ids in docs_by_shingle.values() if len(doc_ids) > 1)
        )

    rows = collect_records(queries.repeated_text(spark, folder))
    flagged_ids = {row["doc_id"] for row in rows if row["has_repeats"]}
    assert (
        set()
        < find_overlapping_docs(texts, 50)
        <= flagged_ids
        <= find_overlapping_docs(texts, 20)
    )
    assert (
        find_overlapping_docs({row["doc_id"]: row["text"] for row in rows}, 50) == set()
    )
    assert all(
        row["text"] == texts[row["doc_id"]] for row in rows if not row["removed_words"]
    )


def test_loss_masks_cover_every_non_system_turn(spark, folder):
    trainable_turns = [
        (
            row["conv_id"],
            row["perspective"],
            row["text"][slice(*map(int, span.split(":")))],
        )
        for row in collect_records(queries.chat_perspectives(spark, folder))
        for span in row["mask"].split(",")
    ]
    assert sorted(trainable_turns) == sorted(
        (turn["conv_id"], turn["role"], f"{turn['text']}<|im_end|>")
        for turn in read_rows(folder, "conversations")
        if turn["role"] != "system"
    )


def test_language_detection_is_accurate_on_held_out_documents(spark, folder):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(folder, "documents")}
    predictions = collect_records(queries.document_languages(spark, folder))
    assert len(predictions) == len(labels) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in predictions
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert np.mean(is_correct) >= 0.98


def test_packed_pieces_have_valid_token_checksums_and_low_padding(spark, folder, texts):
    pieces = collect_records(queries.packed_pieces(spark, folder))
    token_ids = {
        doc_id: np.array([*test_packing.ids_of(text), 0], "<u4")
        for doc_id, text in texts.items()
    }
    for piece in pieces:
        piece["ids"] = token_ids[piece["doc_id"]][piece["start"] :][
            : piece["length"]
        ].tobytes()
        assert piece["ids_crc32"] == zlib.crc32(piece["ids"])
    sizes = test_packing.check_packing_and_get_sizes(pieces, texts, 1024)
    assert sum(sizes) > 0.99 * 1024 * len(sizes)


def test_embedding_neighbours_meet_recall_target(spark, folder):
    rows = read_rows(folder, "embeddings")
    ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    expected = {
        (query_id, neighbour_id)
        for query_id, vector in zip(ids, vectors)
        if query_id % 100 == 0
        for neighbour_id in ids[
            np.argsort(np.linalg.norm(vectors - vector, axis=1))[1:11]
        ]
    }
    actual = set(
        values(queries.embedding_neighbours(spark, folder), "query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


@pytest.mark.parametrize(
    ("query", "plain_spans"),
    [
        (queries.secret_findings, test_secret_scan.plain_spans),
        (queries.personal_data_findings, test_pii.plain_spans),
    ],
)
def test_findings_include_all_regex_spans_and_ignore_prose(
    spark, folder, texts, query, plain_spans
):
    findings = collect_records(query(spark, folder))
    assert len(findings) == len(texts)
    for row in findings:
        spans = sorted(plain_spans(texts[row["doc_id"]]), key=lambda span: span[1])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == [s[0] for s in spans].count(kind)
            for kind, _, _ in spans
        )
        assert re.search("[0-9@]", texts[row["doc_id"]]) or not row["spans"]


def test_contamination_flags_exactly_the_documents_with_benchmark_items(
    spark, folder, texts
):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [normalize_text(row["text"]) for row in read_rows(folder, "benchmark")]
    normalized = {doc_id: normalize_text(text) for doc_id, text in texts.items()}
    expected = sorted(
        doc_id
        for doc_id, text in normalized.items()
        if any(item in text for item in items)
    )
    actual = values(
        queries.benchmark_leaks(spark, folder).filter("contaminated"), "doc_id"
    )
    assert expected and actual == expected


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_text,
        queries.document_languages,
        queries.packed_pieces,
        queries.embedding_neighbours,
        queries.near_duplicates,
        queries.secret_findings,
        queries.chat_perspectives,
        queries.benchmark_leaks,
        queries.personal_data_findings,
        queries.archived_pages,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, folder, tmp_path, query):
    for name in TABLES:
        empty_table = pq.read_schema(f"{folder}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_each_pipeline_stage_consumes_previous_stage_output(spark, tmp_path):
    # The credential is fake.
    benchmark_item = make_random_text(0, 30)
    clean_text = make_random_text(1, 200)
    secret_text = f"{make_random_text(2, 50)} token=Vb72Kq90Xs4e"
    texts_by_id = {
        1: clean_text,
        2: clean_text,
        3: apply_random_edits(clean_text, 0, 2),
        4: None,
        5: "",
        6: "12 345",
        7: f"{make_random_text(3, 80)} {benchmark_item}",
        8: secret_text,
        9: make_random_text(4, 60_000),
        None: make_random_text(5, 50),
    }
    labels = ["xx"] * 8 + [None] * 3
    docs_df = make_documents_df(
        spark,
        [*texts_by_id.values(), clean_text],
        [*texts_by_id, 1],
        lang=labels,
        source=labels,
    )
    docs_df = with_clashing_columns(
        docs_df.withColumn("n_chars", F.length("text").cast("long"))
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    make_documents_df(spark, [benchmark_item]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs[:-1])
    assert [values(stage_df, "doc_id") for stage_df in stage_dfs[:-1]] == [
        [None, 1, 1, 2, 3, 7, 8, 9],
        [1, 7, 8, 9],
        [1, 8, 9],
        [1, 8, 9],
    ]
    expected = {
        1: clean_text,
        8: f"{make_random_text(2, 50)} [SECRET]",
        9: texts_by_id[9],
    }
    assert values(stage_dfs[3], "doc_id", "n_chars") == [
        (doc_id, len(expected[doc_id])) for doc_id in expected
    ]
    test_packing.check_packing_and_get_sizes(collect_records(packed_df), expected, 1024)
