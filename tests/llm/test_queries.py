"""End-to-end tests for the queries and the corpus pipeline on stored tables."""

import hashlib
import random
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sluiceway.llm import queries
from sluiceway.llm.bpe import Vocabulary
from sluiceway.llm.neighbours import build_index, measure_recall
from sluiceway.storage import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    replace_random_words,
    fields,
    make_edge_case_rows,
    random_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, table


def read_column_by_doc_id(data_dir, table_name, column):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(arrow_table["doc_id"].to_pylist(), arrow_table[column].to_pylist()))


def get_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_exact_dedup_matches_reference_sql(spark, stored_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{stored_dir}/documents.parquet").create_view("documents")
        expected = Counter(conn.sql(queries.EQUAL_TEXT_GROUPS_SQL).fetchall())
    assert to_multiset(queries.exact_dedup(spark, stored_dir)) == expected


def test_shards_are_balanced_and_report_size_and_checksum_per_document(
    spark, stored_dir
):
    texts = read_column_by_doc_id(stored_dir, "documents", "text")
    rows = queries.stratified_shards(spark, stored_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        set(shard_sizes) == set(range(24))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_nearest_neighbours_meets_recall_target(spark, stored_dir):
    vectors_df = spark.read.parquet(f"{stored_dir}/embeddings.parquet")
    hits_df = queries.nearest_neighbours(spark, stored_dir)
    assert (
        measure_recall(
            build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0"), hits_df, 20
        )
        >= 0.9
    )


def test_language_id_meets_held_out_accuracy_target(spark, stored_dir):
    languages = read_column_by_doc_id(stored_dir, "documents", "lang")
    rows = queries.language_id(spark, stored_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: get_fold(doc_id, 3) == 1 for doc_id in languages
    }
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_quality_scores_meet_held_out_accuracy_target(spark, stored_dir):
    # The smallest dataset has too few labels for the training set to cover every corruption type.
    data_dir = str(Path(stored_dir).with_name("sf0.01"))
    labels = read_column_by_doc_id(data_dir, "labels", "quality")
    rows = queries.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (get_fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_bpe_round_trip_digests_match_local_encoding(spark, stored_dir):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = read_column_by_doc_id(stored_dir, "documents", "text")
    encoded = zip(
        texts.items(), Vocabulary.load().encode(pa.array(texts.values())).to_pylist()
    )
    expected = [
        (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(text))
        for (doc_id, text), ids in encoded
    ]
    assert to_multiset(queries.bpe_round_trip(spark, stored_dir)) == Counter(expected)


@pytest.mark.parametrize(
    ("query", "is_affected"),
    [
        (queries.substring_dedup, "changed"),
        (queries.near_duplicate_classes, "n_links"),
        (queries.raked_mixture, "sampled"),
        (queries.line_dedup, "removed_lines"),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_query_returns_all_documents_and_affects_only_a_subset(
    spark, stored_dir, query, is_affected
):
    rows = query(spark, stored_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_doc_id(stored_dir, "documents", "text")
    )
    assert 0 < sum(bool(row[is_affected]) for row in rows) < len(rows)


def test_each_pipeline_stage_drops_only_expected_rows(spark):
    rng = random.Random(13)
    languages = rng.choices(["aa", "bb", "cc"], k=200)
    clean_rows = [
        (n, random_prose(rng, 30, lang), lang, rng.choice(["web"] * 5 + ["books"]))
        for n, lang in enumerate(languages)
    ]
    injected_rows = [
        (300, clean_rows[0][1], None, None),
        (301, replace_random_words(rng, clean_rows[1][1], 1), None, "web"),
        (302, "1 2", "aa", ""),
    ]
    edge_case_rows = [(*row, None, None) for row in make_edge_case_rows(rng)[:-1]]
    documents_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, clean_rows + injected_rows + edge_case_rows)
    )

    input_dtypes = documents_df.dtypes
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows_before, documents_df = fields(documents_df, "doc_id", "text"), materialize(
            stage(spark, documents_df, "")
        )
        rows_after = fields(documents_df, "doc_id", "text")
        assert documents_df.dtypes == input_dtypes and rows_after <= rows_before
        dropped_ids.append(
            Counter(doc_id for doc_id, _ in (rows_before - rows_after).elements())
        )
    assert dropped_ids[:3] == [
        Counter([302, 1_000, 1_001, 1_002, None]),
        Counter([0, 1_004]),
        Counter([301]),
    ]
    assert 0 < dropped_ids[3].total() < len(clean_rows)

    tokenized_rows = corpus_pipeline.STAGES[-1][1](spark, documents_df, "").collect()
    assert Counter(row.doc_id for row in tokenized_rows) == Counter(
        doc_id for doc_id, _ in rows_after.elements()
    )
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0
        for row in tokenized_rows
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
