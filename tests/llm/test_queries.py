"""The ready-made queries and the pipeline on stored, odd and empty tables. The odd rows are made up for the tests."""

import random
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from seisframe.llm import queries, queries_sql
from seisframe.llm.tables import TABLE_COLUMNS, read_corpus_table
from seisframe.sources.tables import table_path
from seisframe.storage import files
from seisframe.storage.scratch import stage
from tests.helpers import assert_same_rows, collect_sorted, list_scratch_entries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    replace_random_words,
    make_edge_case_documents,
    prose,
)

SQL_BY_QUERY = {
    queries.license_report: queries_sql.EXACT_NOTICES,
    queries.near_duplicate_classes: queries_sql.NEAR_DUPLICATE_CLASSES,
    queries.contamination_report: queries_sql.CONTAMINATION,
}
QUERIES_WITHOUT_SQL = [
    queries.toxicity_scores,
    queries.document_languages,
    queries.quality_scores,
    queries.packed_pieces,
    queries.token_counts,
    queries.pseudonymized_documents,
]


def read_records(tables_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(tables_dir, table_name)).to_pylist()


def write_corpus_tables(output_dir: Path, source_dir: str, **tables: list[dict]) -> str:
    """Copy the corpus tables from ``source_dir`` to ``output_dir``, replacing the rows of those given in ``tables``."""
    for name in TABLE_COLUMNS:
        schema = pq.read_schema(table_path(source_dir, name))
        pq.write_table(
            pa.Table.from_pylist(
                tables.get(name, read_records(source_dir, name)), schema
            ),
            table_path(output_dir, name),
        )
    return str(output_dir)


def is_held_out(doc_id: int, n_folds: int, fold: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % n_folds == fold


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory, tiny_tables):
    docs = read_records(tiny_tables, "documents")[:80]
    items = read_records(tiny_tables, "benchmark")
    texts = [
        *EDGE_CASE_TEXTS[:7] * 2,
        "CC-BY-NC/cc_by_nc under The MIT license",
        items[0]["text"],
        "a short item",
    ]
    docs += [
        {"doc_id": (2**63 - 1 - i) * (-1) ** i, "text": text}
        for i, text in enumerate(texts)
    ]
    items += [
        {"item_id": 100, "text": "Short item"},
        {"item_id": 101},
        items[0],
        {**items[0], "item_id": 102},
    ]
    labels = [
        *read_records(tiny_tables, "labels"),
        {"doc_id": 2**63 - 1, "toxic": 0},
        {"doc_id": -5},
    ]
    return write_corpus_tables(
        tmp_path_factory.mktemp("odd"),
        tiny_tables,
        documents=docs,
        benchmark=items,
        labels=labels,
    )


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory, tiny_tables):
    return write_corpus_tables(
        tmp_path_factory.mktemp("empty"),
        tiny_tables,
        **dict.fromkeys(TABLE_COLUMNS, []),
    )


@pytest.mark.parametrize("tables", ["small_tables", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(request, spark, query, tables):
    tables_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(tables_dir, name)}'"
            )
        expected = pa.table(connection.sql(SQL_BY_QUERY[query]))
    result_df = query(spark, tables_dir)
    assert_same_rows(
        result_df.select(result_df.columns[: expected.num_columns]).toArrow(), expected
    )


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL, ids=lambda query: query.__name__)
def test_query_returns_result_for_every_edge_case_document(spark, odd_corpus, query):
    assert set(collect_by_doc_id(query(spark, odd_corpus))) == {
        doc["doc_id"] for doc in read_records(odd_corpus, "documents")
    }


@pytest.mark.parametrize(
    "query", [*QUERIES_WITHOUT_SQL, queries.embedding_neighbours, corpus_pipeline.run]
)
def test_empty_input_returns_empty_result(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    ("query", "table", "column", "prediction", "held_out", "least"),
    [
        (queries.toxicity_scores, "labels", "toxic", "predicted", (5, 0), 0.95),
        (queries.quality_scores, "labels", "quality", "predicted", (4, 2), 0.97),
        (queries.document_languages, "documents", "lang", "lang_pred", (4, 2), 0.99),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, small_tables, tmp_path, query, table, column, prediction, held_out, least
):
    result = collect_by_doc_id(query(spark, small_tables))
    rows = read_records(small_tables, table)
    assert all(
        row.held_out == is_held_out(doc_id, *held_out) for doc_id, row in result.items()
    )
    held_out_rows = [row for row in rows if result[row["doc_id"]].held_out]
    assert (
        np.mean(
            [result[row["doc_id"]][prediction] == row[column] for row in held_out_rows]
        )
        >= least
    )

    for row in held_out_rows:
        row[column] = "xx" if column == "lang" else 1 - row[column]
    assert (
        collect_by_doc_id(
            query(spark, write_corpus_tables(tmp_path, small_tables, **{table: rows}))
        )
        == result
    )


def test_token_counts_match_reference_tokenizer(spark, small_tables, library_ids):
    docs = read_records(small_tables, "documents")
    expected_counts = [
        (doc["doc_id"], len(doc["text"].encode()), len(library_ids(doc["text"])))
        for doc in docs
    ]
    result = collect_sorted(queries.token_counts(spark, small_tables))
    assert [row[:4] for row in result] == sorted(
        (*row, row[2] > 2_048) for row in expected_counts
    )


def test_large_near_duplicate_cluster_is_packed_into_separate_sequences(
    spark, tiny_tables, tmp_path
):
    # Synthetic data: the same text from 300 sources, each copy with one word changed.
    rng = random.Random(18)
    original = prose(rng, 100)
    docs = [
        {
            "doc_id": i,
            "text": replace_random_words(rng, original, 1),
            "source": f"site{i}",
        }
        for i in range(300)
    ]
    pieces = queries.packed_pieces(
        spark, write_corpus_tables(tmp_path, tiny_tables, documents=docs)
    ).collect()
    assert sorted(piece.doc_id for piece in pieces) == list(range(300))
    assert len({piece.sequence_id for piece in pieces}) == 300
    assert len({piece.cluster for piece in pieces}) == 1


def test_embedding_neighbours_meet_recall_target(spark, large_tables):
    rows = sorted(
        read_records(large_tables, "embeddings"), key=lambda row: row["vec_id"]
    )
    ids, points = np.array([row["vec_id"] for row in rows]), np.array(
        [row["embedding"] for row in rows]
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    expected = {
        (ids[i], j)
        for i in np.flatnonzero(ids % 50 == 0)
        for j in ids[np.argsort(-(points @ points[i]))[1:6]]
    }
    actual = collect_sorted(
        queries.embedding_neighbours(spark, large_tables).select("query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_each_pipeline_stage_removes_only_targeted_content(
    spark, small_tables, library_ids
):
    rng = random.Random(17)
    docs_by_id = {doc["doc_id"]: doc for doc in read_records(small_tables, "documents")}
    toxic_docs = [
        docs_by_id[row["doc_id"]]
        for row in read_records(small_tables, "labels")
        if row["toxic"]
    ]
    original = prose(rng, 300)
    card_number = "4111111111111111"
    texts = {
        1: next(doc["text"] for doc in toxic_docs if doc["lang"] == "en"),
        2: original,
        3: replace_random_words(rng, original, 2),
        4: f"{prose(rng, 50)} {read_records(small_tables, 'benchmark')[0]['text']}",
        5: f"{prose(rng, 50)} {card_number}",
        6: None,
    }
    schema = read_corpus_table(spark, small_tables, "documents").schema
    df = spark.createDataFrame(
        [(i, text, None, f"site{i}", len(text or "")) for i, text in texts.items()],
        schema,
    )

    ids_by_stage = []
    for _, transform in corpus_pipeline.STAGES:
        assert df.schema == schema
        stage_input = collect_by_doc_id(df)
        df = stage(transform(spark, df, small_tables))
        ids_by_stage.append(sorted(collect_by_doc_id(df)))
    assert ids_by_stage == [
        [2, 3, 4, 5, 6],
        [2, 4, 5, 6],
        [2, 5, 6],
        [2, 5, 6],
        [2, 5, 6],
    ]
    assert (
        stage_input[2].text == original
        and card_number not in stage_input[5].text
        and len(stage_input[5].text) == stage_input[5].n_chars
    )
    assert collect_by_doc_id(df)[5].token_ids == library_ids(stage_input[5].text)


def test_pipeline_handles_edge_case_rows_and_cleans_up_intermediate_data(
    spark, tiny_tables, tmp_path, library_ids
):
    tables_dir = write_corpus_tables(
        tmp_path, tiny_tables, labels=[{"doc_id": 3, "toxic": 0}]
    )
    docs_df = make_edge_case_documents(spark)
    pq.write_table(
        docs_df.withColumnsRenamed({"row": "salt"}).toArrow(),
        table_path(tables_dir, "documents"),
    )
    scratch_before = list_scratch_entries(spark)
    n_tokens = Counter()
    for piece in corpus_pipeline.run(spark, tables_dir).drop("token_ids").collect():
        n_tokens[piece.doc_id] += piece.n_tokens
    assert dict(n_tokens) == {
        doc.doc_id: len(library_ids(doc.text)) for doc in docs_df.collect()
    }
    assert len(list_scratch_entries(spark) - scratch_before) == 1


def test_pipeline_deletes_each_stage_output_after_writing_the_next(
    spark, tiny_tables, monkeypatch, caplog
):
    input_paths, exists_by_stage = [], []

    def drop_first_row(spark, docs_df, _):
        input_paths.append(docs_df.inputFiles()[0])
        exists_by_stage.append([files.exists(spark, path) for path in input_paths])
        return docs_df.orderBy("doc_id").offset(1)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, drop_first_row) for name in ("one", "two", "three")],
    )
    n_docs = len(read_records(tiny_tables, "documents"))
    with caplog.at_level("INFO", "seisframe.llm.pipeline"):
        assert corpus_pipeline.run(spark, tiny_tables).count() == n_docs - 3
    assert exists_by_stage == [[True], [True, True], [True, False, True]]
    assert [files.exists(spark, path) for path in input_paths] == [True, False, False]
    assert f"{n_docs - 2} documents are left after two" in caplog.text


def test_session_pseudonym_key_overrides_public_default(spark, caplog):
    session = spark.newSession()
    default_key = queries.get_pseudonym_key(session)
    session.conf.set(queries.KEY_OPTION, "made up for the test")
    assert queries.get_pseudonym_key(session) == "made up for the test" != default_key
    assert caplog.text.count("using a public key") == 1
