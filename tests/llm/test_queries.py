"""Test the named corpus queries and the pipeline on the sample dataset and on empty tables."""

import hashlib
import posixpath
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from delayline.llm import queries
from delayline.llm.frames import checkpoint_to_storage
from delayline.sources import files
from delayline.sources.scratch import scratch_path, workspace
from tests.comparing import assert_rows, connect_duckdb, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, generate_prose, with_clashing_columns
from tests.llm.test_interpolation import ReferenceNgramCounts
from tests.llm.test_line_rules import COUNT_COLUMNS, reference_counts
from tests.llm.test_secret_scan import reference_spans
from tests.llm.test_token_shards import ids_of

TABLES = ("documents", "labels", "benchmark", "pages")


def read(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return collect_rows(pq.read_table(f"{data_dir}/{table}.parquet"), *columns)


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def token_digest(text: str | None) -> tuple[int, int]:
    token_ids = np.array([*ids_of(text), 0], "<u4")
    return len(token_ids), zlib.crc32(token_ids.tobytes())


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return dict(sorted(read(sample_dir, "documents", "doc_id", "text")))


@pytest.fixture(scope="module")
def empty_corpus(sample_dir, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for table in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{table}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["archived_pages", "near_duplicate_groups"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with connect_duckdb(sample_dir) as connection:
        for table in TABLES:
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        result_df = query(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


def test_tokenized_documents(spark, sample_dir, texts):
    expected, offset = [], 0
    for doc_id, text in texts.items():
        expected.append((doc_id, offset, *token_digest(text)))
        offset += expected[-1][2]
    assert_rows(queries.tokenized_documents(spark, sample_dir), expected)


def test_held_out_quality_accuracy(spark, sample_dir):
    labels = dict(read(sample_dir, "labels", "doc_id", "quality"))
    rows = collect_rows(queries.quality_scores(spark, sample_dir))
    assert all(
        held_out == (assign_fold(doc_id, 5) == 0) for doc_id, held_out, *_ in rows
    )
    assert (
        np.mean(
            [row[3] == labels[row[0]] for row in rows if row[1] and row[0] in labels]
        )
        > 0.95
    )


def test_held_out_language_accuracy(spark, sample_dir):
    languages = dict(read(sample_dir, "documents", "doc_id", "lang"))
    rows = collect_rows(queries.document_languages(spark, sample_dir))
    assert all(
        held_out == (assign_fold(doc_id, 4) == 2) for doc_id, held_out, *_ in rows
    )
    assert (
        np.mean([row[2] == languages[row[0]] and not row[4] for row in rows if row[1]])
        > 0.98
    )


def test_contamination_flags_all_verbatim_benchmark_items(spark, sample_dir, texts):
    items = [text for (text,) in read(sample_dir, "benchmark", "text")]
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_df = queries.benchmark_contamination(spark, sample_dir).filter(
        "contaminated"
    )
    flagged_ids = {doc_id for (doc_id,) in collect_rows(flagged_df, "doc_id")}
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )


def test_contamination_lists_all_matches_per_document(
    spark, documents, frame, tmp_path
):
    excerpt = generate_prose(900, 24)
    full_item = generate_prose(901, 20, "bb")
    benchmark_df = frame(
        "item_id bigint, text string", [(1, generate_prose(900, 48)), (2, full_item)]
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    text = f"{excerpt} {full_item}"
    documents([text, generate_prose(902, 50, "cc")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.benchmark_contamination(spark, str(tmp_path))
    expected_matches = [
        {"item_id": 2, "score": 1.0, "start": len(excerpt) + 1, "end": len(text) - 1},
        {"item_id": 1, "score": 0.5, "start": 0, "end": len(excerpt) - 1},
    ]
    assert dict(collect_rows(result_df, "doc_id", "copies")) == {
        0: expected_matches,
        1: [],
    }


def test_cleaned_documents(spark, sample_dir, texts):
    result_df = queries.cleaned_documents(spark, sample_dir).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_rows(
        result_df, [(doc_id, *reference_counts(text)) for doc_id, text in texts.items()]
    )


def test_language_model_scores(spark, sample_dir, texts):
    model = ReferenceNgramCounts(
        text for doc_id, text in texts.items() if assign_fold(doc_id, 5) != 1
    )
    rows = collect_rows(queries.language_model_scores(spark, sample_dir))
    expected = [
        (n, assign_fold(n, 5) == 1, *model.unigram_row(text))
        for n, text in texts.items()
    ]
    assert_rows([row[:-1] for row in rows], expected)
    assert sum(row[-1] for row in rows if row[1]) > sum(
        row[-2] for row in rows if row[1]
    )


def test_secret_spans(spark, sample_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = reference_spans(text)
        kind_counts = Counter(kind for kind, *_ in spans)
        encoded_spans = ",".join(":".join(map(str, span)) for span in spans).encode()
        counts = (kind_counts[kind] for kind in ("assign", "access", "hex"))
        expected.append((doc_id, *counts, hashlib.sha256(encoded_spans).hexdigest()))
    assert_rows(
        queries.secret_spans(spark, sample_dir).drop("spans", "n_random"), expected
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.tokenized_documents,
        queries.archived_pages,
        queries.quality_scores,
        queries.document_languages,
        queries.benchmark_contamination,
        queries.cleaned_documents,
        queries.mixed_sources,
        queries.language_model_scores,
        queries.near_duplicate_groups,
        queries.secret_spans,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert collect_rows(query(spark, empty_corpus)) == []


def test_pipeline_leaves_only_token_shards_in_workspace(spark, sample_dir, texts):
    with workspace(spark, "trial"):
        scratch_dir = posixpath.dirname(scratch_path(spark, "unused"))
        output_rows = collect_rows(corpus_pipeline.run(spark, sample_dir).drop("start"))
        assert [name.split("-")[0] for name in files.children(spark, scratch_dir)] == [
            "tokens"
        ]
    assert output_rows and all(
        row[1:] == token_digest(texts[row[0]]) for row in output_rows
    )


def test_each_pipeline_stage_takes_effect(spark, documents, frame, tmp_path):
    item = generate_prose(900, 30)
    frame("item_id bigint, text string", [(1, item)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    languages = ["aa", "bb", "cc"] * 40
    clean_rows = [
        (n, generate_prose(n, 100, lang), lang, "web")
        for n, lang in enumerate(languages, 100)
    ]
    near_duplicate_row = (500, clean_rows[0][1] + " The end.", "aa", "web")
    contaminated_row = (501, generate_prose(901, 50) + "\n" + item, "aa", "web")
    edge_cases = [row for row in EDGE_CASE_ROWS if row[0] not in (6, 8, 9, 10)]
    docs = with_clashing_columns(
        documents([*clean_rows, near_duplicate_row, contaminated_row, *edge_cases])
    )

    dropped_ids = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        input_docs, docs = docs, checkpoint_to_storage(
            stage(spark, docs, str(tmp_path)), name
        )
        assert docs.columns == input_docs.columns and set(collect_rows(docs)) <= set(
            collect_rows(input_docs)
        )
        dropped_ids.append(
            {
                n
                for (n,) in set(collect_rows(input_docs, "doc_id"))
                - set(collect_rows(docs, "doc_id"))
            }
        )
    assert dropped_ids[:3] == [{3, 4, 5, 7}, {2, 500}, {501}]

    mixed_rows = collect_rows(docs, "doc_id", "text")
    assert len(set(mixed_rows)) < len(mixed_rows)
    output_df = corpus_pipeline.write_tokens(spark, docs, str(tmp_path)).orderBy(
        "start"
    )
    assert collect_rows(output_df.drop("start")) == [
        (doc_id, *token_digest(text)) for doc_id, text in mixed_rows
    ]
