"""Small corpus fixtures for the operator tests."""

import pytest

from tests.llm import corpora


@pytest.fixture
def documents(frame):
    """Build a documents DataFrame from full rows or from texts, which get zero-based IDs."""

    def to_full_row(doc_id: int, row: tuple | str | None) -> tuple:
        return row if isinstance(row, tuple) else (doc_id, row, "aa", "web")

    return lambda rows: frame(
        corpora.DOCUMENT_SCHEMA,
        [to_full_row(*indexed_row) for indexed_row in enumerate(rows)],
    )


@pytest.fixture
def odd_documents(documents):
    """Build a DataFrame of edge-case documents.

    Covers nulls in every column, empty and very long texts, duplicates and column name collisions.
    """
    return corpora.with_clashing_columns(
        documents(corpora.EDGE_CASE_ROWS).repartition(3)
    )
