import pytest


@pytest.fixture
def docs(table):
    """Return a factory that creates documents from (doc_id, text) rows, or from texts with IDs assigned from 0."""

    def create_docs_df(rows):
        rows_with_ids = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ]
        return table("doc_id long, text string", rows_with_ids)

    return create_docs_df
