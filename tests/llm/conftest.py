"""Corpus directory fixtures for the plan and pipeline tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import make_edge_case_rows

_TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "pages": {"page_id": "int64", "url": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}


def _write_corpus(corpus_dir, **rows_by_table):
    for name, columns in _TABLE_SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in rows_by_table.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return _write_corpus(tmp_path_factory.mktemp("empty corpus"))


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    return _write_corpus(
        tmp_path_factory.mktemp("awkward corpus"), documents=make_edge_case_rows()
    )
