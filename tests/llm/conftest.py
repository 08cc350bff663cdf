"""Fixtures for the edge-case, empty and generated sample corpora."""

import os
from pathlib import Path

import duckdb
import pytest
from tokenizers import Tokenizer

from imageframe.llm.subwords import DEFAULT_FILE, SubwordTokenizer
from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    texts = corpus.odd_texts()
    labels = {doc_id: [0, 0, None, 7][i % 4] for i, doc_id in enumerate([*texts, 1])}
    tables = {
        "documents": corpus.make_documents_table(texts),
        "labels": corpus.make_labels_table(labels),
    }
    dirty_tables = {
        name: corpus.add_dirty_data(table) for name, table in tables.items()
    }
    return corpus.write_tables(tmp_path_factory.mktemp("odd"), **dirty_tables)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    tables = {
        "documents": corpus.make_documents_table({}),
        "labels": corpus.make_labels_table({}),
    }
    return corpus.write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(scope="session", params=["odd_corpus", "empty_corpus", "sample_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def sql_rows(corpus_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", corpus.make_documents_table(corpus.read_texts(corpus_dir))
        )
        yield lambda sql: connection.sql(sql).fetchall()


@pytest.fixture(scope="session")
def subwords(spark):
    return SubwordTokenizer(spark)


@pytest.fixture(scope="session")
def ids_of():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
