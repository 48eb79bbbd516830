"""Fixtures for building small test corpora and loading the tokenizer ranks."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ringsieve.llm.tokens import RANK_FILE, read_ranks
from tests.llm.corpus import SCHEMAS, tokenizer_path


@pytest.fixture
def corpus(tmp_path_factory):
    """Return a factory that writes tuples as the named Parquet tables and returns their directory.

    Omitted values are null and omitted tables are empty.
    """

    def write_corpus(**tables):
        corpus_dir = tmp_path_factory.mktemp("corpus")
        for name, schema in SCHEMAS.items():
            rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), corpus_dir / f"{name}.parquet"
            )
        return str(corpus_dir)

    return write_corpus


@pytest.fixture(scope="session")
def ranks():
    return read_ranks(tokenizer_path(RANK_FILE))
