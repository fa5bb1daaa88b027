import pyarrow.parquet as pq
import pytest

from cellweave.llm.reports import BYTE_LEVEL_TOKENIZER, PIECE_TOKENIZER
from cellweave.llm.vocabularies import load_vocabulary
from cellweave.sources.tables import table_path
from tests.llm import made_up


@pytest.fixture(scope="session")
def odd_texts(tmp_path_factory):
    """Path to synthetic text tables with nulls, empty and long texts, duplicate rows and IDs, and column name collisions."""
    return made_up.write(
        tmp_path_factory.mktemp("odd_texts"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def no_texts(tmp_path_factory):
    """Path to a dataset in which every text table is empty."""
    return made_up.write(tmp_path_factory.mktemp("no_texts"))


@pytest.fixture(scope="session")
def listed():
    """Return a function that reads documents as ``(doc_id, text)`` pairs, replacing null texts with empty strings."""

    def read_documents(data_dir):
        rows = pq.read_table(table_path(data_dir, "documents")).to_pylist()
        return [(row["doc_id"], row["text"] or "") for row in rows]

    return read_documents


@pytest.fixture(scope="session")
def byte_level():
    return load_vocabulary(BYTE_LEVEL_TOKENIZER)


@pytest.fixture(scope="session")
def pieces():
    return load_vocabulary(PIECE_TOKENIZER)
