"""Shared vocabulary and corpus fixtures for the text operator tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cropledger.llm.queries import RANKS_FILE, TOKENIZER_FILE
from cropledger.llm.vocabularies import get_vocabulary_path
from tests.llm.texts import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return get_vocabulary_path(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def ranks_path() -> str:
    return get_vocabulary_path(RANKS_FILE)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    """Return a function that encodes text as token IDs using the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, data_dir) -> str:
    """Return a directory containing the smallest sample corpus with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("corpus")
    edge_cases = list(enumerate(2 * EDGE_CASE_TEXTS, 10_000))
    extra_rows = {
        "documents": [{"doc_id": doc_id, "text": text} for doc_id, text in edge_cases],
        "pages": [{"page_id": page_id, "html": text} for page_id, text in edge_cases],
        "labels": [{"doc_id": None, "quality": 0}, {"doc_id": 10_000, "quality": None}],
    }
    for name, rows in extra_rows.items():
        table = pq.read_table(data_dir / "sf0.001" / f"{name}.parquet")
        combined = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(combined, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory, corpus_dir) -> str:
    """Return a corpus directory of empty tables."""
    output_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "pages", "labels"):
        schema = pq.read_schema(f"{corpus_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)
