import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from siloscope.llm.queries import WORD_TOKENIZER
from siloscope.llm.tokenizing import tokenizer_file


@pytest.fixture(scope="session")
def word_tokenizer():
    return Tokenizer.from_file(str(tokenizer_file(WORD_TOKENIZER)))


@pytest.fixture(scope="session")
def corpus_dir(medium_fleet):
    return medium_fleet


@pytest.fixture(scope="session")
def stored_texts(corpus_dir):
    """Return the sample corpus texts keyed by ``doc_id``."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to exercise the code paths for large tables."""
    monkeypatch.setattr("siloscope.session.MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr("siloscope.llm.relational.HOT_KEYS", 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
