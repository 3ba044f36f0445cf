import pytest

from ebbline.llm import frames
from ebbline.llm.jobs import PIECE_MODEL
from ebbline.llm.lattice import read_vocabulary
from ebbline.llm.text import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def vocabulary():
    return read_vocabulary(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def without_broadcasts(monkeypatch, session_settings):
    """Disable broadcast joins to exercise the join strategies used for very large tables."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
