import pytest

from made_texts import prose

SCHEMA = "doc_id long, text string, lang string, source string, size int, block string, key string"


@pytest.fixture(scope="session")
def make_documents(spark):
    """A table of documents from (doc_id, text, lang, source) rows, with clashing extra columns."""
    def make(rows):
        return spark.createDataFrame([(*row, *[None] * (4 - len(row)), 1, "b", "k") for row in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """NULL, empty, blank, very short, very long, non-ASCII and repeated texts."""
    return [None, "", " \t\n", "a", "É  à b", "a", prose(1, 30_000), prose(2, 120), prose(2, 120), "x" * 50_000]
