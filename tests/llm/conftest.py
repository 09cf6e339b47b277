"""Small document tables shared by the corpus tests."""

import pytest

#: ``n``, ``id``, ``key``, ``word`` and ``text_bytes`` clash with names that operators use inside.
SCHEMA = "doc_id long, text string, n long, id string, key string, word string, query long, score long, length long"


@pytest.fixture(scope="session")
def table(spark):
    """Makes a documents table from texts; its further columns have names that operators use themselves."""

    def made(texts):
        return spark.createDataFrame([(i, text, 7, "x", None, "word", 1, 1, 1) for i, text in enumerate(texts)], SCHEMA)

    return made
