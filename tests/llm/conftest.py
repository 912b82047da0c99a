import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """A table of documents from (id, text) pairs, with a column that clashes with results."""

    def make(rows):
        full = [(i, t, "en", None, None if t is None else len(t), "mine") for i, t in rows]
        return spark.createDataFrame(full, DOCUMENTS + ", size string").repartition(3)

    return make
