import pytest


@pytest.fixture(scope="session")
def rows(spark):
    """Makes a documents table of (doc_id, text) rows with extra columns whose names clash with internal ones."""
    def make(*rows, parts=3):
        return spark.createDataFrame(
            [(k, text, "en", "a", 1, "x") for k, text in rows],
            "doc_id bigint, text string, lang string, source string, n int, node string").repartition(parts)
    return make
