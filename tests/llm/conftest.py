import pytest


@pytest.fixture
def documents(spark):
    """Build a documents table from texts; it has extra columns named like the operators' results."""

    def build(texts, first=1):
        rows = [(first + n, text, "x", "y", 0) for n, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, id string, component_id string, n long")

    return build
