import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def documents(spark):
    """Return a factory that builds a two-partition DataFrame from ``(doc_id, text, ...)`` rows."""

    def build_documents(rows, more_columns: str = ""):
        schema = ", ".join(filter(None, ["doc_id long, text string", more_columns]))
        return spark.createDataFrame(list(rows), schema).coalesce(2)

    return build_documents
