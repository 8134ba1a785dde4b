"""Shared fixtures for the corpus tests."""

import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, edge_case_documents
from tests.support import sample_dir


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return edge-case documents with extra columns that collide with operator column names."""
    colliding_names = "key row id size rank draw shard slot score label length weight epoch node _part"
    docs_df = spark.createDataFrame(edge_case_documents(), DOCUMENT_SCHEMA)
    return docs_df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in colliding_names.split()), "1 AS `a.b`"
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENT_SCHEMA)
