"""Fixtures for the corpus operator tests."""

import pytest

from ranktide.llm.tables import BROADCAST_KEYS_SETTING
from tests.llm.support import make_edge_case_corpus, write_corpus
from tests.support.spark import settings


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    """Return a folder of small corpus tables with edge-case rows and extra columns with colliding names."""
    return write_corpus(
        spark, tmp_path_factory.mktemp("odd_corpus"), **make_edge_case_corpus()
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    """Return a folder of empty corpus tables."""
    return write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture
def few_broadcasts(spark):
    """Force the large-data lookup path on small inputs: broadcast join for hot keys, shuffle join for the rest."""
    with settings(
        spark,
        {BROADCAST_KEYS_SETTING: "4", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
