"""Shared fixtures for the Spark session and the input dataset directories."""

import os

import pytest

from basketcast.operators.baskets.ranking import MAX_LIST_LENGTH_SETTING
from basketcast.operators.groups import MAX_GROUP_ROWS_SETTING
from basketcast.session import build_session
from tests import shops
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_limits(spark):
    """Lower the size limits so that even small groups and lists use the skew-handling code paths."""
    limits = {MAX_GROUP_ROWS_SETTING: "2", MAX_LIST_LENGTH_SETTING: "2"}
    for key, value in limits.items():
        spark.conf.set(key, value)
    yield
    for key in limits:
        spark.conf.unset(key)


@pytest.fixture(params=["ordinary", "oversized"])
def either_route(request):
    """Run a test once with the default limits and once with ``tiny_limits``."""
    if request.param == "oversized":
        request.getfixturevalue("tiny_limits")


@pytest.fixture(scope="session")
def small_shop():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_shop():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def worked_shop(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), shops.WORKED_EXAMPLE)


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), shops.awkward_shop())


@pytest.fixture(scope="session")
def habitual_shop(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("habitual"), shops.make_repeat_buyer_shop()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
