"""Shared fixtures: one local Spark session and the feed-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from epiweather.session import build_session, configured_checkpoint_dir
from tests.feeds import case_row, climate_lines, write_feeds


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="epiweather-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not configured_checkpoint_dir(session):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 deliveries (no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def golden(spark, tmp_path_factory):
    """Two made-up cities: alfa_sul (AA) and beta (BB), early 2020."""
    folder = str(tmp_path_factory.mktemp("golden"))
    climate = climate_lines(
        "alfa_sul",
        [
            "2020-01-31;100,5;30;25;20;80;",
            "2020-02-29;,5;31;26;21;70;",
            "2020-03-31;50,5;32;27;22;60;",
            "2020-04-30;10;29;24;19;null;",
        ],
    ) + climate_lines(
        "beta",
        ["2020-01-31;0;20;15;10;90;", "2020-02-29;null;null;null;null;null;", "2020-03-31;20;22;17;12;85;"],
    )
    cases = [
        case_row(1, "alfa_sul", "2019-12-29", 7, 1000.0),
        case_row(2, "alfa_sul", "2020-01-05", 4, 1000.0),
        case_row(3, "alfa_sul", "2020-01-26", 6, 1100.0),
        case_row(4, "alfa_sul", "2020-02-02", 20, 1100.0),
        case_row(5, "alfa_sul", "2020-03-01", 30, 1100.0),
        case_row(6, "alfa_sul", "2020-04-05", 9, 1100.0),
        case_row(7, "beta", "2020-01-05", 5, 500.0),
        case_row(8, "beta", "2020-02-02", 8, 500.0),
    ]
    return write_feeds(spark, folder, [("alfa_sul", "AA"), ("beta", "BB")], cases, climate)
