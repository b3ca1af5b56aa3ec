"""Shared fixtures: one local Spark session and the landing folders under TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

LANDING_TABLES = ("user_extracts", "content_extracts", "event_logs", "api_events", "event_type_codes")


def landing(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("contentpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="contentpulse-test-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return landing("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return landing("sf0.01")


def duck(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm(value):
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, float):
        return round(value, 9)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def same_rows(spark_rows: list[tuple], ref_rows: list[tuple]) -> None:
    left = sorted((tuple(norm(v) for v in r) for r in spark_rows), key=repr)
    right = sorted((tuple(norm(v) for v in r) for r in ref_rows), key=repr)
    assert len(left) == len(right)
    mismatches = [(a, b) for a, b in zip(left, right) if a != b]
    assert not mismatches, mismatches[:5]
