"""Helpers for writing tables, querying them with DuckDB and comparing rows."""

import math
import uuid
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from packlens.config import USAGE_MEASURES
from packlens.plans.statements import load_job_sql, with_shared_definitions
from packlens.sources.layouts import FEEDS

ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "date": pa.date32()}
SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "bigint[]": "array<bigint>",
    "varchar[]": "array<string>",
}


def write_tables(data_dir, tables):
    """Append one Parquet file to each landing table in ``data_dir``, using rows from ``tables``."""
    for feed in FEEDS:
        columns = map(str.split, feed.table_schema.split(","))
        schema = pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in columns)
        path = Path(data_dir) / f"{feed.table}.parquet" / f"{uuid.uuid4()}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        # Write atomically so a running stream never sees a partial file.
        temp_path = path.with_name("_draft")
        pq.write_table(
            pa.Table.from_pylist(tables.get(feed.table, []), schema), temp_path
        )
        temp_path.rename(path)
    return str(data_dir)


def filter_tables(tables, predicate):
    """Filter each table to the rows that satisfy ``predicate``."""
    return {
        name: [row for row in rows if predicate(row)] for name, rows in tables.items()
    }


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each landing table."""
    connection = duckdb.connect()
    for feed in FEEDS:
        path = Path(data_dir) / f"{feed.table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(feed.table)
    return connection


def query_to_pandas(data_dir, query):
    """Run a query against the shared SQL definitions and return a pandas DataFrame."""
    return connect_duckdb(data_dir).execute(with_shared_definitions(query)).df()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""

    def sort_key(row):
        exact = [repr(value) for value in row if not isinstance(value, float)]
        return exact, [round(value, 5) for value in row if isinstance(value, float)]

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df, job, data_dir):
    """Assert that the DataFrame's schema and rows match the result of the job's SQL statement."""
    expected = connect_duckdb(data_dir).sql(load_job_sql(job))
    types = [
        SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, types))
    assert_same_rows(result_df.collect(), expected.fetchall())


def read_output_lines(output_dir):
    """Return the lines of all part files directly under ``output_dir``."""
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [line for path in part_files for line in path.read_text().splitlines()]


def load_scaled_usage(data_dir):
    """Return the pooled pandas DataFrame, its scaled usage matrix and the scaling function."""
    pooled_pdf = query_to_pandas(data_dir, "FROM pooled")
    low, high = np.percentile(pooled_pdf[USAGE_MEASURES], [1, 99], axis=0)

    def scale(pdf):
        clipped = np.clip(pdf[USAGE_MEASURES].to_numpy(), low, high)
        return (clipped - low) / np.where(high > low, high - low, 1)

    return pooled_pdf, scale(pooled_pdf), scale


def pairwise_squared_distances(points, other_points):
    """Compute pairwise squared Euclidean distances by brute force."""
    return ((points[:, None] - np.asarray(other_points)[None]) ** 2).sum(axis=2)


def area_under_curve(scores, labels):
    """Compute ROC AUC by comparing every positive-negative pair, counting ties as half."""
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels, dtype=bool)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def fail_on_call(monkeypatch, target, name, should_fail):
    """Patch a function to raise when ``should_fail(*args)`` is true, simulating a job failure."""
    original = getattr(target, name)

    def wrapper(*args):
        if should_fail(*args):
            raise InterruptedError("stopped by the test")
        return original(*args)

    monkeypatch.setattr(target, name, wrapper)
