"""Test helpers for building small input datasets and comparing results."""

import io
import math
import zipfile
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from crosswind.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def make_df(spark, schema, rows):
    """Build a DataFrame. ``schema`` is either the name of an input table or a DDL string."""
    return spark.createDataFrame(
        make_arrow_table(TABLE_SCHEMAS.get(schema, schema), rows)
    )


def write_tables(data_dir, **rows_by_table):
    """Write all input tables to ``data_dir``. Tables that are not specified are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.pop(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    assert not rows_by_table
    return str(data_dir)


def make_zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def run_sql(statement, data_dir, **overrides):
    """Run a DuckDB query over ``data_dir``, optionally overriding individual tables with Arrow tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            if name in overrides:
                connection.register(name, overrides[name])
            else:
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
                )
        return connection.sql(statement).to_arrow_table()


def _row_sort_key(row):
    return [
        (
            value is not None,
            float(f"{value:.6g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def collect_sorted_rows(result, *columns):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(
        zip(*(table[name].to_pylist() for name in columns or table.column_names)),
        key=_row_sort_key,
    )


def assert_same_rows(actual, expected):
    """Assert that both results have the same schema and rows, ignoring row order and floating-point error."""
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


@contextmanager
def settings(spark, **values):
    """Temporarily override ``spark.sql.*`` settings. Underscores in the names are converted to dots."""
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()
    }
    original_values = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def get_query_plan(df, mode="formatted"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def collect_plan_metric(df, operator, metric="numOutputRows"):
    """Execute ``df`` and return ``metric`` for each plan node whose name contains ``operator``."""

    def walk(node):
        if operator in node.nodeName() and node.metrics().contains(metric):
            yield node.metrics().apply(metric).value()
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    with settings(df.sparkSession, adaptive_enabled="false"):
        df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


@contextmanager
def written_plans():
    """Capture the physical plans of all Parquet writes, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, path, **options):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans


def list_parquet_files(directory):
    """List the Parquet files under a directory, recursively. File names are unique to the write that created them."""
    return sorted(str(path) for path in Path(directory).rglob("part-*.parquet"))
