"""Test helpers for building input tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from graftwood.sources.tables import SCHEMAS
from graftwood.sql_definitions import load_sql_definitions


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_arrow_table(table_name, rows):
    """Build an Arrow table from tuples in the named table's column order. Requires an active SparkSession."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def append_parquet_file(data_dir, table_name, rows):
    """Append one Parquet file to a table's directory, simulating an incoming batch."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    rows = rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )


def load(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def rows_of(result):
    """Convert a DataFrame or Arrow table to a list of tuples, with timestamps normalized to UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return list(zip(*columns))


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats with a relative tolerance of 1e-11."""
    actual, expected = (
        rows if isinstance(rows, list) else rows_of(rows) for rows in (actual, expected)
    )
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            left, right
        ), f"{left} != {right} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def run_reference_sql(job_name, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(load_sql_definitions()[job_name]).to_arrow_table()


def assert_matches_sql(result_df, job_name, data_dir):
    actual = result_df.toArrow()
    expected = run_reference_sql(job_name, data_dir)
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert_same_rows(actual, expected)


def text_of(folder):
    """Concatenate the text part files in a Spark output directory, in file name order."""
    return "".join(path.read_text() for path in sorted(Path(folder).glob("part-*")))


def write_text_files(lines, folder):
    """Reconstruct text files from a table of (file name, line number, line) rows."""
    folder.mkdir()
    for file_name, _, line in sorted(rows_of(lines)):
        with open(folder / file_name, "a", encoding="utf-8") as file:
            file.write(line + "\n")
    return str(folder)


def _normalize_type(arrow_type):
    if pa.types.is_list(arrow_type):
        return [_normalize_type(arrow_type.value_type)]
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _normalize_value(value):
    is_tz_aware = isinstance(value, datetime) and value.tzinfo
    return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(one, other):
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return (
            math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-14)
            or math.isnan(one)
            and math.isnan(other)
        )
    return one == other
