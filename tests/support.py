"""Helpers for building small tables and comparing results."""

import uuid
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callsift.schemas import INPUT_TABLES


def to_arrow(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def write_dataset(directory, tables, base=None):
    """Write every input table as Parquet, appending ``tables`` to any rows read from ``base``."""
    for name, schema in INPUT_TABLES.items():
        table = to_arrow(schema, tables.get(name, []))
        if base:
            base_table = pq.read_table(
                base / f"{name}.parquet", columns=table.column_names
            )
            table = pa.concat_tables([base_table.cast(table.schema), table])
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def land_file(directory, table_name, rows):
    """Atomically add one Parquet file to a streaming source table."""
    table_dir = Path(directory) / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    temp_path = table_dir / "_draft"
    pq.write_table(to_arrow(INPUT_TABLES[table_name], rows), temp_path)
    temp_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def bag(rows, *columns):
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    )


def collect_by_key(rows, key, *columns):
    """Collect a dict mapping each unique key to one column's value, or to a tuple of several."""
    collected = rows.select(key, *columns).collect()
    result = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in collected
    }
    assert len(result) == len(collected), f"{key} is not unique"
    return result


def split_words(text):
    return regex.findall(r"\p{L}+", text.lower())


def get_physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def run_sql(directory, statement):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{directory}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_table(rows, expected):
    """Assert equal column names, types and rows, ignoring row order, with a float tolerance."""
    actual = rows.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    for actual_col, expected_col in zip(
        actual.sort_by(sort_keys).columns, expected.sort_by(sort_keys).columns
    ):
        assert actual_col.is_null() == expected_col.is_null()
        expected_values = expected_col.drop_null().to_pylist()
        if pa.types.is_floating(actual_col.type):
            expected_values = pytest.approx(expected_values, rel=1e-9, abs=1e-12)
        assert actual_col.drop_null().to_pylist() == expected_values
