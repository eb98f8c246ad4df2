"""Test helpers for building small tables and comparing results regardless of row order."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from chainsift.schemas import TABLES

START = datetime(2023, 10, 10, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp at an offset of `seconds` from the extract's cutoff."""
    return START + timedelta(seconds=seconds)


def address(number: int) -> str:
    return f"0xab{number:038x}"


def make_topic_record(offset: int, seconds: float = 0, **fields) -> dict:
    message = {"address": address(1), "bytecode": "0x55", "tx": [], "itx": [], **fields}
    payload = json.dumps(message).encode()
    return {"record_offset": offset, "arrived_at": at(seconds), "payload": payload}


def make_transaction(block: int, index: int, chain: str = "0x38", **fields) -> dict:
    block_fields = {
        "block_number": block,
        "transaction_index": index,
        "block_timestamp": block * 3,
    }
    return {"chain_id": chain, "hash": f"{block}.{index}", **block_fields, **fields}


def make_contract_creation(
    block: int, index: int, contract_number: int, chain: str = "0x38"
) -> dict:
    creation_fields = {
        "input_data": "0x60",
        "receipt_contract_address": address(contract_number),
    }
    return make_transaction(block, index, chain, **creation_fields)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write a Parquet file with a source table's schema; missing fields are null."""
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name])), path
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables to a directory; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLES:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def create_dataframe(spark, rows: list[dict], schema):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def evaluate(spark, values: list, column_fn) -> list:
    """Apply a single-column function to `values` and return the results as a list."""
    df = spark.createDataFrame(pa.table({"value": values}))
    return df.select(column_fn(df["value"])).toArrow().column(0).to_pylist()


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df) -> list[tuple]:
    return sorted((tuple(row.values()) for row in collect_rows(df)), key=_sort_key)


def _sort_key(row) -> list:
    """Sort by exact values before floats so rounding errors can't reorder rows. Nulls sort last."""
    values = sorted(row, key=lambda value: value is None or isinstance(value, float))
    comparable = [repr(v) if isinstance(v, list | dict | None) else v for v in values]
    return [(v is None, type(v).__name__, key) for v, key in zip(values, comparable)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or repr(
            left
        ) == repr(right)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def assert_same_rows(df, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    actual_rows = collect_sorted_tuples(df)
    expected_rows = sorted(
        (tuple(row.values()) for row in expected.to_pylist()), key=_sort_key
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _values_match(left, right)
    ]
    assert (len(actual_rows), mismatches[:3]) == (len(expected_rows), [])


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(df) -> int:
    """Run the query and return the total shuffle bytes written."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        is_shuffle = node.nodeName() == "Exchange"
        children = node.children()
        node_bytes = (
            node.metrics().apply("shuffleBytesWritten").value() if is_shuffle else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())
