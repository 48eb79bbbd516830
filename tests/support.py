"""Helpers for building small test warehouses and comparing results. All rows built here are synthetic."""

import configparser
import itertools
import math
from collections import defaultdict
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringsieve.catalog import build_sql_query
from ringsieve.session import create_small_df
from ringsieve.sources.schemas import INPUT_SCHEMAS

DAY = date(2026, 7, 1)
NOON = datetime(2026, 7, 1, 12)

_NON_NULLABLE_COLUMNS = {
    "dt",
    "d",
    "entry_no",
    "row_id",
    "file_name",
    "request_id",
    "request_kind",
}
_UNIQUE_TABLES = {"ip_watchlist", "line_exports", "lookup_requests"}
_id_counter = itertools.count()


def make_order(uid="device", **columns):
    """An order row of the current period; its key and payment number default to its order number."""
    order_no = columns.get("order_no", f"{next(_id_counter):012d}")
    return {
        "order_no": order_no,
        "user_order_no": order_no,
        "dt": DAY,
        "uid": uid,
        "dom_inter": 2,
        "create_time": NOON,
    } | columns


def make_ticket(order, **columns):
    """Build a ticket row for ``order``."""
    return {
        "o_order_no": order["order_no"],
        "o_dom_inter": 2,
        "dt": order["dt"],
    } | columns


def make_claim(order_no, amount, status="pay_success", snapshot=DAY):
    """Build a compensation claim row for ``order_no``."""
    return {
        "order_no": order_no,
        "dt": snapshot,
        "compensation_status": status,
        "create_time": NOON,
        "total_amount": amount,
    }


def make_payment(order_no, amount, operation="扣款", day=DAY):
    """Build a payment ledger row for ``order_no``. The operation defaults to a charge."""
    return {"orderid": order_no, "d": day, "opertype": operation, "amt": amount}


def make_payment_attempt(order_no, card=None, message=None):
    """Build a payment attempt row for ``order_no``."""
    return {
        "orderid": order_no,
        "dt": DAY,
        "cardnumf6l4join": card,
        "pay_json": message,
    }


def make_ring_tables(cards_by_device, **columns):
    """Build tables in which each device has the given passenger cards and six orders, enough to pass screening."""
    orders = {
        device: [make_order(device, is_scalper="是", **columns) for _ in range(6)]
        for device in cards_by_device
    }
    tickets = [
        make_ticket(orders[device][0], p_card_num=card)
        for device, cards in cards_by_device.items()
        for card in cards
    ]
    return {
        "raw_orders": [row for rows in orders.values() for row in rows],
        "tickets": tickets,
    }


def to_arrow_table(table_name, rows):
    """Convert rows to an Arrow table with the declared input schema, casting numeric amounts to decimals."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])
    decimal_columns = [
        field.name for field in schema if pa.types.is_decimal(field.type)
    ]
    typed_rows = [
        row
        | {
            key: Decimal(str(row[key]))
            for key in decimal_columns
            if row.get(key) is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def append_table_file(warehouse_dir, table_name, table):
    """Write a new Parquet part file to a table's directory."""
    table_dir = Path(warehouse_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{next(_id_counter)}.parquet")


def write_warehouse(warehouse_dir, **tables):
    """Write every input table and return the warehouse path. Tables that are not given are written empty."""
    for table_name in INPUT_SCHEMAS:
        append_table_file(
            warehouse_dir,
            table_name,
            to_arrow_table(table_name, tables.get(table_name, [])),
        )
    return str(warehouse_dir)


def write_dirty_warehouse(source_dir, target_dir):
    """Write a shuffled copy of a warehouse with 2% of the values set to null and 5% of the rows duplicated."""
    rng = np.random.default_rng(7)
    for table_name in INPUT_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        non_nullable = _NON_NULLABLE_COLUMNS | (
            {"order_no"} if table_name == "raw_orders" else set()
        )
        if table_name == "raw_orders":
            table = table.take(
                np.unique(table["order_no"].to_numpy(), return_index=True)[1]
            )
        for index, field in enumerate(table.schema):
            if field.name not in non_nullable:
                null_mask = pa.array(rng.random(len(table)) < 0.02)
                table = table.set_column(
                    index,
                    field,
                    pc.if_else(null_mask, pa.scalar(None, field.type), table[index]),
                )
        num_duplicates = 0 if table_name in _UNIQUE_TABLES else len(table) // 20
        row_indices = np.concatenate(
            [np.arange(len(table)), rng.integers(len(table), size=num_duplicates)]
        )
        append_table_file(
            target_dir, table_name, table.take(rng.permutation(row_indices))
        )
    return str(target_dir)


def make_df(spark, rows, schema, num_partitions=3):
    """Create a DataFrame from tuples, spread across ``num_partitions`` partitions."""
    return create_small_df(spark, rows, schema).repartition(num_partitions)


def collect_dicts(df):
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_key(data, key="device_id"):
    """Index the rows of a DataFrame or list by ``key``, asserting that the key is unique."""
    rows = data if isinstance(data, list) else collect_dicts(data)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def collect_validated(job_name, df):
    """Collect a job's output, validating its schema and key uniqueness if they are declared."""
    output_schemas = configparser.ConfigParser()
    output_schemas.read(Path(__file__).with_name("output_schemas.ini"))
    rows = collect_dicts(df)
    if job_name in output_schemas:
        assert (
            df.schema.simpleString()
            == StructType.fromDDL(output_schemas[job_name]["columns"]).simpleString()
        )
        if key := output_schemas[job_name]["key"]:
            assert len(
                {tuple(row[column] for column in key.split(", ")) for row in rows}
            ) == len(rows)
    return rows


def run_reference_sql(warehouse_dir, sql_name, query="SELECT * FROM result"):
    """Run the reference SQL ``sql_name`` on a warehouse in DuckDB and return the rows of ``query`` over its result."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(warehouse_dir) / f"{table}.parquet"
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return (
            connection.sql(f"WITH result AS ({build_sql_query(sql_name)}) {query}")
            .to_arrow_table()
            .to_pylist()
        )


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""

    def sort_rows(rows):
        return sorted(
            rows,
            key=lambda row: repr(
                [value for value in row.values() if not isinstance(value, float)]
            ),
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert list(actual_row) == list(expected_row)
        for column, value in expected_row.items():
            if isinstance(value, float) and actual_row[column] is not None:
                assert math.isclose(
                    actual_row[column], value, rel_tol=1e-9, abs_tol=1e-9
                ), (column, actual_row, expected_row)
            else:
                assert actual_row[column] == value, (column, actual_row, expected_row)


def reference_components(edges, nodes=()):
    """Return the connected components of a small graph as a set of frozensets."""
    neighbors = defaultdict(set, {node: set() for node in nodes})
    for src, dst, *_ in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    components, unvisited = set(), set(neighbors)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += neighbors[node] & unvisited
            unvisited -= neighbors[node]
        components.add(frozenset(component))
    return components


def group_by_label(pairs):
    """Group ``(member, label)`` pairs by label and return the groups as a set of frozensets."""
    members_by_label = defaultdict(set)
    for member, label in pairs:
        members_by_label[label].add(member)
    return set(map(frozenset, members_by_label.values()))


def brute_force_lof(matrix, k):
    """Compute local outlier factors from the full distance matrix, breaking ties by lowest row index."""
    distances = np.sqrt([((matrix - row) ** 2).sum(axis=1) for row in matrix])
    np.fill_diagonal(distances, np.inf)
    knn_indices = np.argsort(distances, axis=1, kind="stable")[
        :, : min(k, len(matrix) - 1)
    ]
    knn_distances = np.take_along_axis(distances, knn_indices, axis=1)
    density = 1 / (
        np.maximum(knn_distances, knn_distances[:, -1][knn_indices]).mean(axis=1)
        + 1e-10
    )
    return density[knn_indices].mean(axis=1) / density


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_physical_plan(df):
    """Return the physical plan as a string. After an action, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()
