"""Helpers for building small test tables and comparing results with their SQL specification."""

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from plantbook.functions.recurrence import RULE_KINDS
from plantbook.operators.hot_keys import HOT_GROUP_ROWS, shuffle_partitions
from plantbook.sources.schemas import CODE_FILE, CODE_TABLES, SCHEMAS

NOW = datetime(2025, 12, 1, 8)

_TYPES = {
    "string": (pyarrow.string(), str),
    "tinyint": (pyarrow.int8(), int),
    "smallint": (pyarrow.int16(), int),
    "int": (pyarrow.int32(), int),
    "bigint": (pyarrow.int64(), int),
    "decimal(18,6)": (pyarrow.decimal128(18, 6), Decimal),
    "decimal(18,8)": (pyarrow.decimal128(18, 8), Decimal),
    "boolean": (pyarrow.bool_(), "True".__eq__),
    "date": (pyarrow.date32(), date.fromisoformat),
    "timestamp_ntz": (pyarrow.timestamp("us"), datetime.fromisoformat),
}
_DEFAULTS = {
    "active": 1,
    "title": "Task",
    "created_at": "2025-01-01 08:00",
    "updated_at": "2025-01-01 08:00",
}

Rows = Sequence[Mapping]


def make_stress_session(spark: SparkSession, partitions: int) -> SparkSession:
    """Create a session that simulates large tables: no automatic broadcast joins and a low hot-key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    session.conf.set(HOT_GROUP_ROWS, "12")
    return session


def make_rule(task_id: int, kind: str, interval: int | None, **columns) -> dict:
    return {
        "task_id": task_id,
        "kind": kind,
        RULE_KINDS[kind].column: interval,
        **columns,
    }


def make_completion(task_id: int, done_at: str, **columns) -> dict:
    return {"task_id": task_id, "done_at": done_at, **columns}


def documents(*specs: tuple[str, str | None, Mapping, Rows]) -> dict[str, Rows]:
    """Build doctes (header) and docrig (line) rows from (type, date, extra header columns, lines) tuples."""
    keys = [
        {"tipodoc": doc_type, "esanno": "2025", "numerodoc": i}
        for i, (doc_type, *_) in enumerate(specs)
    ]
    return {
        "doctes": [
            {**key, "datadoc": doc_date, **header}
            for key, (_, doc_date, header, _) in zip(keys, specs)
        ],
        "docrig": [
            {**key, **line} for key, (*_, lines) in zip(keys, specs) for line in lines
        ],
    }


def codes(*code_values: str, **columns) -> Rows:
    """Build one master data row per code."""
    return [{"codice": code, **columns} for code in code_values]


def make_arrow_table(name: str, rows: Rows) -> pyarrow.Table:
    """Build a source table from partial rows, parsing string values to the schema types. IDs default to 1, 2, ..."""
    assert all(
        set(row) <= set(SCHEMAS[name].types) for row in rows
    ), f"unknown column for {name}"
    rows_with_defaults = [
        {"id": row_id, **_DEFAULTS, **row} for row_id, row in enumerate(rows, start=1)
    ]
    columns = {}
    for column, spark_type in SCHEMAS[name].types.items():
        arrow_type, parse = _TYPES[spark_type]
        values = [row.get(column) for row in rows_with_defaults]
        columns[column] = pyarrow.array(
            [None if value is None else parse(str(value)) for value in values],
            arrow_type,
        )
    return pyarrow.table(columns)


def make_table(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name].ddl)


def make_tables(spark: SparkSession, **tables: Rows) -> dict[str, DataFrame]:
    """Build a DataFrame for every source table. Omitted tables are empty."""
    return {name: make_table(spark, name, tables.get(name, [])) for name in SCHEMAS}


def write_folder(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write all source tables as Parquet in the export layout. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    code_table_parts = []
    for name in SCHEMAS:
        tbl = make_arrow_table(name, tables.get(name, []))
        if name in CODE_TABLES:
            code_table_parts.append(
                tbl.append_column(
                    "source_table", pyarrow.array([name] * len(tbl), pyarrow.string())
                )
            )
        else:
            pyarrow.parquet.write_table(tbl, folder / f"{name}.parquet")
    code_tables = pyarrow.concat_tables(code_table_parts, promote_options="default")
    pyarrow.parquet.write_table(code_tables, folder / f"{CODE_FILE}.parquet")
    return str(folder)


def run_sql(statement: str, folder: str) -> pyarrow.Table:
    """Run a SQL statement in DuckDB with the folder's Parquet files registered as views."""
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return connection.sql(statement).to_arrow_table()


def records(data: DataFrame | pyarrow.Table) -> list[dict]:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or tuples for several, with nulls last. Columns may be SQL expressions."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(
    actual: pyarrow.Table, expected: pyarrow.Table, ignored_columns: Sequence[str] = ()
) -> None:
    """Assert that rows match in any order, excluding values in `ignored_columns`. Only floats get a tolerance."""
    assert sorted(actual.column_names) == sorted(
        [*expected.column_names, *ignored_columns]
    ), actual.column_names
    actual_rows, expected_rows = (
        sorted(
            (
                tuple(row.values())
                for row in records(table.select(expected.column_names))
            ),
            key=_row_sort_key,
        )
        for table in (actual, expected)
    )
    for got, want in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, got, want)
        ), f"{expected.column_names}\n got  {got}\n want {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is the final adaptive plan if `df` has been executed."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_partition_filters(df: DataFrame) -> str:
    """Return the filters that the plan's scans use for partition pruning."""
    return " ".join(
        line
        for line in get_physical_plan(df).splitlines()
        if line.startswith("PartitionFilters")
    )


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the plan."""
    inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", get_physical_plan(df), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in inputs]


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator counting the rows read from it across all later jobs."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_row() -> bool:
        counter.add(1)
        return True

    return df.filter(udf(count_row, "boolean", useArrow=False)()), counter


def compute_partition_skew(df: DataFrame) -> float:
    """Return the largest partition's row count divided by the mean over the session's shuffle partitions."""
    partition_sizes = Counter(values(df, "spark_partition_id()"))
    return (
        max(partition_sizes.values())
        * shuffle_partitions(df.sparkSession)
        / partition_sizes.total()
    )


def get_file_mtimes(folder: Path | str) -> dict[str, int]:
    """Return the modification time in nanoseconds of every file under `folder`, keyed by path."""
    return {
        str(file): file.stat().st_mtime_ns
        for file in Path(folder).rglob("*")
        if file.is_file()
    }


def _values_match(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want


def _row_sort_key(row: tuple) -> list:
    return [
        (value is None, repr(value) if isinstance(value, (list, dict)) else value)
        for value in row
    ]
