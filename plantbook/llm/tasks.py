"""Helpers for running NumPy code in Spark tasks, on size-limited batches or on groups."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plantbook.llm.arrays import slice_by_size
from plantbook.sources.files import Folder
from plantbook.sources.scratch import scratch_folder

# Return type of a batch or group function: a mapping of column names to values, or a list of rows.
Result = Mapping[str, Any] | list[Mapping[str, Any]]

BATCH_BYTES = 2 << 20

# By default, Spark sends thousands of whole documents per batch and holds several copies of them off-heap.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE_DIR = Path(__file__).parent.parent
_prepared_contexts: WeakSet = WeakSet()


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to binary, keeping its name. Nulls become empty."""
    return coalesce(col(column).cast("binary"), lit(b"")).alias(column)


def sanitise_text(column: str) -> Column:
    """Make a text column safe to decode in Python: nulls become empty, and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size, unless the session already sets a limit, and ship this package to Python workers.

    The package is shipped once per application, so that it need not be installed on the executors.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for file in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                file.relative_to(_PACKAGE_DIR.parent).as_posix(), file.read_bytes()
            )
    folder = Folder(spark, scratch_folder(spark, "code"))
    name = f"plantbook-{uuid.uuid4().hex}.zip"
    folder.create(name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.location}/{name}")
    _prepared_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Result],
    schema: StructType | str,
    size_column: str,
    target_size: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to batches of whole rows whose sizes in `size_column` total about `target_size`.

    A row's size is the byte length of a text, the length of a list or the value of an integer.
    """
    spark_schema, arrow_schema = _prepare_workers_and_schema(df, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(_row_sizes(batch[size_column]), target_size):
                yield from _to_arrow_table(
                    func(batch[row_slice]), arrow_schema
                ).to_batches()

    return df.mapInArrow(process_batches, spark_schema)


def filter_by_text(
    df: DataFrame, text: Column, predicate: Callable[[list], Sequence[bool]]
) -> DataFrame:
    """Filter rows by applying `predicate` to size-limited lists of their texts. Only the texts leave the JVM."""
    prepare_workers(df.sparkSession)

    @arrow_udf("boolean")
    def passes_filter(texts: pa.Array) -> pa.Array:
        masks = (
            predicate(texts[row_slice].to_pylist())
            for row_slice in slice_by_size(_row_sizes(texts), BATCH_BYTES)
        )
        return pa.array(chain.from_iterable(masks), pa.bool_())

    return df.where(passes_filter(text))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Result],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each group. The caller is responsible for limiting group sizes."""
    spark_schema, arrow_schema = _prepare_workers_and_schema(df, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return _to_arrow_table(func(group), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, spark_schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Result],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each group of `left_df` and the group of `right_df` with the same key, which may be empty."""
    spark_schema, arrow_schema = _prepare_workers_and_schema(left_df, schema)

    def process_cogroup(left: pa.Table, right: pa.Table) -> pa.Table:
        return _to_arrow_table(func(left, right) if len(left) else [], arrow_schema)

    return (
        left_df.groupBy(*keys)
        .cogroup(right_df.groupBy(*keys))
        .applyInArrow(process_cogroup, spark_schema)
    )


def _prepare_workers_and_schema(
    df: DataFrame, schema: StructType | str
) -> tuple[StructType, pa.Schema]:
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark_schema, to_arrow_schema(spark_schema)


def _row_sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        column = column.value_lengths()
    elif not pa.types.is_integer(column.type):
        column = pc.binary_length(column)
    return column.fill_null(0).to_numpy()


def _to_arrow_table(result: Result, schema: pa.Schema) -> pa.Table:
    return (
        pa.Table.from_pylist(result, schema)
        if isinstance(result, list)
        else pa.Table.from_pydict(result, schema)
    )
