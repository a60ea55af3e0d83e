"""Read the source tables from a folder of Parquet exports."""

from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plantbook.sources.files import Folder
from plantbook.sources.schemas import CODE_FILE, CODE_TABLES, MAIL, SCHEMAS

# Job input: `SourceTables`, a `TableStore`, or a plain dict of DataFrames.
Tables = Mapping[str, DataFrame]

# Query input: the path of an export folder, or tables that are already open.
Source = str | Tables


class SourceTables(Tables):
    """The tables of one export, each read from the file or folder `<folder>/<name>.parquet` with an explicit schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        schema_ddl = SCHEMAS[name].ddl
        if name not in CODE_TABLES:
            return self._read(name, schema_ddl)
        code_tables_df = self._read(CODE_FILE, f"source_table string, {schema_ddl}")
        return code_tables_df.where(f"source_table = '{name}'").drop("source_table")

    def __contains__(self, name: object) -> bool:
        return (
            Folder(self.spark, self.folder).exists(f"{name}.parquet")
            if name in MAIL
            else name in SCHEMAS
        )

    def __iter__(self) -> Iterator[str]:
        return (name for name in SCHEMAS if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def _read(self, file_stem: str, schema_ddl: str) -> DataFrame:
        return self.spark.read.schema(schema_ddl).parquet(
            f"{self.folder}/{file_stem}.parquet"
        )


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open the export at `source`, or return `source` unchanged if it is already a table mapping."""
    return source if isinstance(source, Mapping) else SourceTables(spark, source)


def create_small_table(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame (e.g. job metrics) via Arrow, so it has size statistics and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the temporary view `name` and return `df`."""
    df.createOrReplaceTempView(name)
    return df
