"""Atomic commits across multiple Parquet tables, so readers see all of a job's output or none of it.

Spark writes each load to a new folder, `<root>/<table>/load=<id>`. A versioned manifest, written last, lists
the loads that make up each table. Files are immutable and never deleted: a failed job leaves the previous version
readable, and a query can safely read the table it is overwriting. A store supports one writer at a time.
"""

import copy
import json
import re
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from plantbook.operators.relational import anti_join, named
from plantbook.sources.files import Folder
from plantbook.sources.scratch import scratch_folder
from plantbook.sources.tables import Tables, create_small_table

_LOAD_FOLDER = re.compile(r"load=(?P<load>v(?P<version>\d+)-\w+)")

# Spark's placeholder for a null value in a partition path.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Hidden partition columns, mapped to their SQL expressions. They are not part of the table schema.
PartitionSpec = Mapping[str, str] | None


class ConcurrentPublicationError(RuntimeError):
    """Raised when another writer has committed since this one opened the store."""


class TableStore(Tables):
    """A snapshot of the tables under `root`, at the version that was current when the store was opened.

    With `base`, the store is an overlay on those tables. Appends store only the new rows and deletes store only
    tombstones, so history is never copied and changes in a newer base remain visible. Once a table is replaced,
    it is stored in full and no longer read from the base.
    """

    def __init__(self, spark: SparkSession, root: str, base: Tables | None = None):
        self.spark = spark
        self.root = Folder(spark, str(root)).location
        self.base = {} if base is None else base
        self._manifests = Folder(spark, f"{self.root}/_versions")
        self.version = self._latest_version()
        self._manifest = {
            "tables": {},
            "batches": {},
            "notes": {},
            "deleted_by": {},
            "views": {},
        }
        if self.version:
            self._manifest |= json.loads(
                self._manifests.read(_manifest_name(self.version))
            )

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __contains__(self, name: object) -> bool:
        return name in self._manifest["tables"] or name in self.base

    def __iter__(self) -> Iterator[str]:
        return iter(dict.fromkeys([*self.base, *self._manifest["tables"]]))

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def read(self, name: str, partition_filter: Column | None = None) -> DataFrame:
        """Read a table. `partition_filter`, a predicate on its partition spec columns, prunes stored partitions."""
        df = self._with_deleted(name, partition_filter)
        for key in self._manifest["deleted_by"].get(name, []):
            df = anti_join(
                df, self[_tombstone_table_name(name, key)], key, salt_from=df
            ).select(*df.columns)
        return df

    def keys_ever_held(self, name: str, key: str) -> DataFrame:
        """Return all values of a key column, including tombstoned keys, which must not be reused."""
        keys_df = self._with_deleted(name).select(key)
        return keys_df.union(
            self.get(_tombstone_table_name(name, key), keys_df.limit(0))
        )

    def holds_whole(self, name: str) -> bool:
        """Return whether the table is stored in full, with no dependency on the base."""
        return (
            name in self._manifest["tables"]
            and not self._manifest["tables"][name]["continues_base"]
        )

    def as_sql(self, name: str) -> str:
        """Build SQL for the current snapshot of a fully stored table. It reads by path, so any session can run it."""
        table = self._manifest["tables"][name]
        types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(table["schema"])
        }

        def build_select(overrides: Mapping[str, str]) -> str:
            columns = (
                f"CAST({overrides.get(col, col)} AS {data_type}) AS {col}"
                for col, data_type in types.items()
            )
            return f"SELECT {', '.join(columns)}"

        load_paths = zip(table["loads"], self.load_folders(name))
        selects = [
            f"{build_select(_partition_values(load))} FROM parquet.`{path}`"
            for load, path in load_paths
        ]
        query = (
            " UNION ALL ".join(selects)
            or f"{build_select(dict.fromkeys(types, 'NULL'))} WHERE false"
        )
        for key in self._manifest["deleted_by"].get(name, []):
            query = f"{build_select({})} FROM ({query}) ANTI JOIN ({self.as_sql(_tombstone_table_name(name, key))}) USING ({key})"
        return query

    def has_batch(self, batch: str) -> bool:
        """Return whether the batch is already committed. Jobs use this to make batch retries idempotent."""
        return batch in self._manifest["batches"]

    def batch_rows(self, batch: str, name: str) -> DataFrame:
        """Return the rows that a committed batch wrote to a table."""
        schema = self._manifest["tables"][name]["schema"]
        return _read_loads(
            self, name, schema, self._manifest["batches"][batch].get(name, [])
        )

    def note(self, key: str, default: Any = None) -> Any:
        """Return a metadata value committed with the tables."""
        return self._manifest["notes"].get(key, default)

    def load_folders(self, name: str) -> list[str]:
        """Return the paths of a table's current loads."""
        return [
            _load_folder(self, name, load)
            for load in self._manifest["tables"].get(name, {}).get("loads", [])
        ]

    def superseded_folders(self) -> list[str]:
        """List the load folders left by older versions and failed jobs, for a retention policy to remove.

        Loads for later versions are excluded because they may belong to a job that is still running.
        """
        superseded = []
        for name, table in self._manifest["tables"].items():
            active_loads = {load.partition("/")[0] for load in table["loads"]}
            for match in map(
                _LOAD_FOLDER.fullmatch,
                Folder(self.spark, f"{self.root}/{name}").names(),
            ):
                if (
                    match
                    and match["load"] not in active_loads
                    and int(match["version"]) <= self.version
                ):
                    superseded.append(_load_folder(self, name, match["load"]))
        return superseded

    @contextmanager
    def publish(self, batch: str | None = None) -> Iterator["Publication"]:
        """Stage writes and commit them atomically if the block exits without an error."""
        if batch is not None and self.has_batch(batch):
            raise ValueError(f"batch {batch!r} is already published in {self.root}")
        manifest = copy.deepcopy(self._manifest)
        yield Publication(self, manifest, batch)
        try:
            self._manifests.create(
                _manifest_name(self.version + 1), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentPublicationError(
                f"{self.root} has moved on from version {self.version}"
            ) from error
        self._manifest, self.version = manifest, self.version + 1
        for view, definition in manifest["views"].items():
            ctes = ", ".join(
                f"{name} AS ({self.as_sql(name)})" for name in definition["tables"]
            )
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {view.rpartition('.')[0]}")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS WITH {ctes} {definition['query']}"
            )

    def _with_deleted(
        self, name: str, partition_filter: Column | None = None
    ) -> DataFrame:
        table = self._manifest["tables"].get(name)
        if table is None:
            return self.base[name]
        df = _read_loads(
            self,
            name,
            table["schema"],
            table["loads"],
            partition_filter if table.get("layout") else None,
        )
        return (
            self.base[name].unionByName(df)
            if table["continues_base"] and name in self.base
            else df
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, stride = 0, 1
        while stride:
            if self._manifests.exists(_manifest_name(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version


class Publication:
    """The staged writes of one `TableStore.publish` block. Different tables may be written from different threads."""

    def __init__(self, store: TableStore, manifest: dict, batch: str | None):
        self._store = store
        self._tables = manifest["tables"]
        self._notes = manifest["notes"]
        self._deleted_by = manifest["deleted_by"]
        self._views = manifest["views"]
        self._batch_loads = (
            {} if batch is None else manifest["batches"].setdefault(batch, {})
        )

    def create(self, name: str, schema_ddl: str, layout: PartitionSpec = None) -> None:
        """Create an empty table if it does not exist."""
        if name not in self._store:
            self._tables.setdefault(
                name, _new_table_metadata(StructType.fromDDL(schema_ddl), layout)
            )

    def replace(
        self, name: str, df: DataFrame, layout: PartitionSpec = None
    ) -> DataFrame:
        """Overwrite a table with `df` and return the written rows, read back from storage."""
        self._tables[name] = _new_table_metadata(df.schema, layout)
        return self._write(name, df)

    def replace_sifted(
        self,
        name: str,
        df: DataFrame,
        flag_col: str,
        partition_by: Sequence[str] = (),
        keep_partitions: Collection[int | None] = (),
    ) -> DataFrame:
        """Overwrite a table with the rows where `flag_col` is false, and return the rows where it is true.

        A single write partitioned by the flag avoids computing `df` twice. Existing partitions whose value is in
        `keep_partitions` are preserved.
        """
        load = self._new_load()
        df.write.partitionBy(flag_col, *partition_by).parquet(
            _load_folder(self._store, name, load)
        )
        paths = self._subfolders(name, load)
        unflagged, flagged = (
            [path for path in paths if path.endswith(suffix)]
            for suffix in ("=false", "=true")
        )
        retained = (
            self._partitions(name, partition_by[0], keep_partitions)
            if keep_partitions
            else []
        )
        self._tables[name] = _new_table_metadata(df.drop(flag_col).schema) | {
            "loads": retained + unflagged
        }
        return _read_loads(self._store, name, self._tables[name]["schema"], flagged)

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        layout: PartitionSpec = None,
    ) -> DataFrame:
        """Append to a table, creating it with `layout` if needed. Return the new rows, read back from storage."""
        if name not in self._tables:
            in_base = name in self._store.base
            self._tables[name] = _new_table_metadata(
                (self._store.base[name] if in_base else df).schema, layout, in_base
            )
        schema = StructType.fromJson(self._tables[name]["schema"])
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{name} holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        return self._write(name, df, partition_by)

    def merge_latest(self, name: str, num_loads: int) -> None:
        """Compact a table's last `num_loads` loads into one."""
        table = self._tables[name]
        table["loads"], latest_loads = (
            table["loads"][:-num_loads],
            table["loads"][-num_loads:],
        )
        self._write(name, _read_loads(self._store, name, table["schema"], latest_loads))

    def delete(self, name: str, keys_df: DataFrame) -> None:
        """Tombstone the keys in the single-column `keys_df`. Deletes are permanent and also apply to later exports."""
        (key,) = keys_df.columns
        self.append(_tombstone_table_name(name, key), keys_df)
        self._deleted_by[name] = sorted({key, *self._deleted_by.get(name, [])})

    def keep_view(self, view: str, query: str, tables: Sequence[str]) -> None:
        """Register a query over `tables` as the permanent view `database.name`, refreshed on every commit."""
        if incomplete_tables := [
            name for name in tables if not self._store.holds_whole(name)
        ]:
            raise ValueError(
                f"{self._store.root} does not hold all of {incomplete_tables}"
            )
        if not re.fullmatch(r"\w+\.\w+", view):
            raise ValueError(f"{view!r} is not the name of a view in a database")
        self._views[view] = {"query": query, "tables": list(tables)}

    def note(self, key: str, value: Any) -> None:
        """Set a small JSON metadata value, such as a stream offset, to be committed with the tables."""
        self._notes[key] = value

    def _new_load(self) -> str:
        return f"v{self._store.version + 1}-{uuid.uuid4().hex}"

    def _subfolders(self, name: str, load: str) -> list[str]:
        return [
            f"{load}/{entry}"
            for entry in Folder(
                self._store.spark, _load_folder(self._store, name, load)
            ).names()
        ]

    def _partitions(
        self, name: str, column: str, values: Collection[int | None]
    ) -> list[str]:
        """Return the table's partition folders for the given values of `column`."""
        suffixes = tuple(
            f"/{column}={_NULL_PARTITION if value is None else value}"
            for value in values
        )
        folders = []
        for load in self._tables[name]["loads"]:
            folders += [load] if f"/{column}=" in load else self._subfolders(name, load)
        return [folder for folder in folders if folder.endswith(suffixes)]

    def _write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        load = self._new_load()
        if layout := self._tables[name].get("layout"):
            df = df.select("*", *named(**layout)).hint("rebalance", *layout)
            partition_by = list(layout)
        df.write.partitionBy(*partition_by).parquet(
            _load_folder(self._store, name, load)
        )
        self._tables[name]["loads"].append(load)
        self._batch_loads.setdefault(name, []).append(load)
        return _read_loads(self._store, name, self._tables[name]["schema"], [load])


def open_store(
    spark: SparkSession, target: str | None, base: Tables | None = None
) -> TableStore:
    """Open the store at `target`, or a new one in the shared scratch folder if no target is given."""
    return TableStore(spark, target or scratch_folder(spark, "store"), base)


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _tombstone_table_name(name: str, key: str) -> str:
    return f"deleted_{name}_by_{key}"


def _new_table_metadata(
    schema: StructType, layout: PartitionSpec = None, extends_base: bool = False
) -> dict:
    return {
        "schema": schema.toNullable().jsonValue(),
        "loads": [],
        "layout": layout,
        "continues_base": extends_base,
    }


def _load_folder(store: TableStore, name: str, load: str) -> str:
    return f"{store.root}/{name}/load={load}"


def _partition_values(load: str) -> dict[str, str]:
    """Parse the partition values in a load's path into SQL literals, keyed by column."""
    pairs = (part.split("=") for part in load.split("/")[1:])
    return {
        column: "NULL" if value == _NULL_PARTITION else repr(value)
        for column, value in pairs
    }


def _read_loads(
    store: TableStore,
    name: str,
    stored_schema: dict,
    loads: Sequence[str],
    partition_filter: Column | None = None,
) -> DataFrame:
    schema = StructType.fromJson(stored_schema)
    if not loads:
        return create_small_table(store.spark, [], schema)
    reader = store.spark.read.schema(schema).option("basePath", f"{store.root}/{name}")
    df = reader.parquet(*(_load_folder(store, name, load) for load in loads))
    # Empty loads have no partition folders, so there are no partition columns to filter on.
    return (
        df.filter(partition_filter)
        if partition_filter is not None and "load" in df.columns
        else df
    ).selectExpr(*schema.names)
