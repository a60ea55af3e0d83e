"""Streaming sinks. Each sink applies every micro-batch exactly once and stores its checkpoint next to its output."""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from plantbook.operators.relational import summarize
from plantbook.sources.files import Folder
from plantbook.sources.store import PartitionSpec, Publication, TableStore

# Number of loads that are compacted into one.
_COMPACT_AFTER = 32


def append_to_folder(
    stream: DataFrame,
    folder: str,
    key: str,
    transform_batch: Callable[[DataFrame, DataFrame | None], DataFrame],
    every: str | None,
) -> StreamingQuery:
    """Transform each micro-batch and append the result to a table readable with `spark.read.parquet(folder)`.

    `transform_batch` receives the batch and all previous input rows, if any. These are persisted in Parquet files
    sorted by `key`, so state is not limited by memory. Output is written to a temporary folder and moved into place
    once the batch is committed. A restart completes an interrupted move.
    """
    spark = stream.sparkSession
    output_folder = Folder(spark, folder)
    store = TableStore(spark, f"{folder}/_state")
    if output_folder.exists("_spark_metadata"):
        raise ValueError(
            f"{folder} belongs to Spark's file sink, whose log would hide new rows: use a new folder"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.note("last batch", -1):
            history_df = store.get("arrivals")
            temp_path = f"_drafts/{uuid.uuid4().hex}"
            with store.publish() as publication:
                appended_df = _append_and_compact(
                    publication, store, "arrivals", batch_df.sortWithinPartitions(key)
                )
                transform_batch(appended_df, history_df).write.parquet(
                    f"{store.root}/{temp_path}"
                )
                publication.note("last batch", batch_id)
                publication.note("last draft", temp_path)
        temp_folder = Folder(spark, f"{store.root}/{store.note('last draft')}")
        for file_name in temp_folder.names():
            if file_name.endswith(".parquet"):
                temp_folder.move(file_name, output_folder)

    return (
        _build_stream_writer(stream, f"{folder}/_checkpoint", every)
        .foreachBatch(process_batch)
        .start()
    )


def append_to_store(
    stream: DataFrame,
    store: TableStore,
    table_name: str,
    transform_batch: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> StreamingQuery:
    """Apply `transform_batch` to each micro-batch and append the result to a table in the store."""

    def write_batch(publication: Publication, batch_df: DataFrame) -> None:
        _append_and_compact(publication, store, table_name, transform_batch(batch_df))

    return _publish_batches(stream, store, table_name, write_batch, every)


@dataclass(frozen=True)
class RollingTable:
    """A keyed merge-on-read table. A stream appends changes, so a batch's cost depends only on what it changes.

    `merge` maps each non-key column to the SQL aggregate that merges a key's rows into its current value. The
    aggregate must preserve the column's type and be associative.
    """

    name: str
    columns: str
    key: tuple[str, ...]
    merge: Mapping[str, str]
    layout: PartitionSpec = None

    def current(self, changes_df: DataFrame) -> DataFrame:
        """Merge `changes_df` into one row per key."""
        return summarize(changes_df, self.key, **self.merge)

    def read(self, store: TableStore) -> DataFrame:
        """Read the merged table as of the last batch committed to `store`."""
        return self.current(store[self.name])

    def follow(
        self,
        stream: DataFrame,
        store: TableStore,
        compute_changes: Callable[[DataFrame], DataFrame],
        every: str | None,
        initial: DataFrame | None = None,
    ) -> StreamingQuery:
        """Start a query that applies each micro-batch's changes. A new table is seeded with `initial`, if given."""

        def write_batch(publication: Publication, batch_df: DataFrame) -> None:
            changes_df = compute_changes(batch_df)
            if len(store.load_folders(self.name)) < _COMPACT_AFTER:
                publication.append(self.name, changes_df)
            else:
                publication.replace(
                    self.name,
                    self.current(store[self.name].unionByName(changes_df)),
                    self.layout,
                )

        if self.name not in store:
            with store.publish() as publication:
                publication.create(self.name, self.columns, self.layout)
                if initial is not None:
                    publication.append(self.name, initial)
        return _publish_batches(stream, store, self.name, write_batch, every)


def _append_and_compact(
    publication: Publication, store: TableStore, table_name: str, rows: DataFrame
) -> DataFrame:
    """Append rows to a table, compact it if needed, and return the appended rows as read back from storage.

    Compaction is tiered: every `_COMPACT_AFTER` loads in one tier are merged into one load in the next. The number of
    loads and the write amplification therefore grow only logarithmically with the number of batches.
    """
    appended_df = publication.append(table_name, rows)
    counter_key = f"appends to {table_name}"
    append_count = store.note(counter_key, 0) + 1
    publication.note(counter_key, append_count)
    while append_count % _COMPACT_AFTER == 0:
        publication.merge_latest(table_name, _COMPACT_AFTER)
        append_count //= _COMPACT_AFTER
    return appended_df


def _publish_batches(
    stream: DataFrame,
    store: TableStore,
    table_name: str,
    write_batch: Callable[[Publication, DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Commit the output of `write_batch` together with the batch ID, so replayed batches are detected and skipped."""
    last_batch_key = f"last batch of {table_name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark only commits a batch's state if the batch is fully evaluated, so force evaluation even for a replay.
        batch_df.persist().count()
        try:
            if batch_id > store.note(last_batch_key, -1):
                with store.publish() as publication:
                    write_batch(publication, batch_df)
                    publication.note(last_batch_key, batch_id)
        finally:
            batch_df.unpersist()

    return (
        _build_stream_writer(stream, f"{store.root}/_checkpoints/{table_name}", every)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def _build_stream_writer(
    stream: DataFrame, checkpoint_path: str, every: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
