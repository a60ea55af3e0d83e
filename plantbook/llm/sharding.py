"""Reshard a corpus of Parquet files by byte size with minimal data movement.

A shard is a sequence of files listed in a manifest. A minimum-cost flow determines how many bytes move from each old
shard to each new one, and each transfer is a contiguous row range. Files that lose rows are rewritten by the tasks
that read them, so no text is shuffled. All other files are reused as is. Nothing is modified in place.

A row's size is the UTF-8 byte length of its text (0 if null) plus 8 for its id. Rows are identified by file and
position, so null ids, duplicate rows and identical texts need no special handling, and large groups of duplicates are
split like any other rows.
"""

import json
import uuid
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, struct
from pyspark.sql.types import StructType

from plantbook.llm.tasks import to_utf8_bytes
from plantbook.llm.transfers import Transfer, allocate_capacities, plan_transfers
from plantbook.operators.relational import summarize
from plantbook.sources.files import Folder, escape_glob_path
from plantbook.sources.scratch import materialize_as_parquet
from plantbook.sources.tables import create_small_table

_ID_BYTES = 8
_MANIFEST = "manifest.json"

# Split points are first located among chunks of this many rows, so that no task sums the rows of an entire file.
_ROWS_PER_CHUNK = 1_024


class ShardFile(NamedTuple):
    """A non-empty file in a shard, with its URI, row count and total row size."""

    shard: int
    path: str
    rows: int
    size: int


@dataclass(frozen=True)
class ShardedCorpus:
    """The schema and files of a sharded corpus. Files are ordered by shard, then by position within the shard."""

    schema: StructType
    files: Sequence[ShardFile]

    def by_shard(self) -> dict[int, list[ShardFile]]:
        """Group the files by shard, omitting empty shards."""
        return {
            shard: list(files)
            for shard, files in groupby(self.files, lambda file: file.shard)
        }

    def sizes(self) -> list[int]:
        """Return the size of each shard in bytes, up to the last non-empty shard."""
        files = self.by_shard()
        return [
            sum(file.size for file in files.get(shard, ()))
            for shard in range(max(files, default=-1) + 1)
        ]


class _SplitPoint(NamedTuple):
    """A byte offset in a file where the destination shard changes from `before` to `after`."""

    path: str
    offset: int
    before: int
    after: int


class _RowRange(NamedTuple):
    """An inclusive range of rows in a file, with its source (`old`) and destination (`new`) shard."""

    path: str
    first: int
    last: int
    old: int
    new: int


def row_size() -> Column:
    """Return an expression for a row's size in bytes: its UTF-8 `text` column plus its id."""
    return length(to_utf8_bytes("text")).cast("long") + _ID_BYTES


def load_table_as_shards(spark: SparkSession, table_path: str) -> ShardedCorpus:
    """Load an unpartitioned Parquet table as a sharded corpus with one shard per file, ordered by file name."""
    df = spark.read.parquet(table_path)
    files = [
        ShardFile(shard, *file) for shard, file in enumerate(_collect_file_stats(df))
    ]
    if (
        files
        and spark.read.parquet(escape_glob_path(unquote(files[0].path))).columns
        != df.columns
    ):
        raise ValueError(
            f"{table_path} keeps columns in the names of its folders, but shards are self-contained files"
        )
    return ShardedCorpus(df.schema, files)


def open_shards(spark: SparkSession, folder: str) -> ShardedCorpus:
    """Load a sharded corpus from the manifest that `reshard` wrote to `folder`."""
    manifest = json.loads(Folder(spark, folder).read(_MANIFEST))
    return ShardedCorpus(
        StructType.fromJson(manifest["schema"]),
        [ShardFile(*file) for file in manifest["files"]],
    )


def read_shards(spark: SparkSession, corpus: ShardedCorpus) -> DataFrame:
    """Read all rows, adding or replacing the columns `shard` and `slot` (a contiguous, zero-based index per shard)."""
    file_offsets = [
        {"path": file.path, "shard": shard, "first_slot": first_slot}
        for shard, files in corpus.by_shard().items()
        for file, first_slot in zip(
            files, accumulate((file.rows for file in files), initial=0)
        )
    ]
    df = _read_files(spark, corpus.schema, [file.path for file in corpus.files])
    joined = df.join(
        create_small_table(
            spark, file_offsets, "path string, shard int, first_slot bigint"
        ),
        "path",
    )
    row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", expr("first_slot + position"))
    )
    return joined.select(row.alias("row")).select("row.*")


def reshard(
    spark: SparkSession,
    corpus: ShardedCorpus,
    weights: Sequence[float],
    output_dir: str,
    get_zone: Callable[[int], Hashable] | None = None,
) -> ShardedCorpus:
    """Create one shard per weight in `output_dir`, sized in proportion to the weights to within about one row.

    `get_zone` maps a shard id to its rack or region, for when cross-zone transfers cost more. The manifest is written
    last, so an interrupted run is safe to retry. An empty corpus produces shards with no files.
    """
    sizes = corpus.sizes()
    transfers = plan_transfers(
        sizes, allocate_capacities(sum(sizes), weights), get_zone
    )
    splits = list(_find_split_points(corpus, transfers))
    row_ranges = list(
        _build_row_ranges(
            corpus,
            transfers,
            zip(splits, _find_split_rows(spark, corpus.schema, splits)),
        )
    )

    affected_paths = {
        row_range.path for row_range in row_ranges if row_range.old != row_range.new
    }
    unchanged = [file for file in corpus.files if file.path not in affected_paths]
    rewritten = _rewrite_row_ranges(
        spark,
        corpus.schema,
        [row_range for row_range in row_ranges if row_range.path in affected_paths],
        output_dir,
    )
    files = sorted(unchanged + rewritten, key=lambda file: file.shard)
    Folder(spark, output_dir).create(
        _MANIFEST, json.dumps({"schema": corpus.schema.jsonValue(), "files": files})
    )
    return ShardedCorpus(corpus.schema, files)


def _with_file_metadata(df: DataFrame) -> DataFrame:
    """Wrap each row of a file scan in a struct, alongside its file path, row index and size."""
    metadata = df.metadataColumn("_metadata")
    with_metadata = df.select(
        metadata["file_path"], metadata["row_index"], row_size(), struct("*")
    )
    return with_metadata.toDF("path", "position", "size", "row")


def _read_files(
    spark: SparkSession, schema: StructType, uris: Sequence[str]
) -> DataFrame:
    if not uris:
        result_schema = StructType.fromDDL(
            "path string, position bigint, size bigint"
        ).add("row", schema)
        return create_small_table(spark, [], result_schema)
    return _with_file_metadata(
        spark.read.schema(schema).parquet(
            *(escape_glob_path(unquote(uri)) for uri in uris)
        )
    )


def _collect_file_stats(df: DataFrame) -> list[tuple[str, int, int]]:
    return sorted(
        summarize(
            _with_file_metadata(df), ["path"], count="count(*)", size="sum(size)"
        ).collect()
    )


def _find_split_points(
    corpus: ShardedCorpus, transfers: Sequence[Transfer]
) -> Iterator[_SplitPoint]:
    """Yield the file and byte offset of each boundary between consecutive transfers from the same source shard."""
    files = corpus.by_shard()
    for source_shard, shard_transfers in groupby(
        transfers, lambda transfer: transfer.old
    ):
        file_starts = list(
            accumulate((file.size for file in files[source_shard]), initial=0)
        )
        offset = 0
        for before, after in pairwise(shard_transfers):
            offset += before.size
            file_index = bisect_right(file_starts, offset) - 1
            yield _SplitPoint(
                files[source_shard][file_index].path,
                offset - file_starts[file_index],
                before.new,
                after.new,
            )


def _find_split_rows(
    spark: SparkSession, schema: StructType, splits: Sequence[_SplitPoint]
) -> Iterator[int]:
    """Yield the first row index after each split. A row spanning a split goes to the side that best balances shards."""
    if not splits:
        return
    row_sizes = _read_files(
        spark, schema, sorted({split.path for split in splits})
    ).drop("row")
    row_sizes = materialize_as_parquet(
        row_sizes.withColumn("stretch", expr(f"position DIV {_ROWS_PER_CHUNK}")),
        "row-sizes",
    )
    split_records = [
        {"cut": index, **split._asdict()} for index, split in enumerate(splits)
    ]
    splits_df = create_small_table(
        spark, split_records, "cut int, path string, offset bigint"
    )

    def locate_splits(intervals: DataFrame, order_column: str) -> DataFrame:
        """Select the chunk or row containing each split offset, and make the offset relative to its start."""
        relative_offset = expr(
            f"offset + size - sum(size) OVER (PARTITION BY cut ORDER BY {order_column})"
        )
        return intervals.withColumn("offset", relative_offset).filter(
            "offset >= 0 AND offset < size"
        )

    chunks = summarize(row_sizes, ["path", "stretch"], size="sum(size)").join(
        splits_df, "path"
    )
    candidate_rows = row_sizes.join(
        locate_splits(chunks, "stretch").drop("size"), ["path", "stretch"]
    )
    boundary_rows = sorted(
        locate_splits(candidate_rows, "position")
        .select("cut", "position", "offset", "size")
        .collect()
    )

    excess_bytes: Counter[int] = Counter()
    for split, (_, position, offset, size) in zip(splits, boundary_rows, strict=True):
        ideal_shift = (excess_bytes[split.after] - excess_bytes[split.before]) / 2
        shift = min(
            -offset, size - offset, key=lambda candidate: abs(candidate - ideal_shift)
        )
        excess_bytes[split.before] += shift
        excess_bytes[split.after] -= shift
        yield position + (shift > 0)


def _build_row_ranges(
    corpus: ShardedCorpus,
    transfers: Sequence[Transfer],
    splits: Iterable[tuple[_SplitPoint, int]],
) -> Iterator[_RowRange]:
    """Yield row ranges covering every file, given each split point and its row index."""
    splits_by_path = defaultdict(list)
    for split, row_index in splits:
        splits_by_path[split.path].append((row_index, split.after))
    destination_by_shard = {
        transfer.old: transfer.new for transfer in reversed(transfers)
    }
    for file in corpus.files:
        start = 0
        for end, next_destination in [*splits_by_path[file.path], (file.rows, None)]:
            if end > start:
                yield _RowRange(
                    file.path,
                    start,
                    end - 1,
                    file.shard,
                    destination_by_shard[file.shard],
                )
                start = end
            if next_destination is not None:
                destination_by_shard[file.shard] = next_destination


def _rewrite_row_ranges(
    spark: SparkSession,
    schema: StructType,
    row_ranges: Sequence[_RowRange],
    output_dir: str,
) -> list[ShardFile]:
    if not row_ranges:
        return []
    df = _read_files(
        spark, schema, sorted({row_range.path for row_range in row_ranges})
    )
    ranges_df = create_small_table(
        spark,
        list(map(_RowRange._asdict, row_ranges)),
        "path string, first bigint, last bigint, new int",
    )
    assigned_rows = df.join(ranges_df, "path").filter("position BETWEEN first AND last")

    partition_column = "shard"
    while partition_column in map(str.lower, schema.names):
        partition_column = f"new_{partition_column}"
    data_dir = f"{output_dir}/files-{uuid.uuid4().hex}"
    sorted_rows = assigned_rows.sortWithinPartitions("new", "path", "position").select(
        "row.*", col("new").alias(partition_column)
    )
    sorted_rows.write.partitionBy(partition_column).parquet(data_dir)
    written_files = _collect_file_stats(
        spark.read.schema(sorted_rows.schema).parquet(escape_glob_path(data_dir))
    )
    return [
        ShardFile(
            int(file.path.rpartition(f"/{partition_column}=")[2].partition("/")[0]),
            *file,
        )
        for file in written_files
    ]
