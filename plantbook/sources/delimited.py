"""Read and write CSV exports of the source tables.

Files have a header row and LF or CRLF line endings. Values are quoted per RFC 4180, so they may contain delimiters,
quotes and line breaks; null is an empty field and the empty string is `""`. Numbers use a decimal point.
Multiline records make files unsplittable (one task per file), so export large tables as many files.
"""

import uuid
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from plantbook.operators.relational import union_all
from plantbook.sources.files import read_first_bytes, escape_glob_path
from plantbook.sources.schemas import SCHEMAS
from plantbook.sources.scratch import materialize_as_parquet
from plantbook.sources.store import TableStore
from plantbook.sources.tables import create_small_table

_MAX_HEADER_BYTES = 4_096


@dataclass(frozen=True)
class TextFormat:
    """Delimiter, date format and timestamp format of a CSV export."""

    delimiter: str = ";"
    date_pattern: str = "dd/MM/yyyy"
    time_pattern: str = "dd/MM/yyyy HH:mm:ss[.SSSSSS]"

    def options(self) -> dict[str, str | bool]:
        """Return the options shared by Spark's CSV reader and writer."""
        return {
            "header": True,
            "sep": self.delimiter,
            "escape": '"',
            "charToEscapeQuoteEscaping": '"',
            "lineSep": "\n",
            "dateFormat": self.date_pattern,
            "timestampNTZFormat": self.time_pattern,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


def write_export(
    df: DataFrame, folder: str, text_format: TextFormat = TextFormat()
) -> None:
    """Write `df` as CSV files to a new folder."""
    df.write.options(**text_format.options()).csv(folder)


def read_export(
    spark: SparkSession,
    paths: str | list[str],
    table: str,
    text_format: TextFormat,
    line_sep: str,
) -> DataFrame:
    """Read an export with the table's schema, adding `file` and `raw_text` (null unless the record is malformed)."""
    # Spark also reads `""` as null unless `nullValue` is set, so use a sentinel that cannot occur in any file.
    options = {
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "columnNameOfCorruptRecord": "raw_text",
    }
    options |= text_format.options() | {"lineSep": line_sep, "enforceSchema": False}
    df = (
        spark.read.schema(f"{SCHEMAS[table].ddl}, raw_text string")
        .options(**options)
        .csv(paths)
    )
    return df.selectExpr("*", "_metadata.file_path AS file")


def load_export(
    store: TableStore, folder: str, table: str, text_format: TextFormat = TextFormat()
) -> DataFrame:
    """Incrementally load an export's new files into the staging table and return the appended rows.

    Each file is loaded once, so files can be added to the folder later. A loaded file whose size has changed raises
    ValueError. Malformed records are quarantined in `unparsed_<table>` with their raw text and source file.
    """
    spark = store.spark
    load_log_table = f"loaded_files_of_{table}"
    files_df = spark.read.format("binaryFile").load(folder).select("path", "length")
    loaded_files_df = store.get(load_log_table, files_df.limit(0)).withColumnRenamed(
        "length", "loaded_length"
    )
    new_files = (
        files_df.join(loaded_files_df, "path", "left")
        .filter("NOT length <=> loaded_length")
        .collect()
    )
    if changed_paths := [
        file.path for file in new_files if file.loaded_length is not None
    ]:
        raise ValueError(f"loaded before with other contents: {changed_paths}")
    if not new_files:
        return create_small_table(spark, [], SCHEMAS[table].ddl)

    # Take the line separator from the header: Spark's auto-detection would also alter line breaks in quoted values.
    paths_by_sep = defaultdict(list)
    for file in new_files:
        is_crlf = (
            read_first_bytes(spark, file.path, _MAX_HEADER_BYTES)
            .partition(b"\n")[0]
            .endswith(b"\r")
        )
        paths_by_sep["\r\n" if is_crlf else "\n"].append(escape_glob_path(file.path))

    # Parse the CSV once and write both tables from Parquet, where the quarantine filter can skip clean row groups.
    parsed_dfs = (
        read_export(spark, paths, table, text_format, line_sep)
        for line_sep, paths in paths_by_sep.items()
    )
    records_df = materialize_as_parquet(union_all(parsed_dfs), "parsed")
    with store.publish() as publication:
        publication.append(
            load_log_table,
            create_small_table(spark, [f.asDict() for f in new_files], files_df.schema),
        )
        publication.append(
            f"unparsed_{table}", records_df.filter("raw_text IS NOT NULL")
        )
        return publication.append(
            table, records_df.filter("raw_text IS NULL").drop("raw_text", "file")
        )
