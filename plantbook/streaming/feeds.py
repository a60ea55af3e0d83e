"""Streaming sources and deduplication of redelivered rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr

from plantbook.operators.relational import summarize
from plantbook.sources.schemas import SCHEMAS


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read the Parquet files arriving in `folder` as a stream, using the source table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table].ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def row_digest(df: DataFrame) -> Column:
    """Return the SHA-256 hash of all columns, including nulls, as a 32-byte row identifier for streaming state."""
    values_sql = ", ".join(f"string({column})" for column in df.columns)
    return expr(f"unhex(sha2(to_json(array({values_sql})), 256))")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives. Requires the update output mode.

    `dropDuplicates` would shuffle every duplicate of a row to the same task. This aggregation combines duplicates
    before the shuffle instead: a row is new if it has appeared in only one batch, identified by its timestamp.
    """
    timestamped_df = stream.withColumn("_batch", current_timestamp())
    return (
        summarize(timestamped_df, stream.columns, _is_new="min(_batch) = max(_batch)")
        .filter("_is_new")
        .drop("_is_new")
    )
