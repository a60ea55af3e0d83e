"""Materialize intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from plantbook.operators.hot_keys import shuffle_partitions

_ROWS_PER_FILE = 50_000


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="plantbook-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint folder."""
    return f"{shared_folder(spark)}/plantbook/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute `df` and truncate its lineage with a reliable checkpoint."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(
    df: DataFrame, prefix: str, about: int | None = None
) -> DataFrame:
    """Materialize `df` as Parquet, giving downstream steps accurate size statistics and column pruning.

    `about` is an estimated row count, used to write a small table as a few files instead of one per shuffle partition.
    """
    folder = scratch_folder(df.sparkSession, prefix)
    if about is not None and (
        num_files := about // _ROWS_PER_FILE + 1
    ) < shuffle_partitions(df.sparkSession):
        df = df.repartition(num_files)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
