"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plantbook.sources.tables import create_small_table

_SYLLABLES = "ka lo mi tra ven sol dé rus pa nit or bel fu gan ste wi".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block bucket checksum component_id count digest draw fingerprint id ids kept label mask original path position "
    "predicted rank row score sentences shard size slot source spans vector"
).split()


def prose(seed: int, words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", "."]) for word in random_words
    )


def table(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    df = create_small_table(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    ).repartition(3)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in column_names}
    )


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id bigint, text string", rows)


def pages(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return table(spark, "page_id bigint, url string, html string", rows)
