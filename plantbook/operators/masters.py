"""Split master data into valid, deduplicated rows and rejected rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from plantbook.functions.codes import build_join_key, with_join_key
from plantbook.operators.relational import skew_join, summarize


def deduplicate_master(
    master: DataFrame, natural_key: Sequence[str], key_name: str
) -> DataFrame:
    """Return one row for each natural key whose rows are all identical, with the normalised join key as `key_name`.

    A key's rows are identical if and only if their min equals their max. This needs only one partial aggregate,
    regardless of how many duplicates or versions the key has.
    """
    row_struct = f"struct({', '.join(master.columns)})"
    min_max = summarize(
        with_join_key(master, key_name, *natural_key),
        [key_name],
        low=f"min({row_struct})",
        high=f"max({row_struct})",
    )
    return min_max.filter("low = high").select(key_name, "low.*")


def rejected_rows(
    master: DataFrame, natural_key: Sequence[str], valid_keys: DataFrame | None = None
) -> DataFrame:
    """Return the rows `deduplicate_master` rejects, including duplicates, with a reason: null_key or conflicting_key.

    If the valid rows are already materialised, pass their join keys as `valid_keys` to avoid comparing rows again.
    """
    valid_keys = (
        deduplicate_master(master, natural_key, "_code").select("_code")
        if valid_keys is None
        else valid_keys.toDF("_code")
    )
    keyed = master.withColumn("_code", build_join_key(*natural_key))
    rejected = skew_join(keyed, valid_keys, "_code", "left_anti", salt_from=keyed)
    return rejected.selectExpr(
        *master.columns, "if(_code IS NULL, 'null_key', 'conflicting_key') AS reason"
    )
