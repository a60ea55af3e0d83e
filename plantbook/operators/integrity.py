"""Data integrity checks that emulate database constraints. Each returns the violations it finds."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, inline, struct, when

from plantbook.functions.codes import all_not_null, build_join_key
from plantbook.operators.relational import named, summarize


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count` and their number of distinct rows, `version_count`.

    String key columns are compared as normalised codes and reported as their minimum original value. Keys
    containing a null are excluded.
    """
    dtypes = dict(df.dtypes)
    normalized_keys = {
        f"_{column}": (
            build_join_key(column) if dtypes[column] == "string" else col(column)
        )
        for column in key_cols
    }
    versions = summarize(
        df.filter(all_not_null(*key_cols)), df.columns, _copies="count(*)"
    )
    key_counts = summarize(
        versions,
        named(**normalized_keys),
        **{column: f"min({column})" for column in key_cols},
        row_count="sum(_copies)",
        version_count="count(*)",
    )
    return key_counts.filter("row_count > 1").drop(*normalized_keys)


def failed_checks(
    df: DataFrame, checks: Mapping[str, Mapping[str, str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Evaluate all checks in a single pass and return one row per input row and failed check.

    `checks` maps each SQL failure condition to the columns that describe the violation, as names and SQL
    expressions. The result has the `keep` columns followed by those columns.
    """
    failure_conditions = [expr(condition) for condition in checks]
    violations = [
        when(failed, struct(*named(**details)))
        for failed, details in zip(failure_conditions, checks.values())
    ]
    return df.filter(reduce(or_, failure_conditions)).select(
        *keep, inline(array_compact(array(*violations)))
    )
