"""Join keys for matching ERP codes, ignoring case, accents and trailing spaces.

Codes are normalized to plain strings instead of using a collation, so that joins and aggregations on them keep
Spark's binary comparisons and hash aggregation.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, substring_index

_LATIN_AND_GREEK = [
    chr(code_point) for code_point in (*range(0x00C0, 0x03D0), *range(0x1E00, 0x1F00))
]
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in _LATIN_AND_GREEK
    if letter.isupper() and not unicodedata.is_normalized("NFD", letter)
}
_COMBINING_ACCENTS = sorted(
    {
        mark
        for letter in _BASE_LETTERS
        for mark in unicodedata.normalize("NFD", letter)[1:]
    }
)

# `translate` drops characters that have no replacement, which removes the combining accents.
_ACCENTED = "".join([*_BASE_LETTERS, *_COMBINING_ACCENTS])
_UNACCENTED = "".join(_BASE_LETTERS.values())

# Normalized codes contain no lowercase letters, so one is an unambiguous separator for composite keys.
_SEPARATOR = "x"


def folded_sql(column: str) -> str:
    """Build SQL to uppercase a code and strip accents and trailing spaces. ASCII input skips the slow `translate`."""
    uppercased = f"upper(rtrim({column}))"
    is_ascii = f"length({column}) = octet_length({column})"
    return f"if({is_ascii}, {uppercased}, translate({uppercased}, '{_ACCENTED}', '{_UNACCENTED}'))"


def build_join_key(*columns: str) -> Column:
    """Build a string key that is equal for two rows exactly when all their codes match; null if any code is null."""
    return expr(f" || '{_SEPARATOR}' || ".join(map(folded_sql, columns)))


def build_non_null_join_key(*columns: str) -> Column:
    """Build a non-nullable equivalent of `build_join_key` for rows that satisfy `all_not_null`."""
    return expr(f"concat_ws('{_SEPARATOR}', {', '.join(map(folded_sql, columns))})")


def join_key_prefix(key: str, count: int) -> Column:
    """Return the first `count` components of a composite key from `build_join_key`."""
    return substring_index(key, _SEPARATOR, count)


def all_not_null(*columns: str) -> Column:
    """True when none of the columns is null."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def is_not_blank(column: str) -> Column:
    """True for a code that is neither null, empty nor all spaces."""
    return expr(f"{column} IS NOT NULL AND rtrim({column}) != ''")


def with_join_key(df: DataFrame, key_name: str, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns` and add the normalized join key as column `key_name`.

    The null filter is pushed down to the file scan. The key is non-nullable, so inner joins do not normalize
    every code a second time for their null check.
    """
    return df.filter(all_not_null(*columns)).withColumn(
        key_name, build_non_null_join_key(*columns)
    )
