"""Column expressions for cleaning email addresses and rendering HTML cells."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    concat,
    expr,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_SURROUNDING_WHITE_SPACE = r"(?U)\A\s+|(?<!\s)\s++\z"

# HTML entities in replacement order (ampersand first, to avoid double escaping), and the placeholder for null cells.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}
_NULL_CELL = "—"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs, newlines and non-breaking spaces."""
    return regexp_replace(text, _SURROUNDING_WHITE_SPACE, "")


def normalise_address(column: str) -> Column:
    """Normalize an email address for comparison by lowercasing it and trimming trailing spaces."""
    return expr(f"lower(rtrim({column}))")


def split_addresses(text: Column | str) -> Column:
    """Split a comma-separated list without trimming its elements. Null yields an empty array."""
    return coalesce(split(text, ","), array())


def clean_addresses(addresses: Column | str) -> Column:
    """Strip each address in an array, drop blanks and deduplicate case-insensitively, keeping the first occurrence."""

    def append_if_new(acc: Column, address: Column) -> Column:
        is_new = (address != "") & ~array_contains(
            transform(acc, lower), lower(address)
        )
        return when(is_new, array_append(acc, address)).otherwise(acc)

    empty_array = expr("CAST(array() AS array<string>)")
    return coalesce(
        aggregate(transform(addresses, strip), empty_array, append_if_new), empty_array
    )


def html_cell(value: Column) -> Column:
    """Render a `<td>` element containing the escaped value, or a dash for null."""
    text = value.cast("string")
    for character, entity in _HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return concat(lit("<td>"), coalesce(text, lit(_NULL_CELL)), lit("</td>"))
