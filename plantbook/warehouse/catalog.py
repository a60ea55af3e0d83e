"""Register the published warehouse as permanent catalog views, for SQL clients that cannot run Python.

A catalog stores views as SQL text, so the three reporting views are generated here from the column lists in
`views`. Each view references the folders of a single store version, so it never mixes data from two rebuilds.
"""

from collections.abc import Mapping

from plantbook.functions.codes import folded_sql
from plantbook.sources.store import TableStore
from plantbook.warehouse import views
from plantbook.warehouse.dimensions import ARTICLE, ARTICLE_LEVELS, Dimension
from plantbook.warehouse.documents import LINE_MEASURES
from plantbook.warehouse.facts import DOCUMENT_LINES, PERIOD
from plantbook.warehouse.publishing import TABLES


def publish_in_catalog(store: TableStore, database: str) -> None:
    """Create or replace views in `database` for the eleven tables and three reporting views. Call after every rebuild.

    Views are replaced one at a time. If this fails partway, each view is still internally consistent, but a query that
    joins two of them may mix data from different rebuilds until this is called again.
    """
    relations = {name: f"({store.as_sql(name)})" for name in TABLES}
    definitions = relations | {
        name: _monthly_sql(relations, name) for name in views.MONTHLY_LABELS
    }
    definitions[views.LINE_DETAIL_VIEW] = _detail_sql(store, relations)
    store.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, definition in definitions.items():
        store.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {definition}")


def _select_list(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{expression} AS {name}" for name, expression in columns.items())


def _min_select_list(columns: Mapping[str, str]) -> str:
    return _select_list({name: f"min({column})" for name, column in columns.items()})


def _lookup_sql(
    relations: Mapping[str, str],
    dimension: Dimension,
    salt_counts: Mapping[int, int] | None = None,
) -> str:
    """Build the JOIN clauses that add a dimension's attributes, including group and class attributes for articles.

    Grouping by the already unique key lets Spark eliminate a join whose columns a query does not use. If given,
    `salt_counts` maps the hash of each hot key to its number of salt buckets.
    """

    def build_subquery(table: Dimension, key: str, columns: Mapping[str, str]) -> str:
        return f"(SELECT {key} AS {table.key}, {_min_select_list(columns)} FROM {relations[table.name]} GROUP BY 1)"

    key = dimension.key
    attributes = views.DIMENSION_ATTRIBUTES[dimension]
    joins = [f"LEFT JOIN {build_subquery(dimension, key, attributes)} USING ({key})"]
    if salt_counts:
        values_sql = ", ".join(
            f"({key_hash}L, {salt_count})"
            for key_hash, salt_count in salt_counts.items()
        )
        hot_key_join = f"LEFT JOIN (VALUES {values_sql}) hot_{key}(hash, shares) ON hot_{key}.hash = xxhash64({key})"
        salt_count = f"coalesce(hot_{key}.shares, 1)"
        replicated_sql = f"SELECT *, explode(sequence(0L, {salt_count} - 1)) AS salt FROM {relations[dimension.name]} {hot_key_join}"
        salted_sql = f"(SELECT {key} AS member, salt, {_min_select_list(attributes)} FROM ({replicated_sql}) GROUP BY 1, 2) of_{key}"
        join_condition = f"of_{key}.member = {key} AND of_{key}.salt = pmod(xxhash64(fact_id), {salt_count})"
        joins = [hot_key_join, f"LEFT JOIN {salted_sql} ON {join_condition}"]
    if dimension is ARTICLE:
        for level, code, prefix in ARTICLE_LEVELS:
            labels = {f"{prefix}_code": "codice", f"{prefix}_descr": "descrizion"}
            joins.append(
                f"LEFT JOIN {build_subquery(level, folded_sql('codice'), labels)} ON {level.key} = {folded_sql(code)}"
            )
    return " ".join(joins)


def _monthly_sql(relations: Mapping[str, str], view_name: str) -> str:
    dimension = views.VIEWS[view_name][0]
    totals = _select_list(views.SALES_TOTALS)
    labels = ", ".join(views.MONTHLY_LABELS[view_name])
    return f"""
        WITH measures AS (SELECT *, {_select_list(LINE_MEASURES)} FROM {relations[DOCUMENT_LINES.name]}),
        per_key AS (SELECT {PERIOD}, {dimension.key}, {totals} FROM measures WHERE {PERIOD} IS NOT NULL GROUP BY ALL)
        SELECT {_select_list(views.MONTH_COLUMNS)}, {labels}, {totals}
        FROM per_key {_lookup_sql(relations, dimension)}
        GROUP BY {PERIOD}, {labels}"""


def _detail_sql(store: TableStore, relations: Mapping[str, str]) -> str:
    hot_keys = views.get_fact_hot_keys(store)
    skewed_dimensions = [
        dimension
        for dimension in views.DIMENSION_ATTRIBUTES
        if hot_keys.strain(store[dimension.name], [dimension.key])
    ]
    salt_counts = {
        dimension: hot_keys.shares([dimension.key]) for dimension in skewed_dimensions
    }
    joins_sql = " ".join(
        _lookup_sql(relations, dimension, salt_counts.get(dimension))
        for dimension in views.DIMENSION_ATTRIBUTES
    )
    return f"SELECT {_select_list(views.DETAIL_COLUMNS)} FROM {relations[DOCUMENT_LINES.name]} {joins_sql}"
