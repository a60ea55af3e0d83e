"""Write warehouse tables to a store and register them for SQL access."""

from collections import ChainMap
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from plantbook.functions.dates import date_from_key_sql
from plantbook.operators.concurrency import run_concurrently
from plantbook.sources.schemas import MASTERS, TRANSACTIONS
from plantbook.sources.store import Publication, TableStore
from plantbook.sources.tables import Tables, publish_view
from plantbook.warehouse.dimensions import (
    CALENDAR,
    DIMENSIONS,
    MASTER_DIMENSIONS,
    Dimension,
    build_calendar,
)
from plantbook.warehouse.documents import JOINED_LINES
from plantbook.warehouse.facts import (
    DOCUMENT_LINES,
    FACTS,
    PERIOD,
    REJECTED,
    STOCK_MOVEMENTS,
    Fact,
)
from plantbook.warehouse.views import VIEWS, build_warehouse_view

TABLES = (CALENDAR, *(table.name for table in (*DIMENSIONS, *FACTS)))
OBJECTS = (*TABLES, *VIEWS)

# Maps each table to the quarantine table that holds its rejected staging rows and their rejection reasons.
QUARANTINE_TABLES = {
    **{
        dimension.name: f"rejected_{dimension.source}"
        for dimension in MASTER_DIMENSIONS
    },
    DOCUMENT_LINES.name: "rejected_docrig",
}


def rebuild(
    staging: Tables, store: TableStore, table_names: Collection[str] = TABLES
) -> None:
    """Rebuild the given tables and their quarantine tables atomically: on error, none are replaced.

    To preserve referential integrity, a fact is rebuilt together with its dimensions, using the dimensions as
    written, and a stored fact is rebuilt whenever one of its dimensions is.
    """
    dimensions, facts = _resolve_build_scope(table_names, stored=store)
    with store.publish() as publication:

        def build_dimension(dimension: Dimension) -> DataFrame:
            return write_dimension(
                publication, dimension, dimension.build(staging), staging
            )

        build_tasks = {
            dimension.name: partial(build_dimension, dimension)
            for dimension in dimensions
        }
        if CALENDAR in table_names:
            build_tasks[CALENDAR] = partial(
                publication.replace, CALENDAR, build_calendar(store.spark)
            )
        written_dimensions = run_concurrently(store.spark, build_tasks)

        def build_fact(fact: Fact) -> None:
            write_fact(
                publication,
                fact,
                fact.laid_out(fact.rows(staging, ChainMap(written_dimensions, store))),
            )

        run_concurrently(
            store.spark, {fact: partial(build_fact, fact) for fact in facts}
        )


def write_dimension(
    publication: Publication,
    dimension: Dimension,
    dimension_df: DataFrame,
    staging: Tables,
) -> DataFrame:
    """Overwrite a dimension built from `staging` and its quarantine table, and return the stored dimension."""
    stored_df = publication.replace(dimension.name, dimension_df)
    if dimension.name in QUARANTINE_TABLES:
        publication.replace(
            QUARANTINE_TABLES[dimension.name], dimension.rejects(staging, stored_df)
        )
    return stored_df


def write_fact(
    publication: Publication,
    fact: Fact,
    fact_df: DataFrame,
    keep_periods: Collection[int | None] = (),
) -> None:
    """Overwrite a fact, except for `keep_periods`, and its quarantine table with the output of `Fact.laid_out`."""
    rejected_df = publication.replace_sifted(
        fact.name, fact_df, REJECTED, [PERIOD], keep_periods
    )
    if fact is DOCUMENT_LINES:
        orphan_lines_df = rejected_df.selectExpr(
            *TRANSACTIONS["docrig"].types, "'no_header' AS reason"
        )
        publication.replace(QUARANTINE_TABLES[fact.name], orphan_lines_df)


def register_warehouse(store: Tables) -> Tables:
    """Register every published table, and every view whose source tables exist, for SQL access in the session."""
    objects = {name: store[name] for name in TABLES if name in store}
    for view_name, dimensions in VIEWS.items():
        if all(table.name in objects for table in (DOCUMENT_LINES, *dimensions)):
            objects[view_name] = build_warehouse_view(objects, view_name)
    return {name: publish_view(df, name) for name, df in objects.items()}


def get_report_tables(warehouse: Tables) -> Tables:
    """Expose the published warehouse as a source for the sales and stock reports, with the same results as staging.

    Lines are already joined to their headers in the fact table, so reports skip their largest join. Reports
    limited to a date range read only the matching month partitions.
    """
    masters = {
        master.source: warehouse[master.name]
        .drop(master.key)
        .toDF(*MASTERS[master.source].types)
        for master in MASTER_DIMENSIONS
    }
    lines_df, movements_df = (
        warehouse[fact.name].selectExpr(
            *fact.identity,
            *(
                f"{date_from_key_sql(key)} AS {date_column}"
                for key, date_column in fact.dates.items()
            ),
            *fact.copied,
            PERIOD,
        )
        for fact in (DOCUMENT_LINES, STOCK_MOVEMENTS)
    )
    return {
        **masters,
        JOINED_LINES: lines_df,
        "magmov": movements_df.withColumnRenamed("mov_id", "id"),
    }


def _resolve_build_scope(
    table_names: Collection[str], stored: Tables
) -> tuple[list[Dimension], list[Fact]]:
    """Return the dimensions and facts that must be built to replace `table_names`."""
    if unknown_tables := set(table_names) - set(TABLES):
        raise ValueError(f"not warehouse tables: {sorted(unknown_tables)}")
    required_dimensions = {
        dimension
        for fact in FACTS
        if fact.name in table_names
        for dimension in fact.codes
    }
    dimensions = [
        dimension
        for dimension in DIMENSIONS
        if dimension.name in table_names or dimension in required_dimensions
    ]
    stale_facts = [
        fact
        for fact in FACTS
        if fact.name in stored and set(fact.codes) & set(dimensions)
    ]
    return dimensions, [
        fact for fact in FACTS if fact.name in table_names or fact in stale_facts
    ]
