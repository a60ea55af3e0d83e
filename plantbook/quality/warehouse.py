"""Completeness checks that reconcile the warehouse against staging."""

from pyspark.sql import DataFrame

from plantbook.functions.codes import build_join_key
from plantbook.operators.relational import lookup, named, summarize, union_all
from plantbook.sources.schemas import DOCUMENT_KEY
from plantbook.sources.tables import Tables, create_small_table
from plantbook.warehouse import documents, views
from plantbook.warehouse.dimensions import CALENDAR, build_calendar
from plantbook.warehouse.facts import FACTS, REJECTED, Fact

STAGES = (
    "staging",
    "no_header",
    "matched",
    "fact",
    "outside_calendar",
    "by_customer",
    "by_group_class",
)


def fact_key_coverage(staging: Tables) -> DataFrame:
    """Count resolved, null-source and unresolved rows for each foreign key of the two fact tables.

    `dangling_rows` counts resolved keys missing from their dimension, which would indicate a bug in the build.
    """
    spark = staging["docrig"].sparkSession
    referenced = dict.fromkeys(dimension for fact in FACTS for dimension in fact.codes)
    dimensions = {
        dimension.name: dimension.build(staging) for dimension in referenced
    } | {CALENDAR: build_calendar(spark)}
    key_columns = {dimension.name: dimension.key for dimension in referenced} | {
        CALENDAR: "date_key"
    }
    dimension_keys = union_all(
        dimensions[name].selectExpr(
            f"'{name}' AS dimension", f"bigint({key}) AS key", "true AS is_defined"
        )
        for name, key in key_columns.items()
    )

    key_counts = lookup(
        union_all(_count_key_references(fact, staging, dimensions) for fact in FACTS),
        dimension_keys,
        ["dimension", "key"],
    )
    foreign_keys = [
        {"fact_name": fact.name, "key_column": key}
        for fact in FACTS
        for key, _, _ in _foreign_keys(fact)
    ]
    conditions = {
        "total_rows": "true",
        "resolved_rows": "key IS NOT NULL",
        "null_source_rows": "no_source",
        "unresolved_rows": "key IS NULL AND NOT no_source",
        "dangling_rows": "key IS NOT NULL AND is_defined IS NULL",
    }
    return summarize(
        union_all(
            [
                key_counts,
                create_small_table(
                    spark, foreign_keys, "fact_name string, key_column string"
                ),
            ]
        ),
        ["fact_name", "key_column"],
        **{
            name: f"coalesce(sum(uses) FILTER (WHERE {condition}), 0)"
            for name, condition in conditions.items()
        },
    )


def sales_reconciliation(staging: Tables) -> DataFrame:
    """Return the row count, quantity and euro amount at each stage from the staging lines to the two monthly views.

    Expect staging = no_header + matched, and fact = outside_calendar + either view. Join fan-out from duplicate
    headers makes fact exceed matched. Amounts require a header, so they are null for the first three stages.
    """
    document_totals = summarize(
        staging["docrig"],
        named(document=build_join_key(*DOCUMENT_KEY)),
        rows_count="count(*)",
        qty_total="sum(quantita)",
    )
    header_keys = summarize(
        documents.with_document_key(staging["doctes"]), ["document"], has_header="true"
    )
    staging_totals = document_totals.join(header_keys, "document", "left").selectExpr(
        "array('staging', if(has_header, 'matched', 'no_header')) AS stages",
        "rows_count",
        "qty_total",
    )
    by_calendar_match = summarize(
        documents.join_lines_with_headers(staging),
        named(outside="doc_date_key IS NULL"),
        **views.SALES_TOTALS,
    )
    fact_totals = by_calendar_match.selectExpr(
        "if(outside, array('fact', 'outside_calendar'), array('fact')) AS stages", "*"
    )
    monthly_views = {
        "by_customer": views.sales_by_month_customer,
        "by_group_class": views.sales_by_month_group_class,
    }
    view_totals = [
        view(staging).selectExpr(f"array('{stage}') AS stages", *views.SALES_TOTALS)
        for stage, view in monthly_views.items()
    ]
    all_stages = create_small_table(
        staging_totals.sparkSession, [{"stages": STAGES}], "stages array<string>"
    )
    subtotals = union_all(
        [staging_totals, fact_totals, *view_totals, all_stages]
    ).selectExpr("explode(stages) AS stage", "*")
    return summarize(
        subtotals,
        ["stage"],
        rows_count="coalesce(sum(rows_count), 0)",
        qty_total="sum(qty_total)",
        amount_eur="sum(amount_eur)",
    )


def _foreign_keys(fact: Fact) -> list[tuple[str, str, str]]:
    """Return (key column, dimension name, staging source column) for each foreign key of a fact table."""
    date_keys = [(key, CALENDAR, source) for key, source in fact.dates.items()]
    return date_keys + [
        (dimension.key, dimension.name, source)
        for dimension, source in fact.codes.items()
    ]


def _count_key_references(fact: Fact, staging: Tables, dimensions: Tables) -> DataFrame:
    keys = _foreign_keys(fact)
    stack_args = ", ".join(
        f"'{key}', '{dimension}', bigint({key}), {source} IS NULL"
        for key, dimension, source in keys
    )
    valid_rows = fact.resolve(staging, dimensions).filter(f"NOT {REJECTED}")
    references = valid_rows.selectExpr(
        f"'{fact.name}' AS fact_name",
        f"stack({len(keys)}, {stack_args}) AS (key_column, dimension, key, no_source)",
    )
    return summarize(references, references.columns, uses="count(*)")
