"""Nightly full refresh of the star schema."""

from functools import partial

from pyspark.sql import DataFrame

from plantbook.operators.concurrency import run_concurrently
from plantbook.quality.staging import key_violations
from plantbook.sources.store import TableStore
from plantbook.sources.tables import Tables, create_small_table
from plantbook.warehouse.publishing import (
    OBJECTS,
    QUARANTINE_TABLES,
    rebuild,
    register_warehouse,
)

_REPORT_COLUMNS = "object_name string, row_count bigint, rejected_rows bigint"


def refresh_warehouse(
    staging: Tables, store: TableStore, dry_run: bool = False
) -> DataFrame:
    """Rebuild and publish the nine dimensions, two facts and three views, quarantining rows with invalid keys.

    Errors propagate and leave the previous warehouse in place. Returns each object's `row_count`, read back
    from storage, and its `rejected_rows`. A dry run writes nothing and lists the objects with null counts.
    """
    if dry_run:
        return create_small_table(
            store.spark, [{"object_name": name} for name in OBJECTS], _REPORT_COLUMNS
        )
    rebuild(staging, store)
    published = register_warehouse(store)

    def count_rows(name: str) -> dict:
        rejected_count = (
            store[QUARANTINE_TABLES[name]].count() if name in QUARANTINE_TABLES else 0
        )
        return {
            "object_name": name,
            "row_count": published[name].count(),
            "rejected_rows": rejected_count,
        }

    # Submit in reverse order so the views, which are listed last and take longest, start first.
    counts = run_concurrently(
        store.spark, {name: partial(count_rows, name) for name in reversed(OBJECTS)}
    )
    return create_small_table(
        store.spark, [counts[name] for name in OBJECTS], _REPORT_COLUMNS
    )


def refresh_if_clean(
    staging: Tables, store: TableStore, dry_run: bool = False
) -> DataFrame:
    """Rebuild the warehouse only if staging has no null or duplicate keys; otherwise keep the previous version.

    Always returns the violation counts per source table, with `published` indicating whether the rebuild ran.
    """
    violations = key_violations(staging)
    report_rows = [row.asDict() for row in violations.collect()]
    should_publish = not dry_run and not any(
        row["null_key_rows"] or row["repeated_key_rows"] for row in report_rows
    )
    if should_publish:
        rebuild(staging, store)
        register_warehouse(store)
    return create_small_table(store.spark, report_rows, violations.schema).selectExpr(
        "*", f"{should_publish} AS published"
    )
