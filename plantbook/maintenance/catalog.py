"""Load a catalog of tasks and rules. Loads insert only missing rows, so they are idempotent."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, upper

from plantbook.functions.codes import with_join_key
from plantbook.functions.recurrence import RULE_KINDS, get_rule_interval
from plantbook.maintenance.records import conform_to_table, with_new_ids
from plantbook.operators.relational import (
    anti_join,
    lookup,
    named,
    skew_join,
    summarize,
)
from plantbook.sources.schemas import RULES, TASKS
from plantbook.sources.scratch import materialize
from plantbook.sources.store import TableStore
from plantbook.sources.tables import Tables

_TASK_DETAIL_COLUMNS = (
    "title",
    "notes_oper",
    "estimated_minutes",
    "area_label",
    "responsible_operator_id",
)


@dataclass(frozen=True)
class Catalog:
    """Tasks and rules to load, in the stored tables' schemas, plus the departments used to resolve area labels.

    Catalog ids only link rules to tasks. A task's natural key is its title, ignoring case, accents and trailing spaces.
    """

    tasks: DataFrame
    rules: DataFrame
    departments: DataFrame


def load_catalog(store: TableStore, catalog: Catalog, as_of: datetime) -> DataFrame:
    """Insert new titles as active tasks, and insert any active catalog rules missing from the store.

    Tasks are deduplicated by title in both the store and the catalog, using the lowest id. Existing rows are never
    updated. Returns one row per title with `task_added`, `stored_task_id`, `department_id` and `rules_added`.
    """
    targets = materialize(_resolve_target_tasks(store, catalog))
    with store.publish() as publication:
        publication.append(
            TASKS,
            conform_to_table(targets.filter("stored_task_id IS NULL"), TASKS, as_of),
        )
        added = publication.append(
            RULES,
            conform_to_table(_missing_rules(store, catalog, targets), RULES, as_of),
        )
    rule_counts = summarize(added, named(id="task_id"), rules="count(*)")
    return targets.join(rule_counts, "id", "left").selectExpr(
        "title",
        "stored_task_id IS NULL AS task_added",
        "stored_task_id",
        "department_id",
        "coalesce(rules, 0) AS rules_added",
    )


def with_stored_ids(df: DataFrame, catalog: Catalog, tables: Tables) -> DataFrame:
    """Replace each `task_id` from a loaded catalog with the id of the stored task that has the same title."""
    titles = with_join_key(catalog.tasks, "title_key", "title").selectExpr(
        "id AS task_id", "title_key"
    )
    stored_ids = summarize(
        with_join_key(tables[TASKS], "title_key", "title"),
        ["title_key"],
        task_id="min(id)",
    )
    return skew_join(
        skew_join(df, titles, "task_id").drop("task_id"), stored_ids, "title_key"
    ).drop("title_key")


def with_department(tasks: DataFrame, departments: DataFrame) -> DataFrame:
    """Add the lowest `department_id` whose name matches the area label case-insensitively, or null if none does."""
    ids = summarize(
        departments,
        named(_area="upper(department_name)"),
        department_id="min(department_id)",
    )
    return lookup(tasks.withColumn("_area", upper("area_label")), ids, "_area").drop(
        "_area"
    )


def _resolve_target_tasks(store: TableStore, catalog: Catalog) -> DataFrame:
    """Return the target task for each incoming title, reusing the stored `id` or assigning a new one."""

    def deduplicate_by_title(tasks: DataFrame, *columns: str) -> DataFrame:
        first_row = f"min(struct(id, {', '.join(columns)}))"
        return summarize(
            with_join_key(tasks, "title_key", "title"), ["title_key"], first=first_row
        ).select("title_key", "first.*")

    incoming = deduplicate_by_title(catalog.tasks, *_TASK_DETAIL_COLUMNS).drop("id")
    stored = deduplicate_by_title(store[TASKS], "department_id").toDF(
        "title_key", "stored_task_id", "kept_department"
    )
    titles = with_department(
        incoming.join(stored, "title_key", "left"), catalog.departments
    )
    return with_new_ids(titles, ["title_key"], store, TASKS).selectExpr(
        "title_key",
        "stored_task_id",
        "coalesce(stored_task_id, id) AS id",
        "if(stored_task_id IS NULL, department_id, kept_department) AS department_id",
        *_TASK_DETAIL_COLUMNS,
    )


def _missing_rules(
    store: TableStore, catalog: Catalog, targets: DataFrame
) -> DataFrame:
    rule_key = ["task_id", "kind", "every"]

    def get_active_rules(rules: DataFrame) -> DataFrame:
        return (
            rules.filter("active = 1")
            .withColumn("every", get_rule_interval())
            .select(*rule_key)
            .dropna()
            .distinct()
        )

    titles = with_join_key(catalog.tasks, "title_key", "title").selectExpr(
        "id AS task_id", "title_key"
    )
    rules_by_title = (
        skew_join(get_active_rules(catalog.rules), titles, "task_id")
        .drop("task_id")
        .distinct()
    )
    incoming = skew_join(
        rules_by_title, targets.selectExpr("title_key", "id AS task_id"), "title_key"
    )
    missing = with_new_ids(
        anti_join(incoming, get_active_rules(store[RULES]), rule_key),
        rule_key,
        store,
        RULES,
    )
    return missing.withColumns(
        {
            kind.column: expr(f"if(kind = '{name}', every, NULL)")
            for name, kind in RULE_KINDS.items()
        }
    )
