"""Data-quality checks for the maintenance tables: orphan rows, invalid rules and tasks that never get a reminder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from plantbook.functions.recurrence import RULE_KINDS, get_rule_interval
from plantbook.functions.text import strip
from plantbook.operators.integrity import failed_checks
from plantbook.operators.relational import (
    anti_join,
    lookup,
    named,
    skew_join,
    summarize,
    union_all,
)
from plantbook.sources.schemas import (
    EVENTS,
    MAINTENANCE,
    NOTIFICATION_LOG,
    RULES,
    TASKS,
)
from plantbook.sources.tables import Tables

# Maps each maintenance table to its foreign key columns and the parent tables they reference.
FOREIGN_KEYS = {
    TASKS: {"responsible_operator_id": "operators", "department_id": "departments"},
    RULES: {"task_id": TASKS},
    EVENTS: {"task_id": TASKS, "done_by_operator_id": "operators"},
    NOTIFICATION_LOG: {"task_id": TASKS},
}


def orphan_rows(tables: Tables) -> DataFrame:
    """Return one row per child row and non-null foreign key that has no match in the parent table."""

    def find_orphans(child: str, column: str, parent: str) -> DataFrame:
        references = (
            tables[child]
            .filter(f"{column} IS NOT NULL")
            .selectExpr("id AS row_id", f"{column} AS missing_id")
        )
        parent_ids = tables[parent].select(*MAINTENANCE[parent].key).toDF("missing_id")
        return anti_join(
            references, parent_ids, "missing_id", salt_from=references
        ).selectExpr(
            f"'{child}' AS child_table",
            f"'{column}' AS child_column",
            "row_id",
            "missing_id",
        )

    return union_all(
        find_orphans(child, *fk)
        for child, fks in FOREIGN_KEYS.items()
        for fk in fks.items()
    )


def invalid_rules(rules: DataFrame) -> DataFrame:
    """Return one row per rule and problem: invalid fields, an unusable interval, or a duplicate active rule."""
    rules = rules.withColumnRenamed("id", "rule_id").withColumn(
        "own", get_rule_interval()
    )
    is_known_kind = f"kind IN ({', '.join(map(repr, RULE_KINDS))})"
    has_unexpected_interval = " OR ".join(
        f"kind != '{name}' AND {kind.column} IS NOT NULL"
        for name, kind in RULE_KINDS.items()
    )
    problems = {
        "bad_kind": f"NOT {is_known_kind}",
        "bad_active": "active NOT IN (0, 1)",
        "missing_interval": f"{is_known_kind} AND own IS NULL",
        "non_positive_interval": "own <= 0",
        "stray_interval": f"{is_known_kind} AND ({has_unexpected_interval})",
    }
    checks = {
        condition: {"problem": repr(problem)} for problem, condition in problems.items()
    }
    malformed = failed_checks(rules, checks, keep=["rule_id", "task_id"])

    active_rules = rules.filter("active = 1 AND own IS NOT NULL")
    rule_key = ["task_id", "kind", "own"]
    first_ids = summarize(active_rules, rule_key, first_id="min(rule_id)")
    with_first_id = skew_join(active_rules, first_ids, rule_key, salt_from=active_rules)
    return malformed.unionByName(
        with_first_id.filter("rule_id > first_id").selectExpr(
            "rule_id", "task_id", "'repeated' AS problem"
        )
    )


def tasks_without_recipient(tables: Tables) -> DataFrame:
    """Return active tasks that can never trigger an owner reminder, each with its first missing prerequisite."""
    interval_counts = summarize(
        tables[RULES].filter("active = 1"),
        ["task_id"],
        intervals=count(get_rule_interval()),
    )
    owners = tables["operators"].select(
        *named(responsible_operator_id="id", is_known="true", address=strip("email"))
    )
    tasks = (
        tables[TASKS]
        .filter("active = 1")
        .withColumnRenamed("id", "task_id")
        .join(interval_counts, "task_id", "left")
    )
    problem = """CASE WHEN intervals IS NULL THEN 'no_active_rule'
                      WHEN intervals = 0 THEN 'no_interval'
                      WHEN responsible_operator_id IS NULL THEN 'no_owner'
                      WHEN is_known IS NULL THEN 'unknown_owner'
                      WHEN address IS NULL OR address = '' THEN 'no_address' END"""
    classified = lookup(tasks, owners, "responsible_operator_id").select(
        "task_id", "title", *named(problem=problem)
    )
    return classified.filter("problem IS NOT NULL")
