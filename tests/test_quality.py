"""Tests for the data quality reports against hand-computed results. All email addresses are fictitious."""

from plantbook.quality import queries
from plantbook.sources.schemas import EVENTS, RULES, TASKS
from tests.support import codes, documents, make_completion, make_rule, values


def make_invalid_documents() -> dict:
    """Build tables with a duplicate header, a header outside the calendar, a header with no lines and an orphan line."""
    line = {"quantita": 1, "prezzotot": 10}
    tables = documents(
        ("FA", "2025-03-04", {"eurocambio": 2}, [line | {"codicearti": "a"}]),
        ("FA", "2036-01-01", {}, [line | {"codicearti": "?"}, line]),
        ("OC", "2025-03-04", {}, []),
        ("DD", "2025-03-04", {}, [line]),
    )
    return tables | {
        "doctes": [tables["doctes"][0], *tables["doctes"][:3]],
        "magart": codes("A"),
    }


def test_duplicate_keys_distinguishes_exact_duplicates_from_spelling_variants(on):
    duplicates_df = on(
        queries.duplicate_keys, maggrp=codes("A", "A", "è", "E ", "once", None, None)
    )
    assert values(
        duplicates_df, "source_table", "key_1", "key_2", "row_count", "version_count"
    ) == [
        ("maggrp", "A", None, 2, 1),
        ("maggrp", "E ", None, 2, 2),
    ]


def test_rejected_rows_are_listed_once_with_duplicate_counts(on):
    rejected_df = on(
        queries.rejected_master_rows, magcls=codes("A", "A", "b", "B", "B", None)
    )
    assert values(rejected_df, "natural_key[0]", "reason", "copies") == [
        ("B", "conflicting_key", 2),
        ("b", "conflicting_key", 1),
        (None, "null_key", 1),
    ]


def test_orphan_check_allows_blank_foreign_keys_and_conflicting_parent_rows(on):
    magmov = [{"magazzino": code} for code in ("m", "x", "X ", "", " ", None)]
    orphans_df = on(queries.staging_orphans, magmov=magmov, magana=codes("M", "m"))
    assert values(orphans_df) == [("magmov", "magazzino", "X ", 2)]


def test_unmatched_documents_reports_missing_or_duplicate_headers_and_missing_lines(on):
    assert values(on(queries.unmatched_documents, **make_invalid_documents())) == [
        ("DD", "2025", "3", "no_header", 0, 1, 10),
        ("FA", "2025", "0", "repeated_header", 2, 1, 10),
        ("OC", "2025", "2", "no_lines", 1, 0, None),
    ]


def test_totals_are_reconciled_through_every_stage(on):
    assert values(on(queries.sales_reconciliation, **make_invalid_documents())) == [
        ("by_customer", 2, 2, 40),
        ("by_group_class", 2, 2, 40),
        ("fact", 4, 4, 60),
        ("matched", 3, 3, None),
        ("no_header", 1, 1, None),
        ("outside_calendar", 2, 2, 20),
        ("staging", 4, 4, None),
    ]


def test_key_coverage_distinguishes_missing_from_unknown_codes(on):
    coverage = {
        row[:2]: row[2:]
        for row in values(on(queries.fact_key_coverage, **make_invalid_documents()))
    }
    assert coverage["fact_docrig", "article_key"] == (4, 2, 1, 1, 0)
    assert coverage["fact_docrig", "doc_date_key"] == (4, 2, 0, 2, 0)
    assert (
        coverage["fact_magmov", "causale_key"] == (0, 0, 0, 0, 0)
        and len(coverage) == 11
    )


def test_length_check_counts_characters_and_ignores_trailing_spaces(on):
    invalid_df = on(
        queries.invalid_staging_values,
        maggrp=codes("ÈÈÈÈÈ", "ABCDE  ", " ABCDE", "", None, None),
    )
    assert values(invalid_df) == [
        ("maggrp", "codice", "missing", None, 2),
        ("maggrp", "codice", "too_long", " ABCDE", 1),
    ]


def test_profile_distinct_count_is_case_sensitive_and_includes_empty_string(on):
    magmov = [{"id": None, "lotto": code} for code in ("a", "a", "A", "", None)]
    profile_df = on(queries.approx_staging_profile, magmov=magmov)
    assert (
        values(profile_df.filter("approx_distinct > 0"))
        == [("magmov", "lotto", 5, 1, 3)]
        and profile_df.count() == 42
    )


def test_row_violating_two_foreign_keys_is_listed_twice(on):
    events = [
        make_completion(1, "2025-01-01"),
        make_completion(7, "2025-01-01", done_by_operator_id=8),
    ]
    orphans_df = on(
        queries.maintenance_orphans, **{TASKS: [{"active": 0}], EVENTS: events}
    )
    assert values(orphans_df) == [
        (EVENTS, "done_by_operator_id", 2, 8),
        (EVENTS, "task_id", 2, 7),
    ]


def test_invalid_rules_reports_every_violation(on):
    rules = [
        make_rule(1, "WEEKLY", 1),
        make_rule(1, "WEEKLY", 1),
        make_rule(1, "WEEKLY", 1, active=2),
        make_rule(1, "YEARLY", 0),
    ]
    rules += [
        make_rule(1, "MONTHLY", None, interval_days=3),
        {"task_id": 1, "kind": "weekly"},
    ]
    assert values(
        on(queries.invalid_rules, **{RULES: rules}), "rule_id", "problem"
    ) == [
        (2, "repeated"),
        (3, "bad_active"),
        (4, "non_positive_interval"),
        (5, "missing_interval"),
        (5, "stray_interval"),
        (6, "bad_kind"),
    ]


def test_unreminded_tasks_reports_only_first_problem_per_task(on):
    tasks = [
        {"responsible_operator_id": owner_id}
        for owner_id in (None, None, None, 9, 1, 2)
    ]
    rules = [make_rule(1, "WEEKLY", 1, active=0), make_rule(2, "WEEKLY", None)]
    rules += [make_rule(task_id, "WEEKLY", 0) for task_id in (3, 4, 5, 6)]
    operators = [{"email": "\t\xa0"}, {"email": "ada@example.com"}]
    result_df = on(
        queries.unreminded_tasks, **{TASKS: tasks, RULES: rules}, operators=operators
    )
    expected_problems = [
        "no_active_rule",
        "no_interval",
        "no_owner",
        "unknown_owner",
        "no_address",
    ]
    assert values(result_df, "task_id", "problem") == list(
        enumerate(expected_problems, start=1)
    )
