"""Data-quality checks for the ERP staging tables, which arrive with no constraints enforced."""

from pyspark.sql import DataFrame

from plantbook.functions.codes import build_join_key, with_join_key, is_not_blank
from plantbook.operators.integrity import failed_checks, find_duplicate_keys
from plantbook.operators.relational import (
    anti_join,
    named,
    skew_join,
    summarize,
    union_all,
)
from plantbook.sources.schemas import DOCUMENT_KEY, MASTERS, STAGING, TRANSACTIONS
from plantbook.sources.tables import Tables
from plantbook.warehouse.dimensions import MASTER_DIMENSIONS, Dimension
from plantbook.warehouse.documents import with_document_key

# Maps each staging table to its foreign key columns and the master tables they reference.
FOREIGN_CODES = {
    "doctes": {"codicecf": "anagrafe"},
    "docrig": {"codicearti": "magart", "magpartenz": "magana", "magarrivo": "magana"},
    "magmov": {
        "codicecf": "anagrafe",
        "codicearti": "magart",
        "magazzino": "magana",
        "codcausale": "caumag",
    },
    "lotti": {"codicearti": "magart"},
    "magart": {"gruppo": "maggrp", "classe": "magcls"},
}

# The warehouse requires every key column except the movement ID, which is only passed through.
_REQUIRED_COLUMNS = {name: schema.key for name, schema in STAGING.items()} | {
    "magmov": ()
}

_MAX_KEY_COLUMNS = max(len(schema.key) for schema in STAGING.values())
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# The theta sketch keeps the 2^14 smallest hashes: exact up to that cardinality, with under 1% standard error above it.
_SKETCH_BITS = 14


def duplicate_keys(staging: Tables) -> DataFrame:
    """Return the duplicate natural keys in each staging table. A `version_count` of 1 means exact duplicates."""

    def find_table_duplicates(name: str) -> DataFrame:
        key_columns = STAGING[name].key
        padded_key = [*key_columns, *["NULL"] * (_MAX_KEY_COLUMNS - len(key_columns))]
        return find_duplicate_keys(staging[name], key_columns).selectExpr(
            f"'{name}' AS source_table",
            *(
                f"string({expr}) AS key_{index}"
                for index, expr in enumerate(padded_key, start=1)
            ),
            "row_count",
            "version_count",
        )

    return union_all(map(find_table_duplicates, STAGING))


def key_violations(staging: Tables) -> DataFrame:
    """Count total, null-key and duplicate-key rows for each master table and for the document lines.

    Exact duplicates count as violations. Duplicate line numbers are allowed; null ones count only if a header exists.
    """

    def count_master_violations(name: str) -> DataFrame:
        code_counts = summarize(
            staging[name],
            named(code=build_join_key(*MASTERS[name].key)),
            size="count(*)",
        )
        return code_counts.selectExpr(
            f"'{name}' AS source_table",
            "coalesce(sum(size), 0) AS rows_read",
            "coalesce(sum(size) FILTER (WHERE code IS NULL), 0) AS null_key_rows",
            "coalesce(sum(size) FILTER (WHERE code IS NOT NULL AND size > 1), 0) AS repeated_key_rows",
        )

    header_keys = with_document_key(staging["doctes"]).select("document").distinct()
    unnumbered = with_document_key(
        staging["docrig"].filter("numeroriga IS NULL")
    ).select("document")
    line_counts = union_all(
        [staging["docrig"].select(), skew_join(unnumbered, header_keys, "document")]
    ).selectExpr(
        "'docrig' AS source_table",
        "count_if(document IS NULL) AS rows_read",
        "count(document) AS null_key_rows",
        "0L AS repeated_key_rows",
    )
    return union_all([*map(count_master_violations, MASTERS), line_counts])


def rejected_master_rows(staging: Tables) -> DataFrame:
    """Return each distinct master row that a rebuild would quarantine, as JSON, with its reason and row count."""

    def get_rejected_rows(dimension: Dimension) -> DataFrame:
        schema = MASTERS[dimension.source]
        return dimension.rejects(staging).selectExpr(
            f"'{dimension.source}' AS source_table",
            f"array({', '.join(schema.key)}) AS natural_key",
            "reason",
            f"to_json(struct({', '.join(schema.types)}), map('timestampNTZFormat', '{_TIMESTAMP_FORMAT}')) AS record",
        )

    rejected = union_all(map(get_rejected_rows, MASTER_DIMENSIONS))
    return summarize(rejected, rejected.columns, copies="count(*)")


def orphan_codes(staging: Tables) -> DataFrame:
    """Return non-blank codes referenced in staging but missing from the master tables, with their reference counts."""

    def unpivot_codes(table: str) -> DataFrame:
        stack_args = ", ".join(
            f"'{column}', '{master}', {column}"
            for column, master in FOREIGN_CODES[table].items()
        )
        return staging[table].selectExpr(
            f"'{table}' AS child_table",
            f"stack({len(FOREIGN_CODES[table])}, {stack_args}) AS (child_column, master, spelling)",
        )

    masters = sorted(
        {master for columns in FOREIGN_CODES.values() for master in columns.values()}
    )
    master_codes = with_join_key(
        union_all(staging[m].selectExpr(f"'{m}' AS master", "codice") for m in masters),
        "code",
        "codice",
    )
    references = union_all(map(unpivot_codes, FOREIGN_CODES)).filter(
        is_not_blank("spelling")
    )
    raw_code_counts = with_join_key(
        summarize(references, references.columns, uses="count(*)"), "code", "spelling"
    )
    orphans = anti_join(raw_code_counts, master_codes, ["master", "code"])
    group_keys = ["child_table", "child_column"]
    return summarize(
        orphans,
        [*group_keys, "code"],
        orphan_code="min(spelling)",
        row_count="sum(uses)",
    ).drop("code")


def unmatched_documents(staging: Tables) -> DataFrame:
    """Return documents whose lines the fact join would drop (no_header) or fan out (repeated_header), or with no_lines."""
    headers = staging["doctes"].selectExpr(*DOCUMENT_KEY, "true AS is_header")
    lines = staging["docrig"].selectExpr(*DOCUMENT_KEY, "true AS is_line", "prezzotot")
    raw_key_totals = summarize(
        union_all([headers, lines]),
        DOCUMENT_KEY,
        headers="count(is_header)",
        lines="count(is_line)",
        total="sum(prezzotot)",
    )
    documents = summarize(
        with_document_key(raw_key_totals),
        ["document"],
        **{column: f"min({column})" for column in DOCUMENT_KEY},
        problem="""CASE WHEN sum(headers) = 0 THEN 'no_header'
                        WHEN sum(lines) = 0 THEN 'no_lines'
                        WHEN sum(headers) > 1 THEN 'repeated_header' END""",
        header_rows="sum(headers)",
        line_rows="sum(lines)",
        line_total="CAST(sum(total) AS decimal(28,8))",
    )
    return documents.filter("problem IS NOT NULL").drop("document")


def invalid_values(staging: Tables) -> DataFrame:
    """Return null key values and strings that exceed their column's declared width, ignoring trailing spaces."""

    def validate_table(name: str) -> DataFrame:
        checks = {
            f"{column} IS NULL": {
                "column_name": repr(column),
                "problem": "'missing'",
                "bad_value": "string(NULL)",
            }
            for column in _REQUIRED_COLUMNS[name]
        }
        for column, width in STAGING[name].widths.items():
            violation = {
                "column_name": repr(column),
                "problem": "'too_long'",
                "bad_value": column,
            }
            checks[
                f"octet_length({column}) > {width} AND length(rtrim({column})) > {width}"
            ] = violation
        return failed_checks(staging[name], checks).selectExpr(
            f"'{name}' AS source_table", "*"
        )

    violations = union_all(map(validate_table, STAGING))
    return summarize(violations, violations.columns, row_count="count(*)")


def column_profile(staging: Tables) -> DataFrame:
    """Return exact row and null counts and approximate distinct counts for every column of the three large tables.

    Each table is scanned once, and only fixed-size sketches are shuffled. Estimates depend only on the set of
    distinct values, not on row order or duplicates.
    """

    def profile_table(name: str) -> DataFrame:
        profile_exprs = ", ".join(
            f"""named_struct(
                'column_name', '{column}', 'total_rows', count(*), 'null_rows', count(*) - count({column}),
                'approx_distinct', theta_sketch_estimate(
                    theta_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_SKETCH_BITS})))"""
            for column in TRANSACTIONS[name].types
        )
        profiles = staging[name].selectExpr(f"array({profile_exprs}) AS profiles")
        return profiles.selectExpr(f"'{name}' AS source_table", "inline(profiles)")

    return union_all(map(profile_table, TRANSACTIONS))
