"""Incremental refresh of the document-line fact from a full export, without rewriting unchanged months.

Exports have no change tracking, so the stored and exported data are first aggregated into monthly checksums. Only
months with different checksums or stale surrogate keys are rebuilt. Other lines are filtered out before the joins.
"""

from collections import ChainMap
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from plantbook.functions.codes import build_join_key, with_join_key, join_key_prefix
from plantbook.operators.concurrency import run_concurrently
from plantbook.operators.key_filter import BloomFilter
from plantbook.operators.numbering import assign_surrogate_keys, next_free_key
from plantbook.operators.relational import summarize, union_all
from plantbook.sources.schemas import TRANSACTIONS
from plantbook.sources.scratch import materialize_as_parquet
from plantbook.sources.store import Publication, TableStore
from plantbook.sources.tables import Tables, create_small_table
from plantbook.warehouse import documents
from plantbook.warehouse.dimensions import Dimension
from plantbook.warehouse.facts import (
    DOCUMENT_LINES,
    PERIOD,
    REJECTED,
    STOCK_MOVEMENTS,
    period,
    with_surrogate_keys,
)
from plantbook.warehouse.publishing import write_dimension, write_fact
from plantbook.warehouse.views import MONTH_COLUMNS

_KEY_COLUMNS = [dimension.key for dimension in DOCUMENT_LINES.codes]
_CONTENT_COLUMNS = [
    column for column in DOCUMENT_LINES.columns if column not in _KEY_COLUMNS
]
_LINE_COLUMNS = list(TRANSACTIONS["docrig"].types)
_HEADER_COLUMNS = [column for column in _CONTENT_COLUMNS if column not in _LINE_COLUMNS]

# Document types are hashed into this many groups, each with a monthly checksum, so only changed groups are diffed.
_NUM_TYPE_GROUPS = 64
_CHECKSUM_COLUMNS = [f"sum_{index}" for index in range(4)]

# Maps (month, type group) to the line count and the `_CHECKSUM_COLUMNS` values.
Checksums = dict[tuple[int | None, int], tuple]

# Totals collected with each stored group's checksum, to avoid a second scan of the fact table.
_STORED_TOTALS_SCHEMA = (
    f"{PERIOD} int, lines bigint, open_qty decimal(28,6), last_id bigint"
)


def refresh_documents(staging: Tables, store: TableStore) -> DataFrame:
    """Refresh the stored fact and its dimensions from `staging` in one commit, preserving dimension surrogate keys.

    Returns one row per `year_month` (null for lines outside the calendar) with rows_before, rows_deleted,
    rows_inserted, rows_after and the resulting `open_qty`. An update counts as a delete and an insert, and duplicates
    are counted individually. A line whose code only became known or unknown gets its new key but counts as neither.
    """
    before_df = store[DOCUMENT_LINES.name]
    with store.publish() as publication:
        update_tasks = {
            table.name: partial(_update_dimension, publication, table, staging, store)
            for table in DOCUMENT_LINES.codes
        }
        dimensions = run_concurrently(store.spark, update_tasks)
        source_checksums_df = materialize_as_parquet(
            _document_checksums(staging), "documents"
        )
        stored_groups = _group_totals(
            _line_checksums(before_df),
            last_id="max(fact_id)",
            open_qty="sum(quantitare)",
        )
        source_groups = _group_totals(
            source_checksums_df, REJECTED, documents="count(*)"
        )
        old_checksums = _checksums_by_group(stored_groups)
        new_checksums = _checksums_by_group(
            [group for group in source_groups if not group[REJECTED]]
        )
        changed_groups = {
            group
            for group in old_checksums | new_checksums
            if old_checksums.get(group) != new_checksums.get(group)
        }
        changed_months = {month for month, _ in changed_groups}
        changed_months |= _months_with_outdated_keys(
            before_df.filter(~_in_months(changed_months)), dimensions
        )

        needs_rebuild = _in_months(changed_months) | col(REJECTED)
        document_count = sum(
            group.documents
            for group in source_groups
            if group[PERIOD] in changed_months or group[REJECTED]
        )
        pruned_staging = _prune_staging_to_documents(
            staging,
            BloomFilter(
                source_checksums_df.filter(needs_rebuild).select("document"),
                document_count,
            ),
        )
        rebuilt_df = DOCUMENT_LINES.rows(pruned_staging, dimensions).filter(
            needs_rebuild
        )
        totals_df = create_small_table(
            store.spark,
            [group.asDict() for group in stored_groups],
            _STORED_TOTALS_SCHEMA,
        )
        first_id = next_free_key(totals_df.select("last_id"))
        unchanged_months = {month for month, _ in old_checksums} - changed_months
        write_fact(
            publication,
            DOCUMENT_LINES,
            DOCUMENT_LINES.laid_out(rebuilt_df, first_id),
            unchanged_months,
        )
    written_df = store[DOCUMENT_LINES.name].filter(_in_months(changed_months))
    return _build_change_report(
        before_df,
        written_df,
        totals_df.filter(~_in_months(changed_months)),
        _in_groups(changed_groups),
    )


def _update_dimension(
    publication: Publication, dimension: Dimension, staging: Tables, store: TableStore
) -> DataFrame:
    """Rewrite the dimension from staging, preserving existing surrogate keys, and return its current members.

    Members missing from staging are deleted unless the stored movement fact still references them.
    """
    key = dimension.key
    stored_df = store[dimension.name]
    existing_keys_df = with_join_key(
        stored_df.withColumnRenamed(key, "_stored"), key, *dimension.natural_key
    ).select(key, "_stored")
    joined_df = dimension.members(staging).join(existing_keys_df, key, "left")
    keyed_df = assign_surrogate_keys(
        joined_df, [key], key, start=next_free_key(stored_df.select(key))
    )
    updated_df = keyed_df.withColumn(key, coalesce("_stored", key)).drop("_stored")
    members_df = write_dimension(publication, dimension, updated_df, staging)
    if STOCK_MOVEMENTS.name in store and dimension in STOCK_MOVEMENTS.codes:
        referenced_keys_df = store[STOCK_MOVEMENTS.name].select(key).distinct()
        publication.append(
            dimension.name,
            stored_df.join(members_df, key, "left_anti").join(
                referenced_keys_df, key, "left_semi"
            ),
        )
    return members_df


def _hash_expressions(columns: list[str]) -> dict[str, str]:
    """Return SQL for an independent 32-bit hash of `columns` for each of the `_CHECKSUM_COLUMNS`."""
    # Spark's hash functions skip nulls, so prefix each value with a null indicator.
    values_sql = ", ".join(f"{column} IS NULL, {column}" for column in columns)
    hashes = (
        f"((xxhash64({seed}, {values_sql}) << {shift}) >> 32)"
        for seed in (1, 2)
        for shift in (0, 32)
    )
    return dict(zip(_CHECKSUM_COLUMNS, hashes))


def _line_checksums(fact_df: DataFrame) -> DataFrame:
    """Compute each stored row's checksum contribution: its line hashes multiplied by its header hashes."""
    line_hashes = _hash_expressions(_LINE_COLUMNS)
    header_hashes = _hash_expressions(_HEADER_COLUMNS)
    bucketed_df = fact_df.withColumn(
        "type_group", _type_group(build_join_key("tipodoc"))
    )
    products = (
        f"{line_hashes[name]} * {header_hashes[name]} AS {name}"
        for name in _CHECKSUM_COLUMNS
    )
    return bucketed_df.selectExpr(
        PERIOD, "type_group", "fact_id", "quantitare", "1L AS lines", *products
    )


def _document_checksums(staging: Tables) -> DataFrame:
    """Compute each exported document's checksum contribution per month. Flag documents with no header as `REJECTED`.

    The sum of products over all line-header pairs equals the product of the two sums, so each side is pre-aggregated
    by document before the join.
    """
    line_aggs = {
        f"line_{name}": f"sum({hash_sql})"
        for name, hash_sql in _hash_expressions(_LINE_COLUMNS).items()
    }
    header_aggs = {
        f"header_{name}": f"sum({hash_sql})"
        for name, hash_sql in _hash_expressions(_HEADER_COLUMNS).items()
    }
    lines_df = summarize(
        documents.get_all_lines(staging["docrig"]),
        ["document"],
        line_count="count(*)",
        **line_aggs,
    )
    dated_headers_df = documents.get_headers(staging["doctes"]).withColumn(
        PERIOD, period("doc_date_key")
    )
    headers_df = summarize(
        dated_headers_df, ["document", PERIOD], header_count="count(*)", **header_aggs
    )
    joined_df = lines_df.join(headers_df, "document", "left").withColumn(
        "type_group", _type_group(join_key_prefix("document", 1))
    )
    products = (
        f"CAST(line_{name} AS decimal(19,0)) * header_{name} AS {name}"
        for name in _CHECKSUM_COLUMNS
    )
    count_exprs = (
        f"header_count IS NULL AS {REJECTED}",
        "line_count * header_count AS lines",
    )
    return joined_df.selectExpr(
        "document", PERIOD, "type_group", *count_exprs, *products
    )


def _group_totals(
    checksums_df: DataFrame, *extra_keys: str, **extra_aggs: str
) -> list[Row]:
    """Collect the checksums and `extra_aggs` per month and type group. The calendar bounds the result size."""
    checksum_aggs = {
        name: f"sum(CAST({name} AS decimal(38,0)))" for name in _CHECKSUM_COLUMNS
    }
    return summarize(
        checksums_df,
        [PERIOD, "type_group", *extra_keys],
        lines="sum(lines)",
        **checksum_aggs,
        **extra_aggs,
    ).collect()


def _checksums_by_group(groups: list[Row]) -> Checksums:
    return {
        (group[PERIOD], group.type_group): tuple(
            group[name] for name in ("lines", *_CHECKSUM_COLUMNS)
        )
        for group in groups
    }


def _months_with_outdated_keys(
    fact_df: DataFrame, dimensions: Tables
) -> set[int | None]:
    """Return the months in which a stored row's code now resolves to a different surrogate key, or to none.

    The codes of all dimensions are unpivoted in one scan and deduplicated per month, so hot keys do not skew the join.
    """
    stack_args = ", ".join(
        f"{index}, {code}, {_KEY_COLUMNS[index]}"
        for index, code in enumerate(DOCUMENT_LINES.codes.values())
    )
    used_codes_df = fact_df.selectExpr(
        PERIOD,
        f"stack({len(_KEY_COLUMNS)}, {stack_args}) AS (dimension, code, stored_key)",
    ).distinct()
    members_df = union_all(
        with_join_key(
            dimensions[dimension.name], "code", *dimension.natural_key
        ).selectExpr(f"{index} AS dimension", "code", f"{dimension.key} AS current_key")
        for index, dimension in enumerate(DOCUMENT_LINES.codes)
    )
    joined_df = used_codes_df.withColumn("code", build_join_key("code")).join(
        members_df, ["dimension", "code"], "left"
    )
    outdated_df = joined_df.filter("current_key IS DISTINCT FROM stored_key").select(
        PERIOD
    )
    return {month for (month,) in outdated_df.distinct().collect()}


def _prune_staging_to_documents(
    staging: Tables, document_filter: BloomFilter
) -> Tables:
    """Return staging with its lines and headers pruned by the Bloom filter. A few false positives may remain.

    The pruned tables are materialized because the fact build reads them more than once and plans joins by their size.
    """
    tables = {
        "docrig": documents.get_all_lines(staging["docrig"]),
        "doctes": documents.with_document_key(staging["doctes"]),
    }
    pruned_tables = {
        name: document_filter.candidates(df).select(*staging[name].columns)
        for name, df in tables.items()
    }
    return ChainMap(
        {name: materialize_as_parquet(df, name) for name, df in pruned_tables.items()},
        staging,
    )


def _type_group(normalised_type: Column) -> Column:
    return pmod(xxhash64(normalised_type), lit(_NUM_TYPE_GROUPS))


def _in_groups(groups: set[tuple[int | None, int]]) -> Column:
    group_id = coalesce(col(PERIOD), lit(0)) * _NUM_TYPE_GROUPS + _type_group(
        build_join_key("tipodoc")
    )
    group_ids = [(month or 0) * _NUM_TYPE_GROUPS + group for month, group in groups]
    return _in_months({month for month, _ in groups}) & group_id.isin(group_ids)


def _in_months(months: set[int | None]) -> Column:
    return coalesce(col(PERIOD), lit(0)).isin([month or 0 for month in months])


def _build_change_report(
    before_df: DataFrame,
    written_df: DataFrame,
    unchanged_totals_df: DataFrame,
    is_changed: Column,
) -> DataFrame:
    """Build the monthly change counts from the rows of rewritten months and the stored totals of unchanged months."""
    signed_dfs = [
        df.filter(is_changed).withColumn("sign", lit(sign))
        for sign, df in ((-1, before_df), (1, written_df))
    ]
    diff_df = summarize(
        union_all(signed_dfs), [PERIOD, *_CONTENT_COLUMNS], gain="sum(sign)"
    ).select(PERIOD, "gain")
    combined_df = union_all(
        [
            diff_df,
            written_df.selectExpr(PERIOD, "1L AS lines", "quantitare AS open_qty"),
            unchanged_totals_df,
        ]
    )
    totals_df = summarize(
        combined_df.fillna(0, ["lines", "gain"]),
        [PERIOD],
        rows_before="sum(lines) - sum(gain)",
        rows_deleted="sum(greatest(-gain, 0))",
        rows_inserted="sum(greatest(gain, 0))",
        rows_after="coalesce(sum(lines), 0)",
        open_qty="CAST(sum(open_qty) AS decimal(28,6))",
    )
    return totals_df.selectExpr(
        f"{MONTH_COLUMNS['doc_year_month']} AS year_month", *totals_df.columns[1:]
    )
