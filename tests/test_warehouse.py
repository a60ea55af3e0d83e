"""Tests for the star schema: facts, views, publishing and incremental loads."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from plantbook.functions.dates import filter_by_date_range
from plantbook.operators import relational
from plantbook.plans.warehouse_refresh import refresh_if_clean, refresh_warehouse
from plantbook.sales.revenue import invoice_lines
from plantbook.sources.store import TableStore
from plantbook.sources.tables import SourceTables
from plantbook.specification import expected_sql
from plantbook.warehouse import incremental, queries, views
from plantbook.warehouse.catalog import publish_in_catalog
from plantbook.warehouse.changes import refresh_documents
from plantbook.warehouse.dimensions import ARTICLE, CUSTOMER, build_calendar
from plantbook.warehouse.documents import compute_document_totals
from plantbook.warehouse.facts import (
    DOCUMENT_LINES,
    FACTS,
    PERIOD,
    STOCK_MOVEMENTS,
    Fact,
)
from plantbook.warehouse.publishing import (
    OBJECTS,
    rebuild,
    register_warehouse,
    get_report_tables,
)
from tests.support import (
    assert_same_rows,
    with_read_counter,
    get_file_mtimes,
    compute_partition_skew,
    make_table,
    make_tables,
    get_partition_filters,
    get_physical_plan,
    run_sql,
    get_shuffled_columns,
    make_stress_session,
    values,
    write_folder,
)


def document(doc_type, doc_number, **columns):
    return {"tipodoc": doc_type, "esanno": "2025", "numerodoc": doc_number, **columns}


CLEAN_TABLES = {
    "anagrafe": [{"codice": "C1"}],
    "magart": [{"codice": "CAFE", "gruppo": "G99"}],
    "doctes": [
        document(doc_type, "1", datadoc="2025-03-04", codicecf="c1 ")
        for doc_type in ("OC", "DD", "FA")
    ],
    "docrig": [
        document(doc_type, "1", numeroriga=1, codicearti="café ", prezzotot=100)
        for doc_type in ("OC", "DD", "FA")
    ],
    "magmov": [{"codicecf": "C1", "datamov": "2025-03-04"}],
}


@pytest.fixture(scope="module")
def published(setting, tmp_path_factory):
    spark, folder = setting
    store = TableStore(spark, tmp_path_factory.mktemp("warehouse"))
    rebuild(SourceTables(spark, folder), store)
    return TableStore(spark, store.root), folder


def test_lines_without_a_header_are_quarantined_unchanged(published):
    store, folder = published
    rejected = store["rejected_docrig"].filter("reason = 'no_header'").drop("reason")
    assert_same_rows(
        rejected.toArrow(), run_sql(expected_sql("lines_without_header"), folder)
    )


@pytest.mark.parametrize("view", views.VIEWS)
def test_month_filter_on_view_prunes_fact_partitions(published, view):
    plan = get_physical_plan(
        views.build_warehouse_view(published[0], view).filter(
            "doc_year_month = '2025-11'"
        )
    )
    assert [
        line
        for line in plan.splitlines()
        if line.startswith("PartitionFilters") and "2025-11" in line
    ]


def test_detail_view_query_eliminates_unused_dimension_joins(published):
    store, _ = published
    publish_in_catalog(store, "reporting")
    for view in (
        views.build_warehouse_view(store, views.LINE_DETAIL_VIEW),
        store.spark.table(f"reporting.{views.LINE_DETAIL_VIEW}"),
    ):
        files = view.groupBy("customer_prov").sum("amount_eur").inputFiles()
        assert {file.partition("/load=")[0].rpartition("/")[2] for file in files} == {
            "fact_docrig",
            "dim_customer",
        }


def test_published_detail_view_limits_partition_skew_from_hot_article_key(
    spark, tmp_path
):
    session = make_stress_session(spark, partitions=30)
    lines = [document("FA", "1", codicearti=i % 3 and i % 150) for i in range(6_000)]
    store = TableStore(session, tmp_path)
    rebuild(
        make_tables(
            spark,
            **CLEAN_TABLES
            | {"docrig": lines, "magart": [{"codice": code} for code in range(150)]},
        ),
        store,
    )
    publish_in_catalog(store, "skewed")
    for view in (
        views.build_warehouse_view(store, views.LINE_DETAIL_VIEW),
        session.table(f"skewed.{views.LINE_DETAIL_VIEW}"),
    ):
        assert (
            compute_partition_skew(view.filter("article_code IS DISTINCT FROM ''")) < 3
        )


@pytest.fixture(scope="module")
def awkward_warehouse(spark, awkward_folder, tmp_path_factory):
    store = TableStore(spark, tmp_path_factory.mktemp("reports"))
    rebuild(SourceTables(spark, awkward_folder), store)
    return get_report_tables(store)


def test_twelve_month_report_prunes_warehouse_partitions(spark, awkward_warehouse):
    sales = filter_by_date_range(
        invoice_lines(awkward_warehouse),
        "datadoc",
        date(2024, 12, 1),
        date(2025, 11, 30),
    )
    assert ">= 202412" in get_partition_filters(
        sales
    ) and "<= 202511" in get_partition_filters(sales)


def test_document_totals_are_shuffled_once(strained, sample_folder):
    totals = compute_document_totals(SourceTables(strained, sample_folder("sf0.001")))
    assert get_physical_plan(totals).count("hashpartitioning(") == 2


def test_detail_view_shuffles_narrow_rows_into_bounded_partitions(
    strained, sample_folder, monkeypatch
):
    monkeypatch.setattr(relational, "_ROWS_PER_TASK", 300, raising=False)
    staging = SourceTables(strained, sample_folder("sf0.001"))
    detail = views.build_document_line_detail(staging)
    line_shuffles = [
        columns for columns in get_shuffled_columns(detail) if "prezzotot" in columns
    ]
    article_shuffle, document_shuffle = [
        columns for columns in line_shuffles if "customer_name" not in columns
    ]
    assert not (article_shuffle | document_shuffle) & {
        "document",
        "article_key",
        "warehouse_key",
        "_key_hash",
    }
    num_partitions = -(
        -staging["docrig"].dropna(subset=["tipodoc", "esanno", "numerodoc"]).count()
        // 300
    )
    assert (
        get_physical_plan(detail).count(f", {num_partitions}), REPARTITION_BY_NUM") == 2
    )


@pytest.fixture(scope="module")
def uneven(spark, tmp_path_factory):
    """Return a function that builds a fact table in a given session from data with hot, null and duplicate keys."""
    days = ["2025-03-04"] * 3 + ["2025-04-01", "2024-12-31", "1899-12-30", None]
    skewed_codes = [
        code for i in range(100) for code in ("CAFE", "café ", None, i, i // 2, "")
    ]
    doctes = [
        document("FA", i % 90, datadoc=days[i % 7], codicecf=skewed_codes[i])
        for i in range(100)
    ]
    docrig = [
        document("fa ", i % 101 or None, codicearti=code, prezzotot=i)
        for i, code in enumerate(skewed_codes)
    ]
    magmov = [
        {
            "id": i % 250 or None,
            "datamov": days[i % 7],
            "codicecf": skewed_codes[i // 5],
            "codicearti": code,
            "valore": i,
        }
        for i, code in enumerate(skewed_codes)
    ]
    master_rows = [
        {"codice": code} for code in ("CAFE", "CAFE", "", None, "7 ", *range(80))
    ]
    tables = {
        "doctes": doctes,
        "docrig": docrig * 2,
        "magmov": magmov * 2,
        "anagrafe": master_rows,
        "magart": master_rows,
    }
    folder = write_folder(tmp_path_factory.mktemp("uneven"), tables)
    store = TableStore(spark, tmp_path_factory.mktemp("dimensions"))
    rebuild(
        SourceTables(spark, folder),
        store,
        {dimension.name for fact in FACTS for dimension in fact.codes},
    )

    def build_fact(session, fact, **overrides):
        staging = SourceTables(session, folder)
        columns = {name: lit(value) for name, value in overrides.items()}
        modified_tables = {
            name: staging[name].withColumns(columns) for name in ("docrig", "magmov")
        }
        fact_df = fact.rows(
            modified_tables | {"doctes": staging["doctes"]},
            TableStore(session, store.root),
        )
        return fact.laid_out(fact_df).drop("fact_id")

    return build_fact


def test_movements_are_shuffled_once_for_lookups_and_month_partitioning(
    spark, strained, uneven
):
    fact_df = uneven(strained, STOCK_MOVEMENTS)
    assert (
        len(
            [
                columns
                for columns in get_shuffled_columns(fact_df)
                if "valore" in columns
            ]
        )
        == 1
    )
    assert values(fact_df) == values(uneven(spark, STOCK_MOVEMENTS))
    task_months = values(fact_df, "spark_partition_id()", PERIOD)
    assert len(set(task_months)) < len({task for task, _ in task_months}) + len(
        {month for _, month in task_months}
    )
    assert compute_partition_skew(fact_df) < 1


def test_lines_are_shuffled_once_for_article_and_header_joins(spark, strained, uneven):
    fact_df = uneven(strained, DOCUMENT_LINES)
    line_shuffles = [
        columns for columns in get_shuffled_columns(fact_df) if "prezzotot" in columns
    ]
    assert len([columns for columns in line_shuffles if "valuta" not in columns]) == 1
    assert values(fact_df) == values(uneven(spark, DOCUMENT_LINES))


@pytest.mark.parametrize("fact", FACTS, ids=lambda fact: fact.name)
def test_facts_are_not_partitioned_by_constant_key(spark, strained, uneven, fact):
    actual, expected = (
        uneven(session, fact, id=1, numerodoc="1") for session in (strained, spark)
    )
    assert not [
        columns for columns in get_shuffled_columns(actual) if "_task" in columns
    ]
    assert values(actual) == values(expected)


def test_refresh_rewrites_only_changed_months_and_matches_full_rebuild(spark, tmp_path):
    def make_export(lines, articles):
        days = {
            "jan": "2025-01-09",
            "feb": "2025-02-09",
            "mar": "2025-03-09",
            "apr": "2025-04-09",
            "undated": None,
        }
        doctes = [document("FA", number, datadoc=day) for number, day in days.items()]
        docrig = [
            document("FA", number, codicearti=code, quantitare=open_qty)
            for number, code, open_qty in lines
        ]
        magart = [{"codice": code} for code in articles]
        return make_tables(
            spark,
            doctes=doctes,
            docrig=docrig,
            magart=magart,
            magmov=[{"codicearti": "GONE"}],
        )

    unchanged_lines = [
        ("jan", "A", 1),
        ("undated", "A", None),
        ("mar", "NEW", 3),
        ("feb", "A", 2),
    ]
    store = TableStore(spark, tmp_path)
    rebuild(
        make_export(
            [*unchanged_lines, ("feb", "A", 2), ("apr", "GONE", 4)], ["A", "GONE"]
        ),
        store,
    )
    new_export = make_export(
        [*unchanged_lines, ("feb", "A", 5), ("headless", "A", 0)], ["A", "NEW"]
    )
    old_files = get_file_mtimes(tmp_path)

    assert values(refresh_documents(new_export, store)) == [
        ("2025-01", 1, 0, 0, 1, 1),
        ("2025-02", 2, 1, 1, 2, 7),
        ("2025-03", 1, 0, 0, 1, 3),
        ("2025-04", 1, 1, 0, 0, None),
        (None, 1, 0, 0, 1, None),
    ]
    assert not [
        file
        for file in get_file_mtimes(tmp_path).keys() - old_files.keys()
        if "period=202501" in file
    ]
    fact_rows = values(store["fact_docrig"])
    assert (
        len({row[0] for row in fact_rows}) == 5
        and store["rejected_docrig"].count() == 1
    )
    assert values(store[ARTICLE.name], "codicearti") == ["A", "GONE", "NEW"]

    assert values(
        refresh_documents(new_export, store), "sum(rows_deleted + rows_inserted)"
    ) == [0]
    assert values(store["fact_docrig"]) == fact_rows
    publish_in_catalog(store, "updated")
    assert values(spark.table(f"updated.{views.LINE_DETAIL_VIEW}")) == values(
        views.build_document_line_detail(new_export)
    )


def test_refresh_joins_few_lines_from_unchanged_months_and_detects_swapped_customers(
    spark, tmp_path, monkeypatch
):
    def make_export(*march_customers):
        doctes = [document("FA", number, datadoc="2025-01-09") for number in range(200)]
        doctes += [
            document("OC", i, datadoc="2025-03-09", codicecf=code)
            for i, code in enumerate(march_customers)
        ]
        docrig = [
            document(header["tipodoc"], header["numerodoc"]) for header in doctes
        ] * 2
        return make_tables(
            spark, doctes=[*doctes, doctes[0]], docrig=[*docrig, document("FA", None)]
        )

    def spy_on_rows(fact, staging, dimensions):
        joined_line_counts.append(staging["docrig"].count())
        return original_rows(fact, staging, dimensions)

    store = TableStore(spark, tmp_path)
    joined_line_counts = []
    original_rows = Fact.rows
    rebuild(make_export("C1", "C2"), store, ["fact_docrig"])
    monkeypatch.setattr(Fact, "rows", spy_on_rows)
    report = refresh_documents(make_export("C2", "C1"), store)
    assert values(report) == [
        ("2025-01", 402, 0, 0, 402, None),
        ("2025-03", 4, 4, 4, 4, None),
    ]
    assert values(store["rejected_docrig"], "numerodoc") == [None]
    assert 5 <= sum(joined_line_counts) < 40


def test_refresh_scans_export_and_unchanged_months_only_twice(
    strained, tmp_path, monkeypatch
):
    def make_export(march_open_qty):
        doctes = [
            document("FA", "jan", datadoc="2025-01-09"),
            document("OC", "mar", datadoc="2025-03-09"),
        ]
        docrig = [
            *[document("FA", "jan", quantitare=2)] * 100,
            document("OC", "mar", quantitare=march_open_qty),
        ]
        return make_tables(strained, doctes=doctes, docrig=docrig)

    def spy_on_read(table_store, name):
        df, counter = with_read_counter(original_read(table_store, name))
        if name == "fact_docrig":
            fact_read_counters.append(counter)
        return df

    store = TableStore(strained, tmp_path)
    fact_read_counters = []
    original_read = TableStore.read
    rebuild(make_export(1), store, ["fact_docrig"])
    monkeypatch.setattr(TableStore, "read", spy_on_read)
    lines, export_read_counter = with_read_counter(make_export(0)["docrig"])
    report = refresh_documents(make_export(0) | {"docrig": lines}, store)
    assert values(report) == [
        ("2025-01", 100, 0, 0, 100, 200),
        ("2025-03", 1, 1, 1, 1, 0),
    ]
    assert dict(report.dtypes)["open_qty"] == "decimal(28,6)"
    assert export_read_counter.value == 2 * 101
    assert 200 <= sum(counter.value for counter in fact_read_counters) < 300


def test_refresh_distinguishes_same_code_across_dimensions_and_skips_null_codes(
    spark, tmp_path
):
    code_by_month = {1: "x ", 2: None, 3: "", 4: "unknown"}
    doctes = [
        document("FA", month, datadoc=f"2025-0{month}-09", codicecf=code)
        for month, code in code_by_month.items()
    ]
    docrig = [
        document("FA", month, codicearti=code, magpartenz=code)
        for month, code in code_by_month.items()
    ] * 2
    store = TableStore(spark, tmp_path)
    document_tables = {"doctes": doctes, "docrig": docrig}
    rebuild(make_tables(spark), store, ["fact_docrig"])
    assert values(refresh_documents(make_tables(spark), store)) == []
    refresh_documents(
        make_tables(spark, **document_tables, anagrafe=[{"codice": "X"}]), store
    )
    old_files = get_file_mtimes(tmp_path)

    report = refresh_documents(
        make_tables(
            spark, **document_tables, magart=[{"codice": "X"}], magana=[{"codice": " "}]
        ),
        store,
    )
    assert values(report) == [
        (f"2025-0{month}", 2, 0, 0, 2, None) for month in code_by_month
    ]
    new_files = " ".join(get_file_mtimes(tmp_path).keys() - old_files.keys())
    assert [
        month for month in code_by_month if f"period=20250{month}" in new_files
    ] == [1, 3]
    fact_df = store["fact_docrig"]
    matched_periods = [
        values(fact_df.dropna(subset=key), PERIOD)
        for key in ("customer_key", "article_key", "warehouse_key")
    ]
    assert matched_periods == [[], [202501] * 2, [202503] * 2]
    assert len(set(values(fact_df, "fact_id"))) == 8


def test_calendar_covers_every_day_of_21_years(spark):
    days = values(build_calendar(spark))
    assert len(days) == 7_670
    assert days[3] == (
        20150104,
        date(2015, 1, 4),
        2015,
        1,
        4,
        "2015-01",
        1,
        1,
        "Sunday",
        "January",
        1,
    )
    assert days[-1] == (
        20351231,
        date(2035, 12, 31),
        2035,
        12,
        31,
        "2035-12",
        4,
        2,
        "Monday",
        "December",
        0,
    )


def test_monthly_sales_include_orders_delivery_notes_and_invoices(spark):
    result = views.sales_by_month_customer(make_tables(spark, **CLEAN_TABLES))
    assert values(
        result, "doc_year_month", "customer_code", "rows_count", "amount_eur"
    ) == [("2025-03", "C1", 3, 300)]


def test_detail_view_preserves_data_that_monthly_view_drops_or_nulls(spark):
    headers = [
        document("FA", "old", datadoc="2014-12-31"),
        *[document("FA", "twice", datadoc="2025-01-02")] * 2,
    ]
    lines = [
        document("FA", number, codicearti="CAFE")
        for number in ("old", "twice", "headless")
    ]
    staging = make_tables(spark, **CLEAN_TABLES | {"doctes": headers, "docrig": lines})
    assert values(
        views.sales_by_month_group_class(staging), "art_group_code", "rows_count"
    ) == [(None, 2)]
    assert values(
        views.build_document_line_detail(staging),
        "numerodoc",
        "doc_year",
        "article_group_code",
    ) == [
        ("old", None, "G99"),
        *[("twice", 2025, "G99")] * 2,
    ]


def test_monthly_view_prunes_unused_columns(spark, sample_folder):
    plan = get_physical_plan(
        queries.vw_sales_by_month_customer(spark, sample_folder("sf0.001"))
    )
    assert "prezzotot" in plan and "prezzoun" not in plan and "codicearti" not in plan
    assert "PushedFilters: [IsNotNull(tipodoc)" in plan
    assert spark.catalog.tableExists(views.SALES_BY_CUSTOMER_VIEW)


def test_dry_run_lists_objects_without_writing(spark, tmp_path):
    staging = make_tables(spark, **CLEAN_TABLES)
    store = TableStore(spark, tmp_path)
    assert values(
        refresh_warehouse(staging, store, dry_run=True), "object_name"
    ) == sorted(OBJECTS)
    assert set(values(refresh_if_clean(staging, store, dry_run=True), "published")) == {
        False
    }
    assert not get_file_mtimes(tmp_path)


def test_rejected_or_failed_rebuild_preserves_previous_warehouse(spark, tmp_path):
    clean_tables = make_tables(spark, **CLEAN_TABLES)
    assert set(
        values(refresh_if_clean(clean_tables, TableStore(spark, tmp_path)), "published")
    ) == {True}

    duplicate_key_tables = make_tables(
        spark, anagrafe=[{"codice": "ab1"}, {"codice": "AB1"}]
    )
    report = refresh_if_clean(duplicate_key_tables, TableStore(spark, tmp_path))
    assert values(report.filter("repeated_key_rows > 0")) == [
        ("anagrafe", 2, 0, 2, False)
    ]

    missing_column_tables = duplicate_key_tables | {
        "magmov": clean_tables["magmov"].drop("datamov")
    }
    with pytest.raises(Exception, match="datamov"):
        refresh_warehouse(missing_column_tables, TableStore(spark, tmp_path))

    warehouse = register_warehouse(TableStore(spark, tmp_path))
    assert set(warehouse) == set(OBJECTS)
    assert values(
        warehouse[views.SALES_BY_CUSTOMER_VIEW], "customer_code", "amount_eur"
    ) == [("C1", 300)]


def test_fact_load_is_idempotent_and_partitioned_by_month(
    spark, awkward_folder, tmp_path
):
    first, second = (
        values(queries.fact_magmov(spark, awkward_folder, str(tmp_path)))
        for _ in range(2)
    )
    assert first == second
    november_df = TableStore(spark, tmp_path)["fact_magmov"].filter("period = 202511")
    assert "(period" in get_physical_plan(november_df).partition("PartitionFilters")[2]
    assert {key // 100 for key in values(november_df, "mov_date_key")} == {202511}


def test_dimension_reload_rebuilds_existing_dependent_facts(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    rebuild(make_tables(spark, **CLEAN_TABLES), store, ["fact_magmov"])
    assert values(store["fact_magmov"], CUSTOMER.key) == values(
        store[CUSTOMER.name], CUSTOMER.key
    )

    rebuild(
        make_tables(
            spark, **CLEAN_TABLES | {"anagrafe": [{"codice": "C1"}, {"codice": "c1"}]}
        ),
        store,
        [CUSTOMER.name],
    )
    assert values(store["fact_magmov"], CUSTOMER.key) == [None]
    assert values(store["rejected_anagrafe"], "reason") == ["conflicting_key"] * 2
    assert "fact_docrig" not in store


def test_late_arriving_movements_are_appended_once_to_affected_months_only(
    spark, tmp_path
):
    def make_movements(*days):
        return make_table(
            spark, "magmov", [{"datamov": day, "quantita": 2} for day in days]
        )

    incremental.append_movements(
        TableStore(spark, tmp_path),
        make_movements("2025-09-30", "2025-10-01"),
        "earlier",
    )
    old_files = get_file_mtimes(tmp_path)
    for _ in range(2):
        store = TableStore(spark, tmp_path)
        incremental.append_movements(
            store, make_movements("2025-09-01", "2025-11-05", "1899-12-30", None), "new"
        )

    assert old_files.items() <= get_file_mtimes(tmp_path).items()
    assert not [
        file
        for file in get_file_mtimes(tmp_path).keys() - old_files.keys()
        if "=2025-10" in file
    ]
    assert values(
        incremental.build_movement_batch_report(store, "new").drop("value_total")
    ) == [
        ("2025-09", 1, 1, 2, True, 4),
        ("2025-10", 1, 0, 1, False, 2),
        ("2025-11", 0, 1, 1, True, 2),
        (None, 0, 2, 2, True, 4),
    ]


def test_article_upsert_preserves_surrogate_keys_from_full_load(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    rebuild(
        make_tables(spark, magart=[{"codice": "A"}, {"codice": "B"}]),
        store,
        [ARTICLE.name],
    )
    surrogate_keys = dict(values(store[ARTICLE.name], "codicearti", ARTICLE.key))
    changes = [
        {"codice": "b ", "timestamp_row": "2025-02-01"},
        {"codice": "B"},
        {"codice": "C"},
        {"codice": None},
    ]

    for _ in range(2):
        store = TableStore(spark, tmp_path)
        merged = incremental.merge_articles(
            store, make_table(spark, "magart", changes), "changes"
        )
        assert values(
            merged,
            "codicearti",
            "outcome",
            "previous_key",
            "previous_key = article_key",
        ) == [
            ("A", "kept", surrogate_keys["A"], True),
            ("C", "inserted", None, None),
            ("b ", "updated", surrogate_keys["B"], True),
        ]
    assert len(set(values(store[ARTICLE.name], ARTICLE.key))) == 3
    assert store[incremental.REJECTED_ARTICLE_CHANGES].count() == 1
