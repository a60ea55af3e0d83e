"""Tests for the sales reports, using hand-calculated edge cases."""

from datetime import date
from decimal import Decimal

import pytest

from plantbook.sales import queries
from tests.support import codes, documents, values

MARCH_DATE = "2025-03-04"


def make_invoice(invoice_date, *line_totals, article="A", **header):
    return (
        "FA",
        invoice_date,
        header,
        [{"codicearti": article, "prezzotot": total} for total in line_totals],
    )


def test_sales_are_totaled_by_fiscal_class_and_zero_rate_is_treated_as_euro(on):
    tables = documents(
        make_invoice(MARCH_DATE, 10, None, eurocambio=0),
        ("oc", MARCH_DATE, {"eurocambio": "0.5"}, [{"prezzotot": 7}]),
        ("", MARCH_DATE, {}, [{"prezzotot": 2}]),
        ("DD", MARCH_DATE, {}, []),
        make_invoice("2014-12-31", 99),
    )
    assert values(on(queries.sales_by_fiscal_class, **tables)) == [
        ("2025-03", 3, Decimal("3.5"), 0, 10, 2)
    ]


def test_calendar_report_includes_days_without_sales(on):
    daily_sales = on(
        queries.sales_by_calendar_day,
        **documents(make_invoice(MARCH_DATE, 1, 2), make_invoice(MARCH_DATE, 4)),
    )
    measures = values(daily_sales, "invoice_count", "line_count", "amount_eur")
    assert measures == [(0, 0, 0)] * 7_669 + [(2, 3, 7)]


def test_subtotals_are_distinguishable_from_unknown_groups(on):
    tables = documents(
        make_invoice(MARCH_DATE, 5), make_invoice(MARCH_DATE, 3, article="UNKNOWN")
    )
    assert values(
        on(
            queries.sales_subtotals,
            **tables,
            magart=codes("A", gruppo="g"),
            maggrp=codes("G"),
        )
    ) == [
        ("all", None, None, None, 2, 8),
        ("class", 2025, "G", None, 1, 5),
        ("class", 2025, None, None, 1, 3),
        ("group", 2025, "G", None, 1, 5),
        ("group", 2025, None, None, 1, 3),
        ("year", 2025, None, None, 2, 8),
    ]


def test_trailing_year_spans_twelve_calendar_months(on):
    amounts = {
        "2024-03-31": 1,
        "2024-04-01": 10,
        "2025-01-15": 100,
        "2025-03-01": 1_000,
    }
    tables = documents(
        *(make_invoice(day, amount, codicecf="c") for day, amount in amounts.items())
    )
    assert values(on(queries.customer_sales_trend, **tables, anagrafe=codes("C")))[
        2:
    ] == [
        ("C", "2025-01", 100, 100, 111, None),
        ("C", "2025-03", 1_000, 1_100, 1_110, 1),
    ]


def test_top_customers_breaks_ties_by_lowest_code(on):
    customers = "ABCDEFGHIJK"
    tables = documents(
        *(
            make_invoice(MARCH_DATE, 9 if code == "K" else 1, codicecf=code)
            for code in customers
        )
    )
    top_customers = on(
        queries.top_customers_by_province, **tables, anagrafe=codes(*customers)
    )
    assert values(top_customers, "position", "customer_code") == list(
        enumerate("KABCDEFGHI", start=1)
    )


@pytest.mark.parametrize(("scale", "rate"), [(1, "0.000001"), (10**8, 999_999_999_999)])
def test_preceding_share_of_exactly_80_or_95_percent_starts_next_abc_class(
    on, scale, rate
):
    def get_abc_classes(**amounts):
        invoices = [
            make_invoice(MARCH_DATE, amount, article=code, eurocambio=rate)
            for code, amount in amounts.items()
        ]
        tables = documents(*invoices, make_invoice("2024-11-30", 500, article="D"))
        rows = values(
            on(queries.article_abc_classes, **tables, magart=codes(*"ABCD")),
            "article_code",
            "abc_class",
        )
        return "".join(abc_class for _, abc_class in rows)

    assert get_abc_classes(A=80 * scale, B=15 * scale, C=5 * scale) == "ABCC"
    assert (
        get_abc_classes(A=80 * scale, B=15 * scale, C=f"{5 * scale}.00000001") == "AABC"
    )


def test_order_is_overdue_from_day_after_promised_date(on):
    def make_order(promised_date, open_qty, price):
        return (
            "OC",
            MARCH_DATE,
            {"dataconseg": promised_date, "eurocambio": 2},
            [{"quantitare": open_qty, "prezzoun": price}],
        )

    orders = [
        ("2025-11-30", 2, 5),
        ("2025-12-01", 3, None),
        ("1899-12-30", 1, 1),
        (MARCH_DATE, 0, 9),
    ]
    tables = documents(*(make_order(*terms) for terms in orders))
    assert values(on(queries.open_order_backlog, **tables)) == [
        ("OC", None, 3, 6, 22, 2, date(2025, 11, 30))
    ]


def test_missing_rate_is_forward_filled_with_max_rate_of_latest_quoted_day(on):
    rates = [
        ("03-01", None),
        ("03-02", "0.8"),
        ("03-02", "0.9"),
        ("03-05", 0),
        ("03-06", "2"),
    ]
    tables = documents(
        *(
            make_invoice(f"2025-{day}", valuta="usd ", eurocambio=rate)
            for day, rate in rates
        )
    )
    filled = values(
        on(queries.fill_exchange_rates, **tables),
        "day(datadoc)",
        "currency",
        "rate_date",
        "filled_rate",
    )
    assert filled == [
        (1, "USD", None, None),
        (5, "USD", date(2025, 3, 2), Decimal("0.9")),
    ]


def test_lead_times_exclude_weekends_and_use_discrete_percentiles(on):
    promised_dates = ["03-06", "03-09", "03-10", "03-14", "03-21"]
    tables = documents(
        *(
            ("OF", "2025-03-07", {"dataconseg": f"2025-{day}"}, [])
            for day in promised_dates
        )
    )
    assert values(on(queries.order_lead_times, **tables)) == [
        ("2025-03", "OF", 4, 4.0, 1, 10)
    ]


def test_article_pairs_require_three_distinct_invoices(on):
    baskets = ["ABC", "ABCCC", "AB", "A", "C", "?"]
    tables = documents(
        *(
            ("FB", None, {}, [{"codicearti": code} for code in basket])
            for basket in baskets
        )
    )
    pairs = on(queries.articles_invoiced_together, **tables, magart=codes(*"ABC"))
    assert values(pairs) == [("A", "B", 3, 4, 3, 1.25)]


def test_price_at_exactly_five_times_lower_median_is_not_an_outlier(on):
    prices = ["1.99999999", 2, 10, 11, 50, "50.00000001", 0]
    tables = documents(
        ("FI", None, {}, [{"codicearti": "A", "prezzoun": price} for price in prices])
    )
    assert values(
        on(queries.price_outliers, **tables, magart=codes("A")),
        "price_eur",
        "median_eur",
        "side",
    ) == [
        (Decimal("1.99999999"), 10, "low"),
        (Decimal("50.00000001"), 10, "high"),
    ]


def test_margin_uses_max_same_day_cost_and_ignores_future_costs(on):
    line = {"codicearti": "A", "quantita": 2, "prezzotot": 20}
    tables = documents(
        ("FA", "2025-02-28", {}, [line]),
        ("FA", MARCH_DATE, {}, [line, line | {"quantita": None}]),
    )
    costs = [(MARCH_DATE, 3), (MARCH_DATE, 4), ("2025-03-05", 9), ("2025-02-01", 0)]
    magmov = [
        {"codicearti": "A", "datamov": day, "ultcosto": cost} for day, cost in costs
    ]
    assert values(
        on(queries.invoice_margin, **tables, magmov=magmov, magart=codes("A"))
    ) == [
        ("2025-02", "A", 1, 0, None, None, None),
        ("2025-03", "A", 2, 1, 20, 8, 12),
    ]


def test_margin_preserves_precision_at_max_quantity_and_cost(on):
    max_decimal = "999999999999.999999"
    tables = documents(
        (
            "FA",
            MARCH_DATE,
            {},
            [{"codicearti": "A", "quantita": max_decimal, "prezzotot": "0.00000001"}],
        )
    )
    magmov = [{"codicearti": "A", "datamov": MARCH_DATE, "ultcosto": max_decimal}]
    margins = on(queries.invoice_margin, **tables, magmov=magmov, magart=codes("A"))
    assert (
        dict(margins.dtypes)["margin_eur"]
        == dict(margins.dtypes)["cost_eur"]
        == "decimal(38,14)"
    )
    assert values(margins, "cost_eur", "margin_eur") == [
        (
            Decimal("999999999999999998000000.000000000001"),
            Decimal("-999999999999999997999999.999999990001"),
        )
    ]


def test_duplicate_clusters_link_by_vat_or_tax_code_ignoring_zeros_and_cross_column_matches(
    on,
):
    tax_ids = {
        "A": ("v1", None),
        "B": ("V1", "T1"),
        "C": ("00", "T1"),
        "D": ("00", "V1"),
    }
    anagrafe = [
        {"codice": code, "partiva": vat, "codfiscale": tax}
        for code, (vat, tax) in tax_ids.items()
    ]
    clusters = on(queries.customer_duplicate_clusters, anagrafe=anagrafe)
    assert values(clusters) == [
        ("A", "A", 3),
        ("B", "A", 3),
        ("C", "A", 3),
        ("D", "D", 1),
    ]


def test_customer_count_deduplicates_across_years_and_excludes_blank_codes(on):
    purchases = [
        (MARCH_DATE, "c"),
        (MARCH_DATE, "C "),
        (MARCH_DATE, " "),
        ("2024-01-01", "C"),
        ("2024-01-01", "D"),
    ]
    tables = documents(
        *(make_invoice(day, 1, codicecf=code) for day, code in purchases)
    )
    customer_counts = on(
        queries.approx_customers_per_article, **tables, magart=codes("A")
    )
    assert values(customer_counts) == [
        ("A", 2024, 2, 2),
        ("A", 2025, 3, 1),
        ("A", None, 5, 2),
    ]


def test_line_amount_quantiles_over_100_values(on):
    quantiles = on(
        queries.approx_line_amount_quantiles,
        **documents(make_invoice(MARCH_DATE, None, *range(-9, 91))),
    )
    assert values(quantiles) == [("2025-03", 100, 40, 80, 89)]
