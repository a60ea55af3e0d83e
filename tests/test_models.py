"""Tests that the models score exactly the expected rows and are accurate on held-out data."""

from datetime import date, datetime

import numpy
import pytest
from pyspark.sql.functions import lit

from plantbook.models import article_groups, demand, lateness, queries, segments
from plantbook.operators.relational import conform_to_schema
from plantbook.reports import discover_queries
from plantbook.sources.schemas import EVENTS, RULES, SCHEMAS, TASKS
from plantbook.sources.tables import SourceTables
from plantbook.specification import expected_sql
from tests.support import (
    NOW,
    assert_same_rows,
    make_completion,
    make_tables,
    make_rule,
    run_sql,
    values,
)


def is_large(data_dir):
    return data_dir.endswith("sf0.1")


def test_late_cycles_get_higher_risk_scores(spark, large_or_awkward):
    predictions = queries.late_completion_risk(spark, large_or_awkward).toArrow()
    assert_same_rows(
        predictions,
        run_sql(expected_sql("held_out_cycles"), large_or_awkward),
        ["risk"],
    )
    cycles = predictions.to_pandas()
    assert cycles.risk.between(0, 1).all()
    if is_large(large_or_awkward):
        late_count = cycles.was_late.sum()
        on_time_count = (~cycles.was_late).sum()
        concordant_pairs = (
            cycles.risk.rank()[cycles.was_late].sum()
            - late_count * (late_count + 1) / 2
        )
        assert concordant_pairs / (late_count * on_time_count) > 0.75


def test_risk_score_has_no_target_leakage(spark):
    def predict_risk(last_completion_date):
        completion_dates = [
            "2025-01-05",
            "2025-02-01",
            "2025-02-03",
            "2025-04-01",
            "2025-06-10",
            last_completion_date,
        ]
        tables = {
            TASKS: [{}],
            RULES: [make_rule(1, "WEEKLY", 1)],
            EVENTS: [make_completion(1, day) for day in completion_dates],
        }
        return values(
            lateness.predict_late_risk(
                make_tables(spark, **tables), datetime(2025, 6, 1), NOW
            ),
            "risk",
            "was_late",
        )

    ((on_time_risk, on_time_label),), ((late_risk, late_label),) = predict_risk(
        "2025-06-11"
    ), predict_risk("2025-11-11")
    assert on_time_risk == pytest.approx(late_risk) and late_label and not on_time_label


def test_forecast_ignores_data_from_forecast_period(spark, awkward_folder):
    tables = dict(SourceTables(spark, awkward_folder))
    history_tables = tables | {
        "doctes": tables["doctes"].where("datadoc < DATE '2025-09-01'")
    }
    full_data_forecast, history_only_forecast = (
        values(demand.demand_forecast(t, date(2025, 9, 1), 3), "forecast_qty")
        for t in (tables, history_tables)
    )
    assert full_data_forecast == pytest.approx(history_only_forecast)


def test_identical_customers_share_one_segment(spark):
    customers_df = spark.range(3).selectExpr(
        "id", "5 AS recency_days", "1 AS invoice_count", "-2.0 AS amount_eur"
    )
    assert values(segments.with_segment(customers_df, 5), "segment") == [0, 0, 0]


def test_group_suggestions_ignore_case_and_handle_missing_descriptions(spark):
    training_articles = [("Vite inox", "G1"), ("vite", "G1"), ("Relè", "G2")]
    articles = [*training_articles, ("RELE 12", None), ("relè", "G9"), (None, None)]
    magart = [
        {"codice": code, "descrizion": description, "gruppo": group}
        for code, (description, group) in enumerate(articles)
    ]
    staging = make_tables(
        spark, magart=magart, maggrp=[{"codice": "G1"}, {"codice": "G2"}]
    )
    suggestions_df = article_groups.suggest_groups(staging, NOW)
    assert values(suggestions_df, "article_code", "suggested_group") == [
        ("3", "G2"),
        ("4", "G2"),
        ("5", "G1"),
    ]

    staging_without_tokens = staging | {
        "magart": staging["magart"].withColumn("descrizion", lit("123"))
    }
    assert (
        values(
            article_groups.suggest_groups(staging_without_tokens, NOW),
            "suggested_group",
        )
        == ["G1"] * 3
    )


def test_group_suggestions_use_rare_tokens(spark):
    token_expr = "translate(string(id % 100000), '0123456789', 'abcdefghij')"
    updated_at_expr = "if(id < 100000, NULL, TIMESTAMP_NTZ '2030-01-01')"
    columns = [
        "id AS codice",
        f"{token_expr} AS descrizion",
        "'G' || id % 4 AS gruppo",
        f"{updated_at_expr} AS timestamp_row",
    ]
    staging = make_tables(
        spark, maggrp=[{"codice": f"G{number}"} for number in range(4)]
    )
    staging["magart"] = conform_to_schema(
        spark.range(200_000).selectExpr(*columns), SCHEMAS["magart"].types
    )
    assert values(
        article_groups.suggest_groups(staging, NOW),
        "count_if(suggested_group = actual_group)",
    ) == [100_000]


@pytest.mark.parametrize("query", discover_queries(("models",)).values())
def test_empty_tables_give_empty_results(spark, empty_folder, query):
    assert query(spark, empty_folder).isEmpty()
