"""Predict the probability that a maintenance cycle finishes late from the task's previous cycles."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from plantbook.functions.dates import sql_literal
from plantbook.maintenance.compliance import completion_cycles
from plantbook.operators.running import RunningAggregate, with_running_aggregates
from plantbook.sources.schemas import EVENTS
from plantbook.sources.scratch import materialize
from plantbook.sources.tables import Tables

# All features are known at cycle start: the task's smoothed log-odds of being late, mean delay and time to deadline.
_FEATURES = (
    "ln((coalesce(earlier_late, 0) + 1) / (coalesce(earlier - earlier_late, 0) + 1))",
    "coalesce(earlier_delay / (earlier + 1), 0)",
    "ln(1 + greatest(datediff(date(deadline), date(started_at)), 0))",
)


def predict_late_risk(tables: Tables, cutoff: datetime, as_of: datetime) -> DataFrame:
    """Fit a logistic regression on cycles that ended before `cutoff`, and score those that started at or after it.

    Returns `task_id`, the cycle's end time `done_at`, the label `was_late` and the predicted probability `risk`.
    """
    history = with_running_aggregates(
        completion_cycles(tables, as_of).select(
            "task_id", "started_at", "deadline", "done_at", "days_late"
        ),
        ["task_id"],
        ["done_at"],
        sized_by=tables[EVENTS],
        earlier=RunningAggregate("sum", "1", rows="before"),
        earlier_late=RunningAggregate("sum", "int(days_late > 0)", rows="before"),
        earlier_delay=RunningAggregate("sum", "asinh(days_late)", rows="before"),
    )
    features_sql = f"array({', '.join(_FEATURES)}) AS profile"
    label_sql = "days_late > 0 AS was_late"
    features_df = materialize(
        history.selectExpr("task_id", "started_at", "done_at", label_sql, features_sql)
    )
    train_df = features_df.filter(f"done_at < {sql_literal(cutoff)}")
    test_df = features_df.filter(f"started_at >= {sql_literal(cutoff)}")

    label_counts = dict(train_df.groupBy("was_late").count().collect())
    if len(label_counts) < 2:
        base_rate = (label_counts.get(True, 0) + 1) / (sum(label_counts.values()) + 2)
        return test_df.select(
            "task_id", "done_at", "was_late", lit(base_rate).alias("risk")
        )

    input_columns = {
        "features": array_to_vector("profile"),
        "label": expr("double(was_late)"),
    }
    model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(
        train_df.withColumns(input_columns)
    )
    risk = vector_to_array("probability")[1].alias("risk")
    return model.transform(test_df.withColumns(input_columns)).select(
        "task_id", "done_at", "was_late", risk
    )
