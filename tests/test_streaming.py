"""Tests that streaming jobs match their batch results, given out-of-order input and a restart."""

import random
from datetime import timedelta

import pyarrow.parquet
import pytest

from plantbook.functions.codes import join_key_prefix
from plantbook.operators.hot_keys import HOT_GROUP_ROWS
from plantbook.sources.files import Folder
from plantbook.sources.schemas import EVENTS, NOTIFICATION_LOG, TASKS
from plantbook.sources.store import TableStore
from plantbook.sources.tables import SourceTables
from plantbook.specification import expected_sql
from plantbook.streaming import completions, documents, movements, sinks, throttle_audit
from plantbook.streaming.feeds import read_feed
from plantbook.streaming.lookups import StaticLookup, prune_to_batch_key_ranges
from tests.support import (
    NOW,
    make_arrow_table,
    assert_same_rows,
    get_partition_filters,
    get_physical_plan,
    run_sql,
    make_stress_session,
    values,
)


class StreamingSources:
    """File sources that stream the edge-case tables in random row order: two files initially, a third on restart."""

    def __init__(self, spark, source, folder):
        self.spark = spark
        self.source = source
        self.folder = folder
        self.tables = SourceTables(spark, source)
        self.output = str(folder / "output")
        self.arrived = 2

    def stream(self, table_name):
        table = pyarrow.parquet.read_table(f"{self.source}/{table_name}.parquet")
        row_order = random.Random(table_name).sample(range(len(table)), len(table))
        (self.folder / table_name).mkdir(exist_ok=True)
        for part in range(
            len(list((self.folder / table_name).iterdir())), self.arrived
        ):
            pyarrow.parquet.write_table(
                table.take(row_order[part::3]),
                self.folder / table_name / f"{part}.parquet",
            )
        return read_feed(
            self.spark, str(self.folder / table_name), table_name, files_per_batch=1
        )

    def store(self):
        return TableStore(self.spark, self.output)

    def run(self, start_query):
        """Run the query, simulate a failure before the last batch commits, and restart with the remaining rows."""
        start_query().awaitTermination()
        for commit_file in self.folder.glob("output/**/commits/*1*"):
            commit_file.unlink()
        self.arrived = 3
        resumed_query = start_query()
        resumed_query.awaitTermination()
        assert [progress.batchId for progress in resumed_query.recentProgress] == [1, 2]

    def check(self, result, spec_name):
        assert_same_rows(
            result.toArrow(), run_sql(expected_sql(spec_name), self.source)
        )


@pytest.fixture
def feeds(spark, awkward_folder, tmp_path):
    session = make_stress_session(spark, partitions=2)
    session.conf.set(HOT_GROUP_ROWS, "60")
    return StreamingSources(session, awkward_folder, tmp_path)


def test_movement_fact(feeds):
    feeds.run(
        lambda: movements.load_movements(
            feeds.stream("magmov"), feeds.tables, feeds.store()
        )
    )
    feeds.check(feeds.store()[movements.MOVEMENT_FACT], "stream_fact_magmov")


def test_appended_loads_use_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "_COMPACT_AFTER", 2)
    for batch_count in range(1, 7):
        spark.range(batch_count - 1, batch_count, numPartitions=1).write.mode(
            "append"
        ).parquet(f"{tmp_path}/feed")
        stream = spark.readStream.schema("id bigint").parquet(f"{tmp_path}/feed")
        store = TableStore(spark, tmp_path)
        sinks.append_to_store(
            stream, store, "numbers", lambda batch: batch, None
        ).awaitTermination()
        assert len(store.load_folders("numbers")) == batch_count.bit_count()
        assert values(TableStore(spark, tmp_path)["numbers"], "id") == list(
            range(batch_count)
        )


def test_stock_balances(feeds):
    feeds.run(
        lambda: movements.stream_balances(
            feeds.stream("magmov"), feeds.tables, feeds.store()
        )
    )
    feeds.check(movements.STOCK_BALANCES.read(feeds.store()), "stream_stock_balance")


def test_matched_documents(feeds):
    feeds.run(
        lambda: documents.match_documents(
            feeds.stream("docrig"), feeds.stream("doctes"), feeds.output
        )
    )
    feeds.check(feeds.spark.read.parquet(feeds.output), "stream_match_documents")


def test_matching_uses_no_state_operators_and_recovers_interrupted_batch(
    feeds, monkeypatch
):
    def start_query():
        return documents.match_documents(
            feeds.stream("docrig"), feeds.stream("doctes"), feeds.output
        )

    def fail_after_first_move(source, name, target):
        if any(filename.endswith(".parquet") for filename in target.names()):
            raise OSError("stopped midway")
        original_move(source, name, target)

    feeds.arrived, original_move = 3, Folder.move
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped midway"
    ):
        patch.setattr(Folder, "move", fail_after_first_move)
        start_query().awaitTermination()
    resumed_query = start_query()
    resumed_query.awaitTermination()
    assert [progress.stateOperators for progress in resumed_query.recentProgress] == [
        [],
        [],
        [],
    ]
    feeds.check(feeds.spark.read.parquet(feeds.output), "stream_match_documents")


def test_matching_rejects_output_folder_with_file_sink_metadata(feeds):
    (feeds.folder / "output" / "_spark_metadata").mkdir(parents=True)
    with pytest.raises(ValueError, match="new folder"):
        documents.match_documents(
            feeds.stream("docrig"), feeds.stream("doctes"), feeds.output
        )


def test_stored_rows_are_pruned_to_batch_key_ranges(spark):
    stored = spark.range(1_000).selectExpr(
        "format_string('%dx%03d', id div 500, id % 500) AS key"
    )
    batch = spark.sql("SELECT * FROM VALUES '0x005', '0x007', '1x200' AS batch(key)")
    pruned = prune_to_batch_key_ranges(stored, batch, "key", join_key_prefix("key", 1))
    assert values(pruned, "key") == ["0x005", "0x006", "0x007", "1x200"]
    assert prune_to_batch_key_ranges(
        stored, batch.limit(0), "key", join_key_prefix("key", 1)
    ).isEmpty()


def test_due_times(feeds):
    feeds.run(
        lambda: completions.stream_due_times(
            feeds.stream(EVENTS), feeds.tables, feeds.store()
        )
    )
    feeds.check(completions.DUE_TIMES.read(feeds.store()), "stream_next_due")


def test_completion_windows(feeds):
    feeds.run(
        lambda: completions.stream_completion_windows(
            feeds.stream(EVENTS), feeds.tables[TASKS], feeds.store()
        )
    )
    feeds.check(
        completions.COMPLETION_WINDOWS.read(feeds.store()), "stream_completion_windows"
    )


def test_throttle_verdicts(feeds):
    feeds.run(
        lambda: throttle_audit.stream_throttle_verdicts(
            feeds.stream(NOTIFICATION_LOG), feeds.store()
        )
    )
    feeds.check(
        throttle_audit.current_verdicts(feeds.store()), "stream_reminder_throttle"
    )


def test_static_lookup_is_pruned_to_key_ranges_of_small_batch(strained):
    lookup = StaticLookup(
        strained.range(240).selectExpr("format_string('%04d', id) AS key"), "key"
    )
    pruned = lookup.near(
        strained.range(1).selectExpr(
            "explode(array('0005', '0007', '0200', '!', NULL)) AS key"
        )
    )
    assert values(pruned, "key") == ["0005", "0006", "0007", "0200"]
    assert "_part" in get_partition_filters(pruned)
    assert lookup.near(strained.range(0).selectExpr("string(id) AS key")).isEmpty()


def test_static_lookup_finds_all_sparse_keys_with_bounded_number_of_range_filters(
    strained,
):
    df = strained.range(1_200).selectExpr("if(id < 60, NULL, id div 2) AS key")
    batch_keys = [*range(30, 600, 7), 599]
    pruned = StaticLookup(df, "key").near(
        strained.createDataFrame(
            [(key,) for key in [*batch_keys, -1, None]], "key long"
        )
    )
    assert [key for key in values(pruned, "key") if key in batch_keys] == sorted(
        batch_keys * 2
    )
    (condition,) = [
        line
        for line in get_physical_plan(pruned).splitlines()
        if line.startswith("Condition")
    ]
    assert condition.count(">=") <= 16


def test_static_lookup_is_not_partitioned_for_batch_of_equal_size(strained):
    df = strained.range(240).toDF("key")
    result = StaticLookup(df, "key").near(df)
    assert values(result, "key") == list(range(240))
    assert not [file for file in result.inputFiles() if "_part=" in file]


@pytest.mark.parametrize("size", [0, 30])
def test_static_lookup_without_keys_matches_nothing(strained, size):
    lookup = StaticLookup(strained.range(size).selectExpr("string(NULL) AS key"), "key")
    assert lookup.near(
        strained.sql("SELECT explode(array('', 'a', NULL)) AS key")
    ).isEmpty()


def test_late_arriving_notification_recomputes_subsequent_verdicts(feeds):
    def ingest_notifications(days_by_id):
        # The email address is synthetic.
        throttle_key = {"task_id": 1, "recipient_email": "ada@example.com"}
        rows = [
            {"id": log_id, "sent_at": NOW + timedelta(days), **throttle_key}
            for log_id, days in days_by_id.items()
        ]
        pyarrow.parquet.write_table(
            make_arrow_table(NOTIFICATION_LOG, rows), folder / f"{len(rows)}.parquet"
        )
        log_stream = read_feed(feeds.spark, str(folder), NOTIFICATION_LOG)
        throttle_audit.stream_throttle_verdicts(
            log_stream, feeds.store()
        ).awaitTermination()
        return dict(
            values(
                throttle_audit.current_verdicts(feeds.store()), "log_id", "blocked_by"
            )
        )

    folder = feeds.folder / "log"
    folder.mkdir()
    assert ingest_notifications({1: 1, 2: 8, 3: 9}) == {1: None, 2: 1, 3: None}
    assert ingest_notifications({4: 0}) == {1: 4, 2: None, 3: 2, 4: None}

    affected_keys = throttle_audit.VERDICTS.read(feeds.store()).withColumnRenamed(
        "sent_at", "reach"
    )
    assert "bucket" in get_partition_filters(
        throttle_audit.read_affected_verdicts(feeds.store(), affected_keys)
    )
