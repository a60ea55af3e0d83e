"""Tests for the table store, scratch folder, delimited text exports and database extract."""

import csv
import gzip
import io
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow
import pytest
from pyspark.sql.functions import col, expr
from plantbook.sources.delimited import TextFormat, load_export, write_export
from plantbook.sources.schemas import EVENTS, SCHEMAS
from plantbook.sources.scratch import materialize, scratch_folder, shared_folder
from plantbook.sources.store import ConcurrentPublicationError, TableStore
from tests.support import get_file_mtimes, make_table, values


def test_publish_is_atomic_across_tables(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.publish() as publication:
        publication.replace("first", spark.range(2))
    with pytest.raises(ZeroDivisionError), store.publish() as publication:
        publication.replace("first", spark.range(5))
        publication.append("second", spark.range(5))
        assert list(TableStore(spark, tmp_path)) == ["first"]
        raise ZeroDivisionError

    for reader in (store, TableStore(spark, tmp_path)):
        assert list(reader) == ["first"]
        assert values(reader["first"], "id") == [0, 1]


def test_store_appends_to_base_table_without_copying_it(spark, tmp_path):
    store = TableStore(spark, tmp_path, base={"numbers": spark.range(3)})
    with store.publish("more") as publication:
        publication.append("numbers", spark.range(3, 5))
    assert values(store["numbers"], "id") == [0, 1, 2, 3, 4]
    assert values(TableStore(spark, tmp_path)["numbers"], "id") == [3, 4]

    with store.publish() as publication:
        publication.replace("numbers", store["numbers"].filter("id % 2 = 0"))
    assert values(store["numbers"], "id") == [0, 2, 4]
    assert values(store.batch_rows("more", "numbers"), "id") == [3, 4]


@pytest.mark.parametrize("flagged", [[], [1], [0, 1, 2]])
def test_single_write_splits_valid_and_flagged_rows(spark, tmp_path, flagged):
    df = spark.range(3).select(
        "id", col("id").isin(flagged).alias("bad"), expr("nullif(id, 2) AS part")
    )
    with TableStore(spark, tmp_path).publish() as publication:
        assert (
            values(
                publication.replace_sifted("good", df, "bad", partition_by=["part"]),
                "id",
            )
            == flagged
        )
    store = TableStore(spark, tmp_path)
    assert values(store["good"]) == [
        row for row in [(0, 0), (1, 1), (2, None)] if row[0] not in flagged
    ]


def test_publish_rejects_duplicate_batches_schema_mismatches_and_concurrent_writers(
    spark, tmp_path
):
    store = TableStore(spark, tmp_path)
    concurrent_store = TableStore(spark, tmp_path)
    with store.publish("once") as publication:
        publication.create("numbers", "id bigint")
    with pytest.raises(ValueError, match="already published"), store.publish("once"):
        pass
    with pytest.raises(
        ValueError, match="holds struct<id:bigint>"
    ), store.publish() as publication:
        publication.append("numbers", spark.range(1).selectExpr("string(id) AS id"))
    with pytest.raises(ConcurrentPublicationError), concurrent_store.publish():
        pass
    assert store["numbers"].isEmpty()


def test_reader_resolves_latest_version(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    for version in range(1, 14):
        with store.publish() as publication:
            publication.note("written", version)
        assert TableStore(spark, tmp_path).note("written") == version


def test_scratch_folder_uses_session_checkpoint_dir(spark, tmp_path):
    context = SimpleNamespace(getCheckpointDir=lambda: "set", master="yarn")
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert scratch_folder(session, "test").startswith("hdfs:///shared/plantbook/test-")

    assert values(materialize(spark.range(2)), "id") == [0, 1]
    assert get_file_mtimes(spark.sparkContext.getCheckpointDir().removeprefix("file:"))


def test_cluster_does_not_fall_back_to_local_folder():
    context = SimpleNamespace(
        getCheckpointDir=lambda: None, master="local-cluster[2,1,1024]"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.fixture(scope="module")
def notes():
    # Synthetic strings designed to stress quoting, escaping and parsing.
    rng = random.Random(11)
    tokens = [
        '"',
        ";",
        "\t",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\\",
        "\\N",
        "#",
        "è",
        "日",
        "null",
        "\0",
    ]
    return [
        None,
        "",
        *tokens,
        *("".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(400)),
        "x" * 30_000,
    ]


@pytest.mark.parametrize("delimiter", [";", "\t"])
def test_export_round_trip_preserves_arbitrary_text(spark, tmp_path, notes, delimiter):
    events = make_table(
        spark,
        EVENTS,
        [{"done_at": "2024-03-31 02:30:00.250000", "notes": note} for note in notes],
    )
    write_export(events, str(tmp_path / "export"), TextFormat(delimiter))
    loaded = load_export(
        TableStore(spark, tmp_path / "store"),
        str(tmp_path / "export"),
        EVENTS,
        TextFormat(delimiter),
    )
    assert values(loaded) == values(events)


@pytest.mark.parametrize(
    ("name", "pack"), [("events.csv", bytes), ("events.csv.gz", gzip.compress)]
)
def test_load_preserves_embedded_newlines_in_crlf_files(
    spark, tmp_path, notes, name, pack
):
    buffer = io.StringIO(newline="")
    rows = [
        SCHEMAS[EVENTS].types,
        *([event_id, None, None, None, note] for event_id, note in enumerate(notes)),
    ]
    csv.writer(
        buffer, delimiter=";", quoting=csv.QUOTE_STRINGS, lineterminator="\r\n"
    ).writerows(rows)
    (tmp_path / name).write_bytes(pack(buffer.getvalue().encode()))
    loaded = load_export(
        TableStore(spark, tmp_path / "store"), str(tmp_path / name), EVENTS
    )
    assert values(loaded, "id", "notes") == list(enumerate(notes))


def test_load_quarantines_malformed_records_and_is_idempotent(spark, tmp_path):
    # Synthetic malformed records: an invalid date, too few fields and too many fields.
    malformed_records = ["A;L2;;00/00/0000;;", "A;L3", "A;L4;;;;;extra"]
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    lines = [
        "codicearti;codice;descrizion;datascad;timestamp_row;username",
        'A;L1;"";29/02/2024;;',
        *malformed_records,
    ]
    (export_dir / "lots.csv").write_text("\n".join(lines) + "\n")

    for _ in range(2):
        store = TableStore(spark, tmp_path / "store")
        load_export(store, str(export_dir), "lotti")
    assert values(store["lotti"]) == [("A", "L1", "", date(2024, 2, 29), None, None)]
    assert values(store["unparsed_lotti"], "raw_text") == malformed_records
    assert {Path(file).name for file in values(store["unparsed_lotti"], "file")} == {
        "lots.csv"
    }


def test_incremental_load_ingests_new_files_once_and_rejects_modified_files(
    spark, tmp_path
):
    def load():
        return values(
            load_export(
                TableStore(spark, tmp_path / "store"), str(export_dir), "maggrp"
            ),
            "codice",
            "livello",
        )

    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "first.csv").write_bytes(b"codice;descrizion;livello\nG1;Viti;1\n")
    assert load() == [("G1", 1)]
    (export_dir / "second [1].csv").write_bytes(
        b"codice;descrizion;livello\r\nG2;Dadi;2\r\nG3;;\r\n"
    )
    assert load() == [("G2", 2), ("G3", None)]
    assert load() == []
    assert TableStore(spark, tmp_path / "store")["maggrp"].count() == 3

    (export_dir / "first.csv").write_bytes(
        b"codice;descrizion;livello\nG1;Viti;1\nG4;;\n"
    )
    with pytest.raises(ValueError, match="first.csv"):
        load()
