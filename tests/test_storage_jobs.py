"""Tests for snapshots, merges, exports, partitioned loads and compaction."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from auditlake.plans import storage_layout, warehouse
from auditlake.sources.delimited import read_delimited, write_delimited
from auditlake.sources.snapshots import SnapshotTable
from auditlake.sources.tables import read_table
from auditlake.workspace import scratch_database
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows, table_rows

EVENT_SCHEMA = (
    "event_id string, event_time timestamp_ntz, event_name string, error_code string"
)
DAY_1, DAY_2, DAY_3 = (datetime(2024, 3, day) for day in (1, 2, 3))


def test_snapshot_overwrites_only_specified_partitions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), day_of="event_time")
    table.write(
        spark.createDataFrame(
            [("a", DAY_1, "x", None), ("b", DAY_2, "x", None), ("c", None, "x", None)],
            EVENT_SCHEMA,
        )
    )
    day_1_files = table.read([DAY_1.date()]).inputFiles()

    table.write(
        spark.createDataFrame([("d", None, "y", None)], EVENT_SCHEMA),
        days=[DAY_2.date(), None],
    )
    assert sorted(collect_rows(table.read().select("event_id"))) == [("a",), ("d",)]
    assert table.read([DAY_1.date()]).inputFiles() == day_1_files
    assert table.read([date(2000, 1, 1)]).isEmpty()
    with pytest.raises(ValueError, match="out of range"):
        table.write(
            spark.createDataFrame([("e", DAY_3, "y", None)], EVENT_SCHEMA), days=[None]
        )
    with pytest.raises(ValueError, match="already at version"):
        table.write(table.read(), version=1)

    active_files = table.read().inputFiles()
    (rejected_write_dir,) = table.superseded_folders()
    assert not any(rejected_write_dir in file for file in active_files)


def test_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    table = warehouse.EventTable(spark, str(tmp_path))
    initial_rows = [
        ("same", DAY_1, "n", None),
        ("moved", DAY_1, "n", "E"),
        ("other", DAY_3, "n", None),
    ]
    table.create(spark.createDataFrame(initial_rows, EVENT_SCHEMA))
    source_df = spark.createDataFrame(
        [initial_rows[0], ("moved", DAY_2, "n", None), ("new", None, None, None)],
        EVENT_SCHEMA,
    )

    def fail_commit(*_):
        raise OSError("stopped before the manifest")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr("auditlake.sources.filesystem.VersionLog.add", fail_commit)
        table.merge(source_df)
    assert_same_rows(
        collect_rows(table.read(since_version=1).drop("change")), initial_rows
    )

    expected = [
        (*initial_rows[0], "unchanged"),
        ("moved", DAY_2, "n", None, "updated"),
        (*initial_rows[2], "unchanged"),
        ("new", None, None, None, "inserted"),
    ]
    assert_same_rows(collect_rows(table.read(table.merge(source_df))), expected)
    assert_same_rows(
        collect_rows(table.read(table.merge(source_df))),
        [(*row[:-1], "unchanged") for row in expected],
    )


def test_invalid_lines_are_quarantined_unchanged(spark, made_up_tables, tmp_path):
    lines_df = read_table(spark, made_up_tables, "flat_lines")
    verdicts = {
        (key, line_no): verdict
        for _, key, line_no, verdict in collect_rows(
            warehouse.validate_records(lines_df, str(tmp_path))
        )
    }
    expected = [
        (row["flat_key"], row["line_no"], row["line"], verdict)
        for row in table_rows(made_up_tables, "flat_lines")
        if (verdict := verdicts[row["flat_key"], row["line_no"]]) != "ok"
    ]
    quarantined_df = SnapshotTable(spark, str(tmp_path)).read()
    assert_same_rows(
        collect_rows(quarantined_df.select("flat_key", "line_no", "line", "verdict")),
        expected,
    )


def test_deduplicate_preserves_whole_rows_and_is_idempotent(spark, made_up_tables):
    events_df = read_table(spark, made_up_tables, "audit_events")
    deduplicated_df = warehouse.deduplicate(events_df).select(events_df.columns)
    assert deduplicated_df.exceptAll(events_df).isEmpty()
    assert warehouse.deduplicate(deduplicated_df).filter("n_copies > 1").isEmpty()


def test_delimited_round_trip_preserves_values(spark, tables, tmp_path):
    events_df = read_table(spark, tables, "audit_events").drop("resources")
    write_delimited(events_df, str(tmp_path / "out"))
    assert all(file.suffix == ".gz" for file in (tmp_path / "out").glob("part-*"))
    assert_same_rows(
        collect_rows(read_delimited(spark, str(tmp_path / "out"), events_df.schema)),
        collect_rows(events_df),
    )


def test_late_load_appends_to_existing_partitions_and_is_idempotent(spark, tmp_path):
    table_name = f"{scratch_database(spark)}.events"
    schema = "event_id string, event_time timestamp_ntz, region string"
    initial_rows = [("a", DAY_1, "007"), ("a", DAY_1, "007")]
    late_rows = [("b", DAY_1, "007"), ("c", DAY_2, "x/y")]
    for load_id, rows in (("1", initial_rows), ("2", late_rows), ("2", late_rows)):
        storage_layout.load_events(
            spark.createDataFrame(rows, schema), str(tmp_path), table_name, load_id
        )
    assert_same_rows(
        collect_rows(
            spark.table(table_name).select("event_id", "event_time", "region")
        ),
        initial_rows + late_rows,
    )
    assert (tmp_path / "event_day=2024-03-01" / "region=007").is_dir()


def test_query_folder_merges_parquet_schemas(spark, tmp_path):
    table_name = f"{scratch_database(spark)}.old"
    for part, columns in (("x", "1 AS a"), ("y", "2 AS a, 'new' AS `b.c`")):
        spark.sql(f"SELECT {columns}").write.parquet(str(tmp_path / f"part={part}"))
        result_df = storage_layout.query_folder(
            spark, str(tmp_path), table_name, f"SELECT * FROM {table_name}"
        )
    assert_same_rows(collect_rows(result_df), [(1, None, "x"), (2, "new", "y")])


def test_compaction_counts(spark, tables):
    rows_by_day = plain.group_by_key(
        (row["written_at"].date(), row) for row in table_rows(tables, "flat_lines")
    )
    expected = [
        (
            day,
            len({row["flat_key"] for row in rows}),
            len(rows),
            sum(len(row["line"].encode()) for row in rows),
            1,
        )
        for day, rows in rows_by_day.items()
    ]
    assert_same_rows(
        collect_rows(storage_layout.compact_small_files(spark, tables)), expected
    )


def test_compaction_splits_large_partitions_and_overwrites_only_affected_days(
    spark, made_up_tables, tmp_path
):
    lines_df = read_table(spark, made_up_tables, "flat_lines")
    compacted_df = storage_layout.compact_lines(
        lines_df, str(tmp_path), file_bytes=10_000
    )
    assert_same_rows(
        collect_rows(compacted_df.select(lines_df.columns)), collect_rows(lines_df)
    )
    assert len(list(tmp_path.glob("day=2024-04-01/*.parquet"))) > 1

    rerun_df = storage_layout.compact_lines(
        lines_df.filter(F.day("written_at") == 1), str(tmp_path)
    )
    assert_same_rows(
        collect_rows(rerun_df.select(lines_df.columns)), collect_rows(lines_df)
    )
    assert len(list(tmp_path.glob("day=2024-04-01/*.parquet"))) == 1
