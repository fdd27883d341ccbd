from datetime import date, timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    crash_at_commit,
    table,
    utc,
    wall,
)
from tocsin.sources import store

SCHEMA = "name string, value int, period date"
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
FRIDAY = date(2025, 1, 10)


def write(spark, path, rows, schema=SCHEMA, **options):
    with store.new_version(spark, path, **options) as version_dir:
        table(spark, rows, schema).coalesce(1).write.partitionBy("period").parquet(
            version_dir
        )


@pytest.fixture
def path(spark, store_dir):
    rows = [("a", 1, MONDAY), ("a", 2, TUESDAY), ("b", 3, TUESDAY)]
    write(spark, f"{store_dir}/values", rows, notes={"step": 1})
    return f"{store_dir}/values"


def make_fake_session(master, checkpoint_dir=None):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        store.ensure_checkpoint_dir(make_fake_session("yarn"))
    assert store.ensure_checkpoint_dir(make_fake_session("local[2]"))
    cluster_session = make_fake_session("yarn", "hdfs:///shared")
    assert store.ensure_checkpoint_dir(cluster_session) == "hdfs:///shared"
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = store.create_scratch_dir(spark)
    second_dir = store.create_scratch_dir(spark)
    assert first_dir != second_dir and first_dir.startswith(
        store.ensure_checkpoint_dir(spark)
    )


def test_new_table_reads_as_empty_dataframe_with_schema(spark, store_dir):
    df = store.read_current(spark, store_dir, SCHEMA)
    assert (
        df.dtypes == [("name", "string"), ("value", "int"), ("period", "date")]
        and df.isEmpty()
    )
    with pytest.raises(FileNotFoundError):
        store.get_current_folder(spark, store_dir)


def test_write_overwrites_only_specified_partitions_and_merges_notes(spark, path):
    monday_files = store.read_current(spark, path, SCHEMA, [MONDAY]).inputFiles()
    write(
        spark,
        path,
        [("a", None, TUESDAY), ("a", 5, FRIDAY)],
        replaces=[TUESDAY],
        notes={"other": 2},
    )
    expected = [("a", 1, MONDAY), ("a", None, TUESDAY), ("a", 5, FRIDAY)]
    assert_same_rows(store.read_current(spark, path, SCHEMA), expected)
    assert (
        store.read_current(spark, path, SCHEMA, [MONDAY]).inputFiles() == monday_files
    )
    assert store.read_manifest(spark, path)["notes"] == {"step": 1, "other": 2}


def test_write_can_append_to_or_truncate_partition(spark, path):
    write(spark, path, [("c", 4, MONDAY)], replaces=[TUESDAY])
    assert_same_rows(
        store.read_current(spark, path, SCHEMA), [("a", 1, MONDAY), ("c", 4, MONDAY)]
    )


def test_failed_write_leaves_rows_and_notes_unchanged(spark, path):
    original_df = store.read_current(spark, path, SCHEMA)
    with crash_at_commit("values"), pytest.raises(SimulatedCrash):
        write(spark, path, [("a", 7, MONDAY)], replaces=[MONDAY], notes={"step": 2})
    assert_same_rows(store.read_current(spark, path, SCHEMA), original_df)
    assert store.read_manifest(spark, path)["notes"] == {"step": 1}


def test_resolves_latest_version_after_many_commits(spark, store_dir):
    for version in range(12):
        with store.new_version(
            spark, store_dir, notes={"number": version}
        ) as version_dir:
            assert (
                store.read_manifest(spark, store_dir)["notes"].get("number", -1)
                == version - 1
            )
        assert store.get_current_folder(spark, store_dir) == version_dir


def highest(rows):
    return rows.groupBy("name", "period").agg(F.max("value").alias("value"))


def test_closed_partition_is_compacted_and_read_without_merge(spark, store_dir):
    folder_counts = []
    for value, periods in enumerate(
        [[MONDAY], [MONDAY], [], [MONDAY, TUESDAY], [TUESDAY], [TUESDAY], [TUESDAY]]
    ):
        store.append(
            table(spark, [("a", value, period) for period in periods], SCHEMA),
            store_dir,
            SCHEMA,
            merge=highest,
        )
        folder_counts.append(
            len(store.read_manifest(spark, store_dir)["partitions"][str(MONDAY)])
        )
    assert folder_counts == [1, 2, 2, 3, 3, 1, 1]
    assert_same_rows(
        store.read_current(spark, store_dir, SCHEMA, [MONDAY], merge=pytest.fail),
        [("a", 3, MONDAY)],
    )
    assert_same_rows(
        store.read_current(spark, store_dir, SCHEMA, [TUESDAY], merge=highest),
        [("a", 6, TUESDAY)],
    )


def test_append_writes_only_new_batch_until_partition_is_compacted(
    spark, path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_APPENDS", 3)
    written_counts = []
    for value in (9, 8, 7):
        store.append(
            table(spark, [("a", value, TUESDAY)], SCHEMA), path, SCHEMA, merge=highest
        )
        written_counts.append(
            spark.read.parquet(store.get_current_folder(spark, path)).count()
        )
        expected = [("a", 1, MONDAY), ("a", 9, TUESDAY), ("b", 3, TUESDAY)]
        assert_same_rows(
            store.read_current(spark, path, SCHEMA, merge=highest), expected
        )
    assert (
        written_counts == [1, 1, 2]
        and len(store.read_manifest(spark, path)["partitions"][str(TUESDAY)]) == 1
    )


def test_concurrent_write_conflict_rejects_later_commit(spark, store_dir):
    with pytest.raises(FileExistsError), store.new_version(
        spark, store_dir, notes={"by": "slower"}
    ):
        write(spark, store_dir, [], notes={"by": "faster"})
    assert store.read_manifest(spark, store_dir)["notes"] == {"by": "faster"}


@pytest.mark.parametrize(
    ("kind", "first"),
    [
        ("timestamp_ntz", wall("2025-01-06 00:00")),
        ("timestamp", utc("2025-01-06 23:00")),
        ("date", date(1969, 12, 30)),
    ],
)
def test_read_range_is_inclusive_and_prunes_partitions(spark, store_dir, kind, first):
    schema = f"time {kind}, value int, period date"
    times = [first + timedelta(days=days) for days in range(5)]
    rows = [
        (time, value, date(time.year, time.month, time.day))
        for value, time in enumerate(times)
    ]
    write(spark, store_dir, rows, schema)
    for start, end, expected in [
        (times[1], times[3], [1, 2, 3]),
        (None, times[0], [0]),
        (times[4], None, [4]),
    ]:
        actual_df = store.read_range(spark, store_dir, schema, "time", start, end)
        assert sorted(row.value for row in actual_df.collect()) == expected and len(
            actual_df.inputFiles()
        ) == len(expected)
