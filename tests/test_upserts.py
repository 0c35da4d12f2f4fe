import random

import pytest
from pyspark.sql import functions as F

from routeloom import execution
from routeloom.execution import create_small_df
from routeloom.schemas import INT, TEXT, build_schema
from routeloom.sources import upserts
from routeloom.sources.upserts import UpsertTable, PartitionedUpsertTable
from tests.comparing import assert_same_rows
from tests.metering import metered
from tests.stopping import stopped_at

KEY_VALUE_SCHEMA = build_schema(key=TEXT, value=INT)


@pytest.fixture
def table(spark, tmp_path) -> UpsertTable:
    return UpsertTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, ["key"])


def test_replace_overwrites_rows_by_key_across_deltas_and_snapshots(
    spark, table, monkeypatch
):
    monkeypatch.setattr(upserts, "SNAPSHOT_INTERVAL", 3)
    rng, expected = random.Random(3), []
    assert table.read().isEmpty()
    for version in range(8):
        keys = rng.sample(["a", "b", "c", "", None], 3)
        rows = [(key, version) for key in keys for _ in range(rng.randrange(3))]
        table.replace(
            create_small_df(spark, [(key, 0) for key in keys], KEY_VALUE_SCHEMA),
            create_small_df(spark, rows, KEY_VALUE_SCHEMA),
        )
        expected = [row for row in expected if row[0] not in keys] + rows
        assert_same_rows(table.read().collect(), expected)
    assert all(
        "version=6" in path or "version=7" in path for path in table.read().inputFiles()
    )


def test_failed_upsert_leaves_table_unchanged(spark, table):
    table.insert(create_small_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    with stopped_at(upserts, "mark_finished"):
        table.upsert(create_small_df(spark, [("a", 2), ("b", 2)], KEY_VALUE_SCHEMA))
    assert_same_rows(table.read().collect(), [("a", 1)])
    table.upsert(create_small_df(spark, [("a", 3)], KEY_VALUE_SCHEMA))
    assert_same_rows(table.read().collect(), [("a", 3)])


def test_upsert_skips_replayed_version_and_rejects_version_gap(spark, table):
    table.upsert(create_small_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), version=0)
    table.upsert(create_small_df(spark, [("a", 2)], KEY_VALUE_SCHEMA), version=0)
    with pytest.raises(ValueError, match="lacks version 1"):
        table.upsert(create_small_df(spark, [("a", 3)], KEY_VALUE_SCHEMA), version=2)
    assert_same_rows(table.read().collect(), [("a", 1)])


def test_partitions_snapshot_independently_and_failed_write_can_be_retried(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "SNAPSHOT_INTERVAL", 2)
    table = PartitionedUpsertTable(
        spark,
        str(tmp_path / "table"),
        KEY_VALUE_SCHEMA,
        ["key"],
        "size",
        F.length("key"),
    )

    def replace_and_read(keys: list[str], rows: list[tuple]) -> list:
        table.replace(
            create_small_df(spark, [(key, 0) for key in keys], KEY_VALUE_SCHEMA),
            create_small_df(spark, rows, KEY_VALUE_SCHEMA),
        )
        return sorted(table.read().collect())

    assert replace_and_read([], []) == []
    assert replace_and_read(["a", "b", "cc"], [("a", 0), ("b", 0), ("cc", 0)]) == [
        ("a", 0),
        ("b", 0),
        ("cc", 0),
    ]
    assert replace_and_read(["a"], [("a", 1), ("a", 1)]) == [
        ("a", 1),
        ("a", 1),
        ("b", 0),
        ("cc", 0),
    ]
    assert replace_and_read(["a", "b", "dd"], [("dd", 2)]) == [("cc", 0), ("dd", 2)]
    with stopped_at(upserts, "mark_finished", call=2):
        replace_and_read(["a", "cc"], [("a", 3), ("cc", 3)])
    assert replace_and_read(["a", "cc"], [("a", 3), ("cc", 3)]) == [
        ("a", 3),
        ("cc", 3),
        ("dd", 2),
    ]


def test_multi_version_read_shuffles_only_replaced_rows(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = PartitionedUpsertTable(
        spark,
        str(tmp_path / "table"),
        KEY_VALUE_SCHEMA,
        ["key"],
        "size",
        F.length("key"),
    )
    expected = {}
    for version, keys in enumerate([range(1000, 2000), range(1990, 3000)]):
        updates = dict.fromkeys(map(str, keys), version)
        updates_df = create_small_df(spark, updates.items(), KEY_VALUE_SCHEMA)
        table.replace(updates_df, updates_df)
        expected |= updates
    with metered(spark) as metrics:
        assert_same_rows(table.read().collect(), list(expected.items()))
    assert sum(metrics.shuffles) < 50


def test_latest_partition_version_is_scanned_once(spark, tmp_path):
    table = PartitionedUpsertTable(
        spark,
        str(tmp_path / "table"),
        KEY_VALUE_SCHEMA,
        ["key"],
        "size",
        F.length("key"),
    )
    for version, keys in enumerate([range(1000, 1010), range(1005, 3000)]):
        updates_df = create_small_df(
            spark, [(str(key), version) for key in keys], KEY_VALUE_SCHEMA
        )
        table.replace(updates_df, updates_df)
    with metered(spark) as metrics:
        assert_same_rows(
            table.read().collect(),
            [(str(key), int(key >= 1005)) for key in range(1000, 3000)],
        )
    assert sum(metrics.scanned_rows) < 1.1 * 2000


def test_bloom_filter_collisions_do_not_delete_other_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(execution, "MAX_FILTER_WORDS", 1)
    table = PartitionedUpsertTable(
        spark,
        str(tmp_path / "table"),
        KEY_VALUE_SCHEMA,
        ["key"],
        "part",
        F.pmod(F.hash("key"), F.lit(2)),
    )
    retained_rows = [(f"kept {n}", 0) for n in range(100)]
    deleted_rows = [(None, 0), *[(f"gone {n}", 0) for n in range(100)]]
    initial_df = create_small_df(spark, retained_rows + deleted_rows, KEY_VALUE_SCHEMA)
    table.replace(initial_df, initial_df)
    table.replace(
        create_small_df(spark, deleted_rows, KEY_VALUE_SCHEMA),
        create_small_df(spark, [(None, 1)] * 2, KEY_VALUE_SCHEMA),
    )
    assert_same_rows(table.read().collect(), retained_rows + [(None, 1)] * 2)


def test_deleting_missing_key_does_not_commit_failed_write(spark, tmp_path):
    table = PartitionedUpsertTable(
        spark,
        str(tmp_path / "table"),
        KEY_VALUE_SCHEMA,
        ["key"],
        "size",
        F.length("key"),
    )
    uncommitted_df = create_small_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    with stopped_at(upserts, "mark_finished"):
        table.replace(uncommitted_df, uncommitted_df)
    table.replace(
        create_small_df(spark, [("b", 0)], KEY_VALUE_SCHEMA), uncommitted_df.limit(0)
    )
    assert table.read().isEmpty()
