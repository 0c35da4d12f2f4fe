from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from routeloom.execution import create_small_df
from routeloom.queries import ingest, routes, routes_sql
from routeloom.schemas import INT, TEXT, build_schema
from routeloom.sources.stages import (
    is_finished,
    mark_finished,
    write_with_metrics,
    read_csv_stage,
    staged,
    staging,
    write_csv_stage,
    write_stage,
)
from routeloom.sources.storage import exists
from tests.building import read_rows
from tests.comparing import assert_same_rows, run_sql, values

NOTES_SCHEMA = build_schema(number=INT, note=TEXT, last=TEXT)


def test_csv_round_trip_preserves_values_and_is_idempotent(spark, data_dir, layout):
    ingest.stage_csv_round_trip(spark, data_dir, layout.root)
    loaded_df = ingest.stage_csv_round_trip(spark, data_dir, layout.root)
    rows = read_rows(data_dir, "itineraries")
    expected = [
        [None if value == "" else value for value in row.values()] for row in rows
    ]
    assert_same_rows(loaded_df.collect(), expected, tolerance=0)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product('a ,"|\\\n\r#', repeat=length)
    ]
    rows = [
        (index, text, text)
        for index, text in enumerate([*texts, "NA", "07", "null", "\t", None])
    ]
    assert_same_rows(
        write_csv_stage(
            create_small_df(spark, rows, NOTES_SCHEMA), str(tmp_path / "notes")
        ).collect(),
        rows,
    )


def test_route_export_one_hot_encodes_top_carrier(spark, data_dir):
    features = run_sql(data_dir, routes_sql.ROUTE_FEATURES).fetchall()
    carriers = sorted({row[2] for row in features} - {None})
    expected = [
        (route, *measures, *[int(top_carrier == code) for code in carriers])
        for route, _, top_carrier, *measures in features
    ]
    assert_same_rows(routes.route_indicator_table(spark, data_dir).collect(), expected)


def test_read_csv_stage_rejects_header_mismatch(spark, tmp_path):
    write_csv_stage(
        create_small_df(spark, [(1, "a", "b")], NOTES_SCHEMA), str(tmp_path / "notes")
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv_stage(
            spark,
            str(tmp_path / "notes"),
            build_schema(number=INT, last=TEXT, note=TEXT),
        ).collect()


def test_stage_overwrite_removes_old_partitions_and_completion_marker(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    path = str(tmp_path / "notes")
    write_stage(create_small_df(spark, [(1, "a", "b")], NOTES_SCHEMA), path, ["number"])
    mark_finished(spark, path)
    assert is_finished(spark, path)
    assert values(
        write_stage(
            create_small_df(spark, [(2, "a", "b")], NOTES_SCHEMA), path, ["number"]
        ),
        "number",
    ) == [2]
    assert not is_finished(spark, path)


def test_staging_context_cleans_up_only_its_own_tables(spark):
    outer_df = staged(spark.range(3))
    with staging(spark) as stage:
        files = stage(outer_df).inputFiles()
        assert all(exists(spark, path) for path in files)
    assert not any(exists(spark, path) for path in files)
    assert values(outer_df, "id") == [0, 1, 2]


def test_metrics_are_observed_on_write_or_recomputed_on_timeout(spark, monkeypatch):
    saved_df, metrics = write_with_metrics(staged, spark.range(5), total=F.sum("id"))
    assert (saved_df.count(), metrics.total) == (5, 10)
    monkeypatch.setattr("routeloom.sources.stages.METRICS_PATIENCE_SECONDS", 0.1)
    unwritten_df, metrics = write_with_metrics(
        lambda df: df, spark.range(4), total=F.sum("id")
    )
    assert (metrics.total, len(unwritten_df.collect())) == (6, 4)
