from pathlib import Path

from routeloom.llm.frames import settled


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_materialization_cleans_up_shuffle_files_and_restores_config(spark):
    files_before = list_shuffle_files(spark)
    conf_before = spark.conf.getAll
    df = settled(
        spark.range(1000, numPartitions=4).selectExpr("id % 10 AS digit").distinct()
    )
    assert sorted(row.digit for row in df.collect()) == list(range(10))
    assert list_shuffle_files(spark) <= files_before
    assert spark.conf.getAll == conf_before
