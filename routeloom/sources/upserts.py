"""Merge-on-read Parquet tables that support upserts without a full rewrite.

Each changeset is written to its own version directory and becomes visible only once a marker file commits it.
An interrupted write therefore leaves the table unchanged, and write cost scales with the size of the changeset.
Reads merge the changesets. Periodic compaction writes a snapshot of the merged table to keep reads cheap.
Versions older than the latest snapshot are no longer read, and their cleanup is left to the storage
retention policy.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routeloom.execution import collect_bounded, flag_candidates, create_small_df
from routeloom.functions.logic import all_of
from routeloom.schemas import FLAG, INT, LONG, build_schema
from routeloom.sources.stages import is_finished, mark_finished, overwrite_partitions
from routeloom.sources.storage import list_names

# Every version that is a multiple of this interval is a full snapshot.
SNAPSHOT_INTERVAL = 16

MAX_PARTITIONS = 10_000


class MergeOnReadTable:
    """A table that is read by applying ``merge`` to its committed changesets. Supports one writer at a time.

    ``merge`` receives the changes with a ``version`` column and returns rows matching ``schema``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 for a new table."""
        dir_names = [
            name
            for name in list_names(self._spark, self._path)
            if name.startswith("version=")
        ]
        versions = sorted(
            (int(name.removeprefix("version=")) for name in dir_names), reverse=True
        )
        return next(
            (
                version
                for version in versions
                if is_finished(self._spark, self.folder(version))
            ),
            -1,
        )

    def read(self) -> DataFrame:
        """Read the latest committed version. Later commits do not affect the returned DataFrame."""
        return self._merge(self._changes_up_to(self.latest_version())).select(
            *self._schema.names
        )

    def apply(self, changeset: DataFrame, version: int | None = None) -> None:
        """Commit a changeset. Streaming jobs pass the batch ID as ``version`` so that replayed batches are skipped."""
        next_version = self.latest_version() + 1
        if version is not None and version < next_version:
            return
        if version is not None and version > next_version:
            raise ValueError(
                f"{self._path} lacks version {next_version}, so it cannot take version {version}"
            )
        if next_version and next_version % SNAPSHOT_INTERVAL == 0:
            versioned_df = changeset.select(
                *self._schema.names, F.lit(next_version).cast(LONG).alias("version")
            )
            changeset = self._merge(
                self._changes_up_to(next_version - 1).unionByName(versioned_df)
            )
        changeset.select(*self._schema.names).write.mode("overwrite").parquet(
            self.folder(next_version)
        )
        mark_finished(self._spark, self.folder(next_version))

    def folders_up_to(self, version: int) -> list[str]:
        """Return the directories needed to read the table at ``version``: the last snapshot and later changesets."""
        return list(
            map(
                self.folder,
                range(max(0, version - version % SNAPSHOT_INTERVAL), version + 1),
            )
        )

    def folder(self, version: int) -> str:
        return f"{self._path}/version={version}"

    def _changes_up_to(self, version: int) -> DataFrame:
        return _read_folders(
            self._spark, self._path, self.folders_up_to(version), self._schema
        )


class UpsertTable:
    """A keyed table in which each changeset replaces or deletes all rows with matching keys."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self._keys = list(keys)
        self._changes = _open_changelog(spark, path, schema, keys)

    def exists(self) -> bool:
        return self.has_version(0)

    def has_version(self, version: int) -> bool:
        return self._changes.latest_version() >= version

    def read(self) -> DataFrame:
        return self._changes.read().drop("is_tombstone")

    def insert(self, df: DataFrame) -> None:
        """Insert rows whose keys are known to be new, as in an initial load."""
        self.replace(df.limit(0), df)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert rows, replacing any existing rows with the same key. ``df`` is evaluated only once."""
        tombstone_flags = [False, True] if self.exists() else [False]
        self._changes.apply(
            df.withColumn("is_tombstone", F.explode(F.lit(tombstone_flags))), version
        )

    def replace(
        self, keys: DataFrame, df: DataFrame, version: int | None = None
    ) -> None:
        """Delete the rows matching ``keys`` and insert ``df`` in a single commit."""
        self._changes.apply(
            _build_changeset(keys.select(*self._keys).filter(F.lit(self.exists())), df),
            version,
        )


class PartitionedUpsertTable:
    """An upsert table partitioned by ``partition``, an integer expression over the keys. One job writes all partitions.

    Partitions are versioned independently, so compaction only rewrites partitions that are being updated. Commits are
    not atomic across partitions, but they are idempotent: retrying an interrupted write completes it.

    New keys need no tombstone, and rows without one are not shuffled on read. Reading an append-mostly table
    therefore costs about the same as a plain scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        name: str,
        partition: Column,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._name, self._partition = name, partition

    def has_partition(self, number: int) -> bool:
        return self._part(number).latest_version() >= 0

    def read(self) -> DataFrame:
        prefix = f"{self._name}="
        dir_names = [
            name
            for name in list_names(self._spark, self._path)
            if name.startswith(prefix)
        ]
        versions = self._latest_versions(
            int(name.removeprefix(prefix)) for name in dir_names
        )
        return self._current_rows(versions).select(*self._schema.names)

    def replace(
        self,
        keys: DataFrame,
        df: DataFrame,
        partitions: Sequence[tuple] | None = None,
        bloom_words: DataFrame | None = None,
    ) -> None:
        """Delete the rows matching ``keys`` and insert ``df``, whose keys must all appear in ``keys``.

        If already computed, pass ``partitions`` (the number and one sample key of each affected partition) or
        ``bloom_words`` (the Bloom filter of ``keys``). An affected partition that does not exist yet accepts any key.
        """
        keys = keys.select(*self._keys)
        if partitions is None:
            sample_keys = keys.select(
                self._partition.alias(self._name), "*"
            ).dropDuplicates([self._name])
            partitions = collect_bounded(sample_keys, MAX_PARTITIONS, "partitions")
        next_versions = {
            number: self._part(number).latest_version() + 1 for number, *_ in partitions
        }
        if not next_versions:
            return
        version = _lookup_partition_version(self._partition, next_versions)
        # Always write one tombstone per affected partition so that leftovers from an interrupted write are overwritten.
        deleted_keys = create_small_df(
            self._spark, [key for _, *key in partitions], keys.schema
        )
        if any(next_versions.values()):
            deleted_keys = deleted_keys.union(
                self._stored_among(keys, next_versions, bloom_words)
            )
        changeset = _build_changeset(deleted_keys, df)
        changeset = changeset.withColumns(
            {self._name: self._partition, "version": version}
        )
        if to_compact := [
            number
            for number, v in next_versions.items()
            if v and v % SNAPSHOT_INTERVAL == 0
        ]:
            needs_compaction = F.col(self._name).isin(to_compact)
            existing_df = self._changes_of(self._latest_versions(to_compact))
            snapshots = _drop_superseded_rows(
                existing_df.unionByName(changeset.filter(needs_compaction)), self._keys
            )
            changeset = changeset.filter(~needs_compaction).unionByName(
                snapshots.withColumn("version", version)
            )
        overwrite_partitions(changeset, self._path, [self._name, "version"])
        for number, written_version in next_versions.items():
            mark_finished(self._spark, self._part(number).folder(written_version))

    def _part(self, number: int) -> MergeOnReadTable:
        return _open_changelog(
            self._spark, f"{self._path}/{self._name}={number}", self._schema, self._keys
        )

    def _latest_versions(self, partition_numbers: Iterable[int]) -> dict[int, int]:
        return {
            number: self._part(number).latest_version() for number in partition_numbers
        }

    def _changes_of(self, versions: Mapping[int, int]) -> DataFrame:
        folders = [
            folder
            for number, version in versions.items()
            for folder in self._part(number).folders_up_to(version)
        ]
        schema = build_schema(self._schema, is_tombstone=FLAG, **{self._name: INT})
        return _read_folders(self._spark, self._path, folders, schema)

    def _stored_among(
        self,
        keys: DataFrame,
        partition_numbers: Iterable[int],
        bloom_words: DataFrame | None,
    ) -> DataFrame:
        stored_keys = (
            self._changes_of(self._latest_versions(partition_numbers))
            .filter(~F.col("is_tombstone"))
            .select(*self._keys)
        )
        flagged_keys = flag_candidates(stored_keys, keys, "is_candidate", bloom_words)
        return flagged_keys.filter("is_candidate").drop("is_candidate").intersect(keys)

    def _current_rows(self, versions: Mapping[int, int]) -> DataFrame:
        df, tombstones = _split(self._changes_of(versions))
        df = flag_candidates(df, tombstones.select(*self._keys), "is_candidate")
        # Rows in a partition's latest version cannot be superseded, so the second scan prunes that directory.
        is_older = (
            F.col("version") < _lookup_partition_version(F.col(self._name), versions)
            if versions
            else F.lit(False)
        )
        maybe_superseded = F.col("is_candidate") & is_older
        return df.filter(~maybe_superseded).union(
            _apply_tombstones(df.filter(maybe_superseded), tombstones, self._keys)
        )


def _lookup_partition_version(partition: Column, versions: Mapping[int, int]) -> Column:
    return F.create_map(*map(F.lit, chain(*versions.items())))[partition].cast(LONG)


def _open_changelog(
    spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
) -> MergeOnReadTable:
    return MergeOnReadTable(
        spark,
        path,
        build_schema(schema, is_tombstone=FLAG),
        partial(_drop_superseded_rows, keys=keys),
    )


def _read_folders(
    spark: SparkSession, path: str, folders: Sequence[str], schema: StructType
) -> DataFrame:
    schema = build_schema(schema, version=LONG)
    if not folders:
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def _build_changeset(deleted_keys: DataFrame, df: DataFrame) -> DataFrame:
    tombstones = deleted_keys.withColumn("is_tombstone", F.lit(True))
    return df.withColumn("is_tombstone", F.lit(False)).unionByName(
        tombstones, allowMissingColumns=True
    )


def _drop_superseded_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _apply_tombstones(*_split(changes), keys)


def _split(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    return changes.filter(~F.col("is_tombstone")), changes.filter(
        "is_tombstone AND version > 0"
    )


def _apply_tombstones(
    df: DataFrame, tombstones: DataFrame, keys: Sequence[str]
) -> DataFrame:
    tombstone_keys = tombstones.select(
        *[F.col(name).alias(f"replaced_{name}") for name in (*keys, "version")]
    )
    keys_match = all_of(
        F.col(name).eqNullSafe(F.col(f"replaced_{name}")) for name in keys
    )
    is_superseded = keys_match & (F.col("version") < F.col("replaced_version"))
    return df.join(tombstone_keys, is_superseded, "left_anti")
