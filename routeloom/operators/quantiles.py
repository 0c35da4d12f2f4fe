"""Exact per-group quantiles using histogram refinement.

Spark's built-in ``percentile`` keeps all distinct values of a group in one task's memory. Here the first scan computes
the count, min and max per *bucket* (the ``band`` column), and a cumulative count locates the target ranks. This
resolves every rank on a bucket boundary, which covers most small groups. A second scan fetches only the values in
unresolved (*open*) buckets. Oversized buckets are subdivided, without rescanning, until they are small enough to sort.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from routeloom.execution import broadcast_if_small
from routeloom.functions.logic import all_of, any_of, alias_columns
from routeloom.sources.stages import Stage, write_with_metrics, staged

# Log-scale buckets per factor of e, each about 6% wide. Buckets are equal-width within LINEAR_RANGE of zero.
COARSE_BUCKETS = 16
LINEAR_RANGE = 1e-6

# Maximum values per bucket that one task ranks. Larger buckets are split into FINE_BANDS equal-width buckets.
RANKED_VALUES = 4096
FINE_BANDS = 256

MAX_BROADCAST_BANDS = 1_000_000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Return ``keys`` and one column per named quantile, using linear interpolation.

    Null values are ignored, and all-null groups are omitted. A null key forms its own group. ``weight`` names a
    frequency weight column. ``df`` is scanned once eagerly, and again when the result is evaluated.
    """
    search = QuantileSearch(keys, column, quantiles, weight)
    non_null_df = df.filter(F.isnotnull(column))
    histogram = non_null_df.groupBy(*keys, coarse_bucket(column).alias("band")).agg(
        *alias_columns(bucket_aggs(column, weight))
    )
    return (
        search.settle(histogram, non_null_df)
        .groupBy(*keys)
        .agg(*alias_columns(search.results()))
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, weight: str | None = None
) -> DataFrame:
    """Return ``keys`` and the median of ``column``, keeping the original column name."""
    return exact_quantiles(df, keys, column, {column: 0.5}, weight)


def quantile_summary(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    stage: Stage = staged,
) -> DataFrame:
    """Compute :func:`exact_quantiles` plus each group's ``n_rows`` and ``n_values`` in the same two scans.

    Nulls are counted in a separate bucket, so all-null groups are included, with null quantiles.
    """
    search = QuantileSearch(keys, column, quantiles)
    histogram_aggs = bucket_aggs(column) | {"n_missing": F.count_if(F.isnull(column))}
    histogram = df.groupBy(*keys, coarse_bucket(column).alias("band")).agg(
        *alias_columns(histogram_aggs)
    )
    n_values, n_missing = (
        F.coalesce(count, F.lit(0)) for count in (F.max("total"), F.sum("n_missing"))
    )
    summary_aggs = {
        "n_rows": n_values + n_missing,
        "n_values": n_values,
    } | search.results()
    return (
        search.settle(histogram, df.filter(F.isnotnull(column)), stage)
        .groupBy(*keys)
        .agg(*alias_columns(summary_aggs))
    )


def coarse_bucket(column: str) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in the value."""
    magnitude = F.ln(F.abs(column) + LINEAR_RANGE) - math.log(LINEAR_RANGE)
    return F.rint(F.signum(column) * magnitude * COARSE_BUCKETS)


def bucket_aggs(column: str, weight: str | None = None) -> dict[str, Column]:
    """Return aggregates for a bucket's count (``n``), min (``low``) and max (``high``), null if it has no values."""
    n = F.sum(F.when(F.isnotnull(column), F.col(weight) if weight else 1))
    return {"n": n, "low": F.min(column), "high": F.max(column)}


def bucket_merge_aggs() -> dict[str, Column]:
    """Return aggregates that merge matching buckets from multiple histograms."""
    return {"n": F.sum("n"), "low": F.min("low"), "high": F.max("high")}


@dataclass(frozen=True)
class QuantileSearch:
    """Histogram refinement steps, for callers that compute the initial histogram in their own scan."""

    keys: Sequence[str]
    column: str
    quantiles: Mapping[str, float]
    weight: str | None = None

    def settle(
        self, histogram: DataFrame, df: DataFrame, stage: Stage = staged
    ) -> DataFrame:
        """Refine a ``histogram`` of ``df`` until :meth:`results` can compute every quantile from its buckets.

        The histogram must contain :func:`bucket_aggs` per key and coarse bucket. Rows with a null ``n`` pass through,
        so other per-key totals can share the same shuffles. ``stage`` materializes the intermediate results.
        """
        values = df.selectExpr(
            *self.keys, f"{self.column} AS value", f"bigint({self.weight or 1}) AS n"
        )
        buckets, metrics = self._save(
            histogram.selectExpr("*", "0L AS skipped", "bigint(NULL) AS total"), stage
        )
        bucket_dfs = [buckets]
        while metrics.n_open and metrics.fullest > RANKED_VALUES:
            relative_position = (F.col("value") - F.col("low")) / (
                F.col("high") - F.col("low")
            )
            bucket_keys = [*self.keys, "skipped", "total", "band"]
            candidates = self._inside(values, buckets, metrics.n_open).withColumn(
                "band", F.rint(relative_position * FINE_BANDS)
            )
            values = stage(
                candidates.groupBy(*bucket_keys, "value").agg(F.sum("n").alias("n"))
            )
            buckets, metrics = self._save(
                values.groupBy(*bucket_keys).agg(
                    *alias_columns(bucket_aggs("value", "n"))
                ),
                stage,
            )
            bucket_dfs.append(buckets)
        if metrics.n_open:
            candidates = self._inside(values, buckets, metrics.n_open)
            bucket_dfs.append(
                self._wanted(
                    candidates.withColumns(
                        dict.fromkeys(("low", "high"), F.col("value"))
                    ).drop("value")
                )
            )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), bucket_dfs
        ).filter("NOT is_open")

    def results(self) -> dict[str, Column]:
        """Return aggregates that compute each quantile from a group's resolved buckets."""
        results = {}
        for name, position in self._positions().items():
            lower = _value_at_rank(F.floor(position))
            upper = _value_at_rank(F.ceil(position))
            fraction = F.max(position - F.floor(position))
            results[name] = F.when(lower == upper, lower).otherwise(
                lower * (1 - fraction) + upper * fraction
            )
        return results

    def _positions(self) -> dict[str, Column]:
        return {
            name: (F.col("total") - 1) * probability
            for name, probability in self.quantiles.items()
        }

    def _wanted(self, histogram: DataFrame) -> DataFrame:
        """Keep buckets with a target rank. ``before`` counts preceding values, including ``skipped`` (pruned) ones."""
        ranks = [
            round_fn(position)
            for position in self._positions().values()
            for round_fn in (F.floor, F.ceil)
        ]
        window = Window.partitionBy(*self.keys, "skipped").orderBy("low")
        cumulative_count = F.sum("n").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        total_count = F.sum("n").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        count_columns = {
            "before": F.col("skipped") + cumulative_count - F.col("n"),
            "total": F.coalesce("total", total_count),
        }
        has_inner_rank = any_of(
            (rank - F.col("before")).between(1, F.col("n") - 2) for rank in ranks
        )
        return (
            histogram.withColumns(count_columns)
            .filter(F.isnull("n") | any_of(map(_contains_rank, ranks)))
            .withColumn("is_open", ~F.equal_null("low", "high") & has_inner_rank)
        )

    def _save(self, histogram: DataFrame, stage: Stage) -> tuple[DataFrame, Row]:
        max_open_size = F.max(F.when(F.col("is_open"), F.col("n")))
        return write_with_metrics(
            stage,
            self._wanted(histogram),
            n_open=F.count_if("is_open"),
            fullest=max_open_size,
        )

    def _inside(self, values: DataFrame, buckets: DataFrame, n_open: int) -> DataFrame:
        """Return the values in open buckets. A small bucket set is broadcast to avoid shuffling the other values."""
        aliased_keys = [f"{key} AS open_{key}" for key in self.keys]
        open_buckets = buckets.filter("is_open").selectExpr(
            *aliased_keys, "before AS skipped", "total", "low", "high"
        )
        same_group = all_of(F.equal_null(key, f"open_{key}") for key in self.keys)
        in_bucket = (coarse_bucket("value") == coarse_bucket("low")) & F.expr(
            "value BETWEEN low AND high"
        )
        open_buckets = broadcast_if_small(open_buckets, MAX_BROADCAST_BANDS, n_open)
        candidates = values.select(*self.keys, "value", "n").join(
            open_buckets, same_group & in_bucket
        )
        return candidates.drop(*[f"open_{key}" for key in self.keys])


def _contains_rank(rank: Column) -> Column:
    return (rank - F.col("before")).between(0, F.col("n") - 1)


def _value_at_rank(rank: Column) -> Column:
    """Return the value at ``rank``. In a resolved bucket it is the first or last value, or all values are equal."""
    return F.max(
        F.when(rank == F.col("before"), F.col("low")).when(
            _contains_rank(rank), F.col("high")
        )
    )
