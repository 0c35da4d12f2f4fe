"""Build model features from routes: the numeric columns and the one-hot encoded top carrier, all z-scored.

Use a :class:`FeatureSet` to select other numeric columns instead.

Scaling uses the population standard deviation, and a constant feature becomes 0. MLlib's scaler uses the sample
standard deviation and its encoder drops a category, so neither is used.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from routeloom.execution import collect_bounded, enable_skew_split
from routeloom.functions.logic import all_not_null, concat_matches, quoted
from routeloom.schemas import NUMERIC_FEATURES

CARRIER_PREFIX = "carrier_"
LABEL_COLUMNS = ("cluster_no", "sq_distance")

# Exceeding this limit indicates that the carrier column contains something other than carrier codes.
MAX_FEATURES = 5_000


@dataclass(frozen=True)
class FeatureSet:
    """A model's input features: numeric ``columns`` and, optionally, an indicator for each ``top_carrier`` code."""

    columns: tuple[str, ...]
    with_carriers: bool = False

    @classmethod
    def of_table(
        cls, routes: DataFrame, id_column: str, selected: Sequence[str] | None = None
    ) -> "FeatureSet":
        """Build a feature set from the ``selected`` columns, by default all but the id and prior clustering output."""
        available = [
            name for name in routes.columns if name not in (id_column, *LABEL_COLUMNS)
        ]
        names = available if selected is None else list(dict.fromkeys(selected))
        columns = tuple(name for name in names if name != "top_carrier")
        if missing := [name for name in names if name not in available]:
            raise ValueError(f"the table has no feature columns {missing}")
        if not (
            columns
            and all(
                isinstance(routes.schema[name].dataType, NumericType)
                for name in columns
            )
        ):
            raise ValueError(
                f"expected one or more features that are all numbers, not {list(columns)}"
            )
        return cls(columns, "top_carrier" in names)


ROUTE_FEATURES = FeatureSet(NUMERIC_FEATURES, with_carriers=True)


def is_complete(columns: Sequence[str] = NUMERIC_FEATURES) -> Column:
    """Return whether all of a route's numeric features are non-null, as clustering requires."""
    return all_not_null(*columns)


def incomplete_routes(
    routes: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str] = NUMERIC_FEATURES,
) -> DataFrame:
    """Return the routes excluded from clustering, with the names of their null features."""
    null_features = concat_matches({name: F.isnull(quoted(name)) for name in columns})
    return routes.filter(~is_complete(columns)).select(
        *id_columns, null_features.alias("null_measures")
    )


def sql_number(value: float) -> str:
    """Format an exact SQL double literal. Expressions with hundreds of constants build much faster as SQL text."""
    return f"({float(value)!r}D)"


@dataclass(frozen=True)
class Scaler:
    """The order, mean and scale of a model's features.

    The first ``n_columns`` features are table columns; the rest are indicators derived from ``top_carrier``.
    """

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    n_columns: int

    @classmethod
    def identity(cls, columns: Sequence[str], carriers: Sequence[str] = ()) -> "Scaler":
        """Return a scaler that leaves all values unchanged."""
        features = (*columns, *(CARRIER_PREFIX + code for code in carriers))
        return cls(
            features, (0.0,) * len(features), (1.0,) * len(features), len(columns)
        )

    @property
    def is_indicator(self) -> np.ndarray:
        return np.arange(len(self.features)) >= self.n_columns

    @property
    def columns(self) -> tuple[str, ...]:
        return self.features[: self.n_columns]

    @property
    def carriers(self) -> list[str]:
        return [
            name.removeprefix(CARRIER_PREFIX)
            for name in self.features[self.n_columns :]
        ]

    @property
    def scaled_columns(self) -> list[str]:
        """The names of the columns that :meth:`with_scaled_columns` adds."""
        return [f"_scaled_{i}" for i in range(len(self.features))]

    def with_scaled_columns(self, routes: DataFrame) -> DataFrame:
        """Add ``_carrier_no`` and one column per scaled feature. Null numeric features are imputed with the mean."""
        named_exprs = zip(self._scaled_sql(), self.scaled_columns, strict=True)
        return self._with_carrier_no(routes).selectExpr(
            "*", *[f"{expr} AS {name}" for expr, name in named_exprs]
        )

    def with_vector(self, routes: DataFrame) -> DataFrame:
        """Filter to complete routes and add ``raw_vector`` and the scaled ``vector``."""
        raw, scaled = (
            ", ".join(scaler._scaled_sql())
            for scaler in (Scaler.identity(self.columns, self.carriers), self)
        )
        indexed = self._with_carrier_no(routes.filter(is_complete(self.columns)))
        return indexed.selectExpr(
            "*", f"array({raw}) AS raw_vector", f"array({scaled}) AS vector"
        ).drop("_carrier_no")

    def _with_carrier_no(self, routes: DataFrame) -> DataFrame:
        """Add ``_carrier_no``: the 1-based indicator index of the route's top carrier, or 0 if null or unknown."""
        index = (
            F.array_position(F.lit(self.carriers), F.col("top_carrier"))
            if self.carriers
            else F.lit(0)
        )
        return routes.withColumn("_carrier_no", F.coalesce(index, F.lit(0)).cast("int"))

    def _scaled_sql(self) -> list[str]:
        """Build each feature's scaling SQL, avoiding division and nullable terms, whose checks bloat generated code."""
        indicator_indices = {
            CARRIER_PREFIX + code: i for i, code in enumerate(self.carriers, start=1)
        }

        def build_scaling_expr(name: str, mean: float, scale: float) -> str:
            if name in indicator_indices:
                scaled_one = sql_number((1 - mean) / scale)
                scaled_zero = sql_number((0 - mean) / scale)
                return f"if(_carrier_no = {indicator_indices[name]}, {scaled_one}, {scaled_zero})"
            return f"(coalesce({quoted(name)}, {sql_number(mean)}) - {sql_number(mean)}) * {sql_number(1 / scale)}"

        return list(map(build_scaling_expr, self.features, self.means, self.scales))


def fit_scaler(
    routes: DataFrame, features: FeatureSet = ROUTE_FEATURES
) -> tuple[Scaler, int]:
    """Fit a single scaler on all complete routes and return it with the number of those routes."""
    rows = collect_bounded(
        explode_scalers(fit_scalers(routes, features=features)),
        MAX_FEATURES,
        "model features",
    )
    if not rows:
        return Scaler.identity(features.columns), 0
    rows.sort(key=lambda row: row.feature_no)
    scaler_args = (
        tuple(row[name] for row in rows)
        for name in ("feature", "feature_mean", "feature_scale")
    )
    return Scaler(*scaler_args, len(features.columns)), rows[0].n_routes


def fit_scalers(
    routes: DataFrame, by: Sequence[str] = (), features: FeatureSet = ROUTE_FEATURES
) -> DataFrame:
    """Return one row per group of complete routes with ``n_routes`` and the ``scaling`` parameters in feature order.

    Numeric features and carriers are aggregated in one pass. An indicator's standard deviation is derived from its
    mean.
    """
    columns = features.columns
    entries = [
        f"struct({i} AS place, '' AS code, double({quoted(name)}) AS value)"
        for i, name in enumerate(columns)
    ]
    if features.with_carriers:
        entries.append(
            f"struct({len(columns)} AS place, top_carrier AS code, 1D AS value)"
        )
    is_constant = F.min("value") == F.max("value")
    group_stats = (
        routes.filter(is_complete(columns))
        .select(*by, F.expr(f"inline(array({', '.join(entries)}))"))
        .filter(F.isnotnull("code"))
        .groupBy(*by, "place", "code")
        .agg(
            F.count("*").alias("n"),
            F.when(is_constant, F.min("value")).otherwise(F.avg("value")).alias("mean"),
            F.when(is_constant, 0.0)
            .otherwise(F.stddev_pop("value"))
            .alias("deviation"),
        )
        .groupBy(*by)
        .agg(
            F.max("n").alias("n_routes"),
            F.sort_array(
                F.collect_list(F.struct("place", "code", "n", "mean", "deviation"))
            ).alias("scaling"),
        )
    )

    def to_scaling_params(entry: Column) -> Column:
        is_numeric = entry["place"] < len(columns)
        share = entry["n"] / F.col("n_routes")
        stddev = F.when(is_numeric, entry["deviation"]).otherwise(
            F.sqrt(share * (1 - share))
        )
        return F.struct(
            F.concat(
                F.get(F.lit([*columns, CARRIER_PREFIX]), entry["place"]), entry["code"]
            ).alias("feature"),
            F.when(is_numeric, entry["mean"]).otherwise(share).alias("feature_mean"),
            F.when(stddev > 0, stddev).otherwise(1.0).alias("feature_scale"),
        )

    return group_stats.withColumn("scaling", F.transform("scaling", to_scaling_params))


def explode_scalers(scalers: DataFrame) -> DataFrame:
    """Explode the output of :func:`fit_scalers` to one row per group and feature."""
    by = [name for name in scalers.columns if name not in ("n_routes", "scaling")]
    entries = scalers.select(
        *by, "n_routes", F.posexplode("scaling").alias("feature_no", "entry")
    )
    return entries.select(
        *by,
        "entry.feature",
        "feature_no",
        "n_routes",
        "entry.feature_mean",
        "entry.feature_scale",
    )


def scale_groups(routes: DataFrame, scalers: DataFrame, by: str) -> DataFrame:
    """Filter to complete routes and add ``n_routes`` and a ``vector`` scaled by their group's row in ``scalers``.

    The scaled indicators depend only on group and carrier, so they are computed before the join.
    """
    indicators = f"slice(scaling, {len(NUMERIC_FEATURES) + 1}, size(scaling))"
    lookup = scalers.selectExpr(
        "*", f"explode(array_append({indicators}.feature, '')) AS _leader"
    ).selectExpr(
        by,
        "n_routes",
        "_leader",
        f"transform({indicators}, f -> (int(f.feature = _leader) - f.feature_mean) / f.feature_scale) AS _indicators",
        *[
            f"coalesce(scaling[{i}].feature_mean, 0D) AS _mean_{i}"
            for i in range(len(NUMERIC_FEATURES))
        ],
        *[
            f"coalesce(1 / scaling[{i}].feature_scale, 1D) AS _factor_{i}"
            for i in range(len(NUMERIC_FEATURES))
        ],
    )
    numeric_sql = ", ".join(
        f"({name} - _mean_{i}) * _factor_{i}" for i, name in enumerate(NUMERIC_FEATURES)
    )
    return (
        routes.filter(is_complete())
        .withColumn(
            "_leader", F.expr(f"coalesce('{CARRIER_PREFIX}' || top_carrier, '')")
        )
        .join(enable_skew_split(lookup), [by, "_leader"])
        .select(
            *routes.columns,
            "n_routes",
            F.expr(f"concat(array({numeric_sql}), _indicators) AS vector"),
        )
    )


def explode_feature_values(
    vectors: DataFrame, scaler: Scaler, id_column: str
) -> DataFrame:
    """Explode the output of :meth:`Scaler.with_vector` to one row per route and feature."""
    entries = F.arrays_zip(F.lit(list(scaler.features)), "raw_vector", "vector")
    return vectors.select(
        id_column, F.inline(entries).alias("feature", "raw_value", "scaled_value")
    )


def check_vectors(vectors: DataFrame, scaler: Scaler, n_routes: int) -> DataFrame:
    """Check that scaling preserved all ``n_routes`` rows and that each vector has the expected size and no NaNs."""
    is_valid = (F.size("vector") == len(scaler.features)) & ~F.isnan(
        F.array_max("vector")
    )
    counts = vectors.agg(
        F.count("*").alias("n_rows"), F.count_if(is_valid).alias("n_whole")
    )
    return counts.withColumn(
        "passed", (F.col("n_rows") == n_routes) & (F.col("n_whole") == n_routes)
    )


def get_top_carrier_codes(routes: DataFrame) -> list[str]:
    """Return the distinct non-null ``top_carrier`` codes, sorted in byte order."""
    rows = collect_bounded(
        routes.select("top_carrier").dropna().distinct(),
        MAX_FEATURES,
        "leading carriers",
    )
    return sorted(row.top_carrier for row in rows)


def indicator_column(code: str) -> str:
    """Return the name of a carrier's indicator column.

    Column names are case-insensitive but codes are not, so characters other than A-Z and 0-9 are hex-escaped.
    """
    return CARRIER_PREFIX + re.sub(
        r"[^A-Z0-9]", lambda match: f"_{ord(match[0]):x}_", code
    )


def with_carrier_indicators(routes: DataFrame, carriers: Sequence[str]) -> DataFrame:
    """One-hot encode ``top_carrier``, adding a 0/1 column for each of ``carriers``."""
    top_carrier = F.col("top_carrier")
    return routes.withColumns(
        {
            indicator_column(code): top_carrier.eqNullSafe(code).cast("int")
            for code in carriers
        }
    )


def build_carrier_indicators(routes: DataFrame, id_column: str, by: str) -> DataFrame:
    """Return one row per route and distinct top carrier in its group, with a 0/1 ``is_top`` indicator."""
    vocabularies = routes.groupBy(by).agg(
        F.sort_array(F.collect_set("top_carrier")).alias("codes")
    )
    return (
        routes.join(enable_skew_split(vocabularies), by)
        .select(
            id_column,
            by,
            "top_carrier",
            F.posexplode("codes").alias("feature_no", "code"),
        )
        .select(
            id_column,
            by,
            F.concat(F.lit(CARRIER_PREFIX), "code").alias("feature"),
            "feature_no",
            F.equal_null("top_carrier", "code").cast("int").alias("is_top"),
        )
    )
