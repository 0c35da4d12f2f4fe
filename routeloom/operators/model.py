"""Fitted clustering model that assigns routes to clusters."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.execution import exclude_from_codegen
from routeloom.functions.logic import quoted
from routeloom.operators.features import LABEL_COLUMNS, Scaler, is_complete, sql_number


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """Cluster centers in scaled feature space, one per row, and the corresponding scaler.

    ``sizes`` and ``cost`` describe the training routes, when available.
    """

    scaler: Scaler
    centers: np.ndarray
    sizes: np.ndarray | None = None
    cost: float | None = None

    @property
    def n_clusters(self) -> int:
        return len(self.centers)

    def label(self, routes: DataFrame) -> DataFrame:
        """Add the nearest center's ``cluster_no`` and ``sq_distance``, or nulls for routes with missing features.

        Ties go to the lowest cluster number, and existing labels are overwritten. The model is inlined into a
        projection, so it needs no join or shuffle and supports streaming DataFrames.
        """
        routes = routes.drop(*LABEL_COLUMNS)
        if not self.n_clusters:
            return routes.selectExpr(
                "*", "int(NULL) AS cluster_no", "double(NULL) AS sq_distance"
            )
        argmin = F.expr("int(array_position(_to_centers, array_min(_to_centers))) - 1")
        nearest = F.when(is_complete(self.scaler.columns), argmin)
        label_columns = nearest.alias("cluster_no"), F.get(
            "_to_centers", nearest
        ).alias("sq_distance")
        with_distances = self.scaler.with_scaled_columns(routes).withColumn(
            "_to_centers", self._distances()
        )
        return with_distances.select(*map(quoted, routes.columns), *label_columns)

    def _distances(self) -> Column:
        """Build an array column of squared distances to each center.

        At most one carrier indicator is set, so their combined contribution is precomputed and looked up by carrier.
        """
        scaler = self.scaler
        is_indicator = self.scaler.is_indicator
        n_carriers = is_indicator.sum()
        encodings = np.vstack([np.zeros(n_carriers), np.eye(n_carriers)])
        encodings = (encodings - np.array(scaler.means)[is_indicator]) / np.array(
            scaler.scales
        )[is_indicator]
        numeric_columns = np.array(scaler.scaled_columns)[~is_indicator]

        def build_distance_sql(center: np.ndarray) -> str:
            carrier_distances = ", ".join(
                map(sql_number, np.square(encodings - center[is_indicator]).sum(axis=1))
            )
            coordinates = zip(numeric_columns, center[~is_indicator], strict=True)
            terms = [
                f"pow({name} - {sql_number(value)}, 2D)" for name, value in coordinates
            ]
            return " + ".join([*terms, f"get(array({carrier_distances}), _carrier_no)"])

        return exclude_from_codegen(
            F.expr(f"array({', '.join(map(build_distance_sql, self.centers))})")
        )
