"""Select the numeric features that give the best-separated clusters.

An exhaustive search is infeasible, so this uses alternating optimization as in sparse k-means (Arias-Castro and Pu,
2017): cluster on a subset, rank all features by the variance those clusters explain, and use the top features
as the next subset. All subset sizes share the same passes over the data.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from routeloom.execution import create_small_df
from routeloom.functions import geometry
from routeloom.functions.kmeans_steps import KMeansTrial
from routeloom.operators.blocks import Block, Blocks, pack_population
from routeloom.operators.features import fit_scaler
from routeloom.operators.kmeans import DEFAULT_OPTIONS, KMeansOptions, fit_population
from routeloom.operators.training import DEFAULT_K
from routeloom.schemas import (
    DOUBLE,
    FLAG,
    INT,
    LONG,
    NUMERIC_FEATURES,
    TEXT,
    build_schema,
)

_RESULT_SCHEMA = build_schema(
    n_features=INT,
    features=TEXT,
    n_routes=LONG,
    explained_share=DOUBLE,
    separation=DOUBLE,
    is_selected=FLAG,
)


def select_features(
    routes: DataFrame,
    id_column: str,
    k: int = DEFAULT_K,
    min_features: int = 3,
    tolerance: float = 0.1,
    options: KMeansOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return one row per subset size with the best feature subset found and its cluster quality metrics.

    ``explained_share`` is the between-cluster fraction of the subset's variance. ``separation`` is the mean
    simplified silhouette, based on the distances to the two nearest centers. Smaller subsets almost always score
    higher, so the largest subset within a relative ``tolerance`` of the best score is selected.
    """
    scaler, n_routes = fit_scaler(routes)
    if not n_routes:
        return create_small_df(routes.sparkSession, [], _RESULT_SCHEMA)
    blocks = pack_population(
        scaler.with_vector(routes), id_column, n_routes, options.block_rows
    )
    with blocks.held():
        fits = _search_subsets(
            blocks, k, range(min_features, len(NUMERIC_FEATURES) + 1), options
        )
        separations = _sum_separations(blocks, fits) / n_routes
    selected_index = np.flatnonzero(separations >= (1 - tolerance) * separations.max())[
        -1
    ]
    rows = []
    for i, fit in enumerate(fits):
        names = ",".join(NUMERIC_FEATURES[column] for column in fit.columns)
        rows.append(
            (
                len(fit.columns),
                names,
                n_routes,
                _explained_variance_ratio(fit),
                separations[i],
                i == selected_index,
            )
        )
    return create_small_df(routes.sparkSession, rows, _RESULT_SCHEMA)


def _search_subsets(
    blocks: Blocks, k: int, sizes: Sequence[int], options: KMeansOptions
) -> list[KMeansTrial]:
    """Return the best fit found for each subset size, iterating until no new subset is proposed."""
    candidates = dict.fromkeys(sizes, tuple(range(len(NUMERIC_FEATURES))))
    fits: dict[tuple[int, ...], KMeansTrial] = {}
    while pending := sorted(set(candidates.values()) - fits.keys()):
        fits |= {
            tuple(fit.columns): fit
            for fit in fit_population(blocks, [k], options, pending)
        }
        candidates = {
            size: _select_top_measures(fits[subset], size)
            for size, subset in candidates.items()
        }
    return [
        max(
            (fit for fit in fits.values() if len(fit.columns) == size),
            key=_explained_variance_ratio,
        )
        for size in sizes
    ]


def _select_top_measures(fit: KMeansTrial, size: int) -> tuple[int, ...]:
    return tuple(
        sorted(np.argsort(-_explained_variance(fit), kind="stable")[:size].tolist())
    )


def _explained_variance(fit: KMeansTrial) -> np.ndarray:
    """Return the between-cluster variance of each scaled numeric feature, including those the fit did not use."""
    return (
        fit.sizes @ np.square(fit.means[:, : len(NUMERIC_FEATURES)]) / fit.sizes.sum()
    )


def _explained_variance_ratio(fit: KMeansTrial) -> float:
    return float(_explained_variance(fit)[fit.columns].mean())


def _sum_separations(blocks: Blocks, fits: Sequence[KMeansTrial]) -> np.ndarray:
    def sum_silhouettes(block: Block, fit: KMeansTrial) -> float:
        if len(fit.centers) < 2:
            return 0.0
        sq_distances = geometry.squared_distances(fit.view(block.points), fit.centers)
        nearest, second_nearest = np.partition(sq_distances, 1, axis=0)[:2]
        return (
            1
            - np.sqrt(
                nearest / np.maximum(second_nearest, geometry.SAME_POINT_TOLERANCE)
            )
        ).sum()

    return blocks.add_up(
        lambda block: np.array([sum_silhouettes(block, fit) for fit in fits]),
        (len(fits),),
    )
