"""Batched k-means training for multiple cluster counts, multiple restarts, or one model per group.

MLlib fits one model from one initialization per call and does not accept initial centers, so a sweep with restarts
would take thousands of passes over the data. Here six passes initialize all trials, and each later pass advances them
all by one iteration. Each trial uses the full dataset and runs until no label changes. The lowest-cost one is selected.

Data that fits in a single block needs no synchronization between blocks, so all iterations run locally in one task.
The iterations and the result are independent of the block size.

The module is domain-independent and accepts any vectors packed by :mod:`routeloom.operators.blocks`.
"""

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType

from routeloom.execution import cached, checkpoint
from routeloom.functions import geometry
from routeloom.functions.kmeans_steps import (
    Observation,
    Sweep,
    KMeansTrial,
    select_best_trial,
    combine,
)
from routeloom.operators.blocks import BLOCK_ROWS, Block, Blocks, unpack_blocks
from routeloom.schemas import DOUBLE, FLAG, INT, LONG, build_schema
from routeloom.sources.stages import staging

# Maximum number of observations that one task merges per group.
FAN_IN = 64

_MATRIX_TYPE = ArrayType(ArrayType(DOUBLE))
_FIT_SCHEMA = build_schema(
    group=LONG, n_blocks=LONG, centers=_MATRIX_TYPE, sizes=ArrayType(LONG), cost=DOUBLE
)
_STATE_SCHEMA = build_schema(
    group=LONG, n_blocks=LONG, k=INT, trials=BinaryType(), is_finished=FLAG
)
_OBSERVATION_SCHEMA = build_schema(group=LONG, block=LONG, observed=BinaryType())


@dataclass(frozen=True)
class KMeansOptions:
    """Training options. ``block_rows`` limits the rows a task holds in memory and does not affect the result."""

    seed: int = 2022
    starts: int = 10
    block_rows: int = BLOCK_ROWS

    def trials(
        self, ks: Sequence[int], columns: Sequence[int] | None = None
    ) -> list[KMeansTrial]:
        """Create one trial per restart and cluster count, ordered by restart and then by position in ``ks``."""
        if min(ks, default=1) < 1:
            raise ValueError(
                f"the number of clusters must be at least 1, not {min(ks)}"
            )
        return [
            KMeansTrial(k, columns and list(columns), (self.seed, start))
            for start in range(self.starts)
            for k in ks
        ]


DEFAULT_OPTIONS = KMeansOptions()


def fit_population(
    blocks: Blocks,
    ks: Sequence[int],
    options: KMeansOptions = DEFAULT_OPTIONS,
    subsets: Sequence[Sequence[int] | None] = (None,),
) -> list[KMeansTrial]:
    """Return the best trial for each cluster count and subset of feature indices. Persist ``blocks`` first."""
    sweep = Sweep([trial for subset in subsets for trial in options.trials(ks, subset)])
    if blocks.is_single and sweep.trials:
        sweep = Sweep(_run_trials_in_parallel(blocks.frame, sweep.trials))
    while not sweep.is_finished:
        sweep.advance(
            blocks.reduce(lambda block: _observe_block(sweep, block), combine)
        )
    by_subset = batched(sweep.trials, max(1, len(ks) * options.starts))
    return [
        select_best_trial(trials[k_index :: len(ks)])
        for trials in by_subset
        for k_index in range(len(ks))
    ]


def fit_groups(
    blocks: Blocks, k: Column, options: KMeansOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Fit one model per ``group`` and return its ``centers``, ``sizes`` and ``cost``. ``k`` may depend on ``group``.

    Trial state for multi-block groups is kept in a table joined to the blocks and is never collected to the driver.
    """
    blocks_df = blocks.frame.withColumn("k", k.cast(INT))

    def fit_single_block_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = zip(unpack_blocks([batch]), batch["k"].to_pylist(), strict=True)
            yield _select_best_fits(
                batch,
                [
                    _run_single_block_trials(options.trials([n_clusters]), block)
                    for block, n_clusters in groups
                ],
            )

    def extract_best_fits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _select_best_fits(
                batch, list(map(Sweep.load, batch["trials"].to_pylist()))
            )

    fits = blocks_df.where(F.col("n_blocks") == 1).mapInArrow(
        fit_single_block_groups, _FIT_SCHEMA
    )
    multi_block_df = blocks_df.where("n_blocks > 1")
    if max_blocks := multi_block_df.agg(F.max("n_blocks")).first()[0]:
        fits = fits.union(
            _run_multi_block_trials(
                multi_block_df, blocks.n_tasks, max_blocks, options
            ).mapInArrow(extract_best_fits, _FIT_SCHEMA)
        )
    return checkpoint(fits)


def label_groups(blocks: Blocks, fits: DataFrame) -> DataFrame:
    """Assign each row to the nearest of its group's ``k`` centers and compute the ``sq_distance`` to it."""
    id_type = blocks.frame.schema["ids"].dataType.elementType
    schema = build_schema(
        group=LONG, id=id_type, k=INT, cluster_no=INT, sq_distance=DOUBLE
    )

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, centers in zip(
                unpack_blocks([batch]),
                map(np.array, batch["centers"].to_pylist()),
                strict=True,
            ):
                labels = geometry.nearest_center(block.points, centers)
                distances = geometry.residuals(block.points, centers, labels)
                groups = np.full(len(labels), block.group)
                k = np.full(len(labels), len(centers), np.int32)
                yield pa.record_batch(
                    [groups, block.ids, k, labels.astype(np.int32), distances],
                    schema.names,
                )

    return _join_groups_to_blocks(blocks.frame, fits, "centers").mapInArrow(
        assign_clusters, schema
    )


def refine_centers(
    blocks: Blocks, centers: np.ndarray, max_iterations: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run Lloyd's algorithm from ``centers`` until no label changes. Empty clusters keep their previous center.

    Returns the final centers, the cluster sizes and the number of iterations.
    """
    prev_centers = None
    for iteration in range(1, max_iterations + 1):
        stats = _compute_assignment_stats(blocks, centers, prev_centers)
        sizes = stats[:, :1]
        n_reassigned = stats[:, 1].sum()
        sums = stats[:, 2:]
        prev_centers = centers
        centers = np.where(sizes > 0, sums / np.maximum(sizes, 1), centers)
        if iteration > 1 and n_reassigned == 0:
            break
    return centers, sizes.ravel().astype(np.int64), iteration


def _compute_assignment_stats(
    blocks: Blocks, centers: np.ndarray, prev_centers: np.ndarray | None
) -> np.ndarray:
    """Return each cluster's size, number of rows reassigned since ``prev_centers``, and vector sum."""

    def compute_block_stats(block: Block) -> np.ndarray:
        labels = geometry.nearest_center(block.points, centers)
        prev_labels = (
            labels
            if prev_centers is None
            else geometry.nearest_center(block.points, prev_centers)
        )
        membership = geometry.membership_matrix(labels, len(centers))
        return np.column_stack(
            [
                membership.sum(axis=1),
                membership @ (labels != prev_labels),
                membership @ block.points,
            ]
        )

    return blocks.add_up(compute_block_stats, (len(centers), 2 + centers.shape[1]))


def _run_trials_in_parallel(
    single_block_df: DataFrame, trials: Sequence[KMeansTrial]
) -> list[KMeansTrial]:
    """Distribute batches of trials across all cores, replicating the single block to each task."""
    trial_batches = list(
        batched(
            trials,
            ceil(
                len(trials)
                / single_block_df.sparkSession.sparkContext.defaultParallelism
            ),
        )
    )

    def run_trials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, task in zip(
                unpack_blocks([batch]), batch["task"].to_pylist(), strict=True
            ):
                yield pa.record_batch(
                    {
                        "task": [task],
                        "trials": [
                            _run_single_block_trials(trial_batches[task], block).dump()
                        ],
                    }
                )

    replicated_df = single_block_df.withColumn(
        "task", F.explode(F.sequence(F.lit(0), F.lit(len(trial_batches) - 1)))
    )
    results = replicated_df.repartitionById(len(trial_batches), "task").mapInArrow(
        run_trials, "task long, trials binary"
    )
    return list(
        chain.from_iterable(
            Sweep.load(serialized).trials for _, serialized in sorted(results.collect())
        )
    )


def _run_multi_block_trials(
    multi_block_df: DataFrame, n_tasks: int, max_blocks: int, options: KMeansOptions
) -> DataFrame:
    """Run the trials of all multi-block groups to completion. Each pass shuffles only states and observations."""

    def load_or_create_sweep(state: dict) -> Sweep:
        return (
            Sweep.load(state["trials"])
            if state["trials"]
            else Sweep(options.trials([state["k"]]))
        )

    def compute_observations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(
                unpack_blocks([batch]),
                batch.select(["k", "trials"]).to_pylist(),
                strict=True,
            )
            observations = [
                pickle.dumps(_observe_block(load_or_create_sweep(state), block))
                for block, state in pairs
            ]
            yield pa.record_batch(
                {
                    "group": batch["group"],
                    "block": batch["block"],
                    "observed": observations,
                }
            )

    def merge_partials(blocks: pa.Table) -> pa.Table:
        return blocks.select(["group", "block"])[:1].append_column(
            "observed", [[pickle.dumps(_merge_observations(blocks))]]
        )

    def update_state(states: pa.Table, blocks: pa.Table) -> pa.Table:
        [state] = states.to_pylist()
        sweep = load_or_create_sweep(state)
        if not sweep.is_finished:
            sweep.advance(_merge_observations(blocks))
        new_state = state | {"trials": sweep.dump(), "is_finished": sweep.is_finished}
        return pa.Table.from_pylist([new_state], to_arrow_schema(_STATE_SCHEMA))

    def tree_reduce(observations: DataFrame, max_per_group: int) -> DataFrame:
        if max_per_group <= FAN_IN:
            return observations
        grouped = observations.withColumn(
            "block", F.floor(F.col("block") / FAN_IN)
        ).groupBy("group", "block")
        return tree_reduce(
            grouped.applyInArrow(merge_partials, _OBSERVATION_SCHEMA),
            ceil(max_per_group / FAN_IN),
        )

    initial_state = {"trials": F.lit(None).cast("binary"), "is_finished": F.lit(False)}
    with staging(multi_block_df.sparkSession) as stage, cached(
        multi_block_df.repartition(n_tasks, "group", "block")
    ) as partitioned_df:
        states = stage(
            multi_block_df.select("group", "n_blocks", "k")
            .distinct()
            .withColumns(initial_state)
        )
        while not (active_states := states.where(~F.col("is_finished"))).isEmpty():
            observations = tree_reduce(
                _join_groups_to_blocks(
                    partitioned_df, active_states, "trials"
                ).mapInArrow(compute_observations, _OBSERVATION_SCHEMA),
                max_blocks,
            )
            states = stage(
                states.groupBy("group")
                .cogroup(observations.groupBy("group"))
                .applyInArrow(update_state, _STATE_SCHEMA)
            )
        return checkpoint(states)


def _join_groups_to_blocks(
    blocks: DataFrame, groups: DataFrame, column: str
) -> DataFrame:
    """Join each group's ``column`` to its blocks. Including the block in the join key avoids skew on large groups."""
    block_index = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block")
    return blocks.join(
        groups.select("group", block_index, column).hint("shuffle_hash"),
        ["group", "block"],
    )


def _observe_block(sweep: Sweep, block: Block) -> Observation:
    return sweep.observe(block.points, block.ids, block.hashes)


def _merge_observations(blocks: pa.Table) -> Observation:
    return reduce(
        combine, (pickle.loads(block.as_py()) for block in blocks["observed"])
    )


def _run_single_block_trials(trials: Sequence[KMeansTrial], block: Block) -> Sweep:
    sweep = Sweep(trials)
    while not sweep.is_finished:
        sweep.advance(_observe_block(sweep, block))
    return sweep


def _select_best_fits(
    groups: pa.RecordBatch, sweeps: Sequence[Sweep]
) -> pa.RecordBatch:
    fits = (select_best_trial(sweep.trials) for sweep in sweeps)
    rows = [
        group
        | {
            "centers": best.centers.tolist(),
            "sizes": best.sizes.tolist(),
            "cost": best.cost,
        }
        for group, best in zip(
            groups.select(["group", "n_blocks"]).to_pylist(), fits, strict=True
        )
    ]
    return pa.RecordBatch.from_pylist(rows, to_arrow_schema(_FIT_SCHEMA))
