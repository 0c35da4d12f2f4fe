"""Apply analyst-defined ticket filters, individually or for many studies at once."""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from math import ceil

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.execution import (
    broadcast_if_small,
    collect_bounded,
    exclude_from_codegen,
    create_small_df,
)
from routeloom.functions.logic import add_up, all_of, any_of
from routeloom.schemas import INT, LONG, build_schema

log = logging.getLogger(__name__)

MAX_STUDIES = 10_000

# Selections are batched in groups of 64: mask_no is the batch index, and mask is the ticket's bitmask of matches.
MATCH_MASK_COLUMNS = ("mask_no", "mask")
_MASK_BITS = 64

Codes = str | Sequence[str] | None


@dataclass(frozen=True)
class TicketFilter:
    """Filter options for prepared tickets. A ticket must match every option that is not ``None``.

    ``state``, ``airport`` and ``carrier`` take a list of exact codes, or a regular expression to search for
    in the state pair, airport pair or reporting carrier. Either endpoint of a trip can match, but connecting
    airports are ignored. Distance bounds are exclusive and apply to the whole trip.
    """

    state: Codes = None
    airport: Codes = None
    carrier: Codes = None
    round_trip: bool | None = None
    distance_min: float | None = None
    distance_max: float | None = None

    @classmethod
    def from_text(
        cls,
        state: str | None = None,
        airport: str | None = None,
        carrier: str | None = None,
        round_trip: bool | None = None,
        distance_min: float | None = None,
        distance_max: float | None = None,
    ) -> "TicketFilter":
        """Parse text options: empty means unset, comma-separated values become a list, and anything else is a regex."""
        codes = [
            text.split(",") if text and "," in text else text or None
            for text in (state, airport, carrier)
        ]
        return cls(*codes, round_trip, distance_min, distance_max)

    @property
    def patterns(self) -> list[str]:
        return [
            option
            for option in (self.state, self.airport, self.carrier)
            if isinstance(option, str)
        ]

    def condition(self) -> Column:
        """Build a predicate for prepared tickets that match all options, with the cheapest conditions first."""
        conditions = []
        if self.round_trip is not None:
            conditions.append(F.col("round_trip") == int(self.round_trip))
        if self.distance_min is not None:
            conditions.append(F.col("distance") > self.distance_min)
        if self.distance_max is not None:
            conditions.append(F.col("distance") < self.distance_max)
        if self.carrier is not None:
            conditions.append(_match_codes(self.carrier, "rp_carrier", ["rp_carrier"]))
        if self.state is not None:
            conditions.append(
                _match_codes(
                    self.state, "state_ndir", ["origin_state_ndir", "dest_state_ndir"]
                )
            )
        if self.airport is not None:
            conditions.append(
                _match_codes(self.airport, "od_ndir", ["origin_ndir", "dest_ndir"])
            )
        return all_of(conditions)


ALL_TICKETS = TicketFilter()


def filter_itineraries(
    itineraries: DataFrame, ticket_filter: TicketFilter
) -> DataFrame:
    """Return the prepared tickets that match ``ticket_filter``."""
    return itineraries.filter(ticket_filter.condition())


def load_study_filters(studies: DataFrame) -> dict[int, TicketFilter]:
    """Load each study's filter. A study with an invalid regex matches nothing and is skipped with a warning."""
    filters = {}
    for study in collect_bounded(studies, MAX_STUDIES, "studies"):
        ticket_filter = TicketFilter.from_text(
            study.state_opt,
            study.airport_opt,
            study.carrier_opt,
            study.round_trip_opt,
            study.distance_min,
            study.distance_max,
        )
        if all(
            _is_valid_pattern(studies.sparkSession, pattern)
            for pattern in ticket_filter.patterns
        ):
            filters[study.study_id] = ticket_filter
        else:
            log.warning(
                "study %s matches nothing: invalid pattern among %s",
                study.study_id,
                ticket_filter.patterns,
            )
    return filters


class Selections:
    """Deduplicated study filters, indexed from 0. Studies with identical filters share one *selection*."""

    def __init__(self, filters: Mapping[int, TicketFilter]):
        ids_by_filter = defaultdict(list)
        for study_id, ticket_filter in sorted(filters.items()):
            ids_by_filter[repr(ticket_filter)].append(study_id)
        self._filters = [filters[ids[0]] for ids in ids_by_filter.values()]
        self._studies = [
            (study_id, index)
            for index, ids in enumerate(ids_by_filter.values())
            for study_id in ids
        ]

    @property
    def n_masks(self) -> int:
        return ceil(len(self._filters) / _MASK_BITS)

    def mark(self, itineraries: DataFrame) -> DataFrame:
        """Add ``MATCH_MASK_COLUMNS`` to tickets matching any selection, returning one row per ticket and nonzero mask.

        The filters are evaluated as expressions during the scan, which avoids joining tickets to studies.
        """

        def build_mask(filters: Sequence[TicketFilter]) -> Column:
            matches = (
                F.when(ticket_filter.condition(), 1).otherwise(0).cast(LONG)
                for ticket_filter in filters
            )
            return add_up(F.shiftleft(match, bit) for bit, match in enumerate(matches))

        masks = F.array(*map(build_mask, batched(self._filters, _MASK_BITS))).cast(
            "array<bigint>"
        )
        with_masks = itineraries.withColumn("masks", exclude_from_codegen(masks))
        # The outer explode prevents Spark from re-evaluating every filter to check whether the array is empty.
        return with_masks.select(
            *itineraries.columns, F.posexplode_outer("masks").alias(*MATCH_MASK_COLUMNS)
        ).filter("mask != 0")

    def repeat_for_each(self, df: DataFrame) -> DataFrame:
        """Explode rows with ``MATCH_MASK_COLUMNS``, such as ticket counts, to one row per matching ``selection``."""
        bits = F.sequence(
            F.lit(0), F.lit(max(1, min(len(self._filters), _MASK_BITS)) - 1)
        )
        matching = df.withColumn("bit", F.explode(bits)).filter(
            "bit_get(mask, bit) = 1"
        )
        return matching.withColumn(
            "selection", F.col("mask_no") * _MASK_BITS + F.col("bit")
        ).drop("mask", "bit")

    def for_each_study(self, results: DataFrame) -> DataFrame:
        """Join per-selection results to their studies, replacing ``selection`` with ``study_id``."""
        studies = create_small_df(
            results.sparkSession,
            self._studies,
            build_schema(study_id=LONG, selection=INT),
        )
        value_columns = [name for name in results.columns if name != "selection"]
        studies = broadcast_if_small(studies, MAX_STUDIES, len(self._studies))
        return results.join(studies, "selection").select("study_id", *value_columns)


def summarize_study_scopes(itineraries: DataFrame, studies: DataFrame) -> DataFrame:
    """Compute the ticket count, route count and mean fare for each study."""
    selections = Selections(load_study_filters(studies))
    mask_totals = (
        selections.mark(itineraries)
        .groupBy(*MATCH_MASK_COLUMNS, "od_ndir")
        .agg(
            F.count("*").alias("n_tickets"),
            F.count("itin_fare").alias("n_fares"),
            F.sum("itin_fare").alias("fares"),
        )
    )
    selection_stats = (
        selections.repeat_for_each(mask_totals)
        .groupBy("selection")
        .agg(
            F.sum("n_tickets").alias("n_tickets"),
            F.count_distinct("od_ndir").alias("n_routes"),
            F.try_divide(F.sum("fares"), F.sum("n_fares")).alias("mean_fare"),
        )
    )
    study_stats = studies.select("study_id").join(
        selections.for_each_study(selection_stats), "study_id", "left"
    )
    return study_stats.fillna({"n_tickets": 0, "n_routes": 0})


def _match_codes(
    codes: str | Sequence[str], pattern_column: str, code_columns: Sequence[str]
) -> Column:
    if isinstance(codes, str):
        is_plain_text = codes.replace("-", "").isalnum()
        return (
            F.col(pattern_column).contains(codes)
            if is_plain_text
            else F.col(pattern_column).rlike(codes)
        )
    literals = [F.lit(code) for code in dict.fromkeys(codes)]
    return any_of(F.col(name).isin(literals) for name in code_columns)


def _is_valid_pattern(spark: SparkSession, pattern: str) -> bool:
    """Validate the pattern in the JVM, since Spark uses Java's regex dialect rather than Python's ``re``."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        return False
    return True
