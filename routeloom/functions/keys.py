"""Keys for pairs of airports or states. A key is null if either code is null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AIRPORT_CODE_LENGTH = 3
STATE_CODE_LENGTH = 2


def directed_pair(first: str, second: str) -> Column:
    """Concatenate two code columns as ``first-second``."""
    return F.concat(first, F.lit("-"), second)


def undirected_pair(first: str, second: str) -> Column:
    """Concatenate two code columns in binary sort order, so that both directions of travel share one key."""
    is_sorted = F.col(first) < F.col(second)
    return F.when(is_sorted, directed_pair(first, second)).otherwise(
        directed_pair(second, first)
    )


def route_keys() -> dict[str, Column]:
    """Return a trip's undirected airport and state pair keys, along with the two components of each.

    The pairs are sorted independently, so the first state may not correspond to the first airport.
    """
    airport_pair = undirected_pair("origin", "dest")
    state_pair = undirected_pair("origin_state", "dest_state")
    return {
        "od_ndir": airport_pair,
        "origin_ndir": F.substring(airport_pair, 1, AIRPORT_CODE_LENGTH),
        "dest_ndir": F.substring(
            airport_pair, -AIRPORT_CODE_LENGTH, AIRPORT_CODE_LENGTH
        ),
        "state_ndir": state_pair,
        "origin_state_ndir": F.substring(state_pair, 1, STATE_CODE_LENGTH),
        "dest_state_ndir": F.substring(
            state_pair, -STATE_CODE_LENGTH, STATE_CODE_LENGTH
        ),
    }
