"""Fill-in-the-middle (FIM): move a span of each text to its end to train models on infilling (Bavarian et al., 2022).

All random choices are derived from the document id and a seed. The job is a single pass with no shuffle, and retried
tasks produce identical output.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.logic import any_of, first_match
from routeloom.llm.arrays import from_bytes, rebatch_by_text_bytes, to_bytes
from routeloom.llm.frames import doc_id_hashes, select_id_and_text
from routeloom.llm.unit_ends import BOUNDARY_MARKERS, Unit, UnitBoundaries

SEED = 7

_SEGMENTS = ("prefix", "middle", "suffix")
_SPLIT_SCHEMA = (
    "doc_id long, form string, n_units long, prefix_chars long, middle_chars long, "
    "prefix binary, middle binary, suffix binary"
)


@dataclass(frozen=True)
class Sentinels:
    """Tokens that precede the three segments. To keep FIM reversible, none may overlap another token or itself."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self):
        tokens = astuple(self)
        suffixes = [token[start:] for token in tokens for start in range(1, len(token))]
        are_nested = any(inner in outer for inner, outer in permutations(tokens, 2))
        if are_nested or any(
            token.startswith(suffix) for token, suffix in product(tokens, suffixes)
        ):
            raise ValueError(f"the sentinels {tokens} overlap")


DEFAULT_SENTINELS = Sentinels()


def fill_in_middle(
    documents: DataFrame,
    unit: Unit = "line",
    fim_percent: int = 100,
    spm_percent: int = 50,
    sentinels: Sentinels = DEFAULT_SENTINELS,
    seed: int = SEED,
) -> DataFrame:
    """Split texts at two random ``unit`` boundaries into prefix, middle and suffix, and move the middle to the end.

    Returns one row per input row with ``doc_id``, ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars`` (in code
    points, null if plain) and the new ``text``. About ``fim_percent`` of the texts are transformed. Of those, about
    ``spm_percent`` use the ``spm`` format (suffix, prefix, middle) and the rest ``psm``, with a sentinel before each
    segment. Equal split points give an empty middle. Texts that are not sampled, are empty or already contain a
    sentinel stay ``plain``.

    Null text is treated as empty, and long texts are never truncated or chunked. Duplicate rows produce duplicate
    results, all rows with a null id share the same random values, and empty input produces empty output.
    """
    if unit not in BOUNDARY_MARKERS or not (
        0 <= fim_percent <= 100 and 0 <= spm_percent <= 100
    ):
        raise ValueError(
            f"expected a unit among {list(BOUNDARY_MARKERS)} and percentages from 0 to 100"
        )
    split_hash_a, split_hash_b, fim_hash, spm_hash, *_ = doc_id_hashes(seed)
    text = F.col("text")
    is_plain = (
        (text == "")
        | (fim_hash % 100 >= fim_percent)
        | any_of(map(text.contains, astuple(sentinels)))
    )
    form = first_match({"plain": is_plain, "spm": spm_hash % 100 < spm_percent}, "psm")
    df = select_id_and_text(documents).withColumns(
        {"form": form, "one_cut": split_hash_a, "other_cut": split_hash_b}
    )
    is_fim = F.col("form") != "plain"
    return df.mapInArrow(partial(_split_texts, unit=unit), _SPLIT_SCHEMA).select(
        "doc_id",
        "n_units",
        "form",
        *[
            F.when(is_fim, F.col(name)).alias(name)
            for name in ("prefix_chars", "middle_chars")
        ],
        _format_fim_text(sentinels).alias("text"),
    )


def restore_text(sentinels: Sentinels = DEFAULT_SENTINELS) -> Column:
    """Reconstruct the original text from :func:`fill_in_middle` output, using only ``text`` and ``form``."""
    head = F.substring_index("text", sentinels.middle, 1)
    prefix = F.substring_index(
        F.substring_index(head, sentinels.prefix, -1), sentinels.suffix, 1
    )
    suffix = F.substring_index(
        F.substring_index(head, sentinels.suffix, -1), sentinels.prefix, 1
    )
    middle = F.substring_index("text", sentinels.middle, -1)
    return F.when(F.col("form") == "plain", F.col("text")).otherwise(
        F.concat(prefix, middle, suffix)
    )


def _split_texts(
    batches: Iterator[pa.RecordBatch], unit: Unit
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches):
        utf8, offsets = from_bytes(batch["text"])
        units = UnitBoundaries(utf8, offsets, unit)
        characters = UnitBoundaries(utf8, offsets, "character")
        unit_offsets = units.count_before(offsets)
        n_units = np.diff(unit_offsets)
        split_points = np.sort(
            [
                batch[name].to_numpy() % (n_units + 1)
                for name in ("one_cut", "other_cut")
            ],
            axis=0,
        )
        starts = np.vstack(
            [offsets[:-1], units.position_after(unit_offsets[:-1] + split_points)]
        )
        prefix_chars, middle_chars = np.diff(characters.count_before(starts), axis=0)
        segments = to_bytes(utf8, np.append(starts.T, len(utf8)))
        columns = {"doc_id": batch["doc_id"], "form": batch["form"], "n_units": n_units}
        columns |= {"prefix_chars": prefix_chars, "middle_chars": middle_chars}
        yield pa.record_batch(
            columns
            | {name: segments[i :: len(_SEGMENTS)] for i, name in enumerate(_SEGMENTS)}
        )


def _format_fim_text(sentinels: Sentinels) -> Column:
    segments = [F.col(name).cast("string") for name in _SEGMENTS]
    prefix, middle, suffix = map(F.concat, map(F.lit, astuple(sentinels)), segments)
    form = F.col("form")
    fim_text = F.when(form == "psm", F.concat(prefix, suffix, middle)).when(
        form == "spm", F.concat(suffix, prefix, middle)
    )
    return fim_text.otherwise(F.concat(*segments))
