"""Test data builders. Row builders return a valid row, so tests only specify overrides. All data is synthetic."""

import csv
import io
import zipfile
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from routeloom.schemas import (
    CABIN_FLAGS,
    CSV_HEADERS,
    CSV_SCHEMAS,
    NUMERIC_FEATURES,
    TABLE_SCHEMAS,
)


def period(year: int, quarter: int) -> dict:
    return {
        "survey_year": year,
        "survey_quarter": quarter,
        "file_year": year,
        "file_quarter": quarter,
    }


_DELIVERY_DEFAULTS = period(2019, 3) | {"received_at": datetime(2019, 10, 15)}


def ticket(itin_id: int, **changes) -> dict:
    defaults = {
        "n_coupons": 1,
        "origin": "SEA",
        "round_trip": 0,
        "on_line": 1,
        "rp_carrier": "AS",
        "distance": 700.0,
    }
    fare = {
        "dollar_cred": 1,
        "bulk_fare": 0,
        "itin_geo_type": 2,
        "itin_fare": 140.0,
        "fare_per_mile": 0.2,
    }
    return {"itin_id": itin_id} | defaults | fare | _DELIVERY_DEFAULTS | changes


def leg(itin_id: int, **changes) -> dict:
    defaults = {
        "mkt_id": 1,
        "seq_num": 1,
        "n_coupons": 1,
        "trip_break": "X",
        "fare_class": "X",
        "distance": 700.0,
    }
    locations = {
        "origin": "SEA",
        "origin_state": "WA",
        "dest": "SFO",
        "dest_state": "CA",
    }
    carriers = dict.fromkeys(("tk_carrier", "op_carrier", "rp_carrier"), "AS")
    return (
        {"itin_id": itin_id}
        | defaults
        | locations
        | carriers
        | _DELIVERY_DEFAULTS
        | changes
    )


def make_itinerary(itin_id: int, od_ndir: str | None = "SEA-SFO", **changes) -> dict:
    cabins = dict.fromkeys(CABIN_FLAGS.values(), False) | {"coach_only": True}
    return (
        ticket(itin_id)
        | cabins
        | {"od_ndir": od_ndir, "state_ndir": "CA-WA", "tk_op_share": 1.0}
        | changes
    )


def make_profile(profile_id: int, **changes) -> dict:
    features = dict.fromkeys(NUMERIC_FEATURES, 0.0) | {"prop_coach": 1.0}
    identifiers = {
        "profile_id": profile_id,
        "run_id": 1,
        "od_ndir": f"R{profile_id:06d}",
        "top_carrier": None,
    }
    return identifiers | features | changes


def make_csv_text(kind: str, rows: Sequence[dict], line_terminator: str = "\n") -> str:
    columns = CSV_SCHEMAS[kind].names
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerows(
        [
            [CSV_HEADERS[name] for name in columns],
            *[[row[name] for name in columns] for row in rows],
        ]
    )
    return buffer.getvalue()


def make_zip(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in ({"readme.html": "<p>Field notes</p>"} | members).items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_archive(name: str, kind: str, content: str | bytes, quarter: int = 3) -> dict:
    """Build an archive row. String ``content`` is zipped as a CSV file; bytes are used as the raw archive."""
    payload = make_zip({"rows.csv": content}) if isinstance(content, str) else content
    return {
        "archive_name": name,
        "kind": kind,
        "file_year": 2019,
        "file_quarter": quarter,
        "zip_bytes": payload,
    }


def make_file_lines(
    name: str, lines: Sequence[str], first_line_no: int = 1
) -> list[dict]:
    return [
        {"file_name": name, "line_no": n, "line_text": text}
        for n, text in enumerate(lines, first_line_no)
    ]


def frame(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), TABLE_SCHEMAS[table])


def write_file(path: Path, table: str, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    for table, rows in tables.items():
        write_file(folder / f"{table}.parquet", table, rows)
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def _to_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table]))
