"""Explicit schemas and column groups. No reader in this package uses schema inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
FLAG = BooleanType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The quarter reported in a row, and the quarter of its source file.
REPORTED_PERIOD_COLUMNS = ("survey_year", "survey_quarter")
FILE_PERIOD_COLUMNS = ("file_year", "file_quarter")

_REPORTED_PERIOD_SCHEMA = build_schema(survey_year=INT, survey_quarter=INT)
_FILE_PERIOD_SCHEMA = build_schema(file_year=INT, file_quarter=INT)

# One row per purchased trip.
TICKET_SCHEMA = build_schema(
    itin_id=LONG,
    n_coupons=INT,
    origin=TEXT,
    round_trip=INT,
    on_line=INT,
    dollar_cred=INT,
    fare_per_mile=DOUBLE,
    bulk_fare=INT,
    rp_carrier=TEXT,
    itin_fare=DOUBLE,
    distance=DOUBLE,
    itin_geo_type=INT,
)

# One row per flight leg of a ticket.
COUPON_SCHEMA = build_schema(
    itin_id=LONG,
    mkt_id=LONG,
    seq_num=INT,
    n_coupons=INT,
    origin=TEXT,
    dest=TEXT,
    trip_break=TEXT,
    tk_carrier=TEXT,
    op_carrier=TEXT,
    rp_carrier=TEXT,
    fare_class=TEXT,
    distance=DOUBLE,
    origin_state=TEXT,
    dest_state=TEXT,
)

# Required fields for each kind of raw CSV file.
CSV_SCHEMAS = {
    "ticket": build_schema(TICKET_SCHEMA, _REPORTED_PERIOD_SCHEMA),
    "coupon": build_schema(COUPON_SCHEMA, _REPORTED_PERIOD_SCHEMA),
}

# Maps each column name to its header in the published CSV files.
CSV_HEADERS = {
    "itin_id": "ItinID",
    "mkt_id": "MktID",
    "seq_num": "SeqNum",
    "n_coupons": "Coupons",
    "survey_year": "Year",
    "survey_quarter": "Quarter",
    "origin": "Origin",
    "origin_state": "OriginState",
    "dest": "Dest",
    "dest_state": "DestState",
    "trip_break": "Break",
    "round_trip": "RoundTrip",
    "on_line": "OnLine",
    "tk_carrier": "TkCarrier",
    "op_carrier": "OpCarrier",
    "rp_carrier": "RPCarrier",
    "fare_class": "FareClass",
    "dollar_cred": "DollarCred",
    "fare_per_mile": "FarePerMile",
    "itin_fare": "ItinFare",
    "bulk_fare": "BulkFare",
    "distance": "Distance",
    "itin_geo_type": "ItinGeoType",
}

# Maps each cabin to its flag column in the prepared tickets.
CABIN_FLAGS = {
    "coach": "coach_only",
    "first": "first_only",
    "business": "business_only",
    "unknown": "unknown_only",
    "mixed": "mixed_cabin",
}

# A cleaned ticket with features derived from its coupons. ``ndir`` means "non-directional".
PREPARED_TICKET_SCHEMA = build_schema(
    itin_id=LONG,
    n_coupons=INT,
    round_trip=INT,
    on_line=INT,
    fare_per_mile=DOUBLE,
    rp_carrier=TEXT,
    itin_fare=DOUBLE,
    distance=DOUBLE,
    origin=TEXT,
    origin_state=TEXT,
    dest=TEXT,
    dest_state=TEXT,
    od_ndir=TEXT,
    origin_ndir=TEXT,
    dest_ndir=TEXT,
    state_ndir=TEXT,
    origin_state_ndir=TEXT,
    dest_state_ndir=TEXT,
    tk_op_share=DOUBLE,
    **dict.fromkeys(CABIN_FLAGS.values(), FLAG),
)

# Numeric route features, in the order the model expects.
NUMERIC_FEATURES = (
    "prop_coach",
    "prop_first",
    "prop_business",
    "prop_unknown",
    "prop_mixed",
    "share_top_carrier",
    "prop_nonstop",
    "prop_onestop",
    "prop_multistop",
    "fare_per_mile",
    "distance",
    "round_trip",
    "on_line",
    "tk_op_share",
)

ROUTE_FEATURES_SCHEMA = build_schema(
    od_ndir=TEXT,
    n_tickets=LONG,
    top_carrier=TEXT,
    **dict.fromkeys(NUMERIC_FEATURES, DOUBLE),
)

TABLE_SCHEMAS = {
    "tickets": build_schema(
        TICKET_SCHEMA,
        _REPORTED_PERIOD_SCHEMA,
        _FILE_PERIOD_SCHEMA,
        received_at=TimestampNTZType(),
    ),
    "coupons": build_schema(
        COUPON_SCHEMA,
        _REPORTED_PERIOD_SCHEMA,
        _FILE_PERIOD_SCHEMA,
        received_at=TimestampNTZType(),
    ),
    "ticket_lines": build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT),
    "coupon_lines": build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT),
    "survey_archives": build_schema(
        archive_name=TEXT,
        kind=TEXT,
        file_year=INT,
        file_quarter=INT,
        zip_bytes=BinaryType(),
    ),
    "itineraries": build_schema(PREPARED_TICKET_SCHEMA, _REPORTED_PERIOD_SCHEMA),
    "route_profiles": build_schema(
        profile_id=LONG,
        run_id=LONG,
        od_ndir=TEXT,
        top_carrier=TEXT,
        **dict.fromkeys(NUMERIC_FEATURES, DOUBLE),
    ),
    "saved_models": build_schema(
        k=INT,
        cluster_no=INT,
        feature=TEXT,
        center=DOUBLE,
        feature_mean=DOUBLE,
        feature_scale=DOUBLE,
    ),
    "studies": build_schema(
        study_id=LONG,
        state_opt=TEXT,
        airport_opt=TEXT,
        carrier_opt=TEXT,
        round_trip_opt=FLAG,
        distance_min=INT,
        distance_max=INT,
        n_clusters=INT,
    ),
}
