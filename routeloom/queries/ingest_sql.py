"""CSV ingestion queries in DuckDB SQL."""

from routeloom.queries.cleaning_sql import prepared_tickets
from routeloom.schemas import CSV_HEADERS, CSV_SCHEMAS, DOUBLE, TABLE_SCHEMAS, TEXT


def parsed_lines(kind: str) -> str:
    """Build SQL that parses ticket or coupon data lines into typed columns, with a ``reason`` for rejected lines."""
    schema = CSV_SCHEMAS[kind]
    select_exprs, invalid_number_conditions = [], []
    for field in schema:
        text_expr = (
            f"nullif(fields[list_position(names, '{CSV_HEADERS[field.name]}')], '')"
        )
        if field.dataType == TEXT:
            select_exprs.append(f"{text_expr} AS {field.name}")
            continue
        number_pattern = (
            r"^(-?\d+(?:\.\d+)?)$"
            if field.dataType == DOUBLE
            else r"^(-?\d+)(?:\.0+)?$"
        )
        number_expr = f"try_cast(regexp_extract({text_expr}, '{number_pattern}', 1) AS {field.dataType.simpleString()})"
        select_exprs.append(f"{number_expr} AS {field.name}")
        invalid_number_conditions.append(
            f"{text_expr} IS NOT NULL AND NOT coalesce(isfinite({number_expr}::DOUBLE), false)"
        )
    return f"""
WITH split AS (
    SELECT *, [
        CASE WHEN part LIKE '"%"' THEN replace(part[2:-2], '""', '"') ELSE part END
        FOR part IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM {kind}_lines
)
SELECT '{kind}' AS kind, file_name, line_no, line_text, {", ".join(select_exprs)},
    CASE WHEN names IS NULL OR NOT list_has_all(names, {[CSV_HEADERS[name] for name in schema.names]}) THEN 'header'
        WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN {" OR ".join(invalid_number_conditions)} THEN 'number'
        WHEN itin_id IS NULL THEN 'no_id' END AS reason
FROM split LEFT JOIN (SELECT file_name, fields AS names FROM split WHERE line_no = 1) USING (file_name)
WHERE line_no > 1 AND line_text <> ''
"""


LOADED_TICKETS = f"SELECT * EXCLUDE (kind, line_text, reason) FROM ({parsed_lines('ticket')}) WHERE reason IS NULL"

LOADED_COUPONS = f"SELECT * EXCLUDE (kind, line_text, reason) FROM ({parsed_lines('coupon')}) WHERE reason IS NULL"

TICKETS_FROM_CSV = f"""
WITH loaded_tickets AS ({LOADED_TICKETS}), loaded_coupons AS ({LOADED_COUPONS})
SELECT * FROM ({prepared_tickets("loaded_tickets", "loaded_coupons")})
JOIN (SELECT itin_id, count(*) AS n_legs FROM loaded_coupons GROUP BY 1) USING (itin_id)
"""

REJECTED_LINES = " UNION ALL ".join(
    f"SELECT kind, file_name, line_no, reason, line_text FROM ({parsed_lines(kind)}) WHERE reason IS NOT NULL"
    for kind in CSV_SCHEMAS
)

_EMPTY_AS_NULL = [
    f"nullif({f.name}, '') AS {f.name}"
    for f in TABLE_SCHEMAS["itineraries"]
    if f.dataType == TEXT
]

TICKETS_AFTER_CSV = f"SELECT * REPLACE ({', '.join(_EMPTY_AS_NULL)}) FROM itineraries"
