import io
import tracemalloc
import zipfile
from collections import defaultdict

import pytest

from routeloom.plans import preparation, workflows
from routeloom.plans.landing import extract_archives, read_raw_table
from routeloom.queries import cleaning_sql, ingest, streams
from routeloom.schemas import CSV_SCHEMAS
from routeloom.sources.archives import (
    ARCHIVE_COLUMNS,
    validate_archives,
    read_archive_files,
    unpack_archives,
)
from routeloom.sources.long_lines import read_line_chunks, shorten_line
from tests import brute_force, worked_example
from tests.building import (
    make_archive,
    make_csv_text,
    frame,
    period,
    read_rows,
    ticket,
    write_tables,
    make_zip,
)
from tests.comparing import assert_matches_sql, assert_same_rows, values
from tests.stopping import list_data_files


def expected_ingested_rows(archives: list[dict], kind: str) -> list[dict]:
    return [
        row
        for archive in archives
        if archive["kind"] == kind
        for row in brute_force.parse_archive(archive)[1]
    ]


def test_archive_statuses_and_raw_tables_match_reference_parser(
    spark, data_dir, layout
):
    archives = read_rows(data_dir, "survey_archives")
    expected = [
        (
            *[archive[name] for name in ARCHIVE_COLUMNS],
            *brute_force.parse_archive(archive)[0],
        )
        for archive in archives
    ]
    assert_same_rows(
        ingest.extract_archives(spark, data_dir, layout.root).collect(), expected
    )
    for kind, schema in CSV_SCHEMAS.items():
        raw_df = read_raw_table(spark, layout, kind).select(*schema.names)
        assert_same_rows(
            raw_df.collect(),
            [row.values() for row in expected_ingested_rows(archives, kind)],
        )
    quarantined_df = spark.read.parquet(layout.quarantine("archives")).select(
        "archive_name", "status"
    )
    assert_same_rows(
        quarantined_df.collect(),
        [(row[0], row[4]) for row in expected if row[4] != "ok"],
    )


def test_ingest_prepares_only_requested_quarter(spark, data_dir, tmp_path):
    archives = [
        archive
        for archive in read_rows(data_dir, "survey_archives")
        if archive["file_quarter"] == 3
    ]
    raw_dir = write_tables(
        tmp_path,
        tickets=expected_ingested_rows(archives, "ticket"),
        coupons=expected_ingested_rows(archives, "coupon"),
    )
    assert_matches_sql(
        ingest.ingest_quarter(spark, data_dir), raw_dir, cleaning_sql.PREPARED_TICKETS
    )


def test_streaming_ingest_matches_reference_parser(spark, data_dir):
    groups = defaultdict(list)
    for archive in read_rows(data_dir, "survey_archives"):
        groups[archive["kind"], archive["file_year"], archive["file_quarter"]].append(
            archive
        )
    expected = []
    for key, archives in groups.items():
        n_ok = sum(
            brute_force.parse_archive(archive)[0][0] == "ok" for archive in archives
        )
        rows = expected_ingested_rows(archives, key[0])
        totals = (
            len(rows),
            len({row["itin_id"] for row in rows}),
            sum(row["distance"] or 0.0 for row in rows),
        )
        expected.append((*key, n_ok, len(archives) - n_ok, *totals))
    assert_same_rows(streams.stream_archive_ingest(spark, data_dir).collect(), expected)


def test_chunked_read_preserves_lines_and_line_numbers(spark):
    text = make_csv_text(
        "ticket", [ticket(n, origin="ÅÅÅ") for n in range(2, 300)], "\r\n"
    )
    archives_df = frame(
        spark, "survey_archives", [make_archive("a", "ticket", "\ufeff" + text)]
    )
    lines_df = unpack_archives(archives_df, chunk_bytes=101).filter("is_data")
    assert_same_rows(
        lines_df.select("line_no", "itin_id", "origin").collect(),
        [(n, n, "ÅÅÅ") for n in range(2, 300)],
    )


def test_corruption_after_valid_chunks_rejects_entire_archive(spark):
    # Both archives are corrupted on purpose: one byte altered near the end, and text that is not UTF-8.
    text = make_csv_text(
        "ticket", [ticket(n) for n in range(500)] + [ticket(500, origin="END")]
    )
    altered_zip = make_zip({"rows.csv": text}, zipfile.ZIP_STORED).replace(
        b"END", b"AND"
    )
    misencoded_zip = make_zip(
        {"rows.csv": text.replace("END", "ÉND").encode("latin-1")}
    )
    archives_df = frame(
        spark,
        "survey_archives",
        [
            make_archive("a", "ticket", altered_zip),
            make_archive("b", "ticket", misencoded_zip),
        ],
    )
    status_df = validate_archives(unpack_archives(archives_df, chunk_bytes=1000))
    assert_same_rows(
        status_df.select("status", "n_rows").collect(), [("unreadable", None)] * 2
    )


def test_rerun_overwrites_only_its_quarter_in_every_table(spark, layout):
    q4_archive = make_archive(
        "q4",
        "ticket",
        make_csv_text("ticket", [ticket(9, **period(2019, 4))]),
        quarter=4,
    )
    initial_archives = [
        make_archive("a", "ticket", make_csv_text("ticket", [ticket(1)]) + "junk\n"),
        make_archive("b", "ticket", b""),
    ]
    extract_archives(
        frame(spark, "survey_archives", [*initial_archives, q4_archive]), layout
    )
    assert values(
        spark.read.parquet(layout.quarantine("archive_lines")), "line_text"
    ) == ["junk"]

    corrected_archives = [
        make_archive(name, "ticket", make_csv_text("ticket", [ticket(n)]))
        for name, n in (("a", 1), ("b", 2))
    ]
    extract_archives(frame(spark, "survey_archives", corrected_archives), layout)
    assert values(read_raw_table(spark, layout, "ticket"), "itin_id") == [1, 2, 9]
    assert spark.read.parquet(layout.quarantine("archives")).isEmpty()
    assert spark.read.parquet(layout.quarantine("archive_lines")).isEmpty()


def test_parses_kind_and_quarter_from_file_names(spark, tmp_path):
    for name in (
        "Quarterly_Coupon_2019_3.zip",
        "tickets_2020_1_0007.zip",
        "Market_2019_3.zip",
        "ticket_2019_3.txt",
    ):
        (tmp_path / name).write_bytes(make_zip({}))
    archives_df = read_archive_files(spark, str(tmp_path)).select(
        "kind", "file_year", "file_quarter"
    )
    assert_same_rows(archives_df.collect(), [("coupon", 2019, 3), ("ticket", 2020, 1)])


@pytest.fixture
def downloads(tmp_path):
    """Create a folder with the same quarter as both ZIP and CSV files, plus one file with an unrecognized name."""
    folder = tmp_path / "downloads"
    (folder / "unpacked").mkdir(parents=True)
    for kind, rows in (
        ("ticket", worked_example.TICKETS),
        ("coupon", worked_example.COUPONS),
    ):
        text = make_csv_text(kind, rows) + "junk\n"
        (folder / f"{kind.title()}_2019_Q3.ZIP").write_bytes(
            make_zip({"rows.csv": text})
        )
        (folder / "unpacked" / f"{kind}s of 2019.csv").write_text("\ufeff" + text)
    (folder / "fares.zip").write_bytes(make_zip({}))
    return folder


def test_csv_and_archive_ingest_produce_same_stages_and_report_unknown_files(
    spark, downloads, layout
):
    def read_unknown_file_names() -> set[str]:
        return {
            path.rpartition("/")[2]
            for path in values(
                spark.read.parquet(layout.report("unknown_files")), "path"
            )
        }

    assert (
        workflows.ingest_folder(spark, str(downloads), 2019, 3, layout.root).count()
        == 7
    )
    assert read_unknown_file_names() == {
        "fares.zip",
        "tickets of 2019.csv",
        "coupons of 2019.csv",
    }
    pooled_dfs = workflows.prepare_csv_folder(spark, str(downloads), layout.root)
    assert read_unknown_file_names() == {
        "fares.zip",
        "Ticket_2019_Q3.ZIP",
        "Coupon_2019_Q3.ZIP",
    }
    for df, stage in zip(
        pooled_dfs, (preparation.TICKET_STAGE, preparation.COUPON_STAGE), strict=True
    ):
        assert_same_rows(
            df.collect(),
            spark.read.parquet(layout.stage(stage)).select(*df.columns).collect(),
        )
    for kind in CSV_SCHEMAS:
        assert values(
            spark.read.parquet(f"{layout.quarantine(f'{kind}_csv')}/bad_lines"),
            "line_text",
        ) == ["junk"]


def test_rerun_on_wrong_folder_preserves_existing_data(spark, downloads, layout):
    workflows.ingest_folder(spark, str(downloads), 2019, 3, layout.root)
    existing_files = list_data_files(layout.root) - list_data_files(
        layout.report("unknown_files")
    )
    assert workflows.ingest_folder(
        spark, str(downloads / "unpacked"), 2019, 3, layout.root
    ).isEmpty()
    assert extract_archives(
        frame(spark, "survey_archives", []), layout, [(2019, 3)]
    ).isEmpty()
    with pytest.raises(FileNotFoundError, match="no ticket CSV"):
        workflows.prepare_csv_folder(spark, str(downloads / "fares.zip"), layout.root)
    assert (
        list_data_files(layout.root) - list_data_files(layout.report("unknown_files"))
        == existing_files
    )


def make_csv_with_remarks(
    rows: list[dict], remarks: dict[int, str], line_end: str = "\n"
) -> str:
    """Build ticket CSV text with an extra leading and trailing column, filled from ``remarks`` by line number."""
    lines = enumerate(make_csv_text("ticket", rows).splitlines(), 1)
    return line_end.join(
        f"{remarks.get(line_no, '')},{line},{remarks.get(line_no, '')}"
        for line_no, line in lines
    )


@pytest.mark.parametrize(("chunk_bytes", "line_end"), [(1, "\r\n"), (100, "\n")])
def test_oversized_lines_are_validated_like_normal_lines(
    spark, monkeypatch, chunk_bytes, line_end
):
    rows = [
        ticket(itin_id, itin_fare="junk" if itin_id == 6 else 99.0)
        for itin_id in range(2, 10)
    ]
    quoted_field = '"' + 'a,""b"",' * 500 + '"'
    remarks = {
        1: "N" * 3000,
        3: "é" * 3000,
        4: quoted_field,
        5: "," * 3000,
        6: "x" * 3000,
        9: "y" * 3000,
    }
    csv_by_archive = {
        "remarks": make_csv_with_remarks(rows, remarks, line_end),
        "endless": make_csv_text("ticket", []) + "x" * 5000,
    }
    csv_by_archive |= {"headless": "x" * 5000 + "\n" + "y" * 5000}
    archives = [
        make_archive(name, "ticket", text) for name, text in csv_by_archive.items()
    ]
    # Corrupted on purpose: an invalid UTF-8 byte near the end of a long, unused field.
    archives.append(
        make_archive(
            "misencoded",
            "ticket",
            make_zip({"rows.csv": csv_by_archive["endless"].encode() + b"\xffx"}),
        )
    )
    archives_df = frame(spark, "survey_archives", archives)
    untruncated_rows = (
        unpack_archives(archives_df)
        .filter("is_data AND archive_name != 'misencoded'")
        .drop("line_text")
        .collect()
    )

    monkeypatch.setattr("routeloom.sources.archives.MAX_LINE_BYTES", 1000)
    lines_df = unpack_archives(archives_df, chunk_bytes)
    assert_same_rows(
        lines_df.filter("is_data").drop("line_text").collect(), untruncated_rows
    )
    assert values(lines_df.filter("is_data AND reason IS NULL"), "itin_id") == [
        2,
        3,
        4,
        7,
        8,
        9,
    ]
    validation_results = {
        row.archive_name: (row.status, row.n_rows, row.n_bad)
        for row in validate_archives(lines_df).collect()
    }
    assert validation_results == {
        "remarks": ("ok", 6, 2),
        "endless": ("ok", 0, 1),
        "headless": ("bad_header", None, None),
        "misencoded": ("unreadable", None, None),
    }


def test_quarantines_line_with_oversized_required_field_and_ingests_others(
    spark, layout, monkeypatch
):
    monkeypatch.setattr("routeloom.sources.archives.MAX_LINE_BYTES", 5000)
    text = make_csv_text(
        "ticket", [ticket(1), ticket(2, origin="Å" * 2**20), ticket(3)]
    )
    status_df = extract_archives(
        frame(spark, "survey_archives", [make_archive("a", "ticket", text)]), layout
    )
    assert status_df.select("status", "n_rows", "n_bad").collect() == [("ok", 2, 1)]
    assert values(read_raw_table(spark, layout, "ticket"), "itin_id") == [1, 3]
    [bad_line] = spark.read.parquet(layout.quarantine("archive_lines")).collect()
    assert (bad_line.line_no, bad_line.reason, bad_line.line_text[:6]) == (
        3,
        "too_long",
        "2,1,ÅÅ",
    )


def test_reads_very_long_line_in_bounded_memory():
    payload = make_zip({"rows.csv": b"1," + b"x" * 2**24 + b",SEA\nnext"})
    with zipfile.ZipFile(io.BytesIO(payload)) as zip_file, zip_file.open(
        "rows.csv"
    ) as csv_file:
        tracemalloc.start()
        shortened = shorten_line(
            read_line_chunks(csv_file, b"", 2**16), b"ItinID,,Origin", 2**16
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert (shortened, csv_file.read()) == (("1,…,SEA".encode(), True), b"next")
    assert peak_bytes < 2**21
