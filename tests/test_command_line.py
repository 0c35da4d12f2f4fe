import pytest

from routeloom.__main__ import main
from routeloom.plans import aggregation, preparation
from tests import worked_example
from tests.building import (
    make_csv_text,
    frame,
    make_itinerary,
    leg,
    period,
    ticket,
    write_tables,
    make_zip,
)
from tests.comparing import values


def test_ingest_then_model_and_export(spark, tmp_path, layout, capsys):
    files = {
        "Ticket_2019_3": make_csv_text("ticket", worked_example.TICKETS),
        "Coupon_2019_3": make_csv_text("coupon", worked_example.COUPONS),
        "Ticket_2019_4": make_csv_text("ticket", [ticket(1, **period(2019, 4))]),
        "Coupon_2019_4": make_csv_text(
            "coupon", [leg(1, dest="ORD", **period(2019, 4))]
        ),
    }
    for name, text in files.items():
        (tmp_path / f"{name}.zip").write_bytes(make_zip({f"{name}.csv": text}))

    def run_cli(command: str) -> None:
        main([*command.split(), "--folder", layout.root])

    for quarter in (4, 3, 3):
        run_cli(f"ingest --archives {tmp_path} --year 2019 --quarter {quarter}")
    assert "7 tickets prepared for 2019 Q3" in capsys.readouterr().out

    run_cli("export prepared_tickets")
    assert (
        spark.read.csv(layout.stage("prepared_tickets_csv"), header=True).count() == 8
    )

    run_cli("model --quarter 3 --state CA --no-round-trip --clusters 2")
    labelled_df = spark.read.csv(layout.result("labelled_routes_csv", 2), header=True)
    assert values(labelled_df, "od_ndir") == ["BOS-LAX", "SEA-SFO"]

    with pytest.raises(SystemExit, match="no tickets"):
        run_cli(f"ingest --archives {tmp_path} --year 2018 --quarter 1")
    with pytest.raises(SystemExit, match="no route"):
        run_cli("model --carrier nobody")


def test_failed_check_exits_and_reports_violations(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, tickets=worked_example.TICKETS, coupons=worked_example.COUPONS
    )
    main(["check", "periods", "breaks", "--tables", tables_dir])
    with pytest.raises(
        SystemExit, match=r"ticket-keys.*'itin_id': 6.*\n.*check of legs"
    ):
        main(["check", "ticket-keys", "periods", "legs", "--tables", tables_dir])


def test_prepare_csv_files_then_model(spark, tmp_path, layout, capsys):
    (folder := tmp_path / "csv").mkdir()
    (folder / "tickets.csv").write_text(make_csv_text("ticket", worked_example.TICKETS))
    (folder / "coupons.csv").write_text(make_csv_text("coupon", worked_example.COUPONS))
    main(f"prepare --csv {folder} --folder {layout.root}".split())
    assert "7 tickets" in capsys.readouterr().out
    main(
        f"model --pooled --state CA --no-round-trip --clusters 2 --folder {layout.root}".split()
    )
    assert values(
        spark.read.parquet(layout.result("labelled_routes", 2)), "od_ndir"
    ) == ["BOS-LAX", "SEA-SFO"]
    main(f"traffic --pooled --clusters 2 --folder {layout.root}".split())
    assert "share_of_carrier" in capsys.readouterr().out
    labelled_df = spark.read.parquet(layout.result("labelled_tickets", 2))
    assert labelled_df.count() == 7
    assert values(labelled_df.filter("od_ndir != 'DCA-EWR'"), "cluster_no") == [
        0,
        0,
        0,
        0,
        1,
    ]


def test_model_can_drop_per_route_fare_outliers(spark, layout):
    fares = [0.2] * 8 + [9.0]
    tickets = [
        make_itinerary(1, route, fare_per_mile=fare)
        for route in ("BOS-LAX", "SEA-SFO")
        for fare in fares
    ]
    frame(spark, "itineraries", tickets).write.parquet(
        layout.stage(preparation.POOLED_TICKET_STAGE)
    )
    main(
        f"model --pooled --drop-fare-outliers --clusters 2 --folder {layout.root}".split()
    )
    assert values(aggregation.read_routes(spark, layout), "n_tickets") == [8, 8]
