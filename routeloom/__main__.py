"""Command-line interface to ingest, model and label tickets, export stages, and run data quality checks."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.functions.periods import in_periods
from routeloom.operators.checks import DataQualityError, require
from routeloom.operators.fare_outliers import drop_fare_outliers
from routeloom.operators.filters import TicketFilter
from routeloom.operators.traffic import summarize_carrier_traffic
from routeloom.plans import aggregation, clustering, landing, preparation, workflows
from routeloom.queries import quality
from routeloom.session import build_session
from routeloom.sources.archives import read_archive_files
from routeloom.sources.models import load_model
from routeloom.sources.stages import write_csv_stage
from routeloom.sources.storage import OutputLayout

STAGES = (
    preparation.TICKET_STAGE,
    preparation.COUPON_STAGE,
    preparation.POOLED_TICKET_STAGE,
    preparation.POOLED_COUPON_STAGE,
    aggregation.FILTERED_STAGE,
    aggregation.ROUTE_STAGE,
    aggregation.FENCE_STAGE,
    aggregation.FLAGGED_STAGE,
)

CHECKS = {
    "periods": quality.check_period,
    "breaks": quality.check_break_domain,
    "missing-values": quality.check_missing_values,
    "ticket-keys": quality.check_ticket_key,
    "legs": quality.reconcile_tickets_coupons,
    "cabins": quality.check_cabin_partition,
    "routes": quality.check_route_coverage,
    "profiles": quality.check_route_profiles,
}

_MAX_SHOW_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("routeloom").setLevel(logging.INFO)
    options.run(build_session(), options)


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    period_filter = in_periods([(options.year, options.quarter)])
    prepared = workflows.ingest_folder(
        spark, options.archives, options.year, options.quarter, options.folder
    )
    if read_archive_files(spark, options.archives).filter(period_filter).isEmpty():
        raise SystemExit(
            f"no tickets were changed: found no archive of {options.year} Q{options.quarter}"
        )
    statuses = landing.read_archive_statuses(
        spark, OutputLayout(options.folder)
    ).filter(period_filter)
    totals = (
        F.count("*").alias("archives"),
        F.sum("n_rows").alias("good_lines"),
        F.sum("n_bad").alias("bad_lines"),
    )
    statuses.groupBy("kind", "status").agg(*totals).orderBy("kind", "status").show()
    if not (n_tickets := prepared.count()):
        raise SystemExit(
            f"no tickets could be prepared for {options.year} Q{options.quarter}"
        )
    print(f"{n_tickets} tickets prepared for {options.year} Q{options.quarter}")


def _run_prepare(spark: SparkSession, options: argparse.Namespace) -> None:
    tickets, coupons = workflows.prepare_csv_folder(spark, options.csv, options.folder)
    print(f"{tickets.count()} tickets with {coupons.count()} legs prepared")


def _load_prepared_tickets(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    layout = OutputLayout(options.folder)
    if options.pooled and (options.year or options.quarter):
        raise SystemExit("pooled tickets have no year or quarter")
    tickets = (
        preparation.read_pooled_tickets
        if options.pooled
        else preparation.read_prepared_quarters
    )(spark, layout)
    for column, value in (
        ("survey_year", options.year),
        ("survey_quarter", options.quarter),
    ):
        if value is not None:
            tickets = tickets.filter(F.col(column) == value)
    return tickets


def _run_model(spark: SparkSession, options: argparse.Namespace) -> None:
    tickets = _load_prepared_tickets(spark, options)
    layout = OutputLayout(options.folder)
    filters = TicketFilter.from_text(
        options.state,
        options.airport,
        options.carrier,
        options.round_trip,
        options.distance_min,
        options.distance_max,
    )
    if options.drop_fare_outliers:
        tickets = drop_fare_outliers(aggregation.save_flagged_fares(tickets, layout))
    result = workflows.model_route_study(
        tickets, options.folder, filters, options.clusters, options.leading_carrier
    )
    if not result.model.n_clusters:
        raise SystemExit("no route with complete features meets these options")
    clustering.export_clusters(
        aggregation.read_routes(spark, layout), result.model, layout
    )
    result.summary.orderBy("cluster_no").show(result.k, vertical=True)


def _run_traffic(spark: SparkSession, options: argparse.Namespace) -> None:
    tickets = _load_prepared_tickets(spark, options)
    layout = OutputLayout(options.folder)
    model = load_model(spark, layout.result("model", options.clusters))
    traffic = summarize_carrier_traffic(
        aggregation.save_labelled_tickets(tickets, model, layout)
    )
    traffic.orderBy(F.desc("n_tickets"), "cluster_no", "rp_carrier").show(
        _MAX_SHOW_ROWS
    )


def _run_cluster(spark: SparkSession, options: argparse.Namespace) -> None:
    features = options.features.split(",") if options.features else None
    result = workflows.cluster_route_csv(
        spark, options.table, options.folder, features, options.clusters, options.id
    )
    if not result.model.n_clusters:
        raise SystemExit("no route has all of these features")
    result.summary.orderBy("cluster_no").show(result.k, vertical=True)


def _run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    layout = OutputLayout(options.folder)
    write_csv_stage(
        spark.read.parquet(layout.stage(options.stage)),
        layout.stage(f"{options.stage}_csv"),
    )


def _run_checks(spark: SparkSession, options: argparse.Namespace) -> None:
    failures = []
    for name in options.checks:
        try:
            require(CHECKS[name](spark, options.tables), f"the check of {name} to pass")
        except DataQualityError as error:
            failures.append(str(error))
    if failures:
        raise SystemExit("\n".join(failures))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="routeloom", description="Find patterns among airline routes."
    )
    commands = parser.add_subparsers(required=True)
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--folder", required=True, help="where stages, reports and results are kept"
    )

    ingest = commands.add_parser(
        "ingest", parents=[shared], help="land and prepare one quarter's archives"
    )
    ingest.add_argument(
        "--archives", required=True, help="the folder of downloaded zip files"
    )
    ingest.add_argument("--year", type=int, required=True)
    ingest.add_argument("--quarter", type=int, choices=range(1, 5), required=True)
    ingest.set_defaults(run=_run_ingest)

    prepare = commands.add_parser(
        "prepare", parents=[shared], help="prepare unpacked CSV files as one pool"
    )
    prepare.add_argument(
        "--csv", required=True, help="the folder of ticket and coupon CSV files"
    )
    prepare.set_defaults(run=_run_prepare)

    tickets = argparse.ArgumentParser(add_help=False, parents=[shared])
    tickets.add_argument(
        "--pooled",
        action="store_true",
        help="use the tickets of 'prepare', not those of 'ingest'",
    )
    tickets.add_argument("--year", type=int, help="default: all ingested years")
    tickets.add_argument(
        "--quarter",
        type=int,
        choices=range(1, 5),
        help="default: all ingested quarters",
    )

    model = commands.add_parser(
        "model",
        parents=[tickets],
        help="filter prepared tickets and cluster their routes",
    )
    for name in ("state", "airport", "carrier"):
        model.add_argument(
            f"--{name}", help="codes separated by commas, or one regular expression"
        )
    model.add_argument(
        "--round-trip",
        action=argparse.BooleanOptionalAction,
        help="default: both trip types",
    )
    model.add_argument(
        "--distance-min", type=float, help="keep trips longer than this many miles"
    )
    model.add_argument(
        "--distance-max", type=float, help="keep trips shorter than this many miles"
    )
    model.add_argument(
        "--drop-fare-outliers",
        action="store_true",
        help="skip fares that are far out for their route",
    )
    model.add_argument(
        "--clusters", type=int, help="default: the elbow of the cost curve"
    )
    model.add_argument(
        "--leading-carrier",
        choices=("most", "least"),
        default="most",
        help="by number of tickets",
    )
    model.set_defaults(run=_run_model)

    traffic = commands.add_parser(
        "traffic", parents=[tickets], help="give every ticket the cluster of its route"
    )
    traffic.add_argument(
        "--clusters", type=int, required=True, help="the cluster count of a saved model"
    )
    traffic.set_defaults(run=_run_traffic)

    cluster = commands.add_parser(
        "cluster", parents=[shared], help="cluster a saved CSV table of routes"
    )
    cluster.add_argument(
        "--table", required=True, help="a headed CSV file, or a folder of them"
    )
    cluster.add_argument(
        "--id", default="od_ndir", help="the column that names each route"
    )
    cluster.add_argument(
        "--features",
        help="columns separated by commas; default: all but the id and earlier labels",
    )
    cluster.add_argument(
        "--clusters", type=int, help="default: the elbow of the cost curve"
    )
    cluster.set_defaults(run=_run_cluster)

    export = commands.add_parser(
        "export", parents=[shared], help="copy a saved stage to headed CSV"
    )
    export.add_argument("stage", choices=STAGES)
    export.set_defaults(run=_run_export)

    check = commands.add_parser(
        "check", help="run data-quality checks, and exit with an error if any fails"
    )
    check.add_argument("checks", nargs="+", choices=CHECKS)
    check.add_argument("--tables", required=True, help="the folder of Parquet tables")
    check.set_defaults(run=_run_checks)
    return parser


if __name__ == "__main__":
    main()
