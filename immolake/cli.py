"""The command line: run one layer or all of them, validate, report and publish."""

import argparse
import datetime
import logging
from collections.abc import Sequence

from immolake.operators import profile
from immolake.plans.cleaning.exploratory import EXPLORATION_EXPORT, export_quick_clean
from immolake.plans.cleaning.silver import load_silver
from immolake.plans.ingest.bronze import load_bronze
from immolake.plans.ingest.history import summarize_layer_status
from immolake.plans.ingest.refresh import run_full_refresh, reset
from immolake.plans.market import dashboards
from immolake.plans.market.report import GRAINS, View
from immolake.plans.warehouse import validation
from immolake.plans.warehouse.gold import FLAT_EXPORT, load_gold, load_gold_strict
from immolake.plans.warehouse.publish import publish_warehouse
from immolake.plans.warehouse.star import Star
from immolake.rules import CleaningRules
from immolake.schema import BRONZE_TABLE, SILVER_TABLE
from immolake.session import build_session
from immolake.sources.audit import read_audit
from immolake.sources.csv_files import read_inferred_csv
from immolake.sources.database import Database
from immolake.sources.scratch import materialize
from immolake.sources.store import Store
from immolake.streaming.csv_ingest import start_csv_ingest
from immolake.streaming.jobs import JOBS
from immolake.streaming.sinks import AVAILABLE_NOW_TRIGGER


def _init(store: Store, args: argparse.Namespace) -> None:
    """create the bronze, silver, gold and audit areas"""
    store.create_areas()


def _refresh(store: Store, args: argparse.Namespace) -> None:
    """rebuild all layers from CSV files"""
    run_full_refresh(
        store, args.csv, CleaningRules(args.as_of_year), args.multi_line
    ).show(truncate=False)
    print(f"flat export: {store.location(FLAT_EXPORT)}")


def _bronze(store: Store, args: argparse.Namespace) -> None:
    """replace bronze from CSV files"""
    load_bronze(store, args.csv, args.multi_line)


def _silver(store: Store, args: argparse.Namespace) -> None:
    """replace silver from bronze"""
    load_silver(store, rules=CleaningRules(args.as_of_year))


def _gold(store: Store, args: argparse.Namespace) -> None:
    """replace the warehouse from silver"""
    if not args.strict:
        load_gold(store, luxury_priority=args.luxury_priority)
        return
    broken = load_gold_strict(store, store.read(SILVER_TABLE)).filter("NOT passed")
    if not broken.isEmpty():
        broken.show(truncate=False)
        raise SystemExit("load refused")


def _validate(store: Store, args: argparse.Namespace) -> None:
    """run the post-load checks; exit with status 1 if any fails"""
    silver = store.read(SILVER_TABLE)
    star = Star.from_store(store)
    checks = materialize(validation.run_checks(silver, star))
    checks.orderBy("passed", "family", "subject").show(checks.count(), truncate=False)
    validation.summarize(silver, star).show(vertical=True)
    if not validation.report_validation_result(checks):
        raise SystemExit("validation failed")


def _dashboards(store: Store, args: argparse.Namespace) -> None:
    """replace the reporting table and the table of measures"""
    slicers: dict[str, list[str]] = {}
    for attribute, value in args.slicer:
        slicers.setdefault(attribute, []).append(value)
    star = Star.from_store(store)
    dashboards.refresh_reporting_table(store, star)
    grain = None if args.grain == "none" else args.grain
    dashboards.refresh_measures(
        store, star, View(args.by, slicers, grain, undated=True)
    )
    for table in (dashboards.REPORTING_TABLE, dashboards.MEASURES_TABLE):
        print(f"{table}: {store.location(table)}")


def _publish(store: Store, args: argparse.Namespace) -> None:
    """copy the 13 warehouse tables to a relational database"""
    publish_warehouse(store, Database(store.spark, args.url))


def _explore(store: Store, args: argparse.Namespace) -> None:
    """give CSV files the analyst's quick clean, without touching the layers"""
    export_quick_clean(store, args.csv, CleaningRules(args.as_of_year), args.multi_line)
    print(f"cleaned CSV: {store.location(EXPLORATION_EXPORT)}")


def _profile(store: Store, args: argparse.Namespace) -> None:
    """show the inferred types, nulls, ranges and repeats of CSV files that share one header"""
    rows = materialize(read_inferred_csv(store.spark, args.csv, args.multi_line))
    profile.profile_table(rows).show(len(rows.columns), truncate=False)
    numeric = [
        name for name, kind in rows.dtypes if kind in ("int", "bigint", "double")
    ]
    if numeric:
        profile.describe_numeric_columns(rows, numeric).show(
            len(numeric), truncate=False
        )
    print(f"repeated rows: {profile.count_duplicates(rows)}")


def _watch(store: Store, args: argparse.Namespace) -> None:
    """append CSV files to bronze as they arrive"""
    stream = start_csv_ingest(
        store, args.csv, trigger=args.trigger, multi_line=args.multi_line
    )
    stream.awaitTermination()


def _stream(store: Store, args: argparse.Namespace) -> None:
    """keep a live table current as raw listings arrive"""
    feed = args.feed or store.location(BRONZE_TABLE)
    if feed is None:
        raise SystemExit("there is no bronze table yet; load one or pass --feed")
    job = JOBS[args.job](store)
    if args.from_scratch:
        job.forget()
    job.start(feed, args.trigger).awaitTermination()
    job.result().show()


def _sql(store: Store, args: argparse.Namespace) -> None:
    """show the result of a SQL query on the stored tables"""
    store.create_views()
    store.spark.sql(args.query).show(args.rows, truncate=False)


def _status(store: Store, args: argparse.Namespace) -> None:
    """show each layer's load history and the folders that are no longer used"""
    summarize_layer_status(read_audit(store)).show(truncate=False)
    for path in store.superseded():
        print(f"superseded: {path}")


def _reset(store: Store, args: argparse.Namespace) -> None:
    """drop bronze, silver and gold, and keep the audit trail"""
    reset(store)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="immolake", description=__doc__)
    parser.add_argument(
        "--store", required=True, help="the folder that holds all layers"
    )
    parser.add_argument(
        "--flat-export", metavar="FOLDER", help="its address, if not in the store"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=parents
        )
        options.set_defaults(run=run)
        return options

    files = argparse.ArgumentParser(add_help=False)
    files.add_argument("csv", help="a CSV file, or a folder of them")
    files.add_argument(
        "--multi-line", action="store_true", help="allow line breaks in fields"
    )
    cleaning = argparse.ArgumentParser(add_help=False)
    this_year = datetime.date.today().year
    cleaning.add_argument(
        "--as-of-year", type=int, default=this_year, help="for building ages"
    )
    live = argparse.ArgumentParser(add_help=False)
    live.add_argument(
        "--every",
        dest="trigger",
        type=lambda interval: {"processingTime": interval},
        default=AVAILABLE_NOW_TRIGGER,
        metavar="INTERVAL",
        help="keep running at this interval, such as '1 minute'",
    )

    command(_init)
    command(_refresh, files, cleaning)
    command(_bronze, files)
    command(_silver, cleaning)
    gold = command(_gold).add_mutually_exclusive_group()
    gold.add_argument(
        "--strict", action="store_true", help="refuse the load for any bad row"
    )
    gold.add_argument(
        "--luxury-priority",
        action="store_true",
        help="one category per class pair; loses facts",
    )
    command(_validate)
    view = command(_dashboards)
    view.add_argument(
        "--by", nargs="*", default=dashboards.DEFAULT_VIEW.by, metavar="ATTRIBUTE"
    )
    view.add_argument(
        "--grain", choices=(*GRAINS, "none"), default=dashboards.DEFAULT_VIEW.grain
    )
    view.add_argument(
        "--slicer", nargs=2, action="append", default=[], metavar=("ATTRIBUTE", "VALUE")
    )
    command(_publish).add_argument("url", help="a JDBC address")
    command(_explore, files, cleaning)
    command(_profile, files)
    command(_watch, files, live)
    stream = command(_stream, live)
    stream.add_argument("job", choices=JOBS)
    stream.add_argument(
        "--feed", help="a folder of raw Parquet files to follow, if not bronze"
    )
    stream.add_argument(
        "--from-scratch", action="store_true", help="rebuild the live table"
    )
    sql = command(_sql)
    sql.add_argument("query", help="such as 'SELECT count(*) FROM fact_annonces'")
    sql.add_argument("--rows", type=int, default=20, help="how many rows to show")
    command(_status)
    command(_reset)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failure ends the process with a non-zero status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("immolake").setLevel(logging.INFO)
    addresses = {FLAT_EXPORT: args.flat_export} if args.flat_export else {}
    args.run(Store(build_session(), args.store, addresses), args)
