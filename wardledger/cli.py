"""Curate, audit and report on daily healthcare facility snapshots."""

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from wardledger.catalog import QUERIES
from wardledger.defaults import WINDOW_DAYS
from wardledger.functions.dates import utc_today
from wardledger.plans import curation, warehouse
from wardledger.plans.archive import archive_raw_files
from wardledger.plans.chunk_export import CHUNK_SIZE, write_snapshots
from wardledger.plans.expiry_sweep import run_expiry_sweep
from wardledger.plans.inventory import update_inventory
from wardledger.plans.promotion import run_and_promote
from wardledger.plans.state_report import RAW_FIELDS, run_state_report
from wardledger.session import build_session
from wardledger.sources import bronze
from wardledger.sources.synthetic import SEED, generate_facilities
from wardledger.sources.tables import stream_table
from wardledger.streaming.arrivals import report_on_arrival
from wardledger.streaming.notice_runs import report_on_notice


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, on `spark` if there is a session already."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if args.run is _list:
        _list()
    else:
        args.run(spark or build_session(args.master, dict(args.conf)), args)


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Write one snapshot of invented facilities as raw files."""
    records = generate_facilities(
        spark, args.count, args.snapshot, args.seed, args.start_index
    )
    write_snapshots(records, args.raw_root, args.chunk_size)


def _curate(spark: SparkSession, args: Namespace) -> None:
    """Create the metrics and rejects tables, or append the snapshot dates that they lack."""
    curation.run_curation(spark, args.raw_root, args.metrics, args.rejects, args.rescan)


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Load some snapshot dates again in both curation tables, as after late or corrected files."""
    metrics = curation.metrics_table(spark, args.metrics)
    rejects = curation.rejects_table(spark, args.rejects)
    records = bronze.read_bronze(spark, args.raw_root, curation.RAW_FIELDS)
    curation.reload_dates(
        metrics, rejects, curation.compute_metrics(records), args.dates
    )


def _sweep(spark: SparkSession, args: Namespace) -> None:
    """Report the accreditations about to expire, and quarantine unusable lines."""
    summary = run_expiry_sweep(
        spark,
        args.raw_root,
        args.output_root,
        args.run_date,
        args.window_days,
        not args.no_csv,
    )
    print(json.dumps(asdict(summary)))


def _report(spark: SparkSession, args: Namespace) -> None:
    """Store and export the accredited facilities per state, and the records left out."""
    records = bronze.read_bronze(spark, args.raw_root, RAW_FIELDS)
    if args.promote:
        summary = run_and_promote(
            records, args.raw_root, args.output_root, args.today, args.run_ts
        )
    else:
        summary = run_state_report(records, args.output_root, args.today, args.run_ts)
    print(json.dumps(asdict(summary)))


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Run the state report whenever a new file lands."""
    options = {"today": args.today, "interval": args.every, "promote": args.promote}
    report_on_arrival(spark, args.raw_root, args.output_root, **options)


def _answer(spark: SparkSession, args: Namespace) -> None:
    """Run the state report for each notice in the table `arrival_notices` that calls for it."""
    notices = stream_table(spark, args.data_dir, "arrival_notices")
    report_on_notice(notices, args.raw_root, args.output_root, interval=args.every)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Curate and report, and keep the raw files and all results as named tables of a database."""
    places = args.raw_root, args.output_root, args.database
    print(json.dumps(asdict(warehouse.load_warehouse(spark, *places, args.today))))


def _inventory(spark: SparkSession, args: Namespace) -> None:
    """Add the size and checksum of every new raw file to an inventory table."""
    update_inventory(spark, args.raw_root, args.inventory)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL on the raw files, as the tables `bronze` and, by date folder, `snapshots`."""
    bronze.register_bronze_table(spark, "bronze", args.raw_root)
    bronze.register_snapshot_table(spark, "snapshots", args.raw_root)
    if args.results:
        warehouse.register_warehouse(spark, args.raw_root, *args.results)
    _write_or_show(spark.sql(args.statement), args.save)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Compact the raw files into the input tables of the named queries."""
    archive_raw_files(spark, args.raw_root, args.data_dir)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of input tables."""
    query = QUERIES[args.name]
    options = dict(list(inspect.signature(query).parameters.items())[2:])
    values = {}
    for name, text in args.set:
        if name not in options:
            raise SystemExit(
                f"{args.name} has no option {name}; it has {list(options)}"
            )
        values[name] = _OPTION_PARSERS.get(options[name].annotation, str)(text)
    _write_or_show(query(spark, args.data_dir, **values), args.save)


def _list() -> None:
    """List the named queries with their options."""
    for name, query in QUERIES.items():
        options = list(inspect.signature(query).parameters.values())[2:]
        print(name, *(f"[{option.name}={option.default}]" for option in options))
        print(f"    {_get_docstring_summary(query)}")


def _write_or_show(result: DataFrame, folder: str | None) -> None:
    if folder:
        result.write.parquet(folder)
    else:
        result.show(truncate=60)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


_OPTION_PARSERS = {date: date.fromisoformat, datetime: _moment, int: int}
_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "DATE"}
_KEY_VALUE_ARG_OPTIONS = {
    "type": _assignment,
    "metavar": "NAME=VALUE",
    "action": "append",
    "default": [],
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wardledger", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    parser.add_argument("--conf", **_KEY_VALUE_ARG_OPTIONS, help="a Spark setting")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *positionals: str) -> ArgumentParser:
        about = _get_docstring_summary(run)
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=about, description=about
        )
        added.set_defaults(run=run)
        for name in positionals:
            added.add_argument(name)
        return added

    generate = command(_generate, "raw_root")
    generate.add_argument(
        "--snapshot",
        **_DATE_ARG_OPTIONS,
        default=utc_today(),
        help="default: today in UTC",
    )
    generate.add_argument("--count", type=int, default=1000, help="number of records")
    generate.add_argument(
        "--chunk-size", type=int, default=CHUNK_SIZE, help="records per file"
    )
    generate.add_argument(
        "--start-index", type=int, default=1, help="number of the first id"
    )
    generate.add_argument("--seed", type=int, default=SEED)

    curate = command(_curate, "raw_root", "metrics", "rejects")
    curate.add_argument(
        "--rescan", action="store_true", help="also read files covered before"
    )
    command(_reload, "raw_root", "metrics", "rejects").add_argument(
        "dates", nargs="+", **_DATE_ARG_OPTIONS
    )

    sweep = command(_sweep, "raw_root", "output_root")
    sweep.add_argument("--run-date", **_DATE_ARG_OPTIONS, help="default: today in UTC")
    sweep.add_argument("--window-days", type=int, default=WINDOW_DAYS)
    sweep.add_argument(
        "--no-csv", action="store_true", help="write the report as Parquet only"
    )

    report, watch = (
        command(run, "raw_root", "output_root") for run in (_report, _watch)
    )
    report.add_argument("--run-ts", help="the name of an interrupted run to resume")
    for reporting in (report, watch):
        reporting.add_argument(
            "--today", **_DATE_ARG_OPTIONS, help="default: today in UTC"
        )
        reporting.add_argument(
            "--promote", action="store_true", help="copy exports to production"
        )

    answer = command(_answer, "data_dir", "raw_root", "output_root")
    for polling in (watch, answer):
        polling.add_argument(
            "--every", help="such as '1 minute'; default: catch up and end"
        )

    load = command(_load, "raw_root", "output_root", "database")
    load.add_argument("--today", **_DATE_ARG_OPTIONS, help="default: today in UTC")
    sql = command(_sql, "raw_root", "statement")
    sql.add_argument(
        "--results",
        nargs=2,
        metavar=("OUTPUT_ROOT", "DATABASE"),
        help="also the tables of `load`",
    )
    command(_inventory, "raw_root", "inventory")
    command(_archive, "raw_root", "data_dir")
    query = command(_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command `list`"
    )
    query.add_argument("data_dir")
    query.add_argument("--set", **_KEY_VALUE_ARG_OPTIONS, help="an option of the query")
    for asking in (sql, query):
        asking.add_argument(
            "--save", help="a new Parquet folder for the result; default: show it"
        )
    command(_list)
    return parser
