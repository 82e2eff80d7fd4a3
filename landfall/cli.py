"""Command-line interface with one subcommand per job. Cluster configuration is left to ``spark-submit``."""

import inspect
import json
import logging
from argparse import SUPPRESS, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from landfall import schemas
from landfall.jobs import (
    checks,
    history,
    incremental,
    loads,
    merges,
    publishing,
    republishing,
    staging,
)
from landfall.jobs.monthly import MonthlyRun, Outputs
from landfall.operators.cleaning import clean
from landfall.operators.documents import (
    DEFAULT_HOME,
    enrich,
    home_scores,
    with_home_flags,
)
from landfall.operators.star import Dimensions
from landfall.plans.catalog import get_all_queries
from landfall.sources.connector import ConnectorStore
from landfall.sources.database import Database
from landfall.sources.delimited import DAILY_EXTRACTS, read_lines
from landfall.sources.inputs import Lookups, read_input, read_lookups, read_parquet
from landfall.sources.plain import PlainFolder
from landfall.sources.sas import read_sas
from landfall.sources.tables import Table, Warehouse
from landfall.streaming import feeds
from landfall.streaming.extracts import load_extract_files
from landfall.streaming.sinks import StreamOptions

OPTIONS = {
    "--arrivals": {"required": True, "help": "file, folder or glob of raw arrivals"},
    "--sas": {
        "action": "store_true",
        "help": "the arrivals are SAS data sets, not Parquet",
    },
    "--revisions": {
        "required": True,
        "help": "Parquet file, folder or glob of revisions",
    },
    "--files": {
        "required": True,
        "help": "file, folder or glob of the delivered files",
    },
    "--input": {
        "required": True,
        "help": "folder with one <table>.parquet per input table",
    },
    "--lookups": {
        "required": True,
        "help": "folder with the three code lists and the well-being report",
    },
    "--csv-lookups": {
        "action": "store_true",
        "help": "the lookups are comma-separated files, not Parquet",
    },
    "--report-file": {
        "default": "happiness.csv",
        "help": "name of the report's file (%(default)s)",
    },
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--output": {"required": True, "help": "folder to write the files to"},
    "--staged": {"required": True, "help": "output folder of the clean command"},
    "--table": {"required": True, "help": "folder of one stored table"},
    "--replace": {"action": "store_true", "help": "replace an output that exists"},
    "--append": {
        "action": "store_true",
        "help": "add to the stored documents instead of replacing them",
    },
    "--home": {
        "default": DEFAULT_HOME,
        "help": "country that the others are compared with (%(default)s)",
    },
    "--export": {"help": "folder of the exported result, if not in the warehouse"},
    "--documents": {"help": "folder of the document store, if not in the warehouse"},
    "--run-id": {"help": "name of the run; give it again to resume"},
    "--stop-after": {"help": "last stage to do"},
    "--catalog-database": {
        "help": "also show the star schema to SQL users in this catalog database"
    },
    "--jdbc-url": {"help": "address of the database that holds the star schema"},
    "--jdbc-properties": {
        "type": Path,
        "help": "JSON file with the connection's user, password and so on",
    },
    "--connections": {
        "type": int,
        "default": Database.connections,
        "help": "most connections per table (%(default)s)",
    },
    "--range-rows": {
        "type": int,
        "default": Database.range_rows,
        "help": "rows to fetch per query (%(default)s)",
    },
    "--target": {
        "action": "append",
        "nargs": 2,
        "required": True,
        "help": "a name and a location; may be repeated",
    },
    "--outputs": {
        "nargs": 3,
        "required": True,
        "help": "locations of the result table, the export and the documents",
    },
    "--feed": {
        "required": True,
        "choices": list(history.FEEDS),
        "help": "which feed the files are",
    },
    "--connector": {
        "help": "append the documents through this Spark data source instead"
    },
    "--connector-options": {
        "type": Path,
        "help": "JSON file with that data source's options",
    },
    "--delivery": {"required": True, "help": "name of the delivery, such as 2016-04"},
    "--month": {"help": "yyyy-MM; replace this month only"},
    "--run-date": {"required": True, "type": date.fromisoformat, "help": "yyyy-MM-dd"},
    "--template": {
        "required": True,
        "help": "path of a day's files, with {run_date} in it",
    },
    "--delimiter": {
        "default": SUPPRESS,
        "help": "field separator, if not the usual one of these files",
    },
    "--header-lines": {
        "type": int,
        "default": SUPPRESS,
        "help": "lines to skip, if not as many as usual",
    },
    "--interval": {"help": "keep running and poll this often, such as '5 minutes'"},
    "--job": {
        "required": True,
        "choices": list(feeds.JOBS),
        "help": "streaming job to run",
    },
    "--name": {"required": True, "help": "name of the query"},
    "--tables": {
        "help": "folder for the tables and stream checkpoints that the query keeps"
    },
    "--save": {
        "help": "new folder to write the result to as Parquet, instead of showing its first rows"
    },
}

Job = Callable[[SparkSession, Namespace], None]
COMMANDS: dict[str, tuple[Job, Sequence[str]]] = {}


def command(name: str, options: str) -> Callable[[Job], Job]:
    """Register a function as a subcommand with the given ``OPTIONS``. Its docstring is used as the help text."""

    def register(job: Job) -> Job:
        COMMANDS[name] = job, options.split()
        return job

    return register


def _read_arrivals(spark: SparkSession, args: Namespace) -> DataFrame:
    if getattr(args, "sas", False):
        return read_sas(spark, args.arrivals)
    return read_parquet(spark, args.arrivals, "arrivals")


def _read_lookups(spark: SparkSession, args: Namespace) -> Lookups:
    if not args.csv_lookups:
        return read_lookups(spark, args.lookups)
    lookup_warehouse = Warehouse(spark, f"{args.warehouse}/delivered_lookups")
    return loads.load_lookups(
        read_lines(spark, args.lookups), lookup_warehouse, args.report_file
    )


def _create_database(spark: SparkSession, args: Namespace) -> Database:
    if not args.jdbc_url:
        raise SystemExit("name the database with --jdbc-url")
    return Database(
        spark,
        args.jdbc_url,
        _read_secrets(args.jdbc_properties),
        args.connections,
        args.range_rows,
    )


def _text_options(args: Namespace) -> dict[str, str | int]:
    return {
        name: getattr(args, name)
        for name in ("delimiter", "header_lines")
        if name in args
    }


def _show_or_save(result_df: DataFrame, args: Namespace) -> None:
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)


def _read_secrets(path: Path | None) -> dict[str, str]:
    return json.loads(path.read_text()) if path else {}


@command(
    "monthly-run",
    "--arrivals --sas --lookups --csv-lookups --report-file --warehouse --export --documents --home "
    "--run-id --stop-after --catalog-database",
)
def _monthly_run(spark: SparkSession, args: Namespace) -> None:
    """Clean, load, join, export and publish, checking that every stage produces rows."""
    outputs = Outputs.under(
        spark, args.warehouse, args.export, args.documents
    ).with_compressed_documents()
    paths = [
        f"{args.lookups}/{name}"
        for name in (*(f"{name}.csv" for name in loads.CODE_LISTS), args.report_file)
    ]
    lookups = (
        loads.LookupFiles.at(spark, *paths)
        if args.csv_lookups
        else read_lookups(spark, args.lookups)
    )
    job = MonthlyRun(_read_arrivals(spark, args), lookups, outputs, args.home)
    row_counts = replace(job, run_id=args.run_id or job.run_id).run(args.stop_after)
    if args.catalog_database:
        for layout in schemas.STAR_TABLES:
            if layout.name in row_counts:
                outputs.warehouse.register(layout, args.catalog_database)
    print(json.dumps(row_counts))


@command("check", "--warehouse --export --documents")
def _check(spark: SparkSession, args: Namespace) -> None:
    """Fail unless every target of the monthly run is non-empty and the published outputs match."""
    outputs = Outputs.under(spark, args.warehouse, args.export, args.documents)
    row_counts = checks.check_targets(spark, outputs.targets(), gate=True).drop(
        "status"
    )
    print(json.dumps(dict(row_counts.collect())))
    checks.require_matching_outputs(
        spark, *(output.folder.path for output in outputs.published())
    )


@command("check-targets", "--target")
def _check_targets(spark: SparkSession, args: Namespace) -> None:
    """Count the rows at the given locations, and fail with a list of any empty or missing targets."""
    checks.check_targets(spark, dict(args.target), gate=True).show(
        len(args.target), truncate=False
    )


@command("reconcile", "--outputs --save")
def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the export and documents against the result table, showing missing and extra records per month."""
    _show_or_save(
        checks.reconcile_outputs(spark, *args.outputs).orderBy(
            "agree", "arrival_month"
        ),
        args,
    )


@command("clean", "--arrivals --sas --output --replace")
def _clean(spark: SparkSession, args: Namespace) -> None:
    """Write the cleaned fact rows as CSV files."""
    staging.stage_fact(_read_arrivals(spark, args), args.output, args.replace)


@command("quarantine", "--arrivals --sas --warehouse")
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the records that fail the cleaning rules, with their rejection reasons."""
    staging.quarantine(_read_arrivals(spark, args), Warehouse(spark, args.warehouse))


@command("load-staged", "--staged --warehouse")
def _load_staged(spark: SparkSession, args: Namespace) -> None:
    """Load the fact table from the files staged by the clean command."""
    staging.load_staged(
        PlainFolder(spark, args.staged, schemas.STAGED_FACT),
        Warehouse(spark, args.warehouse),
    )


@command("load-fact", "--files --delimiter --header-lines --warehouse")
def _load_fact(spark: SparkSession, args: Namespace) -> None:
    """Load the fact table from unquoted delimited files, quarantining bad lines."""
    loads.load_fact(
        read_lines(spark, args.files),
        Warehouse(spark, args.warehouse),
        **_text_options(args),
    )


@command("reload-fact", "--files --delivery --warehouse")
def _reload_fact(spark: SparkSession, args: Namespace) -> None:
    """Atomically reload the fact table from one delivery."""
    lines_df = read_lines(spark, args.files).withColumn("delivery", lit(args.delivery))
    report_df = loads.reload_fact(lines_df, Warehouse(spark, args.warehouse))
    if report_df.filter("accepted").isEmpty():
        raise SystemExit(f"delivery {args.delivery} was refused")


@command("load-lookups", "--files --report-file --warehouse")
def _load_lookups(spark: SparkSession, args: Namespace) -> None:
    """Load the code lists and the happiness report from files, and build the country dimension."""
    warehouse = Warehouse(spark, args.warehouse)
    lookups = loads.load_lookups(
        read_lines(spark, args.files), warehouse, args.report_file
    )
    publishing.build_country_dimension(lookups.countries, lookups.happiness, warehouse)


@command("build-result", "--warehouse")
def _build_result(spark: SparkSession, args: Namespace) -> None:
    """Build the result table by joining the fact table with its dimensions."""
    warehouse = Warehouse(spark, args.warehouse)
    publishing.build_result(*publishing.read_star(warehouse), warehouse)


@command("export", "--warehouse --output")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the result table as CSV files."""
    publishing.export_result(
        Warehouse(spark, args.warehouse).read(schemas.RESULT), args.output
    )


@command(
    "load-database",
    "--warehouse --jdbc-url --jdbc-properties --connections --range-rows --replace",
)
def _load_database(spark: SparkSession, args: Namespace) -> None:
    """Copy the fact table and its three dimensions into a database."""
    publishing.send_star(
        *publishing.read_star(Warehouse(spark, args.warehouse)),
        _create_database(spark, args),
        args.replace,
    )


@command(
    "publish",
    "--warehouse --documents --home --append --jdbc-url --jdbc-properties --connections --range-rows "
    "--connector --connector-options",
)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish one document per arrival, reading the star schema from the warehouse or a database."""
    outputs = Outputs.under(
        spark, args.warehouse, documents=args.documents
    ).with_compressed_documents()
    store = outputs.documents
    if args.connector:
        store = ConnectorStore(
            spark, args.connector, _read_secrets(args.connector_options)
        )
    append = args.append or bool(args.connector)
    if args.jdbc_url:
        publishing.publish_from_database(
            _create_database(spark, args), store, args.home, append
        )
    else:
        home = home_scores(outputs.warehouse.read(schemas.HAPPINESS), args.home)
        publishing.publish_documents(
            *publishing.read_star(outputs.warehouse), home, store, append
        )


@command(
    "republish", "--table --lookups --csv-lookups --report-file --home --warehouse"
)
def _republish(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the documents for the months of a fact table that have changed since the last run."""
    lookups = _read_lookups(spark, args)
    fact_table = Table.open(spark, args.table)
    home = home_scores(lookups.happiness, args.home)
    republishing.republish(
        fact_table,
        Dimensions.from_lookups(lookups),
        home,
        Warehouse(spark, args.warehouse),
    )


@command("panels", "--home --warehouse")
def _panels(spark: SparkSession, args: Namespace) -> None:
    """Refresh the monthly dashboard metrics from the stored star schema."""
    warehouse = Warehouse(spark, args.warehouse)
    fact_df, dimensions = publishing.read_star(warehouse)
    home = home_scores(warehouse.read(schemas.HAPPINESS), args.home)
    publishing.refresh_panels(
        enrich(fact_df, with_home_flags(dimensions, home)), warehouse
    )


@command(
    "read-extracts", "--template --run-date --delimiter --header-lines --warehouse"
)
def _read_extracts(spark: SparkSession, args: Namespace) -> None:
    """Ingest one day's text extracts, storing the raw records and bad lines under the run date."""
    warehouse = Warehouse(spark, f"{args.warehouse}/extracts/{args.run_date}")
    line_format = replace(DAILY_EXTRACTS, **_text_options(args))
    raw_df = loads.read_extracts(
        loads.extract_lines(spark, args.template, args.run_date), warehouse, line_format
    )
    warehouse.table(loads.EXTRACTS).replace(raw_df)


@command("watch-extracts", "--files --interval --warehouse")
def _watch_extracts(spark: SparkSession, args: Namespace) -> None:
    """Clean the text extracts that have landed since the last run and load them into the fact table."""
    warehouse = Warehouse(spark, args.warehouse)
    options = StreamOptions.of("extract_files", warehouse, args.interval)
    load_extract_files(args.files, warehouse, options).awaitTermination()


@command("stream", "--job --input --interval --home --warehouse")
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that have landed in an input folder since the last run."""
    source = feeds.Feeds(
        args.input, Warehouse(spark, args.warehouse), args.interval, args.home
    )
    feeds.JOBS[args.job](source).awaitTermination()


@command("load-months", "--arrivals --sas --month --warehouse")
def _load_months(spark: SparkSession, args: Namespace) -> None:
    """Write the cleaned fact table partitioned by arrival month, or overwrite one month's partition."""
    raw_df = _read_arrivals(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    if args.month:
        incremental.reload_month(raw_df, warehouse, args.month)
    else:
        incremental.store_by_month(raw_df, warehouse)


@command("backfill", "--feed --files --warehouse")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Load or reload one feed of the fact history: staged files, raw Parquet records or daily extracts."""
    feed_df = (
        read_lines(spark, args.files)
        if history.FEEDS[args.feed]
        else read_parquet(spark, args.files, "arrivals")
    )
    history.backfill(Warehouse(spark, args.warehouse), **{args.feed: feed_df})


@command("load-morning", "--arrivals --run-date --warehouse")
def _load_morning(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load the arrivals filed before 07:00 UTC on the run date."""
    incremental.load_morning(
        _read_arrivals(spark, args), Warehouse(spark, args.warehouse), args.run_date
    )


@command("upsert", "--arrivals --warehouse")
def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of filings, keeping the latest filing for each record id."""
    merges.upsert_filings(_read_arrivals(spark, args), Warehouse(spark, args.warehouse))


@command("revise", "--arrivals --sas --revisions --warehouse")
def _revise(spark: SparkSession, args: Namespace) -> None:
    """Apply a batch of revisions to the fact table and its monthly summary. Every run must use the same arrivals."""
    raw_df = _read_arrivals(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    revisions_df = read_parquet(spark, args.revisions, "arrival_revisions")
    if not warehouse.table(merges.REVISED_FACT).is_loaded():
        merges.store_revisable_fact(raw_df, warehouse)
    if not warehouse.table(merges.TREND_SUMMARY).is_loaded():
        merges.store_summary(clean(raw_df), warehouse)
    merges.apply_revisions(revisions_df, warehouse.table(merges.REVISED_FACT))
    merges.revise_summary(clean(raw_df), revisions_df, warehouse)


@command("merge-editions", "--input --warehouse")
def _merge_editions(spark: SparkSession, args: Namespace) -> None:
    """Merge new editions of the happiness report into the country dimension history."""
    countries, editions = (
        read_input(spark, args.input, name)
        for name in ("country_codes", "happiness_editions")
    )
    merges.merge_editions(countries, editions, Warehouse(spark, args.warehouse))


@command("query", "--name --input --tables --home --save")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined report, model or stream over an input folder."""
    queries = get_all_queries()
    if args.name not in queries:
        raise SystemExit(
            f"there is no query {args.name}; choose from {', '.join(queries)}"
        )
    query = queries[args.name]
    cli_kwargs = {"output_dir": args.tables, "home": args.home}
    query_kwargs = {
        name: cli_kwargs[name]
        for name in inspect.signature(query).parameters
        if name in cli_kwargs
    }
    _show_or_save(query(spark, args.input, **query_kwargs), args)


@command("files", "--table")
def _files(spark: SparkSession, args: Namespace) -> None:
    """List a table's current and unused data folders."""
    table = Table.open(spark, args.table)
    print(
        json.dumps(
            {"current": table.paths(), "unused": table.unused_folders()}, indent=1
        )
    )


@command("compact", "--table")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files that streams and morning loads have added to a table."""
    Table.open(spark, args.table).compact()


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand in the active Spark session, creating a session if needed."""
    parser = ArgumentParser(
        prog="landfall", description="Jobs on traveller arrival records."
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="command"
    )
    for name, (job, options) in COMMANDS.items():
        subcommand = subcommands.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in options:
            subcommand.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)
    job, _ = COMMANDS[args.command]
    job(SparkSession.builder.appName(f"landfall {args.command}").getOrCreate(), args)
