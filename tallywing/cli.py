"""The command line: one subcommand per job."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallywing.analyses.selection import Selection
from tallywing.catalogue import discover_queries
from tallywing.functions.parsing import DATE_FORMATS
from tallywing.operators.profiling import describe_table
from tallywing.plans import (
    dashboard,
    delivery,
    exploration,
    ingest,
    load,
    prepare,
    workspace,
)
from tallywing.schema import CLEAN_COLUMNS
from tallywing.session import build_session
from tallywing.storage import materialize, new_temp_path
from tallywing.streaming import activity, sightings
from tallywing.streaming.inbox import FILES_PER_BATCH, watch_folder
from tallywing.streaming.warehouse import merge_into_star
from tallywing.streaming.workbooks import watch_workbooks
from tallywing.vocabulary import HABITATS
from tallywing.warehouse.star import Star
from tallywing.warehouse.store import Warehouse


def _read_optional_table(spark: SparkSession, path: str | None) -> DataFrame | None:
    return spark.read.parquet(path) if path else None


def _load_observations(
    spark: SparkSession, args: Namespace, read_csv: Callable
) -> DataFrame:
    """The clean table. CSV is parsed once, so that the many tables of a report can scan Parquet."""
    if args.csv:
        rows = materialize(
            read_csv(spark, args.clean, new_temp_path(spark, "ingest")).rows
        )
    else:
        rows = spark.read.parquet(args.clean)
    return rows.select([name for name in CLEAN_COLUMNS if name in rows.columns])


def _build_selection(args: Namespace) -> Selection:
    return Selection(
        args.units, args.habitats, args.years, args.species, args.at_risk_only
    )


def _get_habitat_paths(args: Namespace) -> list[tuple[str, str]]:
    return [
        (path, habitat)
        for habitat in HABITATS
        for path in getattr(args, habitat.lower())
    ]


def _get_workbook_sources(args: Namespace) -> list[tuple[str, str | None]]:
    """The folder, then the paths whose habitat is stated; those may lie in it or elsewhere."""
    return list(({args.workbooks: None} | dict(_get_habitat_paths(args))).items())


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Clean a folder of workbooks into a table, a quality report and a CSV export."""
    sources = _get_workbook_sources(args)
    dedup = not args.keep_repeats
    prepared = prepare.prepare_workbooks(
        spark, sources, args.output, dedup, args.date_formats, not args.plain_csv
    )
    prepared.report["quality"].show(truncate=False, vertical=True)


def _prepare_sheets(spark: SparkSession, args: Namespace) -> None:
    """The same as prepare, from two Parquet tables of rows taken out of the workbooks."""
    sheets = spark.read.parquet(args.forest), spark.read.parquet(args.grassland)
    dedup = not args.keep_repeats
    prepared = prepare.prepare_sheets(
        *sheets, args.output, dedup, args.date_formats, not args.plain_csv
    )
    prepared.report["quality"].show(truncate=False, vertical=True)


def _deliver(spark: SparkSession, args: Namespace) -> None:
    """Clean a folder of workbooks and tell for each file what became of its rows."""
    audit = delivery.audit_delivery(
        spark, _get_workbook_sources(args), args.output, args.date_formats
    )
    audit.account.orderBy("workbook_id").show(truncate=False)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and verify the star schema from a folder of CSV exports."""
    warehouse = Warehouse(spark, args.database, args.location)
    loaded = load.load_exports(
        args.exports, warehouse, _read_optional_table(spark, args.parks)
    )
    for check in ("row_counts", "orphans", "richest_units"):
        loaded.report[check].show(truncate=False)


def _answer(spark: SparkSession, args: Namespace) -> None:
    """Save the answers to the standing questions about the star stored in a folder."""
    load.run_analysis_queries(Star.from_folder(spark, args.star), args.output).show(
        truncate=False
    )


def _explore(spark: SparkSession, args: Namespace) -> None:
    """Write the exploratory report on the clean table and print its key findings."""
    report = exploration.explore(
        _load_observations(spark, args, ingest.reload_exports), args.output
    )
    report[exploration.KEY_FINDINGS].show(truncate=False, vertical=True)


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the tables behind the dashboard for a selection and print its headline figures."""
    tables = dashboard.refresh_dashboard(
        _load_observations(spark, args, ingest.load_dashboard_exports),
        args.output,
        _build_selection(args),
        _read_optional_table(spark, args.locations),
    )
    tables[dashboard.HEADLINE].show(truncate=False, vertical=True)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL on a selection of the clean table, which it knows as bird_data."""
    observations = _load_observations(spark, args, ingest.load_dashboard_exports)
    answer = workspace.run_sql(observations, args.query, _build_selection(args))
    answer.rows.show(args.rows)
    if args.describe:
        describe_table(answer.rows).show(answer.column_count, truncate=False)


def _watch_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Append the rows of newly delivered workbooks to the raw table."""
    timing = args.interval, args.files_per_batch
    watch_workbooks(
        spark, args.inbox, args.output, _get_habitat_paths(args), *timing
    ).awaitTermination()


def _read_delivery_stream(
    spark: SparkSession, folder: str, args: Namespace
) -> DataFrame:
    return watch_folder(
        spark, folder, spark.read.parquet(folder).schema, args.files_per_batch
    )


def _watch_sheets(spark: SparkSession, args: Namespace) -> None:
    """Merge newly delivered sheet rows into the table of sightings."""
    streams = _read_delivery_stream(spark, args.forest, args), _read_delivery_stream(
        spark, args.grassland, args
    )
    job = sightings.upsert_sightings(
        *streams, args.output, args.interval, args.date_formats
    )
    job.awaitTermination()


def _watch_staging(spark: SparkSession, args: Namespace) -> None:
    """Load newly staged rows into the star."""
    staging = _read_delivery_stream(spark, args.inbox, args)
    merge_into_star(staging, args.output, args.interval).awaitTermination()


def _watch_activity(spark: SparkSession, args: Namespace) -> None:
    """Update the daily figures per park and habitat with newly delivered detections."""
    detections = _read_delivery_stream(spark, args.inbox, args)
    settings = args.interval, args.state_partitions
    activity.track_daily_activity(detections, args.output, *settings).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made queries on a data folder."""
    rows = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallywing", description="Bird point-count surveys on Spark."
    )
    parser.add_argument("--master", help="where Spark runs, such as local[8]")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *paths: str) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        for path in paths:
            options.add_argument(path)
        return options

    preparing = command(_prepare, "workbooks", "output")
    preparing_sheets = command(_prepare_sheets, "forest", "grassland", "output")
    delivering = command(_deliver, "workbooks", "output")
    for options in (preparing, preparing_sheets):
        options.add_argument(
            "--keep-repeats", action="store_true", help="do not deduplicate"
        )
        options.add_argument(
            "--plain-csv", action="store_true", help="do not gzip the export"
        )

    loading = command(_load, "exports", "database")
    loading.add_argument(
        "--location", help="folder of the database, if it has to be created"
    )
    loading.add_argument(
        "--parks", help="Parquet table to use instead of the default park list"
    )
    command(_answer, "star", "output")

    exploring = command(_explore, "clean", "output")
    refreshing = command(_dashboard, "clean", "output")
    refreshing.add_argument("--locations", help="Parquet table of park coordinates")
    asking = command(_sql, "clean")
    asking.add_argument("query", nargs="?", help="without one, any 50 rows are shown")
    asking.add_argument(
        "--rows", type=int, default=workspace.PREVIEW_ROWS, help="rows to print"
    )
    asking.add_argument(
        "--describe", action="store_true", help="list the answer's columns"
    )
    for options in (exploring, refreshing, asking):
        options.add_argument(
            "--csv", action="store_true", help="clean is a folder of CSV exports"
        )
    for options in (refreshing, asking):
        options.add_argument("--units", nargs="*")
        options.add_argument("--habitats", nargs="*")
        options.add_argument("--years", nargs="*", type=int)
        options.add_argument("--species", nargs="*", default=())
        options.add_argument("--at-risk-only", action="store_true")

    watching = command(_watch_workbooks, "inbox", "output")
    merging = command(_watch_sheets, "forest", "grassland", "output")
    tracking = command(_watch_activity, "inbox", "output")
    tracking.add_argument(
        "--state-partitions", type=int, default=activity.STATE_PARTITIONS
    )
    for options in (
        watching,
        merging,
        tracking,
        command(_watch_staging, "inbox", "output"),
    ):
        options.add_argument(
            "--interval", help='such as "5 minutes"; else catch up and stop'
        )
        options.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    for options in (preparing, delivering, watching):
        for habitat in map(str.lower, HABITATS):
            meaning = (
                f"files or folders of {habitat} workbooks, whatever their names say"
            )
            options.add_argument(f"--{habitat}", nargs="+", default=[], help=meaning)
    for options in (preparing, preparing_sheets, delivering, merging):
        meaning = "formats to try in order, such as yyyy-MM-dd d.M.yyyy"
        options.add_argument(
            "--date-formats", nargs="+", default=DATE_FORMATS, help=meaning
        )

    queries = discover_queries()
    querying = command(_query)
    querying.add_argument("name", choices=queries, metavar="name")
    querying.add_argument("data_dir")
    querying.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    querying.formatter_class = RawDescriptionHelpFormatter
    querying.epilog = "\n".join(
        f"{name}: {query.__doc__}" for name, query in queries.items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the subcommand that the arguments name."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallywing").setLevel(logging.INFO)
    args.run(build_session(args.master), args)
