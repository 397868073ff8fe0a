"""Sales integration, reports and checks. A run ends with status 0, or 1 if any stage failed."""

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from salesflow.jobs import checks, detail, etl
from salesflow.jobs.closing import close_ledger
from salesflow.jobs.erasure import erase_customers
from salesflow.jobs.merges import CUSTOMER_UPDATES, SALE_FIXES, MergedTable
from salesflow.jobs.status import run_with_exit_code
from salesflow.operators.outliers import DEFAULT_MULTIPLIER
from salesflow.operators.variation import DEFAULT_LIMIT_PERCENT
from salesflow.plans.catalog import named_queries
from salesflow.sinks.dated import DEFAULT_ROWS_PER_FILE
from salesflow.sinks.fixed_width import write_fixed_width
from salesflow.sinks.folders import FORMATS, OutputFolder
from salesflow.sources.delimited import read_customers
from salesflow.sources.layouts import EXPORT_LAYOUT, STORE_LAYOUT
from salesflow.streaming.feeds import stream_lines
from salesflow.streaming.ingest import SalesIngest

Job = Callable[[SparkSession, Namespace], None]

_FEEDS = {"customers": CUSTOMER_UPDATES, "sales": SALE_FIXES}
_LAYOUTS = {"export": EXPORT_LAYOUT, "store": STORE_LAYOUT}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own session, configured by spark-submit or spark-defaults."""
    options = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("salesflow").setLevel(logging.INFO)
    with SparkSession.builder.appName(
        f"salesflow {options.command}"
    ).getOrCreate() as spark:
        return run(spark, options)


def run(spark: SparkSession, options: Namespace) -> int:
    """Run a parsed command in an existing session and return its exit code."""
    return run_with_exit_code(options.job, spark, options)


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments, exiting before any job starts if they are invalid."""
    parser = ArgumentParser(prog="salesflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Job, *option_groups: Callable[[ArgumentParser], None]
    ) -> None:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        command.add_argument(
            "--output", required=True, help="folder that receives the results"
        )
        for add_options in option_groups:
            add_options(command)

    input_options = _add_sales_option, _add_customers_option
    add_command(
        "etl", _run_etl, *input_options, _add_layouts_option, _add_format_options
    )
    add_command("detail", _detail, *input_options, _add_format_options)
    add_command(
        "daily-balance", _run_daily_balance, _add_sales_option, _add_format_options
    )
    add_command(
        "check", _run_check, _add_sales_option, _add_limit_options, _add_format_options
    )
    add_command(
        "metrics", _run_metrics, *input_options, _add_limit_options, _add_format_options
    )
    add_command("ingest", _run_ingest, *input_options, _add_stream_options)
    add_command("merge", _run_merge, _add_merge_options)
    add_command(
        "close",
        _run_close,
        _add_ledger_options,
        _add_fixes_option,
        _add_updates_option,
        _add_format_options,
    )
    add_command("load-detail", _run_load_detail, _add_ledger_options, _add_load_option)
    add_command("compact", _run_compact, _add_compact_option)
    add_command("erase", _run_erase, _add_updates_option, _add_format_options)
    add_command("export", _run_export, _add_export_options)
    add_command("query", _run_query, _add_query_options, _add_format_options)
    return parser.parse_args(argv)


def _run_etl(spark: SparkSession, options: Namespace) -> None:
    """Write the customer summary and the product balance."""
    layout_fields = spark.read.parquet(options.layouts) if options.layouts else None
    etl.run_sales_etl(
        spark,
        options.customers,
        options.sales,
        _get_output_folder(options),
        layout_fields,
    )


def _detail(spark: SparkSession, options: Namespace) -> None:
    """Write every sale with its customer, in one folder per sale date."""
    detail.run_sales_detail(
        spark, options.customers, options.sales, _get_output_folder(options)
    )


def _run_daily_balance(spark: SparkSession, options: Namespace) -> None:
    """Write the product balance of each day, in one folder per sale date."""
    etl.run_daily_balance(spark, options.sales, _get_output_folder(options))


def _run_check(spark: SparkSession, options: Namespace) -> None:
    """Write alerts on unusually high sales and on months that jump or drop."""
    thresholds = options.multiplier, options.limit_percent
    _get_output_folder(options).write(
        checks.ALERTS, checks.run_quality_checks(spark, options.sales, *thresholds)
    )


def _run_metrics(spark: SparkSession, options: Namespace) -> None:
    """Write the figures of a whole run as one row."""
    thresholds = options.multiplier, options.limit_percent
    metrics_df = checks.run_metrics(
        spark, options.customers, options.sales, *thresholds
    )
    _get_output_folder(options).write(checks.RUN_METRICS, metrics_df)


def _run_ingest(spark: SparkSession, options: Namespace) -> None:
    """Append the sales files that are new in a folder to the stored detail."""
    job = SalesIngest(
        spark, options.output, read_customers(spark, options.customers, "int")
    )
    lines = stream_lines(spark, options.sales, options.files_per_batch)
    job.start(lines, options.interval).awaitTermination()


def _run_merge(spark: SparkSession, options: Namespace) -> None:
    """Merge customer updates or sale fixes into the table that is stored in the output folder."""
    target_table = MergedTable(spark, options.output, _FEEDS[options.table])
    if options.initial and not target_table.exists():
        target_table.store(spark.read.parquet(options.initial))
    target_table.merge(spark.read.parquet(options.changes))


def _run_close(spark: SparkSession, options: Namespace) -> None:
    """Settle the ledger into clean and quarantined sales, and write both reports of the clean."""
    paths = options.ledger, options.fixes, options.register, options.updates
    close_ledger(*map(spark.read.parquet, paths), _get_output_folder(options))


def _run_load_detail(spark: SparkSession, options: Namespace) -> None:
    """Add a named load of typed sales to the stored detail. Repeating it changes no row."""
    sales, customers = map(spark.read.parquet, (options.ledger, options.register))
    detail.SalesDetailTable(spark, options.output).reload(
        options.name, sales, customers
    )


def _run_compact(spark: SparkSession, options: Namespace) -> None:
    """Merge the small files of the stored detail."""
    detail.SalesDetailTable(spark, options.output).compact(options.rows_per_file)


def _run_erase(spark: SparkSession, options: Namespace) -> None:
    """Remove deleted customers from the stored detail and the customer summary."""
    detail_table = detail.SalesDetailTable(spark, options.output)
    erase_customers(
        detail_table, _get_output_folder(options), spark.read.parquet(options.updates)
    )


def _run_export(spark: SparkSession, options: Namespace) -> None:
    """Write typed sales as fixed-width lines, and quarantine those that do not fit."""
    sales = spark.read.parquet(options.ledger)
    layout = _LAYOUTS[options.layout]
    write_fixed_width(
        sales, layout, f"{options.output}/lines", f"{options.output}/quarantine"
    )


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Write the result of a named query over a folder of Parquet tables."""
    _get_output_folder(options).write(
        options.name, named_queries()[options.name](spark, options.tables)
    )


def _get_output_folder(options: Namespace) -> OutputFolder:
    return OutputFolder(options.output, options.format, options.single_file)


def _add_sales_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--sales", required=True, help="fixed-width file, folder or glob"
    )


def _add_customers_option(command: ArgumentParser) -> None:
    command.add_argument("--customers", required=True, help="CSV file, folder or glob")


def _add_layouts_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--layouts",
        help="Parquet table of layout fields, for sales in layout_name=<name> folders",
    )


def _add_format_options(command: ArgumentParser) -> None:
    command.add_argument("--format", choices=FORMATS, default="csv")
    command.add_argument(
        "--single-file", action="store_true", help="one data file per report"
    )


def _add_limit_options(command: ArgumentParser) -> None:
    command.add_argument("--multiplier", type=float, default=DEFAULT_MULTIPLIER)
    command.add_argument("--limit-percent", type=float, default=DEFAULT_LIMIT_PERCENT)


def _add_stream_options(command: ArgumentParser) -> None:
    command.add_argument("--files-per-batch", type=int, default=1000)
    command.add_argument(
        "--interval", help='keep running, with a batch every "1 minute" or so'
    )


def _add_merge_options(command: ArgumentParser) -> None:
    command.add_argument("table", choices=_FEEDS)
    command.add_argument(
        "--changes", required=True, help="Parquet table of updates or fixes"
    )
    command.add_argument(
        "--initial", help="Parquet table to start from if none is stored yet"
    )


def _add_ledger_options(command: ArgumentParser) -> None:
    command.add_argument("--ledger", required=True, help="Parquet table of typed sales")
    command.add_argument("--register", required=True, help="Parquet table of customers")


def _add_fixes_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--fixes", required=True, help="Parquet table of corrections to sales"
    )


def _add_updates_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--updates", required=True, help="Parquet table of customer changes"
    )


def _add_load_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--name", required=True, help="what tells this load from all others"
    )


def _add_compact_option(command: ArgumentParser) -> None:
    command.add_argument("--rows-per-file", type=int, default=DEFAULT_ROWS_PER_FILE)


def _add_export_options(command: ArgumentParser) -> None:
    command.add_argument("--ledger", required=True, help="Parquet table of typed sales")
    command.add_argument("--layout", choices=_LAYOUTS, default="export")


def _add_query_options(command: ArgumentParser) -> None:
    queries = named_queries()
    command.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    command.add_argument("--tables", required=True, help="folder of <table>.parquet")
    command.epilog = "\n".join(
        f"{name:30}{query.__doc__}" for name, query in queries.items()
    )
    command.formatter_class = argparse.RawDescriptionHelpFormatter
