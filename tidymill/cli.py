"""Command-line interface. Run `python -m tidymill <command>`, or pass the same arguments to `spark-submit`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tidymill.functions.dates import ISO_DATE
from tidymill.jobs import reconcile_runs, run_sales_job
from tidymill.plans.basics_export import run_basics_export
from tidymill.plans.sales_batch import run_uploads
from tidymill.plans.sales_inputs import RETURNS_QUERY, SalesInputs
from tidymill.plans.sales_outputs import RunSummary
from tidymill.queries.catalog import catalog
from tidymill.session import build_session
from tidymill.sources import write_csv
from tidymill.storage import join_path
from tidymill.streaming.sales_stream import FILES_PER_BATCH

RESULT_FOLDER = "result"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is _run_sales_command and not options.stream:
        if options.resume or {
            options.chunk_rows,
            options.max_rows,
            options.state_partitions,
        } != {None}:
            parser.error(
                "--resume, --chunk-rows, --max-rows and --state-partitions need --stream"
            )
    return options.command(spark or build_session(master=options.master), options)


def _run_sales_command(spark: SparkSession, options: argparse.Namespace) -> int:
    summary = run_sales_job(
        spark,
        _build_sales_inputs(options),
        options.output,
        stream=options.stream,
        files_per_batch=options.files_per_batch,
        resume=options.resume,
        chunk_rows=options.chunk_rows,
        max_rows=options.max_rows,
        state_partitions=options.state_partitions,
    )
    return _report_summary(summary)


def _run_reconcile_command(spark: SparkSession, options: argparse.Namespace) -> int:
    comparison_df = reconcile_runs(
        spark, _build_sales_inputs(options), options.output, options.files_per_batch
    )
    comparison_df.show()
    return 0 if comparison_df.first()["agrees"] else 1


def _run_uploads_command(spark: SparkSession, options: argparse.Namespace) -> int:
    return _report_summary(
        run_uploads(spark, options.folder, options.database, options.output)
    )


def _run_basics_command(spark: SparkSession, options: argparse.Namespace) -> int:
    run_basics_export(spark, options.tables, options.output).show(truncate=False)
    return 0


def _run_query_command(spark: SparkSession, options: argparse.Namespace) -> int:
    query = catalog()[options.name]
    kwargs = (
        {"output": options.output}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    write_csv(
        query(spark, options.tables, **kwargs),
        join_path(options.output, RESULT_FOLDER),
        keep_empty_text=True,
    )
    print(f"written to {join_path(options.output, RESULT_FOLDER)}")
    return 0


def _build_sales_inputs(options: argparse.Namespace) -> SalesInputs:
    date_formats = None if options.find_date_forms else options.date_form or [ISO_DATE]
    return SalesInputs(
        options.sales,
        options.customers,
        options.database,
        options.returns_query,
        date_formats,
    )


def _report_summary(summary: RunSummary) -> int:
    print(
        f"{summary.row_count} enriched rows, revenue {summary.total_revenue:.2f}, written to {summary.output}"
    )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--output", required=True, help="folder for the outputs")
    common.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )

    database = argparse.ArgumentParser(add_help=False)
    database.add_argument(
        "--database", required=True, help="jdbc:... or sqlite:<path> of the returns"
    )

    inputs = argparse.ArgumentParser(add_help=False)
    inputs.add_argument("--sales", required=True, help="folder of sales CSV files")
    inputs.add_argument(
        "--customers",
        required=True,
        help="folder of .json (batch) or .jsonl (stream) files",
    )
    inputs.add_argument(
        "--returns-query", default=RETURNS_QUERY, help="default: %(default)s"
    )
    inputs.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="size of a streaming batch",
    )
    dates = inputs.add_mutually_exclusive_group()
    dates.add_argument(
        "--date-form",
        action="append",
        help=f"such as dd/MM/yyyy; may be repeated; default: {ISO_DATE}",
    )
    dates.add_argument(
        "--find-date-forms",
        action="store_true",
        help="take each file's form from its first date",
    )

    tables = argparse.ArgumentParser(add_help=False)
    tables.add_argument(
        "--tables", required=True, help="folder of the raw Parquet tables"
    )

    parser = argparse.ArgumentParser(prog="tidymill")
    subparsers = parser.add_subparsers(required=True)

    sales = subparsers.add_parser(
        "sales",
        parents=[inputs, database, common],
        help="clean, enrich and report sales",
    )
    sales.add_argument(
        "--stream", action="store_true", help="read the sales files as a stream"
    )
    sales.add_argument(
        "--resume",
        action="store_true",
        help="continue the last streaming run with the new files",
    )
    sizes = sales.add_mutually_exclusive_group()
    sizes.add_argument(
        "--chunk-rows",
        type=int,
        help="remove repeats from a stream only within chunks of this size",
    )
    sizes.add_argument(
        "--max-rows", type=int, help="the most records in a streaming batch"
    )
    sales.add_argument(
        "--state-partitions",
        type=int,
        help="tasks over which a stream spreads the sales it remembers",
    )
    sales.set_defaults(command=_run_sales_command)

    reconcile = subparsers.add_parser(
        "reconcile", parents=[inputs, database, common], help="compare batch and stream"
    )
    reconcile.set_defaults(command=_run_reconcile_command)

    uploads = subparsers.add_parser(
        "uploads",
        parents=[database, common],
        help="run the sales job on partners' files",
    )
    uploads.add_argument(
        "--folder", required=True, help="folder of uploaded CSV and JSON files"
    )
    uploads.set_defaults(command=_run_uploads_command)

    basics = subparsers.add_parser(
        "basics", parents=[tables, common], help="export five everyday tables as CSV"
    )
    basics.set_defaults(command=_run_basics_command)

    query_help = "\n".join(
        f"{name}\n    {inspect.getdoc(query_fn)}"
        for name, query_fn in catalog().items()
    )
    query = subparsers.add_parser(
        "query",
        parents=[tables, common],
        help="export the result of a ready-made query",
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name", choices=list(catalog()), metavar="name", help="one of the queries below"
    )
    query.set_defaults(command=_run_query_command)
    return parser
