"""Command-line interface. See ``python -m cropledger --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from cropledger import catalog
from cropledger.functions.dates import farm_now
from cropledger.loads.run import Run
from cropledger.plans.nightly import refresh
from cropledger.session import build_session, local_settings
from cropledger.sources.staging import Source, Staging, SyncWindow
from cropledger.sources.warehouse import LoadedTables, TableSpec, Warehouse
from cropledger.streaming.feed import Feed

Command = Callable[[argparse.Namespace, Staging, Warehouse], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that the process exits with a non-zero status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cropledger").setLevel(logging.INFO)

    spark = build_session(extra=local_settings(args.cores) if args.cores else None)
    warehouse = Warehouse(spark, args.warehouse, args.format)
    sources = {
        table: Source(path, file_format) for table, file_format, path in args.source
    }
    args.command(args, Staging(spark, args.staging, sources), warehouse)


def _refresh(args: argparse.Namespace, staging: Staging, warehouse: Warehouse) -> None:
    """Refresh the master, status and harvest tables, or resume a refresh."""
    window = SyncWindow(args.since, args.until)
    refresh(staging, warehouse, args.run_time, window, args.retry_delay).show(
        truncate=False
    )


def _job(args: argparse.Namespace, staging: Staging, warehouse: Warehouse) -> None:
    """Run one job against the warehouse."""
    catalog.JOBS[args.name](_create_run(args, staging, warehouse))


def _import(args: argparse.Namespace, staging: Staging, warehouse: Warehouse) -> None:
    """Import CSV files into the warehouse."""
    catalog.IMPORTS[args.name](_create_run(args, staging, warehouse), args.path)


def _model(args: argparse.Namespace, staging: Staging, warehouse: Warehouse) -> None:
    """Train a model and save its predictions and evaluation metrics."""
    catalog.MODELS[args.name](_create_run(args, staging, warehouse), args.cutoff)


def _stream(args: argparse.Namespace, staging: Staging, warehouse: Warehouse) -> None:
    """Run a streaming job on the files added to staging since its last run."""
    feed = Feed(staging, warehouse, files_per_delivery=args.files, interval=args.every)
    catalog.STREAMS[args.name](feed).awaitTermination()


def _query(args: argparse.Namespace, staging: Staging, warehouse: Warehouse) -> None:
    """Run a query on staging data only, save it as results/NAME and show its first rows."""
    result_df = catalog.QUERIES[args.name](staging.spark, staging.folder)
    spec = TableSpec(f"results/{args.name}", ", ".join(map(" ".join, result_df.dtypes)))
    warehouse.publish(spec, result_df).show()


def _export(args: argparse.Namespace, staging: Staging, warehouse: Warehouse) -> None:
    """Export a warehouse table to any Spark sink, such as a database over JDBC."""
    df = warehouse.read(TableSpec(args.table))
    writer = (df.orderBy(args.sort_by) if args.sort_by else df).write
    writer.format(args.target).options(**dict(args.option)).mode(args.mode).save()


def _obsolete(args: argparse.Namespace, staging: Staging, warehouse: Warehouse) -> None:
    """List the files that are no longer part of a table, for cleanup while no job is running."""
    for file in LoadedTables(warehouse).table(TableSpec(args.table)).obsolete_files():
        print(file)


def _create_run(
    args: argparse.Namespace, staging: Staging, warehouse: Warehouse
) -> Run:
    window = SyncWindow(args.since, args.until)
    return Run(args.name, staging, warehouse, args.run_time, window)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cropledger")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        command_name: str, handler: Command, registry: Mapping[str, Callable]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            command_name,
            help=_get_doc_summary(handler),
            description=_get_doc_summary(handler),
            epilog="\n".join(
                f"{name}\n    {_get_doc_summary(target)}"
                for name, target in registry.items()
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=handler)
        if registry:
            subparser.add_argument(
                "name", choices=registry, metavar="NAME", help="one of the names below"
            )
        subparser.add_argument(
            "--staging", required=True, help="the folder of the staged sheets"
        )
        subparser.add_argument(
            "--source",
            nargs=3,
            action="append",
            default=[],
            metavar=("TABLE", "FORMAT", "PATH"),
            help="a sheet that lies elsewhere; the path may be a pattern",
        )
        subparser.add_argument(
            "--warehouse", required=True, help="the folder of the stored tables"
        )
        subparser.add_argument(
            "--format", default="parquet", help="the warehouse's file format"
        )
        subparser.add_argument(
            "--cores", type=int, help="run on this machine, with so many cores"
        )
        return subparser

    def add_time_arguments(
        subparser: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        time_kwargs = {"type": datetime.fromisoformat, "metavar": "TIME"}
        subparser.add_argument(
            "--run-time", help="identifies the run; the default is now", **time_kwargs
        )
        subparser.set_defaults(run_time=farm_now())
        subparser.add_argument(
            "--since", help="merge the log rows synced from then on", **time_kwargs
        )
        subparser.add_argument(
            "--until", help="merge the log rows synced before then", **time_kwargs
        )
        return subparser

    add_time_arguments(add_command("refresh", _refresh, {})).add_argument(
        "--retry-delay",
        type=float,
        default=300,
        metavar="SECONDS",
        help="the wait after a failure",
    )
    add_time_arguments(add_command("job", _job, catalog.JOBS))
    add_time_arguments(add_command("import", _import, catalog.IMPORTS)).add_argument(
        "path", help="the CSV folder"
    )
    add_time_arguments(add_command("model", _model, catalog.MODELS)).add_argument(
        "cutoff",
        type=date.fromisoformat,
        help="the first day to predict instead of learn from",
    )
    stream_parser = add_command("stream", _stream, catalog.STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream_parser.add_argument(
        "--files", type=int, help="the number of files to process at a time"
    )
    add_command("query", _query, catalog.QUERIES)
    export_parser = add_command("export", _export, {})
    export_parser.add_argument("table", help="the table's folder in the warehouse")
    export_parser.add_argument(
        "target", help="the name of a Spark data source, such as jdbc or json"
    )
    export_parser.add_argument(
        "--option", nargs=2, action="append", default=[], metavar=("KEY", "VALUE")
    )
    export_parser.add_argument("--mode", choices=["error", "append"], default="error")
    export_parser.add_argument(
        "--sort-by", nargs="+", metavar="COLUMN", help="the order of the rows"
    )
    add_command("obsolete", _obsolete, {}).add_argument(
        "table", help="the table's folder in the warehouse"
    )
    return parser


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
