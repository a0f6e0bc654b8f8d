"""Command-line interface. Run with `python -m playmart <command>` or through spark-submit."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from playmart.config import EtlConfig
from playmart.named_queries import QUERIES, get_query_description, supports_warehouse
from playmart.plans import (
    erasure,
    etl,
    progress,
    refresh,
    repairs,
    summaries,
    withdrawal,
)
from playmart.schema import CORE_TABLES, STAGING_TABLES, STAR_TABLES
from playmart.session import build_session
from playmart.sources.dataset import REPAIRS_DDL
from playmart.sources.field_map import read_field_map
from playmart.streaming import launch
from playmart.warehouse import Warehouse, layout

log = logging.getLogger(__name__)


def reset(args: argparse.Namespace) -> None:
    """Drop and recreate the staging and star tables."""
    warehouse = _open_warehouse(args.config)
    obsolete_folders = etl.reset(warehouse)
    _show_counts(warehouse)
    if _report_obsolete_folders(obsolete_folders):
        raise SystemExit(
            "the tables are empty, but the reset is incomplete until the listed folders are deleted"
        )


def run(args: argparse.Namespace) -> None:
    """Load both JSON folders into staging, then append to the star tables."""
    _show_counts(etl.run(build_session(), args.config, args.run_id))


def load(args: argparse.Namespace) -> None:
    """Load both JSON folders into staging without building the star tables."""
    warehouse = _open_warehouse(args.config)
    etl.load(warehouse, args.config, args.run_id)
    _show_counts(warehouse)


def build(args: argparse.Namespace) -> None:
    """Append to the star tables from all staged rows without loading new files."""
    warehouse = _open_warehouse(args.config)
    star = etl.star_from_staging(warehouse)
    if args.strict:
        for step in etl.build_strict(warehouse, star, args.run_id):
            if step.status == "failed":
                raise SystemExit(
                    f"stopped at {step.table.name}: {step.violating_rows} bad rows"
                )
    else:
        etl.build(warehouse, star, args.run_id)
    progress.mark_processed(warehouse, args.run_id)
    _show_counts(warehouse)


def refresh_star(args: argparse.Namespace) -> None:
    """Load both JSON folders as a new delivery and insert only the missing star rows."""
    warehouse = _open_warehouse(args.config)
    delivery = {
        table: etl.read_delivered(warehouse.spark, args.config, table)
        for table in STAGING_TABLES
    }
    refresh.refresh(warehouse, delivery, args.run_id)
    _show_counts(warehouse)


def repair(args: argparse.Namespace) -> None:
    """Stage corrections to rejected records, resolve their load errors, and refresh the star tables."""
    warehouse = _open_warehouse(args.config)
    corrections = warehouse.spark.read.schema(REPAIRS_DDL).parquet(args.repairs)
    repairs.reload_repaired(
        warehouse,
        corrections,
        read_field_map(warehouse.spark, args.config.field_map),
        args.run_id,
    )
    refresh.refresh(warehouse, {}, args.run_id)
    _show_counts(warehouse)


def withdraw(args: argparse.Namespace) -> None:
    """Remove the data loaded from the given files from the staging and star tables."""
    warehouse = _open_warehouse(args.config)
    path_dfs = (
        warehouse.spark.createDataFrame(list(zip(paths)), "path string")
        for paths in (args.logs, args.songs)
    )
    withdrawal.withdraw(warehouse, dict(zip(STAGING_TABLES, path_dfs)))
    _show_counts(warehouse)
    _report_obsolete_folders(warehouse.sweep(*etl.ALL_TABLES))


def erase(args: argparse.Namespace) -> None:
    """Erase the PII of listeners who have been inactive for longer than the retention period."""
    warehouse = _open_warehouse(args.config)
    log.info(
        "erased %d listeners",
        erasure.erase_inactive(warehouse, args.retention_days).count(),
    )
    if _report_obsolete_folders(warehouse.sweep(*erasure.ERASED_TABLES)):
        raise SystemExit(
            "the tables are clean, but the erasure is incomplete until the listed folders are deleted"
        )


def compact(args: argparse.Namespace) -> None:
    """Compact the star tables' small files into larger, sorted files."""
    warehouse = _open_warehouse(args.config)
    for table in STAR_TABLES:
        layout.compact(warehouse, table, args.file_mb << 20)
    _report_obsolete_folders(warehouse.sweep(*STAR_TABLES))


def watch(args: argparse.Namespace) -> None:
    """Run a streaming job on incoming files, continuously or until all available files are processed."""
    if (args.job in launch.EVENT_JOBS) != bool(args.events):
        raise SystemExit(
            f"--events goes with exactly these jobs: {', '.join(launch.EVENT_JOBS)}"
        )
    warehouse = _open_warehouse(args.config)
    if args.events:
        job = launch.EVENT_JOBS[args.job](warehouse)
        stream = job.watch(args.events, args.max_files)
    else:
        job, stream = launch.FILE_JOBS[args.job](
            warehouse, args.config, args.checkpoint, args.max_files
        )
    job.start(stream, args.checkpoint, args.every).awaitTermination()
    job.result().show()


def sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL query against the warehouse using unqualified table names."""
    warehouse = _open_warehouse(args.config)
    warehouse.create_views(*etl.ALL_TABLES)
    _write_or_show(warehouse.spark.sql(args.statement), args)


def query(args: argparse.Namespace) -> None:
    """Run one of the named queries."""
    source = args.source
    if source.endswith(".toml"):
        if not supports_warehouse(args.name):
            raise SystemExit(f"{args.name} needs a data folder, not a warehouse")
        source = _open_warehouse(EtlConfig.from_file(source))
    _write_or_show(QUERIES[args.name](build_session(), source), args)


def list_queries(args: argparse.Namespace) -> None:
    """List the named queries. An asterisk marks those that can also read a warehouse."""
    for name in QUERIES:
        print(
            f"{name:26} {'*' if supports_warehouse(name) else ' '} {get_query_description(name)}"
        )


def _open_warehouse(config: EtlConfig) -> Warehouse:
    warehouse = Warehouse.of(build_session(), config)
    warehouse.create(*etl.ALL_TABLES)
    return warehouse


def _report_obsolete_folders(folders: list[str]) -> bool:
    """Print the unreferenced folders left by earlier runs and return whether there are any."""
    for folder in folders:
        print(f"obsolete: {folder}")
    return bool(folders)


def _show_counts(warehouse: Warehouse) -> None:
    counts = summaries.table_counts(warehouse, CORE_TABLES, "row_count")
    summaries.with_rejected_counts(counts, warehouse).orderBy("step_no").show()


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=40)


def _load_config(path: str) -> EtlConfig:
    try:
        return EtlConfig.from_file(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playmart")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    config_parser = argparse.ArgumentParser(add_help=False)
    config_parser.add_argument(
        "config", type=_load_config, help="a TOML file that names the folders"
    )
    run_parser = argparse.ArgumentParser(add_help=False, parents=[config_parser])
    default_run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}"
    run_parser.add_argument(
        "--run-id",
        default=default_run_id,
        help="repeat the id of a stopped run to finish it",
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--out", help="write the whole result to this new Parquet folder"
    )
    output_parser.add_argument(
        "--show", type=int, default=20, help="without --out, print this many rows"
    )

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        return command

    add_command("reset", reset, config_parser)
    add_command("run", run, run_parser)
    add_command("load", load, run_parser)
    command = add_command("build", build, run_parser)
    command.add_argument(
        "--strict", action="store_true", help="stop at the first table with a bad row"
    )
    add_command("refresh", refresh_star, run_parser)
    add_command("repair", repair, run_parser).add_argument(
        "repairs", help="a Parquet table of corrected records"
    )
    command = add_command("withdraw", withdraw, config_parser)
    for option in ("--logs", "--songs"):
        command.add_argument(
            option,
            nargs="+",
            default=[],
            metavar="path",
            help="relative to their folder",
        )
    add_command("erase", erase, config_parser).add_argument(
        "--retention-days", type=int, required=True
    )
    command = add_command("compact", compact, config_parser)
    command.add_argument(
        "--file-mb",
        type=int,
        default=layout.TARGET_FILE_BYTES >> 20,
        help="the target file size",
    )

    command = add_command("watch", watch, config_parser)
    command.add_argument("job", choices=[*launch.FILE_JOBS, *launch.EVENT_JOBS])
    command.add_argument(
        "--checkpoint", required=True, help="the job's own folder on shared storage"
    )
    command.add_argument(
        "--events", help="for jobs on events, the folder where their Parquet files land"
    )
    command.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    command.add_argument(
        "--max-files", type=int, help="the most files to take in one batch"
    )

    add_command("sql", sql, config_parser, output_parser).add_argument("statement")
    command = add_command("query", query, output_parser)
    command.add_argument("name", choices=QUERIES, metavar="name")
    command.add_argument(
        "source", help="a data folder, or the TOML file of a warehouse"
    )
    add_command("list", list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    if "run_id" in args:
        log.info(
            "run %s; after a stop, pass this as --run-id to finish it", args.run_id
        )
    args.action(args)
