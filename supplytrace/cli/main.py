"""Run warehouse commands from a shell or a scheduler. Exits with status 1 if a check fails.

Secrets are read from environment variables: PSEUDONYMIZE and PSEUDONYM_PEPPER for patient chart numbers,
SOURCE_USER and SOURCE_PASSWORD for a source database, and OFFSITE_PASSPHRASE for the off-site copy.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, BooleanOptionalAction
from collections.abc import Sequence
from datetime import date

from supplytrace.cli import commands
from supplytrace.cli.options import add_job_options, duration, instant
from supplytrace.jobs import discover_jobs
from supplytrace.plans.nightly import ValidationMode
from supplytrace.schema import HISTORY_TABLES, STAGES
from supplytrace.scratch import clear_scratch
from supplytrace.session import create_session
from supplytrace.sources.database import FETCH_ROWS


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("supplytrace").setLevel(logging.INFO)
    try:
        return 1 if options.command(create_session(), options) is False else 0
    finally:
        clear_scratch()


def build_parser() -> ArgumentParser:
    """Build the argument parser for all commands and their options."""
    (
        warehouse_args,
        table_args,
        history_args,
        source_args,
        load_args,
        vault_args,
        output_args,
    ) = (ArgumentParser(add_help=False) for _ in range(7))
    warehouse_args.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    table_args.add_argument(
        "--table",
        action="append",
        choices=list(map(str, STAGES)),
        help="default: all four",
    )
    history_args.add_argument(
        "--table",
        action="append",
        choices=list(map(str, HISTORY_TABLES)),
        help="default: all",
    )
    source_args.add_argument(
        "--source", required=True, help="a JDBC URL, or a folder of Parquet tables"
    )
    source_args.add_argument(
        "--readers", type=int, default=8, help="parallel connections per table"
    )
    source_args.add_argument(
        "--fetch-rows", type=int, default=FETCH_ROWS, help="rows per database fetch"
    )
    load_args.add_argument("--attempts", type=int, default=3, help="tries per table")
    load_args.add_argument(
        "--recheck",
        action="store_true",
        help="verify each extract against a changing source",
    )
    load_args.add_argument(
        "--settle",
        type=duration,
        default="0s",
        help="leave younger changes to the next load",
    )
    vault_args.add_argument("--vault", required=True, help="folder of the backups")
    output_args.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    output_args.add_argument(
        "--show", type=int, default=20, help="rows to print if there is no --output"
    )

    parser = ArgumentParser(prog="supplytrace", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: commands.Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    nightly = add_command(
        "nightly", commands.nightly, warehouse_args, source_args, load_args
    )
    nightly.add_argument(
        "--lookback",
        type=duration,
        default="0s",
        help="overlap behind the watermark, such as 72h",
    )
    nightly.add_argument(
        "--database",
        help="database of the catalog in which to offer the marts as views",
    )
    nightly.add_argument(
        "--gate",
        type=ValidationMode,
        choices=list(ValidationMode),
        default=ValidationMode.COUNTS,
        help="how raw is checked",
    )
    catch_up = add_command(
        "catch-up",
        commands.catch_up_tables,
        warehouse_args,
        source_args,
        load_args,
        table_args,
    )
    catch_up.add_argument(
        "--span", type=duration, default="90d", help="change time covered by one load"
    )
    add_command(
        "rewind", commands.rewind_tables, warehouse_args, table_args
    ).add_argument("--to", type=instant, required=True)
    add_command("repair", commands.repair, warehouse_args, source_args, table_args)
    backfill = add_command("backfill", commands.backfill, warehouse_args)
    backfill.add_argument(
        "--data", required=True, help="folder that holds the export and the catalog"
    )
    add_command("capture", commands.capture, warehouse_args, source_args).add_argument(
        "--full", action="store_true"
    )
    add_command("refresh", commands.refresh, warehouse_args)
    follow = add_command("follow", commands.follow, warehouse_args)
    follow.add_argument(
        "--into", required=True, help="folder of the live mart and its checkpoint"
    )
    follow.add_argument(
        "--every", help="an interval such as '5 minutes'; default: catch up and stop"
    )

    verify = add_command("verify", commands.verify, warehouse_args)
    verify.add_argument(
        "--expect", nargs=2, action="append", default=[], metavar=("TABLE", "ROWS")
    )
    add_command("freshness", commands.check_freshness, warehouse_args, source_args)
    add_command("sql", commands.query_marts, warehouse_args, output_args).add_argument(
        "query"
    )

    add_command("compact", commands.compact_tables, warehouse_args, history_args)
    replay = add_command("replay", commands.replay, warehouse_args, history_args)
    replay.add_argument(
        "--into", required=True, help="the warehouse to write: the same one, or another"
    )
    replay.add_argument(
        "--day", type=date.fromisoformat, help="an ingest day, such as 2026-03-31"
    )
    add_command("backup", commands.back_up, warehouse_args, vault_args).add_argument(
        "--full", action="store_true"
    )
    add_command("backups", commands.list_backups, vault_args)
    restore = add_command(
        "restore", commands.restore, warehouse_args, vault_args, history_args
    )
    restore.add_argument("--month", type=int, help="a business month, such as 202603")
    restore.add_argument(
        "--archive",
        action=BooleanOptionalAction,
        default=True,
        help="replay the later batches",
    )
    recover = add_command(
        "recover", commands.recover, warehouse_args, vault_args, source_args, load_args
    )
    recover.add_argument(
        "--archive-of",
        help="the warehouse folder that holds the archive; default: --warehouse",
    )
    offsite = add_command(
        "offsite", commands.sync_offsite, warehouse_args, history_args
    )
    offsite.add_argument("--site", required=True, help="folder of the encrypted copy")
    offsite.add_argument(
        "--fetch",
        action="store_true",
        help="fill an empty archive from the copy instead",
    )
    drill = add_command("drill", commands.drill, warehouse_args, vault_args, table_args)
    drill.add_argument(
        "--month", type=int, required=True, help="the business month to restore"
    )
    drill.add_argument(
        "--day", type=date.fromisoformat, required=True, help="the ingest day to replay"
    )
    add_command("leftovers", commands.leftovers, warehouse_args)

    job_subparsers = add_command("job", commands.run_job).add_subparsers(
        required=True, metavar="name"
    )
    for name, job in sorted(discover_jobs().items()):
        job_parser = job_subparsers.add_parser(
            name,
            help=job.__doc__.splitlines()[0],
            description=job.__doc__,
            parents=[output_args],
        )
        job_parser.add_argument(
            "--data", required=True, help="a folder of Parquet tables, or a warehouse"
        )
        job_parser.set_defaults(job=job)
        add_job_options(job_parser, job)
    return parser
