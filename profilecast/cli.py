"""Command line for the profile and upload jobs."""

import argparse
import importlib
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from profilecast.delivery import rehearsal
from profilecast.delivery.endpoints import Endpoint, HttpEndpoint
from profilecast.delivery.outbox import Outbox
from profilecast.delivery.policy import DeliveryPolicy
from profilecast.plans.backfill import backfill_csv, backfill_folder
from profilecast.plans.dry_run import dry_run_csv
from profilecast.plans.refresh import refresh_and_deliver
from profilecast.profiles.build import rebuild_in_catalog, rebuild_profiles
from profilecast.session import create_session_builder
from profilecast.sources.catalog import Database
from profilecast.sources.contact_csv import build_object_uri, write_contact_csv
from profilecast.sources.storage import Folder
from profilecast.sources.tables import Tables

# The token is not an option, since options show up in process lists and job histories.
TOKEN_ENV_VAR = "PROFILECAST_API_TOKEN"

Command = Callable[[SparkSession, argparse.Namespace], bool]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a record was lost or there was none to send."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "base_url" in args:
        try:
            args.endpoint, args.policy = _build_delivery_settings(args)
        except ValueError as problem:
            parser.error(str(problem))
    logging.basicConfig(level=logging.WARNING)
    logging.getLogger(__package__).setLevel(logging.INFO)
    return 0 if args.command(create_session_builder().getOrCreate(), args) else 1


def rebuild(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Replace the user_business and profile tables, and optionally export the profiles."""
    tables = Tables.from_parquet(spark, args.tables).with_overrides(args.overrides)
    profiles = rebuild_profiles(tables, args.as_of, Folder(spark, args.warehouse))
    if args.export:
        write_contact_csv(profiles, args.export)
    return True


def rebuild_catalog(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Replace user_business and profile as named tables, from named inputs."""
    inputs = Database(spark, args.input_database or args.database)
    tables = Tables(inputs.read).with_overrides(args.overrides)
    rebuild_in_catalog(tables, args.as_of, Database(spark, args.database))
    return True


def preview(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Convert one contact CSV without sending, and show its first rows and its counts."""
    folder = Folder(spark, args.output)
    counts = dry_run_csv(args.csv, folder, args.bucket, args.batch_size)
    folder.read("preview").show(truncate=60)
    return _print_summary(counts.selectExpr("*", "rows_valid > 0 AS ok"))


def upload(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Upload one contact CSV."""
    uri = build_object_uri(args.bucket, args.csv) if args.bucket else args.csv
    state = _state(spark, args)
    return _print_summary(
        backfill_csv(uri, args.endpoint, state, args.policy, args.order_column)
    )


def upload_files(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Upload every CSV below a folder, each by its own header."""
    summary = backfill_folder(
        args.folder, args.endpoint, _state(spark, args), args.policy
    )
    totals = [
        "count(*) AS files",
        "count_if(NOT ok) AS files_failed",
        "bool_and(ok) IS TRUE AS ok",
    ]
    return _print_summary(summary.selectExpr(*totals))


def refresh(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Rebuild the profiles, export them and upload the export."""
    tables = Tables.from_parquet(spark, args.tables).with_overrides(args.overrides)
    warehouse = Folder(spark, args.warehouse)
    state = _state(spark, args)
    return _print_summary(
        refresh_and_deliver(
            tables, args.as_of, warehouse, args.endpoint, state, args.policy
        )
    )


def replay(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Send the unresolved dead letters of an earlier upload again."""
    outbox = Outbox(_state(spark, args))
    outbox.replay(args.endpoint, args.policy)
    return _print_summary(
        outbox.counts().selectExpr("*", "batches > 0 AND failed = 0 AS ok")
    )


def progress(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Show how far an upload has come, also while it runs."""
    outbox = Outbox(Folder(spark, args.state))
    (total,) = outbox.batches().selectExpr("nvl(sum(n_records), 0)").first()
    unsent = f"{total} - delivered - failed AS unsent"
    is_done = f"delivered > 0 AND delivered = {total} AS ok"
    return _print_summary(outbox.counts().selectExpr("*", unsent, is_done))


def report(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a ready-made query, such as audits.inputs.source_orphans, and show or store it."""
    module, _, name = args.query.rpartition(".")
    result = getattr(importlib.import_module(f"{__package__}.{module}"), name)(
        spark, args.tables
    )
    if args.output:
        Folder(spark, args.output).replace(name, result)
    else:
        result.show(truncate=60)
    return True


def _build_delivery_settings(
    args: argparse.Namespace,
) -> tuple[Endpoint, DeliveryPolicy]:
    pause = 0 if args.dry_run else args.pause
    senders = (
        args.senders
        if args.senders is not None or args.dry_run
        else DeliveryPolicy.senders
    )
    policy = DeliveryPolicy(
        args.batch_size, pause, senders, wave_batches=args.wave_batches
    )
    if args.dry_run:
        return rehearsal.HEALTHY, policy
    if not os.environ.get(TOKEN_ENV_VAR):
        raise ValueError(f"set {TOKEN_ENV_VAR} to the API token")
    return HttpEndpoint(args.base_url, os.environ[TOKEN_ENV_VAR]), policy


def _state(spark: SparkSession, args: argparse.Namespace) -> Folder:
    """A dry run keeps its own ledger, or the real run would take everything as already sent."""
    return Folder(spark, f"{args.state}/dry_run" if args.dry_run else args.state)


def _print_summary(summary: DataFrame) -> bool:
    verdict = summary.first()
    print(json.dumps(verdict.asDict()))
    return verdict.ok


def _build_parser() -> argparse.ArgumentParser:
    dating = argparse.ArgumentParser(add_help=False)
    dating.add_argument(
        "--as-of", required=True, type=date.fromisoformat, help="YYYY-MM-DD"
    )
    dating.add_argument(
        "--overrides", nargs="*", help="user ids, in place of override_users"
    )

    building = argparse.ArgumentParser(add_help=False, parents=[dating])
    building.add_argument("--tables", required=True, help="folder of the input tables")
    building.add_argument(
        "--warehouse", required=True, help="folder for the output tables"
    )

    one_csv = argparse.ArgumentParser(add_help=False)
    one_csv.add_argument("csv", help="path or URI of the CSV, or its key with --bucket")
    one_csv.add_argument("--bucket", help="S3 bucket that holds the CSV")

    sending = argparse.ArgumentParser(add_help=False)
    target = sending.add_mutually_exclusive_group(required=True)
    target.add_argument(
        "--base-url", help=f"the service; its token is read from {TOKEN_ENV_VAR}"
    )
    target.add_argument("--dry-run", action="store_true", help="do everything but send")
    sending.add_argument(
        "--state", required=True, help="folder of this upload; reuse it to resume"
    )
    sending.add_argument("--batch-size", type=int, default=DeliveryPolicy.batch_size)
    sending.add_argument(
        "--senders", type=int, help="default: 1, or every core in a dry run"
    )
    sending.add_argument(
        "--wave-batches", type=int, help="batches between two saves of progress"
    )
    sending.add_argument("--pause", type=float, default=DeliveryPolicy.pause_seconds)

    parser = argparse.ArgumentParser(prog="profilecast", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        options = commands.add_parser(name, parents=parents, help=command.__doc__)
        options.set_defaults(command=command)
        return options

    add(rebuild, building).add_argument("--export", help="folder for the CSV export")
    options = add(rebuild_catalog, dating)
    options.add_argument(
        "--database", required=True, help="database for the output tables"
    )
    options.add_argument(
        "--input-database", help="database of the inputs, if it is another"
    )
    options = add(preview, one_csv)
    options.add_argument(
        "--output", required=True, help="folder for the records and reports"
    )
    options.add_argument("--batch-size", type=int, default=DeliveryPolicy.batch_size)
    options = add(upload, one_csv, sending)
    options.add_argument(
        "--order-column", help="integer column that gives the order to send in"
    )
    add(upload_files, sending).add_argument("folder", help="path or URI of the folder")
    add(refresh, building, sending)
    add(replay, sending)
    add(progress).add_argument("--state", required=True, help="folder of the upload")
    options = add(report)
    options.add_argument("query", help="module and function below the package")
    options.add_argument("--tables", required=True, help="folder of the input tables")
    options.add_argument(
        "--output", help="folder to store the result in, under the query's name"
    )
    return parser
