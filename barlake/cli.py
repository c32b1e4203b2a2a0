"""Command-line interface. Run ``python -m barlake --help`` or launch via ``spark-submit``."""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.times import to_utc, utc_now
from barlake.lake import Lake, new_run_key
from barlake.operators.ledger import MAX_UPLOAD_ATTEMPTS
from barlake.operators.registry import resolve_canonical_names
from barlake.operators.runs import DEFAULT_MONTHS_BACK
from barlake.plans import assets, collect, fetch, ingest, maintain, reconcile, replicate
from barlake.queries.catalog import get_all_queries
from barlake.queries.exports import LakeExport, export_lake
from barlake.session import build_session, materialize, qualify_path
from barlake.sources.object_store import FolderStore
from barlake.sources.prices import BarSource, DeliveredBarSource, HttpPriceService
from barlake.streaming.bars import start_ingest
from barlake.streaming.batches import read_parquet_stream

TOKEN_VARIABLE = "BARLAKE_API_TOKEN"

# Backoff in seconds before the second and third upload attempts.
RETRY_DELAYS = (30, 300)


class _CommandContext:
    """Parsed arguments for a command and the resources built from them."""

    def __init__(self, args: argparse.Namespace):
        self.args = args
        self.spark = build_session(f"barlake {args.command}")
        self.now = to_utc(args.now) if args.now else utc_now()

    @cached_property
    def lake(self) -> Lake:
        replica = self.args.replica and FolderStore(
            qualify_path(self.spark, self.args.replica)
        )
        return Lake.at(self.spark, self.args.lake, replica)

    @cached_property
    def run_key(self) -> str:
        run_key = self.args.run_key or new_run_key()
        print(f"If this run stops, resume it with --run-key {run_key}")
        return run_key

    @property
    def retry(self) -> replicate.RetryPolicy:
        return replicate.RetryPolicy(self.args.max_tries, self.args.pauses)

    @property
    def options(self) -> dict:
        return {"now": self.now, "retry": self.retry, "run_key": self.run_key}

    def table(self, schema: str, path: str | None = None) -> DataFrame:
        """Read CSV, JSON Lines or Parquet, matching columns by name. Extra columns are kept."""
        path = path or self.args.input
        extension = path.rstrip("/").rpartition(".")[2]
        reader = self.spark.read.format(
            extension if extension in ("csv", "json") else "parquet"
        )
        df = reader.options(header=True, mergeSchema=True).load(path)
        return schemas.conform_to_schema(df, schema, keep_others=True)

    def file_rows(self) -> DataFrame:
        return self.table(schemas.BARS, f"{self.args.input}/archive_bars.parquet")

    def service(self) -> HttpPriceService:
        token = os.environ.get(TOKEN_VARIABLE)
        return HttpPriceService(self.args.url, token, self.args.connections)

    def source(self) -> BarSource:
        if self.args.records:
            return DeliveredBarSource(self.table(schemas.RECORDS, self.args.records))
        return fetch.ServiceBarSource(self.service(), self.lake)


def _show_counts(df: DataFrame, *columns: str) -> None:
    df.groupBy(*columns).count().orderBy(*columns).show(truncate=False)


def _report_runs(runs_df: DataFrame) -> bool:
    _show_counts(runs_df, "status", "error_message")
    return not runs_df.filter(F.col("status") == "failed").isEmpty()


def _sync(run: _CommandContext) -> bool:
    """Sync the registry with an asset list."""
    config_df = run.table(schemas.ASSET_CONFIG)
    result = assets.sync_assets(
        run.lake.registry, config_df, run.now, run.args.remove_orphans
    )
    _show_counts(result.assets, "action")
    result.errors.show(truncate=False)
    return not result.errors.isEmpty()


def _commands(run: _CommandContext) -> None:
    """Apply a log of register, deactivate and reactivate commands."""
    _show_counts(
        assets.apply_commands(run.lake.registry, run.table(schemas.ASSET_COMMANDS)),
        "outcome",
    )


def _backfill(run: _CommandContext) -> bool:
    """Backfill the full history for a list of assets."""
    config_df = run.table(schemas.ASSET_CONFIG)
    return _report_runs(
        collect.backfill_assets(run.lake, config_df, run.source(), **run.options)
    )


def _refresh(run: _CommandContext) -> bool:
    """Refresh recent months for all active assets."""
    options = {**run.options, "months_back": run.args.months_back}
    return _report_runs(collect.refresh_assets(run.lake, run.source(), **options))


def _schedule(run: _CommandContext) -> bool:
    """Sync to a list of assets, backfill the new ones and refresh those that are due."""
    config_df = run.table(schemas.ASSET_CONFIG)
    options = {**run.options, "months_back": run.args.months_back}
    return _report_runs(
        collect.scheduled_collection(run.lake, config_df, run.source(), **options)
    )


def _collect(run: _CommandContext) -> None:
    """Validate a table of requests, then fetch and store the results."""
    requests_df = run.table(schemas.REQUESTS)
    _show_counts(
        fetch.collect_range(run.lake, requests_df, run.service(), **run.options),
        "outcome",
    )


def _ingest_records(run: _CommandContext) -> None:
    """Ingest a table of raw records."""
    ingest.ingest_bars(
        run.lake, run.table(schemas.RECORDS), **run.options
    ).summary().show()


def _ingest_responses(run: _CommandContext) -> None:
    """Ingest a table of landed responses."""
    ingest.ingest_responses(
        run.lake, run.table(schemas.RESPONSES), **run.options
    ).summary().show()


def _stream(run: _CommandContext) -> None:
    """Stream responses from a landing directory into the lake."""
    responses_df = read_parquet_stream(run.spark, run.args.input, schemas.RESPONSES)
    query = start_ingest(
        responses_df, run.lake, run.args.checkpoint, run.args.every, retry=run.retry
    )
    query.awaitTermination()


def _replicate(run: _CommandContext) -> bool:
    """Make one upload attempt for each finished month in the backlog."""
    limits = run.args.months_old, run.args.max_tries
    result = replicate.replicate_backlog(run.lake, run.now, *limits, run.run_key)
    print(f"Copied {result.copied()} files")
    result.failures().select("failure").show(truncate=False)
    return not result.failures().isEmpty()


def _import(run: _CommandContext) -> None:
    """Import an existing directory tree of month files."""
    result = maintain.import_archive(
        run.lake,
        run.args.input,
        run.now,
        extra_columns=run.args.extra_columns,
        slashed_tickers=True,
        run_key=run.run_key,
    )
    print(f"Imported {result.rows.count()} rows")
    result.skipped.show(truncate=False)


def _export(run: _CommandContext) -> None:
    """Export bars, tables and file listings to a new directory for queries and repairs."""
    export_lake(run.lake, run.args.output)


def _repair(run: _CommandContext) -> None:
    """Rewrite invalid month files using an up-to-date lake export."""
    _show_counts(
        maintain.repair_archive(run.lake, run.file_rows(), run.now, run.run_key),
        "rewritten",
    )


def _merge_spellings(run: _CommandContext) -> None:
    """Merge each market's name variants into its canonical name using an up-to-date lake export."""
    canonical_names_df = resolve_canonical_names(run.lake.registry.read())
    options = {"now": run.now, "run_key": run.run_key}
    rewritten_df = maintain.merge_asset_spellings(
        run.lake, canonical_names_df, run.file_rows(), **options
    )
    print(f"Rewrote {rewritten_df.count()} months")


def _mark_complete(run: _CommandContext) -> None:
    """Flag the ledger months that have ended and have a bar for every minute."""
    months_df = maintain.mark_complete_months(
        run.lake.ledger, run.lake.archive.read(), run.now
    )
    _show_counts(months_df, "is_month_complete", "changed")


def _restore(run: _CommandContext) -> bool:
    """Restore months that exist only in the replica."""
    result = reconcile.restore_from_replica(run.lake, run.now)
    print(f"Restored {result.months.count()} months")
    result.failures.select("failure").show(truncate=False)
    return not result.failures.isEmpty()


def _verify(run: _CommandContext) -> bool:
    """Compare the archive with its replica bar by bar."""
    comparison_df = reconcile.verify_replica(run.lake.archive, run.lake.replica)
    mismatched_df = materialize(comparison_df.filter(~F.col("same_bars")))
    mismatched_df.show(truncate=False)
    return not mismatched_df.isEmpty()


def _requeue(run: _CommandContext) -> None:
    """Requeue months that the ledger incorrectly marks as uploaded."""
    input_dfs = run.lake.registry.read(), reconcile.file_listing(run.lake)
    _show_counts(
        reconcile.requeue_false_claims(run.lake.ledger, *input_dfs, run.now), "reason"
    )


def _publish(run: _CommandContext) -> None:
    """Copy the archive to an object store using the legacy column names."""
    store = FolderStore(qualify_path(run.spark, run.args.output))
    print(
        f"Published {replicate.export_archive(run.lake.archive, store, True).count()} files"
    )


def _rebuild_ledger(run: _CommandContext) -> None:
    """Rebuild the ledger from the bars and file listings in an up-to-date lake export."""
    export = LakeExport(run.spark, run.args.input)
    input_dfs = export["archive_bars"], export["file_listing"]
    _show_counts(
        maintain.rebuild_ledger(run.lake.ledger, *input_dfs, run.now),
        "action",
        "uploaded",
    )


def _query(run: _CommandContext) -> None:
    """Run a report or dry-run a job against a directory of exported tables."""
    query = get_all_queries()[run.args.name]
    options = {"now": run.now} if "now" in inspect.signature(query).parameters else {}
    result_df = query(run.spark, run.args.input, **options)
    if run.args.output:
        result_df.write.parquet(run.args.output)
    else:
        result_df.show(truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barlake", description="Maintain an archive of bars."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job(
        name: str, action: Callable, input_label: str | None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if input_label:
            subparser.add_argument("input", help=f"path of the {input_label}")
        subparser.add_argument("--lake", required=True, help="root folder of the lake")
        subparser.add_argument(
            "--replica", help="root of the replica (default: inside the lake)"
        )
        subparser.add_argument(
            "--now", type=datetime.fromisoformat, help="default: the clock"
        )
        subparser.add_argument("--run-key", help="resume the run that had this key")
        subparser.add_argument("--max-tries", type=int, default=MAX_UPLOAD_ATTEMPTS)
        subparser.add_argument("--pauses", type=float, nargs="+", default=RETRY_DELAYS)
        return subparser

    def add_source_args(
        subparser: argparse.ArgumentParser, allow_records: bool
    ) -> None:
        source = subparser.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--url", help=f"the price service; its token is in ${TOKEN_VARIABLE}"
        )
        if allow_records:
            source.add_argument(
                "--records", help="a table of raw records to collect from instead"
            )
        subparser.add_argument(
            "--connections", type=int, default=HttpPriceService.connections
        )

    add_job("sync", _sync, "asset list").add_argument(
        "--remove-orphans", action="store_true"
    )
    add_job("apply-commands", _commands, "commands")
    add_source_args(add_job("backfill", _backfill, "asset list"), allow_records=True)
    for job_parser in add_job("refresh", _refresh, None), add_job(
        "schedule", _schedule, "asset list"
    ):
        add_source_args(job_parser, allow_records=True)
        job_parser.add_argument("--months-back", type=int, default=DEFAULT_MONTHS_BACK)
    add_source_args(add_job("collect", _collect, "requests"), allow_records=False)
    add_job("ingest-records", _ingest_records, "records")
    add_job("ingest-responses", _ingest_responses, "responses")
    stream_parser = add_job("stream", _stream, "landing folder")
    stream_parser.add_argument("--checkpoint", required=True)
    stream_parser.add_argument(
        "--every", help="such as '1 minute' (default: catch up and stop)"
    )
    add_job("replicate", _replicate, None).add_argument(
        "--months-old", type=int, default=1
    )
    add_job("import", _import, "tree").add_argument(
        "--extra-columns", help="such as 'note string'"
    )
    add_job("export", _export, None).add_argument("output", help="a new folder")
    add_job("repair", _repair, "export")
    add_job("rebuild-ledger", _rebuild_ledger, "export")
    add_job("merge-spellings", _merge_spellings, "export")
    add_job("mark-complete", _mark_complete, None)
    add_job("restore", _restore, None)
    add_job("verify", _verify, None)
    add_job("requeue", _requeue, None)
    add_job("publish", _publish, None).add_argument("output", help="root of the store")

    query_parser = subparsers.add_parser(
        "query", help=_query.__doc__, description=_query.__doc__
    )
    query_parser.set_defaults(action=_query)
    query_parser.add_argument(
        "--now", type=datetime.fromisoformat, help="default: the clock"
    )
    query_parser.add_argument(
        "name", choices=sorted(get_all_queries()), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument("input", help="folder of the exported tables")
    query_parser.add_argument(
        "--output", help="a new folder for the result (default: show its start)"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 1 if it completed with failures, otherwise 0."""
    args = _parser().parse_args(argv)
    return 1 if args.action(_CommandContext(args)) else 0
