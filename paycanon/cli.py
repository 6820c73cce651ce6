"""Command-line interface with one subcommand per job.

A command exits with 0 even if rows were quarantined or found invalid, and with 1 if the job
failed.
"""

from __future__ import annotations

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from paycanon import schema
from paycanon.adapters import SQUADS, Registry
from paycanon.errors import JobError
from paycanon.functions.times import to_utc
from paycanon.operators import migration, monitoring
from paycanon.operators.selection import DashboardFilter
from paycanon.operators.tokenization import get_secret_from_env
from paycanon.plans import (
    daily,
    editions,
    ingest,
    maintenance,
    migrate,
    persons,
    publish,
    replica,
)
from paycanon.queries import inputs
from paycanon.queries.catalog import QUERIES, run_query
from paycanon.session import build_session
from paycanon.sources.feeds import write_feed
from paycanon.sources.quarantine import add_runs, read_quarantine
from paycanon.sources.scratch import leaving_nothing
from paycanon.sources.store import EventStore
from paycanon.sources.tables import read_table
from paycanon.streaming import change_views, event_views
from paycanon.streaming.feed_ingest import FeedIngest
from paycanon.streaming.runtime import stream_changes, stream_events

log = logging.getLogger("paycanon")

_VIEWS = {
    "daily-volume": (event_views.DailyVolume, stream_events),
    "failure-windows": (event_views.FailureWindows, stream_events),
    "capture-matches": (event_views.CaptureMatches, stream_events),
    "payment-status": (event_views.PaymentStatus, stream_events),
    "customer-360": (event_views.Customer360, stream_events),
    "mirror": (change_views.SquadMirror, stream_changes),
    "change-events": (change_views.ChangeEvents, stream_changes),
    "quarantine-alerts": (change_views.QuarantineAlerts, stream_changes),
}

_OPTIONS = {
    "--feeds": {
        "required": True,
        "help": "folder with <squad>.csv or <squad>/ for each squad",
    },
    "--store": {"required": True, "help": "the canonical store"},
    "--quarantine": {"required": True, "help": "folder of quarantine runs"},
    "--source": {"required": True, "help": "the table or folder to read"},
    "--output": {"required": True, "help": "where to write"},
    "--vault": {
        "required": True,
        "help": "restricted folder for the mapping from tokens to values",
    },
    "--state": {
        "required": True,
        "help": "folder for the stream's checkpoint and counts",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "ISO time of this run, in UTC by default (default: now)",
    },
    "--days": {
        "type": date.fromisoformat,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "inclusive UTC dates",
    },
    "--squads": {"nargs": "*", "help": "only these squads"},
    "--statuses": {"nargs": "*", "help": "only these statuses"},
    "--latest-run": {
        "action": "store_true",
        "help": "count only the newest quarantine run",
    },
    "--raw-payload": {"action": "store_true", "help": "show raw payloads too"},
    "--rows": {
        "type": int,
        "default": 50,
        "help": "rows to show (default: %(default)s)",
    },
    "--every": {
        "help": "batch interval such as '30 seconds' (default: stop when the input is used up)"
    },
    "--adapter": {
        "type": pkgutil.resolve_name,
        "action": "append",
        "metavar": "MODULE:NAME",
        "help": "add a squad",
    },
    "--reports": {
        "nargs": "+",
        "choices": editions.REPORTS,
        "default": editions.REPORTS,
        "help": "(default: all)",
    },
    "--max-small-files": {
        "type": int,
        "default": 2,
        "help": "small files a partition may keep (default: %(default)s)",
    },
    "--small-mib": {
        "type": int,
        "default": 64,
        "help": "a file under this size is small (default: %(default)s)",
    },
    "view": {"choices": _VIEWS},
    "query": {
        "choices": QUERIES,
        "metavar": "QUERY",
        "help": "one of the queries listed below",
    },
    "statement": {"help": "Spark SQL over the view 'canonical'"},
}

_LOAD_OPTIONS = ("--feeds", "--store", "--quarantine", "--run-time", "--adapter")
_REPORT_OPTIONS = ("--store", "--quarantine", "--latest-run", "--output", "--run-time")
_FILTER_OPTIONS = ("--days", "--squads", "--statuses")


class CommandContext:
    """The Spark session, parsed options and input accessors for one CLI invocation."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.options = options
        self.time = to_utc(
            getattr(options, "run_time", None) or datetime.now(timezone.utc)
        )
        self.registry = reduce(
            Registry.register, getattr(options, "adapter", None) or (), SQUADS
        )

    def folders(self) -> ingest.IngestPaths:
        return ingest.IngestPaths(
            self.options.feeds, self.options.store, self.options.quarantine
        )

    def store(self) -> EventStore:
        return EventStore(self.spark, self.options.store)

    def output_store(self) -> EventStore:
        return EventStore(self.spark, self.options.output)

    def events(self) -> DataFrame:
        return self.store().read()

    def quarantine(self) -> DataFrame:
        return read_quarantine(
            self.spark, self.options.quarantine, self.options.latest_run
        )

    def selection(self) -> DashboardFilter:
        return DashboardFilter(
            *(self.options.days or (None, None)),
            self.options.squads,
            self.options.statuses,
        )


# If a command returns a DataFrame, ``main`` prints it.
Command = Callable[[CommandContext], DataFrame | None]

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = (command, options)
        return command

    return register


@_command("export-feeds", "--source", "--feeds")
def _export_feeds(run: CommandContext) -> None:
    """Export the feed tables in SOURCE as CSV files in the squads' delivery format."""
    for squad, feed_df in inputs.feeds(run.spark, run.options.source):
        write_feed(feed_df, f"{run.options.feeds}/{squad}")


@_command("ingest", *_LOAD_OPTIONS)
def _ingest(run: CommandContext) -> None:
    """Overwrite the store with the squads' exports, quarantining invalid rows."""
    ingest.ingest(run.spark, run.folders(), run.time, run.registry)


@_command("merge", *_LOAD_OPTIONS)
def _merge(run: CommandContext) -> DataFrame:
    """Upsert the squads' exports into the store by event id."""
    return (
        ingest.merge(run.spark, run.folders(), run.time, run.registry)
        .groupBy("action")
        .count()
    )


@_command("backfill", *_LOAD_OPTIONS, "--days")
def _backfill(run: CommandContext) -> None:
    """Reload a date range from the squads' exports."""
    if not run.options.days:
        raise JobError("a backfill needs --days")
    replaced = ingest.backfill(
        run.spark, run.folders(), run.time, *run.options.days, run.registry
    )
    log.info("replaced %d partitions", len(replaced))


@_command("daily-run", *_LOAD_OPTIONS, "--output")
def _daily_run(run: CommandContext) -> None:
    """Ingest, then write the five marts."""
    daily.run_daily_pipeline(
        run.spark, run.folders(), run.options.output, run.time, run.registry
    )


@_command("health", *_LOAD_OPTIONS)
def _health(run: CommandContext) -> DataFrame:
    """Show the health status, ingesting first if the store does not exist."""
    return daily.start_monitoring(run.spark, run.folders(), run.time, run.registry)


@_command("validate", "--store", "--adapter")
def _validate(run: CommandContext) -> DataFrame:
    """Count the stored events that pass and fail schema validation."""
    return maintenance.revalidate(run.store(), run.registry)


@_command("dedupe", "--store", "--output")
def _dedupe(run: CommandContext) -> None:
    """Write a copy of the store deduplicated by event id."""
    maintenance.deduplicate(run.store(), run.output_store())


@_command("refile", "--store", "--output")
def _repartition_by_day(run: CommandContext) -> None:
    """Write a copy of the store repartitioned by UTC event date."""
    maintenance.repartition_by_utc_date(run.store(), run.output_store())


@_command("repair", "--store", "--output", "--adapter")
def _repair(run: CommandContext) -> None:
    """Write a copy of the store with incorrectly parsed events rebuilt from their raw payloads."""
    maintenance.repair_from_payloads(run.store(), run.output_store(), run.registry)


@_command("compact", "--store", "--max-small-files", "--small-mib")
def _compact(run: CommandContext) -> None:
    """Compact partitions that have too many small files."""
    compacted = maintenance.compact(
        run.store(), run.options.max_small_files, run.options.small_mib * 2**20
    )
    log.info("compacted %d partitions", len(compacted))


@_command("recover", "--store")
def _recover(run: CommandContext) -> None:
    """Complete an interrupted write to the store."""
    run.store().recover()


@_command("sync-replica", "--store", "--output")
def _sync_replica(run: CommandContext) -> DataFrame:
    """Sync the replica at OUTPUT with the store and verify it."""
    return (
        replica.sync_replica(run.store(), run.output_store()).groupBy("action").count()
    )


@_command(
    "replay-quarantine",
    "--quarantine",
    "--latest-run",
    "--output",
    "--run-time",
    "--adapter",
)
def _replay_quarantine(run: CommandContext) -> None:
    """Revalidate quarantined rows, writing to OUTPUT/recovered and OUTPUT/still_rejected."""
    recovered_store = EventStore(run.spark, f"{run.options.output}/recovered")
    rejected_path = f"{run.options.output}/still_rejected"
    maintenance.replay_quarantine(
        run.quarantine(), recovered_store, rejected_path, run.time, run.registry
    )


@_command("upsert", "--source", "--store")
def _upsert(run: CommandContext) -> DataFrame:
    """Upsert events from the store at SOURCE, such as recovered events, into STORE by event id."""
    incoming_df = EventStore(run.spark, run.options.source).read()
    return ingest.upsert_events(run.store(), incoming_df).groupBy("action").count()


@_command("import-quarantine", "--source", "--quarantine")
def _import_quarantine(run: CommandContext) -> None:
    """Import runs from another quarantine directory, such as one containing <run>/<squad>.json arrays."""
    add_runs(read_quarantine(run.spark, run.options.source), run.options.quarantine)


@_command("preflight", "--source", "--store", "--adapter")
def _preflight(run: CommandContext) -> DataFrame:
    """Show the blockers and expected changes for migrating the v1 store at SOURCE."""
    legacy_df = read_table(run.spark, run.options.source, schema.LEGACY_EVENT)
    return migration.preflight(legacy_df, run.events(), run.registry)


@_command("migrate", "--source", "--output", "--run-time", "--adapter")
def _migrate(run: CommandContext) -> DataFrame:
    """Migrate the v1 store at SOURCE to v2, all or nothing, and reconcile the result."""
    migrate.migrate(
        run.spark, run.options.source, run.options.output, run.time, run.registry
    )
    return migrate.reconcile(run.spark, run.options.source, run.options.output)


@_command("marts", "--store", "--output", "--run-time")
def _marts(run: CommandContext) -> None:
    """Write the five marts."""
    publish.publish_marts(run.events(), run.options.output, run.time.date())


@_command("edition", "--store", "--output", "--run-time", "--reports")
def _dated_reports(run: CommandContext) -> None:
    """Write the date-dependent reports to OUTPUT/<run date>."""
    editions.publish_edition(
        run.events(), run.options.output, run.time.date(), run.options.reports
    )


@_command("quarantine-report", *_REPORT_OPTIONS)
def _quarantine_report(run: CommandContext) -> DataFrame:
    """Write the quarantine and health reports."""
    tables = publish.publish_quarantine_report(
        run.events(), run.quarantine(), run.options.output, run.time.date()
    )
    return tables["health_status"]


@_command("report", *_REPORT_OPTIONS)
def _report(run: CommandContext) -> DataFrame:
    """Write the analyst report tables."""
    return publish.publish_report(
        run.events(), run.quarantine(), run.options.output, run.time.date()
    )["headline"]


@_command("snapshot", *_REPORT_OPTIONS, *_FILTER_OPTIONS)
def _snapshot(run: CommandContext) -> DataFrame:
    """Write the data-quality dashboard tables."""
    tables = publish.publish_snapshot(
        run.events(), run.quarantine(), run.options.output, run.selection(), run.time
    )
    return tables["health"]


@_command("alerts", "--store", "--quarantine", "--latest-run", "--output")
def _alerts(run: CommandContext) -> None:
    """Write alerts for days on which a squad's quarantine rate breached the threshold."""
    publish.publish_quarantine_alerts(
        run.events(), run.quarantine(), run.options.output
    )


@_command("shadow", "--store", "--source", "--output")
def _shadow_compare(run: CommandContext) -> None:
    """Write the daily reconciliation of the store against the squads' ledger at SOURCE."""
    ledger_df = read_table(run.spark, run.options.source, schema.LEDGER_ENTRY)
    publish.publish_shadow_report(run.events(), ledger_df, run.options.output)


@_command("persons", "--store", "--source", "--output")
def _resolve_identities(run: CommandContext) -> None:
    """Run identity resolution on the customer profiles at SOURCE and write spending per person."""
    profiles_df = read_table(run.spark, run.options.source, schema.CUSTOMER_PROFILE)
    identities = persons.publish_identities(profiles_df, run.options.output)
    persons.publish_person_view(run.events(), identities, run.options.output)


@_command("tokenize", "--store", "--output", "--vault")
def _tokenize(run: CommandContext) -> None:
    """Write a tokenized copy of the store for analysts, along with the token vault."""
    publish.publish_tokenized(
        run.events(), run.options.output, run.options.vault, get_secret_from_env()
    )


@_command("explore", "--store", *_FILTER_OPTIONS, "--rows", "--raw-payload")
def _explore(run: CommandContext) -> DataFrame:
    """Show the latest events that match the filters."""
    filtered_df = run.selection().of_events(run.events())
    return monitoring.get_latest_events(
        filtered_df, run.options.rows, run.options.raw_payload
    )


@_command("sql", "statement", "--store", "--rows")
def _sql(run: CommandContext) -> DataFrame:
    """Run an ad hoc Spark SQL query against the store."""
    run.events().createOrReplaceTempView("canonical")
    return run.spark.sql(run.options.statement)


@_command("query", "query", "--source", "--run-time", "--rows")
def _query(run: CommandContext) -> DataFrame:
    """Run a named query on the tables in the SOURCE directory."""
    return run_query(run.options.query, run.spark, run.options.source, run.time)


@_command(
    "stream-ingest",
    "--feeds",
    "--store",
    "--quarantine",
    "--state",
    "--every",
    "--adapter",
)
def _stream_ingest(run: CommandContext) -> None:
    """Ingest the squads' files into the store as they arrive."""
    job = FeedIngest(run.spark, run.folders(), run.options.state, registry=run.registry)
    job.start(run.options.every).awaitTermination()


@_command("stream-view", "view", "--source", "--output", "--every")
def _stream_view(run: CommandContext) -> None:
    """Update a streaming view as event or CDC files arrive in SOURCE."""
    view_cls, read_stream = _VIEWS[run.options.view]
    stream_df = read_stream(run.spark, run.options.source)
    view_cls(run.spark, run.options.output).start(
        stream_df, run.options.every
    ).awaitTermination()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="paycanon", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        with leaving_nothing(spark):
            if (
                result_df := options.command(CommandContext(spark, options))
            ) is not None:
                result_df.show(getattr(options, "rows", 1000), truncate=False)
    except (JobError, AnalysisException) as exc:
        log.error("%s", exc)
        return 1
    return 0
