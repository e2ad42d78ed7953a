"""Command-line interface: ``python -m rolebook [options] COMMAND``.

Options can also be read from a file, one per line, passed as ``@FILE``. This keeps passwords off the command line.
"""

import argparse
import logging
import time
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rolebook import session
from rolebook.database import Database
from rolebook.jobs import search, upkeep
from rolebook.jobs.load import load_table, rebuild
from rolebook.jobs.recovery import recoverable_load
from rolebook.operators.lookups import MatchCounts
from rolebook.plans.index import get_all_plans
from rolebook.plans.scratch import drop_scratch_tables
from rolebook.schemas import (
    BYTE_LIMITS,
    LOG_TABLES,
    ROLE_NAMES,
    SchemaError,
    indexed_column,
    party_table,
)
from rolebook.sources.base import Source
from rolebook.sources.database import DatabaseSource
from rolebook.sources.files import FORMATS, FolderSource
from rolebook.sources.snapshot import open_snapshot, stage_snapshot
from rolebook.streaming import feed, logs, monitors, searches
from rolebook.streaming.runtime import StreamRunConfig, read_file_stream
from rolebook.streaming.sinks import StreamTable
from rolebook.targets.base import TableError, Target
from rolebook.targets.catalog import ContactTable
from rolebook.targets.database import DatabaseContactTable
from rolebook.workspace import delete_scratch_folders

log = logging.getLogger("rolebook")


class UsageError(ValueError):
    """Raised when options are missing or invalid for the command."""


class Invocation:
    """Command context holding the parsed arguments and the source and target they configure."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args
        self.load_time = args.load_time or datetime.now()
        self.byte_limits = {**BYTE_LIMITS, **dict(args.limit)}

    def setting(self, name: str) -> str:
        if getattr(self.args, name) is None:
            raise UsageError(f"{self.args.command} needs --{name.replace('_', '-')}")
        return getattr(self.args, name)

    @cached_property
    def source(self) -> Source:
        location = self.setting("source")
        if location.startswith("jdbc:"):
            return DatabaseSource(
                Database(self.spark, location, dict(self.args.source_option))
            )
        if self.args.source_format == "snapshot":
            return open_snapshot(self.spark, location)
        return FolderSource(self.spark, location, self.args.source_format)

    @cached_property
    def target(self) -> Target:
        if self.args.target_url is None:
            return ContactTable(
                self.spark, self.setting("target"), self.args.target_location
            )
        database = Database(
            self.spark, self.args.target_url, dict(self.args.target_option)
        )
        return DatabaseContactTable(
            database,
            self.setting("target"),
            self.setting("target_location"),
            self.byte_limits,
        )

    @property
    def catalog_target(self) -> ContactTable:
        if not isinstance(self.target, ContactTable):
            raise UsageError(
                f"{self.args.command} works on a catalog table, not with --target-url"
            )
        return self.target


CommandHandler = Callable[[Invocation], DataFrame | None]
_COMMANDS: dict[str, tuple[CommandHandler, dict[str, dict]]] = {}


def _register_command(
    name: str, arguments: dict[str, dict] | None = None
) -> Callable[[CommandHandler], CommandHandler]:
    def register(handler: CommandHandler) -> CommandHandler:
        _COMMANDS[name] = handler, arguments or {}
        return handler

    return register


def _validated_arg_type(validator: Callable[[str], object]) -> Callable[[str], str]:
    """Return an argparse type that rejects invalid names with the validator's error message before Spark starts."""

    def validate(text: str) -> str:
        try:
            validator(text)
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from error
        return text

    return validate


_WAVES_OPTION = {
    "--waves": dict(
        type=int, default=1, help="passes after each of which progress is recorded"
    )
}


@_register_command("create-table")
def _create_table(ctx: Invocation) -> None:
    """create the empty contact table"""
    ctx.target.create()


@_register_command("truncate-table")
def _truncate_table(ctx: Invocation) -> None:
    """delete all rows from the contact table"""
    ctx.target.truncate()


@_register_command("drop-table")
def _drop_table(ctx: Invocation) -> None:
    """drop the contact table"""
    ctx.target.drop()


@_register_command("load", {"table": dict(type=_validated_arg_type(party_table))})
def _load(ctx: Invocation) -> DataFrame:
    """append one party table or change log"""
    return load_table(
        ctx.source, ctx.target, ctx.args.table, ctx.load_time, ctx.byte_limits
    )


@_register_command("add-primary-key")
def _add_primary_key(ctx: Invocation) -> None:
    """add the primary key (role_type, list_id); fails if there are duplicate keys"""
    if not ctx.target.add_primary_key().added:
        raise TableError(
            f"key not added; the repeated keys are in {ctx.target.records}/repeated_keys"
        )


@_register_command(
    "create-index", {"column": dict(type=_validated_arg_type(indexed_column))}
)
def _create_index(ctx: Invocation) -> None:
    """index one of the seven searchable columns"""
    ctx.target.create_index(ctx.args.column)


@_register_command(
    "drop-index", {"column": dict(type=_validated_arg_type(indexed_column))}
)
def _drop_index(ctx: Invocation) -> None:
    """drop the index on a column"""
    ctx.catalog_target.drop_index(ctx.args.column)


@_register_command("build", _WAVES_OPTION)
def _build(ctx: Invocation) -> DataFrame:
    """create the contact table and run all six loads"""
    source, target = ctx.source, ctx.target
    target.create()
    load = recoverable_load(target).plan(source, target)
    load.resume(ctx.load_time, ctx.byte_limits, ctx.args.waves)
    return load.table_report()


@_register_command("rebuild")
def _rebuild(ctx: Invocation) -> DataFrame:
    """truncate the table, run all six loads, add the primary key and build the indexes"""
    return rebuild(ctx.source, ctx.target, ctx.load_time, ctx.byte_limits)


@_register_command("resume", {"load_id": {}, **_WAVES_OPTION})
def _resume(ctx: Invocation) -> DataFrame:
    """resume an interrupted load"""
    load = recoverable_load(ctx.target)(ctx.source, ctx.target, ctx.args.load_id)
    load.resume(ctx.load_time, ctx.byte_limits, ctx.args.waves)
    return load.table_report()


@_register_command("retry", {"load_id": {}})
def _retry(ctx: Invocation) -> DataFrame:
    """retry a load's failed chunks, after a database error or with higher byte limits"""
    load = recoverable_load(ctx.target)(ctx.source, ctx.target, ctx.args.load_id)
    return load.retry_failed(ctx.load_time, ctx.byte_limits)


@_register_command("stage", {"folder": {}})
def _stage(ctx: Invocation) -> DataFrame:
    """copy the nine source tables into a snapshot"""
    return stage_snapshot(ctx.source, ctx.args.folder)


@_register_command("top-up")
def _top_up(ctx: Invocation) -> DataFrame:
    """append the source rows that changed since the table was loaded"""
    appended_df = upkeep.load_increment(
        ctx.source, ctx.catalog_target, ctx.load_time, ctx.byte_limits
    )
    return appended_df.groupBy("role_type").count()


@_register_command("reload-role", {"role": dict(type=int, choices=list(ROLE_NAMES))})
def _reload_role(ctx: Invocation) -> None:
    """replace one role's rows with a fresh load"""
    upkeep.reload_role(
        ctx.source, ctx.catalog_target, ctx.args.role, ctx.load_time, ctx.byte_limits
    )


@_register_command("dedupe")
def _dedupe(ctx: Invocation) -> DataFrame:
    """deduplicate the table, keeping the latest row for each record"""
    deduplicated_df = upkeep.deduplicate(ctx.catalog_target)
    return deduplicated_df.selectExpr(
        "count(*) AS rows_kept", "sum(rows_dropped) AS rows_dropped"
    )


@_register_command("merge-logs")
def _merge_logs(ctx: Invocation) -> DataFrame:
    """merge the change logs into the table by record key"""
    return (
        upkeep.merge_logs(
            ctx.source, ctx.catalog_target, ctx.load_time, ctx.byte_limits
        )
        .groupBy("action")
        .count()
    )


@_register_command("apply-feed")
def _apply_feed(ctx: Invocation) -> None:
    """apply the inserts, updates and deletes from the CDC feed"""
    events_df, addresses_df = ctx.source.tables("change_feed", "t_address")
    upkeep.apply_feed(
        events_df, addresses_df, ctx.catalog_target, ctx.load_time, ctx.byte_limits
    )


@_register_command("refresh-addresses")
def _refresh_addresses(ctx: Invocation) -> DataFrame:
    """update the table with the current addresses from the source"""
    addresses_df = ctx.source.table("t_address")
    changed_df = upkeep.refresh_addresses(
        addresses_df, ctx.catalog_target, ctx.load_time, ctx.byte_limits
    )
    return changed_df.groupBy("role_type").count()


@_register_command("purge")
def _purge(ctx: Invocation) -> DataFrame:
    """delete the contacts of policies that are not in force"""
    return upkeep.purge_lapsed_policies(
        ctx.source.table("t_contract_master"), ctx.catalog_target
    )


@_register_command("compact")
def _compact(ctx: Invocation) -> None:
    """compact the table into full-size files, sorted by address"""
    ctx.catalog_target.compact()


@_register_command("unused-folders")
def _unused_folders(ctx: Invocation) -> None:
    """list the data folders that the table no longer uses"""
    print(*ctx.catalog_target.unused_folders(), sep="\n")


@_register_command(
    "find",
    {
        "column": dict(type=_validated_arg_type(indexed_column)),
        "value": {},
        "--to": dict(metavar="LAST_VALUE"),
    },
)
def _find(ctx: Invocation) -> DataFrame:
    """look up rows by a value or range of values in a searchable column"""
    parsers = {
        "policy_id": int,
        "update_time": date.fromisoformat,
        "update_timestamp": datetime.fromisoformat,
    }
    parse = parsers.get(indexed_column(ctx.args.column), str)
    return ctx.catalog_target.find(
        ctx.args.column, parse(ctx.args.value), parse(ctx.args.to or ctx.args.value)
    )


@_register_command(
    "search",
    {
        "--prefixes": dict(
            action="store_true", help="count the values that begin with each text"
        )
    },
)
def _search(ctx: Invocation) -> DataFrame:
    """run the source's lookup_requests against the table's indexes"""
    job = search.complete if ctx.args.prefixes else search.answer
    return job(ctx.source.table("lookup_requests"), ctx.catalog_target)


@_register_command(
    "run",
    {
        "plan": dict(
            choices=sorted(get_all_plans()), metavar="PLAN", help="one of %(choices)s"
        )
    },
)
def _run(ctx: Invocation) -> DataFrame:
    """run a report, model or dry run; if given, --target is read instead of stored_contacts and is not modified"""
    if ctx.args.target:
        ctx.source.substitute("stored_contacts", ctx.target.read())
    return get_all_plans()[ctx.args.plan](ctx.spark, ctx.source)


_FEED_TABLE_JOBS = {
    "latest-records": feed.keep_latest_records,
    "change-counts": monitors.count_changes,
    "edit-bursts": monitors.find_edit_bursts,
    "shared-mobiles": monitors.alert_on_shared_mobiles,
}


@_register_command(
    "stream",
    {
        "job": dict(
            choices=[
                "load-logs",
                "release-logs",
                "archive-feed",
                "push-addresses",
                "answer",
                *_FEED_TABLE_JOBS,
            ]
        ),
        "--folder": dict(
            required=True, help="where the job keeps its checkpoint and its output"
        ),
        "--table": dict(
            help="catalog name of the job's output, for jobs that keep a table of their own"
        ),
        "--interval": dict(
            help='such as "5 minutes"; without it the job ends when it has caught up'
        ),
        "--state-partitions": dict(
            type=int, help="fixed at the first start; by default the shuffle partitions"
        ),
    },
)
def _stream(ctx: Invocation) -> None:
    """run a streaming job on the files that arrive in <source>/<table>.parquet/"""
    job = ctx.args.job
    output_path = f"{ctx.args.folder}/output"
    config = StreamRunConfig(
        f"{ctx.args.folder}/checkpoint", ctx.args.interval, ctx.args.state_partitions
    )

    def read_stream(table: str) -> DataFrame:
        return read_file_stream(
            ctx.spark, f"{ctx.setting('source')}/{table}.parquet", table
        )

    def make_sink() -> StreamTable:
        return StreamTable(ctx.setting("table"), output_path)

    if job == "load-logs":
        streams = {table: read_stream(table.name) for table in LOG_TABLES}
        lookup_dfs = ctx.source.tables("t_policy_change", "t_address")
        query = logs.load_logs(
            streams,
            *lookup_dfs,
            ctx.catalog_target,
            config,
            ctx.args.load_time,
            ctx.byte_limits,
        )
    elif job == "release-logs":
        input_streams = read_stream("t_policy_holder_log"), read_stream(
            "t_policy_change"
        )
        query = logs.release_when_effective(*input_streams, make_sink(), config)
    elif job == "archive-feed":
        query = feed.archive_events(read_stream("change_feed"), output_path, config)
    elif job == "push-addresses":
        query = feed.push_addresses(
            read_stream("change_feed"),
            ctx.catalog_target,
            make_sink(),
            config,
            ctx.byte_limits,
        )
    elif job == "answer":
        match_counts = MatchCounts.of(ctx.target.read())
        query = searches.answer_requests(
            read_stream("lookup_requests"), match_counts, make_sink(), config
        )
    else:
        query = _FEED_TABLE_JOBS[job](read_stream("change_feed"), make_sink(), config)
    query.awaitTermination()


def _parse_option(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _parse_byte_limit(text: str) -> tuple[str, int]:
    column, limit = _parse_option(text)
    if column not in BYTE_LIMITS or not limit.isdigit():
        raise argparse.ArgumentTypeError(
            f"expected COLUMN=BYTES for one of {', '.join(BYTE_LIMITS)}"
        )
    return column, int(limit)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rolebook",
        description=__doc__,
        fromfile_prefix_chars="@",
        allow_abbrev=False,
    )
    repeatable = dict(action="append", default=[])
    parser.add_argument(
        "--source", help="folder of extracts or of snapshots, or a JDBC URL"
    )
    parser.add_argument(
        "--source-format", choices=[*FORMATS, "snapshot"], default="parquet"
    )
    parser.add_argument(
        "--source-option",
        type=_parse_option,
        metavar="KEY=VALUE",
        help="JDBC property",
        **repeatable,
    )
    parser.add_argument("--target", help="name of the contact table")
    parser.add_argument("--target-location", help="folder for the table's files")
    parser.add_argument(
        "--target-url",
        help="JDBC URL, if the table is in a database and not in the Spark catalog",
    )
    parser.add_argument(
        "--target-option",
        type=_parse_option,
        metavar="KEY=VALUE",
        help="JDBC property",
        **repeatable,
    )
    parser.add_argument(
        "--limit",
        type=_parse_byte_limit,
        metavar="COLUMN=BYTES",
        help="another column width",
        **repeatable,
    )
    parser.add_argument(
        "--load-time",
        type=datetime.fromisoformat,
        help="time to stamp rows with; by default now",
    )
    parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; otherwise its start is printed",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for argument, options in arguments.items():
            subparser.add_argument(argument, **options)
    return parser


def execute(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command and return its exit status."""
    start_time = time.monotonic()
    try:
        result = args.action(Invocation(spark, args))
    except (UsageError, TableError, SchemaError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(50, truncate=60)
    log.info("%s finished in %.1f s", args.command, time.monotonic() - start_time)
    return 0


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    return _build_parser().parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    # Use the Hive metastore so that tables persist after the process exits.
    with session.create_session_builder().enableHiveSupport().getOrCreate() as spark:
        try:
            return execute(spark, args)
        finally:
            drop_scratch_tables(spark)
            delete_scratch_folders(spark)
