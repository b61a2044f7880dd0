"""The command line: one command per job. `barlake COMMAND --help` lists a command's arguments."""

import argparse
import hashlib
import inspect
import sys
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from barlake.jobs import archive, launcher, maintenance
from barlake.jobs.derived import DERIVED_TABLES, start_derived_stream
from barlake.jobs.time_travel import compact_table_history, revert_version
from barlake.operators import screens
from barlake.operators.lines import DATES_PER_BATCH
from barlake.operators.quality import summarize_months
from barlake.operators.trends import build_trend_chart_data
from barlake.operators.versions import UnknownVersion
from barlake.plans.index import get_named_queries
from barlake.reporting import report, report_history
from barlake.schemas import (
    BRONZE_SCHEMA,
    GOLD_SCHEMA,
    MOVE_COLUMN,
    SYMBOL_KEY,
    SYMBOL_DAY_KEY,
    struct,
)
from barlake.session import build_session
from barlake.sources.catalog import TABLE_SCHEMAS
from barlake.sources.commits import Commit
from barlake.sources.csv_files import read_bars, read_corrections, read_lines
from barlake.sources.files import FileSystem
from barlake.sources.tables import read_table_stream, read_table
from barlake.sources.versioned import ConcurrentCorrection, VersionedTable
from barlake.streaming import medallion
from barlake.streaming.aggregates import WATERMARK_DELAY
from barlake.streaming.followers import ALERTS_SCHEMA, start_alerts, start_tail
from barlake.streaming.sinks import running
from barlake.streaming.upserts import start_restating

ArgumentSpec = tuple[str, dict]
ParsedArgs = argparse.Namespace

# Mistakes of the caller, which are reported in one line.
USER_ERRORS = (
    UnknownVersion,
    ConcurrentCorrection,
    FileExistsError,
    FileNotFoundError,
    ValueError,
    AnalysisException,
)

COMMANDS: dict[
    str, tuple[Callable[[SparkSession, ParsedArgs], None], Sequence[ArgumentSpec]]
] = {}


def define_argument(name: str, description: str, **details) -> ArgumentSpec:
    """An argument of a command, with `argparse`'s keywords."""
    return name, {"help": description, **details}


def register_command(*arguments: ArgumentSpec) -> Callable:
    """Make a function the command of the same name. Its docstring is the command's help."""

    def register(run: Callable) -> Callable:
        COMMANDS[run.__name__.replace("_", "-")] = (run, arguments)
        return run

    return register


def count(text: str) -> int:
    """A whole number of at least 1."""
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def threshold(default: float = screens.SCREEN_THRESHOLD) -> ArgumentSpec:
    """The threshold of the screen that a command reports."""
    return define_argument(
        "--threshold",
        "screen for falls above this percentage",
        type=float,
        default=default,
    )


def merge_keys_argument(default: Sequence[str]) -> ArgumentSpec:
    """The columns on which corrections are matched."""
    return define_argument(
        "--on",
        "the columns to match on",
        nargs="+",
        choices=GOLD_SCHEMA.names,
        default=list(default),
    )


LAKE_ARG = define_argument(
    "lake",
    "the folder that holds landing/, bronze/, silver/ and gold/",
    type=medallion.Lake.under,
)
ARCHIVE_ARG = define_argument("archive", "a CSV file of bars, or a folder of them")
CORRECTIONS_ARG = define_argument(
    "corrections", "a CSV file whose header names gold's columns, or a folder of them"
)
SYMBOLS_ARG = define_argument("symbols", "the symbols to watch", nargs="+")
VERSION_ARG = define_argument("version", "a version of gold", type=int)
TARGET_ARG = define_argument("target", "a new folder to write to")
INTERVAL_ARG = define_argument(
    "--interval", 'keep running and look for input this often, e.g. "1 second"'
)
OUTPUT_ARG = define_argument(
    "--output",
    "a new folder for the whole result as Parquet; only its first rows are printed",
)
MAX_FILES_ARG = define_argument(
    "--max-files", "work off a backlog in batches of this many files", type=count
)
GUARDED_ARG = define_argument(
    "--guarded", "keep the lines that fail a check out of bronze", action="store_true"
)
EXTRA_COLUMNS_ARG = define_argument(
    "--extra-columns", 'fields after the seventh, e.g. "venue string"'
)
OVERWRITE_ARG = define_argument(
    "--overwrite",
    "the columns to overwrite",
    nargs="+",
    choices=GOLD_SCHEMA.names,
    default=[MOVE_COLUMN],
)


@register_command(
    ARCHIVE_ARG,
    TARGET_ARG,
    define_argument("--dates", "dates per batch", type=count, default=DATES_PER_BATCH),
)
def export(spark: SparkSession, args: ParsedArgs) -> None:
    """Cut an archive into date-ordered CSV batches."""
    ordered = archive.export_history(
        read_lines(spark, args.archive), args.target, args.dates
    )
    report("Lines per batch", ordered.groupBy("batch").count().orderBy("batch"))


@register_command(LAKE_ARG, INTERVAL_ARG, MAX_FILES_ARG, GUARDED_ARG, EXTRA_COLUMNS_ARG)
def ingest(spark: SparkSession, args: ParsedArgs) -> None:
    """Stream landed CSV files into bronze."""
    options = (args.interval, args.extra_columns, args.guarded, args.max_files)
    medallion.start_ingest(spark, args.lake, *options).awaitTermination()


@register_command(LAKE_ARG, INTERVAL_ARG, MAX_FILES_ARG, EXTRA_COLUMNS_ARG)
def quarantine(spark: SparkSession, args: ParsedArgs) -> None:
    """Stream the lines that a guarded ingest leaves out into quarantine/, each with its reason."""
    medallion.start_quarantine(
        spark, args.lake, args.interval, args.extra_columns, args.max_files
    ).awaitTermination()


@register_command(LAKE_ARG, INTERVAL_ARG, MAX_FILES_ARG)
def repair(spark: SparkSession, args: ParsedArgs) -> None:
    """Stream bronze into silver, filling missing values."""
    medallion.start_repair(
        spark, args.lake, args.interval, args.max_files
    ).awaitTermination()


@register_command(
    LAKE_ARG,
    INTERVAL_ARG,
    define_argument(
        "--delay", "how long a day stays open for late bars", default=WATERMARK_DELAY
    ),
)
def aggregate(spark: SparkSession, args: ParsedArgs) -> None:
    """Stream silver into gold, one row per symbol and closed day."""
    medallion.start_aggregation(
        spark, args.lake, args.interval, args.delay
    ).awaitTermination()


@register_command(LAKE_ARG, INTERVAL_ARG, MAX_FILES_ARG, GUARDED_ARG)
def stages(spark: SparkSession, args: ParsedArgs) -> None:
    """Run ingest, repair and aggregate: once in turn, or side by side if an interval is given."""
    if args.interval:
        _await_termination(
            spark,
            medallion.start_stages(
                spark, args.lake, args.interval, args.guarded, args.max_files
            ),
        )
    else:
        medallion.run_stages(spark, args.lake, args.guarded, args.max_files)


@register_command(LAKE_ARG)
def guarded_run(spark: SparkSession, args: ParsedArgs) -> None:
    """Run the stages once with bad lines quarantined, then put the late bars back into gold."""
    launcher.run_guarded(spark, args.lake)


@register_command(
    LAKE_ARG,
    INTERVAL_ARG,
    define_argument(
        "--after-version", "skip this and all earlier versions", type=int, default=-1
    ),
)
def tail(spark: SparkSession, args: ParsedArgs) -> None:
    """Print the rows appended to gold, going on from where the last tail with the same start stopped."""
    appends = VersionedTable(spark, args.lake.gold).follow_appends(args.after_version)
    checkpoint = f"{args.lake.checkpoints}/tail-from-{args.after_version + 1}"
    start_tail(appends, checkpoint, interval=args.interval).awaitTermination()


@register_command(
    LAKE_ARG,
    define_argument("--interval", "how often to look for input", default="1 second"),
    GUARDED_ARG,
)
def live(spark: SparkSession, args: ParsedArgs) -> None:
    """Keep the three stages and the tail running side by side."""
    _await_termination(
        spark,
        launcher.start_live_streams(
            spark, args.lake, interval=args.interval, guarded=args.guarded
        ),
    )


@register_command(
    LAKE_ARG,
    define_argument("table", "the table to keep current", choices=DERIVED_TABLES),
    INTERVAL_ARG,
    OUTPUT_ARG,
)
def derive(spark: SparkSession, args: ParsedArgs) -> None:
    """Stream bronze, silver or gold into a further table under derived/."""
    start_derived_stream(spark, args.lake, args.table, args.interval).awaitTermination()
    report(
        args.table,
        VersionedTable.open(
            spark, f"{args.lake.derived}/{args.table}", struct()
        ).read(),
        args.output,
    )


@register_command(LAKE_ARG, SYMBOLS_ARG, threshold(), INTERVAL_ARG, OUTPUT_ARG)
def alert(spark: SparkSession, args: ParsedArgs) -> None:
    """Stream gold into derived/alerts: one alert per watched symbol and day on which it fell."""
    appends = VersionedTable(spark, args.lake.gold).follow_appends()
    alerts = VersionedTable(spark, f"{args.lake.derived}/alerts", ALERTS_SCHEMA)
    # Other symbols or another threshold start again from gold's first row. The table keeps them from alerting twice.
    watch = hashlib.sha256(
        repr((sorted(set(args.symbols)), args.threshold)).encode()
    ).hexdigest()[:16]
    checkpoint = f"{args.lake.checkpoints}/alerts-{watch}"
    start_alerts(
        appends, args.symbols, alerts, checkpoint, args.threshold, args.interval
    ).awaitTermination()
    report(
        "Alerts, newest first",
        alerts.read().orderBy("day", ascending=False),
        args.output,
    )


@register_command(
    LAKE_ARG,
    define_argument("restatements", "a Parquet table of restatement records"),
    OVERWRITE_ARG,
    INTERVAL_ARG,
)
def restate(spark: SparkSession, args: ParsedArgs) -> None:
    """Stream restatements into gold, matching on symbol and day."""
    records = read_table_stream(spark, args.restatements, TABLE_SCHEMAS["restatements"])
    checkpoint = f"{args.lake.checkpoints}/restate"
    start_restating(
        records,
        _open_gold_table(spark, args),
        checkpoint,
        args.interval,
        args.overwrite,
    ).awaitTermination()


@register_command(LAKE_ARG)
def preview(spark: SparkSession, args: ParsedArgs) -> None:
    """Show gold's newest rows."""
    report("Newest rows", screens.get_latest_rows(_open_gold_table(spark, args).read()))


@register_command(LAKE_ARG, threshold(), OUTPUT_ARG)
def screen(spark: SparkSession, args: ParsedArgs) -> None:
    """List the symbol-days whose price fell by more than a threshold."""
    report(
        f"Screen at {args.threshold:g}",
        screens.screen(_open_gold_table(spark, args).read(), args.threshold),
        args.output,
    )


@register_command(LAKE_ARG, SYMBOLS_ARG, OUTPUT_ARG)
def trend(spark: SparkSession, args: ParsedArgs) -> None:
    """Give the chart data of some symbols: their moves and trend lines."""
    report(
        "Moves and trend lines",
        build_trend_chart_data(_open_gold_table(spark, args).read(), args.symbols),
        args.output,
    )


@register_command(
    LAKE_ARG,
    define_argument(
        "--limit",
        "delete moves beyond this percentage either way",
        type=float,
        default=screens.BIG_MOVE_LIMIT,
    ),
    define_argument("--where", "delete by this SQL condition instead"),
    threshold(screens.THRESHOLD_AFTER_DELETE),
    OUTPUT_ARG,
)
def delete(spark: SparkSession, args: ParsedArgs) -> None:
    """Delete big moves from gold, then screen what is left."""
    gold = _open_gold_table(spark, args)
    if args.where:
        _print_commit(maintenance.delete_where(gold, args.where))
    else:
        _print_commit(maintenance.delete_big_moves(gold, args.limit))
    screen(spark, args)


@register_command(
    LAKE_ARG,
    CORRECTIONS_ARG,
    merge_keys_argument(SYMBOL_KEY),
    OVERWRITE_ARG,
    define_argument(
        "--strict",
        "fail and change nothing if a match is ambiguous",
        action="store_true",
    ),
    define_argument("--refused", "a new folder for all ambiguous corrections"),
    threshold(),
    OUTPUT_ARG,
)
def merge(spark: SparkSession, args: ParsedArgs) -> None:
    """Update the rows that corrections match and insert the other corrections, then screen gold."""
    records = read_corrections(spark, args.corrections)
    outcome = maintenance.merge_corrections(
        _open_gold_table(spark, args), records, args.on, args.strict, args.overwrite
    )
    _print_commit(outcome.commit)
    report("Ambiguous corrections", outcome.refused, args.refused)
    screen(spark, args)


@register_command(LAKE_ARG, CORRECTIONS_ARG, merge_keys_argument(SYMBOL_DAY_KEY))
def insert(spark: SparkSession, args: ParsedArgs) -> None:
    """Add only the corrections that match nothing in gold."""
    _print_commit(
        maintenance.insert_missing(
            _open_gold_table(spark, args),
            read_corrections(spark, args.corrections),
            args.on,
        )
    )


@register_command(LAKE_ARG, ARCHIVE_ARG)
def backfill(spark: SparkSession, args: ParsedArgs) -> None:
    """Rebuild gold rows from an archive in one batch, replacing those that gold has."""
    _print_commit(
        maintenance.backfill(
            VersionedTable(spark, args.lake.gold), read_bars(spark, args.archive)
        )
    )


@register_command(
    LAKE_ARG,
    define_argument("--version", "also show this version's own row", type=int),
    OUTPUT_ARG,
)
def history(spark: SparkSession, args: ParsedArgs) -> None:
    """List gold's versions, newest first."""
    report_history(_open_gold_table(spark, args).history(), args.version, args.output)


@register_command(LAKE_ARG, VERSION_ARG, threshold(), OUTPUT_ARG)
def time_travel(spark: SparkSession, args: ParsedArgs) -> None:
    """Show gold and its screen as they stood at a past version."""
    gold = _open_gold_table(spark, args)
    rows = gold.read(args.version)
    report_history(gold.history(), args.version)
    report(f"Rows at version {args.version}", rows)
    report(
        f"Screen at {args.threshold:g}",
        screens.screen(rows, args.threshold),
        args.output,
    )


@register_command(LAKE_ARG, VERSION_ARG)
def restore(spark: SparkSession, args: ParsedArgs) -> None:
    """Commit a new version of gold with the content of a past one."""
    _print_commit(_open_gold_table(spark, args).restore(args.version))


@register_command(
    LAKE_ARG,
    VERSION_ARG,
    define_argument(
        "--refused", "a new folder for all symbol-days that were changed again since"
    ),
)
def revert(spark: SparkSession, args: ParsedArgs) -> None:
    """Undo one version of gold and keep the later ones."""
    revert_version(_open_gold_table(spark, args), args.version, args.refused)


@register_command(LAKE_ARG, VERSION_ARG, TARGET_ARG)
def retain(spark: SparkSession, args: ParsedArgs) -> None:
    """Copy gold with everything up to a version folded into that version."""
    report_history(
        compact_table_history(
            _open_gold_table(spark, args), args.version, args.target
        ).history()
    )


@register_command(LAKE_ARG)
def snapshot(spark: SparkSession, args: ParsedArgs) -> None:
    """Store gold's current rows, so that later reads start from them. Schedule it on a live lake."""
    _open_gold_table(spark, args).save_snapshot()


@register_command(LAKE_ARG, TARGET_ARG)
def compact(spark: SparkSession, args: ParsedArgs) -> None:
    """Rewrite bronze into one folder per month."""
    rewritten = archive.compact_by_month(
        read_table(spark, args.lake.bronze, BRONZE_SCHEMA), args.target
    )
    report("Control totals", summarize_months(rewritten).orderBy("month"))


@register_command(LAKE_ARG, CORRECTIONS_ARG, SYMBOLS_ARG, OUTPUT_ARG)
def full_run(spark: SparkSession, args: ParsedArgs) -> None:
    """Take landed files to a new gold table, then delete, screen, merge, travel back and fit trends."""
    final = launcher.run_pipeline(
        spark, args.lake, read_corrections(spark, args.corrections), args.symbols
    )
    report(
        "Moves and trend lines",
        screens.select_symbols(final, args.symbols),
        args.output,
    )


@register_command(
    define_argument(
        "name",
        "one of: %(choices)s",
        choices=sorted(get_named_queries()),
        metavar="name",
    ),
    define_argument("data_dir", "a folder of tables named like bronze_bars.parquet"),
    OUTPUT_ARG,
)
def query(spark: SparkSession, args: ParsedArgs) -> None:
    """Run a named query on a data folder."""
    run = get_named_queries()[args.name]
    report(inspect.getdoc(run), run(spark, args.data_dir), args.output)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(
        prog="barlake", description="A lakehouse for market price bars."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (run, arguments) in COMMANDS.items():
        subparser = commands.add_parser(
            name,
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=run)
        for argument_name, details in arguments:
            subparser.add_argument(argument_name, **details)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in the active session, or in a new one, and return the exit status."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        _require_new_folders(spark, args)
        args.run(spark, args)
    except USER_ERRORS as refusal:
        print("barlake:", str(refusal).strip().partition("\n")[0], file=sys.stderr)
        return 1
    return 0


def _require_new_folders(spark: SparkSession, args: ParsedArgs) -> None:
    """Fail before a command commits anything if it could not store its results afterwards."""
    for folder in filter(None, map(vars(args).get, ("output", "refused", "target"))):
        if FileSystem(spark, folder).exists(folder):
            raise FileExistsError(f"{folder} already exists")


def _open_gold_table(spark: SparkSession, args: ParsedArgs) -> VersionedTable:
    gold = VersionedTable.open(spark, args.lake.gold)
    if not gold.has_versions():
        raise FileNotFoundError(f"nothing has been committed to {gold.path}")
    return gold


def _print_commit(commit: Commit) -> None:
    counts = f"{commit.rows_inserted} inserted, {commit.rows_updated} updated, {commit.rows_deleted} deleted"
    print(f"Version {commit.version}, {commit.operation}: {counts}")


def _await_termination(spark: SparkSession, queries: Iterable[StreamingQuery]) -> None:
    with running(queries):
        spark.streams.awaitAnyTermination()
