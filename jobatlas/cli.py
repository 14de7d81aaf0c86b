"""Run a job or a query. Jobs keep their layers in raw/, processed/ and warehouse/ under --root."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from jobatlas import catalog
from jobatlas.errors import JobError, MissingInputError
from jobatlas.functions.skills import DEFAULT_PROFILE, SkillProfile
from jobatlas.operators.search import WINDOW_SECONDS
from jobatlas.plans import catch_up, chain, ingest, load, transform, validate
from jobatlas.plans.archive_files import archive_files
from jobatlas.plans.widen import NewField, widen
from jobatlas.session import build_session
from jobatlas.sources.archive import SnapshotArchive
from jobatlas.sources.processed import ProcessedFolder
from jobatlas.sources.raw_layer import RawLayer
from jobatlas.sources.snapshot_files import LandingFolder
from jobatlas.sources.tables import TableReader
from jobatlas.sources.warehouse import Warehouse
from jobatlas.streaming.loading import snapshots_to_warehouse

log = logging.getLogger("jobatlas")

_OPTIONS = {
    "--root": {"help": "folder of the raw, processed and warehouse layers"},
    "--tables": {"help": "folder of the input tables"},
    "--landing": {"help": "folder of raw snapshots (default: raw/ under --root)"},
    "--keyword": {"default": ingest.DEFAULT_KEYWORD, "help": "role to search for"},
    "--location": {"default": ingest.DEFAULT_LOCATION, "help": "place to search in"},
    "--max-items": {
        "type": int,
        "default": ingest.DEFAULT_MAX_ITEMS,
        "help": "how many of the newest results to keep",
    },
    "--published-window": {
        "choices": WINDOW_SECONDS,
        "default": ingest.DEFAULT_WINDOW,
        "help": "day, week or month",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the search's clock in UTC (default: now)",
    },
    "--profile": {"help": "a profile of the skill_profiles table"},
    "--from-tables": {
        "action": "store_true",
        "help": "read the raw_postings table instead of the archive",
    },
    "--snapshot": {"help": "name of a snapshot"},
    "--single-csv": {"action": "store_true", "help": "write the CSV copy as one file"},
    "--strict": {"action": "store_true", "help": "fail on anything that is wrong"},
    "--stages": {
        "nargs": "+",
        "choices": chain.STAGES,
        "default": chain.STAGES,
        "help": "stages to run",
    },
    "--through": {"type": date.fromisoformat, "help": "last day to load"},
    "--every": {"help": "keep watching at this interval, such as '5 minutes'"},
    "--field": {
        "nargs": 3,
        "action": "append",
        "metavar": ("NAME", "PATH", "TYPE"),
        "help": "a column to add",
    },
    "--output": {
        "help": "new folder to write the result to as Parquet, instead of showing its top"
    },
    "statement": {"help": "SQL over the views jobs and v_daily_summary"},
    "name": {"help": "a query that the list command names"},
}


@dataclass(frozen=True)
class CommandContext:
    """The Spark session, parsed options and storage locations for one CLI invocation."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def tables(self) -> TableReader:
        if self.options.tables is None:
            raise MissingInputError("Name the folder of the input tables with --tables")
        return TableReader(self.spark, self.options.tables)

    @property
    def raw(self) -> RawLayer:
        return RawLayer(
            LandingFolder(self.spark, self.options.landing or self.folder("raw"))
        )

    @property
    def archive(self) -> SnapshotArchive:
        return SnapshotArchive(self.spark, self.folder("raw"))

    @property
    def hits(self) -> DataFrame:
        if self.options.from_tables:
            return self.tables.read("raw_postings")
        if self.archive.newest() is None:
            raise MissingInputError(f"There is no snapshot in {self.archive.path}")
        return self.archive.hits()

    @property
    def processed(self) -> ProcessedFolder:
        return ProcessedFolder(
            self.spark,
            self.folder("processed"),
            getattr(self.options, "single_csv", False),
        )

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.folder("warehouse"))

    @property
    def profile(self) -> SkillProfile:
        name = self.options.profile
        if name is None:
            return DEFAULT_PROFILE
        if profile := self.tables.profile(name):
            return profile
        raise MissingInputError(f"There is no skill profile named {name}")

    def folder(self, name: str) -> str:
        if self.options.root is None:
            raise MissingInputError("Name the folder of the layers with --root")
        return f"{self.options.root}/{name}"

    def deliver(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(truncate=60)


def _ingest(run: CommandContext) -> None:
    """Search the board and archive the scored results as a new snapshot."""
    options = run.options
    search_args = (
        options.keyword,
        options.location,
        options.max_items,
        options.published_window,
        options.as_of,
    )
    print(
        ingest.ingest(
            run.tables.read("board_listings"), run.archive, *search_args, run.profile
        )
    )


def _transform(run: CommandContext) -> None:
    """Clean a raw snapshot, by default the newest, into Parquet and CSV."""
    transform.transform(run.raw, run.processed, run.options.snapshot)


def _load(run: CommandContext) -> None:
    """Upsert the processed postings into the warehouse."""
    load.load(run.processed.parquet_path, run.warehouse)


def _run_searches(run: CommandContext) -> None:
    """Ingest, transform and load all saved searches."""
    listings = run.tables.read("board_listings")
    searches = run.tables.read("saved_searches")
    layers = (run.archive, run.processed, run.warehouse)
    chain.run_searches(
        listings, searches, *layers, run.profile, stages=run.options.stages
    )


def _replay(run: CommandContext) -> None:
    """Transform and load a past snapshot again."""
    chain.replay(run.raw, run.options.snapshot, run.processed, run.warehouse)


def _archive_runs(run: CommandContext) -> None:
    """Archive the fetched runs and their hits as snapshots, and report rejected runs."""
    result = ingest.archive_runs(
        run.tables.read("snapshot_runs"), run.tables.read("raw_postings"), run.archive
    )
    run.deliver(result.filter("NOT written"))


def _refresh(run: CommandContext) -> None:
    """Rescore all archived postings against a profile, and update the warehouse."""
    load.refresh_scores(run.hits, run.profile, run.warehouse)


def _rebuild(run: CommandContext) -> None:
    """Replace the warehouse with the latest state of all archived postings."""
    load.rebuild(run.hits, run.warehouse)


def _catch_up(run: CommandContext) -> None:
    """Incrementally load archived postings for days not yet in the warehouse."""
    catch_up.catch_up(run.hits, run.warehouse, run.options.through)


def _archive_files(run: CommandContext) -> None:
    """Archive the files in --landing in full, and report skipped files."""
    run.deliver(archive_files(run.raw.landing, run.archive))


def _add_columns(run: CommandContext) -> None:
    """Add columns to the warehouse, and backfill them from the raw snapshots."""
    widen(run.warehouse, run.raw, [NewField(*field) for field in run.options.field])


def _list_superseded(run: CommandContext) -> None:
    """List superseded warehouse versions, which can be deleted once they have no active readers."""
    print(*run.warehouse.table.superseded(), sep="\n")


def _check_snapshots(run: CommandContext) -> None:
    """Classify snapshot files as usable, corrupt, missing items or empty."""
    run.deliver(run.raw.check(run.options.strict))


def _validate(run: CommandContext) -> None:
    """Split raw items into valid and quarantined records, under validated/."""
    validate.validate(run.raw, run.folder("validated"), run.options.strict)


def _backfill(run: CommandContext) -> None:
    """Transform every snapshot file, under backfill/."""
    transform.backfill(run.raw, run.folder("backfill"))


def _watch(run: CommandContext) -> None:
    """Load the snapshot files that landed since the last run. With --every, keep polling for new files."""
    job = snapshots_to_warehouse(run.raw, run.warehouse, run.folder("watch"))
    if run.options.every:
        job.start(run.options.every).awaitTermination()
    else:
        job.drain()


def _sql(run: CommandContext) -> None:
    """Query the warehouse with SQL."""
    if not run.warehouse.exists():
        raise MissingInputError(
            f"Nothing has been loaded into {run.folder('warehouse')}"
        )
    run.warehouse.serve()
    try:
        result = run.spark.sql(run.options.statement)
    except AnalysisException as error:
        raise JobError(error.getMessage()) from error
    run.deliver(result)


def _query(run: CommandContext) -> None:
    """Run a named query over a folder of tables."""
    query = catalog.queries().get(run.options.name)
    if query is None:
        raise JobError(
            f"There is no query named {run.options.name}; see the list command"
        )
    run.deliver(query(run.spark, run.options.tables))


# Maps each command to its handler, required options and other arguments.
_COMMANDS: dict[str, tuple[Callable[[CommandContext], None], str, str]] = {
    "ingest": (
        _ingest,
        "--tables --root",
        "--keyword --location --max-items --published-window --as-of --profile",
    ),
    "transform": (_transform, "--root", "--landing --snapshot --single-csv"),
    "load": (_load, "--root", ""),
    "run-searches": (
        _run_searches,
        "--tables --root",
        "--profile --stages --single-csv",
    ),
    "replay": (_replay, "--root --snapshot", "--landing --single-csv"),
    "archive-runs": (_archive_runs, "--tables --root", "--output"),
    "refresh": (_refresh, "--tables --root --profile", "--from-tables"),
    "rebuild": (_rebuild, "--root", "--from-tables --tables"),
    "catch-up": (_catch_up, "--root", "--from-tables --tables --through"),
    "archive-files": (_archive_files, "--landing --root", "--output"),
    "widen": (_add_columns, "--root --field", "--landing"),
    "superseded": (_list_superseded, "--root", ""),
    "check": (_check_snapshots, "", "--root --landing --strict --output"),
    "validate": (_validate, "--root", "--landing --strict"),
    "backfill": (_backfill, "--root", "--landing"),
    "watch": (_watch, "--root", "--landing --every"),
    "sql": (_sql, "--root", "statement --output"),
    "query": (_query, "--tables", "name --output"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="jobatlas", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, required_options, other_args) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in required_options.split():
            subparser.add_argument(option, required=True, **_OPTIONS[option])
        for option in other_args.split():
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("list", help="Name all queries and say what they return.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. A `JobError` is logged as a one-line message."""
    options = build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in catalog.queries().items():
            print(f"{name}: {query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s %(levelname)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.action(
            CommandContext(
                SparkSession.getActiveSession()
                or build_session(f"jobatlas {options.command}"),
                options,
            )
        )
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0
