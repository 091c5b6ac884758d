"""The ``tillroll`` command."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillroll.catalog import FLOWS, MERGES, discover_jobs
from tillroll.plans import build
from tillroll.plans.incremental import runs
from tillroll.plans.ingest import gates
from tillroll.plans.privacy import forgetting
from tillroll.plans.privacy.erasure import erase_from_builds
from tillroll.plans.quality.gate import QualityGateError
from tillroll.plans.reports.scope import REPORT_YEAR
from tillroll.plans.staging.audits import removed_duplicates
from tillroll.session import build_session
from tillroll.sources.feeds import Feeds
from tillroll.sources.loads import Load, MergeFn, apply_loads
from tillroll.sources.store import TableStore
from tillroll.streaming import runner

_OPTION_PARSERS: dict[type, Callable[[str], object]] = {
    bool: lambda text: {"true": True, "false": False}[text.lower()],
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda text: timedelta(hours=float(text)),
    tuple: lambda text: tuple(map(date.fromisoformat, text.split(","))),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 if the quality gate stopped it."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except QualityGateError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build(arguments: argparse.Namespace) -> None:
    """Rebuild everything from CSV extracts and publish it if the checks pass."""
    options = {
        "strict": arguments.strict,
        "gated": arguments.gated,
        "year": arguments.year,
    }
    built = build.build_warehouse(
        _get_spark_session(arguments),
        arguments.extracts,
        arguments.warehouse,
        **options,
    )
    if arguments.gated:
        _show_validation_results(built.tables.read("file_verdicts"), arguments)
    _show(built.summary().orderBy("layer", "tbl"), arguments)
    _report_build_result(built, arguments)


def _load(arguments: argparse.Namespace) -> None:
    """Carry one load through the whole warehouse, and publish it if the checks pass."""
    store = _apply_merge(partial(runs.merge_warehouse, year=arguments.year), arguments)
    runs.publish(store)
    _report_build_result(build.stored_builds(store)[-1], arguments)


def _report_build_result(built: build.Build, arguments: argparse.Namespace) -> None:
    _show(removed_duplicates(build.stored_warehouse(built.tables).feeds), arguments)
    _show(built.tables.read(build.QUALITY_REPORT).orderBy("position"), arguments)
    if not built.passed:
        raise QualityGateError(
            f"{built.status}\nNothing was published; open the failed build with sql --build -1"
        )
    print(f"Published {built.folder}; the reports are in {built.tables.root}/answers")


def _sql(arguments: argparse.Namespace) -> None:
    """Query any layer of the published build, or of a chosen one that may have failed."""
    spark = _get_spark_session(arguments)
    if arguments.build is None:
        build.open_published(spark, arguments.warehouse, arguments.year)
    else:
        store = TableStore(spark, arguments.warehouse)
        stored = build.stored_builds(store)
        published = build.published_build(store)
        if not 0 < abs(arguments.build) <= len(stored):
            raise SystemExit(f"{arguments.warehouse} holds {len(stored)} builds")
        if published:
            published.create_views(arguments.year, prefix="published_")
        stored[arguments.build - (arguments.build > 0)].create_views(arguments.year)
    _show(spark.sql(arguments.query), arguments)


def _gate(arguments: argparse.Namespace) -> None:
    """Check the columns, records and types of a folder of CSV deliveries without loading them."""
    verdicts = gates.inspect(
        _get_spark_session(arguments), arguments.deliveries
    ).verdicts
    _show_validation_results(verdicts, arguments)
    if stopped := verdicts.filter("reason IS NOT NULL").count():
        raise QualityGateError(f"Files that would not be loaded: {stopped}")


def _list(arguments: argparse.Namespace) -> None:
    """List the jobs and their options."""
    for name, job in sorted(discover_jobs().items()):
        options = " ".join(f"[{option}=]" for option in _get_job_options(job))
        print(f"{name} {options}\n    {inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run one job on a folder of Parquet feeds."""
    job = discover_jobs()[arguments.job]
    options = _read_secret_kwargs(job, arguments)
    for name, _, text in (option.partition("=") for option in arguments.options):
        if name not in _get_job_options(job):
            raise SystemExit(f"{arguments.job} has no option {name}")
        options[name] = _OPTION_PARSERS.get(type(job.__kwdefaults__[name]), str)(text)
    result = job(_get_spark_session(arguments), arguments.data, **options)
    if arguments.result:
        result.write.parquet(arguments.result)
    else:
        _show(result, arguments)


def _get_job_options(job: Callable) -> list[str]:
    return [name for name in job.__kwdefaults__ or {} if name != "secret"]


def _read_secret_kwargs(
    function: Callable, arguments: argparse.Namespace
) -> dict[str, str]:
    """The ``secret`` of a function that takes one. It comes from a file, since others can see a command line."""
    if "secret" not in inspect.signature(function).parameters:
        return {}
    secret = (
        arguments.secret_file.read_text(encoding="utf-8").strip()
        if arguments.secret_file
        else ""
    )
    if not secret:
        raise SystemExit(
            "This needs --secret-file, naming a file that holds your secret"
        )
    return {"secret": secret}


def _merge(arguments: argparse.Namespace) -> None:
    """Merge one load, a folder of Parquet feeds, into stored tables."""
    merge = MERGES[arguments.table]
    secret = _read_secret_kwargs(merge, arguments)
    store = _apply_merge(partial(merge, **secret), arguments)
    if merge is forgetting.merge_with_erasure:
        forgetting.purge(store, **secret)


def _apply_merge(merge: MergeFn, arguments: argparse.Namespace) -> TableStore:
    spark = _get_spark_session(arguments)
    deliveries = arguments.deliveries
    store = TableStore(spark, arguments.store)
    load = Load(arguments.load, Feeds.in_folder(spark, arguments.data))
    apply_loads(gates.gated(merge, deliveries) if deliveries else merge, store, [load])
    if deliveries:
        _show_validation_results(
            store.read("file_verdicts").filter(f"load_no = {load.number}"), arguments
        )
    return store


def _stream(arguments: argparse.Namespace) -> None:
    """Keep stored tables current as Parquet files land in the folders of the feeds."""
    spark = _get_spark_session(arguments)
    flow = FLOWS[arguments.flow]
    feeds = runner.stream_feeds(spark, arguments.data, arguments.files_per_batch)
    store = TableStore(spark, arguments.store)
    runner.start(
        flow(feeds, **_read_secret_kwargs(flow, arguments)), store, arguments.every
    ).awaitTermination()


def _compact(arguments: argparse.Namespace) -> None:
    """Rewrite a store's tables as one folder each, so that reading them stays fast after many loads."""
    TableStore(_get_spark_session(arguments), arguments.store).compact()


def _erase(arguments: argparse.Namespace) -> None:
    """Carry out deletion requests on every build in a warehouse folder, published or not."""
    erase_from_builds(
        _get_spark_session(arguments).read.parquet(arguments.requests),
        arguments.warehouse,
    )


def _get_spark_session(arguments: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(arguments.master)


def _show(rows: DataFrame, arguments: argparse.Namespace) -> None:
    rows.show(arguments.rows, truncate=False)


def _show_validation_results(
    verdicts: DataFrame, arguments: argparse.Namespace
) -> None:
    notable = verdicts.filter("status <> 'ok'").orderBy("status", "_source_file")
    _show(
        notable.select("_source_file", "status", "reason", "added", "schema_version"),
        arguments,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Conform and report on bookings and payments."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of a result to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[argparse.Namespace], None],
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(command=action)
        return added

    def takes_a_load(added: argparse.ArgumentParser) -> None:
        added.add_argument(
            "data", help="folder of the load's <feed>.parquet files or folders"
        )
        added.add_argument("store")
        added.add_argument(
            "--load",
            type=int,
            required=True,
            help="the load's number; a completed one is skipped",
        )
        added.add_argument(
            "--deliveries",
            help="folder of CSV files to pass through the gates in place of their feeds",
        )

    full = command(_build)
    full.add_argument("extracts", help="folder of the nine CSV extracts")
    full.add_argument("warehouse", help="folder that holds the builds")
    full.add_argument(
        "--strict", action="store_true", help="stop at an unreadable number or time"
    )
    full.add_argument(
        "--gated",
        action="store_true",
        help="leave out and report faulty files instead of stopping",
    )
    full.add_argument("--year", type=int, default=REPORT_YEAR, help="year to report on")

    load = command(_load)
    takes_a_load(load)
    load.add_argument("--year", type=int, default=REPORT_YEAR, help="year to report on")

    sql = command(_sql)
    sql.add_argument("warehouse")
    sql.add_argument("query")
    sql.add_argument(
        "--build",
        type=int,
        help="1 is the first and -1 the last; the published one is then published_*",
    )
    sql.add_argument(
        "--year",
        type=int,
        default=REPORT_YEAR,
        help="year that the answer views report on",
    )

    command(_gate).add_argument(
        "deliveries", help="folder of CSV files whose paths name a feed and a venue"
    )
    command(_list)

    run = command(_run)
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("data", help="folder of <feed>.parquet files or folders")
    run.add_argument(
        "options",
        nargs="*",
        metavar="option=value",
        help="dates are ISO 8601 and durations are hours",
    )
    run.add_argument(
        "--result",
        help="new folder to write the result to as Parquet, instead of printing it",
    )

    merge = command(_merge)
    merge.add_argument("table", choices=MERGES)
    takes_a_load(merge)

    stream = command(_stream)
    stream.add_argument("flow", choices=FLOWS)
    stream.add_argument("data")
    stream.add_argument("store")
    stream.add_argument(
        "--every",
        help="run on at an interval such as '5 minutes'; by default stop when caught up",
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)

    for added in (run, merge, stream):
        added.add_argument(
            "--secret-file",
            type=Path,
            help="file with the secret for pseudonyms or deletion requests",
        )

    command(_compact).add_argument("store")

    erase = command(_erase)
    erase.add_argument("warehouse")
    erase.add_argument(
        "requests", help="Parquet with request_id, email and requested_ts"
    )
    return parser
