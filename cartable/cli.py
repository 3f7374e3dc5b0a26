"""Command-line interface for refreshing the lakehouse and running batch or streaming jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cartable.catalogue import FEED_JOBS, JOBS, get_job_parameters
from cartable.plans.bronze import load_bronze, profile_bronze
from cartable.plans.journal import RunJournal
from cartable.plans.refresh import LAYERS, refresh
from cartable.plans.stored_records import STORED_RECORDS_SETTING
from cartable.plans.views import publish_views
from cartable.session import build_session
from cartable.sources.datasets import (
    DATASETS,
    DEPARTEMENTS,
    EFFECTIFS_FEED_SCHEMA,
    IPS_FEED_SCHEMA,
    ZONE_LISTS,
)
from cartable.sources.feeds import read_kafka_stream, read_file_stream
from cartable.sources.files import DelimitedFiles, JsonFiles, SourceFiles
from cartable.sources.lakehouse import (
    DATABASE_SETTING,
    FORMAT_SETTING,
    LOCATION_SETTING,
    Lakehouse,
)
from cartable.streaming.bronze import compact_messages, ingest_files
from cartable.updates.delivery import check_headers, store_delivery_lines

DATASETS_BY_NAME = {
    dataset.name: dataset for dataset in (*DATASETS, DEPARTEMENTS, ZONE_LISTS)
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv`, which defaults to the process arguments, and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cartable").setLevel(logging.INFO)
    arguments.command(arguments)


def _list(_arguments: argparse.Namespace) -> None:
    for title, jobs in (
        ("Batch jobs, for `run`", JOBS),
        ("Feed jobs, for `follow`", FEED_JOBS),
    ):
        print(f"{title}:")
        for name, job in jobs.items():
            print(f"  {name:28} {inspect.getdoc(job).splitlines()[0]}")


def _describe(arguments: argparse.Namespace) -> None:
    job = (JOBS | FEED_JOBS)[arguments.job]
    print(inspect.getdoc(job))
    if parameters := get_job_parameters(job):
        print(
            "\nParameters:",
            *(f"{name}={default}" for name, default in parameters.items()),
        )


def _run(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    parameters = _parse_parameters(job, arguments.set)
    spark = _create_session(arguments)
    if arguments.stored_records:
        spark.conf.set(STORED_RECORDS_SETTING, "true")
    result = job(spark, arguments.data_dir, **parameters)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)


def _refresh(arguments: argparse.Namespace) -> None:
    def build_source(name: str, path: str) -> SourceFiles:
        if name in arguments.json_lines + arguments.json_arrays:
            return JsonFiles(path, array_per_file=name in arguments.json_arrays)
        return DelimitedFiles(path, arguments.separator, arguments.multi_line)

    lakehouse = _lakehouse(arguments)
    paths = {dataset: getattr(arguments, dataset.name) for dataset in DATASETS}
    sources = {
        dataset: build_source(dataset.name, path)
        for dataset, path in paths.items()
        if path
    }
    refresh(lakehouse, sources, arguments.layers, arguments.resume)
    journal = RunJournal(lakehouse)
    if arguments.views:
        publish_views(lakehouse, journal.finished_tables(), arguments.views)
    journal.report().show(truncate=False)


def _load(arguments: argparse.Namespace) -> None:
    lakehouse = _lakehouse(arguments)
    sources = {DATASETS_BY_NAME[arguments.source]: _delimited_files(arguments)}
    load_bronze(lakehouse, sources)
    profile_bronze(lakehouse, sources).show(truncate=False)


def _receive(arguments: argparse.Namespace) -> None:
    check_headers(
        store_delivery_lines(_lakehouse(arguments), arguments.folder)
    ).orderBy("accepted").show(truncate=60)


def _watch(arguments: argparse.Namespace) -> None:
    dataset = DATASETS_BY_NAME[arguments.source]
    ingest_files(
        _lakehouse(arguments), dataset, _delimited_files(arguments), arguments.every
    ).awaitTermination()


def _follow(arguments: argparse.Namespace) -> None:
    if bool(arguments.reports) != (arguments.job == "pairs"):
        raise SystemExit("--reports is needed by the pairs job, and by no other")
    lakehouse = _lakehouse(arguments)

    def read_stream(source: str, schema: str) -> DataFrame:
        if arguments.brokers:
            return read_kafka_stream(lakehouse.spark, arguments.brokers, source, schema)
        return read_file_stream(lakehouse.spark, source, schema)

    feeds = [read_stream(arguments.feed, IPS_FEED_SCHEMA)]
    if arguments.reports:
        feeds.append(read_stream(arguments.reports, EFFECTIFS_FEED_SCHEMA))
    FEED_JOBS[arguments.job](
        lakehouse, *feeds, every=arguments.every
    ).awaitTermination()


def _compact(arguments: argparse.Namespace) -> None:
    before, after = compact_messages(_lakehouse(arguments))
    print(f"{before} files became {after}")


def _parse_parameters(
    job: Callable, assignments: Sequence[str]
) -> dict[str, bool | int | float]:
    """Parse `name=value` assignments, casting each value to the type of that parameter's default."""
    defaults, overrides = get_job_parameters(job), {}
    for assignment in assignments:
        name, _, value = assignment.partition("=")
        try:
            value_type = type(defaults[name])
            overrides[name] = (
                {"true": True, "false": False}[value.lower()]
                if value_type is bool
                else value_type(value)
            )
        except (KeyError, ValueError):
            raise SystemExit(
                f"cannot set {assignment}; the parameters of this job are {defaults or 'none'}"
            ) from None
    return overrides


def _delimited_files(arguments: argparse.Namespace) -> DelimitedFiles:
    return DelimitedFiles(arguments.path, arguments.separator, arguments.multi_line)


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    settings = {
        DATABASE_SETTING: arguments.database,
        LOCATION_SETTING: arguments.location,
        FORMAT_SETTING: arguments.format,
    }
    return build_session(
        arguments.master, {name: value for name, value in settings.items() if value}
    )


def _lakehouse(arguments: argparse.Namespace) -> Lakehouse:
    return Lakehouse.of_session(_create_session(arguments))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cartable", description="A lakehouse for school statistics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list, "list the jobs")
    describe_parser = add_command("describe", _describe, "explain one job")
    describe_parser.add_argument(
        "job", choices=JOBS | FEED_JOBS, metavar="JOB", help="a name from `list`"
    )

    run_parser = add_command("run", _run, "run a batch job")
    _add_run_options(run_parser)

    refresh_parser = add_command(
        "refresh", _refresh, "rebuild bronze, silver and gold from source files"
    )
    _add_refresh_options(refresh_parser)

    load_parser = add_command(
        "load", _load, "overwrite one bronze table with delimited files"
    )
    watch_parser = add_command(
        "watch",
        _watch,
        "append delimited files to a bronze table as they land in a folder",
    )
    for subparser in (load_parser, watch_parser):
        subparser.add_argument("source", choices=DATASETS_BY_NAME)
        subparser.add_argument("path", help="where its files are")

    receive_parser = add_command(
        "receive",
        _receive,
        "store the lines of a delivery, for the delivery jobs to read",
    )
    receive_parser.add_argument(
        "folder", help="the folder that holds the delivery's `ips` folder"
    )

    follow_parser = add_command(
        "follow", _follow, "keep a table up to date with the index feed"
    )
    follow_parser.add_argument("job", choices=FEED_JOBS)
    follow_parser.add_argument(
        "feed", help="the folder of the index feed, or its topic with --brokers"
    )
    follow_parser.add_argument("--reports", help="the same for the enrolment feed")
    follow_parser.add_argument(
        "--brokers", help="the addresses of a Kafka-compatible broker"
    )

    compact_parser = add_command(
        "compact",
        _compact,
        "merge the small files of the feed's bronze table while its stream is off",
    )

    for subparser in (refresh_parser, load_parser, watch_parser):
        subparser.add_argument(
            "--separator",
            default=";",
            help="between the fields of delimited files; by default ;",
        )
        subparser.add_argument(
            "--multi-line",
            action="store_true",
            help="allow line breaks inside quoted values",
        )
    for subparser in (watch_parser, follow_parser):
        subparser.add_argument(
            "--every", help="keep running, with a batch this often, such as '1 minute'"
        )
    for subparser in (
        run_parser,
        refresh_parser,
        load_parser,
        watch_parser,
        receive_parser,
        follow_parser,
        compact_parser,
    ):
        subparser.add_argument(
            "--database",
            required=subparser is not run_parser,
            help="the database that tables go to",
        )
        subparser.add_argument(
            "--location", help="its folder; by default the catalog chooses"
        )
        subparser.add_argument("--format", help="its table format; by default parquet")
        subparser.add_argument(
            "--master", help="the Spark master; by default spark-submit chooses"
        )
    return parser


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("job", choices=JOBS, metavar="JOB", help="a name from `list`")
    parser.add_argument(
        "data_dir", help="the folder of a lakehouse, or a folder of raw Parquet tables"
    )
    parser.add_argument(
        "--output",
        help="a new folder to write the result to; by default its first rows are shown",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="see `describe`",
    )
    parser.add_argument(
        "--stored-records",
        action="store_true",
        help="start from those of silver_bucketed_records",
    )


def _add_refresh_options(parser: argparse.ArgumentParser) -> None:
    names = [dataset.name for dataset in DATASETS]
    for name in names:
        parser.add_argument(
            f"--{name.replace('_', '-')}", metavar="PATH", help=f"the files of {name}"
        )
    for flag, layout in (
        ("--json-lines", "an object per line"),
        ("--json-arrays", "an array per file"),
    ):
        summary = f"the sources that are JSON with {layout}"
        parser.add_argument(
            flag, nargs="+", choices=names, default=[], metavar="SOURCE", help=summary
        )
    parser.add_argument(
        "--layers",
        nargs="+",
        choices=LAYERS,
        default=tuple(LAYERS),
        help="by default all three",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that the last refresh finished",
    )
    parser.add_argument(
        "--views",
        metavar="DATABASE",
        help="also publish views with French labels there",
    )
