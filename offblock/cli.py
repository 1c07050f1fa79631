"""The command line: one command for each job that a scheduler would run."""

import datetime
import logging
import uuid
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from offblock import commands
from offblock.models.risk import TARGETS
from offblock.plans.compaction import TARGET_FILE_BYTES
from offblock.plans.staging import TEST_RUN_FLIGHTS
from offblock.registry import ANALYSES, QUERIES
from offblock.session import start_local_session, start_session
from offblock.sources.feeds import DIMENSION_FEEDS, YEARS
from offblock.sources.manifest import DOWNLOAD_PREFIX

PREVIEW_ROWS = 50


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Its result is saved whole with --output, and otherwise previewed."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = start_local_session(options.local) if options.local else start_session()
    result = options.command(spark, options)
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(PREVIEW_ROWS, truncate=False)


def build_parser() -> ArgumentParser:
    """A sub-command for each function in ``commands``, named and described after it."""
    parser = ArgumentParser("offblock", description="Flight punctuality data on Spark.")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    choices = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(function: Callable, *option_groups: Callable) -> ArgumentParser:
        name = function.__name__.replace("_", "-")
        summary = function.__doc__
        added = choices.add_parser(name, help=summary, description=summary)
        added.set_defaults(command=function)
        for add_options in option_groups:
            add_options(added)
        return added

    added = command(commands.plan_downloads, _years, _output)
    added.add_argument("manifest", help="the source's JSON catalogue")
    added.add_argument(
        "--url-prefix", default=DOWNLOAD_PREFIX, help="goes before a persistent id"
    )

    added = command(commands.ingest_planned, _lake, _output)
    added.add_argument("manifest", help="the source's JSON catalogue")

    added = command(
        commands.run_all, _landing, _lake, _warehouse, _years, _build, _output
    )
    added.add_argument(
        "--run-id", default=uuid.uuid4().hex, help="by default a new one"
    )

    command(commands.ingest_flights, _landing, _lake, _years, _strict, _output)

    added = command(commands.ingest_list, _landing, _lake, _strict, _output)
    added.add_argument("label", choices=DIMENSION_FEEDS)

    command(commands.undeclared_columns, _lake, _output)

    added = command(commands.load_table, _warehouse, _folder)
    added.add_argument("--table", required=True)
    added.add_argument("--format", default="parquet", help="parquet, orc or json")
    added.add_argument(
        "--cluster-column", help="a filter on it will skip the other files"
    )

    command(commands.load_drifted, _warehouse, _folder, _output)
    command(commands.build_fact, _warehouse, _build)
    command(commands.apply_corrections, _warehouse, _folder, _output)
    command(commands.apply_redeliveries, _landing, _lake, _warehouse, _years, _output)
    command(commands.refresh_airports, _lake, _warehouse, _output)

    added = command(commands.recluster, _warehouse, _output)
    added.add_argument(
        "--months", nargs="+", type=month, metavar="YYYY-MM", help="default: all"
    )
    added.add_argument(
        "--target-mib", type=int, default=TARGET_FILE_BYTES >> 20, help="file size"
    )

    command(commands.publish_dashboard, _warehouse)
    command(commands.describe, _warehouse, _output)
    _add_function_choice_arg(command(commands.analyse, _warehouse, _output), ANALYSES)

    added = command(commands.stream, _warehouse, _watching)
    added.add_argument("job", choices=commands.STREAM_JOBS)

    command(commands.stream_lines, _tables, _lake, _watching)

    added = command(commands.train, _warehouse, _model)
    added.add_argument("target", choices=TARGETS)
    added.add_argument("--held-out-from", type=int, required=True, metavar="YEAR")

    command(commands.score, _model, _folder, _output)
    _add_function_choice_arg(command(commands.query, _tables, _output), QUERIES)
    return parser


def year_range(text: str) -> range:
    """'2007' or '1987-2008', both ends included."""
    first, _, last = text.partition("-")
    return range(int(first), int(last or first) + 1)


def month(text: str) -> datetime.date:
    """'2007-06' as the first day of that month."""
    return datetime.date.fromisoformat(f"{text}-01")


def _add_function_choice_arg(
    parser: ArgumentParser, functions: dict[str, Callable]
) -> None:
    parser.add_argument(
        "name", choices=functions, metavar="NAME", help="one of those listed below"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {function.__doc__.splitlines()[0]}"
        for name, function in functions.items()
    )


def _landing(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--downloads", help="folder of CSV files, named by their labels"
    )
    source.add_argument(
        "--manifest", help="the files lie in the lake, where its plan puts them"
    )
    source.add_argument(
        "--tables", help="folder of manifests, landed files and their lines"
    )


def _tables(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tables", required=True, help="folder of <table>.parquet inputs"
    )


def _folder(parser: ArgumentParser) -> None:
    parser.add_argument("folder", help="the files to read")


def _lake(parser: ArgumentParser) -> None:
    parser.add_argument("--lake", required=True, help="root folder of the lake")


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument("--database", required=True)
    parser.add_argument(
        "--warehouse", help="its folder; by default where the catalog puts it"
    )


def _years(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--years", type=year_range, default=YEARS, metavar="FIRST[-LAST]"
    )


def _strict(parser: ArgumentParser) -> None:
    parser.add_argument("--strict", action="store_true", help="fail on bad input")


def _build(parser: ArgumentParser) -> None:
    _strict(parser)
    parser.add_argument(
        "--test-run", action="store_true", help=f"only {TEST_RUN_FLIGHTS} flights"
    )


def _watching(parser: ArgumentParser) -> None:
    parser.add_argument("--inbox", required=True, help="the folder to watch")
    parser.add_argument(
        "--progress", required=True, help="shared folder for the saved progress"
    )
    parser.add_argument(
        "--every", help="such as '1 minute'; by default catch up and stop"
    )


def _model(parser: ArgumentParser) -> None:
    parser.add_argument("--model", required=True, help="the model's folder")


def _output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
