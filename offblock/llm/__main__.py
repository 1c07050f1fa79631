"""Run a corpus operator on a table directory: ``python -m offblock.llm NAME TABLES OUTPUT``."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from offblock.llm.queries import QUERIES
from offblock.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    query_help = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )
    parser = ArgumentParser(
        "offblock.llm", epilog=query_help, formatter_class=RawDescriptionHelpFormatter
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those listed below"
    )
    parser.add_argument("tables", help="folder of <table>.parquet inputs")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    QUERIES[args.name](start_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
