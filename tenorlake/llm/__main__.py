"""Run a corpus job on a data directory: ``python -m tenorlake.llm JOB --data FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tenorlake.llm.jobs import JOBS
from tenorlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and preview its result, or write the full result as Parquet."""
    parser = argparse.ArgumentParser(prog="python -m tenorlake.llm")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument("--output", help="new folder for the result as Parquet")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    result_df = args.job(build_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
