"""List the retail jobs, or run one against a data directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tierworks.retail import (
    analytics,
    audits,
    computed,
    ingest,
    ledgers,
    marts,
    quality,
    runs,
    silver,
    upkeep,
    versions,
)
from tierworks.runtime import build_session


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all job functions, keyed by ``module.function``."""
    return {
        f"{module.__name__.rsplit('.', 1)[1]}.{name}": job
        for module in (
            runs,
            ingest,
            audits,
            computed,
            silver,
            versions,
            marts,
            ledgers,
            quality,
            analytics,
            upkeep,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested subcommand."""
    parser = argparse.ArgumentParser(
        prog="python -m tierworks.retail", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="say what each job does")
    run_parser = subparsers.add_parser(
        "run", help="run a job, and show or store its result"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir", help="folder of the input tables")
    run_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    result_df = discover_jobs()[args.job](build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
