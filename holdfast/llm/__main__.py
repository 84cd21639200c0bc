"""Run a corpus job by name: ``python -m holdfast.llm quality_outliers --data corpus --output verdicts``."""

import argparse
import inspect

from holdfast.llm import jobs
from holdfast.runtime import build_session


def main() -> None:
    """Run one job in the session provided by ``spark-submit``, falling back to a local session."""
    parser = argparse.ArgumentParser(prog="holdfast.llm", description=jobs.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs.JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="folder of the Parquet tables"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; default: print its first rows",
        )
    options = parser.parse_args()
    result = options.job(build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
