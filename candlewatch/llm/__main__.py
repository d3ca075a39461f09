"""Command-line interface for the corpus jobs."""

import argparse
import inspect
from collections.abc import Sequence

from candlewatch import build_session, cli
from candlewatch.llm import jobs

JOBS = {
    name: function
    for name, function in inspect.getmembers(jobs, inspect.isfunction)
    if inspect.getfullargspec(function).args == ["spark", "data"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then save or preview its result."""
    parser = argparse.ArgumentParser(
        prog="candlewatch.llm", description="Training data preparation on Spark."
    )
    cli.add_commands(parser, JOBS)
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    cli.output_result(
        job(build_session(args.master), args.data, **cli.get_job_kwargs(job, args)),
        args,
        width=80,
    )


if __name__ == "__main__":
    main()
