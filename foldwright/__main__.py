"""Run one job from the command line: ``python -m foldwright <job> <input folder>... --output <folder>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from foldwright.plans import get_job_registry
from foldwright.runtime import session
from foldwright.sources.outputs import OutputStore


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the job named in ``argv``, write its result to the output directory and show the first rows."""
    jobs = jobs or get_job_registry()
    parser = argparse.ArgumentParser(
        prog="foldwright", description="Run one job and write its results."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                job_parser.add_argument(parameter.name)
            elif isinstance(parameter.default, int | float):
                option = f"--{parameter.name.replace('_', '-')}"
                job_parser.add_argument(
                    option, type=type(parameter.default), default=parameter.default
                )
        job_parser.add_argument(
            "--output",
            required=True,
            help="folder for the table 'result' and the job's other files",
        )

    arguments = vars(parser.parse_args(argv))
    job = jobs[arguments.pop("job")]
    output_dir = arguments.pop("output")
    if "out_dir" in inspect.signature(job).parameters:
        arguments["out_dir"] = output_dir
    spark = session()
    OutputStore(spark, output_dir).table("result", job(spark, **arguments)).show()


if __name__ == "__main__":
    main()
