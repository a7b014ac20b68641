"""CLI entry point: `python -m tallycast JOB DATA_DIR [--result TABLE]`. Run without arguments to list the jobs."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from tallycast import jobs
from tallycast.session import build_session
from tallycast.sources.sinks import write_table


def available_jobs() -> dict[str, Callable]:
    """Return the public functions in `tallycast.jobs` that take `(spark, data_dir)`, keyed by name."""
    modules = [
        import_module(f"{jobs.__name__}.{module.name}")
        for module in pkgutil.iter_modules(jobs.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and inspect.getfullargspec(function).args == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = available_jobs()
    parser = argparse.ArgumentParser(
        prog="tallycast", description="Run one job on a folder of Parquet tables."
    )
    parser.add_argument(
        "job",
        nargs="?",
        choices=jobs_by_name,
        metavar="JOB",
        help="leave out to list all jobs",
    )
    parser.add_argument("data_dir", nargs="?", metavar="DATA_DIR")
    parser.add_argument(
        "--result",
        help="table name or Parquet path to append the result to, instead of showing it",
    )
    parser.add_argument(
        "--output-dir",
        help="new folder for the side tables, reports and models of jobs that have any",
    )
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job in jobs_by_name.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return

    job = jobs_by_name[args.job]
    if args.data_dir is None:
        parser.error("DATA_DIR is required")
    if args.output_dir and "output_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} has no use for --output-dir")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallycast").setLevel(logging.INFO)
    job_kwargs = {"output_dir": args.output_dir} if args.output_dir else {}
    result = job(build_session(), args.data_dir, **job_kwargs)
    if args.result:
        write_table(result, args.result)
    else:
        result.show()


if __name__ == "__main__":
    main()
