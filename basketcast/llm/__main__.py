"""Run a corpus preparation job on a directory of Parquet tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from basketcast.llm import jobs
from basketcast.session import build_session
from basketcast.sources.tables import store_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, writing its result to ``results/<job>.parquet`` and other files to ``<job>``."""
    functions = inspect.getmembers(jobs, inspect.isfunction)
    available_jobs = {
        name: job for name, job in functions if job.__module__ == jobs.__name__
    }
    parser = argparse.ArgumentParser(prog="basketcast.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument("job", choices=available_jobs)
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)

    job = available_jobs[args.job]
    writes_files = "output_dir" in inspect.signature(job).parameters
    options = {"output_dir": f"{args.output_dir}/{args.job}"} if writes_files else {}
    result_df = job(build_session(args.master), args.tables_dir, **options)
    store_table(result_df, f"{args.output_dir}/results", args.job).show()


if __name__ == "__main__":
    main()
