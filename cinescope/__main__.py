"""Command line: run one job over a folder of dump tables and store its result.

    python -m cinescope genres.top_genre_per_decade /data/dumps /data/out/top_genre_per_decade

The job is ``<plans module>.<function>``. The result is written as Parquet
into a new committed attempt under the output folder; earlier attempts stay. A
job that stores several outputs itself gets the folder and can resume there.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from cinescope.session import build_session
from cinescope.sources import storage


def main(argv: list[str] | None = None) -> str:
    parser = argparse.ArgumentParser(prog="python -m cinescope", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="plans module and job, for example genres.top_genre_per_decade")
    parser.add_argument("tables", help="folder holding title_basics.parquet and the other dumps")
    parser.add_argument("output", help="folder to store the result in")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"cinescope.plans.{module_name}"), function_name)
    spark = build_session(master=args.master)
    if "output_dir" in inspect.signature(job).parameters:
        job(spark, args.tables, output_dir=args.output)
        folder = args.output
    else:
        folder = storage.write_parquet(spark, job(spark, args.tables), args.output)
    print(folder)
    return folder


if __name__ == "__main__":
    main()
