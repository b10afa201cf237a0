"""Run one job from the command line.

    python -m ludex JOB FOLDER [--output PATH] [--show N]
    spark-submit --py-files ludex.zip -m ludex JOB FOLDER --output PATH

``JOB`` is the name of a job in ``ludex.plans`` (for example ``discovery_tracker_run``
or ``rolling_ccu_metrics``); ``FOLDER`` holds the stored and landed tables.  The
result is written as Parquet to ``--output`` when given, else its first rows are
printed.  The session comes from ``SparkSession.builder``, so cluster settings
(master, ``spark.checkpoint.dir``, executors) are passed the usual way.
"""

from __future__ import annotations

import argparse
import inspect

from ludex.plans import archive, catalog, creators, discovery, maps, quality, timeseries

MODULES = [archive, catalog, discovery, timeseries, maps, creators, quality]


def jobs() -> dict:
    """Public jobs of the plans modules: functions whose first two parameters are (spark, folder)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m ludex", description="Run one ludex job over a folder of tables.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder")
    parser.add_argument("--output", help="write the result here as Parquet (overwriting)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ludex {args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
