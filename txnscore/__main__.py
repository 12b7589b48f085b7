"""Run one job from the command line.

    python -m txnscore JOB SOURCE_DIR [--set KEY=VALUE ...] [--output URI] [--format parquet|csv] [--show N]
    spark-submit txnscore/__main__.py JOB SOURCE_DIR --output URI

JOB is the name of a job function in ``txnscore.plans`` or
``txnscore.streaming.jobs`` (``python -m txnscore --list`` prints them).
SOURCE_DIR holds the input tables; jobs on one CSV file, such as
``score_csv_file`` and ``infer_csv_types``, take the file's URI instead.
``--set`` passes a job's optional parameters, such as ``--set hour=9`` for
the pickup jobs or ``--set k=25`` for the top destinations, converted to the
type of the parameter's default. With ``--output`` the result is written
there, replacing what was there;
otherwise its first rows are shown. The Spark session comes from the
environment (``spark-submit`` options or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

MODULES = (
    "txnscore.plans.transfer_reports",
    "txnscore.plans.cleaning",
    "txnscore.plans.training",
    "txnscore.plans.scoring",
    "txnscore.plans.points",
    "txnscore.plans.labels",
    "txnscore.plans.pickups",
    "txnscore.plans.monitoring",
    "txnscore.plans.customers",
    "txnscore.sources.csv",
    "txnscore.streaming.jobs",
)


def jobs() -> dict:
    """Every public function of the job modules that needs only (spark, source)
    and returns a DataFrame."""
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            sig = inspect.signature(fn)
            required = [p.name for p in sig.parameters.values() if p.default is inspect.Parameter.empty]
            if required == ["spark", "source"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[attr] = fn
    return found


def parameters(job, settings: list[str]) -> dict:
    """KEY=VALUE settings as keyword arguments of ``job``, typed like their defaults."""
    accepted = {
        name: p.default
        for name, p in inspect.signature(job).parameters.items()
        if p.default is not inspect.Parameter.empty
    }
    out = {}
    for item in settings:
        key, sep, text = item.partition("=")
        if not sep or key not in accepted:
            names = ", ".join(sorted(accepted)) or "none"
            raise ValueError(f"cannot set {item!r}; this job takes: {names}")
        default = accepted[key]
        out[key] = type(default)(text) if isinstance(default, (int, float)) else text
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="txnscore", description="Run one txnscore job.")
    parser.add_argument("job", nargs="?", help="job name, such as fraud_rate_by_type")
    parser.add_argument("source", nargs="?", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--list", action="store_true", help="list the job names and stop")
    parser.add_argument(
        "--set", action="append", default=[], metavar="KEY=VALUE", help="an optional job parameter"
    )
    args = parser.parse_args(argv)

    registry = jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if not args.job or not args.source:
        parser.error("give a job name and a source folder (or --list)")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; --list shows the names")

    job = registry[args.job]
    try:
        options = parameters(job, args.set)
    except ValueError as err:
        parser.error(str(err))
    spark = SparkSession.builder.appName(f"txnscore {args.job}").getOrCreate()
    result: DataFrame = job(spark, args.source, **options)
    if args.output:
        if args.format == "csv":
            from txnscore.sources.csv import write_csv

            write_csv(result, args.output)
        else:
            result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
