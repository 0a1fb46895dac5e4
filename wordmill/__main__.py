"""Command line: run one job over a folder of tables, or of text files for jobs that read those.

    python -m wordmill JOB --data-dir DIR [--output PATH] [--param NAME=VALUE ...]

Parameters are the job's keyword arguments; values are parsed by the type
of the default (ints, floats, booleans, ``6h``/``10m``/``10s`` durations,
ISO timestamps).  Without ``--output`` the first rows are printed.
Clustering jobs also print their centres and mean silhouette.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import re
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

MODULES = ["crawl_jobs", "text_jobs", "term_jobs", "trend_jobs", "vector_jobs", "model_jobs", "stream_jobs"]
REPORTS = {"kmeans_word_clusters": "kmeans_word_centres", "page_vector_clusters": "page_vector_centres"}


def find_job(name: str):
    for m in MODULES:
        mod = importlib.import_module(f"wordmill.plans.{m}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return mod, fn
    raise SystemExit(f"unknown job {name!r}")


def _duration(text: str) -> timedelta:
    m = re.fullmatch(r"(\d+)([hms])", text)
    if not m:
        raise ValueError(f"bad duration {text!r}")
    unit = {"h": "hours", "m": "minutes", "s": "seconds"}[m.group(2)]
    return timedelta(**{unit: int(m.group(1))})


def parse_value(default, text: str):
    if text.lower() in ("none", "null"):
        return None
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(text)
    if isinstance(default, float):
        return float(text)
    if isinstance(default, timedelta):
        return _duration(text)
    if isinstance(default, datetime):
        return datetime.fromisoformat(text.replace("Z", "+00:00"))
    if isinstance(default, tuple):
        return tuple(float(x) for x in text.split(","))
    return text


def _typed_default(param: inspect.Parameter):
    """The default, or for a None default a stand-in of the annotated type
    (``int | None`` parses as an int), so values are parsed alike."""
    if param.default not in (None, inspect.Parameter.empty):
        return param.default
    note = str(param.annotation)
    for kind, stand_in in (("datetime", datetime(1970, 1, 1)), ("timedelta", timedelta()),
                           ("float", 0.0), ("int", 0), ("bool", False)):
        if re.search(rf"\b{kind}\b", note):
            return stand_in
    return None


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="wordmill")
    ap.add_argument("job")
    ap.add_argument("--data-dir", required=True)
    ap.add_argument("--output")
    ap.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = ap.parse_args(argv)
    mod, fn = find_job(args.job)
    sig = inspect.signature(fn)
    kwargs = {}
    for item in args.param:
        name, _, text = item.partition("=")
        if name not in sig.parameters:
            raise SystemExit(f"{args.job} has no parameter {name!r}")
        param = sig.parameters[name]
        kwargs[name] = parse_value(_typed_default(param), text)
    spark = SparkSession.builder.appName(f"wordmill-{args.job}").getOrCreate()
    if args.job in REPORTS:
        getattr(mod, REPORTS[args.job])(spark, args.data_dir, **kwargs).show(truncate=80)
    result = fn(spark, args.data_dir, **kwargs)
    result, *notes = result if isinstance(result, tuple) else (result,)
    for table in notes:  # such as lines of an input file that were set aside
        table.show(20, truncate=80)
    if isinstance(result, str):  # where the job stored something
        print(result)
    elif args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=80)


if __name__ == "__main__":
    main()
