"""Command line: run one report or job over a data folder.

    python -m tripscope ntrips_total /data/deployment --show 20
    python -m tripscope daily_refresh /data/deployment --checkpoint-dir hdfs:///shared/tripscope
    python -m tripscope ntrips_total /data/deployment --loaded-trips
    python -m tripscope refresh_changed_months /data/deployment --set since=1733011200
    python -m tripscope ts_all_modes /data/deployment --out /data/reports/ts_all_modes --format csv
"""

from __future__ import annotations

import argparse
import json
import sys

from tripscope.plans import (activity, changes, dashboard, erasure, jobs, maintenance, modes, participation, shares, surveys,
                             timeseries, travellers, views)
from tripscope.plans.context import Inputs
from tripscope.sources import loaders
from tripscope.streaming import reports as streaming


def _catalog() -> dict:
    out = {}
    for mod in (shares, timeseries, views, participation, surveys, maintenance, jobs, loaders, streaming, activity, changes,
                dashboard, modes, travellers, erasure):
        for name in dir(mod):
            fn = getattr(mod, name)
            code = getattr(fn, "__code__", None)
            if (not name.startswith("_") and callable(fn) and getattr(fn, "__module__", "") == mod.__name__
                    and code is not None and code.co_varnames[:2] == ("spark", "data_dir")):
                out[name] = fn
    return out


def _setting(text: str) -> tuple[str, object]:
    """A name and its value: a number, true, false or null if it reads as one, else text."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(argv: list[str] | None = None) -> int:
    catalog = _catalog()
    p = argparse.ArgumentParser(prog="tripscope", description="Run a travel-diary report or job.")
    p.add_argument("report", choices=sorted(catalog))
    p.add_argument("data_dir", help="folder of the input Parquet tables")
    p.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    p.add_argument("--checkpoint-dir", default=None, help="shared folder, when the session has none")
    p.add_argument("--out", default=None, help="write the result to this new folder instead of showing it")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    p.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                   help="a keyword argument of the report, such as studied_mode=bike or since=1733011200")
    p.add_argument("--loaded-trips", action="store_true",
                   help="read the trips that load_trips wrote last, so repeated rows need not be dropped again")
    p.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = p.parse_args(argv)

    from tripscope.session import build_session
    spark = build_session(args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    settings = dict(map(_setting, args.set))
    if args.loaded_trips:
        settings["inputs"] = Inputs(spark, args.data_dir, loaded_trips=True)
    df = catalog[args.report](spark, args.data_dir, **settings)
    if args.out:
        writer = df.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
