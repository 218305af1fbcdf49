"""Run one named query over a folder of stored tables.

    python -m keyfold word_count /data/feeds --show 20
    python -m keyfold stream_running_mean /data/feeds --out /data/out/running_mean

Queries are the public functions of ``keyfold.plans.batch``, ``.streams``,
``.topics`` and ``.compare`` that take (spark, data_dir).
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from keyfold.plans import batch, compare, streams, topics

MODULES = (batch, streams, topics, compare)


def query_names() -> list[str]:
    names = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                names.append(name)
    return sorted(names)


def find(name: str) -> Callable:
    if name not in query_names():
        raise SystemExit(f"unknown query {name!r}; known: {', '.join(query_names())}")
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m keyfold", description=__doc__.split("\n")[0])
    parser.add_argument("query", nargs="?", help="query name; omit to list them")
    parser.add_argument("data_dir", nargs="?", help="folder holding the stored tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing")
    args = parser.parse_args(argv)
    if not args.query:
        print("\n".join(query_names()))
        return
    if not args.data_dir:
        parser.error("data_dir is required")
    spark = SparkSession.builder.appName(f"keyfold-{args.query}").getOrCreate()
    result = find(args.query)(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
