"""Run one named query from the command line.

    python -m tidemark QUERY TABLES_DIR [--out FOLDER] [--rows N]

Shows the first rows of the result, or writes the whole result as Parquet to
``--out``.  Query names are the functions of the plan and streaming modules.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from tidemark.plans import course_insights, course_loads, courses, documents, monitoring, monitoring_history, timings
from tidemark.session import builder
from tidemark.streaming import connections as stream_connections
from tidemark.streaming import documents as stream_documents
from tidemark.streaming import late_rows
from tidemark.streaming import metrics as stream_metrics

MODULES = [
    courses, course_loads, course_insights, documents, timings, monitoring, monitoring_history,
    stream_connections, stream_documents, stream_metrics, late_rows,
]


def find_query(name: str) -> Callable | None:
    """The query function of that name: defined in a plan or streaming module, taking (spark, tables_dir)."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if not callable(fn) or name.startswith("_") or getattr(fn, "__module__", None) != module.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            return fn
    return None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description="Run one named query over a tables folder.")
    parser.add_argument("query")
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    fn = find_query(args.query)
    if fn is None:
        print(f"unknown query: {args.query}", file=sys.stderr)
        return 2
    spark = builder(f"tidemark-{args.query}").getOrCreate()
    result = fn(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
