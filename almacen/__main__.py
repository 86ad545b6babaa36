"""Command line: run the warehouse jobs against a landing folder of raw extracts.

    python -m almacen full-refresh  RAW_DIR [--warehouse ROOT]
    python -m almacen incremental   RAW_DIR ARRIVALS_DIR LOAD_ID [--warehouse ROOT]
    python -m almacen report NAME   RAW_DIR [--warehouse ROOT] [--output PATH]

``report`` runs any job of ``almacen.jobs`` (tables, reports, steps, refresh) by name and
prints its first rows, or writes all of them as Parquet to ``--output``. Spark settings
(master, memory, shuffle partitions) come from ``spark-submit`` or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import sys

from almacen.jobs import incremental, refresh, reports, steps, tables
from almacen.session import build_session
from almacen.sources.readers import FORMAT_CONF
from almacen.sources.writers import WAREHOUSE_CONF

JOB_MODULES = (tables, reports, steps, refresh)


def find_job(name: str):
    """The job called ``name`` in one of the job modules."""
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="almacen", description=__doc__.splitlines()[0])
    parser.add_argument("--warehouse", help="root folder of the warehouse tables")
    parser.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json", "export"],
        help="format of the raw extracts (export: each in the sales system's own format)",
    )
    sub = parser.add_subparsers(dest="command", required=True)
    full = sub.add_parser("full-refresh", help="rebuild all sixteen tables")
    full.add_argument("raw_dir")
    full.add_argument("--strict-keys", action="store_true", help="stop on repeated dimension keys")
    inc = sub.add_parser("incremental", help="apply a load of new files")
    inc.add_argument("raw_dir")
    inc.add_argument("arrivals_dir")
    inc.add_argument("load_id")
    rep = sub.add_parser("report", help="run one job by name")
    rep.add_argument("name")
    rep.add_argument("raw_dir")
    rep.add_argument("--output", help="write the result as Parquet here instead of printing")
    args = parser.parse_args(argv)

    extra = {FORMAT_CONF: args.format, **({WAREHOUSE_CONF: args.warehouse} if args.warehouse else {})}
    spark = build_session(extra=extra)
    if args.command == "full-refresh":
        result = refresh.warehouse_full_refresh(spark, args.raw_dir, strict_keys=args.strict_keys, fmt=args.format)
    elif args.command == "incremental":
        result = incremental.refresh_after_arrivals(spark, args.raw_dir, args.arrivals_dir, args.load_id, fmt=args.format)
    else:
        result = find_job(args.name)(spark, args.raw_dir)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
            return 0
    result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
