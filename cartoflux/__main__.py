"""Run one job from the command line, e.g. under ``spark-submit``.

    python -m cartoflux region_density hdfs:///data/tables --out hdfs:///data/out/density
    python -m cartoflux --list

The job reads its tables from ``<root>/<name>.parquet``
(``--format orc``: ``<root>/<name>.orc``).  With ``--out`` the
result is written there as Parquet (an existing folder is an error);
``--show`` prints the first rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from cartoflux.plans import atlas, density, digits, facilities, history, streams, synthetic, tuning

MODULES = (facilities, density, atlas, history, synthetic, tuning, digits, streams)


def jobs() -> dict[str, object]:
    """Every public ``(spark, root)`` job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [prm.name for prm in params[:2]]
            optional = all(prm.default is not inspect.Parameter.empty for prm in params[2:])
            returns_frame = inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
            if names == ["spark", "root"] and optional and returns_frame:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cartoflux", description="Run one cartoflux job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("root", nargs="?", help="folder holding the tables as <name>.<format>")
    parser.add_argument("--format", default="parquet", help="file format of the input tables, e.g. orc")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print the first N result rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name:38s} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.root:
        parser.error("a job name and a table folder are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    from cartoflux.session import build_session
    from cartoflux.sources.tables import FORMAT_KEY

    spark = build_session(f"cartoflux-{args.job}")
    spark.conf.set(FORMAT_KEY, args.format)
    result = registry[args.job](spark, args.root)
    if args.show:
        result.show(args.show, truncate=False)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
