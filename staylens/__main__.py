"""Run one job from the command line and save its result as Parquet.

    python -m staylens <job> <data_dir> <output_path> [--master local[8]]
    python -m staylens --list
"""

from __future__ import annotations

import argparse
import inspect

from staylens.plans import cleaning, discovery, insights, market, quality, studies

MODULES = (market, cleaning, insights, quality, discovery, studies)


def jobs() -> dict:
    """Every public job of the plans modules taking (spark, data_dir, ...)."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m staylens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.data_dir or not args.output:
        parser.error(f"give a job from --list, a data folder and an output path (got {args.job!r})")
    from staylens.session import build_session

    spark = build_session(app_name=f"staylens-{args.job}", master=args.master)
    registry[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
