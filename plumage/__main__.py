"""Run one job over a folder of landing tables.

    spark-submit --py-files plumage.zip -m plumage train_ensemble /data/landing --target 26
    python -m plumage train_from_files /data/checklists --models /data/models
    python -m plumage score_all_submissions /data/landing --out /data/reports/leaderboard

The result is shown, or written as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from plumage.plans import checklists, comparisons, covariates, experiments, inference, ingest, prepare, profiling, scoring, training
from plumage.session import get_session
from plumage.streaming import arriving, ingest_stream, leaderboard, weekly

MODULES = (checklists, comparisons, experiments, weekly, prepare, training, inference, scoring, profiling, ingest, covariates, ingest_stream, arriving, leaderboard)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            params = list(inspect.signature(fn).parameters)
            if params[:2] in (["spark", "tables_dir"], ["spark", "path"]):
                return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv=None):
    parser = argparse.ArgumentParser(prog="plumage", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir", help="folder of the landing tables, or of text files for jobs that read those")
    parser.add_argument("--target", type=int, help="target species position, for jobs that take one")
    parser.add_argument("--models", help="folder of the saved models, for jobs that load or save them")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to show")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = get_session(f"plumage {args.job}")
    kwargs = {}
    if args.target is not None:
        if "target" not in inspect.signature(job).parameters:
            raise SystemExit(f"{args.job} takes no target")
        kwargs["target"] = args.target
    if args.models:
        if "models_folder" not in inspect.signature(job).parameters:
            raise SystemExit(f"{args.job} takes no models folder")
        kwargs["models_folder"] = args.models
    result = job(spark, args.tables_dir, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
