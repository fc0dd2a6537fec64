"""Run a matchlake job or report from the command line.

    spark-submit --py-files matchlake.zip -m matchlake serve --lake ROOT --out OUT
    python -m matchlake report league_table --lake ROOT --out OUT

Jobs write below ``--out``; reports are written there as Parquet. Folders
the jobs keep for themselves (checkpoints, models) go below the session's
``spark.checkpoint.dir``, which must name a folder the cluster shares.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from matchlake.plans import analysis, audits, ingest, jobs, modeling, serving, weekly
from matchlake.sources import versions
from matchlake.sources.lake import Lake

REPORT_MODULES = (ingest, analysis, audits, serving, modeling, weekly)


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown report {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="matchlake")
    parser.add_argument("command", choices=["ingest", "backfill", "features", "serve", "teams",
                                            "train", "weekly", "report"])
    parser.add_argument("name", nargs="?", help="report name, for the report command")
    parser.add_argument("--lake", required=True, help="lake root holding the landed tables, or the output folder of ingest")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--jdbc-url", default=None, help="database to load served tables into")
    parser.add_argument("--model", default=None, help="folder of a saved model, for the weekly command")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"matchlake-{args.command}").getOrCreate()
    if args.command == "ingest":
        jobs.run_ingest_all(Lake(spark, args.lake), args.out)
    elif args.command == "weekly":
        if not args.model:
            raise SystemExit("weekly needs --model")
        weekly.run_weekly_chain(spark, args.lake, args.out, args.model)
    elif args.command == "backfill":
        jobs.run_backfill(spark, args.lake, args.out)
    elif args.command == "features":
        jobs.build_team_match_job(spark, args.lake, args.out)
        jobs.build_training_set_job(spark, args.lake, args.out)
    elif args.command == "serve":
        serving.run_match_facts(spark, args.lake, args.out, jdbc_url=args.jdbc_url)
    elif args.command == "teams":
        serving.run_team_dimension(spark, args.lake, args.out, jdbc_url=args.jdbc_url)
    elif args.command == "train":
        versions.write_version(modeling.train_xg_model(spark, args.lake), f"{args.out}/validation")
    else:
        if not args.name:
            raise SystemExit("report needs a name")
        versions.write_version(_report(args.name)(spark, args.lake), f"{args.out}/{args.name}")


if __name__ == "__main__":
    main()
