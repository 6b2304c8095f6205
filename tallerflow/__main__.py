"""Command line: ``python -m tallerflow <command> --data DIR --out DIR``.

Commands: ``pipeline`` (base, events, features, fleet report), ``ingest``
(typed orders and quarantine from the dump lines), ``merge`` (apply the dump
lines to the versioned order state in ``--out``), ``models`` (horizon sweep
with metrics, summary CSV and saved models).  The salt for pseudonymised
exports is read from the environment variable TALLERFLOW_SALT, never from the
command line, so it does not end up in shell histories or job logs.
"""

from __future__ import annotations

import argparse
import json
import os

from tallerflow.session import get_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallerflow")
    parser.add_argument("command", choices=["pipeline", "ingest", "merge", "models"])
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)

    spark = get_session(master=args.master)
    from tallerflow.plans import ingest, jobs, models
    if args.command == "pipeline":
        jobs.run_pipeline(spark, args.data, args.out, salt=os.environ.get("TALLERFLOW_SALT"))
    elif args.command == "ingest":
        print(json.dumps(ingest.run_ingest(spark, args.data, args.out)))
    elif args.command == "merge":
        print(jobs.run_upsert(spark, args.data, args.out))
    else:
        models.train_horizon_models(spark, args.data, out_dir=args.out).collect()


if __name__ == "__main__":
    main()
