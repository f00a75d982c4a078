"""Run a refresh job: ``python -m layercake cart|survey --data DIR [options]``.

Submit with spark-submit on a cluster; the session's own settings (master,
warehouse folder, checkpoint folder) apply. Prints the manifest of tables
written and their row counts.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from layercake.plans.carts import CartSalesJob
from layercake.plans.survey import SurveyJob
from layercake.sources.feeds import read_carts, read_survey, read_users
from layercake.sources.layers import LayerStore


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="layercake", description=__doc__)
    parser.add_argument("job", choices=["cart", "survey"])
    parser.add_argument("--data", required=True, help="folder holding the landing tables")
    parser.add_argument("--stage", action="append", help="stage to run (repeatable); default all")
    parser.add_argument("--run-id", help="resume this run; committed tables are kept")
    parser.add_argument("--root", help="folder for layer tables; default the session warehouse")
    parser.add_argument("--literal-currency", action="store_true",
                        help="survey: put the currency question text in other_currency")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"layercake-{args.job}").getOrCreate()
    store = LayerStore(spark, root=args.root)
    if args.job == "cart":
        job = CartSalesJob(store, read_users(spark, args.data), read_carts(spark, args.data), run_id=args.run_id)
    else:
        job = SurveyJob(store, read_survey(spark, args.data), run_id=args.run_id,
                        other_currency_literal=args.literal_currency)
    manifest = job.run(args.stage)
    print(f"run_id={job.run_id}")
    manifest.show(truncate=False)


if __name__ == "__main__":
    main()
