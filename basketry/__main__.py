"""Command line for spark-submit: ``python -m basketry <job> [options]``.

Jobs:
  classify   --input REVIEWS_CSV --output CLASSIFIED [--keyword good]
  behavior   --reviews CLASSIFIED --purchases PURCHASES_CSV --date RUN_TS --output OUT
             [--money decimal|double]
  load       --purchases ARCHIVES --url JDBC_URL [--table user_purchase]
  export     --url JDBC_URL --output PURCHASES_CSV [--table user_purchase]
  land       --reviews ARCHIVES --output REVIEWS_CSV
  pipeline   --purchases ARCHIVES --reviews ARCHIVES --work FOLDER --date RUN_TS
             [--url JDBC_URL] [--keyword good]
"""

from __future__ import annotations

import argparse

from basketry.functions.text import DEFAULT_KEYWORD


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="basketry")
    sub = parser.add_subparsers(dest="job", required=True)
    c = sub.add_parser("classify")
    c.add_argument("--input", required=True)
    c.add_argument("--output", required=True)
    c.add_argument("--keyword", default=DEFAULT_KEYWORD)
    b = sub.add_parser("behavior")
    b.add_argument("--reviews", required=True)
    b.add_argument("--purchases", required=True)
    b.add_argument("--date", default=None)
    b.add_argument("--output", required=True)
    b.add_argument("--money", default="decimal", choices=["decimal", "double"])
    for job, options in (("load", ("--purchases", "--url")), ("export", ("--url", "--output")), ("land", ("--reviews", "--output"))):
        step = sub.add_parser(job)
        for option in options:
            step.add_argument(option, required=True)
        if "--url" in options:
            step.add_argument("--table", default="user_purchase")
    p = sub.add_parser("pipeline")
    p.add_argument("--purchases", required=True)
    p.add_argument("--reviews", required=True)
    p.add_argument("--work", required=True)
    p.add_argument("--date", default=None)
    p.add_argument("--url", default=None)
    p.add_argument("--keyword", default=DEFAULT_KEYWORD)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from basketry.plans import jobs

    spark = SparkSession.builder.appName(f"basketry-{args.job}").getOrCreate()
    if args.job == "classify":
        jobs.classify_reviews_job(spark, args.input, args.output, args.keyword)
    elif args.job == "behavior":
        jobs.customer_behavior_job(spark, args.reviews, args.purchases, args.date, args.output,
                                   args.money)
    elif args.job == "load":
        jobs.ingest_purchases(spark, args.purchases, args.url, args.table)
    elif args.job == "export":
        jobs.export_table_csv(spark, args.url, args.table, args.output)
    elif args.job == "land":
        jobs.land_reviews(spark, args.reviews, args.output)
    else:
        jobs.run_pipeline(spark, args.purchases, args.reviews, args.work, args.date,
                          args.keyword, args.url)


if __name__ == "__main__":
    main()
