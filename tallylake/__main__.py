"""Build or bring up to date a lake from raw text extracts or landed feed tables.

    python -m tallylake --extracts <folder with transactions/ingest_date=.../*.csv ...> --lake <lake folder>
    python -m tallylake --feeds <folder with txn_feed.parquet ...> --lake <lake folder> [--until YYYY-MM-DD]
    spark-submit --conf spark.checkpoint.dir=<shared folder> --py-files tallylake.zip \\
        tallylake/__main__.py --feeds <folder> --lake <lake folder>

Runs dimensions, transactions, the curated layer and catalog registration in
order and prints the row count of every lake table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tallylake.plans.lake_build import build_lake
from tallylake.plans.layers import FeedLayers


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallylake", description=__doc__.splitlines()[0])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--extracts", help="folder holding transactions, accounts, trades (CSV) and customers (JSON Lines) by ingest_date")
    source.add_argument("--feeds", help="folder holding <feed>.parquet tables")
    parser.add_argument("--lake", required=True, help="lake root folder")
    parser.add_argument("--until", default=None, help="inclusive batch cutoff, yyyy-MM-dd")
    parser.add_argument("--database", default="tallylake", help="catalog database for the curated tables")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("tallylake-build").getOrCreate()
    feeds = FeedLayers.from_extracts(spark, args.extracts) if args.extracts else FeedLayers.from_folder(spark, args.feeds)
    counts = build_lake(
        spark, args.lake, feeds.txn_feed, feeds.account_feed, feeds.customer_feed, feeds.trade_feed,
        until=args.until, database=args.database,
    )
    for row in counts.collect():
        print(f"{row['table_name']}\t{row['rows']}")


if __name__ == "__main__":
    main()
