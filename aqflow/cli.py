"""Command-line entry points: one mode per job a deployment runs.

    python -m aqflow topic    --servers host:9092 --table T --checkpoint C --quarantine Q
    python -m aqflow files    --landing L --table T --checkpoint C --quarantine Q
    python -m aqflow feeds    --servers host:9092 --landing L --table T --checkpoint C --quarantine Q
    python -m aqflow compact  --table T
    python -m aqflow unused   --table T
    python -m aqflow report   --table T --keys keys.txt
    python -m aqflow backfill --url https://host/measurements --servers host:9092 US pm25 2020-01-01T00:00:00 2020-02-01T00:00:00
    python -m aqflow dashboard --table T --day 2020-01-15 --output O --checkpoint C
    python -m aqflow migrate  --text-store S --table T
    python -m aqflow export-keys --table T --output O

Streaming modes run until stopped, with a micro-batch every five seconds.  All of
them may add to one table at the same time, also while it is read; ``feeds`` reads
the topic and the landing folder in one query.  Run ``compact`` from time to time;
``unused`` then prints the folders that can be deleted.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from aqflow.session import use_utc


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="aqflow")
    sub = p.add_subparsers(dest="mode", required=True)

    for mode, text in (("topic", "stream the topic into the keyed table"),
                       ("files", "stream the landing folder into the keyed table"),
                       ("feeds", "stream both into the keyed table with one query")):
        feed = sub.add_parser(mode, help=text)
        if mode != "files":
            feed.add_argument("--servers", required=True)
            feed.add_argument("--topic", default="AQ")
            feed.add_argument("--max-offsets", type=int, default=5_000_000,
                              help="records that one micro-batch takes from the topic")
        if mode != "topic":
            feed.add_argument("--landing", required=True)
        for name in ("--table", "--checkpoint", "--quarantine"):
            feed.add_argument(name, required=True)
        feed.add_argument("--preview", type=int, default=10 if mode == "files" else 0,
                          help="lines to print of each micro-batch")

    for mode, text in (("compact", "merge new writes into the days they touch"),
                       ("unused", "print folders that can be deleted")):
        sub.add_parser(mode, help=text).add_argument("--table", required=True)

    report = sub.add_parser("report", help="the five reports over the rows a key file names")
    report.add_argument("--table", required=True)
    report.add_argument("--keys", required=True)
    report.add_argument("--since", default="2015-01-01 00:00:01")
    report.add_argument("--country", default="US")
    report.add_argument("--city", default="Detroit")
    report.add_argument("--location", default="DET POLICE 4TH")
    report.add_argument("--output")

    backfill = sub.add_parser("backfill", help="publish fetched API pages to the topic")
    pages = backfill.add_mutually_exclusive_group(required=True)
    pages.add_argument("--url", help="address of the measurements API")
    pages.add_argument("--pages", help="Parquet table of pages fetched before")
    backfill.add_argument("--servers", required=True)
    backfill.add_argument("--topic", default="AQ")
    for name in ("country", "parameter", "date_from", "date_to"):
        backfill.add_argument(name, help="empty text means no filter")

    dash = sub.add_parser("dashboard", help="keep one day's series current; history once")
    dash.add_argument("--table", required=True)
    dash.add_argument("--day", required=True)
    dash.add_argument("--output", required=True)
    dash.add_argument("--checkpoint", required=True)
    dash.add_argument("--servers", required=True)
    dash.add_argument("--topic", default="AQ")

    migrate = sub.add_parser("migrate", help="convert the text store into the keyed table")
    migrate.add_argument("--text-store", required=True)
    migrate.add_argument("--table", required=True)

    export = sub.add_parser("export-keys", help="write every key, one per line, in order")
    export.add_argument("--table", required=True)
    export.add_argument("--output", required=True)
    return p


def _feed_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Lines of the topic, the landing folder or both, as a stream."""
    from aqflow.operators.lines import broker_lines, file_lines
    from aqflow.streaming.sources import file_stream, kafka_stream
    feeds = []
    if args.mode != "files":
        feeds.append(broker_lines(kafka_stream(spark, args.servers, args.topic, args.max_offsets)))
    if args.mode != "topic":
        feeds.append(file_lines(file_stream(spark, args.landing)))
    return feeds[0] if len(feeds) == 1 else feeds[0].unionByName(feeds[1], allowMissingColumns=True)


def run(argv: list[str], spark: SparkSession | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = use_utc(spark or SparkSession.builder.appName(f"aqflow-{args.mode}").getOrCreate())

    if args.mode in ("topic", "files", "feeds"):
        from aqflow.streaming.ingest import start_ingest
        start_ingest(_feed_lines(spark, args), args.table, args.checkpoint, args.quarantine,
                     preview=args.preview).awaitTermination()

    elif args.mode == "compact":
        from aqflow.sinks.store import compact
        compact(spark, args.table)

    elif args.mode == "unused":
        from aqflow.sinks.store import unused_folders
        for row in unused_folders(spark, args.table).toLocalIterator():
            print(row["folder"])

    elif args.mode == "report":
        from aqflow.plans.reporting import run_reports
        from aqflow.sources.store import read_store, stored_view
        result = run_reports(spark, stored_view(read_store(spark, args.table)), args.keys,
                             args.since, args.country, args.city, args.location,
                             prune_days=True)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(100, truncate=False)

    elif args.mode == "backfill":
        from aqflow.sinks.kafka import encode_messages, kafka_publish
        from aqflow.sources.api import api_backfill
        from aqflow.sources.measurements_api import fetch_pages
        filters = [args.country or "", args.parameter or "", args.date_from or "", args.date_to or ""]
        pages = fetch_pages(spark, args.url, *filters) if args.url else spark.read.parquet(args.pages)
        wire = api_backfill(pages, *filters)
        kafka_publish(encode_messages(wire, args.topic), args.servers)

    elif args.mode == "dashboard":
        from aqflow.operators.lines import broker_lines
        from aqflow.plans.reporting import dashboard_data
        from aqflow.sources.store import read_store, valued
        from aqflow.streaming.ingest import start_live_series
        from aqflow.streaming.sources import kafka_stream
        history = dashboard_data(valued(read_store(spark, args.table)), args.day)
        history.where("series = 'history'").write.mode("overwrite").parquet(
            f"{args.output}/history")
        lines = broker_lines(kafka_stream(spark, args.servers, args.topic))
        start_live_series(lines, args.day, f"{args.output}/live",
                          args.checkpoint).awaitTermination()

    elif args.mode == "migrate":
        from aqflow.plans.build import migrate_store
        migrate_store(spark, spark.read.parquet(args.text_store), args.table)

    elif args.mode == "export-keys":
        from aqflow.sinks.text import export_keys
        from aqflow.sources.store import read_store
        export_keys(read_store(spark, args.table), args.output)


def main() -> None:
    run(sys.argv[1:])


if __name__ == "__main__":
    main()
