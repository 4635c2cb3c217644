"""Command-line entry point of the streaming consumer, for ``spark-submit``.

    spark-submit --py-files ticklake.zip ticklake/app.py --root s3a://bucket/ticks --landing s3a://bucket/landing
    spark-submit --py-files ticklake.zip ticklake/app.py --root s3a://bucket/ticks \
        --bootstrap broker:9092 --topic md.ticks.raw
    python -m ticklake.app --root /data/ticks --landing /data/landing --available-now

The consumer writes bronze, silver and dead letters under ``--root`` and checkpoints
there. With ``--available-now`` it processes what has landed and stops; otherwise it runs
with a processing-time trigger until stopped. ``--track-drift`` also logs schema drift and
registers schema versions per micro-batch, starting from ``--registry`` (a landing folder
holding ``schema_versions.parquet``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ticklake.streaming import consumer, state
from ticklake.streaming.consumer import LayerPaths


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="ticklake", description=__doc__.splitlines()[0])
    p.add_argument("--root", required=True, help="folder of the layer tables and the checkpoint")
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--landing", help="folder where message files land")
    src.add_argument("--bootstrap", help="broker bootstrap servers")
    p.add_argument("--topic", default="md.ticks.raw")
    p.add_argument("--glob", default="*.parquet", help="file name pattern of landing files")
    p.add_argument("--trigger-seconds", type=int, default=10)
    p.add_argument("--available-now", action="store_true")
    p.add_argument("--max-per-trigger", type=int, default=None,
                   help="files (landing) or offsets (topic) per micro-batch")
    p.add_argument("--track-drift", action="store_true")
    p.add_argument("--registry", help="landing folder with schema_versions.parquet to start drift from")
    p.add_argument("--new-fields", action="store_true", help="give bronze a column for every new payload field")
    p.add_argument("--last-price", action="store_true", help="also maintain the latest price per symbol")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("ticklake-consumer").getOrCreate()
    paths = LayerPaths(args.root.rstrip("/"))
    if args.landing:
        messages = consumer.read_message_files(spark, args.landing, glob=args.glob,
                                               max_files_per_trigger=args.max_per_trigger, recursive=True)
    else:
        messages = consumer.read_topic(spark, args.bootstrap, args.topic,
                                       max_offsets_per_trigger=args.max_per_trigger)
    on_messages, on_silver = [], []
    if args.track_drift:
        drift = state.RegistryDrift(f"{paths.root}/schema_versions", f"{paths.root}/evolution_log")
        if args.registry:
            from ticklake.plans.streams import seed_versions
            from ticklake.sinks.tables import table_exists
            if not table_exists(spark, drift.versions_path):
                seed_versions(spark, args.registry, drift.versions_path)
        on_messages.append(drift)
    if args.last_price:
        on_silver.append(state.LastPriceMerger(f"{paths.root}/last_price", paths))
    query = consumer.start_ingest(messages, paths, trigger_seconds=args.trigger_seconds,
                                  available_now=args.available_now, query_name="ticklake-consumer",
                                  on_messages=on_messages, on_silver=on_silver, new_fields=args.new_fields)
    query.awaitTermination()


if __name__ == "__main__":
    main()
