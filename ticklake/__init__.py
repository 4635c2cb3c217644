"""ticklake: a Spark-native tick ingest and monitoring engine.

Raw keyed JSON tick messages are decoded against a fixed multi-version schema, checked
against the event contract, routed to a dead letter set or deduplicated and enriched into
silver, tracked for schema drift, and summarised into market and health queries. Every
operator is a DataFrame transformation, usable in batch backfills and in the streaming
consumer alike.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
