"""orderflux: ingest and query e-commerce order events with Spark.

The package turns tables into JSON order messages and back, decodes topic
envelopes leniently, validates them against the order contract, stores each
order id once in a keyed table (Parquet or JDBC) with checkpointed streaming
recovery, and answers the reporting queries a data team runs on the topic, the
keyed table and the producer's log.

Everything is a DataFrame-to-DataFrame function built from Spark's own
expressions, so the same code serves batch jobs and Structured Streaming.
Importing the package never starts a Spark session.
"""

__all__ = ["schema"]
