"""Retail point-of-sale warehouse jobs on Spark.

The package turns landed gzip CSV feeds (sales lines, product, member and
member-ID reissue files, and five snapshot dimensions) into a warehouse:
deduplicated and upserted masters, resolved member IDs, a day-partitioned UTC
sales fact, a wide denormalized sales table and an 11-day JST summary, plus the
retention, backup, retry and streaming-ingest jobs around them.

Layout:

- ``functions``: column expressions (JST/UTC time, strict text parsing).
- ``sources``: CSV feed readers and the landing-folder layout.
- ``sinks``: table writers (replace, per-delivery replace, by-day, ensure,
  freshness marker, backup).
- ``operators``: DataFrame-to-DataFrame operators (routing, validation,
  masters, member-ID links, sales, reports, run history).
- ``plans``: jobs over a folder of tables, each ``(spark, root)``.
- ``streaming``: Structured Streaming ingestion of landed uploads.
"""

__all__ = ["feeds", "tables", "workspace"]
