"""occulake: capacity and occupancy analytics on Spark.

Raw, untyped readings of free spaces per location become a validated bronze
table, conformed silver entities and facts, and gold reports, dashboards and
feature sets. Every job is plain DataFrame code over explicit schemas, driven
by rule tables and an explicit "as of" time so results are repeatable.

Layout:
    functions/  column expressions: parsing, exact rounding, rule ladders
    sources/    table readers with explicit schemas, format readers, sinks
    operators/  reusable operators: latest-per-key, dense ids, keyed upsert,
                snapshot diff, check fusion
    plans/      the named jobs (bronze, silver, gold, legacy, delta, quality,
                retention, logs, snapshots, reports)
    streaming/  Structured Streaming versions of ingest, windows, state
"""

__version__ = "0.1.0"
