"""Subscription analytics warehouse on Spark.

Raw operational tables of a subscription business (bank accounts, cards,
payment tokens, subscriptions, charges and user profiles) are typed into
staging tables, modelled as a star schema, reported as per-plan finance marts
and audited with declarative data checks. Every step is a DataFrame function
built from Spark's own expressions, so Catalyst plans it and the work spreads
over the cluster.

Layout:

* ``schemas``      raw table schemas and accepted-value lists
* ``sources``      raw readers, table writers, JDBC replication
* ``functions``    column expressions (casts, keys, calendar, money)
* ``operators``    reusable DataFrame operators (top-1 per key, salted join, ...)
* ``plans``        the warehouse models, checks, reports and batch jobs
* ``streaming``    Structured Streaming ingest and running aggregates
* ``jobs``         one entry point per job, taking (spark, raw_location)
"""

__all__ = ["schemas", "session"]
