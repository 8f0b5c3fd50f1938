"""rivulet: event-stream analytics as plain Spark DataFrame jobs.

The package turns raw event tables (partitioned topic logs, broker messages,
web access logs, job run notifications, host and service inventories) into
decoded, windowed, joined and reconciled results.  Every job is a function
over DataFrames, so the same code runs as a batch job over a table or, where
it makes sense, as a Structured Streaming query with a checkpoint.

Layout:

* ``functions``  column expressions: decoding, hashing, time bucketing, text.
* ``operators``  DataFrame -> DataFrame building blocks (windows, joins,
  ordered scans, rules, routing, sketches, clustering, keyed merges).
* ``sources``    readers and writers: tables, topic envelopes, queues, access
  logs, JSON-line files, outboxes.
* ``streaming``  restartable Structured Streaming jobs.
* ``plans``      the named jobs, one function of ``(spark, data_dir)`` each.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
