"""feedlake: official-statistics feeds and task logs as Spark DataFrame jobs.

The package turns fetched JSON feed responses into monthly raw snapshots, curates
them into typed, keyed tables, gates every load on completeness and key rules,
and reports on population, first-marriage age and the gender income gap.  A
second half parses, routes, indexes and summarises task logs in batch or with
Structured Streaming.

Layout:

* ``functions`` - ``Column -> Column`` building blocks (casts, recodes, keys, JSON).
* ``sources``   - readers and writers (tables, raw zone, CSV snapshots, listings,
  keyed warehouse tables, HTTP fetch).
* ``operators`` - ``DataFrame -> DataFrame`` operators (curation, gates, merges,
  reports, log parsing and routing).
* ``plans``     - multi-step jobs that write and check data (transform, replayed
  loads, the monthly refresh).
* ``streaming`` - Structured Streaming jobs over the log envelope stream.
* ``jobs``      - one function per named job, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
