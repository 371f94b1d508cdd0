"""casebook: Spark jobs for customer and commerce analytics.

The library turns raw, messy commerce tables (clickstream events, pizza
delivery orders, subscription change logs, bank node allocations and
transactions, weekly store sales, restaurant loyalty sales, retail baskets
and interest metrics) into cleaned tables and answers to recurring
business questions. Every job is a lazy DataFrame plan built from
built-in Spark expressions, so Catalyst can push filters into the Parquet
scans and the work spreads over the cluster.

Layout:

- ``sources``: declared schemas, table readers and the writer used by jobs
  that store a result.
- ``functions``: column expressions shared by jobs (missing-value cleanup,
  list parsing, unit stripping, truncating means, exact percentage
  rounding, date parsing).
- ``operators``: table operators shared by jobs (size-checked broadcast,
  top-k, best rows with ties, as-of date match, interval attribution,
  exact percentiles).
- ``plans``: one module per business domain with the jobs themselves.
- ``streaming``: Structured Streaming jobs over the clickstream.
"""

__version__ = "0.1.0"
