"""meterwise: a usage-billing warehouse built on Spark DataFrames.

Raw usage records are checked against subscriber, plan, service and city
dimensions, bad rows are quarantined with a reason, the rest are priced in
exact decimals into month-partitioned facts, a daily summary is kept current by
date range, and reports, data-quality checks and a run ledger sit alongside.

Subpackages:

* ``sources``   - typed readers for the raw tables, staging, the synthetic feed.
* ``functions`` - column expressions (time keys, pricing, exact rounding, ids).
* ``operators`` - DataFrame -> DataFrame building blocks (lookups, summary,
  reports, checks, profiles, ledger views, analytics).
* ``plans``     - jobs that read and write the warehouse (batch load, summary
  refresh, backfill, end-to-end build) plus one entry function per query.
* ``streaming`` - Structured Streaming versions of the load and its monitors.
"""

__all__ = ["config", "schemas"]
