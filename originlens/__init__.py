"""Credit-origination analytics on Spark.

The library turns the origination source tables (proposals, their status,
review phase, refusal reason, channel, applicant profile and decision-engine
score) into a classified staging table and a daily count table, keeps both up
to date through idempotent period reloads, and computes the dashboard metrics
(funnels, approval rates, refusal rankings, profile breakdowns, credit-limit
exposure) as plain DataFrame transformations.

Sub-packages:

* ``sources``   -- declared schemas, Parquet/JDBC readers, source validation
* ``functions`` -- Column-to-Column classification rules and date helpers
* ``operators`` -- DataFrame-to-DataFrame building blocks (extract, counts,
  metrics, change feed, run ledger)
* ``plans``     -- stored tables, period loads and the runnable jobs
* ``streaming`` -- the change-feed triggered refresh
"""

__version__ = "0.1.0"
