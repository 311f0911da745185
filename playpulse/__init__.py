"""playpulse: mobile-game telemetry analytics on Spark.

Game events travel from a message topic into a landing table, are parsed into a
typed raw table, cleaned into a staging table and summarised into marts and
dashboard reports.  Every step is a DataFrame function, so the same code runs as
a scheduled batch job, inside a Structured Streaming ``foreachBatch`` or ad hoc.

Subpackages:

* ``functions``  - column expressions shared by the operators (trimming, epoch
  conversion, exact rounding, guarded ratios).
* ``sources``    - table schemas, readers, writers and the topic encoding.
* ``operators``  - DataFrame -> DataFrame transforms: parsing, cleaning,
  upserts, marts, retention, churn, revenue, KPI tiles and pipeline health.
* ``plans``      - incremental loads with saved cursors, and runnable jobs that
  take a folder of tables.
* ``streaming``  - Structured Streaming jobs over the message topic.
"""

__version__ = "0.1.0"
