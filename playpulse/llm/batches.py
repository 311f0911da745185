"""How much text Spark hands to a Python process at once, and how it meets a list of ids."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Ids that are sent to every executor, about 100 MB there; more are joined by a shuffle.
SENT_IDS = 4_000_000


def small_batches(spark: SparkSession, rows: int = 500, size: int = 4 << 20) -> None:
    """Lower the session's batches to ``rows`` and about ``size`` bytes.

    Spark's default of 10,000 rows suits numbers, not whole texts, of which a
    few can be very long.
    """
    for setting, wanted in ((_ROWS, rows), (_BYTES, size)):
        current = int(re.match(r"-?\d+", spark.conf.get(setting))[0])
        if current <= 0 or current > wanted:
            spark.conf.set(setting, str(wanted))


def stored_ids(ids: DataFrame, folder: str) -> DataFrame:
    """Store one column of numeric ids in ``folder``, a new one, ready to be joined with a table of texts.

    Up to ``SENT_IDS`` of them are sent to the texts, which then need no shuffle.
    """
    ids.write.parquet(folder)
    stored = ids.sparkSession.read.parquet(folder)
    return F.broadcast(stored) if stored.count() <= SENT_IDS else stored
