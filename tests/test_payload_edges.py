"""Payloads at the edge of what a JSON object is, and epoch values at the edge of their type.  All rows are made up."""

from decimal import Decimal

from playpulse.functions.time import epoch_ms_to_ts
from playpulse.operators import messages
from playpulse.sources.schemas import LANDING_SCHEMA
from playpulse.streaming import jobs
from tests.conftest import table_folder

OBJECT = '{"event_id": "e", "revenue_usd": 123456789012.123456, "updated_at": 5}'


def parsed(spark, payloads):
    rows = [(n, 0, None, p, None) for n, p in enumerate(payloads)]
    return messages.parse_with_reason(spark.createDataFrame(rows, LANDING_SCHEMA)).orderBy("arrival_seq").collect()


def test_only_one_complete_object_is_valid(spark):
    good = [OBJECT, f"\t{OBJECT}\r\n", OBJECT.replace("123456789012.123456", '"123456789012.123456"')]
    bad = [f"{OBJECT} {OBJECT}", f"{OBJECT}, {OBJECT}", f"{OBJECT} junk }}", OBJECT[:-1], "[]", "7", "", "{"]
    rows = parsed(spark, good + bad)
    assert [r.reason for r in rows] == [None] * len(good) + ["not_json"] * len(bad)
    assert [r.revenue_usd for r in rows[: len(good)]] == [Decimal("123456789012.123456")] * len(good)


def test_least_epoch_value_is_out_of_range(spark):
    values = spark.createDataFrame([(-(2**63),), (2**63 - 1,), (0,)], "ms long").select(epoch_ms_to_ts("ms").alias("ts")).collect()
    assert [v.ts is None for v in values] == [True, True, False]


def test_streams_read_a_landing_table_of_several_files(spark, scratch):
    source = f"{table_folder('sf0.001')}/event_messages.parquet"
    spark.read.parquet(source).repartition(3).write.parquet(f"{scratch}/event_messages.parquet")
    one, several = (jobs.stream_event_counts(spark, folder) for folder in (table_folder("sf0.001"), scratch))
    assert one.count() > 0 and one.exceptAll(several).isEmpty() and several.exceptAll(one).isEmpty()
    assert jobs.land_topic_messages(spark, scratch).count() == spark.read.parquet(source).count()
