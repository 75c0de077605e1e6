"""Jobs that change stored tables, and streams whose survivor is fixed by delivery order.

All payments are made up for these tests or read from the test data folder.
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta
from pyspark.sql import functions as F

from cardwatch.operators.clean import silver_from_messages
from cardwatch.operators.detect import detect
from cardwatch.operators.ingest import parse_messages
from cardwatch.plans.inputs import MESSAGES, load
from cardwatch.plans.pipeline import MessageSource, run_streams
from cardwatch.schema import BRONZE_COLUMNS
from cardwatch.sources.tables import Layout, read_table
from tests.helpers import same_rows

START = datetime(2026, 3, 1, 12, 0)
MESSAGE = "sequence_number long, partition_id int, enqueued_time timestamp, body binary"


def _messages(spark, rows):
    """(id, minute of event, minute of arrival, amount) as captured messages."""
    def body(name, minute, amount):
        at = (START + timedelta(minutes=minute)).isoformat() + "Z"
        return json.dumps({"transactionId": name, "userId": "u", "amount": amount, "currency": "chf", "timestamp": at})

    return spark.createDataFrame(
        [(i, 0, START + timedelta(minutes=came), bytearray(body(name, minute, amount), "utf-8"))
         for i, (name, minute, came, amount) in enumerate(rows)], MESSAGE,
    )


def test_silver_stream_keeps_the_earliest_delivery_from_shuffled_files(spark, sf001, scratch):
    landing = os.path.join(scratch, "messages")
    load(spark, sf001, MESSAGES).repartition(6, F.xxhash64("sequence_number")).write.parquet(landing)
    layout = run_streams(spark, MessageSource("parquet", landing), Layout(os.path.join(scratch, "run")))
    want = silver_from_messages(parse_messages(load(spark, sf001, MESSAGES), keep=("sequence_number",)))
    assert same_rows(read_table(spark, layout.silver).select(*BRONZE_COLUMNS), want)
    assert spark.conf.get("spark.sql.streaming.unsupportedOperationCheck", "true") == "true"
