"""Reading, merging, publishing and archiving topics: expected rows written by hand."""

import json

import builders as B
import pytest

from keyline.plans import feed, orders
from keyline.sources.tables import SCHEMAS
from keyline.streaming.records import read_decoded, start_decode

# Made-up records; one value is cut off and one is no UTF-8.
SEQ_3 = (3).to_bytes(8, "big")
RECORDS = [
    ("social.messages", 0, 5, B.at(0), SEQ_3, b'{"Update":{"from":7}}'),
    ("social.messages", 1, 5, B.at(86_399), None, None),
    ("social.messages", 1, 6, B.at(86_400), SEQ_3, b'{"Upd'),
    ("social.messages.old", 0, 1, B.at(5), SEQ_3, b'{"Update":{"from":8}}'),
    ("shop.payments", 2, 9, B.at(-1), b"o1", b'{"orderId":"o1","status":"PAID"}'),
    ("shop.payments", 2, 10, B.at(1), b"o1", b"\xff"),
]


def test_point_in_time_jobs_on_empty_tables(spark, tmp_path):
    for name in ("feed_messages", "profile_changes"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert feed.followers_as_of(spark, str(tmp_path)).count() == 0
    assert orders.merge_profile_updates(spark, str(tmp_path)).count() == 0
