"""The landing-page report against a plain scan of all records."""

import json
import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from tidewater.operators.decode import TRAFFIC_FIELDS, decode_json_records
from tidewater.sources.tables import read_table
from tidewater.streaming.visits import landing_page_report


def plain(spark, folder):
    valid = decode_json_records(read_table(spark, folder, "traffic_records"), [*TRAFFIC_FIELDS, ("page", "string")], "event_time", "row_time", ("kafka_ts", "value")).valid
    seen, users = set(), {}
    for r in valid.where("user_id is not null and event_time is not null").orderBy("kafka_ts", "kafka_partition", "kafka_offset").collect():
        if r.value not in seen:
            seen.add(r.value)
            users.setdefault(r.user_id, []).append(r)
    visits, bounces, carted = Counter(), Counter(), Counter()
    for own in users.values():
        own.sort(key=lambda r: r.event_time)
        cuts = [0, *[i for i in range(1, len(own)) if own[i].event_time - own[i - 1].event_time > 1_800_000], len(own)]
        for visit in (own[a:b] for a, b in zip(cuts, cuts[1:])):
            loads = [r for r in visit if r.event_id == "page_load"]
            if loads:
                visits[loads[0].page] += 1
                bounces[loads[0].page] += len(loads) == 1
                carted[loads[0].page] += any(r.event_id == "add_to_cart" for r in visit)
    return sorted(((page, n, bounces[page], carted[page]) for page, n in visits.items()), key=str)


@pytest.mark.parametrize("size,deliveries,stop_after", [("sf0.01", None, None), ("sf0.001", 9, 1), ("odd", 3, 2)])
def test_report_matches_a_plain_scan(spark, data_dir, size, deliveries, stop_after):
    folder = os.path.join(data_dir, size)
    expected = plain(spark, folder)
    assert expected and sorted(map(tuple, landing_page_report(spark, folder, deliveries, stop_after).collect()), key=str) == expected


def test_a_late_record_joins_two_visits(spark, tmp_path):
    """Made-up records: the last to arrive lies between two visits; others repeat or lack their page."""
    minute, sent = 60_000, [(1, "page_load", 0, "/a"), (1, "page_load", 50, "/b"), (1, "add_to_cart", 51, None), (2, "page_load", 7, None), (2, "page_load", 7, None),
                            (3, "click", 1, "/a"), (4, "page_load", 5, "/z"), (4, "page_load", 5, "/a"), (1, "click", 25, "/c")]
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = [(0, i, start + timedelta(minutes=i), json.dumps({"user_id": u, "session_id": "s", "event_id": e, "event_time": t * minute} | ({"page": p} if p else {})))
            for i, (u, e, t, p) in enumerate(sent)]
    schema = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "traffic_records").schema
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "traffic_records.parquet"))
    found = sorted(map(tuple, landing_page_report(spark, str(tmp_path), deliveries=5).collect()), key=str)
    assert found == plain(spark, str(tmp_path)) == sorted([("/a", 1, 0, 1), (None, 1, 1, 0), ("/z", 1, 0, 0)], key=str)
