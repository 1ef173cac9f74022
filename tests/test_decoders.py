"""Decoders on hand-made odd rows.

All records and lines below are made up for the tests, including the truncated,
mistyped and pretty-printed ones.
"""

import datetime

from tidewater.operators.decode import (decode_behavior_records, decode_face_check_records, decode_key_value_lines,
                                        decode_temperature_lines, decode_traffic_records, decode_user_log_records)

T = datetime.datetime(2026, 6, 1, tzinfo=datetime.timezone.utc)
RECORDS = "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string"
LINES = "seq long, arrival_ts timestamp, line string"


def _records(spark, values):
    return spark.createDataFrame([(0, i, T, v) for i, v in enumerate(values)], RECORDS)


def _lines(spark, lines):
    return spark.createDataFrame([(i, T, v) for i, v in enumerate(lines)], LINES)


def test_behavior_binding(spark):
    values = [
        '{"userId":1,"itemId":"i","categoryId":"c","behavior":"pv","timestamp":1780000000}',
        '{\n  "userId": "2",\n  "itemId": "i",\n  "behavior": "PV",\n  "timestamp": 1780000000000\n}',
        '{"userId":3,"itemId":"i","categoryId":"c","behavior":"pv","timestamp":1,"clientIp":"10.0.0.1"}',
        '{"itemId":"i","timestamp":1}',
        '{"userId":5,"timestamp":null}',
        '{"userId":6,"timest',
        '',
        None,
        '{"userId":1.5,"timestamp":1}',
    ]
    decoded = decode_behavior_records(_records(spark, values))
    valid = {r.kafka_offset: (r.userId, r.categoryId, r.behavior, r.timestamp) for r in decoded.valid.collect()}
    assert valid == {0: (1, "c", "pv", 1780000000), 1: (2, None, "PV", 1780000000000)}
    reasons = {r.kafka_offset: r.reason for r in decoded.rejected.collect()}
    assert reasons[2] == "unknown field" and reasons[3] == "userId is missing"
    assert reasons[4] == "timestamp is missing" and reasons[5] == reasons[6] == reasons[7] == "not a JSON object"
    assert reasons[8] == "userId is not a 64-bit integer"


def test_traffic_user_log_and_face_tables(spark):
    traffic = decode_traffic_records(_records(spark, [
        '{"user_id":"7","session_id":null,"event_id":" page_load","event_time":"1780000000123","page":"/café"}',
        '{"user_id":7,"event_time":1.5}',
        '[1,2]',
    ])).valid.collect()
    assert [(r.user_id, r.session_id, r.event_id, r.event_time) for r in traffic] == [(7, None, " page_load", 1780000000123)]
    assert traffic[0].row_time.timestamp() == 1780000000.123
    logs = decode_user_log_records(_records(spark, [
        '{"uid":1,"event_id":"click","properties":{"url":"/home","ref":null,"n":5},"action_time":1}',
        '{"uid":2,"properties":"not an object","action_time":1}',
        '{"uid":3}',
    ])).valid.collect()
    assert [(r.uid, r.properties) for r in logs] == [(1, {"url": "/home", "ref": None, "n": "5"}), (3, None)]
    checks = decode_face_check_records(_records(spark, [
        '{"uid":1,"face_status":2,"ts":5,"_s":1}', '{"uid":2,"face_status":3000000000,"ts":5}']))
    assert [(r.uid, r.face_status) for r in checks.valid.collect()] == [(1, 2)]
    assert [r.reason for r in checks.rejected.collect()] == ["face_status is not a 32-bit integer"]


def test_key_value_and_temperature_lines(spark):
    kv = decode_key_value_lines(_lines(spark, [
        "alpha 5", "alpha\t\t-7  ", " alpha 3", "ALPHA 1 extra", "alpha", "alpha 99999999999999999999", "", "a b"]))
    assert [(r.key, r.value) for r in kv.valid.orderBy("seq").collect()] == [("alpha", 5), ("alpha", -7), ("ALPHA", 1)]
    temps = decode_temperature_lines(_lines(spark, [
        "Velmora,16.9,1780846084798", " velmora ,NaN,1", "Quolun Harbour, North,7.3,1", "Réston,13.5°C,1",
        "city,temperature,timestamp", "Oslo,,1", "Oslo, 2.5 ,1", "Oslo,1e1,1,extra"]))
    got = [(r.city, r.temperature, r.timestamp) for r in temps.valid.orderBy("seq").collect()]
    assert [g[0] for g in got] == ["Velmora", " velmora ", "Oslo", "Oslo"]
    assert got[1][1] != got[1][1] and got[2][1] == 2.5 and got[3][1] == 10.0


def test_refusals_of_almost_valid_values(spark):
    """Made-up values that Spark's own parsers would accept."""
    from tidewater.operators.decode import decode_order_lines, decode_temperature_lines, decode_traffic_records
    good = '{"user_id":1,"session_id":"it\'s","event_id":"e","event_time":5}'
    texts = [good, good + " trailing", good + good, "{'user_id':1}", good + "\n"]
    records = spark.createDataFrame([(0, i, t) for i, t in enumerate(texts)], "kafka_partition int, kafka_offset long, value string")
    assert sorted(r.kafka_offset for r in decode_traffic_records(records).valid.collect()) == [0, 4]
    lines = "seq long, arrival_ts timestamp, line string"
    warm = spark.createDataFrame([(1, None, "Oslo,16.9F,5"), (2, None, "Oslo,16.9d,5"), (3, None, "Oslo,16.9,5")], lines)
    assert [r.seq for r in decode_temperature_lines(warm).valid.collect()] == [3]
    order = '{"order_id":"o","customer_id":"c","product_id":"p","quantity":"3d","price":"2.5f","order_time":"2024-01-15T10:00:00"}'
    row = decode_order_lines(spark.createDataFrame([(1, None, order)], lines)).valid.first()
    assert (row.quantity, row.price) == (0, 0.0)
