"""Strict loads, the check before them, and the repair of the dashboard table."""

import os

import pytest

from tidewater.operators.decode import decode_key_value_lines, decode_user_log_records
from tidewater.plans import preflight
from tidewater.sources.tables import read_table


@pytest.mark.parametrize("subset", ["sf0.001", "odd"])
def test_preflight_names_the_first_bad_record(spark, data_dir, subset):
    folder = os.path.join(data_dir, subset)
    got = {r.source: r for r in preflight.strict_load_preflight(spark, folder).collect()}
    assert set(got) == set(preflight.SOURCES)
    for source, decoder in preflight.SOURCES.items():
        decoded, row = decoder(read_table(spark, folder, source)), got[source]
        order = ["seq"] if source.endswith("_lines") else ["kafka_ts", "kafka_partition", "kafka_offset"]
        rows = sorted(decoded.tagged.select(*order, decoded.raw_column, "reason").collect(), key=lambda r: tuple(r)[:len(order)])
        bad = [i for i, r in enumerate(rows) if r.reason is not None]
        assert (row.records, row.invalid, row.delivered) == (len(rows), len(bad), bad[0] if bad else len(rows))
        first = rows[bad[0]].asDict() if bad else {}
        assert (row.seq, row.kafka_partition, row.kafka_offset, row.content) == tuple(
            first.get(c) for c in ("seq", "kafka_partition", "kafka_offset", decoded.raw_column))


def test_strict_load_fails_naming_the_record(spark):
    lines = spark.createDataFrame([(1, "a 1"), (2, "b x"), (3, "c 3")], "seq long, line string").selectExpr("seq", "now() arrival_ts", "line")
    assert decode_key_value_lines(lines.where("seq <> 2")).strict.count() == 2
    with pytest.raises(Exception, match="seq=2: value is not an integer"):
        decode_key_value_lines(lines).strict.collect()


def test_property_values_keep_their_text(spark):
    value = '{"uid":1,"properties":{"a":1.50,"b":1e3,"c":null,"d":{"x": 2.0},"e":"1.50","f":true,"g":"say \\"2.50\\", x"},"action_time":"5"}'
    records = spark.createDataFrame([(0, 1, value)], "kafka_partition int, kafka_offset long, value string")
    row = decode_user_log_records(records).valid.first()
    assert row.properties == {"a": "1.50", "b": "1e3", "c": None, "d": '{"x":2.0}', "e": "1.50", "f": "true", "g": 'say "2.50", x'}
