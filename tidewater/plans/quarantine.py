"""Rows each decoding job refuses, with their key, raw text and reason.

Valid rows (the ``decode_*`` jobs) plus these rows always equal the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import decode
from tidewater.sources.tables import read_table


def rejected_sensor_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor lines refused by the ``id,ts,vc`` decoder: seq, raw line and reason."""
    return decode.decode_sensor_lines(read_table(spark, folder, "sensor_lines")).rejected


def rejected_temperature_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature lines refused by the ``city,temperature,timestamp`` decoder: seq, raw line and reason."""
    return decode.decode_temperature_lines(read_table(spark, folder, "temperature_lines")).rejected


def rejected_key_value_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Key-value lines refused by the ``key value`` decoder: seq, raw line and reason."""
    return decode.decode_key_value_lines(read_table(spark, folder, "kv_lines")).rejected


def rejected_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines refused by the order decoder (broken JSON, absent field, bad order time): seq, raw line and reason."""
    return decode.decode_order_lines(read_table(spark, folder, "order_lines")).rejected


def rejected_behavior_records(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour records refused by the binder (unknown field, missing or non-integer user or time): Kafka key, raw value and reason."""
    return decode.decode_behavior_records(read_table(spark, folder, "behavior_records")).rejected


def rejected_traffic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic records whose value is not one JSON object or holds a non-integer number: Kafka key, raw value and reason."""
    return decode.decode_traffic_records(read_table(spark, folder, "traffic_records")).rejected


def rejected_user_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """User-log records whose value does not parse: Kafka key, raw value and reason."""
    return decode.decode_user_log_records(read_table(spark, folder, "user_logs")).rejected


def rejected_face_check_records(spark: SparkSession, folder: str) -> DataFrame:
    """Face-check records whose value does not parse: Kafka key, raw value and reason."""
    return decode.decode_face_check_records(read_table(spark, folder, "face_checks")).rejected
