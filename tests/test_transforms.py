"""Row transforms, table views and small golden cases."""

from pyspark.sql import functions as F

from tidewater.operators.transforms import (filter_min_length, filter_prefix, filter_project, map_arithmetic,
                                            map_upper, partition_by_key, stream_table_view)
from tidewater.sources.inline import from_rows, generated


def test_maps_and_filters(spark):
    nums = from_rows(spark, [(i,) for i in range(1, 6)], "x long")
    assert [r.x for r in map_arithmetic(nums, "x").orderBy("seq").collect()] == [2, 4, 6, 8, 10]
    words = from_rows(spark, [(w,) for w in ["hull", "mast", "harbour", "keel", "Helm", "straße"]], "w string")
    assert [r.w for r in filter_prefix(words, "w", "h").orderBy("seq").collect()] == ["hull", "harbour"]
    assert map_upper(words, "w").where(F.col("seq") == 6).first().w == "STRASSE"
    data = from_rows(spark, [(w,) for w in ["Waves", "on", "a", "calm", "shore.", "turn"]], "w string")
    assert [r.w for r in filter_min_length(data, "w", 5).orderBy("seq").collect()] == ["Waves", "shore."]


def test_filter_project_and_views(spark):
    rows = [("north", 9, 40), ("south", 1, 6), ("north", 2, 5), ("west", 7, 11)]
    df = from_rows(spark, rows, "id string, ts long, vc int")
    assert [tuple(r) for r in filter_project(df, F.col("ts") > 2, ["id", "ts", "vc"]).collect()] == [("north", 9, 40), ("west", 7, 11)]
    view = stream_table_view(spark, df.select("id", "ts", "vc"), "sensor_view", ["sid", "t", "level"])
    sums = spark.sql("SELECT sid, sum(level) AS total FROM sensor_view GROUP BY sid").collect()
    assert sorted((r.sid, r.total) for r in sums) == [("north", 45), ("south", 6), ("west", 11)]
    assert partition_by_key(df, "id", partitions=3).rdd.getNumPartitions() == 3
    from pyspark.sql.types import LongType, StringType, StructField, StructType
    typed = stream_table_view(spark, df.select("id", "vc"), "typed_view", schema=StructType(
        [StructField("vc", LongType()), StructField("id", StringType())]))
    assert [f.dataType for f in typed.schema.fields] == [LongType(), StringType()]


def test_generator_is_repeatable(spark):
    a = generated(spark, 1000, partitions=4).collect()
    b = generated(spark, 1000, partitions=7).orderBy("ts").collect()
    assert sorted(a, key=lambda r: r.ts) == b
    assert all(1 <= r.id <= 10 and 1 <= r.vc <= 100 for r in a)
    assert [r.ts for r in b] == list(range(1, 1001))
