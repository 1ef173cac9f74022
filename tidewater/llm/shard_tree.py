"""Sharding by a hierarchical weighted hash tree.

A cluster is a tree of regions, racks and shards with weights.  A document
descends it: at each level every child draws -log(u) / weight, with u a
uniform hash of the document's key and the child's name, and the smallest
draw wins.  A child thus receives its share of the weight, and changing a
weight moves rows only into or out of that subtree.  A cluster that grows by a
new region therefore moves rows only into the new region.

All steps are Spark expressions; the tree is part of the query plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewater.llm.common import number_within, read_documents

#: region name -> rack name -> shard number -> weight
Tree = dict[str, dict[str, dict[int, float]]]
#: Bytes that a stored row takes beside its text.
ROW_BYTES = 8


@dataclass(frozen=True)
class Layout:
    """How planned clusters are built: full regions of equal racks, then one region per added shard."""

    planned: int = 24
    shards_per_rack: int = 4
    racks_per_region: int = 2

    def tree(self, shards: int) -> Tree:
        """The tree of a cluster with ``shards`` shards of weight 1, numbered from 0."""
        out: Tree = {}
        for shard in range(shards):
            rack = shard // self.shards_per_rack
            region, rack_name = ((f"region-{rack // self.racks_per_region}", f"rack-{rack}") if shard < self.planned
                                 else (f"added-{shard}", f"rack-added-{shard}"))
            out.setdefault(region, {}).setdefault(rack_name, {})[shard] = 1.0
        return out


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential draw with the given rate, fixed by the key and the child's name."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def _descend(key: Column, children: list[tuple[str, float, Column]]) -> Column:
    """The value of the child with the smallest draw."""
    if len(children) == 1:
        return children[0][2]
    draws = F.array(*[F.struct(_draw(key, name, weight).alias("draw"), F.lit(i).alias("child")) for i, (name, weight, _) in enumerate(children)])
    return F.element_at(F.array(*[value for _, _, value in children]), F.array_min(draws)["child"] + 1)


def assign_shard(docs: DataFrame, tree: Tree, name: str = "shard", key: str = "doc_id") -> DataFrame:
    """Add the shard of each row; equal keys share a shard, and NULL is a key like any other.

    The three levels are decided one after the other, so a row only draws
    among the racks of its region and the shards of its rack.
    """
    total = lambda racks: sum(sum(shards.values()) for shards in racks.values())
    column = F.col(key)
    regions = [(r, total(racks), F.lit(r)) for r, racks in tree.items() if total(racks) > 0]
    out = docs.withColumn("_region", _descend(column, regions))
    rack = shard = None
    for region, racks in tree.items():
        filled = [(r, sum(shards.values()), F.lit(r)) for r, shards in racks.items() if sum(shards.values()) > 0]
        if filled:
            here = F.col("_region") == region
            rack = F.when(here, _descend(column, filled)) if rack is None else rack.when(here, _descend(column, filled))
        for rack_name, shards in racks.items():
            leaves = [(f"shard-{s}", weight, F.lit(s)) for s, weight in shards.items() if weight > 0]
            if leaves:
                there = F.col("_rack") == rack_name
                shard = F.when(there, _descend(column, leaves)) if shard is None else shard.when(there, _descend(column, leaves))
    return out.withColumn("_rack", rack).withColumn(name, shard.cast("int")).drop("_region", "_rack")


def shard_documents(docs: DataFrame, shards: int, layout: Layout = Layout()) -> DataFrame:
    """Give every row its shard, its slot in it and its shard in a cluster with one more.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text, NULL none, plus
    ``ROW_BYTES``), ``text_crc32``, ``shard``, ``slot`` (gapless from 0 in each
    shard) and ``grown_shard``.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = assign_shard(assign_shard(rows, layout.tree(shards)), layout.tree(shards + 1), "grown_shard")
    return number_within(placed, ["shard"], ["doc_id", "text_crc32", "size"], "slot")


def shard_report(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """The place of every landed document in a cluster of 24 shards."""
    return shard_documents(read_documents(spark, folder, "doc_id", "text"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
