"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of arcs. Each shard owns many of them, those that end at its virtual
nodes; a row belongs to the arc of its key's hash. A shard takes the rows of its own arcs until it is
full; the rest continue clockwise to the next shard with room. Limits are the mean load, rounded down
or up, so shard sizes differ by one row at most, and only rows of overfull shards leave their place.

Rows are counted per arc by Spark. The walk around the ring needs those counts only: its size is set
by the ring, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cantera.llm.tables import stored

ARC_BITS = 14
VIRTUAL_NODES = 100


def ring_owners(spark: SparkSession, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[int]:
    """The shard of each arc: that of the first virtual node at or after it, clockwise."""
    node = spark.range(shards * virtual_nodes).select((F.col("id") % shards).alias("shard"), F.shiftrightunsigned(
        F.xxhash64(F.lit("virtual node"), "id"), 64 - ARC_BITS).alias("arc"))
    nodes = {row.arc: row.shard for row in node.groupBy("arc").agg(F.min("shard").alias("shard")).collect()}
    owner, owners = nodes[min(nodes)], [0] * (1 << ARC_BITS)
    for arc in reversed(range(1 << ARC_BITS)):
        owner = nodes.get(arc, owner)
        owners[arc] = owner
    return owners


def bounded_loads(counts: dict[int, int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """``(arc, first, end, shard, slot)``: where the rows ``first .. end - 1`` of each arc go, and the place
    of the first of them in its shard."""
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled, placed, waiting = [0] * shards, [], []

    def put(arc: int, first: int, end: int, shard: int) -> int:
        taken = min(end - first, room[shard] - filled[shard])
        if taken:
            placed.append((arc, first, first + taken, shard, filled[shard]))
            filled[shard] += taken
        return first + taken

    left = {arc: put(arc, 0, counts[arc], owners[arc]) for arc in sorted(counts)}
    for at in [*range(len(owners))] * 2:
        while waiting and filled[owners[at]] < room[owners[at]]:
            arc, first, end = waiting.pop()
            if (first := put(arc, first, end, owners[at])) < end:
                waiting.append((arc, first, end))
        if left.get(at, counts.get(at, 0)) < counts.get(at, 0):
            waiting.append((at, left.pop(at), counts[at]))
    return placed


def assign_shards(rows: DataFrame, shards: int) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to ``rows``.

    ``doc_id`` is the key and should rarely repeat; null is a key like any other. Repeated rows get a
    slot each. Columns named ``shard`` or ``slot`` are replaced; an empty table stays empty."""
    spark = rows.sparkSession
    own = [c for c in rows.columns if c not in ("shard", "slot")]
    packed = rows.select(F.struct(*own).alias("row"), F.shiftrightunsigned(
        F.xxhash64("doc_id"), 64 - ARC_BITS).cast("int").alias("arc"))
    packed = stored(packed)
    counts = {row.arc: row["count"] for row in packed.groupBy("arc").count().collect()}
    moves = bounded_loads(counts, ring_owners(spark, shards), shards)
    moves = spark.createDataFrame(moves, "arc int, first long, end long, shard int, start long")
    ranked = packed.withColumn("rank", F.row_number().over(Window.partitionBy("arc").orderBy("row")) - 1)
    return ranked.join(F.broadcast(moves), "arc").where("rank >= first and rank < end").select(
        "row.*", "shard", (F.col("start") + F.col("rank") - F.col("first")).alias("slot"))


def shard_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents dealt to 40 shards of equal row counts."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    facts = docs.select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(facts, 40).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                           F.lit(None).cast("int").alias("grown_shard"))
