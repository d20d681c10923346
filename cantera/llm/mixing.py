"""Mixing sources to target weights, by drawing fixed-length blocks of words.

The words of each source, laid end to end, are cut into blocks of equal length. Each source gets as many
slots as its target asks for, and a multinomial draw deals them to the output shards. A slot's number
within its source leads through a pseudorandom permutation of the source's blocks, so that each block
is used once before any is used again. Blocks and documents are then joined by block number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cantera.llm.hashing import mix
from cantera.llm.tables import stored, text_of, unused_names

BLOCK_WORDS = 64
SHARD_SLOTS = 16_384
RANGES_PER_TASK = 32
MOST_TASKS = 2000
WEIGHTS = (3, 1, 2)
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, share: float, most_repeats: float, weights: tuple[int, ...]) -> DataFrame:
    """``(source, source_size, target)``: ``share`` of all words, divided by weight; what a source
    can't give within ``most_repeats`` times its size goes to the others by their weights.

    Sources are filled in the order in which they reach their limit, so running sums give the level
    at which nobody is above it. There is one row per source here, so the windows stay small."""
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    picked = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limits = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", picked).withColumn(
        "limit", F.col("source_size") * most_repeats)
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) \
        / F.sum("weight").over(after)
    levels = limits.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= F.col("limit"))
    # Past the first source that isn't full the levels fall, so the highest of them is the common one.
    shared = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return levels.withColumn("shared", shared).select("source", "source_size", F.when(
        F.col("full"), F.col("limit")).otherwise(F.col("shared") * F.col("weight")).alias("target"))


def _permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of ``0 .. size - 1``: four Feistel rounds on the next power of
    four, repeated for values that fall outside."""
    half = max(1, math.ceil(math.log2(max(size, 2)) / 2))
    low = np.uint64((1 << half) - 1)
    out = index.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        left, right = out[todo] >> np.uint64(half), out[todo] & low
        for step in range(4):
            left, right = right, left ^ (mix(right + np.uint64((key * 4 + step + 1) * 0x9E3779B9)) & low)
        out[todo] = left << np.uint64(half) | right
        todo = out >= size
    return out.astype(np.int64)


def _slots(sources: list, seed: int) -> np.ndarray:
    """How many slots each source gets in all: its target to the nearest slot. Where that would leave the
    mix too short, further sources are rounded up, those with the largest remainders first."""
    wanted = np.round([s.target * s.blocks / s.source_size if s.source_size else 0.0 for s in sources], 6)
    slots = np.floor(wanted).astype(np.int64)
    rest = wanted - slots
    more = max(math.ceil(round(rest.sum(), 6)), np.count_nonzero(rest >= 0.5))
    slots[np.lexsort((np.random.default_rng(seed).random(len(rest)), -rest))[:more]] += 1
    return slots


def _draws(spark: SparkSession, sources: list, seed: int) -> DataFrame:
    """``(shard, source_no, slots)``: how many slots each source gets in each output shard."""
    slots = _slots(sources, seed)
    total = int(slots.sum())
    shards = min(1 + total // SHARD_SLOTS, max(1, math.isqrt(total)))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for number in frame["id"]:
                dealt = np.random.default_rng([seed, number]).multinomial(slots[number], np.full(shards, 1 / shards))
                used = np.flatnonzero(dealt)
                yield pd.DataFrame({"shard": used, "source_no": number, "slots": dealt[used]})

    return spark.range(len(sources)).mapInPandas(run, "shard long, source_no int, slots long")


def draw_blocks(spark: SparkSession, sources: list, most_repeats: float, seed: int) -> DataFrame:
    """``(source_no, block, turn)``: every use of a block; ``turn`` counts the uses from 0."""
    blocks = [s.blocks for s in sources]
    before = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    ranges = stored(_draws(spark, sources, seed)).withColumn("first", F.coalesce(F.sum("slots").over(before), F.lit(0)))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for number, first, slots in zip(frame["source_no"], frame["first"], frame["slots"]):
                # Slots beyond the allowed repeats of a source stay empty.
                slot = np.arange(first, min(first + slots, int(most_repeats * blocks[number])))
                yield pd.DataFrame({"source_no": number, "block": _permuted(slot % blocks[number], blocks[number], number + seed),
                                    "turn": slot // blocks[number]})

    spread = ranges.select("source_no", "first", "slots").repartition(min(ranges.count() // RANGES_PER_TASK + 1, MOST_TASKS))
    return spread.mapInPandas(run, "source_no int, block long, turn int")


def _placed(docs: DataFrame) -> DataFrame:
    """``(row_id, doc_id, text_hash, source, size, begin)``: each document's place in the words of its source.

    Documents are dealt into slices, summed there, and the slices are summed up in turn, so no task
    sees a whole source."""
    sizes = stored(docs.select("doc_id", F.xxhash64(text_of(docs)).alias("text_hash"), docs["source"].cast("string").alias("source"),
                               F.regexp_count(text_of(docs), F.lit(WORD)).cast("long").alias("size"),
                               F.monotonically_increasing_id().alias("row_id")))
    slices = max(1, math.isqrt(sizes.count()))
    sizes = sizes.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(slices)))
    within = Window.partitionBy("source", "slice").orderBy("doc_id", "row_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.groupBy("source", "slice").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("of"), F.col("slice").alias("at"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    inner = sizes.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return stored(inner.join(bases, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at"))).select(
        "row_id", "doc_id", "text_hash", "source", "size", (F.col("base") + F.col("inner")).alias("begin")))


def mix_sources(docs: DataFrame, share: float = 1.5, most_repeats: int = 2, weights: tuple[int, ...] = WEIGHTS,
                block_words: int = BLOCK_WORDS, seed: int = 7) -> DataFrame:
    """Which words of each document the mix takes.

    One row per row of ``docs``: ``doc_id`` and ``text_hash`` (xxhash64 of its text), ``size`` (its words), ``source_size``, ``target`` (the words
    wanted of its source), ``taken`` and ``uses``: the taken word ranges as ``(turn, first, end)``. The mix
    holds ``share`` times all words; sources in the order of their names, null last, have the given
    weights in turn. No word is taken more than ``most_repeats`` times. The same rows give the same
    mix. Null and empty texts have no words; an empty table gives an empty result. The number of
    distinct sources has to fit in the driver's memory."""
    spark = docs.sparkSession
    placed = _placed(docs)
    targets = source_targets(placed, share, most_repeats, weights).orderBy(F.col("source").isNull(), "source").collect()
    schema = pa.schema([("source", pa.string()), ("source_size", pa.int64()), ("target", pa.float64()), ("blocks", pa.int64()), ("source_no", pa.int32())])
    rows = [{**s.asDict(), "blocks": -(-s.source_size // block_words), "source_no": i} for i, s in enumerate(targets)]
    # As an Arrow table the rows go straight into the plan; from a list, every executor would start further Python workers for them.
    sources = spark.createDataFrame(pa.Table.from_pylist(rows, schema))
    known = placed.join(F.broadcast(sources.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
    known = known.drop("of", "blocks")
    parts = known.where("size > 0").select("row_id", "source_no", "begin", "size", F.explode(F.sequence(
        F.floor(F.col("begin") / block_words), F.floor((F.col("begin") + F.col("size") - 1) / block_words))).alias("block"))
    first = F.greatest(F.col("block") * block_words - F.col("begin"), F.lit(0))
    end = F.least((F.col("block") + 1) * block_words - F.col("begin"), F.col("size"))
    # Stored, so that the join below goes by the real size of this table.
    drawn = stored(draw_blocks(spark, sources.orderBy("source_no").collect(), most_repeats, seed))
    uses = parts.join(drawn, ["source_no", "block"]).groupBy("row_id").agg(
        F.sum(end - first).alias("taken"), F.collect_list(F.struct("turn", first.alias("first"), end.alias("end"))).alias("uses"))
    return known.join(uses, "row_id", "left").select(
        "doc_id", "text_hash", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "uses")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: each holds the words that the mix takes
    of it, with the white space between them; what is taken again follows on a new line. Documents
    of which nothing is taken go. ``n_chars``, if there, is counted anew. Rows that share a ``doc_id`` but not
    their text are mixed each by itself; rows that repeat both all get the words drawn for one of them."""
    names = docs.columns
    of, text_hash, drawn = unused_names(names, "of", "text_hash", "drawn")
    uses = stored(mix_sources(docs, **settings).where("taken > 0").groupBy(F.col("doc_id").alias(of), F.col("text_hash").alias(text_hash)).agg(
        F.array_sort(F.max_by("uses", F.struct("taken", F.array_sort("uses")))).alias(drawn)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = map(_cut, batch["text"].to_pylist(), batch[drawn].to_pylist())
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.string())).select(names)

    same = docs["doc_id"].eqNullSafe(F.col(of)) & (F.xxhash64(text_of(docs)) == F.col(text_hash))
    full = docs.join(uses, same).select(*[docs[f"`{name}`"] for name in names], drawn)
    out = full.mapInArrow(run, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def _cut(text: str, uses: list) -> str:
    """The text's words in the ranges of ``uses``, those of one turn joined where they touch."""
    data = text.encode("utf-8", "surrogatepass")
    byte = np.frombuffer(data, np.uint8)
    space = (byte == 32) | ((byte >= 9) & (byte <= 13))
    starts = np.flatnonzero(~space & np.r_[True, space[:-1]])
    edge = np.r_[0, starts[1:], len(data)]

    def joined(runs: list, use) -> list:
        if runs and runs[-1][0] == use["turn"] and runs[-1][2] == use["first"]:
            return [*runs[:-1], (use["turn"], runs[-1][1], use["end"])]
        return [*runs, (use["turn"], use["first"], use["end"])]

    return "\n".join(data[edge[a]:edge[b]].decode("utf-8", "surrogatepass") for _, a, b in reduce(joined, uses, []))


def mix_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, against its source's target."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
