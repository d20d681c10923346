"""Packing by concatenate and cut: all token streams laid end to end, cut at fixed lengths.

Documents are tokenized once, each partition in its own order, and the tokens are stored. A first
pass sums the tokens of each partition; running sums over these totals give every partition, and so
every document, its place in the one long stream. The second pass cuts the stored tokens wherever a
sequence ends. Only the totals, one row for each partition, are ever brought together.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cantera.llm.tables import stored

SEQUENCE_TOKENS = 2048
END_ID = 1
OUTPUT_BYTES = 2 << 20

# How the tokenizer's vocabulary expects a text to be split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The vocabulary's token that the rank file leaves out; a text that holds it gets this one id for it.
ADDED = {"<|endoftext|>": 50256}

_encodings = {}


def encoding(ranks_file: str):
    """The byte-pair encoding of a rank file, loaded once in each Python worker."""
    if ranks_file not in _encodings:
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encodings[ranks_file] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=ADDED)
    return _encodings[ranks_file]


def tokenize(docs: DataFrame, ranks_file: str, end_id: int = END_ID) -> DataFrame:
    """``(part, place, doc_id, doc_tokens, ids)``: each row's token ids (unsigned 32-bit,
    little-endian) with ``end_id`` last, and its place in the token stream of its partition."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, place = partial(encoding(ranks_file).encode, allowed_special="all"), TaskContext.get().partitionId(), 0
        rows, held = [], 0
        columns = ["part", "place", "doc_id", "doc_tokens", "ids"]
        for frame in frames:
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = np.array([*encode(text), end_id], "<u4")
                rows.append((part, place, doc_id, len(ids), ids.tobytes()))
                place, held = place + len(ids), held + ids.nbytes
                if held > OUTPUT_BYTES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
        yield pd.DataFrame(rows, columns=columns)

    plain = docs.select("doc_id", F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return plain.mapInPandas(run, f"part int, place long, doc_id {kind}, doc_tokens long, ids binary")


def pack(docs: DataFrame, ranks_file: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Packs every document into sequences of ``length`` tokens; only the last may be shorter.

    One row per piece: ``doc_id``, ``start`` (tokens of its document before it), ``length``, ``ids``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in the sequence). A document that
    crosses a border is cut there. A null or empty text is its end mark alone; a repeated row is
    packed again; other columns are ignored; an empty table gives no piece."""
    tokens = stored(tokenize(docs, ranks_file, end_id))
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition of the input, so this table stays small however long the texts are.
    bases = totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    at = F.col("base") + F.col("place")
    placed = tokens.join(F.broadcast(bases), "part").withColumn("at", at)
    first, last = F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("doc_tokens") - 1) / length)

    def piece(sequence):
        start = F.greatest(sequence * length - F.col("at"), F.lit(0))
        end = F.least((sequence + 1) * length - F.col("at"), F.col("doc_tokens"))
        ids = F.substring(F.col("ids"), (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int"))
        return F.struct(start.alias("start"), (end - start).alias("length"), ids.alias("ids"),
                        sequence.alias("sequence_id"), (F.col("at") + start - sequence * length).alias("offset"))

    return placed.select("doc_id", "doc_tokens", F.inline(F.transform(F.sequence(first, last), piece))).select(
        "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def packed_pieces(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences: one row per piece, its tokens as a checksum."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    pieces = pack(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
