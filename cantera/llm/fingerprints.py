"""Document fingerprints by one-permutation MinHash.

Every word shingle is hashed once; the hash's high bits name a bin and each bin keeps its smallest hash.
An empty bin borrows from an occupied one, chosen by a random order of its own, so that equal sets
borrow alike (optimal densification). The fingerprint is the low byte of each bin. Unequal bins agree
on it once in 256 times, which the likeness of two fingerprints corrects for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cantera.llm.tables import stored, text_of

BIN_BITS = 7
SHINGLE_WORDS = 5
SLICE_ROWS = 500
MOST_SLICES = 2000


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS)


def fingerprint(df: DataFrame, text: str, out: str) -> DataFrame:
    """Adds ``out``, one byte per bin, for the column ``text``; null for a text without words.

    Words are runs without ASCII white space, in lower case. A text with fewer words than a shingle has its
    whole sequence as its one shingle."""
    words, count = F.col("_words"), F.size("_words")
    df = df.withColumn("_words", F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    whole = F.array(F.xxhash64(words))
    shingles = F.transform(F.sequence(F.lit(0), count - SHINGLE_WORDS),
                           lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]))
    df = df.withColumn("_hashes", F.sort_array(F.when(count >= SHINGLE_WORDS, shingles).when(count > 0, whole))).drop("_words")
    hashes = F.col("_hashes")
    df = df.withColumn("_least", F.filter(hashes, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(hashes, i - 1))))).drop("_hashes")
    df = df.withColumn("_bins", F.transform("_least", _bin))

    def of_bin(number: Column) -> Column:
        own = F.get("_least", (F.array_position("_bins", number) - 1).cast("int"))
        lent = F.array_min(F.transform("_least", lambda h: F.struct(F.xxhash64(number, _bin(h)).alias("order"), h.alias("hash"))))
        return F.when(F.array_contains("_bins", number), own).otherwise(lent["hash"]).bitwiseAND(F.lit(255).cast("long")).cast("short")

    numbers = F.sequence(F.lit(0).cast("long"), F.lit((1 << BIN_BITS) - 1).cast("long"))
    return df.withColumn(out, F.when(F.size("_least") > 0, F.transform(numbers, of_bin))).drop("_least", "_bins")


def likeness(a: str, b: str) -> Column:
    """The estimated Jaccard similarity of two fingerprints, 0 to 1. Two texts without words are alike,
    a text without words is unlike any other."""
    same = F.size(F.filter(F.arrays_zip(F.col(a).alias("x"), F.col(b).alias("y")), lambda p: p["x"] == p["y"])) / (1 << BIN_BITS)
    corrected = F.greatest((same - 1 / 256) / (1 - 1 / 256), F.lit(0.0))
    return F.when(F.col(a).isNull() & F.col(b).isNull(), 1.0).when(F.col(a).isNull() | F.col(b).isNull(), 0.0).otherwise(corrected)


def packed(column: str) -> Column:
    """A fingerprint as lowercase hex; that of a text without words is the empty string."""
    return F.coalesce(F.lower(F.array_join(F.transform(column, lambda b: F.lpad(F.hex(b.cast("long")), 2, "0")), "")), F.lit(""))


def with_next(rows: DataFrame, prepare: Callable[[DataFrame], DataFrame], columns: list[str]) -> DataFrame:
    """The prepared rows with ``next_*`` of each of ``columns``: its value in the row with the next smaller
    ``doc_id``, and for the last row that of the first.

    Rows are dealt into slices of neighbouring ids; each slice also gets the row that follows it. Only the
    ids at the slices' borders are brought together."""
    ids = stored(rows.select("doc_id"))
    slices = min(MOST_SLICES, ids.count() // SLICE_ROWS + 1)
    cuts = ids.agg(F.percentile_approx("doc_id", [i / slices for i in range(1, slices)] or [0.5], 10 * MOST_SLICES)).first()[0]
    cuts = sorted(set(cuts or []))
    borders = F.array(*[F.lit(c).cast("long") for c in cuts])

    def slice_of(column: str) -> Column:
        return F.size(F.filter(borders, lambda border: border < F.col(column)))

    tops = sorted((row.slice, row.top) for row in ids.groupBy(slice_of("doc_id").alias("slice")).agg(F.max("doc_id").alias("top")).collect())
    follows = [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]
    follows = rows.sparkSession.createDataFrame(follows, "doc_id long, slice int")
    guests = prepare(rows.join(F.broadcast(follows), "doc_id").dropDuplicates(["doc_id"])).withColumn("guest", F.lit(True))
    own = prepare(rows).withColumn("slice", slice_of("doc_id")).withColumn("guest", F.lit(False))
    order = Window.partitionBy("slice").orderBy("guest", F.desc("doc_id"))
    both = own.unionByName(guests).select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return both.where(~F.col("guest")).drop("slice", "guest")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints every text and an edited copy, whose last third is the beginning of the next document.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``, one row
    per row of ``docs``. A null text is empty; other columns are ignored; an empty table stays empty."""
    texts = docs.select("doc_id", text_of(docs).alias("text"))
    rows = with_next(texts, lambda some: fingerprint(some, "text", "own"), ["text", "own"]).withColumn("n_chars", F.length("text").cast("long"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - third).cast("int")), F.substring("next_text", F.lit(1), third))
    rows = fingerprint(rows.withColumn("edited", edited).drop("text", "next_text"), "edited", "other")
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), packed("own").alias("fingerprint"),
                       packed("other").alias("edited_fingerprint"), likeness("own", "other").alias("near_edited"),
                       likeness("own", "next_own").alias("near_next"))


def edit_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the fingerprints of all documents react to an edit of a third of the text."""
    return compare_with_edits(spark.read.parquet(f"{source_dir}/documents.parquet"))
