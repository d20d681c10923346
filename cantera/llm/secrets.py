"""Secrets in texts, told from copied examples by how many owners and texts have them.

Patterns find assignments, access keys, long hexadecimal strings and other long mixed tokens. The hash of every
found value is counted over the whole corpus, by distinct owner and by distinct text. A value that many
owners or many texts have is an example that was copied around; any other looks live. Equal texts count
once, so a secret stays live when its document is mirrored. Every secret is reported, with its mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cantera.llm.tables import stored, text_of

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Each kind: its pattern, the group with the value, and the value's least length.
KINDS = {
    "assign": (ASSIGNMENT, 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "token": (r"[A-Za-z0-9+/_-]{20,}", 0, 20),
}
BASE_KINDS = ("assign", "access", "hex")


def _matches(text: Column, number: int, pattern: str, group: int) -> Column:
    """The matches of a pattern, each with the length of the text between it and the one before."""
    between = F.split(text, pattern, -1)
    parts = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"), between.alias("between"))
    found = F.transform(F.filter(parts, lambda p: p["match"].isNotNull()), lambda p, i: F.struct(
        F.lit(number).alias("kind"), i.alias("place"), F.length(p["between"]).alias("gap"),
        F.length(p["match"]).alias("length"), p["value"].alias("value")))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<kind:int,place:int,gap:int,length:int,value:string>>"))


def find_secrets(docs: DataFrame, owner: str = "source", most_owners: int = 2, most_copies: int = 10) -> DataFrame:
    """The secrets of every document.

    One row per row of ``docs``: ``doc_id`` and ``found``, an array of ``(start, kind, end, owners, copies, live)`` in
    order. ``start`` and ``end`` count characters, ``kind`` is a place in ``KINDS``, ``copies`` is the number of different
    texts that have the value, and ``owners`` that of their owners; a text of several owners counts for the first
    by name. A value of at most ``most_owners`` owners and ``most_copies`` texts is ``live``, any other a copied example.
    A null text is empty; a null owner counts as one owner."""
    text = text_of(docs)
    hits = F.concat(*[_matches(text, i, pattern, group) for i, (pattern, group, _) in enumerate(KINDS.values())])
    rows = stored(docs.select("doc_id", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), hits.alias("hits"),
                              F.sha2(text, 256).alias("content"), F.monotonically_increasing_id().alias("row_id")))
    so_far = Window.partitionBy("row_id", "kind").orderBy("place")
    shortest = F.element_at(F.array(*[F.lit(least) for _, _, least in KINDS.values()]), F.col("kind") + 1)
    mixed = F.col("value").rlike("[a-z]") & F.col("value").rlike("[A-Z]") & F.col("value").rlike("[0-9]")
    spans = rows.select("row_id", "owner", "content", F.inline("hits")).withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(so_far)).where(F.length("value") >= shortest).where(
        (F.col("kind") < len(BASE_KINDS)) | mixed).select(
        "row_id", "owner", "content", "kind", (F.col("end") - F.col("length")).alias("start"), "end", F.sha2("value", 256).alias("value"))
    spans = stored(spans)
    texts = spans.groupBy("value", "content").agg(F.min("owner").alias("owner"))
    in_texts = texts.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("copies"))
    spread = stored(in_texts.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("copies").alias("copies")))
    live = (F.col("owners") <= most_owners) & (F.col("copies") <= most_copies)
    told = spans.join(spread.withColumn("live", live), "value")
    found = told.groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "owners", "copies", "live"))).alias("found"))
    return rows.select("row_id", "doc_id").join(found, "row_id", "left").select("doc_id", F.coalesce("found", F.array().cast(
        found.schema["found"].dataType)).alias("found"))


def _listed(found: Column) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _number_of(kind: int) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets of every document: their number by kind, where they lie, and which look live."""
    found = find_secrets(spark.read.parquet(f"{source_dir}/documents.parquet"))
    base = F.filter("found", lambda s: s["kind"] < len(BASE_KINDS))
    counts = [_number_of(number).alias(f"n_{kind}") for number, kind in enumerate(BASE_KINDS)]
    live = F.filter("found", lambda s: s["live"])
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"),
                        F.size(live).cast("long").alias("n_live"), _listed(live).alias("live_spans"))
