"""Similarity join of documents on their word shingles (Jaccard), and the groups its links form.

Equal shingle sets are one node. If two sets are similar enough, they differ in at most ``d``
shingles, so when shingles are dealt into ``d + 1`` parts by their hash, at least one part is equal in
both. Each node is listed under the hash of each of its parts; the number of parts depends on the
band of set sizes, so only sets of like size share a list. Unlike single shingles, whole parts are
almost never shared by unrelated documents, however common a phrase is. Empty parts are, so a few more
parts are dealt than needed: then linked sets agree in a part with shingles too, and empty ones aren't listed.

Lists are then worked in three steps that together lose no link and never write out all pairs of a list:

1. every node is compared with the first nodes of the lists in which it is found most often, and links
   join nodes into groups;
2. lists that still hold several groups are cut into tiles. Each node has a bitmap of its hashed
   shingles; counting bits bounds the overlap from above, for a whole tile at once. Nodes of different
   groups whose bound is high enough are put into one cluster;
3. each cluster is settled by exact intersections of sorted arrays. Groups are joined as links are found, so
   that pairs within a group are not compared again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantera.llm.hashing import mix, shingle_set
from cantera.llm.tables import components, few_rows, free_shuffles, match_keys, stored

BAND_RATIO = 1.5
FEWEST_BITS, MOST_BITS = 256, 4096
TILE_NODES = 1000
TILE_SHINGLES = 4_000_000
FIRST_NODES = 3
TEXTS_AT_ONCE = 1000


def _most_different(total: int, percent: int) -> int:
    """How many shingles two sets with ``total`` members together may not share."""
    return math.floor(total * (100 - percent) / (100 + percent) + 1e-9)


def _node_id(shingles: np.ndarray) -> int:
    """One signed 64-bit identity for a set of shingles."""
    both = np.array([shingles.sum() + np.uint64(len(shingles)), np.bitwise_xor.reduce(shingles)], np.uint64)
    return int(mix(mix(both[:1]) + both[1:])[0].astype(np.int64))


_dealt = {}


def _dealing(band: int, percent: int) -> tuple[int, int]:
    """Into how many parts the sets of a size band are dealt, and in how many of them two linked sets agree at least.

    The smallest set of the band should have fewer empty parts than that, with as much to spare as its size allows."""
    if (band, percent) not in _dealt:
        _dealt[band, percent] = _find_dealing(band, percent)
    return _dealt[band, percent]


def _find_dealing(band: int, percent: int) -> tuple[int, int]:
    most = _most_different(2 * math.ceil(BAND_RATIO ** (band + 1)), percent)
    parts = np.arange(most + 1, most + most // 2 + 2)
    empty = parts * np.exp(-BAND_RATIO ** band * percent / 100 / parts)
    for deviations in (2, 1, 0):
        enough = np.flatnonzero(parts - most > empty + deviations * np.sqrt(empty))
        if len(enough):
            return int(parts[enough[0]]), int(parts[enough[0]]) - most
    return most + 1, 1


def _part_hashes(shingles: np.ndarray, percent: int) -> np.ndarray:
    """A hash for each part of the set, for each size band in which it can have a partner. Empty parts are
    left out unless they could be the only ones in which a partner agrees."""
    size = len(shingles)
    first = math.floor(math.log(size) / math.log(BAND_RATIO) + 1e-9)
    last = math.floor(math.log(size * 100 // percent) / math.log(BAND_RATIO) + 1e-9)
    found = []
    spread = mix(shingles)
    for band in range(first, last + 1):
        parts, agreeing = _dealing(band, percent)
        part = (shingles % np.uint64(parts)).astype(np.int64)
        sums = np.zeros(parts, np.uint64)
        np.add.at(sums, part, spread)
        hashes = mix(sums + mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 40)))
        filled = np.bincount(part, minlength=parts) > 0
        found.append(hashes[filled] if parts - filled.sum() < agreeing else hashes)
    return np.concatenate(found).view(np.int64)


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """A bitmap of the hashed shingles, about twice as many bits as there are shingles. Its length is a power of
    two, so that a longer one can be folded onto a shorter one."""
    length = min(max(1 << (2 * len(shingles) - 1).bit_length(), FEWEST_BITS), MOST_BITS)
    bits = np.zeros(length, bool)
    bits[(mix(shingles) % np.uint64(length)).astype(np.int64)] = True
    return np.packbits(bits)


def _likeness(bitmaps: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """For each pair of sets, the most that their intersection can be of their sizes together: a bit that only one of
    them has stands for at least one shingle that the other lacks."""
    shortest = min(map(len, bitmaps))
    folded = [b if len(b) == shortest else np.bitwise_or.reduce(b.reshape(-1, shortest), axis=0) for b in bitmaps]
    bits = np.unpackbits(np.concatenate(folded).reshape(-1, shortest), axis=1).astype(np.float32)
    spare = sizes.astype(np.float32) - bits.sum(1)
    return (np.minimum(spare[:, None], spare[None, :]) + bits @ bits.T) / (sizes[:, None] + sizes[None, :]).astype(np.float32)


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, node, bits, parts)``; the last three are null for a text without words."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A text's shingles and parts take more room than the text, so few texts have theirs in memory at a time.
        for frame in few_rows(frames, TEXTS_AT_ONCE):
            sets = [shingle_set(text, words) for text in frame["text"]]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "text_hash": frame["text_hash"], "n_shingles": [len(s) for s in sets],
                "node": pd.array([_node_id(s) if len(s) else None for s in sets], "Int64"),
                "bits": [_bitmap(s).tobytes() if len(s) else None for s in sets],
                "parts": [_part_hashes(s, percent) if len(s) else None for s in sets]})

    return docs.select("doc_id", "text", "text_hash").mapInPandas(
        run, f"doc_id {kind}, text_hash long, n_shingles long, node long, bits binary, parts array<long>")


def _texts(docs: DataFrame, sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, text)`` for the given nodes: one text of each."""
    one = match_keys(sets, nodes, "node", "left_semi").groupBy("node").agg(F.min(F.struct("text_hash", "doc_id")).alias("one"))
    one = stored(one.select("node", F.col("one.text_hash").alias("text_hash"), F.col("one.doc_id").alias("of")))
    found = match_keys(docs, one, "text_hash", "inner").where(F.col("doc_id").eqNullSafe(F.col("of")))
    return found.select("node", "text").dropDuplicates(["node"])


def _links(pairs: DataFrame, docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` whose sorted shingle arrays really overlap enough."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, shingles = None, None
        for frame in frames:
            linked = []
            for b, text_a, text_b in zip(frame["b"], frame["text_a"], frame["text_b"]):
                if b != known:
                    known, shingles = b, shingle_set(text_b, words)
                linked.append(_alike(shingle_set(text_a, words), shingles, percent))
            yield frame.loc[np.array(linked, bool), ["a", "b"]]

    texts = stored(_texts(docs, sets, stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())))
    full = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return full.select("a", "b", "text_a", "text_b").mapInPandas(run, "a long, b long")


def _tiles(frames: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of all rows that follow each other with the same ``part, low, high``, for each such run."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        if not len(frame):
            continue
        keys = frame[["part", "low", "high"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)])
        columns = {name: frame[name].to_numpy() for name in frame.columns}
        for i, j in zip(starts, starts[1:]):
            yield {name: column[i:j] for name, column in columns.items()}
        rest = frame.iloc[starts[-1]:]
    if rest is not None:
        yield {name: rest[name].to_numpy() for name in rest.columns}


def _dealt_in_tiles(rows: DataFrame) -> DataFrame:
    """Deals the nodes of each ``part`` into ``tiles``, and brings every two of these together."""
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    dealt = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    return dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("own", "other", "tiles")


def _side_by_side(rows: DataFrame) -> DataFrame:
    return rows.repartition("part", "low", "high").sortWithinPartitions("part", "low", "high")


def _clustered(tile: dict[str, np.ndarray], percent: int) -> pd.DataFrame | None:
    """Nodes of the tile that may be linked with nodes of other groups, directly or through others: each with
    the first node of its cluster."""
    group, node = tile["component"], tile["node"]
    if (group == group[0]).all():
        return None
    bound = _likeness([np.frombuffer(b, np.uint8) for b in tile["bits"]], tile["n_shingles"])
    near = (bound * (100 + percent) >= percent * (1 - 1e-5)) & (group[:, None] != group[None, :])
    left, found = near.any(1), []
    while left.any():
        first = int(np.argmax(left))
        reached = np.array([first])
        left[first] = False
        while len(reached):
            reached = np.flatnonzero(near[reached].any(0) & left)
            left[reached] = False
            found.append(pd.DataFrame({"a": node[first], "b": node[reached]}))
    return pd.concat(found) if found else None


def _clusters(members: DataFrame, groups: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """``(id, component)``: clusters of nodes that share a list, are in different groups, and may be linked."""
    label = F.coalesce("component", "node").alias("component")
    named = stored(members.join(groups.withColumnRenamed("id", "node"), "node", "left").select("part", "node", label))
    lists = named.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low_group"),
                                      F.max("component").alias("high_group"), F.bit_xor(F.xxhash64("node")).alias("x"),
                                      F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y")).where("low_group <> high_group")
    # Lists with the same nodes hold the same pairs, so one of them is enough.
    lists = lists.groupBy("n", "x", "y").agg(F.min("part").alias("part"))
    lists = stored(lists.select("part", F.ceil(F.col("n") / TILE_NODES).cast("int").alias("tiles")))
    together = _side_by_side(_dealt_in_tiles(match_keys(named, lists, "part", "inner")).join(bitmaps, "node"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in _tiles(frames):
            if (found := _clustered(tile, percent)) is not None:
                yield found

    return components(stored(together.mapInPandas(run, "a long, b long").distinct()))


def _joined(tile: dict[str, np.ndarray], words: int, percent: int) -> pd.DataFrame:
    """Links that join the groups of a tile, at most one for each node: the likeliest pairs are compared first."""
    sets = [shingle_set(text, words) for text in tile["text"]]
    bound = _likeness([_bitmap(s) for s in sets], np.array([len(s) for s in sets]))
    enough = bound * (100 + percent) >= percent * (1 - 1e-5)
    group, node, links = tile["component"].copy(), tile["node"], []
    for i in range(len(sets)):
        while len(others := np.flatnonzero(enough[i] & (group != group[i]))):
            j = others[np.argmax(bound[i, others])]
            enough[i, j] = enough[j, i] = False
            if _alike(sets[i], sets[j], percent):
                links.append((node[i], node[j]))
                group[group == group[j]] = group[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def _links_across(clusters: DataFrame, groups: DataFrame, docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the groups of each cluster."""
    nodes = clusters.toDF("node", "part")
    facts = sets.select("node", "n_shingles").where("node is not null")
    sizes = match_keys(facts, nodes, "node", "inner").distinct().groupBy("part").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / TILE_NODES), F.ceil(F.sum("n_shingles") / TILE_SHINGLES)).cast("int").alias("tiles"))
    label = F.coalesce("component", "node").alias("component")
    named = nodes.join(groups.withColumnRenamed("id", "node"), "node", "left").join(sizes, "part").select("part", "tiles", "node", label)
    together = _side_by_side(_dealt_in_tiles(named).join(_texts(docs, sets, nodes.select("node")), "node"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in _tiles(frames):
            yield _joined(tile, words, percent)

    return together.mapInPandas(run, "a long, b long")


def near_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are linked, directly or through others, by a Jaccard similarity of
    at least ``percent`` of their sets of ``words``-word shingles.

    Returns ``doc_id, n_shingles, component_id`` for each row; ``component_id`` is the smallest
    ``doc_id`` of the group. Words are runs without white space, A-Z in lower case; a text with fewer
    words than a shingle has its whole sequence as its one shingle; a text without words, or null, has
    none and stays alone. Equal texts are always one group. Rows may repeat; other columns are
    ignored; an empty table gives an empty result."""
    docs = docs.select("doc_id", docs["text"].cast("string").alias("text")).withColumn("text_hash", F.xxhash64("text"))
    sets = stored(_sets(docs, words, percent))
    one = F.min(F.struct("text_hash", "doc_id")).alias("one")
    copied = stored(sets.where("node is not null").groupBy("node").agg(one, F.count(F.lit(1)).alias("n")).where("n > 1"))
    single = match_keys(sets.select("node", "parts", F.struct("text_hash", "doc_id").alias("own")), copied, "node", "left")
    listed = single.where("one is null or own <=> one").select(F.explode("parts").alias("part"), "node")
    # Nearly every part stands alone in its task, so summing up before the shuffle would only fill the memory.
    lists = stored(listed.repartition("part").groupBy("part").agg(F.min("node").alias("head"), F.max("node").alias("last"), F.count(F.lit(1)).alias("n"))
                   .where("head <> last"))
    free_shuffles(docs.sparkSession)  # by far the largest one of this job
    # The first and the last node are all that most lists hold; only longer lists are looked up again.
    pairs = lists.where("n = 2").select("part", "head", F.explode(F.array("head", "last")).alias("node"))
    longer = match_keys(listed, lists.where("n > 2").select("part", "head"), "part", "inner").select("part", "head", "node").distinct()
    members = stored(pairs.union(longer))

    # Nodes that are much alike meet in many lists.
    sizes = sets.where("node is not null").select("node", "n_shingles").distinct()
    met = members.where("head <> node").repartition("node").groupBy("node", "head").agg(F.count(F.lit(1)).alias("times"))
    met = met.join(sizes, "node").where("times * 50 >= n_shingles")
    often = F.slice(F.sort_array(F.collect_list(F.struct("times", "head")), asc=False), 1, FIRST_NODES)
    tried = met.groupBy("node").agg(F.explode(often).alias("best")).select(F.col("node").alias("a"), F.col("best.head").alias("b"))
    first = stored(_links(stored(tried), docs, sets, words, percent))

    groups = components(first)
    bitmaps = match_keys(sets, copied.select("node", "one"), "node", "left").where(
        "one is null or (text_hash = one.text_hash and doc_id <=> one.doc_id)").select("node", "n_shingles", "bits")
    clusters = _clusters(members.select("part", "node"), groups, bitmaps, percent)
    links = first.union(_links_across(clusters, groups, docs, sets, words, percent))

    groups = components(stored(links)).withColumnRenamed("id", "node")
    named = stored(sets.join(groups, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component")))
    smallest = stored(named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first_id")))
    return named.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_groups(spark.read.parquet(f"{source_dir}/documents.parquet"), words=3, percent=90)
