"""Find documents that hold passages of a benchmark, exact or nearly so.

A passage is compared with windows of a document that have as many words as it.
Two steps choose what is compared:

* A window as similar as wanted shares most of its shingles with the item, so among
  every few shingles of a document at least one is an item's.  Only windows lined up
  on such a shingle are looked at.
* Windows and items get SimHash fingerprints.  Split into five blocks, two
  fingerprints within ``RADIUS`` bits differ by at most ``BLOCK_RADIUS`` bits in one
  block.  Items are indexed under all block values that near, so a plain equality
  join finds every pair within the radius.

What is found is then verified with the exact similarity of shingles weighted by how
often they occur.  All steps are Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]  # first bit and width
BLOCK_RADIUS = 3
RADIUS = (BLOCK_RADIUS + 1) * len(BLOCKS) - 1
# Items' shingles are broadcast up to this many rows of 24 bytes.
BROADCAST_ROWS = 500_000


def words(text: Column) -> Column:
    """Lower-cased runs of letters, digits and marks; NULL counts as empty."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}\p{M}]+"), "")


def shingles(own: Column, length: int) -> Column:
    """All runs of ``length`` words, joined by spaces; none if there are fewer words."""
    return F.when(F.size(own) >= length, F.transform(
        F.sequence(F.lit(1), F.size(own) - length + 1), lambda i: F.concat_ws(" ", F.slice(own, i, length))
    )).otherwise(F.array().cast("array<string>"))


def simhash(parts: Column) -> Column:
    """64 bits, each set if over half of the shingles' hashes have it."""
    hashes = F.transform(parts, lambda part: F.xxhash64(part))

    def bit(i: int) -> Column:
        ones = F.size(F.filter(hashes, lambda h: F.shiftright(h, i).bitwiseAND(F.lit(1)) == 1))
        return F.when(2 * ones > F.size(parts), F.shiftleft(F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))

    value = bit(0)
    for i in range(1, 64):
        value = value.bitwiseOR(bit(i))
    return value


def similarity(left: Column, right: Column) -> Column:
    """Shared over all shingles, each counted as often as it occurs."""
    def times(parts: Column, part: Column) -> Column:
        return F.size(F.filter(parts, lambda other: other == part))

    shared = F.aggregate(F.array_intersect(left, right), F.lit(0),
                         lambda total, part: total + F.least(times(left, part), times(right, part)))
    return shared / (F.size(left) + F.size(right) - shared)


def _blocks(fingerprint: Column, near: bool) -> Column:
    """Each block's number and value, and with ``near`` all values at most BLOCK_RADIUS bits away."""
    def entries(i: int, start: int, width: int) -> Column:
        value = F.shiftrightunsigned(fingerprint, start).bitwiseAND(F.lit((1 << width) - 1)).cast("int")
        flips = F.expr(f"filter(sequence(0, {(1 << width) - 1}), x -> bit_count(x) <= {BLOCK_RADIUS})")
        values = F.transform(flips, value.bitwiseXOR) if near else F.array(value)
        return F.transform(values, lambda v: F.struct(F.lit(i).alias("block"), v.alias("value")))

    return F.explode(F.concat(*(entries(i, *block) for i, block in enumerate(BLOCKS))))


def find_passages(documents: DataFrame, benchmark: DataFrame, shingle_words: int = 5,
                  least_similarity: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, similarity, first_word, n_words)``: where a document holds a benchmark item.

    One row for each document and item, at the most similar place, with positions in
    words.  Items and documents with fewer words than a shingle match nothing, and so do
    NULL texts and rows without an id.  Repeated rows count once; further columns are
    ignored.  Needs ``spark.checkpoint.dir``.
    """
    own = words(F.col("text"))
    items = (benchmark.where(F.col("item_id").isNotNull()).select("item_id", own.alias("words")).distinct()
             .where(F.size("words") >= shingle_words)
             .select("item_id", F.size("words").alias("size"), shingles(F.col("words"), shingle_words).alias("parts"))
             .withColumn("fingerprint", simhash(F.col("parts"))).checkpoint())
    # Of n shingles at most this many differ; one of each `stride` shingles must then be shared.
    n, unlike = F.size("parts"), (1 - least_similarity) / (1 + least_similarity)
    seen = items.agg(F.min(F.floor(n / (F.floor(n * unlike) + 1))), F.sum(n)).first()
    stride, rows = int(seen[0] or 1), seen[1] or 0

    hashes = items.select("size", F.explode("parts").alias("part")).select(
        "size", F.xxhash64("part").alias("hash")).distinct()
    pieces = F.transform(F.sequence(F.lit(0), F.size("words") - shingle_words, F.lit(stride)), lambda i: F.struct(
        i.alias("at"), F.xxhash64(F.concat_ws(" ", F.slice("words", i + 1, shingle_words))).alias("hash")))
    texts = documents.where(F.col("doc_id").isNotNull()).select("doc_id", own.alias("words")).where(
        F.size("words") >= shingle_words)
    # Words stay beside their pieces only while no exchange follows; else they are joined to what was found.
    small = rows <= BROADCAST_ROWS
    hashes, beside = (F.broadcast(hashes), ["words"]) if small else (hashes, [])
    found = (texts.select("doc_id", *beside, F.explode(pieces).alias("piece"))
             .select("doc_id", *beside, "piece.*").join(hashes, "hash").select("doc_id", *beside, "at", "size"))
    if not small:
        found = found.distinct().join(texts, "doc_id")
    # A region has the words of all windows over the shingle at `at`; `low` is its first word.
    key = ["doc_id", "size", "at"]
    regions = (found.withColumn("low", F.greatest(F.lit(0), F.col("at") - F.col("size") + shingle_words))
               .withColumn("words", F.slice("words", F.col("low") + 1, F.col("at") - F.col("low") + F.col("size")))
               .dropDuplicates(key).checkpoint())
    shared = (regions.select(*key, F.posexplode(shingles(F.col("words"), shingle_words)).alias("offset", "part"))
              .select(*key, "offset", F.xxhash64("part").alias("hash")).join(hashes, ["size", "hash"])
              .groupBy(*key).agg(F.collect_list("offset").alias("shared")))
    held = F.least(F.col("size"), F.size("words")) - shingle_words + 1
    enough = (F.col("size") - shingle_words + 1 + held) * (least_similarity / (1 + least_similarity)) - 1e-6

    def is_new(start: Column) -> Column:
        """Whether a window has enough shared shingles and lies in no region before this one."""
        inside = F.filter("shared", lambda i: (i >= start) & (i < start + held))
        return (F.size(inside) >= enough) & ~F.exists(
            inside, lambda i: (i + F.col("low") < F.col("at")) & ((i + F.col("low")) % stride == 0))

    starts = F.filter(F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("words") - F.col("size"))), is_new)
    windows = (regions.join(shared, key).withColumn("from", F.explode(starts))
               .select("doc_id", (F.col("low") + F.col("from")).alias("start"), "size",
                       shingles(F.slice("words", F.col("from") + 1, F.col("size")), shingle_words).alias("window"))
               .withColumn("near", simhash(F.col("window"))).checkpoint())

    index = items.select("item_id", "size", "fingerprint", _blocks(F.col("fingerprint"), near=True).alias("b"))
    pairs = (windows.select("doc_id", "start", "size", "near", _blocks(F.col("near"), near=False).alias("b"))
             .join(index, ["size", "b"])
             .where(F.bit_count(F.col("near").bitwiseXOR(F.col("fingerprint"))) <= RADIUS)
             .select("doc_id", "start", "size", "item_id").distinct())
    alike = (pairs.join(windows, ["doc_id", "start", "size"]).join(items.select("item_id", "parts"), "item_id")
             .withColumn("similarity", similarity(F.col("window"), F.col("parts")))
             .where(F.col("similarity") >= least_similarity))
    best = F.max_by(F.struct("similarity", F.col("start").alias("first_word"), F.col("size").alias("n_words")),
                    F.struct("similarity", -F.col("start"), "size"))
    return alike.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    return documents.join(find_passages(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
