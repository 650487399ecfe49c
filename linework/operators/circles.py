"""Who belongs together in a friend network: similar lists, dense cores and reach.

All take ``(src, dst)`` edges as :func:`linework.operators.graph.listing_edges` gives them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linework.session import scratch_path


def similar_lists(edges: DataFrame, least_similarity: float = 0.25, least_common: int = 3) -> DataFrame:
    """``(person_a, person_b, common, similarity)`` for pairs of people whose lists overlap enough.

    ``similarity`` is the number of common names by that of all names of both.  An exact
    set-similarity join: names are ordered by how few lists hold them, and two lists are
    compared only if they share one of their first names in that order, early enough
    to leave room for the overlap they need.  Widely listed names come last, so they
    hardly ever bring lists together.
    """
    listed = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("lists"))
    lists = edges.join(listed, "dst").groupBy("src").agg(F.sort_array(F.collect_list(F.struct("lists", "dst"))).alias("names"))
    lists = lists.select("src", F.col("names.dst").alias("names"), F.size("names").alias("size")).where(
        F.col("size") >= least_common).checkpoint()
    needed = F.greatest(F.lit(least_common), F.ceil(F.col("size") * least_similarity - 1e-9))
    first = lists.select("src", "size", F.posexplode(F.slice("names", F.lit(1), (F.col("size") - needed + 1).cast("int"))).alias("place", "name"))
    left, right = (first.select("name", *[F.col(c).alias(f"{c}_{side}") for c in ("src", "size", "place")]) for side in "ab")
    room = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    share = least_similarity / (1 + least_similarity)
    both_need = F.greatest(F.lit(least_common), F.ceil((F.col("size_a") + F.col("size_b")) * share - 1e-9))
    pairs = left.join(right, "name").where((F.col("src_a") < F.col("src_b")) & (room >= both_need)).select("src_a", "src_b").distinct()
    own, other = (lists.select(F.col("src").alias(f"src_{side}"), F.col("names").alias(f"names_{side}")) for side in "ab")
    common = F.size(F.array_intersect("names_a", "names_b")).cast("long")
    compared = pairs.join(own, "src_a").join(other, "src_b").select(
        F.col("src_a").alias("person_a"), F.col("src_b").alias("person_b"), common.alias("common"),
        (F.size("names_a") + F.size("names_b")).alias("names"))
    similarity = F.col("common") / (F.col("names") - F.col("common"))
    return compared.select("person_a", "person_b", "common", similarity.alias("similarity")).where(
        (F.col("common") >= least_common) & (F.col("similarity") >= least_similarity))


def cores(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(name, links, core)``: how many names each is linked to, and the densest group it belongs to.

    ``core`` is the greatest k for which a set of names holds this one and links each to at
    least k others of the set.  Everyone starts with the number of their links, and
    again and again takes the greatest k for which k neighbours have at least k, until
    nothing changes.  Everyone keeps how many neighbours have which value, so after the first
    rounds only the few values that still change travel along the links.
    """
    spark = edges.sparkSession
    path = scratch_path(spark, "core_names")
    edges.select(F.explode(F.array("src", "dst")).alias("name")).distinct().select(
        "name", F.monotonically_increasing_id().alias("id")).write.parquet(path)
    # Numbers stand for names: they are compared and sent in every round.
    names = spark.read.parquet(path)
    one_way = edges.where(F.col("src") != F.col("dst")).join(names.select(F.col("name").alias("src"), F.col("id").alias("a")), "src").join(
        names.select(F.col("name").alias("dst"), F.col("id").alias("b")), "dst")
    links = one_way.select(F.inline(F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                                            F.struct(F.col("b").alias("src"), F.col("a").alias("dst"))))).distinct().persist()
    none = F.array().cast("array<struct<value:int,n:int>>")
    steps = F.array(F.struct(F.col("before").alias("value"), F.lit(-1).alias("n")),
                    F.struct(F.col("core").alias("value"), F.lit(1).alias("n")))
    schema = "src long, before int, core int, near array<struct<value:int,n:int>>"

    def stored(names: DataFrame) -> tuple[DataFrame, int]:
        # Written and read again: a checkpoint would keep size estimates that each join multiplies.
        path, observed = scratch_path(spark, "cores"), Observation()
        names.observe(observed, F.count_if(~F.col("core").eqNullSafe(F.col("before"))).alias("moved")).write.parquet(path)
        return spark.read.schema(schema).parquet(path), observed.get["moved"]

    degrees, moved = stored(links.groupBy("src").agg(F.count(F.lit(1)).cast("int").alias("core")).select(
        "src", F.lit(None).cast("int").alias("before"), "core", none.alias("near")))
    current = degrees
    while moved:
        news = current.where(~F.col("core").eqNullSafe(F.col("before"))).select(F.col("src").alias("dst"), steps.alias("steps"))
        heard = (links.join(news, "dst").select("src", F.inline("steps")).where(F.col("value").isNotNull())
                 .groupBy("src", "value").agg(F.sum("n").cast("int").alias("n"))
                 .groupBy("src").agg(F.collect_list(F.struct("value", "n")).alias("heard")))
        told = current.join(heard, "src", "left").select(
            "src", F.col("core").alias("before"), F.concat("near", F.coalesce("heard", none)).alias("near"))
        current, moved = stored(told.mapInArrow(_supported, schema))
    links.unpersist()
    found = degrees.select("src", F.col("core").alias("links")).join(current.select("src", "core"), "src").join(
        names.withColumnRenamed("id", "src"), "src")
    return vertices.join(found, "name", "left").select(
        "name", F.coalesce("links", F.lit(0)).cast("long").alias("links"), F.coalesce("core", F.lit(0)).cast("int").alias("core"))


def _supported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The greatest k for which k neighbours have at least k, from ``near``: how many of them have which value.

    Values above one's own count as equal to it; each value is left once, the highest first.
    """
    for batch in batches:
        before, near = batch["before"].to_numpy(), batch["near"]
        entries, row = near.flatten(), np.repeat(np.arange(len(near)), near.value_lengths().to_numpy())
        value = np.minimum(entries.field("value").to_numpy(), before[row]).astype(np.int64)
        places, at = np.unique((row << 32) - value, return_inverse=True)
        n = np.bincount(at, entries.field("n").to_numpy(), len(places)).astype(np.int64)
        row, value = -(-places >> 32), -places & 0xFFFFFFFF
        starts = np.searchsorted(row, np.arange(len(near) + 1))
        so_far = np.concatenate([[0], np.cumsum(n)])
        core = np.zeros(len(near), np.int64)
        np.maximum.at(core, row, np.minimum(value, so_far[1:] - so_far[starts[row]]))
        counts = pa.StructArray.from_arrays([pa.array(value, pa.int32()), pa.array(n, pa.int32())], ["value", "n"])
        yield pa.RecordBatch.from_arrays(
            [batch["src"], batch["before"], pa.array(core, pa.int32()), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), counts)],
            ["src", "before", "core", "near"])


def reach(people: DataFrame, edges: DataFrame, steps: int = 3, accuracy: int = 12) -> DataFrame:
    """``(person, people)``: about how many names each person can reach in up to ``steps`` listings.

    Every name starts with a sketch of itself.  In each step a person's sketch takes in those
    of the names they list, so only sketches of fixed size travel, whatever the reach.
    """
    names = edges.select("src").unionByName(edges.select(F.col("dst").alias("src"))).distinct()
    onward = edges.unionByName(names.select("src", F.col("src").alias("dst"))).checkpoint()
    known = names.groupBy("src").agg(F.hll_sketch_agg("src", accuracy).alias("reached"))
    for _ in range(steps):
        listed = known.select(F.col("src").alias("dst"), "reached")
        known = onward.join(listed, "dst").groupBy("src").agg(F.hll_union_agg("reached").alias("reached")).checkpoint()
    others = F.greatest(F.hll_sketch_estimate("reached") - 1, F.lit(0))
    return people.join(known.withColumnRenamed("src", "person"), "person", "left").select(
        "person", F.coalesce(others, F.lit(0)).cast("long").alias("people"))
