"""Mixing sources to target weights without sorting documents.

Every document gets a fixed pseudo-random key. A source takes the documents below a threshold
key, and the threshold comes from nested histograms: word counts are summed by source and key
bucket, the bucket where the budget runs out is found, and only that bucket is split further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.settings import broadcast_bounded, materialize

KEY_BITS = 40
LEVEL_BITS = 8
WORD = r"[^\x20\x09-\x0D]+"


def order_key(id_col: str | Column, seed: int = 0) -> Column:
    """Fixed pseudo-random key of a document in [0, 2^KEY_BITS)."""
    return F.xxhash64(F.lit(seed), id_col).bitwiseAND(F.lit((1 << KEY_BITS) - 1))


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             seed: int = 0) -> DataFrame:
    """`id`, `source`, `size` (words; 0 for null or blank text) and `key` of every row, stored once."""
    return materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        order_key(id_col, seed).alias("key")))


def mixing_plan(sized: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (3, 1, 2),
                most_copies: float = 2.0) -> DataFrame:
    """One row per source: how often its documents are taken.

    Sources in code point order, null last, weigh `weights`, repeating, and share `share` times
    all words. A source gets at most `most_copies` times its own words; what it leaves goes to
    the others by weight. Columns: `source`, `source_size`, `target`, `copies` (of every
    document), and `below`: documents with a smaller key get one copy more, and those with just
    that key do if `edge` is true, which is when the source then ends nearer to its target.
    Sources without words get target 0. An empty table gives an empty plan.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # The windows below hold one row per source, never documents.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * F.lit(float(most_copies))
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    before, after = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    targets = (
        totals.withColumn("place", place).withColumn("cap", cap)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                           (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        # Words per unit of weight if every source with a smaller ratio is at its cap.
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after))
        .withColumn("open", F.when(F.col("cap") > F.col("weight") * F.col("level"), F.struct(F.col("cap") / F.col("weight"), F.col("place"), F.col("level").alias("level"))))
        .withColumn("level", F.min("open").over(everything)["level"])
        .withColumn("target", F.coalesce(F.least("cap", F.col("weight") * F.col("level")), F.col("cap")))
        .withColumn("copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
        .withColumn("left", F.col("target") - F.col("copies") * F.col("source_size"))
        .select("source", "source_size", "target", "copies", "left", F.lit(0).cast("long").alias("below"))
    )
    plan = _beside_documents(materialize(targets))
    for shift in range(KEY_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        plan = _beside_documents(materialize(_refined(sized, plan, shift)))
    edge = (sized.join(plan.select(F.col("source").alias("own"), "below"), F.col("source").eqNullSafe(F.col("own")) & (F.col("key") == F.col("below")))
            .groupBy("own").agg(F.sum("size").alias("edge_size")))
    return _beside_documents(materialize(
        plan.join(edge, F.col("source").eqNullSafe(F.col("own")), "left")
        .select("source", "source_size", "target", "copies", "below",
                F.coalesce(F.col("edge_size") < 2 * F.col("left"), F.lit(False)).alias("edge"))))


def _beside_documents(plan: DataFrame) -> DataFrame:
    """Broadcast a stored plan if its measured size allows, so that a large source's documents stay spread.

    With more sources than that, documents are shuffled by source and Spark splits the large ones.
    """
    rows, name = plan.agg(F.count("*"), F.max(F.octet_length("source"))).first()
    return broadcast_bounded(plan, rows, 128 + (name or 0))


def _refined(sized: DataFrame, plan: DataFrame, shift: int) -> DataFrame:
    """Narrow each source's boundary bucket to one of the 2^LEVEL_BITS buckets inside it."""
    inside = F.shiftright(F.col("key"), shift + LEVEL_BITS) == F.shiftright(F.col("below"), shift + LEVEL_BITS)
    sums = (sized.join(plan.select(F.col("source").alias("own"), "below"), F.col("source").eqNullSafe(F.col("own")) & inside)
            .groupBy("own", F.shiftright("key", shift).alias("bucket")).agg(F.sum("size").alias("size")))
    upto = F.sum("size").over(Window.partitionBy("own").orderBy("bucket"))
    reached = (sums.withColumn("upto", upto)
               .join(plan.select("source", "left"), F.col("own").eqNullSafe(F.col("source")))
               .where(F.col("upto") > F.col("left"))
               .groupBy("own").agg(F.min(F.struct("bucket", (F.col("upto") - F.col("size")).alias("spent"))).alias("hit")))
    # With no bucket over budget the whole range fits: the boundary moves to its end.
    end = F.shiftleft(F.shiftright("below", shift + LEVEL_BITS) + 1, shift + LEVEL_BITS) - 1
    return (plan.join(reached, F.col("source").eqNullSafe(F.col("own")), "left")
            .select("source", "source_size", "target", "copies",
                    (F.col("left") - F.coalesce(F.col("hit.spent"), F.lit(0))).alias("left"),
                    F.coalesce(F.shiftleft(F.col("hit.bucket"), shift), end).alias("below")))


def copies_taken(key: Column) -> Column:
    """Copies of a document with this key, in a row joined with its source's plan."""
    extra = (key < F.col("below")) | (F.col("edge") & (key == F.col("below")))
    return F.col("copies") + F.when(extra, 1).otherwise(0)


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    share: float = 1.5, weights: tuple[int, ...] = (3, 1, 2), most_copies: float = 2.0,
                    seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns."""
    plan = mixing_plan(measured(docs, id_col, text_col, source_col, seed), share, weights, most_copies)
    plan = plan.select(F.struct(*plan.columns).alias("mixing_plan"))
    key = order_key(docs[id_col], seed)
    p = F.col("mixing_plan")
    extra = (key < p["below"]) | (p["edge"] & (key == p["below"]))
    taken = p["copies"] + F.when(extra, 1).otherwise(0)
    return (docs.join(plan, docs[source_col].cast("string").eqNullSafe(p["source"]))
            .withColumn("mixing_copy", F.explode(F.when(taken > 0, F.sequence(F.lit(1), taken))))
            .select(*[docs[c] for c in docs.columns]))
