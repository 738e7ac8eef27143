"""Near-duplicate documents by counting equal MinHash coordinates.

1. Every document's set of word shingles gets a signature of `COORDINATES` minima. Documents
   with equal sets are one class from here on.
2. The coordinates are cut into bands, and classes are listed under the values of each band.
   Two classes whose sets are similar enough agree on at least `matches` coordinates. The
   others are too few to touch all bands, so the two meet in at least two lists.
3. In each list, members are first compared with one pivot by counting equal coordinates,
   which joins most copies. Then all members that are still in different groups are compared,
   in blocks of bounded size; long lists are first split by a second band. Members connected
   by enough collisions form a family.
4. Families are compared on their full shingle sets, in blocks of bounded size. Links inside
   blocks come first; only members still outside their family's largest group meet the other
   blocks. No list, family or group of copies is ever expanded into all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.components import connected_components
from rollbook.llm.hashing import mix, shingle_sets
from rollbook.llm.scratch import Scratch

COORDINATES = 64
# Members of one family that one task compares at a time, and those that every block shares.
BLOCK = 96
ANCHORS = 32
# Members of one list that are compared by their coordinates at a time.
LIST_BLOCK = 1024
# Buckets of the filter that keeps unrelated texts out of the shuffle: at most so many rows are broadcast.
FILTER_BUCKETS = 1 << 20
_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_SALTS = mix(np.arange(1001, COORDINATES + 1001, dtype=np.uint64))


def required_matches(similarity: float) -> int:
    """Equal coordinates that a pair of this similarity reaches but for about 1 in 100,000."""
    spread = math.sqrt(COORDINATES * similarity * (1 - similarity))
    return max(1, math.floor(COORDINATES * similarity - 4.4 * spread))


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of `similarity` or more.

    Returns one row per input row: the id, `n_shingles`, `component_id` (smallest id reachable
    over links) and `kept` (true for the row whose id that is). Null, empty and blank texts
    have no shingles, link with nothing and are kept. Rows that repeat an id count as one
    document. A row without an id links with nothing and is kept. Other columns are not read.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = scratch.kept(own.mapInPandas(lambda batches: _sketches(batches, words), "id long, n long, f1 long, f2 long, tokens array<long>"))

    usable = sketches.where("n > 0 and id is not null")
    classes = usable.groupBy("n", "f1", "f2").agg(F.min("id").alias("rep"))
    members = usable.select("id", "n", "f1", "f2").join(classes, ["n", "f1", "f2"]).select("id", "rep")
    chosen = classes.select(F.col("rep").alias("id"), F.col("f1").alias("g1"), F.col("f2").alias("g2"))
    signatures = (usable.join(chosen, "id").where("f1 = g1 and f2 = g2")
                  .groupBy(F.col("id").alias("rep")).agg(F.min("tokens").alias("tokens")))
    families = _families(signatures, required_matches(similarity), scratch)
    links = _confirmed(own, families, words, Fraction(str(similarity)), scratch)

    same_set = members.where("id != rep").select(F.col("id").alias("a"), F.col("rep").alias("b"))
    found = connected_components(links.union(same_set), scratch)
    return scratch.result(
        sketches.join(found, sketches.id == found.node, "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                F.coalesce("component", "id").alias("component_id"),
                F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept")))


def _sketches(batches: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 512):
            part = batch.iloc[start:start + 512]
            sets = shingle_sets(part["text"].tolist(), words)
            yield pd.DataFrame({
                "id": part["id"].to_numpy(),
                "n": [len(s) for s in sets],
                "f1": [int(np.bitwise_xor.reduce(s).view(np.int64)) if len(s) else 0 for s in sets],
                "f2": [int(mix(s + np.uint64(77)).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0 for s in sets],
                "tokens": [_tokens(s) for s in sets],
            }).astype({"id": "Int64"})


def _tokens(members: np.ndarray) -> np.ndarray:
    """One number per coordinate, equal for two sets when their minima there are equal."""
    if not len(members):
        return np.zeros(0, dtype=np.int64)
    low = np.full(COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(members), 1024):
        np.minimum(low, (members[start:start + 1024, None] * _FACTORS).min(axis=0), out=low)
    return mix(low ^ _SALTS).view(np.int64)


def _band_keys(matches: int) -> Column:
    """One key per band of coordinates; sets that agree on `matches` coordinates share two keys (one if `matches` is 1).

    They differ in at most `COORDINATES - matches` coordinates, so as many bands at most.
    """
    bands = min(COORDINATES, COORDINATES - matches + 2)
    return F.array(*[F.xxhash64(*[F.get("tokens", F.lit(i)) for i in range(band, COORDINATES, bands)]) for band in range(bands)])


def _families(signatures: DataFrame, matches: int, scratch: Scratch) -> DataFrame:
    """`rep`, `family` of every class that agrees with another on enough coordinates."""
    keys = signatures.select("rep", F.posexplode(_band_keys(matches)).alias("band", "key"))
    pivots = (keys.groupBy("key").agg(F.min(F.struct(F.xxhash64("rep", "key").alias("order"), F.col("rep"))).alias("p"),
                                      F.count("*").alias("size"))
              .where("size > 1").select("key", F.col("p.rep").alias("pivot"), "size"))
    lists = scratch.kept(keys.join(pivots, "key"))
    edges = lists.where("rep != pivot").select("rep", "pivot").distinct()
    agreeing = (edges.join(signatures, "rep")
                .join(signatures.select(F.col("rep").alias("pivot"), F.col("tokens").alias("others")), "pivot")
                .where(F.size(F.array_intersect("tokens", "others")) >= matches))
    found = connected_components(agreeing.select(F.col("rep").alias("a"), F.col("pivot").alias("b")), scratch)
    # A list of two is settled by its pivot; in longer ones, members of different groups have yet to meet.
    labelled = (lists.where("size > 2").join(found, F.col("rep") == F.col("node"), "left")
                .select("key", "band", "rep", F.coalesce("component", "rep").alias("group")))
    rest = _compared(labelled, signatures, matches, scratch)
    found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(rest), scratch)
    return scratch.kept(found.select(F.col("node").alias("rep"), F.col("component").alias("family"))
                       .union(found.select(F.col("component").alias("rep"), F.col("component").alias("family")).distinct()))


def _compared(lists: DataFrame, signatures: DataFrame, matches: int, scratch: Scratch) -> DataFrame:
    """Links `a`, `b` that join different groups of a list, from comparing all their members."""
    unsettled = scratch.kept(_unsettled(lists))
    whole = unsettled
    if matches > 1:
        # Members of a long list meet only where they share a second key.
        later = F.expr("slice(keys, band + 2, size(keys))")
        second = (unsettled.where("chunks > 1").join(signatures.select("rep", _band_keys(matches).alias("keys")), "rep")
                  .select(F.col("key").alias("own"), "band", "rep", "group", F.explode(later).alias("other"))
                  .select(F.xxhash64("own", "other").alias("key"), "band", "rep", "group"))
        whole = unsettled.where("chunks = 1").unionByName(_unsettled(second))
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    chunk = F.pmod(F.xxhash64("rep", F.lit(11)), F.col("chunks")).cast("int")
    # Every member outside a list's largest group meets every block of the list.
    own = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: F.struct(block.alias("block"), c.alias("chunk")))
    every = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(b.alias("block"), chunk.alias("chunk")))
    cells = (whole.withColumn("cell", F.explode(F.when(F.col("group") == F.col("main"), own).otherwise(F.array_union(own, every))))
             .select(F.xxhash64("key", "cell.block", "cell.chunk").alias("cell"), "rep").join(signatures, "rep")
             .repartition("cell").sortWithinPartitions("cell"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _whole_cells(batches):
            cell, reps = part["cell"].to_numpy(), part["rep"].to_numpy(dtype=np.int64)
            # Sixteen bits of a coordinate tell nearly all unequal ones apart, and never equal ones.
            tokens = np.stack(part["tokens"].to_numpy()).astype(np.uint16)
            bounds = np.flatnonzero(np.diff(cell)) + 1
            for a, b in zip([0, *bounds], [*bounds, len(cell)], strict=True):
                if b - a > 1:
                    equal = np.zeros((b - a, b - a), dtype=np.uint8)
                    for column in np.ascontiguousarray(tokens[a:b].T):
                        equal += column[:, None] == column
                    if np.count_nonzero(equal >= matches) > b - a:
                        yield _trees(reps[a:b], equal >= matches)

    return scratch.kept(cells.mapInPandas(run, "a long, b long"))


def _unsettled(lists: DataFrame) -> DataFrame:
    """Members of the lists with several groups: the largest one, and into how many parts all and the others are cut."""
    largest = (lists.groupBy("key", "group").agg(F.count("*").alias("n"))
               .groupBy("key").agg(F.max(F.struct("n", "group")).alias("top"), F.sum("n").alias("all")).where("all > top.n")
               .select("key", F.col("top.group").alias("main"), F.ceil(F.col("all") / LIST_BLOCK).cast("int").alias("blocks"),
                       F.ceil((F.col("all") - F.col("top.n")) / LIST_BLOCK).cast("int").alias("chunks")))
    return lists.join(largest, "key").select("key", "band", "rep", "group", "main", "blocks", "chunks")


def _whole_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows, sorted by `cell`, in batches that never part a cell."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        cell = batch["cell"].to_numpy()
        last = int(np.argmax(cell == cell[-1]))
        if held and (last or held[-1]["cell"].iloc[-1] != cell[0]):
            yield pd.concat([*held, batch.iloc[:last]], ignore_index=True)
            held = []
        elif last:
            yield batch.iloc[:last]
        held.append(batch.iloc[last:])
    if held:
        yield pd.concat(held, ignore_index=True)


def _confirmed(own: DataFrame, families: DataFrame, words: int, similarity: Fraction, scratch: Scratch) -> DataFrame:
    """Links `a`, `b` between classes whose full sets are similar enough, as trees and not as all pairs."""
    bucket = F.pmod(F.xxhash64("id"), F.lit(FILTER_BUCKETS))
    wanted = families.select(F.pmod(F.xxhash64(F.col("rep")), F.lit(FILTER_BUCKETS)).alias("bucket")).distinct()
    sizes = families.groupBy("family").agg(F.count("*").alias("size"))
    texts = own.withColumn("bucket", bucket).join(F.broadcast(wanted), "bucket", "left_semi")
    members = (scratch.kept(texts.join(families.join(sizes, "family"), F.col("id") == F.col("rep"))
                            .select("family", "rep", "size", "text"))
               .withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
               .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")))
    schema = "a long, b long"

    def linked(group: pd.DataFrame) -> pd.DataFrame:
        return _links(group, words, similarity)

    # Anchors go to every block of their family, so that equal groups in different blocks meet.
    anchor = F.pmod(F.xxhash64("rep", F.lit(7)), F.ceil(F.col("size") / ANCHORS)) == 0
    spread = members.withColumn("block", F.explode(F.when(anchor, F.sequence(F.lit(0), F.col("blocks") - 1))
                                                   .otherwise(F.array("block"))))
    inside = scratch.kept(spread.select("family", "block", "rep", "text").groupBy("family", "block").applyInPandas(linked, schema))
    large = members.where("blocks > 1")
    if large.isEmpty():
        return inside

    found = connected_components(inside, scratch)
    labelled = (large.join(found, F.col("rep") == F.col("node"), "left")
                .withColumn("group", F.coalesce("component", "rep")).select("family", "blocks", "block", "rep", "group"))
    largest = (labelled.groupBy("family", "group").agg(F.count("*").alias("n"))
               .groupBy("family").agg(F.max(F.struct("n", "group")).alias("top"), F.sum("n").alias("all"))
               .select("family", F.col("top.group").alias("main"),
                       F.ceil((F.col("all") - F.col("top.n")) / BLOCK).cast("int").alias("chunks")))
    outside = scratch.kept(labelled.join(largest, "family").where("group != main").select("family", "rep").distinct())
    # Every member outside the main group meets every block; a cell holds one chunk of them and one block.
    grid = large.join(largest.where("chunks > 0"), "family")
    chunk = F.pmod(F.xxhash64("rep", F.lit(11)), F.col("chunks")).cast("int")
    cells = (grid.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("family", "block", "chunk", "rep", "text")
             .union(grid.join(outside, ["family", "rep"], "left_semi").withColumn("chunk", chunk)
                    .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                    .select("family", "block", "chunk", "rep", "text")))
    across = cells.groupBy("family", "block", "chunk").applyInPandas(linked, schema)
    return inside.union(scratch.kept(across))


def _links(group: pd.DataFrame, words: int, similarity: Fraction) -> pd.DataFrame:
    """Trees of the links among a bounded group: every member with the smallest it reaches."""
    group = group.drop_duplicates("rep")
    ids = group["rep"].to_numpy(dtype=np.int64)
    sets = shingle_sets(group["text"].tolist(), words)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    codes, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    order = np.argsort(inverse, kind="stable")
    for start in range(0, len(codes), 4096):
        a, b = np.searchsorted(inverse, [start, start + 4096], sorter=order)
        part = order[a:b]
        present = np.zeros((len(sets), 4096), dtype=np.float32)
        present[owner[part], inverse[part] - start] = 1
        common += present @ present.T
    union = sizes[:, None] + sizes[None, :] - common
    near = similarity.denominator * common >= similarity.numerator * union
    return _trees(ids, near)


def _trees(ids: np.ndarray, near: np.ndarray) -> pd.DataFrame:
    """Every member with the smallest id that it reaches over `near`, where that is another's."""
    label = np.arange(len(ids))
    seen = np.zeros(len(ids), dtype=bool)
    for root in np.argsort(ids):
        if seen[root]:
            continue
        reached = np.zeros(len(ids), dtype=bool)
        reached[root] = True
        while True:
            wider = reached | near[reached].any(axis=0)
            if (wider == reached).all():
                break
            reached = wider
        seen |= reached
        label[reached] = root
    moved = label != np.arange(len(ids))
    return pd.DataFrame({"a": ids[moved], "b": ids[label[moved]]})
