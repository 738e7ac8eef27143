"""Removing passages that occur more than once anywhere in the corpus, exact to the byte.

A passage counts when a string of `LENGTH` bytes occurs at two places. Comparing every suffix
of the corpus would cost many times its size, so suffixes are compared where they can match:

1. Each window of LENGTH bytes picks an anchor, the `SEED` bytes in it with the smallest hash.
   Equal windows pick equal anchors. Neighbouring windows mostly share theirs and form one
   context. Contexts that occur twice as a whole are repeated from end to end.
2. Different contexts around equal anchors may still share some of their windows. Their bytes
   are brought together by anchor. In each partition, batches of suffixes are sorted by the
   fingerprint of their first LENGTH bytes, scanned against the sorted levels that earlier
   batches left, and merged into them; levels of equal size merge, so that each suffix is
   merged only a logarithmic number of times.
3. Anchors with very many different contexts deal their suffixes out by distance to the anchor
   and by fingerprint instead, so that no partition gets them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.hashing import mix, rolling, slices
from rollbook.settings import work_folder

LENGTH = 400
SEED = 32
# Different contexts of one anchor that a single partition compares.
CONTEXTS = 128
# Suffixes of crowded anchors are dealt out by their distance to the anchor, in steps of STEP,
# and those of each step by fingerprint, so that CROWD contexts at most meet in one part.
STEP = 64
CROWD = 8192
# Buckets of the filter that keeps unaffected texts out of the shuffle: at most so many rows are broadcast.
FILTER_BUCKETS = 1 << 20


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each `width` neighbouring values."""
    count = len(values) - width + 1
    full = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    full[:len(values)] = values
    blocks = full.reshape(-1, width)
    first = np.minimum.accumulate(blocks, axis=1).ravel()
    last = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(last[:count], first[width - 1:width - 1 + count])


def contexts(texts: list[bytes]) -> pd.DataFrame:
    """Contexts of all texts: `row`, anchor `seed`, content hash `ctx`, `at` (anchor), first and last window start `lo`, `hi`."""
    out = [pd.DataFrame({c: np.zeros(0, dtype=np.int64) for c in ("row", "seed", "ctx", "at", "lo", "hi")})]
    for a, b in slices(texts):
        data = np.frombuffer(b"\n".join(texts[a:b]) + b"\n", dtype=np.uint8)
        if len(data) <= LENGTH:
            continue
        begins = np.cumsum([0] + [len(t) + 1 for t in texts[a:b]])
        sums, down = rolling(data, fold_case=False)
        seeds = mix((sums[SEED:] - sums[:-SEED]) * down[:len(data) - SEED + 1])
        bits = np.uint64(len(data).bit_length())
        ordered = seeds >> bits << bits | np.arange(len(seeds), dtype=np.uint64)
        anchor = (_sliding_minimum(ordered, LENGTH - SEED + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        row = np.repeat(np.arange(b - a), np.diff(begins))[:len(anchor)]
        whole = np.arange(len(anchor)) + LENGTH < begins[row + 1]
        edge = np.ones(len(anchor), dtype=bool)
        edge[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | (whole[1:] != whole[:-1])
        lo = np.flatnonzero(edge)
        hi = np.append(lo[1:], len(anchor)) - 1
        lo, hi = lo[whole[lo]], hi[whole[lo]]
        at, start = anchor[lo], begins[row[lo]]
        shape = ((at - lo) << 32 | (hi - lo)).astype(np.uint64)
        ctx = mix(mix((sums[hi + LENGTH] - sums[lo]) * down[lo]) ^ mix(shape))
        out.append(pd.DataFrame({"row": row[lo] + a, "seed": seeds[at].view(np.int64), "ctx": ctx.view(np.int64),
                                 "at": at - start, "lo": lo - start, "hi": hi - start}))
    return pd.concat(out, ignore_index=True)


def suffix_fingerprints(pieces: list[bytes], seed: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint of every window of the pieces, the piece it is in and its start there.

    `seed` is the piece's anchor and `offset` the anchor's place in it; windows only match at
    equal places around equal anchors.
    """
    lengths = np.array([len(p) for p in pieces], dtype=np.int64)
    counts = lengths - LENGTH + 1
    sums, down = rolling(np.frombuffer(b"".join(pieces), dtype=np.uint8), fold_case=False)
    piece = np.repeat(np.arange(len(pieces)), counts)
    start = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    x = start + np.repeat(np.cumsum(lengths) - lengths, counts)
    place = (offset[piece] - start).astype(np.uint64) ^ seed.view(np.uint64)[piece]
    return mix(mix((sums[x + LENGTH] - sums[x]) * down[x]) ^ mix(place)), piece, start


class SuffixLevels:
    """A family of sorted suffix arrays whose sizes grow geometrically."""

    def __init__(self) -> None:
        self.levels: list[list[np.ndarray]] = []
        self.found: list[np.ndarray] = []

    def add(self, prints: np.ndarray, doc: np.ndarray, start: np.ndarray) -> None:
        """Scan a batch against itself and all levels, then merge it in."""
        order = np.argsort(prints, kind="stable")
        new = [prints[order], doc[order], start[order], np.zeros(len(order), dtype=bool)]
        same = new[0][1:] == new[0][:-1]
        new[3][1:] |= same
        new[3][:-1] |= same
        for level in self.levels:
            at = np.minimum(np.searchsorted(level[0], new[0]), len(level[0]) - 1)
            hit = level[0][at] == new[0]
            new[3] |= hit
            level[3][at[hit]] = True
        while self.levels and len(self.levels[-1][0]) <= 2 * len(new[0]):
            old = self.levels.pop()
            both = [np.concatenate(pair) for pair in zip(old, new, strict=True)]
            order = np.argsort(both[0], kind="stable")
            new = [column[order] for column in both]
        if len(new[0]):
            self.levels.append(new)

    def repeated(self) -> pd.DataFrame:
        """Byte ranges `doc`, `a`, `b` covered by windows that occurred twice or more."""
        doc = np.concatenate([level[1][level[3]] for level in self.levels] or [np.zeros(0, np.int64)])
        start = np.concatenate([level[2][level[3]] for level in self.levels] or [np.zeros(0, np.int64)])
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order]
        first = np.ones(len(doc), dtype=bool)
        first[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + LENGTH)
        at = np.flatnonzero(first)
        last = np.append(at[1:], len(doc)) - 1 if len(doc) else at
        return pd.DataFrame({"doc": doc[at], "a": start[at], "b": start[last] + LENGTH})


def _find_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = contexts([_bytes(t) for t in batch["text"]])
        found["doc"] = batch["doc"].to_numpy()[found["row"]]
        yield found.drop(columns="row")


def _cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bytes of the wanted contexts; for crowded anchors, their suffixes packed by part."""
    for batch in batches:
        for begin in range(0, len(batch), 256):
            part = batch.iloc[begin:begin + 256]
            rows, packed = [], []
            for doc, text, wanted in zip(part["doc"], part["text"], part["wanted"], strict=True):
                data = _bytes(text)
                for w in wanted:
                    piece = (w["seed"], doc, w["lo"], w["at"] - w["lo"], data[w["lo"]:w["hi"] + LENGTH])
                    if w["kinds"] > CONTEXTS:
                        packed.append((*piece, -(-w["kinds"] // CROWD)))
                    else:
                        rows.append(piece)
            yield pd.DataFrame(rows, columns=["key", "doc", "lo", "offset", "data"]).assign(packed=False)
            for i in range(0, len(packed), 2048):
                seed, doc, lo, offset, pieces, deals = zip(*packed[i:i + 2048], strict=True)
                seed, offset = np.array(seed, np.int64), np.array(offset, np.int64)
                prints, piece, start = suffix_fingerprints(list(pieces), seed, offset)
                table = np.stack([prints.view(np.int64), np.array(doc, np.int64)[piece], np.array(lo, np.int64)[piece] + start], axis=1)
                steps = ((offset[piece] - start) // STEP).astype(np.uint64) << np.uint64(32)
                number = mix(seed.view(np.uint64)[piece] ^ mix(steps | prints % np.array(deals, np.uint64)[piece])).view(np.int64)
                table, number = table[np.argsort(number, kind="stable")], np.sort(number)
                keys, at = np.unique(number, return_index=True)
                yield pd.DataFrame({"key": keys, "doc": 0, "lo": 0, "offset": 0,
                                    "data": [t.tobytes() for t in np.split(table, at[1:])], "packed": True})


def _scan_levels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    plain, crowded = SuffixLevels(), SuffixLevels()
    for batch in batches:
        for begin in range(0, len(batch), 2048):
            part = batch.iloc[begin:begin + 2048]
            own = part[~part["packed"]]
            if len(own):
                prints, piece, start = suffix_fingerprints(own["data"].tolist(), own["key"].to_numpy(np.int64), own["offset"].to_numpy(np.int64))
                plain.add(prints, own["doc"].to_numpy(np.int64)[piece], own["lo"].to_numpy(np.int64)[piece] + start)
            if part["packed"].any():
                table = np.frombuffer(b"".join(part["data"][part["packed"]]), dtype=np.int64).reshape(-1, 3)
                crowded.add(table[:, 0].copy().view(np.uint64), table[:, 1], table[:, 2])
    yield plain.repeated()
    yield crowded.repeated()


def _without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        spans, kept, sizes = [], [], []
        for text, ranges in zip(batch["text"], batch["ranges"], strict=True):
            data, merged = _bytes(text), []
            for r in ranges if ranges is not None else ():
                if merged and r["a"] <= merged[-1]["b"]:
                    merged[-1]["b"] = max(merged[-1]["b"], r["b"])
                else:
                    merged.append({"a": r["a"], "b": r["b"]})
            edges = [0, *(x for m in merged for x in (m["a"], m["b"])), len(data)]
            spans.append(merged)
            kept.append(b"".join(data[edges[i]:edges[i + 1]] for i in range(0, len(edges), 2)))
            sizes.append(len(data))
        yield pd.DataFrame({"id": batch["id"], "n_bytes": sizes, "removed": spans, "kept": kept})


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a LENGTH-byte string that also starts anywhere else.

    Texts are UTF-8 bytes and matches never cross documents. All occurrences go, the first
    included. Returns one row per input row: the id, `n_bytes`, `removed` (byte ranges a to b,
    end exclusive, in order) and `kept` (the other bytes; a cut can split a character). Null
    and empty texts have no bytes; texts shorter than LENGTH stay whole. Rows equal in id and
    text are copies like any others. Other columns are not read.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "repeated-passages")
    text = F.col(text_col).cast("string")
    own = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(F.col(id_col).cast("string"), text).alias("doc"))
    (own.select("doc", "text").where(F.octet_length("text") >= LENGTH)
     .mapInPandas(_find_contexts, "seed long, ctx long, at int, lo int, hi int, doc long").write.parquet(f"{folder}/contexts"))
    found = spark.read.parquet(f"{folder}/contexts")

    (found.groupBy("seed", "ctx").agg(F.count("*").alias("n"), F.min(F.struct("doc", "lo", "hi", "at")).alias("one"))
     .write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    whole = (found.join(distinct.where("n > 1").select("seed", "ctx"), ["seed", "ctx"])
             .select("doc", F.col("lo").alias("a"), (F.col("hi") + LENGTH).alias("b")))

    several = distinct.groupBy("seed").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = (distinct.join(several, "seed")
              .select("one.doc", F.struct("seed", "one.lo", "one.hi", "one.at", "kinds").alias("w"))
              .groupBy("doc").agg(F.collect_list("w").alias("wanted")))
    wanted.write.parquet(f"{folder}/wanted")
    wanted = spark.read.parquet(f"{folder}/wanted")
    pieces = (_touched(own, wanted, "left_semi").select("doc", "text").join(wanted, "doc")
              .mapInPandas(_cut_out, "key long, doc long, lo int, offset int, data binary, packed boolean"))
    partly = pieces.repartition("key", "packed").mapInPandas(_scan_levels, "doc long, a int, b int")

    (whole.union(partly).groupBy("doc").agg(F.array_sort(F.collect_set(F.struct("a", "b"))).alias("ranges"))
     .write.parquet(f"{folder}/ranges"))
    ranges = spark.read.parquet(f"{folder}/ranges")
    none = F.lit(None).cast("array<struct<a:int,b:int>>")
    cut = (_touched(own, ranges, "left_semi").join(ranges, "doc", "left").select("id", "text", "ranges")
           .union(_touched(own, ranges, "left_anti").select("id", "text", none)))
    kind = docs.schema[id_col].dataType.simpleString()
    return (cut.mapInPandas(_without, f"id {kind}, n_bytes long, removed array<struct<a:int,b:int>>, kept binary")
            .withColumnRenamed("id", id_col))


def _touched(own: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Texts that may (left_semi) or can't (left_anti) have their key in `keys`, told without a shuffle."""
    buckets = keys.select(F.pmod(F.xxhash64("doc"), F.lit(FILTER_BUCKETS)).alias("bucket")).distinct()
    return own.withColumn("bucket", F.pmod(F.xxhash64("doc"), F.lit(FILTER_BUCKETS))).join(F.broadcast(buckets), "bucket", how)
