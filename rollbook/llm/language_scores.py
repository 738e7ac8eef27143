"""How likely texts are under a model of word pairs learned from a corpus.

Counts of word pairs are kept in a log-frequency Bloom filter: a pair counted c times is entered
under the levels 1 to 1 + floor(log2 c), and its count is read back by asking for level after level
until one is missing. A false answer can only raise a count, and rarely does. The filter is cut into
blocks that are built apart and grow in number with the corpus. Words have exact counts.

Filter and word counts go to every machine as files, which its workers map into memory and share.
They are written piece by piece, so neither the driver nor a worker holds the model. A model of more
than `limit` bytes stays in tables, and word pairs are joined with their counts; the probabilities are
the same but for the filter's false answers. That takes far more disk.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from rollbook.llm.batches import bounded_parts
from rollbook.llm.hashing import mix, slices, word_hashes
from rollbook.settings import work_folder

# Weight of the word-pair estimate; the rest goes to the word's own frequency.
PAIR_WEIGHT = 0.4
# Bits per entry and bits set by each: about 1 false answer in 100.
ENTRY_BITS = 10
PROBES = 6
# Words of the corpus for each block of the filter.
BLOCK_WORDS = 1_000_000
# Largest model that every machine gets as files; it takes about an eighth of the corpus.
LIMIT_BYTES = 8 * 1024 ** 3
# Text bytes that a worker counts, and scores, together.
COUNTED_TOGETHER = 6_000_000
SCORED_TOGETHER = 1_500_000
# Stands after the last word of every text, and so before the first word of the next.
END = mix(np.array([12345], dtype=np.uint64))[0]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, of the pairs they close, and where each text begins."""
    whole = [t or b"" for t in texts]
    parts, lengths = [], []
    for a, b in slices(whole):
        hashes, bounds = word_hashes(whole[a:b])
        parts.append(np.insert(hashes, bounds[1:], END))
        lengths.append(np.diff(bounds) + 1)
    tokens, lengths = np.concatenate(parts), np.concatenate(lengths)
    return tokens, mix(_before(tokens) * _STEP + tokens), np.cumsum(lengths) - lengths


def _before(tokens: np.ndarray) -> np.ndarray:
    """What stands before each token; the last token is an end, as before every text."""
    return np.roll(tokens, 1)


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, counts = np.unique(values, return_counts=True)
    return found.view(np.int64), counts.astype(np.int64)


def _texts(docs: DataFrame, text_col: str, *others: str) -> DataFrame:
    return docs.selectExpr(f"cast(cast(`{text_col}` as string) as binary) as text", *others)


def word_counts(corpus: DataFrame, text_col: str = "text") -> DataFrame:
    """`word` (a hash) and `n` for every word of the corpus and the end of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in bounded_parts(batches, 0, COUNTED_TOGETHER):
            tokens, _, _ = _tokens(part.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in _counted(tokens)], ["word", "n"])

    return _texts(corpus, text_col).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _pair_lists(corpus: DataFrame, blocks: int, text_col: str) -> DataFrame:
    """Counted pairs of the corpus, packed by block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in bounded_parts(batches, 0, COUNTED_TOGETHER):
            _, pairs, _ = _tokens(part.column(0).to_pylist())
            pairs, counts = np.unique(pairs, return_counts=True)
            block = (pairs % np.uint64(blocks)).astype(np.int64)
            order = np.argsort(block, kind="stable")
            used, starts = np.unique(block[order], return_index=True)
            packed = [[p.tobytes() for p in np.split(a[order], starts[1:])] for a in (pairs, counts.astype(np.uint32))]
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(p, pa.binary()) for p in packed)], ["block", "pairs", "counts"])

    return _texts(corpus, text_col).mapInArrow(run, "block long, pairs binary, counts binary")


def _merged(lists: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of one block and their levels."""
    pairs, inverse = np.unique(np.frombuffer(b"".join(lists["pairs"]), np.uint64), return_inverse=True)
    counts = np.bincount(inverse, weights=np.frombuffer(b"".join(lists["counts"]), np.uint32))
    return pairs, np.floor(np.log2(counts)).astype(np.int64) + 1


def _places(pairs: np.ndarray, level: int | np.ndarray, bits: int | np.ndarray) -> Iterator[np.ndarray]:
    """The bits that stand for each pair at a level."""
    first = mix(pairs + np.atleast_1d(level).astype(np.uint64) * _STEP)
    second = mix(first) | np.uint64(1)
    for probe in range(PROBES):
        yield ((first + np.uint64(probe) * second) % np.asarray(bits, dtype=np.uint64)).astype(np.int64)


def _filled(lists: pd.DataFrame) -> pd.DataFrame:
    """The filter of one block."""
    pairs, levels = _merged(lists)
    entries = np.repeat(pairs, levels)
    level = np.arange(1, len(entries) + 1) - np.repeat(np.cumsum(levels) - levels, levels)
    size = 8 * math.ceil(ENTRY_BITS * len(entries) / 8)
    marks = np.zeros(size, dtype=bool)
    for places in _places(entries, level, size):
        marks[places] = True
    return pd.DataFrame({"block": lists["block"].iloc[:1], "marks": [np.packbits(marks).tobytes()]})


def _shared_files(pieces: DataFrame, *columns: str) -> tuple[list[str], list[tuple[int, int]]]:
    """Send the bytes in each of `columns` to every machine as a file.

    Returns the files' names, and the `block` and size of each piece of the first.
    One partition at a time passes through the driver.
    """
    made = [tempfile.mkstemp(prefix="language-model-", dir=SparkFiles.getRootDirectory()) for _ in columns]
    files, sizes = [os.fdopen(handle, "wb") for handle, _ in made], []
    for block, *row in pieces.select("block", *columns).toLocalIterator():
        sizes.append((block, len(row[0])))
        for file, piece in zip(files, row, strict=True):
            file.write(piece)
    for file, (_, path) in zip(files, made, strict=True):
        file.close()
        pieces.sparkSession.sparkContext.addFile(path)
    return [os.path.basename(path) for _, path in made], sizes


def _mapped(name: str, kind: type) -> np.ndarray:
    """The values in a shared file, read as they are needed."""
    path = SparkFiles.get(name)
    return np.asarray(np.memmap(path, dtype=kind, mode="r")) if os.path.getsize(path) else np.zeros(0, dtype=kind)


def _packed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of words and their counts."""
    for batch in batches:
        packed = [pa.array([c.to_numpy().tobytes()], pa.binary()) for c in batch.columns]
        yield pa.RecordBatch.from_arrays([pa.array([0], pa.int64()), *packed], ["block", "words", "counts"])


class PairFilter:
    """All blocks in one row of bytes; `pieces` has their numbers and sizes in that order."""

    def __init__(self, marks: np.ndarray, pieces: list[tuple[int, int]], blocks: int):
        self.marks = marks
        self.sizes, self.starts = np.zeros((2, blocks), dtype=np.int64)
        numbers, lengths = np.array(pieces, dtype=np.int64).reshape(-1, 2).T
        self.sizes[numbers], self.starts[numbers] = 8 * lengths, 8 * (np.cumsum(lengths) - lengths)

    def levels(self, pairs: np.ndarray) -> np.ndarray:
        """Highest level of each pair without a gap below, 0 for pairs that were never counted."""
        found = np.zeros(len(pairs), dtype=np.int64)
        block = (pairs % np.uint64(len(self.sizes))).astype(np.int64)
        left = np.flatnonzero(self.sizes[block] > 0)
        while len(left):
            level = found[left[0]] + 1
            sizes, starts = self.sizes[block[left]], self.starts[block[left]]
            there = np.ones(len(left), dtype=bool)
            for places in _places(pairs[left], level, sizes):
                places += starts
                there &= (self.marks[places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1).astype(bool)
            left = left[there]
            found[left] = level
        return found


def _level_count(level):
    """Typical count of a level, which covers the counts from 2^(level - 1) to 2^level - 1."""
    return np.where(level > 1, 1.4 * 2.0 ** (level - 1), level)


def scored_texts(docs: DataFrame, corpus: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 pair_weight: float = PAIR_WEIGHT, limit: int = LIMIT_BYTES) -> DataFrame:
    """Log10 probability of every row's whole text under a model of `corpus`.

    Returns the id, `n_tokens` (words and one end), `n_known` (those that the corpus holds),
    `train_tokens` (all of the corpus), `base_score` (by single words with one added to every
    count) and `score` (by word pairs, mixed with the single words' estimate). Words are
    separated by ASCII white space, and A-Z count as small letters. Null and empty texts are one
    end. An empty corpus knows nothing: every token then has probability 1. Rows keep their
    number and repeats; other columns are not read.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "language-scores")
    word_counts(corpus, text_col).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    blocks = max(1, math.ceil(total / BLOCK_WORDS))
    lists = _pair_lists(corpus, blocks, text_col)
    rows = _texts(docs, text_col, f"`{id_col}` as id")
    if 16 * distinct <= limit:
        lists.groupBy("block").applyInPandas(_filled, "block long, marks binary").write.parquet(f"{folder}/filter")
        marks = spark.read.parquet(f"{folder}/filter")
        size = marks.agg(F.coalesce(F.sum(F.length("marks")), F.lit(0))).first()[0]
        if 16 * distinct + size <= limit:
            packed = words.select("word", "n").orderBy("word").mapInArrow(_packed_words, "block long, words binary, counts binary")
            (known, counts), _ = _shared_files(packed, "words", "counts")
            (bits,), pieces = _shared_files(marks, "marks")
            model = (known, counts, bits, pieces, blocks)
            return _scored_by_filter(rows, model, total, distinct, pair_weight).withColumnRenamed("id", id_col)
    return _scored_by_joins(rows, words, lists, total, distinct, pair_weight, folder).withColumnRenamed("id", id_col)


def _scored_by_filter(rows: DataFrame, model: tuple, total: int, distinct: int, weight: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, own_counts, bits, pieces, blocks = model
        words, counts = _mapped(known, np.int64), _mapped(own_counts, np.int64)
        pair_filter = PairFilter(_mapped(bits, np.uint8), pieces, blocks)
        for part in bounded_parts(batches, 0, SCORED_TOGETHER):
            tokens, pairs, starts = _tokens(part.column(0).to_pylist())
            asked, inverse = np.unique(tokens.view(np.int64), return_inverse=True)
            at = np.minimum(np.searchsorted(words, asked), len(words) - 1)
            own = np.where(words[at] == asked, counts[at], 0)[inverse] if distinct else np.zeros(len(tokens))
            before = _before(own)
            base = (own + 1) / (total + distinct + 1)
            share = np.minimum(_level_count(pair_filter.levels(pairs)) / np.maximum(before, 1), 1)
            best = np.where(before > 0, weight * share + (1 - weight) * base, base)
            sums = [np.add.reduceat(x, starts) for x in ((own > 0).astype(np.int64), np.log10(base), np.log10(best))]
            yield pa.RecordBatch.from_arrays(
                [part.column(1), pa.array(np.diff(starts, append=len(tokens))), pa.array(sums[0]),
                 pa.array(np.full(len(starts), total)), pa.array(sums[1]), pa.array(sums[2])],
                ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _scored_by_joins(rows: DataFrame, words: DataFrame, lists: DataFrame, total: int, distinct: int, weight: float, folder: str) -> DataFrame:
    spark, kind = rows.sparkSession, rows.schema["id"].dataType.simpleString()

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for part in bounded_parts(batches, 0):
            tokens, pairs, starts = _tokens(part.column(0).to_pylist())
            lengths = np.diff(starts, append=len(tokens))
            row = np.repeat(np.arange(len(starts)), lengths)
            hashes = (pa.array(a.view(np.int64)) for a in (tokens, _before(tokens), pairs))
            yield pa.RecordBatch.from_arrays([pa.array(row + number), part.column(1).take(pa.array(row)), *hashes],
                                             ["row", "id", "word", "before", "pair"])
            number += len(starts)

    def counted(block: pd.DataFrame) -> pd.DataFrame:
        pairs, levels = _merged(block)
        return pd.DataFrame({"pair": pairs.view(np.int64), "level_count": _level_count(levels)})

    rows.mapInArrow(listed, f"row long, id {kind}, word long, before long, pair long").write.parquet(f"{folder}/tokens")
    found = lists.groupBy("block").applyInPandas(counted, "pair long, level_count double")
    own, before, level = (F.coalesce(c, F.lit(0)) for c in ("own", "earlier", "level_count"))
    base = (own + 1) / F.lit(total + distinct + 1)
    share = F.least(level / F.greatest(before, F.lit(1)), F.lit(1.0))
    return (spark.read.parquet(f"{folder}/tokens")
            .join(words.select("word", F.col("n").alias("own")), "word", "left")
            .join(words.select(F.col("word").alias("before"), F.col("n").alias("earlier")), "before", "left")
            .join(found, "pair", "left")
            .groupBy("row").agg(F.first("id").alias("id"), F.count("*").alias("n_tokens"), F.count_if(own > 0).alias("n_known"),
                                F.lit(total).cast("long").alias("train_tokens"), F.sum(F.log10(base)).alias("base_score"),
                                F.sum(F.log10(F.when(before > 0, F.lit(weight) * share + F.lit(1 - weight) * base).otherwise(base))).alias("score"))
            .drop("row"))
