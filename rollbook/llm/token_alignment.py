"""How the tokens of two vocabularies cover the same texts: a byte-level BPE and a SentencePiece BPE.

Rows are shuffled by their full text, and every distinct text is encoded and aligned once. How often
two ids are linked counts each text as often as it occurs. The measures then go back to all rows.

Where a space follows a letter, both vocabularies begin a new token, so texts are cut into words there.
A worker encodes and aligns a word once and remembers it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.batches import bounded_parts
from rollbook.llm.byte_bpe import PATTERN
from rollbook.settings import work_folder

# Distinct words that a worker remembers.
REMEMBERED = 200_000
# Links that a worker counts together.
COUNTED_TOGETHER = 4_000_000
# Largest table of linked ids that is sent to the workers whole.
LIMIT_BYTES = 256 * 1024 * 1024
# A word ends where a space follows anything but white space; a last lone space stays with its word.
_WORDS = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
MEASURES = ("n_a", "n_b", "n_groups", "n_links")


def tokenizer_paths(folder: str | None = None) -> tuple[str, str]:
    """Both vocabulary files in a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def byte_level_tokens(path: str) -> dict[bytes, int]:
    """Bytes and ids of a byte-level vocabulary file, which writes every byte as a visible letter."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    return {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}


class Aligner:
    """Encodes words by both vocabularies and remembers how their tokens cover each other."""

    def __init__(self, byte_level: str, pieces: str):
        tokens = byte_level_tokens(byte_level)
        self.first = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.widths_a = np.zeros(max(tokens.values()) + 1, dtype=np.int64)
        self.widths_a[list(tokens.values())] = [len(t) for t in tokens]
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.spelled_b = [bytes([int(n[3:5], 16)]) if self.second.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.widths_b = np.array([len(s) for s in self.spelled_b])
        count = max(len(self.widths_a), len(names))
        # Each id as it is written before another id of its side, the other side, and the next group.
        self.written = np.array([f"{i}{mark}" for mark in ",|;" for i in range(count)], dtype=object)
        self.count = count
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.measures = np.zeros((0, len(MEASURES)), dtype=np.int64)
        self.right = np.zeros(0, dtype=bool)
        self.groups: list[str] = []
        self.links = np.zeros(0, dtype=np.uint64)
        self.starts = np.zeros(1, dtype=np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode and align new words, which all begin with a space."""
        ids_a = [self.first.encode_ordinary(w) for w in words]
        ids_b = self.second.encode([w[1:] for w in words], num_threads=1)
        right = np.array([b"".join([self.spelled_b[i] for i in ids]) == w.encode() for w, ids in zip(words, ids_b, strict=True)])
        n_a, n_b = (np.array([len(i) if r else 0 for i, r in zip(ids, right, strict=True)]) for ids in (ids_a, ids_b))
        flat_a, flat_b = (np.fromiter((i for part, r in zip(ids, right, strict=True) if r for i in part), np.int64) for ids in (ids_a, ids_b))
        ends_a, ends_b = np.cumsum(self.widths_a[flat_a]), np.cumsum(self.widths_b[flat_b])
        # A pair of overlapping tokens covers one stretch between neighbouring ends of either side.
        ends = np.union1d(ends_a, ends_b)
        at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        words_a = np.repeat(np.arange(len(words)), n_a)
        n_links = np.bincount(words_a[at_a], minlength=len(words))
        n_groups = np.bincount(words_a[np.searchsorted(ends_a, shared)], minlength=len(words))

        # Written in the order of groups, side A before side B; the last of each side has its own mark.
        group = np.concatenate([np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)])
        side = np.repeat([0, 1], [len(flat_a), len(flat_b)])
        last = np.isin(np.concatenate([ends_a, ends_b]), shared)
        order = np.lexsort((side, group))
        written = self.written[(np.concatenate([flat_a, flat_b]) + self.count * last * (1 + side))[order]].tolist()
        cuts = np.cumsum(n_a + n_b).tolist()
        self.groups += ["".join(written[a:b]) for a, b in zip([0, *cuts], cuts, strict=False)]

        self.measures = np.concatenate([self.measures, np.stack([n_a, n_b, n_groups, n_links], axis=1)])
        self.right = np.concatenate([self.right, right])
        self.links = np.concatenate([self.links, (flat_a[at_a] << 32 | flat_b[at_b]).astype(np.uint64)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(n_links)])

    def align(self, texts: list[str]) -> Iterator[tuple[np.ndarray, str, np.ndarray, np.ndarray]]:
        """Measures, groups, distinct links and how often each occurs, for every text."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        cut = [_WORDS.split(" " + t) for t in texts]
        known = len(self.numbers)
        used = [np.fromiter((self.numbers.setdefault(w, len(self.numbers)) for w in words), np.int64, len(words)) for words in cut]
        if len(self.numbers) > known:
            self.learn(list(self.numbers)[known:])
        for words in used:
            if self.right[words].all():
                lengths = self.starts[words + 1] - self.starts[words]
                at = np.repeat(self.starts[words] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
                yield self.measures[words].sum(axis=0), "".join([self.groups[w] for w in words.tolist()])[:-1], *np.unique(self.links[at], return_counts=True)
            else:
                yield np.zeros(len(MEASURES), dtype=np.int64), "", np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def aligned_texts(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text",
                  detail: Column | str = "groups", limit: int = LIMIT_BYTES) -> DataFrame:
    """Tokens of every row's whole text in both vocabularies, and how they are linked.

    The byte-level vocabulary (A) reads a space and the text, and the SentencePiece model (B)
    the text. Stretches of bytes after which tokens of both end are groups. Two tokens are linked
    where their bytes overlap, and two ids are linked in a corpus as often as rows hold them so.

    Returns the id, `n_a`, `n_b`, `n_groups`, `n_links`, `n_best` (links whose count is the
    highest of their A id), `count_sum` (all links' counts) and `groups`, written as
    `a1,a2|b1;a3|b2,b3`: column `detail`, which may be another expression of `groups`. Null and empty texts, and texts
    that the pieces do not spell as they are, have no tokens: zeros, and an empty text as
    `detail`. Both files must be readable by every worker. Rows keep their number and repeats;
    other columns are not read.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "token-alignment")
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), F.when(text != "", F.sha2(text, 256)).alias("key"))
    # Grouping by the text shuffles each distinct text of a task once, however many copies there are.
    distinct = docs.select(text.alias("text")).where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    (distinct.mapInArrow(lambda batches: _aligned(batches, byte_level, pieces),
                         f"text string, copies long, {', '.join(f'{m} long' for m in MEASURES)}, groups string, links binary, times binary")
     .select(F.sha2("text", 256).alias("key"), "copies", *MEASURES, F.when(F.col("n_a") > 0, F.col(detail) if isinstance(detail, str) else detail).otherwise("").alias("detail"), "links", "times")
     .write.option("compression", "zstd").parquet(f"{folder}/texts"))
    texts = spark.read.parquet(f"{folder}/texts")
    _link_counts(texts).write.parquet(f"{folder}/links")
    counted = _with_counts(texts, spark.read.parquet(f"{folder}/links"), limit)
    numbers = [F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in (*MEASURES, "n_best", "count_sum")]
    return rows.join(counted, "key", "left").select(F.col("id").alias(id_col), *numbers, F.coalesce("detail", F.lit("")).alias("detail"))


def _aligned(batches: Iterator[pa.RecordBatch], byte_level: str, pieces: str) -> Iterator[pa.RecordBatch]:
    aligner = _aligner(byte_level, pieces)
    for part in bounded_parts(batches, 0, 2_000_000):
        measures, groups, links, times = zip(*aligner.align(part.column(0).to_pylist()), strict=True)
        yield pa.RecordBatch.from_arrays(
            [*part.columns, *(pa.array(m) for m in np.stack(measures, axis=1)), pa.array(groups, pa.string()),
             pa.array([a.tobytes() for a in links], pa.binary()), pa.array([a.astype(np.uint32).tobytes() for a in times], pa.binary())],
            ["text", "copies", *MEASURES, "groups", "links", "times"])


def _link_counts(texts: DataFrame) -> DataFrame:
    """How many rows hold each link, in `link` and `n`, and whether that is the most of its A id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in bounded_parts(batches, 1, 8 * COUNTED_TOGETHER):
            links = [np.frombuffer(a, np.uint64) for a in part.column(1).to_pylist()]
            found, inverse = np.unique(np.concatenate(links), return_inverse=True)
            counts = np.bincount(inverse, weights=np.repeat(part.column(0).to_numpy(), [len(a) for a in links]))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts.astype(np.int64))], ["link", "n"])

    counts = texts.select("copies", "links").mapInArrow(run, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(F.shiftright("link", 32))))


def _with_counts(texts: DataFrame, counts: DataFrame, limit: int) -> DataFrame:
    """The distinct texts with `n_best` and `count_sum`, by a table of counts that is sent out or, beyond `limit` bytes, joined."""
    kept = ["key", *MEASURES, "detail"]
    if 17 * counts.count() <= limit:
        table = counts.toArrow().sort_by("link")
        known = texts.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("link", "n", "best")])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            links, counts, best = known.value
            for part in bounded_parts(batches, len(kept)):
                sums = []
                for own, times in zip(part.column("links").to_pylist(), part.column("times").to_pylist(), strict=True):
                    at, times = np.searchsorted(links, np.frombuffer(own, np.int64)), np.frombuffer(times, np.uint32).astype(np.int64)
                    sums.append((int(times @ best[at]), int(times @ counts[at])))
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *(pa.array(s, pa.int64()) for s in zip(*sums, strict=True))],
                                                 [*kept, "n_best", "count_sum"])

        fields = ", ".join(f"{name} {texts.schema[name].dataType.simpleString()}" for name in kept)
        return texts.select(*kept, "links", "times").mapInArrow(run, f"{fields}, n_best long, count_sum long")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in bounded_parts(batches, 1):
            links = [np.frombuffer(a, np.int64) for a in part.column(1).to_pylist()]
            times = np.frombuffer(b"".join(part.column(2).to_pylist()), np.uint32).astype(np.int64)
            keys = part.column(0).take(pa.array(np.repeat(np.arange(len(links)), [len(a) for a in links])))
            yield pa.RecordBatch.from_arrays([keys, pa.array(np.concatenate(links)), pa.array(times)], ["key", "link", "times"])

    sums = (texts.select("key", "links", "times").mapInArrow(listed, "key string, link long, times long").join(counts, "link")
            .groupBy("key").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")))
    return texts.select(*kept).join(sums, "key", "left")
