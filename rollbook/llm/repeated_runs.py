"""Stretches of a text that repeat the same words over and over, as looping generators and broken exports write them.

A diagonal is a distance (lag) at which words are compared: while each word equals the one `lag`
places before, the diagonal's match grows by one; at the first word that differs it ends, and if it
is long enough its run is reported at once. Only diagonals that can become runs are opened: those
where the 16 (then 32, 64, ...) words from here on stood at that lag before and nowhere nearer. So a
frequent word opens nothing by itself, and work stays near the number of words whatever they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm.batches import bounded_parts

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _first_difference(words: np.ndarray, at: int, lag: int) -> int:
    """First position from `at` on whose word differs from the one `lag` places before."""
    step = 64
    while at < len(words):
        end = min(at + step, len(words))
        differs = words[at:end] != words[at - lag:end - lag]
        if differs.any():
            return at + int(differs.argmax())
        at, step = end, step * 2
    return at


def _openings(words: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Positions and lags where a diagonal opens, every run's own among them.

    Windows are named by joining the names of their halves, and only windows that occur again
    are kept. A run of period p holds a window of p to 2 p words (16 at least) one period after
    its start, and inside a run such a window's nearest earlier copy is exactly p words back.
    """
    names, at, size = words, np.arange(len(words)), 1
    while len(at):
        _, inverse, counts = np.unique(names[at], return_inverse=True, return_counts=True)
        again = counts[inverse] > 1
        at, inverse = at[again], inverse[again]
        names = np.full(len(words) + size, -1, dtype=np.int64)
        names[at] = inverse
        if size >= least and len(at):
            order = np.argsort(inverse, kind="stable")
            lags = np.diff(at[order], prepend=0)
            lags[np.diff(inverse[order], prepend=-1) != 0] = 0
            near = np.zeros(len(words) + 1, dtype=np.int64)
            near[at[order]] = np.where(lags <= size, lags, 0)
            if size > least:
                near[near <= size // 2] = 0
            opened = np.flatnonzero((near[:-1] > 0) & (near[:-1] != np.roll(near, 1)[:-1]))
            yield from zip(opened.tolist(), near[opened].tolist(), strict=True)
        # A window of twice the size occurs again only if both of its halves do.
        at = at[names[at + size] >= 0]
        joined = names[at] * len(words) + names[at + size]
        names = np.full(len(words), -1, dtype=np.int64)
        names[at] = joined
        size *= 2


def word_runs(words: np.ndarray, shortest: int = 24, times: int = 3) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in a row of word numbers, by start, then period.

    A run keeps its smallest period for at least `shortest` words and `times` periods (3 or
    more), and no neighbouring word extends it.
    """
    runs = []
    if len(words) >= shortest:
        for at, lag in _openings(words, 1 << max(0, (2 * shortest // 3).bit_length() - 1)):
            length = _first_difference(words, at, lag) - at + lag
            if length >= max(shortest, times * lag):
                runs.append((at - lag, length, lag))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def repeated_runs(docs: DataFrame, shortest: int = 24, times: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of every row's whole text, and the text with each run cut to its first period.

    Returns the id, `runs` (array of start, length and period, in words, by start, then period)
    and `collapsed` (the words that stay, joined by one space). Words are separated by ASCII
    white space and compared byte by byte. Null, empty and short texts have no runs; a null text
    collapses to an empty one. Rows keep their number and repeats; other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in bounded_parts(batches, 1):
            found, texts = [], []
            for text in part.column(1).to_pylist():
                words = (text or b"").split()
                numbers: dict[bytes, int] = {}
                runs = word_runs(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)), shortest, times)
                if runs:
                    stays = np.ones(len(words), dtype=bool)
                    for start, length, period in runs:
                        stays[start + period:start + length] = False
                    words = [words[i] for i in np.flatnonzero(stays).tolist()]
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, RUNS), pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["id", "runs", "collapsed"])

    rows = docs.selectExpr(f"`{id_col}` as id", f"cast(cast(`{text_col}` as string) as binary) as text")
    schema = f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
