"""Byte-level BPE: token ids of whole texts, and texts back from ids.

New pieces of a batch are encoded together. An inverted index from merge rank to the positions
of its pairs applies every merge in rank order over all pieces at once; after a merge only the
pairs next to the merged positions change.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

# How text is split before merging, for GPT-2 style vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct pieces that a worker remembers between batches, and that it encodes together.
REMEMBERED = 100_000
TOGETHER = 150_000
# Bytes of text that a worker holds as Python objects, with their pieces and ids, at a time.
AT_A_TIME = 6_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file (base64 token, blank, rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class MergeReplay:
    """Encodes many pieces together by replaying merges in rank order."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_to_id = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = sorted((ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items()
                       for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        self.pair_keys = np.array([k for k, _ in pairs], dtype=np.int64)
        self.pair_ranks = np.array([r for _, r in pairs], dtype=np.int64)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of neighbouring tokens, -1 where there is none."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[at], -1)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and the number of ids of each."""
        # One separator (-1) before each piece and one at the end keep neighbours apart.
        lengths = np.array([len(p) for p in pieces], dtype=np.int64)
        starts = np.cumsum(lengths + 1) - lengths
        tokens = np.full(int(lengths.sum()) + len(pieces) + 1, -1, dtype=np.int32)
        inside = np.ones(len(tokens), dtype=bool)
        inside[starts - 1] = inside[-1] = False
        tokens[inside] = self.bytes_to_id[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        after, before = np.arange(1, len(tokens) + 1, dtype=np.int32), np.arange(-1, len(tokens) - 1, dtype=np.int32)
        late = np.zeros(len(tokens), dtype=bool)

        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def post(ranks: np.ndarray, positions: np.ndarray) -> None:
            order = np.argsort(ranks, kind="stable")
            ranks, positions = ranks[order], positions[order]
            cuts = np.flatnonzero(np.diff(ranks, prepend=-2))
            for rank, part in zip(ranks[cuts].tolist(), np.split(positions, cuts[1:]), strict=True):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(queue, rank)
                index[rank].append(part)

        first = self.rank_of(tokens[:-1], tokens[1:])
        post(first[first >= 0], np.flatnonzero(first >= 0))
        while queue:
            rank = heapq.heappop(queue)
            parts = index.pop(rank)
            at = np.unique(np.concatenate(parts)) if len(parts) > 1 else parts[0]
            # Positions whose pair has changed since it was posted drop out.
            at = at[tokens[at] >= 0]
            at = at[self.rank_of(tokens[at], tokens[after[at]]) == rank]
            if not len(at):
                continue
            if len(at) > 1:
                # In a chain of overlapping pairs every other one merges, from the left.
                chained = np.concatenate([[False], after[at[:-1]] == at[1:]])
                if chained.any():
                    number = np.arange(len(at))
                    at = at[(number - np.maximum.accumulate(np.where(chained, 0, number))) % 2 == 0]
            gone = after[at]
            tokens[at], tokens[gone] = rank, -2
            after[at] = after[gone]
            before[after[gone]] = at
            left, right = before[at], after[at]
            ranks = np.concatenate([self.rank_of(tokens[left], tokens[at]), self.rank_of(tokens[at], tokens[right])])
            positions = np.concatenate([left, at])
            found = ranks >= 0
            # A new pair of lower rank should have merged before its neighbours: such pieces are redone one by one.
            late[positions[found & (ranks < rank)]] = True
            if found.any():
                post(ranks[found], positions[found])

        alive = tokens >= 0
        counts = np.add.reduceat(alive, starts - 1, dtype=np.int64) if len(pieces) else np.zeros(0, dtype=np.int64)
        ids = tokens[alive]
        redo = np.unique(np.searchsorted(starts, np.flatnonzero(late), side="right") - 1)
        if len(redo):
            split = np.split(ids, np.cumsum(counts)[:-1])
            for i in redo.tolist():
                split[i] = np.array(self.encode_one(pieces[i]), dtype=np.int64)
                counts[i] = len(split[i])
            ids = np.concatenate(split)
        return ids.astype(np.uint32), counts

    def encode_one(self, piece: bytes) -> list[int]:
        """One piece, always merging the leftmost pair of the lowest rank."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            if rank == 1 << 60:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]


class _Numbers(dict):
    """Numbers keys in the order of their first use."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class Encoder:
    """Encodes texts, remembering the ids of pieces seen before."""

    def __init__(self, path: str, pattern: str):
        self.replay = MergeReplay(read_ranks(path))
        self.split = regex.compile(pattern)
        self.forget()

    def forget(self) -> None:
        self.numbers = _Numbers()
        self.ids = np.zeros(0, dtype=np.uint32)
        self.starts = np.zeros(1, dtype=np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        known = len(self.numbers)
        used = [np.fromiter(map(self.numbers.__getitem__, self.split.findall(t)), dtype=np.int32) for t in texts]
        new = islice(self.numbers, known, None)
        while part := [p.encode() for p in islice(new, TOGETHER)]:
            ids, counts = self.replay.encode(part)
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
            self.ids = np.concatenate([self.ids, ids])
        encoded = [self.gather(pieces) for pieces in used]
        if len(self.numbers) > REMEMBERED:
            self.forget()
        return encoded

    def gather(self, pieces: np.ndarray) -> np.ndarray:
        starts, ends = self.starts[pieces], self.starts[pieces + 1]
        counts = ends - starts
        shift = np.repeat(starts - (np.cumsum(counts) - counts), counts)
        return self.ids[shift + np.arange(len(shift))]


@lru_cache(maxsize=1)
def _encoder(path: str, pattern: str) -> Encoder:
    return Encoder(path, pattern)


@lru_cache(maxsize=1)
def _vocabulary(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def ranks_path(folder: str | None = None) -> str:
    """The rank file in a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _parts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and length of runs of neighbouring texts that hold about AT_A_TIME bytes together."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    starts = np.flatnonzero(np.diff(sizes // AT_A_TIME, prepend=-1))
    yield from zip(starts.tolist(), np.diff(starts, append=len(texts)).tolist(), strict=True)


def _decoded(path: str, ids: np.ndarray) -> bytes:
    return b"".join(map(_vocabulary(path).__getitem__, ids.tolist()))


def encoded_texts(docs: DataFrame, path: str, pattern: str = PATTERN, id_col: str = "doc_id",
                  text_col: str = "text", decode: bool = False) -> DataFrame:
    """Token ids of every row's whole text: the id, `n_tokens` and `token_ids`.

    `token_ids` holds little-endian unsigned 32-bit numbers, the layout that training loaders
    map into memory. With `decode`, `decoded` holds the bytes that the ids stand for, found in
    the same pass. Null and empty texts have no ids. `path` is a rank file that every worker
    can read. Rows keep their number and repeats; other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["id", "n_tokens", "token_ids"] + ["decoded"] * decode

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path, pattern)
        for batch in batches:
            for start, length in _parts(batch.column(1)):
                part = batch.slice(start, length)
                ids = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                columns = [part.column(0), pa.array([len(i) for i in ids], pa.int64()),
                           pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())]
                if decode:
                    columns.append(pa.array([_decoded(path, i) for i in ids], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.selectExpr(f"`{id_col}` as id", f"cast(`{text_col}` as string) as text")
    schema = f"id {kind}, n_tokens long, token_ids binary" + ", decoded binary" * decode
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def decoded_texts(encoded: DataFrame, path: str, ids_col: str = "token_ids") -> DataFrame:
    """Add `decoded`, the bytes that `ids_col` stands for; null ids count as none."""
    schema = encoded.withColumn("decoded", encoded[ids_col]).schema

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["decoded"] = [_decoded(path, np.frombuffer(i or b"", dtype="<u4")) for i in batch[ids_col]]
            yield batch

    return encoded.mapInPandas(run, schema)
