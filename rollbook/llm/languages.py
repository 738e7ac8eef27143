"""Language identification with one character language model per language.

The models are interpolated Kneser-Ney models over letters. Their n-gram counts come from all
labelled texts, are summed by Spark and are held in sorted arrays of packed n-grams.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 4
DISCOUNT = 0.75
_BLANK = 32


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """16-bit code of every code point: its small letter, or a blank for all that is no letter."""
    codes = np.full(sys.maxunicode + 1, _BLANK, dtype=np.uint64)
    for c in range(sys.maxunicode + 1):
        if chr(c).isalpha():
            small = chr(c).lower()
            codes[c] = ord(small[0]) % 65521 if ord(small[0]) > 65535 else ord(small[0])
    return codes


def packed_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ORDER-grams of each text's letters, 16 bits per letter, and the text each belongs to.

    Runs of other characters are one blank; every text begins and ends with one.
    """
    joined = "\n".join(texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = letter_codes()[points]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    blank = letters == _BLANK
    keep = ~(blank & np.concatenate([[True], blank[:-1]]))
    letters, owner = letters[keep], owner[keep]
    history = np.full(ORDER - 1, _BLANK, dtype=np.uint64)
    padded = np.concatenate([history, letters])
    grams = np.zeros(len(letters), dtype=np.uint64)
    for i in range(ORDER):
        grams = grams << np.uint64(16) | padded[i:i + len(letters)]
    return grams, owner


class GramTable:
    """Numbers by n-gram and language in sorted arrays; takes room only for n-grams that a language has."""

    def __init__(self, grams: np.ndarray, language: np.ndarray, *values: np.ndarray):
        """The arrays are sorted by n-gram and then language, without repeats."""
        self.keys, starts = np.unique(grams, return_index=True)
        self.starts = np.append(starts, len(grams))
        self.language, self.values = language.astype(np.uint16), [v.astype(np.float32) for v in values]

    def rows(self, wanted: np.ndarray, languages: int) -> list[np.ndarray]:
        """For each kind of value, one row per wanted n-gram with a column for every language."""
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        sizes = np.where(self.keys[at] == wanted, self.starts[at + 1] - self.starts[at], 0)
        row = np.repeat(np.arange(len(wanted)), sizes)
        flat = np.repeat(self.starts[at] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(row))
        found = np.zeros((len(self.values), len(wanted), languages))
        for out, values in zip(found, self.values, strict=True):
            out[row, self.language[flat]] = values[flat]
        return list(found)


def _summed(grams: np.ndarray, language: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct (n-gram, language) in order, with the sums of their values."""
    order = np.lexsort((language, grams))
    grams, language = grams[order], language[order]
    starts = np.flatnonzero(np.append(True, (grams[1:] != grams[:-1]) | (language[1:] != language[:-1])))
    return grams[starts], language[starts], *(np.add.reduceat(v[order], starts) for v in values)


@dataclass
class LanguageModels:
    """Counts of every language: for n-grams of each length, and for the letters before their last one."""

    languages: list[str]
    tables: list[GramTable]
    contexts: list[GramTable]
    usual: np.ndarray
    spread: np.ndarray

    @staticmethod
    def fitted(languages: list[str], grams: np.ndarray, language: np.ndarray, counts: np.ndarray) -> LanguageModels:
        """Models from (n-gram, language, count) triples of the highest order.

        Lower orders count the distinct letters before an n-gram, which the highest order shows.
        """
        tables, contexts = [], []
        first = grams, language, counts = _summed(grams, language, counts)
        for n in range(ORDER, 0, -1):
            tables.append(GramTable(grams, language, counts))
            contexts.append(GramTable(*_summed(grams >> np.uint64(16), language, counts, np.ones(len(grams)))))
            if n > 1:
                grams, language, counts = _summed(grams & np.uint64((1 << 16 * (n - 1)) - 1), language, np.ones(len(grams)))
        models = LanguageModels(languages, tables[::-1], contexts[::-1], np.zeros(0), np.zeros(0))
        sums = np.zeros((3, len(languages)))
        for start in range(0, len(first[0]), 100_000):
            grams, language, counts = (a[start:start + 100_000] for a in first)
            keys, at = np.unique(grams, return_inverse=True)
            bits = models.bits(keys)[at, language]
            for i in range(3):
                sums[i] += np.bincount(language, weights=counts * bits ** i, minlength=len(languages))
        models.usual = sums[1] / np.maximum(sums[0], 1)
        models.spread = np.sqrt(np.maximum(sums[2] / np.maximum(sums[0], 1) - models.usual ** 2, 0))
        return models

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """-log2 of each n-gram's last letter given the letters before it, by language."""
        chance = np.full((len(grams), len(self.languages)), 1 / 65536)
        for n, (table, contexts) in enumerate(zip(self.tables, self.contexts, strict=True), 1):
            own = grams & np.uint64((1 << 16 * n) - 1) if n < ORDER else grams
            count, = table.rows(own, len(self.languages))
            total, kinds = contexts.rows(own >> np.uint64(16), len(self.languages))
            known = total > 0
            safe = np.where(known, total, 1)
            seen = np.maximum(count - DISCOUNT, 0) / safe
            chance = np.where(known, seen + DISCOUNT * kinds / safe * chance, chance)
        return -np.log2(chance)

    def judge(self, texts: list[str]) -> pd.DataFrame:
        """Best language of each text, its share of the evidence, and whether it reads like that language."""
        grams, owner = packed_grams(texts)
        keys, at = np.unique(grams, return_inverse=True)
        bits = self.bits(keys)
        length = np.bincount(owner, minlength=len(texts))
        entropy = np.stack([np.bincount(owner, weights=bits[at, i], minlength=len(texts)) for i in range(len(self.languages))],
                           axis=1) / np.maximum(length, 1)[:, None]
        best = entropy.argmin(axis=1)
        least = entropy[np.arange(len(texts)), best]
        score = 1 / np.exp2(least[:, None] - entropy).sum(axis=1)
        letters = np.bincount(owner, weights=(grams & np.uint64(0xFFFF)) != _BLANK, minlength=len(texts)) > 0
        return pd.DataFrame({"best": best, "entropy": least, "length": length, "score": score, "letters": letters})


def _slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text) + 1
        if size >= 1 << 20:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            texts = rows["text"].tolist()
            for a, b in _slices(texts):
                keys, counts = np.unique(packed_grams(texts[a:b])[0], return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": keys.view(np.int64), "n": counts})


def language_models(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModels | None:
    """Models of every language in `labelled`, from the n-gram counts of all its whole texts.

    Rows without text or language are left out; with none left there is no model. Every n-gram of
    every language counts, so a rare language keeps its model beside frequent ones. Models take
    about 40 bytes per n-gram and language, and grow with the alphabets in use far more slowly
    than with the number of texts.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    grams = rows.mapInPandas(_counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    if not grams.num_rows:
        return None
    coded = grams["lang"].combine_chunks().dictionary_encode()
    languages = sorted(coded.dictionary.to_pylist())
    place = np.array([languages.index(name) for name in coded.dictionary.to_pylist()])
    return LanguageModels.fitted(languages, grams["gram"].to_numpy().view(np.uint64), place[coded.indices.to_numpy()], grams["n"].to_numpy().astype(float))


def identified_languages(docs: DataFrame, models: LanguageModels | None, id_col: str = "doc_id", text_col: str = "text",
                         slack: float = 2.0) -> DataFrame:
    """Language of every whole text: the id, `lang_pred`, `score` (0 to 1) and `accepted`.

    The language is the one whose model needs the fewest bits per letter. `accepted` is false
    when even that model needs more than the language's own texts do, by `slack` bits plus
    six standard errors for the text's length. Texts that are null or have no letter get `und`,
    score 0, and are not accepted; so do all texts if there is no model.
    """
    sent = docs.sparkSession.sparkContext.broadcast(models)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat([batch[["id"]].reset_index(drop=True), _verdicts(sent.value, batch["text"].tolist(), slack)], axis=1)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInPandas(run, f"id {kind}, lang_pred string, score double, accepted boolean").withColumnRenamed("id", id_col)


def accepted_documents(docs: DataFrame, models: LanguageModels | None, text_col: str = "text", slack: float = 2.0) -> DataFrame:
    """The documents that read like one of the languages, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col)).to_pylist()
            yield batch.filter(pa.array(_verdicts(sent.value, texts, slack)["accepted"], type=pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def _verdicts(models: LanguageModels | None, texts: list[str | None], slack: float) -> pd.DataFrame:
    texts = [t or "" for t in texts]
    parts = [pd.DataFrame({"lang_pred": pd.Series(dtype=object), "score": pd.Series(dtype=float), "accepted": pd.Series(dtype=bool)})]
    if models is None:
        return pd.DataFrame({"lang_pred": ["und"] * len(texts), "score": 0.0, "accepted": False})
    for a, b in _slices(texts):
        found = models.judge(texts[a:b])
        best, letters = found["best"].to_numpy(), found["letters"].to_numpy()
        limit = models.usual[best] + slack + 6 * models.spread[best] / np.sqrt(np.maximum(found["length"], 1))
        parts.append(pd.DataFrame({
            "lang_pred": np.where(letters, np.array(models.languages, dtype=object)[best], "und"),
            "score": np.where(letters, found["score"], 0.0),
            "accepted": letters & (found["entropy"] <= limit).to_numpy()}))
    return pd.concat(parts[1:] or parts, ignore_index=True)
