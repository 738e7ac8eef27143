"""Quality rules: text statistics and a likelihood ratio between trusted and raw text.

Everything is DataFrame expressions. Words and word pairs are hashed to a fixed number of
buckets. Their counts over all documents give one distribution for the trusted documents and
one for the whole corpus; a document scores the mean log ratio of its n-grams.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 8192
# Trusted ids that are broadcast; more of them are joined by a shuffle of the documents' hashes.
BROADCAST_IDS = 4_000_000
# More words than any text has; slice() overflows near the largest integer.
_ALL = 1 << 30


def _blanked(text: Column) -> Column:
    """Text with every ASCII white space character turned into a blank."""
    for character in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(character), F.lit(" "))
    return text


def _next(values: Column, by: int = 1) -> Column:
    return F.slice(values, by + 1, _ALL)


def _with_hashes(docs: DataFrame, text: Column) -> DataFrame:
    """Add `_h`, a hash per word, and `_pair`, a hash per neighbouring pair of words."""
    words = F.array_remove(F.split(_blanked(text), " "), "")
    pair = F.zip_with("_h", _next(F.col("_h")), lambda a, b: F.xxhash64(a, b))
    return (docs.withColumn("_h", F.transform(words, lambda w: F.xxhash64(w)))
            .withColumn("_pair", F.slice(pair, F.lit(1), F.greatest(F.lit(0), F.size("_h") - 1))))


def _bucket(value: Column) -> Column:
    return value.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def ratio_table(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """log(trusted share / corpus share) per bucket, counted over all documents, with add-one smoothing.

    `trusted` holds the ids of the trusted documents. At most BUCKETS rows reach the driver.
    """
    chosen = trusted.select(F.col(id_col).alias("_trusted")).where("_trusted is not null").distinct()
    if chosen.count() <= BROADCAST_IDS:
        chosen = F.broadcast(chosen)
    own = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    counts = (_with_hashes(own.join(chosen, F.col("_id") == F.col("_trusted"), "left"), F.col("_text"))
              .select(F.explode(F.concat("_h", "_pair")).alias("gram"), F.col("_trusted").isNotNull().cast("long").alias("good"))
              .groupBy(_bucket(F.col("gram")).alias("gram")).agg(F.count("*").alias("all"), F.sum("good").alias("good")).collect())
    raw, good = [1] * BUCKETS, [1] * BUCKETS
    for row in counts:
        raw[row["gram"]] += row["all"]
        good[row["gram"]] += row["good"]
    shift = math.log(sum(raw)) - math.log(sum(good))
    return [math.log(g) - math.log(r) + shift for g, r in zip(good, raw, strict=True)]


def _with_statistics(docs: DataFrame, text: Column) -> DataFrame:
    """Add the counts that `quality_verdicts` lists, and the hashes of `_with_hashes`."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    triple = F.zip_with("_pair", _next(F.col("_h"), 2), lambda ab, c: F.xxhash64(ab, c))
    return (
        _with_hashes(docs, text).withColumn("_lines", lines)
        .withColumn("n_words", F.size("_h").cast("long"))
        .withColumn("word_chars", F.length(F.replace(_blanked(text), F.lit(" "), F.lit(""))).cast("long"))
        .withColumn("n_symbols", (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("_t", F.slice(triple, F.lit(1), F.greatest(F.lit(0), F.size("_h") - 2)))
        .withColumn("_again", F.size(F.array_distinct("_t")) < F.size("_t"))
        # Only texts with a repeated window sort their windows; equal ones are then neighbours.
        .withColumn("_s", F.when(F.col("_again"), F.array_sort(F.transform("_t", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
        .withColumn("_same", F.zip_with("_s", _next(F.col("_s")), lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))))
        .withColumn("_same", F.zip_with("_same", F.concat(F.array(F.lit(False)), "_same"), lambda a, b: F.coalesce(a, F.lit(False)) | b))
        .withColumn("_at", F.array_sort(F.filter(F.zip_with("_s", "_same", lambda s, x: F.when(x, s["i"])), lambda i: i.isNotNull())))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(
            F.zip_with("_at", _next(F.col("_at")), lambda a, b: F.when(b - a < 3, b - a).otherwise(3)),
            F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0).cast("long")))
        .drop("_lines", "_t", "_again", "_s", "_same", "_at"))


def quality_verdicts(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     least_words: int = 50, most_repeated: float = 0.5, least_score: float = -0.06) -> DataFrame:
    """Judge every document; returns the id, its statistics, `base_failed`, `score` and `kept`.

    The statistics cover the whole text: `n_words`, `word_chars` (code points in words),
    `n_symbols` (characters of #*$%&|<>), `n_dup_lines` (lines with a word that equal an earlier
    line) and `n_repeat_words` (words in three-word windows that occur twice or more).

    A document fails the base rules with fewer than `least_words` words or with more than
    `most_repeated` of them in repeated windows. Of the others, those that score `least_score`
    or more are kept. Null and blank texts have no words and fail. Without trusted documents
    the two distributions differ only by smoothing, so the score hardly decides.
    """
    table = F.from_json(F.lit(json.dumps(ratio_table(docs, trusted, id_col, text_col))), "array<double>")
    own = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))

    def total(grams: str) -> Column:
        return F.aggregate(grams, F.lit(0.0), lambda sum_, g: sum_ + F.get(table, _bucket(g)))

    scored = (_with_statistics(own, F.col("_text"))
              .withColumn("score", F.when(F.col("n_words") > 0, (total("_h") + total("_pair")) / (F.size("_h") + F.size("_pair"))))
              .drop("_text", "_h", "_pair"))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > F.lit(most_repeated) * F.col("n_words"))
    return (scored.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & F.coalesce(F.col("score") >= least_score, F.lit(False))))
