"""Corpus jobs over a folder of input tables.

Each takes `(spark, folder)`, reads whole tables and returns a DataFrame; `run_report` takes documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import byte_bpe, credentials, language_scores, languages, main_text, mixing, near_duplicates, quality, repeated_runs
from rollbook.llm import token_alignment, top_k
from rollbook.llm import repeated_passages as passages


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_families(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents say nearly the same: three-word shingles, 85 % alike, one kept per family."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=3, similarity=0.85)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the bytes they decode to."""
    encoded = byte_bpe.encoded_texts(_table(spark, folder, "documents"), byte_bpe.ranks_path(), decode=True)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by models that never saw the held-out quarter."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    models = languages.language_models(docs.where(~held_out))
    return languages.identified_languages(docs, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of 1.5 times the corpus."""
    sized = mixing.measured(_table(spark, folder, "documents"))
    plan = mixing.mixing_plan(sized).withColumnRenamed("source", "own")
    return sized.join(plan, sized.source.eqNullSafe(F.col("own"))).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (mixing.copies_taken(F.col("key")) * F.col("size")).alias("taken"), "source")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the single patterns, and all spans with the linked parts."""
    found = credentials.secret_spans(_table(spark, folder, "documents"))

    def count(kind: int):
        return F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(credentials.span_text(F.col("strong")), 256).alias("base_sha256"),
                        credentials.span_text(F.concat("strong", "linked")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdict of every document, judged against those labelled good."""
    trusted = _table(spark, folder, "labels").where("quality = 1")
    return quality.quality_verdicts(_table(spark, folder, "documents"), trusted)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, by whole-number inner product."""
    rows = _table(spark, folder, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = rows.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_k.best_matches(whole, whole.where("vec_id % 50 = 0"), k=5)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    found = passages.without_repeated_passages(_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["b"] - r["a"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, folder, "pages")
    urls = pages.select(F.struct("page_id", "url").alias("page"), "html")
    found = main_text.main_texts(urls, id_col="page")
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def run_report(docs: DataFrame) -> DataFrame:
    """How many repeated runs every document has, the one with most repetitions, and digests of all runs and of the text without them."""
    runs = F.col("runs")

    def stronger(best, run):
        more = run["length"] * best["period"] - best["length"] * run["period"]
        return F.when((more > 0) | best["period"].isNull(), run).otherwise(best)

    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    listed = F.array_join(F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))), "")
    return (repeated_runs.repeated_runs(docs)
            .select("doc_id", F.size(runs).cast("long").alias("n_runs"), F.aggregate(runs, none, stronger).alias("best"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "best.*", F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"))


def document_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary cover every document."""
    digest = F.sha2("groups", 256)
    return token_alignment.aligned_texts(_table(spark, folder, "documents"), *token_alignment.tokenizer_paths(), detail=digest) \
        .withColumnRenamed("detail", "groups_sha256")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of the documents that are not held out, a seventh of all."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    found = language_scores.scored_texts(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
