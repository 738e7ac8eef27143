"""Secrets in texts: single patterns, and weak parts that only count together.

A credential is often split: an access identifier, a secret and the endpoint they open. Parts
that are too weak to report alone are reported when a complementary part lies within the same
scope, which an interval join over all parts finds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.settings import work_folder

# Characters between the starts of two parts of one credential.
SCOPE = 300
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
# Lengths under which a match of the first three kinds is dropped.
LEAST = {"assign": 6, "access": 20, "hex": 24}

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_HEX_ONLY = bytes(49 if chr(b) in "0123456789abcdef" else 48 for b in range(256))
# An endpoint can carry its own user and password.
_ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+.-]{1,15}://(?:([^\s/?#:@"'<>\\]*):([^\s/?#"'<>\\]+)@)?[A-Za-z0-9._:@-]+""")
_ADDRESS = re.compile(r"""\b[a-z][a-z0-9+.-]{1,15}://[^\s"'<>,;|]*""")
_IDENTIFIER = re.compile(r"\b(?:client|account|user|access|key)[_-]?id[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9_.@-]{4,})", re.IGNORECASE | re.ASCII)
_SECRET = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])[A-Za-z0-9+/_=-]{32,}")
# Shorter ones, down to the usual least length of a password, mix small letters, capitals and digits.
_SHORT_SECRET = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])"
                           r"[A-Za-z0-9+/_=-]{8,31}(?![A-Za-z0-9+/_=-])")

_SPANS = "array<struct<kind:int,start:int,end:int>>"


def strong_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the single-pattern secrets, by start and then kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(0, m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST["assign"]]
    if "AKIA" in text:
        found += [(1, m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= LEAST["access"]]
    # One pass over the bytes tells whether any run of hexadecimal digits is long enough.
    if b"1" * LEAST["hex"] in text.encode("utf-8", "surrogatepass").translate(_HEX_ONLY):
        found += [(2, m.start(), m.end()) for m in _HEX.finditer(text) if m.end() - m.start() >= LEAST["hex"]]
    return sorted(found, key=lambda s: (s[1], s[0]))


def weak_spans(text: str, strong: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Parts that mean nothing alone. Texts without an identifier or endpoint have none to link.

    An endpoint's own user and password are an identifier and a secret. Other words of web
    addresses, and the identifiers themselves, are no short secrets.
    """
    found = list(_ENDPOINT.finditer(text)) if "://" in text else []
    ends = [(5, m.start(), m.end()) for m in found]
    names = [(3, m.start(), m.end()) for m in _IDENTIFIER.finditer(text)] if "id" in text.lower() else []
    if not ends and not names and not any(kind == 1 for kind, _, _ in strong):
        return []
    rest = _IDENTIFIER.sub(_blanks, _ADDRESS.sub(_blanks, text))
    secrets = [(4, m.start(), m.end()) for pattern, of in ((_SECRET, text), (_SHORT_SECRET, rest)) for m in pattern.finditer(of)]
    secrets += [(4, *m.span(2)) for m in found if m[2]]
    names += [(3, *m.span(1)) for m in found if m[1]]
    return ends + names + [s for s in secrets if not any(a < s[2] and s[1] < b for _, a, b in strong)]


def _blanks(match: re.Match) -> str:
    return " " * len(match[0])


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [t or "" for t in batch["text"]]
        strong = [strong_spans(t) for t in texts]
        weak = [weak_spans(t, s) for t, s in zip(texts, strong, strict=True)]
        as_rows = [[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in strong]
        weak_rows = [[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in weak]
        yield pd.DataFrame({"id": batch["id"], "key": batch["key"], "strong": as_rows, "weak": weak_rows})


def text_key(id_col: str, text_col: str) -> Column:
    """Key of a row by its id and text; rows equal in both share their spans."""
    return F.xxhash64(F.col(id_col).cast("string"), F.col(text_col).cast("string"))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """Secrets of every row: the id, `key`, `strong` and `linked` spans (code points, end exclusive).

    Kinds are positions in KINDS. `linked` holds identifiers, secrets and endpoints that have a
    complementary part within `scope` characters: a secret needs an identifier or endpoint, the
    other two need a secret. Null and empty texts have no spans.
    """
    folder = work_folder(docs.sparkSession, "secrets")
    kind = docs.schema[id_col].dataType.simpleString()
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), text_key(id_col, text_col).alias("key"))
     .mapInPandas(_scan, f"id {kind}, key long, strong {_SPANS}, weak {_SPANS}").write.parquet(f"{folder}/spans"))
    spans = docs.sparkSession.read.parquet(f"{folder}/spans")

    weak = spans.select("key", F.explode("weak").alias("s")).select("key", "s.*").distinct()
    strong = spans.where(F.size("weak") > 0).select("key", F.explode("strong").alias("s")).select("key", "s.*").distinct()
    is_secret = F.col("kind").isin(0, 2, 4)
    parts = (weak.union(strong).withColumn("secret", is_secret)
             .withColumn("bin", F.explode(F.sequence(F.floor(F.col("start") / scope) - 1, F.floor(F.col("start") / scope) + 1)))
             .select(F.col("key").alias("k"), "bin", F.col("secret").alias("other"), F.col("start").alias("at")))
    near = weak.withColumn("bin", F.floor(F.col("start") / scope)).withColumn("secret", is_secret)
    linked = (near.join(parts, (near.key == parts.k) & (near.bin == parts.bin) & (F.col("secret") != F.col("other"))
                        & (F.abs(F.col("start") - F.col("at")) <= scope), "left_semi")
              .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("found")))
    found = F.transform(F.coalesce("found", F.expr("array()").cast("array<struct<start:int,kind:int,end:int>>")),
                        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return spans.drop("weak").join(linked, "key", "left").select(
        F.col("id").alias(id_col), "key", "strong", found.alias("linked"))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, by start and then kind, joined by commas."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("a"), s["kind"].alias("k"), s["end"].alias("b"))))
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["k"]), s["a"], s["b"])), ",")


def masked_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """The documents with every secret replaced by `mask`; all rows stay, other columns unchanged."""
    found = secret_spans(docs, id_col, text_col)
    every = F.array_sort(F.transform(F.concat("strong", "linked"), lambda s: F.struct(s["start"].alias("a"), s["end"].alias("b"))))
    spans = (found.where((F.size("strong") > 0) | (F.size("linked") > 0)).select("key", every.alias("_spans"))
             .dropDuplicates(["key"]).withColumnRenamed("key", "_key"))
    text = F.col(text_col)
    # Copies what lies between the spans; an overlapping span only extends the mask before it.
    cut = F.aggregate("_spans", F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), lambda acc, s: F.struct(
        F.when(s["a"] >= acc["at"], F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["a"] - acc["at"]), F.lit(mask)))
        .otherwise(acc["out"]).alias("out"), F.greatest(acc["at"], s["b"]).alias("at")),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    joined = docs.withColumn("_key", text_key(id_col, text_col)).join(spans, "_key", "left")
    return joined.withColumn(text_col, F.when(F.col("_spans").isNotNull(), cut).otherwise(text)).select(*docs.columns)
