"""Each operator against a brute-force version, an exact round trip or known answers.

All texts, secrets, pages and tool calls here are made up for the tests.
"""

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm import byte_bpe, credentials, languages, main_text, mixing, near_duplicates, quality, repeated_passages, tool_calls, top_k
from rollbook.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DDL = "doc_id long, text string, lang string, source string, n_chars long, family int, rep int, token string"


def _texts() -> list[str | None]:
    """Random texts, near copies of some, copies, shared passages, and odd ones."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(1, 9))) for _ in range(900)]
    texts = [" ".join(rng.choices(words, k=rng.randint(3, 260))) for _ in range(60)]
    for base in texts[:12]:
        for _ in range(6):
            copy = base.split(" ")
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    passage = " ".join(rng.choices(words, k=90))
    texts += [f"{t} {passage} {t[::-1]}" for t in texts[20:40]]
    return texts + [None, "", " \n\t ", "one", "one two", "One TWO", "ab " * 400, "é" * 300, "x" * 50_000, texts[0], texts[0]]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with extra columns whose names clash with the operators' own."""
    rows = [(i, t, None if i % 9 == 0 else "aa", None if i % 7 == 0 else f"s{i % 4}", None, 1, 2, "t") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DDL).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DDL)


def _near(texts, k, percent):
    sets = {}
    for i, text in enumerate(texts):
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = set(zip(*(w[j:] for j in range(k)), strict=False)) if len(w) >= k else {tuple(w)} if w else set()
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("k,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, k, percent):
    found = near_duplicates.near_duplicates(docs, k, percent / 100).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _near(_texts(), k, percent)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_repeated_passages_match_every_window(docs):
    size = repeated_passages.LENGTH
    data = [(t or "").encode() for t in _texts()]
    seen = collections.Counter(d[x:x + size] for d in data for x in range(len(d) - size + 1))
    for row in repeated_passages.without_repeated_passages(docs).collect():
        text = data[row["doc_id"]]
        gone = np.zeros(len(text), dtype=bool)
        for x in range(len(text) - size + 1):
            if seen[text[x:x + size]] > 1:
                gone[x:x + size] = True
        assert row["n_bytes"] == len(text)
        assert bytes(row["kept"]) == bytes(b for b, g in zip(text, gone, strict=True) if not g)


def test_tokens_equal_the_reference_encoder_and_decode_back(docs):
    import tiktoken
    path = byte_bpe.ranks_path()
    own = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    later = byte_bpe.decoded_texts(byte_bpe.encoded_texts(docs, path), path)
    for found in (later, byte_bpe.encoded_texts(docs, path, decode=True)):
        rows = found.collect()
        assert len(rows) == len(_texts())
        for row in rows:
            text = _texts()[row["doc_id"]] or ""
            assert np.frombuffer(row["token_ids"], dtype="<u4").tolist() == own.encode_ordinary(text)
            assert bytes(row["decoded"]) == text.encode()


def test_merge_replay_equals_merging_one_by_one():
    rng = random.Random(3)
    replay = byte_bpe.MergeReplay(byte_bpe.read_ranks(byte_bpe.ranks_path()))
    pieces = ["".join(rng.choices("aeinst hlo'", k=rng.randint(1, 30))).encode() for _ in range(3000)] + [b"a" * n for n in range(1, 40)]
    ids, counts = replay.encode(pieces)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [replay.encode_one(p) for p in pieces]


def test_statistics_and_rules(docs, empty):
    rows = {r["doc_id"]: r for r in quality.quality_verdicts(docs, docs.where("doc_id < 30")).collect()}
    for i, text in enumerate(_texts()):
        w = WORD.findall(text or "")
        windows = collections.Counter(zip(w, w[1:], w[2:], strict=False))
        again = {j + k for j, x in enumerate(zip(w, w[1:], w[2:], strict=False)) if windows[x] > 1 for k in range(3)}
        assert (rows[i]["n_words"], rows[i]["word_chars"], rows[i]["n_repeat_words"]) == (len(w), sum(map(len, w)), len(again))
        assert rows[i]["base_failed"] == (len(w) < 50 or 2 * len(again) > len(w))
        assert not (rows[i]["base_failed"] and rows[i]["kept"])
    assert quality.quality_verdicts(docs, empty).count() == len(_texts())


def test_mix_meets_its_targets(docs):
    sized = mixing.measured(docs)
    plan = {r["source"]: r for r in mixing.mixing_plan(sized).collect()}
    sizes = collections.defaultdict(list)
    for r in sized.collect():
        sizes[r["source"]].append(r["size"])
    assert sum(p["target"] for p in plan.values()) == pytest.approx(1.5 * sum(map(sum, sizes.values())))
    taken = collections.Counter()
    copies = collections.Counter()
    for r in mixing.mixed_documents(docs).collect():
        taken[r["source"]] += len(WORD.findall(r["text"] or ""))
        copies[r["doc_id"]] += 1
    assert max(copies.values()) <= 2
    for source, p in plan.items():
        assert abs(taken[source] - p["target"]) <= max(sizes[source]) / 2 + 1
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    kinds = {"aa": "lamo neri sulo tano veri", "bb": "krxt gwyth pfunk szcz brm"}
    rows = [(i, " ".join(rng.choices(kinds[lang].split(), k=20)), lang) for i in range(60) for lang in kinds]
    models = languages.language_models(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "Lamo veri!"), (2, "GWYTH brm"), (3, None), (4, "12 34"), (5, "漢字仮名交文" * 30)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in languages.identified_languages(asked, models).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["aa", "bb", "und", "und"]
    assert [r["doc_id"] for r in languages.accepted_documents(asked, models).orderBy("doc_id").collect()] == [1, 2]


def test_secrets_alone_and_linked(spark):
    weak = "Ab3dEf6hIj9lMn2pQr5tUv8xYz1bCd4f"
    rows = [(1, "Password = 'hunter2hunter' end"), (2, "AKIA" + "Q" * 16 + " and " + "0f" * 12), (3, f"user_id: bobby {weak} https://db.example.com"),
            (4, f"only {weak} here"), (5, None), (6, "token=ab"), (7, f"user_id: bobby {'- ' * 400} {weak}")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in credentials.secret_spans(frame).select("doc_id", credentials.span_text(F.col("strong")).alias("a"), credentials.span_text(F.col("linked")).alias("b")).collect()}
    assert found[1]["a"] == "assign:0:25" and found[2]["a"] == "access:0:20,hex:25:49"
    assert found[3]["b"] == "identifier:0:14,secret:15:47,endpoint:48:70"
    assert all(found[i]["a"] + found[i]["b"] == "" for i in (4, 5, 6, 7))
    masked = {r["doc_id"]: r["text"] for r in credentials.masked_documents(frame).collect()}
    assert masked[1] == "[SECRET]' end" and masked[5] is None and masked[4] == rows[3][1]


def test_best_matches_are_exact_with_ties(spark):
    rng = np.random.default_rng(2)
    vectors = [[int(x) for x in rng.integers(-3, 4, 6)] for _ in range(300)] + [[1] * 6] * 40
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None, 1, 1, 1, 1])], "vec_id long, vector array<long>")
    found = {tuple(r) for r in top_k.best_matches(frame, frame.where("vec_id % 50 = 0"), 5).collect()}
    want = set()
    for q in range(0, len(vectors), 50):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert found == want


def test_main_text_leaves_furniture_out(spark):
    page = """<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>First  line
        of text<p>Second line of text<div class="ad">Buy this now</div></article><section id="comments"><p>I liked it</p></section><footer>Legal</footer></body></html>"""
    rows = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in main_text.main_texts(rows).collect()}
    assert found == {1: "A & B\nFirst line of text\nSecond line of text", 2: "", 3: ""}
    rng = np.random.default_rng(77)
    pages, labels = zip(*(main_text.practice_page(rng) for _ in range(200)), strict=True)
    wrong = sum(((c >= 0.5) != np.array(want)).sum() for c, want in zip(main_text.trained_labeller().chances(list(pages)), labels, strict=True))
    assert wrong < 0.005 * sum(map(len, labels))


def test_tool_calls_are_linked_ordered_and_checked(spark):
    call = "array<struct<id:string,name:string,arguments:string>>"
    rows = [(1, 1, "tool", "late", None, "a"), (1, 2, "assistant", "", [("a", "f", '{"n": 1}')], None), (1, 3, "assistant", None, [("b", "f", '{"n": "x"}')], None),
            (2, 1, "assistant", "", [("a", "g", "{")], None), (2, 2, "tool", "", None, "zz"), (3, 1, "user", None, None, None)]
    frame = spark.createDataFrame(rows, f"conv_id long, turn long, role string, text string, calls {call}, call_id string")
    found = {(r["conv_id"], r["turn"]): r for r in tool_calls.linked_messages(frame, {"f": {"type": "object", "properties": {"n": {"type": "integer"}}}}).collect()}
    assert (found[1, 1]["place"], found[1, 1]["step"]) == (2, 1)
    assert found[1, 2]["json"] == '{"content":"","role":"assistant","tool_calls":[{"arguments":{"n":1},"id":"a","name":"f"}]}'
    assert found[1, 3]["problems"] == ["b: $.n is not integer", "b: no result"]
    assert found[2, 1]["problems"] == ["a: arguments are no JSON", "a: no result"] and found[2, 2]["problems"] == ["zz: no call"]


def test_empty_tables_give_empty_results(empty):
    path = byte_bpe.ranks_path()
    assert languages.language_models(empty) is None
    for found in (near_duplicates.near_duplicates(empty), repeated_passages.without_repeated_passages(empty), byte_bpe.encoded_texts(empty, path),
                  mixing.mixed_documents(empty), credentials.masked_documents(empty), quality.quality_verdicts(empty, empty),
                  languages.identified_languages(empty, None), top_k.best_matches(empty.selectExpr("doc_id vec_id", "array(doc_id) vector"), empty.selectExpr("doc_id vec_id", "array(doc_id) vector"))):
        assert found.count() == 0


def test_components_equal_a_search_of_the_graph(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 120)]
    links = chain + star + [(7, 7), (300, 250), (250, 300), (None, 5), (260, 300)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 120)} | {260: 250, 300: 250}
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()
