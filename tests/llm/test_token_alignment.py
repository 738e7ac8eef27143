"""Tokens of two vocabularies against their libraries and a comparison of all token pairs. All texts are made up for the tests."""

import collections
import random

import pytest

from rollbook.llm import token_alignment


def _pairwise(texts):
    import sentencepiece
    from tokenizers import Tokenizer
    first, second = token_alignment.tokenizer_paths()
    a_side, b_side = Tokenizer.from_file(first), sentencepiece.SentencePieceProcessor(model_file=second)
    a_side.encode_special_tokens = True
    spelled = {i: t for t, i in token_alignment.byte_level_tokens(first).items()}
    aligned, held = [], collections.Counter()
    for text in texts:
        ids = [(i, spelled[i]) for i in a_side.encode(f" {text}", add_special_tokens=False).ids] if text else []
        others = [(i, p) for i in b_side.encode(text or "") for p in [b_side.id_to_piece(i)]]
        others = [(i, bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode()) for i, p in others]
        if not text or b"".join(t for _, t in others) != f" {text}".encode():
            ids = others = []
        spans = []
        for side in (ids, others):
            end, out = 0, []
            for i, t in side:
                out.append((i, end, end := end + len(t)))
            spans.append(out)
        links = [(a, b) for a, s, e in spans[0] for b, x, y in spans[1] if s < y and x < e]
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in spans) for low, high in zip([0, *cuts], cuts, strict=False)]
        aligned.append((len(ids), len(others), len(cuts), links, ";".join(groups)))
        held.update(set(links))
    most = collections.Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    return [(a, b, g, len(links), sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links), groups) for a, b, g, links, groups in aligned]


@pytest.mark.parametrize("limit", [token_alignment.LIMIT_BYTES, 0])
def test_alignment_equals_a_comparison_of_all_token_pairs(spark, limit):
    rng = random.Random(4)
    parts = ["the", "Straße", "naïve", "don't", "  ", "\n", "\n \n ", "\t", "12,345.67", "unbelievably", "漢字", "🙂", "<|endoftext|>", "<s>", "x" * 40, " ", " ", "\x1c", "...", "'ll"]
    texts = [rng.choice([" ", "", " "]).join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(150)]
    texts += [None, "", " ", "   ", "a▁b", " lead", "trail ", "a" * 3000, *texts[:5], *texts[:2]]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, key string, links int")
    found = token_alignment.aligned_texts(rows, *token_alignment.tokenizer_paths(), limit=limit).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == _pairwise(texts)
    assert token_alignment.aligned_texts(rows.limit(0), *token_alignment.tokenizer_paths(), limit=limit).count() == 0
