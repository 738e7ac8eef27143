"""Main text of web pages, block by block, with a small bidirectional LSTM.

A page is read as the sequence of its text blocks. Each block is described by the tags, classes
and ids above it, by its hashed words and by its length and links. The network reads the whole
sequence in both directions and labels every block as main text or not. It is trained with
numpy on page layouts that `practice_page` composes. Many of these hide all class names, so that
pages are also understood by their tags, links, telling words and order.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.hashing import word_hashes

PATH_BUCKETS = 4096
WORD_BUCKETS = 1 << 14
HIDDEN = 24
# Blocks that are labelled together, padding included, unless one page has more.
PADDED_BLOCKS = 1 << 16
PATH_SIZE, WORD_SIZE, PLAIN_SIZE = 24, 4, 3

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|title|textarea|template|noscript|svg|iframe|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[/!?a-zA-Z][^>]*>|([^<]+|<)""", re.DOTALL | re.IGNORECASE)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME = re.compile(r"[a-z]+")
_INLINE = frozenset("a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label map mark meter output picture progress q ruby s "
                    "samp small source span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Tags that end an open one above them.
_ENDS = dict.fromkeys("p h1 h2 h3 h4 h5 h6 ul ol dl table div section article aside nav header footer main form blockquote pre figure hr".split(), ("p",)) | {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


@dataclass
class Block:
    """A run of text without block tags inside: the names above it, its text and how much of it is links."""

    path: tuple[str, ...]
    text: str
    linked: float


def page_blocks(page: str) -> list[Block]:
    """Text blocks of a page in order; scripts, styles, comments, buttons and the title are no text."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    path: tuple[str, ...] = ()
    linked = 0

    def flush() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(path, text, min(1.0, linked / len(text))))
        parts, linked = [], 0

    for m in _TOKEN.finditer(page):
        text = m[5]
        if text is not None:
            if any(tag == "button" for tag, _ in stack):
                continue
            if not parts or not path:
                path = tuple(name for tag, names in stack if tag not in _INLINE for name in names)
            parts.append(text)
            if any(tag == "a" for tag, _ in stack):
                linked += len(text)
            continue
        if m[3] is None:
            continue
        tag = m[3].lower()
        if tag not in _INLINE:
            flush()
        elif tag == "br" and parts:
            parts.append(" ")
        if m[2]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if at is not None:
                del stack[at:]
        elif tag not in _VOID:
            closes = _ENDS.get(tag, ())
            # Only the nearest open block is ended, so that lists and tables may nest.
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in _INLINE), None)
            if at is not None and stack[at][0] in closes:
                del stack[at:]
            names = [tag]
            if m[4]:
                for found in _MARKS.finditer(m[4]):
                    names += _NAME.findall((found[1] or found[2] or found[3] or "").lower())
            stack.append((tag, tuple(names)))
    flush()
    return blocks


# Names that mark page furniture and main text in practice pages.
FURNITURE = ("ad ads advert advertisement adsense sponsor sponsored promo promotion banner cookie cookies consent notice alert popup modal "
             "sidebar side widget menu nav navbar navigation breadcrumb breadcrumbs toolbar related recommended popular share sharing social "
             "newsletter subscribe signup login search form comment comments respond reply replies disqus discussion feedback footer foot "
             "copyright legal header masthead logo top pagination pager tags meta byline skip").split()
CONTENT = "content main article post entry story body text page single blog news prose markdown document".split()
_NEUTRAL = "wrapper container row col inner outer box block section wrap layout site app root left center grid item first last".split()
_TAGS = "html body nav header footer aside form article main section ul ol li dl dt dd table tbody tr td th figure figcaption blockquote pre p div h1 h2 h3 h4".split()

# Words that notices, legal lines, menus, adverts and comment sections use, in English, German, French and Spanish.
NOTICE_WORDS = ("cookie cookies consent accept reject privacy preferences settings partners akzeptieren ablehnen datenschutz einstellungen accepter refuser "
                "confidentialité aceptar rechazar privacidad").split()
LEGAL_WORDS = ("© (c) copyright rights reserved terms imprint policy inc. ltd rechte vorbehalten impressum agb droits réservés mentions légales derechos reservados "
               "aviso legal powered").split()
OFFER_WORDS = ("subscribe newsletter sign log register login advertisement sponsored sponsor ad share follow download buy sale offer deal discount shop anzeige "
               "werbung abonnieren anmelden publicité abonnez-vous partager publicidad suscríbete compartir").split()
COMMENT_WORDS = ("comment comments reply replies responses says said: wrote posted ago thread readers kommentar kommentare antworten schrieb commentaires répondre "
                 "comentarios responder").split()


@lru_cache(maxsize=1)
def invented_words() -> list[str]:
    """Words without meaning, so that unknown words count neither way."""
    letters = np.random.default_rng(5).integers(97, 123, (50_000, 9), dtype=np.uint8)
    return [bytes(row[:2 + i % 7]).decode() for i, row in enumerate(letters)]


def practice_page(rng: np.random.Generator) -> tuple[list[Block], list[int]]:
    """Blocks of an invented page layout, and which of them are main text."""
    blocks: list[Block] = []
    labels: list[int] = []
    hidden = (0.0, 0.3, 1.0)[rng.integers(3)]

    def some(names):
        return names[rng.integers(len(names))]

    def chance(share: float) -> bool:
        return rng.random() < share

    def named(names) -> list[str]:
        """One or no class name; sites also use names that nobody can know."""
        return [] if chance(hidden) else [some(names)]

    def put(path: list[str], n: int, linked: float, label: int, telling: list[str] | None = None) -> None:
        start = rng.integers(len(invented_words()) - n)
        words = invented_words()[start:start + max(1, n)]
        if telling:
            for _ in range(max(1, int(len(words) * rng.uniform(0.08, 0.5)))):
                words[rng.integers(len(words))] = some(telling)
        blocks.append(Block(tuple(path), " ".join(words), linked))
        labels.append(label)

    def menu(path: list[str]) -> None:
        own = [*path, some(("nav", "header", "div", "div", "ul", "aside", "footer", "td")), *named(FURNITURE)]
        tag = some((["ul", "li"], ["ul", "li"], ["div"], ["p"], ["table", "tr", "td"], []))
        if chance(0.2):
            put([*own, some(("h3", "h4", "div", "p"))], int(rng.integers(1, 4)), 0.0, 0)
        for _ in range(rng.integers(1, 9) if tag else 1):
            put([*own, *tag], int(rng.integers(1, 12 if chance(0.3) else 4)), some((1.0, 1.0, 0.9, 0.8)), 0)

    def telling_part(path: list[str], telling: list[str]) -> None:
        own = [*path, some(("div", "div", "section", "p", "footer", "aside", "form", "td")), *named(FURNITURE)]
        for _ in range(rng.integers(1, 4)):
            put([*own, *some(([], ["p"], ["div"], ["span"]))], int(rng.integers(2, 40)), some((0.0, 0.0, 0.2, 0.5)), 0, telling)

    def marked_part(path: list[str]) -> None:
        """Any text, known only by the tag or the class name around it."""
        own = [*path, some(("nav", "header", "footer", "aside", "form"))] if chance(0.5) else [*path, some(("div", "section", "ul", "p")), some(FURNITURE)]
        if chance(0.3):
            own += named(FURNITURE + _NEUTRAL)
        long_text = chance(0.4)
        for _ in range(rng.integers(1, 6)):
            put([*own, *some(([], ["p"], ["li"], ["div"], ["ul", "li"], ["h3"], ["article", "p"]))],
                int(rng.integers(5, 60)) if long_text else int(rng.integers(1, 8)), float(chance(0.1 if long_text else 0.5)), 0)

    def comments(path: list[str]) -> None:
        own = [*path, some(("div", "section", "ol", "ul")), *named("comments comment respond replies discussion disqus".split())]
        put([*own, some(("h2", "h3", "h4", "div", "p"))], int(rng.integers(1, 5)), 0.0, 0, COMMENT_WORDS)
        tag = some((["div"], ["li"], ["p"], ["li", "div"]))
        for _ in range(rng.integers(1, 6)):
            if chance(0.6):
                put([*own, *tag, *some(([], ["div"], ["p"]))], int(rng.integers(1, 6)), float(chance(0.3)), 0, COMMENT_WORDS if chance(0.6) else None)
            put([*own, *tag, *some(([], ["p"], ["div"]))], int(rng.integers(2, 70)), 0.0, 0)
            if chance(0.5):
                put([*own, *tag, *some(([], ["div"], ["p"]))], 1, float(chance(0.8)), 0, COMMENT_WORDS)

    def furniture(path: list[str]) -> None:
        kind = rng.integers(6)
        if kind < 2:
            menu(path)
        elif kind < 4:
            marked_part(path)
        else:
            telling_part(path, some((NOTICE_WORDS, LEGAL_WORDS, OFFER_WORDS)))

    outer = some((["html", "body"], ["html", "body"], ["html", "body"], ["body"], []))
    for _ in range(rng.integers(0, 3)):
        outer = [*outer, *some((["div"], ["div"], ["section"], ["table", "tr", "td"], ["table", "tbody", "tr", "td"])), *named(_NEUTRAL)]
    for _ in range(rng.integers(0, 4)):
        furniture(outer)
    inside = [*outer, *some((["article"], ["main"], ["div", *named(CONTENT)], ["div", *named(CONTENT), *named(CONTENT)], ["main", "article"], ["td"], []))]
    if chance(0.3):
        inside = [*inside, "div", *named(CONTENT if chance(0.6) else _NEUTRAL)]
    # Nothing but a marked part is furniture inside these, whatever its words are.
    marked = "article" in inside or "main" in inside
    if chance(0.03):
        put(some(([], ["p"], ["body"], ["html", "body", "pre"])), int(rng.integers(2, 80)), 0.0, 1)
        return blocks[-1:], labels[-1:]
    put([*inside, *(["header"] if "article" in inside and chance(0.2) else []), some(("h1", "h1", "h2", "p"))], int(rng.integers(2, 14)), 0.0, 1)
    for _ in range(rng.integers(1, 14)):
        kind = rng.random()
        if kind < 0.7:
            put([*inside, *some((["p"], ["p"], ["p"], ["p"], ["p"], ["p"], ["div"], []))], int(rng.integers(1, 12)) if chance(0.3) else int(rng.integers(8, 150)),
                some((0.0, 0.0, 0.0, 0.2, 0.6)), 1, some((LEGAL_WORDS, NOTICE_WORDS, COMMENT_WORDS)) if marked and chance(0.08) else None)
        elif kind < 0.8:
            put([*inside, some(("h2", "h3", "h4"))], int(rng.integers(1, 10)), 0.0, 1)
        else:
            part = some((["ul", "li"], ["ul", "li"], ["ol", "li"], ["table", "tr", "td"], ["table", "tbody", "tr", "td"], ["dl", "dd"], ["blockquote"],
                         ["blockquote", "p"], ["figure", "figcaption"], ["pre"]))
            for _ in range(rng.integers(1, 7) if len(part) > 1 else 1):
                put([*inside, *part], int(rng.integers(1, 25)), some((0.0, 0.0, 0.0, 0.0, 0.2)), 1)
        if chance(0.06):
            marked_part(inside)
    if chance(0.35):
        comments(outer if marked or chance(0.7) else inside)
    for _ in range(rng.integers(0, 4)):
        if chance(0.8):
            furniture(outer)
        else:
            (marked_part if marked else furniture)(inside)
    if chance(0.4):
        telling_part(outer, LEGAL_WORDS)
    return blocks, labels


@lru_cache(maxsize=100_000)
def _bucket(name: str) -> int:
    return zlib.crc32(name.encode()) % PATH_BUCKETS


def _described(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Path buckets and word buckets of all blocks with the block of each, and the plain numbers."""
    blocks = [b for page in pages for b in page]
    # The last name is the block's own tag and is also told apart as such.
    paths = [[_bucket(n) for n in dict.fromkeys(b.path)] + [_bucket("own " + b.path[-1])] if b.path else [0] for b in blocks]
    path_of = np.repeat(np.arange(len(blocks)), [len(p) for p in paths])
    hashes, bounds = word_hashes([b.text.encode("utf-8", "surrogatepass") for b in blocks])
    plain = np.array([[np.log1p(len(b.text)) / 5 - 0.8, b.linked, 1.0] for b in blocks]).reshape(-1, PLAIN_SIZE)
    return (np.array([x for p in paths for x in p], dtype=np.int64), path_of,
            (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), np.repeat(np.arange(len(blocks)), np.diff(bounds)), plain)


class BlockLabeller:
    """Bidirectional LSTM over block vectors with a logistic output for every block."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        size = PATH_SIZE + WORD_SIZE + PLAIN_SIZE
        self.w = {"path": np.zeros((PATH_BUCKETS, PATH_SIZE)), "word": np.zeros((WORD_BUCKETS, WORD_SIZE)),
                  "out": rng.normal(0, 0.3, 2 * HIDDEN + size), "bias": np.zeros(1)}
        # Names seen in practice start with small random vectors; names never seen stay zero.
        for name in sorted({*FURNITURE, *CONTENT, *_NEUTRAL, *_TAGS}):
            for n in (name, "own " + name):
                self.w["path"][_bucket(n)] = rng.normal(0, 0.3, PATH_SIZE)
        for way in ("ahead", "back"):
            self.w[way] = rng.normal(0, 1 / np.sqrt(size + HIDDEN), (size + HIDDEN + 1, 4 * HIDDEN))
            self.w[way][-1, HIDDEN:2 * HIDDEN] = 1

    def vectors(self, described) -> np.ndarray:
        paths, path_of, words, word_of, plain = described
        out = np.zeros((len(plain), PATH_SIZE + WORD_SIZE + PLAIN_SIZE))
        np.add.at(out[:, :PATH_SIZE], path_of, self.w["path"][paths])
        if len(words):
            counts = np.bincount(word_of, minlength=len(plain))
            for j in range(WORD_SIZE):
                out[:, PATH_SIZE + j] = np.bincount(word_of, weights=self.w["word"][words, j], minlength=len(plain)) / np.maximum(counts, 1)
        out[:, PATH_SIZE + WORD_SIZE:] = plain
        return out

    def _run(self, x: np.ndarray, mask: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States of one direction; x is (steps, pages, size), mask tells real blocks."""
        steps = range(len(x)) if way == "ahead" else range(len(x) - 1, -1, -1)
        h = np.zeros((x.shape[1], HIDDEN))
        c, out = np.zeros_like(h), np.zeros((*x.shape[:2], HIDDEN))
        for t in steps:
            joined = np.concatenate([x[t], h, np.ones((len(h), 1))], axis=1)
            z = joined @ self.w[way]
            i, f, o = (1 / (1 + np.exp(-np.clip(z[:, k * HIDDEN:(k + 1) * HIDDEN], -30, 30))) for k in range(3))
            g = np.tanh(z[:, 3 * HIDDEN:])
            m = mask[t][:, None]
            before, new = c, f * c + i * g
            tanh = np.tanh(new)
            if keep is not None:
                keep.append((t, joined, i, f, o, g, before, tanh, m))
            c, h = np.where(m, new, c), np.where(m, o * tanh, h)
            out[t] = h
        return out

    def _padded(self, x: np.ndarray, lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
        mask = np.arange(max(lengths))[:, None] < np.array(lengths)[None, :]
        full = np.zeros((max(lengths), len(lengths), x.shape[1]))
        full.transpose(1, 0, 2)[mask.T] = x
        return full, mask

    def chances(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """Chance of being main text for every block of every page."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        while order:
            # The longest pages go first; all of a part are padded to the first one's length.
            size = min(256, max(1, PADDED_BLOCKS // len(pages[order[-1]])))
            part, order = order[-size:], order[:-size]
            lengths = [len(pages[i]) for i in part]
            x, mask = self._padded(self.vectors(_described([pages[i] for i in part])), lengths)
            states = np.concatenate([self._run(x, mask, "ahead"), self._run(x, mask, "back"), x], axis=2)
            chance = 1 / (1 + np.exp(-np.clip(states @ self.w["out"] + self.w["bias"], -30, 30)))
            for j, i in enumerate(part):
                out[i] = chance[:lengths[j], j]
        return out

    def fit(self, steps: int, batch: int = 48, seed: int = 1) -> BlockLabeller:
        """Train on practice pages by back-propagation through time with Adam."""
        rng = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            pages, labels = zip(*(practice_page(rng) for _ in range(batch)), strict=True)
            described = _described(list(pages))
            x, mask = self._padded(self.vectors(described), [len(p) for p in pages])
            y = np.zeros(mask.shape)
            y.T[mask.T] = np.concatenate(labels)
            kept: dict[str, list] = {"ahead": [], "back": []}
            states = np.concatenate([self._run(x, mask, way, kept[way]) for way in kept] + [x], axis=2)
            chance = 1 / (1 + np.exp(-np.clip(states @ self.w["out"] + self.w["bias"], -30, 30)))
            error = np.where(mask, chance - y, 0) / mask.sum()
            grad = {"out": np.einsum("tp,tps->s", error, states), "bias": np.array([error.sum()])}
            down = error[:, :, None] * self.w["out"]
            dx = down[:, :, 2 * HIDDEN:].copy()
            for k, way in enumerate(kept):
                grad[way] = np.zeros_like(self.w[way])
                dh, dc = np.zeros((batch, HIDDEN)), np.zeros((batch, HIDDEN))
                for t, joined, i, f, o, g, before, tanh, m in reversed(kept[way]):
                    dh = dh + down[t][:, k * HIDDEN:(k + 1) * HIDDEN]
                    inner = np.where(m, dc + dh * o * (1 - tanh ** 2), 0)
                    dz = np.concatenate([inner * g * i * (1 - i), inner * before * f * (1 - f),
                                         np.where(m, dh * tanh, 0) * o * (1 - o), inner * i * (1 - g ** 2)], axis=1)
                    grad[way] += joined.T @ dz
                    back = dz @ self.w[way].T
                    dx[t] += back[:, :x.shape[2]]
                    dh = np.where(m, back[:, x.shape[2]:-1], dh)
                    dc = np.where(m, inner * f, dc)
            flat = dx.transpose(1, 0, 2)[mask.T]
            paths, path_of, words, word_of, _ = described
            grad["path"], grad["word"] = np.zeros_like(self.w["path"]), np.zeros_like(self.w["word"])
            np.add.at(grad["path"], paths, flat[path_of, :PATH_SIZE])
            counts = np.maximum(np.bincount(word_of, minlength=len(flat)), 1)
            np.add.at(grad["word"], words, flat[word_of, PATH_SIZE:PATH_SIZE + WORD_SIZE] / counts[word_of][:, None])
            rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
            for name, g in grad.items():
                first[name] = 0.9 * first[name] + 0.1 * g
                second[name] = 0.99 * second[name] + 0.01 * g ** 2
                self.w[name] -= rate * (first[name] / (1 - 0.9 ** step)) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-6)
        return self


@lru_cache(maxsize=2)
def trained_labeller(steps: int = 240) -> BlockLabeller:
    """The labeller after `steps` batches of practice pages; the same for every call."""
    return BlockLabeller().fit(steps)


def main_texts(pages: DataFrame, labeller: BlockLabeller | None = None, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Main text of every page: the id and `text`, blocks joined by line ends.

    Character references are decoded and white space inside a block is one blank. Null, empty
    and text-free pages get an empty text. Rows keep their number and repeats.
    """
    sent = pages.sparkSession.sparkContext.broadcast(labeller or trained_labeller())
    kind = pages.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), 512):
                part = batch.iloc[begin:begin + 512]
                blocks = [page_blocks(h or "") for h in part["html"]]
                texts = ["\n".join(b.text for b, c in zip(page, chance, strict=True) if c >= 0.5)
                         for page, chance in zip(blocks, sent.value.chances(blocks), strict=True)]
                yield pd.DataFrame({"id": part["id"].to_numpy(), "text": texts})

    rows = pages.select(F.col(id_col).alias("id"), F.col(html_col).cast("string").alias("html"))
    return rows.mapInPandas(run, f"id {kind}, text string").withColumnRenamed("id", id_col)
