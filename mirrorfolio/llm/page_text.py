"""Main text of web pages, chosen block by block by a recurrent network.

A page is cut into blocks of text at its block-level tags. Each block becomes a vector of its tag
path (tags, classes and ids of all enclosing elements), its hashed words, its length and its share
of link text. A small bidirectional LSTM reads the blocks of a page in order and classifies each
with the whole page in view. It is trained with numpy on pages composed for the purpose, in which
the role of every block is known.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATH_CODES, WORD_CODES, HIDDEN = 256, 32, 8
TRAINING_PAGES = 600
BATCH_BLOCKS = 20_000

_ATTRIBUTES = r"""(?:(?:"[^"]*"|'[^']*'|[^'">])*+(?=>|\Z)|[^>]*)(?:>|\Z)"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1[^>]*(?:>|\Z)|\Z)|<(/?)([a-z][a-z0-9-]*)({_ATTRIBUTES})|<[!?][^>]*(?:>|\Z)",
    re.I | re.S | re.A,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I | re.A)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())


class Blocks:
    """The text blocks of a page, with one vector for each."""

    def __init__(self, html: str):
        self.texts: list[str] = []
        rows: list[tuple[int, int, np.ndarray]] = []
        self._paths: list[np.ndarray] = [np.zeros(PATH_CODES, np.float32)]
        known: dict[tuple[int, str, str], int] = {}
        stack: list[tuple[str, int]] = [("", 0)]
        opened: Counter[str] = Counter()  # tags on the stack
        pieces: list[str] = []
        linked, in_link, at = 0, False, 0

        def close_block() -> None:
            nonlocal linked
            text = " ".join("".join(pieces).split())
            if text:
                self.texts.append(text)
                rows.append((stack[-1][1], linked, self._words(text)))
            pieces.clear()
            linked = 0

        for markup in _MARKUP.finditer(html):
            if markup.start() > at:
                pieces.append(unescape(html[at : markup.start()]))
                linked += len(pieces[-1]) if in_link else 0
            at = markup.end()
            tag = (markup[3] or "").lower()
            if tag == "a":
                in_link = not markup[2]
            if not tag or tag in _INLINE:
                continue
            close_block()
            if markup[2]:
                while opened[tag]:
                    last = stack.pop()[0]
                    opened[last] -= 1
                    if last == tag:
                        break
            elif tag not in _EMPTY:
                if tag in ("p", "li", "dt", "dd", "td", "tr") and stack[-1][0] == tag or tag != "p" and stack[-1][0] == "p":
                    opened[stack.pop()[0]] -= 1
                names = " ".join("".join(found) for found in _NAMES.findall(markup[4])).lower()
                key = (stack[-1][1], tag, names)
                if key not in known:
                    known[key] = len(self._paths)
                    self._paths.append(self._deeper(*key))
                stack.append((tag, known[key]))
                opened[tag] += 1
        if at < len(html):
            pieces.append(unescape(html[at:]))
        close_block()
        self.vectors = np.zeros((len(rows), PATH_CODES + WORD_CODES + 4), np.float32)
        for k, (path, linked, words) in enumerate(rows):
            size = len(self.texts[k])
            self.vectors[k, :PATH_CODES] = self._paths[path]
            self.vectors[k, PATH_CODES:-4] = words
            self.vectors[k, -4:] = np.log1p(size) / 5, min(1.0, linked / size), k / len(rows), 1

    def _deeper(self, path: int, tag: str, names: str) -> np.ndarray:
        out = self._paths[path].copy()
        for token in [tag, *("." + name for name in re.findall(r"[a-z]+", names))]:
            out[crc32(token.encode()) % PATH_CODES] = 1
        return out

    @staticmethod
    def _words(text: str) -> np.ndarray:
        codes = np.array([crc32(word.encode()) for word in text.lower().split()], np.int64) % WORD_CODES
        return np.bincount(codes, minlength=WORD_CODES) / len(codes)


class BlockLabeller:
    """Bidirectional LSTM with a logistic output for every step."""

    def __init__(self, inputs: int, hidden: int = HIDDEN, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[-2]), shape).astype(np.float32)
        self.hidden = hidden
        self.weights = {"w": draw(2, inputs, 4 * hidden), "u": draw(2, hidden, 4 * hidden), "v": draw(2 * hidden, 1)[:, 0], "c": np.zeros(1, np.float32)}

    def forward(self, x: np.ndarray, real: np.ndarray, trace: bool = False):
        """Logits (pages, blocks) of ``x`` (pages, blocks, inputs); ``real`` marks blocks, not padding."""
        p, n = self.weights, self.hidden
        both, mask = np.stack([x, x[:, ::-1]]), np.stack([real, real[:, ::-1]])[..., None].astype(x.dtype)
        own = np.matmul(both, p["w"][:, None])
        h = c = np.zeros((2, len(x), n), x.dtype)
        states, steps = np.empty((2, len(x), x.shape[1], n), x.dtype), []
        for t in range(x.shape[1]):
            gates = own[:, :, t] + h @ p["u"]
            ifo = 1 / (1 + np.exp(-np.clip(gates[..., : 3 * n], -30, 30)))
            i, f, o, g = ifo[..., :n], ifo[..., n : 2 * n], ifo[..., 2 * n :], np.tanh(gates[..., 3 * n :])
            new = (f * c + i * g) * mask[:, :, t]
            if trace:
                steps.append((h, c, i, f, o, g, new))
            c, h = new, o * np.tanh(new)
            states[:, :, t] = h
        out = np.concatenate([states[0], states[1][:, ::-1]], axis=2)
        logits = out @ p["v"] + p["c"][0]
        return (logits, both, mask, steps, out) if trace else logits

    def gradients(self, x: np.ndarray, real: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean logistic loss over all blocks."""
        p, n = self.weights, self.hidden
        logits, both, mask, steps, out = self.forward(x, real, trace=True)
        d = ((1 / (1 + np.exp(-np.clip(logits, -30, 30))) - target) * real / real.sum()).astype(x.dtype)
        grad = {k: np.zeros_like(v) for k, v in p.items()}
        grad["v"], grad["c"] = np.einsum("bt,bth->h", d, out), np.array([d.sum()], x.dtype)
        d_out = d[..., None] * p["v"]
        d_states = np.stack([d_out[..., :n], d_out[:, ::-1, n:]])
        d_h = d_c = np.zeros((2, len(x), n), x.dtype)
        for t in reversed(range(x.shape[1])):
            h, c, i, f, o, g, new = steps[t]
            d_h = d_h + d_states[:, :, t]
            bent = np.tanh(new)
            d_new = (d_c + d_h * o * (1 - bent**2)) * mask[:, :, t]
            d_gates = np.concatenate([d_new * g * i * (1 - i), d_new * c * f * (1 - f), d_h * bent * o * (1 - o), d_new * i * (1 - g**2)], axis=2)
            grad["w"] += both[:, :, t].transpose(0, 2, 1) @ d_gates
            grad["u"] += h.transpose(0, 2, 1) @ d_gates
            d_h, d_c = d_gates @ p["u"].transpose(0, 2, 1), d_new * f
        return grad

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], steps: int = 500, rate: float = 0.01, batch: int = 32, seed: int = 1) -> None:
        """Adam on random batches of pages."""
        rng, first, second = np.random.default_rng(seed), {}, {}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(pages), batch)
            x, real = _padded([pages[r] for r in rows])
            target = np.zeros(real.shape, np.float32)
            for k, r in enumerate(rows):
                target[k, : len(labels[r])] = labels[r]
            for k, g in self.gradients(x, real, target).items():
                first[k] = 0.9 * first.get(k, 0) + 0.1 * g
                second[k] = 0.99 * second.get(k, 0) + 0.01 * g**2
                self.weights[k] = (self.weights[k] - rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)

    def main_text(self, pages: list[str | None]) -> list[str]:
        """The main text of each page. Pages of like length share a batch."""
        out = [""] * len(pages)
        blocks = [(k, Blocks(html)) for k, html in enumerate(pages) if html]
        blocks = sorted(((k, b) for k, b in blocks if b.texts), key=lambda kb: len(kb[1].texts))
        while blocks:
            size = max(1, min(len(blocks), BATCH_BLOCKS // len(blocks[-1][1].texts)))
            part, blocks = blocks[-size:], blocks[:-size]
            logits = self.forward(*_padded([b.vectors for _, b in part]))
            for (k, b), row in zip(part, logits):
                out[k] = " ".join(text for text, good in zip(b.texts, row > 0) if good)
        return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for p in pages])
    x = np.zeros((len(pages), sizes.max(), pages[0].shape[1]), np.float32)
    for k, page in enumerate(pages):
        x[k, : len(page)] = page
    return x, np.arange(sizes.max()) < sizes[:, None]


# What stands around and inside articles on the composed pages: element, then classes or ids.
_ARTICLES = ("article", "article post", "main", "main content", "div content", "div post-content", "div entry-content", "div article-body", "section story", "div main-text")
_ASIDES = (
    "nav", "nav menu", "div menu", "ul nav", "div breadcrumbs", "header", "header site-header", "div header", "footer", "footer site-footer", "div footer", "aside", "aside sidebar",
    "div sidebar", "div related", "div ad", "div ads", "div advert", "div banner", "div promo sponsored", "div cookie-notice", "div notice", "div consent", "div newsletter", "form",
    "form search", "div share social", "section comments", "div comments", "div comment-list", "ol comments", "div popup",
)
_INSIDE = ("p", "p", "p", "p", "p", "h2", "h3", "li", "blockquote", "td", "figcaption", "pre", "div")
_BOILERPLATE = (
    "home about contact menu search login register subscribe newsletter share cookies accept privacy terms copyright © reserved advertisement sponsored related comments reply "
    "startseite kontakt suche anmelden impressum datenschutz anzeige kommentare accueil recherche connexion publicité commentaires inicio buscar publicidad comentarios"
).split()
_MARK = "\x01"


def example_page(rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Block vectors and labels of one composed page."""
    pick = lambda options: options[rng.integers(len(options))]

    def words(n: int, boilerplate: float) -> str:
        letters = rng.integers(97, 123, (n, 12)).astype(np.uint8)
        plain = [bytes(row[: 2 + size]).decode() for row, size in zip(letters, rng.integers(0, 9, n))]
        return " ".join(pick(_BOILERPLATE) if rng.random() < boilerplate else word for word in plain)

    def element(kind: str, inner: str) -> str:
        tag, _, names = kind.partition(" ")
        named = f' {pick(("class", "class", "id"))}="{names}"' if names else ""
        return f"<{tag}{named}>{inner}" + (f"</{tag}>" if rng.random() < 0.95 or tag not in ("p", "li", "td") else "")

    def aside() -> str:
        link = rng.random() < 0.5
        parts = [words(int(rng.geometric(0.2 if link else 0.08)), pick((0, 0, 0.4))) for _ in range(rng.integers(1, 8))]
        inner = "".join(element(pick(("li", "p", "div", "h3")), f'<a href="/">{p}</a>' if link else p) for p in parts)
        return element(pick(_ASIDES), inner if rng.random() < 0.6 else " ".join(parts))

    def article() -> str:
        body = [element("h1", _MARK + words(int(rng.integers(2, 12)), 0))] if rng.random() < 0.8 else []
        for _ in range(rng.integers(1, 14)):
            size = int(rng.geometric(pick((0.3, 0.04, 0.02))))
            body.append(element(pick(_INSIDE), pick(("", "", "<b>")) + _MARK + words(size, 0) + pick(("", "", f"<br>{_MARK}{words(5, 0)}"))))
            if rng.random() < 0.08:
                body.append(aside())
        kind = pick(_ARTICLES)
        inner = "".join(body)
        return element("main", element(kind, inner)) if rng.random() < 0.2 else element(kind, inner)

    before, after = ([aside() for _ in range(rng.integers(0, 5))] for _ in range(2))
    page = f"<html><head><title>{words(6, 0)}</title></head><body>{''.join(before)}{article()}{''.join(after)}</body></html>"
    if rng.random() < 0.3:
        page = element("div page wrapper", page)
    marked = Blocks(page)
    labels = np.array([_MARK in text for text in marked.texts], np.float32)
    return Blocks(page.replace(_MARK, "")).vectors, labels


def trained_labeller(pages: int = TRAINING_PAGES, seed: int = 1) -> BlockLabeller:
    """A labeller trained on ``pages`` composed pages."""
    rng = np.random.default_rng(seed)
    vectors, labels = zip(*(example_page(rng) for _ in range(pages)))
    labeller = BlockLabeller(vectors[0].shape[1], seed=seed)
    labeller.train(list(vectors), list(labels), seed=seed)
    return labeller


def extract_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text and its length n_chars.

    White space inside a block becomes one space, and the blocks that the labeller takes for main
    text are joined by one space in page order. Character references are decoded. Null and empty
    pages, and pages without main text, give an empty text. Other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = pa.array(shared.value.main_text(part.column("html").to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), texts], names=["page_id", "url", "text"])

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return pages.mapInArrow(run, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
