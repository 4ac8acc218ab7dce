"""Main text of web pages, found by a recurrent labeller of their text blocks.

A page becomes a sequence of leaf blocks. Each is described by the tags, classes
and ids above it, by its hashed words, and by its length and links. A small
bidirectional LSTM reads the whole sequence in both directions, so that a block is
judged in the light of everything before and after it, and labels every block as
article or not.

The network is trained on a bounded sample of the pages themselves. Blocks are
labelled by the elements that name their role, and most sample pages are then
relaid: their containers are exchanged for others in common use and notices,
sidebars, forms and reader comments are put in, so that the labeller does not
depend on one site's markup.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from tagmart.llm.common import table, tokens

SAMPLE_PAGES = 300
PLAIN_PAGES = 60
SAMPLE_CHARS = 100_000  # of a training page; longer ones are taken only if there are too few others, and cut
PATH_SIZE, WORD_SIZE, EXTRA = 401, 32, 4
HIDDEN = 16
EPOCHS = 12
PORTION_CHARS = 2_000_000

RAW_ELEMENTS = "script|style|noscript|iframe|textarea"  # without an end tag they run to the page's end, as in browsers
HIDDEN_ELEMENTS = "template|svg|math|select|object|canvas"  # without an end tag of their own only the tag is dropped
TAG = re.compile(
    rf"""<!--.*?(?:-->|\Z)"""
    rf"""|<({RAW_ELEMENTS})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"""
    rf"""|<(?!(?:svg|math)\b[^>]*/>)({HIDDEN_ELEMENTS})(?=[\s/>])[^>]*>(?:(?!<\2[\s/>]).)*?</\2\s*>"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>"""
    r"""|</?[a-z!?][^>]*>""",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

#: Classes that begin so tell what a page or an article has around it, not what the element is.
STATE = re.compile(r"(?:has|with|without|no|not|is|show|hide)[-_]")

#: Names of elements, classes and ids that hold an article, or something else.
ARTICLE = "article main content post entry story body-text article-body".split()
OTHER = (
    "head nav menu navbar breadcrumb header masthead footer copyright aside sidebar related widget ad ads advert banner "
    "sponsor promo notice cookie consent alert popup modal form search login subscribe newsletter comments comment "
    "respond reply discussion share social"
).split()


@dataclass
class Block:
    """A piece of text without block-level markup inside, and the names above it from the outside in."""

    names: tuple[str, ...]
    text: str
    linked: int = 0
    article: bool = False  # known to be, whatever the names say


def page_blocks(html: str) -> list[Block]:
    """All non-empty leaf blocks of a page in order; broken markup is read as far as it makes sense."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    opened: Counter = Counter()
    parts: list[str] = []
    linked = at = 0

    def leave() -> None:
        opened[stack.pop()[0]] -= 1

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(tuple(name for tag, names in stack if tag not in INLINE for name in (tag, *names)), text, linked))
        parts.clear()
        linked = 0

    for match in TAG.finditer(html):
        if match.start() > at:
            parts.append(html[at : match.start()])
            linked += (match.start() - at) * any(tag == "a" for tag, _ in stack[-3:])
        at = match.end()
        tag = (match[4] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        if tag not in INLINE:
            close()
        if match[3]:
            if opened[tag]:
                while stack[-1][0] != tag:
                    leave()
                leave()
        elif tag not in VOID and not match[5].endswith("/"):
            if tag in ("p", "li", "td", "tr", "dd", "dt", "option"):
                while stack and (stack[-1][0] == tag or stack[-1][0] in INLINE):
                    leave()
            named = " ".join("".join(found) for found in NAMES.findall(match[5])).lower() if match[5] else ""
            stack.append((tag, tuple(word for name in named.split() if not STATE.match(name) for word in re.findall(r"[a-z]+", name))))
            opened[tag] += 1
    parts.append(html[at:])
    close()
    return blocks


def features(blocks: list[Block]) -> np.ndarray:
    """A row for each block: names above it, its words' distribution, its length, links, last sign and digits."""
    rows = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + EXTRA), np.float32)
    paths: dict[tuple[str, ...], list[int]] = {}
    for row, block in zip(rows, blocks):
        if block.names not in paths:
            paths[block.names] = [xxh32_intdigest(name) % PATH_SIZE for name in block.names]
        row[paths[block.names]] = 1
        row[-EXTRA:] = (
            np.log1p(len(block.text)) / 8,
            min(1.0, block.linked / len(block.text)),
            block.text[-1] in ".!?:;\"'",
            any(c in "0123456789" for c in block.text[:20]),
        )
    words, ends = tokens(pd.Series([block.text for block in blocks], dtype=object))
    sizes = np.diff(ends, prepend=0)
    cell = np.repeat(np.arange(len(blocks)), sizes) * WORD_SIZE + (words % np.uint64(WORD_SIZE)).astype(np.int64)
    counts = np.bincount(cell, minlength=len(blocks) * WORD_SIZE).reshape(-1, WORD_SIZE)
    rows[:, PATH_SIZE : PATH_SIZE + WORD_SIZE] = counts / np.maximum(sizes, 1)[:, None]
    return rows


def page_features(pages: list[list[Block]]) -> list[np.ndarray]:
    """features for each of many pages, computed together."""
    return np.split(features([b for blocks in pages for b in blocks]), np.cumsum([len(blocks) for blocks in pages])[:-1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _run(x: np.ndarray, mask: np.ndarray, w: dict[str, np.ndarray]) -> tuple[np.ndarray, list]:
    """Hidden states of an LSTM over (time, page, feature); a page's state rests where its mask is 0."""
    drive = x @ w["in"] + w["bias"]
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    out, steps = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
    for t in range(len(x)):
        gates = drive[t] + h @ w["loop"]
        i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(gates[:, 3 * HIDDEN :])
        live = mask[t][:, None]
        steps.append((i, f, o, g, c, h, live))
        c = live * (f * c + i * g) + (1 - live) * c
        h = live * (o * np.tanh(c)) + (1 - live) * h
        out[t] = h
        steps[-1] += (c,)
    return out, steps


def _gradient(x: np.ndarray, w: dict[str, np.ndarray], steps: list, d_out: np.ndarray) -> dict[str, np.ndarray]:
    """Back-propagation through time for _run."""
    d_gates = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
    d_loop = np.zeros_like(w["loop"])
    d_h = d_c = np.zeros((x.shape[1], HIDDEN), np.float32)
    for t in range(len(x) - 1, -1, -1):
        i, f, o, g, c_before, h_before, live, c = steps[t]
        d_h = d_h + d_out[t]
        tanh_c = np.tanh(c)
        d_new = live * d_h
        d_cell = live * d_c + d_new * o * (1 - tanh_c**2)
        parts = (d_cell * g * i * (1 - i), d_cell * c_before * f * (1 - f), d_new * tanh_c * o * (1 - o), d_cell * i * (1 - g**2))
        d_gates[t] = np.concatenate(parts, axis=1)
        d_loop += h_before.T @ d_gates[t]
        d_h = d_gates[t] @ w["loop"].T + (1 - live) * d_h
        d_c = d_cell * f + (1 - live) * d_c
    flat = d_gates.reshape(-1, 4 * HIDDEN)
    return {"in": x.reshape(-1, x.shape[2]).T @ flat, "loop": d_loop, "bias": flat.sum(0)}


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(len(page) for page in pages)
    x = np.zeros((longest, len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros((longest, len(pages)), np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k], mask[: len(page), k] = page, 1
    return x, mask


class BlockLabeller:
    """Bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        size = PATH_SIZE + WORD_SIZE + EXTRA

        def direction() -> dict[str, np.ndarray]:
            bias = np.zeros(4 * HIDDEN, np.float32)
            bias[HIDDEN : 2 * HIDDEN] = 1  # remember at first
            return {
                "in": rng.normal(0, 0.1, (size, 4 * HIDDEN)).astype(np.float32),
                "loop": rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)).astype(np.float32),
                "bias": bias,
            }

        self.forward, self.backward = direction(), direction()
        self.top = {"out": rng.normal(0, 0.2, 2 * HIDDEN).astype(np.float32), "bias": np.zeros(1, np.float32)}

    def _states(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list, list]:
        ahead, steps_ahead = _run(x, mask, self.forward)
        back, steps_back = _run(x[::-1], mask[::-1], self.backward)
        return np.concatenate([ahead, back[::-1]], axis=2), steps_ahead, steps_back

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Probability of being article text, for every block of every page."""
        found: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        for at in range(0, len(order), 128):
            group = order[at : at + 128]
            states, _, _ = self._states(*_padded([pages[k] for k in group]))
            scores = _sigmoid(states @ self.top["out"] + self.top["bias"])
            for column, k in enumerate(group):
                found[k] = scores[: len(pages[k]), column]
        return found

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = EPOCHS, seed: int = 0) -> None:
        """Adam on the mean cross entropy over blocks."""
        rng = np.random.default_rng(seed)
        groups = (self.forward, self.backward, self.top)
        first = [{k: np.zeros_like(v) for k, v in g.items()} for g in groups]
        second = [{k: np.zeros_like(v) for k, v in g.items()} for g in groups]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(pages))
            order = order[np.argsort([len(pages[k]) // 10 for k in order], kind="stable")]
            for at in rng.permutation(range(0, len(order), 32)):
                chosen = order[at : at + 32]
                x, mask = _padded([pages[k] for k in chosen])
                y, _ = _padded([labels[k][:, None] for k in chosen])
                states, ahead, back = self._states(x, mask)
                error = (_sigmoid(states @ self.top["out"] + self.top["bias"]) - y[:, :, 0]) * mask / mask.sum()
                d_states = error[:, :, None] * self.top["out"]
                gradients = (
                    _gradient(x, self.forward, ahead, d_states[:, :, :HIDDEN]),
                    _gradient(x[::-1], self.backward, back, d_states[::-1, :, HIDDEN:]),
                    {"out": np.tensordot(error, states, ((0, 1), (0, 1))), "bias": error.sum(keepdims=True)[0]},
                )
                step += 1
                for weights, grads, m, v in zip(groups, gradients, first, second):
                    for k, grad in grads.items():
                        m[k] = 0.9 * m[k] + 0.1 * grad
                        v[k] = 0.99 * v[k] + 0.01 * grad**2
                        size = np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8
                        weights[k] -= (0.01 * m[k] / (1 - 0.9**step) / size).astype(np.float32)


def role(block: Block) -> bool:
    """Whether the elements above a block name it part of an article."""
    return any(name in ARTICLE for name in block.names) and not any(name in OTHER for name in block.names)


def relaid(blocks: list[Block], rng: np.random.Generator) -> list[Block]:
    """The same page in another site's markup, with more of what surrounds articles."""
    pick = lambda names: str(rng.choice(names))
    shell = ("html", "body", *("div",) * int(rng.integers(3)))
    inner = (pick(["article", "main", "section", "div"]), pick(ARTICLE))
    if rng.random() < 0.3:  # a site whose names say nothing
        inner = ("div", f"name{rng.integers(1000)}")
    article = [b for b in blocks if role(b)]
    spare = [word for b in blocks for word in b.text.split()[:40]] or ["text"]

    def other(inside: bool) -> list[Block]:
        names = (*shell, *(inner if inside else ()), pick(["div", "section", "aside", "ul", "form", "header", "footer", "nav"]))
        links = bool(rng.integers(2))
        unnamed = links and not inside and rng.random() < 0.3
        names = (*names, f"name{rng.integers(1000)}" if unnamed else pick(OTHER), pick(["p", "li", "div", "span", "h3"]))
        size = lambda: int(rng.choice([1, 2, 3, 8, 20, 60]))
        end = "." * int(not unnamed and rng.integers(2))  # comments and notices are sentences too
        texts = [" ".join(rng.choice(spare, size())) + end for _ in range(int(rng.choice([1, 1, 2, 3, 4])))]
        return [Block(names, text, len(text) * links) for text in texts]

    body = [Block((*shell, *inner, *b.names[-1:]), b.text, b.linked, True) for b in article]
    if len(body) > 2 and rng.random() < 0.3:
        at = int(rng.integers(1, len(body)))
        body[at:at] = other(True)
    after = other(True) if rng.random() < 0.5 else []
    before, below = ([b for _ in range(int(rng.choice([0, 1, 1, 2, 5]))) for b in other(False)] for _ in range(2))
    return [*before, *body, *after, *below]


def plain_article(rng: np.random.Generator) -> list[Block]:
    """A heading and paragraphs of made-up words, to be relaid where a table's own pages don't name their articles."""
    words = ["".join(rng.choice(list("aeinorstlu"), int(rng.integers(2, 9)))) for _ in range(60)]
    sizes = [int(rng.integers(2, 8)), *rng.integers(8, 90, int(rng.integers(2, 9))).tolist()]
    texts = [" ".join(rng.choice(words, size)).capitalize() + "." * (k > 0) for k, size in enumerate(sizes)]
    return [Block(("html", "body", "article", "p" if k else "h1"), text) for k, text in enumerate(texts)]


def train_labeller(pages: list[str], epochs: int = EPOCHS, seed: int = 0) -> BlockLabeller:
    """A labeller from sample pages that name their article, each as it is and relaid twice.

    PLAIN_PAGES made-up articles are always added, so the labeller is trained
    whatever the pages. Of a long page the first and the last 40 blocks are learnt from.
    """
    rng = np.random.default_rng(seed)
    read = [blocks for blocks in map(page_blocks, pages) if any(map(role, blocks))]
    read = [blocks[:40] + blocks[40:][-40:] for blocks in read]
    made_up = [plain_article(rng) for _ in range(PLAIN_PAGES if read else SAMPLE_PAGES)]
    sample = [*read, *(relaid(blocks, rng) for blocks in [*read, *made_up] for _ in range(2))]
    labeller = BlockLabeller(seed)
    labels = [np.array([role(b) or b.article for b in blocks], np.float32) for blocks in sample]
    labeller.fit(page_features(sample), labels, epochs, seed)
    return labeller


def main_text(html: Column, labeller: BlockLabeller) -> Column:
    """Article blocks joined by line ends."""

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        found: list[str] = []
        portion = pages.str.len().cumsum() // PORTION_CHARS
        for _, part in pages.groupby(portion, sort=False):
            read = [page_blocks(page) for page in part]
            chances = labeller.label(page_features(read))
            found += ["\n".join(b.text for b, p in zip(blocks, chance) if p > 0.5) for blocks, chance in zip(read, chances)]
        return pd.Series(found, dtype=object)

    return text(F.coalesce(html, F.lit("")))


def training_pages(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> list[str]:
    """sample_pages distinct pages, the first by a hash of their html, pages up to SAMPLE_CHARS before longer ones.

    If there are fewer, they take turns to fill the sample, each time to be relaid anew.
    """
    usable = pages.filter(F.length("html") > 0).select(
        F.left("html", F.lit(SAMPLE_CHARS)).alias("html"), F.xxhash64("html").alias("hash"), (F.length("html") > SAMPLE_CHARS).alias("long")
    )
    first = [row["hash"] for row in usable.select("long", "hash").distinct().orderBy("long", "hash").limit(sample_pages).collect()]
    chosen = usable.filter(F.col("hash").isin(first)).groupBy("hash").agg(F.min("html").alias("html"))
    found = [row["html"] for row in chosen.orderBy("hash").collect()]
    return [found[i % len(found)] for i in range(sample_pages)] if found else []


def extract_text(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """page_id, url, text and n_chars for every page.

    The labeller learns from sample_pages distinct pages chosen by a hash of their html,
    whatever the table's size. A missing or empty page has an empty text. Rows
    are read one by one, so repeated rows and missing ids change nothing; other
    columns are ignored.
    """
    text = main_text(pages["html"], train_labeller(training_pages(pages, sample_pages)))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages of a snapshot folder."""
    return extract_text(table(spark, folder, "pages"))
