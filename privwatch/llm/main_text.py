"""The main text of web pages, by a linear-chain conditional random field.

A page is cut into its leaf blocks in order.  Each block is described by its
ancestors' tags and class names and by its text's form; the field weighs these
together with the label of the block before, and Viterbi decoding finds the
most likely labelling of the whole page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from privwatch.llm.batches import with_columns
from privwatch.llm.page_samples import labelled_pages

_QUOTED = r"""(?:[^>"']|"[^"]*"|'[^']*')*+"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select|button)\b{_QUOTED}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<more>{_QUOTED})>|<(?P<end2>/?)(?P<tag2>[a-z][a-z0-9-]*)[^>]*>"
    r"|<[!?/][^>]*>|<(?=[a-z!?/])[^>]*\Z",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_BLOCKS = frozenset(
    "html head body article main section header footer nav aside div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody "
    "tfoot tr td th caption form fieldset legend label blockquote pre figure figcaption address details summary hr center dialog".split()
)
_EMPTY = frozenset(["hr"])
#: Open elements that a start tag closes.
_CLOSES = {t: {"p"} for t in _BLOCKS} | {"li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "td": {"p", "td", "th"}, "th": {"p", "td", "th"}, "tr": {"p", "td", "th", "tr"}}


def leaf_blocks(page: str) -> list[tuple[str, frozenset[str]]]:
    """The blocks of a page in order: text with single spaces, and features."""
    blocks: list[tuple[str, frozenset[str]]] = []
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    parts: list[str] = []
    linked = 0
    in_link = False

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            n = text.count(" ") + 1
            form = [f"words:{n.bit_length() if n < 32 else 6}", f"end:{text[-1] in '.!?…。'}", f"links:{2 * linked > len(text)}", f"sign:{'©' in text}"]
            blocks.append((text, stack[-1][1] | {f"tag:{stack[-1][0]}", *form}))
        parts.clear()
        linked = 0

    at = 0
    for token in _TOKEN.finditer(page):
        piece = page[at : token.start()]
        parts.append(piece)
        linked += len(piece) * in_link
        at = token.end()
        tag = (token["tag"] or token["tag2"] or "").lower()
        closing = bool(token["end"] or token["end2"])
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            parts.append(" ")
        elif tag in _BLOCKS:
            flush()
            in_link = False
            if not closing:
                while stack[-1][0] in _CLOSES[tag]:
                    stack.pop()
                if tag not in _EMPTY:
                    # Names of the whole page tell nothing about its parts.
                    names = "" if tag in ("html", "body") else " ".join("".join(m) for m in _NAMES.findall(token["more"] or "")).lower()
                    own = {f"in:{tag}", *(f"name:{w}" for w in re.split(r"[^a-z]+", names) if w)}
                    stack.append((tag, stack[-1][1] | own))
            elif any(tag == t for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
    parts.append(page[at:])
    flush()
    return blocks


class BlockField:
    """Weights of features for "belongs to the main text", and of label pairs."""

    def __init__(self, weights: dict[str, float], start: np.ndarray, pairs: np.ndarray) -> None:
        self.weights, self.start, self.pairs = weights, start.tolist(), pairs.tolist()

    def decode(self, features: Iterable[frozenset[str]]) -> list[bool]:
        """The most likely labels of a page's blocks (Viterbi)."""
        (stay0, rise), (fall, stay1) = self.pairs
        back: list[tuple[bool, bool]] = []
        out = main = 0.0
        for i, found in enumerate(features):
            score = sum(self.weights.get(f, 0.0) for f in found)
            if i == 0:
                out, main = self.start[0], self.start[1] + score
                continue
            back.append((main + fall > out + stay0, main + stay1 > out + rise))
            out, main = max(out + stay0, main + fall), max(out + rise, main + stay1) + score
        label = main > out
        labels = [label]
        for from_out, from_main in reversed(back):
            label = from_main if label else from_out
            labels.append(label)
        return labels[::-1]

    def extract(self, page: str) -> str:
        """Main text of a page: its blocks joined by empty lines."""
        blocks = leaf_blocks(page)
        if not blocks:
            return ""
        return "\n\n".join(t for (t, _), main in zip(blocks, self.decode(f for _, f in blocks), strict=True) if main)


def fit_field(pages: list[tuple[list[frozenset[str]], list[bool]]], steps: int = 150, ridge: float = 0.02) -> BlockField:
    """Maximise the likelihood of labelled block sequences (Adam steps on the exact gradient)."""
    names = sorted({f for features, _ in pages for block in features for f in block})
    column = {f: i for i, f in enumerate(names)}
    n, longest = len(pages), max(len(labels) for _, labels in pages)
    x = np.zeros((longest, n, len(names)), np.float32)
    y, there = np.zeros((longest, n), int), np.zeros((longest, n), bool)
    for p, (features, labels) in enumerate(pages):
        for i, block in enumerate(features):
            x[i, p, [column[f] for f in block]] = 1
        y[: len(labels), p], there[: len(labels), p] = labels, True
    both = there[1:] & there[:-1]
    seen_pairs = np.zeros((2, 2))
    np.add.at(seen_pairs, (y[:-1][both], y[1:][both]), 1)
    seen_start = np.bincount(y[0], minlength=2)
    w = np.zeros(len(names) + 6)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        start, pairs = w[-6:-4], w[-4:].reshape(2, 2)
        score = np.stack([np.zeros((longest, n)), x @ w[:-6]], -1)
        ahead, behind = np.zeros((longest, n, 2)), np.zeros((longest, n, 2))
        ahead[0] = start + score[0]
        for i in range(1, longest):
            ahead[i] = np.where(there[i, :, None], np.logaddexp.reduce(ahead[i - 1][:, :, None] + pairs, 1) + score[i], ahead[i - 1])
        total = np.logaddexp.reduce(ahead[-1], 1)
        for i in range(longest - 2, -1, -1):
            later = np.logaddexp.reduce(pairs + (score[i + 1] + behind[i + 1])[:, None, :], 2)
            behind[i] = np.where(there[i + 1, :, None], later, 0)
        chance = np.exp(ahead + behind - total[:, None]) * there[..., None]
        joint = np.exp(ahead[:-1, :, :, None] + pairs + (score + behind)[1:, :, None, :] - total[:, None, None])[both].sum(0)
        gradient = np.r_[
            np.einsum("tpf,tp->f", x, (y * there - chance[..., 1]).astype(np.float32)), seen_start - chance[0].sum(0), (seen_pairs - joint).ravel()
        ] - ridge * n * w * 0.1
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        w += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return BlockField(dict(zip(names, w[:-6].tolist(), strict=True)), w[-6:-4], w[-4:].reshape(2, 2))


def trained_field(count: int = 400) -> BlockField:
    """The field fitted to made-up labelled pages."""
    pages = []
    for page, texts in labelled_pages(count):
        blocks = leaf_blocks(page)
        pages.append(([f for _, f in blocks], [t in texts for t, _ in blocks]))
    return fit_field(pages)


def extract_main_text(df: DataFrame, field: BlockField, column: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page; null and empty pages give an empty string.

    Character references are decoded, white space in a block becomes one space
    and blocks are joined by an empty line.  An existing ``text`` is replaced.
    """

    def make():
        return lambda pages: [pa.array([field.extract(p) for p in pages], pa.string())]

    return with_columns(df, column, [StructField("text", StringType())], make)
