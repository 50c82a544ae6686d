"""Extracts the main text of web pages with a linear-chain conditional random field over DOM leaf blocks.

A page's blocks are its runs of text between block-level tags. The field labels them main text or
not by the tags and class names above them, by their own text, and by their neighbours' labels.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.shared import map_batches

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = "script style title textarea template noscript iframe svg select".split()
#: Blocks that an opening tag of the same kind ends.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: What pages may mark their main text with, and what within it or beside it is none.
MAIN = frozenset(("article", "main"))
ASIDE = frozenset("nav header footer aside form dialog menu button".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"  # only svg can close itself
    rf"|<({'|'.join(RAW)})(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|</?[a-zA-Z][^>]*>|<[!?][^>]*>",
    re.S | re.I,
)
_OPEN = re.compile(r"<[a-zA-Z/!?]")
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
_WORD = re.compile(r"[a-z]+")


class Block(NamedTuple):
    text: str
    above: tuple[str, ...]  # tags, and .names from class, id and role attributes
    linked: int  # characters inside links


def blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in its order, decoded, with white space runs as one space; scripts and the like have none."""
    found, stack = [], []  # (tag, features of the tag)
    parts: list[str] = []
    linked, link_depth, at = 0, 0, 0

    def end() -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(parts)).split()):
            found.append(Block(text, tuple(x for _, names in stack for x in names), min(linked, len(text))))
        parts.clear()
        linked = 0

    page = page or ""
    # A tag that never ends has no text.
    closed = page.rfind(">") + 1
    page = page[:closed] + _OPEN.split(page[closed:], maxsplit=1)[0]
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
            linked += (m.start() - at) * (link_depth > 0)
        at, tag = m.end(), (m[3] or "").lower()
        if tag == "a":
            link_depth = 0 if m[2] else 1
        elif tag == "br":
            parts.append(" ")
        if not tag or tag in INLINE or tag == "br":
            continue
        end()
        if m[2]:
            if any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
                link_depth = 0
        elif tag not in VOID:
            if stack and stack[-1][0] in SIBLINGS.get(tag, ()) or (stack and stack[-1][0] == "p"):
                stack.pop()
            names = {"." + w for value in _NAMES.findall(m[4]) for w in _WORD.findall(value.lower())} if m[4] else ()
            if not m[4].rstrip().endswith("/"):
                stack.append((tag, (tag, *sorted(names))))
    parts.append(page[at:])
    end()
    return found


def features(block: Block) -> list[str]:
    """What the field sees of a block."""
    n, words = len(block.text), block.text.count(" ") + 1
    return [
        *set(block.above),
        f"in {block.above[-1] if block.above else ''}",
        f"words {min(7, words.bit_length())}",
        f"links {round(4 * block.linked / n)}",
        f"stop {block.text[-1] in '.!?…。:;\"'}",
        f"sign {block.text[0] in '©®|·»«'}",
    ]


def marked(found: list[Block]) -> list[bool] | None:
    """Labels from a page's own marks: inside an article or main element, and in nothing that sets text apart there."""
    if not any(MAIN & set(b.above) for b in found):
        return None
    out = []
    for b in found:
        first = next((i for i, x in enumerate(b.above) if x in MAIN), None)
        out.append(first is not None and not (ASIDE | BESIDE) & set(b.above[first:]))
    return out


#: Words in class names of what is no main text.
BESIDE = frozenset("." + w for w in "ad ads advert advertisement banner sponsor promo cookie consent notice alert newsletter subscribe signup sidebar related recommended widget menu nav navigation navbar breadcrumb breadcrumbs footer header masthead copyright comment comments reply replies disqus share social login search modal popup".split())
_INSIDE = ("article", "main", "div.content", "div.post", "div.entry", "section.article", "div#story", "td", "div")


def practice_pages(count: int = 400, seed: int = 5) -> Iterator[tuple[list[Block], list[bool]]]:
    """Labelled pages in many layouts with meaningless words, for marks that a corpus's own labelled pages may lack."""
    draw = np.random.default_rng(seed)
    pick = lambda options: options[draw.integers(len(options))]
    aside = [*(f"div.{x[1:]}" for x in sorted(BESIDE)), *sorted(ASIDE), *(f"{t}.{x[1:]}" for t in ("section", "aside", "ul") for x in sorted(BESIDE))]

    def words(low: int, high: int) -> str:
        return " ".join("".join(chr(97 + i) for i in draw.integers(0, 26, draw.integers(1, 9))) for _ in range(draw.integers(low, high)))

    def element(spec: str, inner: str) -> str:
        tag, _, name = spec.replace("#", ".").partition(".")
        return f'<{tag} {"id" if "#" in spec else "class"}="{name}">{inner}</{tag}>' if name else f"<{tag}>{inner}</{tag}>"

    def beside() -> str:
        kind = draw.integers(4)
        inner = (
            "".join(f'<li><a href="/">{words(1, 4)}</a></li>' for _ in range(draw.integers(1, 9))), f"{'© ' * draw.integers(2)}{words(2, 14)}.",
            f"<p>{words(3, 50)}.</p>" * draw.integers(1, 4), f"<h3>{words(1, 5)}</h3><p>{words(5, 40)}. <a>{words(1, 3)}</a></p>",
        )[kind]
        return element(pick(aside), f"<ul>{inner}</ul>" if kind == 0 else inner)

    for _ in range(count):
        lines = [f"<h1>{words(2, 12)}</h1>"] * draw.integers(2)
        for _ in range(draw.integers(1, 12)):
            lines.append(pick([f"<p>{words(1, 90)}.</p>"] * 6 + [f"<h2>{words(1, 8)}</h2>", f"<ul><li>{words(3, 20)}</li><li>{words(3, 20)}.</li></ul>", f"<blockquote>{words(5, 40)}.</blockquote>", f"<p>{words(1, 9)} <a>{words(1, 4)}</a> {words(3, 30)}.</p>"]))
        if draw.random() < 0.4:
            lines.insert(draw.integers(len(lines) + 1), beside())
        spec = pick(_INSIDE)
        page = "".join(beside() for _ in range(draw.integers(0, 4))) + element(spec, "<!---->" + "".join(lines) + "<mark-end></mark-end>") + "".join(beside() for _ in range(draw.integers(0, 4)))
        before, inner = page.split("<!---->")
        found, first = blocks(page), len(blocks(before))
        last = first + len(blocks(inner.split("<mark-end>")[0]))
        yield found, [first <= i < last and not (ASIDE | BESIDE) & set(b.above) for i, b in enumerate(found)]


class Field:
    """Weights of a linear-chain conditional random field with two labels; 1 is main text."""

    def __init__(self, weights: dict[str, float], moves: np.ndarray) -> None:
        self.weights, self.moves = weights, moves

    @classmethod
    def fit(cls, pages: list[tuple[list[Block], list[bool]]], *, steps: int = 150, rate: float = 0.1, decay: float = 1e-3, seed: int = 3) -> Field:
        """Maximum likelihood by gradient steps, all pages side by side.

        Half of the time the marks article and main are hidden, so that the rest is learned as well.
        """
        draw = np.random.default_rng(seed)
        pages = [(b, y) for b, y in pages if b]
        hidden = MAIN | {f"in {x}" for x in MAIN}
        seen = [[[f for f in features(b) if not (hide and f in hidden)] for b in found] for found, _ in pages for hide in [draw.random() < 0.5]]
        number = {f: i for i, f in enumerate(sorted({f for page in seen for names in page for f in names} | {""}))}
        longest = max(map(len, seen))
        x = np.zeros((longest, len(pages), len(number)), np.float32)
        y, real = np.zeros((longest, len(pages)), int), np.zeros((longest, len(pages)), bool)
        for p, (page, (_, labels)) in enumerate(zip(seen, pages, strict=True)):
            for t, names in enumerate(page):
                x[t, p, [number[""], *(number[f] for f in names)]] = 1
            y[: len(page), p], real[: len(page), p] = labels, True
        w, moves = np.zeros(len(number)), np.zeros((2, 2))
        moments = [np.zeros_like(w), np.zeros_like(w), np.zeros_like(moves), np.zeros_like(moves)]
        pairs = real[1:]
        gold = np.array([[(pairs & (y[:-1] == a) & (y[1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
        for step in range(1, steps + 1):
            score = np.stack([np.zeros(real.shape), x @ w.astype(np.float32)], 2)
            ahead, back = score.copy(), np.zeros_like(score)
            for t in range(1, longest):
                ahead[t] = np.where(pairs[t - 1][:, None], score[t] + np.logaddexp.reduce(ahead[t - 1][:, :, None] + moves, 1), 0)
            for t in range(longest - 2, -1, -1):
                back[t] = np.where(pairs[t][:, None], np.logaddexp.reduce(moves + (score[t + 1] + back[t + 1])[:, None, :], 2), 0)
            total = np.logaddexp.reduce(ahead[0] + back[0], 1)
            on = np.where(real, np.exp(ahead[..., 1] + back[..., 1] - total), 0)
            both = np.exp(ahead[:-1, :, :, None] + moves + (score[1:] + back[1:])[:, :, None, :] - total[:, None, None]) * pairs[:, :, None, None]
            for i, (value, slope) in enumerate(((w, np.tensordot(y * real - on, x, 2) / len(pages) - decay * w), (moves, (gold - both.sum((0, 1))) / len(pages) - decay * moves))):
                m, v = moments[2 * i : 2 * i + 2]
                m += 0.1 * (slope - m)
                v += 0.01 * (slope * slope - v)
                value += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return cls({f: float(w[i]) for f, i in number.items()}, moves)

    def labels(self, found: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks, by the Viterbi algorithm."""
        (m00, m01), (m10, m11) = self.moves.tolist()
        weight, bias = self.weights.get, self.weights[""]
        off = on = 0.0
        steps = []
        for i, block in enumerate(found):
            own = bias + sum(weight(f, 0.0) for f in features(block))
            if i:
                from_on = (off + m00 < on + m10, off + m01 < on + m11)
                off, on = max(off + m00, on + m10), max(off + m01, on + m11) + own
                steps.append(from_on)
            else:
                on = own
        out = [on > off] if found else []
        for from_on in reversed(steps):
            out.append(from_on[out[-1]])
        return out[::-1]


def train(pages: DataFrame, *, html_col: str = "html", sample: int = 300) -> Field:
    """Train on practice pages and on up to ``sample`` pages, the least by hash, that mark their main text themselves."""
    text = F.col(html_col)
    rows = pages.select(text.alias("html")).where(text.rlike("(?i)<(article|main)\\b") & (F.length(text) < 100_000))
    found = [blocks(r.html) for r in rows.orderBy(F.xxhash64("html"), "html").limit(sample).collect()]
    own = [(b, y) for b in found if len(b) < 300 and (y := marked(b))]
    return Field.fit([*own, *practice_pages()])


def main_text(pages: DataFrame, field: Field, *, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns to ``keep``, each page's main text with one line per block, and its length: ``(text, n_chars)``.

    A page that is null, empty or without main text gets an empty text. Whole pages are read,
    whatever their length; repeated rows come back repeated; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch.column(batch.num_columns - 1):
                found = blocks(page.as_py())
                texts.append("\n".join(b.text for b, main in zip(found, field.labels(found), strict=True) if main))
            columns = [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.record_batch(columns, names=[*batch.schema.names[:-1], "text", "n_chars"])

    rows = pages.select(*keep, F.col(html_col).cast("string").alias("_html"))
    return map_batches(rows, extract, rows.drop("_html").schema.add("text", "string").add("n_chars", "long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of the ``pages`` table."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return main_text(pages, train(pages))
