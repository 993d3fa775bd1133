"""Main text of web pages by a linear-chain conditional random field.

A page is read as the sequence of its leaf blocks: stretches of text between
the starts and ends of block-level elements.  Each block is described by its
ancestors' tags, the words of their class and id names, and its text.  The
field has two labels, main text or not; weights of features and of label
changes are trained on labelled pages by maximum likelihood, and the best
labels of a whole page are decoded by Viterbi.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol optgroup option p pre
search section select summary table tbody td textarea tfoot th thead title tr ul""".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown.
HIDDEN = frozenset("script style head title noscript template svg iframe object".split())
# Elements that may stand in the head; any other start tag, and any text, begins the body.
IN_HEAD = frozenset("head title base link meta style script noscript template".split())
# An element closed by the start of another, up to the nearest of the elements that hold it.
CLOSED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
MAIN = "data-main"  # marks main text on labelled pages; never a feature


@dataclass
class Block:
    text: str
    features: list[str]
    main: bool


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, list[str], bool]] = []
        self.hidden = 0
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[Block] = []

    def _begin_body(self) -> None:
        """Leave a head that the page doesn't close; nothing else can be open in it by now."""
        if self.open and self.open[-1][0] == "head":
            self._close(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self._begin_body()
        if tag == "br":
            self.parts.append(" ")
        if tag in BLOCKS:
            self.end_block()
            if tag == "body":
                self._close_to("head")
            self._close_to("p", {"button", "td", "th"})
            closed, within = CLOSED_BY.get(tag, ((), ()))
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in within:
                    break
                if self.open[i][0] in closed:
                    self._close(i)
        if tag in VOID:
            return
        given = dict(attrs)
        names = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", f"{given.get('class') or ''} {given.get('id') or ''} {given.get('role') or ''}").lower())
        self.open.append((tag, names, MAIN in given))
        self.hidden += tag in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        self._close_to(tag)

    def _close_to(self, tag: str, within: set[str] = frozenset()) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                return self._close(i)
            if self.open[i][0] in within:
                return None
        return None

    def _close(self, i: int) -> None:
        self.hidden -= sum(t in HIDDEN for t, _, _ in self.open[i:])
        del self.open[i:]

    def handle_data(self, data: str) -> None:
        if self.hidden and not data.isspace():
            self._begin_body()
        if not self.hidden:
            self.parts.append(data)
            if any(t == "a" for t, _, _ in self.open[-4:]):
                self.linked += len(data)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self._describe(text), any(m for _, _, m in self.open)))
        self.parts, self.linked = [], 0

    def _describe(self, text: str) -> list[str]:
        tags = [t for t, _, _ in self.open if t in BLOCKS]
        words = text.count(" ") + 1
        found = {f"in {t}" for t in tags} | {f"name {n}" for _, names, _ in self.open for n in names}
        found |= {f"own {tags[-1] if tags else 'none'}", f"words {min(words.bit_length(), 7)}", f"links {min(4, 4 * self.linked // len(text))}", "any"}
        if text[-1] in ".!?…。\"”»":
            found.add("sentence")
        if "©" in text:
            found.add("sign")
        return sorted(found)


def read_blocks(html: str | None) -> list[Block]:
    """Leaf blocks of a page in page order; none for null."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks


@dataclass
class BlockLabeller:
    """Weight of each feature for main text, and of each pair of neighbouring labels."""

    weights: dict[str, float]
    change: np.ndarray

    def label(self, blocks: Sequence[Block]) -> list[bool]:
        """The most likely labels of a page's blocks (Viterbi)."""
        (a, b), (c, d) = self.change.tolist()
        other, main, back = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            score = sum(self.weights.get(f, 0.0) for f in block.features)
            if not i:
                main, back = score, [(False, False)]
                continue
            from_main = (main + c > other + a, main + d > other + b)
            other, main = max(other + a, main + c), max(other + b, main + d) + score
            back.append(from_main)
        labels, now = [], main > other
        for from_main in reversed(back):
            labels.append(now)
            now = from_main[now]
        return labels[::-1]


def train_labeller(pages: Sequence[str], steps: int = 300, rate: float = 0.1, penalty: float = 1e-3) -> BlockLabeller:
    """Fit the field to pages on which ``data-main`` marks the elements that hold main text."""
    read = [b for b in map(read_blocks, pages) if b]
    names = sorted({f for page in read for block in page for f in block.features})
    at = {f: i for i, f in enumerate(names)}
    most = max(map(len, read))
    x = np.zeros((len(read), most, len(names)), np.float32)
    y = np.zeros((len(read), most), int)
    inside = np.zeros((len(read), most), bool)
    for i, page in enumerate(read):
        for j, block in enumerate(page):
            x[i, j, [at[f] for f in block.features]] = 1
            y[i, j], inside[i, j] = block.main, True
    pairs = inside[:, 1:]
    seen_pairs = np.array([[(pairs & (y[:, :-1] == p) & (y[:, 1:] == q)).sum() for q in (0, 1)] for p in (0, 1)])
    w, t = np.zeros(len(names)), np.zeros((2, 2))
    moments = [np.zeros_like(w), np.zeros_like(w), np.zeros_like(t), np.zeros_like(t)]
    for step in range(1, steps + 1):
        share, share_pairs = _marginals(x @ w.astype(np.float32), t, inside)
        gradients = (np.tensordot((y - share) * inside, x, ([0, 1], [0, 1])) / len(read) - penalty * w,
                     (seen_pairs - share_pairs) / len(read) - penalty * t)
        for k, (value, g) in enumerate(zip((w, t), gradients)):  # Adam
            m, v = moments[2 * k], moments[2 * k + 1]
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            value += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return BlockLabeller(dict(zip(names, w.tolist())), t)


def _marginals(scores: np.ndarray, change: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of main text at each block, and expected number of each label pair (forward-backward)."""
    pages, most = scores.shape
    node = np.stack([np.zeros_like(scores), scores], 2).astype(float)
    ahead = np.zeros((pages, most, 2))
    ahead[:, 0] = node[:, 0]
    for j in range(1, most):
        step = np.logaddexp.reduce(ahead[:, j - 1, :, None] + change, axis=1) + node[:, j]
        ahead[:, j] = np.where(inside[:, j, None], step, ahead[:, j - 1])
    total = np.logaddexp.reduce(ahead[:, -1], axis=1)
    behind = np.zeros((pages, most, 2))
    expected = np.zeros((2, 2))
    for j in range(most - 1, 0, -1):
        after = (node[:, j] + behind[:, j])[:, None, :] + change
        on = inside[:, j]
        expected += np.exp(ahead[on, j - 1, :, None] + after[on] - total[on, None, None]).sum(0)
        behind[:, j - 1] = np.where(on[:, None], np.logaddexp.reduce(after, axis=2), behind[:, j])
    return np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]), expected


def extract_main_text(pages: DataFrame, labeller: BlockLabeller, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """``(id, url, text, n_chars)``: main blocks of every page, joined by an empty line.

    Character references are decoded and white space inside a block becomes one
    space.  A null or empty page, and one without main text, has an empty text.
    Every row is read by itself, repeated ids included.
    """
    rows = pages.select(id_col, url_col, html_col)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html in batch.column(2):
                blocks = read_blocks(html.as_py())
                texts.append("\n\n".join(b.text for b, main in zip(blocks, labeller.label(blocks)) if main))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=[id_col, url_col, "text"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:2])
    return rows.mapInArrow(extract, f"{kinds}, text string").withColumn("n_chars", F.char_length("text").cast("long"))
