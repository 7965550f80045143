"""Main text of web pages by a conditional random field over their blocks.

A page becomes the sequence of its leaf blocks: runs of text that no block element
interrupts.  Each block has features of the elements around it (tags, and words of
their class, id and role) and of its text (length, share of links, last character).
A linear-chain conditional random field with two labels, trained on labelled pages,
marks the main blocks; Viterbi decoding finds the best sequence for the whole page.

Scripts, styles and markup never make blocks.  Broken markup is read as browsers do
in the common cases: block elements end an open paragraph, and what is never closed
ends with the page.  Null and empty pages have no text.  Repeated rows are each extracted.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.labelled_pages import labelled_pages

# What follows a tag's name: a quote only groups characters right after an equals sign, and
# what is never closed takes the rest of the page.
_REST = r"""(?:=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?|[^>=])*+(?:>|\Z)"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|template|textarea|title|svg|iframe|select)(?![a-z0-9:-]){_REST}.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<rest>{_REST})"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_MAIN, _OTHER = 1, 0
_LABEL = "data-main"  # the attribute of main elements in labelled pages


@dataclass
class Block:
    text: str
    features: list[str]
    main: bool = False
    linked: int = field(default=0, repr=False)


def blocks_of(page: str) -> list[Block]:
    """The leaf blocks of a page in order, with their features."""
    out: list[Block] = []
    open_: list[tuple[str, tuple[str, ...], str]] = []  # tag, features, nearest block element
    tags: Counter[str] = Counter()  # of what is open
    named: Counter[str] = Counter()
    pieces: list[str] = []
    linked = 0

    def leave() -> None:
        tag, names, _ = open_.pop()
        tags[tag] -= 1
        for name in names:
            named[name] -= 1
            if not named[name]:
                del named[name]

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            around = set(named) - {_LABEL}
            nearest = open_[-1][2] if open_ else "none"
            share = linked / len(text)
            words = text.count(" ") + 1
            around |= {
                f"in {nearest}", f"length {min(6, int(math.log2(words + 1)))}", f"links {min(4, int(share * 4))}",
                f"ends {'stop' if text[-1] in '.!?:;…»”' else 'open'}", f"sign {'©' in text}", "any",
            }
            out.append(Block(text, sorted(around), _LABEL in named, linked))
        linked = 0

    at = 0
    for found in _TOKEN.finditer(page):
        between = page[at : found.start()]
        at = found.end()
        if between:
            pieces.append(between)
            linked += len(between) * (tags["a"] > 0)
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            pieces.append(" ")
        if tag not in _INLINE:
            close()
        if found["end"]:
            if tags[tag]:
                while open_[-1][0] != tag:
                    leave()
                leave()
        elif tag not in _EMPTY:
            while tag not in _INLINE and tags["p"]:
                leave()
            if tag == "li" and open_ and open_[-1][0] == "li":
                leave()
            names = [f"<{tag}>"] if tag not in _INLINE else []
            for groups in _NAMES.findall(found["rest"]):
                for word in re.split(r"[^a-z]+", "".join(groups).lower()):
                    names += [f"named {word}", f"named {word[:4]}..."] if word else []
            if _LABEL in found["rest"]:
                names.append(_LABEL)
            outer = open_[-1][2] if open_ else "none"
            open_.append((tag, tuple(names), outer if tag in _INLINE else tag))
            tags[tag] += 1
            named.update(names)
    pieces.append(page[at:])
    close()
    return out


@dataclass
class Chain:
    """Weights of a linear-chain conditional random field with two labels."""

    weights: dict[str, float]  # how much a feature speaks for main
    moves: list[list[float]]  # from the label before to the next

    def scores(self, blocks: list[Block]) -> list[float]:
        get = self.weights.get
        return [sum(get(f, 0.0) for f in b.features) for b in blocks]

    def decode(self, blocks: list[Block]) -> list[int]:
        """The most likely labels (Viterbi)."""
        best, back = [0.0, 0.0], []
        for k, score in enumerate(self.scores(blocks)):
            step, origin = [], []
            for label in (_OTHER, _MAIN):
                ways = [best[o] + (self.moves[o][label] if k else 0.0) for o in (_OTHER, _MAIN)]
                origin.append(int(ways[1] > ways[0]))
                step.append(max(ways) + score * label)
            best = step
            back.append(origin)
        labels = [int(best[1] > best[0])] if blocks else []
        for origin in reversed(back[1:]):
            labels.append(origin[labels[-1]])
        return labels[::-1]


def _log_add(a: float, b: float) -> float:
    top = max(a, b)
    return top + math.log(math.exp(a - top) + math.exp(b - top))


def train(pages: Iterable[str], rounds: int = 8, rate: float = 0.3, shrink: float = 1e-4) -> Chain:
    """Maximises the likelihood of the labels, page by page, with adaptive steps."""
    chain = Chain({}, [[0.0, 0.0], [0.0, 0.0]])
    squares: dict[object, float] = {}

    def step(name: object, slope: float) -> float:
        squares[name] = squares.get(name, 1e-6) + slope * slope
        return rate * slope / math.sqrt(squares[name])

    sequences = [b for b in map(blocks_of, pages) if b]
    for _ in range(rounds):
        for blocks in sequences:
            scores, moves, n = chain.scores(blocks), chain.moves, len(blocks)
            ahead, behind = [[0.0, scores[0]]], [[0.0, 0.0]]
            for s in scores[1:]:
                a = ahead[-1]
                ahead.append([_log_add(a[0] + moves[0][y], a[1] + moves[1][y]) + s * y for y in (0, 1)])
            for s in reversed(scores[1:]):
                b = behind[-1]
                behind.append([_log_add(moves[y][0] + b[0], moves[y][1] + s + b[1]) for y in (0, 1)])
            behind.reverse()
            total = _log_add(*ahead[-1])
            slopes = [[0.0, 0.0], [0.0, 0.0]]
            for k, block in enumerate(blocks):
                wrong = block.main - math.exp(ahead[k][1] + behind[k][1] - total)
                if abs(wrong) > 1e-4:
                    for f in block.features:
                        w = chain.weights.get(f, 0.0)
                        chain.weights[f] = w + step(f, wrong - shrink * w)
                if k + 1 < n:
                    slopes[block.main][blocks[k + 1].main] += 1
                    for x in (0, 1):
                        for y in (0, 1):
                            slopes[x][y] -= math.exp(ahead[k][x] + moves[x][y] + scores[k + 1] * y + behind[k + 1][y] - total)
            for x in (0, 1):
                for y in (0, 1):
                    moves[x][y] += step((x, y), slopes[x][y])
    return chain


def main_text(page: str, chain: Chain) -> str:
    """The main blocks of a page, joined by spaces."""
    blocks = blocks_of(page)
    return " ".join(b.text for b, label in zip(blocks, chain.decode(blocks), strict=True) if label == _MAIN)


def extract(pages: DataFrame, labelled: Iterable[str] | None = None, markup: str = "html") -> DataFrame:
    """``pages`` with ``text`` (empty if there is none) and ``n_chars`` in place of the markup.

    ``labelled`` are pages whose main elements have the attribute ``data-main``, by
    default the ones that come with this package.
    """
    chain = train(labelled_pages() if labelled is None else labelled)
    kept = [c for c in pages.columns if c not in (markup, "text", "n_chars")]
    names = [*kept, "text", "n_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", chain) for page in batch.column(len(kept))]
            found = [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *found], names)

    schema = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in kept)
    return pages.select(*[F.col(f"`{c}`") for c in kept], F.col(markup)).mapInArrow(run, f"{schema}, text string, n_chars long")
