"""Documents that contain benchmark items, whole and with few edits.

Texts are reduced to lower-case letters and digits with single spaces.  An item of n
bytes counts as contained if some region of a text differs from it in at most a tenth
of n edits.  Such a region shares at least n - 7 - 8 * edits substrings of eight
bytes with the item, all on diagonals (place in the text less place in the item) that
lie within one band as wide as the edits allow.  Shared substrings are counted in
overlapping bands; only where a count reaches that bound are item and region aligned,
within the band.

Items under 40 bytes once reduced are too short to tell from ordinary text and match
nothing, nor do null or empty texts and items.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_Q = 8
_LEAST = 40
_SLOT_BITS = 22
_MIX = np.uint64(0x9E3779B97F4A7C15)


def plain(text: Column) -> Column:
    """Lower-case letters and digits, all else one space."""
    return F.btrim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))


def edits_allowed(size: int, share: float) -> int:
    """At most ``share`` of the item, and few enough for the count of shared substrings to mean something."""
    return max(0, min(int(share * size), (size - _Q) // _Q - 1))


class ItemIndex:
    """The substrings of a block of items, and the search for the items in a text."""

    def __init__(self, items: list[tuple[object, bytes]], share: float):
        self.items = [(item, body, edits_allowed(len(body), share)) for item, body in items if len(body) >= _LEAST]
        self.least = np.array([len(body) - _Q + 1 - _Q * edits for _, body, edits in self.items], np.int64)
        grams = [self._grams(body) for _, body, _ in self.items]
        of = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        at = np.concatenate([np.arange(len(g)) for g in grams] or [np.zeros(0, np.int64)])
        gram = np.concatenate(grams or [np.zeros(0, np.uint64)])
        order = np.argsort(gram, kind="stable")
        self.gram, self.of, self.at = gram[order], of[order], at[order]
        self.slots = np.zeros(1 << _SLOT_BITS, bool)
        self.slots[self._slot(self.gram)] = True

    @staticmethod
    def _slot(gram: np.ndarray) -> np.ndarray:
        return (gram * _MIX) >> np.uint64(64 - _SLOT_BITS)

    @staticmethod
    def _grams(body: bytes) -> np.ndarray:
        """All substrings of eight bytes, each as one integer, in order of place."""
        n = len(body) - _Q + 1
        out = np.empty(max(n, 0), np.uint64)
        for shift in range(min(_Q, max(n, 0))):
            out[shift::_Q] = np.frombuffer(body, "<u8", (n - shift + _Q - 1) // _Q, shift)
        return out

    def search(self, body: bytes) -> Iterator[tuple[object, int]]:
        """The items in ``body``, each with its least number of edits."""
        grams = self._grams(body)
        places = np.flatnonzero(self.slots[self._slot(grams)])
        if not len(places):
            return
        low = np.searchsorted(self.gram, grams[places], "left")
        n = np.searchsorted(self.gram, grams[places], "right") - low
        hit = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        of, diagonal = self.of[hit], np.repeat(places, n) - self.at[hit]
        for k in np.flatnonzero(np.bincount(of, minlength=len(self.items)) >= self.least):
            item, wanted, edits = self.items[k]
            least = self.least[k]
            on = diagonal[of == k]
            width = edits + 1
            bands, counts = np.unique(np.concatenate([on // width, on // width - 1]), return_counts=True)
            found = [
                self.aligned(wanted, body, int(band) * width, 2 * width, edits) for band in bands[counts >= least]
            ]
            if found and min(found) <= edits:
                yield item, min(found)

    @staticmethod
    def aligned(wanted: bytes, body: bytes, first: int, width: int, edits: int) -> int:
        """Edits between ``wanted`` and the best region whose diagonals lie from ``first - edits`` on, ``width + 2 edits`` of them."""
        first, width = first - edits, width + 2 * edits
        text = np.full(len(wanted) + width, -1, np.int16)
        lo, hi = max(0, first), min(len(body), first + len(text))
        text[lo - first : hi - first] = np.frombuffer(body, np.uint8, max(0, hi - lo), lo)
        steps = np.arange(width + 1)
        cost = np.zeros(width + 1, np.int64)  # the region may begin anywhere
        for i, byte in enumerate(wanted):
            # Along the band, a diagonal keeps its index; taking a byte of the item alone comes from the next one.
            change = cost[:-1] + (text[i : i + width] != byte)
            cost[:-1] = np.minimum(change, cost[1:] + 1)
            cost[-1] = len(wanted) + i
            cost = np.minimum.accumulate(cost - steps) + steps
            if i % 16 == 15 and cost.min() > edits:
                return edits + 1
        return int(cost[:-1].min())


def _blocks(benchmark: DataFrame, most: int) -> Iterator[list[tuple[object, bytes]]]:
    """The items in blocks of about ``most`` bytes, so that no more are held or sent at once."""
    block, size = [], 0
    for item, body in benchmark.toLocalIterator():
        block.append((item, body.encode()))
        size += len(block[-1][1])
        if size > most:
            yield block
            block, size = [], 0
    if block:
        yield block


def contained_items(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text", share: float = 0.1, block_bytes: int = 8 << 20,
) -> DataFrame:
    """Each document and benchmark item it contains: doc, item, edits.

    Every block of items is held against all documents.  Repeated rows of either
    table give repeated rows.
    """
    key_type, item_type = docs.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    schema = f"doc {key_type}, item {item_type}, edits int"
    bodies = docs.select(F.col(key), plain(F.col(text)))

    def search(block: list[tuple[object, bytes]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(block, share)
            for batch in batches:
                rows = [
                    (doc.as_py(), found, edits)
                    for doc, body in zip(batch.column(0), batch.column(1), strict=True)
                    for found, edits in index.search(body.as_py().encode())
                ]
                if rows:
                    columns = [pa.array(c) for c in zip(*rows, strict=True)]
                    columns[0], columns[2] = columns[0].cast(batch.schema.types[0]), columns[2].cast(pa.int32())
                    yield pa.RecordBatch.from_arrays(columns, ["doc", "item", "edits"])

        return bodies.mapInArrow(run, schema)

    found = [search(b) for b in _blocks(benchmark.select(F.col(item), plain(F.col(item_text))), block_bytes)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The documents that contain no benchmark item, all columns as they came."""
    leaks = contained_items(docs, benchmark, key, **options).select(F.col("doc").alias("_doc")).distinct()
    return docs.join(leaks, F.col(key).eqNullSafe(F.col("_doc")), "left_anti")
