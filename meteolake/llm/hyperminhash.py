"""Groups of near copies by HyperMinHash: compressed MinHash registers, estimates from them, and exact sets.

A text is reduced to the set of its runs of three words.  For each of some buckets, one
hash function of its own, the least hash in the set is kept as its number of leading zeros
and the ten bits behind the first one: 16 bits instead of 64.  Slices of the registers are
bands.  Sets with a Jaccard similarity at the threshold share a band with a chosen
probability, the recall, and only sets that share one are compared: first by an estimate
from the registers, corrected for registers that agree by chance, then by the whole sets.

What counts is which texts hang together, so not every pair is looked at.  Equal sets form
a class of which only the first document goes on.  Of the classes that share a band, all
are held against the most central one; where that joins them all, nothing is left to do.
Otherwise the rest is held against the next one, and what is still apart after a few
rounds is compared whole, in blocks.

Words are what stands between ASCII white space, with A-Z in lower case.  A text of one or
two words has one run, all its words.  Null texts and those without words have none and
are near to nothing.  Rows of equal keys count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.components import components
from meteolake.llm.jaccard import choose_bands, shared_ngrams
from meteolake.llm.staging import prefiltered, staged

WORDS = 3
MANTISSA = 10  # bits kept behind the leading one
BLOCK = 512
ROUNDS = 3  # against central classes, before the rest is compared whole
_ZEROS = np.arange(54)


def shingles(text: str | None) -> np.ndarray:
    """The distinct runs of words of a text, as sorted 64-bit hashes."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not len(hashes):
        return hashes
    n = min(WORDS, len(hashes))
    runs = np.full(len(hashes) - n + 1, n, np.uint64)
    for k in range(n):
        runs = (runs ^ hashes[k : k + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def compressed(least: np.ndarray) -> np.ndarray:
    """Registers of 16 bits for the least hashes: leading zeros above, the bits behind the first one below."""
    fraction, length = np.frexp(np.maximum(least >> np.uint64(11), 1).astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA)).astype(np.uint16)
    return ((53 - length).astype(np.uint16) << MANTISSA) | mantissa


def registers_of(runs: np.ndarray, buckets: int) -> np.ndarray:
    rng = np.random.default_rng(11)
    times = rng.integers(1, 1 << 63, (buckets, 1), dtype=np.uint64) | np.uint64(1)
    plus = rng.integers(1, 1 << 63, (buckets, 1), dtype=np.uint64)
    least = np.full(buckets, ~np.uint64(0), np.uint64)
    for at in range(0, len(runs), 1024):
        mixed = (runs[at : at + 1024] ^ plus) * times
        least = np.minimum(least, mixed.min(axis=1))
    return compressed(least)


def chance_agreement(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """How often registers of sets with n and m members agree though their least hashes differ.

    Both hashes must have equally many leading zeros, and then equal bits behind them.
    """
    agree = np.zeros(np.broadcast(n, m).shape)
    for zeros in _ZEROS:
        low, high = 0.5 ** (zeros + 1), 0.5**zeros
        agree += ((1 - low) ** n - (1 - high) ** n) * ((1 - low) ** m - (1 - high) ** m)
    return agree / (1 << MANTISSA)


def estimated(agreeing: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sets with n and m members, from the share of registers that agree."""
    chance = chance_agreement(n, m)
    return (agreeing - chance) / (1 - chance)


def _least_estimate(percent: int, buckets: int) -> float:
    """Five standard deviations under the threshold, so that no pair at it is left out."""
    share = percent / 100
    return share - 5 * (share * (1 - share) / buckets) ** 0.5


def signatures(docs: DataFrame, key: str, text: str, buckets: int) -> DataFrame:
    """Each document's doc, n_shingles, digest of its set and registers; the last two are null for empty sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(value.as_py()) for value in batch.column(1)]
            columns = [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([registers_of(s, buckets).tobytes() if len(s) else None for s in sets], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc", "n_shingles", "digest", "registers"])

    key_type = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"doc {key_type}, n_shingles long, digest binary, registers binary")


def _sets(docs: DataFrame) -> DataFrame:
    """The sets of the documents (doc, text): doc and runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingles(value.as_py()).view(np.int64) for value in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc", "runs"])

    return docs.mapInArrow(run, f"doc {docs.schema['doc'].dataType.simpleString()}, runs array<long>")


def _linked(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int, least: float) -> DataFrame:
    """The pairs (doc, other) that are near: first by their registers, then by their sets."""
    registers = classes.select("doc", "n_shingles", "registers")
    both = pairs.join(registers, "doc").join(registers.toDF("other", "other_n", "other_registers"), "other")
    kind = pairs.schema["doc"].dataType.simpleString()

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = {name: batch.column(name) for name in batch.schema.names}
            if not batch.num_rows:
                continue
            mine, other = (
                np.frombuffer(b"".join(table[c].to_pylist()), np.uint16).reshape(batch.num_rows, -1)
                for c in ("registers", "other_registers")
            )
            sizes = [table[c].to_numpy() for c in ("n_shingles", "other_n")]
            near = estimated((mine == other).mean(axis=1), *sizes) >= least
            yield batch.select(["doc", "other"]).filter(pa.array(near))

    kept = both.select("doc", "other", "n_shingles", "other_n", "registers", "other_registers").mapInArrow(
        promising, f"doc {kind}, other {kind}"
    )
    held = kept.join(sets, "doc").join(sets.toDF("other", "other_runs"), "other")
    common = F.size(F.array_intersect("runs", "other_runs"))
    union = F.size("runs") + F.size("other_runs") - common
    return held.where(100 * common >= percent * union).select("doc", "other")


def _spanning(pairs: np.ndarray) -> list[tuple]:
    """Of the pairs, those that are needed to keep connected what they connect."""
    over: dict = {}

    def top(x):
        while x in over:
            x = over[x]
        return x

    needed = []
    for a, b in pairs:
        a_top, b_top = top(a), top(b)
        if a_top != b_top:
            over[max(a_top, b_top)] = min(a_top, b_top)
            needed.append((a, b))
    return needed


def _links_between(left: pd.DataFrame, right: pd.DataFrame, percent: int, least: float) -> pd.DataFrame:
    """Links between two blocks of classes that belong to different components so far."""
    found = pd.DataFrame({"doc": [], "other": []})
    if left.empty or right.empty:
        return found
    registers = [np.frombuffer(b"".join(side["registers"]), np.uint16).reshape(len(side), -1) for side in (left, right)]
    agreeing = np.stack([(row == registers[1]).mean(axis=1) for row in registers[0]])
    sizes = [side["n_shingles"].to_numpy() for side in (left, right)]
    near = estimated(agreeing, sizes[0][:, None], sizes[1][None, :]) >= least
    near &= left["root"].to_numpy()[:, None] != right["root"].to_numpy()[None, :]
    left, right, near = left[near.any(axis=1)], right[near.any(axis=0)], near[near.any(axis=1)][:, near.any(axis=0)]
    if left.empty:
        return found
    sets = [[np.asarray(runs).view(np.uint64) for runs in side["runs"]] for side in (left, right)]
    shared = shared_ngrams(*sets).astype(np.int64)
    sizes = [side["n_shingles"].to_numpy() for side in (left, right)]
    near &= 100 * shared >= percent * (sizes[0][:, None] + sizes[1][None, :] - shared)
    rows, columns = np.nonzero(near)
    roots = pd.DataFrame({"doc": left["root"].to_numpy()[rows], "other": right["root"].to_numpy()[columns]})
    return pd.DataFrame(_spanning(roots.drop_duplicates().to_numpy()), columns=["doc", "other"])


def _with_roots(member: DataFrame, links: DataFrame) -> DataFrame:
    """The members with ``root``, the smallest document that the links connect each to."""
    low, high = F.least("doc", "other").alias("low"), F.greatest("doc", "other").alias("high")
    reached = components(links.select(low, high)).select(F.col("node").alias("doc"), "root")
    return member.join(reached, "doc", "left").withColumn("root", F.coalesce("root", "doc"))


def near_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 85, recall: float = 0.9999
) -> DataFrame:
    """One row for each document: the key, n_shingles, component_id and kept.

    component_id is the smallest key that is reached over links, pairs of texts whose sets
    share at least ``percent`` of their union.  A document is kept if that is its own key.
    """
    bands, rows = choose_bands(percent / 100, recall)
    least = _least_estimate(percent, bands * rows)
    signed = staged(signatures(docs, key, text, bands * rows), "registers")
    first = F.min(F.struct("doc", "n_shingles", "registers")).alias("first")
    classes = staged(signed.where("digest IS NOT NULL").groupBy("digest").agg(first).select("digest", "first.*"), "classes")
    slices = [F.xxhash64(F.lit(i), F.substring("registers", 2 * rows * i + 1, 2 * rows)) for i in range(bands)]
    banded = classes.select("doc", F.explode(F.array(*slices)).alias("band"))
    # Groups of equal members would only find the same links again.
    groups = (
        banded.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.sum(F.xxhash64("doc").cast("decimal(20,0)")).alias("members"))
        .where("size > 1").groupBy("members", "size").agg(F.min("band").alias("band"), F.count(F.lit(1)).alias("times"))
        .select("band", (F.col("size") * F.col("times")).alias("weight"))
    )
    member = staged(banded.join(groups, "band"), "band-members")
    # A text that shares bands with many others is central among them.
    central = member.groupBy("doc").agg(F.sum("weight").alias("central"))
    member = staged(member.join(central, "doc").select("band", "doc", "central"), "band-members")
    source = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    wanted = member.select("doc").distinct()
    sets = staged(_sets(prefiltered(source, wanted, "doc").join(wanted, "doc", "left_semi").dropDuplicates(["doc"])), "sets")

    links = staged(member.select("doc", F.col("doc").alias("other")).limit(0), "links")
    apart = member.withColumn("root", F.col("doc"))
    for _ in range(ROUNDS):
        # Whoever isn't yet connected to the group's largest part meets the most central one of the rest.
        chosen = apart.groupBy("band").agg(F.max_by("doc", F.struct("central", "doc")).alias("other"))
        pairs = apart.join(chosen, "band").where("doc != other").select("doc", "other").distinct()
        links = staged(links.union(_linked(pairs, classes, sets, percent, least)), "links")
        rooted = staged(_with_roots(member, links), "rooted")
        parts = rooted.groupBy("band", "root").agg(F.count(F.lit(1)).alias("n"))
        largest = parts.groupBy("band").agg(
            F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("n").alias("size"), F.max("n").alias("most")
        ).where("size > most")
        opened = staged(rooted.join(largest, "band"), "open-groups")
        apart = opened.where("root != main")
        if apart.isEmpty():
            break
    else:
        links = links.union(_rest(opened, classes, sets, percent, least))

    reached = _with_roots(classes.select("digest", "doc"), links).select("digest", "root")
    known = signed.join(reached, "digest", "left").groupBy("doc").agg(F.first("n_shingles").alias("n_shingles"), F.min("root").alias("root"))
    component = F.coalesce("root", "doc")
    return known.select(F.col("doc").alias(key), "n_shingles", component.alias("component_id"), (component == F.col("doc")).alias("kept"))


def _rest(opened: DataFrame, classes: DataFrame, sets: DataFrame, percent: int, least: float) -> DataFrame:
    """Links between classes outside a group's largest part and all others of the group, in blocks."""
    outside = F.count(F.when(F.col("root") != F.col("main"), 1))
    counts = opened.groupBy("band").agg(outside.alias("outside"), F.count(F.lit(1)).alias("all"))
    placed = opened.select("band", "doc", "root", "main").join(counts, "band")

    def side(rows: DataFrame, name: str, own: str, other: str) -> DataFrame:
        mine, others = (F.ceil(F.col(c) / BLOCK).cast("int") for c in (own, other))
        block = F.pmod(F.xxhash64("doc", F.lit(3)), mine).cast("int")
        met = F.explode(F.sequence(F.lit(0), others - 1))
        names = ("i", "j") if own == "outside" else ("j", "i")
        return rows.select("band", "doc", "root", F.lit(name).alias("side"), block.alias(names[0]), met.alias(names[1])).select(
            "band", "i", "j", "side", "doc", "root"
        )

    both = side(placed.where("root != main"), "outside", "outside", "all").union(side(placed, "all", "all", "outside"))
    rows = both.join(classes.select("doc", "n_shingles", "registers"), "doc").join(sets, "doc")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return _links_between(*(group[group["side"] == s] for s in ("outside", "all")), percent, least)

    kind = opened.schema["doc"].dataType.simpleString()
    return rows.groupBy("band", "i", "j").applyInPandas(compare, f"doc {kind}, other {kind}")
