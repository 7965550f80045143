"""Documents whose sets of word n-grams are alike, by MinHash banding and exact verification.

A text is reduced to lower-case words, and its set of five-word n-grams is hashed.
Documents of equal sets form a class, and only the first of each class is compared.
Sets with a Jaccard similarity of at least the threshold agree on one of some bands
of MinHash values with a chosen probability, the recall.  Classes that share a band
meet in one group, where the similarity is computed from the whole sets.

Groups of over ``BLOCK`` classes are cut into blocks, and each pair of blocks is a
task of its own: nothing is capped, and no task grows with a group.  Pairs are
counted where they are found and never leave a task; what does is, for each class,
its number of links and the smallest class that the task's links connect it to.

A text of one to four words has one n-gram, all its words.  Texts without words
(null and empty ones among them) are like no other text and form no class with each
other.  Keys must be distinct.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.components import components
from meteolake.llm.staging import prefiltered, staged

WORDS = 5
BLOCK = 512


def choose_bands(threshold: float, recall: float, most: int = 128) -> tuple[int, int]:
    """Bands and rows for which a pair at the threshold shares a band with probability ``recall`` or more.

    Of the choices with at most ``most`` hashes, the one with most rows, which lets
    the fewest unlike pairs through.
    """
    best = None
    for rows in range(1, most + 1):
        bands = next((b for b in range(1, most // rows + 1) if 1 - (1 - threshold**rows) ** b >= recall), None)
        if bands:
            best = bands, rows
    if best is None:
        raise ValueError("no choice of bands reaches this recall with so few hashes")
    return best


def _word_hashes(docs: DataFrame, key: str, text: str) -> DataFrame:
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return docs.select(F.col(key).alias("doc"), F.transform(words, lambda w: F.xxhash64(w)).alias("words"))


def ngram_set(words: np.ndarray) -> np.ndarray:
    """The distinct n-grams of a text's word hashes, as sorted unsigned integers of 64 bits."""
    words = words.view(np.uint64)
    if not len(words):
        return words
    n = min(WORDS, len(words))
    grams = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        grams = (grams ^ words[k : k + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def _each(batch: pa.RecordBatch) -> Iterator[tuple[object, np.ndarray]]:
    words, offsets = batch.column(1).values.to_numpy(zero_copy_only=False), batch.column(1).offsets.to_numpy()
    for doc, start, end in zip(batch.column(0), offsets[:-1], offsets[1:], strict=True):
        yield doc.as_py(), words[start:end]


def signatures(docs: DataFrame, key: str, text: str, bands: int, rows: int) -> DataFrame:
    """Each document with words: doc, digest of its set, and a hash for each band."""
    rng = np.random.default_rng(20)
    times = rng.integers(1, 1 << 63, (bands * rows, 1), dtype=np.uint64) | np.uint64(1)
    plus = rng.integers(1, 1 << 63, (bands * rows, 1), dtype=np.uint64)
    fold = rng.integers(1, 1 << 62, (1, rows), dtype=np.uint64) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs_, digests, hashes = [], [], []
            for doc, words in _each(batch):
                grams = ngram_set(words)
                if not len(grams):
                    continue
                least = np.full(bands * rows, ~np.uint64(0), np.uint64)
                for at in range(0, len(grams), 1024):
                    mixed = grams[at : at + 1024] * times
                    mixed ^= plus
                    least = np.minimum(least, mixed.min(axis=1))
                docs_.append(doc)
                digests.append(blake2b(grams.tobytes(), digest_size=16).digest())
                mixed = (least.reshape(bands, rows) * fold).sum(axis=1, dtype=np.uint64)
                hashes.append((mixed ^ (mixed >> np.uint64(31))).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs_, batch.schema.types[0]), pa.array(digests, pa.binary()), pa.array(hashes, pa.list_(pa.int64()))],
                ["doc", "digest", "bands"],
            )

    key_type = docs.schema[key].dataType.simpleString()
    return _word_hashes(docs, key, text).mapInArrow(run, f"doc {key_type}, digest binary, bands array<long>")


def _ngram_sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Each document's n-gram set as binary; 32 bits of each hash are plenty within one group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(ngram_set(words).astype(np.uint32)).tobytes() for _, words in _each(batch)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc", "grams"])

    key_type = docs.schema[key].dataType.simpleString()
    return _word_hashes(docs, key, text).mapInArrow(run, f"doc {key_type}, grams binary")


def shared_ngrams(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each set on the left has in common with each on the right."""
    out = np.zeros((len(left), len(right)), np.float32)
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    for at in range(0, len(both), 4096):
        part = both[at : at + 4096]
        sides = []
        for sets in (left, right):
            has = np.zeros((len(sets), len(part)), np.float32)
            for row, grams in zip(has, sets, strict=True):
                lo, hi = np.searchsorted(grams, part[[0, -1]])
                row[np.searchsorted(part, np.intersect1d(grams[lo : hi + 1], part, assume_unique=True))] = 1
            sides.append(has)
        out += sides[0] @ sides[1].T
    return out


def _smallest_connected(left: np.ndarray, right: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a matrix of links, the smallest document that they connect it to."""
    docs, numbers = np.unique(np.concatenate([left, right]), return_inverse=True)
    rows, columns = numbers[: len(left)], numbers[len(left) :]
    while True:
        to_rows = np.minimum(rows, np.where(links, columns, len(docs)).min(axis=1))
        to_columns = np.minimum(columns, np.where(links, to_rows[:, None], len(docs)).min(axis=0))
        if (to_rows == rows).all() and (to_columns == columns).all():
            return docs[rows], docs[columns]
        rows, columns = to_rows, to_columns


def _links_in(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """The links that one pair of blocks accounts for, added up by class."""
    left, right = (group[group["side"].isin(sides)] for sides in ((0, 2), (1, 2)))
    if left.empty or right.empty:
        return pd.DataFrame({"doc": [], "links": [], "near": []})
    sets = [[np.frombuffer(x, np.uint32) for x in side["grams"]] for side in (left, right)]
    shared = shared_ngrams(*sets)
    sizes = [np.array([len(x) for x in s], np.float32) for s in sets]
    alike = shared >= threshold * (sizes[0][:, None] + sizes[1][None, :] - shared) - 1e-3
    docs = [side["doc"].to_numpy() for side in (left, right)]
    alike &= docs[0][:, None] != docs[1][None, :]
    # A pair may meet in several groups: the first that both belong to counts it.
    here = int(group["place"].iloc[0])
    groups = [np.array(side["groups"].to_list(), np.int64) for side in (left, right)]
    for k in range(here):
        alike &= (groups[0][:, None, k] != groups[1][None, :, k]) | (groups[0][:, None, k] == 0)
    found = []
    for mine, near, links in zip(docs, _smallest_connected(*docs, alike), (alike, alike.T), strict=True):
        some = links.any(axis=1)
        found.append(pd.DataFrame({"doc": mine[some], "links": links[some].sum(axis=1), "near": near[some]}))
        if group["side"].iloc[0] == 2:
            break  # a block with itself: both directions are in the one matrix
    return pd.concat(found)


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8, recall: float = 0.999
) -> DataFrame:
    """One row for each document: doc, class_id, n_copies, n_links and group_id.

    class_id is the smallest key among documents with the same n-grams, n_copies their
    number, n_links the number of other classes at least ``threshold`` alike, and
    group_id the smallest class that is reached by links.
    """
    bands, rows = choose_bands(threshold, recall)
    signed = staged(signatures(docs, key, text, bands, rows), "signatures")
    classes = signed.groupBy("digest").agg(F.min("doc").alias("class_id"), F.count(F.lit(1)).alias("n_copies"))
    first = staged(
        signed.join(classes, (signed["digest"] == classes["digest"]) & (F.col("doc") == F.col("class_id")), "left_semi")
        .select("doc", F.posexplode("bands").alias("place", "band")),
        "bands",
    )
    # Groups of one class hold no pair, and groups of equal members would find the same pairs again.
    groups = (
        first.groupBy("place", "band")
        .agg(F.count(F.lit(1)).alias("size"), F.sum(F.xxhash64("doc").cast("decimal(20,0)")).alias("members"))
        .where("size > 1")
        .groupBy("members", "size").agg(F.min(F.struct("place", "band")).alias("g")).select("size", "g.place", "g.band")
    )
    member = staged(first.join(groups, ["place", "band"]), "groups")
    # For each class, its group in every band, 0 where it has none that counts.
    by_band = [F.coalesce(F.max(F.when(F.col("place") == i, F.col("band"))), F.lit(0)) for i in range(bands)]
    belongs = member.groupBy("doc").agg(F.array(*by_band).alias("groups"))
    source = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    sets = staged(_ngram_sets(prefiltered(source, member, "_key", "doc"), "_key", "_text"), "ngram-sets")
    block = F.pmod(F.xxhash64("doc", F.lit(7)), F.ceil(F.col("size") / BLOCK)).cast("int")
    paired = member.withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), (F.ceil(F.col("size") / BLOCK) - 1).cast("int")))
    ).select(
        "place", "band", "doc", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        F.when(F.col("block") == F.col("other"), 2).when(F.col("block") < F.col("other"), 0).otherwise(1).alias("side"),
    )
    key_type = docs.schema[key].dataType.simpleString()
    links = staged(
        paired.join(belongs, "doc").join(sets, "doc").groupBy("place", "band", "i", "j")
        .applyInPandas(lambda g: _links_in(g, threshold), f"doc {key_type}, links long, near {key_type}"),
        "links",
    )
    reached = components(links.select(F.least("doc", "near").alias("low"), F.greatest("doc", "near").alias("high")))
    counted = links.groupBy("doc").agg(F.sum("links").alias("n_links")).join(reached, F.col("doc") == F.col("node"))
    of_class = classes.join(counted.select("node", "n_links", "root"), F.col("class_id") == F.col("node"), "left")
    known = signed.select("doc", "digest").join(of_class, "digest")
    return docs.select(F.col(key).alias("_key")).join(known, F.col("_key") == F.col("doc"), "left").select(
        F.col("_key").alias("doc"),
        F.coalesce("class_id", "_key").alias("class_id"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("root", "class_id", "_key").alias("group_id"),
    )


def first_of_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents without those that have an earlier one in their near-duplicate group; columns stay as they are."""
    later = near_duplicates(docs, key, text, **options).where("doc != group_id").select(F.col("doc").alias("_doc")).distinct()
    return docs.join(later, F.col(key) == F.col("_doc"), "left_anti")
