"""Spelling variants: frequent words that differ by one letter, found through the nodes of two tries.

The words go down a trie letter by letter, and backwards down another.  Every node has a
number, so a pair of numbers, of the node before a letter and of the node behind it,
stands for a word without that letter.  Two words of equal length that share such a pair
differ in that letter; a word that has the pair at a place between two letters lacks the
letter that the other has.  Joining on the pairs thus finds exact neighbours.

A pair's words differ in one letter only, so a group has at most as many of them as there
are letters.  From each group a word gets the number of the others and the most frequent
of them; words are never paired.

Letters are A-Z, a-z and U+00C0 to U+00FF, and only A-Z are lower-cased.  Null and empty
texts have no words, and repeated rows count as often.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.staging import staged
from meteolake.tables import scratch_root

_FLUSH_WORDS = 500_000
_PARTITION = 40  # the number of a node is that of its partition above this bit

# What each byte of a Latin-1 text becomes: letters stay or turn to lower case, all else is a space.
LETTERS = bytes(c if chr(c).isascii() and chr(c).islower() or c >= 0xC0 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def letters_of(text: str | None) -> bytes:
    """The text with spaces for all that isn't a letter, one byte for each character."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS)


def word_counts(docs: DataFrame, text: str = "text", min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """Words of enough letters that occur often enough: (word, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            kept = [w for w in found if len(w) >= min_chars]
            return pa.RecordBatch.from_arrays(
                [pa.array([w.decode("latin-1") for w in kept], pa.string()), pa.array([found[w] for w in kept], pa.int64())],
                ["word", "n"],
            )

        for batch in batches:
            for value in batch.column(0):
                found.update(letters_of(value.as_py()).split())
                if len(found) > _FLUSH_WORDS:
                    yield rows()
                    found.clear()
        yield rows()

    counted = docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= min_count)


def _shared(a: str, b: str) -> int:
    """How many letters two words have in common from the start."""
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return i
    return min(len(a), len(b))


def _descend(words: list[str], at: int, before: str, path: list[int]) -> Iterator[list[int]]:
    """The node numbers on each word's way, from the root on.

    ``words`` are sorted; ``before`` and ``path`` are the word before them and its way.
    A word numbers the nodes it is the first to reach after the letters of all words before it.
    """
    for word in words:
        shared = _shared(before, word)
        path = path[: shared + 1] + list(range(at + shared + 1, at + len(word) + 1))
        at += len(word)
        before = word
        yield path


def trie_paths(words: DataFrame, column: str) -> DataFrame:
    """The words with ``path``, the numbers of the trie nodes on each one's way, from the root on.

    Sorted words are dealt to partitions by range, and each partition numbers the nodes
    that its words are the first to reach.  Nodes above them are known from the last word
    of each partition: one short row for each.
    """
    scratch_root(words.sparkSession)
    ordered = words.repartitionByRange(column).sortWithinPartitions(column).checkpoint(eager=True)

    def start() -> int:
        return TaskContext.get().partitionId() << _PARTITION

    def last_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, first, word, path = start(), None, "", [0]
        for batch in batches:
            values = batch.column(0).to_pylist()
            if values:
                first = values[0] if first is None else first
                *_, path = _descend(values, at, word, path)
                at, word = at + sum(map(len, values)), values[-1]
        if first is not None:
            row = {"part": start() >> _PARTITION, "first": first, "last": word, "path": path}
            yield pa.RecordBatch.from_pylist([row])

    ends = ordered.select(column).mapInArrow(last_ways, "part long, first string, last string, path array<long>").collect()
    known, word, path = {}, "", [0]
    for end in sorted(ends):
        known[end["part"]] = word, path
        # Nodes that the last word shares with the word before the partition were numbered earlier.
        older = _shared(word, end["last"]) + 1
        word, path = end["last"], path[:older] + end["path"][older:]

    columns = words.columns
    place = columns.index(column)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = start()
        word, path = known.get(at >> _PARTITION, ("", [0]))
        for batch in batches:
            values = batch.column(place).to_pylist()
            if values:
                paths = list(_descend(values, at, word, path))
                at, word, path = at + sum(map(len, values)), values[-1], paths[-1]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(paths, pa.list_(pa.int64()))], [*columns, "path"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in words.schema)
    return ordered.mapInArrow(number, f"{fields}, path array<long>")


def neighbours(words: DataFrame) -> DataFrame:
    """Each word that has neighbours: id, n_near (how many) and best (n and -id of the most frequent one).

    ``words`` has id (in the order of the words), n, word, and the ways ``down`` and ``up``
    through the tries of words and of reversed words.
    """
    size = F.length("word")
    # Of equal letters in a row, only the first counts as left out: the result is the same for all.
    letter = F.when(F.col("i") == 0, F.lit("")).otherwise(F.substring("word", F.col("i"), F.lit(1)))
    skipped = (
        words.select("*", F.explode(F.sequence(F.lit(0), size - 1)).alias("i"))
        .select(
            F.get("down", F.col("i")).alias("before"), F.get("up", size - F.col("i") - 1).alias("behind"), "id", "n",
            F.when(letter == F.substring("word", F.col("i") + 1, F.lit(1)), 1).otherwise(2).alias("kind"),
        )
    )
    whole = words.select("*", F.explode(F.sequence(F.lit(0), size)).alias("i")).select(
        F.get("down", F.col("i")).alias("before"), F.get("up", size - F.col("i")).alias("behind"), "id", "n", F.lit(0).alias("kind")
    )
    members = F.collect_list(F.struct("n", (-F.col("id")).alias("order"), "kind"))
    groups = skipped.union(whole).groupBy("before", "behind").agg(members.alias("members")).where(F.size("members") > 1)
    ranked = groups.select(F.reverse(F.array_sort("members")).alias("members"))
    kinds = F.col("members.kind")
    ranked = ranked.select(
        "members", F.size("members").alias("size"), F.size(F.filter(kinds, lambda k: k == 2)).alias("firsts"),
        F.array_contains(kinds, 0).cast("int").alias("wholes"),
    ).select("*", F.posexplode("members").alias("rank", "member"))
    near = (
        F.when(F.col("member.kind") == 0, F.col("firsts"))
        .when(F.col("member.kind") == 1, F.col("size") - 1 - F.col("wholes"))
        .otherwise(F.col("size") - 1)
    )
    other = F.get("members", F.when(F.col("rank") == 0, 1).otherwise(0))
    return (
        ranked.select((-F.col("member.order")).alias("id"), near.alias("near"), F.struct(other["n"], other["order"]).alias("other"))
        .toDF("id", "near", "other").groupBy("id")
        .agg(F.sum("near").alias("n_near"), F.max("other").alias("best"))
        .select("id", "n_near", F.col("best.n").alias("best_n"), (-F.col("best.order")).alias("best"))
    )


def roots(forms: DataFrame) -> DataFrame:
    """Where the way from each id to its form, on to that one's form and so on ends: (id, root).

    Each round doubles the steps taken, so a few are enough.
    """
    ways = staged(forms.select("id", F.col("form").alias("root")), "forms")
    while True:
        further = ways.select(F.col("id").alias("root"), F.col("root").alias("next"))
        joined = staged(ways.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        ways = joined.select("id", "root")
        if joined.where("moved").isEmpty():
            return ways


def variants(counts: DataFrame, ratio: float = 2.0) -> DataFrame:
    """Groups words with the words they are probably misspelt from: word, form, root, n, n_near and form_n.

    ``counts`` has each word once, with n.  A word's form is its most frequent neighbour (of
    equals the first by code points) if that is at least ``ratio`` times as frequent; root
    is the form's form and so on, or the word itself.
    """
    down = staged(trie_paths(counts.select("word", "n"), "word"), "words-down")
    up = trie_paths(counts.select(F.reverse("word").alias("reversed")), "reversed")
    up = up.select(F.reverse("reversed").alias("word"), F.col("path").alias("up"))
    # The last node of a word is its own, and these numbers have the order of the words.
    words = down.withColumnRenamed("path", "down").withColumn("id", F.element_at("down", -1)).join(up, "word")
    found = staged(neighbours(staged(words, "word-paths")), "neighbours")
    forms = found.join(down.select(F.element_at("path", -1).alias("id"), "n"), "id").where(F.col("best_n") >= ratio * F.col("n"))
    ends = roots(forms.select("id", F.col("best").alias("form")))
    named = down.select(F.element_at("path", -1).alias("id"), "word", "n")
    formed = (
        forms.select("id", "best", F.col("best_n").alias("form_n")).join(ends, "id")
        .join(named.select(F.col("id").alias("best"), F.col("word").alias("form")), "best")
        .join(named.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root")
        .select("id", "form", "root_word", "form_n")
    )
    return named.join(found.select("id", "n_near"), "id", "left").join(formed, "id", "left").select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
