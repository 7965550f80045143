"""Exact and near repeats among the lines of all documents, by a segment-partition edit join.

Two lines are alike if at most two edits (a character put in, taken out or
changed) turn one into the other.  A line cut into three segments then shares at
least one of them with every line like it, at nearly the same place.  Segments of
all lines are indexed with the line's length, the substrings that could match them
are looked up, and what meets is verified by a banded edit distance.

Of lines that are alike, the one in the first document, and there the first one,
stays: a line goes if an earlier one is equal or alike.  Lines under ``min_chars``
characters are too short to tell variants from other lines: they only go if an earlier
one is equal, and stay if they have no letter or digit.  Null texts stay.  White space
at a line's ends doesn't count.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.staging import prefiltered, staged

EDITS = 2
SENT_SEGMENTS = 2_000_000  # so many shared segments, 50 MB, are sent to all tasks; more are joined by a shuffle
_LETTERS = "etaoinsrhlducmgbpwfv"  # whose counts tell most lines apart
_SPACE = " \t\r\x0b\x0c"


def lines_of(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 25) -> DataFrame:
    """Each line of enough characters or with a letter or digit: doc, line (from 0), body (trimmed), chars, digest."""
    line = F.posexplode(F.split(F.col(text), "\n")).alias("line", "body")
    return (
        docs.select(F.col(key).alias("doc"), line)
        .withColumn("body", F.btrim("body", F.lit(_SPACE)))
        .withColumn("chars", F.length("body"))
        .where((F.col("chars") >= min_chars) | F.col("body").rlike(r"[\p{L}\p{N}]"))
        # Two hashes, as equal digests must mean equal lines among many billions.
        .withColumn("digest", F.struct(F.xxhash64("body").alias("a"), F.xxhash64(F.lit(1), "body").alias("b")))
    )


def _segment(chars: Column, number: int) -> tuple[Column, Column]:
    """Start (from 1) and length of a segment of a line of ``chars``; the last ones are the longer."""
    parts = EDITS + 1
    base, longer = F.floor(chars / parts), chars % parts
    extra = F.greatest(longer - (parts - number), F.lit(0))
    return (number * base + extra + 1).cast("int"), (base + F.when(longer >= parts - number, 1).otherwise(0)).cast("int")


def _own_segments() -> Column:
    """Hashes of the three segments of a line, each with its number and the line's length."""
    keys = []
    for i in range(EDITS + 1):
        start, size = _segment(F.col("chars"), i)
        keys.append(F.xxhash64(F.substring(F.col("body"), start, size), F.lit(i), F.col("chars")))
    return F.array(*keys)


def _probes() -> Column:
    """Hashes of the substrings that a segment of an equally long or shorter line could match.

    For segment i of a line that is d characters shorter, only shifts count that
    leave enough edits for what lies before and behind it.
    """
    keys = []
    for shorter in range(EDITS + 1):
        other = F.col("chars") - shorter
        for i in range(EDITS + 1):
            start, size = _segment(other, i)
            for shift in range(max(-i, shorter - (EDITS - i)), min(i, shorter + (EDITS - i)) + 1):
                keys.append(F.xxhash64(F.substring(F.col("body"), start + shift, size), F.lit(i), other))
    return F.array(*keys)


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 25) -> DataFrame:
    """The lines that go: doc, line, exact, first_doc and first_line (an earlier line that is equal or alike).

    Rows of one key count as one document; its lines of equal number go together.
    """
    lines = lines_of(docs, key, text, min_chars)
    rank = F.struct("doc", "line")
    # Short lines have no segments, so only equal ones meet.
    own, probes = (F.when(F.col("chars") >= min_chars, keys) for keys in (_own_segments(), _probes()))
    hashed = lines.select("digest", rank.alias("rank"), own.alias("own"), probes.alias("probes"))
    # One row for each different line.  Plain columns, not arrays, let equal lines meet in a hash aggregate.
    names = {name: [f"{name}{i}" for i in range(n)] for name, n in (("own", 3), ("probes", 12))}
    columns = [F.get(name, i).alias(c) for name, cs in names.items() for i, c in enumerate(cs)]
    distinct = staged(
        hashed.select("digest", "rank", *columns)
        .groupBy("digest")
        .agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for cs in names.values() for c in cs]),
        "distinct-lines",
    )
    copied = distinct.where("n > 1").select("digest", "first")
    equal = (
        prefiltered(lines.select("digest", rank.alias("rank")), copied, "digest")
        .join(copied, "digest")
        .where(F.col("rank") > F.col("first"))
        .select("rank", F.lit(True).alias("exact"), "first")
    )

    alike = _alike(lines, distinct, names).select("rank", F.lit(False).alias("exact"), "first")
    return equal.union(alike).select(
        F.col("rank.doc").alias("doc"), F.col("rank.line").alias("line"), "exact",
        F.col("first.doc").alias("first_doc"), F.col("first.line").alias("first_line"),
    )


def _alike(lines: DataFrame, distinct: DataFrame, names: dict[str, list[str]]) -> DataFrame:
    """Different lines that are like an earlier one: rank and first, the rank of such a line.

    Of many variants of one line, most are like the earliest or the most copied of
    them.  So each line is first held against these two alone, where it shares a
    segment; only lines that this doesn't settle are held against all earlier ones.
    """
    keys = distinct.select(
        F.col("digest.a").alias("a"),
        F.explode(F.array(
            *[F.struct(F.col(c).alias("segment"), F.lit(name == "own").alias("own")) for name, cs in names.items() for c in cs]
        )).alias("k"),
    ).select("a", "k.segment", "k.own").where("segment IS NOT NULL")
    # A pair needs one line's own segment and another's probe.
    shared = keys.groupBy("segment").agg(
        F.min("a").alias("low"), F.max("a").alias("high"), F.bool_or("own").alias("held"), F.bool_and("own").alias("only_held")
    ).where("low != high AND held AND NOT only_held").select("segment")
    shared = staged(shared, "shared-segments")
    if shared.count() <= SENT_SEGMENTS:
        shared = F.broadcast(shared)
    met = keys.join(shared, "segment", "left_semi").distinct()
    ranks = distinct.select(F.col("digest.a").alias("a"), F.col("first").alias("rank"), "n")
    met = staged(met.join(ranks, "a"), "line-segments")

    ids = met.select("a").distinct()
    found = prefiltered(lines.select(F.col("digest.a").alias("a"), "body"), ids, "a").join(ids, "a", "left_semi")
    letters = [(F.length("body") - F.length(F.replace(F.col("body"), F.lit(x)))).alias(f"n_{x}") for x in _LETTERS]
    bodies = staged(found.distinct().select("a", "body", *letters), "line-bodies")
    met = met.join(bodies.drop("body"), "a")

    def verified(pairs: DataFrame) -> DataFrame:
        later, earlier = (bodies.select(F.col("a").alias(side), F.col("body").alias(f"{side}_body")) for side in ("a", "b"))
        return (
            pairs.distinct().join(later, "a").join(earlier, "b")
            .where(F.levenshtein("a_body", "b_body", EDITS) >= 0)
            .groupBy("a", "rank").agg(F.min("first").alias("first"))
        )

    def against(later: DataFrame, earlier: DataFrame) -> DataFrame:
        """Pairs that share a segment and whose letters allow for so few edits: each adds one at most and takes one at most."""
        other = earlier.select(*[F.col(c).alias(f"other_{c}") for c in earlier.columns])
        apart = [F.col(f"n_{x}") - F.col(f"other_n_{x}") for x in _LETTERS]
        added, taken = (sum((F.greatest(sign * x, F.lit(0)) for x in apart), F.lit(0)) for sign in (1, -1))
        same = (F.col("segment") == F.col("other_segment")) & (F.col("own") != F.col("other_own"))
        return later.join(other, same & (F.col("other_rank") < F.col("rank")) & (added <= EDITS) & (taken <= EDITS)).select(
            "a", "rank", F.col("other_a").alias("b"), F.col("other_rank").alias("first")
        )

    line = F.struct(*[c for c in met.columns if c not in ("segment", "own")])
    chosen = (
        met.groupBy("segment", "own").agg(F.array(F.min_by(line, "rank"), F.max_by(line, "n")).alias("chosen"))
        .select("segment", "own", F.explode("chosen").alias("c")).select("segment", "own", "c.*")
    )
    settled = staged(verified(against(met, chosen)), "settled-lines")
    open_ = met.join(settled.select("a"), "a", "left_anti")
    return settled.union(verified(against(open_, met)))


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 25) -> DataFrame:
    """The documents without the lines that go; those that lose all their words go too.

    Columns stay as they are.  Texts that lose nothing are left alone to the letter.
    """
    gone = (
        repeated_lines(docs, key, text, min_chars).groupBy(F.col("doc").alias("_doc"))
        .agg(F.collect_set("line").alias("_gone"))
    )
    kept = F.array_join(F.filter(F.split(F.col(text), "\n"), lambda _, i: ~F.array_contains("_gone", i)), "\n")
    return (
        docs.join(gone, F.col(key) == F.col("_doc"), "left")
        .withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(kept))
        .where(F.col("_gone").isNull() | F.col(text).rlike(r"[^\x20\x09-\x0D]"))
        .select(*docs.columns)
    )
