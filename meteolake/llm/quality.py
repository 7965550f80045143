"""Document quality by weak supervision: rules vote, and their accuracies are learnt.

Each rule looks at a few counts of a text and votes for it, against it or abstains.
Expectation-maximisation over all documents estimates how reliable each rule is,
and a document stays if the posterior probability that it is good reaches a
threshold.  Documents with equal votes count once with their number, so what
reaches Spark's driver has at most three to the power of the number of rules rows.

Defined results: a null text has no words and fails; repeated rows are judged
alike; other columns, whatever their names, pass through :func:`keep_good`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.staging import staged

_SPACE = r"[\x20\x09-\x0D]+"
_WINDOW = 5


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five that occur at least twice in the text."""

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _bind(
            placed,
            lambda p: F.filter(
                p, lambda x, k: (F.get(p, k - 1)["h"] == x["h"]) | (F.get(p, k + 1)["h"] == x["h"])
            ),
        )
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        steps = _bind(
            starts,
            lambda s: F.transform(s, lambda at, k: F.least(F.coalesce(F.get(s, k + 1) - at, F.lit(_WINDOW)), F.lit(_WINDOW))),
        )
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, n: total + n)

    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - _WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(_WINDOW)]))

    none = F.lit(0).cast("bigint")

    def counted(w: Column) -> Column:
        return _bind(hashed(w), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), none).otherwise(covered(h)))

    return _bind(words, lambda w: F.when(F.size(w) < _WINDOW, none).otherwise(counted(w)))


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``counts``, a struct of what the rules look at.

    n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier one), n_repeat_words (words
    in five-word windows found twice or more), n_distinct_words and n_capitals (words
    of two characters or more without a small letter).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(body, _SPACE), "")
    lines = F.filter(F.split(body, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\r\x0b\x0c"))) > 0)

    def counts(w: Column) -> Column:
        joined = F.array_join(w, "")
        return F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(joined).cast("bigint").alias("word_chars"),
            (F.length(joined) - F.length(F.translate(joined, "#*$%&|<>", ""))).cast("bigint").alias("n_symbols"),
            _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            _repeated_words(w).alias("n_repeat_words"),
            F.size(F.array_distinct(w)).cast("bigint").alias("n_distinct_words"),
            F.size(F.filter(w, lambda x: (F.length(x) > 1) & (F.upper(x) == x) & (F.lower(x) != x)))
            .cast("bigint").alias("n_capitals"),
        )

    return docs.withColumn("counts", _bind(words, counts))


def base_failed(counts: Column) -> Column:
    """Texts no vote can save: under ten words, or over a fifth of them repeated."""
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


def rules(c: Column) -> dict[str, Column]:
    """Each rule's vote: 1 for the document, -1 against it, 0 abstains."""
    n = c["n_words"]
    against = {
        "short": n < 10,
        "symbols": 20 * c["n_symbols"] > c["word_chars"],
        "repeats": 100 * c["n_repeat_words"] > 20 * n,
        "lines": (c["n_dup_lines"] >= 3) & (50 * c["n_dup_lines"] > n),
        "variety": (4 * c["n_distinct_words"] < n) & (n < 2000),
        "capitals": 2 * c["n_capitals"] > n,
        "word length": (n > 0) & ((c["word_chars"] < 2 * n) | (c["word_chars"] > 15 * n)),
    }
    prose = (n >= 20) & (100 * c["n_symbols"] <= c["word_chars"]) & (10 * c["n_capitals"] <= n)
    fresh = (n >= 20) & (20 * c["n_repeat_words"] <= n) & (c["n_dup_lines"] == 0) & (20 * c["n_symbols"] <= c["word_chars"])
    votes = {name: F.when(test, -1).otherwise(0) for name, test in against.items()}
    return votes | {"prose": F.when(prose, 1).otherwise(0), "fresh": F.when(fresh, 1).otherwise(0)}


def p_good(accuracies: Sequence[float], vector: Sequence[int]) -> float:
    """The posterior that a document with these votes is good, both being as likely beforehand."""
    odds = sum(v * math.log(a / (1 - a)) for a, v in zip(accuracies, vector, strict=True))
    return 1 / (1 + math.exp(-odds))


def estimate(votes: list[tuple[tuple[int, ...], int]], trust: float = 0.9, rounds: int = 100) -> list[float]:
    """How often each rule is right when it votes, learnt from where the rules agree and disagree.

    ``votes`` holds vote vectors with their numbers of documents.  Each round takes
    the posteriors as the truth to recount the accuracies, and these to recompute the
    posteriors.  A rule that votes alone has nothing to be measured by, so every rule
    also has as many prior votes as own ones, of which the share ``trust`` was right.
    """
    accuracies = [trust] * (len(votes[0][0]) if votes else 0)
    for _ in range(rounds):
        p = [p_good(accuracies, vector) for vector, _ in votes]
        before, accuracies = accuracies, []
        for j, old in enumerate(before):
            cast = sum(n for vector, n in votes if vector[j])
            right = sum(n * (q if vector[j] > 0 else 1 - q) for (vector, n), q in zip(votes, p, strict=True) if vector[j])
            accuracies.append((right + trust * cast) / (2 * cast) if cast else old)
        if all(abs(x - y) < 1e-9 for x, y in zip(before, accuracies, strict=True)):
            break
    return accuracies


def judged(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """Every document's key, counts, base_failed, p_good and kept (p_good of ``least`` at least)."""
    counted = staged(with_counts(docs.select(F.col(key), F.col(text)), text).select(key, "counts"), "quality-counts")
    votes = rules(F.col("counts"))
    patterns = counted.groupBy(F.array(*votes.values()).alias("votes")).count().collect()  # 3 ** len(votes) at most
    accuracies = estimate(sorted((tuple(r["votes"]), r["count"]) for r in patterns))
    odds = F.lit(0.0)
    for vote, accuracy in zip(votes.values(), accuracies, strict=False):
        odds = odds + vote * math.log(accuracy / (1 - accuracy))
    return (
        counted.withColumn("base_failed", base_failed(F.col("counts")))
        .withColumn("p_good", 1 / (1 + F.exp(-odds)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= least))
    )


def keep_good(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """The documents that are kept, all columns as they came.

    Keys of documents must be distinct or null; documents of one key are judged
    together, and go if any of them does.
    """
    rejected = judged(docs, key, text, least).where(~F.col("kept")).select(F.col(key).alias("_key")).distinct()
    return docs.join(rejected, F.col(key).eqNullSafe(F.col("_key")), "left_anti")
