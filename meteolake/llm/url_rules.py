"""Judging web addresses by listed rules and by word combinations mined from labelled ones.

Frequent-pattern growth finds sets of words (of host and path) that often occur in
addresses labelled bad.  Rules with enough support and confidence stay, less those
that a shorter rule makes needless.  An index from each rule's rarest word finds the
rules that an address may meet.

A null address, or one without ``://``, has an empty host and path, and is allowed
unless something says otherwise.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BAD = "\0bad"  # can't be a word of an address
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def words_of(host: Column, path: Column) -> Column:
    """The distinct words of an address; numbers, which hardly ever repeat, aren't words."""
    words = F.split(F.lower(F.concat_ws("/", host, path)), r"[^\p{L}\p{N}-]+")
    return F.array_distinct(F.filter(words, lambda w: w.rlike(r"\p{L}")))


def mine_rules(
    labelled: DataFrame, words: str = "words", bad: str = "bad", support: float = 0.002, confidence: float = 0.6,
    least: int = 20,
) -> list[list[str]]:
    """Word sets that mark bad addresses.

    A set counts if bad addresses with it make up ``support`` of all labelled ones and
    ``confidence`` of those with it, and if there are ``least`` of them.  The support
    bounds how many sets there can be, whatever the number of addresses.
    """
    items = F.when(F.col(bad), F.array_append(F.col(words), _BAD)).otherwise(F.col(words))
    baskets = labelled.where(F.size(words) > 0).select(items.alias("items"))
    n = baskets.count()
    if n < least:
        return []
    model = FPGrowth(itemsCol="items", minSupport=max(support, least / n), minConfidence=confidence).fit(baskets)
    found = model.associationRules.where(F.col("consequent")[0] == _BAD).select("antecedent", "confidence").collect()
    kept: list[tuple[frozenset[str], float]] = []
    for rule in sorted(found, key=lambda r: (len(r["antecedent"]), sorted(r["antecedent"]))):
        word_set = frozenset(rule["antecedent"])
        if not any(shorter <= word_set and sure >= rule["confidence"] for shorter, sure in kept):
            kept.append((word_set, rule["confidence"]))
    return [sorted(word_set) for word_set, _ in kept]


def meets_rule(words: Column, rules: list[list[str]]) -> Column:
    """Whether an address has all words of some rule."""
    if not rules:
        return F.lit(False)
    uses = Counter(w for rule in rules for w in rule)
    index: dict[str, list[list[str]]] = {}
    for rule in rules:
        index.setdefault(min(rule, key=lambda w: (uses[w], w)), []).append(rule)
    entries = F.create_map(*[F.lit(x) for word, found in index.items() for x in (word, found)])
    candidates = F.flatten(F.filter(F.transform(words, lambda w: entries[w]), lambda x: x.isNotNull()))
    return F.exists(candidates, lambda rule: F.size(F.array_except(rule, words)) == 0)


def listed_rule(host: Column, path: Column, rules: Iterable[tuple[str, str, str]]) -> Column:
    """The longest rule (verdict, host, path) that an address meets, as a struct of rule and verdict, else null.

    A rule holds for its host and all subdomains, for paths that begin with its own.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judged(
    pages: DataFrame, labelled: DataFrame, listed: Iterable[tuple[str, str, str]], url: str = "url", bad: str = "bad", **limits
) -> DataFrame:
    """``pages`` with host, path, rule (the listed one that holds, or null) and verdict (allow or block).

    Columns of ``pages`` with these names are replaced.  ``labelled`` has addresses in
    ``url`` and whether they are bad in ``bad``; rows with a null in either say nothing.
    """
    known = labelled.where(F.col(url).isNotNull() & F.col(bad).isNotNull())
    mined = mine_rules(known.select(words_of(host_of(F.col(url)), path_of(F.col(url))).alias("words"), F.col(bad).alias("bad")), **limits)
    out = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    listed_ = listed_rule(F.col("host"), F.col("path"), listed)
    judged_ = F.when(meets_rule(words_of(F.col("host"), F.col("path")), mined), "block").otherwise("allow")
    return out.withColumns({"rule": listed_["rule"], "verdict": F.coalesce(listed_["verdict"], judged_)})
