"""Scoring texts with a hierarchical Pitman-Yor language model.

Words follow the word before them, and each word has a restaurant of its own for what
comes after it.  Their common parent serves words whatever stands before; above it,
every word that training has sits at one table, and words that it never saw share the
rest by their spelling.  Customers are the training tokens; a new table in a restaurant
sends one customer to the parent.  Seating is sampled by Gibbs sweeps: the customers of a
pair of words are seated anew given all others.  Probabilities are averaged over the last
sweeps.

The counts of word pairs are a table that grows with the corpus.  It is dealt into parts,
each pair by the rarer of its words: a word has few partners that are more frequent
than itself, so no part gathers much more than others.  Rows hold many pairs at once, as
packed arrays.  Before each sweep, the parts add up the tables of each word, wherever its
pairs are.  Texts are read in blocks; each asks for its different pairs once.

A null text counts as empty and has one token, its end.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.staging import staged

KNOWN = 1 << 18  # the most frequent words, whose numbers every task holds
START = 0  # stands before the first word
STRENGTH = 1.0
SWEEPS, KEPT, DRAFTS = 6, 4, 3  # the last sweeps are kept
_EXACT = 24  # up to so many customers are seated by the exact distribution
_BLOCK_BYTES = 12_000_000
_PART_PAIRS = 1 << 21
_PACKED = "target long, source long, data binary"
_PAIRS, _WORDS = -1, -2  # sources of what a part keeps for itself


def packed(**arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes, the first byte of all values before the second ones: high bytes are mostly alike."""
    split = {
        k: (a.dtype.str, a.shape, np.ascontiguousarray(a).reshape(a.size).view(np.uint8).reshape(a.size, a.itemsize).T.tobytes())
        for k, a in arrays.items()
    }
    raw = pickle.dumps(split, protocol=5)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpacked(data: bytes) -> dict[str, np.ndarray]:
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    found = {}
    for name, (kind, shape, planes) in pickle.loads(raw).items():
        size = np.dtype(kind).itemsize
        values = np.frombuffer(planes, np.uint8).reshape(size, len(planes) // size).T
        found[name] = np.ascontiguousarray(values).reshape(-1).view(kind).reshape(shape)
    return found


def words_of(texts: pa.Array) -> pa.ListArray:
    """Words between white space, A-Z in lower case, and the end of each text, which is the empty word."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), "", pc.binary_join_element_wise(trimmed, "", "\n")))


def _blocks(batches: Iterator[pa.RecordBatch], most: int = _BLOCK_BYTES) -> Iterator[pa.Table]:
    """The rows in blocks of about ``most`` bytes of text."""
    held, size = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            held.append(batch.slice(start, 500))
            size += pc.sum(pc.binary_length(held[-1]["_text"])).as_py() or 0
            if size > most:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _encoded(block: pa.Table) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The number of tokens of each text, the different words, and which of them each token is."""
    lists = words_of(block["_text"].chunk(0))
    words = lists.flatten().dictionary_encode()
    return pc.list_value_length(lists).to_numpy(), words.dictionary.cast(pa.binary()), words.indices.to_numpy()


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs: (word, n); the end is the empty word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, 2 * _BLOCK_BYTES):
            _, words, found = _encoded(block)
            yield pa.RecordBatch.from_arrays([words, pa.array(np.bincount(found, minlength=len(words)))], ["word", "n"])

    return docs.select(F.col(text).alias("_text")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class WordNumbers(dict):
    """The numbers of words: ranks from 1 of those it holds, negative hashes of all others."""

    def __missing__(self, word: bytes) -> int:
        return -1 - (int.from_bytes(blake2b(word, digest_size=8).digest(), "little") >> 2)


class Spelling:
    """Log10 probabilities of words by their letters: each byte, and the end, depends on the byte before it."""

    def __init__(self, counts: np.ndarray):
        """``counts`` has how often each byte follows each; a line feed stands before and after a word."""
        counts = counts.reshape(256, 256) + 0.5
        self._logs = np.log10(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)

    @staticmethod
    def _bytes(words: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"\n".join([b"", *words, b""]), np.uint8)

    @classmethod
    def steps(cls, words: list[bytes]) -> np.ndarray:
        """Each byte of the words, after the byte before it, as one number."""
        found = cls._bytes(words).astype(np.int64)
        return found[:-1] * 256 + found[1:]

    def of(self, words: list[bytes]) -> np.ndarray:
        if not words:
            return np.zeros(0, np.float32)
        found = self._bytes(words)
        return np.add.reduceat(self._logs[found[:-1], found[1:]], np.flatnonzero(found[:-1] == 10))


def learnt_spelling(words: DataFrame) -> tuple[Spelling, float]:
    """How the different words in ``word`` are spelt, and the log10 share that this leaves to all others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            total += np.bincount(Spelling.steps(batch.column(0).to_pylist()), minlength=1 << 16)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["step", "n"])

    counts = np.zeros(1 << 16)
    for row in words.select("word").mapInArrow(count, "step long, n long").groupBy("step").agg(F.sum("n").alias("n")).collect():
        counts[row["step"]] = row["n"]
    spelling = Spelling(counts)

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = np.power(10.0, spelling.of(batch.column(0).to_pylist()).astype(np.float64)).sum()
            yield pa.RecordBatch.from_arrays([pa.array([known])], ["share"])

    known = words.select("word").mapInArrow(share, "share double").agg(F.sum("share")).first()[0] or 0.0
    return spelling, float(np.log10(1 - known))


def _seated_exactly(customers: int, discount: float, new_mass: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables of dishes that have so many customers each, drawn from their exact distribution."""
    ways = np.ones(1)  # weight of 1, 2, ... tables, but for that of the new ones
    for seated in range(1, customers):
        ways = np.append(ways * (seated - discount * np.arange(1, seated + 1)), 0) + np.append(0, ways)
    powers = np.ones((customers, len(new_mass)))
    np.cumprod(np.broadcast_to(new_mass, (customers - 1, len(new_mass))), axis=0, out=powers[1:])
    odds = np.cumsum(powers * ways[:, None], axis=0)
    return 1 + (odds[:-1] < rng.random(len(new_mass)) * odds[-1]).sum(axis=0)


def seat(customers: np.ndarray, discount: float, new_mass: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables at which the customers of each dish sit, drawn anew given everybody else.

    ``new_mass`` is the weight of a new table for the dish.
    """
    found = np.minimum(customers, 1)
    for size in range(2, _EXACT + 1):
        at = np.flatnonzero(customers == size)
        if len(at):
            found[at] = _seated_exactly(size, discount, new_mass[at], rng)
    at = np.flatnonzero(customers > _EXACT)
    found[at] = _seated_together(customers[at], discount, new_mass[at], rng)
    return found


def _seated_together(customers: np.ndarray, discount: float, new_mass: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables of dishes that have many customers.

    They come in one by one; once many are seated, the next tenth as many come in
    together, as the odds hardly move.  As all of them are known to have this dish, an early new table is less likely than
    its weight says: it leaves less room at the old ones to all who follow.  ``later`` is
    about that factor, and what it misses decides between several drafts.
    """
    order = np.argsort(-customers)
    customers, new_mass = customers[order], new_mass[order]
    best, chosen = np.full(len(customers), -np.inf), np.minimum(customers, 1)
    for _ in range(DRAFTS):
        tables, weight, seated = np.minimum(customers, 1), rng.gumbel(size=len(customers)), 1
        while open_ := int(np.searchsorted(-customers, -seated)):  # the first ones have the most customers
            step, sitting = max(seated // 10, 1), tables[:open_]
            coming = np.minimum(step, customers[:open_] - seated)
            later = discount * np.log((seated + coming + new_mass[:open_] - discount) / (customers + new_mass - discount)[:open_])
            new = new_mass[:open_] * np.exp(later)
            all_ = new + seated - discount * sitting
            more = rng.random(open_) * all_ < new if step == 1 else rng.binomial(coming, new / all_)
            weight[:open_] += coming * np.log(all_) - more * later
            tables[:open_] += more
            seated += step
        better = weight > best
        best, chosen = np.where(better, weight, best), np.where(better, tables, chosen)
    found = np.empty_like(chosen)
    found[order] = chosen
    return found


def discount_of(once: int, twice: int) -> float:
    """The discount that suits counts of which so many are 1 and 2."""
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


def _part(before: np.ndarray, word: np.ndarray, parts: int) -> np.ndarray:
    """The part of each pair, by the rarer of its words."""
    low = np.minimum(before, word)
    return np.where(low < 0, low, np.maximum(before, word)) % parts


def _questions(before: np.ndarray, word: np.ndarray, values: dict[str, np.ndarray], parts: int) -> tuple[list[tuple[int, bytes]], np.ndarray]:
    """Different pairs for each part, with their values, and the order in which they are there."""
    part = _part(before, word, parts)
    order = np.lexsort((before, word, part))
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    columns = {k: v[order] for k, v in {"before": before, "word": word, **values}.items()}
    asked = [(p, packed(**{k: v[a:b] for k, v in columns.items()})) for p, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
    return asked, order


def _merged(questions: pa.Table) -> tuple[np.ndarray, ...]:
    """The different pairs of all questions: before, word, n, spelt; and which of them each asked one is."""
    asked = [unpacked(d.as_py()) for d in questions["data"]]
    before, word, n, spelt = (np.concatenate([a[k] for a in asked]) for k in ("before", "word", "n", "spelt"))
    order = np.lexsort((before, word))
    before, word = before[order], word[order]
    first = np.append(True, (before[1:] != before[:-1]) | (word[1:] != word[:-1]))
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(first) - 1
    starts = np.flatnonzero(first)
    return before[starts], word[starts], np.add.reduceat(n[order], starts, dtype=np.int64), spelt[order][starts], place


def _ends(before: np.ndarray, word: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of the pairs, those before apart from those after, in the order of the parts that add them up.

    Returns their keys, where each part's begin, and which keys each pair has.
    """
    keys, ends = np.unique(np.concatenate([2 * before, 2 * word + 1]), return_inverse=True)
    part = (keys >> 1) % parts
    order = np.argsort(part, kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    return keys[order], np.searchsorted(part[order], np.arange(parts + 1)), place[ends].reshape(2, -1)


def _sums(ends: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return sum(np.bincount(e, values, size) for e in ends).astype(np.int32)


def _rows(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()), strict=True)], ["target", "source", "data"])


def _sorted_rows(table: pa.Table) -> tuple[int, dict[int, bytes]]:
    """The part that the rows are for, and what each source sent, in order."""
    return table["target"][0].as_py(), dict(sorted(zip(table["source"].to_pylist(), table["data"].to_pylist(), strict=True)))


def answered(questions: DataFrame, parts: int) -> DataFrame:
    """For each row of pairs that a source asks of a part: known, base (by word counts) and model (after the word before).

    The pairs' n are how often training has them.  Base and model are log10 probabilities.
    """

    def open_(table: pa.Table) -> pa.Table:
        """What stays the same in all sweeps: the pairs to be seated, and what each part has of the words that another adds up."""
        part = table["target"][0].as_py()
        before, word, n, *_ = _merged(table)
        keys, cuts, ends = _ends(before, word, parts)
        customers, tables = (_sums(ends, v, len(keys)) for v in (n, n > 0))
        several, counts = n > 1, np.array([(n == 1).sum(), (n == 2).sum()])
        return _rows([(part, _PAIRS, packed(ends=ends[:, several], n=n[several], cuts=cuts))] + [
            (p, part, packed(keys=keys[a:b], customers=customers[a:b], tables=tables[a:b], counts=counts))
            for p, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
        ])

    def add_up(swept: int):
        """Adds up the tables of each word and tells all parts that have pairs with it."""

        def add(opened: pa.Table, state: pa.Table | None = None) -> pa.Table:
            part, rows = _sorted_rows(opened)
            rows.pop(_PAIRS, None)
            parted = {source: unpacked(data) for source, data in rows.items()}
            keys, place = np.unique(np.concatenate([s["keys"] for s in parted.values()]), return_inverse=True)
            customers, first = (
                np.bincount(place, np.concatenate([s[k] for s in parted.values()]), len(keys)).astype(np.int64) for k in ("customers", "tables")
            )
            after, tables, found = keys % 2 == 1, first, []
            told = {"facts": np.array([customers[after].sum(), *(v.sum() for v in (first[after] > 0, first[after] == 1, first[after] == 2))])}
            told["counts"] = sum(s["counts"] for s in parted.values())
            samples = np.zeros((0, len(keys)), np.int32)
            if state:
                _, sent = _sorted_rows(state)
                if pairs := sent.pop(_PAIRS, None):
                    found.append((part, _PAIRS, pairs))
                if kept := sent.pop(_WORDS, None):
                    samples = unpacked(kept)["samples"]
                tables = first + np.bincount(place, np.concatenate([unpacked(d)["more"] for d in sent.values()]), len(keys)).astype(np.int64)
            if swept > SWEEPS - KEPT:
                samples = np.vstack([samples, tables.astype(np.int32)])
            news = {"tables": tables[None].astype(np.int32)}
            if swept == SWEEPS:
                news = {"tables": samples, "customers": customers[None]}
            elif len(samples):
                found.append((part, _WORDS, packed(samples=samples)))
            told["sent"] = news["tables"][:, after].sum(axis=1)
            ends = np.cumsum([len(s["keys"]) for s in parted.values()])
            for source, at in zip(parted, np.split(place, ends[:-1]), strict=True):
                found.append((source, part, packed(**{k: v[:, at] for k, v in news.items()}, **told)))
            return _rows(found)

        return add

    def told(rows: dict[int, bytes]) -> tuple[dict[str, np.ndarray], float, float]:
        """What the parts told about words, the discount of the restaurants and that of their parent."""
        heard = [unpacked(data) for data in rows.values()]
        found = {k: np.concatenate([h[k] for h in heard], axis=1) for k in ("tables", "customers") if k in heard[0]}
        found |= {k: sum(h[k] for h in heard) for k in ("sent", "facts")}
        return found, discount_of(*heard[0]["counts"].tolist()), discount_of(*found["facts"][2:].tolist())

    def sweep(number: int):
        def reseat(opened: pa.Table, state: pa.Table) -> pa.Table:
            part, rows = _sorted_rows(state)
            words, seating = rows.pop(_WORDS, None), rows.pop(_PAIRS, None)
            found = [(part, _WORDS, words)] if words else []
            if pairs := _sorted_rows(opened)[1].get(_PAIRS):
                pairs = unpacked(pairs)
                heard, discount, above = told(rows)
                seating = unpacked(seating) if seating else {"tables": np.ones(len(pairs["n"]), np.int32), "total": np.zeros(len(pairs["n"]), np.int32)}
                own = seating["tables"]  # the pair's customers are all taken out first
                open_, sent = (heard["tables"][0][e] - own for e in pairs["ends"])
                new = (STRENGTH + discount * open_) * np.maximum(sent - above, 1 - above) / (STRENGTH + heard["sent"][0])
                tables = seat(pairs["n"], discount, new, np.random.default_rng([1, number, part])).astype(np.int32)
                total = seating["total"] + tables if number >= SWEEPS - KEPT else seating["total"]
                more, cuts = _sums(pairs["ends"], tables - 1, pairs["cuts"][-1]), pairs["cuts"]
                found.append((part, _PAIRS, packed(tables=tables, total=total)))
                found += [(p, part, packed(more=more[a:b])) for p, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            return _rows(found)

        return reseat

    def answer(table: pa.Table, seating: pa.Table) -> pa.Table:
        part, rows = _sorted_rows(seating)
        pairs = unpacked(rows.pop(_PAIRS))
        heard, discount, above = told(rows)
        before, word, n, spelt, place = _merged(table)
        _, _, (left, right) = _ends(before, word, parts)
        total, different = heard["facts"][:2].tolist()
        customers = heard["customers"][0]
        known = customers[right] > 0
        own = n * (1 - discount)
        own[n > 1] = n[n > 1] - discount * pairs["total"] / KEPT
        for tables, sent in zip(heard["tables"], heard["sent"], strict=True):
            parent = np.where(known, tables[right] - above, STRENGTH + above * different) / (STRENGTH + sent)
            own += (STRENGTH + discount * tables[left]) * parent / KEPT
        model = (np.log10(own / (STRENGTH + customers[left])) + np.where(known, 0, spelt)).astype(np.float32)
        base = np.log10((customers[right] + 0.5) / (total + 0.5 * (different + 1))).astype(np.float32)
        sizes = [len(unpacked(d.as_py())["n"]) for d in table["data"]]
        return _rows([
            (source, part, packed(known=known[at], base=base[at], model=model[at]))
            for source, at in zip(table["source"].to_pylist(), np.split(place, np.cumsum(sizes)[:-1]), strict=True)
        ])

    opened = questions.groupBy("target").applyInArrow(open_, _PACKED)
    state = opened.groupBy("target").applyInArrow(lambda rows: add_up(0)(rows), _PACKED)
    for number in range(SWEEPS):
        for step in (sweep(number), add_up(number + 1)):
            state = opened.groupBy("target").cogroup(state.groupBy("target")).applyInArrow(step, _PACKED)
    return questions.groupBy("target").cogroup(state.groupBy("target")).applyInArrow(answer, _PACKED)


def _source(number: int) -> int:
    return (TaskContext.get().partitionId() << 32) + number


def pair_scores(pairs: DataFrame, parts: int = 8) -> DataFrame:
    """Log10 probabilities of each pair's word: before, word, n, known, base (by word counts) and model (after the word before).

    Words that training never saw are one outcome here; their spelling tells them apart.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            before, word, n = (batch[k].to_numpy() for k in ("before", "word", "n"))
            asked, _ = _questions(before, word, {"n": n, "spelt": np.zeros(len(n), np.float32)}, parts)
            yield from _rows([(part, _source(number), data) for part, data in asked]).to_batches()

    def rows(asked: pa.Table, answers: pa.Table) -> pa.Table:
        found = unpacked(asked["data"][0].as_py()) | unpacked(answers["data"][0].as_py())
        return pa.table({k: found[k] for k in ("before", "word", "n", "known", "base", "model")})

    questions = staged(pairs.mapInArrow(ask, _PACKED), "word-pairs")
    return questions.groupBy("source", "target").cogroup(answered(questions, parts).groupBy("target", "source")).applyInArrow(
        rows, "before long, word long, n long, known boolean, base float, model float"
    )


def scored(docs: DataFrame, held_out: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores every document after learning from those where ``held_out`` is false.

    Returns the key, held_out, n_tokens, n_known (tokens that training has), train_tokens,
    base_score (the log10 probability under word counts with a half added to each, one
    more word standing for all unseen ones) and score (that of the text under the model).  Repeated
    rows are each scored, and count in training as often.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("_text"), F.col(held_out).alias("held_out"))
    words = staged(word_counts(docs.where(~F.col("held_out")), "_text"), "word-counts")
    top = words.orderBy(F.desc("n"), "word").limit(KNOWN).select("word").toArrow()["word"].to_pylist()
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    spelling, rest = learnt_spelling(words)
    numbers = docs.sparkSession.sparkContext.broadcast(WordNumbers(zip(top, range(1, KNOWN + 1), strict=False)))
    parts = 1 + total // _PART_PAIRS

    key_type = docs.schema["key"].dataType.simpleString()
    columns = f"key {key_type}, held_out boolean, source long, number long, n_tokens long, places binary, target long, data binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in enumerate(_blocks(batches)):
            sizes, words, found = _encoded(block)
            words = words.to_pylist()
            ids = np.fromiter(map(numbers.value.__getitem__, words), np.int64, len(words))
            learnt = np.repeat(pc.equal(block["held_out"], False).fill_null(False).to_numpy(), sizes)
            new = np.flatnonzero((ids < 0) & (np.bincount(found[learnt], minlength=len(words)) == 0))  # others are known
            spelt = np.zeros(len(words), np.float32)
            spelt[new] = spelling.of([words[i] for i in new]) - rest
            ends = np.cumsum(sizes)
            before = np.append(0, found[:-1].astype(np.int64) + 1)
            before[(ends - sizes)] = 0  # nothing stands before the first word
            pairs, place = np.unique(before * len(words) + found, return_inverse=True)
            n = np.bincount(place[learnt], minlength=len(pairs)).astype(np.int32)
            left, right = np.append(START, ids)[pairs // len(words)], pairs % len(words)
            asked, order = _questions(left, ids[right], {"n": n, "spelt": spelt[right]}, parts)
            at = np.empty(len(order), np.int64)
            at[order] = np.arange(len(order))
            texts = np.arange(len(sizes))
            places = np.sort((np.repeat(texts, sizes) << 32) + at[place]) & 0xFFFFFFFF  # a text's sum needs no order
            rows = pa.table({
                "key": block["key"], "held_out": block["held_out"], "source": np.full(len(sizes), _source(number)), "number": texts,
                "n_tokens": sizes.astype(np.int64),
                "places": pa.array([packed(steps=np.diff(places, prepend=0).astype(np.int32)), *[None] * (len(sizes) - 1)], pa.binary()),
            })
            questions = _rows([(part, _source(number), data) for part, data in asked])
            yield from pa.concat_tables([rows, questions], promote_options="default").to_batches()

    blocks = staged(docs.mapInArrow(read, columns), "word-pairs")

    def add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        _, rows = _sorted_rows(answers)
        heard = [unpacked(data) for data in rows.values()]
        texts = texts.sort_by("number")
        places = np.cumsum(unpacked(texts["places"][0].as_py())["steps"], dtype=np.int64)  # the first row has those of all
        starts = np.cumsum(texts["n_tokens"].to_numpy()) - texts["n_tokens"].to_numpy()
        sums = [
            np.add.reduceat(np.concatenate([h[k] for h in heard])[places], starts, dtype=t)
            for k, t in (("known", np.int64), ("base", np.float64), ("model", np.float64))
        ]
        return pa.table([texts["key"], texts["held_out"], texts["n_tokens"], *map(pa.array, sums)], [key, "held_out", "n_tokens", "n_known", "base_score", "score"])

    answers = answered(blocks.where("target is not null").select("target", "source", "data"), parts)
    texts = blocks.where("target is null").select("source", "number", "key", "held_out", "n_tokens", "places")
    return texts.groupBy("source").cogroup(answers.groupBy("target")).applyInArrow(
        add_up, f"`{key}` {key_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    ).select(key, "held_out", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"), "base_score", "score")


def perplexity(scores: DataFrame, score: str = "score") -> DataFrame:
    """Perplexity of the texts learnt from and of those held out: (held_out, perplexity)."""
    return scores.groupBy("held_out").agg(F.pow(F.lit(10.0), -F.sum(score) / F.sum("n_tokens")).alias("perplexity"))
