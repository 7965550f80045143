"""Encoding texts through a bounded memo of the space-separated units they repeat."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# How byte-level BPE vocabularies of the GPT-2 kind split a text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# A space with white space on its left, and white space or nothing on its right, may
# lie inside one run that a tokenizer treats as a whole.
_INSIDE_A_RUN = re.compile(r"\s (?:\s|\Z)")
# The same for Arrow, whose \s knows ASCII only.
_WHITE_RE2 = r"[\s\v\x1c-\x1f\x{85}\p{Z}]"
_INSIDE_A_RUN_RE2 = rf"{_WHITE_RE2} (?:{_WHITE_RE2}|\z)"
_RUN_STARTS = re.compile(r"(?<=\S)(?= )")


class UnitEncoder:
    """Turns texts into token ids, encoding each distinct unit once while it is remembered.

    A byte-level BPE split pattern never joins a character to a space that
    follows it, so a text can be cut before such spaces and its parts encoded on
    their own.  ``merge`` gives the ids of one piece of the pattern.  At most
    ``capacity`` parts, and a fifth as many pieces, are remembered between texts.
    """

    def __init__(
        self,
        merge: Callable[[str], Sequence[int]],
        pattern: str = SPLIT_PATTERN,
        capacity: int = 600_000,
    ):
        self._merge = merge
        self._find = regex.compile(pattern).findall
        self._capacity = capacity
        self._spaced: dict[str, bytes] = {}  # keyed without the leading space
        self._pieces: dict[str, bytes] = {}
        self._passed = 0  # parts encoded since it was full

    def _encode(self, parts: Iterable[str]) -> list[bytes]:
        pieces, out = self._pieces, []
        for part in parts:
            ids = b""
            for piece in self._find(part):
                known = pieces.get(piece)
                if known is None:
                    known = array("I", self._merge(piece)).tobytes()
                    if len(pieces) < self._capacity // 5:
                        pieces[piece] = known
                ids += known
            out.append(ids)
        return out

    def ids(self, text: str) -> bytes:
        """The ids of ``text`` as unsigned integers of 32 bits, in this machine's byte order."""
        if not text:
            return b""
        if _INSIDE_A_RUN.search(text):
            return b"".join(self._encode(_RUN_STARTS.split(text)))
        first, *rest = text.split(" ")
        head = b"".join(self._encode([first])) if first else b""
        known = self._spaced
        new = list(set(rest).difference(known))
        known.update(zip(new, self._encode([" " + p for p in new]), strict=True))
        ids = head + b"".join(map(known.__getitem__, rest))
        if len(known) > self._capacity:
            self._passed += len(new)
            if self._passed > 4 * self._capacity:  # the texts have changed: learn their units anew
                known.clear()
                self._pieces.clear()
                self._passed = 0
            else:
                for p in new:
                    del known[p]
        return ids


# Ids of many strings, one after another, and how many each string has.
Ragged = tuple[np.ndarray, np.ndarray]


def take(ragged: Ragged, rows: np.ndarray) -> Ragged:
    """The ids of the strings numbered ``rows``, in that order."""
    ids, lengths = ragged
    taken = lengths[rows]
    shifts = (np.cumsum(lengths) - lengths)[rows] - (np.cumsum(taken) - taken)
    places = np.repeat(shifts, taken)
    places += np.arange(len(places))
    return ids[places], taken


class _Memo:
    """Looks up the ids of strings; ``learn`` gives those of new ones.  About ``capacity`` strings are kept."""

    def __init__(self, learn: Callable[[list[str]], Ragged], capacity: int):
        self._learn = learn
        self._capacity = capacity
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._known: Ragged = np.empty(0, "<u4"), np.empty(0, np.int64)
        self._passed = 0  # strings learnt since it was full

    def find(self, strings: list[str]) -> tuple[Ragged, np.ndarray]:
        """Known ids, and the number that each string has among them."""
        if self._passed > 4 * self._capacity:  # the texts have changed
            self._forget()
        numbers, known = self._numbers, self._known
        new = list(set(strings).difference(numbers))
        if new:
            full = len(numbers) >= self._capacity
            known = tuple(np.concatenate(pair) for pair in zip(known, self._learn(new), strict=True))
            numbers.update(zip(new, range(len(numbers), len(numbers) + len(new)), strict=True))
        rows = np.fromiter(map(numbers.__getitem__, strings), np.int64, len(strings))
        if new and full:
            self._passed += len(new)
            for string in new:
                del numbers[string]
        else:
            self._known = known
        return known, rows


class BatchEncoder(UnitEncoder):
    """Encodes many texts at once, so that each distinct unit of theirs is looked up only once.

    ``merge_words`` gives the ids of many units, each a space and then something without
    other spaces that doesn't begin with white space.  ``merge_pieces`` does the same for
    pieces of the split pattern in ASCII; they have no space but a first one.
    """

    def __init__(
        self,
        merge: Callable[[str], Sequence[int]],
        merge_words: Callable[[list[str]], Ragged],
        merge_pieces: Callable[[list[str]], Ragged],
        capacity: int = 600_000,
    ):
        super().__init__(merge, capacity=capacity)
        self._merge_words = merge_words
        self._ascii_pieces = _Memo(merge_pieces, capacity // 2)
        self._units = _Memo(self._learn, capacity)  # without their leading space

    def _learn(self, units: list[str]) -> Ragged:
        kinds = np.array([2 if not u or u[0].isspace() else 0 if u.isascii() else 1 for u in units])
        order = np.argsort(kinds, kind="stable")
        spaced = [" " + units[i] for i in order.tolist()]
        n_ascii, n_words = np.searchsorted(kinds[order], [1, 2]).tolist()
        found = []
        if n_ascii:
            pieces = self._find("".join(spaced[:n_ascii]))
            ids, lengths = take(*self._ascii_pieces.find(pieces))
            begins = np.flatnonzero(np.array([p[0] == " " for p in pieces]))
            found.append((ids, np.add.reduceat(lengths, begins)))
        if n_ascii < n_words:
            found.append(self._merge_words(spaced[n_ascii:n_words]))
        if n_words < len(units):
            others = self._encode(spaced[n_words:])
            found.append((np.frombuffer(b"".join(others), "<u4"), np.array([len(o) // 4 for o in others])))
        ids, lengths = (np.concatenate(column) for column in zip(*found, strict=True))
        return take((ids, lengths), np.argsort(order))

    def ids_of_all(self, texts: pa.Array) -> Ragged:
        """The ids of one or more texts, none of them null."""
        whole = pc.match_substring_regex(texts, _INSIDE_A_RUN_RE2)
        cut = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        n_units = cut.value_lengths().to_numpy()
        firsts = np.cumsum(n_units, dtype=np.int64) - n_units
        units = cut.flatten().dictionary_encode()
        (ids, lengths), rows = self._units.find(units.dictionary.to_numpy(zero_copy_only=False).tolist())
        rows = rows[units.indices.to_numpy()]

        # What begins a text has no space before it.
        heads = [self.ids(head) for head in pc.if_else(whole, texts, pc.list_element(cut, 0)).to_pylist()]
        rows[firsts] = len(lengths) + np.arange(len(heads))
        ids = np.concatenate([ids, np.frombuffer(b"".join(heads), "<u4")])
        lengths = np.concatenate([lengths, np.array([len(h) // 4 for h in heads])])
        ids, taken = take((ids, lengths), rows)
        return ids, np.add.reduceat(taken, firsts)
