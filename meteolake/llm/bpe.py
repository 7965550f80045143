"""Byte-level BPE as a finite-state transducer, and streaming decoding.

The merges of a rank table are compiled, as texts ask for it, into a
deterministic transducer that reads one byte at a time.  A state holds every
reading of the latest bytes that may still turn out right: tokens that are
complete but not yet certain, and the beginning of the next one.  A token is
emitted once all readings agree on it, which takes at most about as many further
bytes as the longest token has.

Two facts make this exact.  A sequence of tokens is what the merges give if and
only if each neighbouring pair in it is what they give for that pair's bytes; and
each text has one such sequence, so a state has at most one reading for each
length of an unfinished token.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.units import SPLIT_PATTERN, UnitEncoder


def read_ranks(text: str) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, text.splitlines()) if token}


class MergeTransducer:
    """Maps pieces of text to token ids; states are made when first reached.

    At most about ``capacity`` transitions are kept; beyond that the automaton is
    dropped and grows again, so memory stays bounded whatever the texts hold.
    """

    def __init__(self, ranks: dict[bytes, int], capacity: int = 300_000):
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._begins = {token[:n] for token in ranks for n in range(1, len(token))}
        self._capacity = capacity
        self._follows: dict[tuple[int | None, int], bool] = {}
        self._reset()

    def _reset(self) -> None:
        start = (None, (((), b""),))
        self._states, self._numbers = [start], {start: 0}
        self._next: dict[int, tuple[int, tuple[int, ...]]] = {}
        self._last: dict[int, tuple[int, ...]] = {}

    def _merged(self, text: bytes) -> list[bytes]:
        """The merges applied one after another; only ever used on one or two tokens."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self._ranks.get(parts[i] + parts[i + 1], 1 << 40), i) for i in range(len(parts) - 1))
            if rank == 1 << 40:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, left: int | None, right: int) -> bool:
        """Whether the merges leave these two tokens as they are; without a left one, whether they make the right one."""
        if len(self._follows) > self._capacity:
            self._follows.clear()
        tokens = [self._bytes[x] for x in (left, right) if x is not None]
        found = self._follows[left, right] = self._merged(b"".join(tokens)) == tokens
        return found

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Readings stand in order of their unfinished bytes, longest first, so equal sets of them are equal tuples."""
        last, readings = self._states[state]
        more, ranks, begins, follows = bytes((byte,)), self._ranks, self._begins, self._follows
        after, whole = [], ()
        for tail, begun in readings:
            part = begun + more
            token = ranks.get(part)
            if token is not None:
                before = tail[-1] if tail else last
                fits = follows.get((before, token))
                if self._may_follow(before, token) if fits is None else fits:
                    whole = (*tail, token)
            if part in begins:
                after.append((tail, part))
        emitted: tuple[int, ...] = ()
        if not after:
            emitted, after = whole, [((), b"")]
        else:
            after.append((whole, b""))
            sure = 0
            # The longest unfinished token has the fewest before it: if that is none, nothing is sure.
            while sure < len(after[0][0]) and all(tail[sure] == whole[sure] for tail, _ in after):
                sure += 1
            if sure:
                emitted, after = whole[:sure], [(tail[sure:], part) for tail, part in after]
        if after[0][0]:
            last = None  # every reading has a token of its own to look back at
        elif emitted:
            last = emitted[-1]
        reached = (last, tuple(after))
        number = self._numbers.get(reached)
        if number is None:
            number = self._numbers[reached] = len(self._states)
            self._states.append(reached)
        self._next[state << 8 | byte] = number, emitted
        return number, emitted

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece of the split pattern."""
        whole = self._ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self._next) > self._capacity:
            self._reset()
        out: list[int] = []
        state, known = 0, self._next
        for byte in piece:
            step = known.get(state << 8 | byte)
            state, emitted = step if step is not None else self._step(state, byte)
            if emitted:
                out += emitted
        rest = self._last.get(state)
        if rest is None:
            rest = self._last[state] = next((tail for tail, begun in self._states[state][1] if not begun), ())
        out += rest
        return out


class Utf8Stream:
    """Turns bytes that arrive in chunks into text, holding back a character that isn't complete.

    The state is the number of bytes still missing.  Bytes that are not UTF-8
    become U+FFFD.
    """

    def __init__(self) -> None:
        self._held = b""

    @staticmethod
    def _unfinished(chunk: bytes) -> int:
        """How many bytes at the end of ``chunk`` begin a character that continues after it."""
        missing = 0
        start = max(0, len(chunk) - 3)
        begun = len(chunk)
        for at in range(start, len(chunk)):
            byte = chunk[at]
            if byte & 0xC0 == 0x80:
                missing = max(0, missing - 1)
            else:
                missing = 1 if byte >> 5 == 0b110 else 2 if byte >> 4 == 0b1110 else 3 if byte >> 3 == 0b11110 else 0
                begun = at
        return len(chunk) - begun if missing else 0

    def feed(self, chunk: bytes) -> str:
        chunk = self._held + chunk
        keep = self._unfinished(chunk)
        self._held = chunk[len(chunk) - keep :]
        return chunk[: len(chunk) - keep].decode("utf-8", "replace")

    def close(self) -> str:
        rest, self._held = self._held, b""
        return rest.decode("utf-8", "replace")


class BytePairCodec:
    """Encodes and decodes whole texts with a rank table; made once in each Python worker."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        transducer = MergeTransducer(ranks)
        self._token = {rank: token for token, rank in ranks.items()}
        self.encoder = UnitEncoder(lambda piece: transducer.encode(piece.encode()), pattern)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self.encoder.ids(text), "<u4")

    def decode(self, ids: Iterable[int], chunk: int = 65_536) -> Iterator[str]:
        """The text of ``ids``, piece by piece."""
        stream, token = Utf8Stream(), self._token.__getitem__
        ids = np.asarray(ids)
        for at in range(0, len(ids), chunk):
            yield stream.feed(b"".join(map(token, ids[at : at + chunk].tolist())))
        yield stream.close()


@lru_cache(maxsize=2)
def _codec(rank_file: str) -> BytePairCodec:
    return BytePairCodec(read_ranks(rank_file))


def encode_documents(
    docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text", with_ids: bool = True
) -> DataFrame:
    """Encodes every text, decodes the ids again and returns both as digests.

    Columns: the key, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers), decoded_sha256 (of the decoded text as UTF-8) and, if
    ``with_ids``, ids (the same integers as binary).  ``rank_file`` is the content
    of a rank file.  A null text counts as empty and gives no tokens; repeated rows
    are each encoded; other columns are left out.
    """
    key_type = docs.schema[key].dataType.simpleString()
    schema = f"key {key_type}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * with_ids

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                rows = []
                for value in part.column(1):
                    ids = codec.encode(value.as_py() or "")
                    decoded = hashlib.sha256()
                    for piece in codec.decode(ids):
                        decoded.update(piece.encode())
                    raw = ids.tobytes()
                    row = (len(ids), hashlib.sha256(raw).hexdigest(), decoded.hexdigest())
                    rows.append((*row, raw) if with_ids else row)
                columns = [pa.array(c) for c in zip(*rows, strict=True)]
                names = ["key", "n_tokens", "ids_sha256", "decoded_sha256", "ids"][: 1 + len(columns)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names)

    return docs.select(F.col(key), F.col(text)).mapInArrow(encode, schema).withColumnRenamed("key", key)
