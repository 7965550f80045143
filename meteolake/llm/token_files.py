"""Token-id files: frequency-ranked ids in a byte-aligned variable-length code.

Documents are written in ascending key order over all part files, in blocks of some
million tokens; each row is a block.  Its ``vocabulary`` lists the token ids by falling
frequency in the block, and a token is stored as its rank there: in one to four bytes of
``data``, with two bits of ``control`` for that length less one, four tokens to a byte,
lowest bits first.  Frequent tokens thus take one byte, and numpy decodes a whole block at
once from a table of lengths.  Ranking each block on its own lets one pass over the texts do.

A null text counts as empty.  Every document ends with ``end_id``.  Rows of equal
keys are all kept.  Columns other than the key and the text are not written.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.llm.units import BatchEncoder, Ragged

# Byte lengths of the four tokens that a control byte describes.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
_BLOCK_BYTES = 8 << 20  # of text
# How byte-level vocabularies write white space and control characters.  Here, a space also
# begins a new piece, and \xff does only that.
_ASCII_SYMBOLS = {chr(i): chr(256 + i) for i in range(32)} | {"\x7f": "\u0121", " ": " \u0120", "\xff": " "}


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit integers."""
    ranks = np.ascontiguousarray(ranks, dtype="<u4")
    longer = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= longer[:, None]]
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[: len(ranks)] = longer
    control = padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    return np.bitwise_or.reduce(control, axis=1).astype(np.uint8).tobytes(), data.tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` integers that :func:`encode_ranks` turned into these bytes."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    body = np.frombuffer(data + b"\0\0\0", np.uint8)
    ranks = body[starts].astype(np.uint32)
    for k in (1, 2, 3):
        at = np.flatnonzero(lengths > k)
        if not len(at):
            break
        ranks[at] |= body[starts[at] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> BatchEncoder:
    """For byte-level BPE tokenizers without normalizer; special tokens' names count as ordinary text."""
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import CharDelimiterSplit

    tokenizer = Tokenizer.from_str(tokenizer_file)
    if tokenizer.normalizer is not None or type(tokenizer.pre_tokenizer).__name__ != "ByteLevel":
        raise ValueError("the tokenizer must split texts at byte level and not normalize them")
    tokenizer.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab()
    begins_with_space = np.zeros(max(vocabulary.values()) + 1, bool)
    begins_with_space[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True

    def ids(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def words(parts: list[str]) -> Ragged:
        """Encodes some hundred parts at a time as one text; a part's ids begin where a space does."""
        found = np.array([i for at in range(0, len(parts), 256) for i in ids("".join(parts[at : at + 256]))], "<u4")
        return found, np.diff(np.flatnonzero(begins_with_space[found]), append=len(found))

    merges = Tokenizer.from_str(tokenizer_file)
    merges.encode_special_tokens = True
    merges.pre_tokenizer = CharDelimiterSplit(" ")

    def pieces(parts: list[str]) -> Ragged:
        """Encodes parts that need no more splitting; a lone space goes before those without one, to tell where they begin."""
        found = []
        for at in range(0, len(parts), 256):
            text = "".join([p if p[0] == " " else " \xff" + p for p in parts[at : at + 256]])
            for character, symbol in _ASCII_SYMBOLS.items():
                text = text.replace(character, symbol)
            found += merges.encode_batch_fast([text], add_special_tokens=False)[0].ids
        found = np.array(found, "<u4")
        begins = np.flatnonzero(begins_with_space[found])
        added = np.array([p[0] != " " for p in parts])
        return np.delete(found, begins[added]), np.diff(begins, append=len(found)) - added

    return BatchEncoder(ids, words, pieces)


def _block(keys: pa.Array, lengths: np.ndarray, ids: np.ndarray, before: int) -> pa.RecordBatch:
    counts = np.bincount(ids)
    vocabulary = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank_of = np.zeros(len(counts), "<u4")
    rank_of[vocabulary] = np.arange(len(vocabulary))
    control, data = encode_ranks(rank_of[ids])
    row = {
        "before": pa.array([before]), "total": pa.array([len(ids)]),
        "keys": pa.ListArray.from_arrays([0, len(keys)], keys), "n_tokens": pa.array([lengths]),
        "vocabulary": pa.array([vocabulary.astype("<u4").tobytes()]), "control": pa.array([control]), "data": pa.array([data]),
    }
    return pa.RecordBatch.from_arrays(list(row.values()), list(row))


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, key: str = "doc_id", text: str = "text"
) -> None:
    """Encodes every document and writes the token folder ``path``; ``tokenizer`` is the JSON text of a tokenizer."""
    key_type = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        before = 0
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            block_of = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _BLOCK_BYTES
            for start, stop in pairwise([0, *(np.flatnonzero(np.diff(block_of)) + 1).tolist(), len(texts)]):
                if start == stop:
                    continue
                ids, lengths = encoder.ids_of_all(texts[start:stop])
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                yield _block(batch.column(0)[start:stop], lengths + 1, ids, before)
                before += len(ids)

    (
        docs.select(F.col(key), F.col(text))
        .repartitionByRange(key)
        .sortWithinPartitions(key)
        .mapInArrow(
            encode,
            f"before long, total long, keys array<{key_type}>, n_tokens array<long>, vocabulary binary, control binary, data binary",
        )
        .withColumn("shard", F.spark_partition_id())
        .write.option("compression", "zstd")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a token folder with the place and checksum of its ids.

    Returns key, start (ids of all documents before it), n_tokens and ids_crc32,
    the unsigned CRC-32 of the decoded ids as little-endian unsigned 32-bit
    integers.  Documents of equal keys follow one another in no promised order.
    """
    files = spark.read.parquet(path)
    key_type = files.schema["keys"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, before, total, keys, lengths, *coded = (batch.column(i)[row] for i in range(8))
                vocabulary, control, data = (c.as_py() for c in coded)
                ids = np.frombuffer(vocabulary, "<u4")[decode_ranks(control, data, total.as_py())]
                n = lengths.values.to_numpy()
                ends = np.cumsum(n)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - n).tolist(), ends.tolist(), strict=True)]
                columns = [pa.array([shard.as_py()] * len(n), pa.int32()), keys.values, pa.array(before.as_py() + ends - n), lengths.values]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.int64())], ["shard", "key", "inside", "n_tokens", "ids_crc32"])

    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part file
    offsets = (
        files.groupBy("shard").agg(F.sum("total").alias("n"))
        .select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    )
    return (
        files.select("shard", "before", "total", "keys", "n_tokens", "vocabulary", "control", "data")
        .mapInArrow(decode, f"shard int, key {key_type}, inside long, n_tokens long, ids_crc32 long")
        .join(offsets, "shard")
        .select("key", (F.col("earlier") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
    )
