"""Passages that repeat across or within documents, found by hashing small units of text.

A text is cut into sentences, which never cross a line; each is reduced to its
lower-case words and hashed.  Equal hashes meet over all documents, and the earliest
sentence (smallest key, then place) stays.  The later ones are joined to runs of
neighbours, and a run of ``min_words`` words or more is a repeated passage, wherever
in a line it begins.  Shorter runs are ordinary phrases and stay.

Offsets are characters of the original text.  Null and empty texts have no
sentences.  Rows of one key count as one document, whose equal rows stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.llm.staging import prefiltered, staged

_SENTENCE = re.compile(r"[^\n.!?]++[.!?]*+")
_WORD = re.compile(r"\w+")
_FLUSH_ROWS = 100_000


def sentences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each sentence with a word: doc, place (from 0), start, end, n_words, digest."""
    names = ["doc", "place", "start", "end", "n_words", "digest"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in names]
            for doc, text_ in zip(batch.column(0), batch.column(1), strict=True):
                doc, place = doc.as_py(), 0
                for found in _SENTENCE.finditer(text_.as_py() or ""):
                    words = _WORD.findall(found[0].lower())
                    if not words:
                        continue
                    digest = int.from_bytes(blake2b(" ".join(words).encode(), digest_size=8).digest(), "little", signed=True)
                    for column, value in zip(columns, (doc, place, *found.span(), len(words), digest), strict=True):
                        column.append(value)
                    place += 1
                if len(columns[0]) > _FLUSH_ROWS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types(batch), strict=True)], names)
                    columns = [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types(batch), strict=True)], names)

    def types(batch: pa.RecordBatch) -> list[pa.DataType]:
        return [batch.schema.types[0], pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]

    key_type = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text)).mapInArrow(
        cut, f"doc {key_type}, place int, start int, end int, n_words int, digest long"
    )


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 25) -> DataFrame:
    """The passages that go: doc, start, end, n_words and first_doc, where its first sentence stays."""
    found = staged(sentences(docs, key, text), "sentences")
    copied = found.groupBy("digest").count().where("count > 1").select("digest")
    members = staged(prefiltered(found, copied, "digest").join(copied, "digest"), "repeated-sentences")
    firsts = members.groupBy("digest").agg(F.min(F.struct("doc", "place")).alias("first"))
    by_place = Window.partitionBy("doc").orderBy("place")
    return (
        members.join(firsts, "digest").where(F.struct("doc", "place") > F.col("first"))
        .withColumn("run", F.col("place") - F.dense_rank().over(by_place))
        .groupBy("doc", "run")
        .agg(
            F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n_words").alias("n_words"),
            F.min(F.struct("place", "first"))["first"]["doc"].alias("first_doc"),
        )
        .where(F.col("n_words") >= min_words)
        .drop("run")
    )


def without_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 25) -> DataFrame:
    """``docs`` without the passages that an earlier place has already.

    A column ``kept_spans`` (replaced if there is one) lists what stays of each text, as start
    and end in the original; a null text has none.  Texts that lose everything are left empty.
    """
    gone = (
        repeated_passages(docs, key, text, min_words).groupBy(F.col("doc").alias("_doc"))
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_gone"))
    )
    nothing = F.array().cast("array<int>")
    starts, ends = (F.coalesce(F.col("_gone")[side], nothing) for side in ("start", "end"))
    # What stays lies between the end of one passage and the start of the next.
    between = F.arrays_zip(
        F.concat(F.array(F.lit(0)), ends).alias("start"), F.concat(starts, F.array(F.length(text))).alias("end")
    )
    spans = F.when(F.col(text).isNotNull(), F.filter(between, lambda s: s["start"] < s["end"]))
    pieces = F.transform("kept_spans", lambda s: F.substring(F.col(text), s["start"] + 1, s["end"] - s["start"]))
    kept = docs.drop("kept_spans").join(gone, F.col(key) == F.col("_doc"), "left").withColumn("kept_spans", spans)
    shortened = F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(pieces, ""))
    return kept.withColumn(text, shortened).select(*[c for c in docs.columns if c != "kept_spans"], "kept_spans")
