"""Every operator applied to the whole of its standard table.

The tables are ``documents`` (doc_id, text, ...), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality, toxic), as Parquet in one
folder.  Vocabulary files are read from the folder in TOKENIZER_DIR unless another is
given.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm import (
    bpe, decontamination, html_text, hyperminhash, jaccard, line_dedup, passages, pitman_yor, quality, url_rules,
)
from meteolake.llm import token_files as files
from meteolake.llm.staging import read_table
from meteolake.tables import fresh_scratch_folder

# Verdict, host and path of the addresses that are settled by hand.
LISTED_ADDRESSES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a vocabulary file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def token_files(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """Writes all documents as a token folder and reads it back: place, length and checksum of each one's ids."""
    path = fresh_scratch_folder(spark, "token-files")
    files.write_token_files(read_table(spark, source, "documents"), path, tokenizer_file("byte_bpe_50k.json", tokenizers))
    return files.read_token_files(spark, path).withColumnRenamed("key", "doc_id")


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Each document's class of equal texts, its links to others and its near-duplicate group."""
    return jaccard.near_duplicates(read_table(spark, source, "documents")).withColumnRenamed("doc", "doc_id")


def labelled_addresses(spark: SparkSession, source: str) -> DataFrame:
    """Addresses of pages whose document has labels: url and bad (toxic or of low quality).

    The number after the language in a page's path is the key of its document.
    """
    pages, labels = read_table(spark, source, "pages"), read_table(spark, source, "labels")
    number = F.regexp_extract(url_rules.path_of(F.col("url")), r"^/\p{L}+/(\d+)", 1).try_cast("long")
    bad = (F.coalesce("toxic", F.lit(0)) == 1) | (F.coalesce("quality", F.lit(1)) == 0)
    return pages.select("url", number.alias("doc_id")).join(labels, "doc_id").select("url", bad.alias("bad"))


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and the listed rule that says so, if any."""
    judged = url_rules.judged(read_table(spark, source, "pages"), labelled_addresses(spark, source), LISTED_ADDRESSES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "url")


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Log10 probabilities of all documents, learnt from four fifths of them by a checksum of their keys."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    docs = read_table(spark, source, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return pitman_yor.scored(docs, "held_out")


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Documents that contain benchmark items: doc_id, item_id and the edits between them."""
    found = decontamination.contained_items(read_table(spark, source, "documents"), read_table(spark, source, "benchmark"))
    return found.withColumnsRenamed({"doc": "doc_id", "item": "item_id"})


def byte_pair_digests(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    return bpe.encode_documents(read_table(spark, source, "documents"), ranks, with_ids=False)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract(read_table(spark, source, "pages").select("page_id", "url", "html"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Passages that an earlier place of the documents has already: doc_id, start, end, n_words and first_doc_id."""
    found = passages.repeated_passages(read_table(spark, source, "documents"))
    return found.withColumnsRenamed({"doc": "doc_id", "first_doc": "first_doc_id"})


def repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Lines that an earlier line equals or nearly equals: doc_id, line, exact, first_doc_id and first_line."""
    found = line_dedup.repeated_lines(read_table(spark, source, "documents"))
    return found.withColumnsRenamed({"doc": "doc_id", "first_doc": "first_doc_id"})


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """What the quality rules look at in each document, and whether it is kept."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = quality.judged(read_table(spark, source, "documents"))
    return judged.select("doc_id", *[F.col(f"counts.{c}") for c in counts], "base_failed", "kept", "p_good")


def near_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the first of it."""
    return hyperminhash.near_copies(read_table(spark, source, "documents"))
