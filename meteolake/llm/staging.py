"""Reading the input tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.tables import fresh_scratch_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` into a new folder under the shared scratch root and reads it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    folder = fresh_scratch_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


_BUCKETS = 1 << 21


def prefiltered(df: DataFrame, keys: DataFrame, key: str, other: str | None = None) -> DataFrame:
    """The rows of ``df`` whose ``key`` may be in column ``other`` (or ``key``) of ``keys``, to be joined next.

    Keys are hashed to two million buckets, and the buckets in use are broadcast:
    never more than that, whatever the size of ``keys``.  When few rows match, the
    join that follows shuffles little more than these.
    """
    bucket = F.pmod(F.xxhash64(other or key), F.lit(_BUCKETS)).alias("_bucket")
    used = F.broadcast(keys.select(bucket).distinct())
    return df.join(used, F.pmod(F.xxhash64(df[key]), F.lit(_BUCKETS)) == used["_bucket"], "left_semi")
