"""A manifest of a dataset as a Merkle tree, and proofs that documents still match it.

Every document is a leaf.  The leaves of one group, in the order of their keys, form a
tree: runs of ``ARITY`` neighbours are hashed together until one digest is left, the
group's subroot.  The subroots, in the order of the groups, are hashed to one root in the
same way.  Each level is stored as rows that link a node to its parent and carry the
digests beside it.

To check documents, a recursive query starts at each leaf with the digest that was found,
climbs from parent to parent, hashes in the digests beside the way and ends at the root.
It equals the stored root only if the document is unchanged.

A null group comes first, a null key comes first within its group, and rows of equal keys
are leaves of their own, in the order of their digests.  An empty table has no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.staging import staged
from meteolake.operators.sequence import with_global_position
from meteolake.tables import fresh_scratch_folder

ARITY = 3
SENT_NODES = 30_000  # the upper levels have at most so many nodes, 3 MB, and are sent to all tasks for every step
_LEVEL = 48  # a node's number is its level above this bit, and the first leaf under it below

CLIMB = """
WITH RECURSIVE climb (leaf, node, before, after, digest, ends) AS (
  SELECT leaf, node, X'', X'', digest, ends FROM {start}
  UNION ALL
  SELECT c.leaf, n.parent, n.before, n.after,
         unhex(sha2(lower(hex(concat(n.before, c.digest, n.after))), 256)), n.ends
  FROM climb c JOIN {nodes} n ON c.node = n.node
)
SELECT * FROM climb
"""


def digest_of(*values: Column) -> Column:
    """SHA-256 of values in a row, as lower-case hex: each as its UTF-8 length, a colon and its text, null as ``-``."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _concat(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda found, digest: F.concat(found, digest))


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


class _Levels:
    """Stored levels of node rows; each call of ``raise_to_one`` builds on top of the last."""

    def __init__(self, spark):
        self.spark, self.folder, self.sizes = spark, fresh_scratch_folder(spark, "manifest-nodes"), []

    def raise_to_one(self, level: DataFrame, widest: int) -> DataFrame:
        """Hashes each tree up to its only node: (node, digest).

        ``level`` has tree, at (place in its tree, from 0), size (nodes in its tree), node and
        digest; ``widest`` is the largest size.
        """
        done = level.where("size = 1").select("node", "digest")
        while widest > 1:
            number = len(self.sizes) + 1
            path = f"{self.folder}/level={number}"
            child = F.struct("at", "node", "digest")
            runs = (
                level.where("size > 1").groupBy("tree", "size", F.floor(F.col("at") / ARITY).alias("run"))
                .agg(F.array_sort(F.collect_list(child)).alias("run_of"))
            )
            first_leaf = F.col("run_of")[0]["node"].bitwiseAND((1 << _LEVEL) - 1)
            digests = F.col("run_of.digest")
            runs.select(
                "tree", "size", "run", (first_leaf + F.lit(number << _LEVEL)).alias("parent"), digests.alias("digests"),
                F.posexplode("run_of").alias("place", "child"),
            ).select(
                "tree", "size", "run", "place", "parent", F.col("child.node").alias("node"), F.col("child.digest").alias("digest"),
                _concat(F.slice("digests", F.lit(1), F.col("place"))).alias("before"),
                _concat(F.slice("digests", F.col("place") + 2, F.lit(ARITY))).alias("after"),
            ).write.parquet(path)
            nodes = self.spark.read.parquet(path)
            self.sizes.append(nodes.count())
            level = nodes.where("place = 0").select(
                "tree", F.col("run").alias("at"), F.ceil(F.col("size") / ARITY).alias("size"), F.col("parent").alias("node"),
                F.unhex(F.sha2(_hex(F.concat("digest", "after")), 256)).alias("digest"),
            )
            done = done.union(level.where("size = 1").select("node", "digest"))
            widest = -(-widest // ARITY)
        return staged(done, "subroots")


@contextmanager
def _any_number_of_steps(spark: SparkSession) -> Iterator[None]:
    """Lifts the limit on the rows of recursive queries: it guards against endless ones, and each climb ends at the top."""
    setting = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def verified(
    docs: DataFrame, key: str, group: str, stored: Column, found: Column, sent_nodes: int = SENT_NODES
) -> DataFrame:
    """Builds the manifest from the digests ``stored`` and checks the digests ``found`` against it.

    One row for each document: the key, leaf, subroot, root, proof_sha256 (a digest of those
    beside its way up), folded_root (what the found digest leads to) and verified.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(key).alias("key"), F.col(group).alias("group"), F.unhex(stored).alias("digest"), F.unhex(found).alias("found")
    )
    leaves = staged(with_global_position(rows, [F.col(c).asc() for c in rows.columns[1::-1] + rows.columns[2:]], "leaf", start=0), "leaves")
    groups = staged(leaves.groupBy("group").agg(F.min("leaf").alias("tree"), F.count(F.lit(1)).alias("size")), "groups")
    widest, n_groups = groups.agg(F.max("size"), F.count(F.lit(1))).first()
    placed = leaves.join(groups.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
    levels = _Levels(spark)
    level = placed.select("tree", (F.col("leaf") - F.col("tree")).alias("at"), "size", F.col("leaf").alias("node"), "digest")
    subroots = levels.raise_to_one(level, widest or 0)
    # The first leaf under a subroot is the number of its tree, and these have the order of the groups.
    tree = F.col("node").bitwiseAND((1 << _LEVEL) - 1)
    top = with_global_position(subroots.withColumn("first", tree), [F.col("first").asc()], "at", start=0)
    top = top.select(F.lit(0).alias("tree"), "at", F.lit(n_groups).alias("size"), "node", "digest")
    root = levels.raise_to_one(top, n_groups).first()
    if root is None:
        root = {"node": None, "digest": b""}

    # Where few nodes are left, every task holds them, and only the levels below are joined by shuffles.
    height = len(levels.sizes)
    while height and sum(levels.sizes[height - 1 :]) <= sent_nodes:
        height -= 1
    with _any_number_of_steps(spark):
        start = placed.select("leaf", F.col("leaf").alias("node"), F.col("found").alias("digest"), ((F.col("size") == 1) | F.lit(height == 0)).alias("ends"))
        if levels.sizes:
            # A way through the lower levels ends at the first node above them, or at a subroot.
            ends = (F.shiftright("parent", _LEVEL) >= height) | (F.col("size") <= ARITY)
            nodes = spark.read.parquet(levels.folder).select("node", "parent", "before", "after", "level", ends.alias("ends"))
            below = None
            if height:
                below = staged(spark.sql(CLIMB, start=start, nodes=nodes.where(F.col("level") <= height).drop("level")), "climb")
                start = below.where("ends").select("leaf", "node", "digest", "ends")
            steps = spark.sql(CLIMB, start=start, nodes=F.broadcast(nodes.where(F.col("level") > height).drop("level")))
            if below is not None:
                steps = below.union(steps)
        else:
            steps = start.select("leaf", "node", F.lit(b"").alias("before"), F.lit(b"").alias("after"), "digest")
        # Steps with nothing beside them add nothing to a proof; every way has the root's.
        steps = steps.where((F.octet_length("before") + F.octet_length("after") > 0) | (F.col("node") == F.lit(root["node"])))
        beside = F.array_sort(F.collect_list(F.struct("node", F.concat("before", "after").alias("digests"))))
        proofs = staged(
            steps.groupBy("leaf").agg(
                F.sha2(_hex(_concat(beside["digests"])), 256).alias("proof_sha256"),
                F.max(F.when(F.col("node") == F.lit(root["node"]), F.col("digest"))).alias("folded"),
            ),
            "proofs",
        )
    subroots = subroots.select(tree.alias("tree"), _hex(F.col("digest")).alias("subroot"))
    return placed.select("key", "leaf", "tree", "digest").join(subroots, "tree").join(proofs, "leaf").select(
        F.col("key").alias(key), _hex(F.col("digest")).alias("leaf"), "subroot", F.lit(bytes(root["digest"]).hex()).alias("root"),
        "proof_sha256", _hex(F.col("folded")).alias("folded_root"), (F.col("folded") == F.lit(bytes(root["digest"]))).alias("verified"),
    )
