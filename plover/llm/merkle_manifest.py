"""Merkle manifests: one digest for a whole dataset, and a proof for each of its rows.

Every row is a leaf, the SHA-256 digest of its fields.  The rows of a language form a
tree, in ascending order of their ids: eight nodes in a row become one, until a single
node is left.  The last nodes of the languages form one more tree, whose last node is
the root.  The digests next to the way from a leaf to the root prove that the root
covers it: whoever has them can check a received row without any other row.

A tree may hold a third of all rows, so no task sees a whole one.  Its nodes are cut into
superblocks of a fixed number.  First each superblock is reduced to its last node.  These
are nodes of a tree again, but thousands of times fewer; they are treated in the same way,
until each tree has one.  Back down, each superblock is cogrouped with the one row of outer
nodes that it requires, and is then reduced, proven and checked in one go.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from plover.operators.counting import global_row_number

#: Nodes that become one.
RUN = 8
#: Times a superblock is reduced: it has RUN ** LEVELS nodes.
LEVELS = 4

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_NODES = "tree string, n long, place long, digest string"
_OUTER = "tree string, place long, before array<string>, after array<string>, subroot string, root string"
_PROVEN = "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields in a row, each with its length in front; a null field is ``-``."""
    written = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*written), 256)


def reduced(nodes: list[str], levels: int | None) -> list[list[str]]:
    """``nodes`` and what they become, level by level: so many times, or with None until one is left."""
    rows = [nodes]
    while len(rows) <= levels if levels is not None else len(rows[-1]) > 1:
        below = rows[-1]
        rows.append([digest(*below[k:k + RUN]) for k in range(0, len(below), RUN)])
    return rows


def _times(n: int, levels: int) -> int | None:
    """How often a superblock of a tree of ``n`` nodes is reduced."""
    return levels if n > RUN ** levels else None


def sibling_paths(rows: list[list[str]]) -> Iterator[tuple[list[str], list[str]]]:
    """For each node of the lowest row, its siblings before it and after it on every level but the last."""
    beside = [[("".join(row[k - k % RUN:k]), "".join(row[k + 1:k - k % RUN + RUN])) for k in range(len(row))] for row in rows[:-1]]
    for k in range(len(rows[0])):
        path = [beside[level][k // RUN ** level] for level in range(len(beside))]
        yield [b for b, _ in path], [a for _, a in path]


def _by_superblock(nodes: DataFrame, levels: int) -> GroupedData:
    return nodes.groupBy("tree", F.expr(f"place div {RUN ** levels}").alias("superblock"))


def _climb(nodes: DataFrame, levels: int, work_dir: str) -> list[DataFrame]:
    """``nodes`` and the last nodes of their superblocks, those of these, and so on until each tree has one."""
    def last_node(block: pd.DataFrame) -> pd.DataFrame:
        block, n = block.sort_values("place"), int(block["n"].iloc[0])
        top = reduced(block["digest"].tolist(), _times(n, levels))[-1][0]
        return pd.DataFrame({"tree": [block["tree"].iloc[0]], "n": [-(-n // RUN ** levels)],
                             "place": [int(block["place"].iloc[0]) // RUN ** levels], "digest": [top]})

    rows = [nodes]
    while (rows[-1].agg(F.max("n")).first()[0] or 0) > 1:
        path = f"{work_dir}/nodes-{len(rows)}"
        _by_superblock(rows[-1].select("tree", "n", "place", "digest"), levels).applyInPandas(last_node, _NODES).write.parquet(path)
        rows.append(nodes.sparkSession.read.schema(_NODES).parquet(path))
    return rows


def _descend(rows: list[DataFrame], outer: DataFrame, last: int, levels: int, work_dir: str) -> DataFrame:
    """The outer nodes of every node of ``rows[last]``, from those of the last nodes of the trees."""
    def joined(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, around = block.sort_values("place"), above.iloc[0]
        paths = list(sibling_paths(reduced(block["digest"].tolist(), _times(int(block["n"].iloc[0]), levels))))
        return pd.DataFrame({"tree": block["tree"], "place": block["place"], "before": [b + list(around["before"]) for b, _ in paths],
                             "after": [a + list(around["after"]) for _, a in paths], "subroot": around["subroot"], "root": around["root"]})

    for k in range(len(rows) - 2, last - 1, -1):
        path = f"{work_dir}/outer-{k}"
        (_by_superblock(rows[k].select("tree", "n", "place", "digest"), levels).cogroup(outer.groupBy("tree", "place"))
         .applyInPandas(joined, _OUTER).write.parquet(path))
        outer = outer.sparkSession.read.schema(_OUTER).parquet(path)
    return outer


def _proven(leaves: DataFrame, outer: DataFrame, levels: int, with_proofs: bool) -> DataFrame:
    """Reduce, prove and fold the leaves of each superblock, given its outer nodes."""
    def prove(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, around = block.sort_values("place"), above.iloc[0]
        higher = list(zip(around["before"], around["after"]))
        paths = sibling_paths(reduced(block["digest"].tolist(), _times(int(block["n"].iloc[0]), levels)))
        proofs, folded, siblings = [], [], []
        for node, received, (before, after) in zip(block["digest"], block["received"], paths):
            path = [*zip(before, after), *higher]
            proofs.append(digest(*(part for pair in path for part in pair)))
            node = received or node
            for left, right in path:
                node = digest(left, node, right)
            folded.append(node)
            if with_proofs:
                siblings.append([{"before": left, "after": right} for left, right in path])
        found = pd.DataFrame({"id": block["id"], "leaf": block["digest"], "subroot": around["subroot"], "root": around["root"],
                              "proof_sha256": proofs, "folded_root": folded})
        return found.assign(proof=siblings) if with_proofs else found

    schema = _PROVEN + (", proof array<struct<before: string, after: string>>" if with_proofs else "")
    return _by_superblock(leaves, levels).cogroup(outer.groupBy("tree", "place")).applyInPandas(prove, schema)


def prove_documents(docs: DataFrame, work_dir: str, received: str = "text", levels: int = LEVELS, with_proofs: bool = False) -> DataFrame:
    """Build the manifest of ``docs`` and check each row as it was received.

    ``docs`` needs the columns in ``FIELDS``; ``received`` names the one with the text that
    arrived.  Returns for each row ``doc_id``, its ``leaf``, the last node of its language
    (``subroot``), the ``root``, ``proof_sha256`` of all siblings from the leaf up,
    ``folded_root``, which follows from the received text and the siblings, and
    ``verified``, whether that is the root.  ``with_proofs`` adds ``proof``, the siblings
    before and after the way up on each level: some kilobytes a row.

    Null ids and null languages come first.  Rows with the same id are ordered by their
    leaves, so rows that are repeated whole have leaves of their own.  Other columns are
    left out.  An empty table has no root and gives no rows.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType
    received_leaf = F.when(~F.col(received).eqNullSafe(F.col("text")), leaf_digest(*[F.col(f) for f in FIELDS[:-1]], F.col(received)))
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), F.col("doc_id").alias("id"),
                         leaf_digest(*[F.col(f) for f in FIELDS]).alias("digest"), received_leaf.alias("received"))
    numbered = global_row_number(leaves, [F.col("tree"), F.col("id").asc_nulls_first(), F.col("digest")], "number")
    numbered.groupBy("tree").agg(F.count(F.lit(1)).alias("n"), F.min("number").alias("first")).write.parquet(f"{work_dir}/trees")
    trees = spark.read.schema("tree string, n long, first long").parquet(f"{work_dir}/trees")
    rows = _climb(numbered.join(trees, "tree").select("tree", "n", (F.col("number") - F.col("first")).alias("place"), "digest",
                                                      F.col("id").cast("string").alias("id"), "received"), levels, f"{work_dir}/rows")

    subroots = global_row_number(rows[-1].select(F.col("tree").alias("of"), "digest"), [F.col("of")], "number")
    one_tree = (F.lit("").alias("tree"), F.lit(subroots.count()).cast("long").alias("n"), (F.col("number") - 1).alias("place"))
    tops = _climb(subroots.select(*one_tree, "digest", "of"), levels, f"{work_dir}/tops")
    none = F.array().cast("array<string>")
    root = tops[-1].select("tree", "place", none.alias("before"), none.alias("after"), F.lit(None).cast("string").alias("subroot"),
                           F.col("digest").alias("root"))
    outer = _descend(tops, root, 0, levels, f"{work_dir}/tops").drop("tree", "subroot")
    outer = (tops[0].select(F.col("of").alias("tree"), "place", F.col("digest").alias("subroot")).join(outer, "place")
             .select("tree", F.lit(0).cast("long").alias("place"), "before", "after", "subroot", "root"))
    outer.write.parquet(f"{work_dir}/subroots")
    outer = _descend(rows, spark.read.schema(_OUTER).parquet(f"{work_dir}/subroots"), 1, levels, f"{work_dir}/rows")
    return (_proven(rows[0], outer, levels, with_proofs).withColumn("doc_id", F.col("id").cast(kind))
            .withColumn("verified", F.col("folded_root") == F.col("root"))
            .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified", *(["proof"] if with_proofs else [])))
