"""Merkle trees over documents: one root vouches for all of them, and a short
proof for each.

The documents of a group (a language) are the leaves of a tree in which every
``ARITY`` neighbours become one node; the roots of the groups, in order, are the
leaves of a last tree. ``BLOCK`` neighbouring leaves stay together in one row that
holds each of its levels as one string of concatenated hex digests. A parent is
the hash of a substring of fixed width, what flanks a digest in it are its
siblings, and the tops of the blocks are the leaves of the next round.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackweave.llm.texts import land

ARITY = 8
#: Characters of a digest in hex.
DIGEST = 64
#: Levels that a block spans, and leaves that it holds.
HEIGHT = 3
BLOCK = ARITY ** HEIGHT
_LEVELS = [f"level{i}" for i in range(HEIGHT)]


@dataclass
class Manifest:
    """A dataset's digests. ``entries``: ``id``, ``tree``, ``place`` and ``leaf`` of each row;
    ``blocks``: the levels of every block, what lies ``above`` it and its ``subroot``;
    ``root``: the digest of it all, None without rows."""

    entries: DataFrame
    blocks: DataFrame
    root: str | None


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row: each value as its size in bytes, a colon and its text; ``-`` for null."""
    def part(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, columns)), 256)


def _tree(group_col: str) -> Column:
    """A name for each group that is never null and sorts as the groups do, null first."""
    return F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))


def number_leaves(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add the ``place`` of each row in its ``tree`` and the tree's ``size``.

    The rows are dealt out by ranges, so a large tree lies in many tasks; a row's
    place is its place there plus what earlier tasks hold of the tree."""
    row = F.monotonically_increasing_id()  # the task in the upper bits, the row in the lower 33
    dealt = land(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                 .withColumn("_row", row).withColumn("_task", F.shiftright("_row", 33)), "manifest-order")
    parts = dealt.groupBy("tree", "_task").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    starts = parts.selectExpr(
        "tree", "_task", "_first", "sum(_n) over (partition by tree) as size",
        "sum(_n) over (partition by tree order by _task) - _n as _before")
    return (dealt.join(starts, ["tree", "_task"])
            .withColumn("place", F.col("_before") + F.col("_row") - F.col("_first"))
            .drop("_task", "_row", "_first", "_before"))


def _parents(level: Column) -> Column:
    """The level above: each run of ``ARITY`` digests hashed."""
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (ARITY * DIGEST)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(
        F.substring(level, i * (ARITY * DIGEST) + 1, F.lit(ARITY * DIGEST)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Rows of ``(tree, size, place, digest)`` as blocks with their levels and their ``top``.

    A tree in one block ends where one node is left; else all blocks have full height."""
    found = nodes.groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))),
                                 lambda n: n["digest"]), "").alias(_LEVELS[0]))
    for i, (lower, upper) in enumerate(zip(_LEVELS, [*_LEVELS[1:], "top"], strict=True)):
        more = (F.length(lower) > DIGEST) | (F.col("size") > BLOCK)
        found = found.withColumn(upper, F.when(more, _parents(F.col(lower))).otherwise(F.col(lower)))
    return found


def _steps(place: Column) -> Column:
    """For a leaf's ``place`` in its block: the siblings before and after it, level by level."""
    steps = []
    for i, name in enumerate(_LEVELS):
        level, node = F.col(name).cast("binary"), F.floor(place / ARITY ** i).cast("int")
        first = node - node % ARITY
        before = F.substring(level, first * DIGEST + 1, (node - first) * DIGEST)
        after = F.substring(level, (node + 1) * DIGEST + 1, (first + ARITY - 1 - node) * DIGEST)
        hashed = (F.length(level) > DIGEST) | (F.col("size") > BLOCK)
        steps.append(F.when(hashed, F.struct(before.cast("string").alias("before"),
                                             after.cast("string").alias("after"))))
    return F.filter(F.array(*steps), lambda s: s.isNotNull())


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The rounds of blocks from the leaves up, and the ``digest`` left of each ``tree``."""
    rounds, roots = [], None
    while True:
        blocks = land(_blocks(nodes), "manifest-blocks")
        rounds.append(blocks)
        done = blocks.filter(F.col("size") <= BLOCK).select("tree", F.col("top").alias("digest"))
        roots = done if roots is None else roots.unionByName(done)
        rest = blocks.filter(F.col("size") > BLOCK)
        if rest.isEmpty():
            return rounds, roots
        nodes = rest.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"),
                            F.col("block").alias("place"), F.col("top").alias("digest"))


def _hang(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest blocks with the siblings ``above`` them, from those above each tree."""
    upper = None
    for blocks in reversed(rounds):
        known = blocks.filter(F.col("size") <= BLOCK).join(above, "tree")
        if upper is not None:
            known = known.unionByName(blocks.filter(F.col("size") > BLOCK).join(upper, ["tree", "block"]))
        places = F.sequence(F.lit(0), (F.length(_LEVELS[0]) / DIGEST).cast("int") - 1)
        carried = [c for c in above.columns if c not in ("tree", "above")]
        upper = known.select("tree", *carried, F.explode(F.transform(places, lambda p: F.struct(
            (F.col("block") * BLOCK + p).alias("block"), F.concat(_steps(p), "above").alias("above"))))
            .alias("_b")).select("tree", *carried, "_b.*")
    return known


def build_manifest(docs: DataFrame, *, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                   id_col: str = "doc_id", group_col: str = "lang") -> Manifest:
    """Hash all rows into one tree for each group, and the groups into one root.

    Leaves are in order of their id (null first), rows of one id in order of
    their digest; a null group comes first. Every value of ``columns`` counts, nulls too.
    """
    leaves = land(docs.select(F.col(id_col).alias("id"), _tree(group_col).alias("tree"),
                              row_digest(columns).alias("leaf")), "manifest-leaves")
    entries = land(number_leaves(leaves, ["id", "leaf"]), "manifest-entries")
    rounds, roots = _grow(entries.select("tree", "size", "place", F.col("leaf").alias("digest")))
    groups = land(number_leaves(roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"),
                                ["group"]), "manifest-groups")
    top_rounds, top = _grow(groups.select("tree", "size", "place", "digest"))
    root = top.first()
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    top_blocks = _hang(top_rounds, top.select("tree", nothing.alias("above")))
    place = F.col("place") % BLOCK
    above = groups.withColumn("block", F.floor(F.col("place") / BLOCK)).join(
        top_blocks.drop("tree", "size"), "block").select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"),
        F.concat(_steps(place), "above").alias("above"))
    return Manifest(entries, land(_hang(rounds, land(above, "manifest-above")), "manifest"),
                    root["digest"] if root else None)


def verify_documents(docs: DataFrame, manifest: Manifest, *,
                     columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                     id_col: str = "doc_id") -> DataFrame:
    """Check documents, as they are now, against a manifest, each by its own proof.

    One row for each recorded document: its ``id``, recorded ``leaf``, ``subroot`` and
    ``root``, its ``siblings`` (digests level by level, left to right), the
    ``folded_root`` to which its present row leads, and whether that is the root
    (``verified``). Where a document is gone the folded root is null. Of several rows
    with one id the first by digest counts; for rows without an id likewise.
    """
    now = docs.select(F.col(id_col).alias("_id"), row_digest(columns).alias("_now")) \
        .groupBy("_id").agg(F.min("_now").alias("_now"))
    entries = manifest.entries
    found = entries.join(now, entries["id"].eqNullSafe(now["_id"]), "left")
    members = found.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.collect_list(F.struct("place", "id", "leaf", "_now")).alias("members"))
    joined = members.join(manifest.blocks, ["tree", "block"])

    def proof(member: Column) -> Column:
        return F.struct(member["id"].alias("id"), member["leaf"].alias("leaf"), member["_now"].alias("now"),
                        F.concat(_steps(member["place"] % BLOCK), "above").alias("steps"))

    each = joined.select("subroot", F.explode(F.transform("members", proof)).alias("m")).select("subroot", "m.*")
    folded = F.aggregate("steps", F.col("now"), lambda digest, step: F.sha2(
        F.concat(step["before"], digest, step["after"]), 256))
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["before"], s["after"])), "")
    return each.select("id", "leaf", "subroot", F.lit(manifest.root).alias("root"), siblings.alias("siblings"),
                       folded.alias("folded_root")) \
        .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
