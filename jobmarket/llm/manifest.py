"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are the leaves of one tree per group, in order of their id, and the groups'
roots are the leaves of a tree above them.  Every node is labelled with the
interval of leaf ranks that it covers.  An ancestor is then the node of a higher
level whose interval contains a leaf, and a node's siblings are what is left of
their parent's interval without its own, so neither needs pointers.

Levels are handled in bands.  A block, the part of a band below one node, has at
most ``FANOUT ** BAND_LEVELS`` nodes at its bottom.  It is hashed in one row, and
only its top goes on to the next band.  Proofs go down the same way: a block is
joined to the node above that contains it, once for all of its leaves.  A group
of any size is thus spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.session import new_run_dir
from jobmarket.sources.tables import table_path, write_table

FANOUT = 3
BAND_LEVELS = 6
BLOCK = FANOUT**BAND_LEVELS

_PATH = "array<struct<before:string,after:string>>"


def record_digest(*fields: Column) -> Column:
    """Lowercase hex SHA-256 of a row's fields, each with its length in bytes in
    front, so that text cannot move from one field to the next; '-' for NULL."""
    parts = []
    for field in fields:
        value = field.cast("string")
        parts.append(F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to, with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(
        F.concat(step["before"], digest, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """Digest of all siblings of a path, from the leaf up and left to right."""
    siblings = F.transform(path, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(siblings, ""), 256)


def _with_ranks(leaves: DataFrame, run_dir: str) -> DataFrame:
    """Adds to ``leaves(tree, place, digest, item)`` its rank ``lo`` in the order of
    ``place`` within its tree, and the number of leaves ``n`` of the tree.

    Rows are sorted over all tasks, and each task's rows are counted per tree, so
    no tree has to fit into one task.
    """
    placed = write_table(
        leaves.repartitionByRange("tree", "place").sortWithinPartitions("tree", "place").select(
            "tree", "digest", "item", F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("position")),
        table_path(run_dir, "placed"))
    parts = placed.groupBy("tree", "part").agg(
        F.min("position").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "tree", "part", F.sum("rows").over(tree).alias("n"),
        (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(starts, ["tree", "part"]).select(
        "tree", "n", "digest", "item", (F.col("position") + F.col("shift")).alias("lo"))


def _parents(children: Column) -> Column:
    """Nodes over every FANOUT consecutive ``children``, the last of them perhaps fewer."""
    def parent(first: Column) -> Column:
        run = F.slice(children, first, FANOUT)
        return F.struct(
            run[0]["lo"].alias("lo"), F.element_at(run, -1)["hi"].alias("hi"),
            F.sha2(F.array_join(F.transform(run, lambda c: c["digest"]), ""), 256).alias("digest"))

    return F.transform(F.sequence(F.lit(1), F.size(children), F.lit(FANOUT)), parent)


def _hash_bands(leaves: DataFrame, run_dir: str) -> list[DataFrame]:
    """The stored blocks of every band, the leaves' first.

    A block holds the items at its bottom and all its nodes by level, each with
    its interval.  It ends below its band's top where its tree does.
    """
    largest = leaves.agg(F.max("n")).first()[0] or 0
    nodes = leaves.withColumn("hi", F.col("lo") + 1)
    bands, width = [], 1
    while not bands or width < largest:
        # Intervals of the levels in this band that have more than one node.
        widths = F.array(*[F.lit(width * FANOUT**i).cast("long") for i in range(BAND_LEVELS)])
        climbed = F.filter(widths, lambda w: w < F.col("n"))
        width *= BLOCK
        bottom = F.transform("items", lambda i: F.struct(
            i["lo"].alias("lo"), i["hi"].alias("hi"), i["digest"].alias("digest")))
        levels = F.aggregate(climbed, F.array(bottom), lambda found, _: F.concat(
            found, F.array(_parents(F.element_at(found, -1)))))
        blocks = nodes.groupBy("tree", "n", F.expr(f"lo div {width}").alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("lo", "hi", "digest", "item"))).alias("items"))
        stored = write_table(blocks.withColumn("levels", levels),
                             table_path(run_dir, f"band{len(bands)}"))
        bands.append(stored)
        top = F.element_at("levels", -1)[0]
        nodes = stored.where(F.col("n") > width).select(
            "tree", "n", top["lo"].alias("lo"), top["hi"].alias("hi"),
            top["digest"].alias("digest"), F.col("block").alias("item"))
    return bands


def _siblings(node: Column, width: int) -> Column:
    """Per level of its block, what the parent's interval holds before and after ``node``."""
    def outside(children: Column, level: Column) -> Column:
        step = F.element_at(F.array(*[
            F.lit(width * FANOUT**i).cast("long") for i in range(BAND_LEVELS)]), level + 1)
        parent = F.floor(node["lo"] / (step * FANOUT)) * FANOUT
        first = (parent - F.col("block") * (F.lit(width * BLOCK) / step)).cast("int")
        run = F.slice(children, first + 1, FANOUT)

        def digests(kept) -> Column:
            return F.array_join(F.transform(F.filter(run, kept), lambda c: c["digest"]), "")

        return F.struct(digests(lambda c: c["hi"] <= node["lo"]).alias("before"),
                        digests(lambda c: c["lo"] >= node["hi"]).alias("after"))

    return F.transform(F.slice("levels", 1, F.size("levels") - 1), outside)


def _attach_ancestors(bands: list[DataFrame], above: DataFrame | None) -> DataFrame:
    """(item, digest, roots, path) of every leaf.

    ``above(tree, roots, path)`` says where each tree's own root hangs; None for a
    tree that is on its own.  ``roots`` lists the roots over a leaf, nearest first.
    """
    nodes = None
    for band in reversed(range(len(bands))):
        width = BLOCK**band
        whole = bands[band].where(F.col("n") <= width * BLOCK)
        if above is None:
            whole = whole.withColumns({"roots": F.array().cast("array<string>"),
                                       "path": F.array().cast(_PATH)})
        else:
            whole = whole.join(above, "tree")
        root = F.element_at("levels", -1)[0]["digest"]
        found = whole.withColumn("roots", F.concat(F.array(root), F.col("roots")))
        if nodes is not None:
            # The node whose interval contains a block bears the block's number.
            containing = nodes.withColumnRenamed("item", "block").drop("digest")
            found = found.unionByName(bands[band].where(F.col("n") > width * BLOCK).join(
                containing, ["tree", "block"]))
        nodes = found.select("tree", "roots", F.inline(F.transform("items", lambda node: F.struct(
            node["item"].alias("item"), node["digest"].alias("digest"),
            F.concat(_siblings(node, width), F.col("path")).alias("path")))))
    return nodes


def dataset_manifest(
    docs: DataFrame, fields: list[str], id_col: str = "doc_id", group_col: str = "source",
    carry: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per row of ``docs``: its digest, the roots above it, and its proof.

    A leaf is the ``record_digest`` of ``fields``.  Within a group, leaves stand in
    order of the id, rows without one first, and rows with the same id by digest;
    groups stand in byte order, the one without a name first.  Every FANOUT
    consecutive nodes are hashed into one until a single node is left.  ``path``
    lists for each level the siblings before and after, as hex digests end to end.
    Other columns of ``docs`` play no part; ``carry`` adds columns computed from it.
    An empty table gives no rows.

    Returns the id column, leaf, subroot, root, path and the carried columns.
    """
    run_dir = new_run_dir(docs.sparkSession, "manifest")
    carry = carry or {}
    leaf = record_digest(*[docs[f] for f in fields])
    item = F.struct(docs[id_col].alias("id"), *[c.alias(f"c{i}") for i, c in enumerate(carry.values())])
    leaves = write_table(
        docs.select(F.struct(docs[group_col].alias("group")).alias("tree"), leaf.alias("digest"),
                    item.alias("item")),
        table_path(run_dir, "leaves"))
    place = F.struct("item.id", "digest").alias("place")
    groups = _hash_bands(_with_ranks(leaves.select("*", place), f"{run_dir}/rows"),
                         f"{run_dir}/rows")

    # The root of a group lies in the band that reaches over all of its leaves.
    group_roots = None
    for band, blocks in enumerate(groups):
        done = blocks.where(F.col("n") <= BLOCK**(band + 1)).select(
            F.lit(0).alias("tree"), F.col("tree").alias("place"),
            F.element_at("levels", -1)[0]["digest"].alias("digest"), F.col("tree").alias("item"))
        group_roots = done if group_roots is None else group_roots.unionByName(done)
    top = _hash_bands(_with_ranks(group_roots, f"{run_dir}/groups"), f"{run_dir}/groups")
    above = _attach_ancestors(top, None).select(F.col("item").alias("tree"), "roots", "path")

    proofs = _attach_ancestors(groups, above)
    return proofs.select(
        F.col("item.id").alias(id_col), F.col("digest").alias("leaf"),
        F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "path",
        *[F.col(f"item.c{i}").alias(name) for i, name in enumerate(carry)])


def verify_received(
    docs: DataFrame, fields: list[str], received: dict[str, str], id_col: str = "doc_id",
    group_col: str = "source",
) -> DataFrame:
    """The manifest of ``docs``, and whether each row as received leads to its root.

    ``received`` names, for fields that were delivered again, the column with the
    delivered value.  The root is computed anew from the delivered row and the
    stored siblings alone.  Takes rows as ``dataset_manifest`` does.

    Returns the id column, leaf, subroot, root, proof_sha256, folded_root, verified.
    """
    delivered = record_digest(*[docs[received.get(f, f)] for f in fields])
    proofs = dataset_manifest(docs, fields, id_col, group_col, {"delivered": delivered})
    return proofs.select(
        id_col, "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
        fold_path(F.col("delivered"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
