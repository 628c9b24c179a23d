"""A Merkle manifest of a table: one digest for every row, every source and the whole table.

Every run of 16 digests becomes the digest of their joined hex text, until one is left.
A block of 256 aligned digests keeps a level as one hex string: parents hash fixed-width
parts of it, and the parts beside a digest are its siblings. Blocks hand their own
digest on to the next blocks, sources to the tree over all sources. So a source of any
size spreads over many tasks, and a row's proof needs no other row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.jobs import stored

RUN, BLOCK, DIGEST = 16, 256, 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*fields: Column) -> Column:
    """SHA-256 (lower-case hex) of the fields: "-" for null, else the number of UTF-8 bytes, a colon and the value."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _ranked(nodes: DataFrame, *order: str) -> DataFrame:
    """Number the nodes of each tree from 0 in the given order (``rank``), and add the tree's ``size``.

    Rows are sorted over the whole cluster. Each task numbers its own part; the parts of a tree,
    a few for each task, give the numbers to start from.
    """
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    parts = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(parts.withColumn("part", F.spark_partition_id()).withColumn("row", row), "sorted-digests")
    counts = placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("size"))
    return (placed.join(starts, ["tree", "part"])
            .select("tree", (F.col("row") + F.col("shift")).alias("rank"), "size", "digest", "item"))


def _part(level: Column, first: Column, count: Column | int) -> Column:
    """``count`` digests of a level from number ``first`` on."""
    count = count if isinstance(count, Column) else F.lit(count)
    return F.substring(level, first * DIGEST + 1, count * DIGEST)


def _beside(run: Column, place: Column) -> Column:
    return F.struct(_part(run, F.lit(0), place).alias("left"), _part(run, place + 1, RUN).alias("right"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of aligned digests: both levels as hex strings, and ``top``, what the block hands on."""
    members = F.array_sort(F.collect_list(F.struct("rank", "digest", "item")))
    blocks = (nodes.groupBy("tree", F.expr(f"rank div {BLOCK}").alias("block"))
              .agg(members.alias("members"), F.first("size").alias("size"))
              .withColumn("level", F.array_join(F.col("members.digest"), "")))
    runs = F.sequence(F.lit(0), F.expr(f"(size(members) - 1) div {RUN}"))
    parents = F.array_join(F.transform(runs, lambda i: F.sha2(_part(F.col("level"), i * RUN, RUN), 256)), "")
    return (blocks.withColumn("parents", F.when(F.col("size") > 1, parents))
            .withColumn("top", F.when(F.col("size") > RUN, F.sha2("parents", 256))
                        .otherwise(F.coalesce("parents", "level"))))


def _grown(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of every height; those of the last one hold a whole tree each."""
    heights = []
    while True:
        blocks = stored(_blocks(nodes), "digest-blocks")
        heights.append(blocks)
        if (blocks.agg(F.max("size")).first()[0] or 0) <= BLOCK:
            return heights
        nodes = blocks.select("tree", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"),
                              F.col("top").alias("digest"), F.lit(None).cast("int").alias("item"))


def _proofs(heights: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every node with its siblings up to the root; ``above`` has the path of each tree's own digest."""
    carried = [c for c in above.columns if c not in ("tree", "path")]
    above = above.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(heights):
        rows = (blocks.join(above, ["tree", "block"])
                .select("tree", "size", "level", "parents", "path", *carried, F.explode("members").alias("node")))
        place = (F.col("node.rank") % BLOCK).cast("int")
        run = F.expr(f"cast(node.rank % {BLOCK} as int) div {RUN}").cast("int")
        own = F.array(_beside(_part(F.col("level"), run * RUN, RUN), place % RUN))
        path = (F.when(F.col("size") > RUN, F.concat(own, F.array(_beside(F.col("parents"), run)), F.col("path")))
                .when(F.col("size") > 1, F.concat(own, F.col("path"))).otherwise(F.col("path")))
        above = rows.select("tree", F.col("node.rank").alias("block"), "node.digest", "node.item", path.alias("path"), *carried)
        carried = [c for c in carried if c not in ("digest", "item")]
    return above


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a row, from its own run up to the root's."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded(path: Column, digest: Column) -> Column:
    """The root that ``digest`` leads to with the siblings in ``path``."""
    return F.aggregate(path, digest, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def manifest(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every row with its place in the manifest: doc_id, ``keep``, leaf, subroot, root and path.

    ``subroot`` stands for the row's source, whose rows are ordered by doc_id; ``root`` for all sources in
    byte order, null first. ``path`` lists the siblings on each level (left, right; hex text), so
    ``folded(path, leaf)`` is the root again. Rows without a doc_id come first in their source, and repeated
    ids are ordered by their digests. Nulls differ from empty texts. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit(""))
    item = F.struct(F.col("doc_id"), *keep)
    leaves = stored(docs.select(tree.alias("tree"), row_digest(*map(F.col, FIELDS)).alias("digest"), item.alias("item"),
                                F.col("doc_id").alias("order")), "row-digests")
    sources = _grown(_ranked(leaves, "order", "digest"))
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("top").alias("digest"), F.col("tree").alias("item"))
    over_sources = _grown(_ranked(subroots, "item"))
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    top = over_sources[-1].select("tree", no_path.alias("path"), F.col("top").alias("root"))
    above = stored(_proofs(over_sources, top).select(F.col("item").alias("tree"), "path", "root", F.col("digest").alias("subroot")),
                   "source-proofs")
    return _proofs(sources, above).select("item.*", F.col("digest").alias("leaf"), "subroot", "root", "path")


def audited(docs: DataFrame, copy: str) -> DataFrame:
    """Check a copy of every row's text, in column ``copy``, against the manifest of ``docs``.

    Returns doc_id, leaf, subroot, root, proof_sha256 (of the siblings), folded_root (where the copy leads to)
    and verified. Rows whose copy equals the text, null included, are verified.
    """
    fields = [F.col(copy if name == "text" else name) for name in FIELDS]
    changed = F.when(~F.col(copy).eqNullSafe(F.col("text")), row_digest(*fields))
    rows = manifest(docs.withColumn("copy_digest", changed), keep=("copy_digest",))
    return (rows.withColumn("proof_sha256", proof_digest(F.col("path")))
            .withColumn("folded_root", folded(F.col("path"), F.coalesce("copy_digest", "leaf")))
            .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
