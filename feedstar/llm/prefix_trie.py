"""Conversations as a prefix tree, with subtree totals by centroid decomposition."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstar.llm.batches import whole_groups
from feedstar.llm.tables import join_popular, small_side
from feedstar.session import shared_folder

#: Turns, counted once for each conversation, of a component that one task takes apart.
COMPONENT = 200_000
#: Conversations that one piece of a list of them may name.
LIST_PIECE = 4096
ROOT = "0-0-0"


def _node(depth: str, first: Column, second: Column) -> Column:
    return F.concat_ws("-", F.col(depth).cast("string"), F.hex(first), F.hex(second))


def place_turns(turns: DataFrame) -> DataFrame:
    """``conv, depth, length, bytes, node, parent`` for every turn of *turns* (``conv_id, turn, role, text``).

    ``node`` names the conversation up to this turn: equal names, equal turns
    so far.  It is made of a running exclusive-or of hashes of each turn with
    its place, which pieces of a long conversation can work out apart.  So
    conversations are dealt by range, and a long one lies in many tasks.
    """
    shared_folder(turns.sparkSession)
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").alias("conv"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.octet_length(text).cast("long").alias("bytes")
    )
    laid = said.repartitionByRange("conv", "turn", "a", "b").withColumn("piece", F.spark_partition_id()).checkpoint()
    piece = Window.partitionBy("conv", "piece")
    so_far = piece.orderBy("turn", "a", "b").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("conv")
    earlier = whole.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    # A border between two pieces cuts one conversation at most, so these are about as many rows as pieces.
    cut = laid.groupBy("conv", "piece").agg(F.count("*").alias("n")).select(
        "conv", "piece", F.sum("n").over(earlier).alias("before"), F.sum("n").over(whole).alias("all"), F.count("*").over(whole).alias("pieces")
    ).where("pieces > 1")
    depth = F.count("*").over(so_far) + F.coalesce("before", F.lit(0))
    placed = laid.join(F.broadcast(cut), ["conv", "piece"], "left").select(
        "conv", "piece", "turn", "a", "b", "bytes", depth.alias("depth"), F.coalesce("all", F.count("*").over(piece)).alias("length")
    )
    placed = placed.withColumns({"a": F.xxhash64("depth", "a"), "b": F.xxhash64("depth", "b")}).checkpoint()
    carried = placed.groupBy("conv", "piece").agg(F.bit_xor("a").alias("x"), F.bit_xor("b").alias("y")).select(
        "conv", "piece", F.expr("bit_xor(x)").over(earlier).alias("x"), F.expr("bit_xor(y)").over(earlier).alias("y")
    ).where("x is not null")
    so_far = piece.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    running = [F.bit_xor(own).over(so_far).bitwiseXOR(F.coalesce(other, F.lit(0))).alias(f"{own}_all") for own, other in (("a", "x"), ("b", "y"))]
    known = placed.join(F.broadcast(carried), ["conv", "piece"], "left").select("*", *running)
    before = [F.col(f"{own}_all").bitwiseXOR(F.col(own)) for own in ("a", "b")]
    parent = F.when(F.col("depth") == 1, ROOT).otherwise(_node("up", *before))
    return known.withColumn("up", F.col("depth") - 1).select("conv", "depth", "length", "bytes", _node("depth", F.col("a_all"), F.col("b_all")).alias("node"), parent.alias("parent"))


def component_totals(up: list[int], values: list[list[int]], added: list[list[int]]) -> list[list[int]]:
    """The sum of each of *values* over every node's subtree, plus what is in *added* for the node.

    *up* has each node's parent, which comes before it, or -1.  A component is
    cut at its centroid, the lowest node with over half of it below; what lies
    below counts for the centroid and for all nodes from there to the
    component's top, and every part that is left has at most half the nodes.
    """
    added, totals = [list(column) for column in added], [[0] * len(up) for _ in values]
    size, part, trees = [0] * len(up), [0] * len(up), {}
    for node, above in enumerate(up):
        part[node] = node if above < 0 else part[above]
        trees.setdefault(part[node], []).append(node)
    left = list(trees.values())
    while left:
        nodes = left.pop()
        top = nodes[0]
        for node in nodes:
            size[node] = 1
        for node in reversed(nodes[1:]):
            size[up[node]] += size[node]
        centre = next(node for node in reversed(nodes) if 2 * size[node] > len(nodes))
        parts: dict[int, list[int]] = {}
        for node in nodes:
            if node != centre:
                part[node] = node if node == top or up[node] == centre else part[up[node]]
                parts.setdefault(part[node], []).append(node)
        path, node = [], centre
        while node != top:
            node = up[node]
            path.append(node)
        for value, more, total in zip(values, added, totals):
            below = value[centre] + sum(value[node] for first, held in parts.items() if first != top for node in held)
            total[centre] = below + more[centre]
            for node in path:
                more[node] += below
        left += parts.values()
    return totals


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "part"):
        places = {node: place for place, node in enumerate(table["node"].to_pylist())}
        up = [places.get(parent, -1) for parent in table["parent"].to_pylist()]
        columns = [[table[name].to_pylist() for name in names] for names in (("leaves", "saved"), ("more_leaves", "more_saved"))]
        yield from pa.table([table["node"], *component_totals(up, *columns)], ["node", "n_leaves", "saved_tokens"]).to_batches()


def subtree_totals(nodes: DataFrame, turns: DataFrame, most: int = COMPONENT) -> DataFrame:
    """``node, n_leaves, saved_tokens``: ``leaves`` and ``saved`` of *nodes* summed over every subtree below the root.

    ``part`` names the component that a node is in: at first its tree.
    Components with more than *most* turns are cut at their centroid by joins,
    all at once, and halve every time; those that are left fit one task each.
    A node's ``weight``, the turns that its conversations have from there on,
    is known beforehand and finds the centroid.  *turns* (of ``place_turns``)
    say what lies above and below it.
    """
    parts = nodes.withColumns({"more_leaves": F.lit(0).cast("long"), "more_saved": F.lit(0).cast("long")})
    done = []
    while True:
        # At most the turns over *most* rows.
        large = parts.groupBy("part").agg(F.sum("n_convs").alias("whole")).where(F.col("whole") > most).checkpoint()
        if large.isEmpty():
            break
        inside = parts.join(small_side(large), "part")
        cut = inside.where("2 * weight > whole").groupBy("part").agg(F.min_by(F.struct("node", "conv", "depth", "weight"), "weight").alias("cut")).checkpoint()
        cuts = small_side(cut)
        below = turns.join(cuts, F.col("parent") == F.col("cut.node")).select("part", "conv", F.col("node").alias("child"))
        above = turns.join(cuts.withColumn("end", F.col("cut.conv")), F.col("conv") == F.col("end")).where("depth < cut.depth").select("part", "node", F.lit(True).alias("above"))
        marked = inside.drop("whole").join(cuts, "part").join(below, ["part", "conv"], "left").join(above, ["part", "node"], "left")
        marked = marked.withColumn("child", F.when(F.col("depth") > F.col("cut.depth"), F.col("child"))).withColumn("centre", F.col("node") == F.col("cut.node")).checkpoint()
        sums = marked.where("centre or child is not null").groupBy("part").agg(F.sum("leaves").alias("sum_leaves"), F.sum("saved").alias("sum_saved"))
        counted = marked.join(small_side(sums.checkpoint()), "part")
        gains = F.col("centre") | F.col("above").isNotNull()
        counted = counted.withColumns({
            "part": F.coalesce("child", "part"), "weight": F.col("weight") - F.when(F.col("above"), F.col("cut.weight")).otherwise(0),
            **{f"more_{name}": F.col(f"more_{name}") + F.when(gains, F.col(f"sum_{name}")).otherwise(0) for name in ("leaves", "saved")},
        })
        done.append(counted.where("centre").select("node", F.col("more_leaves").alias("n_leaves"), F.col("more_saved").alias("saved_tokens")).checkpoint())
        parts = parts.join(small_side(large), "part", "left_anti").unionByName(counted.where("not centre").select(parts.columns)).checkpoint()
    tasks = parts.select("part", "depth", "node", "parent", "leaves", "saved", "more_leaves", "more_saved").repartition("part").sortWithinPartitions("part", "depth")
    totals = tasks.mapInArrow(_finish, "node string, n_leaves long, saved_tokens long")
    for found in done:
        totals = totals.unionByName(found)
    return totals


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, running = None, hashlib.sha256()
    for batch in batches:
        found = []
        for name, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if name == node:
                running.update(f",{piece}".encode())
                continue
            if node is not None:
                found.append((node, running.hexdigest()))
            node, running = name, hashlib.sha256(piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in zip(*found)] or [pa.array([], pa.string())] * 2, ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([running.hexdigest()])], ["node", "ends_sha256"])


def list_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the SHA-256 of each node's conversations in *ends* (``node, conv``), in order, joined by commas.

    Short pieces of a list are joined first, so a node in which very many
    conversations end is read as a few long strings, one after the other.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv")), lambda conv: conv.cast("string"))
    pieces = ends.groupBy("node", F.floor(F.col("conv") / LIST_PIECE).alias("at")).agg(F.concat_ws(",", ids).alias("ids"))
    return pieces.repartition("node").sortWithinPartitions("node", "at").select("node", "ids").mapInArrow(_digest, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most: int = COMPONENT) -> DataFrame:
    """One row for each distinct beginning of the conversations in *turns* (``conv_id, turn, role, text``).

    Turns go by ``turn``, null first; those that share one, by a hash of what
    they say.  Null roles and texts are empty, and turns without a conversation
    are left out.  *conversations* (``conv_id``), if given, also names those
    without turns.  ``depth`` counts the turns of a beginning, 0 for the root,
    which exists if there is any conversation.

    A node is named by ``depth`` and ``conv_id``, the smallest conversation
    that starts so; ``parent_conv_id`` names its parent.  ``n_convs`` of them
    start so, and ``ends_sha256`` digests those that end here.  ``n_children``
    counts the next turns.  Over the node's subtree, ``n_leaves`` counts nodes
    without children, and ``saved_tokens`` the bytes of text that need not be
    read again if each beginning is read once.
    """
    placed = place_turns(turns).checkpoint()
    every = (turns if conversations is None else conversations).select(F.col("conv_id").alias("conv")).where("conv is not null").distinct().checkpoint()
    nodes = placed.groupBy("node", "parent", "depth").agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight"), F.max("bytes").alias("bytes")
    ).checkpoint()
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    root = every.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).where("n_convs > 0").select(F.lit(ROOT).alias("node"), "conv", F.lit(0).cast("long").alias("depth"), "n_convs")
    named = nodes.unionByName(root, allowMissingColumns=True).join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))).checkpoint()

    parents = named.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"), "n_children")
    below = join_popular(named.where("depth > 0"), parents, "parent", "n_children")
    # The first turn names the tree that a node is in.
    first = placed.where("depth = 1").select("conv", F.col("node").alias("part"))
    inner = below.join(first, "conv").withColumns({"leaves": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("bytes")}).checkpoint()
    totals = subtree_totals(inner.select("node", "parent", "depth", "conv", "n_convs", "weight", "leaves", "saved", "part"), placed, most).checkpoint()

    all_below = inner.where("depth = 1").join(totals, "node").groupBy(F.col("parent").alias("node")).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    whole = named.where("depth = 0").join(all_below, "node", "left").withColumns({
        "parent_conv_id": F.lit(None).cast("long"), "n_leaves": F.coalesce("n_leaves", F.lit(1)), "saved_tokens": F.coalesce("saved_tokens", F.lit(0)),
    })
    ended = placed.where("depth = length").select("node", "conv")
    ends = ended.unionByName(every.join(ended, "conv", "left_anti").select(F.lit(ROOT).alias("node"), "conv"))
    columns = ["node", "conv", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    found = inner.join(totals, "node").select(columns).unionByName(whole.select(columns)).join(list_digests(ends), "node", "left")
    return found.select(F.col("conv").alias("conv_id"), *columns[2:], F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
