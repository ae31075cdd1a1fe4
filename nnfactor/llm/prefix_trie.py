"""The trie of all conversation prefixes, with totals for every subtree.

Conversations that begin with the same turns share a path from the root. What
a subtree holds is found without walking it, by the Euler tour technique.
Every node has an arc that enters it and one that leaves it. A tour enters a
node, tours its children one after another and leaves it, which gives every
arc its successor. The arcs thus form one linked list, and a node's subtree is
the stretch between its two arcs. With the sum of all weights from each arc to
the end of the list, a subtree's total is the difference of two sums.

*Ranking the list.* In every round each arc draws a coin. An arc that drew
heads takes in a successor that drew tails, adds its weight to its own and
skips it, so about a quarter of all arcs leave the list. Once it fits a
bounded task, its sums are taken there, and the arcs that left get theirs in
the opposite order, each from its successor. Every step is a join on unique
keys, so no node's children and no copies of a conversation meet in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nnfactor.storage import Scratch

LAST_ARCS = 50_000
SALTS = 256
ARC = ["conv_id", "place"]


def _end_sums(arcs: pd.DataFrame) -> pd.DataFrame:
    """For a whole linked list: the sums of both weights from every arc to the end."""
    n = len(arcs)
    at = pd.Series(np.arange(n), index=pd.MultiIndex.from_frame(arcs[ARC]))
    wanted = pd.MultiIndex.from_arrays([arcs["next_conv"], arcs["next_place"]])
    following = np.append(at.reindex(wanted).fillna(n).to_numpy(np.int64), n)
    sums = np.append(arcs[["leaves", "saved"]].to_numpy(np.int64), [[0, 0]], axis=0)
    while (following < n).any():
        sums = sums + np.where((following < n)[:, None], sums[following], 0)
        following = following[following]
    return arcs[ARC].assign(leaves=sums[:n, 0], saved=sums[:n, 1])


def rank_list(arcs: DataFrame, scratch: Scratch) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` from each arc to the end of the list: ``conv_id, place, leaves, saved``.

    ``arcs`` also has ``next_conv`` and ``next_place``, null at the end.
    """
    now, removed = scratch.materialize(arcs, "arcs-0"), []
    left = now.count()
    while left > LAST_ARCS:
        heads = F.pmod(F.xxhash64(*ARC, F.lit(len(removed))), F.lit(2)) == 0
        takers = now.where(heads).select([F.col(c).alias(f"t_{c}") for c in now.columns])
        taken = now.where(~heads)
        met = takers.join(taken, (F.col("t_next_conv") == F.col("conv_id")) & (F.col("t_next_place") == F.col("place")), "full")
        met = scratch.materialize(met, f"met-{len(removed)}")
        both = F.col("conv_id").isNotNull() & F.col("t_conv_id").isNotNull()
        removed.append(met.where(both).select(arcs.columns))
        merged = [F.col(f"t_{c}").alias(c) for c in ARC]
        merged += [F.when(both, F.col(c)).otherwise(F.col(f"t_{c}")).alias(c) for c in ("next_conv", "next_place")]
        merged += [(F.col(f"t_{c}") + F.coalesce(c, F.lit(0))).alias(c) for c in ("leaves", "saved")]
        kept = met.where("t_conv_id IS NOT NULL").select(merged).select(arcs.columns).union(met.where("t_conv_id IS NULL").select(arcs.columns))
        now = scratch.materialize(kept, f"arcs-{len(removed)}")
        scratch.remove(scratch.path(f"arcs-{len(removed) - 1}"))
        left = now.count()
    # At most LAST_ARCS rows, whatever the size of the input.
    ranked = now.groupBy().applyInPandas(_end_sums, "conv_id long, place int, leaves long, saved long")
    for turn, gone in reversed(list(enumerate(removed))):
        following = ranked.select(F.col("conv_id").alias("next_conv"), F.col("place").alias("next_place"), F.col("leaves").alias("more"), F.col("saved").alias("more_saved"))
        back = gone.join(following, ["next_conv", "next_place"], "left")
        sums = [(F.col(c) + F.coalesce(more, F.lit(0))).alias(c) for c, more in (("leaves", "more"), ("saved", "more_saved"))]
        ranked = scratch.materialize(ranked.union(back.select(*ARC, *sums)), f"ranked-{turn}")
        scratch.remove(scratch.path(f"met-{turn}"))
        scratch.remove(scratch.path(f"ranked-{turn + 1}"))
    return ranked


def euler_arcs(nodes: DataFrame) -> DataFrame:
    """Both arcs of every node with their successors and weights.

    A node is known by its ``conv_id`` and ``depth``; its arcs are at the
    places ``2 * depth`` (in) and ``2 * depth + 1`` (out). Siblings are
    linked within salted groups, and the groups with each other, as one node
    may have most others as children.
    """
    children = nodes.where("depth > 0").select("parent_conv_id", "depth", "conv_id", F.pmod(F.xxhash64("conv_id"), F.lit(SALTS)).alias("salt"))
    family = ["parent_conv_id", "depth"]
    within = Window.partitionBy(*family, "salt").orderBy("conv_id")
    linked = children.withColumn("sibling", F.lead("conv_id").over(within))
    groups = children.groupBy(*family, "salt").agg(F.min("conv_id").alias("first"))
    groups = groups.withColumn("next_group", F.lead("first").over(Window.partitionBy(*family).orderBy("salt")))
    eldest = groups.groupBy(*family).agg(F.min_by("first", "salt").alias("child"))

    out = linked.where("sibling IS NOT NULL").select(*family, "conv_id", "sibling")
    out = out.union(linked.where("sibling IS NULL").join(groups, [*family, "salt"]).select(*family, "conv_id", "next_group"))
    place = F.col("depth") * 2
    leaving = out.select(
        "conv_id", (place + 1).alias("place"), F.coalesce("sibling", "parent_conv_id").alias("next_conv"),
        F.when(F.col("sibling").isNull(), place - 1).otherwise(place).alias("next_place"), F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"),
    )
    last = nodes.where("depth = 0").select("conv_id", F.lit(1).alias("place"), F.lit(None).cast("long").alias("next_conv"), F.lit(None).cast("int").alias("next_place"), F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    down = eldest.select(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"), "child")
    entering = nodes.join(down, ["conv_id", "depth"], "left").select(
        "conv_id", place.alias("place"), F.coalesce("child", "conv_id").alias("next_conv"),
        F.when(F.col("child").isNull(), place + 1).otherwise(place + 2).alias("next_place"), F.col("child").isNull().cast("long").alias("leaves"), F.col("saved").alias("saved"),
    )
    return entering.union(leaving).union(last)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the comma-joined ids of each node, from rows sorted by node and id."""
    node, digest = None, None
    for batch in batches:
        keys = list(zip(batch["low"], batch["high"], batch["depth"], strict=True))
        done, at = [], 0
        while at < len(keys):
            stop = at
            while stop < len(keys) and keys[stop] == keys[at]:
                stop += 1
            ids = ",".join(map(str, batch["conv_id"].iloc[at:stop])).encode()
            if keys[at] == node:
                digest.update(b"," + ids)
            else:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = keys[at], hashlib.sha256(ids)
            at = stop
        yield pd.DataFrame(done, columns=["low", "high", "depth", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["low", "high", "depth", "ends_sha256"])


def prefix_trie(turns: DataFrame, scratch: Scratch, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of the conversations.

    ``turns`` has ``conv_id, turn, role, text``. Turns are taken in order,
    null first and ties in an order that their contents set; a null role or text counts as
    empty, repeated rows as turns of their own. Turns without a ``conv_id``
    are left out. ``conversations`` may list more ``conv_id``, which have no
    turns. Without any conversation the result is empty.

    Returns ``conv_id`` (the smallest that begins so) and ``depth`` (turns),
    which identify a node, ``parent_conv_id`` (null at the root), ``n_convs``
    (how many begin so), ``n_children``, ``n_leaves`` and ``saved_tokens`` of
    the node's subtree, and ``ends_sha256``, a digest of the ids that end
    there. A node saves the UTF-8 bytes of its last text for every
    conversation but the first.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.octet_length(text).cast("long").alias("bytes"), F.xxhash64(role, text).alias("h"), F.xxhash64(text, role, F.lit(1)).alias("g"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "h", "g")
    rows = rows.withColumn("depth", F.row_number().over(order))
    # Sums over hashes of turns with their places tell beginnings apart by 128 bits.
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    parts = {"low": F.xxhash64("depth", "h", "g"), "high": F.xxhash64("g", "h", "depth", F.lit(7))}
    rows = rows.withColumns({f"one_{k}": v.cast("decimal(20,0)") for k, v in parts.items()})
    rows = rows.withColumns({k: F.sum(f"one_{k}").over(so_far) for k in parts}).withColumn("last", F.lead("depth").over(order).isNull())
    paths = scratch.materialize(rows.select("conv_id", "depth", "bytes", "low", "high", (F.col("low") - F.col("one_low")).alias("up_low"), (F.col("high") - F.col("one_high")).alias("up_high"), "last"), "paths")

    everyone = paths.select("conv_id").distinct()
    if conversations is not None:
        everyone = everyone.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL")).distinct()
    everyone = scratch.materialize(everyone, "everyone")
    zero = F.lit(0).cast("decimal(30,0)")
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select("conv_id", F.lit(0).alias("depth"), "n_convs", F.lit(0).cast("long").alias("bytes"), zero.alias("low"), zero.alias("high"), zero.alias("up_low"), zero.alias("up_high"))
    nodes = paths.groupBy("low", "high", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.max(c).alias(c) for c in ("bytes", "up_low", "up_high")])
    nodes = scratch.materialize(nodes.select(root.columns).union(root), "nodes")
    first = root.first()
    parents = nodes.select(F.col("low").alias("up_low"), F.col("high").alias("up_high"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above")).where("depth > 1")
    named = nodes.join(parents, ["up_low", "up_high", "depth"], "left")
    # Every first turn hangs from the root, which needs no join.
    parent = F.when(F.col("depth") == 1, F.lit(first["conv_id"] if first else None)).otherwise(F.col("above"))
    named = named.select("conv_id", "depth", parent.cast("long").alias("parent_conv_id"), "n_convs", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"), "low", "high")
    named = scratch.materialize(named, "named")

    ranked = rank_list(euler_arcs(named), scratch)
    sign = F.lit(1) - 2 * (F.col("place") % 2)
    totals = ranked.groupBy("conv_id", F.floor(F.col("place") / 2).cast("int").alias("depth")).agg(F.sum(F.col("leaves") * sign).alias("n_leaves"), F.sum(F.col("saved") * sign).alias("saved_tokens"))
    children = named.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))

    ends = paths.where("last").select("low", "high", "depth", "conv_id")
    turnless = everyone.join(ends.select("conv_id"), "conv_id", "left_anti").select(zero.alias("low"), zero.alias("high"), F.lit(0).alias("depth"), "conv_id")
    sorted_ends = ends.union(turnless).repartition("low", "high", "depth").sortWithinPartitions("low", "high", "depth", "conv_id")
    digests = sorted_ends.mapInPandas(_digests, "low decimal(30,0), high decimal(30,0), depth int, ends_sha256 string")

    found = named.join(totals, ["conv_id", "depth"]).join(children, ["conv_id", "depth"], "left").join(digests, ["low", "high", "depth"], "left")
    return found.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
