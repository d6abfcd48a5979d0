"""Compute exact listener overlap between pairs of tracks, or pairs of stations, within a group.

A listener with n items produces O(n^2) pairs, so listeners are split by item count. Light listeners have a
bounded number of items, whose pairs are enumerated directly. A heavy listener, such as a shop that plays the
whole catalogue, is instead encoded as one bit in each item's bitmap. Bitmaps are compared blockwise within
tasks, which emit only the few candidate pairs that can affect the result. No listener is dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.functions.columns import SCORE_DECIMALS, ranking_order
from spintally.model import LISTENER_KEY
from spintally.operators.components import find_local_components
from spintally.operators.joins import join_lookup
from spintally.operators.ranking import with_group_rank, top_n_per_group
from spintally.operators.tasks import Columns, map_batches
from spintally.session import shuffle_partitions
from spintally.sources.scratch import materialize

HEAVY_LISTENER_THRESHOLD = 200
BLOCK_ITEMS = 1024

_ITEM_KEY = ("group_id", "item")
_BLOCK_KEY = ("group_id", "block")
_PAIR_COLUMNS = ("group_id", "item", "audience", "other", "other_audience")
_COSINE_SQL = "shared / sqrt(double(audience) * other_audience)"


@dataclass(frozen=True)
class _ItemBlock:
    """A block of items in ascending order, with their audience sizes and heavy-listener bitmaps."""

    items: np.ndarray
    audiences: np.ndarray
    bitmaps: np.ndarray

    @classmethod
    def of(cls, members: pa.ListScalar) -> _ItemBlock:
        items, audiences, words = members.values.flatten()
        lengths = words.value_lengths().to_numpy()
        bitmaps = np.zeros((len(items), lengths.max()), np.uint64)
        bitmaps[np.arange(lengths.max()) < lengths[:, None]] = (
            words.flatten().to_numpy().view(np.uint64)
        )
        return cls(items.to_numpy(), audiences.to_numpy(), bitmaps)

    def shared_with(self, other: _ItemBlock) -> np.ndarray:
        """Count the heavy listeners each item (row) shares with each item in `other` (column). Self-pairs are 0."""
        shared = np.zeros((len(self.items), len(other.items)), np.int64)
        for words, other_words in zip(self.bitmaps.T, other.bitmaps.T):
            shared += np.bitwise_count(words[:, None] & other_words)
        return shared * (self.items[:, None] != other.items)


def find_nearest_items(
    links: DataFrame,
    n: int,
    min_shared: int,
    heavy_threshold: int = HEAVY_LISTENER_THRESHOLD,
) -> DataFrame:
    """Return each item's top `n` neighbours by cosine similarity, among those sharing at least `min_shared` listeners.

    `links` has one row per group_id, item and user_id. The result has the columns group_id, item, other,
    shared, similarity and place.

    Each item's top `n` candidates are computed from heavy listeners alone. Light listeners can only increase
    a similarity, so a pair that shares no light listener and is not a candidate is outranked by `n` others.
    """

    def top_n_in_block(block: _ItemBlock, other: _ItemBlock) -> Columns:
        shared = block.shared_with(other)
        similarities = shared / np.sqrt(
            np.outer(block.audiences.astype(float), other.audiences)
        )
        scores = np.where(
            shared >= min_shared, np.floor(similarities * 10**SCORE_DECIMALS + 0.5), -1
        )
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :n]
        rows, ranks = np.nonzero(np.take_along_axis(scores, top_indices, axis=1) >= 0)
        columns = top_indices[rows, ranks]
        pair_arrays = (
            block.items[rows],
            block.audiences[rows],
            other.items[columns],
            other.audiences[columns],
        )
        return dict(zip(_PAIR_COLUMNS[1:], pair_arrays), shared=shared[rows, columns])

    def top_n_per_item(pairs: DataFrame) -> DataFrame:
        scored = pairs.withColumn("similarity", F.expr(_COSINE_SQL))
        return top_n_per_group(
            scored, _ITEM_KEY, ranking_order("similarity", "other"), n, "place"
        )

    pairs, blocks = _split_by_listener_load(links, min_shared, heavy_threshold)
    pairs = _symmetrize_pairs(pairs)
    if blocks is not None:
        columns = (*_PAIR_COLUMNS[1:], "shared")
        intra_block = _compare_block_pairs(
            blocks.withColumn("other_members", F.col("members")),
            top_n_in_block,
            columns,
        )
        intra_block = materialize(top_n_per_item(intra_block), "nearest")
        # Prune a block pair if every item in the first block already has n neighbours above the pair's upper bound.
        nth_neighbours = intra_block.filter(F.col("place") == n).groupBy(*_BLOCK_KEY)
        lower_bounds = nth_neighbours.agg(
            F.min("similarity").alias("floor"), F.count("*").alias("filled")
        )
        upper_bound = "least(most_busy, other_most_busy) / sqrt(double(least_audience) * other_least_audience)"
        is_candidate = f"block <> other_block AND NOT (filled <=> size AND {upper_bound} < floor - 1e-{SCORE_DECIMALS})"
        cross_block = _compare_block_pairs(
            _candidate_block_pairs(blocks, is_candidate, lower_bounds),
            top_n_in_block,
            columns,
        )
        candidates = top_n_per_item(
            cross_block.union(intra_block.select(cross_block.columns))
        )
        pairs = (
            pairs.union(candidates.select(pairs.columns))
            .groupBy(*_PAIR_COLUMNS)
            .agg(F.max("shared").alias("shared"))
        )
    return top_n_per_item(pairs).drop("audience", "other_audience")


def find_linked_items(
    links: DataFrame,
    min_shared: int,
    one_in: int,
    heavy_threshold: int = HEAVY_LISTENER_THRESHOLD,
) -> DataFrame:
    """Return enough pairs (group_id, item, other) to preserve the connected components of linked items.

    Two items are linked if they share at least `min_shared` listeners and have Jaccard similarity >= 1 / `one_in`.
    """

    def build_spanning_forest(block: _ItemBlock, other: _ItemBlock) -> Columns:
        shared = block.shared_with(other)
        is_link = (shared >= min_shared) & (
            shared * (one_in + 1) >= block.audiences[:, None] + other.audiences
        )
        (rows, columns), items = np.nonzero(is_link), np.append(
            block.items, other.items
        )
        roots = items[
            find_local_components(len(items), rows, columns + len(block.items))
        ]
        return {"item": items[roots != items], "other": roots[roots != items]}

    pairs, blocks = _split_by_listener_load(links, min_shared, heavy_threshold)
    pairs = pairs.filter(f"shared * {one_in + 1} >= audience + other_audience").select(
        *_ITEM_KEY, "other"
    )
    if blocks is None:
        return pairs
    can_link = f"least(most_busy, other_most_busy) * {one_in + 1} >= least_audience + other_least_audience"
    forests = _compare_block_pairs(
        _candidate_block_pairs(blocks, f"block <= other_block AND {can_link}"),
        build_spanning_forest,
        ("item", "other"),
    )
    return pairs.unionByName(forests.drop("block"))


def _split_by_listener_load(
    links: DataFrame, min_shared: int, heavy_threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return pairs sharing a light listener, with their total overlap, and item blocks (None if no listener is heavy)."""
    links = materialize(_with_degree_counts(links, min_shared), "links")
    pairs = _pairs_from_baskets(links.filter(F.col("load") <= heavy_threshold))
    heavy_links = links.filter(F.col("load") > heavy_threshold)
    if heavy_links.isEmpty():
        return pairs.filter(F.col("shared") >= min_shared), None
    bitmaps = materialize(_build_listener_bitmaps(heavy_links), "bitmaps")
    for side in ("item", "other"):
        side_bitmaps = bitmaps.selectExpr(
            "group_id", f"item AS {side}", f"bitmap AS {side}_bitmap"
        )
        pairs = join_lookup(pairs, side_bitmaps, ["group_id", side], "left")
    popcounts_sql = "zip_with(item_bitmap, other_bitmap, (mine, theirs) -> nvl(bit_count(mine & theirs), 0))"
    pairs = pairs.selectExpr(
        *_PAIR_COLUMNS,
        f"shared + nvl(reduce({popcounts_sql}, 0, (total, n) -> total + n), 0) AS shared",
    )
    blocks = materialize(
        _build_item_blocks(bitmaps.filter(F.col("busy") >= min_shared)), "blocks"
    )
    return pairs.filter(F.col("shared") >= min_shared), blocks


def _with_degree_counts(links: DataFrame, min_shared: int) -> DataFrame:
    """Keep items with at least `min_shared` listeners, adding item degree (`audience`) and listener degree (`load`)."""
    audiences = links.groupBy(*_ITEM_KEY).agg(F.count("*").alias("audience"))
    links = join_lookup(
        links, audiences.filter(F.col("audience") >= min_shared), _ITEM_KEY
    )
    return join_lookup(
        links,
        links.groupBy(*LISTENER_KEY).agg(F.count("*").alias("load")),
        LISTENER_KEY,
    )


def _pairs_from_baskets(links: DataFrame) -> DataFrame:
    baskets = (
        _repartition_for_fanout(links, *LISTENER_KEY)
        .groupBy(*LISTENER_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("item", "audience"))).alias("basket"))
    )
    return (
        baskets.selectExpr("group_id", "basket", "posexplode(basket) AS (place, one)")
        .selectExpr(
            "group_id",
            "one.*",
            "inline(slice(basket, place + 2, size(basket))) AS (other, other_audience)",
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared"))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions."""
    both_directions = F.expr(
        "inline(array(struct(item, audience, other, other_audience),"
        " struct(other AS item, other_audience AS audience, item AS other, audience AS other_audience)))"
    )
    return pairs.select("group_id", both_directions, "shared")


def _build_listener_bitmaps(heavy_links: DataFrame) -> DataFrame:
    """Return each item's heavy-listener count (`busy`) and bitmap, omitting trailing zero words."""
    listener_indices = with_group_rank(
        heavy_links.select(*LISTENER_KEY).distinct(),
        ["group_id"],
        [F.asc("user_id")],
        "number",
    )
    words = (
        join_lookup(heavy_links, listener_indices, LISTENER_KEY)
        .groupBy(*_ITEM_KEY, "audience", F.expr("int(number DIV 64) AS place"))
        .agg(
            F.expr("bit_or(shiftleft(1L, int(number % 64))) AS bits"),
            F.count("*").alias("busy"),
        )
    )
    sparse_bitmaps = words.groupBy(*_ITEM_KEY, "audience").agg(
        F.sum("busy").alias("busy"),
        F.sort_array(F.collect_list(F.struct("place", "bits"))).alias("words"),
    )
    padding_sql = "array_repeat(0L, word.place - nvl(get(words, at - 1).place + 1, 0))"
    bitmap_sql = f"flatten(transform(words, (word, at) -> array_append({padding_sql}, word.bits))) AS bitmap"
    return sparse_bitmaps.selectExpr(*_ITEM_KEY, "audience", "busy", bitmap_sql)


def _build_item_blocks(bitmaps: DataFrame) -> DataFrame:
    """Group items of similar audience size into fixed-size blocks, with min/max statistics to bound similarities."""
    ranked = with_group_rank(
        bitmaps, ["group_id"], [F.asc("audience"), F.asc("item")], "place"
    )
    return ranked.groupBy(
        "group_id", F.expr(f"(place - 1) DIV {BLOCK_ITEMS} AS block")
    ).agg(
        F.sort_array(F.collect_list(F.struct("item", "audience", "bitmap"))).alias(
            "members"
        ),
        F.count("*").alias("size"),
        F.min("audience").alias("least_audience"),
        F.max("busy").alias("most_busy"),
    )


def _candidate_block_pairs(
    blocks: DataFrame, condition: str, left_stats: DataFrame | None = None
) -> DataFrame:
    """Return each group's block pairs that satisfy `condition` on their bounds and on optional `left_stats`.

    Pairs are partitioned by left block, so each task can reduce its results before they are shuffled.
    """
    bounds = blocks.drop("members")
    right_bounds = bounds.selectExpr(
        "group_id", *[f"{name} AS other_{name}" for name in bounds.columns[1:]]
    )
    left_bounds = (
        bounds
        if left_stats is None
        else bounds.join(left_stats, list(_BLOCK_KEY), "left")
    )
    last_blocks = bounds.groupBy("group_id").agg(F.max("block").alias("last_block"))
    block_pairs = join_lookup(left_bounds, last_blocks, ["group_id"])
    block_pairs = _repartition_for_fanout(block_pairs, *_BLOCK_KEY).withColumn(
        "other_block", F.expr("explode(sequence(0L, last_block))")
    )
    candidates = (
        join_lookup(block_pairs, right_bounds, ["group_id", "other_block"])
        .filter(condition)
        .select(*_BLOCK_KEY, "other_block")
    )
    members = blocks.select(*_BLOCK_KEY, "members")
    with_right_members = join_lookup(
        candidates,
        members.toDF("group_id", "other_block", "other_members"),
        ["group_id", "other_block"],
    )
    return _repartition_for_fanout(with_right_members, *_BLOCK_KEY).join(
        members, list(_BLOCK_KEY)
    )


def _compare_block_pairs(
    pairs: DataFrame,
    compare: Callable[[_ItemBlock, _ItemBlock], Columns],
    columns: tuple[str, ...],
) -> DataFrame:
    """Apply `compare` to each block pair, prefixing its output columns with the left block's key."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for *key, members, other_members in zip(*batch.columns):
                matches = compare(_ItemBlock.of(members), _ItemBlock.of(other_members))
                yield {
                    name: pa.repeat(value, len(matches["item"]))
                    for name, value in zip(_BLOCK_KEY, key)
                } | matches

    schema = ", ".join(f"{name} long" for name in (*_BLOCK_KEY, *columns))
    return map_batches(
        pairs.select(*_BLOCK_KEY, "members", "other_members"), compare_batches, schema
    )


def _repartition_for_fanout(df: DataFrame, *key: str) -> DataFrame:
    """Repartition explicitly before a fan-out, since AQE would size tasks by their input rather than their output."""
    return df.repartition(shuffle_partitions(df.sparkSession), *key)
