"""Market basket analysis: frequent pairs, frequent itemsets, distinct neighbour counts and PageRank.

A basket of ``n`` items implies ``O(n^2)`` co-occurrence edges, and one basket may contain most of the catalogue. All
results are exact. Itemset mining and PageRank never enumerate a large basket's edges. Pair mining enumerates them only
among items that each occur in many large baskets. Neighbour counting does so once per combination of large baskets,
using bitmaps of 64 items per word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.joins import MAX_BROADCAST_KEYS, skew_join
from trastienda.operators.selection import union_batches, limit_per_key
from trastienda.runtime import (
    IntermediateTables,
    materialize,
    materialize_counted,
    shuffle_partitions,
)

BLOCK_SIZE = 256

_MIN_BASKETS_PER_TASK = 10_000


class Baskets:
    """Co-occurrence analysis over distinct ``(basket, item)`` rows of integer IDs.

    A basket with more than ``block_size`` items is *large*. Any number of large baskets is supported: they use
    separate code paths and are split into blocks wherever their items would be collected into a single row.
    """

    def __init__(self, rows: DataFrame, block_size: int = BLOCK_SIZE) -> None:
        self._items = materialize(rows)
        self._block_size = block_size
        self._sizes = materialize(
            self._items.groupBy("basket").agg(F.expr("count(*) AS size"))
        )
        self.count, self._n_large = self._sizes.selectExpr(
            "count(*)", f"count_if(size > {block_size})"
        ).first()
        self._in_small = self._items
        self._in_large = self._items.selectExpr("*", "0L AS size").limit(0)
        if self._n_large:
            large_baskets = self._sizes.filter(f"size > {block_size}")
            self._in_small = self._items.join(large_baskets, "basket", "left_anti")
            self._in_large = materialize(self._items.join(large_baskets, "basket"))

    def frequent_pairs(self, min_count: int) -> DataFrame:
        """Return pairs ``item_a < item_b`` in at least ``min_count`` baskets, with ``n_both``, ``n_a`` and ``n_b``.

        Infrequent items are pruned first, and candidate counts are partially aggregated before the shuffle.
        Candidate generation skips the ``min_count - 1`` largest of each item's large baskets, since a frequent pair
        must also co-occur elsewhere (the prefix filter of Chaudhuri, Ganti and Kaushik, "A primitive operator for
        similarity joins in data cleaning", ICDE 2006). A candidate's skipped baskets are looked up afterwards.
        """
        frequent = materialize(
            self._items.groupBy("item")
            .agg(F.expr("count(*) AS n"))
            .filter(f"n >= {min_count}")
        )
        frequent_rows = self._items.join(frequent, "item", "left_semi")
        if self._n_large and min_count > 1:
            large_rows = self._in_large.join(frequent, "item", "left_semi")
            skipped = materialize(
                limit_per_key(
                    large_rows, ["item"], [F.desc("size"), "basket"], min_count - 1
                )
            )
            candidates = self._count_pairs(
                frequent_rows.join(skipped, ["basket", "item"], "left_anti")
            )
            pairs = self._with_skipped(candidates, skipped, min_count)
        else:
            pairs = self._count_pairs(frequent_rows)
        return (
            pairs.filter(f"n_both >= {min_count}")
            .join(frequent.toDF("item_a", "n_a"), "item_a")
            .join(frequent.toDF("item_b", "n_b"), "item_b")
            .select("item_a", "item_b", "n_both", "n_a", "n_b")
        )

    def frequent_sets(self, min_count: int) -> DataFrame:
        """Return itemsets of two or more items, as sorted ``items`` arrays, with support ``n >= min_count``.

        Itemsets grow one item at a time from projected baskets (Pei et al., "PrefixSpan", ICDE 2001): each row holds
        a frequent prefix, the higher items that may still extend it, and the number of baskets with that projection.
        If ``min_count`` is a fraction ``s`` of the baskets, at most ``mean basket size / s`` items are frequent, which
        bounds every array's length regardless of the size of the dataset or of any one basket.
        """
        supports = self._items.groupBy("item").count().filter(f"count >= {min_count}")
        projected = (
            skew_join(self._items, supports, "item", "left_semi")
            .groupBy("basket")
            .agg(F.expr("sort_array(collect_list(item)) AS tail"))
            .selectExpr(
                "CAST(array() AS array<bigint>) AS prefix", "tail", "1 AS weight"
            )
        )
        levels, current = [], projected
        with IntermediateTables() as intermediates:
            while True:
                current, previous = (
                    intermediates.save(_extend_prefixes(projected)),
                    current,
                )
                intermediates.release(previous)
                extensions, n_extensions = materialize_counted(
                    current.selectExpr("prefix", "explode(tail) AS item", "weight")
                    .groupBy("prefix", "item")
                    .agg(F.expr("sum(weight) AS n"))
                    .filter(f"n >= {min_count}")
                )
                levels.append(
                    extensions.selectExpr("array_append(prefix, item) AS items", "n")
                )
                # Apriori property: a frequent itemset of size k has k frequent subsets of size k - 1.
                if n_extensions < len(levels) + 2:
                    return union_batches(levels)
                allowed = extensions.groupBy("prefix").agg(
                    F.expr("collect_list(item) AS allowed")
                )
                projected = skew_join(
                    current, allowed.filter("size(allowed) > 1"), "prefix", "inner"
                ).selectExpr(
                    "prefix",
                    "sort_array(array_intersect(tail, allowed)) AS tail",
                    "weight",
                )

    def neighbour_counts(self) -> DataFrame:
        """Return ``n_neighbours`` per ``item``: the number of distinct other items it shares a basket with.

        Items get dense indices, contiguous within a large basket. Baskets are then encoded as sparse bitmaps, which
        are unioned per item before counting set bits. The union of large baskets is computed only once for all items
        in the same combination of large baskets, identified by two 64-bit hashes.
        """
        signatures = self._in_large.groupBy("item").agg(
            F.expr("max(struct(size, basket)) AS largest"),
            F.expr(
                "struct(bit_xor(xxhash64(basket)), bit_xor(xxhash64(basket, 1))) AS combination"
            ),
        )
        items = self._items.select("item").distinct().join(signatures, "item", "left")
        items = materialize(
            items.orderBy("largest", "item").withColumn(
                "number", F.monotonically_increasing_id()
            )
        )
        bitmaps = materialize(
            self._items.join(items, "item")
            .groupBy("basket", F.expr("shiftright(number, 6) AS word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(number & 63))) AS bits"))
        )
        bitmap_union = F.expr("bit_or(bits) AS bits")
        small_basket_bits = (
            self._in_small.join(bitmaps, "basket")
            .groupBy("item", "word")
            .agg(bitmap_union)
        )
        partial_counts = small_basket_bits.selectExpr("item", "bit_count(bits) AS n")
        if self._n_large:
            combinations = items.filter("combination IS NOT NULL").select(
                "item", "combination"
            )
            members = (
                combinations.groupBy("combination")
                .agg(F.min("item").alias("item"))
                .join(self._in_large, "item")
            )
            shared_bits = materialize(
                members.join(bitmaps, "basket")
                .groupBy("combination", "word")
                .agg(bitmap_union)
            )
            shared_counts = shared_bits.groupBy("combination").agg(
                F.expr("sum(bit_count(bits)) AS n")
            )
            small_only_counts = (
                small_basket_bits.join(combinations, "item", "left")
                .join(
                    shared_bits.withColumnRenamed("bits", "shared_bits"),
                    ["combination", "word"],
                    "left",
                )
                .selectExpr("item", "bit_count(bits & ~coalesce(shared_bits, 0L)) AS n")
            )
            partial_counts = union_batches(
                [
                    small_only_counts,
                    skew_join(combinations, shared_counts, "combination"),
                ]
            )
        return partial_counts.groupBy("item").agg(F.expr("sum(n) - 1 AS n_neighbours"))

    def page_rank(self, iterations: int, damping: float) -> DataFrame:
        """Return the ``strength`` (weighted degree) and weighted PageRank ``score`` of each ``item`` with a neighbour.

        An edge's weight is the number of baskets containing both items. Scores propagate through baskets instead of
        explicit edges: an item contributes ``score / strength`` to each of its baskets and receives the other items'
        contributions. Each iteration therefore processes one row per basket member.
        """
        members = self._items.join(self._sizes.filter("size > 1"), "basket")
        nodes, n_nodes = materialize_counted(
            members.groupBy("item").agg(F.expr("sum(size - 1) AS strength"))
        )
        uniform_score = 1 / max(n_nodes, 1)
        small_baskets = members.filter(f"size <= {self._block_size}").drop("size")
        n_partitions = min(
            shuffle_partitions(small_baskets.sparkSession),
            1 + self.count // _MIN_BASKETS_PER_TASK,
        )
        small_baskets = small_baskets.repartition(
            n_partitions, "basket"
        ).sortWithinPartitions("basket")

        scores = nodes.withColumn("score", F.lit(uniform_score))
        basket_total = F.expr("sum(put_in) OVER (PARTITION BY basket)")
        new_score = F.expr(
            f"{(1 - damping) * uniform_score!r}D + {damping!r}D * sum(pooled - put_in) AS score"
        )
        small_baskets.persist()
        try:
            with IntermediateTables() as intermediates:
                for iteration in range(iterations):
                    # With large baskets each iteration reads the scores three times, so truncate lineage every time.
                    if iteration and (self._n_large or iteration % 5 == 0):
                        scores = intermediates.save(scores)
                    contribs = scores.selectExpr(
                        "item", "strength", "score / strength AS put_in"
                    )
                    contribs = (
                        F.broadcast(contribs)
                        if n_nodes <= MAX_BROADCAST_KEYS
                        else contribs
                    )
                    basket_contribs = small_baskets.join(contribs, "item").withColumn(
                        "pooled", basket_total
                    )
                    if self._n_large:
                        large_contribs = self._in_large.drop("size").join(
                            contribs, "item"
                        )
                        large_totals = large_contribs.groupBy("basket").agg(
                            F.expr("sum(put_in) AS pooled")
                        )
                        large_totals = (
                            F.broadcast(large_totals)
                            if self._n_large <= MAX_BROADCAST_KEYS
                            else large_totals
                        )
                        basket_contribs = basket_contribs.unionByName(
                            skew_join(large_contribs, large_totals, "basket")
                        )
                    scores = basket_contribs.groupBy("item", "strength").agg(new_score)
                return materialize(scores)
        finally:
            small_baskets.unpersist()

    def _count_pairs(self, items: DataFrame) -> DataFrame:
        return (
            self._tiles(items)
            .selectExpr("explode(lower_items) AS item_a", "higher_items")
            .selectExpr("item_a", "explode(higher_items) AS item_b")
            .filter("item_a < item_b")
            .groupBy("item_a", "item_b")
            .agg(F.expr("count(*) AS n_both"))
        )

    def _with_skipped(
        self, candidates: DataFrame, skipped: DataFrame, min_count: int
    ) -> DataFrame:
        """Add to ``n_both`` the co-occurrences in baskets that the prefix filter skipped for either item."""
        skipped_by_item = skipped.groupBy("item").agg(
            F.expr("collect_list(basket) AS baskets")
        )
        for side in "ab":
            candidates = skew_join(
                candidates,
                skipped_by_item.toDF(f"item_{side}", f"by_{side}"),
                f"item_{side}",
            )
            candidates = candidates.withColumn(
                f"by_{side}", F.coalesce(f"by_{side}", F.array())
            )
        lookup_keys_sql = """concat(
            transform(by_a, basket -> struct(basket AS basket, item_b AS item)),
            transform(array_except(by_b, by_a), basket -> struct(basket AS basket, item_a AS item)))"""
        return (
            # Upper bound: whichever item skipped the smallest of the uncounted shared baskets skipped all of them.
            candidates.filter(
                f"n_both + greatest(size(by_a), size(by_b)) >= {min_count}"
            )
            .selectExpr(
                "item_a", "item_b", "n_both", f"inline_outer({lookup_keys_sql})"
            )
            .join(self._in_large, ["basket", "item"], "left")
            .groupBy("item_a", "item_b")
            .agg(F.expr("max(n_both) + count(size) AS n_both"))
        )

    def _tiles(self, items: DataFrame) -> DataFrame:
        """Return pairs of item arrays of up to roughly ``block_size`` items, splitting large baskets across tasks."""
        block_counts = self._sizes.selectExpr(
            "basket", f"ceil(size / {self._block_size}) AS blocks"
        ).filter("blocks > 1")
        blocks = (
            items.join(block_counts, "basket", "left")
            .groupBy(
                "basket", "blocks", F.expr("pmod(xxhash64(item), blocks) AS block")
            )
            .agg(F.expr("sort_array(collect_list(item)) AS items"))
        )
        unsplit = blocks.filter("blocks IS NULL").selectExpr(
            "basket", "items AS lower_items", "items AS higher_items"
        )
        if not self._n_large:
            return unsplit
        replicated = blocks.selectExpr(
            "basket",
            "explode(sequence(0, blocks - 1)) AS block",
            "items AS lower_items",
        )
        tiles = replicated.join(
            blocks.selectExpr("basket", "block", "items AS higher_items"),
            ["basket", "block"],
        )
        return unsplit.union(
            tiles.select(unsplit.columns).repartition(
                shuffle_partitions(items.sparkSession)
            )
        )


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    """Extend each ``prefix`` with each item of its ``tail``, and sum the weights of identical projections."""
    return (
        projected.selectExpr("*", "posexplode(tail) AS (i, item)")
        .filter("i < size(tail) - 1")
        .selectExpr(
            "array_append(prefix, item) AS prefix",
            "slice(tail, i + 2, size(tail)) AS tail",
            "weight",
        )
        .groupBy("prefix", "tail")
        .agg(F.expr("sum(weight) AS weight"))
    )
