"""Near-duplicate document detection using bottom-k MinHash sketches with a single hash function.

1. Sketch each document as its k smallest shingle hashes. Documents with identical shingle sets share one node.
2. Generate candidate pairs from an inverted index of sketch values. Similar sketches share many values, so each node
   is indexed only by its rarest ones (prefix filtering), which keeps boilerplate out of the posting lists.
3. Estimate each pair's similarity from its union sketch, and prune pairs that are clearly below the threshold.
4. Verify the remaining pairs on their full shingle sets, and compute connected components over the resulting edges.

Nodes in a long posting list are paired only with its hub, the node with the highest ``typicality``. If the list still
spans multiple components, it is resolved exactly on the full shingle sets (:func:`_resolve_long_lists`), so posting
lists are never truncated.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate, count
from math import comb, inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trastienda.llm.corpus import (
    KEY,
    NULL_ID,
    unique_column_name,
    job,
    select_keyed_texts,
    hint_shuffle_join,
    join_findings,
    with_document_key,
)
from trastienda.llm.shingles import (
    PARITY_WORDS,
    build_shingle_sets,
    verify_similar_pairs,
    sketch_texts,
)
from trastienda.operators.components import connected_components
from trastienda.operators.joins import skew_join
from trastienda.runtime import IntermediateTables, materialize

# Probability that the sketches miss a pair exactly at the threshold. The rate is lower for more similar pairs.
FALSE_NEGATIVE_RATE = 1e-9

_MAX_SHORT_LIST_SIZE = 8
_MEMBERS_PER_BLOCK = 512
_PROBES_PER_LIST = 8
_AFFORDABLE_COMPARISONS_PER_ENTRY = 256


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    sketch_size: int = 64,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the lowest id in the document's connected component) and ``kept``.

    Two documents are connected if the Jaccard similarity of their shingle sets is at least ``threshold``. ``kept`` is
    true for every row with its group's lowest id, even if their texts differ. A document with null text or no words
    forms a singleton group. If all ids in a group are null, ``component_id`` is null and all of its rows are kept.
    """

    def build_result(assignment: Column) -> Column:
        return F.struct(
            assignment["size"].alias("n_shingles"),
            F.nullif(assignment["first_doc"], F.lit(NULL_ID)).alias("component_id"),
            (assignment["doc"] == assignment["first_doc"]).alias("kept"),
        )

    return join_findings(
        docs, _assign_groups(docs, threshold, shingle_words, sketch_size), build_result
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    sketch_size: int = 64,
) -> DataFrame:
    """Return one unmodified row for each group found by :func:`group_near_duplicates`.

    If multiple rows share the lowest id, whether or not they are identical, one is chosen deterministically.
    """
    representatives = (
        _assign_groups(docs, threshold, shingle_words, sketch_size)
        .filter("is_first")
        .select(*KEY)
    )
    keyed_docs, key = with_document_key(docs)
    tie_breaker = F.struct("*").dropFields("text").cast("string")
    rank_col = unique_column_name(keyed_docs, "copy")
    deduplicated = (
        keyed_docs.withColumn(rank_col, tie_breaker)
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*key).orderBy(rank_col))
        )
        .filter(F.col(rank_col) == 1)
    )
    return deduplicated.join(
        hint_shuffle_join(representatives.toDF(*key)), key, "left_semi"
    ).drop(rank_col, *key)


def min_sketch_matches(threshold: Fraction, sketch_size: int) -> int:
    """Return the minimum number of union sketch values that a candidate pair must share.

    A pair at the threshold shares fewer with probability at most ``FALSE_NEGATIVE_RATE``. Values are sampled without
    replacement, so the binomial tail used here is an upper bound.
    """
    k = sketch_size
    cdf = accumulate(
        comb(k, n) * threshold**n * (1 - threshold) ** (k - n) for n in range(k + 1)
    )
    return sum(probability <= FALSE_NEGATIVE_RATE for probability in cdf)


class _SimilarityGraph:
    """Tracks the connected component ``labels`` of the edges verified so far."""

    def __init__(
        self,
        texts: DataFrame,
        width: int,
        threshold: Fraction,
        tables: IntermediateTables,
    ) -> None:
        self.texts = texts
        self.width = width
        self.threshold = threshold
        self._steps = tables
        self.labels = texts.selectExpr("node", "node AS label").limit(0)

    def verify(self, pairs: DataFrame) -> None:
        edges, n_edges = self._steps.save_counted(
            verify_similar_pairs(pairs, self.texts, self.width, self.threshold)
        )
        if n_edges:
            self.labels = connected_components(edges.union(self.labels))


def _assign_groups(
    docs: DataFrame, min_similarity: float, width: int, sketch_size: int
) -> DataFrame:
    """Return the group assignment ``(doc, variant, size, first_doc, is_first)`` for every document."""
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    if (
        not 0 < threshold <= 1
        or width < 1
        or not (min_matches := min_sketch_matches(threshold, sketch_size))
    ):
        raise ValueError(
            "Use a threshold in (0, 1], shingles of one word or more, and a sketch large enough for them."
        )
    texts = select_keyed_texts(docs)
    with job(docs) as tables:
        sketches = tables.save(sketch_texts(texts, width, sketch_size))
        nodes = tables.save(
            sketches.filter("size > 0")
            .groupBy("digest")
            .agg(F.min(F.struct(*KEY, "size", "values")).alias("first"))
            .select("digest", "first.*", F.monotonically_increasing_id().alias("node"))
        )
        index = tables.save(
            _build_inverted_index(
                nodes,
                F.least(F.lit(min_matches), _ceil_fraction(F.col("size"), threshold)),
            )
        )
        hubs = index.groupBy("value").agg(
            F.count("*").alias("length"), F.max_by("node", "typicality").alias("hub")
        )
        postings = tables.save(skew_join(index, hubs, "value", "inner"))

        indexed = nodes.join(postings.select("node").distinct(), "node").select(
            *KEY, "node"
        )
        indexed_texts = tables.save(
            texts.join(hint_shuffle_join(indexed), KEY)
            .dropDuplicates(KEY)
            .select("node", "text")
        )
        graph = _SimilarityGraph(indexed_texts, width, threshold, tables)
        graph.verify(
            _filter_by_estimated_similarity(
                _candidate_pairs(postings), nodes, threshold, sketch_size, min_matches
            )
        )
        _resolve_long_lists(
            postings.filter(f"length > {_MAX_SHORT_LIST_SIZE}").drop("length"),
            graph,
            tables,
        )
        return materialize(_with_group_representative(sketches, nodes, graph.labels))


def _ceil_fraction(size: Column, ratio: Fraction) -> Column:
    """Compute ``ceil(ratio * size)`` using integer arithmetic."""
    return F.call_function(
        "div",
        size * ratio.numerator + (ratio.denominator - 1),
        F.lit(ratio.denominator),
    )


def _build_inverted_index(sets: DataFrame, min_overlap: Column) -> DataFrame:
    """Build a prefix-filtered inverted index of ``(value, node, size, remaining, typicality)`` postings.

    With values ordered from rarest to most frequent, two sets that share ``min_overlap`` values both appear in the
    posting list of their first common value, since at least ``min_overlap`` values are ``remaining`` from that value
    onwards. Values that occur in only one set are omitted.
    """
    postings = sets.select(
        "node",
        "size",
        F.size("values").alias("n_values"),
        F.explode("values").alias("value"),
    )
    shared_values = postings.groupBy("value").count().filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "value")
    unbounded_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        skew_join(postings, shared_values, "value", "inner")
        .select(
            "value",
            "node",
            "size",
            F.row_number().over(frequency_window).alias("remaining"),
            (F.sum(F.log("count")).over(unbounded_window) / F.col("n_values")).alias(
                "typicality"
            ),
        )
        .filter(F.col("remaining") >= min_overlap)
    )


def _candidate_pairs(postings: DataFrame) -> DataFrame:
    """Return ``(node, partner)`` candidates: all pairs in short posting lists, and node-hub pairs in long ones."""
    partners = postings.filter(
        f"length <= {_MAX_SHORT_LIST_SIZE} OR node = hub"
    ).selectExpr("value", "node AS partner")
    pairs = postings.join(partners, "value").filter(
        f"node > partner OR node < partner AND length > {_MAX_SHORT_LIST_SIZE}"
    )
    return pairs.select("node", "partner").distinct()


def _filter_by_estimated_similarity(
    pairs: DataFrame, nodes: DataFrame, threshold: Fraction, k: int, min_matches: int
) -> DataFrame:
    """Keep the pairs whose set sizes and union sketch are consistent with a similarity of at least ``threshold``."""
    union_sketch = F.slice(F.sort_array(F.array_union("values", "other_values")), 1, k)
    n_matches = F.size(
        F.array_intersect(union_sketch, F.array_intersect("values", "other_values"))
    )
    min_overlap = _ceil_fraction(F.greatest("size", "other_size"), threshold)
    return (
        pairs.join(nodes.select("node", "size", "values"), "node")
        .join(
            nodes.selectExpr(
                "node AS partner", "size AS other_size", "values AS other_values"
            ),
            "partner",
        )
        .filter(F.least("size", "other_size") >= min_overlap)
        .filter(n_matches >= F.least(F.lit(min_matches), min_overlap))
        .select("node", "partner")
    )


def _resolve_long_lists(
    long_lists: DataFrame, graph: _SimilarityGraph, tables: IntermediateTables
) -> None:
    """Find the remaining cross-component edges in long posting lists and add them to ``graph``.

    Nodes are reindexed by the rarest values of their full shingle sets, which prunes those with too much unique text.
    In each new list, only nodes outside the main component need to be compared with the rest. While that is too
    expensive, a sample of nodes is probed first to merge components; the final pass compares all remaining outer nodes.
    """
    unresolved_nodes = (
        _multi_component_lists(long_lists, graph.labels).select("node").distinct()
    )
    sets, n_sets = tables.save_counted(
        build_shingle_sets(graph.texts.join(unresolved_nodes, "node"), graph.width)
    )
    if not n_sets:
        return
    threshold = graph.threshold
    index = tables.save(
        _build_inverted_index(sets, _ceil_fraction(F.col("size"), threshold)).join(
            sets.select("node", "parity"), "node"
        )
    )
    can_match = F.col("remaining") >= _ceil_fraction(
        F.col("size") + F.col("smallest"), threshold / (1 + threshold)
    )

    prev_comparisons = inf
    for iteration in count():
        postings = tables.save(
            _multi_component_lists(index, graph.labels).filter(can_match)
        )
        n_postings, n_comparisons = postings.selectExpr(
            "count(*)", "sum(length) FILTER (WHERE label <> main)"
        ).first()
        if not n_comparisons:
            return
        outside_main = postings.filter("label <> main")
        if (
            n_comparisons <= _AFFORDABLE_COMPARISONS_PER_ENTRY * n_postings
            or n_comparisons > prev_comparisons / 2
        ):
            graph.verify(
                _cross_component_candidates(postings, outside_main, threshold)
                .select("node", "partner")
                .distinct()
            )
            return
        probes = postings.filter(
            f"pmod(xxhash64(node, {iteration}), length) < {_PROBES_PER_LIST}"
        )
        closest_partner = F.min_by("partner", "least_difference").alias("partner")
        graph.verify(
            _cross_component_candidates(postings, probes, threshold)
            .groupBy("node")
            .agg(closest_partner)
        )
        tables.release(postings)
        prev_comparisons = n_comparisons


def _multi_component_lists(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the postings of multi-component lists, with each node's ``label`` and its list's ``main`` label."""
    labelled = postings.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )
    list_stats = labelled.groupBy("value").agg(
        F.count("*").alias("length"),
        F.min("size").alias("smallest"),
        F.max(F.struct("typicality", "label"))["label"].alias("main"),
        (F.min("label") < F.max("label")).alias("is_mixed"),
    )
    return skew_join(
        labelled, list_stats.filter("is_mixed").drop("is_mixed"), "value", "inner"
    )


def _cross_component_candidates(
    postings: DataFrame, partners: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair nodes with same-list ``partners`` from other components, pruned by overlap and parity bounds."""
    n_blocks = F.ceil(F.col("length") / _MEMBERS_PER_BLOCK)
    salted_postings = postings.withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
    replicated_partners = partners.select(
        "value",
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block"),
        *(
            F.col(name).alias(f"other_{name}")
            for name in ("node", "label", "size", "remaining", "parity")
        ),
    )
    size_sum = F.col("size") + F.col("other_size")
    min_overlap = _ceil_fraction(size_sum, threshold / (1 + threshold))
    hamming_dist = F.expr(
        " + ".join(
            f"bit_count(parity[{i}] ^ other_parity[{i}])" for i in range(PARITY_WORDS)
        )
    )
    return (
        replicated_partners.join(salted_postings, ["value", "block"])
        .filter(F.col("label") != F.col("other_label"))
        .filter(
            (F.least("remaining", "other_remaining") >= min_overlap)
            & (hamming_dist <= size_sum - 2 * min_overlap)
        )
        .select(
            "node",
            F.col("other_node").alias("partner"),
            hamming_dist.alias("least_difference"),
        )
    )


def _with_group_representative(
    sketches: DataFrame, nodes: DataFrame, labels: DataFrame
) -> DataFrame:
    doc_key = F.struct(*KEY)
    labelled = nodes.join(labels, "node", "left").select(
        "digest", *KEY, F.coalesce("label", "node").alias("label")
    )
    assignments = skew_join(
        labelled,
        labelled.groupBy("label").agg(F.min(doc_key).alias("first")),
        "label",
        "inner",
    )
    representative = F.coalesce("first", doc_key)
    return (
        sketches.select(*KEY, "size", "digest")
        .distinct()
        .join(assignments.select("digest", "first"), "digest", "left")
        .select(
            *KEY,
            "size",
            representative["doc"].alias("first_doc"),
            (representative == doc_key).alias("is_first"),
        )
    )
