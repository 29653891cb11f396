"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under several global orderings.

If two sets meet the similarity threshold, their prefixes share a shingle under *any* global ordering. Each
ordering is therefore a filter with no false negatives, and only pairs that pass every filter are verified:

1. Hash order. Counting shared prefix shingles prunes sets with too little overlap to match any other set.
2. Ascending frequency, using exact counts over the remaining sets. Sets that share a prefix shingle become
   candidates. Boilerplate sorts last, so it does not generate candidate pairs of unrelated documents.
3. Additional seeded hash orders, checked on each candidate pair before the full sets are shuffled.

Text is lowercased (ASCII only) and split on ASCII whitespace. A text shorter than the shingle length yields one
shingle. A text with no words yields the empty set and never matches. Shingles are compared by 64-bit hash, and
documents with identical sets form an equivalence class that is processed once.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.arrays import distinct, hash_ngrams, hash_words
from tripmart.llm.census import find_duplicate_keys
from tripmart.llm.components import connected_components
from tripmart.llm.documents import select_keyed_texts, pack_rows, unpack_rows
from tripmart.llm.tasks import Store, stored, value_udf, workspace
from tripmart.operators.joins import join_on_key
from tripmart.operators.sizing import broadcast_if_small

# Extending prefixes by k shingles beyond the minimum guarantees k more shared shingles for a matching pair.
_SHINGLES_PER_EXTRA = 20
_PIVOT_GROWTH = 30


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold, shingle length and number of hash orders used for prefix filtering."""

    threshold: float = 0.8
    shingle_words: int = 5
    hash_orders: int = 2

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or self.hash_orders < 1
        ):
            raise ValueError(f"not a usable similarity: {self}")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold still match."""
        return Fraction(round(self.threshold * 10**6), 10**6).as_integer_ratio()

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the text's distinct shingle hashes in sorted order."""
        words = hash_words(text.lower().split())
        return distinct(hash_ngrams(words, max(1, min(self.shingle_words, len(words)))))

    def least_overlap(self, size: str) -> Column:
        """Return the minimum overlap a set of this size needs to meet the threshold."""
        numerator, denominator = self.ratio
        return F.expr(f"({size} * {numerator} + {denominator - 1}) DIV {denominator}")

    def is_enough(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets meet the threshold, given their overlap and the sum of their sizes."""
        numerator, denominator = self.ratio
        return (
            overlap.cast("long") * (numerator + denominator) >= total_size * numerator
        )


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def find_similar_groups(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id, n_shingles, class_id, component_id`` for every input row.

    ``class_id`` is the lowest document id with the same shingle set, and ``component_id`` the lowest in the connected
    component. Texts that are null or have no words are singletons. Either id is null only if all ids in its group are.
    """
    id_columns = ("first.doc_id AS class_id", "leader.doc_id AS component_id")
    return _assign_groups(docs, config).selectExpr(
        "doc_id", "size AS n_shingles", *id_columns
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the lowest document key and preserving all columns."""
    representatives = (
        _assign_groups(docs, config).filter("doc = leader.doc").select("doc")
    )
    return unpack_rows(
        pack_rows(docs)
        .dropDuplicates(["doc"])
        .join(representatives, "doc", "left_semi")
    )


def similar_pairs(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return ``class_id, other_class_id, jaccard`` once for each pair of similar equivalence classes.

    A group of n distinct near-duplicates can yield O(n^2) pairs. Use :func:`find_similar_groups` if groups suffice.
    """
    with workspace(docs.sparkSession, "jaccard") as store:
        signatures = store(_compute_signatures(docs, config))
        sets = store(
            _build_candidate_sets(
                docs, store(_build_equivalence_classes(signatures, config)), config
            )
        )
        pairs = _join_pair_attributes(
            _find_all_links(sets, config, store), sets.select("node", "first")
        )
        id_columns = (
            "least(first_a, first_b).doc_id AS class_id",
            "greatest(first_a, first_b).doc_id AS other_class_id",
        )
        return stored(pairs.selectExpr(*id_columns, "jaccard"))


def count_links(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Count the other rows similar to each input row, returning ``doc_id, class_id, n_links``.

    Rows with identical sets, including duplicate rows, match each other. Texts that are null or have no words never
    match. Edges are counted between classes and weighted by class size, at the same cost as :func:`similar_pairs`.
    """
    with workspace(docs.sparkSession, "jaccard") as store:
        signatures = store(_compute_signatures(docs, config))
        classes = store(_build_equivalence_classes(signatures, config))
        sets = store(_build_candidate_sets(docs, classes, config))
        weights = sets.select("node", "digest").join(
            classes.select("digest", "copies"), "digest"
        )
        edges = _join_pair_attributes(_find_all_links(sets, config, store), weights)
        endpoints = edges.selectExpr(
            "stack(2, digest_a, copies_b, digest_b, copies_a) AS (digest, n)"
        )
        class_counts = classes.join(
            endpoints.groupBy("digest").agg(F.sum("n").alias("partners")),
            "digest",
            "left",
        )
        degrees = class_counts.selectExpr(
            "digest", "first", "copies - 1 + zeroifnull(partners) AS n_links"
        )
        columns = (
            "doc_id",
            "coalesce(first.doc_id, doc_id) AS class_id",
            "zeroifnull(n_links) AS n_links",
        )
        return stored(
            join_on_key(signatures, degrees, ["digest"], "left").selectExpr(*columns)
        )


def _assign_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc, doc_id, size`` with its class (``first``) and component (``leader``) representatives."""
    with workspace(docs.sparkSession, "jaccard") as store:
        signatures = store(_compute_signatures(docs, config))
        classes = store(_build_equivalence_classes(signatures, config))
        sets = store(_build_candidate_sets(docs, classes, config))
        members = _with_component_labels(
            sets.select("node", "digest", "first"),
            _find_components(sets, config, store),
        )
        representatives = members.groupBy("component").agg(
            F.min("first").alias("leader")
        )
        representative_lookup = join_on_key(
            members, representatives, ["component"], "inner"
        ).select("digest", "leader")
        groups = classes.join(representative_lookup, "digest", "left").select(
            "digest", "first", "leader"
        )
        first_doc = F.coalesce("first", F.struct("doc", "doc_id"))
        columns = (
            "doc",
            "doc_id",
            "size",
            first_doc.alias("first"),
            F.coalesce("leader", first_doc).alias("leader"),
        )
        return stored(
            join_on_key(signatures, groups, ["digest"], "left").select(*columns)
        )


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return a compact signature (``doc, doc_id, digest, size, prefix``) per row, for pruning without the full set."""
    numerator, denominator = config.ratio

    def compute_signature(text: bytes) -> tuple[bytes, int, bytes]:
        shingles = config.shingles(text)
        size = len(shingles)
        prefix_length = (
            size * (denominator - numerator) // denominator
            + 1
            + size // _SHINGLES_PER_EXTRA
        )
        return (
            xxhash.xxh3_128_digest(shingles.tobytes()),
            size,
            shingles[:prefix_length].tobytes(),
        )

    signature = value_udf(compute_signature, "digest binary, size long, prefix binary")(
        F.col("text").cast("binary")
    )
    return (
        select_keyed_texts(docs)
        .select("doc", "doc_id", signature.alias("profile"))
        .select("doc", "doc_id", "profile.*")
    )


def _build_equivalence_classes(
    signatures: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``digest, size, first, copies`` per distinct set, and whether it passes the hash filter (``linkable``)."""
    prefixes = signatures.select("digest", "prefix")
    shared_shingles = find_duplicate_keys(
        prefixes,
        lambda prefix: [np.frombuffer(prefix, np.int64)],
        ["shingle"],
        with_first=True,
    )
    shared_counts = shared_shingles.groupBy(F.col("owner").alias("digest")).agg(
        F.count("*").alias("shared")
    )
    classes = signatures.filter("size > 0").groupBy("digest")
    classes = classes.agg(
        F.min("size").alias("size"),
        F.min(F.struct("doc", "doc_id")).alias("first"),
        F.count("*").alias("copies"),
    )
    # Use the smallest possible matching set as the bound, since it has the fewest extra prefix shingles.
    min_extra_shingles = F.floor(config.least_overlap("size") / _SHINGLES_PER_EXTRA)
    is_candidate = F.zeroifnull("shared") > min_extra_shingles
    return classes.join(shared_counts, "digest", "left").select(
        *classes.columns, is_candidate.alias("linkable")
    )


def _build_candidate_sets(
    docs: DataFrame, classes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``node, digest, size, first, shingles, prefixes`` for the classes that may have a match."""
    candidates = classes.filter("linkable").withColumn("doc", F.col("first.doc"))
    texts = (
        select_keyed_texts(docs)
        .select("doc", "text")
        .join(candidates, "doc")
        .dropDuplicates(["doc"])
    )
    shingles = value_udf(config.shingles, "array<long>").asNondeterministic()(
        F.col("text").cast("binary")
    )
    prefix_length = (F.col("size") - config.least_overlap("size") + 1).cast("int")
    seeded_hashes = (
        F.expr(f"transform(shingles, s -> xxhash64(s, {seed}))")
        for seed in range(config.hash_orders)
    )
    prefixes = F.array(
        *(F.slice(F.sort_array(hashes), 1, prefix_length) for hashes in seeded_hashes)
    )
    sets = texts.select("digest", "size", "first", shingles.alias("shingles"))
    return sets.withColumns(
        {"node": F.monotonically_increasing_id(), "prefixes": prefixes}
    )


def _build_prefix_index(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build an inverted index (``shingle, node, size, rest``) of prefix shingles that occur in multiple sets.

    ``rest`` is the suffix length including this shingle. It bounds the overlap when this is the first shared shingle.
    """
    postings = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("holders"), F.desc("shingle")
    )
    ranked = join_on_key(postings, shared_shingles, ["shingle"], "inner").withColumn(
        "rest", F.row_number().over(frequency_window)
    )
    return ranked.filter(F.col("rest") >= config.least_overlap("size")).select(
        "shingle", "node", "size", "rest"
    )


def _find_all_links(
    sets: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Return ``a, b, jaccard`` for every pair of sets that meets the threshold."""
    entries = store(_build_prefix_index(sets, config))
    return _verified(
        _generate_candidate_pairs(
            entries, entries, F.expr("node < other_node"), config
        ),
        sets,
        config,
    )


def _find_components(
    sets: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Return ``node, component`` for sets with a match, skipping comparisons within a connected component.

    Each iteration compares a few pivots per shingle with that shingle's entries in other components, then removes
    them from the index. A shingle is resolved once all its entries are in one component. One pivot usually connects
    an entire near-duplicate group, and later iterations use progressively more pivots to resolve the remainder.
    """
    entries = store(_build_prefix_index(sets, config)).withColumn(
        "component", F.col("node")
    )
    components = entries.select("node", "component").limit(0)
    num_pivots = 1
    # Prefer the set with the fewest rarer shingles: it is most likely the original, which all its copies resemble.
    pivot_window = Window.partitionBy("shingle").orderBy(
        F.col("size") - F.col("rest"), "node"
    )
    while True:
        entries = store(_filter_unresolved_entries(entries, config))
        pivot_candidates = entries.filter("outside")
        if not pivot_candidates.count():
            return components
        pivots = store(
            pivot_candidates.withColumn(
                "turn", F.row_number().over(pivot_window)
            ).filter(f"turn <= {num_pivots}")
        )
        pairs = _generate_candidate_pairs(
            entries, pivots, F.expr("component != other_component"), config
        )
        components = connected_components(
            _verified(pairs, sets, config).select("a", "b").union(components), store
        )
        remaining = entries.join(pivots, ["shingle", "node"], "left_anti").drop(
            "component", "outside"
        )
        entries = store(_with_component_labels(remaining, components))
        num_pivots = num_pivots * _PIVOT_GROWTH


def _filter_unresolved_entries(
    entries: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep entries that could still merge components, flagging those ``outside`` their shingle's largest component."""
    component_stats = entries.groupBy("shingle", "component").agg(
        F.count("*").alias("holders"),
        F.expr("min(size - rest) AS rarer"),
        F.min("size").alias("smallest"),
    )
    largest = F.max(F.struct("holders", "rarer", "component"))["component"].alias(
        "largest"
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.count("*").alias("parts"), largest, F.min("smallest").alias("smallest")
    )
    unresolved = join_on_key(
        entries, shingle_stats.filter("parts > 1"), ["shingle"], "inner"
    )
    candidates = unresolved.filter(
        config.is_enough(F.col("rest"), F.col("size") + F.col("smallest"))
    )
    return candidates.select(
        *entries.columns, F.expr("component != largest AS outside")
    )


def _with_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    labelled = nodes.join(broadcast_if_small(components), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _generate_candidate_pairs(
    left: DataFrame, right: DataFrame, condition: Column, config: SimilarityConfig
) -> DataFrame:
    """Return pairs ``a, b`` that share a prefix shingle, satisfy ``condition`` and pass the positional filter."""
    right = right.select(
        "shingle",
        *(F.col(name).alias(f"other_{name}") for name in right.drop("shingle").columns),
    )
    positional_filter = config.is_enough(
        F.least("rest", "other_rest"), F.col("size") + F.col("other_size")
    )
    joined = join_on_key(
        left, right, ["shingle"], "inner", condition & positional_filter
    )
    return joined.selectExpr(
        "least(node, other_node) AS a", "greatest(node, other_node) AS b"
    ).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``a, b, jaccard`` for pairs that pass every hash-order prefix filter and the exact Jaccard check."""
    prefixes_overlap = F.forall(
        F.zip_with("prefixes_a", "prefixes_b", F.arrays_overlap),
        lambda overlaps: overlaps,
    )
    filtered = (
        _join_pair_attributes(pairs, sets.select("node", "prefixes"))
        .filter(prefixes_overlap)
        .select("a", "b")
    )
    overlap = F.size(F.array_intersect("shingles_a", "shingles_b"))
    total_size = F.col("size_a") + F.col("size_b")
    matches = _join_pair_attributes(
        filtered, sets.select("node", "size", "shingles")
    ).filter(config.is_enough(overlap, total_size))
    return matches.select("a", "b", (overlap / (total_size - overlap)).alias("jaccard"))


def _join_pair_attributes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join the columns of ``nodes`` to both sides of each pair as ``<column>_a`` and ``<column>_b``."""
    for side in ("a", "b"):
        renamed = nodes.toDF(
            *(side if name == "node" else f"{name}_{side}" for name in nodes.columns)
        )
        pairs = join_on_key(pairs, renamed, [side], "inner")
    return pairs
