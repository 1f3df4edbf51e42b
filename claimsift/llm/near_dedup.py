"""Near-duplicate clustering with Order MinHash, verifying every edge by banded alignment.

Texts that share a sketch value form an LSH bucket. Comparing all pairs in a bucket would be
quadratic and is unnecessary, since far fewer edges are enough to connect a cluster:

1. Identical texts are one node. Each bucket's nodes are aligned with one pivot, the most central.
2. A bucket is resolved if its remaining nodes are then in one cluster. Nearly all buckets are.
3. Nodes in unresolved buckets, mostly dissimilar texts that share a passage, are regrouped by their
   rarest k-mers (prefix filtering). Texts that meet the threshold must share one of these, so no
   edge is lost.
4. In these groups, nodes outside the largest cluster serve as pivots until all groups are resolved.

Any two similar texts that share a bucket therefore end up in one cluster, whatever the bucket size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsift.cluster.sizing import broadcast_if_small
from claimsift.cluster.workspace import materialize
from claimsift.llm.alignment import within_edit_distance
from claimsift.llm.components import connected_components
from claimsift.llm.corpus import select_texts
from claimsift.llm.order_minhash import hash_kmers, label_occurrences, compute_sketches
from claimsift.llm.words import rebatch_by_size
from claimsift.operators.joins import lookup_join, salted_join
from claimsift.operators.ranking import get_top_k_rows

_SKETCH_SCHEMA = (
    "doc_id long, text_hash long, node binary, size int, sketch array<long>"
)
_SHORT_TEXT_KMERS = 32
# ``size`` is a group member's k-mer count, and ``reach`` is its maximum overlap with another member.
_MEMBER_COLUMNS = ("group", "node", "size", "reach")
_FIRST_PIVOTS, _MAX_PIVOTS = 32, 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Texts are compared as sequences of k-mers of ``kmer_words`` words, ignoring case and punctuation.
    Two texts are near duplicates if ``1 - edit_distance / max_length`` is at least ``threshold``.
    There are no false negatives when both texts have at most 32 k-mers. For longer pairs, the
    default sketch misses 0.1-0.2% at the threshold, and fewer above it.
    """

    threshold: float = 0.8
    kmer_words: int = 5
    n_values: int = 32
    kmers_per_value: int = 4
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {self.threshold}"
            )

    def min_shared(self, size: Column) -> Column:
        """Return how many k-mers must align exactly when the longer text has ``size`` k-mers."""
        return F.ceil(size * self.threshold - 1e-9)


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's sketch, with extra values for short texts, which match too rarely.

    The extra values are the text's ``max_edits + 1`` smallest k-mers. This guarantees that the
    smallest k-mer shared by two near duplicates appears in both sketches.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            kmers = hash_kmers(batch["text"], config.kmer_words)
            sketch_shape = config.n_values, config.kmers_per_value
            is_short = pc.less_equal(kmers.value_lengths(), _SHORT_TEXT_KMERS)
            yield (
                batch.select(["doc_id", "text_hash", "node"])
                .append_column("size", kmers.value_lengths())
                .append_column(
                    "sketch", compute_sketches(kmers, *sketch_shape, config.seed)
                )
                .append_column(
                    "few", pc.if_else(is_short, kmers, pa.scalar([], kmers.type))
                )
            )

    sketches = texts.mapInArrow(sketch_batches, f"{_SKETCH_SCHEMA}, few array<long>")
    max_edits = F.col("size") - config.min_shared(F.col("size")).cast("int")
    extended_sketch = F.array_union(
        "sketch", F.slice(F.sort_array("few"), 1, max_edits + 1)
    )
    return materialize(
        sketches.withColumn("sketch", extended_sketch).drop("few"), "sketches"
    )


def _get_candidate_kmers(
    texts: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``kmers`` of every node that belongs to a group. No other text is shuffled."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            kmers = hash_kmers(batch["text"], config.kmer_words)
            yield pa.record_batch({"node": batch["node"], "kmers": kmers})

    nodes = materialize(members.select("node").distinct(), "nodes")
    candidates = lookup_join(texts, nodes, ["node"], "inner", "doc_id").select(
        "node", "text"
    )
    sequences = candidates.distinct().mapInArrow(
        hash_batches, "node binary, kmers array<long>"
    )
    return materialize(sequences, "sequences")


def _membership_hash() -> Column:
    return F.bit_xor(F.xxhash64("node")).alias("roster")


def _deduplicate_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the members of ``groups``, keeping only the first group for each set of nodes."""
    dedup_cols = [name for name in groups.columns if name != "group"]
    unique_groups = (
        groups.groupBy(*dedup_cols).agg(F.min("group").alias("group")).drop("roster")
    )
    return lookup_join(
        members, materialize(unique_groups, "groups"), ["group"], "inner", spread="node"
    )


def _build_lsh_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with two or more nodes. Central nodes get the lowest ``turn``."""
    members = sketches.dropDuplicates(["node"]).select(
        F.explode("sketch").alias("group"), "node", "size", F.col("size").alias("reach")
    )
    groups = members.groupBy("group").agg(
        F.count("*").alias("crowd"), F.sum("size"), _membership_hash()
    )
    centrality = F.sum("crowd").over(Window.partitionBy("node"))
    candidates = _deduplicate_groups(members, groups.where("crowd > 1"))
    return materialize(
        candidates.select(*_MEMBER_COLUMNS, (-centrality).alias("turn")), "buckets"
    )


def _with_roots(df: DataFrame, clusters: DataFrame, spread: str) -> DataFrame:
    joined = lookup_join(df, clusters, ["node"], "left", spread)
    return joined.withColumn("root", F.coalesce("root", "node"))


def _filter_unresolved_groups(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the members of multi-cluster groups, with a null ``turn`` for the largest cluster."""
    members = _with_roots(members.select(*_MEMBER_COLUMNS), clusters, spread="group")
    groups = (
        members.groupBy("group", "root")
        .agg(F.count("*").alias("n_nodes"), _membership_hash())
        .groupBy("group")
        .agg(
            F.max(F.struct("n_nodes", "root"))["root"].alias("largest"),
            F.count("*").alias("n_classes"),
            F.bit_xor("roster").alias("roster"),
        )
    )
    pivot_order = F.when(F.col("root") != F.col("largest"), 0)
    unresolved = _deduplicate_groups(members, groups.where("n_classes > 1"))
    return materialize(
        unresolved.select(*_MEMBER_COLUMNS, pivot_order.alias("turn")), "unsettled"
    )


def _regroup_by_rare_kmers(
    members: DataFrame, sequences: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Regroup nodes by each k-mer that could be the rarest one shared with a near duplicate.

    With k-mers ordered from rarest to most frequent, a text must have enough left from that k-mer
    onwards to meet the threshold. A text with too many unshared k-mers is therefore in no group.
    """
    label_udf = F.arrow_udf(lambda kmers: label_occurrences(kmers), "array<long>")
    nodes = broadcast_if_small(members.select("node"))
    kmers = sequences.join(nodes, "node", "semi").select(
        "node",
        F.size("kmers").alias("size"),
        F.explode(label_udf("kmers")).alias("kmer"),
    )
    kmer_counts = materialize(kmers.groupBy("kmer").count().where("count > 1"), "kmers")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("group"))
    regrouped = (
        lookup_join(kmers, kmer_counts, ["kmer"], "inner", spread="node")
        .select(F.struct("count", "kmer").alias("group"), "node", "size")
        .withColumn("reach", F.row_number().over(frequency_window))
        .where(F.col("reach") >= config.min_shared(F.col("size")))
    )
    return materialize(regrouped, "regrouped")


def _verify_candidate_pairs(
    pairs: DataFrame, sequences: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the (``pivot``, ``node``) pairs that are near duplicates by edit distance."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(
                batch["pivot_kmers"], batch["kmers"], batch["max_edits"].to_pylist()
            )
            is_match = [
                within_edit_distance(a.values.to_numpy(), b.values.to_numpy(), n)
                for a, b, n in rows
            ]
            yield batch.select(["pivot", "node"]).filter(pa.array(is_match, pa.bool_()))

    max_length = F.greatest(F.size("pivot_kmers"), F.size("kmers"))
    pairs = materialize(pairs, "pairs")
    pairs = salted_join(
        pairs, sequences.toDF("pivot", "pivot_kmers"), ["pivot"], "inner", "node"
    )
    edges = (
        pairs.join(sequences, "node")
        .withColumn("max_edits", max_length - config.min_shared(max_length))
        .mapInArrow(verify_batches, "pivot binary, node binary")
    )
    return materialize(edges, "links")


def _generate_pivot_pairs(
    members: DataFrame, n_pivots: int, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Pair each group's next pivots with its other nodes. Return the pairs and remaining members."""
    pivot_candidates = members.where("turn is not null")
    pivots = get_top_k_rows(
        pivot_candidates, ["group"], ["turn", "node"], n_pivots
    ).select(*_MEMBER_COLUMNS)
    pivots = materialize(pivots, "pivots")
    renamed_pivots = pivots.toDF("group", "pivot", "pivot_size", "pivot_reach")
    min_overlap = config.min_shared(F.greatest("size", "pivot_size"))
    pairs = (
        salted_join(members, renamed_pivots, ["group"], "inner", spread="node")
        .where(
            (F.col("node") != F.col("pivot"))
            & (F.least("reach", "pivot_reach") >= min_overlap)
        )
        .select("pivot", "node")
        .distinct()
    )
    return pairs, members.join(broadcast_if_small(pivots), ["group", "node"], "anti")


def _build_clusters(
    texts: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    members = _build_lsh_buckets(sketches)
    sequences = _get_candidate_kmers(texts, members, config)
    pairs, members = _generate_pivot_pairs(members, 1, config)
    clusters = connected_components(_verify_candidate_pairs(pairs, sequences, config))
    members = _filter_unresolved_groups(members, clusters)
    if members.isEmpty():
        return clusters
    members = _regroup_by_rare_kmers(members, sequences, config)
    n_pivots = _FIRST_PIVOTS
    while not (members := _filter_unresolved_groups(members, clusters)).isEmpty():
        pairs, members = _generate_pivot_pairs(members, n_pivots, config)
        edges = _verify_candidate_pairs(pairs, sequences, config)
        if not edges.isEmpty():
            clusters = connected_components(clusters.union(edges))
        n_pivots = min(8 * n_pivots, _MAX_PIVOTS)
    return clusters


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents transitively and mark one per cluster to keep.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``class_id`` (the cluster's smallest
    id, which identifies the document kept), ``class_size`` and ``kept``.

    Null text is treated as empty. A text without words is clustered only with its exact duplicates,
    and long texts are aligned in full. Null ids sort last. Duplicate rows count as one document and
    get the same decision. Empty input yields no rows, and other columns are ignored.
    """
    node_id = F.substring(F.unhex(F.sha2("text", 256)), 1, 16)
    texts = select_texts(docs, id_col, text_col).withColumn("node", node_id)
    sketches = _compute_sketches(texts, config)
    doc_nodes = sketches.select("doc_id", "text_hash", "node")
    doc_nodes = _with_roots(
        doc_nodes, _build_clusters(texts, sketches, config), spread="doc_id"
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("is_unnamed"), "doc_id", "text_hash"
    )
    clusters = doc_nodes.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("class_size")
    )
    return salted_join(doc_nodes, clusters, ["root"], "inner", spread="doc_id").select(
        "doc_id",
        "text_hash",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        (sort_key == F.col("first")).alias("kept"),
    )
