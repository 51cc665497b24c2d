"""Cluster near-duplicate documents using a multi-index Hamming join of b-bit MinHash signatures.

1. Each document is represented by its set of word shingles, with A-Z lowercased. Identical sets
   are deduplicated into one *node*.
2. A node's signature keeps an 8-bit symbol from each MinHash value (Li and König, "b-bit minwise
   hashing", 2010). The fraction of differing symbols tracks the Jaccard distance between two sets.
3. The signature is split into chunks. If the Hamming distance between two signatures is less than
   twice the number of chunks, some chunk differs in at most one symbol (Norouzi, Punjani and Fleet,
   "Fast search in Hamming space with multi-index hashing", 2012). Each chunk therefore gets one key
   per masked symbol, so all pairs within this radius are guaranteed to share a key.
4. Nodes within the radius are connected into *candidate clusters*. Only the candidates' texts are
   reread, and links are verified against the full shingle sets.

Boilerplate shared by many dissimilar documents can give them all the same key. Such an oversized
bucket is not compared pairwise. Its nodes are regrouped by their rarest shingles (prefix
filtering), which also preserves every link (Bayardo, Ma and Srikant, "Scaling up all pairs
similarity search", 2007). The same technique splits large candidate clusters whose texts fall just
below the threshold, such as pages generated from one template.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from staylens.llm import binomial
from staylens.llm.arrays import (
    sizes_to_offsets,
    flag_run_starts,
    to_list_array,
    mix64,
    concat_ranges,
    segment_sums,
    to_struct_array,
)
from staylens.llm.columns import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    map_text_chunks,
    select_keyed_texts,
    unique_column_name,
    with_struct_fields,
)
from staylens.llm.group_links import spanning_links
from staylens.llm.words import Words
from staylens.operators.components import connected_components
from staylens.operators.joins import join_lookup, keep_matching, bloom_prefilter
from staylens.operators.ordering import top_k
from staylens.sources.scratch import materialise

# Approximate number of nodes a task compares at a time. Large shingle sets count as several nodes.
BLOCK_NODES = 1_024
_SHINGLES_PER_BLOCK_NODE = 1_024

# A chunk's symbols and a symbol index must fit in 64 bits together.
_MAX_CHUNK_SYMBOLS = 6
_MAX_SYMBOLS = 256

_SKETCH_SCHEMA = "struct<n_shingles bigint, digest binary, signature array<bigint>>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and signature layout for near-duplicate detection."""

    percent: int
    shingle_words: int
    chunks: int
    chunk_symbols: int

    @classmethod
    def at_least(
        cls, percent: int = 80, shingle_words: int = 5, miss: float = 1e-5
    ) -> Self:
        """Build a config that links sets with a Jaccard similarity of at least `percent`.

        A pair exactly at the threshold falls outside the radius with probability at most `miss`;
        more similar pairs are missed far less often. Picks the longest chunks that meet this bound,
        then the fewest.
        """
        mismatch_prob = (1 - percent / 100) * (1 - 2**-8)
        for symbols in range(_MAX_CHUNK_SYMBOLS, 2, -1):
            for chunks in range(1, _MAX_SYMBOLS // symbols + 1):
                if (
                    1
                    - binomial.binomial_cdf(
                        2 * chunks - 1, chunks * symbols, mismatch_prob
                    )
                    <= miss
                ):
                    return cls(percent, shingle_words, chunks, symbols)
        raise ValueError(f"no signature tells a similarity of {percent}% from chance")

    @property
    def radius(self) -> int:
        """Maximum Hamming distance, in symbols, at which two signatures always share a key."""
        return 2 * self.chunks - 1

    def shingle_sets(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the sorted, distinct shingle hashes of each text."""
        hashes, offsets = Words.of(pc.ascii_lower(texts)).shingles(self.shingle_words)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        keep_mask = np.append(flag_run_starts(hashes), False)
        keep_mask[offsets] = True
        return to_list_array(
            hashes[keep_mask[:-1]].view(np.int64), sizes_to_offsets(keep_mask)[offsets]
        )

    def sketches(self, texts: pa.StringArray) -> pa.StructArray:
        """Compute each text's shingle set size, digest and signature (one integer per chunk)."""
        sets = self.shingle_sets(texts)
        hashes = sets.values.to_numpy()
        offsets = sets.offsets.to_numpy().astype(np.int64)
        hashes32 = hashes.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        multipliers = mix64(
            np.arange(self.chunks * self.chunk_symbols, dtype=np.uint64) + 1
        )
        min_hashes = np.zeros((len(texts), len(multipliers)), np.uint64)
        for i, multiplier in enumerate(multipliers.astype(np.uint32) | 1):
            min_hashes[non_empty, i] = np.minimum.reduceat(
                hashes32 * multiplier, offsets[non_empty]
            )
        symbols = np.zeros((len(texts), self.chunks, 8), np.uint8)
        symbols[..., : self.chunk_symbols] = (mix64(min_hashes) >> 56).reshape(
            len(texts), self.chunks, -1
        )
        return to_struct_array(
            n_shingles=np.diff(offsets),
            digest=pa.array(
                xxh3_128_digest(hashes[start:end]) for start, end in pairwise(offsets)
            ),
            signature=to_list_array(
                symbols.view("<i8").ravel(), self.chunks * np.arange(len(offsets))
            ),
        )

    def split(self, nodes: DataFrame) -> DataFrame:
        """Explode signatures into (`node`, `chunk`) rows.

        Each chunk packs its symbols in the low bits and the index of its first symbol above them.
        """
        size = self.chunk_symbols
        return nodes.select("node", F.posexplode("signature")).selectExpr(
            "node", f"({size}L * pos << {8 * size}) | col AS chunk"
        )

    def with_keys(self, chunks: DataFrame) -> DataFrame:
        """Emit a `key` per `chunk` symbol, with that symbol masked and its index in the high bits."""
        size = self.chunk_symbols
        keys = (
            (F.col("chunk") + (position << 8 * size)).bitwiseAND(~(255 << 8 * position))
            for position in range(size)
        )
        return chunks.withColumn("key", F.explode(F.array(*keys)))

    def compare_signatures(
        self, nodes: pa.RecordBatch
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate that checks whether signatures are within the Hamming radius."""
        symbols = (
            nodes["signature"]
            .flatten()
            .to_numpy()
            .view(np.uint8)
            .reshape(len(nodes), -1)
        )

        def is_within_radius(row: int, others: np.ndarray) -> np.ndarray:
            mismatches = (symbols[others] != symbols[row]).view(np.uint64)
            return np.bitwise_count(mismatches).sum(axis=1) <= self.radius

        return is_within_radius

    def compare_sets(
        self, nodes: pa.RecordBatch
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate that checks the Hamming radius, then the exact Jaccard similarity."""
        is_within_radius = self.compare_signatures(nodes)
        encoded = nodes["shingles"].flatten().dictionary_encode()
        shingles = encoded.indices.to_numpy()
        in_query = np.zeros(len(encoded.dictionary), bool)
        offsets = sizes_to_offsets(nodes["shingles"].value_lengths().to_numpy())
        sizes = np.diff(offsets)

        def is_near_duplicate(row: int, others: np.ndarray) -> np.ndarray:
            is_match = is_within_radius(row, others)
            candidates = others[is_match]
            query_shingles = shingles[offsets[row] : offsets[row + 1]]
            in_query[query_shingles] = True
            is_shared = in_query[
                shingles[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            in_query[query_shingles] = False
            overlap = segment_sums(is_shared, sizes_to_offsets(sizes[candidates]))
            is_match[is_match] = 100 * overlap >= self.percent * (
                sizes[row] + sizes[candidates] - overlap
            )
            return is_match

        return is_near_duplicate


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return one row per document, with only `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the document's connected component, and `kept` is true if
    it equals `doc_id`. A text shorter than the shingle size forms a single shingle. A text with no
    words is never linked. Null ids sort last, so they are chosen only if a cluster has no other id.
    """
    clustered = _cluster_documents(
        docs, similarity or SimilarityConfig.at_least(), block_nodes
    )
    component_id = F.coalesce("leader.doc_id", "doc_id")
    return clustered.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing one with the smallest id.

    Texts with no words are not clustered, but are still deduplicated by id and text.
    """
    clustered = _cluster_documents(
        docs, similarity or SimilarityConfig.at_least(), block_nodes
    )
    duplicates = clustered.where(
        "key_id != leader.key_id OR key_hash != leader.key_hash"
    )
    row_col = unique_column_name(docs, "row")
    keys = (key.alias(name) for name, key in document_key().items())
    unique_docs = top_k(
        docs.select(F.struct("*").alias(row_col), *keys),
        DOCUMENT_KEY_COLUMNS,
        ["key_id"],
        1,
    )
    return unique_docs.join(
        duplicates.select(*DOCUMENT_KEY_COLUMNS).distinct(),
        list(DOCUMENT_KEY_COLUMNS),
        "left_anti",
    ).select(f"{row_col}.*")


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return each row's sketch with `leader`, the id and key of its cluster's representative.

    `leader` is null for rows with no shingles.
    """
    texts = select_keyed_texts(docs)
    sketches = materialise(
        with_struct_fields(texts, map_text_chunks(similarity.sketches, _SKETCH_SCHEMA))
        .drop("text")
        .withColumn("node", F.monotonically_increasing_id())
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("nameless"), "doc_id", *DOCUMENT_KEY_COLUMNS
    )
    nodes = materialise(
        top_k(sketches.where("n_shingles > 0"), ["digest"], [sort_key], 1)
    )
    candidates = _find_candidate_clusters(texts, nodes, similarity, block_nodes)
    components = connected_components(
        _verify_candidate_links(texts, candidates, similarity, block_nodes)
    )
    assignments = materialise(
        nodes.join(components, "node", "left").select(
            "digest",
            F.coalesce("component", "node").alias("component"),
            sort_key.alias("leader"),
        )
    )
    leaders = assignments.groupBy("component").agg(F.min("leader").alias("leader"))
    leader_by_digest = join_lookup(assignments.drop("leader"), leaders, ["component"])
    return join_lookup(sketches, leader_by_digest, ["digest"], "left")


def _find_candidate_clusters(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return nodes within the radius of another node, with their candidate cluster as `group`."""
    signatures = nodes.select("node", "signature")
    buckets = _assign_lsh_buckets(nodes, similarity)
    load = F.lit(1).alias("load")

    def regroup(oversized_members: DataFrame) -> DataFrame:
        sets = _get_shingle_sets(
            materialise(nodes.join(oversized_members, "node")), texts, similarity
        )
        return _group_by_rare_shingles(sets, similarity.percent).select("*", load)

    links = spanning_links(
        buckets.select("*", load),
        signatures,
        similarity.compare_signatures,
        block_nodes,
        regroup,
    )
    return materialise(
        nodes.join(connected_components(links).toDF("node", "group"), "node")
    )


def _verify_candidate_links(
    texts: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_nodes: int,
) -> DataFrame:
    """Return spanning links within each candidate cluster, verified on the full shingle sets."""
    load = F.least(
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_BLOCK_NODE), F.lit(block_nodes)
    )
    members = candidates.select("group", "node", load.alias("load"))
    sets = _get_shingle_sets(candidates, texts, similarity)

    def regroup(oversized_members: DataFrame) -> DataFrame:
        # Merge overlapping groups, as full sets are too large to shuffle to one group per shingle.
        shingle_groups = _group_by_rare_shingles(
            sets.join(oversized_members, "node"), similarity.percent
        )
        min_nodes = shingle_groups.groupBy("group").agg(F.min("node").alias("other"))
        edges = (
            join_lookup(shingle_groups, min_nodes, ["group"])
            .select("node", "other")
            .where("node != other")
        )
        merged_groups = connected_components(edges.distinct()).toDF("node", "group")
        return materialise(merged_groups.join(members.drop("group"), "node"))

    return spanning_links(members, sets, similarity.compare_sets, block_nodes, regroup)


def _assign_lsh_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign nodes to buckets (`group`) so that any two nodes sharing a key share a bucket.

    Near-duplicates share most of their keys. To avoid redundant work, keys are generated only for
    distinct chunks, keys with identical members are deduplicated, and keys with the same most
    frequent chunk are merged into one bucket.
    """
    chunks = similarity.split(nodes)
    aggregations = F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias(
        "members"
    )
    distinct_chunks = materialise(chunks.groupBy("chunk").agg(*aggregations))
    # Exploded keys are many times larger than the stored chunks, so use more partitions than a scan.
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared_keys = materialise(
        similarity.with_keys(distinct_chunks.repartition(n_partitions, "chunk"))
        .groupBy("key")
        .agg(
            F.sum("size").alias("size"),
            F.bit_xor("members").alias("members"),
            F.max_by("chunk", "size").alias("group"),
        )
        .where(F.col("size") > 1)
        .groupBy("size", "members")
        .agg(F.min("key").alias("key"), F.min_by("group", "key").alias("group"))
    )
    keys = bloom_prefilter(similarity.with_keys(distinct_chunks), shared_keys, ["key"])
    chunk_buckets = join_lookup(keys, shared_keys, ["key"]).select("chunk", "group")
    return materialise(
        join_lookup(chunks, chunk_buckets.distinct(), ["chunk"]).select("node", "group")
    )


def _get_shingle_sets(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each node's `signature` and `shingles`, Bloom-filtering texts to reduce the shuffle."""
    node_texts = join_lookup(
        bloom_prefilter(texts, nodes, DOCUMENT_KEY_COLUMNS),
        nodes.select(*DOCUMENT_KEY_COLUMNS, "node", "signature"),
        DOCUMENT_KEY_COLUMNS,
    )
    shingles = map_text_chunks(similarity.shingle_sets, "array<bigint>").alias(
        "shingles"
    )
    return materialise(
        top_k(node_texts, ["node"], ["key_id"], 1).select("node", "signature", shingles)
    )


def _group_by_rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Apply prefix filtering, assigning each `node` a `group` for each of its rarest shingles.

    The prefix is one shingle longer than the number a matching set could be missing. The smaller
    set of a pair needs a prefix only about half as long, so a group is kept only if its shingle is
    in that shorter prefix for at least one member.
    """
    shingles = sets.selectExpr(
        "node", "size(shingles) AS size", "explode(shingles) AS group"
    )
    with_counts = join_lookup(shingles, shingles.groupBy("group").count(), ["group"])
    rarity_rank = (
        F.row_number().over(Window.partitionBy("node").orderBy("count", "group")) - 1
    )
    in_short_prefix = (
        f"{100 + percent}L * (size - rarer) >= {2 * percent}L * size AS early"
    )
    prefixes = materialise(
        with_counts.withColumn("rarer", rarity_rank)
        .where(f"count > 1 AND 100L * (size - rarer) >= {percent}L * size")
        .selectExpr("node", "group", in_short_prefix)
    )
    required_groups = prefixes.where("early").select("group").distinct()
    return materialise(
        keep_matching(prefixes, required_groups, ["group"]).drop("early")
    )
