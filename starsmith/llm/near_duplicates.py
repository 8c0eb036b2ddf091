"""Group near-duplicate documents by word shingle similarity, without enumerating all pairs.

1. Collapse documents with identical shingle sets into one node.
2. Assign nodes to buckets by their ``HammingIndex`` keys.
3. Compare each node with the pivot (smallest node) of its buckets, which connects most of each group.
4. In buckets that still span several components, compare the signatures of nodes outside the
   largest component with all nodes in the bucket. This skips only pairs that are already connected.

Candidate pairs from steps 3 and 4 are verified against their full shingle sets. All comparisons run
in bounded-size work units called cells, so a skewed bucket is spread across many tasks.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from starsmith.llm.batches import gram_hashes, groups, rows, sorted_unique, word_hashes
from starsmith.llm.corpus import (
    select_id_and_text,
    map_partitions_to_rows,
    deduplicate_by_id,
    stage,
)
from starsmith.llm.hamming_index import HammingIndex, SignatureHasher
from starsmith.operators.graph import connected_components
from starsmith.operators.lookup import lookup
from starsmith.operators.staging import materialize_result
from starsmith.session import get_shuffle_partitions

_MAX_MISS_PROBABILITY = 1e-4
_CANDIDATES_PER_CELL = 32
_SIGNATURE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "set": pa.binary(),
        "signature": pa.binary(),
    }
)
_CELL_SCHEMA = pa.schema(
    dict.fromkeys(("cell", "node", "component"), pa.int64())
    | {"partners": pa.list_(pa.int64())}
)
_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle Jaccard similarity is at least ``threshold``.

    ``block_nodes`` limits how many signatures a task compares at once; it doesn't affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    index: HammingIndex = HammingIndex()
    block_nodes: int = 256

    def __post_init__(self):
        if self.index.miss_probability(self.threshold) > _MAX_MISS_PROBABILITY:
            raise ValueError(
                "this threshold needs an index with shorter chunks or more of them"
            )

    def shingles(self, text: str) -> np.ndarray:
        """Return sorted, distinct shingle hashes: one for too-short text, none if it has no words."""
        words = word_hashes(text)
        return sorted_unique(
            gram_hashes(words, max(min(self.shingle_words, len(words)), 1))
        )


def near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the connected component, and that document is the one
    kept. Text that is null or has no words never matches. Rows are deduplicated by id, keeping the
    greatest text. Rows with a null id are dropped, and other columns are ignored.
    """
    return _compute_groups(deduplicate_by_id(select_id_and_text(documents)), config)


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, with all columns. Rows with a null id pass through."""
    deduplicated = deduplicate_by_id(documents)
    duplicate_ids = (
        _compute_groups(select_id_and_text(deduplicated), config)
        .filter(~col("kept"))
        .select("doc_id")
    )
    representatives = lookup(deduplicated, duplicate_ids, "doc_id", "left_anti")
    return representatives.union(documents.filter(isnull("doc_id")))


def _compute_groups(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def assign_components() -> DataFrame:
        signatures = stage(_compute_signatures(texts, config))
        non_empty_docs = signatures.filter("n_shingles > 0")
        empty_docs = signatures.filter("n_shingles = 0")
        nodes = stage(
            non_empty_docs.groupBy("set", "signature").agg(
                F.min("doc_id").alias("node"), count("*").alias("copies")
            )
        )
        duplicate_sets = stage(
            nodes.join(
                _get_component_representatives(_find_components(texts, nodes, config)),
                "node",
                "left",
            )
            .filter("copies > 1 OR first < node")
            .select("set", "copies", coalesce("first", "node").alias("first"))
        )
        labelled = lookup(
            non_empty_docs.drop("signature"), duplicate_sets, "set", frequency="copies"
        )
        labelled = labelled.unionByName(empty_docs, allowMissingColumns=True)
        component_id = coalesce("first", "doc_id")
        is_representative = (component_id == col("doc_id")).alias("kept")
        return labelled.select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            is_representative,
        )

    return materialize_result(texts.sparkSession, assign_components)


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    hasher = SignatureHasher(config.index)

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_id, text in rows(batches):
            shingles = config.shingles(text)
            yield doc_id, len(shingles), xxhash.xxh3_128_digest(shingles), hasher.sign(
                shingles
            )

    return map_partitions_to_rows(texts, hash_partition, _SIGNATURE_SCHEMA)


def _find_components(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one match."""
    keys = config.index.with_keys(nodes).select("key", "node")
    buckets = keys.groupBy("key").agg(
        count("*").alias("size"), F.min("node").alias("pivot")
    )
    buckets = stage(buckets.filter("size > 1"))
    members = stage(lookup(keys, buckets, "key", "inner", frequency="size"))
    candidate_nodes = members.select("node").distinct().hint("shuffle_hash")
    texts = stage(
        texts.withColumnRenamed("doc_id", "node").join(
            candidate_nodes, "node", "left_semi"
        )
    )

    def cluster_matches(cells: DataFrame) -> DataFrame:
        return connected_components(_verify_candidates(cells, texts, config))

    components = cluster_matches(_build_pivot_cells(members))
    labelled = members.select("key", "node").join(components, "node", "left")
    labelled = stage(labelled.withColumn("component", coalesce("component", "node")))
    component_merges = cluster_matches(_build_tile_cells(labelled, nodes, config))

    merged = lookup(
        components, component_merges.toDF("component", "merged"), "component"
    )
    merged = merged.select("node", coalesce("merged", "component").alias("component"))
    return stage(merged.union(component_merges).distinct())


def _get_component_representatives(components: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, returned as ``first``."""
    representatives = components.groupBy("component").agg(
        F.min("node").alias("first"), count("*").alias("size")
    )
    return lookup(
        components, stage(representatives), "component", frequency="size"
    ).select("node", "first")


def _build_pivot_cells(members: DataFrame) -> DataFrame:
    """Build cells that each pair a pivot with one block of the nodes sharing a bucket with it."""
    candidates = (
        members.filter("node != pivot")
        .groupBy("node", "pivot")
        .agg(F.max("size").alias("size"))
    )
    block = pmod(xxhash64("node"), ceil(col("size") / _CANDIDATES_PER_CELL))
    cell_rows = array(
        struct("node", array("pivot").alias("partners")),
        struct(
            col("pivot").alias("node"), array().cast("array<bigint>").alias("partners")
        ),
    )
    cells = candidates.select(
        xxhash64("pivot", block).alias("cell"), inline(cell_rows)
    ).distinct()
    return cells.withColumn("component", col("node"))


def _build_tile_cells(
    members: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build cells of each bucket's unconnected pairs whose signatures are within the Hamming radius."""
    mixed_buckets = (
        members.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(
            F.sum("count").alias("size"),
            F.max(struct("count", "component")).alias("main"),
        )
        .filter("size > main.count")
        .selectExpr(
            "key", "size", "size - main.count AS outsiders", "main.component AS main"
        )
    )
    candidates = lookup(members, stage(mixed_buckets), "key", "inner", frequency="size")
    candidates = candidates.join(nodes.select("node", "signature"), "node")

    # A tile pairs one block of probes (nodes outside the largest component) with one block of all nodes.
    def assign_tiles(
        is_probe: bool, side_size: Column, other_side_size: Column
    ) -> Column:
        block = pmod(xxhash64("node"), _blocks(side_size, config))
        return transform(
            sequence(lit(0), _blocks(other_side_size, config) - 1),
            lambda other_block: struct(
                xxhash64(
                    "key", *((block, other_block) if is_probe else (other_block, block))
                ).alias("cell"),
                lit(is_probe).alias("probes"),
            ),
        )

    num_nodes = col("size")
    num_probes = col("outsiders")
    outside_main = expr("component != main")
    target_tiles = assign_tiles(False, num_nodes, num_probes)
    probe_tiles = assign_tiles(True, num_probes, num_nodes)
    tile_rows = inline(
        when(outside_main, concat(target_tiles, probe_tiles)).otherwise(target_tiles)
    )
    tiled = candidates.select(
        tile_rows, "key", "node", "component", outside_main.alias("out"), "signature"
    )
    hasher = SignatureHasher(config.index)

    def find_candidate_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for cell, is_probe, key, node, component, is_outside, signature in groups(
            batches
        ):
            probes, targets = np.flatnonzero(is_probe), np.flatnonzero(
                np.logical_not(is_probe)
            )
            if not len(probes) or not len(targets):
                continue
            signatures_by_side = (
                [signature[row] for row in side] for side in (probes, targets)
            )
            close_pairs = hasher.close_pairs(*signatures_by_side, key[0])
            adjacency = defaultdict(list)
            for a, b in zip(
                probes[close_pairs[:, 0]].tolist(), targets[close_pairs[:, 1]].tolist()
            ):
                if component[a] != component[b] and (
                    node[a] < node[b] or not is_outside[b]
                ):
                    adjacency[node[a], component[a]].append(node[b])
                    adjacency.setdefault((node[b], component[b]), [])
            yield from (
                (cell[0], *member, neighbors) for member, neighbors in adjacency.items()
            )

    return map_partitions_to_rows(
        _repartition_by_cell(tiled), find_candidate_pairs, _CELL_SCHEMA
    )


def _verify_candidates(
    cells: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges between components: a spanning forest of each cell's verified candidate pairs."""
    numerator, denominator = Fraction(str(config.threshold)).as_integer_ratio()

    def meets_jaccard_threshold(a: np.ndarray, b: np.ndarray) -> bool:
        intersection_size = int(
            np.count_nonzero(b.take(b.searchsorted(a), mode="clip") == a)
        )
        return intersection_size * denominator >= numerator * (
            len(a) + len(b) - intersection_size
        )

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for _, nodes, components, neighbor_lists, cell_texts in groups(batches):
            shingle_sets = dict(zip(nodes, map(config.shingles, cell_texts)))
            component_ids = dict(zip(nodes, components))
            parents = {}
            for node, neighbors in zip(nodes, neighbor_lists):
                for neighbor in neighbors:
                    a = _find_root(parents, component_ids[node])
                    b = _find_root(parents, component_ids[neighbor])
                    if a != b and meets_jaccard_threshold(
                        shingle_sets[node], shingle_sets[neighbor]
                    ):
                        parents[max(a, b)] = min(a, b)
                        yield a, b

    cells_with_text = lookup(stage(cells), texts, "node", "inner").select(
        *_CELL_SCHEMA.names, "text"
    )
    return map_partitions_to_rows(
        _repartition_by_cell(cells_with_text), verify_partition, _EDGE_SCHEMA
    )


def _find_root(parents: dict[int, int], node: int) -> int:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _blocks(num_nodes: Column, config: SimilarityConfig) -> Column:
    return ceil(num_nodes / config.block_nodes)


def _repartition_by_cell(df: DataFrame) -> DataFrame:
    """Repartition and sort by cell. An explicit count stops AQE coalescing small, CPU-heavy partitions."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return df.repartition(num_partitions, "cell").sortWithinPartitions("cell")
