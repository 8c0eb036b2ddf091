"""Graph algorithms implemented as iterative joins and aggregations over an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from starsmith.operators.lookup import LookupTable, lookup
from starsmith.operators.staging import materialize

_LINKS_PER_SHARD = 100_000
_ITERATIONS_PER_JOB = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` of the undirected edges ``a``-``b``.

    Each iteration merges every node into the minimum of itself and its neighbours, alternating
    between ordering by value and by hash. Value ordering immediately contracts edges to each
    group's smallest member. Hash ordering removes a constant fraction of nodes in expectation for
    any topology, so even a long chain takes a logarithmic number of shrinking iterations
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). The label is an
    arbitrary member of the component. Nodes that have only self-loops are excluded.
    """
    mappings = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        mappings.append(_choose_leaders(edges, seed=len(mappings)))
        edges = _contract_edges(edges, mappings[-1])

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved_df = lookup(mapping, labels.toDF("component", "final"), "component")
        label = coalesce("final", "component")
        labels = materialize(resolved_df.select("node", label.alias("component")))
    return labels


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute ``link_count`` and PageRank ``score`` per ``node`` for undirected edges ``a``-``b``.

    Scores start uniform. In each iteration a node distributes a ``damping`` fraction of its score
    to its neighbours in proportion to edge ``weight``, and the rest uniformly to all nodes. The
    edges of a hub (high-degree node) are sharded, and its score is replicated to every shard.
    """
    directed_edges = _symmetrize_edges(materialize(edges))
    nodes = materialize(
        directed_edges.groupBy(col("a").alias("node"))
        .agg(count("*").alias("link_count"), F.sum("weight").alias("total_weight"))
        .withColumn("shards", ceil(col("link_count") / _LINKS_PER_SHARD))
    )
    node_count, hub_count = nodes.select(
        count("*"), count_if(col("shards") > 1)
    ).first()
    directed_edges = materialize(_shard_edges(directed_edges, nodes)).hint("merge")

    # Without hubs, join on source alone so the next iteration reuses the aggregate's partitioning.
    join_keys = ["source", "shard"] if hub_count else ["source"]
    shard_ids = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    uniform_score = 1 / max(node_count, 1)
    new_score = (1 - damping) * uniform_score + damping * F.sum(
        col("score") * col("share")
    )
    node_attrs = [F.max(name).alias(name) for name in ("link_count", "shards")]
    scores = nodes.withColumn("score", lit(uniform_score))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_JOB == 0:
            scores = materialize(scores)
        messages = scores.select(col("node").alias("source"), shard_ids, "score")
        scores = (
            directed_edges.join(messages, join_keys)
            .groupBy("node")
            .agg(new_score.alias("score"), *node_attrs)
        )
    return scores.select("node", "link_count", "score")


def _shard_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each directed edge's ``source``, ``shard``, ``share`` and target node columns."""
    node_lookup = LookupTable(nodes, {"node": "a"})
    outgoing_edges = node_lookup.join(edges).select(
        col("a").alias("source"),
        pmod(xxhash64("b"), col("shards")).alias("shard"),
        (col("weight") / col("total_weight")).alias("share"),
        col("b").alias("a"),
    )
    return node_lookup.join(outgoing_edges, keys_like=edges).withColumnRenamed(
        "a", "node"
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``component`` it merges into in this iteration."""

    def sort_key(node_column: str) -> Column:
        rank = xxhash64(lit(seed), node_column) if seed % 2 else lit(0)
        return struct(rank.alias("rank"), col(node_column).alias("node"))

    leader = F.min(least(sort_key("a"), sort_key("b")))["node"]
    neighbourhoods = _symmetrize_edges(edges).groupBy(col("a").alias("node"))
    return materialize(neighbourhoods.agg(leader.alias("component")))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    # Each pass replaces ``a`` with its leader and reverses the edge, so two cover both endpoints.
    leader_lookup = LookupTable(leaders, {"node": "a"})
    for _ in range(2):
        edges = leader_lookup.join(edges).selectExpr("b AS a", "component AS b")
    return _normalize_edges(edges)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.withColumns({"a": col("b"), "b": col("a")}))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.filter(col("a") != col("b")).distinct())
