"""Connected components of a graph with string or numeric node IDs."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, xxhash64

from orderloom.operators.skew import LookupTable
from orderloom.sources.scratch import materialize

# Approximate limit on the number of edges a task holds in memory at a time.
_EDGES_PER_CHUNK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` on an edge (`a`, `b`) to `component`, the smallest node ID connected to it.

    Nodes that have only self-loops are excluded.

    Each pass co-locates adjacent edges, contracts each task-local component to its smallest node,
    and links contracted nodes from different tasks that share a member. The edge count never
    increases and even a path graph loses a third of its nodes per pass, so the number of passes
    is logarithmic in the component size. The result of each pass is materialized.
    """
    edges = edges.select("a", "b").filter(col("a") != col("b"))
    contractions = []
    for seed in count():
        members = materialize(
            _local_components(_partition_edges(edges.distinct(), seed))
        )
        # A node has one row per chunk that contains it, regardless of its degree.
        members = members.withColumn(
            "component", F.min("root").over(Window.partitionBy("node"))
        )
        contractions.append(members.select("node", "component").distinct())
        edges = members.filter(col("root") != col("component")).select(
            col("root").alias("a"), col("component").alias("b")
        )
        if edges.isEmpty():
            break

    labels = contractions.pop()
    for contraction in reversed(contractions):
        label_lookup = LookupTable(labels.toDF("component", "final"), "component")
        labels = label_lookup.join_to(contraction, "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _partition_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Partition edges by a pseudo-random endpoint; the rebalance hint splits skewed partitions."""
    endpoint_hash = least(xxhash64(lit(seed), "a"), xxhash64(lit(seed), "b"))
    return edges.withColumn("end", endpoint_hash).hint("rebalance", "end").drop("end")


def _local_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node connected to it within each chunk of edges.

    The task functions are nested so that they are pickled by value and executors do not need this
    package installed.
    """

    def label_chunk(chunk):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        endpoints = pa.chunked_array(
            [batch[column] for column in ("a", "b") for batch in chunk]
        )
        nodes = pc.unique(endpoints).sort()
        a, b = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        root = np.arange(len(nodes))
        while not np.array_equal(a, b):
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(root, root[root]):
                root = root[root]
            a, b = root[a], root[b]
        return pa.record_batch({"node": nodes, "root": nodes.take(root)})

    def label_partition(batches):
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            num_edges += batch.num_rows
            if num_edges >= _EDGES_PER_CHUNK:
                yield label_chunk(chunk)
                chunk, num_edges = [], 0
        if num_edges:
            yield label_chunk(chunk)

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.mapInArrow(label_partition, f"node {node_type}, root {node_type}")
