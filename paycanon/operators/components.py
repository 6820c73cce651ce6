"""Connected components by graph contraction, based on Bögeholz, Brand and Todor (ICDE 2020).

Each pass merges every node into the node with the lowest hash among itself and its neighbours.
This halves a chain on average, regardless of id order, and collapses a star of any size in two
passes. The number of passes is therefore logarithmic, and each is cheaper than the last. A pass
is one aggregation and two joins, so no task has to collect a node's adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from paycanon.errors import IntegrityError
from paycanon.sources.scratch import materialize

# A chain of a trillion nodes converges in about 40 passes.
MAX_PASSES = 100


def connected_components(
    edges: DataFrame, scratch_dir: str, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Return ``node`` and ``component`` for each node connected to another by the edges ``(a, b)``.

    Component labels are arbitrary. Each pass is materialized in the shared ``scratch_dir`` to truncate
    lineage, so executor loss recomputes at most one pass. The result reads from that directory.

    Raises:
        IntegrityError: If edges remain after ``max_passes``.
    """
    remaining_edges = materialize(_normalise_edges(edges), f"{scratch_dir}/edges-0")
    mappings: list[DataFrame] = []
    while not remaining_edges.isEmpty():
        pass_number = len(mappings) + 1
        if pass_number > max_passes:
            raise IntegrityError(
                f"components were not fully merged after {max_passes} passes"
            )
        mappings.append(
            materialize(
                _choose_targets(remaining_edges), f"{scratch_dir}/merges-{pass_number}"
            )
        )
        remaining_edges = materialize(
            _contract_edges(remaining_edges, mappings[-1]),
            f"{scratch_dir}/edges-{pass_number}",
        )

    # Propagate labels in reverse pass order so the smallest tables are joined first.
    labels = remaining_edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(
            labels.withColumnRenamed("node", "target"), "target", "left"
        )
        labels = joined.selectExpr("node", "coalesce(component, target) AS component")
    return labels


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_targets(edges: DataFrame) -> DataFrame:
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        "if(xxhash64(a) < xxhash64(b), a, b) AS candidate",
    )
    return candidates.groupBy("node").agg(
        expr("min_by(candidate, xxhash64(candidate)) AS target")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped_edges = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    return _normalise_edges(remapped_edges.selectExpr("new_a AS a", "new_b AS b"))
