"""Group near-duplicate documents using an exact metric-space similarity join on Jaccard distance.

Distinct texts are first partitioned into neighbourhoods (``shingles``), which form the initial regions.
A region too large for one task is split around pivots in Spark, using the same Voronoi cells and windows
as the in-task join (``voronoi``). A region that pivots cannot split is divided into tiles instead, so
the number of texts and shingles per task stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    array_min,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from paycanon.llm import arrays
from paycanon.llm.columns import let
from paycanon.llm.copies import distinct_texts, join_text_results
from paycanon.llm.shingles import build_prefix_index, assign_neighbourhoods
from paycanon.llm.voronoi import MAX_REMAINING_PAIR_RATIO, NUM_PIVOTS, EPSILON, Region
from paycanon.llm.workspace import Workspace, workspace
from paycanon.operators.components import connected_components
from paycanon.operators.relational import skew_aware_join
from paycanon.workers import prepare_workers

_MEMBER = ("text_id", "n_shingles", "n_private", "shingles")
# Comparisons can grow quadratically with region size, so every text counts as at least this many shingles.
_LEAST_LOAD = 128


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    task_shingles: int = 1 << 21,
    heavy_count: int = 1 << 14,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum doc_id in the document's connected component.

    Words are split on ASCII whitespace, with A-Z lowercased. Each document is represented by its set of
    shingles, compared by 64-bit hash; a text shorter than ``shingle_words`` yields one shingle. Two documents
    match if the Jaccard similarity of their sets is at least ``min_similarity``. The result is exact, but
    texts already known to be connected are not compared. ``is_representative`` marks one row per
    component, whose doc_id is the component id, even if that row is duplicated.

    A text that is null or has no words has an empty set and matches nothing, not even its exact duplicates.
    A row with a null id is matched normally; its component id is null only if no member has an id.

    Args:
        task_shingles: Approximate limit on the shingles one task holds in memory.
        heavy_count: Number of texts at which a shingle is a heavy hitter, too frequent to count in one bucket.
    """
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    if not 0 < threshold <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    with workspace(prepare_workers(docs.sparkSession), "jaccard-join") as work:
        texts = distinct_texts(docs, work)
        shingle_sets = work.step(
            build_prefix_index(texts, shingle_words, threshold, heavy_count, work)
        )
        regions = shingle_sets.join(
            assign_neighbourhoods(shingle_sets, work), "text_id"
        ).selectExpr("neighbourhood AS region", *_MEMBER)
        roots = _join_regions(regions, threshold, task_shingles, work)

        # A component's representative is the text with the smallest id; the digest breaks ties on equal or null ids.
        sort_key = struct(isnull("first_id").alias("has_no_id"), "first_id", "digest")
        labelled = work.step(
            roots.join(texts.select("text_id", sort_key.alias("own")), "text_id")
        )
        representatives = skew_aware_join(
            labelled,
            labelled.groupBy("root").agg(F.min("own").alias("first")),
            ["root"],
        )
        min_key = coalesce("first", sort_key)
        component = struct(
            min_key["first_id"].alias("id"),
            (min_key["digest"] == col("digest")).alias("is_first_text"),
        )
        text_results = (
            texts.join(shingle_sets.filter("n_shingles > 0"), "text_id")
            .join(representatives, "text_id", "left")
            .select("digest", "n_shingles", component.alias("component_id"))
        )
        grouped = join_text_results(docs, text_results, work, place="is_representative")

    component = col("component_id")
    row_number = col("is_representative")
    is_first_row = (
        component["is_first_text"]
        & component["id"].eqNullSafe(col("doc_id"))
        & (row_number == 1)
    )
    return grouped.withColumns(
        {
            "n_shingles": coalesce("n_shingles", lit(0)),
            "component_id": coalesce(component["id"], "doc_id"),
            "is_representative": component.isNull() | is_first_row,
        }
    )


def _join_regions(
    regions: DataFrame, threshold: Fraction, capacity: int, work: Workspace
) -> DataFrame:
    """Return each ``text_id`` with its component label, ``root``. Texts with no match may be omitted."""

    def join_in_task(table: pa.Table) -> pa.Table:
        shingles, offsets = arrays.from_lists(table["shingles"])
        region = Region(shingles.to_numpy(), offsets, threshold)
        if "in_core" in table.column_names:
            region.merge(np.flatnonzero(table["in_core"].to_numpy()))
        return pa.table(
            {"text_id": table["text_id"], "root": table["text_id"].take(region.join())}
        )

    def join_per_region(df: DataFrame) -> DataFrame:
        return df.groupBy("region").applyInArrow(
            join_in_task, "text_id bigint, root bigint"
        )

    def generate_edges(members: DataFrame) -> Iterator[DataFrame]:
        members = work.step(members)
        loads = members.groupBy("region").agg(_total_load(), count("*").alias("n"))
        oversized = loads.filter((col("load") > capacity) & (col("n") > 2))
        if oversized.isEmpty():
            yield join_per_region(members)
            return
        oversized = work.step(oversized)
        yield join_per_region(members.join(oversized, "region", "left_anti"))

        assignments = work.step(
            _measure_from_pivots(
                members.join(oversized, "region", "left_semi"), threshold
            )
        )
        pivot_edges = assignments.select(
            "text_id", explode("linked_pivots").alias("root")
        )
        yield pivot_edges
        cells = assignments.select("region", explode("cells").alias("cell"), *_MEMBER)
        splittable = work.step(_worth_splitting(cells, oversized))
        dense_members = assignments.join(splittable, "region", "left_anti")
        yield join_per_region(
            _tile_pairs(dense_members, pivot_edges, capacity // 2, work)
        )
        cells = cells.join(splittable, "region", "left_semi")
        yield from generate_edges(
            cells.select(xxhash64("region", "cell").alias("region"), *_MEMBER)
        )

    # The first batch covers complete neighbourhoods. The rest are overlapping partial results that must be merged.
    complete, *partials = generate_edges(regions)
    if not partials:
        return complete
    return complete.union(
        connected_components(
            reduce(DataFrame.union, partials).toDF("a", "b"), work.path()
        )
    )


def _total_load() -> Column:
    return F.sum(greatest("n_shingles", lit(_LEAST_LOAD))).alias("load")


def _measure_from_pivots(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Select pivots for each region and compute each member's Voronoi ``cells`` and ``linked_pivots``."""
    member_hash = xxhash64("region", "text_id")
    bucket = pmod(member_hash, lit(NUM_PIVOTS))
    # Half the pivots are sampled by hash for coverage. The rest have the lowest private shingle ratio, to maximise matches.
    sort_key = struct(
        when(bucket % 2 == 0, col("n_private") / col("n_shingles")), member_hash
    )
    pivots = (
        members.groupBy("region", bucket)
        .agg(min_by(struct(*_MEMBER), sort_key).alias("pivot"))
        .groupBy("region")
        .agg(sort_array(collect_list("pivot")).alias("pivots"))
    )

    def compare_to_pivot(pivot: Column) -> Column:
        def score_overlap(overlap: Column) -> Column:
            union_size = col("n_shingles") + pivot["n_shingles"] - overlap
            is_match = (
                threshold.denominator * overlap >= threshold.numerator * union_size
            )
            return struct(
                (1 - overlap / union_size).alias("distance"),
                when(is_match, pivot["text_id"]).alias("link"),
            )

        return let(
            size(array_intersect("shingles", pivot["shingles"])).cast("bigint"),
            score_overlap,
        )

    distances = col("compared.distance")
    min_distance = array_min(distances)
    candidate_cells = sequence(
        lit(0), array_position(distances, min_distance).cast("int") - 1
    )
    cells = F.filter(
        candidate_cells,
        lambda cell: distances[cell]
        <= min_distance + 2 * (float(1 - threshold) + EPSILON),
    )
    compared = skew_aware_join(members, pivots, ["region"]).withColumn(
        "compared", transform("pivots", compare_to_pivot)
    )
    linked_pivots = array_compact("compared.link")
    return compared.select(
        "region", *_MEMBER, cells.alias("cells"), linked_pivots.alias("linked_pivots")
    )


def _worth_splitting(cells: DataFrame, regions: DataFrame) -> DataFrame:
    pair_counts = (
        cells.groupBy("region", "cell")
        .count()
        .groupBy("region")
        .agg(F.sum(F.pow("count", 2)).alias("pairs"))
    )
    return (
        pair_counts.join(regions, "region")
        .filter(col("pairs") <= MAX_REMAINING_PAIR_RATIO * F.pow("n", 2))
        .select("region")
    )


def _tile_pairs(
    members: DataFrame, edges: DataFrame, tile_shingles: int, work: Workspace
) -> DataFrame:
    """Build regions of two tiles each that together cover all remaining candidate pairs.

    A region's core is its largest connected component under ``edges``. Core tiles need not be compared with
    each other, so a large near-duplicate cluster costs only its size times the number of non-core members.
    """
    components = connected_components(edges.toDF("a", "b"), work.path()).toDF(
        "text_id", "group"
    )
    component = coalesce("group", "text_id").alias("group")
    members = work.step(
        members.join(components, "text_id", "left").select(
            "region", component, *_MEMBER
        )
    )
    layout = (
        members.groupBy("region", "group")
        .agg(_total_load())
        .groupBy("region")
        .agg(
            F.max(struct("load", "group"))["group"].alias("core"),
            ceil(F.max("load") / tile_shingles).alias("core_tiles"),
            ceil((F.sum("load") - F.max("load")) / tile_shingles).alias("outer_tiles"),
        )
        .filter("outer_tiles > 0")
    )
    in_core = col("group") == col("core")
    outer_tiles = col("outer_tiles")
    member_hash = xxhash64("text_id")
    tile = when(in_core, outer_tiles + pmod(member_hash, "core_tiles")).otherwise(
        pmod(member_hash, outer_tiles)
    )
    partner_tiles = sequence(
        lit(0),
        when(in_core, outer_tiles).otherwise(outer_tiles + col("core_tiles")) - 1,
    )
    pair_key = xxhash64("region", least("tile", "partner"), greatest("tile", "partner"))
    return (
        skew_aware_join(members, layout, ["region"])
        .select(
            "region",
            *_MEMBER,
            in_core.alias("in_core"),
            tile.alias("tile"),
            explode(partner_tiles).alias("partner"),
        )
        .filter("tile <> partner")
        .select(pair_key.alias("region"), *_MEMBER, "in_core")
    )
