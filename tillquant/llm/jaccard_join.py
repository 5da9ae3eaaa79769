"""Exact similarity join on word shingles, implemented as a metric-space join under the Jaccard distance.

Documents with identical shingle sets collapse to one point, and ``shingle_sets`` finds the candidate groups in which
points can be similar. Each group is then joined recursively (following Jacox and Samet, 2008): pivots partition it into
Voronoi regions, every point is a resident of one region, and points in a boundary window are also replicated to the
neighbouring regions as visitors. Spark runs the recursion while a region is too large for one task, and ``voronoi``
continues it within each task.

The pairs in a group are never materialized; tasks return link counts and a spanning forest. A ball of half the radius,
such as a skewed group of near-duplicates, is a clique whose link counts can be computed from a sum. Only points that
the distance bounds cannot resolve are compared, in tiles of bounded size.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillquant.llm.batches import (
    iter_group_slices,
    list_array,
    list_values,
    map_group_batches,
)
from tillquant.llm.components import connected_components
from tillquant.llm.documents import KEY_COLUMNS, filter_by_key
from tillquant.llm.shingle_sets import (
    JoinCandidates,
    distinct_sets,
    find_join_candidates,
    compute_set_signatures,
)
from tillquant.llm.voronoi import (
    CLIQUE,
    NUM_PIVOTS,
    MAX_SPLIT_COST_RATIO,
    MetricSpace,
    Region,
)
from tillquant.operators.skew import broadcast_if_small, top_n_per_group
from tillquant.session import set_default_arrow_batch_size
from tillquant.sources.storage import new_scratch_path, scratch_scope
from tillquant.sources.tables import materialize, write_table

# Target load per task for each side (visitors, residents). A set's load is its hash count plus overhead for its pairs.
TASK_LOAD = 2**20
_LOAD_PER_SET = 512

_POINT = ["set_id", "size", "copies", "earlier", "residual"]
_SPLIT_SCHEMA = (
    "parent bigint, parent_pairs double, set_id bigint, size bigint, copies bigint, earlier array<bigint>, "
    "residual array<bigint>, visits boolean, resides boolean, pivot_id bigint, ring bigint"
)


def similarity_classes(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one row per row of ``docs`` (``doc_id``, ``text``) with its similarity class (connected component).

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``.
    The output columns are ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable through links) and
    ``n_links`` (the number of other rows linked directly). Shingles are compared by 64-bit hash; nothing is estimated.

    Null and blank texts have an empty set and no links. Duplicate rows are linked to each other. Rows with a null id
    are included, and their ``component_id`` is null unless another member has an id. Texts are never truncated, other
    columns are ignored, and empty input returns no rows.
    """
    return _compute_similarity_classes(docs, width, threshold, every_link=True).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each class from ``similarity_classes``.

    All columns are preserved, and rows without words are always kept. Link counts are not needed here, so all sets
    linked to a pivot are treated as its clique.
    """
    classes = _compute_similarity_classes(docs, width, threshold, every_link=False)
    retained_docs = filter_by_key(docs, classes.filter("NOT is_first"), keep=False)
    duplicate_keys = materialize(
        classes.filter("is_first AND n_shingles > 0")
        .groupBy(KEY_COLUMNS)
        .count()
        .filter("count > 1"),
        "repeats",
    )
    if duplicate_keys.isEmpty():
        return retained_docs
    deduplicated = filter_by_key(
        retained_docs, duplicate_keys, keep=True
    ).dropDuplicates(["doc_id", "text"])
    return filter_by_key(retained_docs, duplicate_keys, keep=False).union(deduplicated)


def _compute_similarity_classes(
    docs: DataFrame, width: int, min_similarity: float, every_link: bool
) -> DataFrame:
    if width < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "Shingles need a word or more, and the threshold must be above 0 and at most 1"
        )
    spark = docs.sparkSession
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    set_default_arrow_batch_size(spark)
    result_path = new_scratch_path(spark, "similarity-classes")
    with scratch_scope(spark):
        signatures = compute_set_signatures(docs, width)
        sets = distinct_sets(docs, signatures, width, threshold)
        candidates = find_join_candidates(docs, sets, width, threshold)
        linked_sets = _cluster_linked_sets(
            candidates,
            _metric_join(candidates.points, float(1 - threshold), every_link),
        )
        is_first = struct(*KEY_COLUMNS) == struct(
            *(col(f"first.{name}") for name in KEY_COLUMNS)
        )
        doc_classes = signatures.select("doc_id", *KEY_COLUMNS, "size", "digest").join(
            _assign_set_classes(sets, linked_sets), "digest", "left"
        )
        result = doc_classes.select(
            "doc_id",
            *KEY_COLUMNS,
            col("size").alias("n_shingles"),
            coalesce("first.doc_id", "doc_id").alias("component_id"),
            zeroifnull("n_links").alias("n_links"),
            ((col("size") == 0) | is_first).alias("is_first"),
        )
        return write_table(result, result_path)


def _cluster_linked_sets(candidates: JoinCandidates, links: DataFrame) -> DataFrame:
    """Return each linked set's ``set_id``, component ``root`` and count of ``linked`` rows from other sets."""
    roots = connected_components(links).selectExpr(
        "node AS set_id", "root", "0L AS linked_rows"
    )
    grouped_by_set = (
        links.selectExpr("a AS set_id", "a AS root", "linked_rows")
        .unionByName(roots)
        .groupBy("set_id")
    )
    totals = grouped_by_set.agg(
        F.min("root").alias("root"), F.sum("linked_rows").alias("others")
    )
    points = candidates.points.join(totals, "set_id", "left").selectExpr(
        "twin_key",
        "coalesce(root, set_id) AS root",
        "zeroifnull(others) AS others",
        "copies AS twin_rows",
    )
    linked_expr = "others + IF(twins_link, twin_rows - copies, 0) AS linked"
    return (
        candidates.sets.join(points, "twin_key")
        .selectExpr("set_id", "root", linked_expr)
        .filter("linked > 0")
    )


def _assign_set_classes(sets: DataFrame, linked_sets: DataFrame) -> DataFrame:
    """Map each set digest to the ``first`` document of its class and the ``n_links`` of each document with that set."""
    representatives = sets.selectExpr("set_id AS root", "first AS class_first")
    return sets.join(
        linked_sets.join(representatives, "root"), "set_id", "left"
    ).selectExpr(
        "digest",
        "coalesce(class_first, first) AS first",
        "copies - 1 + zeroifnull(linked) AS n_links",
    )


def _metric_join(
    candidate_points: DataFrame, radius: float, every_link: bool
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting all linked sets. Summing ``linked_rows`` by ``a`` gives its link count."""
    # To avoid double counting, a pair sharing several leaders counts only under the first, so track the earlier ones.
    points = candidate_points.select(
        "*", posexplode("leaders").alias("place", "region")
    ).selectExpr(
        "region",
        "set_id",
        "size",
        "copies",
        "slice(leaders, 1, place) AS earlier",
        "shingles AS residual",
        "true AS visits",
        "true AS resides",
        "region AS parent",
        "double('inf') AS parent_pairs",
        "false AS is_clique",
    )
    regions = materialize(_compute_region_stats(points, col("pairs")), "regions")
    tiles = [
        _assign_tiles(
            points.join(broadcast_if_small(regions.filter("NOT divisible")), "region")
        )
    ]
    clique_links = []
    while not (regions_to_split := regions.filter("divisible")).isEmpty():
        points = materialize(
            _partition_regions(
                points.join(broadcast_if_small(regions_to_split), "region"),
                radius,
                every_link,
            ),
            "parts",
        )
        remaining_pairs = F.sum(expr("IF(is_clique, 0, pairs)")).over(
            Window.partitionBy("parent")
        )
        regions = materialize(_compute_region_stats(points, remaining_pairs), "regions")
        leaf_points = points.join(
            broadcast_if_small(regions.filter("NOT divisible")), "region"
        )
        tiles.append(_assign_tiles(leaf_points.filter("NOT is_clique")))
        clique_links.append(_build_clique_links(leaf_points.filter("is_clique")))

    join_fn = partial(_join_tiles, radius=radius, every_link=every_link)
    links = map_group_batches(
        reduce(DataFrame.union, tiles),
        "task",
        join_fn,
        "a bigint, b bigint, linked_rows bigint",
    )
    return materialize(reduce(DataFrame.union, clique_links, links), "links")


def _compute_region_stats(points: DataFrame, remaining_pairs: Column) -> DataFrame:
    """Return the regions that contain a pair, with the number of tasks needed for their visitors and residents.

    A region too large for one task is ``divisible`` if ``remaining_pairs`` shows that splitting its parent reduced the
    work enough.
    """

    def count_tasks(side: str) -> Column:
        return ceil(
            F.sum(when(col(side), size("residual") + _LOAD_PER_SET)) / TASK_LOAD
        )

    stats = points.groupBy("region", "parent", "parent_pairs", "is_clique").agg(
        F.count("*").alias("members"),
        F.min("set_id").alias("first_id"),
        expr("sum(IF(resides, copies, 0)) AS resident_rows"),
        (count_if("visits").cast("double") * count_if("resides")).alias("pairs"),
        count_tasks("visits").alias("visitor_tasks"),
        count_tasks("resides").alias("resident_tasks"),
    )
    split_reduced_cost = remaining_pairs <= MAX_SPLIT_COST_RATIO * col("parent_pairs")
    is_divisible = expr("resident_tasks > 1 AND NOT is_clique") & split_reduced_cost
    regions = stats.filter("members > 1 AND pairs > 0").withColumn(
        "divisible", is_divisible
    )
    return regions.drop("members", "parent", "parent_pairs", "is_clique")


def _build_clique_links(members: DataFrame) -> DataFrame:
    """Link each clique member to the smallest set id, and count each visitor's links to all other resident rows."""
    linked_rows_expr = "IF(visits AND size(earlier) = 0, resident_rows - IF(resides, copies, 0), 0) AS linked_rows"
    return members.selectExpr("set_id AS a", "first_id AS b", linked_rows_expr)


def _assign_tiles(points: DataFrame) -> DataFrame:
    """Replicate a region's points over a grid of tasks so that each visitor-resident pair is in exactly one task."""
    row = _hashed_task_id("visitor_tasks")
    column = _hashed_task_id("resident_tasks")
    row_cells = transform(
        _all_task_ids("resident_tasks"),
        lambda i: struct(row.alias("row"), i.alias("column")),
    )
    column_cells = transform(
        _all_task_ids("visitor_tasks"),
        lambda i: struct(i.alias("row"), column.alias("column")),
    )
    cells = array_union(
        when(col("visits"), row_cells).otherwise(array()),
        when(col("resides"), column_cells).otherwise(array()),
    )
    return points.select("*", inline(cells)).select(
        xxhash64("region", "row", "column").alias("task"),
        *_POINT,
        (col("visits") & (col("row") == row)).alias("visits"),
        (col("resides") & (col("column") == column)).alias("resides"),
    )


def _partition_regions(points: DataFrame, radius: float, every_link: bool) -> DataFrame:
    """Run one distributed level of the recursion. Each task gets a shard of a region and a copy of its pivot sample."""
    points = points.withColumn("tasks", greatest("visitor_tasks", "resident_tasks"))
    pivots = top_n_per_group(
        points.filter("resides"), ["region"], [xxhash64("region", "set_id")], NUM_PIVOTS
    )
    columns = [xxhash64("region", "share").alias("task"), "region", "pairs", *_POINT]
    shards = points.withColumn("share", _hashed_task_id("tasks")).select(
        *columns, "visits", "resides"
    )
    replicated_pivots = pivots.withColumn(
        "share", explode(_all_task_ids("tasks"))
    ).select(*columns, lit(False), lit(False))
    split_fn = partial(_partition_by_pivots, radius=radius, every_link=every_link)
    partitioned = map_group_batches(
        shards.union(replicated_pivots), "task", split_fn, _SPLIT_SCHEMA
    )
    region_id = xxhash64("parent", "pivot_id", "ring")
    return partitioned.withColumns(
        {"region": region_id, "is_clique": col("ring") == CLIQUE}
    )


def _hashed_task_id(count: str) -> Column:
    return pmod(xxhash64("set_id"), col(count))


def _all_task_ids(count: str) -> Column:
    return sequence(lit(0).cast("long"), col(count) - 1)


def _iter_task_spaces(
    batch: pa.RecordBatch, radius: float, every_link: bool
) -> Iterator[tuple[slice, MetricSpace, Region]]:
    """Yield each task's row slice, its metric space, and the region defined by its visitor and resident flags."""
    sizes, copies = (batch[name].to_numpy() for name in ("size", "copies"))
    residuals, earlier_leaders = (
        list_values(batch[name]) for name in ("residual", "earlier")
    )
    is_visitor, is_resident = (
        batch[role].to_numpy(zero_copy_only=False) for role in ("visits", "resides")
    )
    for rows in iter_group_slices(batch["task"]):
        region = Region(
            np.flatnonzero(is_visitor[rows]), np.flatnonzero(is_resident[rows])
        )
        yield rows, MetricSpace(
            sizes[rows],
            residuals[rows],
            copies[rows],
            earlier_leaders[rows],
            radius,
            every_link,
        ), region


def _partition_by_pivots(
    batch: pa.RecordBatch, radius: float, every_link: bool
) -> Iterator[pa.RecordBatch]:
    """Assign points to subregions, encoding each as a residual (symmetric difference) against the subregion's pivot.

    Rows that are neither visitors nor residents are the sample from which all tasks of a region pick the same pivots.
    """
    batch = batch.sort_by([("task", "ascending"), ("set_id", "ascending")])
    for rows, space, region in _iter_task_spaces(batch, radius, every_link):
        passthrough = batch[rows].select(
            ["region", "pairs", "set_id", "size", "copies", "earlier"]
        )
        set_ids = passthrough["set_id"].to_numpy()
        pivot_sample = np.setdiff1d(np.arange(len(set_ids)), np.union1d(*region))
        for (pivot, ring), subregion in space.split(region, pivot_sample).items():
            members, pivot_residual = np.union1d(*subregion), space.residuals[pivot]
            if len(members):
                residuals = [
                    np.setxor1d(space.residuals[i], pivot_residual, assume_unique=True)
                    for i in members
                ]
                role_masks = (np.isin(members, side) for side in subregion)
                yield _build_split_batch(
                    passthrough.take(members),
                    residuals,
                    *role_masks,
                    set_ids[pivot],
                    ring,
                )


def _build_split_batch(
    passthrough: pa.RecordBatch, residuals: list[np.ndarray], *values: np.ndarray | int
) -> pa.RecordBatch:
    result = passthrough.rename_columns({"region": "parent", "pairs": "parent_pairs"})
    result = result.append_column("residual", list_array(residuals))
    for name, value in zip(
        ("visits", "resides", "pivot_id", "ring"), values, strict=True
    ):
        result = result.append_column(name, pa.array(np.full(len(result), value)))
    return result


def _join_tiles(
    batch: pa.RecordBatch, radius: float, every_link: bool
) -> Iterator[pa.RecordBatch]:
    """Join each tile and yield each linked point's count of linked rows and the smallest set id it is connected to."""
    batch = batch.sort_by([("task", "ascending"), ("set_id", "ascending")])
    set_ids = batch["set_id"].to_numpy()
    root_ids = set_ids.copy()
    linked_rows = np.zeros(len(set_ids), np.int64)
    for rows, space, region in _iter_task_spaces(batch, radius, every_link):
        roots, linked_rows[rows] = space.join(region)
        root_ids[rows] = set_ids[rows][roots]
    edges = pa.record_batch({"a": set_ids, "b": root_ids, "linked_rows": linked_rows})
    yield edges.filter((root_ids != set_ids) | (linked_rows > 0))
