"""Approximate nearest neighbour search using multiprobe cross-polytope LSH, with exact reranking.

Every row is indexed in several hash tables. A query probes its nearest buckets in each table, and the
candidates in those buckets are reranked by exact distance. Skewed buckets are split into tiles, all of
which are searched. The number of probes is tuned empirically: brute force gives the ground truth for
a sample of the queries, and probes are added until the sample reaches the target recall.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from aerolake.llm.arrays import to_list_array, concat_ranges, run_starts
from aerolake.llm.cross_polytope import CrossPolytopeHash
from aerolake.llm.frames import Workspace, broadcast_if_small
from aerolake.sources.scratch import materialize

_PAIR_SCHEMA = "query_no long, query_id long, score double, vec_id long, row_no long"
_MAX_PROBES = 128
_TILE_SIDE = 1_024
_ROWS_PER_CELL = 16_384
_PAIR_BATCH_SIZE = 16_384


def find_nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    tables: int = 10,
    bucket_size: int = 192,
    recall: float = 0.97,
    sample_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each row of ``vec_id`` and ``embedding`` matching ``is_query``.

    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``, the Euclidean distance in double
    precision. Ties go to the smaller id. A query never matches its own row, and gets fewer than ``k`` results
    only if there are not enough other rows. ``recall`` is the target recall, measured on a sample of at most
    ``sample_size`` queries.

    Rows are dropped if their id or vector is null, or the vector is empty, all zero, or has a null or
    non-finite component. Shorter vectors are zero-padded. Duplicate rows are separate queries and
    candidates. Other columns are ignored, and empty input gives an empty result.
    """
    spark = vectors.sparkSession
    with Workspace(spark) as workspace:
        rows = workspace.store(_filter_valid_vectors(vectors, is_query))
        n_rows, n_queries, n_dims = rows.selectExpr(
            "count(*)", "count_if(is_query)", "max(size(vector))"
        ).first()
        if n_rows < 2 or not n_queries:
            return _rank_top_k(spark.createDataFrame([], _PAIR_SCHEMA), k).select(
                "query_id", "rank", "vec_id", "score"
            )
        rows = rows.withColumn(
            "vector", expr(f"concat(vector, array_repeat(0F, {n_dims} - size(vector)))")
        )
        queries = rows.filter("is_query")
        hasher, n_probes = _tune_hash(
            rows,
            _sample_rows(queries, sample_size),
            k,
            tables,
            n_rows / bucket_size,
            recall,
            seed,
        )
        indexed = workspace.store(_assign_buckets(rows, hasher, 1))
        probes = workspace.store(_assign_buckets(queries, hasher, n_probes))
        result = materialize(
            _search_buckets(
                indexed, probes, k, tables * (n_rows + n_queries * n_probes), workspace
            )
        )

        # The rare query with too few candidates falls back to brute force, using one bucket that holds every row.
        complete = result.filter(col("rank") == min(k, n_rows - 1)).selectExpr(
            "query_no AS row_no"
        )
        incomplete = materialize(queries.join(complete, "row_no", "left_anti"))
        if n_incomplete := incomplete.count():
            one_bucket = {"buckets": array(lit(0))}
            fallback = materialize(
                _search_buckets(
                    rows.withColumns(one_bucket),
                    incomplete.withColumns(one_bucket),
                    k,
                    n_rows + n_incomplete,
                    workspace,
                )
            )
            result = result.join(
                incomplete.selectExpr("row_no AS query_no"), "query_no", "left_anti"
            ).unionByName(fallback)
    return result.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    vector_type = (
        "array<float>"
        if dict(vectors.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    rows = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast(vector_type).alias("vector"),
        is_query.eqNullSafe(True).alias("is_query"),
    )
    # NaN sorts above infinity, so checking the maximum absolute value catches both.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = F.size(array_compact("vector")) == F.size("vector")
    is_valid = isnotnull("vec_id") & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    return rows.filter(is_valid).withColumn("row_no", monotonically_increasing_id())


def _sample_rows(rows: DataFrame, size: int) -> pa.Table:
    return rows.orderBy(xxhash64("vec_id", "vector")).limit(size).toArrow()


def _tune_hash(
    rows: DataFrame,
    sample: pa.Table,
    k: int,
    tables: int,
    n_buckets: float,
    recall: float,
    seed: int,
) -> tuple[CrossPolytopeHash, int]:
    """Return a hasher and the fewest probes that reach ``recall`` on the sample, enlarging the buckets if needed."""
    broadcast_sample = rows.sparkSession.sparkContext.broadcast(sample)

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = []
        for batch in batches:
            for start in range(0, len(batch), _TILE_SIDE):
                tile = pa.table(batch.slice(start, _TILE_SIDE))
                top_k = [
                    _keep_nearest(
                        [*top_k, _nearest_in_tile(broadcast_sample.value, tile, k)], k
                    )
                ]
        for pairs in top_k:
            yield from pairs.to_batches()

    ground_truth = _rank_top_k(rows.mapInArrow(brute_force, _PAIR_SCHEMA), k).select(
        "query_no", "row_no"
    )
    neighbours = rows.join(broadcast(ground_truth), "row_no").toArrow()
    index_by_row_no = {
        row_no: index for index, row_no in enumerate(sample["row_no"].to_pylist())
    }
    query_idx = np.array(
        [index_by_row_no[row_no] for row_no in neighbours["query_no"].to_pylist()]
    )

    # Use medians so that a few outliers cannot compress all other vectors into a small region of the sphere.
    corpus_sample = _to_matrix(_sample_rows(rows, _TILE_SIDE))
    centre = np.median(corpus_sample, axis=0)
    distances = np.linalg.norm(corpus_sample - centre, axis=1)
    radius = float(np.median(distances[distances > 0])) if distances.any() else 1.0
    while True:
        hasher = CrossPolytopeHash(centre, radius, tables, n_buckets, seed)
        hits = hasher.probes(_to_matrix(sample), _MAX_PROBES)[
            query_idx
        ] == hasher.probes(_to_matrix(neighbours))
        recall_by_probes = np.logical_or.accumulate(hits.any(axis=1), axis=1).mean(
            axis=0
        )
        if recall_by_probes[-1] >= min(recall, 1):
            return hasher, int(np.searchsorted(recall_by_probes, recall)) + 1
        n_buckets /= 2


def _assign_buckets(
    rows: DataFrame, hasher: CrossPolytopeHash, n_probes: int
) -> DataFrame:
    @arrow_udf("array<long>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        matrix = _to_matrix(pa.table({"vector": vectors}))
        buckets = np.concatenate(
            [
                hasher.probes(chunk, n_probes)
                for chunk in np.array_split(matrix, len(matrix) // 256 + 1)
            ]
        )
        return to_list_array(
            buckets.ravel(), np.arange(len(buckets) + 1) * buckets[0].size
        )

    return rows.withColumn("buckets", hash_vectors("vector"))


def _search_buckets(
    indexed: DataFrame, probes: DataFrame, k: int, n_entries: int, workspace: Workspace
) -> DataFrame:
    """Find each query's ``k`` nearest rows in its ``buckets``. ``n_entries`` counts bucket entries on both sides."""
    columns = ["row_no", "vec_id", "vector", explode("buckets").alias("bucket")]
    sides = [probes.select(*columns), indexed.select(*columns)]
    tagged = (
        sides[0]
        .selectExpr("bucket", "0 AS side")
        .union(sides[1].selectExpr("bucket", "1"))
    )
    slice_counts = [
        expr(f"ceil(count_if(side = {side}) / {_TILE_SIDE}) AS slices_{side}")
        for side in (0, 1)
    ]
    skewed_buckets = workspace.store(
        tagged.groupBy("bucket")
        .agg(*slice_counts)
        .filter("slices_0 > 1 OR slices_1 > 1")
    )
    n_skewed, n_tiles = skewed_buckets.selectExpr(
        "count(*)", "coalesce(sum(slices_0 * slices_1), 0)"
    ).first()
    n_cells = math.ceil((n_entries + n_tiles * 2 * _TILE_SIDE) / _ROWS_PER_CELL)

    def group_by_cell(side: int):
        """Salt rows into slices, replicate them across the other side's slices, and group a few tiles per cell."""
        own_slices, other_slices = (
            coalesce(f"slices_{i}", lit(1)) for i in (side, 1 - side)
        )
        return (
            sides[side]
            .join(broadcast_if_small(skewed_buckets, n_skewed), "bucket", "left")
            .filter(other_slices > 0)
            .withColumn(f"slice_{side}", pmod(xxhash64("row_no"), own_slices))
            .withColumn(
                f"slice_{1 - side}", explode(sequence(lit(0), other_slices - 1))
            )
            .select(
                "row_no",
                "vec_id",
                "vector",
                xxhash64("bucket", "slice_0", "slice_1").alias("tile"),
            )
            .withColumn("cell", pmod("tile", lit(n_cells)))
            .toDF("row_no", "vec_id", "vector", "tile", "cell")
            .groupBy("cell")
        )

    def rerank(queries: pa.Table, rows: pa.Table) -> pa.Table:
        query_tiles = _group_by_tile(queries)
        row_tiles = _group_by_tile(rows)
        pairs = [
            _nearest_in_tile(query_tiles[tile], row_tiles[tile], k)
            for tile in query_tiles.keys() & row_tiles.keys()
        ]
        return _keep_nearest(
            pairs or [_build_pair_table(queries[:0], rows[:0], np.zeros(0))], k
        )

    return _rank_top_k(
        group_by_cell(0)
        .cogroup(group_by_cell(1))
        .applyInArrow(rerank, _PAIR_SCHEMA)
        .distinct(),
        k,
    )


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_no").orderBy("score", "vec_id", "row_no")
    )
    return pairs.withColumn("rank", rank).filter(col("rank") <= k)


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def _group_by_tile(rows: pa.Table) -> dict[int, pa.Table]:
    rows = rows.sort_by("tile")
    tiles, starts, sizes = np.unique(
        rows["tile"].to_numpy(), return_index=True, return_counts=True
    )
    return {
        tile: rows.slice(start, size)
        for tile, start, size in zip(tiles.tolist(), starts, sizes)
    }


def _nearest_in_tile(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Select candidates with a matrix product, allowing for rounding error, then rerank them by exact distance."""
    left = _to_matrix(queries)
    right = _to_matrix(rows)
    sq_norms = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1)
    not_self = queries["row_no"].to_numpy()[:, None] != rows["row_no"].to_numpy()
    sq_dists = np.where(not_self, sq_norms - 2 * left @ right.T, np.inf)
    tol = sq_norms * 1e-12
    kth = min(k, len(rows)) - 1
    query_idx, row_idx = np.nonzero(
        not_self & ~(sq_dists - tol > np.partition(sq_dists + tol, kth)[:, [kth]])
    )
    scores = np.zeros(len(query_idx))
    for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        scores[batch] = np.sqrt(
            ((left[query_idx[batch]] - right[row_idx[batch]]) ** 2).sum(axis=1)
        )
    id_cols = ["row_no", "vec_id"]
    return _keep_nearest(
        [
            _build_pair_table(
                queries.select(id_cols).take(query_idx),
                rows.select(id_cols).take(row_idx),
                scores,
            )
        ],
        k,
    )


def _build_pair_table(
    queries: pa.Table, rows: pa.Table, scores: np.ndarray
) -> pa.Table:
    columns = [
        queries["row_no"],
        queries["vec_id"],
        scores,
        rows["vec_id"],
        rows["row_no"],
    ]
    return pa.table(columns, ["query_no", "query_id", "score", "vec_id", "row_no"])


def _keep_nearest(pair_tables: list[pa.Table], k: int) -> pa.Table:
    """Deduplicate the pairs and return the ``k`` nearest for each query."""
    pairs = pa.concat_tables(pair_tables).sort_by(
        [(name, "ascending") for name in ("query_no", "score", "vec_id", "row_no")]
    )
    pairs = pairs.take(
        np.union1d(
            *(run_starts(pairs[name].to_numpy()) for name in ("query_no", "row_no"))
        )
    )
    starts = run_starts(pairs["query_no"].to_numpy())
    return pairs.take(
        concat_ranges(starts, np.minimum(np.diff(starts, append=len(pairs)), k))
    )
