"""Exact top-k inner product search over a pivot distance index.

Every vector is keyed by its nearest pivot and its distance from it, as in iDistance (Jagadish et
al.). A vector at radius r from a pivot is at least ``|d - r|`` away from a query at distance d
from that pivot, so ``2 q.x = |q|^2 + |x|^2 - |q - x|^2`` gives an upper bound on its score.
A search expands through the annuli around d, pruning those whose bound is below its k-th best score.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.llm.arrays import sizes_to_offsets, offsets_to_segment_ids
from civicmart.llm.execution import (
    hash_sample,
    map_batches,
    checkpoint_and_cleanup,
    with_kernel_columns,
)

_ANNULUS_ROWS = 128
# Upper bounds are padded by this fraction of the squared norms, well above any rounding error.
_TOLERANCE = 1e-9


class PivotIndex(NamedTuple):
    """Vectors partitioned into cells by pivot and radius band, then into shards of bounded size.

    ``cells`` has one row per cell: its pivot, inner and outer radius, maximum squared norm and
    shard count. ``shards`` has one row per shard, holding its vectors sorted by radius.
    """

    pivots: np.ndarray
    cells: pd.DataFrame
    shards: DataFrame


def build_index(
    vectors: DataFrame,
    *,
    n_pivots: int = 32,
    n_bands: int = 2,
    sample_rows: int = 8192,
    shard_rows: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> PivotIndex:
    """Index all vectors, fitting pivots and radius bands on a sample of at most ``sample_rows``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the lexicographically greatest vector. Shorter vectors are
    zero-padded. Oversized cells are hash-partitioned by id into shards of about ``shard_rows``,
    even if their vectors are identical.
    """
    rows = _prepare_vectors(vectors, id_column, vector_column)
    dim = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = hash_sample(rows, "id", sample_rows).toArrow()["vector"]
    pivots, band_edges = _fit_pivots(
        _to_matrix(sample.combine_chunks(), dim), n_pivots, n_bands
    )

    def assign_cells(values: pa.Array) -> tuple[np.ndarray, ...]:
        matrix = _to_matrix(values, dim)
        distances = _distances(matrix, pivots)
        pivot = distances.argmin(axis=1)
        radius = distances.min(axis=1)
        return (
            pivot,
            pivot * n_bands + np.searchsorted(band_edges, radius),
            radius,
            _squared_norms(matrix),
        )

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("radius")
        matrix = _to_matrix(table["vector"].combine_chunks(), dim)
        members = records(table["id"].to_numpy(), table["radius"].to_numpy(), matrix)
        return table.select(["cell", "shard"])[:1].append_column(
            "members", [[members.tobytes()]]
        )

    schema = "pivot int, cell int, radius double, norm double"
    keyed = checkpoint_and_cleanup(
        with_kernel_columns(rows, F.col("vector"), schema, assign_cells)
    )
    cells = keyed.groupBy("cell", "pivot").agg(
        F.min("radius").alias("inner"),
        F.max("radius").alias("outer"),
        F.max("norm").alias("norm"),
        F.ceil(F.count("*") / shard_rows).alias("n_shards"),
    )
    cells = cells.toArrow().to_pandas()
    n_shards = np.ones(n_pivots * n_bands, np.int64)
    n_shards[cells["cell"]] = cells["n_shards"]
    sharded = keyed.withColumn(
        "shard", F.pmod(F.xxhash64("id"), F.lit(n_shards)[F.col("cell")])
    )
    shard_schema = "cell int, shard long, members binary"
    shards = sharded.groupBy("cell", "shard").applyInArrow(pack_shard, shard_schema)
    return PivotIndex(pivots, cells, checkpoint_and_cleanup(shards))


def search(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    block_rows: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` top-scoring matches per query as (query_id, rank, vec_id, score).

    Ties go to the smaller id. Queries are filtered and deduplicated as in ``build_index``. Scores
    are doubles, and are exact for integer-valued vectors as long as their sums stay below 2**53.

    Queries are routed in blocks of about ``block_rows``. The first pass searches the nearest
    pivot's shards, whose k-th best score gives a lower bound. The second pass searches only the
    remaining cells whose upper bound is at least that score.
    """
    rows = _prepare_vectors(queries, id_column, vector_column)
    rows = rows.withColumn(
        "block", F.pmod(F.xxhash64("id"), F.lit(rows.count() // block_rows + 1))
    )

    def probe_cells(query_rows: DataFrame, first_pass: bool) -> DataFrame:
        probes = _route_queries(query_rows, index.pivots, index.cells, first_pass)
        return _score_shards(
            probes.join(index.shards, ["cell", "shard"]), index.pivots, k, skip_own_id
        )

    initial_hits = checkpoint_and_cleanup(
        _top_k(
            probe_cells(rows.withColumn("floor", F.lit(-np.inf)), first_pass=True), k
        )
    )
    lower_bounds = (
        initial_hits.where(F.col("rank") == k)
        .select("query_id", "score")
        .toDF("id", "floor")
    )
    remaining_hits = probe_cells(
        rows.join(lower_bounds, "id", "left").fillna(-np.inf, ["floor"]),
        first_pass=False,
    )
    return _top_k(initial_hits.drop("rank").unionByName(remaining_hits), k)


def search_shard(
    members: np.ndarray,
    pivot: np.ndarray,
    queries: np.ndarray,
    k: int,
    skip_own_id: bool,
) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], int]:
    """Search one shard for each query's top-k hits that meet its score lower bound.

    Return the hits as (query ids, vector ids, scores), along with the number of pairs scored.
    Internally, hits are encoded as ``score - 1j * id_rank``, so NumPy's lexicographic ordering of
    complex numbers ranks them by score and breaks ties in favour of the smaller id.
    """
    radii = members["key"]
    vectors = np.ascontiguousarray(members["vector"])
    sorted_ids = np.sort(members["id"])
    id_ranks = np.searchsorted(sorted_ids, members["id"])
    distance = _distances(queries["vector"], pivot[np.newaxis])[:, 0]
    norms = _squared_norms(queries["vector"]) + _squared_norms(vectors).max()
    lower_bounds = queries["key"].copy()
    top_hits = np.full((len(queries), k), -np.inf, complex)
    n_scored = 0

    # Scan the annuli outward from each query's own radius, then inward.
    annuli = [
        slice(start, start + _ANNULUS_ROWS)
        for start in range(0, len(radii), _ANNULUS_ROWS)
    ]
    for outward, annulus in [
        *((True, a) for a in annuli),
        *((False, a) for a in annuli[::-1]),
    ]:
        inner, outer = radii[annulus][[0, -1]]
        meets_bound = _score_upper_bound(norms, distance, inner, outer) >= lower_bounds
        active = np.flatnonzero(meets_bound & ((distance <= outer) == outward))
        scores = queries["vector"][active] @ vectors[annulus].T
        n_scored += scores.size
        if skip_own_id:
            scores[queries["id"][active, np.newaxis] == members["id"][annulus]] = (
                -np.inf
            )
        has_hit = scores.max(axis=1) >= lower_bounds[active]
        active = active[has_hit]
        hits = np.hstack([top_hits[active], scores[has_hit] - 1j * id_ranks[annulus]])
        top_hits[active] = np.partition(hits, -k, axis=1)[:, -k:]
        lower_bounds[active] = np.maximum(
            lower_bounds[active], top_hits[active, 0].real
        )

    query_idx, hit_idx = np.nonzero(
        np.isfinite(top_hits.real) & (top_hits.real >= lower_bounds[:, np.newaxis])
    )
    results = top_hits[query_idx, hit_idx]
    return (
        queries["id"][query_idx],
        sorted_ids[(-results.imag).astype(int)],
        results.real,
    ), n_scored


def _score_upper_bound(
    norms: np.ndarray, distance: np.ndarray, inner: float, outer: float
) -> np.ndarray:
    """Return an upper bound on each query's scores within an annulus.

    ``norms`` must be at least the sum of the query's and the indexed vector's squared norms.
    """
    min_distance = np.maximum(0, np.maximum(inner - distance, distance - outer))
    return (norms - min_distance**2) / 2 + _TOLERANCE * (norms + distance**2 + outer**2)


def _route_queries(
    queries: DataFrame, pivots: np.ndarray, cells: pd.DataFrame, first_pass: bool
) -> DataFrame:
    """Return one row per shard and query block, holding the queries that must probe that shard."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in (block.values for batch in batches for block in batch["queries"]):
            ids, lower_bounds, vectors = block.flatten()
            query_records = records(
                ids.to_numpy(),
                lower_bounds.to_numpy(),
                _to_matrix(vectors, pivots.shape[1]),
            )
            distances = _distances(query_records["vector"], pivots)
            norms = _squared_norms(query_records["vector"])
            nearest = distances.argmin(axis=1)
            for cell in cells.itertuples():
                distance = distances[:, cell.pivot]
                upper_bounds = _score_upper_bound(
                    norms + cell.norm, distance, cell.inner, cell.outer
                )
                routed = query_records[
                    ((nearest == cell.pivot) == first_pass)
                    & (upper_bounds >= query_records["key"])
                ]
                if len(routed):
                    yield [cell.cell], [cell.pivot], [cell.n_shards], [routed.tobytes()]

    block_queries = F.collect_list(F.struct("id", "floor", "vector")).alias("queries")
    schema = "cell int, pivot int, n_shards long, queries binary"
    probes = map_batches(queries.groupBy("block").agg(block_queries), schema, kernel)
    return probes.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))
    )


def _score_shards(
    probes: DataFrame, pivots: np.ndarray, k: int, skip_own_id: bool
) -> DataFrame:
    dtype = _record_dtype(pivots.shape[1])

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for pivot, *buffers in zip(*batch.columns):
                members, queries = (
                    np.frombuffer(buffer.as_py(), dtype) for buffer in buffers
                )
                yield search_shard(
                    members, pivots[pivot.as_py()], queries, k, skip_own_id
                )[0]

    schema = "query_id long, vec_id long, score double"
    return map_batches(probes.select("pivot", "members", "queries"), schema, kernel)


def _top_k(hits: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.select(
        "query_id", F.row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(F.col("rank") <= k)


def _prepare_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    cast_columns = F.col(id_column).cast("long"), F.col(vector_column).cast(
        "array<double>"
    )
    rows = vectors.select(*cast_columns).toDF("id", "vector")
    is_finite = F.forall("vector", lambda component: F.abs(component) < np.inf)
    valid_rows = rows.where(F.col("id").isNotNull() & is_finite)
    return checkpoint_and_cleanup(
        valid_rows.groupBy("id").agg(F.max("vector").alias("vector"))
    )


def _fit_pivots(
    sample: np.ndarray, n_pivots: int, n_bands: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return centroids from a few k-means iterations, and equal-frequency radius band edges."""
    sample = sample if len(sample) else np.zeros((1, sample.shape[1]))
    unique_idx = np.sort(np.unique(sample, axis=0, return_index=True)[1])
    pivots = sample[unique_idx[:n_pivots]]
    for _ in range(8):
        nearest = (_squared_norms(pivots) - 2 * sample @ pivots.T).argmin(axis=1)
        pivots = np.array(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    radii = _distances(sample, pivots).min(axis=1)
    return pivots, np.quantile(radii, np.arange(1, n_bands) / n_bands)


def _record_dtype(dim: int) -> np.dtype:
    return np.dtype([("id", "<i8"), ("key", "<f8"), ("vector", "<f8", (dim,))])


def records(ids: np.ndarray, keys: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Pack ids, keys and vectors into a structured array.

    The key is the radius for an indexed vector and the score lower bound for a query.
    """
    return np.asarray(
        np.rec.fromarrays([ids, keys, vectors], dtype=_record_dtype(vectors.shape[1]))
    )


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to a dense matrix, zero-padding or truncating to ``dim`` columns.

    Truncation is safe because components beyond the index dimension would be multiplied by zero.
    """
    offsets = sizes_to_offsets(vectors.value_lengths().to_numpy())
    rows = offsets_to_segment_ids(offsets)
    columns = np.arange(len(rows)) - offsets[rows]
    in_bounds = columns < dim
    matrix = np.zeros((len(vectors), dim))
    matrix[rows[in_bounds], columns[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return matrix


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.column_stack([_squared_norms(vectors - pivot) for pivot in pivots])
    )
