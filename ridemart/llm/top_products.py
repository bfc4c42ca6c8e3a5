"""Exact search for the largest inner products, in order of descending length.

Vectors are read longest first. A query skips a block when the product of the
lengths cannot reach its fifth-best score any more; within a block it first
adds up the leading components of an SVD rotation, and bounds the rest by the
lengths of the remainders (Cauchy-Schwarz). Only what could still win gets an
exact integer product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridemart.llm.workspace import Workspace

#: Queries answered in one pass over the vectors; more queries mean more passes.
PASS_QUERIES = 4096
#: The longest vectors, which give every query a first threshold.
SEED_VECTORS = 2048
BLOCK = 1024
LEADING = 16


def quantized(vectors: DataFrame, id_column: str, vector_column: str, steps: int) -> DataFrame:
    """``vec_id``, ``ints`` (floor(steps * x)) and ``size`` (squared length) of the usable vectors."""
    x = F.col(vector_column)
    usable = x.isNotNull() & (F.size(x) > 0) & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (
        vectors.where(usable)
        .select(F.col(id_column).alias("vec_id"), F.transform(x, lambda v: F.floor(v.cast("double") * steps)).alias("ints"))
        .withColumn("size", F.aggregate("ints", F.lit(0.0), lambda a, v: a + v.cast("double") * v))
    )


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of integers, filled up with zeros to ``width``."""
    flat, offsets = column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())
    if len(offsets) and (offsets == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(offsets), width), np.int64)
    out[np.arange(width) < offsets[:, None]] = flat
    return out


def _second_moments(width: int):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = as_matrix(batch.column("ints"), width).astype(float)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["moments"])

    return add_up


def keep_best(best: list[np.ndarray], new: list[np.ndarray], k: int) -> list[np.ndarray]:
    """Merge (query, score, vec_id) columns and keep ``k`` rows of each query, ties to the smaller id."""
    query, score, ids = (np.concatenate(x) for x in zip(best, new, strict=True))
    order = np.lexsort((ids, -score, query))
    query = query[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    order = order[rank < k]
    return [query[rank < k], score[order], ids[order]]


def search_block(ints: np.ndarray, rows: np.ndarray, ids: np.ndarray, queries: dict, floor: np.ndarray) -> list[np.ndarray]:
    """Query number, score and id of every pair of a query and a vector that may reach ``floor``."""
    sizes = np.sqrt((ints.astype(float) ** 2).sum(axis=1))
    active = np.flatnonzero(queries["length"] * sizes.max() * (1 + 1e-9) >= floor)
    turned = ints @ queries["rotation"]
    left = np.sqrt(np.maximum(sizes**2 - (turned**2).sum(axis=1), 0))
    bound = queries["leading"][active] @ turned.T + np.outer(queries["left"][active], left)
    slack = 1e-9 * np.outer(queries["length"][active], sizes) + 1e-6
    query, vector = np.nonzero(bound + slack >= floor[active, None])
    query = active[query]
    score = np.concatenate(
        [np.zeros(0, np.int64)]
        + [(queries["ints"][query[i : i + 65536]] * ints[vector[i : i + 65536]]).sum(axis=1) for i in range(0, len(query), 65536)]
    )
    good = (score >= floor[query]) & (queries["rows"][query] != rows[vector])
    return [query[good], score[good], ids[vector[good]]]


def _search(shared, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        floor, width = queries["floor"].copy(), queries["ints"].shape[1]
        best = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            for i in range(0, len(batch), BLOCK):
                part = batch.slice(i, BLOCK)
                rows, ids = (part.column(c).to_numpy() for c in ("row", "vec_id"))
                found = search_block(as_matrix(part.column("ints"), width), rows, ids, queries, floor)
                best = keep_best(best, found, k)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(floor)) == k)
                floor[full] = np.maximum(floor[full], best[1][np.searchsorted(best[0], full, "right") - 1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(queries["rows"][best[0]]), pa.array(queries["ids"][best[0]]), pa.array(best[2]), pa.array(best[1])],
            names=["query", "query_id", "vec_id", "score"],
        )

    return search


def top_inner_products(
    vectors: DataFrame, is_query, k: int = 5, steps: int = 256, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` largest inner products of every row where ``is_query`` holds with all other rows.

    Components count as ``floor(steps * x)``, so scores are exact integers.
    Columns: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; ties go to
    the smaller id. A vector that is NULL, empty, or holds a NULL or non-finite
    component takes no part, nor does one without an id; a shorter vector
    counts as filled up with zeros. A row that repeats an id is a row of its own.
    """
    spark = vectors.sparkSession
    work = Workspace(spark)
    usable = quantized(vectors.where(F.col(id_column).isNotNull()), id_column, vector_column, steps)
    table = work.store(
        usable.withColumn("asked", F.coalesce(is_query(F.col("vec_id")), F.lit(False)))
        .repartitionByRange(F.desc("size")).sortWithinPartitions(F.desc("size"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    width, asked = table.agg(F.max(F.size("ints")), F.count_if("asked")).first()
    width = width or 1
    moments = table.select("ints").mapInArrow(_second_moments(width), "moments array<double>").toPandas()["moments"]
    rotation = np.linalg.eigh(np.sum([np.zeros(width**2), *moments], axis=0).reshape(width, width))[1][:, ::-1][:, :LEADING]
    seed = table.orderBy(F.desc("size")).limit(SEED_VECTORS).select("row", "vec_id", "ints").toArrow().combine_chunks()

    passes, found = asked // PASS_QUERIES + 1, []
    for i in range(passes):
        share = table.where("asked").where(F.pmod(F.xxhash64("row"), F.lit(passes)) == i).select("row", "vec_id", "ints").toArrow()
        ints = as_matrix(share.column("ints").combine_chunks(), width)
        leading = ints @ rotation
        length = np.sqrt((ints.astype(float) ** 2).sum(axis=1))
        queries = {
            "ints": ints, "rows": share.column("row").to_numpy(), "ids": share.column("vec_id").to_numpy(), "rotation": rotation,
            "leading": leading, "length": length, "left": np.sqrt(np.maximum(length**2 - (leading**2).sum(axis=1), 0)),
        }
        floor = np.full(len(ints), np.iinfo(np.int64).min)
        if len(seed) > k and len(ints):
            scores = ints @ as_matrix(seed.column("ints").combine_chunks(), width).T
            scores[queries["rows"][:, None] == seed.column("row").to_numpy()] = np.iinfo(np.int64).min
            floor = np.sort(scores, axis=1)[:, -k]
        shared = spark.sparkContext.broadcast(queries | {"floor": floor})
        found.append(table.select("row", "vec_id", "ints").mapInArrow(_search(shared, k), "query long, query_id long, vec_id long, score long"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (
        reduce(DataFrame.union, found)
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_inner_products(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), lambda vec_id: vec_id % 50 == 0)
