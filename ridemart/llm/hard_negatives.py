"""Hard negatives for contrastive training: close to an anchor, but of another label.

Vectors are scanned by dimension, not by row: a block of them is kept as
columns, and every anchor reads the columns in the order of its own largest
components. After each few columns the least and the largest value that the
remaining ones can still add bound every score, and rows that can't matter any
more leave the candidates. Few columns are read for most rows.

Anchors meet vectors in a grid of cells of bounded size, so nothing passes
through the Spark driver and no task holds a whole table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemart.llm.top_products import as_matrix, quantized
from ridemart.llm.workspace import Workspace

#: Vectors and anchors of one cell.
CELL_VECTORS = 16_384
CELL_ANCHORS = 8_192
#: Columns read between two looks at the bounds.
STRIDE = 8


class Columns:
    """Vectors of a cell by dimension, with the range of each dimension."""

    def __init__(self, vectors: np.ndarray):
        self.columns = np.ascontiguousarray(vectors.T)
        self.least, self.largest = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, keep) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``candidates`` that ``keep`` leaves, and their exact products with ``anchor``.

        ``keep(low, high)`` gets bounds on the products of the rows left and
        marks those that may still matter.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor[order] * self.least[order], anchor[order] * self.largest[order]], axis=0)
        low, high = ends.sum(axis=1)
        scores = np.zeros(len(candidates), np.int64)
        for i in range(0, len(order), STRIDE):
            part = order[i : i + STRIDE]
            columns = self.columns[part] if len(candidates) == self.columns.shape[1] else self.columns[np.ix_(part, candidates)]
            scores = scores + anchor[part] @ columns
            low, high = low - ends[0, i : i + STRIDE].sum(), high - ends[1, i : i + STRIDE].sum()
            left = keep(scores + low, scores + high)
            candidates, scores = candidates[left], scores[left]
            if not len(candidates):
                break
        return candidates, scores


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def at_least_kth(k: int):
    """Keep what may be among the ``k`` largest: rows whose upper bound reaches the kth lower bound."""

    def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return high >= np.partition(low, -k)[-k] if len(low) > k else np.ones(len(low), bool)

    return keep


def _numbers(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    return as_matrix(table.column("ints").combine_chunks(), width)


def _same_label(width: int, k: int):
    """The ``k`` best rows of each anchor's own label in a cell."""

    def search(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        out = [[], [], [], []]
        if len(anchors) and len(vectors):
            columns = Columns(_matrix(vectors, width))
            rows, ids, labels = (_numbers(vectors, c) for c in ("row", "vec_id", "label"))
            for anchor, row, label in zip(_matrix(anchors, width), _numbers(anchors, "row"), _numbers(anchors, "label"), strict=True):
                candidates = np.flatnonzero((labels == label) & (rows != row))
                found, scores = columns.scan(anchor, candidates, at_least_kth(k))
                best = best_of(scores, ids[found], k)
                for column, values in zip(out, (np.full(len(best), row), rows[found[best]], ids[found[best]], scores[best]), strict=True):
                    column.append(values)
        return pa.table([np.concatenate([np.zeros(0, np.int64), *c]) for c in out], names=["anchor", "positive", "positive_id", "score"])

    return search


def _other_labels(width: int, k: int, window: tuple[int, int]):
    """The ``k`` best rows of other labels in a cell, in the window of each positive's score."""

    def search(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        out = [[], [], [], []]
        if len(anchors) and len(vectors):
            columns = Columns(_matrix(vectors, width))
            ids, labels = _numbers(vectors, "vec_id"), _numbers(vectors, "label")
            scores_of = anchors.column("scores").to_pylist()
            for anchor, row, label, positives in zip(_matrix(anchors, width), _numbers(anchors, "row"), _numbers(anchors, "label"), scores_of, strict=True):
                # In hundredths, so the limits stay integers.
                limits = [(window[0] * p, window[1] * p) for p in positives]
                least, largest = min(a for a, _ in limits), max(b for _, b in limits)
                keep = lambda low, high, least=least, largest=largest: (100 * high >= least) & (100 * low <= largest)
                found, scores = columns.scan(anchor, np.flatnonzero(labels != label), keep)
                for number, (a, b) in enumerate(limits):
                    inside = np.flatnonzero((100 * scores >= a) & (100 * scores <= b))
                    best = inside[best_of(scores[inside], ids[found[inside]], k)]
                    for column, values in zip(out, (np.full(len(best), row), np.full(len(best), number), ids[found[best]], scores[best]), strict=True):
                        column.append(values)
        return pa.table([np.concatenate([np.zeros(0, np.int64), *c]) for c in out], names=["anchor", "number", "negative_id", "score"])

    return search


def _in_cells(anchors: DataFrame, vectors: DataFrame, search, schema: str, size: tuple[int, int]) -> DataFrame:
    """``search`` over every pair of a part of the anchors and a part of the vectors."""
    across = max(anchors.sparkSession.sparkContext.defaultParallelism, -(-size[1] // CELL_VECTORS))
    down = -(-size[0] // CELL_ANCHORS) or 1

    def part(parts: int):
        return F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int")

    def every(parts: int):
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    # Both sides may come from one table; new names for the columns keep them apart.
    left = anchors.select(*(F.col(c).alias(c) for c in anchors.columns)).withColumn("y", part(down)).withColumn("x", every(across))
    right = vectors.withColumn("x", part(across)).withColumn("y", every(down))
    return left.groupBy("x", "y").cogroup(right.groupBy("x", "y")).applyInArrow(search, schema)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    steps: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """For the best positives of each anchor, the best negatives whose score lies in their window.

    A score is the inner product with the anchor; components count as
    ``floor(steps * x)``, so it is an exact integer. Positives are the
    ``positives`` best other rows of the anchor's label (all, if fewer), negatives
    rows of other labels that score ``window`` percent of the positive. Ties go
    to the smaller id. Columns: ``anchor_id, positive_id, rank`` (from 1),
    ``negative_id, positive_score, negative_score``.

    Rows with a NULL id, label or vector, an empty vector, or a NULL or
    non-finite component take no part; a shorter vector counts as filled up with
    zeros. A row that repeats an id is a row of its own. An anchor without
    positives, or a positive without negatives, gives no rows.
    """
    work = Workspace(vectors.sparkSession)
    labelled = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector"), F.col(label_column).alias("label"))
    labelled = labelled.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    # The label travels as a number that equal labels share.
    usable = quantized(labelled.select(F.struct("vec_id", F.xxhash64("label").alias("label")).alias("id"), "vector"), "id", "vector", steps)
    table = work.store(usable.select("vec_id.*", "ints").withColumn("row", F.monotonically_increasing_id()))
    anchors = table.where(F.coalesce(is_anchor(F.col("vec_id")), F.lit(False)))
    count, width = table.agg(F.count(F.lit(1)), F.max(F.size("ints"))).first()
    size, width = (anchors.count(), count), width or 1

    near = _in_cells(anchors, table, _same_label(width, positives), "anchor long, positive long, positive_id long, score long", size)
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "positive_id", "positive")
    best = work.store(near.withColumn("number", F.row_number().over(order) - 1).where(F.col("number") < positives))
    scores = best.groupBy(F.col("anchor").alias("row")).agg(F.sort_array(F.collect_list(F.struct("number", "score"))).alias("scores"))
    asked = anchors.join(scores.select("row", "scores.score"), "row").withColumnRenamed("score", "scores")

    far = _in_cells(asked, table, _other_labels(width, negatives, window), "anchor long, number long, negative_id long, score long", size)
    order = Window.partitionBy("anchor", "number").orderBy(F.desc("negative_score"), "negative_id")
    ranked = far.withColumnRenamed("score", "negative_score").withColumn("rank", F.row_number().over(order))
    named = anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    return (
        ranked.where(F.col("rank") <= negatives)
        .join(best.withColumnRenamed("score", "positive_score"), ["anchor", "number"])
        .join(named, "anchor")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
