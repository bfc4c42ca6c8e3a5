"""Near-duplicate texts by min-max hashing of word shingles.

Every permutation of the shingle hashes gives two signature values, the
smallest and the largest, so a signature costs half the hash evaluations of
plain MinHash. Bands of the signature name buckets; texts that share a bucket
are compared by their full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridemart.llm.components import connected_components
from ridemart.llm.words import BASE, NOT_SPACE, hash_shingles, hash_words, mix, split_words
from ridemart.llm.workspace import Workspace

SHINGLE_WORDS = 5
#: Two texts of similarity 0.8 share none of 30 bands of 5 values once in 150,000 times, of 0.85 once in 20 million.
BANDS, BAND_VALUES = 30, 5
PERMUTATIONS = BANDS * BAND_VALUES // 2
MULTIPLIERS = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
MASKS = mix(MULTIPLIERS)
#: Texts compared with one copy of a group's centre in one task.
COMPARED_TOGETHER = 256


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Bucket names of a non-empty shingle set: half from the minima, half from the maxima."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for i in range(0, len(shingles), 2048):
        permuted = (shingles[i : i + 2048] ^ MASKS[:, None]) * MULTIPLIERS[:, None]
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    values = np.concatenate((low, high)).reshape(BANDS, BAND_VALUES)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_VALUES):
        keys = mix(keys * np.uint64(BASE) + values[:, i])
    return keys.view(np.int64)


def _signatures(text_column: str):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row")
            for words in split_words(rows.field(text_column), NOT_SPACE):
                sets = hash_shingles(hash_words(words), words.bounds, SHINGLE_WORDS)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.slice(words.first, words.last - words.first),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets]),
                        pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    ],
                    names=["row", "n_shingles", "content", "bands"],
                )

    return sign


def _similar(percent: int):
    """Keep members whose similarity with the centre read before them is high enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre = None
        for batch in batches:
            a, b = [], []
            nodes = batch.column("node").to_pylist()
            centres = batch.column("centre").to_pylist()
            for words in split_words(batch.column("text"), NOT_SPACE):
                sets = hash_shingles(hash_words(words), words.bounds, SHINGLE_WORDS)
                for row, found in enumerate(sets, words.first):
                    if nodes[row] == centres[row]:
                        centre = found
                        continue
                    at = np.searchsorted(centre, found)
                    at[at == len(centre)] = 0
                    common = int((centre[at] == found).sum())
                    if 100 * common >= percent * (len(centre) + len(found) - common):
                        a.append(nodes[row])
                        b.append(centres[row])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return compare


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch.column("node").to_numpy()
        for words in split_words(batch.column("text"), NOT_SPACE):
            sets = hash_shingles(hash_words(words), words.bounds, SHINGLE_WORDS)
            owners = np.repeat(nodes[words.first : words.last], [len(s) for s in sets])
            yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(np.concatenate(sets).view(np.int64))], names=["node", "shingle"])


def _confirm(texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs (``node``, ``centre``) whose full shingle sets are similar, as edges ``a``, ``b``.

    A centre with many members is sent to several tasks, each with a share of them.
    """
    parts = pairs.groupBy("centre").agg(F.ceil(F.count("*") / COMPARED_TOGETHER).alias("parts"))
    members = pairs.join(parts, "centre").select(
        "node", "centre", F.pmod(F.xxhash64("node"), "parts").alias("part")
    )
    centres = parts.select(
        F.col("centre").alias("node"), "centre", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    )
    return (
        texts.join(members.union(centres).hint("merge"), "node")
        .repartition("centre", "part")
        .sortWithinPartitions("centre", "part", F.col("node") != F.col("centre"))
        .select("node", "centre", "text")
        .mapInArrow(_similar(percent), "a long, b long")
    )


def _links(texts: DataFrame, buckets: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Edges that connect all texts of similarity ``percent`` that share a bucket.

    First every text is compared with one centre of its buckets, the text of
    the smallest number; that joins most groups of near copies in a number of
    comparisons in proportion to their size. Texts still apart from others in a
    bucket are then compared with the one among those that has the fewest
    shingles of its own: where many texts vary one original, that is the text
    closest to it. What is apart after that is compared pair by pair where it
    shares one of its rarest shingles, as all similar texts do. So no link is
    lost, and a large group of loosely similar texts doesn't cost the square of
    its size.
    """
    tried = work.store(
        buckets.join(buckets.groupBy("key").agg(F.min("node").alias("centre")), "key")
        .groupBy("node").agg(F.min("centre").alias("centre")).where("node != centre")
    )
    edges = work.store(_confirm(texts, tried, percent))

    apart = _still_apart(buckets, connected_components(edges, work), work)
    alone = (
        texts.join(apart.select("node").distinct(), "node", "left_semi")
        .mapInArrow(_shingles, "node long, shingle long")
        .groupBy("shingle").agg(F.min("node").alias("node"), F.count("*").alias("texts")).where("texts = 1")
        .groupBy("node").agg(F.count("*").alias("alone"))
    )
    apart = work.store(
        apart.join(alone, "node", "left").fillna(0, ["alone"]).where(f"100 * (n_shingles - alone) >= {percent} * n_shingles")
    )
    closest = apart.groupBy("key").agg(F.min(F.struct("alone", "node", "root")).alias("closest"))
    again = (
        apart.join(closest, "key").where("root != closest.root")
        .groupBy("node").agg(F.min("closest").getField("node").alias("centre"))
    )
    again = work.store(again.join(tried, ["node", "centre"], "left_anti"))
    edges = work.store(edges.union(_confirm(texts, again, percent)))
    tried = tried.union(again)

    apart = _still_apart(apart.drop("root"), connected_components(edges, work), work)
    rarest = _rarest_shingles(texts, apart.select("node", "root").distinct(), percent, work)
    other = rarest.toDF("shingle", "centre", "other", "size", "most")
    rest = (
        rarest.join(other, "shingle")
        .where("node > centre and root != other")
        .where(f"{100 + percent} * least(common, most) >= {percent} * (n_shingles + size)")
        .select("node", "centre").distinct()
    )
    rest = work.store(rest.join(tried, ["node", "centre"], "left_anti"))
    return work.store(edges.union(_confirm(texts, rest, percent)))


def _rarest_shingles(texts: DataFrame, nodes: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """The shingles of each text, from the rarest on, until too few are left for a similar text to share.

    ``common`` counts the shingles from this one on: two texts that share none
    before it have at most so many in common.
    """
    shingles = work.store(texts.join(nodes, "node", "left_semi").mapInArrow(_shingles, "node long, shingle long"))
    ordered = (
        shingles.join(shingles.groupBy("shingle").agg(F.count("*").alias("texts")), "shingle")
        .groupBy("node").agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("ordered"))
    )
    return work.store(
        ordered.select("node", F.size("ordered").cast("long").alias("n_shingles"), F.posexplode("ordered").alias("before", "one"))
        .withColumn("common", F.col("n_shingles") - F.col("before"))
        .where(f"one.texts > 1 and 100 * common >= {percent} * n_shingles")
        .join(nodes, "node")
        .select("one.shingle", "node", "root", "n_shingles", "common")
    )


def _still_apart(buckets: DataFrame, roots: DataFrame, work: Workspace) -> DataFrame:
    """Buckets that hold texts of several components, with each text's ``root``."""
    placed = buckets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return work.store(placed.join(mixed.select("key"), "key", "left_semi"))


def _group(docs: DataFrame, percent: int, id_column: str, text_column: str) -> tuple[DataFrame, DataFrame]:
    """The stored rows of ``docs``, numbered by ``node``, and the group of each: its smallest id and its survivor."""
    kept, work = Workspace(docs.sparkSession), Workspace(docs.sparkSession)
    source = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    schema = T.StructType([source.schema["row"], *T.StructType.fromDDL("n_shingles long, content binary, bands array<long>").fields])
    rows = kept.store(source.mapInArrow(_signatures(text_column), schema).withColumn("node", F.monotonically_increasing_id()))

    contents = work.store(rows.where("n_shingles > 0").groupBy("content").agg(F.min("node").alias("same")))
    firsts = rows.select("node", "n_shingles", "bands").join(contents.select(F.col("same").alias("node")), "node", "left_semi")
    members = firsts.select("node", "n_shingles", F.explode("bands").alias("key"))
    shared = members.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    buckets = work.store(members.join(shared.select("key"), "key", "left_semi"))
    texts = rows.select("node", F.col("row").getField(text_column).alias("text"))
    candidates = work.store(texts.join(buckets.select("node").distinct().hint("merge"), "node"))
    edges = _links(candidates, buckets, percent, work)

    roots = connected_components(edges, work).withColumnRenamed("node", "same")
    placed = kept.store(
        rows.select("node", F.col("row").getField(id_column).alias("id"), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("content")).alias("content"))
        .join(contents, "content", "left")
        .withColumn("same", F.coalesce("same", "node"))
        .join(roots, "same", "left")
        .select("node", "id", "n_shingles", F.coalesce("root", "same").alias("root"))
    )
    work.clear()
    groups = placed.groupBy("root").agg(
        F.min("id").alias("component_id"), F.min(F.struct(F.col("id").isNull(), "id", "node")).getField("node").alias("survivor")
    )
    return rows, placed.join(groups, "root")


def near_duplicate_groups(docs: DataFrame, percent: int = 85, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group texts whose sets of 5-word shingles have a Jaccard similarity of ``percent`` or more.

    One row for each input row: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (the smallest id that can be reached over similar texts,
    its own included) and ``kept`` (``doc_id = component_id``).

    Words are runs of anything but white space, in lower case. A text of fewer
    than five words is one shingle; a NULL or empty text is similar to nothing.
    Rows that repeat an id are separate rows. A NULL id is a component's id only
    if the group has no other, and then ``kept`` is false.
    """
    _, groups = _group(docs.select(id_column, text_column), percent, id_column, text_column)
    return groups.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, percent: int = 85, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each group of similar texts, that of the smallest id."""
    rows, groups = _group(docs, percent, id_column, text_column)
    others = Workspace(docs.sparkSession).store(groups.where("node != survivor").select("node"))
    return rows.select("node", "row").join(others, "node", "left_anti").select("row.*")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, at a similarity of 0.85."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), percent=85)
