"""Removal of passages that stand in a collection more than once.

A chunk is a run of whole lines. A rolling hash over line hashes names it, and
both of its boundaries depend on nothing but its own lines: from every line a
chunk runs forward, and to every line one runs back, until it has enough words.
A repeated passage thus gives the same chunks wherever it stands, whatever
precedes or follows it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridemart.llm.words import NOT_SPACE, UNCHANGED, Words, hash_spans, hash_words, split_words
from ridemart.llm.workspace import Workspace

IN_LINE = np.ones(256, bool)
IN_LINE[10] = False
#: Bytes of a digest; texts of equal digests are taken as equal byte for byte.
DIGEST = 16


def chunk_spans(words_in_line: np.ndarray, bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last (exclusive) line of every chunk of texts with the lines ``bounds``."""
    total = np.concatenate(([0], np.cumsum(words_in_line)))
    lines = np.arange(len(words_in_line))
    text = np.searchsorted(bounds, lines, "right") - 1
    forward = np.searchsorted(total, total[:-1] + min_words)
    ahead = forward <= bounds[text + 1]
    back = np.searchsorted(total, total[1:] - min_words, "right") - 1
    behind = (back >= bounds[text]) & (total[1:] >= min_words)
    spans = np.concatenate(
        (np.stack((lines[ahead], forward[ahead]), 1), np.stack((back[behind], lines[behind] + 1), 1))
    )
    spans = np.unique(spans, axis=0)
    return spans[:, 0], spans[:, 1]


def line_digests(lines: Words) -> bytes:
    """The digests of all lines, one after the other."""
    data = lines.data.tobytes()
    return b"".join(hashlib.blake2b(data[a:b], digest_size=DIGEST).digest() for a, b in zip(lines.starts.tolist(), lines.ends.tolist(), strict=True))


def _chunks(min_words: int):
    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column("node").to_numpy()
            texts = batch.column("text")
            both = (split_words(texts, IN_LINE, fold=UNCHANGED), split_words(texts, NOT_SPACE))
            for lines, words in zip(*both, strict=True):
                counts = np.searchsorted(words.starts, lines.ends) - np.searchsorted(words.starts, lines.starts)
                first, last = chunk_spans(counts, lines.bounds, min_words)
                row = np.searchsorted(lines.bounds, first, "right") - 1
                digests = line_digests(lines)
                spans = zip((first * DIGEST).tolist(), (last * DIGEST).tolist(), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hash_spans(hash_words(lines), first, last).view(np.int64)),
                        pa.array([hashlib.blake2b(digests[a:b], digest_size=DIGEST).digest() for a, b in spans], pa.binary()),
                        pa.array(nodes[lines.first + row]),
                        pa.array(first - lines.bounds[row]),
                        pa.array(last - lines.bounds[row]),
                    ],
                    names=["chunk", "digest", "node", "first", "last"],
                )

    return of_texts


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = batch.column("text").to_pylist(), []
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            gone, held = ({n for s in spans or () if s["stays"] == stays for n in range(s["first"], s["last"])} for stays in (False, True))
            gone -= held
            removed.append(len(gone))
            if gone:
                kept, n = [], 0
                for line in texts[i].split("\n"):
                    if not line or n not in gone:
                        kept.append(line)
                    n += bool(line)
                texts[i] = "\n".join(kept)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
            names=["row", "text", "removed_lines"],
        )


def _marked(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` with ``has_copies``: whether their ``node`` is in ``found``.

    Every task gets one bit for each row, so texts that stay as they are needn't be shuffled.
    """
    word, bit = F.expr("node div 64"), F.expr("cast(node % 64 as int)")
    bits = found.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    return (
        rows.join(F.broadcast(bits), word == F.col("word"), "left")
        .select(*rows.columns, (F.getbit(F.coalesce("bits", F.lit(0)), bit) == 1).alias("has_copies"))
    )


def remove_repeated_passages(docs: DataFrame, min_words: int = 50, text_column: str = "text") -> DataFrame:
    """``docs`` with every repeated chunk of lines left in one place only.

    A chunk has ``min_words`` words or more and is as short as whole lines
    allow. Its first copy stays; every other copy that is equal to it byte for
    byte loses its lines, in other texts and in the same one. Where lines recur
    so closely that a copy overlaps the first one, both stay, and no other copy
    takes lines of that first one. All rows stay, a text may become empty, blank
    lines stay, and the column ``removed_lines`` is added (or replaced). NULL
    texts stay NULL.
    """
    kept, work = Workspace(docs.sparkSession), Workspace(docs.sparkSession)
    rows = kept.store(docs.select(F.struct("*").alias("row")).withColumn("node", F.monotonically_increasing_id()))
    texts = rows.select("node", F.col("row").getField(text_column).alias("text"))

    chunks = work.store(
        texts.mapInArrow(_chunks(min_words), "chunk long, digest binary, node long, first long, last long")
        .withColumn("place", F.monotonically_increasing_id())
    )
    origins = (
        chunks.groupBy("chunk").agg(F.min(F.struct("place", "digest", "node", "first", "last")).alias("origin"), F.count("*").alias("copies"))
        .where("copies > 1").select("chunk", "origin")
    )
    # A copy that overlaps the first one shares lines with it, so it names the lines of the first, which are to stay.
    stays = (F.col("node") == F.col("origin.node")) & (F.col("first") < F.col("origin.last"))
    equal = kept.store(
        chunks.join(origins, "chunk").where("place != origin.place and digest = origin.digest")
        .select("node", *(F.when(stays, F.col(f"origin.{c}")).otherwise(F.col(c)).alias(c) for c in ("first", "last")), stays.alias("stays"))
        .distinct()
    )
    work.clear()
    lost = equal.groupBy("node").agg(F.collect_set(F.struct("first", "last", "stays")).alias("spans"))
    schema = T.StructType([rows.schema["row"], T.StructField("text", T.StringType()), T.StructField("removed_lines", T.LongType())])
    marked = _marked(rows, equal)
    text = F.col("row").getField(text_column).alias("text")
    cleaned = marked.where("has_copies").join(lost, "node").select("row", text, "spans").mapInArrow(_without_lines, schema)
    unchanged = marked.where("not has_copies").select("row", text, F.lit(0).cast("long").alias("removed_lines"))
    kept = [F.col("text").alias(c) if c == text_column else F.col("row").getField(c).alias(c) for c in docs.columns if c != "removed_lines"]
    return unchanged.union(cleaned).select(*kept, "removed_lines")


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, each passage of 50 words or more in one place only."""
    return remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
