"""A positional inverted index of texts, searched for phrases of benchmark items.

The index is a table of blocks. A block covers some neighbouring texts and
holds, for each of their terms, the sorted list of its positions. Every block
answers all phrases for its own texts, so posting lists never travel, and a
term that is everywhere has a list in each block instead of one endless list.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridemart.llm.words import ALPHANUMERIC, hash_words, split_words
from ridemart.llm.workspace import Workspace

#: Positions left free between two texts of a block, so that no match spans both.
GAP = 64
#: Text of one block. Files and batches hold many rows at once, so a row must stay small.
BLOCK_BYTES = 1 << 19
#: Benchmark text searched for in one pass over the index, in bytes; more text means more passes.
PASS_BYTES = 4_000_000


def build_index(docs: DataFrame, work: Workspace, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The stored index of a text column; NULL texts have no terms.

    Columns: ``block``; ``ids``, ``begins`` and ``n_words`` with an entry for
    each text; ``terms`` (64-bit hashes, sorted), ``counts`` and ``positions``
    (one list after the other) as packed integers.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = T.StructType(
        [
            T.StructField("ids", T.ArrayType(source.schema["id"].dataType)),
            T.StructField("begins", T.ArrayType(T.LongType())),
            T.StructField("n_words", T.ArrayType(T.LongType())),
            *(T.StructField(c, T.BinaryType()) for c in ("terms", "counts", "positions")),
        ]
    )
    return work.store(source.mapInArrow(_index_blocks, schema).withColumn("block", F.monotonically_increasing_id()))


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in split_words(batch.column("text"), ALPHANUMERIC, BLOCK_BYTES):
            lengths = np.diff(words.bounds)
            begins = words.bounds[:-1] + GAP * np.arange(len(lengths))
            places = np.arange(len(words.starts)) + GAP * np.repeat(np.arange(len(lengths)), lengths)
            hashes = hash_words(words)
            order = np.argsort(hashes, kind="stable")
            terms, counts = np.unique(hashes[order], return_counts=True)
            ids = batch.column("id").slice(words.first, words.last - words.first)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                    pa.array([begins]),
                    pa.array([lengths]),
                    *(pa.array([x.tobytes()]) for x in (terms, counts.astype(np.uint32), places[order].astype(np.uint32))),
                ],
                names=["ids", "begins", "n_words", "terms", "counts", "positions"],
            )


class Phrases(NamedTuple):
    """Phrases of one length: row numbers of ``terms``, and the item each belongs to."""

    words: np.ndarray
    items: np.ndarray


def phrases_of(texts: list[str | None], window: int) -> tuple[np.ndarray, list[Phrases]]:
    """All runs of ``window`` words of each text; a shorter text is one phrase. With their sorted terms."""
    found: dict[int, list[tuple[np.ndarray, int]]] = {}
    for words in split_words(pa.array(texts, pa.string()), ALPHANUMERIC):
        hashes = hash_words(words)
        for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True), words.first):
            if b > a:
                size = min(window, b - a)
                runs = np.lib.stride_tricks.sliding_window_view(hashes[a:b], size)
                found.setdefault(int(size), []).append((runs, i))
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *(r.ravel() for x in found.values() for r, _ in x)]))
    return terms, [
        Phrases(
            np.searchsorted(terms, np.concatenate([r for r, _ in x])),
            np.concatenate([np.full(len(r), i) for r, i in x]),
        )
        for x in found.values()
    ]


def match_block(
    terms: np.ndarray, counts: np.ndarray, positions: np.ndarray, wanted: np.ndarray, phrases: Phrases, distance: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words of each match, a row for a match, and the matched phrases' rows.

    The rarest term's list gives the candidates; the lists of the other terms,
    each moved by its offset in the phrase, are intersected with it from the
    rarest on. With ``distance``, a match has every term at most that many
    words from the rarest one, in any order.
    """
    if not len(terms) or not len(wanted):
        return np.zeros((0, phrases.words.shape[1]), np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    present = terms[at] == wanted
    begins = np.concatenate(([0], np.cumsum(counts)))[:-1]
    sizes = np.where(present, counts[at], 0)[phrases.words]
    alive = np.flatnonzero(sizes.min(axis=1) > 0)
    order = np.argsort(sizes[alive], axis=1, kind="stable")
    rarest = at[phrases.words[alive, order[:, 0]]]
    lists = counts[rarest]
    phrase = np.repeat(np.arange(len(alive)), lists)
    within = np.arange(len(phrase)) - np.repeat(np.cumsum(lists) - lists, lists)
    anchor = positions[begins[rarest[phrase]] + within]
    postings = (np.repeat(np.arange(len(terms)), counts) << 32) + positions
    found = np.zeros((len(anchor), phrases.words.shape[1]), np.int64)
    found[np.arange(len(anchor)), order[phrase, 0]] = anchor
    for rank in range(1, phrases.words.shape[1]):
        column = order[phrase, rank]
        term = at[phrases.words[alive[phrase], column]] << 32
        low = high = anchor + column - order[phrase, 0]
        if distance is not None:
            low, high = np.maximum(anchor - distance, 0), anchor + distance
        place = np.minimum(np.searchsorted(postings, term + low), len(postings) - 1)
        hit = (low >= 0) & (postings[place] >= term + low) & (postings[place] <= term + high)
        found[np.arange(len(anchor)), column] = postings[place] - term
        phrase, anchor, found = phrase[hit], anchor[hit], found[hit]
    return found, alive[phrase]


def _search(wanted, window: int, distance: int | None):
    """Matches in each block, by text: the positions of words in matches, the matched items, and whether any match has ``window`` words."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_terms, phrase_sets, item_ids = wanted.value
        for batch in batches:
            for i in range(len(batch)):
                terms, counts, positions = (
                    np.frombuffer(batch.column(c)[i].as_py(), kind)
                    for c, kind in (("terms", np.uint64), ("counts", np.uint32), ("positions", np.uint32))
                )
                begins = batch.column("begins")[i].values.to_numpy()
                hits, owners, full = [np.zeros(0, np.int64)], [np.zeros((0, 2), np.int64)], np.zeros(len(begins), bool)
                for phrases in phrase_sets:
                    found, rows = match_block(terms, counts.astype(np.int64), positions.astype(np.int64), query_terms, phrases, distance)
                    if len(rows):
                        text = np.searchsorted(begins, found[:, 0], "right") - 1
                        hits.append(found.ravel())
                        full[text] |= found.shape[1] == window
                        owners.append(np.unique(np.stack((text, phrases.items[rows]), 1), axis=0))
                places = np.unique(np.concatenate(hits))
                owner = np.unique(np.concatenate(owners), axis=0)
                text = np.searchsorted(begins, places, "right") - 1
                touched = np.unique(text)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(touched), batch.column("block")[i].as_py())),
                        pa.array(touched, pa.int32()),
                        pa.array([places[text == t] - begins[t] for t in touched], pa.list_(pa.int64())),
                        pa.array([item_ids[owner[owner[:, 0] == t, 1]] for t in touched], pa.list_(pa.string())),
                        pa.array(full[touched]),
                    ],
                    names=["block", "row", "hits", "items", "full"],
                )

    return search


def find_phrases(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    distance: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    work: Workspace | None = None,
) -> DataFrame:
    """For each text, its words inside phrases of ``items`` (``item_id``, ``text``).

    A phrase is a run of ``window`` words of an item, or the whole of a shorter
    item. Words are runs of digits, letters and non-ASCII characters, in lower
    case. Without ``distance`` a phrase must occur word for word; with it, its
    words may stand in any order up to ``distance`` (at most 64) words from the rarest.

    One row for each text: ``doc_id``, ``n_words``, ``n_hit`` (words in any
    match), ``n_items``, ``items`` (matched ids as sorted strings; a NULL id
    counts for ``n_hit`` alone), ``hits`` (their positions) and ``has_full_run`` (whether
    any match has ``window`` words, not just those of a shorter item). A text or item that is
    NULL or empty matches nothing. The index is stored in ``work``, if given;
    the caller may clear that once the result is stored.
    """
    if distance is not None and distance > GAP:
        raise ValueError(f"distance is at most {GAP}")
    spark = docs.sparkSession
    work = work or Workspace(spark)
    index = build_index(docs, work, id_column, text_column)
    items = work.store(items.select(F.col("item_id").cast("string").alias("item_id"), "text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    matches = []
    for i in range(passes):
        share = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()
        wanted = spark.sparkContext.broadcast((*phrases_of([x.text for x in share], window), np.array([x.item_id for x in share], object)))
        matches.append(
            index.select("block", "begins", "terms", "counts", "positions").mapInArrow(
                _search(wanted, window, distance), "block long, row int, hits array<long>, items array<string>, full boolean"
            )
        )
    matches = (
        reduce(DataFrame.union, matches)
        .groupBy("block", "row")
        .agg(F.flatten(F.collect_list("hits")).alias("hits"), F.flatten(F.collect_list("items")).alias("items"), F.max("full").alias("full"))
    )
    texts = index.select("block", F.posexplode(F.arrays_zip("ids", "n_words")).alias("row", "text"))
    empty = F.array().cast("array<string>")
    return (
        texts.join(matches, ["block", "row"], "left")
        .select(
            F.col("text.ids").alias("doc_id"),
            F.col("text.n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.coalesce("hits", F.array().cast("array<long>")))).alias("hits"),
            F.array_sort(F.array_distinct(F.array_compact(F.coalesce("items", empty)))).alias("items"),
            F.coalesce("full", F.lit(False)).alias("has_full_run"),
        )
        .select(
            "doc_id",
            "n_words",
            F.size("hits").cast("long").alias("n_hit"),
            F.size("items").cast("long").alias("n_items"),
            "items",
            "hits",
            "has_full_run",
        )
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, in runs of 10 words.

    ``items_sha256`` is the hash of the matched item ids, sorted as strings and joined by commas.
    """
    docs, items = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_phrases(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
