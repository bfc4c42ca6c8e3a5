"""Toxicity of texts: gradient-boosted trees over a few dense features.

The lexicon (words, and beginnings of words, that labelled toxic texts have and
clean ones lack) is learned from one part of the labelled texts, the trees from
a second and the isotonic calibration from a third.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridemart.llm.words import ALPHANUMERIC, LOWER, UNCHANGED, byte_column, hash_ranges, split_words
from ridemart.llm.workspace import Workspace

#: Labelled texts used at most, chosen by a hash of their ids.
LABELLED_TEXTS = 20_000
#: Entries of the lexicon at most, the most telling ones first.
LEXICON_ENTRIES = 5_000
#: A lexicon entry is this many times likelier in a toxic text than in a clean one.
LEAST_RATIO = 8.0
STEM_BYTES = 4
NEAR_WORDS = 6

#: Words that address the reader, in English, French, German and Spanish.
SECOND_PERSON = ["you", "your", "yours", "yourself", "u", "ur", "tu", "te", "toi", "vous", "votre", "du", "dich", "dir", "dein", "ihr", "euch", "usted", "ustedes", "ti"]

#: Digits and signs that stand in for letters.
DISGUISED = LOWER.copy()
DISGUISED[[ord(c) for c in "0134578@$!|"]] = [ord(c) for c in "oieastbasil"]
IN_DISGUISE = ALPHANUMERIC.copy()
IN_DISGUISE[[ord(c) for c in "@$!|*"]] = True

LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True
CAPITALS = np.zeros(256, bool)
CAPITALS[65:91] = True
MARKS = np.zeros(256, bool)
MARKS[[ord(c) for c in "!?"]] = True
SIGNS = np.zeros(256, bool)
SIGNS[33:48] = SIGNS[58:65] = SIGNS[91:97] = SIGNS[123:127] = True


def word_keys(words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and of their first bytes."""
    stems = np.minimum(words.starts + STEM_BYTES, words.ends)
    return hash_ranges(words.data, words.starts, words.ends), hash_ranges(words.data, words.starts, stems) ^ np.uint64(1)


def _distinct_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        for words in split_words(batch.column("text"), ALPHANUMERIC):
            keys, stems = word_keys(words)
            rows = np.repeat(np.arange(words.last - words.first), np.diff(words.bounds))
            pairs = np.unique(np.stack((np.tile(rows, 2).astype(np.uint64), np.concatenate((keys, stems))), 1), axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[:, 1].view(np.int64)), pa.array(toxic[words.first + pairs[:, 0].astype(int)])], names=["entry", "toxic"]
            )


def learn_lexicon(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, sorted, and weights (log ratios) of words and stems that mark toxic texts."""
    n_toxic, n_clean = (x or 0 for x in labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first())
    ratio = ((F.col("bad") + 0.5) / (n_toxic + 1)) / ((F.col("good") + 0.5) / (n_clean + 1))
    found = (
        labelled.mapInArrow(_distinct_keys, "entry long, toxic int")
        .groupBy("entry").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
        .where("bad >= 3").withColumn("ratio", ratio).where(F.col("ratio") >= LEAST_RATIO)
        .orderBy(F.desc(F.col("bad") * F.log("ratio")), "entry").limit(LEXICON_ENTRIES)
        .select("entry", F.log("ratio").alias("weight")).toPandas().sort_values("entry")
    )
    entries = found["entry"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(entries)
    return entries[order], found["weight"].to_numpy(float)[order]


def weigh(keys: np.ndarray, lexicon: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    entries, weights = lexicon
    if not len(entries):
        return np.zeros(len(keys))
    at = np.minimum(np.searchsorted(entries, keys), len(entries) - 1)
    return np.where(entries[at] == keys, weights[at], 0.0)


def features(texts: pa.Array, lexicon: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A row of numbers for each text."""
    you = np.sort(np.concatenate([word_keys(w)[0] for w in split_words(pa.array(SECOND_PERSON), ALPHANUMERIC)]))
    data, offsets = byte_column(texts)
    out = []
    for plain, masked in zip(split_words(texts, ALPHANUMERIC), split_words(texts, IN_DISGUISE, fold=DISGUISED), strict=True):
        raw = UNCHANGED[data[offsets[plain.first] : offsets[plain.last]]]
        rows = offsets[plain.first : plain.last + 1] - offsets[plain.first]

        def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0.0], np.cumsum(values, dtype=float)))[bounds])

        keys, stems = word_keys(plain)
        weight, stem_weight = weigh(keys, lexicon), weigh(stems, lexicon)
        hidden = weigh(word_keys(masked)[0], lexicon)
        n = np.diff(plain.bounds)
        share = 1.0 / np.maximum(n, 1)
        address = np.isin(keys, you)
        near = np.concatenate(([0], np.cumsum(address)))
        places = np.arange(len(keys))
        close = near[np.minimum(places + NEAR_WORDS, len(keys))] - near[np.maximum(places - NEAR_WORDS, 0)] > 0
        letters = np.maximum(per_text(LETTERS[raw], rows), 1)
        hits = per_text(weight > 0, plain.bounds)
        inner = np.zeros(len(raw), bool)
        inner[1:-1] = LETTERS[raw[:-2]] & ~LETTERS[raw[1:-1]] & (raw[1:-1] > 32) & LETTERS[raw[2:]]
        out.append(
            np.stack(
                (
                    hits, hits * share, per_text(weight, plain.bounds), per_text(weight, plain.bounds) * share,
                    per_text(stem_weight > 0, plain.bounds) * share, per_text(stem_weight, plain.bounds) * share,
                    per_text((weight > 0) & close, plain.bounds) * share, per_text(address, plain.bounds) * share,
                    np.maximum(per_text(hidden > 0, masked.bounds) - hits, 0), per_text(inner, rows) * share,
                    per_text(CAPITALS[raw], rows) / letters, per_text(MARKS[raw], rows) * share, per_text(SIGNS[raw], rows) * share,
                    np.log1p(n),
                ),
                axis=1,
            )
        )
    return np.concatenate(out) if out else np.zeros((0, 14))


def _with_features(shared):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = features(batch.column("text"), shared.value)
            column = pa.ListArray.from_arrays(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), found.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("row"), column], names=["row", "numbers"])

    return add


class ToxicityModel:
    """Lexicon, trees and calibration, learned from labelled texts.

    ``labelled`` has the columns ``id``, ``text`` and ``toxic`` (0 or 1); rows
    without a label are left out.
    Without texts of both kinds, every score is the share of toxic ones.
    """

    def __init__(self, labelled: DataFrame):
        self.spark = labelled.sparkSession
        work = Workspace(self.spark)
        part = F.pmod(F.xxhash64(F.lit("part"), "id"), F.lit(10))
        sample = work.store(
            labelled.where("toxic in (0, 1)").select("id", "text", F.col("toxic").cast("int").alias("toxic"))
            .withColumn("part", part)
            .repartition(self.spark.sparkContext.defaultParallelism)
        )
        words, trees, steps = (sample.where(c) for c in ("part < 4", "part between 4 and 7", "part > 7"))
        counts = [[x or 0 for x in t.agg(F.sum("toxic"), F.count("*")).first()] for t in (words, trees, steps)]
        self.share = sum(c[0] for c in counts) / max(sum(c[1] for c in counts), 1)
        self.lexicon = self.spark.sparkContext.broadcast(learn_lexicon(words.select("text", "toxic")))
        self.trees = self.steps = None
        if all(0 < toxic < total for toxic, total in counts):
            learn = lambda rows: work.store(self._vectors(rows.select(F.struct("toxic").alias("row"), "text")).select("row.toxic", "vector"))
            self.trees = GBTClassifier(featuresCol="vector", labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=7).fit(learn(trees))
            self.steps = IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(self._raw(learn(steps)))

    def _vectors(self, rows: DataFrame) -> DataFrame:
        schema = T.StructType([rows.schema["row"], T.StructField("numbers", T.ArrayType(T.DoubleType()))])
        return rows.mapInArrow(_with_features(self.lexicon), schema).withColumn("vector", array_to_vector("numbers"))

    def _raw(self, vectors: DataFrame) -> DataFrame:
        return self.trees.transform(vectors).withColumn("raw", vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")

    def score(self, texts: DataFrame) -> DataFrame:
        """``row`` and ``score`` (0 to 1) for each ``row`` and ``text``; a NULL text counts as empty."""
        if self.trees is None:
            return texts.select("row", F.lit(float(self.share)).alias("score"))
        scored = self.steps.transform(self._raw(self._vectors(texts)))
        return scored.select("row", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("score"))


def is_held_out(doc_id) -> F.col:
    """A fifth of all ids, never used for learning."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from labelled documents that are not held out, ``LABELLED_TEXTS`` at most.

    The labels are chosen first; so few of them can be sent to every task, and no text moves.
    """
    marked = labels.where("toxic is not null").where(~is_held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = F.broadcast(marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_TEXTS))
    return ToxicityModel(docs.join(chosen, "doc_id").select(F.col("doc_id").alias("id"), "text", chosen["toxic"]))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted``."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = learn_from_labels(docs, labels)
    return model.score(docs.select(F.struct("doc_id").alias("row"), "text")).select(
        "row.doc_id",
        F.coalesce(is_held_out(F.col("row.doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
