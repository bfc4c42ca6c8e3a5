"""A hashed maximum-entropy language model, trained on and applied to whole collections.

The probability of a word is that of its class, given hashed features of the
words before it (single words up to three back, and the last two together),
times that of the word within its class. Classes are hashed word endings. The
class weights are trained by gradient updates in every task, which are then
averaged; word counts are exact and cover all training texts.

Within its class a word is likelier the more often the text has used it so far:
its frequency in training counts like ``PRIOR_WORDS`` words of that class read
before the text began. So each text's own subject and style are learned from
its whole history, at any distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridemart.llm.words import BASE, NOT_SPACE, hash_ranges, hash_words, mix, split_words
from ridemart.llm.workspace import Workspace

CLASSES = 48
ENDING_BYTES = 3
#: Rows of the weights: words one, two and three back, the last two together, and one that always holds.
SINGLE, DOUBLE = 1024, 2048
ROWS = 3 * SINGLE + DOUBLE + 1
BATCH_TOKENS = 2048
LEARNING_RATE = 0.3
#: Weight of a class's word frequencies against the words of a text, in words of that class.
PRIOR_WORDS = 64
#: Text whose words share one vocabulary list, in bytes.
BLOCK_BYTES = 1 << 23
#: Hash of the token that ends every text.
END = np.uint64(0x5DEECE66D)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as numbers into the block's own vocabulary, with its counts in training texts."""
    for batch in batches:
        for words in split_words(batch.column("text"), NOT_SPACE, BLOCK_BYTES):
            ends = words.bounds[1:]
            tokens = np.insert(hash_words(words), ends, END)
            endings = hash_ranges(words.data, np.maximum(words.starts, words.ends - ENDING_BYTES), words.ends)
            classes = np.insert((endings % np.uint64(CLASSES - 1)).astype(np.int8) + 1, ends, 0)
            lengths = np.diff(words.bounds) + 1
            rows = batch.slice(words.first, words.last - words.first)
            training = np.repeat(rows.column("training").to_numpy(zero_copy_only=False), lengths)
            vocabulary, first, numbers = np.unique(tokens, return_index=True, return_inverse=True)
            counts = np.bincount(numbers[training], minlength=len(vocabulary))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column("id")),
                    pa.array([rows.column("training").to_pylist()]),
                    pa.array([lengths], pa.list_(pa.int64())),
                    pa.array([numbers.astype(np.uint32).tobytes()]),
                    pa.array([vocabulary.view(np.int64)]),
                    pa.array([classes[first]], pa.list_(pa.int8())),
                    pa.array([counts], pa.list_(pa.int64())),
                ],
                names=["ids", "training", "lengths", "numbers", "words", "classes", "counts"],
            )


def feature_rows(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The five weight rows of each token, from the hashes of all tokens and the lengths of the texts."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    back = []
    for i in (1, 2, 3):
        before = np.zeros(len(words), np.uint64)
        before[i:] = words[:-i]
        before[place < i] = 0
        back.append(before)
    rows = [(mix(h) % np.uint64(SINGLE)).astype(np.int64) + i * SINGLE for i, h in enumerate(back)]
    rows.append((mix(back[0] * np.uint64(BASE) + back[1]) % np.uint64(DOUBLE)).astype(np.int64) + 3 * SINGLE)
    rows.append(np.full(len(words), ROWS - 1))
    return np.stack(rows, axis=1)


def class_chances(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Probabilities of all classes for each token."""
    sums = weights.take(rows[:, 0], axis=0)
    for i in range(1, rows.shape[1] - 1):
        sums += weights.take(rows[:, i], axis=0)
    sums += weights[-1]
    largest = sums
    while largest.shape[1] % 2 == 0:  # halves compared as a whole are quicker than row by row
        half = largest.shape[1] // 2
        largest = np.maximum(largest[:, :half], largest[:, half:])
    sums -= largest.max(axis=1, keepdims=True)
    np.exp(sums, out=sums)
    sums /= sums.sum(axis=1, keepdims=True)
    return sums


def earlier_uses(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How often each token's value stands before it in the same text."""
    size = max(len(values), 1)
    texts = np.repeat(np.arange(len(lengths), dtype=np.int64), lengths)
    place = np.arange(len(values))
    # Value and place in one number: sorting numbers is far quicker than sorting places by value.
    ordered = np.sort((texts * (int(values.max(initial=0)) + 1) + values) * size + place)
    keys = ordered // size
    begins = np.zeros(len(keys), np.int64)
    begins[1:] = np.where(keys[1:] != keys[:-1], place[1:], 0)
    uses = np.empty(len(keys), np.int64)
    uses[ordered - keys * size] = place - np.maximum.accumulate(begins)
    return uses


def _block_tokens(batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    numbers = np.frombuffer(batch.column("numbers")[i].as_py(), np.uint32)
    lengths = batch.column("lengths")[i].values.to_numpy()
    words = batch.column("words")[i].values.to_numpy().view(np.uint64)
    return numbers, lengths, words[numbers], batch.column("classes")[i].values.to_numpy()[numbers]


def _train(start):
    """Weights after one pass over a task's training texts, times their tokens, as one row per weight row."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, squares, seen = start.value.copy(), np.full((ROWS, CLASSES), 1e-6, np.float32), 0
        for batch in batches:
            for i in range(len(batch)):
                _, lengths, words, classes = _block_tokens(batch, i)
                used = np.repeat(np.array(batch.column("training")[i].as_py(), bool), lengths)
                for a in range(0, len(words), 1 << 20):
                    # Texts that a cut divides lose three words of context for three tokens.
                    b = min(a + (1 << 20), len(words))
                    ends = np.cumsum(lengths)
                    inner = ends[(ends > a) & (ends < b)]
                    rows = feature_rows(words[a:b], np.diff(np.concatenate(([a], inner, [b]))))[used[a:b]]
                    wanted = classes[a:b][used[a:b]]
                    for j in range(0, len(rows), BATCH_TOKENS):
                        part, target = rows[j : j + BATCH_TOKENS], wanted[j : j + BATCH_TOKENS]
                        error = class_chances(weights, part)
                        np.negative(error, out=error)
                        error[np.arange(len(part)), target] += 1
                        step = error.sum(axis=0)
                        squares[-1] += step * step
                        weights[-1] += LEARNING_RATE * step / np.sqrt(squares[-1])
                        for column in range(part.shape[1] - 1):
                            # Numbers of 16 bits are sorted in linear time.
                            order = np.argsort(part[:, column].astype(np.uint16), kind="stable")
                            ordered = part[order, column]
                            first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
                            step, touched = np.add.reduceat(error.take(order, axis=0), first, axis=0), ordered[first]
                            squares[touched] += step * step
                            weights[touched] += LEARNING_RATE * step / np.sqrt(squares[touched])
                    seen += len(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(ROWS)), pa.array(np.full(ROWS, float(seen))), *(pa.array(c) for c in (weights.astype(float) * seen).T)],
            names=["row", "tokens", *(f"c{k}" for k in range(CLASSES))],
        )

    return train


def train_class_weights(blocks: DataFrame, class_tokens: np.ndarray, passes: int = 1) -> np.ndarray:
    """Class weights after ``passes`` over all training texts, from class frequencies on; tasks are averaged by their tokens."""
    weights = np.zeros((ROWS, CLASSES), np.float32)
    weights[-1] = np.log((class_tokens + 1) / (class_tokens.sum() + CLASSES))
    columns = [f"c{k}" for k in range(CLASSES)]
    schema = "row long, tokens double, " + ", ".join(f"{c} double" for c in columns)
    for _ in range(passes):
        start = blocks.sparkSession.sparkContext.broadcast(weights)
        trained = blocks.select("training", "lengths", "numbers", "words", "classes").mapInArrow(_train(start), schema)
        total = trained.groupBy("row").agg(F.sum("tokens").alias("tokens"), *(F.sum(c).alias(c) for c in columns)).toPandas().sort_values("row")
        if len(total) and total["tokens"].iloc[0]:
            weights = (total[columns].to_numpy() / total[["tokens"]].to_numpy()).astype(np.float32)
    return weights


def _score(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, class_tokens, unseen, total, distinct = shared.value
        for batch in batches:
            for i in range(len(batch)):
                numbers, lengths, words, classes = _block_tokens(batch, i)
                counts = np.zeros(len(batch.column("words")[i].values))
                known = batch.column("known")[i].values
                if known is not None and len(known):
                    counts[known.field("place").to_numpy()] = known.field("total").to_numpy()
                counts = counts[numbers]
                kind = classes.astype(np.int64)
                within = np.where(counts > 0, counts * (1 - unseen[kind]) / np.maximum(class_tokens[kind], 1), unseen[kind])
                within = (earlier_uses(numbers, lengths) + PRIOR_WORDS * within) / (earlier_uses(kind, lengths) + PRIOR_WORDS)
                chance = np.empty(len(words))
                rows = feature_rows(words, lengths)
                for j in range(0, len(words), BATCH_TOKENS):
                    part = slice(j, j + BATCH_TOKENS)
                    chance[part] = class_chances(weights, rows[part])[np.arange(len(rows[part])), kind[part]]
                begins = np.cumsum(lengths) - lengths
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("ids")[i].values,
                        batch.column("training")[i].values,
                        pa.array(lengths),
                        pa.array(np.add.reduceat((counts > 0).astype(np.int64), begins)),
                        pa.array(np.add.reduceat(np.log10((counts + 1) / (total + distinct + 1)), begins)),
                        pa.array(np.add.reduceat(np.log10(np.maximum(chance, 1e-12) * within), begins)),
                    ],
                    names=["doc_id", "training", "n_tokens", "n_known", "base_score", "score"],
                )

    return score


def score_texts(docs: DataFrame, is_training, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of all texts, by a model of those where ``is_training`` holds.

    One row for each row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens``
    (words and one end), ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (word frequencies with one added) and ``score``. A NULL text
    counts as empty and has its end only. A word not seen in training gets the
    share of words seen once in its class.
    """
    spark = docs.sparkSession
    work = Workspace(spark)
    source = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(is_training(F.col(id_column)), F.lit(True)).alias("training")
    )
    fields = "training array<boolean>, lengths array<long>, numbers binary, words array<long>, classes array<tinyint>, counts array<long>"
    id_type = source.schema["id"].dataType
    schema = T.StructType([T.StructField("ids", T.ArrayType(id_type)), *T.StructType.fromDDL(fields).fields])
    blocks = work.store(source.mapInArrow(_read, schema).withColumn("block", F.monotonically_increasing_id()))

    entries = blocks.select("block", F.posexplode(F.arrays_zip("words", "classes", "counts")).alias("place", "w")).select("block", "place", "w.*")
    vocabulary = work.store(
        entries.where("counts > 0").groupBy("words").agg(F.sum("counts").alias("total"), F.max("classes").alias("class"))
    )
    classes = vocabulary.groupBy("class").agg(F.sum("total").alias("tokens"), F.count_if(F.col("total") == 1).alias("once"), F.count("*").alias("distinct")).collect()
    tokens, unseen = np.zeros(CLASSES), np.full(CLASSES, 0.5)
    for c in classes:
        tokens[c["class"]] = c["tokens"]
        unseen[c["class"]] = min(max(c["once"], 1) / (c["tokens"] + 1), 0.5)
    total, distinct = int(tokens.sum()), sum(c["distinct"] for c in classes)

    shared = spark.sparkContext.broadcast((train_class_weights(blocks, tokens), tokens, unseen, total, distinct))
    known = (
        entries.select("block", "place", "words").join(vocabulary.select("words", "total"), "words")
        .groupBy("block").agg(F.collect_list(F.struct("place", "total")).alias("known"))
    )
    result = T.StructType([T.StructField("doc_id", id_type), *T.StructType.fromDDL("training boolean, n_tokens long, n_known long, base_score double, score double").fields])
    return (
        blocks.drop("counts").join(known, "block", "left")
        .select("ids", "training", "lengths", "numbers", "words", "classes", F.coalesce("known", F.array().cast("array<struct<place:int,total:long>>")).alias("known"))
        .mapInArrow(_score(shared), result)
        .select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(docs, lambda doc_id: F.crc32(doc_id.cast("string")) % 7 != 2)
