"""From raw documents to token ids: the stages that turn a collection into training data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.llm.line_deduplication import remove_repeated_passages
from ridemart.llm.near_duplicates import without_near_duplicates
from ridemart.llm.phrase_index import find_phrases
from ridemart.llm.piece_transducer import encode_texts
from ridemart.llm.toxicity import learn_from_labels
from ridemart.llm.workspace import Workspace, opened_workspaces


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.5, by a model of the labelled ones."""
    model = learn_from_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = model.score(docs.select(F.struct("*").alias("row"), "text"))
    return scored.where("score < 0.5").select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of 50 words or more left in one place only; documents of nothing else but copies go."""
    cleaned = remove_repeated_passages(docs).where("removed_lines = 0 or text is null or trim(text) != ''")
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_duplicates(docs, percent=80)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten words in a row of a benchmark item, and don't consist of shorter items.

    An item of one to nine words may occur in any text by chance, so it only
    counts where a document has no other words than those of such items.
    """
    kept, work = Workspace(spark), Workspace(spark)
    rows = kept.store(docs.select(F.struct("*").alias("row")).withColumn("place", F.monotonically_increasing_id()))
    texts = rows.select("place", F.col("row.text").alias("text"))
    found = find_phrases(texts, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column="place", work=work)
    copies = found.where(F.col("has_full_run") | ((F.col("n_hit") > 0) & (F.col("n_hit") == F.col("n_words")))).select(F.col("doc_id").alias("place"))
    copies = kept.store(copies)
    work.clear()
    return rows.join(copies, "place", "left_anti").select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their piece ids, and whether these decode to the very same text."""
    return encode_texts(docs, decoding=True).withColumn("exact", F.col("decoded") == F.col("text")).drop("decoded")


#: Workspaces of the stage that ran last; its result may still read them.
_left: list[Workspace] = []


def _clear_left(spark: SparkSession, docs: DataFrame) -> None:
    """Delete the tables that the last stage left, unless ``docs`` reads one of them."""
    ours = [w for w in _left if w.spark is spark]
    files = docs.inputFiles() if ours else []
    if any(w.folder.rpartition("/")[2] in file for w in ours for file in files):
        return
    for work in ours:
        work.clear()
    _left.clear()


def _in_turn(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """``stage`` as one of a sequence, in which each result is stored before the next stage starts.

    What the stage before it kept for its result is then deleted, so disk is taken for one stage at a time.
    """

    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        _clear_left(spark, docs)
        with opened_workspaces() as opened:
            result = stage(spark, docs, sf_dir)
        _left.extend(opened)
        return result

    return run_stage


STAGES = [
    ("toxicity", _in_turn(drop_toxic)),
    ("line deduplication", _in_turn(drop_repeated_passages)),
    ("near duplicates", _in_turn(drop_near_duplicates)),
    ("benchmark decontamination", _in_turn(drop_benchmark_copies)),
    ("pieces", _in_turn(encode_pieces)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is stored for the next stage, and then deleted."""
    work = Workspace(spark)
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for _, stage in STAGES:
        docs = work.store(stage(spark, docs, sf_dir))
        if before is not None:
            work.drop(before)
        before = docs
    _clear_left(spark, docs)
    return docs
