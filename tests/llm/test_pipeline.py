"""Stages of the corpus pipeline on small invented tables."""

from __future__ import annotations

import time
from pathlib import Path

from corpus_pipeline import STAGES, drop_benchmark_copies
from ridemart.llm.line_deduplication import remove_repeated_passages
from ridemart.llm.phrase_index import build_index
from ridemart.llm.workspace import Workspace, shared_folder


def test_benchmark_copies_go_by_match(spark, scratch_dir):
    long_item = "one two three four five six seven eight nine ten eleven"
    items = [(1, long_item), (2, "red fox"), (3, "blue whale sings")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    texts = {
        1: f"see {long_item} there", 2: "Red fox!", 3: "blue whale sings. Red fox", 4: "a red fox ran and " * 8,
        5: "one two three four five six seven eight nine", 6: "", 7: None, 8: "the blue whale sings",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id for r in drop_benchmark_copies(spark, docs, scratch_dir).collect()} == {4, 5, 6, 7, 8}


def test_benchmark_stage_keeps_small_rows_and_leaves_no_index(spark, scratch_dir):
    texts = spark.range(400).selectExpr("id as doc_id", "repeat(concat('word', id, ' and more '), 600) as text").coalesce(1)
    index = build_index(texts, Workspace(spark))
    assert index.selectExpr("max(length(positions))").first()[0] < 1_000_000

    spark.createDataFrame([(1, "red fox")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    before = set(Path(shared_folder(spark)).glob("job-*/*"))
    assert drop_benchmark_copies(spark, texts, scratch_dir).count() == 400
    assert len(set(Path(shared_folder(spark)).glob("job-*/*")) - before) == 2


def shuffle_files(spark):
    """Sizes of the shuffle files on disk, by name."""
    found = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    files = [found.apply(i) for i in range(found.size())]
    return {f.getName(): f.length() for f in files if f.getName().startswith("shuffle_")}


def test_stored_tables_leave_no_shuffle_files(spark):
    before = set(shuffle_files(spark))
    Workspace(spark).store(spark.range(1000).selectExpr("id % 100 as k").groupBy("k").count())
    for _ in range(100):  # Spark deletes them in the background
        if not set(shuffle_files(spark)) - before:
            return
        time.sleep(0.1)
    raise AssertionError("shuffle files are left")


def test_only_texts_that_lose_lines_are_shuffled(spark):
    # Made-up texts: 200 different ones of 32,000 characters each, and a passage that three of them share.
    own = "concat_ws(' ', transform(sequence(1, 500), i -> sha2(concat(id, '-', i), 256)))"
    passage = "concat(repeat('said again ', 30), '\n')"
    docs = spark.range(200).selectExpr("id as doc_id", f"concat(if(id in (0, 70, 199), {passage}, ''), {own}) as text")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cleaned = remove_repeated_passages(docs.repartition(4, "doc_id"))
        before = shuffle_files(spark)
        rows = {r.doc_id: r for r in cleaned.selectExpr("doc_id", "removed_lines", "md5(text) as text").collect()}
        moved = sum(size for name, size in shuffle_files(spark).items() if name not in before)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(rows) == 200
    assert sorted(r.removed_lines for r in rows.values() if r.doc_id in (0, 70, 199)) == [0, 1, 1]
    lost = {r.doc_id for r in rows.values() if r.removed_lines}
    plain = {r.doc_id: r.text for r in docs.selectExpr("doc_id", f"md5(if(doc_id in ({', '.join(map(str, lost))}), substring_index(text, '\n', -1), text)) as text").collect()}
    assert {k: r.text for k, r in rows.items()} == plain
    assert moved < 1_000_000


def test_a_stage_deletes_what_the_one_before_it_left(spark, scratch_dir):
    def tables():
        return set(Path(shared_folder(spark)).glob("job-*"))

    stages = dict(STAGES)
    docs = spark.range(30).selectExpr("id as doc_id", "concat('text number ', id, ' of these') as text", "0L as n_chars")
    before = tables()
    lazy = stages["line deduplication"](spark, docs, scratch_dir)
    left = tables() - before
    assert left
    both = stages["near duplicates"](spark, lazy, scratch_dir)
    assert left <= tables()  # its input wasn't stored, so it still reads them
    both.write.parquet(f"{scratch_dir}/stored")
    stored = spark.read.parquet(f"{scratch_dir}/stored")
    last = stages["near duplicates"](spark, stored, scratch_dir)
    assert not left & tables()
    assert last.count() == 30
