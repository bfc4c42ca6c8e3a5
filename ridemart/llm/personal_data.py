"""Personal data in texts: fixed formats, and identifiers found by their surroundings.

E-mail addresses, IP addresses, card and phone numbers are recognised by their
format. They also are seeds: words that stand before many of them become
patterns, patterns lend their confidence to whatever else stands behind them,
and back, over some rounds. Patterns of high confidence then mark identifiers
that no format covers.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridemart.llm.workspace import Workspace

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"[0-9]+")
NOT_DIGIT = re.compile(r"[^0-9]+")
EDGES = "\"'()[]{}<>,;:.!?*#$%&|="

ROUNDS = 3
#: A pattern needs so many different values that are trusted already, and this mean trust of all that follows it.
LEAST_TRUSTED = 5
LEAST_CONFIDENCE = 0.8
#: An identifier without a known format has so many digits at least.
LEAST_DIGITS = 5


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from the left; each starts as early as the one before allows."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def known_formats(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (its place in KINDS) and end of all fixed-format spans, sorted."""
    found = [(a, 0, b) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def mentions(text: str, found: list[tuple[int, int, int]]) -> Iterator[tuple[str, str, int, int, int]]:
    """Pattern (word before, and what divides them), value, kind (-1: unknown), start and end."""
    spans, free = [(a, b, kind) for a, kind, b in found], 0
    for m in NUMBER.finditer(text):
        start, end = m.span()
        if start < free:
            continue
        while start > free and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        free = end
        if sum(map(str.isdigit, text[start:end])) >= LEAST_DIGITS:
            end = start + len(text[start:end].rstrip(EDGES))
            start = end - len(text[start:end].lstrip(EDGES))
            if start < end and not any(a < end and start < b for a, b, _ in spans):
                spans.append((start, end, -1))
    for start, end, kind in spans:
        before = text[max(0, start - 40) : start].rstrip(" \t\"'")
        word = before.rstrip(":=#")
        label = re.search(r"[^\W\d_]+$", word)
        if label:
            yield label[0].lower() + before[len(word) :], text[start:end], kind, start, end


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [f"{k}:" for k in KINDS]
    mention = pa.list_(pa.struct([("pattern", pa.string()), ("value", pa.string()), ("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        counts, bases, others = [], [], []
        for text in batch.column("text").to_pylist():
            found = known_formats(text) if text else []
            counts.append([sum(kind == k for _, kind, _ in found) for k in range(len(KINDS))])
            bases.append([{"start": a, "kind": k, "span": f"{kinds[k]}{a}:{b}"} for a, k, b in found])
            others.append([dict(zip(("pattern", "value", "kind", "start", "end"), x, strict=True)) for x in mentions(text, found)] if text else [])
        span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("span", pa.string())]))
        digests = [hashlib.sha256(",".join(x["span"] for x in b).encode()).hexdigest() for b in bases]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.list_(pa.int64())), pa.array(digests), pa.array(bases, span), pa.array(others, mention)],
            names=["doc_id", "counts", "base_sha256", "base", "mentions"],
        )


def confident_patterns(seen: DataFrame, work: Workspace) -> DataFrame:
    """Patterns and the kind they mark, from ``pattern``, ``value`` and ``kind`` of all mentions.

    A value's confidence is 1 for a known format, else that of its best
    pattern; a pattern's is the mean over its different values. Values learned
    with high confidence support further patterns in the next round.
    """
    links = work.store(seen.groupBy("pattern", F.xxhash64("value").alias("value")).agg(F.max("kind").alias("kind")))
    sizes = links.groupBy("pattern").agg(F.count("*").alias("values"))
    seeds = links.where("kind >= 0").select("value", "kind", F.lit(1.0).alias("trust")).distinct()
    trusted = seeds
    for _ in range(ROUNDS):
        sums = links.select("pattern", "value").join(trusted, "value").groupBy("pattern", "kind").agg(
            F.sum("trust").alias("trust"), F.count_if(F.col("trust") >= LEAST_CONFIDENCE).alias("support")
        )
        patterns = work.store(
            sums.where(F.col("support") >= LEAST_TRUSTED).join(sizes, "pattern").select("pattern", "kind", (F.col("trust") / F.col("values")).alias("trust"))
        )
        learned = links.where("kind < 0").select("pattern", "value").join(patterns, "pattern").groupBy("value", "kind").agg(F.max("trust").alias("trust"))
        trusted = work.store(seeds.union(learned).groupBy("value", "kind").agg(F.max("trust").alias("trust")))
    return patterns.where(F.col("trust") >= LEAST_CONFIDENCE).groupBy("pattern").agg(F.max_by("kind", F.struct("trust", "kind")).alias("like"))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All personal data of each text, as spans ``kind:start:end`` in code points (end exclusive).

    One row for each row of ``docs``: ``doc_id``, ``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``, ``base_sha256`` (hash of the fixed-format spans),
    ``spans`` (all of them, comma-joined, by start) and ``n_found`` (those
    found by context, of the kinds ``like_email`` and so on). A NULL text
    counts as empty; overlapping spans of different kinds all count.
    """
    work = Workspace(docs.sparkSession)
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    added = "counts array<long>, base_sha256 string, base array<struct<start:int,kind:int,span:string>>, "
    added += "mentions array<struct<pattern:string,value:string,kind:int,start:int,end:int>>"
    schema = T.StructType([source.schema["doc_id"], *T.StructType.fromDDL(added).fields])
    read = work.store(source.mapInArrow(_read, schema).withColumn("row", F.monotonically_increasing_id()))
    seen = read.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    kind = F.concat(F.lit("like_"), F.element_at(F.array(*map(F.lit, KINDS)), F.col("like") + 1))
    found = (
        seen.where("kind < 0").join(confident_patterns(seen, work), "pattern")
        .groupBy("row").agg(F.collect_list(F.struct("start", (F.col("like") + len(KINDS)).alias("kind"), F.concat_ws(":", kind, "start", "end").alias("span"))).alias("found"))
    )
    extra = F.coalesce("found", F.array().cast("array<struct<start:int,kind:int,span:string>>"))
    return read.drop("mentions").join(found, "row", "left").select(
        "doc_id",
        *(F.col("counts")[i].alias(f"n_{k}") for i, k in enumerate(KINDS)),
        "base_sha256",
        F.array_join(F.transform(F.array_sort(F.concat("base", extra)), lambda x: x["span"]), ",").alias("spans"),
        F.size(extra).cast("long").alias("n_found"),
    )


def personal_data_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
