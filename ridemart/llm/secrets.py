"""Secrets in texts: fixed formats, and random strings told by two Markov models.

Both models give the probability of each character after the one before: one
for random strings, one for ordinary identifiers. A token whose log-likelihood
ratio is high enough is a secret. Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"(AKIA[A-Z0-9]{14,})"
HEX = r"([0-9a-f]{16,})"
#: Kinds in the order of equal starts: their format, and the least length of the secret in a match.
FORMATS = {"assign": (ASSIGN, 12), "access": (ACCESS, 18), "hex": (HEX, 16)}

#: Strings that the models judge.
TOKEN = r"([A-Za-z0-9+/_-]{20,})"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"
#: Least log-likelihood ratio of a token, as the mean over its pairs of characters.
LEAST_RATIO = 1.2
#: Words of which the labelled samples of ordinary identifiers are made.
NAME_PARTS = (
    "user account order item total price count index value name type status list map key file path config option default service client server "
    "request response handler manager factory builder driver booking offer report daily weekly event stream batch table column row schema version "
    "message error warning debug update delete create insert select filter group window session context parser format output input buffer"
).split()
SPANS = "array<struct<start:int,kind:int,span:string>>"


def matches(text: Column, pattern: str) -> Column:
    """All matches from the left as an array of ``start`` (in code points) and ``hit``.

    Matches and the text between them take turns, so adding up their lengths gives each start.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,hit:string>>")
    parts = F.zip_with(hits, F.split(text, pattern, -1), lambda hit, gap: F.struct(hit.alias("hit"), F.char_length(gap).alias("gap")))
    walk = F.aggregate(
        F.filter(parts, lambda x: x["hit"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("all")),
        lambda a, x: F.struct(
            (a["at"] + x["gap"] + F.char_length(x["hit"])).alias("at"),
            F.concat(a["all"], F.array(F.struct((a["at"] + x["gap"]).alias("start"), x["hit"].alias("hit")))).alias("all"),
        ),
    )
    return F.when(text.rlike(pattern), walk["all"]).otherwise(none)


def long_enough(found: Column, pattern: str, least: int) -> Column:
    """Matches whose secret, the group of the pattern, has ``least`` characters or more."""
    return F.filter(found, lambda x: F.char_length(F.regexp_extract(x["hit"], pattern, 1)) >= least)


def as_spans(found: Column, kind: int, name: str) -> Column:
    return F.transform(
        found,
        lambda x: F.struct(
            x["start"].alias("start"), F.lit(kind).alias("kind"),
            F.concat_ws(":", F.lit(name), x["start"], x["start"] + F.char_length(x["hit"])).alias("span"),
        ),
    )


def labelled_samples(spark: SparkSession, samples: int = 4000) -> DataFrame:
    """``text`` and ``random``: random strings of several alphabets, and identifiers in several styles."""
    alphabets = F.array(*map(F.lit, (ALPHABET[:62], ALPHABET[:64], ALPHABET[26:62], ALPHABET)))
    letters, style = F.element_at(alphabets, (F.col("id") % 4 + 1).cast("int")), F.col("id") % 4

    def draw(i: Column, size: Column) -> Column:
        return F.pmod(F.xxhash64("id", i), size).cast("int") + 1

    places, words = F.sequence(F.lit(1), F.lit(32)), F.array(*map(F.lit, NAME_PARTS))
    string = F.array_join(F.transform(places, lambda i: F.substr(letters, draw(i, F.char_length(letters)), F.lit(1))), "")
    parts = F.transform(F.slice(places, 1, 4), lambda i: F.element_at(words, draw(i, F.size(words))))
    name = (
        F.when(style == 0, F.array_join(parts, "_"))
        .when(style == 1, F.array_join(F.transform(parts, F.initcap), ""))
        .when(style == 2, F.upper(F.array_join(parts, "_")))
        .otherwise(F.concat_ws("/", F.array_join(parts, "-"), F.col("id") % 2000))
    )
    ids = spark.range(samples)
    return ids.select(string.alias("text"), F.lit(True).alias("random")).union(ids.select(name, F.lit(False)))


def train_markov_models(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of each pair of characters, row by row of the alphabet.

    ``samples`` has the columns ``text`` and ``random``. A pair counts half a
    time more than it occurs. The table's size depends on the alphabet alone.
    """

    def place(i: Column) -> Column:
        return F.instr(F.lit(ALPHABET), F.substr("text", i, F.lit(1)))

    pairs = samples.where(F.char_length("text") > 1).select(
        "random", "text", F.explode(F.sequence(F.lit(1), F.char_length("text") - 1)).alias("i")
    )
    counted = pairs.groupBy("random", place(F.col("i")).alias("a"), place(F.col("i") + 1).alias("b")).count()
    counts = {(r["random"], r["a"], r["b"]): r["count"] + 0.5 for r in counted.where("a > 0 and b > 0").collect()}
    every = range(1, len(ALPHABET) + 1)

    def chances(random: bool) -> list[float]:
        rows = [[counts.get((random, a, b), 0.5) for b in every] for a in every]
        return [x / sum(row) for row in rows for x in row]

    return [log(p / q) for p, q in zip(chances(True), chances(False), strict=True)]


def log_ratio(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a token of characters of the alphabet."""
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    places = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    places = F.filter(places, lambda p: p > 0)
    pairs = F.zip_with(F.slice(places, F.lit(1), F.size(places) - 1), F.slice(places, F.lit(2), F.size(places) - 1), lambda a, b: (a - 1) * len(ALPHABET) + b)
    return F.aggregate(pairs, F.lit(0.0), lambda total, pair: total + F.element_at(table, pair)) / F.size(pairs)


def find_secrets(docs: DataFrame, ratios: list[float] | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All secrets of each text, as spans ``kind:start:end`` in code points (end exclusive).

    One row for each row of ``docs``: ``doc_id``, ``n_assign``, ``n_access``,
    ``n_hex``, ``base_sha256`` (hash of the fixed-format spans), ``spans`` (all
    of them, comma-joined, by start) and ``n_random`` (spans that only the
    models found). ``ratios`` come from ``train_markov_models``; without them,
    the models learn from ``labelled_samples``. A NULL text counts as empty.
    """
    ratios = ratios or train_markov_models(labelled_samples(docs.sparkSession))
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = {}
    for number, (kind, (pattern, least)) in enumerate(FORMATS.items()):
        found[kind] = as_spans(long_enough(matches(text, pattern), pattern, least), number, kind)
    judged = F.filter(matches(text, TOKEN), lambda x: log_ratio(x["hit"], ratios) >= LEAST_RATIO)
    rows = docs.select(F.col(id_column).alias("doc_id"), *(c.alias(k) for k, c in found.items()), as_spans(judged, len(FORMATS), "random").alias("judged"))
    ends = F.transform(F.concat(*FORMATS), lambda x: F.struct(x["start"].alias("start"), F.element_at(F.split(x["span"], ":"), 3).cast("int").alias("end")))
    new = F.filter(
        "judged",
        lambda x: ~F.exists("taken", lambda t: (t["start"] < F.element_at(F.split(x["span"], ":"), 3).cast("int")) & (x["start"] < t["end"])),
    )
    rows = rows.withColumn("taken", ends).withColumn("new", new)

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(spans), lambda x: x["span"]), ",")

    return rows.select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in FORMATS),
        F.sha2(joined(F.concat(*FORMATS)), 256).alias("base_sha256"),
        joined(F.concat(*FORMATS, "new")).alias("spans"),
        F.size("new").cast("long").alias("n_random"),
    )


def secrets_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
