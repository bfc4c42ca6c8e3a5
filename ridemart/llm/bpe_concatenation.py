"""BPE encoding of texts of any length, joined from separately encoded parts.

A long text is halved until its parts are short, without regard to words. The
parts are encoded in parallel, by as many tasks as there are. Then neighbours
are joined, pairs of parts first, halves of the text last: a window around the
border is encoded anew and grows until it has a token in common with either
side. Two neighbouring tokens of a BPE encoding stay neighbours in any text
that has them in a row, so the joined tokens are those of the whole text.

In shorter texts, each word is encoded once and remembered: no token crosses a
space, nor the border between letters, digits and signs.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridemart.llm.workspace import Workspace

#: Characters of a part. Only longer texts are cut.
PART = 32_768
#: Characters on either side of a border that are encoded anew at first.
WINDOW = 64
#: Words whose tokens a worker remembers, and their greatest length. As many older ones stay until they are not used any more.
REMEMBERED = 200_000
LONGEST_REMEMBERED = 48

#: Contractions, letters, single digits and signs, of ASCII and the letters of Western European
#: languages; a run between spaces that holds any other character stays whole.
WORDS = re.compile(
    r"[\x00-\x08\x0e-\x1f!-\x7fÀ-ÖØ-öø-ÿ]*[^\x00-\x7fÀ-ÖØ-öø-ÿ][^ \t-\r]*"
    r"|'(?:[sStTmMdD]|[rR][eE]|[vV][eE]|[lL][lL])|[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]|[^ \t-\rA-Za-z0-9À-ÖØ-öø-ÿ]+"
)

#: Byte-level vocabularies write a printable Latin-1 byte as its character, and the others as those from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARACTERS = dict(zip((b for b in range(256) if b not in PRINTABLE), range(256, 512), strict=False))


class Tokens(NamedTuple):
    """Tokens of ``text[begin:end]``, with the characters of the text that each one covers."""

    begin: int
    end: int
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def part(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.ids[first:last], self.starts[first:last], self.ends[first:last]


Encode = Callable[[str], tuple[np.ndarray, np.ndarray, np.ndarray]]


def next_border(text: str, place: int) -> int:
    """The first place from ``place`` on where the text can be cut without tearing a composed character."""
    while place < len(text) and (unicodedata.category(text[place])[0] == "M" or "ᄀ" <= text[place] <= "ᇿ"):
        place += 1
    return place


def cut(text: str, size: int, begin: int = 0) -> list[tuple[int, str]]:
    """``text`` halved until each part has at most ``size`` characters, and where each part begins."""
    middle = next_border(text, len(text) // 2)
    if len(text) <= size or middle == len(text):
        return [(begin, text)]
    return cut(text[:middle], size, begin) + cut(text[middle:], size, begin + middle)


def common(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Numbers, in ``a`` and in ``b``, of the tokens that are the same and end where a character does."""
    _, i, j = np.intersect1d(_last_of_characters(a), _last_of_characters(b), assume_unique=True, return_indices=True)
    i, j = np.flatnonzero(_whole(a))[i], np.flatnonzero(_whole(b))[j]
    same = (a.ids[i] == b.ids[j]) & (a.starts[i] == b.starts[j])
    return i[same], j[same]


def _whole(tokens: Tokens) -> np.ndarray:
    """Of several tokens that share a character, only the last one ends with it."""
    return np.append(tokens.starts[1:] >= tokens.ends[:-1], True)[: len(tokens.ids)]


def _last_of_characters(tokens: Tokens) -> np.ndarray:
    return tokens.ends[_whole(tokens)]


def join(text: str, left: Tokens, right: Tokens, encode: Encode, window: int = WINDOW) -> Tokens:
    """Tokens of two neighbouring parts of ``text`` as one."""
    before = after = window
    while True:
        # The window begins with a token of the left side, or with the side itself.
        first = int(np.searchsorted(left.starts, left.end - before))
        begin = int(left.starts[first]) if 0 < first < len(left.ids) else left.begin
        if next_border(text, begin) != begin:
            begin = left.begin
        end = min(next_border(text, right.begin + after), right.end)
        ids, starts, ends = encode(text[begin:end])
        middle = Tokens(begin, end, ids, starts + begin, ends + begin)
        l, from_left = common(left, middle)
        r, to_right = common(right, middle)
        if not len(l) and begin > left.begin:
            before *= 2
            continue
        # Without a common token the window reaches the end of the side, and all of the side is new.
        l, from_left = (l[0] + 1, from_left[0] + 1) if begin > left.begin else (0, 0)
        agreed = to_right >= from_left
        if not agreed.any() and end < right.end:
            before, after = before * 2, after * 2
            continue
        r, to_right = (r[agreed][-1] + 1, to_right[agreed][-1] + 1) if end < right.end else (len(right.ids), len(ids))
        pieces = zip(left.part(0, l), middle.part(from_left, to_right), right.part(r, None), strict=True)
        return Tokens(left.begin, right.end, *(np.concatenate(p) for p in pieces))


def join_all(text: str, parts: list[Tokens], encode: Encode, window: int = WINDOW) -> Tokens:
    """Tokens of all parts as one; neighbours are joined first, halves of the text last."""
    while len(parts) > 1:
        pairs = [join(text, a, b, encode, window) for a, b in zip(parts[::2], parts[1::2], strict=False)]
        parts = pairs + parts[len(parts) // 2 * 2 :]
    return parts[0]


class Vocabulary:
    """Encoder and decoder of one tokenizer file, opened by each worker from its content."""

    def __init__(self, content: str):
        self.content = content
        self.tokenizer = None

    def __reduce__(self):
        return Vocabulary, (self.content,)

    def open(self) -> Vocabulary:
        if self.tokenizer is None:
            # Tasks share the cores already.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            self.tokenizer = Tokenizer.from_str(self.content)
            self.tokenizer.no_truncation()
            self.tokenizer.no_padding()
            special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
            self.between = re.compile("(" + "|".join(map(re.escape, special)) + ")" if special else "(?!)")
            self.strings = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
            #: Ids of each word, as 32-bit integers.
            self.known: dict[str, bytes] = {}
            self.older: dict[str, bytes] = {}
        return self

    def remember(self, words: set[str]) -> dict[str, bytes]:
        """Ids of at least these words."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        known, older, others = self.known, self.older, []
        new = [w for w in words if w not in known]
        tokenize = self.tokenizer.model.tokenize
        for word in new:
            if word in older:
                known[word] = older[word]
            elif (word.isascii() and word.isprintable()) or (word.isalpha() and max(word) <= "ÿ"):
                # Nothing is left to normalise but the case.
                characters = word.lower().encode().decode("latin-1").translate(BYTE_CHARACTERS)
                known[word] = array("i", [t.id for t in tokenize(characters)]).tobytes()
            else:
                others.append(word)
        for word, found in zip(others, self.tokenizer.encode_batch(others, add_special_tokens=False) if others else [], strict=True):
            known[word] = array("i", found.ids).tobytes()
        if new and max(map(len, new)) > LONGEST_REMEMBERED:
            self.known = {w: t for w, t in known.items() if len(w) <= LONGEST_REMEMBERED}
        return known

    def encode_short(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        words = [[] if self.between.search(t) else WORDS.findall(t) for t in texts]
        of = self.remember(set().union(*words)).__getitem__
        ids = [np.frombuffer(b"".join(map(of, w)), np.int32) for w in words]
        for i, text in enumerate(texts):
            if text and not words[i]:
                ids[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
        return ids

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a part, and the first and last character of each token."""
        found = self.tokenizer.encode(text, add_special_tokens=False)
        places = np.array(found.offsets, np.int32).reshape(-1, 2)
        return np.array(found.ids, np.int32), places[:, 0], places[:, 1]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        if self.tokenizer.decoder is None:
            return [" ".join(map(self.strings.__getitem__, i.tolist())) for i in ids]
        return self.tokenizer.decode_batch([i.tolist() for i in ids], skip_special_tokens=False)


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *values]))


def _encode_short(shared):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value.open()
        for batch in batches:
            for i in range(0, len(batch), 512):
                part = batch.slice(i, 512)
                ids = vocabulary.encode_short([t or "" for t in part.column("text").to_pylist()])
                columns = [part.column("row"), _lists(ids), pa.array(vocabulary.decode(ids), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "ids", "decoded"])

    return encode


def _cut(shared, size: int):
    """Parts of each text. The strings of special tokens stand alone, as the tokenizer takes them out first."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value.open()
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist(), strict=True):
                begin, found = 0, []
                for number, segment in enumerate(vocabulary.between.split(text)):
                    if segment:
                        found += [(number, b, t) for b, t in cut(segment, size)]
                numbers, begins, texts = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * len(found), pa.int64()), pa.array(numbers, pa.int64()), pa.array(begins, pa.int64()), pa.array(texts, pa.string())],
                    names=["key", "segment", "begin", "text"],
                )

    return parts


def _encode_parts(shared):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value.open()
        for batch in batches:
            for i in range(len(batch)):
                part = batch.slice(i, 1)
                tokens = vocabulary.tokens(part.column("text")[0].as_py())
                yield pa.RecordBatch.from_arrays([*part.columns, *(_lists([t]) for t in tokens)], names=[*part.schema.names, "ids", "starts", "ends"])

    return encode


def _join(shared):
    def join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value.open()
        for batch in batches:
            for i in range(len(batch)):
                parts = batch.column("parts")[i].values
                numbers, begins = (parts.field(c).to_numpy() for c in ("segment", "begin"))
                joined = []
                for number in np.unique(numbers):
                    chosen = np.flatnonzero(numbers == number)
                    texts = [parts.field("text")[k].as_py() for k in chosen.tolist()]
                    tokens = []
                    for k, text in zip(chosen.tolist(), texts, strict=True):
                        begin = int(begins[k])
                        ids, starts, ends = (parts.field(c)[k].values.to_numpy() for c in ("ids", "starts", "ends"))
                        tokens.append(Tokens(begin, begin + len(text), ids, starts + begin, ends + begin))
                    joined.append(join_all("".join(texts), tokens, vocabulary.tokens).ids)
                ids = np.concatenate(joined)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(i, 1), _lists([ids]), pa.array(vocabulary.decode([ids]), pa.string())], names=["key", "ids", "decoded"]
                )

    return join_parts


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_and_decode(docs: DataFrame, tokenizer_path: str | None = None, text_column: str = "text", part: int = PART) -> DataFrame:
    """``docs`` with the columns ``ids`` (of each text) and ``decoded`` (what they stand for), added or replaced.

    Ids are those that the tokenizer gives the whole text, special tokens only
    where their strings stand in it. The tokenizer must be one that drops spaces
    and case and marks the ends of words. NULL counts as an empty text and has no
    ids. All other columns stay as they are.
    """
    with open(tokenizer_path or default_tokenizer(), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(file.read()))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("ids", "decoded")]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(text_column).alias("text"))
    found = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    is_long = F.coalesce(F.char_length("text") > part, F.lit(False))
    short = rows.where(~is_long).mapInArrow(_encode_short(shared), T.StructType([rows.schema["row"], *found]))

    long = Workspace(docs.sparkSession).store(rows.where(is_long).withColumn("key", F.monotonically_increasing_id()))
    columns = "key long, segment long, begin long, text string"
    encoded = (
        long.select("key", "text").mapInArrow(_cut(shared, part), columns)
        .repartition("key", "segment", "begin")
        .mapInArrow(_encode_parts(shared), f"{columns}, ids array<int>, starts array<int>, ends array<int>")
    )
    parts = F.sort_array(F.collect_list(F.struct("segment", "begin", "text", "ids", "starts", "ends")))
    joined = encoded.groupBy("key").agg(parts.alias("parts")).mapInArrow(_join(shared), T.StructType([T.StructField("key", T.LongType()), *found]))
    whole = long.select("key", "row").join(joined, "key").select("row", "ids", "decoded")
    return short.unionByName(whole).select("row.*", "ids", "decoded")


def encoded_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of every document, with hashes of its ids and of the text they stand for."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(docs).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
