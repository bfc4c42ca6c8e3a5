"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer is compiled from a model file: arcs that normalise characters,
an arc for every piece, and arcs that spell a character without a piece as
bytes. Composed with a text it gives a lattice, whose shortest path in the
tropical semiring (weights add along a path, the least total wins) is the
encoding. For a unigram model an arc weighs the negative score of its piece.
For a BPE model an arc is free after a piece with which the merges would leave
it apart, and forbidden otherwise; exactly one path is then left, the one that
merging pair by pair would give.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
FORBIDDEN = float("inf")
#: Words whose encoding a worker remembers; as many older ones stay until they are not used any more.
REMEMBERED = 300_000
#: Pairs of neighbouring pieces whose weight a worker remembers.
BORDERS = 500_000
#: Weight of a character without a piece in a unigram model.
SPELLED = 1e6


class PieceTransducer(dict):
    """Encoder and decoder of one model; as a dictionary it remembers encoded words."""

    def __init__(self, pieces: list[tuple[str, float, int]], merges: bool, prefix: bool = True, single_spaces: bool = False):
        super().__init__()
        self.arcs = {p: (i, -score) for i, (p, score, kind) in enumerate(pieces) if kind in (NORMAL, USER_DEFINED, UNUSED)}
        self.bytes = {int(p[3:5], 16): i for i, (p, _, kind) in enumerate(pieces) if kind == BYTE}
        self.unknown = next((i for i, (_, _, kind) in enumerate(pieces) if kind == UNKNOWN), 0)
        self.longest = max(map(len, self.arcs), default=1)
        #: Length of the longest piece that begins with these four characters.
        self.reach: dict[str, int] = {}
        for p in self.arcs:
            if len(p) > 3:
                self.reach[p[:4]] = max(len(p), self.reach.get(p[:4], 0))
        self.merges, self.prefix, self.single_spaces = merges, prefix, single_spaces
        self.older: dict[str, bytes] = {}
        self.follows: dict[tuple[str, str], float] = {}
        self.history: dict[str, tuple[list[float], list[str], list[str]] | None] = {}
        # No piece goes on with a space after another character: words can then be composed one by one.
        apart = not any(SPACE in p.lstrip(SPACE) for p in self.arcs)
        breaks = "" if any("\n" in p for p in self.arcs) else "\n"
        self.words = re.compile(f"{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+|{breaks or '(?!)'}" if apart else "(?s).+").findall
        self.output = [
            bytes([int(p[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL else " ⁇ ".encode() if kind == UNKNOWN
            else p.replace(SPACE, " ").encode()
            for p, _, kind in pieces
        ]

    @classmethod
    def from_model(cls, path: str) -> PieceTransducer:
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or model.trainer_spec.model_type not in (1, 2):
            raise ValueError("only unigram and BPE models with the identity normaliser are supported")
        pieces = [(p.piece, p.score, p.type) for p in model.pieces]
        return cls(pieces, model.trainer_spec.model_type == 2, rules.add_dummy_prefix, rules.remove_extra_whitespaces)

    def __reduce__(self):
        state = self.__dict__ | {"older": {}, "follows": {}, "history": {}, "words": None, "pattern": self.words.__self__.pattern}
        return _restore, (state,)

    def merges_of(self, piece: str) -> tuple[list[float], list[str], list[str]] | None:
        """Weights of the merges that build a piece, with its first and last part before each.

        The neighbours of the best score merge first, the leftmost of equals.
        None if the merges of the piece's characters don't end in one part.
        """
        parts, weights, firsts, lasts = list(piece), [], [], []
        while True:
            firsts.append(parts[0])
            lasts.append(parts[-1])
            if len(parts) == 1:
                return [*weights, FORBIDDEN], firsts, lasts
            options = [self.arcs.get(a + b, (0, FORBIDDEN))[1] for a, b in zip(parts, parts[1:], strict=False)]
            best = min(options)
            if best == FORBIDDEN:
                return None
            i = options.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            weights.append(best)

    def weight(self, before: str, piece: str) -> float:
        """Weight of the arc of ``piece`` after ``before``: FORBIDDEN if a merge would join parts of both.

        The merges inside the two pieces run in the order of their weights; at
        every moment the parts at the border must not be the next to merge.
        """
        for x in (before, piece):
            if x not in self.history:
                self.history[x] = self.merges_of(x) if x else ([FORBIDDEN], [""], [""])
        left, right = self.history[before], self.history[piece]
        weight = FORBIDDEN if left is None or right is None else 0.0
        i = j = 0
        while weight == 0.0:
            a, b = left[0][i], right[0][j]
            across = self.arcs.get(left[2][i] + right[1][j], (0, FORBIDDEN))[1] if before else FORBIDDEN
            if across < a and across <= b and across != FORBIDDEN:
                weight = FORBIDDEN
            elif a == b == FORBIDDEN:
                break
            elif a <= b:
                i += 1
            else:
                j += 1
        self.follows[before, piece] = weight
        return weight

    def lightest_path(self, text: str) -> list[str]:
        """Pieces along the shortest path through the lattice of normalised ``text``."""
        totals, last = [0.0] + [FORBIDDEN] * len(text), [""] * (len(text) + 1)
        for end in range(1, len(text) + 1):
            for begin in range(max(0, end - self.longest), end):
                piece = text[begin:end]
                if piece in self.arcs or end - begin == 1:
                    total = totals[begin] + (self.arcs[piece][1] if piece in self.arcs else SPELLED)
                    if total < totals[end]:
                        totals[end], last[end] = total, piece
        path, end = [], len(text)
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def free_path(self, text: str) -> list[str]:
        """The same for a BPE model, whose lattice has one path without forbidden arcs.

        Long pieces are tried first. Only one free path leads to each place, so
        a place that led nowhere once is never tried again.
        """
        arcs, reach, follows = self.arcs, self.reach, self.follows
        size, path, closed = len(text), [""], set()
        begin, end = 0, min(reach.get(text[:4], 3), size)
        while begin < size:
            while end > begin:
                piece = text[begin:end]
                if (piece in arcs or end - begin == 1) and end not in closed:
                    border = (path[-1], piece)
                    if (follows[border] if border in follows else self.weight(*border)) == 0.0:
                        break
                end -= 1
            if end > begin:
                path.append(piece)
                begin, end = end, min(end + reach.get(text[end : end + 4], 3), size)
            else:
                closed.add(begin)
                end = begin - 1
                begin -= len(path.pop())
        return path[1:]

    def shortest_path(self, text: str) -> list[int]:
        """Ids along the shortest path through the lattice of normalised ``text``."""
        arcs, ids = self.arcs, []
        for piece in self.free_path(text) if self.merges else self.lightest_path(text):
            if piece in arcs:
                ids.append(arcs[piece][0])
            else:
                ids += [self.bytes.get(b, self.unknown) for b in piece.encode()]
        return ids

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        if len(self.follows) >= BORDERS:
            self.follows.clear()
            self.history.clear()
        ids = self.older.get(word)
        if ids is None:
            ids = array("i", self.shortest_path(word)).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        if self.single_spaces:
            text = " ".join(filter(None, text.split(" ")))
        if not text:
            return np.zeros(0, np.int32)
        words = self.words((SPACE if self.prefix else "") + text.replace(" ", SPACE))
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text


def _restore(state: dict) -> PieceTransducer:
    new = PieceTransducer.__new__(PieceTransducer)
    new.__dict__.update(state, words=re.compile(state["pattern"]).findall)
    return new


def _encode(shared, decoding: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                encoded = [model.encode(t or "") for t in part.column("text").to_pylist()]
                offsets = np.concatenate(([0], np.cumsum([len(x) for x in encoded]))).astype(np.int32)
                ids = pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *encoded]))
                columns = {"row": part.column("row"), "ids": ids}
                if decoding:
                    columns["decoded"] = pa.array([model.decode(x.tolist()) for x in encoded], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return encode


def _decode(shared):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                texts = [model.decode(ids.values.tolist()) if ids.is_valid else None for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("ids"), pa.array(texts, pa.string())], names=["row", "ids", "decoded"])

    return decode


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(
    docs: DataFrame, model_path: str | None = None, text_column: str = "text", decoding: bool = False
) -> DataFrame:
    """``docs`` with the piece ids of each text in the column ``ids`` (added or replaced); NULL has none.

    With ``decoding``, the column ``decoded`` holds the text that the ids stand
    for; a worker then needs one transducer for both ways. Of several encodings
    with equal weight, the one whose last piece is longest wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceTransducer.from_model(model_path or default_model()))
    added = ["ids", "decoded"] if decoding else ["ids"]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in added)).alias("row"), F.col(text_column).alias("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    if decoding:
        schema.add("decoded", T.StringType())
    return rows.mapInArrow(_encode(shared, decoding), schema).select("row.*", *added)


def decode_ids(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``docs`` with the text of the column ``ids`` in the column ``decoded`` (added or replaced)."""
    shared = docs.sparkSession.sparkContext.broadcast(PieceTransducer.from_model(model_path or default_model()))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("ids", "decoded"))).alias("row"), "ids")
    schema = T.StructType([*rows.schema.fields, T.StructField("decoded", T.StringType())])
    return rows.mapInArrow(_decode(shared), schema).select("row.*", "ids", "decoded")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's piece ids, and the text that they decode to."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, decoding=True).drop("text").withColumn("n_pieces", F.size("ids").cast("long"))
