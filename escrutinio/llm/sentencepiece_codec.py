"""SentencePiece encoding and decoding, with giant documents encoded in parallel.

Texts of normal size go to the tokenizer as they are. A giant text is cut into
chunks at fixed places, whatever stands there, and encoded by a parallel scan:

1. Each chunk yields a transfer matrix. Its states are the pieces that may cover
   the chunk's borders; an entry says whether a path of pieces leads from one to
   the other. In max-plus terms a valid path weighs 0 and any other minus
   infinity, since byte-pair encoding allows one segmentation only: that in which
   each piece and its neighbour encode to just themselves.
2. The matrices combine associatively: neighbouring chunks form blocks, whose matrices
   are multiplied in parallel. The products fix the pieces over the blocks' borders,
   and each block then fixes those within it. No task holds all chunks of a text.
3. Each chunk is backtraced on its own from its two border pieces.

Two characters that never meet inside a piece part the text for certain. Paths
are searched only between a border and the next such place; what lies between
them goes to the tokenizer.

The vocabulary file must hold a byte-pair model with byte fallback whose
normalizer keeps the text, as the round trip checks. Odd input: a null text has
null ids and decodes to null, an empty one has none. A text that holds the
word-border sign itself decodes with blanks there. Repeated rows give repeated
results, and an empty table gives none.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructType
from sentencepiece import SentencePieceProcessor

from ..tables import read_table

BORDER = "▁"
#: Characters of a chunk; longer texts are giant.
CHUNK_CHARS = 32_768
#: Neighbouring chunks whose matrices one task combines; as many blocks cover the longest string that Spark holds.
BLOCK_CHUNKS = 256
#: Rows whose ids a task holds at once.
ROWS_AT_ONCE = 200
#: Pieces and pairs of pieces whose ids a task remembers.
REMEMBERED = 20_000
#: A piece as its first character's place and the place after its last.
Piece = tuple[int, int]
#: Pairs of pieces over the two borders of a part, between which a valid path leads through it.
Matrix = list[tuple[Piece, Piece]]


class Vocabulary:
    """A tokenizer, and what the scan has to know of its pieces."""

    def __init__(self, model: bytes):
        self.tokenizer = SentencePieceProcessor(model_proto=model)
        plain = [self.tokenizer.id_to_piece(i) for i in range(self.tokenizer.get_piece_size())
                 if not (self.tokenizer.is_control(i) or self.tokenizer.is_unknown(i) or self.tokenizer.is_byte(i))]
        self.pieces = set(plain)
        self.longest = max(map(len, plain))
        self.meet = {p[i:i + 2] for p in plain for i in range(len(p) - 1)}
        #: Parts the blank that the tokenizer puts first from the text; in no piece.
        self.wall = next(c for c in map(chr, range(1, 0x110000)) if c not in "".join(plain))
        self.skip = len(self.tokenizer.encode(self.wall))
        self.ids = lru_cache(REMEMBERED)(self.ids)
        self.joins = lru_cache(REMEMBERED)(self.joins)

    def ids(self, text: str) -> tuple[int, ...]:
        """Ids of a part of a text, without a blank before it."""
        return tuple(self.tokenizer.encode(self.wall + text)[self.skip:])

    def part_ids(self, text: str) -> list[int]:
        """As ``ids``, for long parts, which are not remembered."""
        return self.tokenizer.encode(self.wall + text)[self.skip:] if text else []

    def stands(self, piece: str) -> bool:
        """Whether a string is a piece, or a character that is spelled in bytes."""
        return len(piece) == 1 or piece in self.pieces and len(self.ids(piece)) == 1

    def joins(self, left: str, right: str) -> bool:
        """Whether two pieces stay as they are side by side."""
        return left[-1] + right[0] not in self.meet or self.ids(left + right) == self.ids(left) + self.ids(right)

    def parted(self, text: str, place: int) -> bool:
        """Whether no piece can reach over a place."""
        return text[place - 1:place + 1] not in self.meet

    def covering(self, text: str, place: int) -> list[Piece]:
        """Pieces that hold the character before a place; none at the start of the text."""
        if place == 0:
            return [(0, 0)]
        return [(a, b) for a in range(max(0, place - self.longest), place)
                for b in range(place, min(len(text), a + self.longest) + 1) if self.stands(text[a:b])]

    def paths(self, text: str, first: Piece, stop: int) -> dict[int, Piece]:
        """Last piece of the valid path from ``first`` to each place it can reach, up to pieces that end at ``stop`` or later."""
        last = {first[1]: first}
        for at in range(first[1], stop):
            if at in last:
                left = text[slice(*last[at])]
                for end in range(at + 1, min(len(text), at + self.longest) + 1):
                    piece = text[at:end]
                    if self.stands(piece) and (not left or self.joins(left, piece)):
                        last[end] = (at, end)
        return last

    def inner(self, text: str, start: int, stop: int) -> tuple[int, int] | None:
        """First and last place inside a chunk that no piece reaches over."""
        places = range(start + 1, stop)
        first = next((p for p in places if self.parted(text, p)), None)
        return None if first is None else (first, next(p for p in reversed(places) if self.parted(text, p)))

    def transfer(self, text: str, start: int, stop: int) -> Matrix:
        """Pairs of border pieces between which a valid path leads through a chunk."""
        inner = self.inner(text, start, stop)
        entries = self.covering(text, start)
        if inner is None:
            return [(e, p) for e in entries for end, p in self.paths(text, e, stop).items() if end >= stop]
        entries = [e for e in entries if inner[0] in self.paths(text, e, inner[0])]
        exits = [p for end, p in self.paths(text, (inner[1], inner[1]), stop).items() if end >= stop]
        return [(e, p) for e in entries for p in exits]

    def backtrace(self, text: str, start: int, stop: int, entry: Piece, leave: Piece) -> list[int]:
        """Ids of the pieces after ``entry`` up to ``leave``."""
        def between(first: Piece, last: Piece, end: int) -> list[int]:
            known, found = self.paths(text, first, end), []
            while last != first and last[1] > last[0]:
                found.append(last)
                last = known[last[0]]
            return [i for piece in reversed(found) for i in self.ids(text[slice(*piece)])]

        inner = self.inner(text, start, stop)
        if inner is None:
            return between(entry, leave, stop)
        head = between(entry, self.paths(text, entry, inner[0])[inner[0]], inner[0])
        return head + self.part_ids(text[slice(*inner)]) + between((inner[1], inner[1]), leave, stop)


def compose(left: Matrix, right: Matrix) -> Matrix:
    """The transfer matrix of two neighbouring parts of a text; an associative product."""
    leaves: dict[Piece, list[Piece]] = {}
    for middle, leave in right:
        leaves.setdefault(middle, []).append(leave)
    return sorted({(entry, leave) for entry, middle in left for leave in leaves.get(middle, ())})


def choose(matrices: list[Matrix], entry: Piece | None = None, leave: Piece | None = None) -> list[Piece]:
    """The one piece over each border that lets a path run through all parts, from ``entry`` to ``leave`` if given."""
    reached, steps = {first for first, _ in matrices[0]} if entry is None else {entry}, []
    for matrix in matrices:
        steps.append({after: before for before, after in matrix if before in reached})
        reached = set(steps[-1])
    chosen = [next(iter(reached)) if leave is None else leave]
    for step in reversed(steps):
        chosen.append(step[chosen[-1]])
    return chosen[::-1]


@lru_cache(maxsize=1)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _chunks(giants: DataFrame, longest: int, size: int) -> DataFrame:
    """Chunks with enough text around them to see every piece over their borders."""
    def part(start: Column) -> Column:
        before = F.greatest(start - longest, F.lit(0))
        return F.struct((start / size).cast("int").alias("chunk"), before.alias("before"), (start - before).alias("start"),
                        (F.least(start + size, F.length("text")) - before).alias("stop"),
                        F.substr("text", before + 1, start - before + size + longest).alias("text"))

    return (giants.select("key", F.concat(F.lit(BORDER), F.translate("text", " ", BORDER)).alias("text"))
            .select("key", F.inline(F.transform(F.sequence(F.lit(0), F.length("text") - 1, F.lit(size)), part))))


def _matrices(parts: pd.DataFrame) -> list[Matrix]:
    """The transfer matrices of a table's rows."""
    return [[((a, b), (c, d)) for a, b, c, d in matrix] for matrix in parts["matrix"]]


def _steps(borders: list[Piece]) -> list[list[int]]:
    """Each part's piece over its first border and that over its last."""
    return [[*entry, *leave] for entry, leave in zip(borders, borders[1:])]


def _encode_giants(giants: DataFrame, model, size: int) -> DataFrame:
    """``(key, ids)`` for texts by the parallel scan."""
    def transfer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _vocabulary(model.value)
        for batch in batches:
            found = []
            for row in batch.itertuples():
                matrix = words.transfer(row.text, row.start, row.stop)
                found.append([[x + row.before for piece in step for x in piece] for step in matrix])
            yield pd.DataFrame({"key": batch["key"], "chunk": batch["chunk"], "matrix": pd.Series(found, dtype=object)})

    def product(group: pd.DataFrame) -> pd.DataFrame:
        matrix = reduce(compose, _matrices(group.sort_values("chunk")))
        return group[["key", "block"]].head(1).assign(matrix=[[[*entry, *leave] for entry, leave in matrix]])

    def between_blocks(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("block")
        return group[["key", "block"]].assign(borders=_steps(choose(_matrices(group))))

    def within_block(group: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("chunk")
        a, b, c, d = map(int, outer["borders"].iloc[0])
        return group[["key", "chunk"]].assign(borders=_steps(choose(_matrices(group), (a, b), (c, d))))

    def backtrace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _vocabulary(model.value)
        for batch in batches:
            ids = []
            for row in batch.itertuples():
                a, b, c, d = (int(x) - row.before for x in row.borders)
                ids.append(np.array(words.backtrace(row.text, row.start, row.stop, (a, b), (c, d)), dtype=np.int32))
            yield pd.DataFrame({"key": batch["key"], "chunk": batch["chunk"], "ids": pd.Series(ids, dtype=object)})

    chunks = _chunks(giants, _vocabulary(model.value).longest, size)
    matrices = (chunks.mapInPandas(transfer, "key binary, chunk int, matrix array<array<bigint>>")
                .withColumn("block", F.floor(F.col("chunk") / BLOCK_CHUNKS).cast("int")))
    outer = (matrices.groupBy("key", "block").applyInPandas(product, "key binary, block int, matrix array<array<bigint>>")
             .groupBy("key").applyInPandas(between_blocks, "key binary, block int, borders array<bigint>"))
    borders = (matrices.groupBy("key", "block").cogroup(outer.groupBy("key", "block"))
               .applyInPandas(within_block, "key binary, chunk int, borders array<bigint>"))
    traced = chunks.join(borders, ["key", "chunk"]).mapInPandas(backtrace, "key binary, chunk int, ids array<int>")
    return traced.groupBy("key").agg(F.flatten(F.array_sort(F.collect_list(F.struct("chunk", "ids")))["ids"]).alias("ids"))


def _with_column(docs: DataFrame, source: str, name: str, kind: DataType, make: Callable) -> DataFrame:
    """``docs`` with column ``name`` made from column ``source``, a few rows at a time to bound memory."""
    schema = StructType([f for f in docs.schema if f.name != name]).add(name, kind)
    arrow_kind = to_arrow_type(kind)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                values = part[source].to_numpy(zero_copy_only=False)
                made = pa.array([None if v is None else make(v) for v in values], type=arrow_kind)
                yield pa.RecordBatch.from_arrays([*(part[f.name] for f in schema[:-1]), made], names=schema.names)

    return docs.mapInArrow(add, schema)


def encode(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "token_ids",
           chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``docs`` with the token ids of the text in ``ids_col``, which replaces a column of that name.

    The giant texts' ids meet their rows by a digest of the text, so that copies
    are encoded once.
    """
    model = docs.sparkSession.sparkContext.broadcast(_read(model_file))
    giant = F.coalesce(F.length(text_col) > chunk_chars, F.lit(False))
    small = _with_column(docs.where(~giant), text_col, ids_col, ArrayType(IntegerType()),
                         lambda text: _vocabulary(model.value).tokenizer.encode(text))
    key = F.unhex(F.sha2(text_col, 256))
    large = docs.where(giant).select(F.struct(*small.columns[:-1]).alias("row"), key.alias("key"))
    texts = docs.where(giant).select(key.alias("key"), F.col(text_col).alias("text")).dropDuplicates(["key"])
    scanned = _encode_giants(texts, model, chunk_chars)
    return small.unionByName(large.join(scanned, "key").select("row.*", F.col("ids").alias(ids_col)))


def decode(encoded: DataFrame, model_file: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text that the ids in ``ids_col`` stand for in ``text_col``."""
    model = encoded.sparkSession.sparkContext.broadcast(_read(model_file))
    return _with_column(encoded, ids_col, text_col, StringType(),
                        lambda ids: _vocabulary(model.value).tokenizer.decode(ids.tolist()))


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def default_model() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    model = default_model()
    docs = read_table(spark, root, "documents").select("doc_id", "text", F.sha2("text", 256).alias("digest"))
    return decode(encode(docs, model).drop("text"), model).select(
        "doc_id", F.size("token_ids").alias("n_tokens"), "token_ids",
        F.sha2("decoded", 256).eqNullSafe(F.col("digest")).alias("restored"))
