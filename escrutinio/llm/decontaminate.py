"""Benchmark decontamination with suffix arrays over the training text.

Training documents are read in shards. Each shard gets an array of its word
suffixes in sorted order, and every suffix of the benchmark is looked up in it by
binary search. That finds each place where a window of benchmark words occurs
verbatim; windows of one item that follow one another join into the longest matches.
Equal windows of the benchmark are looked up once and lead to all items that hold
them, so repeated words and repeated items cost no more than others.

A window is ``window_words`` consecutive words of an item; an item of fewer words
is one window. The array holds only suffixes that can begin a match: those
followed by enough words that the benchmark has at all. This leaves no match out.

The benchmark goes to the tasks in blocks of bounded size, each held against all
documents.

Odd input: a null text has no words; an item without words matches nothing; an
item without an id marks its words but is not listed; items that repeat an id
count once. Repeated document rows give repeated results; no documents give no rows,
and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .row_keys import row_key

WINDOW_WORDS = 13
#: Words of one shard, unless a single document has more.
SHARD_WORDS = 1_000_000
#: Characters of benchmark text that go to the tasks at once.
BLOCK_CHARS = 2_000_000
#: ASCII letters lower-cased, digits and all non-ASCII bytes kept, the rest blank.
WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(WORD_BYTES).split()


class TestWindows:
    """The benchmark's suffixes, ready to be looked up in a shard."""

    def __init__(self, items: list[tuple[str | None, str | None]], window_words: int = WINDOW_WORDS):
        self.size, self.codes, self.names = window_words, {}, []
        rows, starts, owners = [], [], []
        for name, text in items:
            words = [self.codes.setdefault(w, len(self.codes) + 1) for w in words_of(text)]
            if words:
                self.names.append(name)
                for at in range(max(1, len(words) - window_words + 1)):
                    rows.append(words[at:at + window_words])
                    starts.append(at)
                    owners.append(len(self.names) - 1)
        lengths, owners = np.array([len(r) for r in rows], dtype=np.int64), np.array(owners, dtype=np.int64)
        padded = np.zeros((len(rows), window_words), dtype=">u4")
        for row, words in zip(padded, rows):
            row[:len(words)] = words
        # Different windows; the owners of each stand together in ``holders``, the first one's place in ``items`` and ``starts``.
        self.low, first, which, counts = np.unique(self._keys(padded), return_index=True, return_inverse=True, return_counts=True)
        self.holders, self.ends = owners[np.argsort(which, kind="stable")], np.cumsum(counts)
        self.starts, self.items, self.lengths = np.array(starts, dtype=np.int64)[first], owners[first], lengths[first]
        padded[np.arange(window_words) >= lengths[:, None]] = 0xFFFFFFFF
        self.high = self._keys(padded)[first]
        #: Fewest words of a window that begins with a code; code 0 is any other word.
        self.needs = np.full(len(self.codes) + 1, np.iinfo(np.int64).max)
        if rows:
            np.minimum.at(self.needs, [r[0] for r in rows], lengths)

    def _keys(self, padded: np.ndarray) -> np.ndarray:
        """Rows of codes as byte strings, which sort as the words' codes do."""
        return padded.copy().view(f"S{4 * self.size}").ravel()

    def matches(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ``(position, window)`` where a window occurs in the shard's word codes."""
        stops = np.append(np.flatnonzero(codes == 0), len(codes))
        room = stops[np.searchsorted(stops, np.arange(len(codes)))] - np.arange(len(codes))
        suffixes = np.flatnonzero(self.needs[codes] <= room)
        if not len(suffixes) or not len(self.low):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        ahead = np.arange(self.size)
        following = np.append(codes, np.zeros(self.size, codes.dtype))[suffixes[:, None] + ahead]
        following[ahead >= room[suffixes][:, None]] = 0
        keys = self._keys(following.astype(">u4"))
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        first, last = np.searchsorted(keys, self.low), np.searchsorted(keys, self.high, side="right")
        found = np.maximum(last - first, 0)
        window = np.repeat(np.arange(len(found)), found)
        within = np.arange(len(window)) - np.repeat(np.cumsum(found) - found, found)
        return suffixes[first[window] + within], window


def _longest(test: TestWindows, position: np.ndarray, window: np.ndarray) -> pd.DataFrame:
    """Windows of one item that follow one another in the document, joined."""
    order = np.lexsort((position, test.items[window]))
    position, window = position[order], window[order]
    item, end = test.items[window], position + test.lengths[window]
    heads = np.flatnonzero(np.append(True, (item[1:] != item[:-1]) | (position[1:] > position[:-1] + 1))[:len(position)])
    return pd.DataFrame({"item": item[heads], "doc_word": position[heads], "item_word": test.starts[window[heads]],
                         "n_words": (np.maximum.reduceat(end, heads) if len(heads) else end) - position[heads]})


def _search_shard(test: TestWindows, shard: list[np.ndarray]) -> tuple[list[list[dict]], list[list[str]]]:
    """The longest matches in each of the shard's documents, and all items that have a window there."""
    begins = np.cumsum([0, *(len(codes) + 1 for codes in shard)])  # a zero follows each, so no match leaves it
    position, window = test.matches(np.concatenate([part for codes in shard for part in (codes, [0])]))
    found: list[list[dict]] = [[] for _ in shard]
    for match in _longest(test, position, window).itertuples(index=False):
        doc = int(np.searchsorted(begins, match.doc_word, side="right")) - 1
        found[doc].append({"item_id": test.names[match.item], "doc_word": match.doc_word - begins[doc],
                           "item_word": match.item_word, "n_words": match.n_words})
    items: list[list[str]] = [[] for _ in shard]
    docs, windows = np.divmod(np.unique((np.searchsorted(begins, position, side="right") - 1) * len(test.low) + window), max(len(test.low), 1))
    cuts = np.flatnonzero(np.diff(docs, prepend=-1))
    for doc, held in zip(docs[cuts].tolist(), np.split(windows, cuts[1:])):
        owners = np.concatenate([test.holders[test.ends[w - 1] if w else 0:test.ends[w]] for w in held.tolist()])
        items[doc] = [name for name in (test.names[o] for o in np.unique(owners)) if name is not None]
    return found, items


MATCHES = "array<struct<item_id:string,doc_word:bigint,item_word:bigint,n_words:bigint>>"


def _add_matches(docs: DataFrame, test: Broadcast, last: bool) -> DataFrame:
    """``docs`` with the matches of one block added; the text goes on only if blocks follow."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = test.value.codes.get

        def done(rows: list, shard: list[np.ndarray]) -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=["id", "text", "matches", "items"])
            out["n_words"] = [len(codes) for codes in shard]
            for name, added in zip(("matches", "items"), _search_shard(test.value, shard)):
                out[name] = [[*old, *new] for old, new in zip(out[name], added)]
            return out.assign(text=None) if last else out

        rows, shard, words = [], [], 0
        for batch in batches:
            for row in batch[["id", "text", "matches", "items"]].itertuples(index=False, name=None):
                shard.append(np.array([known(w, 0) for w in words_of(row[1])], dtype=np.int64))
                rows.append(row)
                words += len(shard[-1])
                if words >= SHARD_WORDS:
                    yield done(rows, shard)
                    rows, shard, words = [], [], 0
        if rows:
            yield done(rows, shard)

    return docs.mapInPandas(search, docs.schema)


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark's items in lists of about ``limit`` characters; the last may be empty."""
    block, size = [], 0
    for item in benchmark.toLocalIterator():
        if size >= limit:
            yield block
            block, size = [], 0
        block.append(tuple(item))
        size += len(item[1] or "")
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window_words: int = WINDOW_WORDS,
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``(id, n_words, n_hit, items, matches)`` per document; no document is shuffled.

    ``matches`` lists the longest matches: the item, the first word in the document
    and in the item, and the number of words; a window that several items hold counts
    for the first of them. ``items`` names every item with a window in the document,
    ``n_hit`` counts the document's words inside any match.
    """
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("bigint").alias("n_words"),
                        F.array().cast(MATCHES).alias("matches"), F.array().cast("array<string>").alias("items"))
    blocks = [docs.sparkSession.sparkContext.broadcast(TestWindows(items, window_words)) for items in
              _blocks(benchmark.select(F.col(item_col).cast("string"), F.col(item_text_col)), block_chars)]
    for number, block in enumerate(blocks, start=1):
        found = _add_matches(found, block, last=number == len(blocks))
    by_start = F.array_sort(F.transform("matches", lambda m: F.struct(m["doc_word"].alias("at"), (m["doc_word"] + m["n_words"]).alias("end"))))
    covered = F.aggregate(
        by_start, F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("words")),
        lambda seen, m: F.struct(F.greatest(seen["end"], m["end"]).alias("end"),
                                 (seen["words"] + F.greatest(m["end"] - F.greatest(seen["end"], m["at"]), F.lit(0))).alias("words")),
        lambda seen: seen["words"])
    return found.select("id", "n_words", covered.alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"), "matches")


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """True if a twentieth of the words or more lie in benchmark text."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without contaminated documents; those without an id are found by their text."""
    key = row_key(docs[id_col], docs[text_col]).cast("string")
    found = find_contamination(docs.select(key.alias("id"), docs[text_col].alias("text")), benchmark, "id")
    dropped = found.where(is_contaminated(F.col("n_words"), F.col("n_hit"))).select(F.col("id").alias("dropped")).distinct()
    return docs.join(dropped, key == dropped["dropped"], "left_anti")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How far each document holds benchmark text, and of which items."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"), "matches")
