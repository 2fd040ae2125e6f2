"""Removal of passages that an earlier document already holds.

Every window of ``window_words`` consecutive words gets a Rabin-Karp hash. Spark
brings equal hashes together, and a window that also starts in a document with a
smaller id is marked. The marked windows of a document merge into the longest
intervals, whose words are removed. Windows are judged on the input, not on what
other removals leave.

Hashes travel packed: one row holds those that a task found for one bucket. A
passage that very many documents share does not fill its bucket, because a task
settles repeats among its own documents itself and sends only the smallest id
there; the settled ones travel by their document's id.

Odd input: a null text has no words. A document without an id keeps all its
words and removes none elsewhere. Rows that repeat an id are versions of one
document, none smaller than another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table

WINDOW_WORDS = 50
#: Odd multiplier of the rolling hash, which works modulo 2^64.
BASE = 0x9E3779B97F4A7C15
#: Windows that a task gathers before it sends them.
BATCH_WINDOWS = 2_000_000
#: Windows that a bucket holds on average, at most.
BUCKET_WINDOWS = 8_000_000


def words_of(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space."""
    return (text or "").encode().split()


def window_hashes(words: list[bytes], window_words: int = WINDOW_WORDS) -> np.ndarray:
    """Rabin-Karp hash of each window, in order: the sum of word hashes times powers of the base.

    Prefix sums give all windows at once; the inverse of the base, which is odd,
    takes the window's position out again.
    """
    if len(words) < window_words:
        return np.empty(0, dtype=np.uint64)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(w) for w in words], dtype=np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(hashes * _powers(BASE, len(words)), dtype=np.uint64))
    return (sums[window_words:] - sums[:-window_words]) * _powers(pow(BASE, -1, 1 << 64), len(words) - window_words + 1)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _pack(ids: np.ndarray) -> bytes:
    """Ascending ids as differences, high bytes first, which compress to almost nothing."""
    return np.diff(ids, prepend=0).astype(">i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, dtype=np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(">i8").ravel().astype(np.int64))


def _later(ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each window, whether a smaller id holds it too."""
    order = np.lexsort((ids, hashes))
    first = np.ones(len(order), dtype=bool)
    first[1:] = hashes[order][1:] != hashes[order][:-1]
    later = np.empty(len(order), dtype=bool)
    later[order] = ids[order] > ids[order][np.flatnonzero(first)][np.cumsum(first) - 1] if len(order) else False
    return later


def _spread(values: np.ndarray, buckets: int) -> np.ndarray:
    """A bucket for each value."""
    return ((values.astype(np.uint64) * np.uint64(BASE) >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64)


def _packed(ids: np.ndarray, hashes: np.ndarray, home: np.ndarray) -> pd.DataFrame:
    """One row for each value of ``home``, with its ids and hashes by ascending id."""
    order = np.lexsort((ids, home))
    ids, hashes, home = ids[order], hashes[order], home[order]
    cuts = np.flatnonzero(np.append(True, home[1:] != home[:-1])) if len(home) else home
    parts = [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(home)])]
    return pd.DataFrame({"home": home[cuts], "ids": pd.Series([_pack(ids[p]) for p in parts], dtype=object),
                         "hashes": pd.Series([hashes[p].tobytes() for p in parts], dtype=object)})


def _unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return (np.concatenate([_unpack(p) for p in rows["ids"]]),
            np.concatenate([np.frombuffer(h, dtype=np.uint64) for h in rows["hashes"]]))


def bucket_count(docs: DataFrame) -> int:
    """Buckets for the windows of ``docs``: one for each shuffle partition, and more for large inputs."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word and the blank after it take two bytes at least.
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // 2 // BUCKET_WINDOWS + 1)


def repeated_windows(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``(id, hashes)``: packed hashes of the windows of ``docs`` (id, text) that a smaller id holds too."""
    buckets = bucket_count(docs)

    def sent(ids: list[np.ndarray], hashes: list[np.ndarray]) -> pd.DataFrame:
        ids, hashes = np.concatenate(ids), np.concatenate(hashes)
        settled = _later(ids, hashes)
        rows = _packed(ids, hashes, 2 * np.where(settled, _spread(ids, buckets), _spread(hashes, buckets)) + settled)
        return rows.assign(bucket=rows["home"] // 2, settled=rows["home"] % 2 == 1).drop(columns="home")

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, hashes, gathered = [], [], 0
        for batch in batches:
            for row_id, text in zip(batch["id"], batch["text"]):
                found = np.unique(window_hashes(words_of(text), window_words))
                ids.append(np.full(len(found), row_id, dtype=np.int64))
                hashes.append(found)
                gathered += len(found)
                if gathered >= BATCH_WINDOWS:
                    yield sent(ids, hashes)
                    ids, hashes, gathered = [], [], 0
        if gathered:
            yield sent(ids, hashes)

    def settle(bucket: pd.DataFrame) -> pd.DataFrame:
        ids, hashes = _unpacked(bucket)
        marked = np.repeat(bucket["settled"].to_numpy(), [len(h) // 8 for h in bucket["hashes"]])
        opened = np.flatnonzero(~marked)
        marked[opened] = _later(ids[opened], hashes[opened])
        return _packed(ids[marked], hashes[marked], _spread(ids[marked], buckets))

    def by_id(rows: pd.DataFrame) -> pd.DataFrame:
        ids, hashes = _unpacked(rows)
        return _packed(ids, hashes, ids)[["home", "hashes"]].rename(columns={"home": "id"})

    return (docs.where("id IS NOT NULL")
            .mapInPandas(send, "bucket bigint, settled boolean, ids binary, hashes binary")
            .groupBy("bucket").applyInPandas(settle, "home bigint, ids binary, hashes binary")
            .groupBy("home").applyInPandas(by_id, "id bigint, hashes binary"))


def cut_windows(text: str | None, repeated: np.ndarray, window_words: int = WINDOW_WORDS) -> tuple[int, list[dict], str]:
    """Number of words, intervals removed (first word, end) and the kept words joined by blanks."""
    words = words_of(text)
    if not len(repeated):
        return len(words), [], b" ".join(words).decode()
    starts = np.flatnonzero(np.isin(window_hashes(words, window_words), repeated))
    heads = np.flatnonzero(np.diff(starts, prepend=-window_words - 1) > window_words)
    tails = np.append(heads[1:], len(starts)) - 1
    removed, kept, at = [], [], 0
    for first, end in zip(starts[heads].tolist(), (starts[tails] + window_words).tolist()):
        removed.append({"first": first, "end": end})
        kept += words[at:first]
        at = end
    return len(words), removed, b" ".join(kept + words[at:]).decode()


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           window_words: int = WINDOW_WORDS) -> DataFrame:
    """``(id, n_words, removed, kept)`` per row; ids are integers.

    ``removed`` lists the intervals of removed words, ``kept`` is the text left,
    with one blank between words.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    repeated = repeated_windows(rows, window_words).withColumnRenamed("id", "repeats_in")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = [cut_windows(text, np.frombuffer(hashes or b"", dtype=np.uint64), window_words)
                       for text, hashes in zip(batch["text"], batch["hashes"])]
            yield pd.DataFrame({"id": batch["id"], **{name: pd.Series([r[i] for r in results], dtype=kind) for i, (name, kind)
                                                      in enumerate({"n_words": int, "removed": object, "kept": object}.items())}})

    return (rows.join(repeated, rows["id"] == repeated["repeats_in"], "left").select("id", "text", "hashes")
            .mapInPandas(cut, "id bigint, n_words bigint, removed array<struct<first:bigint,end:bigint>>, kept string"))


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages of 50 words held by earlier documents are gone."""
    cut = drop_repeated_passages(read_table(spark, root, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["first"])
    return cut.select(F.col("id").alias("doc_id"), "n_words", n_removed.alias("n_removed"),
                      F.sha2("kept", 256).alias("kept_sha256"), "removed")
