"""Stretches of text that repeat themselves back to back: runs of words.

A run is a stretch of consecutive words with smallest period q (words q apart are
equal) that holds at least ``min_periods`` periods and ``min_words`` words, and that
neither neighbouring word extends.

The words are sorted into groups as in the first phase of Baier's suffix sorter:
groups start as equal words, and from the highest group down, the nearest lower
position before each member takes the member's group onto its own. In the end each
position's group stands for the longest Lyndon word that starts there, so the
Lyndon array comes without sorting the suffixes. Every run repeats such a word
under one of two orders of the words, the second being the first reversed. Where
neighbouring Lyndon words have one group, their common extensions to both sides
(each shorter than a period) give the run.

Before that, a text is cut wherever no window of a run's least overlap with itself
occurs twice. No run can cross such a place, so nothing is lost, and ordinary prose
needs no grouping.

Odd input: a null or blank text has no words and no runs. Repeated rows and rows
without an id give their own results; an empty table gives none; other columns are
ignored. A very long text is handled whole, with memory in proportion to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .repeated_passages import window_hashes, words_of

MIN_WORDS = 24
#: At least 3: two whole Lyndon words then lie side by side in every run.
MIN_PERIODS = 3

Run = tuple[int, int, int]


def lyndon_groups(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length of the longest Lyndon word at each position, and a number for each different word.

    ``ranks`` are the symbols as numbers from 0 without gaps.
    """
    group = ranks.tolist()
    symbols = max(group) + 1
    members = [[] for _ in range(symbols)]
    for i, g in enumerate(group):
        members[g].append(i)
    length = [1] * symbols
    below, above = list(range(-1, symbols - 1)), list(range(1, symbols + 1))
    # open_at[i + 1] leads to the nearest position up to i whose group is still to come; 0 is none.
    open_at = list(range(len(group) + 1))
    current = symbols - 1
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        members[current] = None
        for i in own:
            open_at[i + 1] = i
        followers: dict[int, int] = {}
        for i in own:
            while open_at[i] != i:
                open_at[i] = i = open_at[open_at[i]]
            if i:
                followers[i - 1] = followers.get(i - 1, 0) + 1
        grown: dict[tuple[int, int], list[int]] = {}
        for i, times in followers.items():
            grown.setdefault((times, group[i]), []).append(i)
        for times, old in sorted(grown, reverse=True):
            new = len(length)
            moved = grown[times, old]
            for i in moved:
                group[i] = new
            members.append(moved)
            length.append(length[old] + times * length[current])
            below.append(old)
            above.append(above[old])
            below[above[old]] = new  # the current group is above all that grow, so there is one
            above[old] = new
        current = below[current]
    names = np.array(group)
    return np.array(length)[names], names


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many first elements of both arrays are equal."""
    size = min(len(a), len(b))
    different = np.flatnonzero(a[:size] != b[:size])
    return int(different[0]) if len(different) else size


def _runs_of_ranks(ranks: np.ndarray, min_words: int, min_periods: int) -> set[Run]:
    found = set()
    at = np.arange(len(ranks))
    for ordered in (ranks, ranks.max() - ranks):
        lengths, names = lyndon_groups(ordered)
        after, before = at + lengths, at - lengths
        repeats = (after < len(ranks)) & (names[np.minimum(after, len(ranks) - 1)] == names)
        repeats &= ~((before >= 0) & (names[np.maximum(before, 0)] == names))
        for first in np.flatnonzero(repeats).tolist():
            period, name = int(lengths[first]), names[first]
            end = first + 2 * period
            while end < len(ranks) and names[end] == name:
                end += period
            least = max(min_words, min_periods * period)
            if end - first + 2 * (period - 1) < least:
                continue
            stop = end + _agreement(ranks[end:end + period], ranks[end - period:end])
            start = first - _agreement(ranks[max(first - period, 0):first][::-1], ranks[first:first + period][::-1])
            if stop - start >= least:
                found.add((start, stop - start, period))
    return found


def find_runs(words: list[bytes], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[Run]:
    """``(start, length, period)`` of every run, by start and period."""
    if min_periods < 3:
        raise ValueError("min_periods must be 3 or more")
    # A run agrees with itself, moved by one period, over at least so many words.
    overlap = max(min_words - min_words // min_periods, 1)
    _, which, counts = np.unique(window_hashes(words, overlap), return_inverse=True, return_counts=True)
    twice = np.flatnonzero(counts[which] > 1)
    if not len(twice):
        return []
    breaks = np.flatnonzero(np.diff(twice) > overlap) + 1
    found = []
    for part in np.split(twice, breaks):
        first, end = int(part[0]), int(part[-1]) + overlap
        ranks = pd.factorize(np.array(words[first:end], dtype=object))[0]
        found += [(first + start, length, period) for start, length, period in _runs_of_ranks(ranks, min_words, min_periods)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that a run holds after its first period."""
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [w for w, inside in zip(words, np.cumsum(edges).tolist()) if not inside] if runs else words


def strongest(runs: list[Run]) -> Run | None:
    """The run with most periods; the first, then the one of shorter period, wins ties."""
    return min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """``(id, n_words, runs, strongest, collapsed)`` per row.

    ``runs`` are structs of start, length and period in words, ``strongest`` is the one
    with most periods (null if there is none), ``collapsed`` is the text with each run
    cut to its first period and one blank between words.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fields = ("start", "length", "period")
        for batch in batches:
            out = []
            for row_id, text in zip(batch["id"], batch["text"]):
                words = words_of(text)
                runs = find_runs(words, min_words, min_periods)
                best = strongest(runs)
                out.append((row_id, len(words), [dict(zip(fields, r)) for r in runs], best and dict(zip(fields, best)),
                            b" ".join(collapse(words, runs)).decode()))
            yield pd.DataFrame(out, columns=["id", "n_words", "runs", "strongest", "collapsed"])

    run = "struct<start:bigint,length:bigint,period:bigint>"
    # Ids travel as text, so that null ones do not turn the others into floating-point numbers.
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInPandas(search, f"id string, n_words bigint, runs array<{run}>, strongest {run}, collapsed string")
    return found.withColumn("id", F.col("id").cast(docs.schema[id_col].dataType))
