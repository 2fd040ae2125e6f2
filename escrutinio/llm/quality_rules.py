"""Quality rules as a short-circuit cascade.

Each rule rejects a document by a few measures of its text. On a bounded sample
the time that each rule takes and the share that it rejects are measured; the
rules then run in order of rejections per second, and the first that rejects a
document ends its judgement. The order changes the time, never the verdict.

Odd input: a null or blank text has no words and fails the length rule. Ids are
carried along unread. Repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from time import perf_counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Documents on which rules are timed, about.
SAMPLE_DOCS = 2_000


class TextMeasures:
    """Measures of one text, each made when a rule first asks for it."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        """Runs of characters other than ASCII white space."""
        return self.text.encode().split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points inside words."""
        return len(self.text) - sum(map(self.text.count, BLANKS))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip(BLANKS)]

    @property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur twice or more, the first occurrence included."""
        if len(self.words) < 4:
            return 0
        codes: dict[bytes, int] = {}
        ids = np.array([codes.setdefault(w, len(codes)) for w in self.words], dtype=np.int64)
        pairs = np.unique(ids[:-2] * len(codes) + ids[1:-1], return_inverse=True)[1]
        _, window, counts = np.unique(pairs * len(codes) + ids[2:], return_inverse=True, return_counts=True)
        repeated = counts[window] > 1
        inside = np.zeros(len(ids), dtype=bool)
        for shift in range(3):
            inside[shift:len(ids) - 2 + shift] |= repeated
        return int(inside.sum())


@dataclass(frozen=True)
class Rule:
    """A named test that is true for documents to reject."""
    name: str
    rejects: Callable[[TextMeasures], bool]


RULES = (
    Rule("few words", lambda m: m.n_words < 50),
    Rule("repeated words", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
    Rule("many symbols", lambda m: 5 * m.n_symbols > m.n_words),
    Rule("repeated lines", lambda m: 2 * m.n_dup_lines > len(m.lines)),
    Rule("odd word length", lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words),
)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def order_rules(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES,
                sample_docs: int = SAMPLE_DOCS) -> list[Rule]:
    """``rules`` by rejections per second of work, as measured on about ``sample_docs`` documents."""
    def trial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, rule in enumerate(rules):
                began = perf_counter()
                rejected = sum(rule.rejects(TextMeasures(text)) for text in batch["text"])
                yield pd.DataFrame({"rule": [number], "rejected": [rejected], "seconds": [perf_counter() - began]})

    share = min(1.0, sample_docs / max(1, docs.count()))
    texts = docs.select(F.col(text_col).alias("text")).sample(share, seed=1)
    found = {row["rule"]: row["gain"] for row in
             texts.mapInPandas(trial, "rule int, rejected bigint, seconds double").groupBy("rule")
             .agg((F.sum("rejected") / F.sum("seconds")).alias("gain")).collect()}
    return [rules[n] for n in sorted(range(len(rules)), key=lambda n: (-found.get(n, 0), n))]


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = RULES,
                  measures: Sequence[str] = MEASURES) -> DataFrame:
    """``(id, kept)`` and the asked measures per row.

    Without ``measures``, a rejected document costs only the rules up to the one
    that rejects it.
    """
    ordered = order_rules(docs, text_col, rules)

    def cascade(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                seen = TextMeasures(text)
                rows.append((not any(rule.rejects(seen) for rule in ordered), *(getattr(seen, m) for m in measures)))
            out = pd.DataFrame(rows, columns=["kept", *measures])
            out.insert(0, "id", batch["id"].to_numpy())
            yield out

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        cascade, ", ".join([f"id {kind}", "kept boolean", *(f"{m} bigint" for m in measures)]))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge_quality(read_table(spark, root, "documents"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(F.col("id").alias("doc_id"), *MEASURES, base_failed.alias("base_failed"),
                         (~base_failed & F.col("kept")).alias("kept"))
