"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. Three letters in a row are
bound into one vector: the second is rotated by one place, the third by two, and
the three are multiplied. A text's profile is the sum of its trigram vectors, a
language's prototype the sum of its documents' profiles, each of length one. A
text gets the language whose prototype has the largest cosine with its profile.

All characters that are no letters count as one blank, case does not matter, and
languages are learned from a bounded sample of labelled documents.

Odd input: a text that is null or has no letter is ``und`` with score 0. If no
labelled document can be learned from, every text is ``und``. Equal cosines go to
the language that sorts first. Repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table

DIMENSIONS = 1024
#: Letters a to z have codes 1 to 26; others share the codes from 27 up.
CODES = 64
SEED = 7
#: Labelled documents that are learned from, about.
TRAINING_DOCS = 20_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """Code of each code point; 0 for all that are no letters."""
    codes = np.zeros(0x110000, dtype=np.uint8)
    for point in range(0x110000):
        if (char := chr(point)).isalpha():
            low = ord(char.lower()[0])
            codes[point] = low - 96 if 97 <= low <= 122 else 27 + low % (CODES - 27)
    return codes


@lru_cache(maxsize=1)
def _vectors() -> tuple[np.ndarray, np.ndarray]:
    """Vectors of single letters, and of pairs bound as second and third letter."""
    letters = np.random.default_rng(SEED).choice(np.array([-1, 1], dtype=np.int8), size=(CODES, DIMENSIONS))
    second, third = np.roll(letters, 1, axis=1), np.roll(letters, 2, axis=1)
    return letters, (second[:, None] * third[None, :]).reshape(CODES * CODES, DIMENSIONS)


def profile(text: str | None) -> np.ndarray | None:
    """The text's bundled trigram vectors, scaled to length one; null if it has no letter."""
    codes = _letter_codes()[np.frombuffer(f" {text or ''} ".encode("utf-32-le"), dtype=np.uint32)]
    codes = codes[np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))].astype(np.int64)
    if len(codes) < 3:
        return None
    grams, counts = np.unique((codes[:-2] * CODES + codes[1:-1]) * CODES + codes[2:], return_counts=True)
    letters, pairs = _vectors()
    bundle = np.zeros(DIMENSIONS, dtype=np.float32)
    for at in range(0, len(grams), 4096):
        part = grams[at:at + 4096]
        bound = letters[part // (CODES * CODES)] * pairs[part % (CODES * CODES)]
        bundle += counts[at:at + 4096].astype(np.float32) @ bound.astype(np.float32)
    return bundle / max(float(np.linalg.norm(bundle)), 1e-9)


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    training_docs: int = TRAINING_DOCS) -> dict[str, np.ndarray]:
    """Prototype of each language in the labelled rows, from about ``training_docs`` of them."""
    rows = labelled.where(F.col(lang_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                if (own := profile(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + own.astype(np.float64)
        yield pd.DataFrame({"lang": pd.Series(list(sums), dtype=object), "vector": pd.Series(list(sums.values()), dtype=object)})

    share = min(1.0, training_docs / max(1, rows.count()))
    parts = (rows.sample(share, seed=1).mapInPandas(bundle, "lang string, vector array<double>")
             .select("lang", F.posexplode("vector").alias("place", "value"))
             .groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas())
    return {lang: (v := own.sort_values("place")["value"].to_numpy()) / max(np.linalg.norm(v), 1e-9)
            for lang, own in parts.groupby("lang")}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``(id, lang, score)`` per row; score is the cosine, 0 at least."""
    names = sorted(prototypes)
    table = np.array([prototypes[n] for n in names], dtype=np.float32)

    def best(text: str | None) -> tuple[str, float]:
        if not names or (own := profile(text)) is None:
            return UNKNOWN, 0.0
        cosines = table @ own
        top = int(np.argmax(cosines))
        return names[top], min(1.0, max(0.0, float(cosines[top])))

    @F.pandas_udf("lang string, score double")
    def identify(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            yield pd.DataFrame([best(t) for t in texts], columns=["lang", "score"]).astype({"lang": object})

    return docs.select(F.col(id_col).alias("id"), identify(F.col(text_col)).alias("found")).select("id", "found.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned without the quarter that is held out."""
    docs = read_table(spark, root, "documents")

    def held_out(doc_id):
        return F.crc32(doc_id.cast("string")) % 4 == 2

    found = identify_languages(docs, learn_languages(docs.where(~held_out(F.col("doc_id")))))
    return found.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"),
                        F.col("lang").alias("lang_pred"), "score")
