"""Quality of documents from their own text and from the sites they come from.

A document classifier weighs the words, word beginnings and shape of a text: a
logistic regression on the features that tell good from bad in labelled documents.
Its estimates are then summed per host and per section of a host. A host's posterior starts from
the corpus mean, a section's from its host's posterior; how far sparse groups
shrink towards that prior follows from how much groups differ at all (empirical
Bayes). A document's final score is its own evidence, moved by what the rest of
its section says.

Odd input: a null text has no words and is judged by its site and shape alone.
Null hosts form one site, null sections one section of their host. Labels that
are null leave a document out of training unless the other label condemns it.
Without labels of both kinds every document scores the prior and is kept. An empty
table gives no rows, equal rows score alike, and other columns pass unread.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..tables import read_table
from .row_keys import row_key

#: Labelled documents that the classifier learns from, at most.
TRAINING_DOCS = 20_000
#: Features that the classifier weighs, at most.
MAX_FEATURES = 500
#: Standard deviations by which a feature must favour one side.
MIN_DEVIATION = 5.0
#: Strength of the pull of all weights towards zero.
PENALTY = 1.0
STEM_LETTERS = 5
SYMBOLS = "#$%&*<>^`{|}~"
#: Documents that score under this are rejected.
MIN_QUALITY = 0.5

_WORD = re.compile(r"[^\W\d_]+")


def _step(share: float) -> int:
    """A share on a coarse scale of halvings."""
    return round(2 * math.log2(max(share, 0.001)))


def features(text: str | None) -> set[str]:
    """Different words of a text, how they begin, and its shape: share of symbols and variety of words."""
    text = text or ""
    found = _WORD.findall(text.lower())
    different = set(found)
    symbols = sum(map(text.count, SYMBOLS)) / max(1, len(text))
    variety = len(different) / max(1, len(found)) ** 0.8
    return different | {w[:STEM_LETTERS] + "-" for w in different} | {f"symbols={_step(symbols)}", f"variety={_step(variety)}"}


def fit_weights(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last column of ``rows`` is the intercept's."""
    pull = np.append(np.full(rows.shape[1] - 1, PENALTY), 1e-3)
    weights = np.zeros(rows.shape[1])
    for _ in range(12):
        slope, curve = -pull * weights, np.diag(pull)
        for at in range(0, len(rows), 1000):  # in blocks, so that the driver holds one copy of the rows
            part = rows[at:at + 1000].astype(float)
            p = 1 / (1 + np.exp(-np.clip(part @ weights, -30, 30)))
            slope += part.T @ (good[at:at + 1000] - p)
            curve += (part * (p * (1 - p))[:, None]).T @ part
        weights += np.linalg.solve(curve, slope)
    return weights


def learn_features(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   training_docs: int = TRAINING_DOCS, max_features: int = MAX_FEATURES) -> tuple[float, dict[str, float]]:
    """Log odds of a document without telling features, and what each of these adds.

    ``labels`` holds ``(id, good)``. At most ``training_docs`` labels are used,
    those with the smallest hashes of their ids, and the ``max_features`` features
    that favour one side most.
    """
    chosen = labels.where("good IS NOT NULL AND id IS NOT NULL").orderBy(F.xxhash64("id"), "id", "good").limit(training_docs)
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen), F.col("doc") == F.col("id")).select("text", "good")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        good, bad = Counter(), Counter()
        for batch in batches:
            for text, is_good in zip(batch["text"], batch["good"]):
                (good if is_good else bad).update(features(text) | {""})
        names = list(good | bad)
        yield pd.DataFrame({"feature": pd.Series(names, dtype=object), "good": [good[n] for n in names], "bad": [bad[n] for n in names]})

    counts = materialize(sample.mapInPandas(count, "feature string, good bigint, bad bigint")
                         .groupBy("feature").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")))
    total = counts.where("feature = ''").first()
    if total is None or not total["good"] or not total["bad"]:
        return 0.0, {}
    share = total["good"] / (total["good"] + total["bad"])
    seen = F.col("good") + F.col("bad")
    deviation = F.abs(F.col("good") - seen * share) / F.sqrt(seen * share * (1 - share))
    telling = [row["feature"] for row in counts.where((F.col("feature") != "") & (deviation >= MIN_DEVIATION))
               .orderBy(F.desc(deviation), "feature").limit(max_features).collect()]
    places = {name: n for n, name in enumerate(telling)}

    @F.pandas_udf("array<int>")
    def known(texts: pd.Series) -> pd.Series:
        return pd.Series([[places[f] for f in features(t) if f in places] for t in texts], dtype=object)

    examples = sample.select(known("text").alias("known"), "good").collect()  # bounded by training_docs
    rows = np.zeros((len(examples), len(telling) + 1), dtype=np.int8)
    for row, example in zip(rows, examples):
        row[[*example["known"], -1]] = 1
    *weights, intercept = fit_weights(rows, np.array([e["good"] for e in examples], dtype=float)).tolist()
    return intercept, dict(zip(telling, weights))


def _logit(share: Column) -> Column:
    return F.log(share / (1 - share))


def _strength(groups: DataFrame, mean: float) -> float:
    """Documents that a prior counts for: many if groups barely differ beyond chance."""
    noise = mean * (1 - mean)
    spread = groups.where("n > 1").agg(F.avg((F.col("p_sum") / F.col("n") - mean) ** 2 - noise / F.col("n"))).first()[0]
    return min(1000.0, max(1.0, noise / max(spread or 0.0, 1e-6) - 1))


def score_documents(docs: DataFrame, prior: float, weights: dict[str, float], id_col: str = "doc_id",
                    text_col: str = "text", host_col: str = "source", section_col: str = "lang") -> DataFrame:
    """``(id, p_text, p_site, quality)`` per row, all between 0 and 1."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def evidence(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        for texts in parts:
            yield pd.Series([prior + sum(known[f] for f in features(t) if f in known) for t in texts], dtype="float64")

    within = 0.001
    scored = materialize(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
        F.coalesce(F.col(section_col).cast("string"), F.lit("")).alias("section"), evidence(F.col(text_col)).alias("odds"))
        .withColumn("p_text", F.greatest(F.lit(within), F.least(F.lit(1 - within), 1 / (1 + F.exp(-F.col("odds")))))))
    sections = materialize(scored.groupBy("host", "section").agg(F.count("*").alias("n"), F.sum("p_text").alias("p_sum")))
    hosts = sections.groupBy("host").agg(F.sum("n").alias("n"), F.sum("p_sum").alias("p_sum"))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("p_sum").alias("p_sum")).first()
    mean = total["p_sum"] / total["n"] if total["n"] else 0.5
    k_host, k_section = _strength(hosts, mean), _strength(sections, mean)
    priors = hosts.select("host", ((k_host * mean + F.col("p_sum")) / (k_host + F.col("n"))).alias("p_host"))
    sites = sections.join(priors, "host")
    others = (k_section * F.col("p_host") + F.col("p_sum") - F.col("p_text")) / (k_section + F.col("n") - 1)
    return (scored.join(sites, ["host", "section"]).withColumn("p_site", others)
            .select("id", "p_text", "p_site",
                    (1 / (1 + F.exp(-_logit(F.col("p_text")) - _logit(F.col("p_site")) + math.log(mean / (1 - mean))))).alias("quality")))


def good_labels(labels: DataFrame) -> DataFrame:
    """``(id, good)``: false for low quality or toxic documents, true if neither, null if unknown."""
    return labels.select(F.col("doc_id").alias("id"), ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score too low; those without an id are found by their site and text."""
    content = [docs[c] for c in ("source", "lang", "text")]
    key = row_key(docs["doc_id"], *content).cast("string")
    scored = score_documents(docs.select(key.alias("id"), *content), *learn_features(docs, good_labels(labels)), id_col="id")
    rejected = scored.where(F.col("quality") < MIN_QUALITY).select(F.col("id").alias("rejected")).distinct()
    return docs.join(rejected, key == rejected["rejected"], "left_anti")


def document_site_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; its source is the host, its language the section."""
    docs = read_table(spark, root, "documents")
    scored = score_documents(docs, *learn_features(docs, good_labels(read_table(spark, root, "labels"))))
    return scored.withColumnRenamed("id", "doc_id").withColumn("kept", F.col("quality") >= MIN_QUALITY)
