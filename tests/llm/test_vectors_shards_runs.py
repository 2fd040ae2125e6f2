"""Vector codes, shards and periodic runs on small invented rows, against brute force.

All vectors and texts here are made up for the tests.
"""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from escrutinio.llm import periodic_runs, sharding, vector_codes


def coded_by_force(vectors, parts, entries, rounds):
    """Codes and errors with Python's integers, every entry compared with every part; and the codebooks."""
    width = -(-max(map(len, vectors)) // parts)
    cut = [[[int(x * 256 // 1) for x in (v + [0] * parts * width)[p * width:(p + 1) * width]] for p in range(parts)] for v in vectors]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in cut:
                groups.setdefault(near(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(xs) // len(xs) for xs in zip(*groups[n])] if n in groups else e for n, e in enumerate(book)]
    found = [[near(v[p], books[p]) for p in range(parts)] for v in cut]
    return [(bytes(n for _, n in row), sum(d for d, _ in row)) for row in found], books


@pytest.mark.parametrize("size, large", [(12, 0.0), (10, 0.0), (6, 1e12)])
def test_vector_codes_equal_brute_force(spark, size, large):
    pick = random.Random(size)
    vectors = [[pick.choice([-0.5, 0.0, 0.25, pick.uniform(-1, 1)]) for _ in range(size)] for _ in range(60)] * 2
    vectors += [[0.125] * (size - 3), [large] * size, [-large / 3] * size]
    bad = [None, [None] * size, [float("nan")] * size, [float("inf")] + [0.0] * (size - 1)]
    rows = spark.createDataFrame([(n, v, "x") for n, v in enumerate(vectors + bad)], "vec_id long, embedding array<double>, code string")
    usable = vector_codes.usable_vectors(rows.repartition(5))
    books = vector_codes.learn_codebooks(usable, parts=4, entries=9, rounds=2)
    found = usable.select("vec_id", vector_codes.encode(F.col("embedding"), books).alias("f")).orderBy("vec_id").collect()
    expected, _ = coded_by_force(vectors, 4, 9, 2)
    assert [bytes(r["f"]["code"]) for r in found] == [code for code, _ in expected]
    assert [r["f"]["error"] for r in found] == [error if error < 2 ** 63 else None for _, error in expected]


def test_registered_codes_with_digest_and_errors_by_label(spark, tmp_path):
    pick = random.Random(7)
    vectors = [[pick.choice([-0.5, 0.25, 0.125]) for _ in range(32)] for _ in range(150)]
    labels = [pick.choice([None, 1, 2]) for _ in vectors]
    rows = [(n, v, label) for n, (v, label) in enumerate(zip(vectors, labels))] + [(900, None, 1), (901, [None] * 32, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4).write.parquet(str(tmp_path / "embeddings.parquet"))
    expected, books = coded_by_force(vectors, 16, 64, 2)
    by_label = Counter()
    for (_, error), label in zip(expected, labels):
        by_label[label] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = vector_codes.vector_codes(spark, str(tmp_path)).orderBy("vec_id").collect()
    assert [tuple(r) for r in found] == [(n, code.hex(), error, by_label[labels[n]], digest) for n, (code, error) in enumerate(expected)]


def test_transform_keeps_scaled_distances():
    values = np.random.default_rng(1).integers(-99, 99, (20, 6))
    turned = vector_codes.walsh_hadamard(values)
    assert ((turned[0] - turned[1:]) ** 2).sum(axis=1).tolist() == (8 * ((values[0] - values[1:]) ** 2).sum(axis=1)).tolist()
    rows = vector_codes.walsh_hadamard(np.eye(16, dtype=np.int64)).T
    assert (np.diff(rows, axis=1) != 0).sum(axis=1).tolist() == list(range(16))


def test_vector_codes_of_no_vectors(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert vector_codes.vector_codes(spark, str(tmp_path)).isEmpty()


def check_shards(placed, sizes, shards, slack):
    rows = placed.select("row.id", "size", "shard", "slot").collect()
    assert Counter(r["id"] for r in rows) == Counter(n for n, _ in sizes)
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r["shard"], []).append(r)
    for shard in range(shards):
        inside = by_shard.get(shard, [])
        assert sorted(r["slot"] for r in inside) == list(range(len(inside)))
        assert abs(sum(r["size"] for r in inside) - sum(s for _, s in sizes) / shards) <= slack
    return {r["id"]: r["shard"] for r in rows}


def test_shards_are_near_equal_with_a_hot_key(spark):
    pick = random.Random(2)
    rows = [(n, "hot" if n % 3 == 0 else None if n % 50 == 1 else f"k{n // 2 % 900}", pick.choice([1, 5, 40])) for n in range(4000)]
    rows += rows[:200]  # repeated rows
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "id int, text string, weight int, shard string, slot int").repartition(7)
    sizes = [(n, w) for n, _, w in rows]
    mean = sum(w for _, w in sizes) / 8
    where = check_shards(sharding.assign_shards(frame, F.col("text"), F.col("weight")), sizes, 8, max(40, 0.01 * mean))
    shards_of = {}
    for n, key, _ in rows:
        shards_of.setdefault(key, set()).add(where[n])
    split = {key for key, found in shards_of.items() if len(found) > 1}
    by_key = Counter()
    for _, key, weight in rows:
        by_key[key] += weight
    assert "hot" in split and split <= {key for key, size in by_key.items() if size > 0.01 * mean}


def test_registered_shards_state_size_and_checksum(spark, tmp_path):
    texts = [None, "", "é" * 40, *["copy " * 9] * 300, *(f"text {n} " * (n % 7) for n in range(700))]
    frame = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, shard string")
    frame.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sharding.document_shards(spark, str(tmp_path)).collect()
    plain = [(t or "").encode() for t in texts]
    assert {r["doc_id"]: (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) for r in rows} == {
        n: (len(t) + 1, zlib.crc32(t), "bytes", None) for n, t in enumerate(plain)} and len(rows) == len(texts)
    mean = sum(len(t) + 1 for t in plain) / 8
    for shard in range(8):
        inside = [r for r in rows if r["shard"] == shard]
        assert sorted(r["slot"] for r in inside) == list(range(len(inside)))
        assert abs(sum(r["size"] for r in inside) - mean) <= max(82, 0.01 * mean)


def test_shards_of_few_and_no_rows(spark):
    frame = spark.createDataFrame([(1, "a", 3), (2, "a", 3), (3, None, 3)], "id int, text string, weight int")
    check_shards(sharding.assign_shards(frame, F.col("text"), F.col("weight")), [(1, 3), (2, 3), (3, 3)], 8, 3)
    assert sharding.assign_shards(frame.where("id > 9"), F.col("text"), F.col("weight")).isEmpty()


def test_written_shards_hold_all_rows(spark, tmp_path):
    frame = spark.range(500).select("id", F.repeat(F.lit("é"), F.col("id").cast("int") % 9).alias("text"))
    sharding.write_shards(frame, str(tmp_path / "out"), F.col("text"), F.octet_length("text") + 1, shards=3)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.select("row.*").exceptAll(frame).isEmpty() and back.count() == 500
    assert [r["n"] - r["last"] for r in back.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last")).collect()] == [1] * 3


def runs_by_force(words, min_words, min_periods):
    """Every period, every stretch of words that agree with those one period on."""
    found = []
    for period in range(1, len(words) // min_periods + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            run = words[start:at + period]
            if at > start and len(run) >= max(min_words, min_periods * period) \
                    and not any(run[d:] == run[:-d] for d in range(1, period)):
                found.append((start, len(run), period))
            at += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_words(pick):
    words = [pick.choice("abcde"[:pick.choice([1, 2, 3, 5])]) for _ in range(pick.randint(0, 60))]
    first, period = pick.randint(0, 30), pick.randint(1, 8)
    return [words[first + (i - first) % period] if i > first and first + period < len(words) else w for i, w in enumerate(words)]


def test_runs_equal_brute_force():
    pick, total = random.Random(3), 0
    for _ in range(1500):
        words = [w.encode() for w in periodic_words(pick)]
        for limits in ((24, 3), (6, 3), (1, 3), (9, 4)):
            runs = periodic_runs.find_runs(words, *limits)
            assert runs == runs_by_force(words, *limits)
            total += len(runs)
    assert total > 1000


def test_lyndon_groups_equal_the_definition():
    pick = random.Random(4)
    for _ in range(300):
        text = [pick.randint(0, 2) for _ in range(pick.randint(1, 30))]
        ranks = np.unique(text, return_inverse=True)[1].tolist()
        lengths, names = periodic_runs.lyndon_groups(np.array(ranks))
        factors = [ranks[i:i + next((d for d in range(1, len(ranks) - i) if ranks[i + d:] < ranks[i:]), len(ranks) - i)] for i in range(len(ranks))]
        assert lengths.tolist() == [len(f) for f in factors]
        assert len({(n, *f) for n, f in zip(names.tolist(), factors)}) == len(set(names.tolist())) == len({tuple(f) for f in factors})


def test_runs_of_odd_rows(spark):
    words = "la la la " * 10_000
    texts = [None, "", " \n ", "word", "x " * 30 + "y", "x " * 30 + "y", "a b  c\n" * 9, "é ", words]
    docs = spark.createDataFrame([(None if n == 3 else n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r["id"]: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert [found[n]["n_words"] for n in (0, 1, 2, None, 4, 8)] == [0, 0, 0, 1, 31, 30_000]
    assert [tuple(map(tuple, found[n]["runs"])) for n in (0, 4, 5, 6, 8)] == [(), ((0, 30, 1),), ((0, 30, 1),), ((0, 27, 3),), ((0, 30_000, 1),)]
    assert [found[n]["collapsed"] for n in (0, 4, 6, 8)] == ["", "x y", "a b c", "la"]
    assert found[0]["strongest"] is None and tuple(found[6]["strongest"]) == (0, 27, 3)
    assert periodic_runs.periodic_runs(docs.where("doc_id > 99")).isEmpty()
