"""Suggested parties against a comparison of every label with every party; labels are made up for the test."""

from __future__ import annotations

import random

from escrutinio.plans import label_suggestions


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        above, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def misspelt(pick, text, errors):
    for _ in range(errors):
        at = pick.randint(0, len(text))
        text = pick.choice([text[:at] + pick.choice("aeñ") + text[at:], text[:at] + text[at + 1:], text[:at] + "ó" + text[at + 1:]])
    return text


def test_suggestions_equal_all_comparisons(spark):
    pick = random.Random(8)
    words = ["partido", "unión", "frente", "verde", "común", "agrupación", "del", "norte", "lista", "cívica"]
    parties = []
    for n in range(1, 41):
        name = " ".join(pick.sample(words, pick.randint(1, 4)))
        parties.append((n, "".join(w[0] for w in name.split()), name))
    parties.append((41, *parties[3][1:]))  # a tie: the smaller id wins
    labels = [(misspelt(pick, s, pick.randint(0, 1)), misspelt(pick, d, pick.randint(0, 3))) for _, s, d in parties for _ in range(4)]
    labels += [(None, "frente verd"), ("pv", None), ("", ""), ("x", "y"), ("zzzz", "nothing like any party at all")]
    labels = sorted(set(labels), key=str)
    found = label_suggestions.suggest_parties(spark.createDataFrame(labels, "siglas string, denominacion string"),
                                              spark.createDataFrame(parties, "id bigint, siglas string, denominacion string")).collect()
    expected = {}
    for s, d in labels:
        expected[s, d] = min(((0 if s is None else edits(s, ps)) + (0 if d is None else edits(d, pd)), n) for n, ps, pd in parties)
    assert {(r["siglas"], r["denominacion"]): (r["distancia"], r["partido_id"]) for r in found} == expected and len(found) == len(labels)


def test_labels_stay_without_parties(spark):
    found = label_suggestions.suggest_parties(spark.createDataFrame([("a", "b")], "siglas string, denominacion string"),
                                              spark.createDataFrame([], "id bigint, siglas string, denominacion string")).collect()
    assert [(r["siglas"], r["partido_id"], r["distancia"]) for r in found] == [("a", None, None)]
