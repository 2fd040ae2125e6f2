"""Corpus operators on small invented rows, against brute force, round trips and known answers.

All texts, links and credentials here are made up for the tests.
"""

import random
from functools import reduce
import time

import pytest
from pyspark.sql import functions as F

from escrutinio.llm import (decontaminate, html_text, language_id, quality_rules, repeated_passages, secrets,
                            sentencepiece_codec, simhash, site_quality, url_filter)


def documents(spark, texts, extra="fingerprint"):
    """Rows with ids from 1; one more column has a name that the operators use themselves."""
    return spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts, start=1)], f"doc_id bigint, text string, {extra} string")


ODD = [None, "", " \n ", "word", "word", "é" * 3000, "a b " * 20_000]


def test_url_rules_and_terms(spark):
    urls = ["http://A.com/x", "https://example.com/en/1?q", "http://www.example.com/en/1", "http://a.net/es/", "ftp://x.org/free-porn",
            "http://x.org/pornography", "http://x.org/casino%20poker", "http://x.org/casino", None, "no address"]
    pages = spark.createDataFrame([(n, u) for n, u in enumerate(urls)], "page_id int, url string")
    found = [(r["host"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).orderBy("id").collect()]
    assert found == [("a.com", "com/", "allow"), ("example.com", "example.com/en/", "block"),
                     ("www.example.com", "www.example.com/en/", "allow"), ("a.net", "net/es/", "block"), ("x.org", None, "block"),
                     ("x.org", None, "allow"), ("x.org", None, "block"), ("x.org", None, "allow"), ("", None, "allow"), ("", None, "allow")]


def test_url_terms_at_the_ends_of_long_and_empty_input(spark):
    pages = spark.createDataFrame([(1, "http://x.org/" + "a/" * 50_000 + "warez", "h"), (1, "http://x.org/" + "a/" * 50_000 + "warez", "h"),
                                   (2, "http://x.org/poker-poker", "h"), (3, "http://sex.x.org/essex?poker", "h")],
                                  "page_id int, url string, host string")
    found = url_filter.judge_urls(pages)
    assert [(r["n_strict"], r["n_soft"], r["verdict"]) for r in found.orderBy("id").collect()] == [
        (1, 0, "block"), (1, 0, "block"), (0, 1, "allow"), (0, 2, "block")]
    assert url_filter.judge_urls(pages.limit(0)).isEmpty()


def test_parallel_scan_equals_the_tokenizer():
    with open(sentencepiece_codec.default_model(), "rb") as file:
        words = sentencepiece_codec.Vocabulary(file.read())
    pick = random.Random(5)
    for _ in range(300):
        text = "".join(pick.choice(["in", "ter", "a", " ", "=", "é", "語", "\n", "tion"]) for _ in range(pick.randint(1, 60)))
        marked = sentencepiece_codec.BORDER + text.replace(" ", sentencepiece_codec.BORDER)
        cuts = [*range(0, len(marked), 7), len(marked)]
        borders = sentencepiece_codec.choose([words.transfer(marked, a, b) for a, b in zip(cuts, cuts[1:])])
        ids = [i for a, b, e, x in zip(cuts, cuts[1:], borders, borders[1:]) for i in words.backtrace(marked, a, b, e, x)]
        assert ids == words.tokenizer.encode(text)


def test_blocks_of_chunks_combine_in_any_grouping():
    with open(sentencepiece_codec.default_model(), "rb") as file:
        words = sentencepiece_codec.Vocabulary(file.read())
    pick = random.Random(6)
    for _ in range(100):
        text = sentencepiece_codec.BORDER + "".join(pick.choice(["in", "ter", "a", "=", "é", "tion"]) for _ in range(40))
        cuts = [*range(0, len(text), 5), len(text)]
        parts = [words.transfer(text, a, b) for a, b in zip(cuts, cuts[1:])]
        compose, place = sentencepiece_codec.compose, pick.randrange(1, len(parts))
        left, right = reduce(compose, parts[:place]), reduce(compose, parts[place:])
        assert compose(left, right) == sorted(reduce(lambda late, early: compose(early, late), reversed(parts)))
        outer = sentencepiece_codec.choose([left, right])
        inner = [sentencepiece_codec.choose(some, a, b) for some, a, b in zip((parts[:place], parts[place:]), outer, outer[1:])]
        assert inner[0] + inner[1][1:] == sentencepiece_codec.choose(parts)


def test_giant_texts_of_many_blocks_have_the_tokenizers_ids(spark):
    model = sentencepiece_codec.default_model()
    with open(model, "rb") as file:
        tokenizer = sentencepiece_codec.Vocabulary(file.read()).tokenizer
    pick = random.Random(7)
    texts = ["".join(pick.choice(["in", "ter", "a", " ", "é", "tion", "="]) for _ in range(n)) for n in (9000, 9000, 40)]
    docs = documents(spark, [*texts, texts[0]])
    rows = sentencepiece_codec.encode(docs, model, chunk_chars=30).orderBy("doc_id").collect()  # over 256 chunks a text
    assert [r["token_ids"] for r in rows] == [tokenizer.encode(t) for t in [*texts, texts[0]]]


def test_tokens_decode_to_the_text(spark):
    model = sentencepiece_codec.default_model()
    docs = documents(spark, ODD, "key")
    back = sentencepiece_codec.decode(sentencepiece_codec.encode(docs, model), model)
    assert back.count() == len(ODD) and back.where(~F.col("text").eqNullSafe(F.col("decoded"))).isEmpty()


def test_secrets_and_masks(spark):
    texts = ['é token = "abcdef1" x', "AKIA" + "Z9" * 10, "password: short", "run Zk3+9QxT/7bLmW2vRy8HcPa1Nf0Dg5Jt end",
             "the_quick_brown_fox_jumps_over", None, ""]
    docs = documents(spark, texts, "secrets_")
    pick = random.Random(1)
    lines = [" ".join("".join(pick.choice(["ri", "ver", "ta", "the", "qui", "ck", "bro", "wn", "fox", "jum", "ps", "over"]) for _ in range(3)) for _ in range(20))
             for _ in range(100)]
    words = spark.createDataFrame([(line,) for line in lines], "text string")
    ratios = secrets.learn_pairs(secrets.labelled_strings(words))
    rows = secrets.find_secrets(docs, ratios).orderBy("doc_id").collect()
    assert [[(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in rows] == [
        [("assign", 2, 18)], [("access", 0, 24)], [], [("random", 4, 36)], [], [], []]
    masked = [r["text"] for r in secrets.mask_secrets(docs, ratios).orderBy("doc_id").collect()]
    assert masked[:3] == ['é [secret]" x', "[secret]", "password: short"] and masked[5:] == [None, ""]


def test_runs_that_a_pattern_covers_in_part(spark):
    access, rest = "AKIA" + "Z9" * 10, "Zk3+9QxT7bLmW2vRy8HcPa1Nf0Dg5Jt"  # made up for the test
    docs = documents(spark, [f"a {access}/{rest} b", f"a {rest}{'0a' * 12}{rest} b", f"a token={rest} b"])
    ratios = [1.0] * len(secrets.KEY_CHARACTERS) ** 2  # every run is likelier as a random string
    rows = secrets.find_secrets(docs, ratios, spans_col="found").orderBy("doc_id").collect()
    assert [[(s["kind"], s["start"], s["end"]) for s in r["found"]] for r in rows] == [
        [("access", 2, 26), ("random", 2, 58)], [("random", 2, 88), ("hex", 33, 57)], [("assign", 2, 39)]]
    assert [r["text"] for r in secrets.mask_secrets(docs, ratios).collect()] == ["a [secret] b"] * 3


def test_page_layout():
    page = ("<title>t</title><h1>Head</h1><p>One<p>two<ul><li>a<li>b</ul><table><tr><td>x<td>1<tr><td>long<td>22</table>"
            "<div style='display: none'>no</div><script>no</script>")
    assert html_text.visible_text(page) == "Head\n\nOne\n\ntwo\n\n- a\n- b\n\nx     1\nlong  22"
    assert (html_text.visible_text(None), html_text.visible_text(""), html_text.visible_text("<div>" * 3000 + "x")) == (None, "", "x")


def test_content_ends_an_open_head():
    head = "<html><head>\n<meta charset=utf-8><title>T</title><noscript><p>no</noscript>\n"
    assert html_text.visible_text(head + "<p>Hello") == html_text.visible_text(head + "Hello") == "Hello"
    assert html_text.visible_text(head + "<body>Hello") == html_text.visible_text(head + "<head><div>Hello</div>") == "Hello"


def test_all_text_of_a_table_is_kept():
    pages = {"<table><td>x<td>y</table>": "x  y", "<table><tr><td>a</tr><td>b</table>": "a\nb",
             "<table>one<tr>two<td>x</td><p>three</p><td>y</table>end": "onetwo\n\nthree\n\nx  y\n\nend",
             "<table><caption>c<tr><td>x<table><tr><td>y</table>z</table>": "c\nx\n\ny\n\nz", "<table><tr><td>x<tr><table><td>y</table>": "x\n\ny",
             "<table><template><tr><td>no</template><tr><td>x</table>": "x"}
    assert {page: html_text.visible_text(page) for page in pages} == pages
    for nested in ("<table><tr><td>", "<table><tbody><tr><td>", "<table><td><div>", "<table><tr><td><b><i>"):
        for around in range(5):
            deep = "<div>" * around + "".join(f"{nested}w{n} " for n in range(200)) + "<td>last<script>no</script><tr hidden><td>no</tr>"
            assert html_text.visible_text(deep).split() == [*(f"w{n}" for n in range(200)), "last"]


def test_any_page_gives_text_in_linear_time():
    digits = "9" * 5000
    pages = {"a <![ b> c": "a  c".replace("  ", " "), "<![x]>y": "y", f"<table><tr><td colspan={digits}>a<td>b</table>": "a  b", f"<ol start={digits}><li>x</ol>": "1000000000. x",
             f"&#{digits}; x": "\ufffd x", f"&#{'0' * 5000}65;": "A", "a<b": "a", "a < b": "a < b", "x<a href='y>z": "x", "x<!-- y": "x"}
    assert {page: html_text.visible_text(page) for page in pages} == pages
    for unit in ("<a ", "<!--", "<div>x", "<table><tr><td>x", "<ul><li>x", "<b>x", "</p>", "<", "<td rowspan=0>x"):
        began = time.process_time()
        text = html_text.visible_text(unit * 20_000)
        assert time.process_time() - began < 20 and text.count("x") == (20_000 if unit.endswith("x") else 0)


def test_cells_keep_their_lines_and_columns():
    page = ("<table><tr><td><p>One<p>Two<ul><li>a<li>b</ul><td>right<tr><td rowspan=2>tall<td>1<tr><td>2"
            "<tr><td colspan=2>over both columns<tr><td>x<td>y</table>")
    assert html_text.visible_text(page).split("\n") == [
        "One   right", "", "Two", "", "- a", "- b", "tall  1", "      2", "over both columns", "x     y"]
    assert html_text.visible_text("<table><tr><td><p>One<p>Two<ul><li>a<li>b</ul></table>") == "One\n\nTwo\n\n- a\n- b"


def test_languages_without_and_with_examples(spark):
    docs = documents(spark, ["the thing that they think", "der die das ist nicht", "123 !", None])
    labelled = spark.createDataFrame([("this is the other thing", "en"), ("das ist der und nicht die", "de"), (None, "fr")], "text string, lang string")
    found = language_id.identify_languages(docs, language_id.learn_languages(labelled)).orderBy("id").collect()
    assert [r["lang"] for r in found] == ["en", "de", "und", "und"]
    assert {r["lang"] for r in language_id.identify_languages(docs, {}).collect()} == {"und"}


def test_good_and_bad_documents(spark):
    texts = [f"plain words number {chr(97 + n % 26)} here" if n % 2 else "### buy $$$ now $$$" for n in range(200)]
    docs = documents(spark, texts, "quality").withColumns({"source": F.lit("s"), "lang": F.lit(None).cast("string")})
    labels = spark.createDataFrame([(n, n % 2 == 0) for n in range(1, 120)], "id bigint, good boolean")
    scored = site_quality.score_documents(docs, *site_quality.learn_features(docs, labels))
    assert scored.where((F.col("quality") > 0.5) != (F.col("id") % 2 == 0)).isEmpty() and scored.count() == 200


@pytest.mark.parametrize("crowded", [64, 1])
def test_links_equal_brute_force(spark, crowded):
    pick = random.Random(2)
    base = [pick.getrandbits(64) for _ in range(4)]
    prints = sorted({b ^ sum(1 << pick.randrange(64) for _ in range(pick.randint(0, 3))) & (2 ** 64 - 1) for b in base for _ in range(25)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    roots = dict(zip(signed, signed))
    for a in signed:
        for b in signed:
            if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2:
                old, new = max(roots[a], roots[b]), min(roots[a], roots[b])
                roots = {k: new if v == old else v for k, v in roots.items()}
    rows = spark.createDataFrame([(p,) for p in signed], "fingerprint bigint")
    found = dict(map(tuple, simhash.connected(simhash.links(rows, 2, crowded)).collect()))
    assert {p: found.get(p, p) for p in signed} == roots


def test_one_of_each_group_stays(spark):
    docs = documents(spark, [*ODD, "a b c d e", "A b c d e"])
    kept = {r["doc_id"] for r in simhash.drop_near_duplicates(docs.union(docs.limit(2))).collect()}
    assert {1, 4, 6, 7, 8} == kept


def test_benchmark_matches(spark):
    item = " ".join(f"w{n}" for n in range(15))
    docs = documents(spark, [f"x {item.upper()}, y", item.replace("w7", "z"), "tiny item", *ODD])
    benchmark = spark.createDataFrame([("1", item), ("2", "tiny"), ("3", None)], "item_id string, text string")
    found = decontaminate.find_contamination(docs, benchmark, block_chars=5).orderBy("id").collect()
    assert [(r["n_words"], r["n_hit"]) for r in found[:4]] == [(17, 15), (15, 0), (2, 1), (0, 0)]
    assert found[0]["matches"][0].asDict() == {"item_id": "1", "doc_word": 1, "item_word": 0, "n_words": 15}
    assert decontaminate.find_contamination(docs, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_contamination_equals_brute_force(spark):
    """Items that repeat words, windows and each other, against every window looked up in every document."""
    pick = random.Random(6)
    texts = [" ".join(pick.choice("ab") for _ in range(pick.randint(0, 40))) for _ in range(60)] + ["z " * 3000, "z " * 20]
    items = [(str(n), " ".join(pick.choice("ab") for _ in range(pick.randint(1, 8)))) for n in range(8)]
    items += [("twin", items[0][1]), ("many", "z " * 400), ("few", "z z"), (None, "b b b"), ("none", "--")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontaminate.find_contamination(documents(spark, texts), benchmark, window_words=4).orderBy("id").collect()
    for text, row in zip(texts, found):
        words, hit, held = text.split(), set(), set()
        for name, item in items:
            tested = item.replace("-", "").split()
            size = min(4, len(tested))
            for window in {tuple(tested[i:i + size]) for i in range(len(tested) - size + 1)} if tested else ():
                for at in range(len(words) - size + 1):
                    if tuple(words[at:at + size]) == window:
                        hit.update(range(at, at + size))
                        held.add(name)
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(held - {None}))


def test_documents_without_an_id_go_too(spark):
    item = " ".join(f"w{n}" for n in range(15))
    rows = [(None, item), (None, "a b c d"), (None, "A b c d"), (None, "other words here"), (None, "other words here"), (3, "a b c d")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    clean = decontaminate.drop_contaminated(docs, spark.createDataFrame([("1", item)], "item_id string, text string"))
    assert sorted(r["text"] for r in clean.collect()) == sorted(text for _, text in rows[1:])
    assert sorted(map(tuple, simhash.drop_near_duplicates(docs).collect()), key=str) == sorted(
        [(3, "a b c d"), (None, item), (None, "other words here")], key=str)


def test_bad_documents_without_an_id_go(spark):
    texts = [f"plain words number {chr(97 + n % 26)} here" if n % 2 else "### buy $$$ now $$$" for n in range(200)]
    docs = documents(spark, texts).withColumns({"source": F.lit("s"), "lang": F.lit(None).cast("string")})
    labels = spark.createDataFrame([(n, int(n % 2 == 0), 0) for n in range(1, 120)], "doc_id bigint, quality int, toxic int")
    some = docs.withColumn("doc_id", F.when(F.col("doc_id") < 150, F.col("doc_id")))
    kept = site_quality.drop_low_quality(some, labels)
    assert kept.count() == 100 and kept.where(F.col("text").startswith("#")).isEmpty()


def test_later_passages_go(spark):
    words = [f"w{n}" for n in range(60)]
    docs = documents(spark, [" ".join(words), "start " + "  ".join(words[5:58]) + " end", *ODD])
    rows = repeated_passages.drop_repeated_passages(docs).orderBy("id").collect()
    assert [r["kept"] for r in rows[:2]] == [" ".join(words), "start end"] and rows[2]["n_words"] == 0
    assert [tuple(r) for r in rows[1]["removed"]] == [(1, 54)] and not rows[-1]["removed"]


def test_rules_do_not_depend_on_their_order(spark):
    docs = documents(spark, [" ".join(f"word{n}" for n in range(60)), " ".join(["# a b"] * 60), *ODD])
    rows = quality_rules.judge_quality(docs).orderBy("id").collect()
    assert [r["kept"] for r in rows] == [True] + [False] * (len(ODD) + 1)
    assert (rows[1]["n_words"], rows[1]["n_symbols"], rows[1]["n_repeat_words"]) == (180, 60, 180)
    assert quality_rules.judge_quality(docs.limit(0)).count() == 0


def test_buckets_grow_with_the_input(spark, monkeypatch):
    words = [f"w{n}" for n in range(400)]
    docs = documents(spark, [" ".join(words), " ".join(words[50:350])]).select(F.col("doc_id").alias("id"), "text")
    few = repeated_passages.drop_repeated_passages(docs, "id").orderBy("id").collect()
    monkeypatch.setattr(repeated_passages, "BUCKET_WINDOWS", 20)
    assert repeated_passages.bucket_count(docs) >= 600 // 20
    assert repeated_passages.drop_repeated_passages(docs, "id").orderBy("id").collect() == few and few[1]["kept"] == ""
