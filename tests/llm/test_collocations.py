"""Collocations against a count of every phrase, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tallyframe.llm import collocations as c


def brute_force(rows, least=30, best=2000):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[q := p[i : i + k]]}
        scored = []
        for p, a in phrases.items():
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in inside:
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def made_up_texts(number=700):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(150)] + ["Été", "x\xa0y", "\x00", "THE", "The", "𝕏"]
    weights = [1 / (i + 1) for i in range(len(words))]
    fixed = ["in spite of it", "New York City", "as well as", "a b a b a b"]
    for i in range(number):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choices(words, weights)[0] for _ in range(rng.randint(0, 120))]
        text = "".join(p + rng.choice([" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", "!?"]) for p in parts)
        yield rng.choice(["en", "en", "en", "de", None]), text


def test_matches_a_count_of_every_phrase(spark):
    rows = [*made_up_texts(), (None, None), ("en", ""), ("xx", None)]
    docs = spark.createDataFrame([(l, t, "x", 1) for l, t in rows], "lang string, text string, phrase string, words int")
    found = c.collocations(docs.repartition(5), best=150)
    expected = brute_force(rows, best=150)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 100


def test_nothing_is_missed_where_the_sample_proposes_nothing(spark, monkeypatch):
    """Every frequent word lies on the border then, and all longer phrases come with the expansion."""
    monkeypatch.setattr(c, "SHARE", 1e-9)
    rows = [*made_up_texts(200)]
    assert sorted(map(tuple, c.collocations(spark.createDataFrame(rows, "lang string, text string")).collect())) == brute_force(rows)


def test_long_texts_are_counted_in_parts(spark, monkeypatch):
    monkeypatch.setattr(c, "AT_ONCE", 500)
    text = "one two three. " * 300 + "four five " * 200
    found = c.frequent_phrases(spark.createDataFrame([("en", text)], "lang string, text string"))
    counts = {r.phrase: r["count"] for r in found.collect()}
    assert (counts["one two three"], counts["four five"], counts["five four"], counts[""]) == (300, 200, 199, 1300)


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    rows = [("en", "", 0, 9 * 10**17), ("en", "a b", 2, 3 * 10**17 + 1), ("en", "a", 1, 4 * 10**17), ("en", "b", 1, 3 * 10**17 + 5)]
    monkeypatch.setattr(c, "frequent_phrases", lambda *_: spark.createDataFrame(rows, "lang string, phrase string, words int, count bigint"))
    assert c.collocations(None).first().score == 2_000_000 * (3 * 10**17 + 1) // (7 * 10**17 + 5)


def test_no_texts(spark):
    assert c.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert c.collocations(spark.range(3).select(F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("text"))).count() == 0
