"""Collocations against a plain count of all phrases, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from flightdesk.llm import phrases


def expected_phrases(rows, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(" ".join(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= 10 and " " in p}
        inside = {q for p, a in often.items() if p.count(" ") == 2 for q in (p.rpartition(" ")[0], p.partition(" ")[2]) if 100 * a >= 50 * f[q]}
        scored = []
        for p in often.keys() - inside:
            w = p.split(" ")
            cuts = [(" ".join(w[:k]), " ".join(w[k:])) for k in range(1, len(w))]
            score, k = min((1_000_000 * f[p] ** 2 // (f[left] * f[right]), k) for k, (left, right) in enumerate(cuts))
            scored.append((-score, -f[p], p.encode(), *(f[part] for part in cuts[k])))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    names = ["New York City", "à la carte", "straße\tNord", "the same word"]
    out = [(None, None, "x"), ("en", "", "x"), ("und", " ,. \n", "x"), ("de", "one", "x"), ("en", "a b " * 3000, "x")]
    for i in range(300):
        body = [rng.choice(names) if rng.random() < 0.2 else f"w{int(rng.paretovariate(0.7)) % 500}" + rng.choice(["", "", "", ",", ".\n", ":"]) for _ in range(40)]
        out.append(([None, "und", "en", "de"][i % 4], " ".join(body), "x"))
    return out + out[-20:]


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations(spark, rows, top, monkeypatch):
    # Small limits, so that stripes of one word come from many texts and batches.
    monkeypatch.setattr(phrases, "TEXT_BYTES", 4000)
    monkeypatch.setattr(phrases, "MERGED_ENTRIES", 500)
    docs = spark.createDataFrame(rows, "lang string, text string, word string").repartition(3)
    got = sorted(tuple(r) for r in phrases.collocations(docs, top=top).collect())
    assert got == expected_phrases([r[:2] for r in rows], top) and len(got) > 15


def test_counts_beyond_64_bits(spark):
    stripes = spark.createDataFrame([(4 * 10**9, 5 * 10**9, 6 * 10**9)], "a bigint, l bigint, r bigint")
    assert stripes.select(phrases.cut_score("a", "l", "r")).first()[0] == 10**6 * 16 // 30


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
