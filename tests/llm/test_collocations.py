"""Collocations against a plain count. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from martlake.llm import collocations

SCHEMA = "text string, lang string, phrase string, times int"
SMALL = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def plain(rows, least, best, share):
    counts = defaultdict(Counter)
    for text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(SMALL)):
            words = re.findall(r"[^ \t]+", piece)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        longer = Counter()
        for phrase, a in f.items():
            if len(phrase) == 3 and a >= least:
                for inner in (phrase[:2], phrase[1:]):
                    longer[inner] = max(longer[inner], a)
        rows = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and not (phrase in longer and 100 * longer[phrase] >= share * a):
                score, k = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
                rows.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        n = sum(times for phrase, times in f.items() if len(phrase) == 1)
        found += [(lang, i + 1, phrase.decode(), -a, left, right, n, -score)
                  for i, (score, a, phrase, left, right) in enumerate(sorted(rows)[:best])]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = ["The", "cat", "SAT", "on", "é", "Éa", "mat", "a", "b", "c", "x" * 300]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(rng.randint(1, 40))) for _ in range(300)]
    odd = [None, "", " ", ".,;", "a a a a a a", "red tape red tape red tape red tape"]
    return [(text, rng.choice(["en", "de", None, "und"]), "mine", 1) for text in texts + odd * 3]


@pytest.mark.parametrize(("least", "best", "share"), [(3, 2000, 50), (3, 7, 90), (2, 25, 30), (1, 1, 100)])
def test_best_phrases(spark, rows, least, best, share):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = collocations.best_phrases(docs, least, best, share)
    assert sorted(map(tuple, got.collect())) == plain(rows, least, best, share)


def test_no_rows(spark):
    assert collocations.best_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
