"""Phrase mining on small made-up texts, against counting every phrase in plain Python."""

import re
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import collocations


def plain_collocations(rows, limit):
    f, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            f.update((lang, *words[i:i + k]) for i in range(len(words)) for k in range(1, min(4, len(words) - i) + 1))
    candidates = {p: a for p, a in f.items() if len(p) > 2 and a >= 30}
    covered = {(p[0], *p[i:j]) for p, a in candidates.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
               if j - i < len(p) - 1 and 100 * a >= 80 * f[(p[0], *p[i:j])]}
    found = {}
    for phrase, a in candidates.items():
        lang, *words = phrase
        if phrase not in covered:
            cuts = [(2_000_000 * a // (f[(lang, *words[:k])] + f[(lang, *words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), f[(lang, *words[:k])], f[(lang, *words[k:])]))
    return {(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
            for lang, some in found.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(some)[:limit], 1)}


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(2)
    words = ["ice", "Cream", "été", "日本", "of", "the", "a\x00b", "x\xa0y", "New", "York", "*", "\x1f", *(f"w{i}" for i in range(30))]
    chance = 1 / np.arange(1, len(words) + 1)
    made = []
    for i in range(500):
        text = "".join(w + random.choice([" ", "  ", "\t", ", ", ".", "\r", "\x0b"], p=[.7, .1, .1, .04, .02, .02, .02])
                       for w in random.choice(words, int(random.integers(1, 80)), p=chance / chance.sum()))
        made.append((["en", "de", None][i % 3], text))
    made += [("en", "one Two three four five " * 50)] * 2
    made += [("fr", None), ("fr", ""), (None, " .,! "), ("es", "only once"), ("en", "long " * 200_000)]
    return made


@pytest.mark.parametrize("bits", [1 << 29, 1 << 10])
def test_equals_plain_counts(spark, rows, monkeypatch, bits):
    monkeypatch.setattr(collocations, "MOST_BITS", bits)
    docs = spark.createDataFrame([(lang, text, 1, "x", -1) for lang, text in rows],
                                 "lang string, text string, n int, phrase string, rank int")
    for limit in (5, 2000):
        found = [tuple(r) for r in collocations.mine_collocations(docs, limit).collect()]
        assert len(found) == len(set(found)) and set(found) == plain_collocations(rows, limit)


def test_few_words_and_none(spark):
    schema = "lang string, text string"
    for text in (None, "", "one", "one two", "one two three"):
        assert collocations.mine_collocations(spark.createDataFrame([("en", text)], schema)).count() == 0
    assert collocations.mine_collocations(spark.createDataFrame([], schema)).count() == 0
