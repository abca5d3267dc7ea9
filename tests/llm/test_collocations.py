"""Phrases against counts of every run of words."""

import random
import re
from collections import Counter, defaultdict

import pytest

from clickpulse.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_phrases(rows, least, most=2000):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        covered = {p[i : i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * count[p[i : i + k]]}
        ranked = []
        for p, a in phrases.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(found)


@pytest.mark.parametrize("most", [2000, 7])
def test_phrases_equal_plain_counts(spark, most):
    rng = random.Random(3)
    words = ["New", "york", "of", "the", "a", "naïve", "Über", "x" * 100, " ", "rare1", "rare2"]
    ends = [" ", " ", " ", "  ", "\t", " \t ", ", ", ".", "\n", "\r\n", "\x0b"]
    texts = ["".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randrange(60))) for _ in range(300)]
    rows = [(rng.choice(["en", "fr", None]), text) for text in texts]
    rows += [("en", None), ("en", ""), ("en", " ."), ("", "of the of the of the of the"), ("en", "go on " * 20_000), *[("fr", "same text each time")] * 9]
    docs = spark.createDataFrame([(*row, "p", 1) for row in rows], "lang string, text string, phrase string, n int")
    assert sorted(map(tuple, collocations.collocations(docs, least=3, most=most).collect())) == plain_phrases(rows, 3, most)
    assert collocations.collocations(docs.limit(0)).collect() == []


def test_odd_documents_equal_plain_counts(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("lang", "text")
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == plain_phrases(map(tuple, docs.collect()), 30)
