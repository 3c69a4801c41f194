"""Phrases against a count of every word sequence. Texts are made up for the test."""

import collections
import random
import re

from furlong.llm import phrases


def plain(rows, least, top):
    count, total = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = lang if lang is not None else "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, 6):
                    if i + k <= len(words):
                        count[lang][tuple(words[i:i + k])] += 1
    out = []
    for lang, of in count.items():
        kept, n = {p: a for p, a in of.items() if a >= least and len(p) > 1}, total[lang]
        ranked = []
        for p, a in kept.items():
            inside = any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in kept.items())
            if not inside:
                score, _, left, right = min((1000 * a * n // (of[p[:k]] * of[p[k:]]), k, of[p[:k]], of[p[k:]])
                                            for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def test_phrases_match_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 400)
    monkeypatch.setattr(phrases, "CELL_BITS", (10, 10))
    pick = random.Random(5)
    words = ["the", "The", "cat", "sat", "on", "é", "É", "mat x", "in", "de", "a|b"]
    rows = [(pick.choice(["en", "en", "en", "fr", None, ""]),
             "".join(pick.choice(words) + pick.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(pick.randrange(60))))
            for _ in range(150)]
    rows += [("en", "new york city hall of fame again")] * 9 + [("en", None), (None, ""), ("de", "..,!  \t"), ("de", "x")]
    docs = spark.createDataFrame([(*r, 1, "z") for r in rows], "lang string, text string, places long, words string")
    for least, top in ((6, 25), (9, 2000), (300, 5)):
        assert sorted(map(tuple, phrases.phrases(docs.repartition(3), least, top).collect())) == plain(rows, least, top)
    assert phrases.phrases(docs.limit(0)).count() == 0
