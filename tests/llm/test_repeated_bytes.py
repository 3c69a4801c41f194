"""Repeated bytes against a table of all strings. Texts are made up for the test."""

import random

import pytest

from furlong.llm import repeated_bytes as module


def plain(rows):
    """Removed runs and kept bytes of each row, from every 50-byte string."""
    lowest, out = {}, []
    order = lambda i: float("inf") if i is None else i
    texts = [(order(i), (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for p in range(len(t) - 49):
            lowest[t[p:p + 50]] = min(i, lowest.get(t[p:p + 50], i))
    for (i, t), (given, _) in zip(texts, rows):
        gone = [False] * len(t)
        for p in range(len(t) - 49):
            if lowest[t[p:p + 50]] < i:
                gone[p:p + 50] = [True] * 50
        runs = [p for p in range(len(t) + 1) if (p < len(t) and gone[p]) != (p > 0 and gone[p - 1])]
        out.append((given, len(t), tuple(zip(runs[::2], runs[1::2])), bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("small", [False, True])
def test_matches_all_strings(spark, monkeypatch, small):
    pick = random.Random(11)
    if small:
        monkeypatch.setattr(module, "CHUNK_BYTES", 700)
        monkeypatch.setattr(module, "BLOCK", 40)
        monkeypatch.setattr(module, "MEMORY", 4000)
    make = lambda n, letters="abcdé \n": "".join(pick.choice(letters) for _ in range(n))
    shared = [make(n) for n in (49, 50, 51, 80, 200, 400)]
    texts = [make(pick.randrange(120)) + pick.choice(shared)[pick.randrange(3):] + make(pick.randrange(90)) for _ in range(60)]
    texts += [shared[4]] * 5 + ["-" * 70, "-" * 49, "-" * 300, "ab" * 90, "ab" * 30, "\x00" * 60, "\x00" * 55 + "a", "", None]
    texts += [texts[3][20:] + texts[9][5:90], make(700, "ab"), make(700, "ab")]
    rows = list(enumerate(texts)) + [(None, texts[2]), (None, shared[3]), (7, texts[7]), (7, make(60)), (-4, texts[11])]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, run int, part string")
    got = module.repeated_bytes(docs.repartition(3)).collect()
    got = sorted(((r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in got), key=repr)
    assert got == plain(rows)
    assert module.repeated_bytes(docs.limit(0)).count() == 0
