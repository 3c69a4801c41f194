"""Token links against a plain count over whole texts. Texts are made up for the test."""

import collections
import hashlib
import os

import pytest

from furlong.llm import runs, token_links

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")

TEXTS = [
    "The cat sat.\nThe cat  ran  away. ", "The cat sat.", "The cat sat.", None, "", " ", "  x", "\n\ny\r\n z\t", "a\r", "a▁b",
    "é café über 你好世界 <|endoftext|> </s> <s> <unk> <0x41>", "  x    y \x1c!\x1c z",
    "don't you'll 12345 3.14 foo_bar(); {\r\n}\r\n", "x" * 3000 + " the" * 50, "\U0001f600\U0001f600 　　 ab　", "\x00 a",
]


def plain(texts):
    """Encodes whole texts, then counts every linked pair."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    left = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    left.encode_special_tokens = True
    right = SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    found, count = [], collections.Counter()
    for text in texts:
        whole, groups = (" " + (text or "")).encode(), []
        a = left.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = right.encode(text) if text else []
        # A lone token's text can be half a character, so byte lengths come from the vocabularies.
        shown = [left.id_to_token(i) for i in a]
        pieces = [right.id_to_piece(i) for i in b]
        sizes = [1 if right.is_byte(i) else len(p.replace("▁", " ").encode()) for i, p in zip(b, pieces)]
        joined = b"".join(bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces))
        if text and joined == whole:
            ends_a = [sum(map(len, shown[:k + 1])) for k in range(len(a))]
            ends_b = [sum(sizes[:k + 1]) for k in range(len(b))]
            cuts = sorted(set(ends_a) & set(ends_b))
            groups = [([i for i, e in zip(a, ends_a) if lo < e <= hi], [i for i, e in zip(b, ends_b) if lo < e <= hi])
                      for lo, hi in zip([0, *cuts], cuts)]
        found.append(groups)
        count.update({(i, j) for g, h in groups for i in g for j in h})
    best = collections.defaultdict(int)
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    rows = []
    for groups in found:
        links = [(i, j) for g, h in groups for i in g for j in h]
        text = ";".join(f"{','.join(map(str, g))}|{','.join(map(str, h))}" for g, h in groups)
        rows.append((sum(len(g) for g, _ in groups), sum(len(h) for _, h in groups), len(groups), len(links),
                     sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links),
                     hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return rows


def test_links_match_a_plain_count(spark, monkeypatch):
    rows = [(i, t, "x", 7) for i, t in enumerate(TEXTS)] + [(None, "The cat sat.", "y", None), (3, "The cat", None, 1)]
    monkeypatch.setattr(token_links, "CHUNK_BYTES", 60)
    monkeypatch.setattr(runs, "FRAME", 3)
    monkeypatch.setattr(runs, "BATCH", 5)
    docs = spark.createDataFrame(rows, "doc_id long, text string, run string, part int").repartition(3)
    with open(f"{FOLDER}/byte_bpe_50k.json") as a, open(f"{FOLDER}/piece_bpe_32k.model", "rb") as b:
        left, right = a.read(), b.read()
    key = lambda r: tuple((v is None, v or 0) for v in r[:-1]) + (r[-1],)
    got = token_links.token_links(docs, left, right)
    want = [(r[0], *figures) for r, figures in zip(rows, plain([r[1] for r in rows]))]
    assert sorted(map(tuple, got.collect()), key=key) == sorted(want, key=key)
    assert token_links.token_links(docs.limit(0), left, right).count() == 0
