"""Corpus operators against brute force, exact round trips and held-out labels.

Texts, insults and dialogues in this file are made up for the tests.
"""

import collections
import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from furlong.llm import (chat, components, decontaminate, licences, lines, mixing, near_copies,
                         quality, toxicity, vectors)

WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "ze", "lor", "pim") for b in ("ra", "ne", "sok", "di", "val")]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(9)) for _ in range(n))


def table(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({c: F.lit("x") for c in ("component", "id", "lines", "bucket", "doc")})


def roots(n, links):
    of = list(range(n))
    for _ in range(n):
        for a, b in links:
            of[a] = of[b] = min(of[a], of[b])
    return of


def test_components_match_brute_force(spark):
    pick = random.Random(3)
    links = [(pick.randrange(60), pick.randrange(60)) for _ in range(45)] + [(i, i + 1) for i in range(70, 90)]
    got = {r.id: r.component for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    want = roots(91, links)
    assert got == {x: want[x] for a, b in links if a != b for x in (a, b)}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_copies(spark):
    base, other = prose(1, 200), prose(2, 90)
    changed = base.split()
    changed[50] = changed[120] = "new"
    texts = [base, other, " ".join(changed), base, "", None, "   ", other + " tail", prose(4, 200), "", "one", "one"]
    got = {r.doc_id: r.group_id for r in near_copies.near_copy_groups(table(spark, texts)).collect()}
    assert got == {0: 0, 1: 1, 2: 0, 3: 0, 4: 4, 5: 5, 6: 6, 7: 1, 8: 8, 9: 9, 10: 10, 11: 10}
    kept = near_copies.drop_near_copies(table(spark, texts))
    assert kept.columns == table(spark, texts).columns and kept.count() == 8
    assert near_copies.near_copy_groups(table(spark, texts).limit(0)).count() == 0


def test_scattered_changes_leave_near_copies(spark):
    """Made-up texts with 5 to 15% of the words changed, at least one."""
    pick, texts = random.Random(11), []
    for k in range(400):
        words = prose(1000 + k, pick.choice([7, 10, 20, 45, 60, 120, 300])).split()
        changed = list(words)
        for at in pick.sample(range(len(words)), max(1, int(len(words) * pick.uniform(0.05, 0.15)))):
            changed[at] = f"new{pick.randrange(10 ** 6)}"
        texts += [" ".join(words), " ".join(changed)]
    got = {r.doc_id: r.group_id for r in near_copies.near_copy_groups(table(spark, texts)).collect()}
    assert sum(got[2 * k + 1] == 2 * k for k in range(400)) >= 398
    assert all(group // 2 == doc // 2 for doc, group in got.items())


def test_banded_alignment_matches_full_alignment():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    pick = random.Random(5)
    for _ in range(150):
        a = [pick.choice("abcdef") for _ in range(pick.randint(1, 60))]
        b = [x for x in a if pick.random() > 0.08] + ["z"] * pick.randint(0, 4)
        want = 1 - distance(a, b) / max(len(a), len(b))
        got = near_copies.alignment_similarity(" ".join(a), " ".join(b))
        assert got == pytest.approx(want if want >= 0.8 - 1e-9 else 0)
        assert near_copies.are_near_copies(" ".join(a), " ".join(b)) == (want >= 0.8 - 1e-9)


def test_no_link_is_lost_among_nearly_similar_texts(spark):
    """Made-up texts around 0.8 to each other, in buckets of several blocks."""
    pick, base, texts = random.Random(13), prose(77, 70).split(), []
    for _ in range(330):
        words = list(base)
        for at in pick.sample(range(len(words)), pick.choice([4, 8, 11, 14, 17])):
            words[at] = f"new{pick.randrange(10 ** 6)}"
        texts.append(" ".join(words))
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
             if sum(x != y for x, y in zip(texts[a].split(), texts[b].split())) <= 14]
    want = roots(len(texts), links)
    assert len(set(want)) > 20
    got = {r.doc_id: r.group_id for r in near_copies.near_copy_groups(table(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_repeated_lines_match_brute_force(spark):
    pick, texts = random.Random(7), []
    pool = [prose(i, pick.randint(4, 30)) for i in range(30)]
    for _ in range(60):
        chosen = [pick.choice(pool) for _ in range(3)]
        chosen[0] = chosen[0].replace("ra", "ro", 1)
        texts.append("\n".join([*chosen, "short", ""]))
    texts += [None, "", "short"]
    found = [(d, k, line.strip()) for d, t in enumerate(texts) for k, line in enumerate((t or "").split("\n"))
             if len(line.strip()) >= lines.SHORTEST]
    sets = [{t[i:i + 8] for i in range(len(t) - 7)} for _, _, t in found]
    links = [(i, j) for i, j in itertools.combinations(range(len(found)), 2)
             if len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8]
    of = roots(len(found), links)
    want = {found[i][:2]: found[of[i]][:2] for i in range(len(found)) if of[i] != i}
    docs = table(spark, texts)
    got = {(r.doc_id, r.line): (r.first_doc, r.first_line) for r in lines.repeated_lines(docs).collect()}
    assert got == want
    left = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    for d, text in enumerate(texts):
        kept = text if not any(k[0] == d for k in want) else "\n".join(
            line for k, line in enumerate(text.split("\n")) if (d, k) not in want)
        assert left.get(d, "gone") == kept


def test_vectors_match_brute_force(spark):
    random_ = np.random.default_rng(2)
    centres = random_.standard_normal((12, 16))
    rows = [centres[i % 12] + random_.standard_normal(16) * 0.07 for i in range(300)]
    rows += [rows[0], rows[0] * 2, *random_.standard_normal((200, 16))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    data = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(rows)] + \
        [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in vectors.similar_vectors(
        spark.createDataFrame(data, "vec_id long, embedding array<float>")).collect()}
    unit = np.array([v for _, v in data[:len(rows)]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= vectors.SIMILAR
    np.fill_diagonal(close, False)
    of = roots(len(rows), list(zip(*np.nonzero(close))))
    assert len(got) == len(data)
    assert sum(got[i].n_links for i in range(len(rows))) >= 0.99 * close.sum()
    assert all(got[i].n_links <= close[i].sum() for i in range(len(rows)))
    assert [got[i].component_id for i in range(len(rows))] == of
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))


def test_benchmark_items_are_found(spark):
    parts = [(prose(100 + i, 30) + ".", prose(200 + i, 6) + ".") for i in range(40)]
    items = [" ".join(p) for p in parts]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(parts)] + [
        (98, "", ""), (99, "yes", None)], "item_id long, question string, answer string")
    find = decontaminate.benchmark_matcher(frame)
    texts = [prose(1, 500) + "\n" + items[7] + "\n" + prose(2, 300), prose(3, 900), None, "", "yes",
             parts[3][0], items[0] + " " + items[39]]
    got = {r.doc_id: [m.item_id for m in r.m] for r in table(spark, texts).select(
        "doc_id", find("text").alias("m")).collect()}
    assert got == {0: [7], 1: [], 2: [], 3: [], 4: [], 5: [], 6: [0, 39]}


@pytest.mark.parametrize("levels", [10, 13])
def test_deep_forests_keep_links_of_a_loose_group(levels):
    """A third of all vectors in one group with a mean cosine of about 0.95."""
    random_ = np.random.default_rng(4)
    rows = random_.standard_normal((18_000, 64))
    rows[:6000] = rows[0] / np.linalg.norm(rows[0]) + rows[:6000] * (0.05 / 0.95 / 64) ** 0.5
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    forest = vectors.plant_forest(rows, levels)
    some = rows[:600]
    together = np.zeros((600, 600), bool)
    for tree in range(len(forest.splits)):
        row, leaf = vectors.leaves(some, forest, tree)
        _, leaf = np.unique(leaf, return_inverse=True)
        held = np.zeros((600, leaf.max() + 1), np.float32)
        held[row, leaf] = 1
        together |= held @ held.T > 0
    linked = np.triu(some @ some.T >= vectors.SIMILAR, 1)
    assert linked.sum() > 10_000 and together[linked].mean() >= 0.97


def test_marks_do_not_hide_benchmark_items(spark):
    """Made-up items whose copies have marks glued to their words."""
    question, other = prose(31, 20), prose(32, 20)
    frame = spark.createDataFrame([(1, question + ". ", "Der."), (2, other + ". ", prose(33, 8) + ".")],
                                  "item_id long, question string, answer string")
    find = decontaminate.benchmark_matcher(frame)
    texts = [f"{prose(34, 90)} {question}. Der.### nd%%%", f"{question}. Derx", f"{other}. {prose(33, 8)}".replace(" ", "* "),
             other, "Der."]
    got = [[m.item_id for m in r.m] for r in table(spark, texts).orderBy("doc_id").select(find("text").alias("m")).collect()]
    assert got == [[1], [1], [2], [], []]


def test_mixing_reaches_weights(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "'t' as text", "if(id % 3 = 0, 'a', 'b') as source", "1 as copy")
    mixed = mixing.mix_sources(docs, {"a": 3, "b": 1})
    share = {r.source: r["count"] / 6000 for r in mixed.groupBy("source").count().collect()}
    assert share["a"] == pytest.approx(0.75, abs=0.04) and share["b"] == pytest.approx(0.25, abs=0.04)
    assert mixed.select("doc_id", "copy").distinct().count() == mixed.count()
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, mixing.mix_sources(
        docs.repartition(7), {"a": 3, "b": 1}).collect()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_perspectives(spark):
    turns = spark.createDataFrame(
        [(1, 2, "bob", "hi <|end|>"), (1, 1, "ann", "hello"), (1, 0, "system", "be kind"), (1, 2, "bob", "hi <|end|>"),
         (1, 3, None, None), (2, 300, "cy", "late"), (2, 1, "cy", "early"), (None, 1, "x", "lost")],
        "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.participant, r.segment): r for r in chat.rotate_perspectives(turns).collect()}
    assert set(got) == {(1, "ann", 0), (1, "bob", 0), (2, "cy", 0), (2, "cy", 1)}
    ann = got[1, "ann", 0]
    assert ann.dialogue == ("<|system|>\nbe kind<|end|>\n<|assistant|>\nhello<|end|>\n"
                            "<|user bob|>\nhi < |end| ><|end|>\n<|user unknown|>\n<|end|>\n")
    assert [ann.dialogue[a:b] for a, b in ann.trained] == ["hello<|end|>\n"]


def test_licence_notices(spark):
    texts = ["x\nReleased under the MIT license!\ny", "plain words only", None, "",
             "\n".join(licences.PARAGRAPHS[0][1].split(", ")), "Licensed under CC BY-NC 4.0"]
    got = [[m.licence for m in r.m] for r in table(spark, texts).orderBy("doc_id").select(
        licences.licence_notices(F.col("text")).alias("m")).collect()]
    assert got == [["MIT"], [], [], [], ["MIT"], ["CC-BY-NC-4.0"]]


def test_licence_notices_inside_other_text(spark):
    texts = ["Copyright (c) 2021 Jane Doe. Licensed under the MIT License.",
             "This tool is released under the GNU General Public License, version 3 and comes with a manual",
             "Files a and b: " + licences.PARAGRAPHS[1][1] + " " + prose(5, 200),
             "Here this work is licensed under CC BY-SA 4.0, that one is released under the ISC License, as said",
             "Nobody is licensed under the old rules of this town", "licensed under", "See below. Is licensed under the MIT License! Bye"]
    got = [sorted(m.licence for m in r.m) for r in table(spark, texts).orderBy("doc_id").select(
        licences.licence_notices(F.col("text")).alias("m")).collect()]
    assert got == [["MIT"], ["GPL-3.0"], ["ISC"], ["CC-BY-SA-4.0", "ISC"], [], [], ["MIT"]]


def test_file_headers_name_their_own_licence(spark):
    headers = licences.PARAGRAPHS[-5:]
    texts = [text for _, text in headers] + [f"/* {text} */ import os" for _, text in headers]
    got = [[m.licence for m in r.m] for r in table(spark, texts).orderBy("doc_id").select(
        licences.licence_notices(F.col("text")).alias("m")).collect()]
    assert got == [[key] for key in ["MPL-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "AGPL-3.0"]] * 2


@pytest.mark.parametrize("job, label, least", [(quality.document_quality, "quality", 0.95),
                                               (toxicity.document_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, job, label, least):
    base = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{base}/labels.parquet")
    right = job(spark, base).where("held_out").join(labels, "doc_id").where(F.col(label).isNotNull())
    assert right.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0] >= least


def test_classifiers_without_labels(spark):
    docs = table(spark, ["some text", None, ""])
    none = spark.createDataFrame([], "doc_id long, label int")
    for scorer in (quality.quality_scorer, toxicity.toxicity_scorer):
        assert docs.select(scorer(docs, none)("text").alias("s")).where("s between 0 and 1").count() == 3
