"""Licence notices in texts, found by comparing them with templates."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.corpus import corpus_table

#: Licences by identifier, as short notices name them.
NAMES = {
    "MIT": "the MIT License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "ISC": "the ISC License",
    "CC0-1.0": "CC0 1.0",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
}
#: How short notices begin.
LEADS = ["Licensed under", "Released under", "This work is licensed under"]
#: Paragraphs of full licence texts and file headers.
PARAGRAPHS = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
     "and associated documentation files (the \"Software\"), to deal in the Software without restriction, "
     "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
     "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
     "subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
     "fee is hereby granted, provided that the above copyright notice and this permission notice appear in "
     "all copies."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
     "permitted provided that the following conditions are met:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
     "file except in compliance with the License. You may obtain a copy of the License at"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
     "the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    *((key, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
       f"{name} as published by the Free Software Foundation, either version {version} of the License, or (at your "
       "option) any later version.") for key, name, version in [
           ("GPL-2.0", "General Public License", 2), ("GPL-3.0", "General Public License", 3),
           ("LGPL-3.0", "Lesser General Public License", 3), ("AGPL-3.0", "Affero General Public License", 3)]),
]


def _template(licence: str, text: str) -> dict:
    words = re.findall(r"[^\W_]+", text.lower())
    pairs = sorted({f"{a} {b}" for a, b in zip(words, words[1:])})
    return {"licence": licence, "size": len(pairs), "pairs": pairs,
            "start": " ".join(words[:2]) + " ", "words": len(words)}


TEMPLATES = [_template(key, f"{lead} {name}.") for key, name in NAMES.items() for lead in LEADS] \
    + [_template(*paragraph) for paragraph in PARAGRAPHS]
#: Parts of more characters, twice those of the longest template, are other text.
LONGEST = 2 * max(len(text) for _, text in PARAGRAPHS)
#: Each place in plain words where a template may start, with as many words as
#: the longest has.
STARTS = (rf"(?<![^ ])(?=((?:{'|'.join(sorted({t['start'] for t in TEMPLATES}))})"
          rf"[^ ]+(?: [^ ]+){{0,{max(t['words'] for t in TEMPLATES) - 3}}}))")


def _telling_words(least: float) -> str:
    """Pattern of words of which every text that reaches ``least`` has one.

    Without them a template has too few word pairs left to share."""
    chosen: set[str] = set()
    for t in TEMPLATES:
        left = [p for p in t["pairs"] if not chosen & set(p.split())]
        while left and len(left) >= least * t["size"] / (2 - least) - 1e-9:
            chosen.add(max((w for p in left for w in p.split()), key=lambda w: (len(w), w)))
            left = [p for p in left if not chosen & set(p.split())]
    return rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(sorted(chosen))})(?![\p{{L}}\p{{N}}])"


def licence_notices(text: Column, least: float = 0.8) -> Column:
    """Licences that a text carries, as an array of ``licence`` and ``dice``.

    Lines, their sentences and paragraphs are reduced to lower-case words and
    compared with the templates by the Dice coefficient of their word pairs; those from ``least``
    on count, each with its best template (the later name on a tie). Sizes rule
    most comparisons out: parts over twice as long as any template are skipped,
    and a template is only compared where the numbers of pairs allow that
    coefficient. Notices inside other text are found by their first two words: as
    many words as the template has are compared from there on. Each licence is listed once, with its best coefficient, best first. Null, empty and
    unlicensed texts give an empty array.
    """
    templates = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in t.items()]) for t in TEMPLATES])
    text = F.coalesce(text, F.lit(""))
    paragraphs = F.filter(F.split(text, r"\n\s*\n"), lambda p: F.contains(p, F.lit("\n")))
    parts = F.array_distinct(F.filter(F.concat(F.split(text, r"\n"), F.split(text, r"\n|(?<=[.!?])\s+"), paragraphs),
                                      lambda p: F.length(p).between(1, LONGEST) & F.rlike(F.lower(p), F.lit(_telling_words(least)))))

    def plain(part: Column) -> Column:
        return F.trim(F.regexp_replace(F.lower(part), r"[^\p{L}\p{N}]+", " "))

    def pairs_of(w: Column) -> Column:
        return F.array_distinct(F.zip_with(
            F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w)), lambda a, b: F.concat_ws(" ", a, b)))

    def match(found: Column, t: Column) -> Column:
        return F.struct((F.size(F.array_intersect(found, t["pairs"])) * 2 / (t["size"] + F.size(found))).alias("dice"),
                        t["licence"].alias("licence"))

    pairs = F.transform(F.transform(parts, lambda p: F.split(plain(p), " ")), pairs_of)

    def best(found: Column) -> Column:
        allowed = F.filter(templates, lambda t: F.least(t["size"], F.size(found)) * 2
                           >= (t["size"] + F.size(found)) * least)
        return F.array_max(F.transform(allowed, lambda t: match(found, t)))

    def best_from(run: Column) -> Column:
        begun = F.filter(templates, lambda t: F.startswith(run, t["start"]))
        return F.array_max(F.transform(begun, lambda t: match(pairs_of(F.slice(F.split(run, " "), 1, t["words"])), t)))

    inside = F.transform(F.regexp_extract_all(plain(text), F.lit(STARTS), F.lit(1)), best_from)
    matches = F.filter(F.concat(F.transform(pairs, best), inside), lambda m: m["dice"] >= least)
    none = F.filter(matches, lambda m: F.lit(False))
    return F.aggregate(F.sort_array(matches, asc=False), none, lambda kept, m: F.when(
        F.exists(kept, lambda k: k["licence"] == m["licence"]), kept).otherwise(F.concat(kept, F.array(m))))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices of every document: ``doc_id`` and ``licences``."""
    return corpus_table(spark, base_dir, "documents").select(
        "doc_id", licence_notices(F.col("text")).alias("licences"))
