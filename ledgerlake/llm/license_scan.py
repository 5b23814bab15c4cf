"""License notices in a corpus: an exact set-similarity join with license templates.

A text block matches a template if it holds at least ``threshold`` of the
template's distinct words and, in a row, those that name the license: most
notices share all their other words.  The join orders words by how many documents hold
them, the rarest first.  A block that matches must hold one of the first few
words of the template in that order (prefix filter), have enough words (length
filter), and have enough words left after the first common one (positional
filter).  Only blocks that pass are compared in full, so no match is lost.

Blocks are the lines of a text, and the text as a whole, since notices are often
wrapped over several lines.  What is long is cut into overlapping windows, each as
long as two of the longest template, so that a notice inside running text is
compared with its surroundings and not with a whole chapter.

Beside the templates, fixed phrases such as "mit license" are located exactly.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import with_results
from ledgerlake.llm.words import spaced, words_of

#: Phrases that name a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Usual notices of licenses and rights: label, notice, and the words in it that tell
#: the license from others and have to stand in a row.
TEMPLATES = [
    ("agpl", "Licensed under the GNU Affero General Public License, version 3", "GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved", "All rights reserved"),
    ("apache", "Licensed under the Apache License, Version 2.0", "Apache License"),
    ("boost", "Distributed under the Boost Software License, Version 1.0", "Boost Software License"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistribution and use in source and binary forms",
    ),
    ("bsd", "Released under the BSD License", "BSD License"),
    ("cc-by", "Licensed under the Creative Commons Attribution License", "Commons Attribution License"),
    ("cc-by", "Licensed under a Creative Commons Attribution 4.0 International License", "Commons Attribution 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "CC BY-NC 4.0"),
    ("cc-by-nc", "Licensed under the Creative Commons Attribution-NonCommercial License", "Attribution-NonCommercial License"),
    ("cc-by-nd", "Licensed under the Creative Commons Attribution-NoDerivatives License", "Attribution-NoDerivatives License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "CC BY-SA 4.0"),
    ("cc-by-sa", "Licensed under the Creative Commons Attribution-ShareAlike License", "Attribution-ShareAlike License"),
    ("cc0", "Released under the CC0 1.0 Universal Public Domain Dedication", "CC0 1.0 Universal"),
    ("epl", "Made available under the terms of the Eclipse Public License 2.0", "Eclipse Public License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", "GNU General Public License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "for any purpose with or without fee is hereby granted",
    ),
    ("lgpl", "Licensed under the GNU Lesser General Public License, version 3", "GNU Lesser General Public License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "Permission is hereby granted, free of charge",
    ),
    ("mit", "Released under the MIT License", "MIT License"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain", "free and unencumbered software"),
]

#: Places of phrases, matched templates with their highest containment.
FOUND = (
    "n_words long, phrases array<struct<word:long,label:string>>, "
    "templates array<struct<label:string,containment:double>>"
)


def _document_counts(documents: DataFrame, text: str, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """How many documents hold each word of the templates; the table is as small as they are."""

    def count(texts):
        seen = Counter()
        for t in texts:
            seen.update(vocabulary.intersection(words_of(t)))
        pairs = [{"word": w, "n": n} for w, n in seen.items()]
        return ([pairs if i == 0 else [] for i in range(len(texts))],)

    counted = with_results(documents, [F.col(text).cast("binary")], count, "pairs array<struct<word:binary,n:long>>", [])
    rows = counted.select(F.inline("pairs")).groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {bytes(r["word"]): r["n"] for r in rows}


class TemplateIndex:
    """Templates as word lists in global order, with an index of their prefixes."""

    def __init__(self, templates: list[tuple[str, str, str]], counts: dict[bytes, int], threshold: float):
        def order(words):
            return sorted(set(words), key=lambda w: (counts.get(w, 0), w))

        self.order = order
        self.templates = [
            (label, t, spaced(words_of(name.encode()))) for label, x, name in templates if (t := order(words_of(x.encode())))
        ]
        self.needed = [ceil(threshold * len(t) - 1e-9) for _, t, _ in self.templates]
        self.words = frozenset(w for _, t, _ in self.templates for w in t)
        self.prefixes = defaultdict(list)
        for k, (_, t, _) in enumerate(self.templates):
            for i, w in enumerate(t[: len(t) - self.needed[k] + 1]):
                self.prefixes[w].append((k, i))
        self.rare = frozenset(self.prefixes)
        # repeated words count: the whole template has to fit into half a window
        self.window = 2 * max((len(words_of(x.encode())) for _, x, _ in templates), default=1) or 2

    def matches(self, block: list[bytes]) -> dict[int, float]:
        """Containment of each template that ``block`` matches."""
        held = self.order(self.words.intersection(block))
        tried, found, line = set(), {}, spaced(block)
        for j, w in enumerate(held):
            for k, i in self.prefixes.get(w, ()):
                if k in tried:
                    continue
                tried.add(k)
                _, template, name = self.templates[k]
                if len(block) >= self.needed[k] and min(len(template) - i, len(held) - j) >= self.needed[k]:
                    common = len(set(template).intersection(held))
                    if common >= self.needed[k] and name in line:
                        found[k] = common / len(template)
        return found

    def blocks(self, text: bytes):
        """Lines and the whole text as lists of words, long ones as overlapping windows."""
        lines = text.splitlines()
        for part in [*lines, text] if len(lines) > 1 else lines:
            words = words_of(part)
            for start in range(0, max(1, len(words) - self.window // 2), self.window // 2):
                yield words[start : start + self.window]


def scan_licenses(
    documents: DataFrame,
    text: str = "text",
    templates: list[tuple[str, str, str]] = TEMPLATES,
    phrases: dict[str, str] = PHRASES,
    threshold: float = 0.8,
    keep: list[str] | None = None,
) -> DataFrame:
    """License phrases and templates in every document.

    Returns ``row`` (the document's columns, or those in ``keep``), ``n_words``,
    ``phrases`` (first word from 0 and label of each place) and ``templates``
    (label and highest containment of each template matched).  A missing or
    empty text has no words and matches nothing.
    """
    vocabulary = frozenset(w for _, x, _ in templates for w in words_of(x.encode()))
    index = TemplateIndex(templates, _document_counts(documents, text, vocabulary), threshold)
    # the space before a phrase is matched, the one after it only looked at: phrases may follow each other
    pattern = re.compile(b" (" + b"|".join(re.escape(p.encode()) for p in phrases) + b")(?= )")

    def scan(texts):
        counts, places, matched = [], [], []
        for t in texts:
            words = words_of(t)
            line = spaced(words)
            counts.append(len(words))
            found, at, word = [], 0, 0
            for m in pattern.finditer(line):
                word += line.count(b" ", at, m.start())
                at = m.start()
                found.append({"word": word, "label": phrases[m[1].decode()]})
            places.append(found)
            best: dict[str, float] = {}
            if not index.rare.isdisjoint(words):
                for block in index.blocks(t):
                    if not index.rare.isdisjoint(block):
                        for k, share in index.matches(block).items():
                            label = index.templates[k][0]
                            best[label] = max(share, best.get(label, 0.0))
            matched.append([{"label": k, "containment": v} for k, v in sorted(best.items())])
        return counts, places, matched

    return with_results(documents, [F.col(text).cast("binary")], scan, FOUND, keep)
