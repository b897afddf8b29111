"""Licences declared in texts, recognised from known sentences, names and ordered rules.

Known licence sentences turn a text into a short sequence of identifiers, and a
licence is found where its rule's identifiers follow one another. Longer rules
win, so a full licence text is one finding and not several.

Statements such as "This project is licensed under the MIT License" are too
varied to list. They are taken apart into a verb and known licence names, and
SPDX tags are read as expressions. Both give identifiers that need no rule.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.common import table

# Licence sentences by identifier; an ellipsis stands for a few words of any kind.
SENTENCES = {
    "apache-licensed": "Licensed under the Apache License, Version 2.0",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-compliance": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "mit-released": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                 'software and associated documentation files (the "Software"), to deal in the Software '
                 "without restriction, including without limitation the rights to use, copy, modify, merge, "
                 "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
                 "to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the Software",
    "gpl3-licensed": "This work is licensed under the GNU General Public License, version 3",
    "gpl-redistribute-3": "you can redistribute it and/or modify it under the terms of the GNU General Public "
                          "License as published by the Free Software Foundation, either version 3 of the "
                          "License, or (at your option) any later version",
    "gpl-redistribute-2": "you can redistribute it and/or modify it under the terms of the GNU General Public "
                          "License as published by the Free Software Foundation; either version 2 of the "
                          "License, or (at your option) any later version",
    "gpl-no-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY "
                       "WARRANTY",
    "bsd-permitted": "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of "
                  "conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of "
                  "conditions and the following disclaimer in the documentation and/or other materials "
                  "provided with the distribution",
    "cc-by-4": "Licensed under CC BY 4.0",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0",
    "gpl2-only": "you can redistribute it and/or modify it under the terms of the GNU General Public License "
                 "version 2 as published by the Free Software Foundation",
    "gpl3-text": "GNU General Public License Version 3, 29 June 2007",
    "gpl2-text": "GNU General Public License Version 2, June 1991",
    "lgpl-redistribute-3": "you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                           "Public License as published by the Free Software Foundation, either version 3 of the "
                           "License, or (at your option) any later version",
    "lgpl-redistribute-2.1": "you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                             "Public License as published by the Free Software Foundation; either version 2.1 of "
                             "the License, or (at your option) any later version",
    "lgpl3-text": "GNU Lesser General Public License Version 3, 29 June 2007",
    "lgpl2.1-text": "GNU Lesser General Public License Version 2.1, February 1999",
    "agpl-redistribute-3": "you can redistribute it and/or modify it under the terms of the GNU Affero General "
                           "Public License as published by the Free Software Foundation, either version 3 of the "
                           "License, or (at your option) any later version",
    "agpl3-text": "GNU Affero General Public License Version 3, 19 November 2007",
    "apache-text": "Apache License Version 2.0, January 2004",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the "
                       "following acknowledgement",
    "bsd-names": "Neither the name of … nor the names of its contributors may be used to endorse or promote "
                 "products derived from this software without specific prior written permission",
    "bsd-name": "The name of … may not be used to endorse or promote products derived from this software without "
                "specific prior written permission",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                 "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                 "in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without "
                     "fee is hereby granted, provided that the above copyright notice and this permission notice "
                     "appear in all copies",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                  "fee is hereby granted",
    "mpl2-subject": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "mpl2-text": "Mozilla Public License Version 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc0-waived": "To the extent possible under law, … waived all copyright and related or neighboring rights to",
    "cc0-text": "CC0 1.0 Universal",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial "
                  "applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of "
                   "the software and accompanying documentation covered by this license",
}

# Rules: SPDX identifier, then the sentences that declare it, in order.
RULES = [
    ("Apache-2.0", ("apache-header", "apache-compliance", "apache-copy")),
    ("Apache-2.0", ("apache-header",)),
    ("Apache-2.0", ("apache-licensed",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-released",)),
    ("MIT", ("mit-licensed",)),
    ("GPL-3.0-or-later", ("gpl-redistribute-3", "gpl-no-warranty")),
    ("GPL-3.0-or-later", ("gpl-redistribute-3",)),
    ("GPL-3.0-only", ("gpl3-licensed",)),
    ("GPL-2.0-or-later", ("gpl-redistribute-2", "gpl-no-warranty")),
    ("GPL-2.0-or-later", ("gpl-redistribute-2",)),
    ("BSD-2-Clause", ("bsd-permitted", "bsd-source", "bsd-binary")),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("BSD-3-Clause", ("bsd-permitted", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-3-Clause", ("bsd-permitted", "bsd-source", "bsd-binary", "bsd-name")),
    ("BSD-4-Clause", ("bsd-permitted", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    ("BSD-4-Clause", ("bsd-permitted", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-name")),
    ("Apache-2.0", ("apache-text",)),
    ("GPL-2.0-only", ("gpl2-only", "gpl-no-warranty")),
    ("GPL-2.0-only", ("gpl2-only",)),
    ("GPL-2.0-only", ("gpl2-text",)),
    ("GPL-3.0-only", ("gpl3-text",)),
    ("LGPL-3.0-or-later", ("lgpl-redistribute-3",)),
    ("LGPL-2.1-or-later", ("lgpl-redistribute-2.1",)),
    ("LGPL-3.0-only", ("lgpl3-text",)),
    ("LGPL-2.1-only", ("lgpl2.1-text",)),
    ("AGPL-3.0-or-later", ("agpl-redistribute-3", "gpl-no-warranty")),
    ("AGPL-3.0-or-later", ("agpl-redistribute-3",)),
    ("AGPL-3.0-only", ("agpl3-text",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("0BSD", ("0bsd-grant",)),
    ("MPL-2.0", ("mpl2-subject",)),
    ("MPL-2.0", ("mpl2-text",)),
    ("Unlicense", ("unlicense",)),
    ("CC0-1.0", ("cc0-text",)),
    ("CC0-1.0", ("cc0-waived",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("boost-grant",)),
]

# Licences with versions: SPDX identifier, what a name without version means, names, versions.
FAMILIES = [
    ("Apache-{}", "LicenseRef-Apache", ("Apache", "Apache License", "Apache Software License"), ("2.0", "1.1", "1.0")),
    ("GPL-{}-only", "GPL-1.0-or-later", ("GPL", "GNU GPL", "GNU General Public License", "General Public License"),
     ("3.0", "2.0", "1.0")),
    ("LGPL-{}-only", "LGPL-2.0-or-later", ("LGPL", "GNU LGPL", "GNU Lesser General Public License",
                                           "GNU Library General Public License", "Lesser General Public License"),
     ("3.0", "2.1", "2.0")),
    ("AGPL-{}-only", "AGPL-3.0-or-later", ("AGPL", "GNU AGPL", "GNU Affero General Public License",
                                           "Affero General Public License"), ("3.0",)),
    ("MPL-{}", "LicenseRef-MPL", ("MPL", "Mozilla Public License"), ("2.0", "1.1", "1.0")),
    ("EPL-{}", "LicenseRef-EPL", ("EPL", "Eclipse Public License"), ("2.0", "1.0")),
    ("CDDL-{}", "LicenseRef-CDDL", ("CDDL", "Common Development and Distribution License"), ("1.1", "1.0")),
    ("EUPL-{}", "LicenseRef-EUPL", ("EUPL", "European Union Public Licence"), ("1.2", "1.1", "1.0")),
    ("Artistic-{}", "LicenseRef-Artistic", ("Artistic", "Artistic License"), ("2.0", "1.0")),
    ("BSL-{}", "BSL-1.0", ("Boost", "Boost Software License"), ("1.0",)),
    *((f"CC-{short}-{{}}", f"LicenseRef-CC-{short}",
       (f"CC {short}", f"Creative Commons {short}", f"Creative Commons {long}"), ("4.0", "3.0", "2.5", "2.0", "1.0"))
      for short, long in (
          ("BY", "Attribution"), ("BY-SA", "Attribution ShareAlike"), ("BY-SA", "Attribution Share Alike"),
          ("BY-NC", "Attribution NonCommercial"), ("BY-ND", "Attribution NoDerivatives"),
          ("BY-NC-SA", "Attribution NonCommercial ShareAlike"),
          ("BY-NC-ND", "Attribution NonCommercial NoDerivatives"))),
]


def _family_names():
    for spdx, plain, names, versions in FAMILIES:
        for name in names:
            yield name, plain
            for version in versions:
                for v in {version, version.removesuffix(".0")}:
                    for form in (f"{name} {v}", f"{name} v{v}", f"{name} v {v}", f"{name} version {v}", f"{name}v{v}",
                                 f"{name}{v}", f"{name} {v} International", f"{name} {v} only", f"version {v} of the {name}"):
                        yield form, spdx.format(version)


# SPDX identifier by licence name. The word "license" may follow any of them.
NAMES = dict(_family_names()) | {
    "MIT": "MIT", "Expat": "MIT", "ISC": "ISC", "Unlicense": "Unlicense", "Zlib": "Zlib", "WTFPL": "WTFPL",
    "BSD": "LicenseRef-BSD", "0BSD": "0BSD", "BSD Zero Clause": "0BSD",
    "BSD 2 Clause": "BSD-2-Clause", "2 Clause BSD": "BSD-2-Clause", "Simplified BSD": "BSD-2-Clause",
    "BSD 3 Clause": "BSD-3-Clause", "3 Clause BSD": "BSD-3-Clause", "New BSD": "BSD-3-Clause",
    "Modified BSD": "BSD-3-Clause", "Revised BSD": "BSD-3-Clause", "BSD 4 Clause": "BSD-4-Clause",
    "CC0": "CC0-1.0", "CC0 1.0": "CC0-1.0", "CC0 1.0 Universal": "CC0-1.0", "Creative Commons Zero": "CC0-1.0",
    "Python Software Foundation": "PSF-2.0", "PSF": "PSF-2.0",
}

DECLARES = "declares "  # and an SPDX identifier: what a statement or tag is turned into
GAP_WORDS, SUBJECT_WORDS = 20, 25

# A word, and what stands between it and the next one.
TOKEN = re.compile(r"([a-z0-9]+)([^a-z0-9]*)")
# Between words: where a sentence, a line or a part set off by marks ends and the next one starts.
BREAK = re.compile(r"""[.!?:,](?=\s)|[\n;()\[\]<>|"*/–—]|\s-""")
_ID = r"(?>[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?)"
_TERM = rf"\(*{_ID}(?:\ +WITH\ +{_ID})?\)*"
TAG = re.compile(rf"""SPDX-License-Identifier:[ \t]*({_TERM}(?:[ ]+(?:AND|OR)[ ]+{_TERM})*)(?=[ \t]*(?:[^\sA-Za-z0-9]|\s*\n|\s*$))""")
# Every sentence, statement and tag known here holds one of these.
CUE = re.compile(r"licen|permission|redistribut|warranty|copyright|advertising|public domain|CC0|under\s", re.IGNORECASE)

VERBS = {"licensed", "released", "distributed", "available", "published", "provided", "covered", "offered", "issued"}
ADVERBS = {"hereby", "also", "dual", "dually", "made", "jointly", "now", "freely", "itself"}
NEGATIONS = {"not", "never", "no", "nothing", "none", "neither", "nor", "if", "unless", "cannot", "t", "longer"}
BEFORE_NAMES = {"the", "terms", "and", "conditions", "of", "a", "an", "either", "both", "or", "permissive", "under"}
AFTER_NAMES = {"and", "or", "see", "at", "by", "as", "with", "unless", "which"}
LATER = [tuple(x.split()) for x in ("or later", "or newer", "or any later version", "or later version",
                                    "or at your option any later version")]


def tokens(text: str) -> tuple[list[str], list[str]]:
    """Lower-case words in one spelling, and the text after each."""
    found = TOKEN.findall(text.lower().replace("licence", "license").replace("https:", "http:"))
    return [w for w, _ in found], [g for _, g in found]


class KnownSentences:
    """Sentences and licence names by first word, the longest first."""

    def __init__(self, sentences: Mapping[str, str], names: Mapping[str, str]):
        self.sentences, self.names = {}, {}
        for name, text in sentences.items():
            parts = [tokens(part)[0] for part in text.split("…")]
            self.sentences.setdefault(parts[0][0], []).append((parts, name))
        for text, spdx in names.items():
            words = tokens(text)[0]
            for more in ([], ["license"], ["licenses"], ["public", "license"]):
                self.names.setdefault(words[0], []).append((words + more, spdx))
        for found in self.sentences.values():
            found.sort(key=lambda row: -sum(map(len, row[0])))
        for found in self.names.values():
            found.sort(key=lambda row: -len(row[0]))
        self.spelling = {spdx.lower(): spdx for spdx in names.values()}
        self.cue = CUE if all(map(CUE.search, sentences.values())) else re.compile("")

    def find(self, text: str | None) -> list[str]:
        """Identifiers of the known sentences, statements and tags of a text, in order."""
        if not text or not self.cue.search(text):
            return []
        out = []
        for i, part in enumerate(TAG.split(text)):
            if i % 2:
                terms = re.split(r" +(?:AND|OR) +", re.sub(r"[()]", "", part))
                out += [DECLARES + self.spelling.get(t.lower(), t) for t in terms]
            else:
                out += self._sentences(*tokens(part))
        return out

    def _sentences(self, words: list[str], gaps: list[str]) -> list[str]:
        out, done = [], 0
        for i, word in enumerate(words):
            if i < done:
                continue
            end, found = 0, []
            if word in self.sentences and (not i or BREAK.search(gaps[i - 1])):
                end, found = self._sentence(words, gaps, i)
            if word in VERBS or word == "license":
                further, named = self._statement(words, gaps, i)
                if further > end:
                    end, found = further, named
            out += found
            done = max(done, end)
        return out

    def _sentence(self, words, gaps, start) -> tuple[int, list[str]]:
        if start and words[start - 1] in NEGATIONS:
            return 0, []
        for (first, *others), name in self.sentences[words[start]]:
            at = start + len(first)
            if words[start:at] != first:
                continue
            for part in others:
                at = next((k + len(part) for k in range(at, at + GAP_WORDS + 1) if words[k:k + len(part)] == part), None)
                if at is None:
                    break
            if at and (at == len(words) or BREAK.search(gaps[at - 1]) or others):
                return at, [name]
        return 0, []

    def _statement(self, words, gaps, verb) -> tuple[int, list[str]]:
        """End and licences of a statement with its verb, or the heading "License:", at ``verb``."""
        at = verb + 1
        if words[verb] == "license":
            if ":" not in gaps[verb] or verb and not BREAK.search(gaps[verb - 1]):
                return 0, []
        elif words[at:at + 1] != ["under"] or not _affirmed(words, gaps, verb):
            return 0, []
        end, found = 0, []
        while True:
            while at < len(words) and words[at] in BEFORE_NAMES:
                at += 1
            hit = next(((len(name), spdx) for name, spdx in self.names.get(words[at], ())
                        if words[at:at + len(name)] == name), None) if at < len(words) else None
            if not hit:
                break
            at += hit[0]
            later = next((len(x) for x in LATER if tuple(words[at:at + len(x)]) == x), 0)
            if later or gaps[at - 1].startswith("+"):
                hit = 0, re.sub("-only$", "-or-later", hit[1])
            at = end = at + later
            found.append(DECLARES + hit[1])
        if end and (end == len(words) or BREAK.search(gaps[end - 1]) or words[end] in AFTER_NAMES):
            return end, found
        return 0, []


def _affirmed(words: list[str], gaps: list[str], verb: int) -> bool:
    """Whether the verb opens a sentence or line, or follows a subject with "is" or "are", without a negation."""
    at = verb
    while at and words[at - 1] in ADVERBS:
        at -= 1
    if not at or BREAK.search(gaps[at - 1]):
        return NEGATIONS.isdisjoint(words[max(at - 3, 0):at]) or bool(re.search(r"[.!?]\s|\n\s*\n", gaps[at - 1]))
    if words[at - 1] not in ("is", "are"):
        return False
    for k in range(at - 1, max(at - 1 - SUBJECT_WORDS, -1), -1):
        if words[k] in NEGATIONS:
            return False
        if not k or re.search(r"[.!?:;]\s|\n", gaps[k - 1]):
            return True
    return False


KNOWN = KnownSentences(SENTENCES, NAMES)


def known_sentences(text: str | None) -> list[str]:
    """Identifiers of the licence sentences, statements and tags of a text, in order."""
    return KNOWN.find(text)


def match_rules(names: list[str], rules: Sequence[tuple[str, tuple[str, ...]]] = RULES) -> list[str]:
    """Licences whose rules match, without overlaps, in order; of several rules the longest."""
    out, at = [], 0
    rules = sorted(rules, key=lambda rule: -len(rule[1]))
    while at < len(names):
        hit = next((r for r in rules if tuple(names[at:at + len(r[1])]) == tuple(r[1])), None)
        if hit:
            out.append(hit[0])
        elif names[at].startswith(DECLARES):
            out.append(names[at].removeprefix(DECLARES))
        at += len(hit[1]) if hit else 1
    return out


def find_licences(docs: DataFrame, text_col: str = "text", sentences: Mapping[str, str] = SENTENCES,
                  rules: Sequence[tuple[str, tuple[str, ...]]] = RULES,
                  names: Mapping[str, str] = NAMES) -> DataFrame:
    """``docs`` with ``sentences`` and ``licences``, arrays in order of the text.

    ``sentences``, ``rules`` and ``names`` have the form of the tables in this
    module; pass them extended to recognise more. A licence named without its
    version is a ``LicenseRef-``, unless the licence itself says what that means.
    Null and empty texts, and texts without a licence, get empty arrays.
    Columns of these names are replaced; all others pass through.
    """
    empty = F.array().cast("array<string>")
    out = docs.drop("sentences", "licences").withColumns({"sentences": empty, "licences": empty})
    sentences, rules, names = dict(sentences), list(rules), dict(names)

    def run(batches):
        known = KnownSentences(sentences, names)
        for batch in batches:
            found = [known.find(t.as_py()) for t in batch.column(text_col)]
            arrays = [pa.array(x, pa.list_(pa.string())) for x in (found, [match_rules(n, rules) for n in found])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *arrays], names=batch.schema.names)
    return out.mapInArrow(run, out.schema)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences declared in each text of ``documents``."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_licences(docs).drop("text")
