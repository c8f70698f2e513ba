"""Find licences in texts by their sentences.

Known licence sentences get identifiers.  A text becomes the sequence of the
identifiers found in it, and ordered rules map stretches of that sequence to
licences, the fuller wordings before the short notices.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Sentences of common licence texts and notices, by identifier; ``<name>`` stands for up to ``NAME_WORDS`` words.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-as-is": "The software is provided as is, without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-conditions": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of <name> nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-terms": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-as-is": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an as is basis, without warranties or conditions of any kind, either express or implied",
    "bsd-author": "The name of <name> may not be used to endorse or promote products derived from this software without specific prior written permission",
    "mpl2-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense-terms": "This is free and unencumbered software released into the public domain",
}

#: Longest name of an organisation or person inside a sentence, in words.
NAME_WORDS = 15

#: The GNU licences: short name, full name and versions.
GNU_LICENCES = [
    ("GPL", "General Public License", ("2", "3")),
    ("LGPL", "Lesser General Public License", ("2.1", "3")),
    ("AGPL", "Affero General Public License", ("3",)),
]

#: Creative Commons conditions, as in the short and in the full name.
CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

#: Licence names as notices write them, by SPDX identifier.
NAMES = {
    "MIT": ["MIT License", "MIT licence", "MIT"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0", "Apache License v2.0"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
}


def _full(version: str) -> str:
    return version if "." in version else version + ".0"


for _short, _long, _versions in GNU_LICENCES:
    for _version in _versions:
        NAMES[f"{_short}-{_full(_version)}"] = [
            f"{name} {word}{number}"
            for name in (f"GNU {_long}", f"GNU {_short}", _short)
            for word in ("version ", "v", "")
            for number in {_version, _full(_version)}
        ] + [f"{_short}v{_version}"]
for _short, _long in CC_CONDITIONS.items():
    for _version in CC_VERSIONS:
        NAMES[f"CC-{_short}-{_version}"] = [f"CC {_short} {_version}"] + [
            f"Creative Commons {_long} {_version}{ending}" for ending in ("", " License", " International License", " Unported License", " Generic License")
        ]

#: How a short notice begins before the licence name.
OPENINGS = [
    f"{subject}{verb} under {terms}{article}"
    for subject in ("", "This work is ", "This software is ", "This project is ", "This file is ", "This document is ", "The code is ")
    for verb in ("licensed", "released", "distributed", "available")
    for terms in ("", "the terms of ")
    for article in ("", "the ", "a ")
] + [f"This {subject} uses the " for subject in ("work", "software", "project", "file", "document", "package", "library")]


def _gnu_notices() -> dict[str, list[str]]:
    """The notices that the GNU licences ask for, by SPDX identifier."""
    notices = {}
    for short, long, versions in GNU_LICENCES:
        for version in versions:
            for subject in ("program", "library", "software", "file", "package"):
                start = f"This {subject} is free software; you can redistribute it and/or modify it under the terms of the GNU {long}"
                by = "as published by the Free Software Foundation"
                only = [f"{start} version {version} {by}", f"{start}, version {version}, {by}", f"{start} {by}; version {version} of the License", f"{start} {by}, version {version}"]
                later = f"{start} {by}; either version {version} of the License, or (at your option) any later version"
                notices.setdefault(f"{short}-{_full(version)}-only", []).extend(only)
                notices.setdefault(f"{short}-{_full(version)}-or-later", []).append(later)
    return notices


GNU_NOTICES = _gnu_notices()

#: Rules in order: the first whose sentences follow each other names the licence.
RULES = [
    ("MIT", ("mit-grant", "mit-notice", "mit-as-is")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-grant",)),
    ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-conditions", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-3-Clause", ("bsd-conditions", "bsd-source", "bsd-binary", "bsd-author")),
    ("BSD-2-Clause", ("bsd-conditions", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-terms", "apache-copy", "apache-as-is")),
    ("Apache-2.0", ("apache-terms", "apache-copy")),
    ("Apache-2.0", ("apache-terms",)),
    ("MPL-2.0", ("mpl2-terms",)),
    ("Unlicense", ("unlicense-terms",)),
    *((name, (f"notice {name}",)) for name in [*NAMES, *GNU_NOTICES, "Unlicense"]),
]

#: Identifiers that a line with ``SPDX-License-Identifier`` may hold, in lower case.
SPDX = {name.lower(): name for name, _ in RULES}

_WORD = re.compile(r"[A-Za-z0-9]+(?:\.[0-9]+)*")
_SPDX_WORD = re.compile(r"[A-Za-z0-9.+-]*[A-Za-z0-9+]")
_END, _NAME, _SPDX_LINE = "", "<name>", "spdx line"


def _known_sentences() -> dict:
    """All sentences as a tree of normalised words; ``_END`` holds the identifier, ``_NAME`` what follows a name."""
    tree: dict = {}
    notices = [(f"notice {name}", opening + wording) for name, wordings in NAMES.items() for wording in wordings for opening in OPENINGS]
    notices += [(f"notice {name}", sentence) for name, sentences in GNU_NOTICES.items() for sentence in sentences]
    for identifier, sentence in [*SENTENCES.items(), *notices, (_SPDX_LINE, "SPDX-License-Identifier")]:
        at = tree
        for part in re.split(f"({_NAME})", sentence):
            for word in [part] if part == _NAME else _WORD.findall(part.lower()):
                at = at.setdefault(word, {})
        at[_END] = identifier
    return tree


_TREE = _known_sentences()
#: A word that opens a known sentence, at the start of a line or after the end of a sentence.
_START = re.compile(r"(?:^|[\n.!?;:|])[^\w\n]*(?=(" + "|".join(sorted(_TREE)) + r")\b)", re.IGNORECASE)


def _longest_sentence(text: str, start: int) -> tuple[str, int, int] | None:
    """The longest known sentence that begins at ``start``."""
    best, places = None, [(_TREE, 0)]  # places in the tree, each with the words of a name that may still come
    for word in _WORD.finditer(text, start):
        following = []
        for at, name_words in places:
            if (after := at.get(word[0].lower())) is not None:
                following.append((after, 0))
                if _NAME in after:
                    following.append((after[_NAME], NAME_WORDS))
                if _END in after:
                    best = (after[_END], start, word.end())
            if name_words:
                following.append((at, name_words - 1))
        if not (places := following):
            break
    return best


def _spdx_identifiers(text: str, start: int) -> list[tuple[str, int, int]]:
    """The known licences in the rest of a line, each as the identifier of its notice."""
    end = text.find("\n", start)
    words = _SPDX_WORD.finditer(text, start, len(text) if end < 0 else end)
    return [(f"notice {SPDX[w[0].lower()]}", w.start(), w.end()) for w in words if w[0].lower() in SPDX]


def sentence_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Known sentences in a text: identifier, start and end offset.

    Case, punctuation, line breaks and comment marks between words make no
    difference.  Where one known sentence begins another, the longest counts.
    """
    found, free = [], 0
    for start in _START.finditer(text):
        if start.end() < free or not (best := _longest_sentence(text, start.end())):
            continue
        found += _spdx_identifiers(text, best[2]) if best[0] == _SPDX_LINE else [best]
        free = found[-1][2] if found else best[2]
    return found


def match_rules(sentences: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Licences of a sequence of known sentences, with the stretch of text each covers.

    A sentence that no rule accepts where it stands is passed over.
    """
    names = tuple(s[0] for s in sentences)
    found, i = [], 0
    while i < len(names):
        for licence, wanted in RULES:
            if names[i : i + len(wanted)] == wanted:
                found.append((licence, sentences[i][1], sentences[i + len(wanted) - 1][2]))
                i += len(wanted)
                break
        else:
            i += 1
    return found


def licence_matches(text: Column) -> Column:
    """Licences found in a whole text, in order: an array of ``licence``, ``start``, ``end`` (character offsets).

    Null and empty texts, and texts without a known licence, give an empty array.
    """

    @F.pandas_udf("array<struct<licence string, start int, end int>>")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(
                [[{"licence": a, "start": b, "end": c} for a, b, c in match_rules(sentence_identifiers(t or ""))] for t in batch], dtype=object
            )

    return scan(text)
