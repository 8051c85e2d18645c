"""Find licence notices in texts by conditional compression, and say how their wording differs.

A block of text that may hold a notice is compressed with every template as a raw zstandard
dictionary. The template that makes it smallest, compared with no dictionary at all, shares the
most wording with it. Down that ranking, templates are aligned with the block word by word; a notice
is reported when few words of the template are missing, changed or added, and none of those names a
licence or a version.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.texts import map_texts

#: Elements of Creative Commons licences, as their short and long names spell them.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: GNU licences: identifier, full name, version.
_GNU = [
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]
#: Public licence notices, as their authors word them. Names are SPDX identifiers; an ending says
#: which of several wordings it is.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-1.1": "Licensed under the Apache License, Version 1.1.",
    "MIT": "Released under the MIT License.",
    "ISC": "Released under the ISC License.",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Apache-2.0-header": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
    "except in compliance with the License. You may obtain a copy of the License at",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction',
    "ISC-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "BSD-text": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
}
for _name, _title, _version in _GNU:
    NOTICES[_name] = f"This work is licensed under the {_title}, version {_version}."
    NOTICES[f"{_name}-short"] = f"Licensed under the {_title}, version {_version}."
    NOTICES[f"{_name}-header"] = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {_title} "
        f"as published by the Free Software Foundation, either version {_version} of the License"
    )
for _code, _title in _CREATIVE_COMMONS.items():
    for _version, _scope in (("3.0", "Unported"), ("4.0", "International")):
        NOTICES[f"CC-{_code}-{_version}"] = f"Licensed under CC {_code} {_version}."
        NOTICES[f"CC-{_code}-{_version}-text"] = (
            f"This work is licensed under a Creative Commons {_title} {_version} {_scope} License."
        )
#: Words that tell one licence from another; versions do so as well.
TELLING = frozenset(
    "affero apache attribution bsd by cc general gnu isc lesser library mit mozilla nc nd noderivatives noderivs "
    "noncommercial sa sharealike".split()
)
_VERSION = re.compile(r"v?\d{1,2}(?:\.\d+)*")
#: Words without which a block is no notice.
CUE = r"(?i)licen[cs]e|hereby granted|redistribut|creative commons|\bCC BY"
MOST_DIFFERENT = 0.2
_WORD = re.compile(r"\w+(?:[.-]\w+)*")

_NOTICE = T.StructType([
    T.StructField("license", T.StringType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("size_reduction", T.DoubleType()),
    T.StructField("n_different", T.IntegerType()),
    T.StructField("different", T.ArrayType(T.StringType())),
])
_ARROW = pa.list_(pa.struct([
    ("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("size_reduction", pa.float64()),
    ("n_different", pa.int32()), ("different", pa.list_(pa.string())),
]))


def find_notices(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    templates: Mapping[str, str] = NOTICES,
    most_different: float = MOST_DIFFERENT,
) -> DataFrame:
    """One row per licence notice in ``docs``.

    Columns: doc_id, license (the template's name), start and end (character offsets of the
    notice), size_reduction (share of the compressed size that the template saves), n_different
    and different: words of the template that are missing (``-word``) and words added (``+word``),
    at most ``most_different`` of the template's words, and none that names another licence or
    version (``TELLING``). Case and punctuation do not count. Texts
    without a notice, null and empty ones included, have no row; repeated rows are each answered.
    """
    own = F.col(f"`{text}`")
    # The pattern runs in the JVM, so only texts with a cue reach Python, and they do so whole.
    likely = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), own.alias("text")).where(own.rlike(CUE))
    chosen = tuple(templates.items())

    def make():
        def scan(texts: pa.Array) -> list[pa.Array]:
            found = [notices(t or "", chosen, most_different) for t in texts.cast(pa.large_string()).to_pylist()]
            return [pa.array(found, _ARROW)]

        return scan

    rows = map_texts(likely, "text", ["doc_id"], [T.StructField("notices", T.ArrayType(_NOTICE))], make)
    return rows.select("doc_id", F.inline("notices"))


@lru_cache(maxsize=4)
def _compressors(templates: tuple[tuple[str, str], ...]):
    import zstandard

    def with_template(text: str):
        words = " ".join(_WORD.findall(text.lower())).encode()
        return zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        )

    return zstandard.ZstdCompressor(), [
        (name, _WORD.findall(text.lower()), with_template(text)) for name, text in templates
    ]


def notices(text: str, templates: tuple[tuple[str, str], ...], most_different: float = MOST_DIFFERENT) -> list[dict]:
    """The notices of one text, in order and without overlap."""
    plain, known = _compressors(templates)
    longest = max(len(words) for _, words, _ in known)
    found: list[dict] = []
    done = 0
    for cue in re.finditer(CUE, text):
        if cue.start() < done:
            continue
        # A notice may be wrapped: take as many words before and after the cue as a template has.
        before = list(_WORD.finditer(text, max(done, cue.start() - 16 * longest), cue.start()))[-longest:]
        after = islice(_WORD.finditer(text, cue.start()), longest)
        words = [(m.group().lower(), m.start(), m.end()) for m in (*before, *after)]
        notice = _best(words, len(before), plain, known, most_different)
        if notice:
            found.append(notice)
            done = notice["end"]
    return found


def _tells(word: str) -> bool:
    """Whether a word names a licence, one of its elements or its version."""
    return any(part in TELLING or _VERSION.fullmatch(part) for part in word.split("-"))


def _best(words: list[tuple[str, int, int]], cue: int, plain, known, most_different: float) -> dict | None:
    """The notice around word number ``cue`` that has most words in common with its template."""
    spoken = Counter(w for w, _, _ in words)
    # A template that lacks more words than may differ, wherever they stand, cannot be confirmed.
    possible = {name for name, own, _ in known if (Counter(own) - spoken).total() <= most_different * len(own)}
    if not possible:
        return None
    block = " ".join(w for w, _, _ in words).encode()
    alone = len(plain.compress(block))
    ranked = sorted(((1 - len(c.compress(block)) / alone, name, own) for name, own, c in known), key=lambda r: -r[0])
    best, most = None, 0
    for reduction, name, own in ranked:
        if name not in possible or len(own) <= most:
            continue
        # Only a notice that holds the cue counts, so it lies within its own length of it.
        reach = len(own) + int(most_different * len(own))
        left = max(0, cue - reach)
        near = [w for w, _, _ in words[left : cue + reach]]
        core = SequenceMatcher(None, own, near, autojunk=False).find_longest_match()
        # Where the template would lie if it were whole, around its longest common run.
        low, high = left + max(0, core.b - core.a), left + min(len(near), core.b + len(own) - core.a)
        match = SequenceMatcher(None, own, [w for w, _, _ in words[low:high]], autojunk=False)
        common = [b for b in match.get_matching_blocks() if b.size]
        if not common:
            continue
        first, last = low + common[0].b, low + common[-1].b + common[-1].size
        kept = {k for b in common for k in range(b.a, b.a + b.size)}
        inside = {low + k for b in common for k in range(b.b, b.b + b.size)}
        different = [f"-{w}" for k, w in enumerate(own) if k not in kept]
        different += [f"+{words[k][0]}" for k in range(first, last) if k not in inside]
        if any(_tells(w[1:]) for w in different):
            continue
        if first <= cue < last and len(different) <= most_different * len(own) and len(kept) > most:
            most = len(kept)
            best = {
                "license": name, "start": words[first][1], "end": words[last - 1][2],
                "size_reduction": reduction, "n_different": len(different), "different": different,
            }
    return best
