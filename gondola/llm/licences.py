"""Find licence notices in texts by comparing them with templates."""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gondola.llm.textarrays import ALPHANUMERIC, Words, mix, text_slices

_GNU = (
    ("GPL", "General Public License", ("1.0", "2.0", "3.0")),
    ("LGPL", "Library General Public License", ("2.0",)),
    ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "Affero General Public License", ("3.0",)),
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)


def versioned_notices() -> Iterator[tuple[str, str]]:
    """The notices of licences that come in many versions."""
    for short, title, versions in _GNU:
        for version in versions:
            name, number = f"{short}-{version}", version.removesuffix(".0")
            yield name, f"This work is licensed under the GNU {title}, version {number}"
            yield name, f"Licensed under the GNU {title}, version {number}"
            yield name, f"Licensed under the GNU {title} v{number}"
            yield name, f"Licensed under the GNU {short}, version {number}"
            yield name, f"Licensed under the GNU {short} v{number}"
            terms = f"it under the terms of the GNU {title} as published by the Free Software Foundation"
            yield name, f"{terms}, either version {number} of the License, or (at your option) any later version"
            yield name, f"{terms}, version {number} of the License"
    for short, title in _CREATIVE_COMMONS:
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            name, kind = f"CC-{short}-{version}", {"3.0": " Unported", "4.0": " International"}.get(version, "")
            yield name, f"Licensed under CC {short} {version}"
            yield name, f"This work is licensed under a Creative Commons {title} {version}{kind} License"


#: Licences and the notices that announce them, besides versioned_notices.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 "
                "of the License, or (at your option) any later version"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("GFDL-1.2", "under the terms of the GNU Free Documentation License, Version 1.2 or any later version published by the Free Software Foundation"),
    ("GFDL-1.3", "under the terms of the GNU Free Documentation License, Version 1.3 or any later version published by the Free Software Foundation"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this "
                "file except in compliance with the License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
)


def full_texts() -> tuple[tuple[str, str], ...]:
    """Licences and their whole texts."""
    files = resources.files("gondola.llm").joinpath("licence_texts").iterdir()
    return tuple(sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files if f.name.endswith(".txt")))


def _pairs(words: Words) -> np.ndarray:
    """Hash of every word with the next one; the last of a text pairs with whatever follows."""
    return mix(words.hashes[:-1] * np.uint64(0xD6E8FEB86659FD93) + words.hashes[1:]) if len(words.hashes) else words.hashes


def _bytes(text: str) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text.encode(), np.uint8)
    return data, np.array([0, len(data)])


class Template:
    """The distinct word pairs of a licence's notice or text, and those that name its version."""

    def __init__(self, licence: str, text: str):
        pairs = _pairs(Words(*_bytes(text), ALPHANUMERIC))
        self.licence, self.length, self.pairs = licence, len(pairs), np.unique(pairs)
        number = re.search(r"-(\d+)\.(\d+)$", licence)
        # The number with the word before it, as in "version 2.1"; "v3" is one word and needs the one before too.
        named = number and re.search(rf"(?a)\w+\W+v?{number[1]}(\.{number[2]})?(?!\w)", text)
        self.version = _pairs(Words(*_bytes(named[0]), ALPHANUMERIC)) if named else pairs[:0]


def _distinct(pairs: np.ndarray, counted: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many different ones of the counted pairs each passage has; starts and ends (inclusive) never fall."""
    at = np.flatnonzero(counted)
    order = at[np.argsort(pairs[at], kind="stable")]
    before = np.full(len(pairs), -1)
    same = pairs[order[1:]] == pairs[order[:-1]]
    before[order[1:][same]] = order[:-1][same]
    # A pair counts where it comes first: in passages that start after its last occurrence and reach it.
    first = np.maximum(np.searchsorted(starts, before[at], side="right"), np.searchsorted(ends, at))
    stop = np.maximum(first, np.searchsorted(starts, at, side="right"))
    size = len(starts) + 1
    return np.cumsum(np.bincount(first, minlength=size) - np.bincount(stop, minlength=size))[:-1]


def passages(words: Words, pairs: np.ndarray, at: np.ndarray, template: Template, least: float) -> Iterator[tuple[int, np.ndarray, ...]]:
    """(text, starts, ends, coefficients, gains) of each text's passages that are at least so much like the template.

    at tells which of the pairs the template has.  A passage has as many pairs
    as the template, or what the text has, and ends with the last common one.
    Its gain is the number of common pairs less those that only one side has.
    """
    size = len(template.pairs)
    if len(at) * (2 - least) < least * size:
        return
    row = np.searchsorted(words.bounds, at, side="right") - 1
    last = words.bounds[row + 1] - 1  # where the text's pairs end
    at, row, last = (x[at < last] for x in (at, row, last))
    hits = np.searchsorted(at, np.minimum(at + template.length, last)) - np.arange(len(at))
    likely = np.flatnonzero(2 * hits >= least * (hits + size))
    for k in np.split(likely, np.flatnonzero(np.diff(row[likely])) + 1) if len(likely) else ():
        starts, ends = at[k], at[k + hits[k] - 1]
        low, part = starts[0], pairs[starts[0]:ends[-1] + 1]
        ours = np.isin(part, template.pairs)
        common, own = (_distinct(part, x, starts - low, ends - low) for x in (ours, np.ones(len(part), bool)))
        dice = 2 * common / (own + size)
        good = dice >= least
        for pair in template.version:
            good &= _distinct(part, part == pair, starts - low, ends - low) > 0
        if good.any():
            yield int(row[k[0]]), *(x[good] for x in (starts, ends, dice, 3 * common - own - size))


def scan_licences(docs: DataFrame, notices: tuple[tuple[str, str], ...] | None = None, least: float = 0.8) -> DataFrame:
    """doc_id, licence, similarity and licences of every row of docs.

    Words are runs of ASCII letters (lower-cased), digits and non-ASCII
    characters.  A licence is found where a passage's word pairs and those of
    one of its notices, or of its whole text, have a Dice coefficient of at
    least ``least`` and the passage names the licence's version where the
    notice does.  Of passages that overlap only the one with the most in
    common with its notice counts.  ``notices`` replaces all known ones.
    licences lists all that were found, each with its best coefficient and
    the number of the passage's first word, best first and then by name;
    licence and similarity are the first of them, or null.  Null and empty
    texts have none.  Notices of fewer than two words match nothing.  Other
    columns are ignored.
    """
    templates = [Template(*x) for x in (dict.fromkeys((*NOTICES, *versioned_notices(), *full_texts())) if notices is None else notices)]
    templates = [x for x in templates if x.length]
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *(x.pairs for x in templates)]))
    has = [np.isin(known, x.pairs) for x in templates]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found_type = pa.list_(pa.struct([("licence", pa.string()), ("similarity", pa.float64()), ("word", pa.int64())]))
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                words, texts = Words(data, offsets, ALPHANUMERIC), len(offsets) - 1
                found: list[dict[str, tuple[float, int]]] = [{} for _ in range(texts)]
                pairs = _pairs(words)
                at = np.flatnonzero(np.isin(pairs, known))
                which = np.searchsorted(known, pairs[at])
                matches: dict[int, list[tuple]] = {}
                for template, own in zip(templates, has):
                    for text, *columns in passages(words, pairs, at[own[which]], template, least):
                        matches.setdefault(text, []).extend((-gain, start, end, dice, template.licence) for start, end, dice, gain in zip(*(x.tolist() for x in columns)))
                for text, candidates in matches.items():
                    begin = int(words.bounds[text])
                    taken = np.zeros(words.counts[text], bool)
                    for _, start, end, dice, name in sorted(candidates):
                        place = slice(start - begin, end - begin + 1)
                        if not taken[place].any():
                            taken[place] = True
                            if dice > found[text].get(name, (0.0, 0))[0]:
                                found[text][name] = dice, start - begin
                listed = [sorted(({"licence": n, "similarity": d, "word": w} for n, (d, w) in x.items()),
                                 key=lambda y: (-y["similarity"], y["licence"])) for x in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, texts), pa.array([x[0]["licence"] if x else None for x in listed], pa.string()),
                     pa.array([x[0]["similarity"] if x else None for x in listed], pa.float64()), pa.array(listed, found_type)],
                    ["doc_id", "licence", "similarity", "licences"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, licence string, similarity double, "
                                 "licences array<struct<licence: string, similarity: double, word: long>>")
