"""License texts and license phrases in documents, by exact set-similarity join with templates.

A text block matches a template if it holds at least a given share of the
template's different words (containment). Words are ordered by how many documents of
the whole corpus have them, rarest first. A block that reaches the threshold lacks
only a few of the template's words, so it must hold one of the first few in that order:
documents without any of these rare words are passed over (prefix filter). A
block is no longer than the template allows (length filter), so only the
neighbourhood of the rare words' positions is searched (positional filter).
Nothing that reaches the threshold is missed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashscope.llm.texts import as_bytes

#: Lower-cases A-Z, keeps a-z, 0-9 and all non-ASCII bytes, and turns the rest into spaces.
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def license_words(data: bytes | None) -> list[bytes]:
    return (data or b"").translate(_TO_WORDS).split()


@dataclass(frozen=True)
class Template:
    """A text to look for: blocks of at most span words that hold the share threshold of its different words.

    A phrase counts only where its words also stand in order, one after the other.
    """

    label: str
    words: tuple[bytes, ...]
    threshold: float
    span: int
    phrase: bool = False

    @property
    def needed(self) -> int:
        return math.ceil(self.threshold * len(set(self.words)) - 1e-9)

    def rarest(self, documents: dict[bytes, int]) -> frozenset[bytes]:
        """The words of which every matching block has at least one."""
        ordered = sorted(set(self.words), key=lambda w: (documents.get(w, 0), w))
        return frozenset(ordered[: len(ordered) - self.needed + 1])


def phrase(label: str, text: str) -> Template:
    words = tuple(license_words(text.encode()))
    return Template(label, words, 1.0, len(words), phrase=True)


def notice(label: str, text: str, threshold: float = 0.8) -> Template:
    words = tuple(license_words(text.encode()))
    return Template(label, words, threshold, math.ceil(1.25 * len(words)))


PHRASES = (
    phrase("gpl", "gnu general public license"),
    phrase("apache", "apache license"),
    phrase("cc-by", "cc by"),
    phrase("mit", "mit license"),
)

#: Opening sentences of widespread license notices.
NOTICES = (
    notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    notice(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    notice(
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    notice("cc-by", "This work is licensed under a Creative Commons Attribution International License"),
    notice("cc-by-nc", "Licensed under CC BY-NC 4.0"),
)


def find_blocks(words: list[bytes], template: Template, rare: frozenset[bytes]) -> list[tuple[int, int, float]]:
    """First word, last word and containment of each stretch whose blocks match the template.

    Overlapping matching blocks form one stretch, with the best containment among them.
    """
    wanted, span = set(template.words), template.span
    found: list[tuple[int, int, float]] = []
    for begin, end in _near(words, rare, span):
        inside: Counter[bytes] = Counter()
        for last in range(begin, end):
            inside[words[last]] += words[last] in wanted
            if last - span >= begin:
                inside[words[last - span]] -= words[last - span] in wanted
            here = sum(inside[w] > 0 for w in wanted) if words[last] in wanted else 0
            if here < template.needed:
                continue
            first, share = max(begin, last - span + 1), here / len(wanted)
            if found and first <= found[-1][1]:
                first, _, best = found.pop()
                share = max(share, best)
            found.append((first, last, share))
    return found


def _near(words: list[bytes], rare: frozenset[bytes], span: int) -> list[tuple[int, int]]:
    """The stretches [begin, end) that hold every block of span words with a rare word."""
    out: list[tuple[int, int]] = []
    for at in sorted(i for w in rare for i in _places(words, w)):
        begin, end = max(0, at - span + 1), min(len(words), at + span)
        if out and begin <= out[-1][1]:
            begin, _ = out.pop()
        out.append((begin, end))
    return out


def _places(words: list[bytes], word: bytes) -> list[int]:
    out, at = [], -1
    for _ in range(words.count(word)):
        at = words.index(word, at + 1)
        out.append(at)
    return out


MATCHES = "array<struct<label:string,phrase:boolean,first_word:bigint,last_word:bigint,containment:double>>"
_MATCHES = pa.list_(
    pa.struct(
        [
            ("label", pa.string()),
            ("phrase", pa.bool_()),
            ("first_word", pa.int64()),
            ("last_word", pa.int64()),
            ("containment", pa.float64()),
        ]
    )
)


def match_text(words: list[bytes], templates: Sequence[tuple[Template, frozenset[bytes]]]) -> list[tuple]:
    """All matches of a text in the order of templates; each place of a phrase is a match."""
    out, present = [], set(words)
    for template, rare in templates:
        if rare.isdisjoint(present):
            continue
        for first, last, share in find_blocks(words, template, rare):
            if not template.phrase:
                out.append((template.label, False, first, last, share))
                continue
            n = len(template.words)
            for at in range(first, last - n + 2):
                if tuple(words[at : at + n]) == template.words:
                    out.append((template.label, True, at, at + n - 1, 1.0))
    return out


def documents_with(docs: DataFrame, text: str, words: frozenset[bytes]) -> dict[bytes, int]:
    """How many rows of docs hold each of these words."""
    order = sorted(words)

    @F.arrow_udf("array<int>")
    def present(texts: pa.Array) -> pa.Array:
        places = {w: i for i, w in enumerate(order)}
        return pa.array([[places[w] for w in words.intersection(license_words(x.as_py()))] for x in texts], pa.list_(pa.int32()))

    counts = docs.select(F.explode(present(as_bytes(text))).alias("word")).groupBy("word").count()
    return {order[r["word"]]: r["count"] for r in counts.collect()}


def scan_licenses(docs: DataFrame, text: str = "text", templates: Sequence[Template] = PHRASES + NOTICES) -> DataFrame:
    """docs with ``licenses``, a struct of n_words and matches (MATCHES); a column of that name is replaced.

    Null and empty texts have no words and no matches. What reaches the driver is one count per template word.
    """
    counts = documents_with(docs, text, frozenset(w for t in templates for w in t.words))
    ready = [(t, t.rarest(counts)) for t in templates]

    @F.arrow_udf(f"n_words long, matches {MATCHES}")
    def scan(texts: pa.Array) -> pa.Array:
        n_words, matches = [], []
        for x in texts:
            words = license_words(x.as_py())
            n_words.append(len(words))
            matches.append([dict(zip((f.name for f in _MATCHES.value_type), m)) for m in match_text(words, ready)])
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(matches, _MATCHES)], names=["n_words", "matches"])

    return docs.withColumn("licenses", scan(as_bytes(text)))


def labels(matches: Column) -> Column:
    """The distinct labels of matches, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(matches.label)), ",")
