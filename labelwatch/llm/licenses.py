"""Find licence notices in documents: exact containment search for notice templates.

Text blocks are lines, and what stands around each line break, since notices wrap. A block matches a template if it holds at least ``threshold`` of the
template's distinct words. The join is exact and needs few candidates: a template's words are
ordered by how often they occur in the corpus, rarest first, and a block that reaches the
threshold must hold one of the first few (the prefix). Short blocks drop out by length, and the
place of the first shared word bounds how many more can follow.

Phrases are searched as well: a phrase counts wherever its words stand consecutively.
Everything is built-in column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence wherever they occur, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notice lines as projects write them, and their labels.
TEMPLATES = [
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("lgpl", "This library is licensed under the GNU Lesser General Public License"),
    ("agpl", "This program is licensed under the GNU Affero General Public License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution International License"),
]

#: Lines on each side of a line break that a wrapped notice may cover.
WRAPPED = 8

#: Characters that separate words, A-Z being word characters as a-z are.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _words_in(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{_WORD}++")).cast("long")


def _any_of(phrases) -> str:
    """A pattern for whole words or phrases in any ASCII case."""
    longest_first = sorted(phrases, key=lambda p: (-len(p), p))
    return f"(?i)(?<!{_WORD})(?:{'|'.join(f'{_GAP}++'.join(p.split()) for p in longest_first)})(?!{_WORD})"


def phrase_places(text: Column, phrases: dict[str, str] = PHRASES) -> Column:
    """A struct of ``n_words``, ``n_places`` (of all phrases), ``first_word`` and ``last_word``
    (their smallest and largest start, in words from 0; null without any) and ``labels``.
    Null text counts as empty. Phrases must not overlap each other."""
    pattern = F.lit(_any_of(phrases))
    text = F.coalesce(text, F.lit(""))
    found = F.regexp_extract_all(text, pattern, 0)
    head = F.substr(text, F.lit(1), F.regexp_instr(text, pattern) - 1)
    tail = F.element_at(F.split(text, _any_of(phrases), -1), -1)
    spelled = F.transform(found, lambda m: F.trim(F.lower(F.regexp_replace(m, f"{_GAP}+", " "))))
    label = lambda p: F.coalesce(*[F.when(p == phrase, name) for phrase, name in phrases.items()])
    some = F.regexp_like(text, pattern)
    return F.struct(
        _words_in(text).alias("n_words"),
        F.when(some, F.size(found)).otherwise(0).cast("long").alias("n_places"),
        F.when(some, _words_in(head)).alias("first_word"),
        F.when(some, _words_in(text) - _words_in(tail) - _words_in(F.element_at(found, -1))).alias("last_word"),
        F.when(some, F.array_distinct(F.transform(spelled, label))).otherwise(F.array().cast("array<string>")).alias("labels"),
    )


def _tokens(line: str) -> list[str]:
    words = "".join(c.lower() if c.isalnum() else " " for c in line).split()
    return list(dict.fromkeys(words))


def _blocks(lines: str, reach: int) -> Column:
    """Structs of ``block``, ``line`` and ``rest``: each line, and for each line break the ``reach``
    characters before and after it."""
    near = lambda i, offsets, cut: F.concat_ws("\n", *[cut(F.get(lines, i + k), F.lit(reach)) for k in offsets])
    line = lambda text, i: F.struct(i.alias("block"), text.alias("line"), F.lit(None).cast("string").alias("rest"))
    around = lambda text, i: F.struct(
        i.alias("block"),
        F.right(near(i, range(1 - WRAPPED, 1), F.right), F.lit(reach)).alias("line"),
        F.left(near(i, range(1, WRAPPED + 1), F.left), F.lit(reach)).alias("rest"),
    )
    return F.concat(F.transform(lines, line), F.transform(F.slice(lines, 1, F.size(lines) - 1), around))


def matching_blocks(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    templates: list[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Every line that holds at least ``threshold`` of a template's words, and every line break around
    which they stand if neither side holds enough of them alone.

    Returns ``key``, ``block`` (line number from 0; of the line before the break), ``line`` (or the
    text around the break), ``template`` (its number), ``label`` and ``containment``. Null and empty texts have no match; repeated lines and
    documents each match. ``templates`` is a short list that the caller gives; it is broadcast.
    """
    spark = documents.sparkSession
    tokens = [_tokens(line) for _, line in templates]
    vocabulary = sorted({w for t in tokens for w in t})
    counted = (
        documents.select(F.explode(F.regexp_extract_all(text, F.lit(_any_of(vocabulary)), 0)).alias("word"))
        .groupBy(F.lower("word").alias("word"))
        .count()
    )
    often = {r["word"]: r["count"] for r in counted.collect()}  # a row for each word of the templates at most

    rows, prefixes = [], set()
    for n, ((label, _), words) in enumerate(zip(templates, tokens)):
        words = sorted(words, key=lambda w: (often.get(w, 0), w))
        least = math.ceil(threshold * len(words) - 1e-9)
        prefix = words[: len(words) - least + 1]
        prefixes.update(prefix)
        rows += [(w, at, n, label, words, least) for at, w in enumerate(prefix)]
    table = spark.createDataFrame(rows, "word string, at int, template int, label string, words array<string>, least int")

    rare = _any_of(sorted(prefixes))
    # Comment marks and indentation may double a notice's length.
    reach = 2 * max((len(line) for _, line in templates), default=0)
    words_of = lambda c: F.array_distinct(F.transform(F.regexp_extract_all(c, F.lit(_any_of(vocabulary)), 0), F.lower))
    blocks = (
        documents.where(F.regexp_like(text, F.lit(rare)))
        .select(F.col(key).alias("key"), F.split(text, "\n", -1).alias("lines"))
        .select("key", F.inline(_blocks("lines", reach)))
        .withColumn("both", F.concat_ws("\n", "line", "rest"))
        .where(F.regexp_like("both", F.lit(rare)))
        .withColumn("held", words_of("both"))
    )
    shared = F.array_intersect("words", "held")
    too_few = lambda side: F.size(F.array_intersect("words", words_of(side))) < F.col("least")
    return (
        blocks.select("*", F.explode("held").alias("word"))
        .join(F.broadcast(table), "word")
        # The length filter, then the positional one: words before `at` are not in the block if this is the first shared one.
        .where((F.size("held") >= F.col("least")) & (F.size("words") - F.col("at") >= F.col("least")))
        .where((F.element_at(shared, 1) == F.col("word")) & (F.size(shared) >= F.col("least")))
        .where(F.col("rest").isNull() | (too_few("line") & too_few("rest")))
        .select(F.col("key").alias(key), "block", F.col("both").alias("line"), "template", "label", (F.size(shared) / F.size("words")).alias("containment"))
    )
