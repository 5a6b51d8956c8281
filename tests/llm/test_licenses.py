import re
import textwrap

from pyspark.sql import functions as F

from labelwatch.llm.licenses import PHRASES, TEMPLATES, matching_blocks, phrase_places
from tests.llm.corpus import ODD, lower, table

TEXTS = ODD + [
    "MIT license", "summit license", "mit  License,mit-license\nmit\tlicense", "the Apache\nLicense and CC-BY 4.0 cc by", "émit license mité license",
    "Under GNU General Public License. gnu general public", "x MIT License é", "cc by cc by cc",
    "Intro\nReleased under the MIT License.\nreleased the under license mit", "Licensed under CC BY-NC 4.0\nLicensed under CC BY",
    "  LICENSED under THE apache license, version 2.0  ",
]


def test_phrase_places_match_brute_force(spark):
    rows = table(spark, TEXTS).select("doc_id", phrase_places(F.col("text")).alias("f")).select("doc_id", "f.*").collect()
    for r in rows:
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(TEXTS[(r.doc_id - 1) // 3] or ""))
        at = [(n, label) for p, label in PHRASES.items() for n in range(len(found)) if found[n : n + len(p.split())] == p.split()]
        ends = (min(at)[0], max(at)[0]) if at else (None, None)
        assert (r.n_words, r.n_places, (r.first_word, r.last_word), set(r.labels)) == (len(found), len(at), ends, {x for _, x in at})


def test_blocks_match_brute_force(spark):
    tokens = lambda line: set(re.findall("[a-z0-9]+", line.lower()))
    want = set()
    for n, text in enumerate(TEXTS):
        for block, line in enumerate((text or "").split("\n")):
            for t, (_, template) in enumerate(TEMPLATES):
                if len(tokens(template) & tokens(line)) >= 0.6 * len(tokens(template)):
                    want.add((n * 3 + 1, block, t))
    got = matching_blocks(table(spark, TEXTS), threshold=0.6).collect()
    assert len(got) == len(want) and {(r.doc_id, r.block, r.template) for r in got} == want


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""


def test_wrapped_notices_are_found(spark):
    narrow = lambda text: "\n".join(f" * {line}" for line in textwrap.wrap(text, 24))
    notices = [("mit", MIT), ("bsd", BSD), ("mit", narrow(MIT)), ("bsd", narrow(BSD))]
    texts = [f"Copyright\n\n{notice}\n\nmore" for _, notice in notices]
    # The words are there, but far from each other.
    texts.append(BSD.replace("\n", " x" * 500 + "\n" + "x " * 500))
    got = {(r.doc_id, r.label) for r in matching_blocks(table(spark, texts)).collect()}
    assert got == {(3 * n + 1, label) for n, (label, _) in enumerate(notices)}
