import os
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from labelwatch.llm import packing, tokens
from labelwatch.llm.packing import assemble, pack, plan_sequences, token_pieces
from tests.llm.corpus import ODD, sentences, table

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=60, deadline=None)
@given(st.integers(5, 300).flatmap(lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c), min_size=1, max_size=200))))
def test_plan_places_every_piece_without_gaps(case):
    capacity, lengths = case
    placed, filled = Counter(), defaultdict(list)
    for length, low, high, first, offset in plan_sequences(dict(Counter(lengths)), capacity):
        assert low == placed[length]
        placed[length] = high
        for n in range(high - low):
            filled[first + n].append((offset, length))
    assert +placed == Counter(lengths)
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity


def test_few_sequences():
    lengths = dict(Counter(np.random.default_rng(1).integers(1, 3000, 20_000).tolist()))
    rows = plan_sequences(lengths, 4096)
    used = max(first + high - low for _, low, high, first, _ in rows)
    assert used <= 1.02 * sum(k * v for k, v in lengths.items()) / 4096 + 1


def test_round_trip_through_sequences(spark):
    texts = ODD + sentences(4, 60) + ["mark \x01 inside a\x01b", "<|endoftext|> it's 12.5"]
    pieces = token_pieces(table(spark, texts), TOKENIZER, capacity=64, with_ids=True)
    packed = pack(pieces, capacity=64)
    rows = packed.collect()
    sequences = {r.sequence_id: r.ids for r in assemble(packed).collect()}
    tokenizer, ids = Tokenizer.from_file(TOKENIZER), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        part = sequences[r.sequence_id][r.offset : r.offset + r.length]
        assert r.start == len(ids[r.doc_id]) and zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
        ids[r.doc_id] += part
    assert ids == {n * 3 + 1: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for n, t in enumerate(texts)}
    assert max(map(len, sequences.values())) <= 64


def test_empty_table_repeated_rows_and_wrong_lengths(spark):
    schema = "doc_id long, piece int, length long"
    assert pack(spark.createDataFrame([], schema)).count() == 0
    same = pack(spark.createDataFrame([(1, 0, 5)] * 4, schema), capacity=10).collect()
    assert len({(r.sequence_id, r.offset) for r in same}) == 4
    named = pack(spark.createDataFrame([(1, 0, 5, 77, 8)], f"{schema}, offset long, _length long"), capacity=10).collect()
    assert [(r.offset, r._length) for r in named] == [(0, 8)]
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, 0, 11)], schema), capacity=10)


def test_tokenizing_takes_little_memory():
    """The work arrays of a large batch stay well below those of all its words at once."""
    with open(TOKENIZER, encoding="utf-8") as file:
        definition = file.read()
    texts = pa.array([" ".join(f"w{(n * 7 + k) % 5000}" for k in range(1000)) for n in range(1500)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(1500)), texts], ["key", "text"])
    run = packing._cut(definition, 4096, 1, False)
    list(run([batch.slice(0, 10)]))  # loads the tokenizer
    tracemalloc.start()
    try:
        rows = sum(len(part) for part in run([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows >= 1500
    assert peak < 6 * texts.nbytes


def test_long_words_are_not_remembered_without_end(monkeypatch):
    monkeypatch.setattr(tokens, "MOST_IDS", 5000)
    with open(TOKENIZER, encoding="utf-8") as file:
        coder = tokens.WordCoder(file.read())
    for n in range(20):
        text = f"{n}-" * 500
        flat, first = coder.encode(pa.array([text, "one"]))
        assert flat.tolist() == coder.tokenizer.encode(f"{text} one", add_special_tokens=False).ids
        assert len(coder.ids) <= 5000 + len(flat)
