"""Sequence packing: ids against the tokenizer itself, the layout, and how full sequences are."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from emporia.llm import bpe, packing

SCHEMA = "doc_id long, text string, length string, ids int"


@pytest.fixture(scope="module")
def definition():
    return bpe.read_tokenizer(name="word_bpe_49k.json")


def test_pieces_hold_the_ids_of_the_tokenizer(spark, definition):
    texts = [None, "", " \n\t ", "Don't stop. It's 12,5 <|endoftext|>x <|ENDOFTEXT|>", "Ünï çødé 日本語 é a b ΑΣ ΑΣ.",
             "हिन्दी. x\x0by\x1cz", "word " * 50 + "other words " * 60, "Don't stop."]
    docs = spark.createDataFrame([(k, t, "extra", 1) for k, t in enumerate(texts)] + [(None, "x", None, None)], SCHEMA)
    pieces = packing.token_pieces(docs, definition, capacity=40).toPandas()
    plain = Tokenizer.from_str(definition)
    for k, text in enumerate(texts):
        own = pieces[pieces.doc_id == k].sort_values("piece")
        ids = np.concatenate([np.frombuffer(v, "<u4") for v in own.ids]).tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert own.piece.tolist() == list(range(len(own)))
        assert own.start.tolist() == [40 * p for p in own.piece]
        assert own.length.tolist() == [min(40, len(ids) - s) for s in own.start]
    assert pieces.doc_id.isna().sum() == 1


def test_sequences_are_filled_without_gaps(spark):
    rng = np.random.default_rng(4)
    length = np.concatenate([rng.integers(1, 101, 3_000), np.full(1_500, 37), np.full(40, 100)])
    pieces = spark.createDataFrame([(k, int(v), "kept") for k, v in enumerate(length)], "id long, length long, note string")
    packed = packing.pack_pieces(pieces.repartition(7), capacity=100)
    assert packed.columns == ["id", "length", "note", "sequence_id", "offset"]
    rows = packed.toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(rows.id) == list(range(len(length)))
    before = rows.groupby("sequence_id").length.cumsum() - rows.length
    assert (before == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 100
    alone = sum(repeats for _, repeats in packing.best_fit(np.bincount(length, minlength=101), 100))
    assert rows.sequence_id.nunique() <= alone


def test_mixed_lengths_leave_hardly_any_room():
    length = np.random.default_rng(6).lognormal(6, 1, 20_000).astype(int).clip(1, 2_048)
    assert packing.Plan(np.bincount(length, minlength=2_049), 2_048).sequences <= 1.001 * length.sum() / 2_048 + 1


@pytest.mark.parametrize("lengths", [[], [10], [6, 6, 6], [5, 5], [7, 3, 3, 4, 2, 1], [4, 3, 3, 4, 3, 3, 2, 8]])
def test_few_pieces(lengths):
    plan = packing.Plan(np.bincount(lengths, minlength=11), 10)
    rank = np.array([lengths[:k].count(v) for k, v in enumerate(lengths)], np.int64)
    sequence, offset = plan.place(np.array(lengths, np.int64), rank) if lengths else ([], [])
    cells = {(s, o + k) for s, o, v in zip(sequence, offset, lengths) for k in range(v)}
    assert len(cells) == sum(lengths) and all(place < 10 for _, place in cells)
    assert len(set(sequence)) == plan.sequences == -(-sum(lengths) // 10) or lengths == [6, 6, 6]


def test_fitted_patterns_fill_sequences_and_use_no_piece_twice():
    count = np.bincount(np.random.default_rng(2).integers(1, 60, 5_000), minlength=61)
    used = np.zeros(61, int)
    for lengths, repeats in packing.fit_patterns(count, 60):
        assert sum(lengths) == 60 and repeats > 0
        np.add.at(used, list(lengths), repeats)
    assert (used <= count).all() and used.sum() > 1_000


def test_no_documents(spark, definition):
    docs = spark.createDataFrame([], SCHEMA)
    assert packing.pack_pieces(packing.token_pieces(docs, definition)).count() == 0
