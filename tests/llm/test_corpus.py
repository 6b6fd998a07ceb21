"""Corpus operators on small rows made up for the tests, against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from emporia.llm import (bpe, components, exact_copies, languages, licences, line_quality, mixing,
                         near_copies, perplexity, ring, toxicity, word_pairs)
from emporia.llm.samples import held_out
from emporia.llm.spans import chunks, viterbi

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, score string, slots int"
ODD_TEXTS = [None, "", " \n\t ", "one", "a b c d", "Ünï çødé 日本語 😀", "x\x00y \x0b z\x1c w",
             "same words here again " * 400, "...", "12 34"]


def make_docs(spark, texts, sources=None, first=0):
    """Documents with extra columns whose names clash with result columns."""
    rows = [(first + i, text, "en", (sources or ["a"])[i % len(sources or ["a"])], "extra", 1)
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sentences(seed, n, words=40):
    rng = random.Random(seed)
    stems = [a + b for a in ("ka", "lo", "mi", "ra", "tu", "ve") for b in ("n", "st", "rd", "l", "m", "sk")]
    return [" ".join(rng.choice(stems) + rng.choice(("", "a", "en", "ig")) for _ in range(words)) + "."
            for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a repeated row and a row of nulls."""
    docs = make_docs(spark, ODD_TEXTS)
    nothing = spark.createDataFrame([(None, None, None, None, None, None)], SCHEMA)
    return docs.union(docs.where("doc_id = 3")).union(nothing)


def test_viterbi_equals_trying_every_sequence():
    rng = np.random.default_rng(1)
    scores, change = rng.normal(size=(9, 2)), rng.normal(size=(2, 2))
    ptr = np.array([0, 0, 4, 9])
    found = viterbi(scores, ptr, change)
    for a, b in zip(ptr, ptr[1:]):
        if a < b:
            options = np.array(np.meshgrid(*[[0, 1]] * (b - a))).reshape(b - a, -1).T
            value = [scores[np.arange(a, b), o].sum() + change[o[:-1], o[1:]].sum() for o in options]
            assert found[a:b].tolist() == options[int(np.argmax(value))].tolist()


def test_viterbi_tells_two_hundred_labels_apart():
    label = np.repeat(np.arange(200), 2)
    for ptr in (np.arange(0, 401, 2), np.array([0, 400])):
        assert viterbi(np.eye(200)[label], ptr, np.zeros((200, 200))).tolist() == label.tolist()


def test_chunks_find_the_words_of_every_text():
    for limit in (1, 50, 10_000):
        seen = [n for chunk in chunks(pa.array(ODD_TEXTS), limit=limit) for n in chunk.n_words]
        assert seen == [len(WORD.findall(t or "")) for t in ODD_TEXTS]


def test_toxicity_catches_unseen_inflections(spark, odd):
    clean = sentences(1, 120)
    # Made-up abusive stem with changing endings.
    bad = [t.replace(" ", f" grobnix{end} ", 1) for t, end in zip(sentences(2, 120), ["a", "en", "ig"] * 40)]
    model = toxicity.fit(pa.array(clean + bad), [0] * 120 + [1] * 120)
    new_clean, new_bad = sentences(3, 50), [t + " grobnixol" for t in sentences(4, 50)]
    score = toxicity.score_texts(pa.array(new_clean + new_bad), model)
    assert (score[:50] < 0.5).mean() > 0.9 and (score[50:] >= 0.5).mean() > 0.9
    rows = toxicity.score_toxicity(odd, model).collect()
    assert len(rows) == odd.count() and all(0 <= r.score <= 1 for r in rows)


def test_toxicity_without_labels_finds_nothing(spark):
    docs = make_docs(spark, ["a b", None])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, toxicity.fit_on_sample(docs, labels)).collect()
    assert [r.predicted for r in rows] == [0, 0]


def test_licences_match_in_canonical_form(spark, odd):
    mit = licences.KNOWN_LICENCES["MIT"][-1]
    texts = ["Copyright (c) 2020 A. Person\n\n" + mit.upper().replace(",", " ,").replace("\n", " "),
             "Some text.\nlicensed under the APACHE licence, version 2.0", mit + " But not quite.",
             "Released under the MIT license"]
    found = licences.scan_licences(make_docs(spark, texts)).collect()
    assert sorted(map(tuple, found)) == [
        (0, "MIT", 0), (0, "MIT", 3), (1, "Apache-2.0", 2), (3, "MIT", 0)]
    assert licences.scan_licences(odd).count() == 0


def test_whole_licence_files_match(spark):
    read = lambda name: (licences.TEXT_FOLDER / f"{name}.txt").read_text(encoding="utf-8")
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0"]
    isc, mit = licences.KNOWN_LICENCES["ISC"][-1], licences.KNOWN_LICENCES["MIT"][-1]
    # The holder of the copyright is made up.
    owner = "Copyright (c) 2021, A. Person\nAll rights reserved.\n\n"
    files = [(n, read(n).replace("Copyright (c) <year> <owner>\n", owner)) for n in names]
    files += [(n, text.split("\n\n", 1)[1]) for n, text in files]
    files += [("Apache-2.0", read("Apache-2.0").split("   APPENDIX")[0]),
              ("ISC", "ISC License\n\n" + owner + isc), ("MIT", "The MIT License (MIT)\n\n" + owner + mit)]
    found = licences.scan_licences(make_docs(spark, [text for _, text in files])).where("line_no = 0").collect()
    assert {r.doc_id: r.licence for r in found} == dict(enumerate(n for n, _ in files))


def test_perplexity_tells_noise_from_text(spark, odd):
    good, noise = sentences(5, 60), ["#$% || ZXQ&& " * 10] * 3
    docs = make_docs(spark, good + noise).union(odd.selectExpr("doc_id + 1000", *odd.columns[1:]))
    trusted = docs.where("doc_id < 40").select("doc_id")
    rows = {r.doc_id: r for r in perplexity.keep_by_perplexity(docs, trusted).collect()}
    assert sum(rows[i].kept for i in range(40, 60)) >= 18
    assert not any(rows[i].kept for i in range(60, 63))
    assert rows[1000].perplexity is None and not rows[1000].kept


def test_perplexity_sees_word_order(spark, monkeypatch):
    rng = random.Random(20)
    words = sorted({w.strip(".") for t in sentences(21, 5) for w in t.split()})[:60]
    chars = [chr(0x4E00 + 37 * k) for k in range(60)]

    def walk(items, sep):
        at = [rng.randrange(60)]
        for _ in range(60):
            at.append((at[-1] * 7 + rng.choice((1, 2))) % 60)
        mixed = rng.sample(at, len(at))
        return [sep.join(items[k] for k in order) for order in (at, mixed)]

    both = [walk(*kind) for kind in ((words, " "), (chars, "")) for _ in range(60)]
    docs = make_docs(spark, [t for pair in both for t in pair]).withColumn(
        "lang", F.when(F.col("doc_id") < 120, "a").otherwise("b"))
    trusted = docs.where("doc_id % 2 = 0 and doc_id % 120 < 80").select("doc_id")
    scores = lambda: {r.doc_id: r for r in perplexity.keep_by_perplexity(docs, trusted).collect()}
    rows = scores()
    assert not any(rows[k].kept for k in range(1, 240, 2))
    assert sum(rows[k].kept for k in range(0, 240, 2)) >= 114
    monkeypatch.setattr(word_pairs, "SLOT_BITS", 3)
    joined = scores()
    assert all(joined[k].perplexity == pytest.approx(rows[k].perplexity) for k in rows)


def test_words_of_one_document_are_not_stored_for_a_join(spark, monkeypatch):
    tables, stored = {}, perplexity.stored

    def kept(df, name, **options):
        tables[name] = stored(df, name, **options)
        return tables[name]

    monkeypatch.setattr(perplexity, "stored", kept)
    monkeypatch.setattr(word_pairs, "SLOT_BITS", 3)
    # Made-up words: each document has 200 of its own, and all but the last two share one pair.
    docs = make_docs(spark, [" ".join(f"w{i}x{k}" for k in range(200)) + (" both here" if i < 10 else "")
                             for i in range(12)])
    rows = perplexity.keep_by_perplexity(docs, docs.where("doc_id < 8").select("doc_id")).collect()
    assert len(rows) == 12
    listed = tables["text-costs"].agg(F.sum(F.size("keys"))).first()[0]
    assert listed < 0.15 * 12 * 400


def test_frequent_keys_are_found_in_shared_slots():
    key = np.array([1, 5, 9, 2, 7], np.int64)
    order = np.argsort(key & 3, kind="stable")
    start = np.searchsorted((key & 3)[order], np.arange(5)).astype(np.int32)
    table = word_pairs.Frequent(start, key[order], *[np.zeros(5)] * 3)
    found = table.find(np.array([9, 13, 1, 7, 4, 5, 2, 3]))
    assert [int(table.key[i]) if i >= 0 else None for i in found] == [9, None, 1, 7, None, 5, 2, None]


def plain_discounts(counts):
    """The discount of a count under modified Kneser-Ney smoothing, kept within its count."""
    have = Counter(counts.values())
    n1, n2, n3, n4 = (max(have[k], 1) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    cuts = [min(max(d, 0.1), k - 0.1)
            for k, d in enumerate((1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3), 1)]
    return lambda n: cuts[min(n, 3) - 1]


def test_weights_of_words_and_pairs_equal_a_plain_model(spark):
    texts = sentences(31, 8, words=60) + ["one two one two three", "one two", "two"]
    weights, new_word = word_pairs.learn(make_docs(spark, texts))
    cost = {r.key: r.cost for r in weights.collect()}

    rows = [["", *text.split(), ""] for text in texts]
    pairs = Counter(pair for row in rows for pair in zip(row, row[1:]))
    follows = Counter(word for _, word in pairs)
    pair_cut, word_cut = plain_discounts(pairs), plain_discounts(follows)
    total, left = Counter(), Counter()
    for (before, _), n in pairs.items():
        total[before] += n
        left[before] += pair_cut(n)

    def surprise(before, word):
        n = pairs[before, word]
        alone = (follows[word] - word_cut(follows[word])) / len(pairs)
        return -math.log((n - pair_cut(n) + left[before] * alone) / total[before])

    for chunk in chunks(pa.array(texts)):
        seen = word_pairs.Sequence(chunk)
        keys = np.concatenate([seen.word, seen.pair]).view(np.int64)
        found = (np.bincount(np.tile(seen.text, 2), [cost[int(key)] for key in keys])
                 + new_word * np.bincount(seen.text))
        expected = [sum(map(surprise, row, row[1:])) for row in rows[chunk.first:chunk.first + chunk.count]]
        assert found == pytest.approx(expected)


def test_ngram_probabilities_add_up_to_one(spark):
    surprise = perplexity.train(make_docs(spark, sentences(6, 30)))
    total = np.exp(-surprise.astype(np.float64)).reshape(-1, perplexity.SYMBOLS).sum(1)
    assert abs(total - 1).max() < 0.02


def test_line_counts_equal_brute_force(spark, odd):
    texts = ODD_TEXTS + ["a b c a b c x\na b c a b c x\n\n #1 | <b>", "l1 w\nl2 w\nl1 w\nl1 w"] + sentences(7, 5)
    model = line_quality.fit(pa.array(sentences(8, 5) + ["| x | y\n" * 5] * 5), [1] * 5 + [0] * 5)
    rows = {r.doc_id: r for r in line_quality.apply_line_rules(make_docs(spark, texts), model).collect()}
    for key, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        r = rows[key]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
    assert line_quality.apply_line_rules(odd, model).count() == odd.count()


def test_line_labels_drop_boilerplate():
    menu = "\n".join("Home | News | Shop" for _ in range(20))
    model = line_quality.fit(pa.array(sentences(9, 40) + [menu] * 40), [1] * 40 + [0] * 40)
    share = line_quality.measure(pa.array([sentences(10, 1)[0], menu]), model)[7]
    assert share[0] == 1 and share[1] == 0


def brute_force_groups(texts):
    fold = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate(fold))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return sets, group


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(11)
    texts = list(ODD_TEXTS) + ["ONE", "A b C d", "same words here again " * 401]
    passage = sentences(12, 1, 60)[0]
    for base in sentences(13, 6, 90):
        for edits in (0, 0, 1, 2, 3, 4, 5, 8):
            words = base.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = "changed%d" % rng.randrange(9)
            texts.append(" ".join(words))
    texts += [f"{passage} {tail}" for tail in sentences(14, 25, 14)]
    docs = make_docs(spark, texts)
    sets, group = brute_force_groups(texts)
    rows = near_copies.group_near_copies(docs.union(docs.where("doc_id = 20"))).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert (r.n_shingles, r.component_id, r.kept) == (
            len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)


def test_near_copies_without_an_id_stay_by_themselves(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(None, text), (None, text), (5, text), (3, text), (4, None)],
                                 "doc_id long, text string")
    found = Counter((r.doc_id, r.component_id, r.kept) for r in near_copies.group_near_copies(docs).collect())
    assert found == {(None, None, True): 2, (5, 3, False): 1, (3, 3, True): 1, (4, 4, True): 1}


def test_components_follow_long_paths(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7), (7, 8)]
    found = dict(map(tuple, components.connected(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}


@pytest.mark.parametrize("table_bytes", [bpe.TABLE_BYTES, 200, 0])
def test_bpe_equals_the_tokenizer(spark, odd, monkeypatch, table_bytes):
    monkeypatch.setattr(bpe, "TABLE_BYTES", table_bytes)
    definition = bpe.read_tokenizer()
    plain = Tokenizer.from_str(definition)
    texts = ODD_TEXTS + ["it's <|endoftext|> 'S''s  \n\n x ", "!!<|endoftext|>", "tail  "] + sentences(15, 3)
    docs = make_docs(spark, texts)
    encoded = bpe.encode_texts(docs, definition)
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    back = {r.doc_id: r.text for r in bpe.decode_ids(encoded, definition).collect()}
    digests = {r.doc_id: r for r in bpe.round_trip_digests(docs, definition).collect()}
    for key, text in enumerate(texts):
        assert ids[key] == plain.encode(text or "", add_special_tokens=False).ids
        assert back[key] == (text or "")
        assert digests[key].ids_sha256 == hashlib.sha256(np.array(ids[key], "<u4").tobytes()).hexdigest()
        assert digests[key].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe.encode_texts(odd, definition).count() == odd.count()


def test_the_word_table_holds_the_most_frequent_words(spark, monkeypatch):
    docs = make_docs(spark, ["one two", "one two two three", None]).repartition(3)
    counts = bpe.count_words(docs, bpe.read_tokenizer())
    assert sorted(tuple(r) for r in counts.collect()) == [(" three", 1), (" two", 3), ("one", 2)]
    monkeypatch.setattr(bpe, "TABLE_BYTES", 45)
    table = bpe.word_table(counts, bpe.read_tokenizer())
    assert sorted(r.word for r in table.collect()) == [" two", "one"]


def highest_quotients(votes, seats):
    ranked = sorted((-v / (2 * k + 1), party) for party, v in votes.items() for k in range(seats + 1) if v)
    return Counter(party for _, party in ranked[:seats])


def test_apportionment_equals_ranking_all_quotients(spark):
    rng = random.Random(16)
    for seats in (0, 1, 7, 100, 2000):
        votes = {p: rng.choice((0, 1, 5, 50, 3000)) * rng.random() for p in range(12)}
        parties = spark.createDataFrame([(1, p, v, seats) for p, v in votes.items()],
                                        "g int, party int, votes double, seats int")
        won = {r.party: r.won for r in mixing.apportion(parties, ["g"], "votes", "seats").collect()}
        assert won == {p: highest_quotients(votes, seats)[p] for p in votes}


def test_mix_reaches_targets_within_three_passes(spark, odd):
    texts = sentences(17, 300)
    docs = make_docs(spark, texts, ["a", "a", "a", "a", "b", "c", None])
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 300 and all(0 <= r.taken <= 3 * r.size for r in rows)
    taken = Counter()
    for r in rows:
        taken[r.source_size, r.target] += r.taken
    assert all(abs(n - target) <= 2 * mixing.BLOCK_WORDS for (_, target), n in taken.items())
    assert sorted(map(tuple, rows), key=str) == sorted(
        map(tuple, mixing.mix_sources(docs.repartition(5)).collect()), key=str)
    assert mixing.mix_sources(odd).count() == odd.count()
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_small_sources_reach_their_targets_in_a_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_ROWS", 50)
    docs = make_docs(spark, sentences(19, 2000, 10), [f"s{k}" for k in range(40)])
    taken, target = Counter(), {}
    for r in mixing.mix_sources(docs).collect():
        taken[r.doc_id % 40] += r.taken
        target[r.doc_id % 40] = r.target
    assert all(abs(taken[k] - target[k]) <= mixing.BLOCK_WORDS for k in range(40))


def test_words_beyond_three_passes_go_to_other_cells(spark):
    cells = spark.createDataFrame([(1, 0, 10, 1), (1, 1, 100, 2), (2, 0, 10, 1)],
                                  "source_no int, shard int, cell_size long, won long")
    quota = {(r.source_no, r.shard): r.quota for r in mixing.within_passes(cells).collect()}
    assert quota == {(1, 0): 30, (1, 1): 162, (2, 0): 30}


def test_exact_copies_equal_grouping(spark, odd):
    texts = ["a  b", "a b", "a\tb", " a b", "c", None, "", "c ", "d"] + ["hot text"] * 50
    docs = make_docs(spark, texts)
    key = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = Counter(map(key, texts))
    for r in exact_copies.mark_copies(docs).collect():
        same = [i for i, t in enumerate(texts) if key(t) == key(texts[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (same[0], groups[key(texts[r.doc_id])], r.doc_id == same[0])
        assert r.text_sha256 == hashlib.sha256(key(texts[r.doc_id]).encode()).hexdigest()
    left = exact_copies.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_copies.drop_copies(odd).count() == len({key(t) for t in ODD_TEXTS})


def test_ring_balances_and_keeps_copies_together(spark, odd):
    docs = make_docs(spark, sentences(18, 203) + ["copy"] * 10 + [None])
    rows = ring.assign_shards(docs).collect()
    counts = Counter(r.shard for r in rows)
    assert max(counts.values()) - min(counts.values()) <= 1 and len(counts) == 8
    for shard, n in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    assert len({r.shard for r in rows if 203 <= r.doc_id < 213}) <= 2
    assert ring.assign_shards(odd).count() == odd.count()


@pytest.mark.parametrize("counts", [[(0, 1)], [(7, 500), (2047, 90)], [(p, p % 7) for p in range(0, 2048, 5)]])
def test_ring_equals_walking_clockwise_row_by_row(counts):
    nodes, total = ring.ring_nodes(8), sum(n for _, n in counts)
    room = [total // 8 + (shard < total % 8) for shard in range(8)]
    expected = {}
    for point, n in counts:
        clockwise = [s for p, s in nodes if p >= point] + [s for p, s in nodes if p < point]
        for row in range(n):
            expected[point, row] = shard = next(s for s in clockwise if room[s])
            room[shard] -= 1
    found = {(p, row): s for p, a, b, s, _ in ring.fill_ring(counts, 8) for row in range(a, b)}
    assert found == expected


def test_ring_moves_few_rows_when_a_shard_is_added():
    counts = [(p, 20) for p in range(0, 2048, 8)]
    place = lambda shards: {(p, i): s for p, a, b, s, _ in ring.fill_ring(counts, shards) for i in range(a, b)}
    before, after = place(8), place(9)
    assert sum(before[k] != after[k] for k in before) < 0.6 * len(before)


def test_languages_of_spans(spark, odd):
    en = ["the house and the garden of the king with this thing"] * 5
    de = ["das haus und der garten des königs mit dem ding"] * 5
    ru = ["дом и сад короля с этой вещью"] * 5
    model = languages.fit(pa.array(en + de + ru), ["en"] * 5 + ["de"] * 5 + ["ru"] * 5)
    mixed = en[0] + " " + de[0]
    chunk = next(chunks(pa.array([mixed]), lower=True))
    found = [model.languages[k] for k in languages.label_words(chunk, model)]
    assert found[:10].count("en") >= 9 and found[-9:].count("de") >= 8
    docs = make_docs(spark, ["the king", "der könig und das haus", "король", "...", None, "12"])
    got = [r.lang_pred for r in languages.identify_language(docs, model).orderBy("doc_id").collect()]
    assert got == ["en", "de", "ru", "und", "und", "und"]
    assert languages.identify_language(odd, model).count() == odd.count()


def test_texts_without_a_language_label_stay_in_the_corpus(spark):
    en, de = "the house and the garden of the king", "das haus und der garten des königs"
    docs = make_docs(spark, [en, de, "12 34", None]).withColumn("lang", F.lit(None).cast("string"))
    label = lambda docs: {r.doc_id: r.lang for r in corpus_pipeline.label_languages(spark, docs, "").collect()}
    assert label(docs) == {0: None, 1: None}
    known = make_docs(spark, [en, de], first=10).withColumn("lang", F.when(F.col("doc_id") == 10, "en").otherwise("de"))
    assert label(docs.union(known)) == {0: "en", 1: "de", 10: "en", 11: "de"}


def test_operators_accept_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    definition = bpe.read_tokenizer()
    for result in (exact_copies.mark_copies(empty), exact_copies.drop_copies(empty), ring.assign_shards(empty),
                   mixing.mix_sources(empty), near_copies.group_near_copies(empty),
                   licences.scan_licences(empty), bpe.encode_texts(empty, definition),
                   perplexity.keep_by_perplexity(empty, empty),
                   languages.identify_language(empty, languages.fit_on_sample(empty))):
        assert result.count() == 0


def test_classifiers_generalise(spark):
    """Accuracy on the fifth of the documents that the models have not learned from."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    unseen = docs.where(held_out())
    model = toxicity.fit_on_sample(docs, labels.where(~held_out()))
    judged = toxicity.score_toxicity(unseen, model).join(labels, "doc_id").collect()
    for truth in (0, 1):
        right = [r.predicted == truth for r in judged if r.toxic == truth]
        assert sum(right) > 0.8 * len(right)
    named = languages.identify_language(unseen, languages.fit_on_sample(docs.where(~held_out())))
    right = [r.lang_pred == r.lang for r in named.join(docs.select("doc_id", "lang"), "doc_id").collect()]
    assert sum(right) > 0.98 * len(right)


def test_index_rows_of_signatures_are_made_in_many_tasks(spark):
    """A signature has 60 index rows, so even a small table of them is dealt out."""
    signed = spark.range(100).coalesce(1).selectExpr("id as node", "cast(repeat('ab', 60) as binary) as slots")
    keys = near_copies.index_keys(signed)
    per_task = [r["count"] for r in keys.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 6000 and max(per_task) < 3000
