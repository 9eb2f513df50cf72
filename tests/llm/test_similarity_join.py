import os
import re

import numpy as np
import pyarrow as pa
import pytest

from salescast.llm import similarity_join as J
from salescast.llm.hashing import text_chunks

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingles(text, k):
    w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} if w else set()


def brute_force(rows, k, percent):
    sets = [(i, shingles(t, k)) for i, t in rows]
    label = {i: i for i, _ in sets}
    for n, (a, x) in enumerate(sets):
        for b, y in sets[:n]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((label[a], label[b]))
                label = {i: low if v == high else v for i, v in label.items()}
    return {i: (len(s), label[i]) for i, s in sets}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_matches_brute_force(spark, frame, prose):
    rows = []
    for i in range(40):
        base = prose(i, 60 + i).split()
        for j in range(4):
            text = list(base)
            for cut in range(j * 2):
                text[(cut * 17 + i) % len(text)] = f"new{i}.{cut % (j + 1)}"
            rows.append((len(rows), " ".join(text)))
    rows += [(900, None), (901, ""), (902, " \t\n"), (903, "One two"), (904, "one TWO"), (905, "É é"), (906, "é é"),
             (907, rows[0][1].upper()), (908, rows[5][1])]
    for k, percent in ((4, 85), (5, 80)):
        assert result(J.similar_documents(frame(rows), k, percent)) == brute_force(rows, k, percent)


def test_chain_of_blocks(spark, frame, prose, monkeypatch):
    """A family too large for one task is searched in pairs of blocks, with the same links."""
    base = prose(7, 100).split()
    rows = [(i, " ".join([*base[i:], *(f"x{j}" for j in range(i))])) for i in range(30)]
    monkeypatch.setattr(J, "FAMILY_SHINGLES", 300)
    whole = J.similar_documents(frame(rows), 4, 85)
    assert result(whole) == brute_force(rows, 4, 85)
    sets = {i: shingles(t, 4) for i, t in rows}
    links = {i: sum(i != j and 100 * len(sets[i] & s) >= 85 * len(sets[i] | s) for j, s in sets.items()) for i in sets}
    assert {r.doc_id: r.n_links for r in whole.collect()} == links


def test_odd_rows(spark, frame):
    df = frame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (4, None)])
    found = sorted(((r.doc_id, r.component_id) for r in J.similar_documents(df).collect()), key=str)
    assert found == [(3, 3), (3, 3), (4, 4), (None, None)]
    assert J.similar_documents(df.where("false")).count() == 0


def test_repeated_ids(spark, frame, prose):
    """Rows with one id, or none, count as the documents they are; one row of each group stays."""
    a, b, c = prose(1, 100), prose(2, 100), prose(3, 100)
    rows = [(5, a)] * 3 + [(6, a + " end"), (5, b), (None, b), (None, c), (None, c), (None, c + " end"), (8, None), (8, None)]
    links = {(r.doc_id, r.n_links) for r in J.similar_documents(frame(rows)).collect()}
    assert links == {(5, 1), (6, 1), (5, 0), (None, 0), (None, 1), (8, 0)}
    kept = J.one_of_each_group(frame(rows)).collect()
    assert sorted(((r.doc_id, r.text) for r in kept if r.text and r.doc_id)) == sorted([(5, a), (5, b)])
    assert len([r for r in kept if r.doc_id is None]) == 1 and len([r for r in kept if r.doc_id == 8]) == 2


def test_search_finds_all_links():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 50))) for _ in range(200)]
    sets += [s[rng.random(len(s)) > 0.08] for s in sets]
    row = np.concatenate([np.full(len(s), i) for i, s in enumerate(sets)])
    found = {frozenset((int(q), int(r))) for q, rs in J.search_links(row, np.concatenate(sets).astype(np.uint64), len(sets), 70)
             for r in rs}
    want = {frozenset((i, j)) for i in range(len(sets)) for j in range(i)
            if len(sets[i]) and 100 * len(np.intersect1d(sets[i], sets[j])) >= 70 * len(np.union1d(sets[i], sets[j]))}
    assert found == want


def test_words_are_those_of_the_pattern():
    texts = ["Ab  cd\x0b\x0cef\r\n", None, "", "é x y z", "\x1fa\x1c b", "last"]
    (at, words), = text_chunks(pa.array(texts))
    assert at == 0
    own = [bytes(words.data[s:e]).decode() for s, e in zip(words.start, words.end)]
    assert own == [w for t in texts for w in WORD.findall(t or "")]
    assert list(words.counts) == [len(WORD.findall(t or "")) for t in texts]
