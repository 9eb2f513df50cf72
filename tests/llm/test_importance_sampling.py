"""Importance resampling against a plain version, and its parts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from salescast.llm.importance_sampling import crc32_of, resample


def plain(docs, target, percent, least, runs):
    def features(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10000
                            for k in range(runs[0], runs[1] + 1) for i in range(len(words) - k + 1)]
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(features(text)[1])
    for text in target:
        t.update(features(text)[1])
    S, T = sum(s.values()), sum(t.values())
    out, pool = [], []
    for i, text in docs:
        n, found = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([i, n, len(found), weight, score, None])
        if n >= least:
            pool.append(out[-1])
    pool.sort(key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    for rank, row in enumerate(pool[:len(pool) * percent // 100], 1):
        row[5] = rank
    return sorted(map(tuple, out), key=str)


@pytest.mark.parametrize("runs,stride", [((1, 1), 3), ((1, 3), 10_000), ((2, 2), 7)])
def test_against_plain_version(spark, frame, prose, runs, stride):
    rng = random.Random(3)
    docs = [(i, prose(i, rng.randrange(60))) for i in range(400)]
    docs += [(500, None), (501, ""), (502, "-- ,,"), (503, "Ünï Çödé 世界 " * 9 + "x" * 500), (504, "a"), (7, docs[7][1]), (7, docs[7][1]), (None, docs[9][1])]
    target = [prose(i, 50) for i in range(20)] + [None, ""]
    found = resample(frame(docs), spark.createDataFrame([(t, "clash") for t in target], "text string, score string"), 40, 20, runs, stride=stride)
    assert sorted(map(tuple, found.collect()), key=str) == plain(docs, target, 40, 20, runs)


def test_empty_tables_and_very_long_text(spark, frame):
    none = spark.createDataFrame([], "text string")
    assert resample(frame([]), none).count() == 0
    row = resample(frame([(1, "Word " * 700_000)]), none, percent=100).first()
    assert (row.n_features, row.rank) == (700_000, 1)


def test_checksums_of_ranges():
    data = bytes(random.Random(1).randbytes(5000))
    start = np.array([0, 10, 4, 4999, 70, 300])
    end = np.array([0, 11, 68, 5000, 3000, 364])
    before = np.array([0, 5, 6, 7, 8, 9], np.uint32)
    found = crc32_of(np.frombuffer(data, np.uint8), start, end, before)
    assert found.tolist() == [zlib.crc32(data[a:b], int(c)) for a, b, c in zip(start, end, before)]
