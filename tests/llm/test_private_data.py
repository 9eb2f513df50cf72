"""Personal data: the rules against their patterns, and what the trees add.  All addresses and numbers are made up."""

import random
import re
import time

import pytest

from salescast.llm import private_data as P
from salescast.llm.queries import private_spans

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def plain(text):
    def holds(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == P.IP:
            return all(int(p) <= 255 for p in found.split("."))
        if kind == P.CARD:
            doubled = "".join(d if i % 2 == 0 else str(2 * int(d)) for i, d in enumerate(reversed(digits)))
            total = sum(sum(map(int, str(2 * int(d)))) if i % 2 else int(d) for i, d in enumerate(reversed(digits)))
            return 12 <= len(digits) <= 19 and total % 10 == 0 and bool(doubled)
        return kind == P.EMAIL or 9 <= len(digits) <= 15
    return sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if holds(k, m.group()))


def test_rules_equal_their_patterns():
    rng = random.Random(2)
    pieces = ["a", "b.", "@", "@x.y", ".", "1", "12", "255", "256", "4111111111111111", " ", "-", "+1", "(", ")", "+", "_", "é", "٣", "000001", "1.2.3.4"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(25)))
        assert P.rule_spans(text) == plain(text), text


def test_long_runs_take_proportionate_time():
    start = time.time()
    for text in ("1" * 300_000, "a" * 300_000, "1.2." * 80_000, "1 " * 100_000, "a@" * 100_000, "(at)" * 50_000):
        P.all_spans([text], None)
        for _ in P.proposed_spans(text):
            pass
    assert time.time() - start < 60


@pytest.fixture(scope="module")
def judge(spark, frame, prose):
    return P.fit_on(frame([(i, prose(i, 200)) for i in range(400)]))


def test_adds_what_runs_into_a_neighbour(judge):
    text = "call +1 (269) 555-3296 4524132264652876 now, or jane (at) mail (dot) com"
    (base, spans), = P.all_spans([text], judge)
    assert base == [] and [text[s:e] for s, _, e in spans] == ["+1 (269) 555-3296", "4524132264652876", "jane (at) mail (dot) com"]
    assert P.redacted(text, spans) == "call [PHONE] [CARD] now, or [EMAIL]"


def test_held_out_accuracy(judge, prose):
    rows = [(x, label) for i in range(60) for x, label in P.examples(prose(1000 + i, 200), 10_000 + i)]
    x, label = P.np.array([r[0] for r in rows], float), P.np.array([r[1] for r in rows])
    chosen = judge.score(x) >= judge.thresholds[x[:, 0].astype(int)]
    assert label[chosen].mean() > 0.95 and chosen[label == 1].mean() > 0.75


def test_clean_text_is_left_alone(judge, prose):
    texts = [prose(i, 300) + " token = 7602ad27cf5550de1c91 in 1999, 12.5% of 1,000,000 (at) home" for i in range(50)]
    assert all(spans == [] for _, spans in P.all_spans(texts, judge))


def test_odd_rows(spark, frame, judge):
    docs = frame([(1, None), (2, ""), (3, "a@b.c"), (3, "a@b.c"), (None, "x " * 1_100_000 + "1.2.3.4")])
    rows = sorted(map(tuple, private_spans(docs, judge).select("doc_id", "n_email", "n_ip", "spans").collect()), key=str)
    assert rows == sorted([(1, 0, 0, ""), (2, 0, 0, ""), (3, 1, 0, "email:0:5"), (3, 1, 0, "email:0:5"), (None, 0, 1, "ip:2200000:2200007")], key=str)
    clean = P.redact(docs.where("doc_id = 3 or text is null"), judge)
    assert clean.columns == docs.columns and {r.text for r in clean.collect()} == {None, "[EMAIL]"}
    assert P.fit_on(frame([])) is None and private_spans(frame([]), None).count() == 0
