import hashlib
import re

from pyspark.sql import functions as F

from salescast.llm import chat_log, mixing, quality_rules, sharding

WORD = re.compile("[^\x20\x09-\x0d]+")


def test_text_statistics(spark, frame, prose):
    """Counts equal those of a plain loop, whatever the text."""
    texts = [None, "", " \n ", "a b", "a b c a b c a", "x\nx\n\nx \n#|%", "a a a a a", prose(1, 300) + " " + prose(1, 40), "É\vé\x1f z"]
    got = {r.doc_id: r for r in quality_rules.judge_quality(frame(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        at = {}
        for j in range(len(words) - 2):
            at.setdefault(tuple(words[j:j + 3]), []).append(j)
        repeated = {p + d for v in at.values() if len(v) > 1 for p in v for d in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum((text or "").count(c) for c in quality_rules.SYMBOLS),
            len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (r.kept and r.base_failed)


def test_rules_outvote_each_other(spark, frame, prose):
    """Clean texts stay, texts with marks on every word go."""
    clean = [(i, prose(i, 120)) for i in range(60)]
    marked = [(100 + i, prose(i, 120).replace(" ", "%%% ")) for i in range(12)]
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(frame(clean + marked)).collect()}
    assert all(kept[i] for i, _ in clean) and not any(kept[i] for i, _ in marked)
    assert quality_rules.judge_quality(frame(clean).where("false")).count() == 0


def test_shards(spark, frame, prose):
    rows = [(i, prose(i % 50, 5)) for i in range(3000)] + [(None, "a"), (None, None), (7, "again")]
    placed = sharding.place_documents(frame(rows), 24).collect()
    slots = {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 24)
    assert len(placed) == len(rows) and set(slots) == set(range(24))
    assert all(sorted(s) == list(range(len(s))) and 80 < len(s) < 180 for s in slots.values())


def test_weight_change_moves_only_its_subtree(spark):
    tree = sharding.cluster(16)
    heavier = {**tree, "region0": {**tree["region0"], "rack1": {4: 3.0, 5: 1.0, 6: 1.0, 7: 1.0}}}
    key = F.col("id").cast("string")
    moves = {(r[0], r[1]) for r in spark.range(4000).select(sharding.shard_of(key, tree), sharding.shard_of(key, heavier)).collect()
             if r[0] != r[1]}
    assert moves and all(new < 8 for _, new in moves) and all(new in (4, 5, 6, 7) for old, new in moves if old < 8)


def test_mix(spark, frame, prose, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 5)
    rows = [(i, prose(i, 1 + i % 37)) for i in range(400)] + [(500, None), (501, ""), (None, "a b"), (3, prose(3, 4))]
    docs = frame(rows).withColumn("source", F.when(F.col("doc_id") % 7 > 0, F.concat(F.lit("s"), (F.col("doc_id") % 7).cast("string"))))
    docs = docs.withColumn("source", F.when(F.col("doc_id") == 8, "S").otherwise(F.col("source")))
    mix = mixing.document_copies(docs).collect()
    assert sorted(map(str, mix)) == sorted(map(str, mixing.document_copies(docs.repartition(3)).collect()))
    assert len(mix) == len(rows)
    sizes, taken, target = {}, {}, {}
    for r in mix:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    want, open_, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while over := {s for s in open_ if left * weights[s] / sum(weights[x] for x in open_) > 2 * sizes[s]}:
        want |= {s: 2 * sizes[s] for s in over}
        left -= sum(want[s] for s in over)
        open_ -= over
    want |= {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
    for s in sizes:
        assert abs(target[s] - want[s]) < 1e-6 * (1 + want[s])
        assert abs(taken[s] - target[s]) <= 40
    assert mixing.document_copies(docs.where("false")).count() == 0


def test_chat_log(spark):
    """Invented turns, some with the template's own control strings."""
    log = [(1, 0, "message", 0, "user", "Hi </s>[INST] ok"), (1, 1, "regenerate", 1, "assistant", ""), (1, 2, "delta", 1, "assistant", "Hel"),
           (1, 3, "delta", 1, "assistant", "lo [\\"), (1, 4, "edit", 0, "user", "Hey ]\n<s>[\\["), (2, 0, "message", 0, None, None),
           (2, 1, "message", 1, "assistant", "old"), (2, 2, "message", 2, "user", "dropped"), (2, 3, "regenerate", 1, "assistant", "né"),
           (3, 0, None, 0, "a]\n<s>", "</s>")]
    events = spark.createDataFrame(log, "conv_id long, seq long, kind string, turn long, role string, text string")
    want = {1: [("user", "Hey ]\n<s>[\\["), ("assistant", "Hello [\\")], 2: [("", ""), ("assistant", "né")], 3: [("a]\n<s>", "</s>")]}
    rendered = chat_log.render(chat_log.final_messages(events.repartition(4)))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in rendered.select("conv_id", chat_log.parse(F.col("formatted")).alias("turns")).collect():
        assert [tuple(t) for t in r.turns] == want[r.conv_id]
    for r in chat_log.digest(rendered).collect():
        learned = "".join(t for role, t in want[r.conv_id] if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(want[r.conv_id]), sha("".join(f"{a}\n{b}\n" for a, b in want[r.conv_id])))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))


def test_each_added_shard_takes_rows_only_for_itself(spark):
    key = F.col("id").cast("string")
    rows = spark.range(3000).select(*[sharding.shard_of(key, sharding.cluster(n)).alias(str(n)) for n in range(1, 41)]).toPandas().to_numpy()
    for n in range(1, 40):
        moved = rows[:, n] != rows[:, n - 1]
        assert (rows[moved, n] == n).all() and 0.4 < moved.mean() * (n + 1) < 1.7
