import os

import corpus_pipeline
from salescast.llm.decontamination import find_leaks, read_benchmark


def test_leaks(spark, frame, prose):
    """Made-up passages, copied exactly, with other breaks and case, and with few or many changed characters."""
    items = [prose(i, 20 + i) for i in range(12)]
    few, many = list(items[3]), list(items[4])
    for i in range(5, len(few), 40):
        few[i] = "#"
    del few[50]
    for i in range(5, len(many), 9):
        many[i] = "#"
    rows = [(1, items[0]), (2, f"{prose(50, 300)}\n{items[1].upper()} {prose(51, 10)}"), (3, items[2].replace(" ", "\n  ") + " " + items[0]),
            (4, prose(52, 99) + " " + "".join(few)), (5, "".join(many)), (6, items[5][:len(items[5]) // 2]), (7, None), (8, ""), (9, prose(53, 2000))]
    benchmark = read_benchmark(spark.createDataFrame([*enumerate(items), (50, None), (51, "short")], "item_id long, text string"))
    found = {(r.doc_id, r.item_id): r.n_edits for r in find_leaks(frame(rows), benchmark).collect()}
    assert set(found) == {(1, 0), (2, 1), (3, 0), (3, 2), (4, 3)}
    assert found[4, 3] == 1 + len(range(5, len(items[3]), 40)) and found[1, 0] == 0
    assert find_leaks(frame(rows).where("false"), benchmark).count() == 0


def test_short_passages(spark, frame):
    """One changed character in twenty may lie anywhere in a short passage, and long ones don't need a match of their own."""
    items = {1: "the quick red fox ran", 2: "seven kites", 3: "zebra", 4: "of"}
    benchmark = read_benchmark(spark.createDataFrame(list(items.items()), "item_id long, text string"))
    rows = [(i, f"xx {items[1][:i]}#{items[1][i + 1:]} yy") for i in range(len(items[1]))]
    rows += [(50, "Seven\n kites!"), (51, "seven kitos"), (52, "a zebra of"), (53, "the quack red fox run")]
    found = {(r.doc_id, r.item_id) for r in find_leaks(frame(rows), benchmark).collect()}
    assert found == {(i, 1) for i in range(len(items[1]))} | {(50, 2), (52, 3)}


def test_stages(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{data}/documents.parquet")
    columns, seen = docs.columns, {r.doc_id for r in docs.collect()}
    sharded = corpus_pipeline.run(spark, data)
    assert sharded.columns == [*columns, "shard"]
    rows = sharded.collect()
    assert rows and {r.doc_id for r in rows} <= seen and {r.shard for r in rows} <= set(range(24))


def test_stages_against_plain_versions(spark, prose, tmp_path):
    """Every stage removes what it should and nothing else, also among columns named like its own."""
    hateful = "you worthless idiot scum get lost "  # made up, as are the labels
    texts = {i: prose(i, 60 + i % 50) + (" " + hateful * 3 if i % 4 == 0 else "") for i in range(240)}
    leak = prose(9001, 40)
    texts |= {300 + i: texts[2 * i + 1] if i % 2 else texts[2 * i + 1] + " tail" for i in range(40)}
    texts |= {400 + i: prose(5000 + i, 50) + " " + leak for i in range(10)} | {500: None, 501: ""}
    extra = ["_id", "_text_key", "_mix_key", "_copy", "copies", "shard", "key", "component"]
    docs = spark.createDataFrame([(i, t, f"s{i % 3}", *[i + j for j in range(len(extra))]) for i, t in texts.items()],
                                 "doc_id long, text string, source string, " + ", ".join(f"{c} long" for c in extra))
    data = str(tmp_path)
    docs.write.parquet(f"{data}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(240)], "doc_id long, quality int, toxic int").write.parquet(f"{data}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{data}/benchmark.parquet")
    given, kept = docs, set(texts)
    copies = {300 + i for i in range(40)}
    gone = {"toxicity": {i for i in kept if texts[i] and hateful in texts[i]}, "near_duplicates": copies,
            "decontamination": set(range(400, 410))}
    for name, step in corpus_pipeline.STAGES:
        out = corpus_pipeline.stage(step(spark, given, data), name)
        rows = out.collect()
        assert all(tuple(r[c] for c in extra) == tuple(r.doc_id + j for j in range(len(extra))) for r in rows)
        assert all(r.text == texts[r.doc_id] for r in rows)
        if name in gone:
            kept -= gone[name]
            assert {r.doc_id for r in rows} == kept and len(rows) == len(kept), name
        elif name == "mixing":
            assert {r.doc_id for r in rows} <= kept and len(rows) > len(kept)
            mixed = sorted(r.doc_id for r in rows)
        else:
            assert sorted(r.doc_id for r in rows) == mixed and out.columns == [*docs.columns, "shard_"] and {r.shard_ for r in rows} == set(range(24))
        given = out
