import os
import random
import re

import sentencepiece

from salescast.llm.repeated_passages import remove_repeats
from salescast.llm.token_counts import count_tokens

WORD = re.compile("[^\x20\x09-\x0d]+")


def test_repeats_match_brute_force(spark, frame, prose):
    """Short words from tiny vocabularies give runs, overlaps and repeats of every length."""
    rng = random.Random(5)
    passages = [prose(i, n) for i, n in enumerate((12, 13, 14, 15, 20, 60))] + ["a " * 13, "a b " * 9, "x x y " * 7]
    rows = []
    for i in range(150):
        parts = [prose(1000 + i, rng.randrange(30)), *rng.sample(passages, rng.randrange(4)),
                 " ".join(rng.choice("ab") for _ in range(rng.randrange(40)))]
        rows.append((i, "\n".join(parts)))
    rows += [(200, None), (201, ""), (202, rows[3][1]), (None, rows[3][1])]
    first = {}
    words = {i: WORD.findall(t or "") for i, t in rows if i is not None}
    for i in sorted(words):
        for j in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][j:j + 13]), i)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(frame(rows)).collect()}
    for i, own in words.items():
        gone = {j + d for j in range(len(own) - 12) if first[tuple(own[j:j + 13])] < i for d in range(13)}
        assert got[i] == (len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone)), i
    assert got[None][1] == 0
    assert remove_repeats(frame(rows).where("false")).count() == 0


def test_counts_equal_the_tokenizer(spark, frame, prose):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [None, "", " ", "  ", "a", " a", "a ", "a  ", "a   b\n\n c\td", "<s> </s> <unk>", "▁x▁ y", "日本語 \U0001f600 é", prose(1, 500),
             "The theory  of\r\nwhat\x00 is", "x" * 5000, "a▁  b"]
    rng = random.Random(8)
    texts += ["".join(rng.choices(["▁", " ", "a", "the", "▁of", "\n", "é"], k=rng.randrange(12))) for _ in range(3000)]
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    want = {i: (len((t or "").encode()), len(tokenizer.encode(t or ""))) for i, t in enumerate(texts)}
    for common in (1, 20, 1_000_000):  # all, some and no pre-tokens joined by a shuffle
        counts = count_tokens(frame(list(enumerate(texts))), path, common=common)
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in counts.collect()} == want
    repeated = count_tokens(frame([(None, "one two"), (None, "one two"), (3, None)]), path).collect()
    assert sorted(r.n_tokens for r in repeated) == [0, 2, 2]
    assert count_tokens(frame([]), path).count() == 0
