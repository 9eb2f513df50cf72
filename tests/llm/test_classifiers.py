import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from salescast.llm import passage_attention as P
from salescast.llm import toxicity as T


def test_held_out_toxicity(spark, frame, prose):
    """Invented insults mark toxic texts; unseen texts are told apart."""
    rows = [(i, prose(i, 80) + (" you vile clod, " + prose(i + 999, 20) if i % 4 == 0 else "")) for i in range(400)]
    docs = frame(rows + [(900, None), (901, "")])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = T.fit_on(docs, labels, F.lit(True))
    score = {r.doc_id: r.score for r in T.score_toxicity(docs, model).collect()}
    assert len(score) == 402 and all(0 <= s <= 1 for s in score.values())
    assert all((score[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400))
    assert score[900] == score[901] < 0.7
    assert {r.doc_id for r in T.drop_toxic(docs, model).collect()} == {i for i, s in score.items() if s < 0.7}


def test_swaps_lower_the_weight_of_groups(prose):
    """Made-up labels in which one group is mentioned mostly in toxic texts."""
    texts, label = [], []
    for i in range(400):
        toxic = i % 2
        group = "muslims" if (i % 10 < 8) == bool(toxic) else "christians"
        texts.append(f"{prose(i, 15)} {group} {'vile' if toxic and i % 3 else ''} {prose(i + 7777, 5)}")
        label.append(float(toxic))
    gap = {}
    for fairness in (0.0, 50.0):
        model = T.fit(pa.array(texts), np.array(label), fairness)
        a, b = T._scores(model, pa.array(["the muslims came home", "the christians came home"]))
        gap[fairness] = abs(a - b)
    assert gap[50.0] < 0.5 * gap[0.0]


def test_terms_are_found_in_all_languages_and_beside_marks():
    terms = [term for line in T.IDENTITY_TERMS for term in line]
    assert len(terms) == len(set(terms))
    assert T.swapped("the\n(Women)\tcame") == "the\n(men)\tcame"
    assert T.swapped("Die Frauen, und\n\"Muslime\" kamen") == "Die männer, und\n\"christen\" kamen"
    assert T.swapped("les femmes et les [juifs]") == "les hommes et les [hindous]"
    assert T.swapped("Las mujeres\r\nárabes") == "Las hombres\r\nnegros"
    assert T.swapped("(nobody)\n") is None


def test_attention_gradients(prose):
    texts = pa.array([prose(i, 30 + 40 * i) for i in range(6)])
    model = P.fit(texts, np.array([0, 1, 0, 1, 1, 0.0]))
    text, features = P._all_passages(texts)
    label, weight = np.array([1, 0, 0, 1, 0, 1.0]), np.full(6, 1 / 6)

    def loss():
        s = P._forward(model, text, features)["score"]
        return -(weight * (label * np.log(s) + (1 - label) * np.log(1 - s))).sum()

    exact = P.gradients(model, P._forward(model, text, features), label, weight)
    for name, gradient in exact.items():
        at = tuple(0 if n == 1 else 1 for n in gradient.shape)
        model[name][at] += 1e-5
        up = loss()
        model[name][at] -= 2e-5
        down = loss()
        model[name][at] += 1e-5
        assert abs((up - down) / 2e-5 - gradient[at]) < 1e-5 * (1 + abs(gradient[at])), name


def test_held_out_quality(spark, frame, prose):
    """One spoilt passage makes a text bad."""
    def text(i):
        good = [prose(i * 10 + j, 64) for j in range(4)]
        return " ".join(good if i % 3 else [*good[:3], good[3].replace(" ", "### ")])
    docs = frame([(i, text(i)) for i in range(400)] + [(900, None)])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    score = {r.doc_id: r.score for r in P.score_quality(docs, P.fit_on(docs, labels, F.lit(True))).collect()}
    assert all((score[i] >= 0.7) == (i % 3 > 0) for i in range(300, 400)) and 0 <= score[900] <= 1
