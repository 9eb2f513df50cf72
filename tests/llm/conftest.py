import random

import pytest


def words(seed: int, n: int) -> str:
    """Invented prose: ``n`` words over a vocabulary of 4,000."""
    rng = random.Random(seed)
    return " ".join("w" + "".join("aeioulnrst"[int(d)] for d in str(rng.randrange(4000))) for _ in range(n))


@pytest.fixture(scope="session")
def prose():
    return words


@pytest.fixture(scope="session")
def frame(spark):
    """Documents from (doc_id, text) pairs, with every other column of the table."""
    def build(rows):
        return spark.createDataFrame([(i, t, None if i == 1 else "en", "s" + str((i or 0) % 3), len(t or "")) for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long")
    return build
