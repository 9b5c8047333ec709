"""Small made-up documents for the corpus operators, with every odd kind of row."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, line int, words string, value long, document string, hash long"


def prose(seed: int, words: int, alphabet: str = "abcdefgh") -> str:
    """Made-up words, some frequent and most rare."""
    r = random.Random(seed)
    return " ".join("the" if r.random() < 0.2 else "".join(r.choice(alphabet) for _ in range(r.randint(3, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def texts():
    base = [prose(k, 60) for k in range(30)]
    near = [b.replace("the", "a", 1) for b in base[:5]]
    lines = ["\n".join([prose(100 + k, 12), prose(7, 15), prose(200 + k, 9)]) for k in range(6)]
    odd = [None, "", " \n\t ", "x", "12 34 !!", "é ü ñ", prose(5, 40_000), "\n\n" + prose(9, 30) + "\n", "the the the the", "a b c d\na b c d e\nA B",
           "end.<|endoftext|>next  <|endoftext|> <|endof text|><|endoftext"]
    return base + near + lines + odd + base[:4] * 3


@pytest.fixture(scope="session")
def documents(spark, texts):
    """Columns beside id and text carry names that the operators use themselves."""
    rows = [(k, t, ("de" if k % 2 else "en") if k % 7 else None, "s", len(t or ""), 1, "w", 2, "d", 3) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
