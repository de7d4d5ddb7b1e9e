import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, label string, document string, place string"


def sentence(seed: int, words: int, start: str = "w") -> str:
    rng = random.Random(seed)
    return " ".join(f"{start}{rng.randrange(10_000)}" for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up documents: nulls, blanks, repeats, near copies, shared passages, a very long text, clashing column names."""
    base, passage = sentence(1, 200), sentence(2, 60, "p")
    near = base.split()
    near[100] = "changed"
    texts = [base, base, " ".join(near), base.upper(), None, "", " \n\t ", "one", "One", "two words", sentence(3, 30_000),
             f"{sentence(4, 80)}\n{passage}", f"{sentence(5, 80)}\n{passage}\n{sentence(6, 20)}", "1234 !!", "É é <|endoftext|> 🙂\x1c x"]
    rows = [(i, text, "xx" if i % 2 else None, None, "a", "b", "c") for i, text in enumerate(texts)]
    return [*rows, rows[0], (None, base, None, None, None, None, None), (7, "another text under a used id", "xx", "s", "a", "b", "c")]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
