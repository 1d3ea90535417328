import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, spans string, bucket string"


@pytest.fixture(scope="session")
def as_docs(spark):
    """Documents from texts by doc_id, with extra columns whose names operators also use."""

    def build(texts):
        rows = [(key, text, None, "s", None if text is None else len(text), "x", None, "y") for key, text in texts]
        return spark.createDataFrame(rows, SCHEMA)

    return build


@pytest.fixture(scope="session")
def prose():
    """Random texts made up for the tests, always the same ones."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdeéñß") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    return lambda n: " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts(prose):
    """Null, empty, blank and wordless texts, one word, a very long text, and a text twice."""
    return [(901, None), (902, ""), (903, " \t\n"), (904, "...!?"), (905, "word"), (906, prose(30_000)), (907, "Same text, TWICE here"), (908, "Same text, TWICE here")]
