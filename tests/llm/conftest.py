"""Documents made up for the tests: invented prose and odd rows."""

import random

import pytest

SCHEMA = "doc_id long, text string, key string, n_rows long, row long"


def made_up_texts():
    """Invented prose with copies, near copies, shared passages, and empty or missing texts."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéßnrst", k=rng.randint(2, 7))) for _ in range(600)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    shared = prose(40)
    texts = [prose(rng.randint(1, 200)) for _ in range(40)]
    texts += [f"{prose(30)}\n{shared}\n{prose(30)}." for _ in range(8)]
    texts += [texts[3], texts[3], texts[45] + " end", prose(5000), shared + " " + shared]
    return [*texts, None, "", " \n\t ", "One", "ONE", "a\x00b c"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 + 1, t, "clash", None, 7) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}
