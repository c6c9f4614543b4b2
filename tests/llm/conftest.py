import random

import pytest

WORDS = "alpha beta gamma delta river stone cloud garden window silver copper forest meadow harbour lantern".split()


@pytest.fixture(scope="session")
def prose():
    """prose(n, seed): n made-up words."""
    return lambda n, seed: " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="session")
def documents(spark):
    """documents(rows): a table of (doc_id, text) with an extra column whose name an operator uses itself."""
    return lambda rows: spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, score string")
