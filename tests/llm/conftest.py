import random

import pytest

WORDS = [a + b for a in "b c d f g h k l m n p r s t v z".split() for b in ("an", "o", "el", "ira", "umi")]


@pytest.fixture
def prose():
    """Made-up texts: ``prose(n)`` has n words."""
    rnd = random.Random(4)
    return lambda n: " ".join(rnd.choice(WORDS) for _ in range(n))


ODD_TEXTS = [None, "", " \t\n ", "ß…é 漢字 🙂", "x" * 50_000, "Word " * 20_000, "one", "!!! ??? ..."]


@pytest.fixture
def odd_documents(spark):
    """Nulls in every column, empty and very long texts, repeated rows and ids, clashing column names."""
    rows = [(i, t, "en", "s", 0, "k", 1.5, 7) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[3], rows[6], (3, "another text of id three", None, None, None, None, None, None)]
    rows += [(None, None, None, None, None, None, None, None), (None, "one", "en", "s", 3, "k", 0.0, 0)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, key string, score double, size long"
    )


@pytest.fixture
def plain_shuffles(spark):
    """Joins by shuffle over eight partitions, as large tables have them."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)
