import random

import pytest


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: random words, copies, near copies, shared passages and odd forms."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ba", "Co", "dé", "fi", "gu", "ß") for b in ("", "n", "rt", "st,", "x.", "|")]
    make = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = make(60)
    long = [make(rng.randrange(1, 200)) for _ in range(40)]
    out = [*long, *long[:5], *(x.replace("ba", "BA", 1) for x in long[5:12])]
    out += [f"{make(20)}\n{passage}\t{make(9)}" for _ in range(4)] + [f"{passage} {passage}", make(3000)]
    out += ["ab " * 90, "ab ab cd ab ab cd", "x\n\nx\n x\nx", "one", "two words", " \n\t ", "", None, None,
            "\x00a\x1cb c\x0bd\x85e f", "日本語 テキスト 🎉 İß", "é" * 500, "a\r\nb\r\na\r\n"]
    return out


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as documents, one row twice and one without an id, with columns named like results."""
    rows = [(i, t, (None, "en", "fr")[i % 3], i, f"s{i}", None) for i, t in enumerate(texts)]
    rows += [rows[3], (None, "no id here", "en", 0, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words long, row string, spans string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")
