import random
import re
from collections import Counter

import numpy as np
import pytest

from sensorflow.llm import substrings


def kept(texts, width):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + width]) for w in split for i in range(len(w) - width + 1))
    out = []
    for words in split:
        gone = {i + k for i in range(len(words) - width + 1) if seen[tuple(words[i : i + width])] > 1 for k in range(width)}
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


@pytest.mark.parametrize(("width", "block", "names"), [(35, 1 << 22, 4_000_000), (35, 3000, 400), (12, 9000, 700), (5, 9000, 1 << 20), (1, 9000, 700)])
def test_what_remains_equals_a_plain_search(documents, no_documents, monkeypatch, width, block, names):
    monkeypatch.setattr(substrings, "BATCH_BYTES", block)
    monkeypatch.setattr(substrings, "BUCKET_NAMES", names)
    got = substrings.remove_repeats(documents, width=width).select("row.text", "n_words", "n_removed", "kept").collect()
    assert len(got) == documents.count()
    assert [tuple(r)[1:] for r in got] == kept([r.text for r in got], width)
    assert substrings.remove_repeats(no_documents).count() == 0


def test_random_passages_in_random_places(spark):
    rng = random.Random(8)
    passages = [[rng.choice("abcdefgh" if i % 2 else "ab") for _ in range(rng.randrange(30, 50))] for i in range(40)]
    texts = []
    for _ in range(300):
        words = []
        for _ in range(rng.randrange(4)):
            words += [f"w{rng.randrange(50)}" for _ in range(rng.randrange(30))] + rng.choice(passages)[rng.randrange(3) :] + ["x"] * rng.choice((0, 0, 2, 50))
        texts.append(" ".join(words))
    frame = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    got = substrings.remove_repeats(frame).select("row.text", "n_words", "n_removed", "kept").collect()
    assert [tuple(r)[1:] for r in got] == kept([r.text for r in got], 35)
    assert sum(r.n_removed for r in got) > 1000


def test_equal_passages_are_divided_alike_inside():
    rng = np.random.default_rng(6)
    passage = rng.integers(0, 9, 200).astype(np.uint64)
    passage = passage[np.concatenate([[True, True], (passage[2:] != passage[1:-1]) | (passage[1:-1] != passage[:-2])])]
    found = []
    for _ in range(50):
        before, after = (rng.integers(0, 9, rng.integers(0, 30)).astype(np.uint64) for _ in range(2))
        words = np.concatenate([before, passage, after])
        symbols, at = substrings.symbols_of(words, np.zeros(len(words), int))
        at -= len(before)
        inside = np.flatnonzero((at >= 8) & (at <= len(passage) - 8))
        found.append((at[inside].tolist(), symbols[inside[:-1]].tolist()))
    assert all(f == found[0] for f in found)
    assert np.diff(found[0][0]).max() <= 8
