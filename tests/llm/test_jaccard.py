import random
import re

import numpy as np
import pytest

from sensorflow.llm import jaccard


def ngrams(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def reachable(sets, percent=85):
    """The smallest id that links lead to, by trying all pairs."""
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in sets}


@pytest.fixture(scope="module")
def variants():
    """Made-up texts that drift apart word by word, so that links form chains, and texts made of shared passages."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdeF") for _ in range(4))
    out, passages = [], [" ".join(word() for _ in range(30)) for _ in range(6)]
    for length in (5, 12, 40, 200):
        for _ in range(3):
            words = [word() for _ in range(length)]
            for _ in range(25):
                words[rng.randrange(length)] = word()
                out.append(" ".join(words))
    out += [" ".join(rng.sample(passages, 4)) for _ in range(40)] + [f"{passages[0]} {passages[1]} {word()}" for _ in range(30)]
    return out


@pytest.mark.parametrize("tree_ngrams", [jaccard.TREE_NGRAMS, 900])
def test_components_equal_all_pairs(spark, texts, variants, tree_ngrams):
    every = [*texts, *variants]
    docs = spark.createDataFrame([*enumerate(every), (None, every[0]), (3, every[3])], "doc_id long, text string").repartition(3)
    sets = {i: ngrams(t) for i, t in enumerate(every)}
    expected = reachable(sets)
    rows = jaccard.similar_documents(docs, tree_ngrams=tree_ngrams).collect()
    assert len(rows) == len(every) + 2
    assert len(set(expected.values())) < len(every) - 50
    assert {r.doc_id: (r.n_ngrams, r.component_id) for r in rows if r.doc_id is not None} == {i: (len(sets[i]), expected[i]) for i in sets}


def test_odd_tables(spark, documents, no_documents):
    assert jaccard.similar_documents(no_documents).count() == 0
    assert jaccard.similar_documents(documents).count() == documents.count()


def test_the_tree_rules_out_no_linked_set():
    rng = np.random.default_rng(3)
    base = [np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64)) for n in rng.integers(1, 300, 40)]
    sets = base + [np.unique(np.concatenate([s[rng.random(len(s)) > 0.1], rng.integers(0, 99, 3).astype(np.uint64)])) for s in base for _ in range(8)]
    tree, ruled_out = jaccard.Tree(sets), 0
    for i, a in enumerate(sets):
        near = {*tree.near(i, 85).tolist()}
        assert near >= {j for j, b in enumerate(sets) if 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b))}
        ruled_out += len(sets) - len(near)
    assert ruled_out > 0.5 * len(sets) ** 2
