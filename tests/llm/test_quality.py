import re
from collections import Counter
from math import comb

import pytest

from sensorflow.llm import quality


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len({*lines}), len(repeated))


def test_measures_equal_a_plain_count(documents, no_documents):
    got = quality.text_measures(documents).select("row.doc_id", "row.text", *[f.split()[0] for f in quality.MEASURES.split(", ")]).collect()
    assert len(got) == documents.count()
    for row in got:
        assert tuple(row)[2:] == measures(row.text), row.text
    assert quality.text_measures(no_documents).count() == 0


def test_binomial_tail_is_exact():
    for k, n, p in ((0, 10, 0.1), (3, 50, 0.02), (7, 7, 0.5), (20, 300, 0.05)):
        assert quality.at_most(k, n, p) == pytest.approx(sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))


def test_cutoffs_keep_good_documents_and_reject_what_lies_above(spark):
    words = [f"w{i}" for i in range(80)]
    good, bad = " ".join(words), " ".join(x + "#*" for x in words)
    rows = [(i, good if i % 4 else bad, "en" if i % 2 else None) for i in range(16_000)] + [(-1, bad, "xx"), (-2, "short", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 16_000)] + [(None, 1), (3, 1), (5, None)], "doc_id long, quality int")
    measured = quality.text_measures(docs, columns=["doc_id", "lang"])
    kept = {r.doc_id: r.kept for r in quality.judge(measured, quality.choose_cutoffs(measured, labels)).select("row.doc_id", "kept").collect()}
    assert len(kept) == len(rows)
    assert all(kept[i] == (i % 4 > 0) for i in range(16_000))
    assert kept[-1] and not kept[-2]  # no labels of its stratum: only the base decides


def test_without_labels_only_the_base_decides(documents, no_documents, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for docs in (documents, no_documents):
        measured = quality.text_measures(docs)
        judged = quality.judge(measured, quality.choose_cutoffs(measured, labels))
        assert judged.where("kept = base_failed").count() == 0
        assert judged.count() == docs.count()
