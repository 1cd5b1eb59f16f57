import re

from sensorflow.llm import decontaminate


def words(text):
    return [(m.start(), m.end(), re.sub("[A-Z]", lambda x: x[0].lower(), m[0])) for m in re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def hits(text, items, width):
    found = words(text)
    names = [w for *_, w in found]
    out = set()
    for item, passage in items:
        own = [w for *_, w in words(passage)]
        size = min(width, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            out |= {(str(item), i, i + size, found[i][0], found[i + size - 1][1]) for i in range(len(names) - size + 1) if names[i : i + size] == own[k : k + size]}
    return out


def test_hits_equal_a_plain_search(spark, documents, no_documents, texts):
    items = [(1, texts[0]), (1, texts[3]), (2, " ".join(words(texts[20])[k][2] for k in range(12))), (3, "Two... WORDS"), (4, "one"), (5, ""),
             (6, None), (7, texts[-8]), (10, "no id here either, in ten words or more than ten"), (11, "日本語")]
    frame = spark.createDataFrame(items, "item_id long, text string")
    for width, most in ((10, 100_000), (4, 30)):
        got = decontaminate.find_passages(documents, frame, width=width, max_patterns=most).select("row.text", "n_words", "n_hit", "hits").collect()
        assert len(got) == documents.count()
        for row in got:
            expected = hits(row.text, items, width)
            assert {tuple(h) for h in row.hits} == expected
            assert row.n_words == len(words(row.text))
            assert row.n_hit == len({i for _, a, b, *_ in expected for i in range(a, b)})
    clean = decontaminate.drop_contaminated(documents, frame)
    assert clean.columns == documents.columns
    assert clean.count() == sum(not hits(r.text, items, 10) for r in documents.collect())
    assert decontaminate.find_passages(no_documents, frame).count() == 0
    assert decontaminate.drop_contaminated(documents, frame.where("false")).count() == documents.count()
