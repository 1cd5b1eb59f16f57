import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from sensorflow.llm import alignment


@pytest.fixture(scope="module")
def known():
    return alignment.Vocabularies(*alignment.read_vocabularies())


@pytest.fixture(scope="module")
def plain():
    """Tokens of a space and the text as (id, bytes), by each library on the whole text."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(x): x for x in printable} | {chr(256 + n): x for n, x in enumerate(x for x in range(256) if x not in printable)}

    def tokens(text):
        x = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        y = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
        given = b" " + text.encode()
        return (x, y) if text and all(b"".join(t[1] for t in side) == given for side in (x, y)) else ([], [])

    return tokens


ODD = ["a  b", " a", "a ", "  ", "a\n b\n\n c \nd", "a▁b", "</s> <|endoftext|><unk> <0x0A>", "\x00", "é ﬁ � a\xa0b", "don't 'S it's 12a3", "a" * 700,
       "x\t\t y", "a\n \nb c\n ", "a\n b \n\n c\n", "🎉🎉 日本語テキスト", "  　z"]


def test_tokens_equal_those_of_the_whole_text(known, plain, texts):
    for text in [*ODD, *texts]:
        a, b = plain(text or "")
        assert [ids.tolist() for ids in known.encode(text or "")] == [[i for i, _ in a], [i for i, _ in b]], text


def groups(a, b):
    """Ids of each group, cut where tokens of both sides end."""
    ends = []
    for side in (a, b):
        at, out = 0, {}
        for i, data in side:
            at += len(data)
            out[at] = i
        ends.append(out)
    cuts = sorted({*ends[0]} & {*ends[1]})
    return [tuple([i for end, i in side.items() if low < end <= high] for side in ends) for low, high in zip([0, *cuts], cuts)]


def test_links_and_counts_equal_plain_ones(spark, plain, texts, documents, no_documents, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 2000)
    extra = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    docs = documents.unionByName(extra, allowMissingColumns=True)
    rows = docs.select("doc_id", "text").collect()
    by_text = {r.text: groups(*plain(r.text or "")) for r in rows}
    linked = {t: [(x, y) for a, b in g for x in a for y in b] for t, g in by_text.items()}
    held, best = {}, {}
    for r in rows:
        for pair in {*linked[r.text]}:
            held[pair] = held.get(pair, 0) + 1
    for (x, _), n in held.items():
        best[x] = max(best.get(x, 0), n)
    got = alignment.align(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        found, links = by_text[r.row.text], linked[r.row.text]
        assert r.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found))
        assert (r.n_links, r.count_sum) == (len(links), sum(held[p] for p in links))
        assert r.n_best == sum(held[p] == best[p[0]] for p in links)
    assert alignment.align(no_documents).count() == 0
