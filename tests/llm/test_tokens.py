import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorflow.llm import packing, tokens, wavelet
from sensorflow.session import new_work_dir


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(tokens.read_vocabulary())


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_ids_equal_those_of_the_whole_text(tokenizer, texts):
    odd = ["it's <|endoftext|>a b <|ENDOFTEXT|>", "Σίσυφος ΟΔΟΣ, İstanbul K ſ", "x² Ⅷ\x1cz\t\tq", "'s 're 'LL don't IT'S", "A. ́b ¼ ªº ª.", "ẞ ŉ Ǆ J̌ é É."]
    words = tokens.word_ids(tokens.read_vocabulary())
    for text in [*odd, *texts]:
        assert words.ids(text).tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], text


def test_pieces_cover_each_document_and_fill_sequences(documents, no_documents, tokenizer, texts):
    rows = packing.pack_documents(documents, sequence=256).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, {})[r.start] = r
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        at = 0
        while at < len(ids):
            r = by_doc[i][at]
            assert (r.ids_crc32, r.doc_tokens) == (crc(ids[at : at + r.length]), len(ids))
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    total = sum(r.length for r in rows)
    assert len(by_sequence) <= 1.08 * total / 256 + 1
    assert packing.pack_documents(no_documents).count() == 0


def test_patterns_come_close_to_the_least_number_of_sequences():
    rng = np.random.default_rng(2)
    for scale in (0, 1, 3, 100_000):
        demand = np.concatenate([[0], rng.integers(0, scale + 1, 256)])
        plan = packing.plan_sequences(demand)
        sizes = np.repeat(np.arange(257), np.minimum(demand, 50))
        ranks = np.concatenate([np.arange(min(n, 50)) for n in demand]).astype(np.int64)
        filled = np.bincount(plan.sequences(sizes, ranks), sizes) if len(sizes) else np.zeros(1)
        assert filled.max() <= 256
        last = [int(plan.sequences(np.array([s]), np.array([n - 1]))[0]) for s, n in enumerate(demand) if n]
        least = packing.patterns_of(demand, 256)[1].sum() if demand.any() else 0
        assert max(last, default=-1) + 1 <= 1.002 * least + 5


def test_knapsack_equals_trying_all():
    values = np.array([0, 0.1, 0.35, 0.3, 0.72, 0.5, 0.9])
    best, pattern = packing.best_pattern(values, 6)
    assert best == pytest.approx(1.07)
    assert pattern.tolist() == [0, 0, 1, 0, 1, 0, 0]


def test_a_wavelet_matrix_answers_as_the_plain_ids_do():
    rng = np.random.default_rng(4)
    for size in (1, 511, 512, 513, 3000):
        ids = rng.integers(0, 40, size).astype(np.uint16)
        matrix = wavelet.WaveletMatrix.build(ids, 6)
        matrix = wavelet.WaveletMatrix.read(size, 6, matrix.planes.tobytes(), matrix.ones.tobytes())
        assert (matrix.ids() == ids).all()
        for at in rng.integers(0, size, 20).tolist():
            value = int(ids[at])
            assert matrix.access(at) == value
            assert matrix.count(value, at) == (ids[:at] == value).sum()
            assert matrix.occurrence(value, matrix.count(value, at)) == at
        assert matrix.count(63) == 0
        with pytest.raises(IndexError):
            matrix.occurrence(63, 0)


def test_documents_read_back_from_shards(spark, documents, no_documents, tokenizer):
    for docs in (documents, no_documents):
        path = f"{new_work_dir(spark, 'shards')}/ids"
        wavelet.write_shards(docs, path, shard_tokens=1000)
        got = sorted(((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in wavelet.read_documents(spark, path).collect()))
        at, expected = 0, []
        for r in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or "")):
            ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
            expected.append((at, r.doc_id, len(ids), crc(ids)))
            at += len(ids)
        assert got == expected
