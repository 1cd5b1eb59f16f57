import random
import re

import xxhash

from sensorflow.llm import simhash
from sensorflow.llm.components import components


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def reachable(nodes, linked):
    """Smallest node reachable from each, by trying all pairs."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_groups_equal_all_pairs(documents, no_documents, texts):
    prints = {i: fingerprint(t) for i, t in enumerate(texts)}
    expected = reachable(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert len(set(expected.values())) < len(texts) - 8
    got = simhash.near_duplicates(documents).collect()
    assert len(got) == documents.count()
    for row in got:
        if row.doc_id is not None:
            assert (row.fingerprint, row.component_id) == (prints[row.doc_id], expected[row.doc_id])
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(expected.values()))
    assert kept.where("doc_id is null").count() == 1
    assert simhash.near_duplicates(no_documents).count() == simhash.drop_near_duplicates(no_documents).count() == 0


def test_pairs_are_found_at_every_distance(spark):
    rng = random.Random(3)
    nodes = {rng.getrandbits(64) - (1 << 63) for _ in range(40)} | {0, -1, 1 << 62, -(1 << 63)}
    for n in [*nodes]:
        for k in range(1, 7):
            x = n & (1 << 64) - 1
            for b in rng.sample(range(64), k):
                x ^= 1 << b
            nodes.add(x - (1 << 64) if x >> 63 else x)
    frame = spark.createDataFrame([(n,) for n in nodes], "fingerprint long")
    for distance in (0, 1, 3, 5):
        got = {(r.a, r.b) for r in simhash.close_pairs(frame, distance).collect()}
        assert got == {(a, b) for a in nodes for b in nodes if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}


def test_pairs_in_crowded_buckets_are_all_found(spark):
    rng = random.Random(5)
    nodes = {5 << 32 | sum(1 << b for b in rng.sample(range(32), 3)) for _ in range(150)}  # one upper half
    nodes |= {n ^ 1 << 40 for n in [*nodes][:40]} | {rng.getrandbits(63) for _ in range(50)}
    frame = spark.createDataFrame([(n,) for n in nodes], "fingerprint long")
    for distance in (2, 3, 4):
        got = {(r.a, r.b) for r in simhash.close_pairs(frame, distance, crowded=20).collect()}
        assert got == {(a, b) for a in nodes for b in nodes if a < b and (a ^ b).bit_count() <= distance}


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 5), (300, None), (161, 160), (160, 161)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 160)} | {161: 160}
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0
