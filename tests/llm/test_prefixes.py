import hashlib
import random

from sensorflow.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def trie(conversations):
    """Every prefix of every conversation, by trying all. conversations: lists of (role, text) by id."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out, parents = {}, {p[:-1] for p in members if p}
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        childless = [p for p in below if p not in parents]
        ends = sorted(c for c in convs if len(conversations[c]) == len(prefix))
        out[min(convs), len(prefix)] = (
            min(members[prefix[:-1]]) if prefix else None, len(convs), sum(len(p) == len(prefix) + 1 for p in below), len(childless),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return out


def found(frame):
    rows = frame.collect()
    out = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(out) == len(rows)
    return out


def test_nodes_equal_those_of_every_prefix(spark):
    rng = random.Random(2)
    conversations, pool = {}, [[]]
    for c in range(150):
        turns = list(rng.choice(pool))[: rng.randrange(0, 40)]
        turns += [(rng.choice(["user", "é", ""]), rng.choice(["", "a", "ü", "ab", "b"])) for _ in range(rng.randrange(0, 9))]
        pool.append(turns)
        conversations[c * 1_000_003 % 900_001] = turns
    conversations |= {10_000_000 + i: conversations[0] for i in range(40)} | {-5: [("user", "a")], 7: []}
    rows = [(c, t, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,), (7,)], "conv_id long")
    turns = spark.createDataFrame([*rows, (None, 1, "user", "left out", "x")], SCHEMA)
    assert max(map(len, conversations.values())) > 3 * prefixes.WIDTH
    assert found(prefixes.node_digests(turns, ids)) == trie(conversations)


def test_turns_without_number_come_first_and_repeats_count(spark):
    rows = [(1, 3, "user", "c", ""), (1, None, "user", "a", ""), (1, -2, "user", "b", ""), (1, 3, "user", "c", ""),
            (2, 1, "user", "a", ""), (2, 2, "user", "b", ""), (2, 2, "user", "c", "")]
    expected = trie({1: [("user", x) for x in "abcc"], 2: [("user", x) for x in "abc"]})
    assert found(prefixes.node_digests(spark.createDataFrame(rows, SCHEMA))) == expected


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefixes.node_digests(nothing).count() == 0
    silent = prefixes.node_digests(nothing, spark.createDataFrame([(4,), (3,)], "conv_id long"))
    assert found(silent) == trie({3: [], 4: []})
