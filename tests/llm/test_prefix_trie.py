import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm import prefix_trie


def brute_force(rows, ids=()):
    turns = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    told = {conv: tuple(t[2:] for t in sorted(found)) for conv, found in turns.items()}
    for conv in sorted(told):
        for depth in range(len(told[conv]) + 1):
            members[told[conv][:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    digest = lambda node: hashlib.sha256(",".join(str(c) for c in members[node] if told[c] == node).encode()).hexdigest()
    return sorted(
        (m[0], len(n), members[n[:-1]][0] if n else -1, len(m), children[n], leaves[n], saved[n], digest(n)) for n, m in members.items()
    )


def nodes(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


SCHEMA = "conv_id long, turn long, role string, text string"


def made_up_turns(seed):
    """Invented chat turns: many conversations begin alike, one is very long, some rows are odd."""
    rng = np.random.default_rng(seed)
    rows = [(int(c), t, "user" if t % 2 == 0 else "bot", "ab💬"[: rng.integers(1, 4)]) for c in range(-3, 60) for t in range(rng.integers(0, 6))]
    rows += [(100 + c, t, "user", "same") for c in range(40) for t in range(3)]
    rows += [(7, 10 + t, None, f"turn {t}") for t in range(500)]
    rows += [(300, None, None, None), (300, None, "bot", ""), (300, 1, "bot", "x"), (300, 1, "bot", "x"), (None, 1, "user", "lost")]
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_nodes_equal_brute_force(spark, seed):
    rows = made_up_turns(seed)
    ids = [(i,) for i in (-3, 59, 1000, 1001, None)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5).selectExpr("*", "1 as depth", "'n' as n", "2 as owner")
    found = prefix_trie.build_trie(turns, spark.createDataFrame(ids, "conv_id long"))
    assert nodes(found) == brute_force(rows, [i for i, in ids if i is not None])


def test_without_conversations_there_is_no_node(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.build_trie(empty).count() == 0
    assert nodes(prefix_trie.build_trie(empty, spark.createDataFrame([(5,)], "conv_id long"))) == brute_force([], [5])


def test_queue_keeps_order_when_it_spills():
    rng = np.random.default_rng(0)
    queue, items, out = prefix_trie.SpillingQueue(limit=100), [(int(x), i) for i, x in enumerate(rng.integers(0, 500, 3000))], []
    for item in items[:2000]:
        queue.push(item)
    out = [queue.pop() for _ in range(500)]
    for item in items[2000:]:
        queue.push((item[0] + 500, item[1]))
    while queue.first():
        assert queue.first() == (popped := queue.pop())
        out.append(popped)
    assert out == sorted(items[:2000] + [(x + 500, i) for x, i in items[2000:]])

