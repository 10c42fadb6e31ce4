import re

import numpy as np
import xxhash

from strata.llm import jobs, simhash_join


def brute_force(rows, words=4):
    prints = []
    for _, text in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        found = re.findall(r"[^\x20\x09-\x0D]+", lower)
        shingles = [" ".join(found[i : i + words]) for i in range(max(len(found) - words + 1, min(len(found), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    component = [key for key, _ in rows]
    changed = True
    while changed:
        best = [min(c for c, q in zip(component, prints) if (p ^ q).bit_count() <= 4) for p in prints]
        changed, component = best != component, best
    return sorted((key, f"{p:016x}", c) for (key, _), p, c in zip(rows, prints, component))


def made_up_texts(seed=3):
    """Invented texts: copies, near copies, short, blank, repeated and very long ones."""
    rng = np.random.default_rng(seed)
    words = np.array([f"W{i}é" if i % 7 == 0 else f"w{i}" for i in range(400)])
    texts = [None, "", " \t\n", "one", "One", "one two", "a b c d", "A\x0bb c\r\nd", "word " * 30_000]
    for length in (30, 200, 900):
        base = words[rng.integers(0, len(words), length)]
        for edits in (0, 0, 1, 2, 5, 20):
            copy = base.copy()
            copy[rng.integers(0, length, edits)] = words[rng.integers(0, len(words), edits)]
            texts.append(" ".join(copy))
    return [(int(i), t) for i, t in zip(rng.permutation(len(texts)) - 5, texts)]


def test_groups_equal_brute_force(spark, tmp_path):
    rows = made_up_texts()
    folder = str(tmp_path)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as print", "1 as key", "2 as id")
    docs.write.parquet(f"{folder}/documents.parquet")
    found = jobs.similar_fingerprints(spark, folder)
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_no_rows_and_rows_without_id(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash_join.link_by_fingerprint(empty).count() == 0
    rows = [(None, "same text here now"), (4, "same text here now"), (4, "same text here now"), (None, "unlike all others by far")]
    found = simhash_join.link_by_fingerprint(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 4), (4, 4), (4, 4)]


def test_words_that_differ_in_one_bit_share_a_codeword():
    words = np.random.default_rng(0).integers(0, 1 << 23, 3000)
    keys = lambda w: [set(i[u].tolist()) for i, u in zip(*simhash_join.codeword_indexes(w))]
    own = keys(words)
    for bit in range(23):
        assert all(a & b for a, b in zip(own, keys(words ^ (1 << bit))))


def test_every_link_has_a_common_key(spark):
    rng = np.random.default_rng(1)
    one = rng.integers(0, 1 << 63, 1500)
    flips = [sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 5), replace=False)) for _ in one]
    rows = [(int(a),) for a in one] + [(int(a) ^ f,) for a, f in zip(one, flips)]
    keyed = simhash_join._with_keys(spark.createDataFrame(rows, "print long")).collect()
    keys = {}
    for r in keyed:
        keys.setdefault(r.print, set()).add(r.key)
    assert all(keys[int(a)] & keys[int(a) ^ f] for a, f in zip(one, flips))


def test_large_groups_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash_join, "GROUP", 32)
    monkeypatch.setattr(simhash_join, "SAMPLE", 2)
    rng = np.random.default_rng(2)
    near = {sum(1 << int(b) for b in rng.choice(12, rng.integers(0, 7), replace=False)) << 30 for _ in range(600)}
    prints = spark.createDataFrame([(x,) for x in near], "print long")
    split = simhash_join._split_large(simhash_join._with_keys(prints), prints)
    assert split.where("other > 0").count() > 0
    groups = simhash_join.connected_components(simhash_join._links(split)).select("component").distinct().count()
    values, groups_wanted = set(near), 0
    while values:
        reached, groups_wanted = [values.pop()], groups_wanted + 1
        while reached:
            at = reached.pop()
            found = {v for v in values if (v ^ at).bit_count() <= 4}
            values -= found
            reached.extend(found)
    assert groups == groups_wanted
