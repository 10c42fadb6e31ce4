"""Small tables that the tests build, with nulls, empty and very long texts, ties and repeated rows.

The texts are made up for the tests.
"""

import base64
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm import (
    byte_pairs,
    inner_product_search,
    jaccard_join,
    language_id,
    projected_neighbours,
    quality_model,
    sharding,
    source_mixing,
    token_store,
    toxicity,
)
from strata.llm.chunks import ChunkEncoder
from strata.llm.graph import connected_components
from strata.llm.vectors import BLOCKS, block_size, search_blocks
from strata.session import scratch_root

ENGLISH = "the and of to in that with from this which there their would could people house water".split()
GERMAN = "der und die das nicht mit auf eine sich werden haben über schön straße wasser häuser".split()
ODD_TEXTS = [None, "", " ", "\n\n  x  ", "1 2 3", "word " * 60_000, "a" * 50_000, "naïve — café", "日本語 テキスト"]
DOCS = "doc_id long, text string, lang string, source string, score string, probability string"


def sentence(words, n, seed):
    return " ".join(random.Random(seed).choices(words, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, sentence(GERMAN if i % 2 else ENGLISH, 60, i), "de" if i % 2 else "en", f"s{i % 3}") for i in range(80)]
    rows += [(100 + i, text, None, None) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[0], (None, "no key", "en", "s0")]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)


def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 199), (199, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}, 199: 199, 200: 199}


def shingles(text, low=str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(low))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_texts_match_brute_force(spark):
    draw = random.Random(3)
    texts = list(ODD_TEXTS) + ["short text", "Short TEXT", "text short"]
    for group in range(12):
        words = [f"w{draw.randrange(4000)}" for _ in range(draw.choice([8, 40, 120]))]
        texts.append(" ".join(words))
        for _ in range(draw.choice([1, 3, 12])):
            copy = list(words)
            for _ in range(draw.choice([0, 1, 2, 3])):
                copy[draw.randrange(len(copy))] = f"x{draw.randrange(99)}"
            texts.append(" ".join(copy))
    rows = [(i + 10, text, "clash") for i, text in enumerate(texts)]
    sets = {i: shingles(text) for i, text, _ in rows}
    group = {i: i for i in sets}
    for _ in sets:  # spread the smallest id until nothing changes
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = jaccard_join.link_similar(spark.createDataFrame(rows, "doc_id long, text string, n string").repartition(3))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_one_row_of_repeated_documents_is_kept(spark):
    texts = [sentence(ENGLISH, 40, i) for i in range(4)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (3, texts[3])]
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, texts[2]), (1, texts[0]), (2, texts[1]), (3, texts[3])]


def test_a_large_group_of_differing_copies_matches_brute_force(spark):
    rng, base, texts = random.Random(5), [f"w{i}" for i in range(140)], []
    for i in range(300):
        words = list(base)
        for _ in range(rng.randrange(9)):
            words[rng.randrange(140)] = f"x{rng.randrange(60)}"
        texts.append(" ".join(words))
    found = jaccard_join.link_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3))
    sets, links = [shingles(t) for t in texts], []
    for a in range(300):
        links += [(a, b) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = list(range(300))
    for _ in range(300):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))
    assert len(set(group)) > 10


def test_near_copies_are_compared_with_few_others(spark, monkeypatch):
    """In a group of copies that each differ from one text, far fewer pairs are checked than there are."""
    rng, compared, verify = np.random.default_rng(5), [], jaccard_join._verified
    base = [f"w{i}" for i in range(300)]  # made-up words
    texts = []
    for _ in range(400):
        words = list(base)
        for at in rng.choice(300, rng.integers(1, 6), replace=False):
            words[at] = f"x{rng.integers(1 << 40)}"
        texts.append(" ".join(words))

    def counted(pairs, *rest):
        pairs = pairs.checkpoint()
        compared.append(pairs.count())
        return verify(pairs, *rest)

    monkeypatch.setattr(jaccard_join, "_verified", counted)
    found = jaccard_join.link_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3))
    assert {r.component_id for r in found.collect()} == {0}
    assert sum(compared) < 10 * len(texts), compared


def test_blocks_shuffle_each_candidate_once(spark):
    rows = lambda n: spark.range(n).select("id", F.concat(F.lit("b"), F.col("id") % 3).alias("block"))

    def search(left, right):
        return pa.table({"asked": [len(left)], "held": [len(right)], "same": [left["block"].unique() == right["block"].unique()]})

    found = search_blocks(rows(9_000), rows(600), search, "asked long, held long, same boolean")
    assert "Generate" not in found._jdf.queryExecution().toString()  # no copies of candidates for groups of queries
    seen = found.collect()
    assert sum(r.asked for r in seen) == 9_000 and {(r.held, r.same) for r in seen} == {(200, True)}
    assert all(-(-n // block_size(n, 64)) <= BLOCKS for n in (10, 50_000, 4_000_000))


def test_largest_inner_products_match_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = np.floor(draw.normal(size=(300, 8)) * draw.choice([1, 30], (300, 1)))
    vectors[50:90] = vectors[50]  # ties
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [1.0, None], 1), (902, [float("nan")] * 8, 1), (903, [], 1), (904, [1.0], 1), (None, [1.0] * 8, 1), rows[3]]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>, score int")
    found = inner_product_search.largest_inner_products(table, table, "id", "vector", 5).collect()
    for query in range(300):
        score = vectors @ vectors[query]
        best = sorted((i for i in range(300) if i != query), key=lambda i: (-score[i], i))[:5]
        assert [(r.id, r.score) for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)] == [(i, score[i]) for i in best]
    assert {r.query_id for r in found} == set(range(300))


def test_near_vectors_are_found(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(600, 24)) * draw.uniform(0.5, 2, (600, 1))
    vectors[100:160] = vectors[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(900, [0.0] * 24), (901, None), (902, [1.0])]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = projected_neighbours.nearest_neighbours(table.where("id % 20 = 0"), table, "id", "vector", 10).toPandas()
    hits = 0
    for query in range(0, 600, 20):
        score = vectors @ vectors[query]
        best = sorted((i for i in range(600) if i != query), key=lambda i: (-round(score[i], 9), i))[:10]
        hits += len(set(best) & set(found[found.query_id == query].id))
    assert hits >= 0.95 * 300 and set(found.query_id) == set(range(0, 600, 20))
    assert projected_neighbours.nearest_neighbours(table.limit(0), table.limit(0), "id", "vector").count() == 0


def test_languages(spark, docs):
    model = language_id.train(docs.where("doc_id < 60"))
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert all(found[i].lang_pred == ("de" if i % 2 else "en") and 0.5 < found[i].score <= 1 for i in range(60, 80))
    assert [found[100 + i].lang_pred == "und" for i in range(9)] == [True, True, True, False, True, False, False, False, False]
    mixed = spark.createDataFrame([(sentence(GERMAN, 40, 1) + " " + sentence(ENGLISH, 10, 2),)], "text string")
    assert language_id.identify(mixed, model).first().lang_pred == "de"
    nothing = language_id.train(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}


def test_rare_languages_are_learned_beside_large_ones(spark):
    rare = {
        "fi": "ja ei se on hän oli mutta kuin niin myös vain talo vesi".split(),
        "tr": "bir ve bu için çok gibi daha sonra kadar değil ama su ev".split(),
        "hu": "az egy hogy nem és csak meg volt már mint még ház víz".split(),
    }
    rows = [(sentence(words, 1200, i), name) for i in range(200) for words, name in ((ENGLISH, "en"), (GERMAN, "de"))]
    rows += [(" ".join(words * 2), name) for name, words in rare.items()]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([(sentence(words, 20, i), name) for name, words in rare.items() for i in range(9)], "text string, lang string")
    assert all(r.lang_pred == r.lang for r in language_id.identify(asked, model).collect())


def test_texts_in_unlearned_languages_are_dropped(spark):
    rows = [(i, sentence(GERMAN if i % 4 == 0 else ENGLISH, 60, i), None if i % 4 == 0 else "en") for i in range(80)] + [(100, "1 2 3", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_language(spark, docs, "").collect()} == {i for i in range(80) if i % 4}
    unnamed = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.keep_known_language(spark, unnamed, "").collect()} == set(range(80))


def test_forward_backward_matches_enumeration():
    draw = np.random.default_rng(4)
    scores, move = draw.normal(size=(4, 2)), draw.normal(size=(2, 2))
    total = np.zeros((4, 2))
    for path in np.ndindex(2, 2, 2, 2):
        weight = np.exp(sum(scores[i, s] for i, s in enumerate(path)) + sum(move[a, b] for a, b in zip(path, path[1:])))
        for i, s in enumerate(path):
            total[i, s] += weight
    found = language_id.forward_backward(scores, np.array([0]), np.array([4]), move)
    assert np.allclose(found, total / total.sum(1, keepdims=True))


def test_toxicity_on_held_out_texts(spark):
    rows = [(i, sentence(ENGLISH, 50, i) + (" you grobnik" if i % 4 == 0 else "") + " " + sentence(GERMAN, 9, i)) for i in range(300)]
    docs = spark.createDataFrame(rows + [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (7000, None)], "doc_id long, toxic int")
    scored = {r.doc_id: r for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert all(scored[i].predicted == (i % 4 == 0) for i in range(200, 300))
    assert all(0 <= scored[1000 + i].score <= 1 for i in range(len(ODD_TEXTS)))
    assert {r.predicted for r in toxicity.score(docs, toxicity.train(docs, labels.limit(0))).collect()} == {0}


def test_byte_pairs_equal_the_public_encoder_and_decode_back(spark, docs):
    with open(ranks(), "rb") as f:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    public = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    draw = random.Random(5)
    alphabets = ["abcdehinrst", "aab", "éèñüß ", "  \n\t a.1", "日本語한국", "!?-_=*#'s", "the and ing er on "]
    texts = ["".join(draw.choices(draw.choice(alphabets), k=draw.randrange(60))) for _ in range(2000)] + ODD_TEXTS
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in byte_pairs.decode(byte_pairs.encode(rows, ranks()), ranks()).collect():
        assert bytes(r.token_ids) == np.array(public.encode_ordinary(r.text or ""), "<u4").tobytes()
        assert bytes(r.decoded) == (r.text or "").encode()


def test_stored_tokens_round_trip(spark, docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, path = Tokenizer.from_file(file), scratch_root(spark, "tokens-test")
    token_store.write_tokens(docs.where("doc_id is not null"), path, file)
    found = sorted(token_store.read_tokens(spark, path).collect(), key=lambda r: r.start)
    given = sorted(((r.doc_id, r.text or "") for r in docs.where("doc_id is not null").collect()))
    assert [r.key for r in found] == [key for key, _ in given]
    start = 0
    for r, (_, text) in zip(found, given):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, bytes(r.ids)) == (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert token_store.read_document(spark, path, 101).first().n_tokens == 1


def test_quality_separates_noise(spark, docs):
    noise = docs.where("doc_id < 20").select((F.col("doc_id") + 500).alias("doc_id"), F.upper("text").alias("text"), "lang")
    everything = docs.select("doc_id", "text", "lang").unionByName(noise)
    judged = {r.doc_id: r for r in quality_model.judge_quality(everything, docs.where("doc_id < 80")).collect()}
    assert not any(judged[500 + i].keep for i in range(20)) and sum(judged[i].keep for i in range(80)) >= 78
    assert judged[100].keep and judged[100].perplexity is None


def test_perplexity_equals_the_smoothed_model_written_out(spark):
    texts, asked = ["a b a b c", "a b d", "b a", "c"], ["a b c", "b z a", "A, b", "z"]
    pairs = Counter(p for t in texts for w in [["<", *t.split(), ">"]] for p in zip(w, w[1:]))
    after = Counter(second for _, second in pairs)

    def discounts(counts):
        n = [max(sum(c == k for c in counts.values()), 1) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        return [min(max(k + 1 - (k + 2) * y * n[k + 1] / n[k], 0.1), k + 1) for k in range(3)]

    def less(counts, count):
        return discounts(counts)[min(count, 3) - 1]

    def chance(first, second):
        spare = sum(less(after, k) for k in after.values()) / len(pairs) / (len(after) + 1)
        own = spare + ((after[second] - less(after, after[second])) / len(pairs) if second in after else 0)
        row = {p: n for p, n in pairs.items() if p[0] == first}
        if not row:
            return own
        n = row.get((first, second), 0)
        seen = (n - less(pairs, n)) / sum(row.values()) if n else 0
        return seen + sum(less(pairs, k) for k in row.values()) / sum(row.values()) * own

    assert sum(chance("a", w) for w in [*after, "unknown"]) == pytest.approx(1)
    model, unknown = quality_model.kneser_ney(quality_model.count_pairs(spark.createDataFrame([(t,) for t in texts], "text string")))
    rows = spark.createDataFrame([*enumerate(asked), (9, None)], "id long, text string")
    found = {r.id: r.perplexity for r in quality_model.perplexities(rows, model, unknown).collect()}
    assert found.pop(9) is None
    for i, text in enumerate(asked):
        words = ["<", *text.replace(",", " ,").split(), ">"]
        expected = np.exp(-np.mean([np.log(chance(*p)) for p in zip(words, words[1:])]))
        assert found[i] == pytest.approx(expected)


def test_mixture_meets_its_targets(spark):
    rows = [(i, "a" if i % 10 else "b", "en" if i % 3 else None, 10) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n long")
    drawn = source_mixing.mix_sources(docs, {"source": {"a": 0.5, "b": 0.5}, "lang": {"en": 0.5, "": 0.5}}, F.col("n")).toPandas()
    assert abs((drawn.source == "a").mean() - 0.5) < 0.05 and abs(drawn.lang.isna().mean() - 0.5) < 0.05
    assert source_mixing.mix_sources(docs.limit(0), {"source": 0.5}, F.col("n")).count() == 0


def test_a_short_source_does_not_change_the_mixture(spark):
    rows = [(i, "a" if i % 4 else "b", "en", sentence(ENGLISH, 50, i)) for i in range(4000)]
    more = [(9000, "new", "en", sentence(ENGLISH, 50, 0))]
    mixed = lambda rows: corpus_pipeline.mix(spark, spark.createDataFrame(rows, "doc_id long, source string, lang string, text string"), "").toPandas()
    without, with_new = mixed(rows), mixed(rows + more)
    assert set(with_new.doc_id) == set(without.doc_id) | {9000}
    power = {s: n ** corpus_pipeline.MIXTURE["source"] for s, n in (("a", 3000), ("b", 1000))}
    assert abs((without.source == "a").mean() - power["a"] / sum(power.values())) < 0.02


def test_pipeline_stages_keep_columns_with_names_of_their_own(spark, tmp_path):
    rows = [(i, sentence(ENGLISH, 40, i), "en", "s", 0.5, "x", "y", 7) for i in range(60)]
    extra = "score double, Predicted string, topic string, _id int"
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {extra}")
    spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        assert all((r.score, r.Predicted, r.topic, r["_id"]) == (0.5, "x", "y", 7) for r in out.collect())


def test_shards_are_even_and_stable(spark, docs):
    names = [f"n{i}" for i in range(10)]
    before, after = sharding.fill_slots(names, 10_007), sharding.fill_slots(names[:-1], 10_007)
    assert max(np.bincount(before)) - min(np.bincount(before)) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.1 * len(before)
    placed = sharding.assign_shards(docs, names).collect()
    assert len(placed) == docs.count() and len({r.shard for r in placed if r.doc_id == 0}) == 1


def test_frequent_words_are_encoded_once_however_they_are_followed():
    asked = []

    def encode(texts):
        asked.extend(texts)
        return [t.encode() for t in texts]

    texts = [f"start {word}{sign} {word}\t{word} end" for word in ("été", "word", "x1", "語") for sign in ["", *",.;:!?", "!!", "'s"]]
    texts += [None, "", "two  spaces", " first", "last ", "a\n b", "one"]
    encoder = ChunkEncoder(encode)
    assert list(encoder(pa.array(texts))) == [(t or "").encode() for t in texts]
    assert asked.count(" word") == asked.count(" été") == 1 and " word," not in asked
    asked.clear()
    assert list(encoder(pa.array(texts * 3)[5:40])) == [(t or "").encode() for t in (texts * 3)[5:40]]
    assert not [t for t in asked if t.startswith(" ") and t != " first"]


def test_joined_chunks_get_the_ids_of_whole_texts():
    draw, file = random.Random(6), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    alphabets = ["abcdehinrst", "éèñüß,", "\n\t a.1", "日本語한국", "!?-_=*#'s", "<|endoftext|> "]
    texts = [" ".join("".join(draw.choices(draw.choice(alphabets), k=draw.randrange(1, 9))) for _ in range(40)) for _ in range(500)]
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    with open(file, encoding="utf-8") as f:
        found = token_store._encoder(f.read())(pa.array(texts))
    assert list(found) == [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
