"""Language of a document from a linear-chain conditional random field over its words.

Every word gets a score per language from hashed features: the word itself (lexicon), its first
and last three bytes (affixes) and its byte trigrams. Learned transition weights say how likely a
text switches language between neighbouring words, and the forward-backward algorithm turns both
into a probability per word and language. The document's language is the one with the largest mean
probability, so a quotation in another language does not decide.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.text import LETTER, LOWER, runs, span_hashes, text_slices, with_text_columns

BUCKETS = 1 << 16
UNDETERMINED = "und"
PASSAGE = 400  # words; a longer text is labelled passage by passage
PIECE = 6  # bytes
BENEFIT = 10  # pieces counted as known in every text, so that a few rare words don't decide
BELIEFS_AT_ONCE = 4_000_000  # words times languages; training adds up its gradient in parts of this size


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # (BUCKETS, languages)
    transitions: np.ndarray  # log weights (languages, languages)
    pieces: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # sorted, of the sampled texts


def _features(data: np.ndarray, offsets: np.ndarray):
    """Trigram bucket per letter, three word buckets per word, first letter and start of each word."""
    low = LOWER[data].astype(np.uint32)
    inside = LETTER[data]
    starts, ends = runs(inside, offsets)
    at = np.flatnonzero(inside)
    first = np.searchsorted(at, starts)
    code = low[at]
    left = np.concatenate([[0], code[:-1]]).astype(np.uint32)
    right = np.concatenate([code[1:], [0]]).astype(np.uint32)
    left[first] = 32
    right[np.append(first[1:], len(at)) - 1] = 32
    mixed = (left * 0x1F35 + code * 0x3C6EF35F + right * 0x9E3779B1) * 0x85EBCA6B
    whole = np.add.reduceat(mixed, first, dtype=np.uint32) if len(first) else np.zeros(0, np.uint32)
    end = len(low) - 1
    head = low[starts] * 65599 + low[np.minimum(starts + 1, end)] * 257 + low[np.minimum(starts + 2, end)]
    tail = low[ends - 1] * 65599 + low[np.maximum(ends - 2, 0)] * 257 + low[np.maximum(ends - 3, 0)]
    words = [(x * np.uint32(0x9E3779B1)) >> 16 for x in (whole, head * 2, tail * 2 + 1)]
    return mixed >> 16, words, first, starts


def _pieces(data: np.ndarray, offsets: np.ndarray):
    """Hashes of all PIECE bytes in a row inside words, and of shorter words; and where each starts.

    Unlike whole words, they also recur in compounds and in scripts without spaces.
    """
    starts, ends = runs(LETTER[data], offsets)
    count = np.maximum(ends - starts - PIECE + 1, 1)
    at = np.repeat(starts - np.cumsum(count) + count, count) + np.arange(count.sum())
    return span_hashes(LOWER[data], at, np.minimum(at + PIECE, np.repeat(ends, count))).view(np.int64), at


def _emissions(weights, grams, words, first):
    """Sum of the weights of each word's features, a column per language."""
    sums = np.empty((len(first), weights.shape[1]), np.float32)
    for j, weight in enumerate(np.ascontiguousarray(weights.T, np.float32)):
        sums[:, j] = np.add.reduceat(weight[grams], first) if len(first) else 0
        for word in words:
            sums[:, j] += weight[word]
    return sums


def forward_backward(emissions: np.ndarray, begin: np.ndarray, length: np.ndarray, transitions: np.ndarray):
    """Probability of each label at each position of many sequences laid end to end.

    Sequence i is emissions[begin[i]:begin[i]+length[i]]. All sequences advance together, longest
    first, so that each step is one small matrix product.
    """
    local = np.exp(emissions - emissions.max(1, keepdims=True, initial=-np.inf))
    move = np.exp(transitions)
    order = np.argsort(-length, kind="stable")
    begin, length = begin[order], length[order]
    steps = int(length[0]) if len(length) else 0
    active = np.searchsorted(-length, -np.arange(steps), "left")  # sequences longer than each step
    ahead, behind = np.empty_like(local), np.empty_like(local)
    state = None
    for t in range(steps):
        at = begin[: active[t]] + t
        state = local[at] if t == 0 else (state[: active[t]] @ move) * local[at]
        state = state / state.sum(1, keepdims=True)
        ahead[at] = state
    state = np.ones((0, local.shape[1]))
    for t in range(steps - 1, -1, -1):
        at = begin[: active[t]] + t
        last = np.ones((active[t] - len(state), local.shape[1]))
        state = np.concatenate([state, last])
        behind[at] = state
        state = (state * local[at]) @ move.T
        state = state / state.sum(1, keepdims=True)
    both = ahead * behind
    return both / both.sum(1, keepdims=True)


def train(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    texts_per_language: int = 400,
    longest_text: int = 20_000,
    max_languages: int = 200,
    spans_per_language: int = 1_500,
    epochs: int = 40,
) -> LanguageModel:
    """Learn the model from a bounded sample of labelled texts.

    The sample holds at most ``texts_per_language`` texts of up to ``longest_text`` characters for
    each of the ``max_languages`` most frequent labels, chosen by a hash of the text. Of these texts,
    ``spans_per_language`` random spans of 12 words train each language, or all spans of one that has
    fewer. Spans of different languages are strung together, so that the transitions learn how a
    switch looks. Without any labelled text
    the model knows no language and every prediction is undetermined.
    """
    usable = labelled.select(F.col(language).alias("language"), F.col(text).alias("text")).where(
        F.col("language").isNotNull() & F.length("text").between(20, longest_text)
    )
    common = usable.groupBy("language").count().orderBy(F.desc("count"), "language").limit(max_languages)
    by_hash = Window.partitionBy("language").orderBy(F.xxhash64("text"))
    rows = (
        usable.join(F.broadcast(common), "language")
        .withColumn("rank", F.row_number().over(by_hash))
        .where(F.col("rank") <= texts_per_language)
        .select("language", "text")
        .toArrow()
    )
    names = np.array(rows.column("language").to_pylist(), dtype=object)
    languages = sorted(set(names))
    k = len(languages)
    if k == 0:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros((0, 0)))
    label_of_text = np.searchsorted(languages, names)
    grams, words, first, labels, base, seen = [], [[], [], []], [], [], 0, 0
    pieces = np.zeros(0, np.int64)
    for data, offsets in text_slices(rows.column("text").combine_chunks()):
        g, w, f, starts = _features(data, offsets)
        grams.append(g), first.append(f + base)
        pieces = np.union1d(pieces, _pieces(data, offsets)[0])
        for whole, part in zip(words, w):
            whole.append(part)
        labels.append(label_of_text[seen + np.searchsorted(offsets, starts, "right") - 1])
        base, seen = base + len(g), seen + len(offsets) - 1
    grams, first, labels = map(np.concatenate, (grams, first, labels))

    # Spans of 12 words in random order: neighbours often differ in language, as in mixed texts.
    span, draw = 12, np.random.default_rng(7)
    n = -(-len(labels) // span)
    if len(labels) < span:
        return LanguageModel(languages, np.zeros((BUCKETS, k)), np.zeros((k, k)), pieces)
    begins = np.minimum(draw.permutation(n) * span, len(labels) - span)
    inside, used = labels[begins[:, None] + np.arange(span)], np.zeros(n, bool)
    for j in range(k):
        used[np.flatnonzero((inside == j).any(1))[:spans_per_language]] = True
    order = (begins[used][:, None] + np.arange(span)).ravel()
    ends = np.append(first[1:], len(grams))
    sizes = (ends - first)[order]
    word_of_gram = np.repeat(np.arange(len(order)), sizes)
    gram = grams[np.repeat(first[order], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)]
    words, labels = [np.concatenate(w)[order] for w in words], labels[order]
    new_first = np.cumsum(sizes) - sizes
    length = np.full(max(1, len(order) // (4 * span)), 4 * span)
    length[-1] = len(order) - length[:-1].sum()
    begin = np.cumsum(length) - length
    step = max(1, BELIEFS_AT_ONCE // (4 * span * k))
    parts = [slice(i, i + step) for i in range(0, len(length), step)]
    gram_ends = np.append(new_first, len(gram))

    def gradient(part):
        """What a part of the sequences adds to the slopes of the weights and of the transitions."""
        a, b = begin[part][0], begin[part][-1] + length[part][-1]
        some, its_words = gram[gram_ends[a] : gram_ends[b]], [w[a:b] for w in words]
        owner = word_of_gram[gram_ends[a] : gram_ends[b]] - a
        beliefs = forward_backward(_emissions(weights, some, its_words, new_first[a:b] - new_first[a]), begin[part] - a, length[part], move)
        truth = np.eye(k)[labels[a:b]]
        wrong = (truth - beliefs) / len(order)
        slope = [np.bincount(some, wrong[owner, j], BUCKETS) + sum(np.bincount(w, wrong[:, j], BUCKETS) for w in its_words) for j in range(k)]
        pairs = np.delete(np.arange(b - a), begin[part] - a)
        return np.stack(slope, 1), truth[pairs - 1].T @ truth[pairs] - beliefs[pairs - 1].T @ beliefs[pairs]

    weights, move = np.zeros((BUCKETS, k)), np.zeros((k, k))
    power, move_power = np.full((BUCKETS, k), 1e-6), np.full((k, k), 1e-6)
    for _ in range(epochs):
        slope, moved = -1e-7 * weights, -1e-3 * move
        for part in parts:
            of_weights, of_moves = gradient(part)
            slope += of_weights
            moved += of_moves / len(order)
        power, move_power = power + slope**2, move_power + moved**2
        weights += 0.3 * slope / np.sqrt(power)
        move += 0.1 * moved / np.sqrt(move_power)
    return LanguageModel(languages, weights.astype(np.float32), move, pieces)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", with_known_share: bool = False) -> DataFrame:
    """Append ``lang_pred`` and ``score`` (the mean probability of that language, 0 to 1).

    A null text, or one without letters, is ``und`` with score 0. Repeated rows get equal results;
    existing columns with the new names are replaced.

    ``with_known_share`` also appends how much of a text's words occurs in the texts the model learned from.
    Unlike the score of the best language, it is also low for a text in none of the learned languages. It
    is 1 for a text without letters, and near 1 for one of very few words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def languages(data, offsets):
        model = shared.value
        n = len(offsets) - 1
        names, score = np.full(n, UNDETERMINED, object), np.zeros(n)
        if not model.languages:
            return [names, score]
        grams, words, first, starts = _features(data, offsets)
        doc = np.searchsorted(offsets, starts, "right") - 1
        length = np.bincount(doc, minlength=n)
        begin = np.cumsum(length) - length
        some = np.flatnonzero(length)
        if len(some):
            passages = -(-length[some] // PASSAGE)
            part = np.arange(passages.sum()) - np.repeat(np.cumsum(passages) - passages, passages)
            beliefs = forward_backward(
                _emissions(model.weights, grams, words, first),
                np.repeat(begin[some], passages) + part * PASSAGE,
                np.minimum(np.repeat(length[some], passages) - part * PASSAGE, PASSAGE),
                model.transitions,
            )
            mean = np.add.reduceat(beliefs, begin[some], axis=0) / length[some][:, None]
            names[some] = np.array(model.languages, object)[mean.argmax(1)]
            score[some] = np.clip(mean.max(1), 0, 1)
            plain = np.concatenate([[0], np.cumsum(LETTER[data] & (data < 128))])
            for i in some[plain[offsets[some + 1]] == plain[offsets[some]]]:  # perhaps only signs like a dash
                if not any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode())):
                    names[i], score[i] = UNDETERMINED, 0.0
        return [names, score]

    def known_share(data, offsets):
        known, n = shared.value.pieces, len(offsets) - 1
        pieces, at = _pieces(data, offsets)
        doc = np.searchsorted(offsets, at, "right") - 1
        found = known[np.minimum(np.searchsorted(known, pieces), len(known) - 1)] == pieces if len(known) else np.zeros(len(pieces), bool)
        return [(np.bincount(doc[found], minlength=n) + BENEFIT) / (np.bincount(doc, minlength=n) + BENEFIT)]

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    if not with_known_share:
        return with_text_columns(docs, text, fields, languages)
    fields.append(T.StructField("known_share", T.DoubleType()))
    return with_text_columns(docs, text, fields, lambda data, offsets: languages(data, offsets) + known_share(data, offsets))
