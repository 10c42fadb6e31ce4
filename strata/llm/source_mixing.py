"""Sample a corpus so that its tokens meet target shares of sources, languages and topics.

Iterative proportional fitting: the token weights of all combinations of the values are scaled to
the first column's targets, then to the second's, and so on in turns, until every column's shares
hold at once. Documents are then drawn by a hash with the probability their combination needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Combinations sent to every task at most; more are joined by a shuffle.
BROADCAST_ROWS = 100_000
TURNS_PER_CHECK = 4

#: Words that place a text in a topic; the first topic with a word in the text counts.
TOPICS = {
    "licensing": ["license", "copyright", "rights reserved"],
    "tabular": [" | "],
    "contact": ["@", "http"],
}


def count_words(text: str = "text") -> Column:
    """White space characters and one more; 0 for a null or empty text."""
    spaces = F.length(text) - F.length(F.translate(text, " \n\t\r", ""))
    return F.when(F.length(text) > 0, spaces + 1).otherwise(0).cast("long")


def topic_of(text: str = "text", topics: dict[str, list[str]] = TOPICS) -> Column:
    """The first topic of which a word occurs in the lower-cased text, else ``general``."""
    low = F.lower(F.coalesce(F.col(text), F.lit("")))
    found = F
    for name, words in topics.items():
        found = found.when(F.greatest(*(F.contains(low, F.lit(w)) for w in words), F.lit(False)), name)
    return found.otherwise("general")


def rake(cells: DataFrame, targets: dict[str, float | dict[str, float]], tolerance: float = 0.01, turns: int = 60) -> DataFrame:
    """Add ``weight`` to the combinations (one column per target, and ``tokens``).

    A target is a share per value, where a value without one gets weight 0, or a number: shares then
    go with that power of the value's tokens, so that 1 keeps them and 0 makes them equal. Targets
    that contradict each other never hold exactly; the weights after ``turns`` turns are returned.
    """
    weighted = cells
    for column, target in targets.items():
        if isinstance(target, dict):
            shares = F.create_map(*(F.lit(x) for pair in target.items() for x in pair))
            goal = F.coalesce(F.element_at(shares, F.col(column)), F.lit(0.0)).cast("double")
        else:
            goal = F.pow(F.sum("tokens").over(Window.partitionBy(column)), F.lit(float(target)))
        weighted = weighted.withColumn(f"goal_{column}", goal)
    weighted = weighted.withColumn("weight", F.col("tokens").cast("double")).checkpoint()
    total = lambda column: F.sum("weight").over(Window.partitionBy(column))
    for turn in range(1, turns + 1):
        for column in targets:
            scaled = F.col("weight") * F.col(f"goal_{column}") / total(column)
            weighted = weighted.withColumn("weight", F.when(F.col("weight") > 0, scaled).otherwise(0.0))
        if turn % TURNS_PER_CHECK == 0 or turn == turns:
            weighted = weighted.checkpoint()
            off = weighted.where("weight > 0").select(*(F.log(total(c) / F.col(f"goal_{c}")).alias(c) for c in targets))
            spread = off.agg(*((F.max(c) - F.min(c)).alias(c) for c in targets)).first()
            if all(x is None or x < tolerance for x in spread):
                break
    return weighted.drop(*(f"goal_{c}" for c in targets))


def mix_sources(
    docs: DataFrame,
    targets: dict[str, float | dict[str, float]],
    tokens: Column,
    key: str = "doc_id",
    seed: int = 0,
    short: float = 0.01,
) -> DataFrame:
    """Documents drawn so that their tokens meet the targets, with their ``probability``.

    The sample is the largest one in which combinations that have fewer tokens than their share needs make
    up at most ``short`` of the target. These are kept whole, so a rare combination misses only its own
    target and doesn't shrink the rest, and every share is met to within ``short``. No document is
    repeated. Null values count as a value of their own (an empty string in a table of shares), documents
    without a token are never drawn, and rows with equal keys share their fate.
    """
    given = docs.columns
    value = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    names = {f"_mix_{i}": c for i, c in enumerate(targets)}
    marked = docs.select("*", *(value(c).alias(n) for n, c in names.items()), tokens.alias("_mix_tokens")).where("_mix_tokens > 0")
    cells = marked.groupBy(*names).agg(F.sum("_mix_tokens").alias("tokens"))
    cells = rake(cells, {n: targets[c] for n, c in names.items()})
    rate = F.col("weight") / F.col("tokens")
    # The rate that all but the shortest combinations can give, by their part of the target.
    total, count = cells.agg(F.sum("weight"), F.count("*")).first()
    part = (F.col("weight") / F.lit(total or 1.0) * 1_000_000_000).cast("long")
    full = cells.where(part > 0).agg(F.percentile(rate, F.lit(1 - short), part)).first()[0] or 1.0
    cells = cells.select(*names, F.least(rate / F.lit(float(full)), F.lit(1.0)).alias("_mix_probability"))
    if count <= BROADCAST_ROWS:
        cells = F.broadcast(cells)
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    drawn = marked.join(cells, list(names)).where(draw < F.col("_mix_probability"))
    return drawn.select(*(c for c in given if c != "probability"), F.col("_mix_probability").alias("probability"))
