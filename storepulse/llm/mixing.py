"""Training mixtures: repeat documents so that each source gets its share of the text.

A source's rate is how often its documents should occur on average. Each
document draws its own number of copies from a Poisson distribution with that
mean, seeded by a hash, so any part of a corpus can be mixed by itself and gives
the same copies again. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.shards import stored

#: Larger rates are drawn as a sum of equal parts, which is again Poisson-distributed.
LARGEST_PART = 64


def source_sizes(documents: DataFrame, source: str = "source", text: str = "text") -> DataFrame:
    """Characters of each source; a null source is one of its own."""
    size = F.sum(F.coalesce(F.char_length(text), F.lit(0)))
    return documents.groupBy(F.col(source).alias("source")).agg(size.alias("chars"))


def tempered_weights(sizes: DataFrame, exponent: float) -> DataFrame:
    """Target weights that grow with a power of a source's size: 1 keeps shares, 0 makes them equal."""
    return sizes.select("source", F.pow("chars", F.lit(exponent)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame, epochs: float) -> DataFrame:
    """Mean copies of each source's documents if the mixture is to have ``epochs`` times the corpus's text.

    A source without a weight gets none; one with only empty texts has the rate ``epochs``.
    """
    w = weights.select(F.col("source").alias("weighted"), "weight")
    both = sizes.join(w, sizes.source.eqNullSafe(F.col("weighted")), "left")
    both = both.select("source", "chars", F.when(F.col("chars") > 0, F.coalesce("weight", F.lit(0.0))).otherwise(0.0).alias("weight"))
    totals = both.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weights")).first()
    share = F.col("weight") / F.lit(totals.all_weights or 1.0)
    rate = F.when(F.col("chars") > 0, share * F.lit(float(totals.all_chars or 0)) * epochs / F.col("chars")).otherwise(F.lit(epochs))
    return both.select("source", rate.alias("rate"))


def cumulative_poisson(mean: Column) -> Column:
    """Probabilities of at most 0, 1, 2, ... copies, up to where the rest is below double precision."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("below"))

    def add(state: Column, k: Column) -> Column:
        p = state.p * mean / k
        return F.struct(p.alias("p"), F.concat(state.below, F.array(F.element_at(state.below, -1) + p)).alias("below"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state.below)


def mix_sources(
    documents: DataFrame,
    rates: DataFrame,
    seed: int,
    *,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    number: str = "copy",
) -> DataFrame:
    """Every document as often as its draw says, in random order: its own columns and ``number``, which of its copies it is (from 1).

    ``rates`` has ``source`` and ``rate``; sources without a rate don't occur.
    A draw depends on seed, key and text, so rows alike in both get equally many
    copies. An input column with the name ``number`` is replaced.
    """
    own = [c for c in documents.columns if c != number]
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_PART)).cast("int")
    known = rates.where("rate > 0").select(F.col("source").alias("name"), parts.alias("parts"), "rate")
    known = known.select("name", "parts", cumulative_poisson(F.col("rate") / F.col("parts")).alias("below"))
    known = stored(known, "source-rates")  # a table with a known size: Spark sends it to all tasks only if it is small
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"))
    identity = (F.col("row").getField(key), F.col("row").getField(text))
    rows = rows.join(known, F.col("row").getField(source).eqNullSafe(F.col("name")))
    rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), *identity))

    def copies(part: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64("draw", part), 11) / F.lit(float(1 << 53))
        return F.size(F.filter("below", lambda p: p <= uniform))

    many = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda n, part: n + copies(part))
    rows = rows.withColumn("many", many).where("many > 0").select("row", "draw", F.explode(F.sequence(F.lit(1), F.col("many"))).alias("copy"))
    rows = rows.withColumn("order", F.xxhash64(F.lit(seed + 1), "draw", "copy"))
    return rows.repartition("order").sortWithinPartitions("order").select("row.*", F.col("copy").alias(number))
