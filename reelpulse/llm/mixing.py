"""Mixing documents so that domains reach target shares of the tokens.

No document is assigned to one domain for good. A classifier fitted to a table
of labels gives each document a probability for every domain, and each document
gets a rate: how often it should be read. Rates are found by projected gradient
steps on the squared gap between the expected tokens of each domain and its
target. A step needs only one sum per domain over all documents. Everything is
built from DataFrame functions.

Defined results for odd rows: a null or blank text has no tokens, the classes'
general shares as its probabilities, and takes part like any other; repeated
rows get equal rates; labels that are null or of unknown domains are not used;
with no usable label all documents share the target shares as probabilities;
other columns of the input are ignored.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.common import durable, row_key

BREAKS = r"[\x20\x09-\x0D.,;:?()]+"
MAX_LABELLED = 20_000
MAX_CUES = 2_000


def _words(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), BREAKS)


def domain_cues(
    docs: DataFrame,
    labels: DataFrame,
    domains: tuple[str, ...],
    max_labelled: int = MAX_LABELLED,
    max_cues: int = MAX_CUES,
    key: str = "doc_id",
    text: str = "text",
) -> tuple[list[float], DataFrame]:
    """The classifier: a prior score per domain, and words with their score for each domain.

    It is fitted to about ``max_labelled`` labelled documents, picked by a hash
    of their id, and keeps the ``max_cues`` words that tell domains apart best,
    so its size is bounded whatever the corpus holds.
    """
    usable = labels.where(F.col("domain").isin(*domains)).select(F.col(key).alias("id"), "domain").dropDuplicates(["id"])
    share = min(1.0, max_labelled / max(1, usable.count()))
    chosen = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < math.ceil(share * 1_000_000)
    picked = usable.where(chosen)
    words = (
        docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
        .where(chosen)  # before the join, so that few texts are shuffled
        .join(picked, "id")
        .select("id", "domain", F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
    )
    # The empty word stands for the document itself: each is counted once under it.
    one = lambda d: F.count(F.when(F.col("domain") == d, 1))
    counts = durable(
        words.where(F.col("word") != "")
        .union(picked.select("id", "domain", F.lit("")))
        .groupBy("word")
        .agg(*[one(d).cast("double").alias(f"n{k}") for k, d in enumerate(domains)])
    )
    of = counts.where("word = ''").first()
    totals = [float(of[f"n{k}"]) if of else 0.0 for k in range(len(domains))]
    everything = sum(totals)
    priors = [math.log((t + 1) / (everything + len(domains))) for t in totals]
    seen = sum((F.col(f"n{k}") for k in range(len(domains))), F.lit(0.0))
    scores, strengths = [], []
    for k, total in enumerate(totals):
        inside = (F.col(f"n{k}") + 0.5) / (total + 1)
        outside = (seen - F.col(f"n{k}") + 0.5) / (everything - total + 1)
        expected = seen * total / max(everything, 1.0)
        strengths.append(F.abs(F.col(f"n{k}") - expected) / F.sqrt(expected + 1))
        scores.append(F.log(inside / outside).alias(f"s{k}"))
    cues = (
        counts.where((F.col("word") != "") & (seen >= 5))
        .select("word", F.greatest(*strengths).alias("strength"), *scores)
        .where("strength > 5")
        .orderBy(F.desc("strength"), "word")
        .limit(max_cues)
        .drop("strength")
    )
    return priors, cues


def domain_posteriors(
    docs: DataFrame, priors: list[float], cues: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Rows (id, tokens, posterior): per row of ``docs`` its words and the probability of each domain."""
    n, cues = len(priors), durable(cues)
    known = [r.word for r in cues.select("word").collect()]  # bounded by the classifier's size
    listed = docs.select(F.col(key).alias("id"), _words(F.col(text)).alias("words"))
    rows = durable(
        listed.select(
            F.monotonically_increasing_id().alias("row"),
            "id",
            F.size(F.array_remove("words", "")).alias("tokens"),
            F.array_distinct(F.filter("words", lambda w: w.isin(known))).alias("hits"),
        )
    )
    sums = (
        rows.select("row", F.explode("hits").alias("word"))
        .join(cues, "word")
        .groupBy("row")
        .agg(*[F.sum(f"s{k}").alias(f"s{k}") for k in range(n)])
    )
    joined = rows.select("row", "id", "tokens", F.size("hits").alias("hits")).join(sums, "row", "left")
    # Cues of one text repeat each other; the root keeps long texts from being overconfident.
    weight = 1 / F.sqrt(F.greatest("hits", F.lit(1)))
    raw = [F.lit(priors[k]) + F.coalesce(F.col(f"s{k}"), F.lit(0.0)) * weight for k in range(n)]
    scored = joined.select("id", "tokens", F.array(*raw).alias("raw"))
    powers = scored.select("id", "tokens", F.transform("raw", lambda x: F.exp(x - F.array_max("raw"))).alias("e"))
    total = F.aggregate("e", F.lit(0.0), lambda a, x: a + x)
    return powers.select("id", "tokens", total.alias("t"), "e").select(
        "id", "tokens", F.transform("e", lambda x: x / F.col("t")).alias("posterior")
    )


def fit_rates(
    members: DataFrame,
    targets: tuple[float, ...],
    most: float = 1.0,
    given_up: float = 0.05,
    tolerance: float = 1e-3,
    max_steps: int = 24,
) -> DataFrame:
    """Adds a ``rate`` in [0, ``most``] to rows with ``tokens`` and ``posterior``.

    The domain with the largest target share is read ``most`` times, and the
    others in proportion; one with too few tokens for that is read ``most``
    times as well. Documents belong to several domains, so reading less of one
    also takes from the main one: up to the part ``given_up`` of it, the others
    follow; beyond that the shares come as near as they can. Steps are scaled by
    the domains' overlap; they end when no domain moves by ``tolerance`` of its
    target.
    """
    n, goal = len(targets), np.array(targets, dtype=float) / sum(targets)
    members = durable(members.withColumn("rate", F.lit(1.0)))
    part = lambda k: F.col("tokens") * F.col("posterior")[k]
    sums = members.agg(
        *[F.coalesce(F.sum(part(k)), F.lit(0.0)) for k in range(n)],
        *[F.coalesce(F.sum(part(j) * F.col("posterior")[k]), F.lit(0.0)) for j in range(n) for k in range(n)],
    ).first()
    mass = np.array(sums[:n])
    if not mass.sum():
        return members
    main, steps = int(goal.argmax()), []
    overlap = np.array(sums[n:]).reshape(n, n) + 1e-4 * mass.sum() * np.eye(n)
    reached, before, wanted, scale = mass, np.full(n, np.inf), most * mass, most * mass[main]
    for taken in range(max_steps):
        if (np.abs(reached - before) <= tolerance * wanted).all():
            break
        if taken:
            scale = max(min(scale, reached[main]), (1 - given_up) * most * mass[main])
        wanted, before = np.minimum(scale / goal[main] * goal, most * mass), reached
        # Rates that are held at a bound do not move, so the others go half as far again.
        steps.append(1.5 * np.linalg.solve(overlap, wanted - reached))
        if len(steps) == 8:  # keeps the expression short
            members, steps = durable(members.withColumn("rate", _from(F.col("rate"), steps, most))), []
        rate = _from(F.col("rate"), steps, most)
        reached = np.array(members.agg(*[F.sum(part(k) * rate) for k in range(n)]).first())
    return members.withColumn("rate", _from(F.col("rate"), steps, most))


def _from(rate: Column, steps: list[np.ndarray], most: float) -> Column:
    """``rate`` after some steps, kept within 0 and ``most`` after each."""
    for step in steps:
        moved = sum((F.lit(float(s)) * F.col("posterior")[k] for k, s in enumerate(step)), rate)
        rate = F.least(F.greatest(moved, F.lit(0.0)), F.lit(float(most)))
    return rate


def mix_documents(
    docs: DataFrame,
    labels: DataFrame,
    targets: dict[str, float],
    most: float = 1.0,
    key: str = "doc_id",
    text: str = "text",
    named_by: str | None = None,
) -> DataFrame:
    """Rows (id, tokens, posterior, rate, copies) that bring the domains to their target shares.

    ``labels`` has the key and a ``domain``. The id is the key or, if given, the column ``named_by``. ``copies`` rounds the rate up or
    down by a hash of the id, so that sums over many documents keep to the rates.
    """
    domains = tuple(targets)
    priors, cues = domain_cues(docs, labels, domains, key=key, text=text)
    rated = fit_rates(domain_posteriors(docs, priors, cues, named_by or key, text), tuple(targets.values()), most)
    chance = F.pmod(F.xxhash64(F.col("id"), F.lit("mix")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def mixed_documents(
    docs: DataFrame, labels: DataFrame, targets: dict[str, float], most: float = 1.0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The rows of ``docs``, each as often as the mix reads it; rows without an id take part like any other."""
    named = docs.withColumn("_row", row_key(key, text))
    mix = mix_documents(named, labels, targets, most, key, text, "_row").where("copies > 0")
    counted = mix.groupBy("id").agg(F.first("copies").alias("copies"))
    rows = named.select(F.col("_row").alias("id"), F.struct(*docs.columns).alias("document")).join(counted, "id")
    if most > 1:
        rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return rows.select("document.*")


def quality_domains(labels: DataFrame) -> DataFrame:
    """Labels (doc_id, quality, toxic) as the domains good, poor and toxic."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain"))
