"""Mixing documents to target weights of their domains, in built-in functions only.

A table of words learned from labelled documents gives every document its membership in the domains:
the posterior of each domain, given the distinct words of the text without regard to case and
punctuation. Projected gradient descent then finds a rate for each document so that the expected
tokens of every domain meet their target. Each step is one aggregation over a small table; a
document's rate follows from its memberships and the steps' few numbers, so no per-document state is
rewritten.

A text without known words belongs to the domains by their share of labelled documents. Null and
empty texts have no tokens and keep the rate that their membership gives them. Rows repeated in the
input are rated one by one. Without labelled rows every rate is 1.
"""

from __future__ import annotations

from dataclasses import dataclass
import warnings
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.tables import kept

SPACES = r"[ \n]+"
NOT_IN_WORDS = r"[^\pL\pM\pN]+"
#: Uses by which a domain's word shares are drawn towards the mean of all domains.
SMOOTHING = 100.0


@dataclass
class DomainTable:
    """``words``: by ``word``, its log-likelihood ``logs`` in each of ``domains``; ``priors``: the domains' shares of documents."""

    domains: list[str]
    words: DataFrame
    priors: list[float]


def _distinct_words(text: str) -> Column:
    return F.array_remove(F.array_distinct(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), NOT_IN_WORDS)), "")


def label_words(documents: DataFrame, domain: str, *, key: str = "doc_id", text: str = "text",
                max_documents: int = 1000, words: int = 50_000) -> DomainTable:
    """Learn the ``words`` most frequent words' likelihoods from about ``max_documents`` labelled rows of each domain, or all."""
    labelled = documents.where(F.col(domain).isNotNull() & F.col(text).isNotNull()).select(
        F.col(domain).cast("string").alias("domain"), F.col(key).alias("key"), F.col(text).alias("text"))
    sizes = dict(labelled.groupBy("domain").count().orderBy("domain").collect())
    domains = sorted(sizes)
    chance = F.pmod(F.xxhash64("key"), F.lit(1 << 20)) / float(1 << 20)
    part = F.coalesce(*(F.when(F.col("domain") == d, max_documents / sizes[d]) for d in domains), F.lit(0.0))
    uses = (labelled.where(chance < part).select("domain", F.explode(_distinct_words("text")).alias("word")).groupBy("word")
            .agg(F.count("*").alias("uses"), F.array(*(F.count_if(F.col("domain") == d) for d in domains)).cast("array<double>").alias("counts")))
    uses = kept(uses.orderBy(F.desc("uses"), "word").limit(words), "uses")
    k = len(domains)
    sums = [x or 0.0 for x in uses.agg(F.lit(0.0), *(F.sum(F.get("counts", F.lit(j))) for j in range(k))).first()[1:]]
    shares = [F.get("counts", F.lit(j)) / max(1.0, x) for j, x in enumerate(sums)]
    mean = sum(shares, F.lit(0.0)) / max(1, k)
    logs = F.array(*(F.log((F.get("counts", F.lit(j)) + SMOOTHING * mean) / (x + SMOOTHING)) for j, x in enumerate(sums)))
    total = sum(sizes.values())
    return DomainTable(domains, uses.select("word", logs.cast("array<double>").alias("logs")), [sizes[d] / total for d in domains])


def with_membership(documents: DataFrame, table: DomainTable, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``tokens`` (words between spaces) and ``membership``, an array of shares that sum to 1, for each row."""
    parts = F.split(F.coalesce(F.col(text), F.lit("")), SPACES)
    rows = documents.select(F.col(key), F.monotonically_increasing_id().alias("_place"), parts.alias("_parts"), _distinct_words(text).alias("_words"))
    tokens = F.size("_parts") - (F.get("_parts", F.lit(0)) == "").cast("int") - (
        (F.size("_parts") > 1) & (F.element_at("_parts", -1) == "")).cast("int")
    rows = rows.select(key, "_place", tokens.cast("long").alias("tokens"), "_words")
    if not table.domains:
        return rows.select(key, "tokens", F.array().cast("array<double>").alias("membership"))
    # A document's words lie in one task, so only one row for each document is sent on.
    found = rows.select(key, "_place", "tokens", F.explode_outer("_words").alias("word")).join(F.broadcast(table.words), "word", "left")
    sums = [F.coalesce(F.sum(F.get("logs", F.lit(j))), F.lit(0.0)).alias(f"_log{j}") for j in range(len(table.priors))]
    logs = F.array(*(F.col(f"_log{j}") + F.log(F.lit(prior)) for j, prior in enumerate(table.priors)))
    rows = found.groupBy(key, "_place", "tokens").agg(*sums).select(key, "tokens", logs.alias("_logs"))
    rows = rows.select(key, "tokens", F.transform("_logs", lambda x: F.exp(x - F.array_max("_logs"))).alias("_odds"))
    whole = sum((F.get("_odds", F.lit(j)) for j in range(len(table.priors))), F.lit(0.0))
    return rows.select(key, "tokens", "_odds", whole.alias("_whole")).select(
        key, "tokens", F.transform("_odds", lambda x: x / F.col("_whole")).alias("membership"))


def _rate(steps: list[list[float]], least: float) -> Column:
    """Replay the projected steps for one row: what each took off, never below ``least``."""
    return reduce(lambda rate, step: F.greatest(F.lit(least), rate - sum(
        (F.get("membership", F.lit(k)) * s for k, s in enumerate(step)), F.lit(0.0))), steps, F.lit(max(1.0, least)))


def fit_rates(members: DataFrame, targets: list[float] | None = None, *, temper: float = 0.7, least: float = 0.0,
              max_steps: int = 100, tolerance: float = 1e-3) -> tuple[Column, list[float], list[float]]:
    """The rate of each row of ``members(tokens, membership)``, and the domains' target and expected tokens.

    ``targets`` are the domains' shares of the mix; without them, the present shares to the power
    ``temper``. With ``least`` 0 the mix keeps the present number of tokens. With a larger one, no
    document's rate falls below it, and the mix is as large as that takes. The steps minimise the squared
    distance to the targets, each domain divided by its present tokens. Those are also what its shares
    have in common with all domains' shares, so no step overshoots, however much the domains overlap.
    Targets that no rates can reach are approached as far as that goes; the last list tells how far. A
    warning says so if the rates still change after ``max_steps``.
    """
    k = len(members.select("membership").schema and (members.select("membership").first() or [[]])[0])
    if not k:
        return F.lit(1.0), [], []

    def totals(rate: Column) -> list[float]:
        return [x or 0.0 for x in members.agg(*(F.sum(rate * F.col("tokens") * F.get("membership", F.lit(j))) for j in range(k))).first()]

    now = totals(F.lit(1.0))
    whole = sum(now)
    if not whole:
        return F.lit(max(1.0, least)), now, now
    wanted = targets or [(x / whole) ** temper for x in now]
    wanted = [x / sum(wanted) for x in wanted]
    size = max([whole] * (not least) + [least * x / w for x, w in zip(now, wanted) if w > 0 and least])
    goal = [size * w for w in wanted]
    steps: list[list[float]] = []
    reached = now
    moved = size
    while len(steps) < max_steps and moved > tolerance * size:
        steps.append([(a - b) / x if x else 0.0 for a, b, x in zip(reached, goal, now)])
        before, reached = reached, totals(_rate(steps, least))
        moved = max(abs(a - b) for a, b in zip(reached, before))
    if moved > tolerance * size:
        warnings.warn(f"the rates still change after {max_steps} steps", stacklevel=2)
    return _rate(steps, least), goal, reached


def with_copies(members: DataFrame, rate: Column, *, key: str = "doc_id") -> DataFrame:
    """Add ``rate`` and ``copies``, the rate rounded up or down by the key's hash so that its mean is the rate."""
    chance = F.pmod(F.xxhash64(key, "tokens"), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")
    return members.withColumn("rate", rate).withColumn("copies", copies.cast("int"))


def mix(documents: DataFrame, table: DomainTable, *, key: str = "doc_id", text: str = "text", targets: list[float] | None = None,
        temper: float = 0.7, least: float = 0.0) -> DataFrame:
    """``key``, ``tokens``, ``membership`` by domain, ``rate`` and ``copies`` for each row."""
    members = kept(with_membership(documents, table, key=key, text=text), "membership")
    rate, _, _ = fit_rates(members, targets, temper=temper, least=least)
    names = F.array(*map(F.lit, table.domains)).cast("array<string>")
    return with_copies(members, rate, key=key).withColumn("membership", F.map_from_arrays(names, "membership"))
