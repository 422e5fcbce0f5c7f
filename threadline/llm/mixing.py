"""Mixing documents to target weights, by raking and calibrated sampling.

Tokens are summed per cell, a cell being one combination of source, language
and topic (or whatever columns are given). Iterative proportional fitting then
scales the cells to the target share of each source, each language and each
topic in turn until all of them hold. What a cell gained, relative to the cell
that gained most, is the probability with which its documents are drawn. Where
that would leave too few tokens, because a rare value should hold more than it
has, the cells that gained most give all they have and the others give more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import cut_lineage
from .columns import free_name

#: Cell tables up to this many rows are sent to every task; larger ones are joined by shuffling.
BROADCAST_CELLS = 100_000


def token_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def text_form(text: Column) -> Column:
    """A coarse class of a text by its form, for tables that name no topic."""
    return (F.when(text.isNull() | (text == ""), "empty")
            .when(text.contains("License"), "legal")
            .when(text.contains(" | "), "table")
            .when(text.rlike("[0-9]"), "records")
            .otherwise("prose"))


def given_share(value: Column, shares: dict) -> Column:
    """The share that `shares` names for a value, else null."""
    found = F.when(F.lit(False), F.lit(0.0))
    for name, share in shares.items():
        found = found.when(value.eqNullSafe(F.lit(name)), F.lit(float(share)))
    return found


def raked(cells: DataFrame, exponent: float, targets: list[dict], tolerance: float = 1e-6, max_sweeps: int = 60) -> DataFrame:
    """Cells (struct `cell`, `tokens`) with `weight`, the tokens they should have.

    `targets` has the target shares by value for each field of `cell`. Values
    that it does not name divide what the named ones leave, in proportion to
    their own share to the power of `exponent`: 1 keeps their shares, 0 makes
    them equal. The shares of the values that have tokens are rescaled to sum to one.
    Fitting stops when no value is off by more than `tolerance` of all tokens.
    Targets that no weights can meet, because cells are missing, end after `max_sweeps`.
    """
    names = [f"cell.{f.name}" for f in cells.schema["cell"].dataType.fields]
    values = [Window.partitionBy(name) for name in names]
    everything = Window.partitionBy()
    # One partition: the table has a row per combination, however many documents there are.
    cells = cells.select("cell", "tokens", F.col("tokens").cast("double").alias("weight")).coalesce(1)
    for i, value in enumerate(values):
        own, rows = F.sum("tokens").over(value), F.count("*").over(value)
        cells = cells.withColumn(f"part{i}", F.when(own > 0, F.pow(own, F.lit(exponent))).otherwise(0.0))
        if targets[i]:
            given = given_share(F.col(names[i]), targets[i])
            unnamed = F.sum(F.when(given.isNull(), F.col(f"part{i}") / rows)).over(everything)
            left = max(0.0, 1.0 - sum(targets[i].values()))
            cells = cells.withColumn(f"part{i}", F.when(own > 0, F.coalesce(
                given, F.col(f"part{i}") * left / F.nullif(unnamed, F.lit(0.0)))).otherwise(0.0))
        cells = cells.withColumn(f"each{i}", F.col(f"part{i}") / rows)
        cells = cells.withColumn(f"target{i}", F.col(f"part{i}") * F.sum("tokens").over(everything)
                                 / F.sum(f"each{i}").over(everything)).drop(f"part{i}", f"each{i}")
    for _ in range(0, max_sweeps, 4):
        for _ in range(4):
            for i, value in enumerate(values):
                now = F.sum("weight").over(value)
                cells = cells.withColumn("weight", F.when(
                    now > 0, F.col("weight") * F.col(f"target{i}") / now).otherwise(0.0))
        cells = cut_lineage(cells).coalesce(1)
        off = cells.select([F.abs(F.sum("weight").over(value) - F.col(f"target{i}")).alias(f"off{i}")
                            for i, value in enumerate(values)] + ["tokens"])
        worst = off.agg(F.max(F.greatest(*[f"off{i}" for i in range(len(values))], F.lit(0.0)))
                        / F.sum("tokens")).first()[0]
        if not worst or worst <= tolerance:
            break
    return cells.select("cell", "tokens", "weight")


def drawing_rates(cells: DataFrame, least: float) -> DataFrame:
    """(cell, rate) of cells with `tokens` and `weight`: the rate is the gain over a common scale, at most 1.

    The scale is the largest gain, or the largest scale that still keeps the share `least` of all
    tokens, if that is smaller. With the k cells of most gain kept whole, the others keep their weight over the
    scale; what is really kept is the least of these sums over all k, so the scale sought is the
    least of those that each k allows.
    """
    gain = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens"))
    everything = Window.partitionBy()
    before = everything.orderBy(F.desc_nulls_last("gain"), "cell").rowsBetween(Window.unboundedPreceding, -1)
    whole, rest = F.coalesce(F.sum("tokens").over(before), F.lit(0)), F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    wanted = F.sum("tokens").over(everything) * F.lit(least) - whole
    allowed = F.when((wanted > 0) & (F.col("gain") > 0), (F.sum("weight").over(everything) - rest) / wanted)
    cells = cells.withColumn("gain", gain).withColumn("allowed", allowed)
    scale = F.least(F.max("gain").over(everything), F.min("allowed").over(everything))
    return cells.select("cell", F.coalesce(F.least(F.col("gain") / scale, F.lit(1.0)), F.lit(1.0)).alias("rate"))


def with_probability(docs: DataFrame, dimensions: dict[str, Column], tokens: Column,
                     exponent: float = 0.9, targets: dict[str, dict] | None = None, least: float = 0.1,
                     name: str = "probability") -> DataFrame:
    """All columns of `docs` and `probability`, that of drawing the document, between 0 and 1.

    `dimensions` names at least two columns or expressions to balance; null is
    a value like any other. `targets` holds the wanted shares of tokens by
    dimension and value, such as {"source": {"forum": 0.1}}; the other values
    divide the rest by their own shares to the power of `exponent`. Cells without a token keep all their documents.
    At least the share `least` of all tokens is expected to be drawn, so one rare value cannot empty the corpus.
    The new column is called `name`; a column that has this name already is replaced.
    """
    key = F.struct(*[column.alias(f"d{i}") for i, column in enumerate(dimensions.values())])
    cells = raked(docs.select(key.alias("cell"), tokens.alias("tokens")).groupBy("cell").agg(
        F.sum("tokens").alias("tokens")), exponent, [(targets or {}).get(name, {}) for name in dimensions])
    cell = free_name(docs, "mixing_cell")
    rates = cut_lineage(drawing_rates(cells, least).select(F.col("cell").alias(cell), F.col("rate").alias(name)))
    if rates.count() <= BROADCAST_CELLS:
        rates = F.broadcast(rates)
    return docs.withColumn(cell, key).drop(name).join(rates, cell).drop(cell)


def drawn(probability: Column, *identity: str, seed: int = 42) -> Column:
    """Whether a document is drawn: a hash of its columns `identity` falls below its probability."""
    steps = 1 << 53
    return F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(steps)) < probability * steps
