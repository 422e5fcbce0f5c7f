"""How far the sources of each language differ in the words they use.

Every source's word frequencies are smoothed over the words that its language keeps, and two
sources are compared by a chi-square sum over all of these words. Most words are absent from most
sources, so the sum starts from the value that two absences give, and is corrected for the words
that one source has and for those that both have. The last part comes from a frequent-pattern tree:
each word is a row of its sources, the commonest first, and rows with the same beginning share
nodes, so that a node meets each of its ancestors once for all of the words below it.

Null texts, languages and sources count as empty ones. Repeated rows count each time. All sums are
exact 64-bit integers: the frequencies of a source add up to about `SCALE`, which bounds every sum
of squares by about SCALE * SCALE.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from .ragged import text_slices

SCALE = 1_000_000_000
#: Everything between words: ASCII characters that are not letters.
GAPS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term and the documents that hold it.

    A row with an empty term and zeros stands for every language and source, also without terms.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", max_bytes=8 << 20):
            groups = pa.table([batch.column("lang"), batch.column("source")], ["lang", "source"])
            distinct = groups.group_by(["lang", "source"]).aggregate([])
            codes = {tuple(g.values()): i for i, g in enumerate(distinct.to_pylist())}
            group_of = np.array([codes[g] for g in zip(*(groups[c].to_pylist() for c in groups.column_names))])
            words = pc.split_pattern_regex(pc.ascii_lower(batch.column("text")), GAPS)
            coded = words.flatten().dictionary_encode()
            terms, term = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
            doc = np.repeat(np.arange(len(words)), np.diff(words.offsets.to_numpy()))
            # Occurrences per document first, then both counts per group.
            pairs, n = np.unique(doc * len(terms) + term, return_counts=True)
            keys = group_of[pairs // len(terms)] * len(terms) + pairs % len(terms)
            keys, at = np.unique(keys, return_inverse=True)
            occurrences = np.zeros(len(keys), dtype=np.int64)
            np.add.at(occurrences, at, n)
            group, term = keys // len(terms), terms.take(pa.array(keys % len(terms)))
            named = distinct.take(pa.array(group))
            found = pa.table([named["lang"], named["source"], term, pa.array(occurrences),
                              pa.array(np.bincount(at, minlength=len(keys)))], ["lang", "source", "term", "n", "docs"])
            empty = pa.table([distinct["lang"], distinct["source"], pa.array([""] * len(codes), term.type),
                              *[pa.array(np.zeros(len(codes), dtype=np.int64))] * 2], found.column_names)
            yield from pa.concat_tables([found.filter(pc.not_equal(found["term"], "")), empty]).to_batches()

    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return texts.mapInArrow(run, "lang string, source string, term string, n long, docs long").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def frequency(count: Column | str, total: Column | str) -> Column:
    """1 + floor(SCALE * (count + 1) / total), without overflow."""
    return F.call_function("div", (F.lit(1) + count).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)"),
                           F.nullif(total, F.lit(0)).cast("decimal(19,0)")) + 1


def distance(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q): how far frequency p is from an expected frequency q."""
    return F.call_function("div", (p - q) * (p - q), q)


def shared_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the words that two sources share, from sorted rows of (lang, path, words).

    A path lists (place, p, p0) per source: its place in the order, its frequency of the word and
    the one it has for absent words. Each batch is one tree, whose nodes are the places where a row
    stops being equal to the row before it.
    """

    def cost(p, q):
        return (p - q) ** 2 // q

    for batch in batches:
        if not batch.num_rows:
            continue
        coded = batch.column("lang").dictionary_encode()
        lang, path = coded.indices.to_numpy(), batch.column("path")
        bounds = path.offsets.to_numpy().astype(np.int64)
        place, p, p0 = (path.values.field(i).to_numpy() for i in range(3))
        start, length = bounds[:-1], np.diff(bounds)
        words, places = batch.column("words").to_numpy(), int(place.max()) + 1
        same = np.append(False, lang[1:] == lang[:-1])
        keys, sums = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for depth in range(int(length.max())):
            rows = np.flatnonzero(length > depth)
            here, before = start[rows] + depth, start[rows - 1] + depth
            shared = same[rows] & (length[rows - 1] > depth)
            shared[shared] = (place[here[shared]] == place[before[shared]]) & (p[here[shared]] == p[before[shared]])
            same = np.zeros(len(start), dtype=bool)
            same[rows[shared]] = True
            first = np.flatnonzero(~shared)
            below = np.add.reduceat(words[rows], first)  # the words whose rows pass through each node
            step = max(1, 500_000 // max(depth, 1))
            for i in range(0, len(first) if depth else 0, step):
                node = here[first[i:i + step]][:, None]
                above = node - depth + np.arange(depth)
                group = lang[rows[first[i:i + step]]][:, None].astype(np.int64) * places
                for a, b in ((node, above), (above, node)):
                    change = cost(p[a], p[b]) - cost(p[a], p0[b]) - cost(p0[a], p[b]) + cost(p0[a], p0[b])
                    found, at = np.unique(((group + place[a]) * places + place[b]).ravel(), return_inverse=True)
                    total = np.zeros(len(found), dtype=np.int64)
                    np.add.at(total, at, (change * below[i:i + step, None]).ravel())
                    keys.append(found)
                    sums.append(total)
        key = np.concatenate(keys)
        yield pa.record_batch([coded.dictionary.take(pa.array(key // places // places)), pa.array(key // places % places),
                               pa.array(key % places), pa.array(np.concatenate(sums))], names=["lang", "a", "b", "shared"])


def audit(docs: DataFrame, work: str, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part `pair` compares the source with each other source of its language, over the terms found in
    at least `min_docs` documents of the language. Part `term` lists the `top_terms` terms that the
    source uses most beyond its language's average. Intermediate tables go to the folder `work`.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    counts = stored(word_counts(docs), "counts")
    kept = stored(counts.where("term != ''").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n_lang"), F.collect_list(F.struct("source", "n")).alias("sources")
    ).where(F.col("docs") >= min_docs), "terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n_lang").alias("lang_total"))
    uses = kept.select("lang", "term", "n_lang", F.size("sources").alias("n_sources"), F.inline("sources"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("own_terms"))
    groups = stored(
        counts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .fillna(0).withColumns({
            "total": F.col("total") + F.col("terms"), "lang_total": F.col("lang_total") + F.col("terms"),
            "place": F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("own_terms"), "source"))})
        .withColumn("p0", frequency(F.lit(0), F.col("total"))), "groups")

    uses = uses.join(groups, ["lang", "source"]).withColumn("p", frequency(F.col("n"), F.col("total")))
    average = frequency(F.col("n_lang"), F.col("lang_total"))
    typical = uses.withColumn("q", average).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        distance(F.col("p"), F.col("q")).alias("value"))

    steps = uses.groupBy("lang", "source", "p").agg(F.count("*").alias("words")).groupBy("lang", "source").agg(
        F.collect_list(F.struct("p", "words")).alias("steps"))
    paths = stored(uses.where("n_sources > 1").groupBy("lang", "term").agg(
        F.array_sort(F.collect_list(F.struct("place", "p", "p0"))).alias("path")).groupBy("lang", "path").agg(
        F.count("*").alias("words")), "paths")
    tree = paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path").mapInArrow(
        shared_corrections, "lang string, a long, b long, shared long").groupBy("lang", "a", "b").agg(
        F.sum("shared").alias("shared"))

    profile = groups.join(steps, ["lang", "source"], "left")

    def side(name: str) -> DataFrame:
        return profile.select("lang", "terms", *[F.col(c).alias(f"{name}_{c}") for c in ("source", "place", "p0", "steps")])

    a0, b0 = F.col("a_p0"), F.col("b_p0")

    def own_words(steps: str, cost) -> Column:
        """Change of the sum for the words that one source has, as if the other had none of them."""
        return F.aggregate(F.coalesce(steps, F.array()), F.lit(0).cast("long"),
                           lambda total, s: total + s["words"] * (cost(s["p"]) - distance(a0, b0)))

    value = (F.col("terms") * distance(a0, b0) + own_words("a_steps", lambda p: distance(p, b0))
             + own_words("b_steps", lambda p: distance(a0, p)) + F.coalesce("shared", F.lit(0)))
    pairs = side("a").join(side("b").drop("terms"), "lang").where("a_place != b_place").join(
        tree.select("lang", F.col("a").alias("a_place"), F.col("b").alias("b_place"), "shared"),
        ["lang", "a_place", "b_place"], "left").select(
        "lang", F.col("a_source").alias("source"), F.lit("pair").alias("part"), F.col("b_source").alias("item"),
        F.coalesce(value, F.lit(0)).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(typical.withColumn("rank", rank).where(F.col("rank") <= top_terms))
