"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

A text's set holds the fingerprints of its distinct runs of `size` words (A-Z lower-cased); a text
with fewer words has its whole word sequence as the only member, and one without words has an
empty set, which is linked with nothing. Two texts are linked when
100 * |intersection| >= percent * |union|. The result is exact for any order of the input.

The join works on one row per distinct set:

1. Uniqueness. A set of n members whose partner must share c = ceil(percent * n / 100) of them has
   none if more than n - c members occur nowhere else. Three tenths of the fingerprint range are
   counted to see this, which settles nearly every ordinary text for a fraction of the shuffle.
2. Prefixes. The sets that remain are ordered from the rarest member to the most frequent one; two
   linked sets share a member within their first n - c + 1. Members of one set only come first and
   join nothing.
3. Filters. Pairs that share a prefix member must have close sizes (length), enough members left
   behind the shared one (positional), and similar counts in fixed parts of the fingerprint range
   (suffix). Only then their whole sets are compared, once per pair.
4. Groups. In every prefix member's list, sets are first compared with the set that has the fewest
   members of its own, the likely origin of the copies. Sets that are connected by then need no
   further comparison with one another, so a large group of copies costs about one comparison per
   copy, not one per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaysight.llm.components import components
from quaysight.llm.store import landed, small
from quaysight.llm.words import blocks, signed, split_words, windows

SAMPLE = 0.3  # part of the fingerprint range that the uniqueness step counts
PARTS = 16  # parts of the fingerprint range that the suffix filter compares, told by the top four bits
SET_SCHEMA = "text_key BIGINT, set_id BIGINT, n_grams BIGINT"


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group texts: one row per row of `docs` (doc_id, text; other columns are ignored).

    Returns doc_id, text_key (a fingerprint of the text), n_grams (set size) and component_id, the
    smallest doc_id among all texts that can be reached by links. A null doc_id counts only if a
    group has no other. Repeated rows are equal sets and share a group, except for empty texts,
    which are groups of their own.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sets = landed(texts.mapInArrow(_measure(size), "doc_id BIGINT, " + SET_SCHEMA), "gram-sets")
    filled = sets.where("n_grams > 0")
    edges = _links(texts, filled, size, percent)
    labels = components(edges)
    member = filled.join(labels, filled.set_id == labels.node, "left").select(
        "doc_id", "text_key", "n_grams", F.coalesce("component", "set_id").alias("component"))
    first = member.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    columns = ("doc_id", "text_key", "n_grams", "component_id")
    alone = sets.where("n_grams = 0").withColumn("component_id", F.col("doc_id"))
    return member.join(first, "component").select(*columns).unionByName(alone.select(*columns))


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each group of near duplicates, that of the smallest doc_id, with all columns."""
    found = landed(near_duplicates(docs, size, percent), "near-duplicates")
    same = F.col("doc_id").eqNullSafe(F.col("component_id"))
    rows = found.groupBy("doc_id", "text_key").agg(
        F.count("*").alias("copies"), F.max(same & (F.col("n_grams") > 0)).alias("kept"), F.max("n_grams").alias("n"))
    # A text leaves if its group keeps another; rows that repeat both doc_id and text are reduced to one.
    gone = small(landed(rows.where("n > 0 and (not kept or copies > 1)"), "near-duplicates-gone"))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("text_key")).alias("d")
    match = lambda g: F.col("d.doc_id").eqNullSafe(g.doc_id) & (F.col("d.text_key") == g.text_key)
    kept = keyed.join(gone, match(gone), "left_anti")
    repeated = gone.where("kept")
    if not repeated.isEmpty():
        kept = kept.unionByName(keyed.join(repeated, match(repeated), "left_semi").dropDuplicates(["doc_id", "text_key"]))
    return kept.select("row.*")


def gram_sets(texts, size: int):
    """Distinct n-gram fingerprints of all texts: flat, by text and value, and where each text's begin."""
    words = split_words(texts, fold_case=True)
    grams, at = windows(words.hash, words.first, size)
    owner = words.text_index()[at]
    count = np.diff(words.first)
    few = np.flatnonzero((count > 0) & (count < size))
    for n in range(1, size):
        short = few[count[few] == n]
        if len(short):  # the whole sequence of each of these texts
            index = words.first[short][:, None] + np.arange(n)
            whole, _ = windows(words.hash[index].ravel(), np.arange(len(short) + 1) * n, n)
            grams, owner = np.concatenate([grams, whole + np.uint64(n)]), np.concatenate([owner, short])
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, owner = grams[new], owner[new]
    return grams, np.searchsorted(owner, np.arange(len(texts) + 1))


def _set_ids(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A fingerprint of each whole set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams * (grams | np.uint64(1)), dtype=np.uint64)])
    plain = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams, dtype=np.uint64)])
    take = lambda x: x[first[1:]] - x[first[:-1]]
    a, b = take(total), take(plain)
    return (a ^ (b >> np.uint64(31)) ^ (b << np.uint64(33))) * np.uint64(0x9E3779B97F4A7C15)


def _measure(size: int):
    def run(batches):
        for rows, texts in blocks(batches):
            grams, first = gram_sets(texts, size)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_key"), pa.array(signed(_set_ids(grams, first))),
                 pa.array(np.diff(first))], ["doc_id", "text_key", "set_id", "n_grams"])
    return run


def _sampled(size: int):
    top = np.uint64(int(SAMPLE * (1 << 64)))

    def run(batches):
        for _, texts in blocks(batches):
            grams, first = gram_sets(texts, size)
            owner = np.repeat(signed(_set_ids(grams, first)), np.diff(first))
            take = grams < top
            yield pa.RecordBatch.from_arrays([pa.array(signed(grams[take])), pa.array(owner[take])], ["gram", "set_id"])
    return run


def _whole(size: int):
    def run(batches):
        for _, texts in blocks(batches):
            grams, first = gram_sets(texts, size)
            part = np.repeat(np.arange(len(texts)) * PARTS, np.diff(first)) + (grams >> np.uint64(60)).astype(np.int64)
            parts = np.bincount(part, minlength=len(texts) * PARTS)
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(signed(grams)))
            counts = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * PARTS, pa.int32()), pa.array(parts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(_set_ids(grams, first))), lists, counts], ["set_id", "grams", "parts"])
    return run


def _needed(n: Column, percent: int) -> Column:
    """How many of n members a linked set shares at least."""
    return F.ceil(n * percent / 100)


def _links(texts: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Enough verified links (a, b: set ids) to connect all sets that links connect."""
    distinct = sets.groupBy("set_id").agg(F.max("n_grams").alias("n"), F.min("text_key").alias("text_key"))
    own = (texts.select("text").mapInArrow(_sampled(size), "gram BIGINT, set_id BIGINT")
           .groupBy("gram").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other"))
           .where("set_id = other").groupBy("set_id").agg(F.count("*").alias("own")))
    open_sets = distinct.join(own, "set_id", "left").where(
        F.coalesce("own", F.lit(0)) <= F.col("n") - _needed(F.col("n"), percent))
    wanted = small(landed(open_sets.select("text_key"), "open-sets"))
    whole = landed(texts.join(wanted, "text_key", "left_semi").select("text")
                   .mapInArrow(_whole(size), "set_id BIGINT, grams ARRAY<BIGINT>, parts ARRAY<BIGINT>")
                   .groupBy("set_id").agg(F.first("grams").alias("grams"), F.first("parts").alias("parts")), "open-grams")
    posts = landed(_prefixes(whole, percent), "gram-prefixes")

    pairs = landed(_with_origin(posts, percent), "first-pairs")
    links = landed(_verified(pairs, whole, percent), "first-links")
    labels = components(links)
    labelled = posts.join(labels, posts.set_id == labels.node, "left").select(
        *posts.columns, F.coalesce("component", "set_id").alias("component"))
    rest = _across(labelled, percent).join(pairs, ["a", "b"], "left_anti")
    return links.unionByName(_verified(rest, whole, percent))


def _prefixes(whole: DataFrame, percent: int) -> DataFrame:
    """Prefix members that occur in other sets too, with their place in the set's order.

    Columns: gram, set_id, n, own (members that no other set has), place, parts.
    """
    members = whole.select("set_id", F.explode("grams").alias("gram"))
    shared = members.groupBy("gram").agg(F.count("*").alias("sets")).where("sets > 1")
    ordered = members.join(shared, "gram").groupBy("set_id").agg(
        F.array_sort(F.collect_list(F.struct("sets", "gram"))).alias("shared"))
    sized = whole.select("set_id", F.size("grams").cast("long").alias("n"), "parts")
    keep = F.col("n") - _needed(F.col("n"), percent) + 1
    return (ordered.join(sized, "set_id").withColumn("own", F.col("n") - F.size("shared")).where(F.col("own") < keep)
            .select("set_id", "n", "own", "parts", F.posexplode(F.slice("shared", F.lit(1), (keep - F.col("own")).cast("int"))))
            .select("col.gram", "set_id", "n", "own", (F.col("own") + F.col("pos")).alias("place"), "parts"))


def _may_link(percent: int) -> Column:
    """Length, positional and suffix filters on a pair of prefix rows x and y."""
    nx, ny = F.col("x.n"), F.col("y.n")
    length = (100 * nx >= percent * ny) & (100 * ny >= percent * nx)
    left = F.least(nx - F.col("x.place"), ny - F.col("y.place"))
    positional = left * (100 + percent) >= percent * (nx + ny)
    apart = F.aggregate(F.zip_with("x.parts", "y.parts", lambda p, q: F.abs(p - q)), F.lit(0).cast("long"), lambda s, v: s + v)
    suffix = (nx + ny - apart) * (100 + percent) >= 2 * percent * (nx + ny)
    return length & positional & suffix


def _pair() -> list[Column]:
    return [F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")]


def _with_origin(posts: DataFrame, percent: int) -> DataFrame:
    """Each set with the set that has the smallest share of members of its own, per prefix member."""
    rank = F.struct((F.col("own") / F.col("n")).alias("share"), "set_id")
    origin = posts.groupBy("gram").agg(F.min_by(F.struct("set_id", "n", "place", "parts"), rank).alias("o"))
    origin = origin.select("gram", "o.*").alias("y")
    x = posts.alias("x")
    on = (F.col("x.gram") == F.col("y.gram")) & (F.col("x.set_id") != F.col("y.set_id")) & _may_link(percent)
    return x.join(origin, on).select(*_pair()).distinct()


def _across(posts: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a prefix member and aren't connected yet."""
    open_lists = posts.groupBy("gram").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("gram")
    rows = posts.join(open_lists, "gram", "left_semi")
    on = ((F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") < F.col("y.component")) & _may_link(percent))
    return rows.alias("x").join(rows.alias("y"), on).select(*_pair()).distinct()


def _verified(pairs: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    a = whole.select(F.col("set_id").alias("a"), F.col("grams").alias("a_grams"))
    b = whole.select(F.col("set_id").alias("b"), F.col("grams").alias("b_grams"))
    shared = F.size(F.array_intersect("a_grams", "b_grams"))
    union = F.size("a_grams") + F.size("b_grams") - shared
    return pairs.join(a, "a").join(b, "b").where(100 * shared >= percent * union).select("a", "b")
