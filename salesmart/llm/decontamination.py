"""Benchmark passages in training text, found through a positional index.

The index holds a posting (term, doc_id, pos) for every occurrence of a
benchmark term in the documents. A search starts from the rarest terms of each
phrase: their postings, moved back by the term's place in the item, say where
the item would begin in a document. Where two lists agree, the words are
compared in full.

Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import run_dir

#: Words of a phrase. An item with fewer is one phrase.
PHRASE = 10

#: Terms of the benchmark that are broadcast; with more, the planner shuffles.
BROADCAST_TERMS = 500_000

#: Stands after a document's last word, so that its place is the length.
END = "\n"

#: ASCII characters other than digits and lower-case letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """The words of a text: runs of digits, ASCII letters (lowered) and all
    characters beyond ASCII. A null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase,
                          string.ascii_lowercase)
    return F.array_remove(F.split(lowered, BETWEEN), "")


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """``item_id, item, words`` of the items that have an id and a word; item
    tells rows of one id with different texts apart."""
    return (benchmark.where("item_id is not null")
            .select(F.col("item_id").cast("string").alias("item_id"), words("text").alias("words"))
            .where(F.size("words") > 0).distinct()
            .withColumn("item", F.xxhash64("item_id", "words")))


def _placed(items: DataFrame) -> DataFrame:
    return items.select("item", F.size("words").alias("size"),
                        F.posexplode("words").alias("place", "term"))


def _bounded(terms: DataFrame, rows: int = BROADCAST_TERMS) -> DataFrame:
    return F.broadcast(terms) if terms.limit(rows + 1).count() <= rows else terms


def positional_index(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Write the postings of all terms of ``items`` in ``docs`` (doc_id, text) to
    the shared folder, and read them back: term, doc_id, pos. Files are sorted by
    term, so that a search reads the row groups of its terms only. Each document
    also has a posting of END."""
    spark = docs.sparkSession
    terms = _placed(items).select("term").union(spark.range(1).select(F.lit(END))).distinct()
    tokens = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.posexplode(F.concat(words("text"), F.array(F.lit(END)))).alias("pos", "term"))
    path = run_dir(spark, "positional_index")
    (tokens.join(_bounded(terms), "term").select("term", "doc_id", "pos")
     .sortWithinPartitions("term").write.parquet(path))
    return spark.read.parquet(path)


def rarity(index: DataFrame, items: DataFrame) -> DataFrame:
    """``item, size, place, term, n``: the terms of each item and how often each
    occurs in the documents."""
    counts = index.where(F.col("term") != END).groupBy("term").agg(F.count("*").alias("n"))
    return _placed(items).join(counts, "term", "left").select(
        "item", "size", "place", "term", F.coalesce("n", F.lit(0)).alias("n")).checkpoint()


def phrase_starts(index: DataFrame, placed: DataFrame) -> DataFrame:
    """``doc_id, item, start``: where the two rarest terms of a phrase agree that
    the item would begin. Of a phrase of one word, that word is enough."""
    phrase = (placed.withColumn("first", F.explode(F.sequence(
        F.greatest(F.col("place") - PHRASE + 1, F.lit(0)),
        F.least("place", F.greatest(F.col("size") - PHRASE, F.lit(0)))))))
    order = Window.partitionBy("item", "first").orderBy("n", "place")
    whole = Window.partitionBy("item", "first")
    rarest = (phrase.withColumn("rank", F.row_number().over(order))
              .withColumn("least", F.min("n").over(whole))
              .where("rank <= 2 and least > 0").select("item", "size", "place", "term").distinct())
    return (index.join(_bounded(rarest), "term")
            .groupBy("doc_id", "item", (F.col("pos") - F.col("place")).alias("start"))
            .agg(F.count_distinct("place").alias("agree"), F.first("size").alias("size"))
            .where("agree >= least(2, size)").select("doc_id", "item", "start"))


def phrase_matches(docs: DataFrame, items: DataFrame, starts: DataFrame) -> DataFrame:
    """``doc_id, item_id, pos``: the words of ``docs`` inside a phrase of an item."""
    by_doc = starts.groupBy("doc_id").agg(F.collect_list(F.struct("item", "start")).alias("starts"))
    whole = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(by_doc, "doc_id")
             .select("doc_id", "starts", words("text").alias("own")))
    longest = items.agg(F.max(F.size("words"))).first()[0] or 0
    cut = whole.select("doc_id", F.explode(F.transform("starts", lambda s: F.struct(
        s["item"].alias("item"), s["start"].alias("start"),
        F.slice("own", F.greatest(s["start"], F.lit(0)) + 1, F.lit(longest)).alias("own"))))
        .alias("s")).select("doc_id", "s.*")
    skipped = F.greatest(-F.col("start"), F.lit(0))  # item words before the document begins
    size = F.least(F.lit(PHRASE), F.size("words"))
    same = F.filter(F.sequence(F.lit(0), F.size("words") - size), lambda k: (k >= skipped) & (
        F.slice("words", k + 1, size) == F.slice("own", F.greatest(k - skipped, F.lit(0)) + 1, size)))
    return (cut.join(_bounded(items), "item")
            .select("doc_id", "item_id", "start", size.alias("size"), F.explode(same).alias("k"))
            .select("doc_id", "item_id", F.explode(F.sequence(
                F.col("start") + F.col("k"), F.col("start") + F.col("k") + F.col("size") - 1))
                .alias("pos")).distinct())


def proximity_matches(index: DataFrame, placed: DataFrame, terms: int = 3,
                      span: int = 20) -> DataFrame:
    """``doc_id, item``: documents in which the ``terms`` rarest different terms
    of an item (all, if it has fewer) stand within ``span`` words, in any order."""
    order = Window.partitionBy("item").orderBy("n", "term")
    rarest = (placed.select("item", "term", "n").distinct()
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= terms)
              .withColumn("wanted", F.count("*").over(Window.partitionBy("item")))
              .select("item", "term", "wanted"))
    near = Window.partitionBy("doc_id", "item").orderBy("pos").rangeBetween(0, span - 1)
    return (index.join(_bounded(rarest), "term")
            .withColumn("found", F.size(F.collect_set("term").over(near)))
            .where("found = wanted").select("doc_id", "item").distinct())


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each doc_id of ``docs`` (doc_id, text), searched for the items
    of ``benchmark`` (item_id, text): n_words, n_hit (words inside a phrase of an
    item), items (sorted ids of the items with such phrases) and n_near (items
    whose rarest terms stand close together, phrase or not).

    Null and empty texts have no words and no hits, items without words match
    nothing, and rows without an id take no part. Rows that repeat a doc_id with
    the same text count once.
    """
    items = benchmark_items(benchmark).checkpoint()
    index = positional_index(docs, items)
    placed = rarity(index, items)
    found = phrase_matches(docs, items, phrase_starts(index, placed))
    hits = found.groupBy("doc_id").agg(F.count_distinct("pos").alias("n_hit"),
                                       F.array_sort(F.collect_set("item_id")).alias("items"))
    near = proximity_matches(index, placed).groupBy("doc_id").agg(F.count("*").alias("n_near"))
    ends = index.where(F.col("term") == END).groupBy("doc_id").agg(
        F.max("pos").cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return (ends.join(hits, "doc_id", "left").join(near, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", none).alias("items"),
                    F.coalesce("n_near", F.lit(0)).alias("n_near")))
