"""The operators applied to the tables of a data folder.

Each job takes a session and a folder with one Parquet table for each name and
returns one row for each document, page, piece or neighbour, with digests in
place of long outputs.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import chat_format as chats
from salesmart.llm import (bpe, centroid_clusters, decontamination, language_id, main_text, near_duplicates,
                           nearest_vectors, packing, repeated_passages, toxicity, url_filter, vector_codes)
from salesmart.session import shared_dir

#: Probability from which a text counts as toxic.
TOXIC = 0.7

#: Rules of the URL filter: host, beginning of the path, allowed.
URL_RULES = [
    ("org", "/", True),
    ("example.org", "/es/", False),
    ("example.org", "/en/1", False),
    ("com", "/fr/", True),
    ("com", "/de/", False),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The part of the documents that a row belongs to."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_text(table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return packing.sequences(table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four parts of them."""
    docs, held_out = table(spark, folder, "documents"), _fold(4) == 2
    model = language_id.fit(docs.where(~held_out).select("doc_id", "text", "lang"))
    return language_id.identify(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, by runs of four words."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), words=4, percent=80)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of two of three
    parts of them."""
    docs, held_out = table(spark, folder, "documents"), _fold(3) == 1
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.fit(docs.where(~held_out).select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """What the formatted training sequences say about each conversation."""
    back = chats.read_back(chats.prefix_trees(conversations))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest_vectors.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has too."""
    return repeated_passages.without_repeats(table(spark, folder, "documents")).select(
        "doc_id", "text", "n_removed", "spans")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document consists of benchmark phrases, and of which items."""
    found = decontamination.contamination(table(spark, folder, "documents"),
                                          table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "n_near")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, allowed boolean")
    return url_filter.judged(table(spark, folder, "pages"), rules)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, with the spread of its cluster and of all."""
    found = centroid_clusters.clusters(table(spark, folder, "embeddings"))
    facts = [(k, inertia, sum(found.inertia), _digest(centroid))
             for k, (centroid, inertia) in enumerate(zip(found.centroids, found.inertia))]
    facts = spark.createDataFrame(
        facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.members.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _digest(numbers: Iterable[int]) -> str:
    return sha256(",".join(map(str, numbers)).encode()).hexdigest()


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens, and of the text that they decode to."""
    return bpe.decoded(bpe.encoded(table(spark, folder, "documents"))).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector, with its error and that of all vectors of its label."""
    found = vector_codes.codes(table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    shared_dir(spark)
    members = found.members.checkpoint()
    labels = members.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    books = _digest(number for book in found.codebooks for entry in book for number in entry)
    return members.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error",
        "label_error", F.lit(books).alias("codebooks_sha256"))
