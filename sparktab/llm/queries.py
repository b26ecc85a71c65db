"""Named jobs over a data folder: each takes (spark, data_dir) and covers its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.llm import (
    bit_planes, chunk_terms, decontaminate, language, licences, main_text, minhash, nearest, piece_counts, pieces, shards,
    simhash, warc)
from sparktab.session import job_dir
from sparktab.sources.tables import read_table

SHARDS = 24
NEIGHBOURS = 20
CLUSTERS, ROUNDS = 40, 5


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut the corpus into 24 sorted shards whose text bytes are nearly equal."""
    docs = read_table(spark, data_dir, "documents")
    rows = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
                       F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"), F.xxhash64("text").alias("text_hash"))
    placed = shards.histogram_sort(rows, SHARDS, F.col("size"), F.col("text_hash"), F.col("doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in 13-word matches with benchmark items."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    found = decontaminate.find_matches(docs, items, keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        decontaminate.contaminated().alias("contaminated"), "longest_match", "longest_start")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document, by 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    found = simhash.near_groups(docs, shingle_words=4, keep=["doc_id"])
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    coded = pieces.encode_and_decode(read_table(spark, data_dir, "documents"), piece_model(), keep=["doc_id", "text"])
    return coded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", pieces.same_text().alias("round_trip"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and licence texts in every document."""
    found = licences.scan(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return found.select("doc_id", "n_words", F.col("n_names").alias("n_base"), "first_word", "last_word",
                        F.array_join("name_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score", "spans")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the unigram vocabulary."""
    return piece_counts.count_pieces(read_table(spark, data_dir, "documents"), piece_model(), keep=["doc_id", "source"])


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all others."""
    rows = nearest.usable(read_table(spark, data_dir, "embeddings"), "embedding", "vec_id")
    return nearest.nearest(rows.where("id % 20 = 0"), nearest.build_index(rows), NEIGHBOURS)


def held_out() -> Column:
    """Documents that take no part in learning: a fifth, by the hash of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit(docs.where(~held_out()))
    found = language.identify(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = main_text.extract(read_table(spark, data_dir, "pages"), keep=["page_id", "url"])
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and look every one up again through the capture index."""
    pages, folder = read_table(spark, data_dir, "pages"), job_dir(spark, "warc")
    parts = warc.write_index(warc.write_archives(pages, folder), folder)
    return warc.lookup(pages.select("url"), parts, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their wording, and the terms that mark each source."""
    return chunk_terms.divergence(read_table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding after five rounds with 40 centroids, and how tight the clusters are."""
    found, centroids = bit_planes.cluster(read_table(spark, data_dir, "embeddings"), CLUSTERS, ROUNDS, keep=["vec_id"])
    found = found.checkpoint()
    total = F.sum(F.col("distance").cast("decimal(20,0)")).cast("long")
    digests = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())],
                                    "cluster int, components string")
    clusters = (found.groupBy("cluster").agg(total.alias("cluster_inertia")).join(digests, "cluster")
                .crossJoin(found.agg(total.alias("inertia"))))
    # One row for each of the 40 clusters.
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles; the first of each group is kept."""
    found = minhash.near_groups(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
