"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import (
    centroids,
    decontaminate,
    grades,
    language,
    line_templates,
    near_duplicates,
    pieces,
    prefix_counts,
    pseudonyms,
    quality_rules,
    token_store,
    url_filters,
    vectors,
    whitening,
)
from trendlens.session import work_dir

#: Most tokens of a document that fits a training context.
CONTEXT_TOKENS = 4096
#: Which pages of a crawl are used: one top-level domain as a whole but for a language and a section, and
#: languages of another one.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and exact tokens of every document, and whether it exceeds a training context."""
    counts = prefix_counts.prefix_token_counts(_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    model = _tokenizer("piece_bpe_32k.model")
    decoded = pieces.encode_documents(_table(spark, tables_dir, "documents"), model, decode=True)
    return decoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document in a newly written token store."""
    path = work_dir(spark, "token-store")
    token_store.write_tokens(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), path, end_id=2)
    n_tokens = (F.octet_length("tokens") / 4).cast("long")
    return token_store.read_tokens(spark, path).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    model = language.learn_languages(docs.where(fold != 2))
    held_out = F.coalesce(fold == 2, F.lit(False))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected quality and decency of every document, learned from ratings; those good at both are kept."""
    docs = _table(spark, tables_dir, "documents")
    ratings = _table(spark, tables_dir, "labels").select("doc_id", "quality", (1 - F.col("toxic")).alias("decency")).dropna("all", subset=["quality", "decency"])
    rated = docs.select("doc_id", "text").join(F.broadcast(grades.sample_ratings(ratings)), "doc_id")
    return grades.grade_documents(docs, grades.fit_grades(rated, grade_cols=("quality", "decency")))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a benchmark passage, and the items they come from."""
    found = decontaminate.find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether the fixed and the adaptive rules keep it."""
    return quality_rules.apply_quality_rules(_table(spark, tables_dir, "documents"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(_table(spark, tables_dir, "documents"))


def unrepeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the boilerplate lines that another document already has."""
    return line_templates.drop_repeated_lines(_table(spark, tables_dir, "documents")).select("doc_id", "text")


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with pseudonyms for personal data, and whether it had any.

    The key comes from the session setting `trendlens.pseudonym.key`; without one, each run draws its own.
    """
    key = spark.conf.get("trendlens.pseudonym.key", None) or secrets.token_hex(32)
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", F.col("text").alias("original"))
    hidden = pseudonyms.pseudonymize_documents(docs, key)
    return hidden.select("doc_id", "text", (~F.col("text").eqNullSafe(F.col("original"))).alias("changed"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every crawled page, with blocks carried over to its aliases."""
    pages = _table(spark, tables_dir, "pages")
    return url_filters.judge_urls(pages, url_filters.rule_table(spark, URL_RULES), url_filters.declared_aliases(pages))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding, which is rounded down to 64ths."""
    steps = vectors.whole_vectors(_table(spark, tables_dir, "embeddings"), scale=64, offset=1_000_000)
    return whitening.whiten(steps).withColumnRenamed("id", "vec_id")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 entries, rounded down to 1024ths, after ten rounds with eight centroids."""
    embeddings = _table(spark, tables_dir, "embeddings")
    steps = vectors.whole_vectors(embeddings.where(F.size("embedding") == 64), scale=1024, largest=centroids.LARGEST)
    found = centroids.cluster_vectors(steps, clusters=8, rounds=10, seed="3")
    digest = F.sha2(F.array_join("centroid", ","), 256)
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
