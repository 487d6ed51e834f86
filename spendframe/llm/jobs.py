"""Corpus jobs: functions of (spark, tables_dir) over `documents`, `embeddings`, `pages`, `labels` and `benchmark`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendframe.llm import (
    exact_copies,
    language,
    lexical_ranking,
    main_text,
    mixing,
    near_copies,
    neighbours,
    packing,
    repeated_passages,
    secrets,
    toxicity,
    vector_products,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out() -> Column:
    """A fifth of the documents, chosen by id, that models are not fitted on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score, margin, accepted."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    dictionaries = language.learn_dictionaries(docs.where(~_held_out()))
    return language.identify(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id",
        _held_out().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.col("lang_margin").alias("margin"),
        F.col("lang_accepted").alias("accepted"),
    )


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages that repeat: doc_id, n_words, n_removed, kept_sha256."""
    cut = repeated_passages.remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one: query_id, rank, vec_id, score (distance)."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def with_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add `quality`: documents labelled good weigh twice as much as unlabelled ones, bad ones half."""
    labels = _table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("good"))
    weight = F.when(F.col("good") == 1, 2.0).when(F.col("good") == 0, 0.5).otherwise(1.0)
    return docs.join(labels, "doc_id", "left").withColumn("quality", weight).drop("good")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix of the sources takes each document, with its source's size and target."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count().alias("size"))
    mixed = mixing.mix(with_quality(spark, docs, tables_dir))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "epochs")


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, their digest, and all spans."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def times(form: int) -> Column:
        return F.size(F.filter("known", lambda span: span["form"] == form)).cast("long")

    counts = [times(i).alias(f"n_{name}") for i, (name, *_) in enumerate(secrets.FORMS)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secrets.written(F.col("known")), 256).alias("base_sha256"),
        secrets.written(F.concat("known", "random")).alias("spans"),
    )


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted, evidence."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic")
    index = toxicity.learn(docs, labels.where(~_held_out()))
    return toxicity.score_toxicity(docs, index).select(
        "doc_id",
        _held_out().alias("held_out"),
        F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= 0.5).cast("int").alias("predicted"),
        F.col("toxic_evidence").alias("evidence"),
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Padded batches of all documents, by their length in words."""
    docs = _table(spark, tables_dir, "documents")
    return packing.pack(docs.select("doc_id", mixing.word_count().alias("length")))


def find_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies of every document: doc_id, class_id, n_links."""
    return near_copies.find_near_copies(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays: doc_id, keep_id, group_size, kept, text_sha256."""
    return exact_copies.find_copies(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def largest_vector_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 vectors with the largest product with every fiftieth vector: query_id, rank, vec_id, score."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vector_products.largest_products(vectors.where("vec_id % 50 = 0"), vectors)


def rank_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 documents closest in wording to every benchmark item: item_id, rank, doc_id, score."""
    return lexical_ranking.rank_documents(_table(spark, tables_dir, "benchmark"), _table(spark, tables_dir, "documents"))
