"""The corpus operators applied to a folder of tables, with production parameters.

Every function takes ``(spark, folder)`` and returns one row per document, page or
vector of the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch.llm import (
    decontamination,
    embedding_dedup,
    jaccard_join,
    language_id,
    lexical_search,
    page_text,
    personal_data,
    quality,
    secret_scan,
    source_mixing,
    token_counts,
    toxicity,
    vector_codes,
)
from runwatch.llm.common import id_fold, read_table, sha256, span_list, spans_of, stored
from runwatch.llm.training import labelled_sample

#: A document is accepted as good, or reported as toxic, from this score on.
DECISION = 0.3


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, learned from the documents of known language."""
    text_model = language_id.train_text_model(read_table(spark, folder, "documents"))
    return language_id.identify_languages(read_table(spark, folder, "pages"), text_model)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside passages of ten words of a benchmark item, and a digest of the items."""
    found = decontamination.find_benchmark_passages(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), output="found"
    )
    return found.select(
        "doc_id",
        F.col("found.n_words").cast("long").alias("n_words"),
        F.col("found.n_hit").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        sha256(F.array_join("found.items", ",")).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
        F.col("found.passages").alias("passages"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document, under the vocabulary in the folder that TOKENIZER_DIR names."""
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.count_tokens(read_table(spark, folder, "documents"), vocabulary).select("doc_id", "n_tokens")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; a fifth of the documents, by id, is held out of training."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = id_fold(F.col("doc_id"), 5) == 0
    model = quality.train_quality(labelled_sample(documents, labels.where(~held_out), "quality", size=2500))
    return _scored(quality.score_quality(documents, model, output="score"), held_out)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a quarter of the documents, by id, is held out of training."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = id_fold(F.col("doc_id"), 4) == 2
    model = toxicity.train_toxicity(labelled_sample(documents, labels.where(~held_out), "toxic", size=6000))
    return _scored(toxicity.score_toxicity(documents, model, output="score"), held_out)


def _scored(documents: DataFrame, held_out: Column) -> DataFrame:
    predicted = F.when(F.col("score") >= DECISION, 1).otherwise(0)
    return documents.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number of secrets of each known format, a digest of their places, and all places."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"), output="found")
    return _located(found, {"assign": "n_assign", "access": "n_access", "hex": "n_hex"})


def _located(found: DataFrame, counted: dict[str, str]) -> DataFrame:
    return found.select(
        "doc_id",
        *[F.size(spans_of(F.col("found"), (kind,))).cast("long").alias(name) for kind, name in counted.items()],
        sha256(span_list(spans_of(F.col("found"), tuple(counted)))).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document, to meet the targets of all sources."""
    mix = source_mixing.mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies", "rate")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its near duplicates with the same label, the smallest vector connected to it, and whether to keep it."""
    linked = embedding_dedup.link_near_duplicates(read_table(spark, folder, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the smallest document connected to it by nine tenths of common runs of three words."""
    return jaccard_join.group_similar(read_table(spark, folder, "documents"), words=3, percent=90)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the personal data of each strict format, a digest of their places, and all places."""
    documents = read_table(spark, folder, "documents")
    classifier = personal_data.train_span_classifier(documents)
    found = stored(
        personal_data.find_personal_data(documents, classifier, output="found").select("doc_id", "found"), "personal_data"
    )
    return _located(found, {kind: f"n_{kind}" for kind in personal_data.FORMATS})


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as four bytes, with its squared distance from them, summed over its label too, and a codebook digest."""
    vectors = read_table(spark, folder, "embeddings")
    codebooks = vector_codes.train_codebooks(vectors)
    encoded = vector_codes.encode_vectors(vectors, codebooks).select("vec_id", "label", "code.*")
    coded = stored(encoded, "vector_codes")
    of_labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("entries", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    numbers = ",".join(str(x) for book in codebooks for entry in book.tolist() for x in entry)
    return coded.join(of_labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", sha256(F.lit(numbers)).alias("codebooks_sha256")
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for every benchmark item."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length, by a model trained on pages that declare their article."""
    pages = read_table(spark, folder, "pages")
    model = page_text.train_extractor(page_text.declared_pages(pages))
    extracted = page_text.extract_text(pages.select("page_id", "url", "html"), model)
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
