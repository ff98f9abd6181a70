"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrace.llm import contamination, language, lines, mixing, pages, privacy, scoring, simhash, toxicity


# Weights of the mix; whatever is not named weighs 1.
MIX_WEIGHTS = {
    ("reference",): 2.0,
    ("reference", "en"): 3.0,
    ("web", "en"): 3.0,
}


def domain_of(source: Column) -> Column:
    """Sources whose number is divisible by four deliver reference works, the others web pages."""
    number = F.regexp_extract(source, r"(\d+)$", 1).try_cast("int")
    return F.when(number % 4 == 0, "reference").otherwise("web")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of every document and the group of near duplicates that it belongs to."""
    return simhash.near_duplicates(spark, table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line up to one word."""
    return lines.drop_repeated_lines(spark, table(spark, data_dir, "documents"))


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents hold, with the similarity of the passage found."""
    return contamination.leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three of four folds of the documents."""
    docs = table(spark, data_dir, "documents")
    apart = language.held_out(F.col("doc_id"), 4, 2)
    model = language.learn(docs.where(~apart))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score", "lang_spans")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from four of five folds of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    apart = language.held_out(F.col("doc_id"), 5, 0)
    characters = toxicity.character_model(docs)
    model = toxicity.learn(spark, docs, labels.where(~apart), characters)
    found = toxicity.score(docs, characters, model)
    return found.select("doc_id", apart.alias("held_out"), "score", "predicted")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pseudo-log-likelihood of every document under a network trained on all of them."""
    return scoring.score(spark, table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return pages.extract_text(table(spark, data_dir, "pages"))


def mixed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents at the weights of MIX_WEIGHTS, within as many tokens as they have."""
    return mixing.mix(spark, docs, domain_of(F.col("source")), MIX_WEIGHTS)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table mixed to the target weights."""
    return mixed(spark, table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the strict finds, and all spans as text."""
    found = privacy.find(spark, table(spark, data_dir, "documents").select("doc_id", "text"))
    strict = F.filter("spans", lambda s: s["strict"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}") for kind in privacy.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
