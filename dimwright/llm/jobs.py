"""Job entry points of the corpus operators, each taking ``(spark, data_dir)``.

``data_dir`` holds the tables as ``<name>.parquet``: ``documents`` (doc_id,
text, lang, source), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id,
html) and ``benchmark`` (item_id, text).  Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimwright.llm import (
    decontaminate,
    filter_audit,
    language,
    line_quality,
    line_templates,
    packing,
    phrases,
    simhash,
    token_shards,
    warc,
    word_model,
)
from dimwright.llm.token_rollup import TokenRollup, count_tokens
from dimwright.llm.tokens import tokenizer_path
from dimwright.session import materialize, scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to searchable shard files and list what the files hold."""
    documents = table(spark, data_dir, "documents")
    return token_shards.read_token_shards(
        token_shards.write_token_shards(documents, tokenizer_path(WORD_VOCABULARY), end_id=2)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_path(WORD_VOCABULARY))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and name its group of near copies."""
    groups = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its lines."""
    return line_quality.line_quality(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language, learned from three quarters of the labelled documents.

    ``held_out`` marks the other quarter, on which accuracy can be measured.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = table(spark, data_dir, "documents")
    samples = language.language_samples(documents.where(~held_out))
    found = language.identify_language(documents, samples)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document has."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(documents)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives and list what the archives hold."""
    prefix = "urn:page:"
    records = warc.read_archives(warc.write_archives(table(spark, data_dir, "pages"), prefix))
    number = lambda c: F.substring(c, len(prefix) + 1, 20).try_cast("long").alias(c)
    return records.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to"), "path", "offset"
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of the whole corpus, kept by changes to those of the cleaned one.

    The first batch counts the documents that pass the quality rules, without
    their failing lines.  The second one revises them to their whole texts and
    adds the others.  A row without doc_id cannot be revised, so only the
    second batch counts it.
    """
    documents, path = table(spark, data_dir, "documents"), tokenizer_path(WORD_VOCABULARY)
    rollup = TokenRollup(spark, scratch_path(spark, "token-rollup"))
    revisable = documents.where("doc_id is not null").select("doc_id", "source", "lang", "text")
    # Written between cleaning and counting, so that a task has one Python worker at a time.
    clean = materialize(line_quality.keep_good_documents(revisable), "clean-documents")
    rollup.apply("clean", count_tokens(clean, path, WORD_VOCABULARY))
    rollup.apply("whole", count_tokens(documents, path, WORD_VOCABULARY))
    return rollup.totals()


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a word model learned from four fifths of them.

    ``held_out`` marks the other fifth, on which perplexity can be measured.
    """
    documents = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = word_model.learn_words(documents.where(~held_out))
    return word_model.score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.totals.tokens).alias("train_tokens"), "base_score", "score"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from the documents of each language, in every order."""
    source = f"{data_dir}/{{documents.parquet}}"  # a pattern, as a file stream takes no plain path of one file
    return filter_audit.audit_filters(spark, source, table(spark, data_dir, "labels"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two thousand phrases of each language that hold together most."""
    return phrases.mine_phrases(table(spark, data_dir, "documents"))
