"""The operators applied to the tables of a folder, each job with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrite.llm import bpe, exact_dedup, html_text, lexical_search, mixing, quality_model, quality_rules, simhash, token_counts, warc, whitening
from ferrite.session import work_dir
from ferrite.sources.files import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document, for three-word shingles and two bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def duplicate_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, and how many share it."""
    return exact_dedup.duplicate_groups(read_table(spark, folder, "documents"))


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, against its source's target."""
    mix = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mix.taken().select("doc_id", "size", "source_size", "target", "taken")


def encoded_documents_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    path = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    return bpe.digests(bpe.encode_documents(read_table(spark, folder, "documents"), path, decoded=True))


def quality_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and failures of every document, and the verdicts of the base rules and the current policy."""
    ledger = quality_rules.rule_ledger(read_table(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(F.col("failures"), "base-1")).alias("base_failed"),
        quality_rules.passes(F.col("failures")).alias("kept"),
        "failures",
    )


def token_counts_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024."""
    path = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    counted = token_counts.token_counts(read_table(spark, folder, "documents"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.page_texts(read_table(spark, folder, "pages"))


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones that aren't held out."""
    return quality_model.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def archived_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a web archive and list what is read back from it."""
    path = work_dir(spark, "archive")
    warc.write_archive(read_table(spark, folder, "pages"), path)
    return warc.archived_pages(warc.reassemble(warc.read_records(spark, path)))


def whitened_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every usable embedding."""
    return whitening.whitened_components(read_table(spark, folder, "embeddings"), "vec_id", "embedding")


def benchmark_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to look for leaked test texts."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
