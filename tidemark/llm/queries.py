"""The corpus operators applied to whole stored tables.

Each function takes the session and the folder of the tables.  Vocabulary files come
from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (byte_codec, decontaminate, filter_audit, html_text, language_model, lexical_search,
                          piece_codec, quality, simhash, token_counts, token_store, urls)
from tidemark.llm.batches import new_folder

# Words of sites for adults, gambling, adverts, dubious medicine and spam.
BAD_WORDS = ("ads adserver adult baccarat bet bets betting blackjack casino casinos cialis clickbait doorway escort "
             "escorts gambling hentai jackpot nude pharma pills poker porn porno roulette sex slots spam sportsbook "
             "viagra warez xxx").split()


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, to plan context lengths and budgets."""
    return token_counts.count_tokens(_documents(spark, tables), _vocabulary("byte_bpe_50k.json"))


def document_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = _vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = byte_codec.encode_documents(_documents(spark, tables), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return byte_codec.decode_documents(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def document_piece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """As :func:`document_round_trip`, with a sentencepiece model."""
    model = _vocabulary("piece_bpe_32k.model")
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return piece_codec.decode_documents(piece_codec.encode_documents(_documents(spark, tables), model), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def stored_document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all documents to a token store and returns what the store holds of each."""
    folder = new_folder(spark, "tokens")
    token_store.write_tokens(_documents(spark, tables), _vocabulary("byte_bpe_50k.json"), folder)
    return token_store.read_tokens(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = _documents(spark, tables)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    style = quality.passes(quality.ordered(docs, quality.STYLE_RULES))
    return quality.measure(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), F.when(base_failed, False).otherwise(style).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(_documents(spark, tables))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def leaked_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a test item of the benchmark, exactly or edited."""
    return decontaminate.find_leaks(_documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's probability under a language model of nine tenths of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    docs = _documents(spark, tables)
    scores = language_model.score(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages to keep by their URL: country and language rules, then similar URLs."""
    rules = [("org/", True), ("example.org/es/", False), ("example.org/en/1", False),
             ("com/fr/", True), ("com/de/", False)]
    return urls.judge(spark.read.parquet(f"{tables}/pages.parquet"), rules,
                      bad_hosts=BAD_WORDS)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article of every web page as plain text."""
    return html_text.main_text(spark.read.parquet(f"{tables}/pages.parquet"))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What each quality filter removes per language, in every order of the filters."""
    return filter_audit.audit_texts(_documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet"))


def documents_like_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, to review what a model may have seen."""
    folder = new_folder(spark, "lexical-index")
    lexical_search.write_index(_documents(spark, tables), folder)
    items = spark.read.parquet(f"{tables}/benchmark.parquet").select("item_id", "text")
    return lexical_search.search(spark, folder, items)
