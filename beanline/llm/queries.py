"""The operators applied to whole tables, one function of (spark, folder) each.

Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.llm import bpe, curve_shards, decision_list, filter_audit, id_files, lexical_search, packing, ppm, simhash, toxicity, url_rules, vector_forest, warc
from beanline.llm.runtime import crc_fold, read_table, tokenizer_file


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all document pieces in training sequences of at most 2048 tokens."""
    pieces = packing.cut_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packing.place_pieces(pieces)


def _decimal_digest(ids: np.ndarray) -> str:
    return hashlib.sha256(" ".join(map(str, ids.tolist())).encode()).hexdigest()


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both."""
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = bpe.encode_texts(read_table(spark, folder, "documents"), vocabulary)
    decoded = bpe.decode_ids(encoded, vocabulary, describe=_decimal_digest)
    return decoded.select("doc_id", "n_tokens", F.col("note").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs, held_out = read_table(spark, folder, "documents"), crc_fold("doc_id", 3) == 1
    model = toxicity.fit(docs, read_table(spark, folder, "labels"), ~held_out)
    return toxicity.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether the learned rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    measured = decision_list.stage_table(decision_list.measure(docs).drop("text"), "measures")
    rules = decision_list.learn_rules(measured, read_table(spark, folder, "labels"))
    failed = decision_list.failed_basics()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return measured.select("doc_id", *[f"measures.{n}" for n in names], failed.alias("base_failed"), (~failed & decision_list.verdict(rules)).alias("kept"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), size=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


# Hosts with their subdomains and path beginnings, the longest first.
HOST_RULES = [
    ("allow", "www.example.com", "/en/"),
    ("block", "example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
    ("allow", "com", "/"),
]
# Pages that hold no prose: downloads, sign-in forms and shopping carts.
GENERAL_RULES = [("block", glob) for glob in ("**.zip", "**.exe", "**.pdf", "**/login", "**/login/**", "**/cart", "**/cart/**", "**/wp-admin/**")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding host rule and verdict of every page's URL."""
    rules = [(verdict, url_rules.host_rule(host, path)) for verdict, host, path in HOST_RULES] + GENERAL_RULES
    judged = url_rules.judge_urls(read_table(spark, folder, "pages"), rules)
    names = F.array(*[F.lit(f"{host}{path}") for _, host, path in HOST_RULES])
    return judged.select("page_id", "host", "path", F.get(names, F.col("matched")).alias("rule"), "verdict")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives and list the records as they read back."""
    archives, index = warc.write_archives(read_table(spark, folder, "pages"))
    return warc.read_archives(archives, index).drop("payload")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all texts to compressed files in order of doc_id, and describe what the files hold."""
    files, symbols, blocks = id_files.write_ids(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return id_files.read_ids(files, symbols, blocks).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and representative of every embedding, at a cosine of 0.95 or more."""
    found = vector_forest.near_vectors(read_table(spark, folder, "embeddings"), 0.95)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every text by a model of four fifths of the documents, beside word frequencies."""
    docs, held_out = read_table(spark, folder, "documents"), crc_fold("doc_id", 5) == 1
    return ppm.score_texts(docs, ~held_out).withColumn("held_out", held_out)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal row counts along a curve through source, language and length."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", "lang", "n_chars", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = curve_shards.assign_shards(docs, ["source", "lang", "n_chars"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language, in every order."""
    judged = filter_audit.judge_rows(read_table(spark, folder, "documents"))
    return filter_audit.audit_orders(judged, read_table(spark, folder, "labels"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
