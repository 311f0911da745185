"""Corpus jobs over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm import balanced_shards as shards
from playpulse.llm import byte_pairs, decontamination, language, near_duplicates, page_text, resampling, secret_scan
from playpulse.llm import similarity_join, token_counts, web_archive
from playpulse.sources.workspace import new_run_dir

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def benchmark_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in training documents, one row for each document and item."""
    return decontamination.find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words, greedy word pieces and unknown words of every document."""
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    special = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not any(is_kind(i) for is_kind in special)]
    first = tuple(p[1:] for p in pieces if p.startswith("▁"))
    later = tuple(p for p in pieces if not p.startswith("▁"))
    vocabulary = spark.sparkContext.broadcast((first, later))
    counted = _table(spark, folder, "documents").select("doc_id", token_counts.count_tokens(F.col("text"), vocabulary).alias("counts"))
    return counted.select("doc_id", "counts.*")


def _page_uri(page_id: Column) -> Column:
    return F.concat(F.lit("urn:page:"), page_id)


def _page_of(uri: str) -> Column:
    return F.substring_index(uri, ":", -1).cast("long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Store every page in a WARC archive, equal payloads only once, and list what the archive holds.

    Of pages with the same payload of at least 1000 bytes the one with the
    greatest id is stored and the others refer to it.
    """
    web_archive.register(spark)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = _table(spark, folder, "pages").select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumns({"payload_digest": F.sha1("payload"), "payload_length": F.octet_length("payload").cast("long")})
    large = pages.where("payload_length >= 1000")
    stored = large.groupBy("payload_digest").agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n")).where("n > 1")
    refers = F.when((F.col("payload_length") >= 1000) & (F.col("stored_id") != F.col("page_id")), _page_uri(F.col("stored_id")))
    records = pages.join(stored, "payload_digest", "left").withColumn("refers_to", refers).select(
        _page_uri(F.col("page_id")).alias("record_id"),
        F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.col("url").alias("target_uri"),
        "refers_to",
        "payload_digest",
        "payload_length",
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
    )
    archive = new_run_dir(spark, "page-archive")
    records.write.format("warc").mode("append").save(archive)
    found = spark.read.format("warc").load(archive).where(F.col("record_type").isin("response", "revisit"))
    return found.select(
        _page_of("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_length").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        _page_of("refers_to").alias("refers_to"),
        F.col("target_uri").alias("url"),
    )


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of leaked credentials in documents, one row for each."""
    docs = _table(spark, folder, "documents")
    scanner = secret_scan.trained_scanner(docs)
    found = docs.select("doc_id", F.explode(secret_scan.find_secrets(F.col("text"), scanner)).alias("found"))
    return found.select("doc_id", "found.*")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, folder, "pages")
    trees = page_text.train_extractor(pages)
    found = pages.select("page_id", "url", page_text.extract(F.col("html"), trees).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones; the rest is held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.expr("crc32(cast(doc_id as string)) % 5 = 0")
    profiles = language.learn_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each that is kept."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that have nine tenths of their three-word shingles in common."""
    return similarity_join.similar_documents(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together."""
    placed = shards.balanced_shards(_table(spark, folder, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = byte_pairs.share_ranks(spark, tokenizer_file(RANK_FILE))
    encoded = _table(spark, folder, "documents").select("doc_id", byte_pairs.encode(F.col("text"), ranks).alias("ids"))
    decoded = encoded.withColumn("bytes", byte_pairs.decode(F.col("ids"), ranks))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Weight every document by its likeness to the benchmark texts and draw one in twenty."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
