"""Clean a table of documents for language-model training and encode it.

Every stage is a function ``(spark, docs, folder) -> DataFrame``.  Its result is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm import byte_pairs, decontamination, language, near_duplicates, secret_scan
from playpulse.llm.batches import stored_ids
from playpulse.llm.jobs import RANK_FILE, tokenizer_file
from playpulse.sources.workspace import new_run_dir


#: A unique key of every row, as ``doc_id`` can be null or repeated; stored from the first stage until the last that needs it.
ROW_KEY = "row key of the corpus pipeline"
CODED = "token ids and bytes of the corpus pipeline"


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without a text or any letter.

    Languages are learned from the documents' own labels; without any label all texts with a letter stay.
    """
    profiles = language.learn_profiles(docs)
    known = language.identify(F.col("text"), profiles)["lang"] != language.UNKNOWN if profiles.languages else language.has_letter(F.col("text"))
    return docs.where(known).withColumn(ROW_KEY, F.monotonically_increasing_id())


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` of all near-duplicates; rows without an id come last."""
    groups = near_duplicates.near_duplicates(docs, key=ROW_KEY, percent=80).select(ROW_KEY, "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW_KEY)
    best = groups.join(docs.select(ROW_KEY, "doc_id"), ROW_KEY).groupBy("component_id").agg(F.min_by(ROW_KEY, order).alias("best"), F.count("*").alias("n"))
    copies = groups.join(best.where("n > 1"), "component_id").where(F.col(ROW_KEY) != F.col("best")).select(ROW_KEY)
    return docs.join(stored_ids(copies, new_run_dir(spark, "dropped-copies")), ROW_KEY, "left_anti").select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontamination.find_benchmark_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), key=ROW_KEY)
    holding = stored_ids(found.select(ROW_KEY).distinct(), new_run_dir(spark, "dropped-items"))
    return docs.join(holding, ROW_KEY, "left_anti").drop(ROW_KEY)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace leaked credentials in the texts and count their characters anew."""
    clean = docs.withColumn("text", secret_scan.redact(F.col("text"), secret_scan.trained_scanner(docs)))
    return clean.withColumn("n_chars", F.char_length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each text's token ids, their number, and whether they decode to the very same bytes."""
    ranks = byte_pairs.share_ranks(spark, tokenizer_file(RANK_FILE))
    encoded = docs.withColumn(CODED, byte_pairs.encode_and_decode(F.col("text"), ranks))
    ids, raw = F.col(CODED)["ids"], F.col(CODED)["bytes"]
    same = raw == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return encoded.withColumns({"token_ids": ids, "n_tokens": F.size(ids), "decodes_exactly": same}).drop(CODED)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_items),
    ("secrets", hide_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{results}/{name}")
        docs = spark.read.parquet(f"{results}/{name}")
    return docs
