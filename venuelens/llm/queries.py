"""The corpus operators applied to whole tables: one function (spark, tables_dir) for each."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.llm import chat_format, decontamination, language_model, near_duplicates, quality_rules, search, shards, source_mix, spelling, token_counts, token_files
from venuelens.operators.ranking import numbered
from venuelens.plans.storage import run_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _word_tokenizer() -> str:
    """The tokenizer file that queries use unless told otherwise."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    return quality_rules.judge(_table(spark, tables_dir, "documents"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which document of each group stays."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat benchmark passages, with a digest of the items they come from."""
    found = decontamination.find_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, next to its source's target."""
    plan = source_mix.plan_mix(_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("slots")).alias("taken"))


def write_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as a file of token ids and report what reading it back gives."""
    return tokens_read_back(_table(spark, tables_dir, "documents"), tokenizer)


def tokens_read_back(docs: DataFrame, tokenizer: str | None = None, order: Sequence[Column | str] = ("doc_id",)) -> DataFrame:
    """Write a new token file of the documents, in the given order, under the shared folder and read it."""
    folder = run_folder(docs.sparkSession, "token-files")
    token_files.write_token_files(docs, tokenizer or _word_tokenizer(), folder, order)
    return token_files.read_token_files(docs.sparkSession, folder)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of equal bytes with equal texts side by side, and each document's place in its shard."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    items = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")
    ).checkpoint()
    placed = shards.join_documents(items.drop("key"), shards.assign_shards(items.select("doc_id", "size"), items.select("doc_id", "key")))
    return numbered(placed, ["shard"], [F.col("doc_id")], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("slot") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations given as rows (conv_id, turn, role, text) and digest what reading them back gives."""
    read = chat_format.read_chats(chat_format.format_chats(turns, "conv_id"), "conv_id")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def score_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Language-model score of every document; a tenth of them, drawn by doc_id, is held out of the training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = language_model.score_texts(docs, ~held_out, tokenizer or _word_tokenizer())
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


#: Longer documents don't fit the context that training uses.
CONTEXT_TOKENS = 512


def count_document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training context."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), path, CONTEXT_TOKENS)


def group_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, some of which lose a letter first.

    Real slips are rare, so one run in 97, drawn by a hash of document and run,
    is written without one of its letters.
    """
    runs = spelling.letter_runs(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    drawn = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "run").cast("binary"))
    at = (drawn % F.length("run")).cast("int")
    slipped = F.concat(F.left("run", at), F.substring("run", at + 2, F.length("run")))
    return spelling.spelling_groups(runs.select(F.when(drawn % 97 == 0, slipped).otherwise(F.col("run")).alias("word")))


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), "item_id")
