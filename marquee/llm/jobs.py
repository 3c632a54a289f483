"""Jobs that run the corpus operators over a folder of landed tables, each a function (spark, base_dir).

Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (chat_format, decontamination, fill_in_middle, html_text, language_model, near_duplicates, packing,
                         personal_data, quality_rules, repeated_passages, resampling, token_files, toxicity)
from marquee.llm.common import crc32_of_id, table
from marquee.llm.tokens import tokenizer_path
from marquee.session import run_dir


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with its numbers, names or units exchanged."""
    return decontamination.find_benchmark_items(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as flat token files; where each document starts there, its length and checksum."""
    manifest = token_files.write_token_files(table(spark, base_dir, "documents"), run_dir(spark, "tokens"),
                                             tokenizer_path("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, manifest).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word statistics and the quality verdict of each document, learned from the labelled ones."""
    documents = table(spark, base_dir, "documents")
    return quality_rules.judge_documents(documents, quality_rules.train(documents, table(spark, base_dir, "labels")))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for each document; a fifth of the labels is held out to measure it."""
    documents, held_out = table(spark, base_dir, "documents"), crc32_of_id() % 5 == 0
    index = toxicity.train(documents, table(spark, base_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(documents, index).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near copies of each document and the number of its links."""
    return near_duplicates.find_near_duplicates(table(spark, base_dir, "documents")).select(
        "doc_id", "class_id", "n_links", "n_copies")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract_main_text(table(spark, base_dir, "pages"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 ids."""
    pieces = packing.pack_documents(table(spark, base_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def fluency_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Perplexity of each document under a model of the text that is labelled as good."""
    trusted = table(spark, base_dir, "labels").where("quality = 1")
    return language_model.judge_fluency(table(spark, base_dir, "documents"), trusted)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = personal_data.find_personal_data(table(spark, base_dir, "documents"))
    return found.select(
        "doc_id", *(personal_data.count_kind("base", kind).alias(f"n_{kind.name}") for kind in personal_data.BASE),
        F.sha2(personal_data.written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        personal_data.written(F.array_sort(F.concat("base", "further"))).alias("spans"))


def repeated_passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document loses if passages of 50 bytes or more stay only where they stand first."""
    return repeated_passages.remove_repeated_passages(table(spark, base_dir, "documents")).drop("kept")


def rearranged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each document is cut to learn filling in its middle, with checksums of the rearranged and the restored text."""
    found = fill_in_middle.rearrange(table(spark, base_dir, "documents"))
    original = fill_in_middle.restored(F.col("text"), F.col("form"))
    return found.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2(F.col("text").cast("binary"), 256).alias("output_sha256"),
                        F.sha2(original.cast("binary"), 256).alias("restored_sha256"))


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which tenth of the longer documents is drawn for its likeness to the benchmark's wording, and how each one scores."""
    found = resampling.resample(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def chat_checksums(events: DataFrame) -> DataFrame:
    """Format the conversations of an event log, read them back and sum up what was read."""
    whole = chat_format.format_conversations(events).select(
        "conv_id", chat_format.formatted_text(F.col("segments")).alias("text"), chat_format.learned_text(F.col("segments")).alias("learned"))
    turns = whole.select("*", chat_format.read_turns(F.col("text")).alias("turns"))
    written = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return turns.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(written.cast("binary"), 256).alias("turns_sha256"),
                        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                        F.length("text").cast("bigint").alias("formatted_chars"))
