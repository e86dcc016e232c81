"""The corpus jobs: each operator applied to its whole table, with the columns its readers use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.chat import format_turns, read_back, text_part
from txnrisk.llm.decontamination import find_benchmark_texts
from txnrisk.llm.fingerprints import near_duplicates
from txnrisk.llm.lexical_search import search
from txnrisk.llm.line_quality import LineField, score_quality, train_line_quality
from txnrisk.llm.mixing import WORD, mix_sources
from txnrisk.llm.page_text import extract_text
from txnrisk.llm.personal_data import KINDS, find_personal_data
from txnrisk.llm.quality_rules import fails, rule_ledger
from txnrisk.llm.repeated_text import remove_repeated_text
from txnrisk.llm.sharding import shuffle_into_shards
from txnrisk.llm.toxicity import score_toxicity, train_toxicity
from txnrisk.session import reuse
from txnrisk.sources.tables import read_table


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word count, removed words and a digest of what stays."""
    kept = remove_repeated_text(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its near-duplicate group."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "fingerprint", F.col("component").alias("component_id"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into the mix, beside its source's size and target."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = reuse(read_table(spark, data_dir, "documents").select("doc_id", "source", size.alias("size")))
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 uniformly shuffled shards of equal row counts."""
    placed = shuffle_into_shards(read_table(spark, data_dir, "documents"), 24)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, the rules it fails and whether the current policy keeps it."""
    ledger = rule_ledger(read_table(spark, data_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         fails("base-1").alias("base_failed"), (~fails("strict-1")).alias("kept"), "failed", "n_lines", "n_capitals")


def chat_digest(turns: DataFrame) -> DataFrame:
    """Formats plain text turns and reports what a reader of the formatted conversations gets back."""
    return read_back(format_turns(turns.withColumn("parts", text_part(F.col("text")))))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


#: Documents that score less are rejected.
QUALITY_THRESHOLD = 0.3


def _held_out() -> Column:
    """A fifth of all documents, by a checksum of their id, never trains a model."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> LineField | None:
    """The line model, fitted on the labelled documents that aren't held out."""
    return train_line_quality(docs, read_table(spark, data_dir, "labels").where(~_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and whether it passes."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, quality_model(spark, docs, data_dir))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(docs, read_table(spark, data_dir, "labels").where(~_held_out()))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind as listed and then start, with commas between."""
    order = F.array(*[F.lit(k) for k in KINDS])
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of personal data that the strict rules find in every document, and all spans to redact."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_span_list(F.col("strict")), 256).alias("base_sha256"),
                        _span_list(F.concat("strict", "added")).alias("spans"), F.size("added").cast("long").alias("n_added"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it they hold."""
    return find_benchmark_texts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
