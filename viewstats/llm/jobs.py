"""One entry point per corpus job: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the Parquet tables ``documents``, ``labels``, ``pages``,
``benchmark``, ``conversations`` and ``embeddings``.  Each job applies one operator to its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    decontamination,
    hard_negatives,
    html_text,
    language_model,
    line_dedup,
    near_duplicates,
    pieces,
    prefix_trie,
    quality_classifier,
    quality_rules,
    toxicity,
    url_filter,
    word_codes,
)
from .common import id_fold


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out() -> Column:
    """Documents whose labels are kept for tests: one fold of five."""
    return id_fold(F.col("doc_id"), 5) == 0


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic: doc_id, held_out, score, predicted."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = toxicity.fit(documents, labels, ~held_out())
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality: doc_id, held_out, score, predicted."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = quality_classifier.fit(documents, labels, ~held_out())
    scored = documents.select("doc_id", held_out().alias("held_out"), quality_classifier.quality_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def check_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of each document under rules with proven cutoffs."""
    judged = quality_rules.apply_quality_rules(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *[F.col("measures")[n].alias(n) for n in names], "base_failed", "kept", "lang", "broken_rule")


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page: page_id, url, text, n_chars."""
    pages = table(spark, tables_dir, "pages")
    text = pages.select("page_id", "url", html_text.extract_main_text(F.col("html")).alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without three-line passages that stand earlier: doc_id, text, removed_lines, n_removed."""
    cut = line_dedup.remove_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.withColumn("n_removed", F.size("removed_lines"))


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed: page_id, host, path, rule, verdict, pattern."""
    judged = url_filter.judge_urls(table(spark, tables_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "pattern")


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, start, words, equal."""
    marked = decontamination.mark_contamination(spark, table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "benchmark"))
    return marked.select("doc_id", F.explode("matches").alias("found")).select("doc_id", "found.*")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of each document: doc_id, class_id (its least document id)."""
    return near_duplicates.near_duplicate_classes(table(spark, tables_dir, "documents")).select("doc_id", "class_id")


def vocabulary(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return pieces.read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document in pieces of the vocabulary: doc_id, pieces, n_pieces, restored.

    ``restored`` says whether decoding the pieces gives the text again; a null text counts as empty.
    """
    encoded = table(spark, tables_dir, "documents").select("doc_id", pieces.encode_text(spark, vocabulary(), F.col("text")).alias("e"))
    return encoded.select("doc_id", "e.pieces", F.size("e.pieces").alias("n_pieces"), "e.restored")


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each document is predicted by the others: doc_id, held_out, token counts, base_score, score.

    One fold of seven is left out of the model's training.
    """
    left_out = id_fold(F.col("doc_id"), 7) == 2
    scored = language_model.score_texts(spark, table(spark, tables_dir, "documents").select("doc_id", "text"), ~left_out)
    return scored.select("doc_id", left_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def encode_documents_in_words(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Digests of each document's encoding with a vocabulary of whole words: doc_id, n_tokens, ids_sha256, decoded_sha256.

    ``folder`` holds the tokenizer file, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        spec = file.read()
    documents = table(spark, tables_dir, "documents")
    words = word_codes.share_words(spark, spec, word_codes.frequent_words(documents))
    ids = F.col("ids")
    encoded = documents.select("doc_id", word_codes.encode_words(spark, spec, words, F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"), F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(word_codes.decode_words(spec, ids), 256).alias("decoded_sha256"))


def build_conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of conversations that share their first turns, one row per node.

    Conversations branch off: the first of every hundred lends each of them up to five first turns."""
    lists = prefix_trie.turn_lists(table(spark, tables_dir, "conversations"))
    conv_id = F.col("conv_id")
    branched = prefix_trie.with_shared_start(lists, conv_id - conv_id % 100, F.crc32(conv_id.cast("string").cast("binary")) % 6, longest=5)
    return prefix_trie.prefix_trie(branched)


def mine_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector: anchor_id, positive_id, rank, negative_id and both scores.

    Every seventh vector takes the next label, so that labels and neighbourhoods differ."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    labelled = table(spark, tables_dir, "embeddings").withColumn("label", moved)
    vectors = hard_negatives.whole_vectors(labelled, F.col("embedding"), scale=256)
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)
