"""The operators applied to the tables of a folder, one function per result.

Each takes the session and a folder with one ``<name>.parquet`` per table.
Scores are learned on one part of the documents, told apart by a hash of their
ids; ``held_out`` marks the rest, on which accuracy can be measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.llm import (
    collocations, decontamination, language_id, line_dedup, near_dedup, packing, quality_classifier,
    substring_dedup, toxicity, two_fit_packing, url_filter, vector_codes,
)
from revtide.llm.tables import id_share

# A score from here on predicts label 1.
MIN_SCORE = 0.3

URL_RULES = (
    url_filter.Rule("block", "net"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _predicted(scores: DataFrame, held_out) -> DataFrame:
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, with disguised words restored."""
    docs, held_out = _table(spark, folder, "documents"), id_share("doc_id", 4) == 2
    letters = toxicity.letter_model(docs)
    model = toxicity.fit(docs, _table(spark, folder, "labels"), "toxic", ~held_out, letters)
    return _predicted(toxicity.score(docs, letters, model), held_out)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be fetched, and the rule that says so."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(_table(spark, folder, "documents"), with_ids=False)


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that many pages of its source have."""
    return line_dedup.drop_boilerplate(_table(spark, folder, "documents")).select(
        "doc_id", "source", "n_lines", "n_dropped", "text"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document."""
    docs, held_out = _table(spark, folder, "documents"), id_share("doc_id", 4) == 2
    model = language_id.fit(docs, ~held_out)
    return language_id.predict(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_accepted").alias("accepted"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat an earlier passage, and a digest of the rest."""
    return substring_dedup.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def leaked_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of each document by the word pairs it shares with others."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), words=2)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality of each document."""
    docs, held_out = _table(spark, folder, "documents"), id_share("doc_id", 5) == 0
    model = quality_classifier.fit(docs, _table(spark, folder, "labels"), "quality", ~held_out)
    return _predicted(quality_classifier.score(docs, model), held_out)


def telling_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, folder, "documents"))


def fewest_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies when they fill as few training sequences as possible."""
    return two_fit_packing.pack(_table(spark, folder, "documents"), with_ids=False)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Short codes of all embedding vectors, and what the compression loses."""
    return vector_codes.compress(_table(spark, folder, "embeddings"))
