"""One function per job: each reads the corpus tables below a folder and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import (
    embedding_whitening, fingerprints, html_extraction, labelled, language_id, near_duplicates, piece_encoding, quality_classifier,
    quality_rules, repeated_lines, secret_scan, source_mix, toxicity,
)
from pricelens.sources.tables import table_path

#: Rows of two numbers that are sent to every executor, about 40 MB.
BROADCAST_ROWS = 1 << 20


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of each document, and which one stays."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def source_mix_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document, with its source's target."""
    mixed = source_mix.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    judged = quality_rules.apply_quality_rules(_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "distance")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The expected severity of toxic wording in each document."""
    docs = _table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.learn_severity(docs, _table(spark, folder, "labels")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of those with a known one."""
    docs = _table(spark, folder, "documents")
    held_out = labelled.held_out(4, 2)
    model = language_id.learn_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = labelled.held_out(3, 1)
    model = quality_classifier.learn_quality(docs, _table(spark, folder, "labels").where(~held_out))
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document beside those of an edited text and of the next document.

    ``match_id`` is the smallest doc_id among the document and its near copies.
    """
    docs = _table(spark, folder, "documents")
    matches = fingerprints.matching_documents(docs).checkpoint()
    if matches.count() <= BROADCAST_ROWS:  # more of them are joined by a shuffle
        matches = F.broadcast(matches)
    found = fingerprints.fingerprint_edits(docs).join(matches, "doc_id", "left")
    return found.withColumn("match_id", F.coalesce("match_id", "doc_id"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, with counts and a digest of those in known formats."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"] != "novel")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    found = html_extraction.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"), html_extraction.learn_blocks())
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as SentencePiece numbers, and the text that these give back."""
    model = piece_encoding.read_model()
    encoded = piece_encoding.encode_documents(_table(spark, folder, "documents"), model)
    return piece_encoding.decode_documents(encoded, model).select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), "text")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses, as ten documents or more hold them, and a digest of what stays."""
    left = repeated_lines.drop_repeated_lines(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding in the 16 widest components, whitened.

    Entries count in whole steps of 1/64.  Embeddings that are null, hold null or
    infinite entries, or have another length than most are left out.
    """
    rows = _table(spark, folder, "embeddings").where("forall(embedding, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('infinity'))")
    usual = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("embedding") == (usual["length"] if usual else 0))
    vectors = rows.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("vector"))
    model = embedding_whitening.learn_whitening(vectors)
    found = embedding_whitening.whiten(vectors, model)
    return found.select("vec_id", "component", F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened", "explained",
                        F.lit(model.identity_error if model else 0.0).alias("identity_error"))
