"""Jobs that run the corpus operators with production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certkeep.llm import (
    fingerprints,
    hamming,
    interpolation,
    language,
    lexical_search,
    licenses,
    mixing,
    near_duplicates,
    packing,
    passages,
    periodic_runs,
    pii,
    quality,
)
from certkeep.llm.columns import is_held_out
from certkeep.llm.pii_patterns import PATTERN_PII_TYPES
from certkeep.sources.tables import get_table_path


def _table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(get_table_path(folder, name))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the polynomial fingerprint of each document's text."""
    digest = fingerprints.fingerprint("text")
    return _table(spark, folder).select("doc_id", digest.alias("fingerprint"))


def repeated_passages(
    spark: SparkSession,
    folder: str,
    min_bytes: int = 400,
    trim_from: int = passages.SHORT_PASSAGE_BYTES,
) -> DataFrame:
    """Report duplicate-passage statistics per document, with a hash of the remaining text.

    The statistics cover duplicates of at least ``min_bytes``. A 50-word passage is often shorter
    than that, so the cleaned ``text`` column drops every duplicate of at least ``trim_from`` bytes.
    ``n_removed_from_text`` is the total number of bytes removed from that column.
    """
    docs = _table(spark, folder).select("doc_id", "text")
    docs = passages.split_repeats(docs, min_bytes, trim_from=trim_from)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.col("trimmed").alias("text"),
        (n_bytes - F.octet_length("trimmed")).alias("n_removed_from_text"),
    )


def near_duplicate_groups(
    spark: SparkSession,
    folder: str,
    shingle_words: int = 4,
    threshold_percent: int = 80,
) -> DataFrame:
    """Group near-duplicate documents by word-shingle overlap and flag one per group to keep."""
    return near_duplicates.group_near_duplicates(
        _table(spark, folder), shingle_words, threshold_percent
    )


def quality_scores(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Score every document for quality, holding out one fold of labels from training."""
    docs = _table(spark, folder)
    labels = _table(spark, folder, "labels")
    model = quality.train_quality_model(docs, labels.filter(~is_held_out(folds)))
    scored = quality.score_quality(docs, model)
    return scored.select(
        "doc_id", is_held_out(folds).alias("held_out"), "score", "predicted"
    )


def packed_pieces(
    spark: SparkSession,
    folder: str,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    effort: int | None = packing.DEFAULT_EFFORT,
) -> DataFrame:
    """Pack documents into training sequences and return each piece with its token id checksum."""
    pieces = packing.pack_documents(
        _table(spark, folder), tokenizer_file, capacity, effort=effort
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Predict every document's language, holding out one fold from training."""
    docs = _table(spark, folder)
    model = language.train_language_model(docs.filter(~is_held_out(folds)))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out(folds).alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(
    spark: SparkSession, folder: str, folds: int = 10
) -> DataFrame:
    """Score every document with a trigram model of the corpus, holding out one fold from training."""
    scores = interpolation.score_documents(_table(spark, folder), ~is_held_out(folds))
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "score_by_others",
    )
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), *metric_cols)


def nearest_embeddings(
    spark: SparkSession, folder: str, k: int = 10, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest embeddings by sign code for each id divisible by ``query_every``."""
    code = hamming.sign_code("embedding").alias("code")
    rows = _table(spark, folder, "embeddings").select("vec_id", code)
    queries = rows.filter(F.col("vec_id") % query_every == 0)
    return hamming.find_nearest_codes(
        rows, queries.withColumnRenamed("vec_id", "query_id"), k
    )


def mixed_corpus(
    spark: SparkSession,
    folder: str,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle documents, weighting each source by its size raised to ``exponent``."""
    return mixing.mix_sources(
        _table(spark, folder), exponent=exponent, epochs=epochs, seed=seed
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences each document declares, with the ids of the matching sentences."""
    scanned = licenses.scan_licenses(_table(spark, folder))
    return scanned.select("doc_id", "license", "category", "licenses", "sentence_ids")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """List the PII spans in each document and count the pattern-matched spans by type."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.stop)
        )
        return F.array_join(parts, ",")

    def count_matches(pii_type: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == pii_type)).cast(
            "long"
        )

    docs = _table(spark, folder)
    pattern_spans = F.filter("pii", lambda span: span.by_pattern)
    return pii.find_pii(docs, pii.train_pii_model(docs)).select(
        "doc_id",
        *(
            count_matches(pii_type).alias(f"n_{pii_type}")
            for pii_type in PATTERN_PII_TYPES
        ),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
        F.size("pii").cast("long").alias("n_spans"),
    )


def masked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents with each PII span replaced by its type name."""
    docs = _table(spark, folder)
    return pii.mask_pii(docs, pii.train_pii_model(docs))


def repeating_stretches(
    spark: SparkSession, folder: str, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Return each document's runs of repeated words and its text with those runs collapsed."""
    runs = periodic_runs.find_runs(_table(spark, folder), min_words, min_repeats)
    return runs.select("doc_id", "runs", "collapsed")


def benchmark_matches(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """Rank documents against each benchmark item by BM25 to detect possible contamination."""
    items = _table(spark, folder, "benchmark")
    return lexical_search.search_documents(_table(spark, folder), items, k)
