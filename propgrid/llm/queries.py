"""Training-data jobs over the tables of a folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propgrid.llm import (decontaminate, exact_dedup, html_text, language_model, near_dedup, packing, personal_data,
                          phrases, piece_bpe, quality, toxicity, warc, whitening)
from propgrid.llm.samples import fold, labelled_sample
from propgrid.session import scratch_path

SAMPLE_ROWS = 20_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Fit on at most ``SAMPLE_ROWS`` labelled documents; one fold in three stays held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    return toxicity.fit_toxicity(labelled_sample(docs, labels, "toxic", 3, 1, SAMPLE_ROWS))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, and whether its label was held out of the fit."""
    scores = toxicity.toxicity_scores(table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scores.select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies, on shingles of four words."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), shingle_words=4)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens, with a checksum of its ids."""
    packed = packing.pack_documents(table(spark, folder, "documents"), tokenizer_file(), with_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", F.col("offset"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, fitted on at most ``SAMPLE_ROWS`` labelled ones; one fold in four is held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality.fit_quality(labelled_sample(docs, labels, "quality", 4, 2, SAMPLE_ROWS))
    scores = quality.quality_scores(docs, model)
    return scores.select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, read them back and list the records."""
    archives = scratch_path(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), archives)
    records = warc.read_archives(spark, archives, with_payload=False)
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast("long").alias("refers_to"), "intact")


def page_layout_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.page_texts(table(spark, folder, "pages"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts, a checksum of the patterns' spans, and all spans as text."""
    docs = table(spark, folder, "documents")
    found = personal_data.personal_spans(docs, personal_data.fit_spans(docs))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"] != "secret")
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long) as n_{kind}")
              for kind in personal_data.KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document under a model of the corpus; one fold in seven is held out."""
    return language_model.corpus_scores(table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 firmest phrases of two to four words in each language."""
    return phrases.collocations(table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    return whitening.whiten(table(spark, folder, "embeddings"))


def piece_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of every document's SentencePiece ids, and the checksum of the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = piece_bpe.encode_pieces(table(spark, folder, "documents"), path)
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
