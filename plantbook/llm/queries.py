"""Queries that run each operator with default settings on a full table and return a result that is easy to audit."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length, lit

from plantbook.llm import (
    bpe,
    decontamination,
    extraction,
    licences,
    neighbours,
    quality,
    repeats,
    sharding,
    simhash,
    warc,
)
from plantbook.settings import REPORTING_TIME
from plantbook.sources.scratch import scratch_folder

SHARD_COUNT = 24
TOKENIZER_FILE = "byte_bpe_50k.json"

# Selects the 25% of documents whose labels are held out from training to evaluate the quality classifier.
HOLDOUT_PREDICATE = "pmod(crc32(binary(string(doc_id))), 4) = 2"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_classifier(
    spark: SparkSession, folder: str
) -> quality.CompressionClassifier:
    """Train the quality classifier on the folder's documents and labels, excluding the holdout set."""
    labels = (
        read_table(spark, folder, "labels")
        .filter(f"NOT {HOLDOUT_PREDICATE}")
        .selectExpr("doc_id", "quality AS label")
    )
    return quality.fit_classifier(read_table(spark, folder, "documents"), labels)


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Read the benchmark table and split its items into questions and answers."""
    return decontamination.split_question_answer(read_table(spark, folder, "benchmark"))


def load_tokenizer(path: str | None = None) -> bpe.Vocabulary:
    """Load the tokenizer from `path`, defaulting to `TOKENIZER_FILE` under `$TOKENIZER_DIR`."""
    return bpe.load_vocabulary(
        path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scores = quality.score_quality(
        read_table(spark, folder, "documents"), quality_classifier(spark, folder)
    )
    return scores.selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of each vector whose id is divisible by 20, excluding the vector itself."""
    embeddings = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest doc_id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page and add its character count."""
    pages = read_table(spark, folder, "pages")
    texts = extraction.extract_main_text(pages, extraction.fit_block_weights(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Detect benchmark contamination, returning one row per matching document and item, with the evidence."""
    return decontamination.find_leaks(
        read_table(spark, folder, "documents"), benchmark_items(spark, folder)
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return licences.scan_licences(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a digest of the deduplicated text."""
    return repeats.find_duplicate_spans(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def balanced_shards(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Reshard the documents into 24 shards of roughly equal byte size and return each row's shard and slot."""
    original = sharding.load_table_as_shards(spark, f"{folder}/documents.parquet")
    resharded = sharding.reshard(
        spark,
        original,
        [1] * SHARD_COUNT,
        output_dir or scratch_folder(spark, "shards"),
    )
    return sharding.read_shards(spark, resharded).select(
        "doc_id",
        sharding.row_size().alias("size"),
        expr("crc32(binary(coalesce(text, ''))) AS text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        read_table(spark, folder, "documents"), load_tokenizer(tokenizer_path)
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def archived_pages(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to whole-file gzip WARC archives, normalise them, and read every record back via the index."""
    output_dir = output_dir or scratch_folder(spark, "warc")
    archives = warc.write_archives(
        read_table(spark, folder, "pages"), f"{output_dir}/whole", REPORTING_TIME
    )
    if (
        corrupt_archive := warc.normalise_archives(archives, f"{output_dir}/members")
        .filter("problem IS NOT NULL")
        .first()
    ):
        raise OSError(
            f"{corrupt_archive.source} was not written whole: {corrupt_archive.problem}"
        )
    return warc.read_archives(warc.read_index(spark, f"{output_dir}/members")).select(
        warc.extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )
