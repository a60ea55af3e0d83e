"""From raw documents to training tokens: filter by quality, remove duplicates and benchmark leaks, then tokenize.

Each stage takes the SparkSession, the previous stage's output, and the directory containing the labels and the
benchmark. All stages except the last preserve the input columns and return empty output for empty input. Duplicate
rows are processed independently, except in the near-deduplication stage.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from plantbook.llm import bpe, queries
from plantbook.llm.decontamination import drop_contaminated_documents
from plantbook.llm.quality import filter_by_quality
from plantbook.llm.repeats import remove_duplicate_spans
from plantbook.llm.simhash import deduplicate_documents
from plantbook.session import build_session
from plantbook.sources.scratch import materialize_as_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier, including those with null or empty text."""
    return filter_by_quality(docs, queries.quality_classifier(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest doc_id. Rows with a null doc_id are dropped."""
    return deduplicate_documents(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans found in an earlier document, drop documents left empty, and recompute n_chars if present."""
    deduped_df = remove_duplicate_spans(docs)
    n_chars_type = dict(docs.dtypes).get("n_chars")
    return (
        deduped_df.withColumn("n_chars", length("text").cast(n_chars_type))
        if n_chars_type
        else deduped_df
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return drop_contaminated_documents(docs, queries.benchmark_items(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's doc_id, token `ids`, decoded `text` and n_tokens (0 for null text)."""
    return bpe.encode_and_decode(docs, queries.load_tokenizer()).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line or through spark-submit."""
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "folder", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the tokenized documents")
    options = parser.parse_args()
    run(build_session(), options.folder).write.parquet(options.output)


if __name__ == "__main__":
    main()
