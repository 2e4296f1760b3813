"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage reads the previous stage's output, and its result is written to Parquet before the next stage starts. Every
stage except the last preserves the document schema, and all stages return an empty table for empty input. Handling of
null, very long and duplicate rows is documented on the operator that each stage calls.

`run` returns only the packing plan. `prepare_corpus` persists the cleaned documents and the training sequences.
"""

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import build_session
from cohortflow.llm.quality_model import filter_by_perplexity
from cohortflow.llm.quality_rules import filter_by_rules
from cohortflow.llm.queries import (
    packing_plan,
    read_table,
    training_sequences,
    trusted_ids,
)
from cohortflow.llm.simhash import drop_near_duplicates
from cohortflow.llm.substrings import remove_repeats
from cohortflow.sources.exports import Export
from cohortflow.workspace import materialize_and_release, temporary_tables


def keep_rule_abiding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_rules(docs)


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with unusually high perplexity for their `lang`, using a model trained on the trusted subset."""
    return filter_by_perplexity(docs, trusted_ids(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Duplicate rows form a cluster, as do all texts with no words."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in earlier documents, update `n_chars`, and drop documents that lose all their words.

    Documents with nothing removed pass through unchanged, even if their text is null or empty.
    """
    deduped_df = remove_repeats(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("others"))
    )
    has_removals = F.col("n_removed") > 0
    updates = {
        "text": F.col("text"),
        "n_chars": F.when(has_removals, F.length("text")).otherwise(
            F.col("others.n_chars")
        ),
    }
    retained_df = deduped_df.where(
        ~has_removals | (F.col("n_removed") < F.col("n_words"))
    )
    return retained_df.select(
        *(updates.get(name, F.col("others")[name]).alias(name) for name in docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's tokens to training sequences. Null or empty text contributes only the end token."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", keep_rule_abiding),
    ("quality_classifier", keep_fluent),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`. Empty input produces an empty packing plan."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release(stage(spark, docs, sf_dir))
    return docs


def prepare_corpus(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Write each cleaning stage's output under its name in `output_dir`, and return the persisted `sequences`.

    A directory is published only once it is complete, so an interrupted run resumes after the last completed stage.
    Existing output is reused, so different input requires a different `output_dir`.
    """

    def load_or_compute(
        name: str, compute: Callable[..., DataFrame], *args
    ) -> DataFrame:
        export = Export(spark, output_dir, name)
        if not export.exists():
            with temporary_tables(spark):
                export.publish_parquet(compute(*args))
        return spark.read.parquet(export.path)

    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = load_or_compute(name, stage, spark, docs, sf_dir)
    return load_or_compute("sequences", training_sequences, docs)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit("usage: corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER")
    print(prepare_corpus(build_session(), *sys.argv[1:]).count(), "sequences")
