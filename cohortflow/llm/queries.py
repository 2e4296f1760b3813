"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm import (
    bpe,
    chat,
    licenses,
    neighbours,
    packing,
    quality_model,
    quality_rules,
    simhash,
    substrings,
)
from cohortflow.llm.columns import sanitize_text, split_words
from cohortflow.llm.lexical_search import LexicalIndex
from cohortflow.llm.main_text import extract_main_text, learn_weights
from cohortflow.llm.toxicity import train_toxicity_model
from cohortflow.llm.vocabulary import tokenizer_file

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
QUERY_SAMPLE_INTERVAL = 20
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality."""
    return (
        read_table(spark, data_dir, "labels")
        .where(F.col("quality") == 1)
        .select("doc_id")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    ranks_file = tokenizer_file(BYTE_RANKS, tokenizer_dir)
    encoded = bpe.encode(_read_texts(spark, data_dir), ranks_file).select(
        "doc_id", "token_ids"
    )
    return bpe.decode(encoded, ranks_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _digest(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th vector, excluding the vector itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def chat_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations as training windows, then hash the turns and targets reconstructed from those windows."""
    return chat.digest_conversations(
        chat.format_windows(turns, tokenizer_file(BYTE_RANKS, tokenizer_dir))
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return total and removed word counts and a digest of what remains."""
    deduplicated = substrings.remove_repeats(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        _digest(split_words(sanitize_text())).alias("kept_sha256"),
    )


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its tokens."""
    pieces = packing.tokenize_into_pieces(
        documents, tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into training sequences and return the sequences with their tokens."""
    pieces = packing.tokenize_into_pieces(
        documents, tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    )
    return packing.assemble_sequences(packing.pack(pieces))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packing plan for all documents."""
    return packing_plan(_read_texts(spark, data_dir), tokenizer_dir)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics and whether it passes the quality rules."""
    measures = quality_rules.text_measures()
    measure_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    rules = quality_rules.standard_rules({name: F.col(name) for name in measure_names})
    base_failed = rules["too_short"] | rules["repeated_phrases"]
    evaluated = quality_rules.apply_rules(
        _read_texts(spark, data_dir),
        rules,
        measures={name: measures[name] for name in measure_names},
    )
    return evaluated.select(
        "doc_id", *measure_names, base_failed.alias("base_failed"), "kept"
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, and whether it meets its language threshold."""
    return quality_model.score_quality(
        read_table(spark, data_dir, "documents"), trusted_ids(spark, data_dir)
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding a quarter of the texts and their labels out of training."""
    documents = _read_texts(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    model = train_toxicity_model(
        documents.where(~is_held_out), labels.where(F.col("toxic") == 1), prior
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(documents).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence families and its first applicable notice.

    The first notice is used because a licence text states its own name before mentioning other licences.
    """
    scanned = licenses.scan_licenses(
        _read_texts(spark, data_dir), licenses.train_license_model(spark)
    )
    confirmed = F.filter("notices", lambda notice: notice.confirmed)
    first_notice = F.get(F.filter("notices", lambda notice: notice.applies), 0)
    return scanned.select(
        "doc_id",
        F.coalesce(first_notice.family, F.lit(licenses.UNKNOWN)).alias("license"),
        *(
            first_notice[name].alias(name)
            for name in ("paragraph", "probability", "similarity")
        ),
        F.array_join("licenses", ",").alias("all_licenses"),
        (F.size("notices") - F.size(confirmed)).alias("n_unconfirmed"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages with explicit article markup."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, learn_weights(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by lexical match for each benchmark item, to detect possible contamination."""
    return LexicalIndex.build(_read_texts(spark, data_dir)).search(
        read_table(spark, data_dir, "benchmark")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _digest(items: Column) -> Column:
    return F.sha2(F.array_join(items, " "), 256)
