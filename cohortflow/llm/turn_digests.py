"""Encode conversations as bounded-size rows that store a digest and word count per turn instead of the text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.numeric import truncating_divide
from cohortflow.llm.columns import WORD, sanitize_text
from cohortflow.operators.joins import broadcast_if_small
from cohortflow.workspace import materialize_and_release

DIGEST_BYTES = 16


def digest_conversations(
    turns: DataFrame, conversations: DataFrame | None, section_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the conversations shorter than `section_turns`, and the rest split into sections (None if there are none).

    Rows in both have `conv_id`, the count (`before`) and digest (`origin`) of preceding turns, their own turns
    (`steps`), and whether the conversation `ends` there. A full final section is followed by an empty one.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        *(sanitize_text(c).alias(c) for c in ("role", "text")),
    )
    rows = rows.where(F.isnotnull("conv_id"))
    hashed = _hash_turns(rows)
    long_convs = broadcast_if_small(
        rows.groupBy("conv_id").count().where(F.col("count") >= section_turns)
    )

    all_rows = hashed
    if conversations is not None:
        all_rows = hashed.unionByName(
            conversations.select(F.col("conv_id").cast("long")).dropna(), True
        )
    short_convs = (
        all_rows.join(long_convs, "conv_id", "left_anti")
        .groupBy("conv_id")
        .agg(_collect_sorted_steps())
    )
    defaults = {
        "before": F.lit(0).cast("long"),
        "origin": F.lit(bytes(DIGEST_BYTES)),
        "ends": F.lit(True),
    }
    return short_convs.withColumns(defaults), (
        None
        if long_convs.isEmpty()
        else _split_into_sections(hashed, long_convs, section_turns)
    )


def _hash_turns(rows: DataFrame) -> DataFrame:
    """Hash each `turn` into a sortable struct. Text is kept only as a tie-breaker for duplicate turn numbers."""
    keyed = rows.withColumn("place", F.struct("conv_id", "turn"))
    duplicate_keys = broadcast_if_small(
        keyed.groupBy("place").count().where(F.col("count") > 1)
    )
    content = F.concat_ws(":", F.length("role").cast("string"), "role", "text")
    step = F.struct(
        F.substring(F.unhex(F.sha2(content, 256)), 1, DIGEST_BYTES).alias("digest"),
        F.regexp_count("text", F.lit(WORD)).alias("words"),
    )
    tie_break = F.when(F.isnotnull("count"), F.struct("role", "text"))
    turn = F.struct("turn", tie_break.alias("tie_break"), step.alias("step"))
    return keyed.join(duplicate_keys, "place", "left").select(
        "conv_id", turn.alias("turn")
    )


def _collect_sorted_steps() -> Column:
    return F.sort_array(F.collect_list("turn"))["step"].alias("steps")


def _split_into_sections(
    hashed_turns: DataFrame, long_convs: DataFrame, section_turns: int
) -> DataFrame:
    """Split long conversations into sections, ranking turns by range partitioning and prefix sums of row counts."""
    turns = hashed_turns.join(long_convs, "conv_id", "left_semi").withColumn(
        "part", F.spark_partition_id()
    )
    position_columns = {
        "part": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    ordered = materialize_and_release(
        materialize_and_release(turns)
        .orderBy(turns.columns)
        .withColumns(position_columns)
    )

    partition_stats = ordered.groupBy("conv_id", "part").agg(
        F.max("serial").alias("last"), F.count("*").alias("turns")
    )
    rank_offset = (
        F.sum("turns").over(Window.partitionBy("conv_id").orderBy("part"))
        - 1
        - F.col("last")
    )
    ranked = ordered.join(
        broadcast_if_small(partition_stats.withColumn("shift", rank_offset)),
        ["conv_id", "part"],
    )
    sections = (
        ranked.select(
            "conv_id", (F.col("serial") + F.col("shift")).alias("rank"), "turn"
        )
        .unionByName(
            long_convs.withColumnRenamed("count", "rank"), allowMissingColumns=True
        )
        .groupBy(
            "conv_id",
            (truncating_divide(F.col("rank"), section_turns) * section_turns).alias(
                "before"
            ),
        )
        .agg(_collect_sorted_steps())
    )

    # Reduce each section to two 64-bit hashes so that the per-conversation window doesn't shuffle its steps.
    conv_window = Window.partitionBy("conv_id").orderBy("before")
    halves = ("high", "low")
    sections = materialize_and_release(sections)
    section_hashes = sections.select(
        "conv_id",
        "before",
        F.size("steps").alias("turns"),
        *(F.xxhash64(F.lit(half), "before", "steps").alias(half) for half in halves),
    )
    prefix_hashes = (
        F.bit_xor(half).over(conv_window).bitwiseXOR(F.col(half)) for half in halves
    )
    origins = section_hashes.select(
        "conv_id",
        "before",
        F.unhex(F.format_string("%016x%016x", *prefix_hashes)).alias("origin"),
        ((F.col("turns") > 0) & (F.lead("turns", 1, 0).over(conv_window) == 0)).alias(
            "ends"
        ),
    )
    return materialize_and_release(sections.join(origins, ["conv_id", "before"]))
