"""Tests that operators pass unused columns through unchanged, regardless of column name or type."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortflow.llm import bpe, packing
from cohortflow.llm.toxicity import ToxicityModel
from tests.llm.texts import prose

EXTRA_COLUMNS = {
    "lang": "'aa'",
    "meta.url": "'somewhere'",
    "odd `name`, too": "array(1, NULL)",
    "fetched_at": "timestamp'2031-04-05 02:30:00'",
    "headers": "map('seen', named_struct('at', timestamp'2031-04-05 02:30:00'))",
    "price": "1.50",
    "row": "X'00FF'",
    "key": "date'2031-04-05'",
    "variant": "'mine'",
    "number": "0.5D",
}


@pytest.fixture
def decorated(documents):
    return documents([(1, prose(1, 80))]).select(
        "*", *(F.expr(expr).alias(name) for name, expr in EXTRA_COLUMNS.items())
    )


def collect_extra_columns(df):
    return [[row[name] for name in EXTRA_COLUMNS] for row in df.collect()]


def test_encode_and_decode_preserve_extra_columns(decorated, ranks_path):
    assert collect_extra_columns(
        bpe.decode(bpe.encode(decorated, ranks_path), ranks_path)
    ) == collect_extra_columns(decorated)


def test_toxicity_scoring_preserves_extra_columns(decorated):
    assert collect_extra_columns(
        ToxicityModel({"zork ": 9.0}, -4.0).score(decorated)
    ) == collect_extra_columns(decorated)


def test_packing_preserves_extra_columns(decorated):
    assert collect_extra_columns(
        packing.pack(decorated.withColumn("length", F.lit(7)))
    ) == collect_extra_columns(decorated)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES[:-1]))
def test_cleaning_stage_preserves_extra_columns(name, decorated, spark, data_dir):
    assert collect_extra_columns(
        dict(corpus_pipeline.STAGES)[name](spark, decorated, data_dir)
    ) == collect_extra_columns(decorated)
