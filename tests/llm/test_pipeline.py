import zlib

import pytest

import corpus_pipeline
from cohortflow.llm import queries
from cohortflow.workspace import materialize_as_table
from tests.comparison import assert_same_rows, collect_sorted
from tests.llm.test_packing import reference_pieces
from tests.llm.test_simhash import plain_fingerprint, reference_groups
from tests.llm.test_substrings import reference_removal
from tests.llm.texts import prose, split_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, others int"
LONG = prose(1, 60_000)
SHORT = prose(2, 60)
TAIL = prose(3, 60)
EDGE_CASE_ROWS = [
    (1, LONG, "aa", "web", None, "mine", 1),
    (2, SHORT, None, None, 5, None, None),
    (2, SHORT, None, None, 5, None, None),
    (3, f"{SHORT}\n{TAIL}", "aa", "web", 9, "mine", 1),
    (4, None, "aa", "web", 0, "mine", 1),
    (None, "", "aa", "web", 0, "mine", 1),
    (6, SHORT, "aa", "web", 0, "mine", 1),
]
TRIMMED_ROW = (3, TAIL, "aa", "web", len(TAIL), "mine", 1)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("quality_rules", [*EDGE_CASE_ROWS[:4], EDGE_CASE_ROWS[6]]),
        ("quality_classifier", EDGE_CASE_ROWS),
        ("simhash_near_dedup", [*EDGE_CASE_ROWS[:2], *EDGE_CASE_ROWS[3:5]]),
        ("substring_dedup", [*EDGE_CASE_ROWS[:3], TRIMMED_ROW, *EDGE_CASE_ROWS[4:6]]),
    ],
)
def test_stage_handles_edge_case_rows(name, expected, spark, data_dir):
    docs_df = spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA).coalesce(2)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(result_df, expected)


def test_packing_includes_all_edge_case_rows(spark, data_dir):
    plan_df = corpus_pipeline.pack_sequences(
        spark, spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA).coalesce(2), data_dir
    )
    assert_same_rows(
        plan_df.where("piece = 0").select("doc_id"), [row[:1] for row in EDGE_CASE_ROWS]
    )


def test_empty_input_returns_empty_plan(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        queries.read_table(spark, data_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_each_stage_processes_previous_stage_output(
    spark, data_dir, corpus, monkeypatch
):
    stage_outputs = []

    def capture_output(df):
        stage_outputs.append(materialize_as_table(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize_and_release", capture_output)
    plan_df = corpus_pipeline.run(spark, data_dir)
    passed_rules, passed_model, deduped, trimmed = (
        dict(collect_sorted(df, "doc_id", "text")) for df in stage_outputs[:-1]
    )

    assert passed_model.items() <= passed_rules.items() < corpus.items() and len(
        passed_model
    ) >= 0.98 * len(passed_rules)
    min_doc_ids = {
        plain_fingerprint(text): doc_id
        for doc_id, text in sorted(passed_model.items(), reverse=True)
    }
    assert deduped.keys() == {
        min(map(min_doc_ids.get, group))
        for group in reference_groups(min_doc_ids).values()
    }
    expected_words = {
        doc_id: words
        for doc_id, words, *_ in reference_removal(deduped.items(), 13)
        if words
    }
    assert {
        doc_id: split_words(text) for doc_id, text in trimmed.items()
    } == expected_words
    pieces = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_pieces(
            trimmed.items(), queries.WORD_TOKENIZER, 2048
        )
    ]
    assert_same_rows(plan_df.drop("sequence_id", "offset"), pieces)


def test_restart_skips_completed_stages_and_sequences_match_stored_documents(
    spark, frame, tmp_path, out, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    # The last document is deliberately garbled in a way that the quality rules cannot detect.
    garbled = prose(99, 80).translate(str.maketrans("aeiou", "qxzwj"))
    rows = [
        *((doc_id, prose(doc_id, 80), "aa") for doc_id in range(60)),
        (60, prose(0, 80), "aa"),
        (61, garbled, "aa"),
    ]
    frame("doc_id long, text string, lang string", rows).coalesce(2).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.range(50).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, interrupt) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.prepare_corpus(spark, str(tmp_path), out)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    sequences = corpus_pipeline.prepare_corpus(spark, str(tmp_path), out).collect()

    outputs = [
        collect_sorted(spark.read.parquet(f"{out}/{name}"), "doc_id", "text")
        for name, _ in stages[:-1]
    ]
    assert list(map(len, outputs)) == [62, 61, 60, 60]
    actual = [
        (doc_id, bytes(row.token_ids[4 * start : 4 * end]))
        for row in sequences
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], 2048]
        )
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, ids)
            for doc_id, *_, ids in reference_pieces(
                outputs[-1], queries.WORD_TOKENIZER, 2048
            )
        ],
    )
