import pytest

from cohortflow.session import (
    ARROW_BATCH_BYTES,
    PYTHON_PUSHDOWN,
    ensure_setting,
    switched_on,
)
from cohortflow.workspace import SHUFFLE_CLEANUP_SETTING


@pytest.mark.parametrize("before", [None, "false"])
def test_overlapping_contexts_restore_original_setting(spark, before):
    session = spark.newSession()
    if before:
        session.conf.set(SHUFFLE_CLEANUP_SETTING, before)
    first_context, second_context = (
        switched_on(session, SHUFFLE_CLEANUP_SETTING) for _ in range(2)
    )
    with first_context:
        second_context.__enter__()
    assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    second_context.__exit__(None, None, None)
    assert session.conf.get(SHUFFLE_CLEANUP_SETTING, None) == before


def test_ensure_setting_applies_default_only_when_unset(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES, "1000")
    session.conf.unset(PYTHON_PUSHDOWN)
    for name, expected in ((ARROW_BATCH_BYTES, "1000"), (PYTHON_PUSHDOWN, "true")):
        ensure_setting(session, name)
        assert session.conf.get(name) == expected
