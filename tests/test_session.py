"""Tests for temporary Spark configuration overrides."""

from contextlib import ExitStack

import pytest

from marketflow.session import changed_settings

SETTING_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.mark.parametrize("own", [None, "3"])
def test_setting_is_restored_only_after_last_overlapping_context_exits(
    spark, settings, own
):
    settings({SETTING_KEY: own} if own else {})
    with ExitStack() as first_context:
        first_context.enter_context(changed_settings(spark, {SETTING_KEY: "7"}))
        with changed_settings(spark, {SETTING_KEY: "7"}):
            first_context.close()
            assert spark.conf.get(SETTING_KEY) == "7"
    assert spark.conf.get(SETTING_KEY, None) == own
