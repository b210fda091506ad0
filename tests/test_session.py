"""Tests for session defaults and concurrent actions."""

import time

from policyframe.session import (
    LOCAL_MODE_DEFAULTS,
    map_concurrently,
    get_unset_defaults,
    shared_between_threads,
)


def test_defaults_do_not_override_user_config(spark):
    session = spark.newSession()
    overridden_key = next(iter(LOCAL_MODE_DEFAULTS))
    session.conf.set(overridden_key, "7m")
    assert set(get_unset_defaults(session, LOCAL_MODE_DEFAULTS)) == set(
        LOCAL_MODE_DEFAULTS
    ) - {overridden_key}
    assert {
        key: spark.conf.get(key) for key in LOCAL_MODE_DEFAULTS
    } == LOCAL_MODE_DEFAULTS


def test_shared_value_is_computed_once_across_threads(spark):
    calls = []

    @shared_between_threads
    def compute_shared_value():
        calls.append(None)
        time.sleep(0.1)
        return 10

    assert map_concurrently(spark, lambda x: x + compute_shared_value(), range(5)) == [
        10,
        11,
        12,
        13,
        14,
    ]
    assert len(calls) == 1
