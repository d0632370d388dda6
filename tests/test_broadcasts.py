"""Tests for choosing broadcast joins by runtime data size rather than file size."""

import pytest
from claimloom.session import measured_broadcasts

_BROADCAST_THRESHOLD_KEYS = (
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
)


@pytest.mark.parametrize(
    ("own", "lowered"), [("10MB", "262144"), ("1k", "1024"), ("-1", "-1")]
)
def test_thresholds_never_increase_and_are_restored_after_failure(spark, own, lowered):
    session = spark.newSession()
    session.conf.set(_BROADCAST_THRESHOLD_KEYS[0], own)
    with pytest.raises(ConnectionError), measured_broadcasts(session):
        with measured_broadcasts(session):
            pass
        assert [session.conf.get(key) for key in _BROADCAST_THRESHOLD_KEYS] == [
            lowered,
            own,
        ]
        raise ConnectionError("power cut")
    assert [session.conf.get(key, None) for key in _BROADCAST_THRESHOLD_KEYS] == [
        own,
        None,
    ]
