"""The salt must not leak into Spark's event log, which has broader read access than the secret."""

import os
import subprocess
import sys
from pathlib import Path

from claimloom.cli import SALT_ENV_VAR

# Dummy value used only in this test.
_SALT = "pepper-and-cumin"


def test_cleaning_job_does_not_leak_salt_to_event_log(sample_data, tmp_path):
    (tmp_path / "events").mkdir()
    spark_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.compress": "false",
        "spark.eventLog.dir": tmp_path / "events",
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.enabled": "false",
    }
    conf_args = " ".join(f"--conf {name}={value}" for name, value in spark_conf.items())
    env_overrides = {
        SALT_ENV_VAR: _SALT,
        "PYSPARK_SUBMIT_ARGS": f"{conf_args} pyspark-shell",
    }
    dump_path = tmp_path / "dump.jsonl"
    dump_path.write_text(
        '{"id":"a","subreddit":"s","author":"ann","created_utc":1,"body":"u/bob"}'
    )
    lexicon_path = sample_data / "sf0.001" / "lexicon.parquet"
    script = f"""from claimloom.cli import main
main(["load-dumps", "{dump_path}", "{tmp_path}/bronze"])
main(["clean", "{tmp_path}/bronze", "{lexicon_path}", "{tmp_path}/silver"])"""
    repo_root = Path(__file__).parent.parent
    subprocess.run(
        [sys.executable, "-c", script],
        env=os.environ | env_overrides,
        cwd=repo_root,
        check=True,
        capture_output=True,
    )

    event_log = "".join(
        path.read_text() for path in (tmp_path / "events").rglob("events_*")
    )
    assert "sha2(" in event_log
    assert _SALT not in event_log and _SALT.encode().hex() not in event_log.lower()
