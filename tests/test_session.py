"""A new user's first job, in a session without any settings of the machine."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

FIRST_JOB = """
from adlantern.plans import reports
from adlantern.session import local_session
spark = local_session(2)
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert reports.attribution_report(spark, {base!r}).count() > 0
"""


def test_the_first_job_needs_no_settings(data_dir, tmp_path):
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": str(Path(__file__).parents[1])}
    subprocess.run([sys.executable, "-c", FIRST_JOB.format(base=f"{data_dir}/sf0.001")], env=env, check=True, timeout=600)
