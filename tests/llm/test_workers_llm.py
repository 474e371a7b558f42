"""Operators run when Spark's Python workers cannot import the package."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
from parcelflow.llm.exact_copies import drop_copies
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", {cp!r}).getOrCreate())
spark.sparkContext.setCheckpointDir({cp!r})
docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "doc_id long, text string")
print(sorted(r.doc_id for r in drop_copies(docs).collect()))
"""


def test_python_tasks_run_outside_the_repository():
    elsewhere = tempfile.mkdtemp(prefix="parcelflow-cwd-")
    code = SCRIPT.format(root=ROOT, cp=os.path.join(elsewhere, "cp"))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run(
        [sys.executable, "-c", code], cwd=elsewhere, env=env,
        capture_output=True, text=True, timeout=600,
    )
    assert out.returncode == 0, out.stderr[-3000:]
    assert out.stdout.strip().splitlines()[-1] == "[2, 3]"
