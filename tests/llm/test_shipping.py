"""Executors need neither the package nor the pipeline's folder."""

import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
import corpus_pipeline
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
docs = spark.createDataFrame([(1, "some words here"), (2, "some words here")], "doc_id long, text string")
print("kept", corpus_pipeline.near_duplicates(spark, docs, "").count())
"""


def test_stages_run_from_an_empty_folder(tmp_path):
    script = SCRIPT.format(root=str(Path(__file__).parents[2]))
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, capture_output=True, text=True, timeout=300)
    assert "kept 1" in done.stdout, done.stderr[-2000:]
