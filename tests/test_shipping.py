"""Executors need neither the package nor its folder."""

import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from tidemark.session import build_session
from tidemark.sources.png_sink import write_raw_files
spark = build_session("local[1]")
files = spark.createDataFrame([("a", b"1")], "name string, content binary")
print("written", write_raw_files(files, {folder!r}))
"""


def test_tasks_run_from_an_empty_folder(tmp_path):
    root = str(Path(__file__).parents[1])
    script = SCRIPT.format(root=root, folder=str(tmp_path / "out"))
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, capture_output=True, text=True, timeout=300)
    assert "written 1" in done.stdout, done.stderr[-2000:]
