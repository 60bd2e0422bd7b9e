"""The shared folder comes from the session's spark.checkpoint.dir setting."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap
from pathlib import Path

SCRIPT = textwrap.dedent(
    """
    import sys
    from pyspark.sql import SparkSession
    from souk.session import shared_dir

    spark = (
        SparkSession.builder.master("local[1]")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", sys.argv[1])
        .getOrCreate()
    )
    folder = shared_dir(spark)
    n = spark.range(5).checkpoint(eager=True).count()
    print(folder, n)
    """
)


def test_checkpoint_setting_of_the_session_is_the_shared_folder(tmp_path):
    target = tmp_path / "shared"
    root = Path(__file__).resolve().parents[1]
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([str(root), os.environ.get("PYTHONPATH", "")]))
    out = subprocess.run(
        [sys.executable, "-c", SCRIPT, str(target)], capture_output=True, text=True, env=env, timeout=300, check=True
    )
    folder, n = out.stdout.split()[-2:]
    assert n == "5"
    assert folder.startswith(f"file:{target}") or folder.startswith(str(target))
    assert any(target.iterdir())
