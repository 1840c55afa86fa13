import re
import subprocess
import sys
from importlib.resources import files
from pathlib import Path


def test_readme_examples_run(spark, tiny_dir, tmp_path):
    readme = (files("tablewright.llm") / "README.md").read_text(encoding="utf-8")
    examples = "\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL))
    exec(examples, {"spark": spark, "data_dir": tiny_dir, "work_dir": str(tmp_path)})
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4


def test_cli_lists_queries_as_jobs():
    command = [sys.executable, "-m", "tablewright.llm", "jobs"]
    output = subprocess.check_output(command, cwd=Path(__file__).parents[2], text=True)
    assert "near_duplicate_texts" in output and "assign_shards" not in output
