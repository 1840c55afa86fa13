import re
from pathlib import Path

from tablewright.jobs import JOBS, purpose
from tablewright.sources.tables import load_table
from tablewright.validation import parse_suite, validate

ROOT = Path(__file__).parents[1]


def extract_code_examples(language):
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    examples = re.findall(rf"```{language}\n(.*?)```", readme, re.DOTALL)
    assert examples
    return "\n".join(examples)


def test_readme_python_examples_run(spark, tiny_dir, tmp_path):
    exec(
        extract_code_examples("python"),
        {"spark": spark, "data_dir": tiny_dir, "work_dir": str(tmp_path)},
    )


def test_readme_example_suite_passes(spark, tiny_dir):
    validate(
        load_table(spark, tiny_dir, "staff"), parse_suite(extract_code_examples("toml"))
    ).require()


def test_documented_jobs_match_registry():
    markdown = (ROOT / "docs" / "jobs.md").read_text(encoding="utf-8")
    documented_jobs = dict(
        re.findall(r"^\| \[`(\w+)`\]\S+ \| (.*) \|$", markdown, re.MULTILINE)
    )
    assert documented_jobs == {
        name: purpose(job).replace("``", "`") for name, job in JOBS.items()
    }
