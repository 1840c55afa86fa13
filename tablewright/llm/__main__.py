"""``python -m tablewright.llm``: the ``tablewright`` command with the corpus queries as jobs."""

import inspect
import sys

from tablewright.cli import main
from tablewright.jobs.catalog import job
from tablewright.llm import queries

if __name__ == "__main__":
    for _, function in inspect.getmembers(queries, inspect.isfunction):
        if function.__module__ == queries.__name__:
            job(function)
    sys.exit(main())
