"""Jobs that read a table as a stream and incrementally update a stored result.

Each job processes all available rows and returns the result. Its checkpoint and output are stored
in ``work_dir`` (a new directory by default); rerunning with the same ``work_dir`` resumes from the
checkpoint. No job uses a watermark, so late data is never dropped.

Each job has a matching ``live_...`` function that accepts any stream with the same columns.
"""

from tablewright.jobs.live import feeds, reports

__all__ = ["feeds", "reports"]
