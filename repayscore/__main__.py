"""Run one job from the command line and write its result as Parquet.

    python -m repayscore <job> <data_dir> <out_path>
    python -m repayscore --list

``<job>`` is any job function in ``repayscore.plans`` taking (spark, data_dir).
"""

from __future__ import annotations

import inspect
import sys

from repayscore.plans import audits, checks, deliveries, exports, generators, history, rankings, risk, scoring, streams
from repayscore.session import job_session

MODULES = (audits, scoring, rankings, history, deliveries, checks, exports, generators, streams, risk)


def jobs() -> dict:
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str]) -> int:
    available = jobs()
    if not argv or argv[0] in ("-h", "--help", "--list"):
        print(__doc__)
        print("jobs:", ", ".join(sorted(available)))
        return 0
    if len(argv) != 3 or argv[0] not in available:
        print(f"usage: python -m repayscore <job> <data_dir> <out_path>; jobs: {', '.join(sorted(available))}")
        return 2
    job, data_dir, out_path = argv
    spark = job_session(f"repayscore-{job}")
    available[job](spark, data_dir).write.mode("errorifexists").parquet(out_path)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
