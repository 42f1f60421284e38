"""Run descriptions shared by the jobs in :mod:`sluice.plans`."""

from __future__ import annotations

import datetime as dt

from ..operators.lineage import RunInfo

# The jobs' default run: a fixed id and load time, so that a rerun of the
# same run writes byte-identical lineage. Schedulers pass their own.
DEFAULT_RUN_ID = "run-0001"
DEFAULT_LOAD_TIME = dt.datetime(2025, 3, 1)
DEFAULT_ENV = "prod"
VERSION = "0.1.0"


def job_run(
    job_name: str,
    run_id: str = DEFAULT_RUN_ID,
    load_time: dt.datetime = DEFAULT_LOAD_TIME,
    source_env: str = DEFAULT_ENV,
) -> RunInfo:
    return RunInfo(source_env=source_env, run_id=run_id, job_name=job_name, version=VERSION, load_time=load_time)
