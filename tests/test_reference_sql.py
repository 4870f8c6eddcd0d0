"""Each job with a reference SQL constant beside it must equal that SQL run in DuckDB."""

from __future__ import annotations

import importlib
import inspect
import os

import pytest

from compare import assert_same, data_root

PLAN_MODULES = ("voltwell.plans.warehouse", "voltwell.plans.operations", "voltwell.plans.ledger",
                "voltwell.plans.geography", "voltwell.plans.refresh", "voltwell.plans.session_sql")
#: Modules whose reference SQL belongs to jobs defined in another module.
JOB_MODULE = {"voltwell.plans.session_sql": "voltwell.plans.forecasting"}


def _cases():
    out = []
    for name in PLAN_MODULES:
        mod = importlib.import_module(name)
        jobs = importlib.import_module(JOB_MODULE.get(name, name))
        for attr, value in vars(mod).items():
            if attr.endswith("_SQL") and isinstance(value, str):
                fn = getattr(jobs, attr[:-4].lower(), None)
                if fn is not None and inspect.isfunction(fn):
                    out.append(pytest.param(fn, value, id=attr[:-4].lower()))
    return out


@pytest.mark.parametrize("job, sql", _cases())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_reference_sql(spark, job, sql, scale):
    folder = os.path.join(data_root(), scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} folder")
    assert_same(job(spark, folder), folder, sql)
