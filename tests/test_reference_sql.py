"""Every job that has reference SQL beside it must agree with that SQL.

A job ``foo`` in a plans module is paired with the module constant
``FOO_SQL``; both run over the same tables.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import belay.plans
import belay.streaming
from tests.oracle import assert_same


def _pairs():
    out = []
    mods = [f"belay.plans.{i.name}" for i in pkgutil.iter_modules(belay.plans.__path__)]
    mods += [f"belay.streaming.{i.name}" for i in pkgutil.iter_modules(belay.streaming.__path__)]
    for modname in mods:
        mod = importlib.import_module(modname)
        short = modname.rsplit(".", 1)[1]
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(mod, name[: -len("_SQL")].lower(), None)
                if callable(job):
                    out.append(pytest.param(job, getattr(mod, name), id=f"{short}.{job.__name__}"))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)
