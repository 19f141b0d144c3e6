"""Every job that has a reference statement returns exactly its rows.

The statements (DuckDB dialect) live beside the jobs in
``voxcell/plans/sql``; they state what each job computes, independently of
the Spark plan. Both run over the same input tables, including the small
``odd`` copy with nulls, repeated rows and unreadable images.
"""

from __future__ import annotations

import pytest

from tests.helpers import duck_rows, spark_rows
from voxcell.plans import image_jobs, manifest_jobs, sheet_jobs
from voxcell.plans.sql import names, reference_sql

MODULES = [manifest_jobs, image_jobs, sheet_jobs]


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", names())
def test_job_matches_reference(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    got = spark_rows(job(name)(spark, path))
    want = duck_rows(path, reference_sql(name))
    assert len(got) == len(want)
    assert got == want
