"""Every report runs on an account whose seven tables are empty."""

from __future__ import annotations

import inspect
import tempfile

import pytest
from conftest import AS_OF
from pyspark.sql.types import StructType

from privwatch.plans import jobs
from privwatch.sources.tables import FURTHER_COLUMNS, SCHEMAS, TABLE_NAMES


@pytest.fixture(scope="module")
def empty_folder(spark) -> str:
    folder = tempfile.mkdtemp(prefix="privwatch-empty-")
    for table in TABLE_NAMES:
        schema = StructType([*SCHEMAS[table].fields, *FURTHER_COLUMNS.get(table, StructType()).fields])
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{table}.parquet")
    return folder


def batch_jobs():
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        if name.endswith("_suite") or name in {"full_audit_run"} or "stream" in name or name.endswith("upsert"):
            continue
        names.append(name)
    return sorted(names)


@pytest.mark.parametrize("name", batch_jobs())
def test_report_on_empty_tables(spark, empty_folder, name):
    fn = getattr(jobs, name)
    kwargs = {"as_of": AS_OF} if "as_of" in inspect.signature(fn).parameters else {}
    rows = fn(spark, empty_folder, **kwargs).collect()
    if name == "load_audit_tables":
        assert sorted(r["row_count"] for r in rows) == [0] * 7
    elif name == "user_role_ratio":
        assert [tuple(r) for r in rows] == [(None,)]
    elif name == "avg_role_grants_per_user":
        assert [tuple(r) for r in rows] == [(None,)]
    elif name == "mfa_coverage_summary":
        assert [tuple(r) for r in rows] == [(0, 0, 0, 0, None)]
    else:
        assert rows == [], name
