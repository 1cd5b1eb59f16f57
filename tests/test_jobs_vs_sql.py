"""Every job with an exact answer equals its DuckDB reference SQL on the small and odd tables."""

import os

import pytest

from frames import diff, duck
from sensorflow.plans import feed, files, files_sql, text


def test_search_documents_keys_and_renderings(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    got = files.search_documents(spark, tables_dir)
    assert diff(got.drop("temp"), duck(tables_dir, files_sql.SEARCH_DOCUMENT_KEYS_SQL)) == []
    assert all("E" not in r["temp"] and "." in r["temp"] for r in got.select("temp").collect())
