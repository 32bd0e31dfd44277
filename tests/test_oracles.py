"""Every job that has a DuckDB statement of its result (the .sql files
beside the library code) must return the same multiset of rows."""

from __future__ import annotations

from pathlib import Path

import pytest

from frames import assert_same, duck
from salesmart.plans import catalog

SQL_DIR = Path(catalog.__file__).resolve().parent.parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, data_dir, name):
    root = str(data_dir / "sf0.01")
    expected = duck(root, (SQL_DIR / f"{name}.sql").read_text())
    assert_same(getattr(catalog, name)(spark, root), expected)
