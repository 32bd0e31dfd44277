"""Helpers for tests: small tables built in the test, and comparison of
Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import decimal
import math
from datetime import datetime

import duckdb
import pandas as pd

from salesmart.sources.schemas import SCHEMAS
from salesmart.sources.tables import Tables


def rows(spark, name: str, records: list[dict]):
    """A DataFrame of table ``name`` with its declared schema; columns not
    given in a record are NULL."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in records]
    return spark.createDataFrame(data, schema)


def small_tables(spark, root: str, **tables: list[dict]) -> Tables:
    """Tables whose listed tables are the given records (others empty)."""
    frames = {name: rows(spark, name, tables.get(name, [])) for name in SCHEMAS}
    return Tables(spark, root, frames=frames)


def call(**kw) -> dict:
    """A dealer-level lead call with every column set to a plain value."""
    base = dict(call_ref_no="C1", company_id="acme", country_code="in", call_category="PE",
                call_type="SALESLEAD", call_status="O", won_lost_indicator=None,
                asset_in_warranty_ind=True, asset_id="M1", equipment_id="E1",
                company_location_code="NORTH", organogram_level_no=4,
                organogram_level_code="D1", call_mapped_to_employee_id="P1",
                proforma_net_amount=decimal.Decimal("1000.0000"),
                charges_net_amount=decimal.Decimal("0.0000"), udf_float_2=0.0, udf_float_3=0.0,
                udf_char_4="WEB", remarks=None, created_on_date=datetime(2026, 3, 5, 10, 0),
                closed_on_date=None)
    base.update(kw)
    return base


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(sorted(_norm(x) for x in v))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return int(f) if f.is_integer() else round(f, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().isoformat()
    if isinstance(v, datetime):
        return v.isoformat()
    return str(v)


def multiset(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.itertuples(index=False)), key=repr)


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.sql(sql).df()


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    a, b = multiset(got), multiset(expected)
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in Spark {only_a}; "
                             f"only in DuckDB {only_b}")
