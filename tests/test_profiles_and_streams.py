"""Sketch-based profiles against exact answers, contact clusters against a
brute-force union-find, and the streams against batch results, including
a stop and restart from the checkpoint."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from frames import call, small_tables
from salesmart.plans import profiles as PR
from salesmart.sources.tables import Tables
from salesmart.streaming import calls as ST


def test_approx_distinct_assets_within_five_percent(spark, data_dir):
    root = str(data_dir / "sf0.01")
    got = {(r.company_id, r.country_code, r.organogram_level_code): (r.calls, r.approx_assets)
           for r in PR.approx_distinct_assets_by_dealer(Tables(spark, root)).collect()}
    exact = duckdb.sql(
        f"SELECT company_id, country_code, organogram_level_code, count(*), count(DISTINCT asset_id) "
        f"FROM (SELECT DISTINCT * FROM read_parquet('{root}/call_register.parquet')) GROUP BY ALL").fetchall()
    assert len(got) == len(exact)
    for co, cc, dealer, calls, distinct in exact:
        n, est = got[(co, cc, dealer)]
        assert n == calls
        assert abs(est - distinct) <= 0.05 * distinct


def test_quartiles_meet_the_rank_bound_with_ties(spark, scratch):
    amounts = [10, 20, 30, 30, 30, 30, 40, 50, 60] + list(range(100, 300))
    calls = [call(call_ref_no=f"c{i}", proforma_net_amount=Decimal(a), company_location_code="L1")
             for i, a in enumerate(amounts)]
    calls += [call(call_ref_no=f"n{i}", proforma_net_amount=Decimal(5), company_location_code=None)
              for i in range(3)]
    t = small_tables(spark, scratch, call_register=calls)
    out = {r.company_location_code: r for r in PR.approx_amount_quantiles_by_location(t).collect()}
    assert set(out) == {"L1", None}
    values = sorted(float(a) for a in amounts)
    n = len(values)
    for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        v = getattr(out["L1"], col)
        at_or_below = sum(1 for x in values if x <= v)
        assert abs(at_or_below - q * n) <= 0.01 * n + 1


def test_frequent_dealers_thresholds(spark, scratch):
    calls = ([call(call_ref_no=f"a{i}", organogram_level_code="HOT") for i in range(40)]
             + [call(call_ref_no=f"b{i}", organogram_level_code=f"D{i}") for i in range(150)]
             + [call(call_ref_no=f"c{i}", organogram_level_code="MID") for i in range(2)]
             + [call(call_ref_no=f"n{i}", organogram_level_code=None) for i in range(8)])
    t = small_tables(spark, scratch, call_register=calls)
    got = {r.dealer: (r.est_calls, round(r.share, 4)) for r in PR.frequent_dealers(t).collect()}
    # N = 200: HOT has 20 %, MID exactly 1 %, single-call dealers 0.5 %.
    assert got == {"HOT": (40.0, 0.2), "MID": (2.0, 0.01)}


def _union_find_clusters(records):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for tenant, cid, number in records:
        find((tenant, cid))
        digits = re.sub(r"[^0-9]", "", number or "")
        if len(digits) >= 10:
            a, b = find((tenant, cid)), find(("key", tenant, digits[-10:]))
            if a != b:
                parent[a] = b
    groups = {}
    for node in [x for x in parent if x[0] != "key"]:
        groups.setdefault(find(node), []).append(node)
    return {m: (min(x[1] for x in g), len(g)) for g in groups.values() for m in g}


def test_contact_clusters_match_union_find(spark, scratch):
    # Made-up customers and numbers: a chain A-B-C through two numbers, the
    # same number in another tenant, a short number, a blank and a NULL.
    records = [("acme", "A", "+91 98765 43210"), ("acme", "B", "9876543210"),
               ("acme", "B", "022-555-0000-11"), ("acme", "C", "(0)225550000 11"),
               ("acme", "D", "12345"), ("acme", "E", ""), ("acme", "F", None),
               ("beta", "A", "9876543210"), ("acme", "G", "0091 98765-43210")]
    cust = [dict(customer_id=c, company_id=tn, country_code="in", customer_name=c,
                 contact_person_1_mobile_no=num, created_on_date=datetime(2020, 1, 1))
            for tn, c, num in records]
    t = small_tables(spark, scratch, customer_master=cust)
    got = {((r.company_id), r.customer_id): (r.cluster_id, r.cluster_size)
           for r in PR.customer_contact_clusters(t).collect()}
    assert got == _union_find_clusters(records)
    assert got[("acme", "C")] == ("A", 4)
    assert got[("beta", "A")] == ("A", 1)


def _write_file(data_dir: Path, path: Path, records: list[dict]) -> None:
    """One arriving Parquet file with the schema of the real extract."""
    schema = pq.read_schema(data_dir / "sf0.001" / "call_register.parquet")
    pq.write_table(pa.Table.from_pylist(records, schema=schema), path)


def test_stream_load_restart_gives_the_same_table(spark, scratch, data_dir):
    # Made-up arrivals: copies across files, a late (old) row and bad rows.
    parts = [[call(call_ref_no="A"), call(call_ref_no="B"), call(call_ref_no=" ")],
             [call(call_ref_no="A"), call(call_ref_no="C", created_on_date=datetime(2015, 1, 1))],
             [call(call_ref_no="B"), call(call_ref_no=None), call(call_ref_no=" "),
              call(call_ref_no="D", remarks="x")]]
    src = Path(scratch, "stream-src")
    src.mkdir()
    for i, part in enumerate(parts[:2]):
        _write_file(data_dir, src / f"call_register_{i}.parquet", part)
    out, ck = f"{scratch}/stream-out", f"{scratch}/stream-ck"
    ST.load_call_stream(ST.read_call_stream(spark, str(src), max_files_per_trigger=1), out, ck).wait()
    # Restart from the checkpoint after a third file arrived.
    _write_file(data_dir, src / "call_register_2.parquet", parts[2])
    ST.load_call_stream(ST.read_call_stream(spark, str(src), max_files_per_trigger=1), out, ck).wait()
    got = sorted(r.call_ref_no + (r.remarks or "") for r in ST.read_clean_calls(spark, out).collect())
    assert got == ["A", "B", "C", "Dx"]
    bad = spark.read.parquet(f"{out}/call_register_quarantine").collect()
    assert sorted(repr(r.call_ref_no) for r in bad) == ["' '", "None"]


def test_maintained_counts_equal_batch_counts_after_restart(spark, scratch, data_dir):
    root = str(data_dir / "sf0.001")
    table = pq.read_table(f"{root}/call_register.parquet")
    src = Path(scratch, "counts-src")
    src.mkdir()
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), src / "call_register_0.parquet")
    out, ck = f"{scratch}/counts-out", f"{scratch}/counts-ck"
    ST.maintain(ST.win_loss_counts(ST.read_call_stream(spark, str(src))), out, ck).wait()
    # The second file repeats 50 rows of the first: they must count once.
    pq.write_table(pa.concat_tables([table.slice(half), table.slice(0, 50)]),
                   src / "call_register_1.parquet")
    ST.maintain(ST.win_loss_counts(ST.read_call_stream(spark, str(src))), out, ck).wait()
    keys = ["company_id", "country_code", "organogram_level_code", "month"]
    got = {tuple(r[k] for k in keys): (r.won, r.lost) for r in ST.read_latest(spark, out, keys).collect()}
    batch = duckdb.sql(f"""
        SELECT company_id, country_code, organogram_level_code, strftime(created_on_date, '%Y-%m'),
          sum(CASE WHEN won_lost_indicator = '1' THEN 1 ELSE 0 END), sum(CASE WHEN won_lost_indicator = '0' THEN 1 ELSE 0 END)
        FROM (SELECT DISTINCT * FROM read_parquet('{root}/call_register.parquet'))
        WHERE organogram_level_no = 4 AND call_category = 'PE' AND call_status = 'CO'
          AND won_lost_indicator IN ('1', '0') GROUP BY ALL""").fetchall()
    assert got == {tuple(r[:4]): (r[4], r[5]) for r in batch}


def test_compacted_snapshot_equals_latest_values(spark, scratch, data_dir):
    root = str(data_dir / "sf0.001")
    src = Path(scratch, "compact-src")
    src.mkdir()
    table = pq.read_table(f"{root}/call_register.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), src / "call_register_0.parquet")
    pq.write_table(table.slice(half), src / "call_register_1.parquet")
    out, ck = f"{scratch}/compact-out", f"{scratch}/compact-ck"
    stream = ST.read_call_stream(spark, str(src), max_files_per_trigger=1)
    ST.maintain(ST.win_loss_counts(stream), out, ck).wait()
    keys = ["company_id", "country_code", "organogram_level_code", "month"]
    snap = ST.compact(spark, out, keys, f"{scratch}/compact-snapshot")
    latest = ST.read_latest(spark, out, keys)
    cols = [c for c in latest.columns]
    assert sorted(map(repr, snap.select(*cols).collect())) == sorted(map(repr, latest.collect()))
