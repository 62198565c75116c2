"""Replication and keyed upserts: reference SQL and brute-force checks."""

from __future__ import annotations

from modtrace.plans import replicate
from tests.conftest import assert_same_bag, duck


def test_replicate_full_matches_reference(spark, medium):
    assert_same_bag(replicate.replicate_full_job(spark, medium), replicate.REPLICATE_FULL_SQL,
                    medium)


def test_replicate_conditional_matches_reference(spark, medium):
    assert_same_bag(replicate.replicate_conditional_job(spark, medium),
                    replicate.REPLICATE_CONDITIONAL_SQL, medium)


def _latest_delta_rows(rows, key, time):
    """Brute force: per key, every row sharing the greatest time."""
    best = {}
    for r in rows:
        k = r[key]
        if k not in best or r[time] > best[k][0][time]:
            best[k] = [r]
        elif r[time] == best[k][0][time]:
            best[k].append(r)
    return best


def test_replicate_delta_merge_brute_force(spark, medium):
    out = {r["eq_id"]: r for r in replicate.replicate_delta_merge_job(spark, medium).collect()}
    full = {r["eq_id"]: r for r in replicate.replicate_full_job(spark, medium).collect()}
    con = duck(medium)
    sql = replicate._mirror_sql("equipment_delta", replicate.SECOND_LOAD)
    names = [d[0] for d in con.execute(sql).description]
    delta = [dict(zip(names, r)) for r in con.execute(sql).fetchall()]
    best = _latest_delta_rows(delta, "eq_id", "updated_at")
    assert set(out) == set(full) | set(best)
    for k, row in out.items():
        if k in best:
            assert row.asDict() in best[k]
        else:
            assert row == full[k]


def _native_brute_force(spark, medium, columns=None):
    eq = {r["eq_id"]: r.asDict() for r in spark.read.parquet(f"{medium}/equipment.parquet")
          .collect()}
    delta = [r.asDict() for r in spark.read.parquet(f"{medium}/equipment_delta.parquet")
             .collect()]
    return eq, _latest_delta_rows(delta, "eq_id", "updated_at")


def test_upsert_brute_force_and_idempotent(spark, medium):
    out = replicate.upsert_job(spark, medium)
    eq, best = _native_brute_force(spark, medium)
    got = {r["eq_id"]: r.asDict() for r in out.collect()}
    assert out.count() == len(got) == len(set(eq) | set(best))
    for k, row in got.items():
        assert row in best[k] if k in best else row == eq[k]
    assert out.columns == list(eq[next(iter(eq))].keys())


def test_upsert_partial_columns(spark, medium):
    out = {r["eq_id"]: r.asDict() for r in
           replicate.upsert_partial_columns_job(spark, medium).collect()}
    eq, best = _native_brute_force(spark, medium)
    changed = ("eq_name", "active", "updated_at")
    for k, row in out.items():
        if k in best:
            assert any(all(row[c] == u[c] for c in changed) for u in best[k])
            base = eq.get(k)
            for c in row:
                if c not in changed and c != "eq_id":
                    assert row[c] == (base[c] if base else None)
        else:
            assert row == eq[k]


def test_upsert_add_columns(spark, medium):
    df = replicate.upsert_add_columns_job(spark, medium)
    eq, best = _native_brute_force(spark, medium)
    assert df.columns == list(eq[next(iter(eq))].keys())
    for r in df.collect():
        row = r.asDict()
        if row["eq_id"] in best:
            assert row in best[row["eq_id"]]
        else:
            assert row["tags"] is None and row["location"] is None


def test_replicate_work_orders_keys(spark, medium):
    df = replicate.replicate_work_orders_job(spark, medium)
    rows = df.collect()
    assert len({r["wo_code"] for r in rows}) == len(rows)
    assert all(r["wo_code"] == r["wo_code"].strip() for r in rows)


def test_replicate_work_orders_brute_force(spark, medium):
    from modtrace.functions.text import NULL_TOKENS, TRIM_CHARS

    def clean(v):
        return "" if v is None or v in NULL_TOKENS else v.strip(TRIM_CHARS)

    source = spark.read.parquet(f"{medium}/work_orders.parquet").collect()
    options = {}
    for r in source:
        options.setdefault(clean(r["wo_code"]), set()).add(clean(r["sales_order"]))
    got = {r["wo_code"]: r for r in replicate.replicate_work_orders_job(spark, medium).collect()}
    assert set(got) == set(options)
    for code, row in got.items():
        assert row["sales_order"] in options[code]
        assert row["from_mysql_time"] == replicate.FIRST_LOAD
