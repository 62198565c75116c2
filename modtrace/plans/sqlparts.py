"""Building blocks of the DuckDB reference SQL that tests compare jobs with.

The reference SQL restates each job's result independently of Spark: plain
window functions and joins over the raw tables, registered as views under
their own names.  These helpers produce the shared pieces (cleaning, strict
integer reading, the linked-table CTEs) as SQL text.
"""

from __future__ import annotations

ASSEMBLY_COLS = ["area", "cob", "eid", "device_num", "station", "sid",
                 "main_aa_start", "gripperopen_cnt", "pathdate"]
TEST_TEXT_COLS = ["mac", "testtime", "part_spec", "barcode", "opcode",
                  "equipmentnumber", "programver", "result", "deviceid", "ngtype"]
LINKED_COLS = ASSEMBLY_COLS + ["id"] + TEST_TEXT_COLS + ["is_valid", "wo"]

# DuckDB text of the characters U+0000..U+0020 that cleaning trims.
TRIM_SET = "||".join(f"chr({c})" for c in range(0, 33))


def clean(x: str) -> str:
    """SQL for cleaning one text value."""
    return (f"(CASE WHEN {x} IS NULL OR {x} IN ('', 'null', 'NULL') THEN '' "
            f"ELSE trim({x}, {TRIM_SET}) END)")


def strict_int(x: str, sql_type: str = "INTEGER") -> str:
    """SQL for strict integer reading; NULL means malformed."""
    return (f"(CASE WHEN {x} IS NULL OR {x} IN ('', 'null', 'NULL') THEN CAST(0 AS {sql_type}) "
            f"WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS {sql_type}) "
            f"ELSE NULL END)")


def counter_sign(x: str) -> str:
    """SQL for the sign of an integer of any length; NULL means malformed."""
    return (f"(CASE WHEN {x} IS NULL OR {x} IN ('', 'null', 'NULL') THEN 0 "
            f"WHEN NOT regexp_full_match({x}, '[+-]?[0-9]+') THEN NULL "
            f"WHEN regexp_full_match({x}, '[+-]?0+') THEN 0 "
            f"WHEN {x} LIKE '-%' THEN -1 ELSE 1 END)")


def tagged_tests_cte(start: str | None, end: str | None) -> str:
    """Valid tests of both logs in ``[start, end)`` with tagged ids."""
    cond = "is_valid = 1 AND testtime IS NOT NULL"
    if start is not None:
        cond += f" AND testtime >= '{start}'"
    if end is not None:
        cond += f" AND testtime < '{end}'"
    cols = ", ".join(["moduleid"] + TEST_TEXT_COLS)
    parts = [f"SELECT '{tag}_' || CAST(id AS VARCHAR) AS id, {cols}, "
             f"CAST(is_valid AS TINYINT) AS is_valid, wo FROM {table} WHERE {cond}"
             for tag, table in (("FP", "fp_tests"), ("MOD", "mod_tests"))]
    return " UNION ALL ".join(parts)


def latest_assembly_cte(plants: list[str], recode: bool = True) -> str:
    """Latest assembly attempt per (plant, sid), greatest first, NULL lowest."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in
                      ["main_aa_start", "area", "cob", "eid", "device_num", "station",
                       "gripperopen_cnt", "pathdate"])
    plant_list = ", ".join(f"'{p}'" for p in plants)
    cob = "CASE WHEN cob = 'COB5' THEN 'COB2' ELSE cob END" if recode else "cob"
    return (f"SELECT area, {cob} AS cob, eid, device_num, station, sid, main_aa_start, "
            f"gripperopen_cnt, pathdate FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY area, sid ORDER BY {order}) AS rn FROM assembly_runs "
            f"WHERE area IN ({plant_list}) AND sid IS NOT NULL) WHERE rn = 1")


def linked_sql(plants: list[str], start: str | None, end: str | None,
               recode: bool = True) -> str:
    """The link of valid tests in a window to latest assembly attempts."""
    a = ", ".join(f"a.{c}" for c in ASSEMBLY_COLS)
    t = ", ".join(f"t.{c}" for c in ["id"] + TEST_TEXT_COLS + ["is_valid", "wo"])
    return (f"SELECT {a}, {t} FROM ({tagged_tests_cte(start, end)}) t "
            f"JOIN ({latest_assembly_cte(plants, recode)}) a ON t.moduleid = a.sid")


def cleaned_linked_sql(plants: list[str], start: str | None, end: str | None) -> str:
    """The linked rows as the keyed linked table stores them (cleaned)."""
    cols = []
    for c in LINKED_COLS:
        if c == "gripperopen_cnt":
            cols.append("COALESCE(gripperopen_cnt, 0) AS gripperopen_cnt")
        elif c == "is_valid":
            cols.append("COALESCE(is_valid, CAST(0 AS TINYINT)) AS is_valid")
        else:
            cols.append(f"{clean(c)} AS {c}")
    return f"SELECT {', '.join(cols)} FROM ({linked_sql(plants, start, end)})"
