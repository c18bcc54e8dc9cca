"""Queries run by an external database; here one in the memory of this process."""

from __future__ import annotations

from uuid import uuid4

import pytest

from paygrid.plans.pack import database_pack

DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"
ENV = "PAYGRID_TEST_JDBC_URL"


@pytest.fixture
def database(spark, monkeypatch):
    """A database with one made-up table, ``sales``."""
    url = f"jdbc:derby:memory:test_{uuid4().hex};create=true"
    monkeypatch.setenv(ENV, url)
    rows = spark.sql("""SELECT id, if(id % 10 = 0, NULL, id) AS part, date_add(date'2024-03-01', CAST(id % 3 AS INT)) AS day,
                        CAST(id AS DECIMAL(10, 2)) AS cash FROM range(-50, 450)""")
    rows.write.format("jdbc").options(url=url, dbtable="sales", driver=DRIVER).save()


def test_report_of_a_database(spark, database):
    sql = """-- made-up report: day's total
        SELECT "day" AS "dt", 'a:b' AS "region", SUM("cash") AS "cash", COUNT("part") AS "parts"
        FROM sales WHERE "day" < CAST(:as_of AS DATE) AND "day" >= CAST(:period_start AS DATE) GROUP BY "day";"""
    found = {(str(r["dt"]), r["region"], r["metric"]): r["value"]
             for r in database_pack(spark, ENV, {"sales": sql}, "2024-03-03", DRIVER).collect()}
    ids = [i for i in range(-50, 450)]
    expected = {}
    for day in (0, 1):
        own = [i for i in ids if int(abs(i) % 3 * (1 if i > 0 else -1)) == day]
        expected[f"2024-03-0{day + 1}", "a:b", "cash"] = float(sum(own))
        expected[f"2024-03-0{day + 1}", "a:b", "parts"] = float(sum(i % 10 != 0 for i in own))
    assert {k: v for k, v in found.items() if k[0] >= "2024-03"} == expected


def test_failing_sql_fails_the_run(spark, database):
    with pytest.raises(Exception, match="(?i)no_such_table"):
        database_pack(spark, ENV, {"sales": "SELECT * FROM no_such_table"}, "2024-03-03", DRIVER)
    with pytest.raises(ValueError, match="region"):
        database_pack(spark, ENV, {"sales": 'SELECT "day" AS "dt" FROM sales'}, "2024-03-03", DRIVER)
