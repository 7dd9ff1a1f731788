"""Suggestions for misspelt lookups, against an edit distance and reference SQL.  Names are made up for the tests."""

import itertools

import duckdb
import pytest

from plumage.operators.suggest import nearest_names
from plumage.plans import suggestions
from tests.compare import assert_same_rows
from tests.conftest import TABLES, data_dir


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def test_short_names_agree_with_an_edit_distance(spark):
    words = ["".join(w) for n in range(4) for w in itertools.product("aéb", repeat=n)]
    names = {w: i % 5 for i, w in enumerate(words) if i % 3 == 0}
    asked = spark.createDataFrame([("x", w) for w in words] + [("y", "a"), ("x", None)], "scope string, args string")
    known = spark.createDataFrame([("x", n, w) for n, w in names.items()], "scope string, name string, weight long")
    want = []
    for word in words:
        near = [(n != word, -w, n) for n, w in names.items() if word and (n == word or one_edit_apart(n, word))]
        if near or word in names:
            want.append(("x", word, word in names, min(near)[2] if near else ""))
    assert_same_rows(nearest_names(asked, known), want)


def test_case_and_decoration_are_ignored_and_frequent_names_win(spark):
    names = [("t", "Spark", 3), ("t", "SPARK", 5), ("t", "spork", 9), ("t", "#odd", 1), ("u", "sparc", 1)]
    known = spark.createDataFrame(names, "scope string, name string, weight long")
    asked = spark.createDataFrame([("t", a) for a in (" #spark ", "spar", "sp", "#odd", "##spark", " ", "sporkk")],
                                  "scope string, args string")
    got = {r.args: (r.known, r.suggestion) for r in nearest_names(asked, known).collect()}
    assert got == {" #spark ": (False, "SPARK"), "spar": (False, "SPARK"), "#odd": (True, "#odd"),
                   "##spark": (False, "SPARK"), "sporkk": (False, "spork")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missed_lookups_match_reference_sql(spark, folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir(folder)}/{t}.parquet'")
    want = con.sql(suggestions.MISSED_LOOKUPS_SQL).fetchall()
    assert any(row[3] for row in want) or folder == "odd"
    assert_same_rows(suggestions.missed_lookups(spark, data_dir(folder)), want)
