"""Official park counts and name suggestions against plain Python."""

from __future__ import annotations

import pytest

from keytally.plans import official


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for n, x in enumerate(a, 1):
        new = [n]
        for m, y in enumerate(b, 1):
            new.append(min(row[m] + 1, new[-1] + 1, row[m - 1] + (x != y)))
        row = new
    return row[-1]


def test_short_and_shifted_names(spark):
    known = ["", "a", "ab", "abc", "abcd", "élan vital", "parc du mont"]
    names = ["", "b", "xyz", "bc", "élan  vitale", "arc du mon", "parc mont du", "xxparc du mont", "7"]
    found = official.similar_names(
        spark.createDataFrame([(name,) for name in names], "name string"), spark.createDataFrame([(name,) for name in known], "known string")
    )
    want = {(a, b, distance(a, b)) for a in names for b in known if distance(a, b) <= 2}
    assert {tuple(row) for row in found.collect()} == want


def test_names_fold_alike():
    assert official.fold(" ÉLAN ,\tParc du ") == official.fold("élan,parc du") == "élan,parc du"
