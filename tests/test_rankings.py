"""Past rankings against counting everything anew at every moment."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

from keytally.plans import rankings
from tests.conftest import data_dir


def brute_force(rows: list[tuple], k: int) -> set[tuple]:
    found = set()
    for release in {row[0] for row in rows}:
        own = sorted((row[2], row[1]) for row in rows if row[0] == release)
        held: dict[int, tuple] = {}
        for moment in sorted({at for at, _ in own}):
            counts = Counter(park for at, park in own if at <= moment)
            for rank, (park, _) in enumerate(sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:k], 1):
                if rank not in held or held[rank][0] != park:
                    if rank in held:
                        found.add((release, rank, *held[rank], moment))
                    held[rank] = (park, moment)
        found |= {(release, rank, *own, None) for rank, own in held.items()}
    return found


def test_history_of_made_up_arrivals(spark):
    """Few parks, so that ranks change hands, ties are common and moments repeat."""
    chosen = random.Random(6)
    start = datetime(2020, 2, 27, 21)
    rows = [(n % 3, chosen.choice("aAbBcdeÉz"), start + timedelta(hours=chosen.randrange(150), microseconds=chosen.randrange(2))) for n in range(600)]
    rows.append((7, "alone", start))
    table = spark.createDataFrame(rows, "release_id long, park string, at timestamp")
    for k in (1, 4, 20):
        found = rankings.ranking_history(table, k).collect()
        assert len(found) == len({tuple(row) for row in found})
        assert {tuple(row) for row in found} == brute_force(rows, k)
    assert rankings.ranking_history(table.limit(0)).count() == 0


def test_history_of_the_releases(spark):
    for folder in ("sf0.001", "odd"):
        rows = [tuple(row) for row in rankings.park_arrivals(spark, data_dir(folder)).collect()]
        found = rankings.top_parks_history(spark, data_dir(folder)).collect()
        assert {tuple(row) for row in found} == brute_force(rows, 10)
        assert len(found) == len({tuple(row) for row in found})
