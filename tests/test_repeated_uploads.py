"""Repeated uploads against a comparison of all pairs of made-up files."""

from __future__ import annotations

import random

from salescast.plans.repeated_uploads import repeated_sources


def plain_check(files: dict[str, set]) -> set[tuple]:
    rows = set()
    for name, figures in files.items():
        others = [(other, held) for other, held in files.items() if other != name and held & figures]
        closest = min(others, key=lambda o: (-len(o[1] & figures), -len(o[1]), o[0]), default=(None, set()))
        repeat = any(len(held & figures) * 100 >= 80 * len(figures) and (len(held) > len(figures) or (len(held) == len(figures) and other < name))
                     for other, held in others)
        rows.add((name, len(figures), closest[0], len(closest[1] & figures), repeat))
    return rows


def test_repeats_equal_those_of_all_pairs(spark):
    draw = random.Random(3)
    series = [{(2021 + t // 12, t % 12 + 1, float(draw.randint(1, 10**6))) for t in range(30)} for _ in range(4)]
    files = {f"f{k}.csv": set(draw.sample(sorted(draw.choice(series)), draw.choice([5, 24, 27, 30]))) for k in range(40)}
    files |= {f"copy{k}.xlsx": files["f1.csv"] for k in range(5)} | {"alone.csv": {(1999, 1, 7.0)}, "Z.csv": files["f2.csv"]}
    rows = [(name, *figure) for name, figures in files.items() for figure in figures]
    rows += rows[:9] + [("zero.csv", 2021, 1, 0.0), ("f1.csv", 2020, 1, 0.0), ("f1.csv", 2020, 2, None)]
    df = spark.createDataFrame(rows, "source string, year int, month int, sales double")
    assert {tuple(row) for row in repeated_sources(df).collect()} == plain_check(files)
    assert repeated_sources(df.limit(0)).count() == 0
