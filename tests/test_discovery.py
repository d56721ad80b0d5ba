"""Key discovery and misspelled names against brute force on made-up rows."""

from __future__ import annotations

import random
from itertools import combinations

from bakeline.operators import misspellings


def brute_keys(columns: list[str], rows: set[tuple], tolerance: float) -> set[tuple]:
    found: list[tuple] = []
    for size in range(1, len(columns) + 1):
        for some in combinations(range(len(columns)), size):
            conflicts = len(rows) - len({tuple(r[i] for i in some) for r in rows})
            if conflicts <= tolerance * len(rows) and not any(set(f[0]) < set(some) for f in found):
                found.append((some, conflicts))
    return {(", ".join(sorted(columns[i] for i in some)), len(rows), conflicts) for some, conflicts in found}


def distance(a: str, b: str) -> int:
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


def test_misspelled_names(spark):
    draw = random.Random(5)
    common = ["oat digestive", "rich tea", "trial batch 12", "ab", "x", ""]
    names = {name: 500 for name in common}
    for name in common * 60:
        typed = list(name)
        for _ in range(draw.randint(1, 3)):
            at = draw.randrange(len(typed) + 1)
            typed[at : at + draw.randint(0, 1)] = draw.choice(["", "e", "1", "zz"])
        names.setdefault("".join(typed), draw.choice([1, 20, 50, 51]))

    def digits(name: str) -> str:
        return "".join(c for c in name if c.isdigit())

    want = {}
    for name, rows in names.items():
        near = [(distance(name, o), -n, o) for o, n in names.items() if o != name and n >= 10 * rows and digits(o) == digits(name)]
        near = [x for x in near if x[0] <= 2]
        if near:
            want[name] = min(near)[::2]
    got = misspellings.misspelled_names(spark.createDataFrame(list(names.items()), "name string, log_rows long")).collect()
    assert {r.misspelling: (r.distance, r.product) for r in got} == want and len(want) > 20
