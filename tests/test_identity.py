"""People registered several times, against a comparison of all pairs."""

import datetime as dt
import random

from strata.operators.components import connected_components
from strata.plans import identity
from tests.helpers import data_root

SCHEMA = "cst_id long, registration int, cst_firstname string, cst_lastname string, birthdate date"


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a == b or (len(b) - len(a) == 1 and a[same:] == b[same + 1:]) or (len(a) == len(b) and a[same + 1:] == b[same + 1:])


def expected_groups(rows):
    """Compares all pairs and joins groups until nothing changes."""
    people = [(c, r, ((f or "") + (n or "")).lower().replace(" ", "").replace("\t", ""), b) for c, r, f, n, b in rows]
    group = {p[:2]: p[:2] for p in people}
    links = [(p[:2], q[:2]) for p in people for q in people
             if p[:2] < q[:2] and p[3] and p[3] == q[3] and p[2] and q[2] and one_edit_apart(p[2], q[2])]
    changed = True
    while changed:
        changed = False
        for p, q in links:
            low = min(group[p], group[q])
            changed |= (group[p], group[q]) != (low, low)
            group[p] = group[q] = low
    linked = {x for pair in links for x in pair}
    return sorted((*p, group[p][0]) for p in linked)


def found_groups(spark, rows):
    return sorted(tuple(r) for r in identity.duplicate_people(spark.createDataFrame(rows, SCHEMA), ["cst_id", "registration"]).collect())


def test_equals_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    days = [dt.date(1980, 1, 1), dt.date(1990, 5, 5), None]
    rows = [(i // 2, i % 2, draw.choice(["", None, "a", "Ab", "bé"]), "".join(draw.choices("abé 😀", k=draw.randint(0, 5))), draw.choice(days))
            for i in range(240)]
    expected = expected_groups(rows)
    assert expected and found_groups(spark, rows) == expected == found_groups(spark, rows[::-1])


def test_chains_long_names_and_strangers(spark):
    day, long_name = dt.date(1970, 2, 3), "x" * 3000
    rows = [(5, 1, "Ann", "Lee", day), (4, 1, "ANN", "Le e", day), (9, 1, "Ann", "Le", day), (3, 1, "An", "Le", day), (2, 1, "Bob", "Ray", day),
            (7, 1, "", long_name, day), (8, 1, "", long_name[1:] + "y", day), (10, 1, "Ann", "Lee", dt.date(1970, 2, 4)), (11, 1, None, None, day),
            (12, 1, None, " \t", day)]
    assert found_groups(spark, rows) == [(3, 1, 3), (4, 1, 3), (5, 1, 3), (7, 1, 7), (8, 1, 7), (9, 1, 3)]
    assert found_groups(spark, rows[:1]) == [] == identity.duplicate_people(
        spark.createDataFrame([], SCHEMA), ["cst_id", "registration"]).collect()


def test_customers_take_their_earliest_birth_date(spark):
    people = identity.customers_with_birthdate(spark, data_root("odd"))
    assert people.count() == identity.silver.silver_cust_info(spark, data_root("odd")).count()


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "left long, right long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
