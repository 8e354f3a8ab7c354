"""Household components against a union-find over the same registry rows."""

from kennel.plans.usage import household_components
from kennel.schemas import REGISTRY_SCHEMA


def union_find(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_pet = {}
    for owner, pet, _, _ in rows:
        if owner is None:
            continue
        find(owner)
        if pet is not None:
            by_pet.setdefault(pet, []).append(owner)
    for owners in by_pet.values():
        for o in owners[1:]:
            a, b = find(owners[0]), find(o)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {o: find(o) for o in parent}


def test_chain_and_singletons(spark):
    # Owners 5-4-3-2-1 linked in a chain through shared pets, plus loners.
    rows = [(5, 100, "a", "Dog"), (4, 100, "a", "Dog"), (4, 101, "a", "Dog"),
            (3, 101, "a", "Dog"), (3, 102, "a", "Dog"), (2, 102, "a", "Dog"),
            (2, 103, "a", "Dog"), (1, 103, "a", "Dog"), (9, 200, "b", "Cat"),
            (9, 201, "b", "Cat"), (8, None, "c", None), (None, 100, None, "Dog")]
    got = {r.owner_id: tuple(r)[1:] for r in
           household_components(spark.createDataFrame(rows, REGISTRY_SCHEMA)).collect()}
    expected = union_find(rows)
    assert {o: v[0] for o, v in got.items()} == expected
    assert got[5] == (1, 5, 4)
    assert got[9] == (9, 1, 2)
    assert got[8] == (8, 1, 0)


def test_long_chain_is_one_household(spark):
    rows = [(o, p, "a", "Dog") for o in range(300) for p in (1000 + o, 1001 + o)]
    got = household_components(spark.createDataFrame(rows, REGISTRY_SCHEMA)).collect()
    assert len(got) == 300 and {r.household_id for r in got} == {0}
