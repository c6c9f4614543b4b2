import numpy as np
import pytest

from skyfence.llm import simhash


def brute_groups(values, most=2):
    """Component of each value over all pairs within `most` bits."""
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= most:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_links_join_what_all_pairs_join(spark, monkeypatch, most):
    monkeypatch.setattr(simhash, "CROWD", 4)  # so that half-way values are used too
    rng = np.random.default_rng(most)
    base = rng.integers(0, 2**63, 6)
    values = {int(b) for b in base} | {int(b) ^ (1 << int(x)) ^ (1 << int(y)) for b in base for x, y in rng.integers(0, 62, (12, 2))}
    values = sorted(values)
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long").repartition(3).cache()
    found = [tuple(r) for r in simhash.links(table, most, parts=min(3, most + 1)).collect()]
    assert all((a ^ b).bit_count() <= 2 * most for a, b in found)
    place = {v: k for k, v in enumerate(values)}
    group = list(range(len(values)))
    for a, b in found:
        old, new = group[place[a]], group[place[b]]
        group = [new if g == old else g for g in group]
    expected = brute_groups(values, most)
    assert len(set(zip(group, expected))) == len(set(group)) == len(set(expected))


def test_groups_with_nulls_copies_and_repeated_rows(documents, prose):
    long = prose(300, 1)
    docs = documents([(5, long), (3, long.upper()), (3, long.upper()), (9, prose(300, 2)), (7, None), (8, ""), (None, "one two"), (2, "one two")])
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(5, 3), (3, 3), (9, 9), (7, 7), (8, 7), (None, 2), (2, 2)}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 7, 9]


def test_empty_table(documents):
    assert simhash.near_duplicates(documents([])).count() == 0


def test_thresholds_have_the_least_cost():
    assert simhash.allocate([[0, 5, 9], [0, 1, 3], [0, 5, 9]], -1) == [-1, 1, -1]
