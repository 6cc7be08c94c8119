"""Links between fingerprints against a comparison of all pairs."""

import numpy as np
import pytest

from inkstream.llm import simhash


@pytest.mark.parametrize("bits", [0, 2, 3, 4])
def test_links_join_what_all_pairs_within_the_distance_join(spark, bits):
    random = np.random.default_rng(bits)
    values = set()
    for start in random.integers(0, 1 << 64, 40, np.uint64).tolist():
        for _ in range(8):  # a walk whose steps are near the greatest distance, in any bytes
            values.add(start - (1 << 64) if start >> 63 else start)
            for place in random.choice(64, int(random.integers(1, bits + 3)), replace=False).tolist():
                start ^= 1 << place
    values = sorted(values)
    label = {value: value for value in values}

    def root(value):
        while label[value] != value:
            value = label[value]
        return value

    near = [(a, b) for n, a in enumerate(values) for b in values[:n] if ((a ^ b) % (1 << 64)).bit_count() <= bits]
    for a, b in near:
        label[root(a)] = root(b)
    expected = {value: root(value) for value in values}
    links = [tuple(row) for row in simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), bits).collect()]
    label = {value: value for value in values}
    for a, b in links:
        label[root(a)] = root(b)
    groups = {}
    for value in values:
        groups.setdefault(root(value), set()).add(expected[value])
    assert all(len(some) == 1 for some in groups.values()) and len(groups) == len(set(expected.values()))
