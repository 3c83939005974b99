"""Connected components against a plain union of links."""

from __future__ import annotations

import numpy as np
import pytest

from epispark.llm import components


def reached(links):
    least = {x: x for link in links for x in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            if (least[a], least[b]) != (low, low):
                least[a] = least[b] = low
                changed = True
    return {x: low for x, low in least.items() if x != low}


@pytest.mark.parametrize("task_links", [components.TASK_LINKS, 40])
def test_components_of_paths_hubs_and_random_links(spark, monkeypatch, task_links):
    monkeypatch.setattr(components, "TASK_LINKS", task_links)
    draw = np.random.default_rng(3)
    path = [int(x) for x in draw.permutation(120)]
    links = list(zip(path, path[1:])) + [(-5, int(x)) for x in range(1000, 1200)]
    links += [(int(a), int(b)) for a, b in draw.integers(2000, 2300, (140, 2))] + [(7, 7), (1000, -5)]
    found = components.component_roots(spark.createDataFrame(links, "node long, root long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.root for r in found} == reached(links)


def test_no_links(spark):
    assert components.component_roots(spark.createDataFrame([], "node long, root long")).isEmpty()
