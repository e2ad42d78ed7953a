import random
from collections import defaultdict

import pytest

from rolebook.functions.frames import literal_rows
from rolebook.operators import graph
from rolebook.plans import parties
from rolebook.session import MAX_GROUP_ROWS
from tests.support import contact, values


def search(groups, origins):
    """Return the hop count and nearest origin of each reachable node, using a pure-Python breadth-first search."""
    neighbours = defaultdict(set)
    for group in groups:
        for node in group:
            neighbours[node].update(group)
    visited = frontier = {origin: (0, origin) for origin in origins}
    while frontier:
        candidates = [
            (neighbour, (hops + 1, origin))
            for node, (hops, origin) in frontier.items()
            for neighbour in neighbours[node]
        ]
        frontier = {
            node: candidate
            for node, candidate in sorted(candidates, reverse=True)
            if node not in visited
        }
        visited = visited | frontier
    return visited


def random_groups(rng, node_count, groups):
    nodes = [rng.choice("aZé￥𠀀") + str(i) for i in range(node_count)]
    return nodes, [rng.sample(nodes, rng.choice([2, 2, 3, 5])) for _ in range(groups)]


@pytest.mark.parametrize("max_group_rows", [40, 100_000])
def test_connected_components_of_chain_star_and_random_edges(
    spark, configure, max_group_rows
):
    configure({MAX_GROUP_ROWS: max_group_rows})
    edges = [tuple(group[:2]) for group in random_groups(random.Random(1), 400, 180)[1]]
    edges += [(f"chain{i:04d}", f"chain{i + 1:04d}") for i in range(500)]
    edges += (
        [("hub", f"spoke{i}") for i in range(300)] + edges[:20] + [("loop", "loop")]
    )

    members = defaultdict(set)
    labels = graph.connected_components(
        literal_rows(spark, edges, "a string, b string")
    ).collect()
    for node, component in labels:
        members[component].add(node)
    assert sorted(node for node, _ in labels) == sorted(
        {node for edge in edges for node in edge} - {"loop"}
    )
    assert all(
        nodes == set(search(edges, [component])) for component, nodes in members.items()
    )


@pytest.mark.parametrize("max_group_rows", [150, 100_000])
def test_shortest_distances_match_reference_bfs(spark, configure, max_group_rows):
    configure({MAX_GROUP_ROWS: max_group_rows})
    rng = random.Random(2)
    nodes, groups = random_groups(rng, 300, 130)
    groups += [[f"chain{i}", f"chain{i + 1}"] for i in range(60)]
    # Attach a long path to a large component, so traversal starts with joins and finishes in a single task.
    groups += [[nodes[0], node] for node in nodes[1:40]] + [[nodes[0], "tail0"]]
    groups += [[f"tail{i}", f"tail{i + 1}"] for i in range(60)]
    origins = [*rng.sample(nodes, 15), "chain0", "chain60", "chain0", "alone"]

    distances_df = graph.shortest_distances(
        literal_rows(spark, [(group,) for group in groups], "members array<string>"),
        literal_rows(spark, [(origin,) for origin in origins], "node string"),
    )
    assert sorted(distances_df.collect()) == sorted(
        (node, *result) for node, result in search(groups, origins).items()
    )


def test_contact_values_over_frequency_limit_create_no_links(spark, extracts):
    rows = [
        contact(i, policy_id=i, certi_code=f"P{i}", mobile_tel="office")
        for i in range(4)
    ]
    rows += [
        contact(i, policy_id=i, certi_code=f"P{i}", email="home") for i in range(3)
    ]
    rows += [
        contact(9, policy_id=2, certi_code="P0"),
        contact(3, policy_id=3, certi_code="P3", address_1="home"),
    ]
    source_dir = extracts(stored_contacts=rows)
    assert values(
        parties.contact_clusters(spark, source_dir, max_persons=3), "cluster_code"
    ) == ["P0", "P0", "P0", "P3"]
    assert values(
        parties.linked_policy_pairs(spark, source_dir, max_policies=3),
        "policy_a",
        "policy_b",
    ) == [
        (0, 1),
        (1, 2),
    ]
