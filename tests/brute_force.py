"""Brute-force reference implementations of the algorithms, in plain Python."""

import itertools
import string
from collections import defaultdict
from collections.abc import Iterable, Mapping

import numpy as np


def lowest_connected(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the minimum node ID in its connected component."""
    edges = list(edges)
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def master_patient_ids(patients: list[dict]) -> dict[int, int]:
    """Map each patient ID to its lowest linked ID by comparing all pairs of records with the same date of birth."""
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

    def matches_on(a: dict, b: dict, column: str) -> bool:
        left, right = [
            (patient[column] or "").strip(" ").translate(lowercase_table)
            for patient in (a, b)
        ]
        return left == right != "" and (column, left) != ("phone", "+999-0000-000000")

    patients_by_dob = defaultdict(list)
    for patient in patients:
        patients_by_dob[patient["dob"]].append(patient)
    patients_by_dob.pop(None, None)
    master_ids = lowest_connected(
        (a["patient_id"], b["patient_id"])
        for block in patients_by_dob.values()
        for a, b in itertools.combinations(block, 2)
        if matches_on(a, b, "phone")
        or matches_on(a, b, "email")
        or (matches_on(a, b, "first_name") and matches_on(a, b, "last_name"))
    )
    return {
        patient["patient_id"]: master_ids.get(
            patient["patient_id"], patient["patient_id"]
        )
        for patient in patients
    }


def root_and_depth(node: int, parents: Mapping[int, int]) -> tuple[int, int]:
    depth = 0
    while node in parents:
        node, depth = parents[node], depth + 1
    return node, depth


def exact_page_rank(
    nodes: list[int], weights: Mapping[tuple[int, int], int], damping: float = 0.85
) -> dict[int, float]:
    """Compute the PageRank fixed point by solving the linear system directly."""
    node_index = {node: index for index, node in enumerate(nodes)}
    num_nodes = len(nodes)
    adjacency = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        adjacency[node_index[target], node_index[source]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(num_nodes) - damping * adjacency / adjacency.sum(axis=0),
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    return dict(zip(nodes, scores.tolist()))


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[j - 1] + 1, prev_row[j - 1] + (left != right))
            )
    return row[-1]
