"""Proximity graph with robust pruning (Subramanya et al. 2019) over the vectors of one shard.

Searches run in lockstep so that each NumPy call is vectorized over a batch. For ``n`` nodes, index
``n`` is a sentinel that pads adjacency lists and beams. Internal distances are squared Euclidean.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from imageframe.llm.ragged import Ragged, top_k_per_group, concat_ranges

SEARCHES_PER_BATCH = 256

_EXPANDED_PER_STEP = 4
_PRUNED_PER_BATCH = 64
_PAIRS_PER_BATCH = 1024
# Multiple entry nodes keep a search from getting stuck in one dense cluster.
_ENTRY_NODES = 64


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction parameters.

    Each node has at most ``degree`` outgoing edges, selected from the candidates found by a search
    of width ``beam``. A candidate is pruned if it is at least ``alpha`` times closer to an already
    selected neighbour than to the node itself.
    """

    degree: int = 32
    beam: int = 48
    alpha: float = 1.2
    seed: int = 0


class Graph(NamedTuple):
    """A shard's deduplicated vectors, their edges, and the sorted ids that share each vector."""

    vectors: np.ndarray
    edges: np.ndarray
    entries: np.ndarray
    ids: np.ndarray
    n_copies: np.ndarray


def _compute_distances(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return squared distances from each query to its row of ``nodes``, or infinity for padding."""
    distances = np.full(nodes.size, np.inf)
    valid_indices = np.flatnonzero(nodes < len(vectors))
    flat_nodes = nodes.ravel()
    for start in range(0, len(valid_indices), _PAIRS_PER_BATCH):
        batch = valid_indices[start : start + _PAIRS_PER_BATCH]
        diffs = vectors.take(flat_nodes[batch], axis=0)
        diffs -= queries.take(batch // nodes.shape[1], axis=0)
        distances[batch] = np.einsum("ij,ij->i", diffs, diffs)
    return distances.reshape(nodes.shape)


def _mask_duplicates(nodes: np.ndarray, sentinel: int) -> np.ndarray:
    nodes = np.sort(nodes)
    return np.where(np.diff(nodes, prepend=-1) == 0, sentinel, nodes)


def _beam_search(
    graph: Graph, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's ``beam_width`` nearest nodes found, distances and expanded nodes."""
    sentinel = len(graph.vectors)
    rows = np.arange(len(queries))[:, None]
    visited = np.zeros((len(queries), sentinel + 1), bool)
    beam = np.full((len(queries), beam_width), sentinel)
    distances = np.full(beam.shape, np.inf)
    is_open = np.zeros(beam.shape, bool)
    candidates = np.tile(graph.entries, (len(queries), 1))
    expanded = []
    while True:
        unvisited = np.where(visited[rows, candidates], sentinel, candidates)
        visited[rows, unvisited] = True
        distances = np.hstack(
            [distances, _compute_distances(graph.vectors, queries, unvisited)]
        )
        nearest = np.argsort(distances)[:, :beam_width]
        distances = distances[rows, nearest]
        beam = np.hstack([beam, unvisited])[rows, nearest]
        is_open = np.hstack([is_open, unvisited != sentinel])[rows, nearest]
        if not is_open.any():
            return beam, distances, np.hstack(expanded)
        selected = np.argsort(~is_open, kind="stable")[:, :_EXPANDED_PER_STEP]
        expanded.append(
            np.where(is_open[rows, selected], beam[rows, selected], sentinel)
        )
        is_open[rows, selected] = False
        candidates = _mask_duplicates(
            graph.edges[expanded[-1]].reshape(len(queries), -1), sentinel
        )


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's neighbours, nearest first, pruning candidates by the ``alpha`` rule."""
    sentinel = len(vectors)
    rows = np.arange(len(nodes))
    distances = _compute_distances(vectors, vectors[nodes], candidates)
    order = np.argsort(distances)[
        :, : max(1, (candidates != sentinel).sum(axis=1).max())
    ]
    candidates = candidates[rows[:, None], order]
    distances = distances[rows[:, None], order]
    is_active = candidates != sentinel
    diffs = vectors.take(candidates, axis=0, mode="clip") - vectors[nodes, None]
    gram = diffs @ diffs.mT
    sq_norms = np.where(is_active, distances, 0)
    edges = np.full((len(nodes), settings.degree), sentinel)
    for slot in range(settings.degree):
        selected = is_active.argmax(axis=1)
        edges[:, slot] = np.where(
            is_active[rows, selected], candidates[rows, selected], sentinel
        )
        dist_to_selected = (
            sq_norms[rows, selected, None] + sq_norms - 2 * gram[rows, selected]
        )
        is_active &= settings.alpha**2 * dist_to_selected > sq_norms
        is_active[rows, selected] = False
    return edges


def _set_edges(
    graph: Graph, nodes: np.ndarray, candidates: np.ndarray, settings: GraphSettings
) -> None:
    for start in range(0, len(nodes), _PRUNED_PER_BATCH):
        batch = slice(start, start + _PRUNED_PER_BATCH)
        graph.edges[nodes[batch]] = robust_prune(
            graph.vectors, nodes[batch], candidates[batch], settings
        )


def _insert_nodes(graph: Graph, nodes: np.ndarray, settings: GraphSettings) -> None:
    """Link new nodes to neighbours found by beam search, then add reverse edges and re-prune."""
    sentinel = len(graph.vectors)
    _, _, expanded = _beam_search(graph, graph.vectors[nodes], settings.beam)
    _set_edges(graph, nodes, expanded, settings)
    rows, slots = np.nonzero(graph.edges[nodes] != sentinel)
    neighbours = graph.edges[nodes[rows], slots]
    targets, n_incoming = np.unique(neighbours, return_counts=True)
    incoming = Ragged.of_lengths(
        nodes[rows][np.argsort(neighbours, kind="stable")], n_incoming
    )
    reverse_edges = np.full((len(targets), n_incoming.max()), sentinel)
    reverse_edges[incoming.owners(), concat_ranges(0, n_incoming)] = incoming.values
    _set_edges(
        graph, targets, np.hstack([graph.edges[targets], reverse_edges]), settings
    )


def _extend_entry_nodes(graph: Graph) -> np.ndarray:
    """Return the entry nodes, extended until every node disconnected by pruning is reachable."""
    visited = np.arange(len(graph.edges)) == len(graph.vectors)
    entries = list(graph.entries)
    frontier = graph.entries
    while True:
        while len(frontier):
            visited[frontier] = True
            neighbours = graph.edges[frontier]
            frontier = np.unique(neighbours[~visited[neighbours]])
        if visited.all():
            return np.array(entries)
        frontier = [visited.argmin()]
        entries += frontier


def build_graph(ids: np.ndarray, vectors: np.ndarray, settings: GraphSettings) -> Graph:
    """Build a graph by inserting distinct vectors in random order, in batches of growing size."""
    unique_vectors, row_to_node = np.unique(vectors, axis=0, return_inverse=True)
    n_nodes = len(unique_vectors)
    order = np.random.default_rng(settings.seed).permutation(n_nodes)
    row_to_node = np.argsort(order)[row_to_node.ravel()]
    edges = np.full((n_nodes + 1, settings.degree), n_nodes, np.int32)
    id_groups = ids[np.lexsort((ids, row_to_node))], np.bincount(row_to_node)
    graph = Graph(
        unique_vectors[order], edges, np.arange(min(n_nodes, _ENTRY_NODES)), *id_groups
    )
    n_inserted = 1
    while n_inserted < n_nodes:
        batch_size = min(n_inserted // 2 + 1, SEARCHES_PER_BATCH, n_nodes - n_inserted)
        partial_graph = graph._replace(entries=graph.entries[:n_inserted])
        _insert_nodes(partial_graph, n_inserted + np.arange(batch_size), settings)
        n_inserted += batch_size
    return graph._replace(entries=_extend_entry_nodes(graph))


def search_graph(
    graph: Graph, queries: np.ndarray, k: int, beam: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the ``k`` approximate nearest neighbours of each query.

    Returns parallel arrays of query indices, vector ids and Euclidean distances.
    """
    nodes, distances, _ = _beam_search(graph, queries, max(beam, k))
    rows, slots = np.nonzero(nodes < len(graph.vectors))
    ids_by_node = Ragged.of_lengths(graph.ids, graph.n_copies)
    matches = ids_by_node.keep(concat_ranges(0, graph.n_copies) < k).take(
        nodes[rows, slots]
    )
    rows, scores = (
        rows[matches.owners()],
        np.sqrt(distances[rows, slots])[matches.owners()],
    )
    top = top_k_per_group(rows, (scores, matches.values), k)
    return rows[top], matches.values[top], scores[top]
