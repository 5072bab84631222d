"""Brute-force reference implementations used to validate the Spark jobs."""

from collections import Counter, defaultdict

import numpy as np


def k_core(pairs, k, rounds=None):
    """Return the (user, item, ...) rows that remain after k-core filtering."""
    iteration = 0
    while iteration != rounds:
        previous_count = len(pairs)
        for key_index in (0, 1):
            degrees = Counter(pair[key_index] for pair in pairs)
            pairs = [pair for pair in pairs if degrees[pair[key_index]] >= k]
        if len(pairs) == previous_count:
            break
        iteration += 1
    return pairs


def transition_probabilities(weighted_pairs):
    """Normalize the positive edge weights of each (kind, id) vertex into probabilities keyed by neighbor."""
    adjacency = defaultdict(Counter)
    for user, item, weight in weighted_pairs:
        if weight > 0:
            adjacency["user", user]["item", item] += weight
            adjacency["item", item]["user", user] += weight
    totals = {vertex: weights.total() for vertex, weights in adjacency.items()}
    return {
        vertex: {
            dst: weight / totals[vertex] for dst, weight in adjacency[vertex].items()
        }
        for vertex in adjacency
    }


def build_transition_matrix(ratings):
    """Return the index of each connected (kind, id) vertex and the transition matrix for the deduplicated ratings."""
    transitions = transition_probabilities({row[:3] for row in ratings})
    vertex_index = {vertex: n for n, vertex in enumerate(sorted(transitions))}
    matrix = np.zeros((len(vertex_index), len(vertex_index)))
    for vertex, neighbors in transitions.items():
        for neighbor, probability in neighbors.items():
            matrix[vertex_index[vertex], vertex_index[neighbor]] = probability
    return vertex_index, matrix


def pruned_pagerank(ratings, users, rounds=12, top_k=100):
    """Return personalized PageRank scores by (kind, id) vertex and source user, pruned to `top_k` per vertex each round."""
    transitions = transition_probabilities({row[:3] for row in ratings})
    sources = [user for user in set(users) if ("user", user) in transitions]
    state = {("user", user): {user: 1.0} for user in sources}
    for _ in range(rounds):
        next_state = defaultdict(
            Counter, {("user", user): Counter({user: 0.15}) for user in sources}
        )
        for vertex, scores in state.items():
            for neighbor, probability in transitions[vertex].items():
                for source, score in scores.items():
                    next_state[neighbor][source] += 0.85 * probability * score
        state = {
            vertex: dict(sort_by_score_desc(scores)[:top_k])
            for vertex, scores in next_state.items()
        }
    return state


def pagerank_lists(ratings, users, seen):
    """Return each user's top five unseen items, ranked by :func:`pruned_pagerank`."""
    seen_pairs = {row[:2] for row in seen}
    candidate_scores = defaultdict(dict)
    for (kind, item), scores in pruned_pagerank(ratings, users).items():
        for user, score in scores.items():
            if kind == "item" and (user, item) not in seen_pairs:
                candidate_scores[user][item] = score
    return {
        user: [item for item, _ in sort_by_score_desc(scores)[:5]]
        for user, scores in candidate_scores.items()
    }


def sort_by_score_desc(scores):
    """Return (key, score) pairs sorted by descending float32 score, breaking ties by key."""
    return sorted(scores.items(), key=lambda entry: (-np.float32(entry[1]), entry[0]))
