"""Generative label model that estimates the probability of a positive label from noisy binary votes.

Conditional on the latent label, each voter depends on one parent in a Chow-Liu tree (Chow and Liu, 1968), which
captures the strongest correlations. This avoids double-counting highly correlated voters. The tree structure and
probabilities are fitted jointly by expectation maximisation (EM) on the counts of distinct vote patterns.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-6
# Prior pseudo-count per label. The prior comes from the initial estimate, in which each vote halves P(negative).
_PRIOR_ROWS = 2.0
_MIN_RATE = 1e-3


class LabelModel(NamedTuple):
    """Fitted label model, where ``joint[y, i, j, a, b]`` is ``P(label = y, vote_i = a, vote_j = b)``.

    ``parents[i]`` is the parent of voter ``i`` in the dependency tree; voter 0 is the root.
    """

    joint: np.ndarray
    parents: np.ndarray

    def fire_rates(self) -> np.ndarray:
        """Return each voter's probability of firing given a negative label and given a positive label."""
        marginals = np.einsum("yiiaa->iya", self.joint)
        return marginals[:, :, 1] / marginals.sum(axis=2)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of a positive label for each row of votes."""
        votes = votes.astype(np.intp)
        children = np.arange(1, len(self.parents))
        edge_joint = self.joint[:, children, self.parents[1:]]
        log_conditional = np.log(edge_joint / edge_joint.sum(axis=2, keepdims=True))
        log_joint = log_conditional[
            :, children - 1, votes[:, 1:], votes[:, self.parents[1:]]
        ].sum(axis=2)
        log_joint += np.log(self.joint[:, 0, 0, votes[:, 0], votes[:, 0]])
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to distinct rows of ``votes``, given their ``counts`` and ``labels`` (0, 1 or NaN if unlabelled).

    If both classes have labelled rows, the total weight of the unlabelled rows is capped at that of the labelled rows.
    Without the cap, a large corpus could bias the classes towards an unrelated split, such as long versus short texts.
    """
    is_labelled = ~np.isnan(labels)
    weights = counts.astype(float)
    if len(set(labels[is_labelled])) == 2 and not is_labelled.all():
        weights[~is_labelled] *= min(
            1.0, counts[is_labelled].sum() / counts[~is_labelled].sum()
        )

    p_positive = np.where(is_labelled, labels, 1 - 0.5 ** votes.sum(axis=1))
    initial_weights = weights * np.stack([1 - p_positive, p_positive])
    prior_rates = (
        initial_weights @ votes / (initial_weights.sum(axis=1, keepdims=True) + 1)
    ).clip(_MIN_RATE)
    for _ in range(_MAX_ITERATIONS):
        joint = _joint_probabilities(
            votes, weights * np.stack([1 - p_positive, p_positive]), prior_rates
        )
        model = LabelModel(joint, _maximum_spanning_tree(joint))
        p_positive, p_previous = (
            np.where(is_labelled, labels, model.posterior(votes)),
            p_positive,
        )
        if np.abs(p_positive - p_previous).max(initial=0) < _TOLERANCE:
            break
    return model


def _joint_probabilities(
    votes: np.ndarray, class_weights: np.ndarray, prior_rates: np.ndarray
) -> np.ndarray:
    n_voters = votes.shape[1]
    one_hot = (
        np.stack([~votes, votes], axis=2)
        .reshape(len(votes), 2 * n_voters)
        .astype(float)
    )
    counts = np.stack([(one_hot.T * w) @ one_hot for w in class_weights]).reshape(
        2, n_voters, 2, n_voters, 2
    )
    prior = np.stack([1 - prior_rates, prior_rates], axis=2)
    prior_joint = np.einsum("yia,yjb->yijab", prior, prior)
    prior_joint[:, range(n_voters), range(n_voters)] = prior[..., None] * np.eye(2)
    return (counts.transpose(0, 1, 3, 2, 4) + _PRIOR_ROWS * prior_joint) / (
        class_weights.sum() + 2 * _PRIOR_ROWS
    )


def _maximum_spanning_tree(joint: np.ndarray) -> np.ndarray:
    """Return each voter's parent, using Prim's algorithm on pairwise mutual information conditioned on the label."""
    label_probs = joint.sum(axis=(3, 4), keepdims=True)
    independent_joint = (
        joint.sum(axis=4, keepdims=True)
        * joint.sum(axis=3, keepdims=True)
        / label_probs
    )
    mutual_info = (
        joint * np.log(np.where(joint > 0, joint / independent_joint, 1))
    ).sum(axis=(0, 3, 4))

    parents = np.zeros(len(mutual_info), np.intp)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
