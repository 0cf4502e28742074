"""A generative model of noisy, correlated labelling functions (data programming; Ratner et al., NeurIPS 2016).

Given the latent class, each labelling function (LF) fires with its own probability, which may also depend on one
other LF. The dependencies form the tree with maximum mutual information (Chow and Liu, 1968), so correlated LFs are
not double-counted. Expectation maximisation estimates the tree and the probabilities from vote pattern counts.
"""

from typing import NamedTuple

import numpy as np

EM_ITERATIONS = 400
_PSEUDO_COUNT = 0.1
_FIRST_ODDS, _FIRST_FACTOR = 0.02, 8.0


class LabelModel(NamedTuple):
    """``chances[class, LF, parent's vote]`` is the probability that the LF fires. The root's parent is -1."""

    prior: float
    parents: np.ndarray
    chances: np.ndarray
    # The precision of each LF, and the class-conditional mutual information of each pair of LFs.
    accuracies: np.ndarray
    dependence: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of votes (1 = fired, 0 = abstained)."""
        fire_probs = self.chances[
            :,
            np.arange(votes.shape[1]),
            np.where(self.parents < 0, 0, votes[:, self.parents]),
        ]
        log_joint = np.log(np.where(votes == 1, fire_probs, 1 - fire_probs)).sum(axis=2)
        log_joint += np.log([[1 - self.prior], [self.prior]])
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0."""
    parents = np.full(len(weights), -1)
    seen = np.arange(len(weights)) == 0
    while not seen.all():
        parent, child = np.unravel_index(
            np.where(np.outer(seen, ~seen), weights, -np.inf).argmax(), weights.shape
        )
        parents[child], seen[child] = parent, True
    return parents


def _m_step(votes: np.ndarray, class_counts: np.ndarray) -> LabelModel:
    """Estimate the most likely model from the document counts per class and vote pattern."""
    lfs = np.arange(votes.shape[1])
    one_hot = np.stack([1 - votes, votes], axis=2).reshape(len(votes), -1).astype(float)
    # Axes: class, LF i, vote of i, LF j, vote of j.
    joint = np.stack(
        [(one_hot.T * counts) @ one_hot for counts in class_counts]
    ).reshape(2, len(lfs), 2, len(lfs), 2)
    joint += _PSEUDO_COUNT
    marg_i, marg_j, total = (
        joint.sum(axis=axes, keepdims=True) for axes in (4, 2, (2, 4))
    )
    mutual_info = (joint * np.log(joint * total / (marg_i * marg_j))).sum(
        axis=(0, 2, 4)
    ) / total.sum(axis=0).max()
    parents = _maximum_spanning_tree(mutual_info)
    fire_probs = (joint / marg_j)[:, lfs, 1, parents, :]
    fire_probs[:, 0, :] = (marg_i / total)[:, 0, 1, 0]
    fire_counts = class_counts @ votes + _PSEUDO_COUNT
    prior = (class_counts[1].sum() + _PSEUDO_COUNT) / (
        class_counts.sum() + 2 * _PSEUDO_COUNT
    )
    return LabelModel(
        prior,
        parents,
        fire_probs,
        fire_counts[1] / fire_counts.sum(axis=0),
        mutual_info,
    )


def fit_label_model(
    votes: np.ndarray, unlabelled_counts: np.ndarray, labelled_counts: np.ndarray
) -> LabelModel:
    """Fit the model to distinct patterns of ``votes`` for class 1, given each pattern's unlabelled document count.

    ``labelled_counts`` has one row of pattern counts per class and may be all zero. Labelled documents keep their
    class, which anchors the estimates. Unlabelled documents start with odds that grow by a fixed factor per vote.
    """
    odds = _FIRST_ODDS * _FIRST_FACTOR ** votes.sum(axis=1)
    posteriors = odds / (1 + odds)
    for _ in range(EM_ITERATIONS):
        model = _m_step(
            votes,
            labelled_counts
            + unlabelled_counts * np.stack([1 - posteriors, posteriors]),
        )
        posteriors = model.posterior(votes)
    return model
