"""A generative label model that infers the latent true label from the votes of noisy voters.

Given the label, each voter depends on at most one other. The dependencies are learnt as a Chow-Liu tree
(Chow and Liu, 1968), so correlated voters are not double-counted. The model is fitted by expectation
maximization on the histogram of vote patterns, whose size does not grow with the corpus.
"""

from dataclasses import dataclass

import numpy as np

UNLABELLED = -1
_NUM_ITERATIONS = 50
# Prior probability of a positive vote under label 0 and under label 1.
_PRIOR_VOTE_RATES = np.array([0.01, 0.3])


@dataclass(frozen=True)
class LabelModel:
    """A tree-structured model of binary votes given a binary label.

    `firing[label, voter, vote]` is the probability of a positive vote given the label and the `vote` of the voter's
    parent in `parents`. The root has parent -1, which always votes 0. `joint[label, i, j, a, b]` is the estimated
    fraction of rows that have that label, vote a from voter i and vote b from voter j.
    """

    prior: np.ndarray
    parents: np.ndarray
    firing: np.ndarray
    joint: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit the model to rows of `votes` that occur `counts` times, with `labels` of 0, 1 or `UNLABELLED`.

        All rows may be unlabelled. If both labels occur, the total weight of the unlabelled rows is capped at that of
        the labelled rows, so that they cannot bias the two classes toward some other split of the corpus.
        """
        labelled = labels != UNLABELLED
        weights = counts.astype(np.float64)
        if {0, 1} <= set(labels):
            weights[~labelled] *= min(
                1.0, weights[labelled].sum() / max(weights[~labelled].sum(), 1)
            )
        posteriors = _init_posteriors(votes, weights)
        for _ in range(_NUM_ITERATIONS):
            posteriors = np.where(labelled, labels, posteriors)
            model = cls._estimate(votes, weights * [1 - posteriors, posteriors])
            posteriors = model.posteriors(votes)
        return model

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        parent_votes = np.where(self.parents < 0, 0, votes[:, self.parents])
        vote_rates = self.firing[:, np.arange(len(self.parents)), parent_votes]
        log_probs = (
            np.log(np.where(votes, vote_rates, 1 - vote_rates)).sum(axis=2)
            + np.log(self.prior)[:, None]
        )
        return np.exp(log_probs[1] - np.logaddexp(*log_probs))

    def accuracies(self) -> np.ndarray:
        """Return each voter's estimated accuracy: the fraction of rows in which its vote equals the label."""
        return (
            self.joint[0, :, :, 0, 0].diagonal() + self.joint[1, :, :, 1, 1].diagonal()
        )

    def correlations(self) -> np.ndarray:
        """Return the correlation matrix of the voters, conditional on the label."""
        pair_probs = self.joint[..., 1, 1]
        marginal = pair_probs.diagonal(axis1=1, axis2=2)
        covariance = (
            pair_probs
            - marginal[:, :, None] * marginal[:, None, :] / self.prior[:, None, None]
        ).sum(axis=0)
        std = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
        return covariance / np.outer(std, std)

    @classmethod
    def _estimate(cls, votes: np.ndarray, weights: np.ndarray) -> "LabelModel":
        """Run the M-step: estimate the model with the rows of votes weighted by `weights[label]` for each label."""
        n_voters = votes.shape[1]
        one_hot = (
            np.stack([1 - votes, votes], axis=2)
            .reshape(len(votes), 2 * n_voters)
            .astype(np.float64)
        )
        joint = np.array(
            [(one_hot.T * label_weights) @ one_hot for label_weights in weights]
        )
        joint = joint.reshape(2, n_voters, 2, n_voters, 2).transpose(0, 1, 3, 2, 4)
        parents = _maximum_spanning_tree(_conditional_mutual_information(joint + 1e-9))
        totals = weights.sum(axis=1)
        edge_counts = joint[:, parents, np.arange(n_voters)]
        edge_counts[:, parents < 0] = edge_counts[:, parents < 0].sum(
            axis=2, keepdims=True
        )
        vote_rates = (edge_counts[..., 1] + _PRIOR_VOTE_RATES[:, None, None]) / (
            edge_counts.sum(axis=3) + 1
        )
        return cls(
            (totals + 1) / (totals.sum() + 2),
            parents,
            vote_rates,
            joint / max(totals.sum(), 1),
        )


def _init_posteriors(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Initialise the posteriors of label 1 with naive Bayes, scaling near-duplicate voters to share one vote.

    Agreement can be explained by the label or by dependence between voters. This initialisation attributes it to
    the label first, so that the dependencies model only the residual.
    """
    cooccurrence = (votes.T * weights) @ votes
    vote_counts = np.maximum(cooccurrence.diagonal(), 1e-9)
    scales = 1 / np.maximum(
        ((cooccurrence**2 / np.outer(vote_counts, vote_counts)) ** 4).sum(axis=1), 1
    )
    posteriors = np.minimum(votes @ scales / 2, 1)
    for _ in range(_NUM_ITERATIONS):
        soft_counts = weights * [1 - posteriors, posteriors]
        totals = soft_counts.sum(axis=1, keepdims=True) + 1
        rates = (soft_counts @ votes + _PRIOR_VOTE_RATES[:, None]) / totals
        log_probs = (
            (scales * np.log(rates)) @ votes.T
            + (scales * np.log(1 - rates)) @ (1 - votes.T)
            + np.log(totals)
        )
        posteriors = np.exp(log_probs[1] - np.logaddexp(*log_probs))
    return posteriors


def _conditional_mutual_information(joint: np.ndarray) -> np.ndarray:
    """Return the mutual information of each pair of voters given the label, scaled by the number of rows."""
    indep = (
        joint.sum(axis=4, keepdims=True)
        * joint.sum(axis=3, keepdims=True)
        / joint.sum(axis=(3, 4), keepdims=True)
    )
    return (joint * np.log(joint / indep)).sum(axis=(0, 3, 4))


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.full(len(edge_weights), -1)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
