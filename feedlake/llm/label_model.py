"""A generative model of noisy labeling functions (LFs) that needs no ground-truth labels.

Given the latent class, each LF fires with its own probability, which may depend on one other LF
(Ratner et al., "Data programming", 2016). Expectation maximisation (EM) alternates between updating
the class posterior and these probabilities. Edges from the tree of strongest dependencies
(Chow and Liu, 1968) are added when their likelihood gain exceeds a complexity penalty, so redundant
LFs are not double-counted.

The model needs only the frequency of each vote pattern, which is aggregated in Spark.
"""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 300
_CONVERGENCE_TOLERANCE_NATS = 1e-3
_SMOOTHING = 0.5
_NO_VOTE_INITIAL_PROBABILITY = 0.02


@dataclass(frozen=True)
class LabelModel:
    """Fitted model. `firing[class, lf, state]` is an LF's firing probability given its parent's state.

    `accuracies` holds each LF's accuracy when it fires, and `correlations` the pairwise
    within-class correlations. An LF without a parent has -1 in `parents`.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of `votes` (one boolean per LF)."""
        negative, positive = self.log_joint(votes)
        return np.exp(positive - np.logaddexp(negative, positive))

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each class and each row of `votes`."""
        parent_states = np.where(self.parents < 0, 0, votes[:, self.parents])
        probs = self.firing[:, np.arange(votes.shape[1]), parent_states]
        log_priors = np.log([[1 - self.prior], [self.prior]])
        return log_priors + np.log(np.where(votes, probs, 1 - probs)).sum(axis=2)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, polarities: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit a label model to vote patterns and their `counts`.

    `polarities` is 1 for an LF that votes for the positive class and -1 for one that votes against
    it; EM is initialized from the resulting majority vote. `labels` holds the true class of each
    pattern's rows, or NaN if they are unlabeled.
    """
    initial_posterior = np.where(
        votes @ polarities > 0,
        1 - _NO_VOTE_INITIAL_PROBABILITY,
        _NO_VOTE_INITIAL_PROBABILITY,
    )

    def compute_weights(posterior: np.ndarray) -> np.ndarray:
        posterior = np.where(np.isnan(labels), posterior, labels)
        return np.stack([1 - posterior, posterior]) * counts

    def run_em(parents: np.ndarray) -> tuple[LabelModel, float]:
        posterior = initial_posterior
        log_likelihood = -np.inf
        for _ in range(_MAX_ITERATIONS):
            model = _estimate_parameters(
                votes, compute_weights(posterior), polarities, parents
            )
            posterior = model.posterior(votes)
            log_joint = model.log_joint(votes)
            log_probs = np.select(
                [labels == 0, labels == 1], log_joint, np.logaddexp(*log_joint)
            )
            gain = log_probs @ counts - log_likelihood
            log_likelihood = log_probs @ counts
            if gain < _CONVERGENCE_TOLERANCE_NATS:
                break
        return model, log_likelihood

    best_model, best_log_likelihood = run_em(np.full(votes.shape[1], -1))
    for parent, child in _build_chow_liu_tree(
        _count_cooccurrences(votes, compute_weights(initial_posterior))
    ):
        model, log_likelihood = run_em(
            np.where(np.arange(votes.shape[1]) == child, parent, best_model.parents)
        )
        # Bayesian information criterion (BIC) penalty for the two parameters that an edge adds.
        if log_likelihood - best_log_likelihood > np.log(counts.sum() + 1):
            best_model = model
            best_log_likelihood = log_likelihood
    return best_model


def _count_cooccurrences(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return weighted co-occurrence counts indexed by `[class, lf_a, lf_b, state_a, state_b]`."""
    n_rows, n_lfs = votes.shape
    one_hot = np.stack([~votes, votes], axis=2).reshape(n_rows, 2 * n_lfs).astype(float)
    counts = np.stack(
        [(one_hot.T * class_weights) @ one_hot for class_weights in weights]
    )
    return counts.reshape(2, n_lfs, 2, n_lfs, 2).swapaxes(2, 3)


def _estimate_parameters(
    votes: np.ndarray, weights: np.ndarray, polarities: np.ndarray, parents: np.ndarray
) -> LabelModel:
    """Run the M-step for fixed `parents`, weighting each row of `votes` by `weights[class, row]`."""
    lf_idx = np.arange(votes.shape[1])
    cooccurrences = _count_cooccurrences(votes, weights)
    class_totals = weights.sum(axis=1)
    vote_counts = weights @ votes
    prior = (class_totals[1] + _SMOOTHING) / (class_totals.sum() + 2 * _SMOOTHING)

    marginal_probs = (vote_counts.sum(axis=0) + _SMOOTHING) / (
        class_totals.sum() + 2 * _SMOOTHING
    )
    probs_given_class = ((vote_counts + marginal_probs) / (class_totals[:, None] + 1))[
        :, :, None
    ]
    edge_counts = cooccurrences[:, parents, lf_idx]
    probs_given_parent = (edge_counts[..., 1] + probs_given_class) / (
        edge_counts.sum(axis=3) + 1
    )
    firing_probs = np.where(parents[:, None] < 0, probs_given_class, probs_given_parent)

    correct_counts = vote_counts[(polarities > 0).astype(int), lf_idx]
    accuracies = (correct_counts + _SMOOTHING) / (
        vote_counts.sum(axis=0) + 2 * _SMOOTHING
    )
    covariances = (
        cooccurrences[..., 1, 1].sum(axis=0)
        - vote_counts.T / np.maximum(class_totals, 1e-9) @ vote_counts
    )
    stddevs = np.sqrt(np.maximum(np.diag(covariances), 1e-12))
    return LabelModel(
        prior,
        parents,
        firing_probs,
        accuracies,
        covariances / np.outer(stddevs, stddevs),
    )


def _build_chow_liu_tree(cooccurrences: np.ndarray) -> list[tuple[int, int]]:
    """Return the (parent, child) edges of the maximum mutual information spanning tree, strongest first."""
    marginal_products = cooccurrences.sum(axis=4, keepdims=True) * cooccurrences.sum(
        axis=3, keepdims=True
    )
    ratios = (
        cooccurrences
        * cooccurrences.sum(axis=(3, 4), keepdims=True)
        / np.maximum(marginal_products, 1e-300)
    )
    mutual_info = (cooccurrences * np.log(np.maximum(ratios, 1e-300))).sum(
        axis=(0, 3, 4)
    )
    edges = []
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        edges.append((parent, child))
        in_tree[child] = True
    return sorted(edges, key=lambda edge: -mutual_info[edge])
