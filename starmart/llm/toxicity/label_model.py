"""A generative label model in which labelling functions (LFs) depend on a latent label and on each other.

Each LF is conditioned on the label and on one other LF. These dependencies form the tree that
maximises conditional mutual information (tree-augmented naive Bayes; Friedman, Geiger and Goldszmidt,
"Bayesian Network Classifiers", 1997), so correlated LFs are not double-counted. The tree and probabilities
are fitted by expectation maximisation (EM), which needs only the number of texts per vote pattern.

No tree fits perfectly, and unconstrained EM would relabel an entire frequent pattern to improve the fit.
The estimate for each pattern is therefore treated as a prior and updated by labelled texts with that pattern.
"""

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 25
# Initial probability that a text is toxic, indexed by net toxic votes: 0 or less, 1, 2, 3 or more.
_INITIAL_POSTERIOR = np.array([0.001, 0.05, 0.6, 0.95])
_PSEUDO_COUNT = 0.05
# Prior strength of the model's estimate for a pattern, as an equivalent number of labelled texts.
_ESTIMATE_WEIGHT = 2.0


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    `conditional[label, lf, parent_vote, vote]` is P(vote | label, parent_vote). The root is its own parent.
    """

    prior: np.ndarray
    parents: np.ndarray
    conditional: np.ndarray
    # Diagnostics: each LF's accuracy when it votes, and the correlations between LFs given the label.
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each row of `votes`."""
        votes = votes.astype(np.intp)
        likelihoods = self.conditional[
            :, np.arange(votes.shape[1]), votes[:, self.parents], votes
        ]
        log_p_clean, log_p_toxic = np.log(self.prior)[:, None] + np.log(
            likelihoods
        ).sum(axis=2)
        return np.exp(log_p_toxic - np.logaddexp(log_p_clean, log_p_toxic))


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    n_labelled: np.ndarray,
    n_toxic: np.ndarray,
    is_toxic_lf: np.ndarray,
) -> tuple[LabelModel, np.ndarray]:
    """Fit the model to the distinct patterns in `votes`, and return it with each pattern's posterior.

    Of the `counts[i]` texts with pattern i, `n_labelled[i]` are labelled and `n_toxic[i]` are labelled toxic.
    Labels are optional. `is_toxic_lf` is true for LFs that vote toxic and false for those that vote clean.
    """

    def update_with_labels(estimate: np.ndarray) -> np.ndarray:
        return (n_toxic + _ESTIMATE_WEIGHT * estimate) / (n_labelled + _ESTIMATE_WEIGHT)

    net_votes = votes @ np.where(is_toxic_lf, 1, -1)
    posterior = update_with_labels(
        _INITIAL_POSTERIOR[np.clip(net_votes, 0, len(_INITIAL_POSTERIOR) - 1)]
    )
    for _ in range(_ITERATIONS):
        expected_toxic = n_toxic + (counts - n_labelled) * posterior
        model = _m_step(
            votes, np.stack([counts - expected_toxic, expected_toxic]), is_toxic_lf
        )
        posterior = update_with_labels(model.posterior(votes))
    return model, posterior


def _m_step(
    votes: np.ndarray, weights: np.ndarray, is_toxic_lf: np.ndarray
) -> LabelModel:
    """Estimate the model from `weights[label, i]`, the expected number of texts with that label and pattern i."""
    lf_indices = np.arange(votes.shape[1])
    one_hot = (
        np.stack([~votes, votes], axis=2)
        .reshape(len(votes), 2 * len(lf_indices))
        .astype(float)
    )
    # joint[label, i, j, vote of i, vote of j]
    joint = np.stack([one_hot.T * weight @ one_hot for weight in weights])
    joint = joint.reshape(2, len(lf_indices), 2, len(lf_indices), 2).transpose(
        0, 1, 3, 2, 4
    )
    marginal = joint[:, lf_indices, lf_indices].sum(axis=3)
    # Smooth towards each LF's overall vote rate, so an LF that always abstains is uninformative about the label.
    overall_rates = _normalise_counts(marginal.sum(axis=0) + _PSEUDO_COUNT)
    rates = _normalise_counts(marginal + _PSEUDO_COUNT * overall_rates)
    pairwise_probs = _normalise_counts(
        joint + _PSEUDO_COUNT * rates[:, None, :, None, :]
    )
    parents = _maximum_spanning_tree(
        (joint * np.log(pairwise_probs / rates[:, None, :, None, :])).sum(
            axis=(0, 3, 4)
        )
    )
    conditional = pairwise_probs[:, parents, lf_indices]
    conditional[:, 0] = rates[:, 0, None, :]

    prior = _normalise_counts(
        weights.sum(axis=1) + _PSEUDO_COUNT * np.array([1, _INITIAL_POSTERIOR[0]])
    )
    p_toxic_given_vote = _normalise_counts((prior[:, None] * rates[:, :, 1]).T)[:, 1]
    covariance = sum(
        (votes - rate).T * weight @ (votes - rate)
        for rate, weight in zip(rates[:, :, 1], weights)
    )
    std = np.sqrt(covariance.diagonal() + _PSEUDO_COUNT)
    accuracies = np.where(is_toxic_lf, p_toxic_given_vote, 1 - p_toxic_given_vote)
    return LabelModel(
        prior, parents, conditional, accuracies, covariance / np.outer(std, std)
    )


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at 0, using Prim's algorithm."""
    parents = np.zeros(len(weights), np.intp)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        parent, child = divmod(
            np.where(np.outer(in_tree, ~in_tree), weights, -np.inf).argmax(),
            len(weights),
        )
        parents[child], in_tree[child] = parent, True
    return parents
