"""A log-bilinear next-symbol model, trained by noise-contrastive estimation (NCE).

Based on Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language
models" (2012). The prediction vector is the position-weighted sum of the context embeddings. A
symbol's logit is the dot product of that prediction with its target embedding, plus its log
frequency, so an untrained model is close to the unigram model.
"""

from dataclasses import dataclass

import numpy as np

# Groups per minibatch, tokens per group, and noise samples shared by the tokens of each group.
_GROUPS, _GROUP_TOKENS, _NOISE_SAMPLES = 64, 32, 8
_CONTEXTS_PER_BATCH = 256
# Caps the precomputed log-normalizer table at 32 MiB.
_TABULATED_CONTEXTS = 1 << 23


@dataclass
class LogBilinear:
    """A model whose ``weights`` stack context embeddings, target embeddings and position weights.

    The last component of a prediction is fixed at 1, so a target embedding's last one is its bias.
    """

    frequencies: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, context_size: int, embedding_dim: int
    ) -> "LogBilinear":
        """Initialize a model with small random embeddings, using a fixed seed."""
        embeddings = np.random.default_rng(0).normal(
            0, 0.1, (2 * len(frequencies), embedding_dim)
        )
        embeddings[:, -1] = 0
        weights = np.vstack([embeddings, np.ones((context_size, embedding_dim))])
        return cls(frequencies, weights.astype(np.float32))

    def log_sum_table(self) -> np.ndarray | None:
        """Precompute the softmax log-normalizer for every two-symbol context.

        A logit has one term per context symbol, so its exponential splits into two factors and all
        normalizers reduce to one matrix product. Returns None if the context size isn't two or the
        table would be too large.
        """
        embeddings, _, position_weights = self._tables()
        if len(position_weights) != 2 or len(embeddings) ** 2 > _TABULATED_CONTEXTS:
            return None
        targets = self._biased_targets().astype(np.float64)
        lag1, lag2 = ((embeddings * weight)[:, :-1] for weight in position_weights)
        lag2_factors, lag2_max = _stable_exp_inplace(
            targets[:, :-1] @ lag2.T + targets[:, -1:]
        )
        table = np.empty((len(embeddings), len(embeddings)), self.weights.dtype)
        for start in range(0, len(embeddings), _CONTEXTS_PER_BATCH):
            batch = slice(start, start + _CONTEXTS_PER_BATCH)
            lag1_factors, lag1_max = _stable_exp_inplace(
                targets[:, :-1] @ lag1[batch].T
            )
            table[batch] = (
                np.log(lag1_factors.T @ lag2_factors) + lag1_max[:, None] + lag2_max
            )
        return table

    def log_probabilities(
        self,
        contexts: np.ndarray,
        symbols: np.ndarray,
        normalizer_table: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the natural log probability of each symbol given its row of ``contexts``.

        Log-normalizers are read from ``normalizer_table`` (see ``log_sum_table``) if provided, and
        otherwise computed once per distinct context.
        """
        targets = self._biased_targets()
        if normalizer_table is not None:
            logits = np.einsum(
                "td,td->t", self._predict(contexts)[0], targets.take(symbols, 0)
            )
            return logits.astype(np.float64) - normalizer_table[*contexts.T]
        shape = (len(self.frequencies),) * contexts.shape[1]
        unique_contexts, inverse = np.unique(
            np.ravel_multi_index(contexts.T, shape), return_inverse=True
        )
        predictions, _ = self._predict(
            np.column_stack(np.unravel_index(unique_contexts, shape))
        )

        log_normalizers = np.empty(len(unique_contexts))
        for start in range(0, len(unique_contexts), _CONTEXTS_PER_BATCH):
            batch = slice(start, start + _CONTEXTS_PER_BATCH)
            exp_logits, max_logits = _stable_exp_inplace(targets @ predictions[batch].T)
            log_normalizers[batch] = max_logits + np.log(exp_logits.sum(axis=0))
        logits = np.einsum(
            "td,td->t", predictions.take(inverse, 0), targets.take(symbols, 0)
        )
        return logits - log_normalizers[inverse]

    def gradient(
        self, contexts: np.ndarray, symbols: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the NCE log-likelihood (true symbols versus noise samples).

        Tokens are split into equal-sized groups, one per row of ``noise``.
        """
        _, targets, position_weights = self._tables()
        num_symbols, embedding_dim = targets.shape
        predictions, context_embeddings = self._predict(contexts)
        grouped_predictions = predictions.reshape(len(noise), -1, embedding_dim)
        positives = targets.take(symbols, 0)
        negatives = targets.take(noise, 0)

        log_odds = np.float32(np.log(noise.shape[1]))
        positive_error = _sigmoid(
            log_odds - np.einsum("td,td->t", predictions, positives)
        )[:, None]
        negative_error = _sigmoid(
            grouped_predictions @ negatives.transpose(0, 2, 1) - log_odds
        )
        prediction_grad = positive_error * positives - (
            negative_error @ negatives
        ).reshape(-1, embedding_dim)
        prediction_grad[:, -1] = 0

        gradient = self._summed(
            contexts.T, prediction_grad * position_weights[:, None, :]
        )
        gradient += self._summed(num_symbols + symbols, positive_error * predictions)
        gradient -= self._summed(
            num_symbols + noise, negative_error.transpose(0, 2, 1) @ grouped_predictions
        )
        gradient[2 * num_symbols :] = np.einsum(
            "ptd,td->pd", context_embeddings, prediction_grad
        )
        return gradient.astype(self.weights.dtype)

    def _tables(self) -> list[np.ndarray]:
        return np.split(
            self.weights, [len(self.frequencies), 2 * len(self.frequencies)]
        )

    def _biased_targets(self) -> np.ndarray:
        targets = self._tables()[1].copy()
        targets[:, -1] += np.log(self.frequencies)
        return targets

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embeddings, _, position_weights = self._tables()
        context_embeddings = embeddings.take(contexts.T, 0)
        predictions = np.einsum("ptd,pd->td", context_embeddings, position_weights)
        predictions[:, -1] = 1
        return predictions, context_embeddings

    def _summed(self, row_indices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Scatter-add ``vectors`` by row index into an array shaped like the weights."""
        embedding_dim = self.weights.shape[1]
        flat_indices = row_indices.reshape(-1, 1) * embedding_dim + np.arange(
            embedding_dim
        )
        sums = np.bincount(flat_indices.ravel(), vectors.ravel(), self.weights.size)
        return sums.reshape(self.weights.shape)


class Trainer:
    """Trains a copy of a model with AdaGrad, sampling noise from the unigram distribution."""

    def __init__(self, model: LogBilinear, rate: float, seed: int):
        self.model = LogBilinear(model.frequencies, model.weights.copy())
        self.tokens = 0
        self._rate = rate
        self._squares = np.ones_like(model.weights)
        self._noise_bounds = np.cumsum(model.frequencies)[:-1]
        self._random = np.random.default_rng(seed)

    def learn(self, contexts: np.ndarray, symbols: np.ndarray) -> None:
        """Train for one shuffled pass over the tokens, repeating a few to pad the last group."""
        self.tokens += len(symbols)
        order = self._random.permutation(len(symbols))
        order = np.resize(order, (-(-len(order) // _GROUP_TOKENS), _GROUP_TOKENS))
        for start in range(0, len(order), _GROUPS):
            minibatch = order[start : start + _GROUPS]
            uniform_samples = self._random.random((len(minibatch), _NOISE_SAMPLES))
            noise = np.searchsorted(self._noise_bounds, uniform_samples)
            indices = minibatch.ravel()
            gradient = self.model.gradient(
                contexts.take(indices, 0), symbols[indices], noise
            )
            self._squares += gradient * gradient
            self.model.weights += self._rate * gradient / np.sqrt(self._squares)


def _stable_exp_inplace(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Subtract each column's maximum and exponentiate in place. Return the result and the maxima."""
    max_logits = logits.max(axis=0)
    logits -= max_logits
    return np.exp(logits, out=logits), max_logits


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)
