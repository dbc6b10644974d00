"""A second-order factorization machine for binary classification over sets of terms.

See Rendle, "Factorization Machines" (ICDM 2010). Each term has a linear weight and a short latent vector, and each
pair of terms in a document adds the dot product of their vectors. The pairwise sum takes time linear in the term count.
"""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import Ragged

_BATCH_ROWS = 256
_LEARNING_RATES = {"bias": 0.3, "weights": 1.0, "factors": 0.1}


@dataclass
class FactorizationMachine:
    """Model parameters indexed by term id. A present term has feature value ``strength``, regardless of frequency."""

    strength: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Ragged,
        labels: np.ndarray,
        strength: np.ndarray,
        *,
        rank: int = 4,
        steps: int = 800,
        weight_penalty: float = 0.03,
        factor_penalty: float = 1.0,
    ) -> "FactorizationMachine":
        """Minimise the total log loss with L2 penalties, using AdaGrad on seeded random mini-batches."""
        rng = np.random.default_rng(0)
        prior = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
        model = cls(
            strength,
            np.array([prior]),
            np.zeros(len(strength)),
            rng.normal(0, 0.02, (rank, len(strength))),
        )
        penalties = {"bias": 0.0, "weights": weight_penalty, "factors": factor_penalty}
        squared_grad_sums = {
            name: np.full_like(getattr(model, name), 1e-6) for name in penalties
        }
        for _ in range(steps if len(labels) else 0):
            batch = rng.integers(len(labels), size=_BATCH_ROWS)
            for name, gradient in model._gradients(
                examples.take(batch), labels[batch]
            ).items():
                params = getattr(model, name)
                gradient = gradient + penalties[name] / len(labels) * params
                squared_grad_sums[name] += gradient**2
                params -= (
                    _LEARNING_RATES[name] * gradient / np.sqrt(squared_grad_sums[name])
                )
        return model

    def probabilities(self, documents: Ragged) -> np.ndarray:
        """Predict the probability of label 1 for each row of distinct term ids."""
        return self._forward(documents)[0]

    def _forward(self, documents: Ragged) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the predicted probabilities and the per-document sums of each latent factor."""
        doc_indices = documents.owners()

        def sum_by_document(term_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                doc_indices, term_values[documents.values], len(documents.lengths)
            )

        factors = self.factors * self.strength
        factor_sums = [sum_by_document(factor) for factor in factors]
        unary_scores = sum_by_document(
            self.weights * self.strength - (factors**2).sum(axis=0) / 2
        )
        logits = self.bias + unary_scores + sum(total**2 for total in factor_sums) / 2
        return np.exp(-np.logaddexp(0, -logits)), factor_sums

    def _gradients(
        self, documents: Ragged, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        def sum_by_term(doc_values: np.ndarray) -> np.ndarray:
            repeated = np.repeat(doc_values, documents.lengths)
            return self.strength * np.bincount(
                documents.values, repeated, len(self.strength)
            )

        probabilities, factor_sums = self._forward(documents)
        errors = (probabilities - labels) / len(labels)
        weights = sum_by_term(errors)
        factors = np.array(
            [sum_by_term(errors * total) for total in factor_sums]
        ).reshape(self.factors.shape)
        return {
            "bias": errors.sum(),
            "weights": weights,
            "factors": factors - self.factors * self.strength * weights,
        }
