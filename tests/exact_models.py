"""Independent NumPy reference implementations of the models, exact on small datasets."""

import numpy as np


def class_weights(labels):
    return np.where(labels == 1, (labels == 0).sum() / (labels == 1).sum(), 1.0)


class ExactRidge:
    """Class-weighted logistic regression with an L2 penalty, solved by Newton's method."""

    def __init__(self, train_df, feature_cols, label="isFraud", strength=0.01):
        self.inputs = list(feature_cols)
        x = train_df[self.inputs].to_numpy(float)
        y = train_df[label].to_numpy(float)
        weights = class_weights(y) / class_weights(y).sum()
        self.mean = weights @ x
        self.deviation = np.where(
            np.ptp(x, axis=0) > 0, np.sqrt(weights @ (x - self.mean) ** 2), 1
        )
        design = self._design(train_df)
        l2_penalty = np.diag([strength] * len(self.inputs) + [0.0])
        self.standardised = np.zeros(len(l2_penalty))
        for _ in range(40):
            p = self.probability(train_df)
            gradient = design.T @ (weights * (p - y)) + l2_penalty @ self.standardised
            hessian = (design.T * (weights * p * (1 - p))) @ design + l2_penalty
            self.standardised -= np.linalg.solve(hessian, gradient)

    def _design(self, df):
        scaled = (df[self.inputs].to_numpy(float) - self.mean) / self.deviation
        return np.column_stack([scaled, np.ones(len(df))])

    def probability(self, df):
        return 0.5 * (1 + np.tanh(self._design(df) @ self.standardised / 2))

    def auc(self, df):
        return pairwise_auc(self.probability(df), df["isFraud"].to_numpy())


class ExactElasticNet(ExactRidge):
    """Elastic net logistic regression, solved by coordinate descent within each Newton step."""

    def __init__(self, train_df, feature_cols, strength, l1_ratio):
        super().__init__(train_df, feature_cols, strength=strength)
        design = self._design(train_df)
        y = train_df["isFraud"].to_numpy(float)
        weights = class_weights(y) / class_weights(y).sum()
        beta = self.standardised
        penalty = np.array([strength] * len(self.inputs) + [0.0])
        l1 = penalty * l1_ratio
        l2 = penalty * (1 - l1_ratio)
        for _ in range(8):
            p = self.probability(train_df)
            hessian = (design.T * (weights * p * (1 - p))) @ design
            rhs = hessian @ beta - design.T @ (weights * (p - y))
            for j in list(range(len(beta))) * 40:
                partial_residual = rhs[j] - hessian[j] @ beta + hessian[j, j] * beta[j]
                shrunk_magnitude = abs(partial_residual) - l1[j]
                denominator = hessian[j, j] + l2[j]
                beta[j] = (
                    np.sign(partial_residual) * shrunk_magnitude / denominator
                    if shrunk_magnitude > 0
                    else 0
                )


def pairwise_auc(scores, labels):
    differences = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((np.sign(differences).mean() + 1) / 2) if differences.size else None
