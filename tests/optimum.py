"""The optimum of a penalised multinomial logistic regression by Newton's
method in NumPy, to compare fitted models with."""

import numpy as np


def standardised(train, rows):
    """Rows reduced by the mean and divided by the deviation of ``train``;
    columns constant there become 0."""
    mean, std = train.mean(axis=0), train.std(axis=0)
    constant = np.ptp(train, axis=0) == 0
    return np.where(constant, 0.0, (rows - mean) / np.where(constant, 1.0, std))


def multinomial_probabilities(x, y, rows, steps=60):
    """Class probabilities of ``rows`` after minimising the summed log loss of
    ``x, y`` plus half the squared weights, intercepts free."""
    classes = int(y.max()) + 1
    x, rows = (np.column_stack([m, np.ones(len(m))]) for m in (x, rows))
    penalty = np.append(np.ones(x.shape[1] - 1), 0.0)
    w = np.zeros((classes, x.shape[1]))

    def proba(m, w):
        z = m @ w.T
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def loss(w):
        return -np.log(np.maximum(proba(x, w)[np.arange(len(y)), y], 1e-300)).sum() + (penalty * w * w).sum() / 2

    truth = np.eye(classes)[y]
    for _ in range(steps):
        p = proba(x, w)
        gradient = (p - truth).T @ x + penalty * w
        if np.abs(gradient).max() < 1e-9:
            break
        hessian = np.zeros((w.size, w.size))
        d = x.shape[1]
        for i in range(classes):
            for j in range(i, classes):
                block = (x * (p[:, i] * ((i == j) - p[:, j]))[:, None]).T @ x
                hessian[i * d:(i + 1) * d, j * d:(j + 1) * d] = block
                hessian[j * d:(j + 1) * d, i * d:(i + 1) * d] = block.T
        hessian += np.diag(np.tile(penalty, classes)) + 1e-9 * np.eye(w.size)
        step = np.linalg.solve(hessian, gradient.ravel()).reshape(w.shape)
        size, now = 1.0, loss(w)
        while loss(w - size * step) > now and size > 1e-6:
            size /= 2
        w = w - size * step
    return proba(rows, w)


def binary_weights(x, y, steps=60):
    """Weights and intercept (last) that minimise the summed log loss of ``x``
    and 0/1 labels plus half the squared weights."""
    x = np.column_stack([x, np.ones(len(x))])
    free = np.append(np.ones(x.shape[1] - 1), 0.0)
    w = np.zeros(x.shape[1])

    def loss(w):
        return (np.logaddexp(0, x @ w) - y * (x @ w)).sum() + (free * w * w).sum() / 2

    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(free) + 1e-10 * np.eye(len(w)),
                               x.T @ (p - y) + free * w)
        size, now = 1.0, loss(w)
        while loss(w - size * step) > now and size > 1e-8:
            size /= 2
        w = w - size * step
    return w
