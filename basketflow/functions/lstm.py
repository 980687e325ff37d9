"""A one-layer LSTM regressor in NumPy: forward pass, exact gradients and the Adam update.

Input size 1, hidden size ``H``, zero initial state; the last hidden state goes through a
linear layer to the outputs. Gates are ordered ``i, f, g, o``:

    z = W_ih·x + b_ih + W_hh·h + b_hh
    c = σ(z_f)·c + σ(z_i)·tanh(z_g)
    h = σ(z_o)·tanh(c)
    out = V·h + b_out

Parameters live in one flat vector in the order ``W_ih, W_hh, b_ih, b_hh, V, b_out``. These
functions run inside Spark tasks on one Arrow batch of samples at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def n_params(hidden: int, outputs: int = 3) -> int:
    return 4 * hidden + 4 * hidden * hidden + 8 * hidden + outputs * hidden + outputs


def unpack(theta: np.ndarray, hidden: int, outputs: int = 3):
    h4 = 4 * hidden
    sizes = [h4, h4 * hidden, h4, h4, outputs * hidden, outputs]
    parts = np.split(theta, np.cumsum(sizes)[:-1])
    w_ih = parts[0].reshape(h4, 1)
    w_hh = parts[1].reshape(h4, hidden)
    v = parts[4].reshape(outputs, hidden)
    return w_ih, w_hh, parts[2], parts[3], v, parts[5]


def init_params(hidden: int, outputs: int = 3, seed: int = 0) -> np.ndarray:
    """Uniform in ±1/√hidden, the usual default for LSTM and linear layers."""
    bound = 1.0 / np.sqrt(hidden)
    return np.random.default_rng(seed).uniform(-bound, bound, n_params(hidden, outputs))


def _sigmoid(z):
    return np.reciprocal(np.exp(-z) + z.dtype.type(1))


def forward(theta: np.ndarray, x: np.ndarray, hidden: int, outputs: int = 3, keep: bool = False):
    """Predictions for ``x`` of shape (batch, steps); with ``keep`` also the per-step cache."""
    w_ih, w_hh, b_ih, b_hh, v, b_out = unpack(theta, hidden, outputs)
    batch, steps = x.shape
    h2 = 2 * hidden
    w_in = w_ih[:, 0]
    w_rec = np.ascontiguousarray(w_hh.T)
    bias = b_ih + b_hh
    h = np.zeros((batch, hidden), dtype=theta.dtype)
    c = np.zeros((batch, hidden), dtype=theta.dtype)
    cache = []
    for t in range(steps):
        z = h @ w_rec
        z += x[:, t:t + 1] * w_in
        z += bias
        gates = np.empty_like(z)
        gates[:, :h2] = _sigmoid(z[:, :h2])
        gates[:, 3 * hidden:] = _sigmoid(z[:, 3 * hidden:])
        gates[:, h2:3 * hidden] = np.tanh(z[:, h2:3 * hidden])
        i, f, g, o = (gates[:, :hidden], gates[:, hidden:h2], gates[:, h2:3 * hidden], gates[:, 3 * hidden:])
        c_prev, h_prev = c, h
        c = f * c_prev + i * g
        tc = np.tanh(c)
        h = o * tc
        if keep:
            cache.append((x[:, t:t + 1], h_prev, c_prev, gates, tc))
    out = h @ v.T + b_out
    return (out, h, cache) if keep else out


def loss_and_grad(theta: np.ndarray, x: np.ndarray, y: np.ndarray, hidden: int, dtype=np.float32):
    """Sum of squared errors over the batch and its gradient (backpropagation through time).

    The pass runs in ``dtype`` (single precision by default, as the model is usually trained);
    the loss and gradient are returned in double precision for summing across partitions.
    """
    theta = theta.astype(dtype, copy=False)
    x = x.astype(dtype, copy=False)
    y = y.astype(dtype, copy=False)
    outputs = y.shape[1]
    w_ih, w_hh, b_ih, b_hh, v, b_out = unpack(theta, hidden, outputs)
    out, h_last, cache = forward(theta, x, hidden, outputs, keep=True)
    err = out - y
    loss = float(np.sum(err.astype(np.float64) ** 2))
    d_out = 2.0 * err
    g_v = d_out.T @ h_last
    g_bout = d_out.sum(axis=0)
    g_wih = np.zeros_like(w_ih)
    g_whh = np.zeros_like(w_hh)
    g_b = np.zeros_like(b_ih)
    dh = d_out @ v
    dc_next = np.zeros_like(h_last)
    h2, h3 = 2 * hidden, 3 * hidden
    dz = np.empty((x.shape[0], 4 * hidden), dtype=theta.dtype)
    for x_t, h_prev, c_prev, gates, tc in reversed(cache):
        i, f, g, o = gates[:, :hidden], gates[:, hidden:h2], gates[:, h2:h3], gates[:, h3:]
        dc = dh * o
        dc *= 1.0 - tc * tc
        dc += dc_next
        dz[:, :hidden] = dc * g * i * (1.0 - i)
        dz[:, hidden:h2] = dc * c_prev * f * (1.0 - f)
        dz[:, h2:h3] = dc * i * (1.0 - g * g)
        dz[:, h3:] = dh * tc * o * (1.0 - o)
        dc_next = dc * f
        g_wih += dz.T @ x_t
        g_whh += dz.T @ h_prev
        g_b += dz.sum(axis=0)
        dh = dz @ w_hh
    grad = np.concatenate([g_wih.ravel(), g_whh.ravel(), g_b, g_b, g_v.ravel(), g_bout])
    return loss, grad.astype(np.float64)


@dataclass
class Adam:
    """Adam with bias correction; β = (0.9, 0.999), ε = 1e-8."""

    lr: float = 1e-3
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8
    m: np.ndarray | None = None
    v: np.ndarray | None = None
    t: int = 0

    def step(self, theta: np.ndarray, grad: np.ndarray) -> np.ndarray:
        if self.m is None:
            self.m = np.zeros_like(theta)
            self.v = np.zeros_like(theta)
        self.t += 1
        self.m = self.beta1 * self.m + (1 - self.beta1) * grad
        self.v = self.beta2 * self.v + (1 - self.beta2) * grad * grad
        m_hat = self.m / (1 - self.beta1 ** self.t)
        v_hat = self.v / (1 - self.beta2 ** self.t)
        return theta - self.lr * m_hat / (np.sqrt(v_hat) + self.eps)


def train_local(x: np.ndarray, y: np.ndarray, hidden: int = 64, epochs: int = 50, lr: float = 1e-3,
                seed: int = 0, dtype=np.float32) -> tuple[np.ndarray, list[tuple[int, float]]]:
    """Full-batch training on one group's samples; returns parameters and (epoch, mean loss)."""
    theta = init_params(hidden, y.shape[1], seed)
    opt = Adam(lr=lr)
    history = []
    for epoch in range(epochs):
        loss, grad = loss_and_grad(theta, x, y, hidden, dtype)
        denom = x.shape[0] * y.shape[1]
        history.append((epoch, loss / denom))
        theta = opt.step(theta, grad / denom)
    return theta, history
