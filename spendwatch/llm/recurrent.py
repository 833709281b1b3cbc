"""A small gated recurrent network over sequences of word classes, in numpy.

Many sequences run side by side in lanes, one after another in each. The
network works through the lanes window by window; its state carries over from
one window to the next and starts anew with each sequence.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

HIDDEN = 16
LANES = 512
STEPS = 16
# Exponentials of scores up to this size can be added up in single precision.
SAFE_SCORE = 60


def new_weights(classes: int) -> dict[str, np.ndarray]:
    random = np.random.default_rng(1)
    scaled = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
    return {
        "input": scaled(classes + 1, 3 * HIDDEN),  # the last row starts a sequence
        "state": scaled(HIDDEN, 3 * HIDDEN),
        "output": scaled(HIDDEN, classes),
        "bias": np.zeros(classes, np.float32),
    }


def flat(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([w.ravel() for w in weights.values()])


def shaped(values: np.ndarray, classes: int) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for name, like in new_weights(classes).items():
        out[name] = values[at : at + like.size].reshape(like.shape).astype(np.float32)
        at += like.size
    return out


def windows(sequences: list[np.ndarray], start: int, lanes_used: int = LANES) -> Iterator[tuple[np.ndarray, ...]]:
    """Inputs, targets, number of the sequence (-1: none) of successive windows, steps by lanes; lanes only ever fall away."""
    free = [(0, lane) for lane in range(max(1, min(lanes_used, len(sequences))))]
    lanes: list[list[int]] = [[] for _ in free]
    for i in sorted(range(len(sequences)), key=lambda i: -len(sequences[i])):
        used, lane = heapq.heappop(free)
        lanes[lane].append(i)
        heapq.heappush(free, (used + len(sequences[i]), lane))
    # Lanes lie one after another, each filled up to whole windows.
    sizes = np.array([sum(len(sequences[i]) for i in lane) for lane in lanes])
    longest_first = np.argsort(-sizes, kind="stable")
    counts = -(-sizes[longest_first] // STEPS)
    firsts = np.cumsum(counts) - counts
    shape = (int(counts.sum()), STEPS)
    inputs, targets, owners = np.full(shape, start, np.int16), np.zeros(shape, np.int16), np.full(shape, -1, np.int32)
    for lane, first in zip(longest_first.tolist(), firsts.tolist()):
        at = first * STEPS
        for i in lanes[lane]:
            end = at + len(sequences[i])
            targets.ravel()[at:end], owners.ravel()[at:end] = sequences[i], i
            inputs.ravel()[at + 1 : end] = sequences[i][:-1]
            at = end
    for window in range(int(counts[0])):
        active = firsts[: np.count_nonzero(counts > window)] + window
        yield tuple(np.ascontiguousarray(rows[active].T).astype(np.int64) for rows in (inputs, targets, owners))


def _forward(w: dict[str, np.ndarray], inputs: np.ndarray, state: np.ndarray, start: int) -> tuple:
    """States before and after each step, with the gates and candidates that led there."""
    # A gate is the logistic function of its input x, which is (1 + tanh(x / 2)) / 2.
    to_gates, from_state = w["input"][:, : 2 * HIDDEN] / 2, w["state"][:, : 2 * HIDDEN] / 2
    to_held = np.ascontiguousarray(w["state"][:, 2 * HIDDEN :])
    gates, candidates = to_gates[inputs], w["input"][:, 2 * HIDDEN :][inputs]
    before, after = np.empty_like(candidates), np.empty_like(candidates)
    held = (inputs != start).astype(np.float32)[:, :, None]
    for t in range(len(inputs)):
        state = np.multiply(state, held[t], out=before[t])
        both, candidate = gates[t], candidates[t]
        both += state @ from_state
        np.tanh(both, out=both)
        both += 1
        both *= 0.5
        candidate += (both[:, :HIDDEN] * state) @ to_held
        np.tanh(candidate, out=candidate)
        change = np.subtract(candidate, state, out=after[t])
        change *= both[:, HIDDEN:]
        change += state
        state = change
    return before, after, gates, candidates


def _scores(w: dict[str, np.ndarray], states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each class's score, its exponential, and the sum of these over all classes."""
    scores = states.reshape(-1, HIDDEN) @ w["output"]
    scores += w["bias"]
    # States lie between -1 and 1, so the weights bound the scores.
    if np.abs(w["output"]).sum(axis=0).max() + np.abs(w["bias"]).max() > SAFE_SCORE:
        scores -= scores.max(axis=1, keepdims=True)
    shares = np.exp(scores)
    return scores, shares, shares @ np.ones(shares.shape[1], np.float32)


def log_likelihood(weights: dict[str, np.ndarray], sequences: list[np.ndarray]) -> np.ndarray:
    """The natural log-likelihood of each whole sequence of classes."""
    start, total = len(weights["bias"]), np.zeros(len(sequences))
    state = np.zeros((LANES, HIDDEN), np.float32)
    for inputs, targets, owners in windows(sequences, start):
        states = _forward(weights, inputs, state[: inputs.shape[1]], start)[1]
        state, real = states[-1], owners.ravel() >= 0
        scores, _, sums = _scores(weights, states)
        found = scores[np.arange(len(scores)), targets.ravel()] - np.log(sums)
        total += np.bincount(owners.ravel()[real], found[real], len(total))
    return total


class Trainer:
    """Fits weights by truncated backpropagation through one window at a time, with Adam's step sizes."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.w, self.rate, self.steps = {k: v.copy() for k, v in weights.items()}, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def learn(self, sequences: list[np.ndarray], lanes: int = LANES) -> None:
        start = len(self.w["bias"])
        state = np.zeros((lanes, HIDDEN), np.float32)
        for inputs, targets, owners in windows(sequences, start, lanes):
            slopes, state = self._slopes(inputs, targets, owners >= 0, state[: inputs.shape[1]], start)
            self.steps += 1
            for name, slope in slopes.items():
                self.mean[name] += 0.1 * (slope - self.mean[name])
                self.square[name] += 0.001 * (slope * slope - self.square[name])
                size = np.sqrt(self.square[name] / (1 - 0.999**self.steps)) + 1e-8
                self.w[name] -= (self.rate / (1 - 0.9**self.steps) * self.mean[name] / size).astype(np.float32)

    def _slopes(self, inputs: np.ndarray, targets: np.ndarray, real: np.ndarray, state: np.ndarray, start: int) -> tuple:
        w = self.w
        before, after, gates, candidates = _forward(w, inputs, state, start)
        _, error, sums = _scores(w, after)
        weight = (real.ravel() / max(1, real.sum())).astype(np.float32)
        error *= (weight / sums)[:, None]
        error[np.arange(len(error)), targets.ravel()] -= weight
        from_output = (error @ w["output"].T).reshape(after.shape)
        slopes = {"output": after.reshape(-1, HIDDEN).T @ error, "bias": np.ones(len(error), np.float32) @ error}
        steps, back = np.empty((*after.shape[:2], 3 * HIDDEN), np.float32), np.zeros_like(state)
        reset, update = gates[:, :, :HIDDEN], gates[:, :, HIDDEN:]
        # What does not depend on later steps is worked out for the whole window at once.
        kept = 1 - update
        by_candidate = update * (1 - candidates * candidates)
        by_reset = before * reset * (1 - reset)
        by_update = (candidates - before) * update * kept
        gates_back, held_back = np.ascontiguousarray(w["state"][:, : 2 * HIDDEN].T), np.ascontiguousarray(w["state"][:, 2 * HIDDEN :].T)
        going_on = (inputs != start).astype(np.float32)[:, :, None]
        for t in range(len(inputs) - 1, -1, -1):
            back += from_output[t]
            to_candidate = np.multiply(back, by_candidate[t], out=steps[t, :, 2 * HIDDEN :])
            to_held = to_candidate @ held_back
            np.multiply(to_held, by_reset[t], out=steps[t, :, :HIDDEN])
            np.multiply(back, by_update[t], out=steps[t, :, HIDDEN : 2 * HIDDEN])
            back *= kept[t]
            to_held *= reset[t]
            back += to_held
            back += steps[t, :, : 2 * HIDDEN] @ gates_back
            back *= going_on[t]
        flat_steps, flat_before = steps.reshape(-1, 3 * HIDDEN), before.reshape(-1, HIDDEN)
        held = (before * gates[:, :, :HIDDEN]).reshape(-1, HIDDEN)
        slopes["state"] = np.hstack([flat_before.T @ flat_steps[:, : 2 * HIDDEN], held.T @ flat_steps[:, 2 * HIDDEN :]])
        chosen = np.zeros((inputs.size, start + 1), np.float32)
        chosen[np.arange(inputs.size), inputs.ravel()] = 1
        slopes["input"] = chosen.T @ flat_steps
        return {name: slopes[name] for name in w}, after[-1]
