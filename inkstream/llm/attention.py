"""A small causal self-attention model over subword ids, in NumPy.

Ids are grouped in classes of ``INNER``: the model first predicts the class of
the next id and then the id within it, so a prediction weighs fifty
options instead of all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WINDOW = 32  # ids that a prediction can see
SCORED = 24  # ids scored in each window: the others are context from the one before
INNER = 32
PARTS = ("query", "key", "value", "here", "before")


def start_weights(used: np.ndarray, width: int = 16, seed: int = 7) -> dict[str, np.ndarray]:
    """``used`` tells which ids exist, class by class. ``embed`` has one more row than there are ids, for the start of a text."""
    rng = np.random.default_rng(seed)
    classes = len(used) // INNER
    shapes = {"embed": (len(used) + 1, width), **{name: (width, width) for name in PARTS}, "distance": (WINDOW,),
              "out": (width, classes), "class_bias": (classes,), "gate": (classes, width), "inner": (width, INNER), "bias": (classes, INNER)}
    w = {name: (rng.normal(size=shape) * (0.3 if name == "embed" else shape[0] ** -0.5 if len(shape) > 1 else 0)).astype(np.float32) for name, shape in shapes.items()}
    w["gate"][:] = 1
    w["bias"][:] = np.where(used.reshape(-1, INNER), 0, -1e4)
    return w


FAR = np.arange(WINDOW)[:, None] - np.arange(WINDOW)
MASK = np.where(FAR < 0, np.float32(-1e9), np.float32(0))


def hidden(w: dict[str, np.ndarray], ids: np.ndarray) -> tuple:
    """What the model knows after each id of windows (n, WINDOW), and what the backward pass needs."""
    x = w["embed"][ids]
    scale = x.dtype.type(x.shape[-1] ** -0.5)
    q, k, v, here, before = np.split(x @ np.concatenate([w[name] for name in PARTS], axis=1), len(PARTS), axis=-1)
    a = q @ k.transpose(0, 2, 1) * scale + (w["distance"][np.maximum(FAR, 0)] + MASK)
    np.exp(a, out=a)
    a /= a.sum(-1, keepdims=True)
    h = a @ v + here
    h[:, 1:] += before[:, :-1]
    return np.tanh(h, out=h), (x, q, k, v, a, scale)


def predicted(w: dict[str, np.ndarray], h: np.ndarray, targets: np.ndarray) -> tuple:
    """(log probability of each target, probabilities of all classes, those within the target's class, the input to these)."""
    group, place = np.divmod(targets, INNER)
    gated = h * w["gate"][group]
    rows, log_p, out = np.arange(len(targets)), 0, []
    for logits, goal in ((h @ w["out"] + w["class_bias"], group), (gated @ w["inner"] + w["bias"][group], place)):
        chosen = logits[rows, goal]
        np.exp(logits, out=logits)
        total = logits.sum(-1, keepdims=True)
        log_p = log_p + chosen - np.log(total[:, 0])
        logits /= total
        out.append(logits)
    return log_p, *out, gated


def gradients(w: dict[str, np.ndarray], ids: np.ndarray, targets: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
    """Of the mean loss over the targets whose weight is 1."""
    h, (x, q, k, v, a, scale) = hidden(w, ids)
    width, chosen = h.shape[-1], np.flatnonzero(weight)
    goal, seen = targets.ravel()[chosen], h.reshape(-1, width)[chosen]
    group, place = np.divmod(goal, INNER)
    _, outer, inner, gated = predicted(w, seen, goal)
    for p, at in ((outer, group), (inner, place)):
        p[np.arange(len(goal)), at] -= 1
        p /= max(len(goal), 1)
    order = np.argsort(group, kind="stable")
    starts = np.flatnonzero(np.diff(group[order], prepend=-1))

    def by_class(values: np.ndarray) -> np.ndarray:
        out = np.zeros((len(w["gate"]), values.shape[1]), values.dtype)
        if len(starts):
            out[group[order][starts]] = np.add.reduceat(values[order], starts)
        return out

    back = inner @ w["inner"].T
    dh = np.zeros_like(h)
    dh.reshape(-1, width)[chosen] = outer @ w["out"].T + back * w["gate"][group]
    dh *= 1 - h * h
    da = dh @ v.transpose(0, 2, 1)
    ds = a * (da - (da * a).sum(-1, keepdims=True))
    later = np.concatenate([dh[:, 1:], np.zeros_like(dh[:, :1])], axis=1)
    parts = np.concatenate([ds @ k * scale, ds.transpose(0, 2, 1) @ q * scale, a.transpose(0, 2, 1) @ dh, dh, later], axis=-1).reshape(-1, len(PARTS) * width)
    dx = parts @ np.concatenate([w[name] for name in PARTS], axis=1).T
    embed = np.bincount((ids.reshape(-1, 1) * width + np.arange(width)).ravel(), dx.ravel(), w["embed"].size).reshape(-1, width)
    return {"embed": embed.astype(h.dtype), **dict(zip(PARTS, np.split(x.reshape(-1, width).T @ parts, len(PARTS), axis=1))),
            "distance": np.bincount(np.maximum(FAR, 0).ravel(), (ds.sum(0) * (FAR >= 0)).ravel(), WINDOW).astype(h.dtype),
            "out": seen.T @ outer, "class_bias": outer.sum(0), "gate": by_class(back * seen), "inner": gated.T @ inner, "bias": by_class(inner)}


def train(w: dict[str, np.ndarray], batches: Iterator[tuple], rate: float = 0.01) -> dict[str, np.ndarray]:
    """Adam over batches of (ids, targets, weight)."""
    w = {name: value.copy() for name, value in w.items()}
    first, second = ({name: np.zeros_like(value) for name, value in w.items()} for _ in range(2))
    for step, batch in enumerate(batches, 1):
        for name, g in gradients(w, *batch).items():
            first[name] += 0.1 * (g - first[name])
            second[name] += 0.01 * (g * g - second[name])
            w[name] -= rate * min(1, 100 / step) ** 0.5 * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
    return w


def windows(ids: np.ndarray, bounds: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over texts: (inputs, targets, weight, place), in which every id is a target with weight 1 once.

    ``place`` says which id each target is. A text's first id is predicted from ``start``.
    """
    sizes = np.diff(bounds)
    count = -(-sizes // SCORED)
    text = np.repeat(np.arange(len(sizes)), count)
    end = (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + 1) * SCORED  # of the scored ids, from the text's first
    place = end[:, None] - WINDOW + np.arange(WINDOW)
    inside = (place >= 0) & (place < sizes[text][:, None])
    weight = (inside & (np.arange(WINDOW) >= WINDOW - SCORED)).astype(np.float32)
    where = np.clip(bounds[text][:, None] + place, 0, max(len(ids) - 1, 0))
    inputs = np.where(inside & (place > 0), ids[np.maximum(where - 1, 0)], start)
    return inputs, ids[where], weight, where


def score(w: dict[str, np.ndarray], ids: np.ndarray, bounds: np.ndarray, begins: np.ndarray, at_once: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """For each id, its log10 probability given those before it, and that of any id of the classes for which ``begins`` is true."""
    own, begin = np.zeros(len(ids)), np.zeros(len(ids))
    inputs, targets, weight, where = windows(ids, bounds, len(w["embed"]) - 1)
    for n in range(0, len(inputs), at_once):
        some = slice(n, n + at_once)
        kept = weight[some].ravel() > 0
        h = hidden(w, inputs[some])[0]
        log_p, classes, _, _ = predicted(w, h.reshape(-1, h.shape[-1])[kept], targets[some].ravel()[kept])
        place = where[some].ravel()[kept]
        own[place] = log_p / np.log(10)
        begin[place] = np.log10(classes @ begins.astype(np.float32) + 1e-30)
    return own, begin
