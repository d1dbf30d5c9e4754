"""A small causal self-attention model over token ids, trained and applied with numpy.

One attention layer with two heads, a feed-forward layer, and an output in two
steps: first the cluster of the next id, then the id within its cluster. So a
token costs ``CLUSTERS + MEMBERS`` outputs instead of one for each id. The
most frequent ids have outputs of their own; the last cluster holds all others,
which share its probability by how often they occur.

Texts are scored in overlapping windows: each block of ``STRIDE`` tokens sees
itself and the block before it, masked so that no token sees later ones or
another text. Every token is scored once.
"""

from __future__ import annotations

import numpy as np

CLUSTERS, MEMBERS = 32, 64
OWN = (CLUSTERS - 1) * MEMBERS
SIZE, HEADS, HIDDEN = 32, 2, 64
HEAD = SIZE // HEADS
STRIDE = 16
CHUNK = 512 * STRIDE
# In single precision, so that what it divides stays in single precision too.
ROOT = np.float32(np.sqrt(HEAD))


def new_weights(own_counts: np.ndarray, seed: int = 3) -> dict[str, np.ndarray]:
    """Weights that at first predict every code by its share in ``own_counts``, one number a code."""
    pick = np.random.default_rng(seed)

    def scaled(*shape: int) -> np.ndarray:
        return pick.normal(0, 1 / np.sqrt(shape[-2]), shape).astype(np.float32)

    counts = own_counts.reshape(CLUSTERS, MEMBERS) + 0.1
    return {"embed": pick.normal(0, 0.3, (CLUSTERS * MEMBERS, SIZE)).astype(np.float32), "query": scaled(SIZE, SIZE),
            "key": scaled(SIZE, SIZE), "value": scaled(SIZE, SIZE), "mixed": scaled(SIZE, SIZE) * 0.3,
            "distance": np.zeros((HEADS, 2 * STRIDE), np.float32), "inner": scaled(SIZE, HIDDEN), "inner_bias": np.zeros(HIDDEN, np.float32),
            "outer": scaled(HIDDEN, SIZE) * 0.3, "cluster": np.zeros((SIZE, CLUSTERS), np.float32),
            "cluster_bias": np.log(counts.sum(1)).astype(np.float32), "member": np.zeros((CLUSTERS, SIZE, MEMBERS), np.float32),
            "member_bias": np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)}


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(-1, keepdims=True))
    return odds / odds.sum(-1, keepdims=True)


def _heads(x: np.ndarray) -> np.ndarray:
    return x.reshape(*x.shape[:2], HEADS, HEAD).transpose(0, 2, 1, 3)


def _joined(x: np.ndarray) -> np.ndarray:
    return x.transpose(0, 2, 1, 3).reshape(x.shape[0], x.shape[2], SIZE)


def gradients(w: dict[str, np.ndarray], windows: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean loss and its slopes on windows of codes, of which each predicts the next."""
    codes, wanted = windows[:, :-1], windows[:, 1:].ravel()
    count, length = codes.shape
    back = np.arange(length)[:, None] - np.arange(length)
    e = w["embed"][codes]
    q, k, v = (_heads(e @ w[name]) for name in ("query", "key", "value"))
    scores = q @ k.transpose(0, 1, 3, 2) / ROOT + w["distance"][:, np.maximum(back, 0)]
    a = _softmax(np.where(back < 0, -1e9, scores).astype(np.float32))
    o = _joined(a @ v)
    h = e + o @ w["mixed"]
    u = np.maximum(h @ w["inner"] + w["inner_bias"], 0)
    z = (h + u @ w["outer"]).reshape(-1, SIZE)

    g = {name: np.zeros_like(x) for name, x in w.items()}
    clusters, members = np.divmod(wanted, MEMBERS)
    rows, scale = np.arange(len(wanted)), np.float32(1 / len(wanted))
    odds = _softmax(z @ w["cluster"] + w["cluster_bias"])
    loss = -np.log(odds[rows, clusters]).sum()
    odds[rows, clusters] -= 1
    dz, g["cluster"], g["cluster_bias"] = odds @ w["cluster"].T, z.T @ odds * scale, odds.sum(0) * scale
    by_cluster = np.argsort(clusters.astype(np.int8), kind="stable")
    for own in np.split(by_cluster, np.flatnonzero(np.diff(clusters[by_cluster])) + 1):
        c = clusters[own[0]]
        odds = _softmax(z[own] @ w["member"][c] + w["member_bias"][c])
        place = np.arange(len(own)), members[own]
        loss -= np.log(odds[place]).sum()
        odds[place] -= 1
        dz[own] += odds @ w["member"][c].T
        g["member"][c], g["member_bias"][c] = z[own].T @ odds * scale, odds.sum(0) * scale

    dz = (dz * scale).reshape(count, length, SIZE)
    du = dz @ w["outer"].T * (u > 0)
    dh = dz + du @ w["inner"].T
    do = _heads(dh @ w["mixed"].T)
    da = do @ v.transpose(0, 1, 3, 2)
    ds = a * (da - (a * da).sum(-1, keepdims=True))

    def product(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return x.reshape(-1, x.shape[-1]).T @ y.reshape(-1, y.shape[-1])

    g["outer"], g["inner"], g["inner_bias"], g["mixed"] = product(u, dz), product(h, du), du.sum((0, 1)), product(o, dh)
    for head in range(HEADS):
        g["distance"][head] = np.bincount(np.maximum(back, 0).ravel(), np.where(back < 0, 0, ds[:, head].sum(0)).ravel(), 2 * STRIDE)
    de = dh
    for name, slope in (("query", ds @ k / ROOT), ("key", ds.transpose(0, 1, 3, 2) @ q / ROOT),
                        ("value", a.transpose(0, 1, 3, 2) @ do)):
        slope = _joined(slope)
        g[name] = product(e, slope)
        de = de + slope @ w[name].T
    # Slopes of equal codes lie side by side, so that each run is added up at once.
    order = np.argsort(codes, axis=None, kind="stable")
    found, first = np.unique(codes.ravel()[order], return_index=True)
    g["embed"][found] = np.add.reduceat(de.reshape(-1, SIZE)[order], first)
    return float(loss * scale), g


def train(w: dict[str, np.ndarray], windows: np.ndarray, rate: float, batch: int = 32, least_steps: int = 150,
          seed: int = 0) -> dict[str, np.ndarray]:
    """Weights after a pass over all windows with Adam steps, in which rows without a slope rest.

    Few windows are passed over again until ``least_steps`` have been made.
    """
    w = {name: x.copy() for name, x in w.items()}
    mean, square = ({name: np.zeros_like(x) for name, x in w.items()} for _ in range(2))
    pick, passes = np.random.default_rng(seed), max(1, round(least_steps * batch / len(windows)))
    order = np.concatenate([pick.permutation(len(windows)) for _ in range(passes)])
    for step, first in enumerate(range(0, len(order), batch), 1):
        chosen = windows[order[first:first + batch]]
        clusters = np.unique(chosen[:, 1:] // MEMBERS)
        moved = {"embed": np.unique(chosen[:, :-1]), "member": clusters, "member_bias": clusters}
        for name, slope in gradients(w, chosen)[1].items():
            rows = moved.get(name, slice(None))
            slope = slope[rows]
            mean[name][rows] += 0.1 * (slope - mean[name][rows])
            square[name][rows] += 0.01 * (slope ** 2 - square[name][rows])
            w[name][rows] -= rate * (mean[name][rows] / (1 - 0.9 ** step)) / (np.sqrt(square[name][rows] / (1 - 0.99 ** step)) + 1e-6)
    return w


def _with_bias(weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Weights whose last row is added for every input, as inputs end with a one."""
    return np.concatenate((weights, bias[..., None, :]), axis=-2).astype(np.float32)


class Scorer:
    """Log10 probabilities of codes in texts.

    Queries, keys and values are looked up by code. Biases are rows of the weights, and sums of
    exponentials come out of matrix products, so few passes run over single numbers.
    """

    def __init__(self, w: dict[str, np.ndarray]) -> None:
        e = w["embed"]

        def table(name: str, scale: float = 1.0) -> np.ndarray:
            return np.ascontiguousarray((e @ w[name] * scale).reshape(-1, HEADS, HEAD).transpose(1, 0, 2).astype(np.float32))

        self.query, self.key, self.value = table("query", 1 / np.sqrt(HEAD)), table("key"), table("value")
        # Keeps scores in a range where their exponentials are finite without looking for the largest.
        most = np.linalg.norm(self.query, axis=2).max() * np.linalg.norm(self.key, axis=2).max() + np.abs(w["distance"]).max()
        self.query *= np.float32(min(1, 60 / most))
        self.value = np.concatenate((self.value, np.ones_like(self.value[:, :, :1])), axis=2)
        back = np.arange(STRIDE)[:, None] + STRIDE - np.arange(2 * STRIDE)
        self.distance = np.where(back < 0, -np.inf, w["distance"][:, np.maximum(back, 0)]).astype(np.float32)
        self.embed = np.concatenate((e, np.ones_like(e[:, :1])), axis=1)
        self.mixed = np.pad(w["mixed"], ((0, 0), (0, 1)))
        self.inner, self.outer = _with_bias(w["inner"], w["inner_bias"]), np.pad(w["outer"], ((0, 0), (0, 1)))
        self.cluster, self.member = _with_bias(w["cluster"], w["cluster_bias"]), _with_bias(w["member"], w["member_bias"])

    def log10(self, codes: np.ndarray, wanted: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Log10 probability of each ``wanted`` code after ``codes`` up to its own; ``begins`` is where each one's text begins."""
        found = np.empty(len(codes), np.float32)
        for first in range(0, len(codes), CHUNK):
            last = min(first + CHUNK, len(codes))
            seen = np.zeros(-(-(last - first) // STRIDE) * STRIDE + STRIDE, dtype=codes.dtype)
            before = min(STRIDE, first)
            seen[STRIDE - before:STRIDE + last - first] = codes[first - before:last]
            z = self._states(seen, begins[first:last] - first + STRIDE)
            found[first:last] = self._outputs(z, wanted[first:last])
        return found / np.float32(np.log(10))

    def _states(self, seen: np.ndarray, begins: np.ndarray) -> np.ndarray:
        blocks, count = len(seen) // STRIDE - 1, len(begins)
        begins = np.concatenate((begins, np.full(blocks * STRIDE - count, begins[-1]))).reshape(blocks, STRIDE)
        first = np.arange(blocks) * STRIDE
        cut = np.flatnonzero(begins[:, -1] > first)
        hidden = begins[cut][:, :, None] > first[cut][:, None, None] + np.arange(2 * STRIDE)
        read = np.empty((blocks * STRIDE, SIZE), np.float32)
        for head in range(HEADS):
            keys, values = (_overlapping(table[head].take(seen, 0), blocks) for table in (self.key, self.value))
            scores = self.query[head].take(seen[STRIDE:], 0).reshape(blocks, STRIDE, HEAD) @ keys.transpose(0, 2, 1)
            scores += self.distance[head]
            np.exp(scores, out=scores)
            scores[cut] = np.where(hidden, 0, scores[cut])
            sums = (scores @ values).reshape(-1, HEAD + 1)
            np.divide(sums[:, :HEAD], sums[:, HEAD:], out=read[:, head * HEAD:(head + 1) * HEAD])
        h = read[:count] @ self.mixed
        h += self.embed.take(seen[STRIDE:STRIDE + count], 0)
        u = h @ self.inner
        h += np.maximum(u, 0, out=u) @ self.outer
        return h

    def _outputs(self, z: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        clusters, members = np.divmod(wanted, MEMBERS)
        found = _log_share(z @ self.cluster, clusters)
        order = np.argsort(clusters.astype(np.int8), kind="stable")
        bounds = np.searchsorted(clusters[order], np.arange(CLUSTERS))
        z, members, own = z.take(order, 0), members[order], np.zeros(len(order), np.float32)
        # In the last cluster ids share the probability by count, which the caller knows.
        for c, (first, last) in enumerate(zip(bounds[:-1], bounds[1:])):
            if first < last:
                own[first:last] = _log_share(z[first:last] @ self.member[c], members[first:last])
        found[order] += own
        return found


def _overlapping(rows: np.ndarray, blocks: int) -> np.ndarray:
    """Each block of ``STRIDE`` rows with the block before it, without a copy."""
    step = rows.strides[0]
    return np.lib.stride_tricks.as_strided(rows, (blocks, 2 * STRIDE, rows.shape[1]), (STRIDE * step, step, rows.itemsize))


def _log_share(logits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Log probability of one place in each row."""
    np.clip(logits, -60, 60, out=logits)
    own = logits[np.arange(len(places)), places]
    return own - np.log(np.exp(logits, out=logits) @ np.ones(logits.shape[1], np.float32))
