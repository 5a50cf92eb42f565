"""A small causal self-attention model of piece sequences, in numpy.

A window holds ``SPAN`` pieces to predict and the ``SPAN`` before them, so
every piece is predicted once and sees at least ``SPAN`` earlier ones where its
text has them.  Queries come from the positions that predict; later positions
and those outside the text are masked.

The next piece is predicted in two steps, its class and then its place within
the class, which costs two short softmaxes instead of one over all pieces.
"""

from __future__ import annotations

import numpy as np

#: Pieces a window predicts, and as many earlier ones that it sees.
SPAN = 16
#: Classes, and places within each.
SIDE = 32
#: Width of embeddings and of the hidden layer.
WIDTH, HIDDEN = 24, 48
#: Windows computed together, and in one step of training.
BATCH, STEP = 256, 128

SHAPES = {
    "embedding": (SIDE * SIDE, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH),
    "distance": (2 * SPAN,), "recent": (WIDTH, HIDDEN), "seen": (WIDTH, HIDDEN), "hidden": (HIDDEN,),
    "classes": (HIDDEN, SIDE), "class_bias": (SIDE,), "places": (SIDE, HIDDEN, SIDE), "place_bias": (SIDE, SIDE),
}
_APART = np.arange(SPAN)[:, None] + SPAN - np.arange(2 * SPAN)
_FUTURE = np.where(_APART < 0, np.float32(-1e9), np.float32(0))
_APART = np.maximum(_APART, 0)


def split(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The model's arrays as views of one flat array."""
    ends = np.cumsum([np.prod(s) for s in SHAPES.values()])
    return {name: part.reshape(shape) for (name, shape), part in zip(SHAPES.items(), np.split(flat, ends[:-1]))}


def fresh(counts: np.ndarray, seed: int = 0) -> np.ndarray:
    """Untrained weights, which predict each piece by its share of ``counts``."""
    rng = np.random.default_rng(seed)
    flat = np.zeros(sum(int(np.prod(s)) for s in SHAPES.values()), np.float32)
    model = split(flat)
    for name, shape in SHAPES.items():
        if len(shape) > 1 and name != "place_bias":
            model[name][...] = rng.normal(0, 0.5 if name == "embedding" else shape[-2] ** -0.5 * (0.1 if name in ("classes", "places") else 1), shape)
    table = counts.reshape(SIDE, SIDE) + 0.5
    model["class_bias"][...] = np.log(table.sum(1) / table.sum())
    model["place_bias"][...] = np.log(table / table.sum(1, keepdims=True))
    return flat


def window_places(begins: np.ndarray) -> np.ndarray:
    """Where the windows of texts laid end to end stand: rows of a window's first
    predicting place and the first and last places of its text.

    ``begins`` has one entry more than there are texts; each text starts with a
    piece that is only seen, never predicted."""
    blocks = -(-(np.diff(begins) - 1) // SPAN)
    text = np.repeat(np.arange(len(blocks)), blocks)
    block = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return np.stack([begins[text] + block * SPAN, begins[text], begins[text + 1] - 1], axis=1)


def windows(pieces: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The ``2 * SPAN`` inputs of each window and the piece after them, -1 outside the text."""
    at = places[:, :1] + np.arange(-SPAN, SPAN + 1)
    inside = (at >= places[:, 1:2]) & (at <= places[:, 2:])
    return np.where(inside, pieces[np.where(inside, at, 0)], -1)


def _tables(model: dict) -> dict[str, np.ndarray]:
    """What each piece contributes wherever it stands; the last row, for places outside a text, is zero.

    Values end in a one, so that a weighted sum of them also adds up the weights."""
    e = model["embedding"]
    tables = {"query": e @ model["query"] * np.float32(WIDTH ** -0.5), "key": e @ model["key"],
              "value": np.concatenate([e @ model["value"], np.ones_like(e[:, :1])], axis=1), "recent": e @ model["recent"] + model["hidden"]}
    return {name: np.concatenate([t, np.zeros_like(t[:1])]) for name, t in tables.items()}


def _attend(model: dict, tables: dict, rows: np.ndarray) -> dict[str, np.ndarray]:
    """The hidden layer of every predicted piece, and what leads to it."""
    rows = rows.astype(np.intp, copy=False)
    inputs, asked = rows[:, :-1], np.flatnonzero(rows[:, SPAN + 1:] >= 0)
    q, k, v = tables["query"][inputs[:, SPAN:]], tables["key"][inputs].transpose(0, 2, 1), tables["value"][inputs]
    weights = q @ k
    weights += model["distance"][_APART] + _FUTURE
    np.exp(np.minimum(weights, 60, out=weights), out=weights)
    total = (weights @ v).reshape(-1, WIDTH + 1)[asked]
    recent = inputs[:, SPAN:].ravel()[asked]
    seen = total[:, :-1] / total[:, -1:]
    h = seen @ model["seen"]
    h += tables["recent"][recent]
    np.maximum(h, 0, out=h)
    return {"inputs": inputs, "asked": asked, "q": q, "k": k, "v": v, "weights": weights, "total": total[:, -1],
            "recent": recent, "seen": seen, "h": h, "target": rows[:, SPAN + 1:].ravel()[asked]}


def _choose(scores: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log probability of the chosen column of each row, the exponentials and their sums."""
    scores = np.minimum(scores, 60)
    raised = np.exp(scores)
    total = raised @ np.ones(scores.shape[1], scores.dtype)
    return scores[np.arange(len(scores)), chosen] - np.log(total), raised, total


def _by_class(target: np.ndarray):
    """Class of each piece, the order that sorts them by class, and where each class begins in it."""
    kind = target // SIDE
    order = np.argsort(kind.astype(np.int16), kind="stable")
    return kind, order, np.searchsorted(kind[order], np.arange(SIDE + 1))


def log_probabilities(flat: np.ndarray, pieces: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Natural log probability of every piece but the first of each text, in order (see ``window_places``)."""
    model, places, found = split(flat), window_places(begins), []
    tables = _tables(model)
    for at in range(0, len(places), BATCH):
        s = _attend(model, tables, windows(pieces, places[at:at + BATCH]))
        kind, order, cuts = _by_class(s["target"])
        out = _choose(s["h"] @ model["classes"] + model["class_bias"], kind)[0]
        sorted_h, scores = s["h"][order], model["place_bias"][kind[order]]
        for c in np.flatnonzero(np.diff(cuts)):
            scores[cuts[c]:cuts[c + 1]] += sorted_h[cuts[c]:cuts[c + 1]] @ model["places"][c]
        out[order] += _choose(scores, s["target"][order] % SIDE)[0]
        found.append(out)
    return np.concatenate(found) if found else np.empty(0, np.float32)


def _by_piece(pieces: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of the values of each piece; places outside a text do not count."""
    order = np.argsort(pieces.ravel().astype(np.int16), kind="stable")
    ids = pieces.ravel()[order]
    first = np.flatnonzero(np.diff(ids, prepend=-2))
    total = np.zeros((SIDE * SIDE + 1, values.shape[-1]), values.dtype)
    total[ids[first]] = np.add.reduceat(values.reshape(-1, values.shape[-1])[order], first)
    return total[:-1]


def gradient(flat: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, float]:
    """Gradient of the mean loss over the predicted pieces of one batch, and the loss."""
    model = split(flat)
    change = np.zeros_like(flat)
    d = split(change)
    s = _attend(model, _tables(model), rows)
    h, n = s["h"], np.float32(max(len(s["h"]), 1))
    kind, order, cuts = _by_class(s["target"])
    used = [(c, slice(cuts[c], cuts[c + 1])) for c in np.flatnonzero(np.diff(cuts))]

    def miss(scores, chosen):
        """Gradient of the mean loss by the scores, and the loss."""
        logs, off, total = _choose(scores, chosen)
        off /= total[:, None]
        off[np.arange(len(off)), chosen] -= 1
        off /= n
        return off, -logs.sum()

    off, class_loss = miss(h @ model["classes"] + model["class_bias"], kind)
    d["classes"][...], d["class_bias"][...] = h.T @ off, off.sum(0)
    dh = off @ model["classes"].T
    sorted_h, scores = h[order], model["place_bias"][kind[order]]
    for c, of in used:
        scores[of] += sorted_h[of] @ model["places"][c]
    off, place_loss = miss(scores, s["target"][order] % SIDE)
    for c, of in used:
        d["places"][c], d["place_bias"][c] = sorted_h[of].T @ off[of], off[of].sum(0)
        dh[order[of]] += off[of] @ model["places"][c].T
    dh *= h > 0
    d["seen"][...], d["hidden"][...] = s["seen"].T @ dh, dh.sum(0)

    shares = s["weights"]
    inverse = np.zeros(shares.shape[0] * SPAN, shares.dtype)
    inverse[s["asked"]] = 1 / s["total"]
    shares *= inverse.reshape(-1, SPAN, 1)
    shares *= s["v"][:, None, :, -1]
    dseen = np.zeros((len(inverse), WIDTH), shares.dtype)
    dseen[s["asked"]] = dh @ model["seen"].T
    dseen = dseen.reshape(-1, SPAN, WIDTH)
    dw = dseen @ s["v"][..., :-1].transpose(0, 2, 1)
    ds = shares * (dw - (dw * shares).sum(axis=-1, keepdims=True))
    d["distance"][...] = np.bincount(_APART.ravel(), ds.sum(0).ravel(), 2 * SPAN)

    e = model["embedding"]
    parts = {"query": _by_piece(s["inputs"][:, SPAN:], ds @ s["k"].transpose(0, 2, 1)) * np.float32(WIDTH ** -0.5),
             "key": _by_piece(s["inputs"], ds.transpose(0, 2, 1) @ s["q"]),
             "value": _by_piece(s["inputs"], shares.transpose(0, 2, 1) @ dseen), "recent": _by_piece(s["recent"], dh)}
    for name, part in parts.items():
        d[name][...] = e.T @ part
        d["embedding"] += part @ model[name].T
    return change, float((class_loss + place_loss) / n)


def train(flat: np.ndarray, rows: np.ndarray, rate: float, seed: int = 0, batch: int = STEP) -> np.ndarray:
    """Weights after one pass over the windows with Adam, the step falling to nothing at the end."""
    flat, mean, spread = flat.copy(), np.zeros_like(flat), np.zeros_like(flat)
    order = np.random.default_rng(seed).permutation(len(rows))
    steps = -(-len(rows) // batch)
    for step in range(steps):
        change, _ = gradient(flat, rows[order[step * batch:(step + 1) * batch]])
        mean += 0.1 * (change - mean)
        spread += 0.01 * (change * change - spread)
        fit = mean / (1 - 0.9 ** (step + 1)), spread / (1 - 0.99 ** (step + 1))
        flat -= np.float32(rate * (1 - step / steps)) * fit[0] / (np.sqrt(fit[1]) + np.float32(1e-8))
    return flat
