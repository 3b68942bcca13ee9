"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Tags are 0 for plain text and 1 to 4 for the kinds of personal data.
"""

from __future__ import annotations

import random
import re
from functools import cache

import numpy as np

KINDS = ("email", "ip", "card", "phone")
TAGS = len(KINDS) + 1
#: Character ids: 0 pads, 1 to 127 are ASCII, 128 is every other letter or sign.
SIZE = 129
WINDOW, STRIDE = 128, 64
#: What a span of each kind must look like; it also bars spans inside longer words.
SHAPES = {
    0: re.compile(r"[\w.%+-]+ ?(?:@|\(at\)|\[at\]) ?[\w-]+(?:(?:\.| ?\(dot\) ?| ?\[dot\] ?)[\w-]+)+"),
    1: re.compile(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
    2: re.compile(r"[0-9](?:[ .-]?[0-9]){12,18}"),
    3: re.compile(r"\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14}"),
}

#: What every text of these shapes holds.
MARKS = re.compile(r"[0-9@]|\(at\)|\[at\]")


def _ids(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.clip(codes, 1, 128).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class CharTagger:
    """Weights for both reading directions, tag scores and tag transitions."""

    def __init__(self, hidden: int = 12, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        normal = lambda *shape, by: (rng.standard_normal(shape) * by).astype(np.float32)
        self.hidden = hidden
        self.weights = {"out_bias": np.zeros(TAGS, np.float32), "moves": np.zeros((TAGS, TAGS), np.float32)}
        for way in ("ahead", "back"):
            self.weights |= {
                f"{way}_in": normal(SIZE, 4 * hidden, by=0.3),
                f"{way}_state": normal(hidden, 4 * hidden, by=hidden**-0.5),
                f"{way}_out": normal(hidden, TAGS, by=hidden**-0.5),
            }

    # Reading: ids are (steps, windows); gates are ordered in, keep, out, new.

    def _read(self, way: str, ids: np.ndarray, keep: list | None = None) -> np.ndarray:
        n, w = self.hidden, self.weights
        state = np.zeros((ids.shape[1], n), np.float32)
        memory, states = state, np.empty((*ids.shape, n), np.float32)
        order = range(len(ids)) if way == "ahead" else range(len(ids) - 1, -1, -1)
        for t in order:
            z = w[f"{way}_in"][ids[t]] + state @ w[f"{way}_state"]
            gates, new = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            before, old = state, memory
            memory = gates[:, n : 2 * n] * old + gates[:, :n] * new
            squashed = np.tanh(memory)
            state = states[t] = gates[:, 2 * n :] * squashed
            if keep is not None:
                keep.append((t, before, old, gates, new, squashed))
        return states

    def scores(self, ids: np.ndarray) -> np.ndarray:
        w = self.weights
        return self._read("ahead", ids) @ w["ahead_out"] + self._read("back", ids) @ w["back_out"] + w["out_bias"]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window, by Viterbi."""
        scores, moves = self.scores(ids), self.weights["moves"]
        best, came = scores[0], np.zeros(scores.shape, np.int8)
        for t in range(1, len(ids)):
            through = best[:, :, None] + moves
            came[t] = through.argmax(1)
            best = through.max(1) + scores[t]
        tags = np.empty(ids.shape, np.int8)
        tags[-1] = best.argmax(1)
        rows = np.arange(ids.shape[1])
        for t in range(len(ids) - 1, 0, -1):
            tags[t - 1] = came[t][rows, tags[t]]
        return tags

    # Training: negative log-likelihood of the true tags, by backpropagation through time and Adam.

    def _crf_gradient(self, scores: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        moves, steps = self.weights["moves"], len(scores)
        total = lambda x, axis: np.log(np.exp(x - x.max(axis, keepdims=True)).sum(axis)) + x.max(axis)
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = total(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
        for t in range(steps - 2, -1, -1):
            back[t] = total(moves + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        log_z = total(ahead[-1], 1)[:, None]
        by_score = np.exp(ahead + back - log_z)
        pairs = ahead[:-1, :, :, None] + moves + (scores[1:] + back[1:])[:, :, None, :] - log_z[..., None]
        by_move = np.exp(pairs).sum((0, 1))
        np.subtract.at(by_move, (tags[:-1], tags[1:]), 1)
        return by_score - np.eye(TAGS, dtype=np.float32)[tags], by_move

    def _gradient(self, ids: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        w, n, kept = self.weights, self.hidden, {"ahead": [], "back": []}
        states = {way: self._read(way, ids, keep) for way, keep in kept.items()}
        scores = states["ahead"] @ w["ahead_out"] + states["back"] @ w["back_out"] + w["out_bias"]
        by_score, by_move = self._crf_gradient(scores, tags)
        one_hot = np.eye(SIZE, dtype=np.float32)
        grads = {"out_bias": by_score.sum((0, 1)), "moves": by_move}
        for way, steps in kept.items():
            grads[f"{way}_out"] = np.einsum("tbh,tbk->hk", states[way], by_score)
            by_in, by_state = np.zeros_like(w[f"{way}_in"]), np.zeros_like(w[f"{way}_state"])
            from_state = from_memory = np.zeros((ids.shape[1], n), np.float32)
            for t, before, old, gates, new, squashed in reversed(steps):
                d_state = by_score[t] @ w[f"{way}_out"].T + from_state
                d_memory = from_memory + d_state * gates[:, 2 * n :] * (1 - squashed**2)
                d_gates = np.concatenate([d_memory * new, d_memory * old, d_state * squashed], 1) * gates * (1 - gates)
                dz = np.concatenate([d_gates, d_memory * gates[:, :n] * (1 - new**2)], 1)
                by_in += one_hot[ids[t]].T @ dz
                by_state += before.T @ dz
                from_state, from_memory = dz @ w[f"{way}_state"].T, d_memory * gates[:, n : 2 * n]
            grads |= {f"{way}_in": by_in, f"{way}_state": by_state}
        return grads

    def fit(self, examples: list[tuple[str, list[tuple[int, int, int]]]], rounds: int, batch: int = 64, rate: float = 0.02, seed: int = 7) -> CharTagger:
        """Train on texts with their (kind index, start, end) spans; each text is cut or padded to half a window."""
        steps = WINDOW // 2
        ids, tags = np.zeros((steps, len(examples)), np.int64), np.zeros((steps, len(examples)), np.int64)
        for i, (text, spans) in enumerate(examples):
            ids[: min(steps, len(text)), i] = _ids(text)[:steps]
            for kind, start, end in spans:
                tags[start:end, i] = kind + 1
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, rounds + 1):
            chosen = rng.integers(0, len(examples), batch)
            for k, grad in self._gradient(ids[:, chosen], tags[:, chosen]).items():
                grad = np.clip(grad / batch, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * grad
                square[k] = 0.99 * square[k] + 0.01 * grad**2
                pace = rate * min(1.0, 2 * (1 - step / (rounds + 1)))
                self.weights[k] = (self.weights[k] - pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return self

    # Whole texts.

    def spans(self, texts: list[str], windows_at_once: int = 2048) -> list[list[tuple[int, int, int]]]:
        """(kind index, start, end) spans of each text.

        Overlapping windows cover every text.  Where they overlap, a character
        takes its tag from the window in which it lies deepest; runs of one tag
        over the whole text are the candidate spans.

        The shape of every kind holds one of ``MARKS``, so only runs that reach
        a block with a mark can become spans.  Those blocks are read, and the
        ones beside them for as long as a run goes on; the spans are those of
        reading every window.
        """
        codes, tags, depth, read, wanted = {}, {}, {}, {}, {}
        for i, text in enumerate(texts):
            blocks = {at // STRIDE for m in MARKS.finditer(text) for at in (m.start(), m.end() - 1)}
            if blocks:
                codes[i], wanted[i], read[i] = _ids(text), blocks, (set(), set())
                tags[i], depth[i] = np.zeros(len(text), np.int8), np.full(len(text), -1, np.int16)
        while wanted:
            jobs = []
            for i, blocks in wanted.items():
                whole, windows = read[i]
                whole |= blocks
                new = {k for b in blocks for k in (b - 1, b) if k >= 0} - windows
                windows |= new
                jobs += [(i, k * STRIDE) for k in sorted(new)]
            for at in range(0, len(jobs), windows_at_once):
                self._tag(jobs[at : at + windows_at_once], codes, tags, depth)
            wanted = {i: more for i, blocks in wanted.items() if (more := _runs_on(tags[i], blocks) - read[i][0])}
        for i, (whole, _) in read.items():
            seen = np.zeros(-(-len(tags[i]) // STRIDE), bool)
            seen[list(whole)] = True
            tags[i][~np.repeat(seen, STRIDE)[: len(tags[i])]] = 0
        return [_runs(text, tags[i]) if i in tags else [] for i, text in enumerate(texts)]

    def _tag(self, jobs: list[tuple[int, int]], codes: dict, tags: dict, depth: dict) -> None:
        """Read the windows at (text, start) and keep the tags of characters that lie deeper in them than in others."""
        inside = np.minimum(np.arange(WINDOW), WINDOW - 1 - np.arange(WINDOW)).astype(np.int16)
        ids = np.zeros((WINDOW, len(jobs)), np.int64)
        for k, (i, start) in enumerate(jobs):
            piece = codes[i][start : start + WINDOW]
            ids[: len(piece), k] = piece
        for k, decoded in enumerate(self.decode(ids).T):
            i, start = jobs[k]
            size = min(WINDOW, len(codes[i]) - start)
            # Of two windows in which a character lies equally deep, the first counts.
            deeper = inside[:size] > depth[i][start : start + size]
            tags[i][start : start + size][deeper] = decoded[:size][deeper]
            depth[i][start : start + size][deeper] = inside[:size][deeper]


def _runs_on(tags: np.ndarray, blocks: set[int]) -> set[int]:
    """The blocks beside *blocks* into which a run of theirs may go on."""
    last = (len(tags) - 1) // STRIDE
    before = {b - 1 for b in blocks if b and tags[b * STRIDE]}
    return before | {b + 1 for b in blocks if b < last and tags[(b + 1) * STRIDE - 1]}


def _runs(text: str, tags: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs of one tag, trimmed to what has the shape of its kind and isn't part of a longer word."""
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    found = []
    for start, end in zip(edges, edges[1:]):
        kind = int(tags[start]) - 1
        match = SHAPES[kind].search(text, int(start), int(end)) if kind >= 0 else None
        if match and not text[match.start() - 1 : match.start()].isalnum() and not text[match.end() : match.end() + 1].isalnum():
            found.append((kind, match.start(), match.end()))
    return sorted(found)


def labelled_examples(count: int, seed: int = 7) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Short generated texts with labelled spans, and look-alikes that are not personal data."""
    rng = random.Random(seed)
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéèüöñó", weights=[3] * 26 + [1] * 6, k=rng.randint(1, 9)))

    def email() -> str:
        name = rng.choice([word(), f"{word()}.{word()}", f"{word()}{number(2)}", f"{word()}.{number(2)}"])
        host = f"{rng.choice(['mail', word()])}{rng.choice(['', number(1)])}.{rng.choice(['example.com', 'org', 'net', 'co.uk'])}"
        return name + rng.choice(["@", "@", "@", " (at) "]) + host

    def card() -> str:
        return rng.choice(["", "", " ", "-", "."]).join([number(4), number(4), number(4), number(rng.choice([1, 3, 4, 4, 4]))])

    def phone() -> str:
        return rng.choice(["+1 ({}) {}-{}", "({}) {}-{}", "{}-{}-{}", "{} {} {}", "+44 {} {} {}", "{}.{}.{}"]).format(number(3), number(3), number(4))

    makers = [email, lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)), card, phone]
    plain = [
        lambda: "".join(rng.choices("0123456789abcdef", k=rng.choice([20, 32, 40]))), lambda: f"{number(4)}-{number(2)}-{number(2)}",
        lambda: f"{number(1)}.{number(1)}.{number(2)}", lambda: number(rng.randint(1, 6)), lambda: f"{number(2)}:{number(2)}:{number(2)}",
        lambda: f"@{word()}", lambda: f"{number(3)}.{number(2)}", lambda: f"{number(1)},{number(3)},{number(3)}",
    ]
    examples = []
    for _ in range(count):
        text, spans = " ".join(word() for _ in range(rng.randint(0, 4))), []
        for _ in range(rng.randint(1, 2)):
            text += rng.choice([" ", " ", "\n", ": ", " | ", ". "])
            if rng.random() < 0.65:
                kind = rng.randrange(len(makers))
                made = makers[kind]()
                spans.append((kind, len(text), len(text) + len(made)))
            else:
                made = rng.choice(plain)()
            text += made + rng.choice(["", "", ",", ".", "###"]) + " " + " ".join(word() for _ in range(rng.randint(0, 4)))
        examples.append((text, spans))
    return examples


@cache
def trained_tagger(examples: int = 3000, rounds: int = 240, seed: int = 7) -> CharTagger:
    """A tagger fitted to generated examples; trained once per process."""
    return CharTagger(seed=seed).fit(labelled_examples(examples, seed), rounds, seed=seed)
