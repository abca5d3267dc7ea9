"""Personal data, by rules and by a character-level BiLSTM with CRF transitions.

Rules find e-mail addresses, IP addresses, payment cards and phone numbers in
their usual forms. A network tags every character of every text, and so finds
forms that the rules miss: "ann at mail dot com", numbers with other separators.
It learns from what the rules find in a sample and from the same data written
otherwise. It reads overlapping windows, and each character takes its tag from
the window that shows most text on both sides of it.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.sampling import sample_texts
from clickpulse.llm.spans import Span, apart, find_spans

KINDS = ("email", "ip", "card", "phone")
LEARNED = tuple(f"learned_{k}" for k in KINDS)
TAGS = 1 + len(KINDS)
SAMPLE_ROWS = 1_500
HIDDEN, CLASSES = 8, 18
# Windows to learn from, and longer ones to read with, which overlap less.
WINDOW, STRIDE = 64, 32
READ_WINDOW, READ_STRIDE = 160, 128
# One window in so many without personal data is learned from.
PLAIN_WINDOWS = 12
# Windows read side by side: few enough to stay in the processor's cache and on one thread.
READ_BATCH = 512

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
# Runs of digits can only match from their first digit on.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NEAR = re.compile(r"[0-9@]")


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Addresses from left to right, found from their "@" on, so that long words cost no more than their length."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at - _LOCAL.match(text[last:at][::-1]).end()
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            found.append(("email", start, last))
        else:
            last = at + 1
        at = text.find("@", last)
    return found


def by_rule(text: str) -> list[Span]:
    if not _NEAR.search(text):
        return []
    found = _emails(text)
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups())]
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]


_CLASS = np.full(128, CLASSES - 2, np.int64)
# The letters of "at" and "dot" have classes of their own.
for _n, _chars in enumerate(("0123456789", ".", "@", "+", "-", "()[]", " ", "bcefghijklmnpqrsuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "%_", "\n\t\r", "a", "t", "d", "o", "/")):
    _CLASS[[ord(c) for c in _chars]] = _n


def encoded(text: str, size: int, stride: int) -> np.ndarray:
    """Character classes of overlapping windows that cover the whole text, one row each."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    count = max(1, -(-(len(points) - size) // stride) + 1) if len(points) else 0
    out = np.full(max(0, count - 1) * stride + size, CLASSES - 1, np.uint8)
    out[: len(points)] = np.where(points < 128, _CLASS[np.minimum(points, 127)], CLASSES - 2)
    return np.lib.stride_tricks.sliding_window_view(out, size)[::stride][:count]


def written_otherwise(kind: str, found: str, rng: random.Random) -> str:
    """The same personal data in a form that no rule knows."""
    if kind == "email":
        at, dot = rng.choice(((" at ", " dot "), (" (at) ", "."), ("[at]", "[dot]"), (" @ ", ".")))
        return found.replace("@", at).replace(".", dot)
    if kind == "ip":
        return found.replace(".", rng.choice(("-", " . ", "[.]")))
    digits, mark = re.sub("[^0-9]", "", found), rng.choice(("/", ".", " / "))
    if kind == "card":
        return mark.join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return f"00{digits[:-7]}{mark}{digits[-7:-4]}{mark}{digits[-4:]}"


def possible(kind: str, found: str) -> bool:
    """Whether a span tagged by the network holds what its kind needs, whatever the separators."""
    numbers = re.findall("[0-9]+", found)
    digits = "".join(numbers)
    if kind == "email":
        return bool(re.search(r"[a-z0-9]\W*(@|\bat\b)\W*[a-z0-9-]+\W*(\.|\bdot\b)\W*[a-z]", found, re.I))
    if re.search("[A-Za-z]", found):
        return False
    if kind == "ip":
        return len(numbers) == 4 and all(len(n) <= 3 and int(n) <= 255 for n in numbers)
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 10 <= len(digits.removeprefix("00")) <= 15


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class TagModel:
    """Weights of both reading directions, of the tags, and of the moves between tags."""

    inputs: np.ndarray
    states: np.ndarray
    tags: np.ndarray
    moves: np.ndarray

    def _read(self, x: np.ndarray, d: int) -> tuple[np.ndarray, list]:
        h = c = np.zeros((len(x), HIDDEN))
        out, kept = np.empty((x.shape[1], len(x), HIDDEN)), []
        for t in range(x.shape[1]):
            gates = self.inputs[d][x[:, t]] + h @ self.states[d]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN :])
            before, c = c, f * c + i * g
            kept.append((h, before, i, f, o, g, np.tanh(c)))
            h = o * kept[-1][-1]
            out[t] = h
        return out, kept

    def scores(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        ahead, kept = self._read(x, 0)
        behind, kept_back = self._read(x[:, ::-1], 1)
        both = np.concatenate((ahead, behind[::-1], np.ones((*ahead.shape[:2], 1))), axis=2)
        return both @ self.tags, both, [kept, kept_back]

    def _fast_scores(self, x: np.ndarray) -> np.ndarray:
        """What `scores` gives first, windows last, for reading many texts: single precision, one tanh for all gates."""
        steps, n = x.shape[1], len(x)
        total = np.empty((steps, TAGS, n), np.float32)
        total[:] = self.tags[-1][:, None]
        half = np.repeat((0.5, 1), (3 * HIDDEN, HIDDEN))[:, None]
        for d in (0, 1):
            weights = (half * np.vstack((self.states[d], self.inputs[d])).T).astype(np.float32)
            tags = self.tags[d * HIDDEN : (d + 1) * HIDDEN].T.astype(np.float32)
            seen, c = np.zeros((HIDDEN + CLASSES, n), np.float32), np.zeros((HIDDEN, n), np.float32)
            for t in range(steps) if d == 0 else reversed(range(steps)):
                seen[HIDDEN:] = x[:, t] == np.arange(CLASSES)[:, None]
                gates = weights @ seen
                np.tanh(gates, out=gates)
                gates[: 3 * HIDDEN] = 0.5 * gates[: 3 * HIDDEN] + 0.5
                c = gates[HIDDEN : 2 * HIDDEN] * c + gates[:HIDDEN] * gates[3 * HIDDEN :]
                seen[:HIDDEN] = gates[2 * HIDDEN : 3 * HIDDEN] * np.tanh(c)
                total[t] += tags @ seen[:HIDDEN]
        return total

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window (Viterbi)."""
        scores = self._fast_scores(x)
        out = np.zeros(x.shape, np.int8)
        # With all tags taken as one, as good as the best of them: where even that loses, there is only plain text.
        moves, gain = self.moves - self.moves[0, 0], scores[:, 1:].max(axis=1) - scores[:, 0]
        plain, tagged = np.zeros(len(x)), gain[0]
        for g in gain[1:]:
            plain, tagged = np.maximum(plain, tagged + moves[1:, 0].max()), np.maximum(tagged + moves[1:, 1:].max(), plain + moves[0, 1:].max()) + g
        open_ = np.flatnonzero(np.maximum(plain, tagged) > 0)
        if not len(open_):
            return out
        scores = scores[:, :, open_].transpose(0, 2, 1)
        best, back = scores[0], []
        for s in scores[1:]:
            paths = best[:, :, None] + self.moves
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + s
        tags = [best.argmax(axis=1)]
        for b in reversed(back):
            tags.append(b[np.arange(len(open_)), tags[-1]])
        out[open_] = np.array(tags[::-1]).T
        return out

    def slopes(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean negative log-likelihood of the tag sequences."""
        scores, both, kept = self.scores(x)
        steps, n = scores.shape[:2]
        ahead, behind = [scores[0]], [np.zeros((n, TAGS))]
        for t in range(1, steps):
            ahead.append(_log_sum(ahead[-1][:, :, None] + self.moves, 1) + scores[t])
            behind.append(_log_sum((behind[-1] + scores[steps - t])[:, None, :] + self.moves, 2))
        behind.reverse()
        total = _log_sum(ahead[-1], 1)
        error = np.exp(np.array(ahead) + np.array(behind) - total[:, None])
        error[np.arange(steps)[:, None], np.arange(n), y.T] -= 1
        moved = np.zeros_like(self.moves)
        for t in range(1, steps):
            moved += np.exp(ahead[t - 1][:, :, None] + self.moves + (scores[t] + behind[t])[:, None, :] - total[:, None, None]).sum(axis=0)
        np.subtract.at(moved, (y[:, :-1], y[:, 1:]), 1)
        from_tags = error @ self.tags.T
        inputs, states = np.zeros_like(self.inputs), np.zeros_like(self.states)
        for d in (0, 1):
            symbols = x if d == 0 else x[:, ::-1]
            out = from_tags[:, :, d * HIDDEN : (d + 1) * HIDDEN]
            out = out if d == 0 else out[::-1]
            dh = dc = np.zeros((n, HIDDEN))
            for t in reversed(range(steps)):
                h, before, i, f, o, g, squashed = kept[d][t]
                dh = dh + out[t]
                dc = dc + dh * o * (1 - squashed**2)
                gates = np.hstack((dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)))
                np.add.at(inputs[d], symbols[:, t], gates)
                states[d] += h.T @ gates
                dh, dc = gates @ self.states[d].T, dc * f
        return [g / n for g in (inputs, states, np.einsum("tnh,tnk->hk", both, error), moved)]


def fit(x: np.ndarray, y: np.ndarray, steps: int = 300, batch: int = 96, seed: int = 5) -> TagModel:
    """Adam on random batches of windows."""
    rng = np.random.default_rng(seed)
    shapes = ((2, CLASSES, 4 * HIDDEN), (2, HIDDEN, 4 * HIDDEN), (2 * HIDDEN + 1, TAGS), (TAGS, TAGS))
    params = [rng.normal(0, 0.2, s) for s in shapes]
    model = TagModel(*params)
    moments = [(np.zeros(s), np.zeros(s)) for s in shapes]
    for step in range(1, 1 + steps * bool(len(x))):
        part = rng.integers(0, len(x), batch)
        for p, g, (first, second) in zip(params, model.slopes(x[part], y[part]), moments, strict=True):
            g = np.clip(g, -1, 1)
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            p -= 0.03 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return model


def labelled_windows(texts: list[str], seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Windows of sample texts, each character tagged with the kind of the span it lies in.

    Every text with personal data comes twice: as it is, and with that data written otherwise.
    """
    rng, x, y = random.Random(seed), [np.zeros((0, WINDOW), np.uint8)], [np.zeros((0, WINDOW), np.int8)]
    for text in texts:
        found = by_rule(text)
        for change in (False, True)[: 1 + bool(found)]:
            parts, tags, at = [], [], 0
            for kind, a, b in sorted(found, key=lambda s: s[1:]):
                if a < at:
                    continue
                data = written_otherwise(kind, text[a:b], rng) if change else text[a:b]
                parts += text[at:a], data
                tags += np.zeros(a - at, np.int8), np.full(len(data), 1 + KINDS.index(kind), np.int8)
                at = b
            windows = encoded("".join((*parts, text[at:])), WINDOW, STRIDE)
            of_text = np.zeros(len(windows) * STRIDE + WINDOW, np.int8)
            marked = np.concatenate((*tags, of_text[:0]))
            of_text[: len(marked)] = marked
            labels = np.lib.stride_tricks.sliding_window_view(of_text, WINDOW)[::STRIDE][: len(windows)]
            chosen = labels.any(axis=1) | (rng.randrange(PLAIN_WINDOWS) == np.arange(len(windows)) % PLAIN_WINDOWS)
            x.append(windows[chosen])
            y.append(labels[chosen])
    return np.concatenate(x), np.concatenate(y).astype(np.int64)


def learn(docs: DataFrame, rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text") -> TagModel:
    """Learns from the spans in up to ``rows`` documents with a digit or an "@"."""
    return fit(*labelled_windows(sample_texts(docs, rows, F.col(text_col).rlike("[0-9@]"), id_col, text_col)))


def _tagged(texts: list[str], model: TagModel) -> list[np.ndarray]:
    """The tag of every character of every text."""
    parts = [encoded(t, READ_WINDOW, READ_STRIDE) for t in texts]
    windows = np.concatenate(parts) if parts else np.zeros((0, READ_WINDOW), np.uint8)
    tags = np.concatenate([np.zeros((0, READ_WINDOW), np.int8), *(model.decode(windows[k : k + READ_BATCH]) for k in range(0, len(windows), READ_BATCH))])
    out, first, margin = [], 0, (READ_WINDOW - READ_STRIDE) // 2
    for text, part in zip(texts, parts, strict=True):
        mine = tags[first : first + len(part)]
        first += len(part)
        # Where two windows overlap, the first half of what they share is the earlier one's.
        middle = mine[:, margin : margin + READ_STRIDE].ravel()
        out.append(np.concatenate((mine[0, :margin], middle, mine[-1, margin + READ_STRIDE :]))[: len(text)] if len(part) else middle)
    return out


def _find(texts: list[str], model: TagModel) -> list[tuple[list[Span], list[Span]]]:
    out = []
    for text, tags in zip(texts, _tagged(texts, model), strict=True):
        rules, added, last = by_rule(text), [], 0
        for tag, a, b in _runs(tags):
            # A word or number that is tagged in part belongs to the span as a whole.
            while last < a and text[a - 1].isalnum() and text[a].isalnum():
                a -= 1
            while b < len(text) and text[b - 1].isalnum() and text[b].isalnum():
                b += 1
            # The network tells where the data is; of numbers, the digits tell more surely which kind.
            kinds = [k for k in (KINDS[tag - 1], *KINDS[1:]) if a >= last and possible(k, text[a:b])]
            if kinds:
                added.append((f"learned_{kinds[0]}", a, b))
            last = max(last, b)
        out.append((rules, apart(added, rules)))
    return out


def _runs(tags: np.ndarray) -> list[tuple[int, int, int]]:
    """Tag, start and end of each run of characters with the same tag other than 0."""
    edges = np.flatnonzero(np.diff(tags, prepend=np.int8(0), append=np.int8(0))).tolist()
    return [(int(tags[a]), a, b) for a, b in zip(edges, edges[1:], strict=False) if tags[a]]


def find_personal_data(docs: DataFrame, model: TagModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id, spans``, each with its kind, place and whether a rule found it.

    A null text is an empty one and has no spans. Repeated documents each give
    a row; an empty table gives none; other columns are ignored.
    """
    return find_spans(docs, docs.sparkSession.sparkContext.broadcast(model), _find, (*KINDS, *LEARNED), id_col, text_col)
