"""Toxicity of texts, disguised words included.

Writers hide words behind look-alike signs (``1d10t``), spacing (``i d i o t``)
and repetition (``idiooot``). Such a piece of text is a noisy message: a lattice
holds the letters that each sign may stand for, and the Viterbi algorithm finds
the likeliest word under a character trigram model counted over all texts and
the cost of each disguise. The restored words are scored with the text.

A word tells by its beginnings (and as a whole) how likely a text that holds it
is toxic. A text's strongest word, and all its telling words together, give its
score through logistic curves.
"""

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.bytes import LOWER, mix, text_blocks, word_hashes, words
from clicklens.llm.common import about

#: About so many labelled texts train the classifier.
TRAINING_TEXTS = 4_000
FOLDS = 3
#: Bytes of the word beginnings that are looked at.
BEGINNINGS = (3, 4, 5, 6, 7, 8, 9)

#: Letters that a sign may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou",
}
_SIGNS = re.escape("".join(LOOK_ALIKES))
#: A single letter or look-alike of a spaced word, and what may stand between two.
_LONE = rf"(?:[^\W\d_]|[{re.escape(''.join(c for c in LOOK_ALIKES if c != '*'))}])"
_BETWEEN = r"[ ._\-*]"
#: Single letters in a row, look-alikes among them; look-alikes next to letters; look-alikes alone, if they can't be a
#: number or price; or a letter three times or more. An exclamation mark at the end is one.
_DISGUISED = re.compile(
    rf"(?<![^\W_])(?=(?:{_LONE}{_BETWEEN})*[^\W\d_](?![^\W_]))(?:{_LONE}{_BETWEEN}){{2,}}{_LONE}(?<!!)(?![^\W_])"
    rf"|(?<![a-z{_SIGNS}])[a-z{_SIGNS}]*(?:[{_SIGNS}][a-z]|[a-z][{_SIGNS}])[a-z{_SIGNS}]*(?<!!)"
    rf"|(?<![a-z{_SIGNS}])(?=[{_SIGNS}]*(?:@|[^$]\$\$))[{_SIGNS}]{{3,}}(?<!!)"
    r"|(?<![a-z])[a-z]*([a-z])\1\1[a-z]*"
)

#: Signs of the character model: a gap, a to z, and 32 for all other letters.
_CODES = np.zeros(256, np.int64)
_CODES[97:123] = np.arange(1, 27)
_CODES[128:] = 27 + np.arange(128) % 32
_SIZE = 59
#: Not part of a word.
_GAPS = _CODES == 0
_LOOK_ALIKE = np.zeros(256, bool)
_LOOK_ALIKE[[ord(c) for c in LOOK_ALIKES]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True


class CharacterModel:
    """Log-probabilities of a character after two others, from trigram counts."""

    def __init__(self, counts: np.ndarray):
        three = counts.reshape(_SIZE, _SIZE, _SIZE).astype(float)
        two = three.sum(0)
        one = two.sum(0)
        flat = (one + 1) / (one + 1).sum()
        short = (two + 5 * flat) / (two.sum(1, keepdims=True) + 5)
        self.log = np.log((three + 5 * short) / (three.sum(2, keepdims=True) + 5)).tolist()
        self.restore = lru_cache(1 << 14)(self._restore)

    def __reduce__(self):
        return _model, (self.log,)

    def _restore(self, piece: str) -> str:
        """The likeliest word behind ``piece`` (Viterbi)."""
        spaced = re.fullmatch(rf"(?:{_LONE}{_BETWEEN}){{2,}}{_LONE}", piece)
        runs = re.findall(r"((.)\2*)", re.sub(_BETWEEN, "", piece) if spaced else piece)
        # A text so far is its last letters and, before them, the text until then.
        states: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for run, sign in runs:
            letters = LOOK_ALIKES.get(sign, sign)
            # A letter may have been repeated any number of times: it stands once, twice or as often as written.
            choices = {letter * n: 0.5 * (n != len(run)) for letter in letters for n in {1, min(2, len(run)), len(run)}}
            after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (score, text) in states.items():
                for letters_out, cost in choices.items():
                    x, y, total = a, b, score - cost
                    for c in letters_out:
                        code = ord(c) - 96 if "a" <= c <= "z" else 27 + (c.encode()[-1] % 32)
                        total += self.log[x][y][code]
                        x, y = y, code
                    if (x, y) not in after or after[x, y][0] < total:
                        after[x, y] = total, (text, letters_out)
            states = after
        ends = [(score + self.log[a][b][0], text) for (a, b), (score, text) in states.items()]
        best = max(score for score, _ in ends)
        return max(_joined(text) for score, text in ends if score == best)

    def restored(self, text: str) -> str:
        """All restored words of ``text``, with spaces between."""
        return " ".join(self.restore(m[0]) for m in _DISGUISED.finditer(text))


def _joined(text: tuple | None) -> str:
    parts = []
    while text is not None:
        text, letters = text
        parts.append(letters)
    return "".join(reversed(parts))


def _model(log: list) -> CharacterModel:
    model = CharacterModel.__new__(CharacterModel)
    model.log = log
    model.restore = lru_cache(1 << 14)(model._restore)
    return model


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Count the character trigrams of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SIZE**3, np.int64)
        for batch in batches:
            for _, _, data, _ in text_blocks(batch["text"]):
                codes = np.concatenate([[0, 0], _CODES[LOWER[data]], [0]])
                total += np.bincount((codes[:-2] * _SIZE + codes[1:-1]) * _SIZE + codes[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"gram": seen, "n": total[seen]})

    table = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_SIZE**3)
    counts[table["gram"].to_numpy()] = table["n"].to_numpy()
    return CharacterModel(counts)


def _suspects(data: np.ndarray, offsets: np.ndarray) -> dict[int, str]:
    """Rows that may hold disguised words, and the pieces of text that may be some."""
    if len(data) < 3:
        return {}
    letter = ~_GAPS[data]
    starts, ends, _ = words(data, offsets)
    alike = _LOOK_ALIKE[data]
    no_number = letter | (data == ord("@")) | (data == ord("$"))
    signs = np.flatnonzero((alike[:-1] & no_number[1:]) | (no_number[:-1] & alike[1:]))
    repeats = np.flatnonzero(letter[2:] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]))
    chosen = np.unique(np.searchsorted(starts, np.concatenate([signs, repeats]), "right") - 1)
    spans = list(zip(starts[chosen[chosen >= 0]], ends[chosen[chosen >= 0]]))
    edge = np.concatenate([[True], ~(letter | _DIGIT[data]), [True]])
    alone = (letter | alike) & edge[:-2] & edge[2:]
    run = np.flatnonzero(alone[4:] & alone[2:-2] & alone[:-4])  # three letters with one sign between
    for part in np.split(run, np.flatnonzero(np.diff(run) > 2) + 1):
        # Look-alikes alone are numbers.
        if len(part) and letter[part[0] : part[-1] + 5].any():
            spans.append((part[0], part[-1] + 5))
    found: dict[int, list[str]] = {}
    for start, end in spans:
        row = int(np.searchsorted(offsets, start, "right")) - 1
        found.setdefault(row, []).append(data[start : min(end, offsets[row + 1])].tobytes().decode("utf-8", "replace"))
    return {row: "\n".join(pieces) for row, pieces in found.items()}


def word_signs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word's beginnings and of the whole word (one column each,
    0 where the word is too short), the word's row, and a hash of the word before."""
    starts, ends, first = words(data, offsets, _GAPS)
    whole = word_hashes(data, starts, ends)
    signs = np.zeros((len(starts), len(BEGINNINGS) + 1), np.uint64)
    signs[:, -1] = whole
    state = np.zeros(len(starts), np.uint64)
    size = ends - starts
    for k in range(max(BEGINNINGS)):
        inside = size > k
        state = state * np.uint64(1099511628211) + data[np.where(inside, starts + k, 0)] + np.uint64(1) if len(data) else state
        if k + 1 in BEGINNINGS:
            signs[:, BEGINNINGS.index(k + 1)] = np.where(inside, mix(state), 0)
    before = np.zeros(len(starts), np.uint64)
    before[1:] = whole[:-1]
    return signs, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), before


def _telling(signs: np.ndarray, row: np.ndarray, before: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of one column of signs that speak for toxic texts, and their
    log-odds over the base rate.

    Copies of a text are one witness: an occurrence is known by the word before
    it, and a text by the least of these."""
    candidates, n = np.unique(signs[toxic[row] & (signs > 0)], return_counts=True)
    candidates = np.append(candidates[n > 2], np.uint64((1 << 64) - 1))
    at = np.searchsorted(candidates, signs)
    found = candidates[at] == signs
    at, row, before = at[found], row[found], before[found]
    order = np.lexsort((before, row, at))
    at, row, before = at[order], row[order], before[order]
    first = np.ones(len(at), bool)
    first[1:] = (at[1:] != at[:-1]) | (row[1:] != row[:-1])
    bad = toxic[row]

    def distinct(chosen: np.ndarray) -> np.ndarray:
        _, one = np.unique(mix(at[chosen].astype(np.uint64) + mix(before[chosen])), return_index=True)
        return np.bincount(at[chosen][one], minlength=len(candidates))

    places, texts = [distinct(x) for x in (bad, ~bad)], [distinct(first & x) for x in (bad, ~bad)]
    base = toxic.mean()
    seen = texts[0] + texts[1]
    share = (places[0] / np.maximum(places[0] + places[1], 1) * seen + 4 * base) / (seen + 4)
    odds = np.log(share / (1 - share)) - np.log(base / (1 - base))
    good = (odds > 1.5) & (texts[0] > 2)
    return candidates[good], odds[good]


def _says_no_more(short: np.ndarray, longer: np.ndarray, values: np.ndarray, telling: np.ndarray) -> np.ndarray:
    """Which ``values`` of ``short`` nearly always go on to one telling value of
    ``longer``. That one says as much, and other words that only begin alike
    (``work`` for ``worthless``) are not taken for it."""
    known = np.isin(short, values)
    at = np.searchsorted(values, short[known])
    pairs, n = np.unique(np.stack([at.astype(np.uint64), longer[known]]), axis=1, return_counts=True)
    most = np.zeros(len(values))
    good = np.isin(pairs[1], telling)
    np.maximum.at(most, pairs[0][good].astype(np.int64), n[good])
    return most >= 0.9 * np.bincount(at, minlength=len(values))


def _curve(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), x.T @ (p - toxic) + 0.01 * w)
    return w


class ToxicWords:
    """Telling words with their log-odds, and the curves from a text to its score."""

    def __init__(self, texts: list[str], toxic: np.ndarray, model: CharacterModel):
        self.model = model
        signs, row, before = self._signs(pa.array(texts, pa.string()))
        fold = np.arange(len(texts)) % FOLDS
        x = np.zeros((len(texts), 6))
        for k in range(FOLDS):  # the curve learns from texts whose words were not used
            used = fold[row] != k
            if toxic[fold != k].any() and not toxic[fold != k].all():
                self._learn(signs, row, before, toxic, used)
                x[fold == k] = self._summary(signs[~used], row[~used], before[~used], len(texts))[fold == k]
        self._learn(signs, row, before, toxic, np.ones(len(row), bool))
        # One word may be enough, or many weaker ones together: the higher score counts.
        self.curves = [_curve(x * use, toxic) for use in ([1, 1, 0, 0, 0, 1], [1, 1, 1, 1, 1, 1])]

    def _learn(self, signs: np.ndarray, row: np.ndarray, before: np.ndarray, toxic: np.ndarray, used: np.ndarray) -> None:
        found = [_telling(signs[used, i], row[used], before[used], toxic) for i in range(signs.shape[1])]
        bad = signs[used & toxic[row]]
        for i in range(len(BEGINNINGS) - 1):
            kept = ~_says_no_more(bad[:, i], bad[:, i + 1], found[i][0], found[i + 1][0])
            found[i] = found[i][0][kept], found[i][1][kept]
        values, odds = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(values)
        self.signs, self.odds = np.append(values[order], np.uint64((1 << 64) - 1)), np.append(odds[order], 0.0)

    def _signs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found, shift = [], 0
        for start, end, data, offsets in text_blocks(texts):
            data = LOWER[data]
            signs, row, before = word_signs(data, offsets)
            found.append((signs, row + start, before))
            hidden = [""] * (end - start)
            for i, pieces in _suspects(data, offsets).items():
                hidden[i] = self.model.restored(pieces)
            if any(hidden):
                for _, _, data, offsets in text_blocks(pa.array(hidden), 1 << 40):
                    signs, row, before = word_signs(data, offsets)
                    found.append((signs, row + start, before))
        if not found:
            return np.zeros((0, len(BEGINNINGS) + 1), np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        return tuple(np.concatenate(x) for x in zip(*found))

    def _summary(self, signs: np.ndarray, row: np.ndarray, before: np.ndarray, rows: int) -> np.ndarray:
        """What a text's score depends on: its strongest word, all telling words
        together, the sign that tells most by coming again and again (after
        different words, so that repeated lines count once), and its length."""
        best, most = np.zeros(len(signs)), np.zeros(rows)
        for i in range(signs.shape[1]):
            at = np.minimum(np.searchsorted(self.signs, signs[:, i]), len(self.signs) - 1)
            found = np.flatnonzero(self.signs[at] == signs[:, i])
            best[found] = np.maximum(best[found], self.odds[at[found]])
            places = np.unique(np.stack([row[found].astype(np.uint64), at[found].astype(np.uint64), before[found]]), axis=1)[:2]
            pairs, n = np.unique(places, axis=1, return_counts=True)
            np.maximum.at(most, pairs[0].astype(np.int64), n * self.odds[pairs[1].astype(np.int64)])
        top = np.zeros(rows)
        np.maximum.at(top, row[best > 0], best[best > 0])
        length = np.log1p(np.bincount(row, minlength=rows))
        return np.stack([top, top**2 / 5, np.log1p(np.bincount(row, best, rows)), np.log1p(most), length, np.ones(rows)], axis=1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of being toxic, by row."""
        parts = []
        for start, end, _, _ in text_blocks(texts):
            signs, row, before = self._signs(texts.slice(start, end - start))
            parts.append(np.max([self._summary(signs, row, before, end - start) @ w for w in self.curves], axis=0))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(parts), -30, 30))) if parts else np.zeros(0)


def train_toxic_words(labelled: DataFrame, model: CharacterModel, texts: int = TRAINING_TEXTS) -> ToxicWords | None:
    """Train on ``doc_id``, ``text`` and ``toxic`` (1 or 0). Rows with a null text
    or label are left out. None if a kind is missing."""
    known = labelled.where("text is not null and toxic in (0, 1)").select("doc_id", "text", "toxic")
    table = about(known, "doc_id", texts).select("text", "toxic").toArrow()
    toxic = table["toxic"].to_numpy() == 1
    if toxic.all() or not toxic.any():
        return None
    return ToxicWords(table["text"].to_pylist(), toxic, model)


def score_toxicity(docs: DataFrame, found: ToxicWords | None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is likelier toxic) to ``docs``, replacing a
    column of that name. Null and empty texts hold no words; without a trained
    classifier every text gets 0."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(found.scores(texts), pa.float64())

    return docs.withColumn("score", score.asNondeterministic()(F.col("text")) if found else F.lit(0.0))
