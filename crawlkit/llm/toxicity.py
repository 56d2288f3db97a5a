"""Toxicity scores of texts restored from leetspeak, spaced-out letters and repeated letters."""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T

from crawlkit.llm.tables import kept

#: Letters that a disguised character may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "*": "aeiou", "€": "e",
}
LETTERS = "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = len(LETTERS) + 1  # 0 is everything else
ORDER = 4

_ODD = re.escape("".join(STANDS_FOR))
#: Words that hold a disguised character beside a letter.
LEET = re.compile(rf"(?<![^\W_])[{_ODD}]*[^\W\d_]+[{_ODD}][{_ODD}\w]*|(?<!\S)[{_ODD}]+[^\W\d_][{_ODD}\w]*")
#: Four or more single characters kept apart by one or two separators each, none of them part of a longer word.
SPACED = re.compile(rf"(?<![\w{_ODD}])[\w{_ODD}](?:[ ._~-]{{1,2}}[\w{_ODD}]){{3,}}(?![\w{_ODD}])")
REPEATED = re.compile(r"([^\W\d_])\1\1")
WORD = re.compile(r"[^\W\d_]+")
RUN = re.compile(r"(.)\1{3,}", re.S)
#: No word sought has more letters; a token that still does with its runs shortened is a key, an address or noise.
LONGEST = 40
#: Cyrillic letters that look like Latin ones.
TWINS = str.maketrans("аеіјорсухѕԁ", "aeijopcyxsd")
GAPS = " ._~-"
_NO_LATIN = str.maketrans("", "", LETTERS)
#: A gap stands inside a word if at most this share of words ends with the letters before it.
RARE_END = 0.05


def _codes() -> dict[int, int]:
    """Character -> symbol number, accents folded to their base letter."""
    out = {}
    for code in range(0x250):
        base = unicodedata.normalize("NFD", chr(code).lower())[0]
        out[code] = LETTERS.find(base) + 1 if base in LETTERS else 0
    return out


_TABLE = np.zeros(0x110000, np.int64)
for _char, _symbol in _codes().items():
    _TABLE[_char] = _symbol


def letter_counts(documents: DataFrame) -> np.ndarray:
    """How often each run of four letters comes in all texts, words being set apart.

    Every text is counted whole.  The table has 27^4 cells whatever the corpus holds, so it
    is safe to gather and to send to every task.
    """
    cells = SYMBOLS**ORDER

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(cells, np.int64)
        for batch in batches:
            for text in batch["text"]:
                if text.as_py():
                    points = np.frombuffer(text.as_py().encode("utf-32-le", "replace"), "<u4")
                    s = np.concatenate([np.zeros(ORDER - 1, np.int64), _TABLE[points], [0]])
                    run_ids = s[:-3] * SYMBOLS**3 + s[1:-2] * SYMBOLS**2 + s[2:-1] * SYMBOLS + s[3:]
                    np.add.at(counts, run_ids, 1) if len(run_ids) < 2000 else counts.__iadd__(np.bincount(run_ids, minlength=cells))
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["run", "n"])

    found = documents.select("text").mapInArrow(run, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(cells)
    counts[found["run"]] = found["n"]
    return counts


class Restorer:
    """Finds disguised words and decodes each to its likeliest letters.

    The channel may replace letters by look-alikes, repeat them and put gaps between them.  A
    Viterbi search over the lattice of possible letters weighs that against the character
    model of the corpus.
    """

    def __init__(self, counts: np.ndarray):
        runs = counts.reshape(-1, SYMBOLS)
        self.cost = -np.log((runs + 0.05) / (runs.sum(1, keepdims=True) + 0.05 * SYMBOLS)).ravel()
        self.decode = lru_cache(100_000)(self._decode)

    def _decode(self, token: str) -> str:
        paths = {(0, 0, 0): (0.0, "")}
        for char in token:
            own = LETTERS.find(char) + 1
            if not own and char not in STANDS_FOR:
                own = int(_TABLE[ord(char)])
            options = [(own, 0.0)] if own else [(LETTERS.index(x) + 1, 0.7) for x in STANDS_FOR.get(char, "")]
            nxt: dict[tuple, tuple[float, str]] = {}
            for (a, b, c), (cost, text) in paths.items():
                for s, price in options:
                    steps = [((b, c, s), cost + price + self.cost[((a * SYMBOLS + b) * SYMBOLS + c) * SYMBOLS + s], text + LETTERS[s - 1])]
                    if s == c:  # one more of the same letter may be mere repetition
                        steps.append(((a, b, c), cost + price + 1.5, text))
                    for state, total, said in steps:
                        if state not in nxt or total < nxt[state][0]:
                            nxt[state] = (total, said)
            paths = nxt or paths
        ends = ((cost + self.cost[((a * SYMBOLS + b) * SYMBOLS + c) * SYMBOLS], text) for (a, b, c), (cost, text) in paths.items())
        return min(ends)[1]

    def words(self, text: str | None, known: Iterable[str] = ()) -> set[str]:
        """All distinct lower-case words of a text, and the restored form of disguised ones.

        Spaced-out words run together, so ``known`` words are also looked for inside those, and
        so are ``known`` words cut by a gap where words hardly ever end.
        """
        low = (text or "").lower()
        found = set(WORD.findall(low))
        odd = {w for w in found if REPEATED.search(w)} if REPEATED.search(low) else set()
        odd |= {m.rstrip("!|*(+") for m in LEET.findall(low)}
        if not low.isascii():
            found |= {t for w in found if not w.isascii() and w.translate(_NO_LATIN) != w and (t := w.translate(TWINS)).isascii()}
        odd = {RUN.sub(r"\1\1\1", w) for w in odd}
        spaced = {self.decode(_close(m)) for m in SPACED.findall(low)}
        closed = _close(low) if known else ""
        cut = {w for w in known if w not in found and w in closed and self._is_cut(w, low)}
        return found | {self.decode(w) for w in odd if w and len(w) <= 3 * LONGEST} | spaced | {w for s in spaced for w in known if w in s} | cut

    def _is_cut(self, word: str, low: str) -> bool:
        """Whether ``word`` stands in the text with gaps at places where words hardly ever end."""
        for m in _with_gaps(word).finditer(low):
            parts = [p for p in re.split(f"[{re.escape(GAPS)}]+", m[0]) if p]
            ends = ([0, 0, 0, *(int(_TABLE[ord(c)]) for c in p)][-3:] for p in parts[:-1])
            if parts[1:] and all(self.cost[((a * SYMBOLS + b) * SYMBOLS + c) * SYMBOLS] >= -math.log(RARE_END) for a, b, c in ends):
                return True
        return False


def _close(text: str) -> str:
    for gap in GAPS:
        text = text.replace(gap, "")
    return text


@lru_cache(10_000)
def _with_gaps(word: str) -> re.Pattern:
    return re.compile(r"(?<![^\W_])" + f"[{re.escape(GAPS)}]{{0,2}}".join(map(re.escape, word)) + r"(?![^\W_])")


def _smallest(text: str) -> np.ndarray:
    """Three smallest-hash marks of a text's three-word runs, equal for most near copies."""
    words = text.lower().split()
    runs = {xxhash.xxh64_intdigest(" ".join(words[i : i + 3])) for i in range(max(1, len(words) - 2))}
    return (np.fromiter(runs, np.uint64, len(runs)) * _ODDS[:, None]).min(1).view(np.int64)


_ODDS = np.array([1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def learn_words(documents: DataFrame, labels: DataFrame, restorer: Restorer, most_docs: int = 12_000,
                chance: float = 0.01) -> tuple[dict[str, float], float]:
    """Words that mark toxic texts, each with its share of toxic texts, and the base rate.

    Learns from the texts of ``documents`` that ``labels(doc_id, toxic)`` names.  Fits on at
    most about ``most_docs`` documents of each class, chosen by a hash of doc_id over all
    labels; their ids are few enough to send to every task, so no text is shuffled.  Near
    copies in the sample count once.  A word counts if its toxic texts are too many to be
    chance, given how many words there are, and at least 95 of 100 of its texts are toxic.
    """
    spark = documents.sparkSession
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = dict(known.groupBy("toxic").count().collect())
    if not sizes.get(1):
        return {}, 0.0
    share = F.when(F.col("toxic") == 1, min(1.0, most_docs / sizes[1])).otherwise(min(1.0, most_docs / max(1, sizes.get(0, 0))))
    ids = known.where(F.pmod(F.xxhash64("doc_id", F.lit("tox")), F.lit(1 << 20)) < share * (1 << 20))
    sample = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    model = spark.sparkContext.broadcast(restorer.cost)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Restorer.__new__(Restorer)
        own.cost, own.decode = model.value, lru_cache(100_000)(own._decode)
        for batch in batches:
            words = [list(own.words(x.as_py())) for x in batch["text"]]
            marks = np.array([_smallest(x.as_py()) for x in batch["text"]], np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], pa.array(words, pa.list_(pa.string())), *map(pa.array, marks.T)], ["doc_id", "toxic", "words", "m0", "m1", "m2"])

    texts = kept(sample.select("doc_id", "toxic", "text").mapInArrow(
        run, "doc_id long, toxic int, words array<string>, m0 long, m1 long, m2 long"))
    single = texts.drop("words")
    for mark in ("m0", "m1", "m2"):  # near copies share one of the marks nearly always
        single = single.groupBy("toxic", mark).agg(*[F.min_by(c, "doc_id").alias(c) for c in single.columns if c not in ("toxic", mark)])
    words = kept(texts.join(single.select("doc_id"), "doc_id", "left_semi").select("toxic", "words"))
    each = dict(words.groupBy("toxic").count().collect())
    n_toxic, n_clean = each.get(1, 0), each.get(0, 0)
    base = sizes[1] / (sizes[1] + sizes.get(0, 0))
    counted = words.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    # rates, as the two classes are sampled differently
    bad, good = F.col("bad") / max(1, n_toxic) * base, F.col("good") / max(1, n_clean) * (1 - base)
    even = n_toxic / max(1, n_toxic + n_clean)
    vocabulary = counted.count()
    enough = math.log(max(2, vocabulary) / chance) / -math.log(min(0.95, max(even, 1e-6)))
    chosen = counted.where((F.col("bad") >= max(3.0, enough)) & (bad / (bad + good) >= 0.95)).select(
        "word", (bad / (bad + good)).alias("p"), "bad").collect()
    return {r["word"]: min(0.999, (r["p"] * r["bad"] + base) / (r["bad"] + 1)) for r in chosen}, base


def score(documents: DataFrame, restorer: Restorer, marks: dict[str, float], base: float) -> DataFrame:
    """``documents`` with ``score``, the chance that a text is toxic, from 0 to 1.

    Each marking word speaks on its own: the score is one minus the product of their
    doubts.  A text without any, a null or an empty one has a share of the base rate.
    Other columns pass through; one named ``score`` is replaced.
    """
    rows = documents.drop("score")
    schema = T.StructType([*rows.schema, T.StructField("score", T.DoubleType())])
    model = documents.sparkSession.sparkContext.broadcast((restorer.cost, marks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Restorer.__new__(Restorer)
        own.cost, known = model.value
        own.decode = lru_cache(100_000)(own._decode)
        for batch in batches:
            scores = []
            for text in batch["text"]:
                doubt = 1 - base / 10
                for w in known.keys() & own.words(text.as_py(), known):
                    doubt *= 1 - known[w]
                scores.append(1 - doubt)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], schema.names)

    return rows.mapInArrow(run, schema)
