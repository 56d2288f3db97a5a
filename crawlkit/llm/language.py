"""Language identification by unigram pieces, summed over all segmentations of each word."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

WORD = re.compile(r"[^\W\d_]+")
#: Longer runs of letters are scored in parts of this length.
PART = 48


def read_pieces(tokenizer_dir: str | None = None) -> list[str]:
    """Text pieces of the public 32k vocabulary in ``tokenizer_dir`` (default: ``TOKENIZER_DIR``)."""
    import sentencepiece

    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters with the vocabulary's word-start mark, long runs in parts."""
    words = WORD.findall((text or "").lower())
    if not any(map(str.isalpha, words)) and not any(c.isalpha() for w in words for c in w):
        return []
    return ["▁" + w for w in words] if all(len(w) < PART for w in words) else [
        ("" if at else "▁") + w[at : at + PART] for w in words for at in range(0, len(w), PART)]


class Segmenter:
    """Forward sums over all ways to cut words into pieces, for many words and languages at once.

    ``table`` has a row of probabilities for each piece and a last row for characters that
    no piece covers.
    """

    def __init__(self, pieces: list[str], table: np.ndarray):
        self.id = {p: i for i, p in enumerate(pieces)}
        self.longest = max(map(len, pieces), default=1)
        self.table = np.vstack([table, np.zeros(table.shape[1])])
        self.rare, self.none = len(pieces), len(pieces) + 1

    def _spans(self, words: list[str], length: int) -> dict[tuple[int, int], np.ndarray]:
        get, spans = self.id.get, {}
        for i in range(1, length + 1):
            for j in range(max(0, i - self.longest), i):
                missing = self.rare if j == i - 1 else self.none
                ids = np.fromiter((get(w[j:i], missing) for w in words), np.int32, len(words))
                if missing == self.rare or (ids != missing).any():
                    spans[j, i] = ids
        return spans

    def _forward(self, spans: dict, length: int, n: int) -> list[np.ndarray]:
        sums = [np.ones((n, self.table.shape[1]))]
        for i in range(1, length + 1):
            sums.append(sum(sums[j] * self.table[ids] for j in range(max(0, i - self.longest), i)
                            if (ids := spans.get((j, i))) is not None))
        return sums

    def log_probability(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        out = np.empty((len(words), self.table.shape[1]))
        by_length = defaultdict(list)
        for at, w in enumerate(words):
            by_length[len(w)].append(at)
        for length, places in by_length.items():
            own = [words[i] for i in places]
            out[places] = np.log(self._forward(self._spans(own, length), length, len(own))[-1])
        return out

    def expected_counts(self, counts: Counter) -> np.ndarray:
        """How often each piece is expected in the counted words, over all segmentations (one language)."""
        found = np.zeros(len(self.table))
        by_length = defaultdict(list)
        for w in counts:
            by_length[len(w)].append(w)
        for length, own in by_length.items():
            spans = self._spans(own, length)
            ahead = self._forward(spans, length, len(own))
            back = [np.zeros((len(own), 1)) for _ in range(length)] + [np.ones((len(own), 1))]
            for (j, i) in sorted(spans, key=lambda x: -x[0]):
                back[j] = back[j] + self.table[spans[j, i]] * back[i]
            times = np.array([counts[w] for w in own])[:, None] / ahead[-1]
            for (j, i), ids in spans.items():
                found += np.bincount(ids, (ahead[j] * self.table[ids] * back[i] * times)[:, 0], len(found))
        return found[:-1]


def train(labelled: DataFrame, pieces: list[str], docs_per_language: int = 2000) -> tuple[list[str], np.ndarray]:
    """Languages and per-language piece probabilities from ``labelled(doc_id, text, lang)``.

    Fits on about ``docs_per_language`` documents of each language, chosen by a hash of
    doc_id over the whole table.  Starts from equal probabilities that halve with every
    character and counts the pieces expected over all segmentations.  Rows without text or
    lang are left out.
    """
    spark = labelled.sparkSession
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = dict(rows.groupBy("lang").count().collect())  # one number for each language
    if not sizes:
        return [], np.ones((len(pieces) + 1, 0))
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, docs_per_language / n)]), F.col("lang"))
    chosen = rows.where(F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1 << 20)) < share * (1 << 20))
    start = np.array([4.0 ** -len(p) for p in pieces] + [1e-6])[:, None]
    model = spark.sparkContext.broadcast((pieces, start))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(Counter)
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                counts[lang.as_py()].update(words_of(text.as_py()))
        cut = Segmenter(*model.value) if counts else None
        for lang, own in counts.items():
            found = cut.expected_counts(own)
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(found[at])], ["lang", "piece", "n"])

    found = chosen.select("text", "lang").mapInArrow(run, "lang string, piece long, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(found["lang"].unique())
    table = np.full((len(pieces) + 1, len(langs)), 0.01)
    table[found["piece"], [langs.index(x) for x in found["lang"]]] += found["n"]
    return langs, table / table.sum(0)


def identify(documents: DataFrame, langs: list[str], table: np.ndarray, pieces: list[str]) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` from the whole ``text`` of each row.

    ``score`` is the language's posterior probability, all languages being equally likely
    beforehand; equal scores give the first language by name.  A text that is null or has
    no letter, or any text when no language was learned, gets ``und`` with score 0.
    All other columns pass through; columns that already have these two names are replaced.
    """
    model = documents.sparkSession.sparkContext.broadcast((pieces, table))
    rows = documents.drop("lang_pred", "score")
    schema = T.StructType([*rows.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = Segmenter(*model.value)
        place: dict[str, int] = {}
        known = np.empty((0, len(langs)))
        for batch in batches:
            if len(place) > 400_000:  # bounds the memory for words seen before
                place, known = {}, known[:0]
            names, scores = [], []
            for at in range(0, batch.num_rows, 500):
                texts = [words_of(x.as_py()) if langs else [] for x in batch["text"].slice(at, 500)]
                if new := list({w for t in texts for w in t if w not in place}):
                    place.update(zip(new, range(len(place), len(place) + len(new))))
                    known = np.vstack([known, cut.log_probability(new)])
                for t in texts:
                    if not t:
                        names.append("und")
                        scores.append(0.0)
                        continue
                    total = known[np.fromiter(map(place.__getitem__, t), np.int64, len(t))].sum(0)
                    best = int(total.argmax())
                    names.append(langs[best])
                    scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], schema.names)

    return rows.mapInArrow(run, schema)
