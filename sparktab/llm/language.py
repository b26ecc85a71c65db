"""Language identification with a string kernel.

Two texts are similar if they share many n-grams of one to three letters,
whatever their frequency (a blended-spectrum presence kernel, normalised by
the sizes of both sets).  Landmark texts approximate the kernel (Nyström), and
one ridge regression per language separates it from the rest.  The landmarks
fold into one weight per n-gram and language, so a portion of texts is scored
by one matrix product.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktab.llm.texts import LOWER, add_columns

#: Label of texts in no language.
UNDETERMINED = "und"
#: Bytes of text that are scored at once.
PORTION = 1 << 20

#: Letters a-z are 1 to 26, other alphabets' bytes follow, and everything else is 0.
SYMBOLS = np.zeros(256, np.int32)
SYMBOLS[97:123] = np.arange(1, 27)
SYMBOLS[128:] = np.arange(27, 155)
KINDS = 155


class Classifier(NamedTuple):
    """Known n-grams, and for every language the weight of each and whether the language's landmarks use it."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray
    used: np.ndarray


def _grams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Numbers of the 1-, 2- and 3-grams at each byte, the row of each byte, and which rows have a-z.

    Two separators after each text keep its n-grams apart from the next one's.
    """
    whole = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""),
                                        pa.scalar("", pa.large_string()), pa.scalar("\n\n", pa.large_string()))
    offsets = np.frombuffer(whole.buffers()[1], np.int64, len(whole) + 1)
    data = SYMBOLS[LOWER[np.frombuffer(whole.buffers()[2], np.uint8, offsets[-1])]]
    second, third = np.append(data[1:], 0), np.append(data[2:], [0, 0])
    pair = data * KINDS + second
    plain = np.concatenate(([0], np.cumsum((data > 0) & (data < 27))))[offsets]
    separators = np.concatenate([offsets[1:] - 1, offsets[1:] - 2])
    codes = [data, pair + KINDS, pair * KINDS + third + KINDS * (KINDS + 1)]
    for code in codes:
        code[separators] = 0
    return codes, np.repeat(np.arange(len(texts)), np.diff(offsets)), np.diff(plain) > 0


def _unknown(codes: list[np.ndarray], rows: np.ndarray, column_of: np.ndarray, width: int, n: int) -> np.ndarray:
    """How many different n-grams of each text are not known."""
    pairs = []
    for code in codes:
        new = np.flatnonzero((column_of[code] == width) & (code > 0))
        pairs.append(rows[new] * (1 << 32) + code[new])
    return np.bincount(np.unique(np.concatenate(pairs)) >> 32, minlength=n)


def _presence(codes: list[np.ndarray], rows: np.ndarray, column_of: np.ndarray, width: int, n: int) -> np.ndarray:
    """0/1 matrix of ``n`` texts and known n-grams; unknown n-grams share a last, dropped column."""
    present = np.zeros((n, width + 1), np.float32)
    cells, base = present.reshape(-1), rows * (width + 1)
    for code in codes:
        cells[base + column_of[code]] = 1
    return present[:, :width]


def _columns(grams: np.ndarray) -> np.ndarray:
    column_of = np.full(KINDS * (KINDS * (KINDS + 1) + 1), len(grams), np.int32)
    column_of[grams] = np.arange(len(grams))
    column_of[0] = len(grams)
    return column_of


def sample(docs: DataFrame, text: str, label: str, per_label: int, longest: int) -> DataFrame:
    """Up to ``per_label`` different texts of each label, of at most ``longest`` bytes, chosen by hash."""
    rows = docs.select(F.col(label).alias("label"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    rows = rows.where(F.col("label").isNotNull() & (F.octet_length("text") <= longest))
    order = Window.partitionBy("label").orderBy("hash")
    chosen = (rows.select("label", "hash").distinct().withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= per_label).drop("rank"))
    return rows.join(F.broadcast(chosen), ["label", "hash"]).groupBy("label", "hash").agg(F.min("text").alias("text"))


def fit(docs: DataFrame, text: str = "text", label: str = "lang", per_label: int = 256,
        landmarks_per_label: int = 64, longest: int = 1 << 16, ridge: float = 0.01) -> Classifier:
    """Learn the languages that ``label`` names from a bounded sample of labelled texts.

    The sample has at most ``per_label`` texts of up to ``longest`` bytes per
    language.  Rows without text or label are left out.  Without any labelled
    row the classifier knows no language.
    """
    rows = sorted(sample(docs, text, label, per_label, longest).collect())
    languages = sorted({r.label for r in rows})
    if not rows:
        return Classifier([], np.empty(0, np.int64), np.empty((0, 0), np.float32), np.empty((0, 0), np.float32))
    rank, marks = {}, []
    for i, r in enumerate(rows):
        rank[r.label] = rank.get(r.label, 0) + 1
        if rank[r.label] <= landmarks_per_label:
            marks.append(i)
    codes, where, _ = _grams(pa.array([rows[i].text for i in marks], pa.string()))
    pairs = np.unique(np.concatenate([where * (1 << 32) + code for code in codes]))
    grams = np.unique(pairs % (1 << 32))
    grams = grams[grams > 0]
    codes, where, _ = _grams(pa.array([r.text for r in rows], pa.string()))
    present = _presence(codes, where, _columns(grams), len(grams), len(rows))
    present /= np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
    landmarks = present[marks]
    near, among = (present @ landmarks.T).astype(np.float64), (landmarks @ landmarks.T).astype(np.float64)
    labelled = np.array([r.label for r in rows])[:, None] == np.array(languages)
    wanted = np.where(labelled, 1.0, -1.0)
    solved = np.linalg.solve(near.T @ near + ridge * (among + np.eye(len(marks))), near.T @ wanted)
    used = (landmarks.T @ labelled[marks].astype(np.float32) > 0).astype(np.float32)
    return Classifier(languages, grams, (landmarks.T @ solved).astype(np.float32), used)


def _predict(model: Classifier, column_of: np.ndarray, texts: pa.Array, familiar: bool = False) -> list:
    """Language and score of each text, and if wanted the share of its n-grams that the language's landmarks use."""
    n, width = len(texts), len(model.grams)
    codes, rows, lettered = _grams(texts)
    for i in np.flatnonzero(~lettered).tolist():
        lettered[i] = any(c.isalpha() for c in texts[i].as_py() or "")
    if not model.languages:
        return [pa.array([UNDETERMINED] * n), *[pa.array(np.zeros(n))] * (1 + familiar)]
    present = _presence(codes, rows, column_of, width, n)
    sizes = present.sum(axis=1)
    margin = (present @ model.weights) / np.sqrt(np.maximum(sizes, 1))[:, None]
    best = margin.argmax(axis=1)
    score = np.clip((margin[np.arange(n), best] + 1) / 2, 0, 1).astype(np.float64)
    names = np.array(model.languages, dtype=object)[best]
    names[~lettered] = UNDETERMINED
    found = [pa.array(names, pa.string()), pa.array(np.where(lettered, score, 0.0))]
    if familiar:
        shared = (present @ model.used)[np.arange(n), best].astype(np.float64)
        found.append(pa.array(shared / np.maximum(sizes + _unknown(codes, rows, column_of, width, n), 1)))
    return found


def _add_predictions(docs: DataFrame, model: Classifier, text: str, keep: list[str] | None, familiar: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        column_of = _columns(shared.value.grams)
        return lambda column: _predict(shared.value, column_of, column, familiar)

    fields = "lang_pred string, score double" + ", familiar double" * familiar
    return add_columns(docs, text, fields, start, keep, PORTION)


def identify(docs: DataFrame, model: Classifier, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), read from whole texts.

    A score above a half means that the language's own regression claims the
    text.  NULL and texts without letters are ``und`` with score 0.
    """
    return _add_predictions(docs, model, text, keep, False)


def drop_undetermined(docs: DataFrame, model: Classifier, text: str = "text", least_familiar: float = 0.5) -> DataFrame:
    """Keep documents that are in one of the learned languages; the columns stay as they are.

    A text goes if it has no letters, or if the landmarks of its best language
    use less than ``least_familiar`` of its different n-grams.  The score cannot
    tell: one language always fits best, also where all are strange.
    """
    taken = [c for c in docs.columns if c.lower() in ("lang_pred", "score", "familiar")]
    spare = {c: f"_{c}" for c in taken}
    found = _add_predictions(docs.withColumnsRenamed(spare), model, spare.get(text, text), None, True)
    kept = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("familiar") >= least_familiar))
    return kept.select(*(F.col(spare.get(c, c)).alias(c) for c in docs.columns))
