"""SentencePiece encoding and decoding with a unigram vocabulary.

A text is segmented into the pieces whose log scores have the largest sum.
The pieces are kept in a double-array trie, two flat arrays in which one step
along a byte is an addition and a comparison.  A portion of texts is encoded
as a whole: its distinct words walk the trie side by side, and the Viterbi
steps run over all words at once.  Words can be encoded by themselves because
a space only ever stands at the start of a piece.

Log scores are multiples of 1/1024, so sums are exact and equal segmentations
are recognised as ties; of those, the one with the longest last piece wins,
at every position.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from sparktab.llm.texts import add_columns, position

SPACE = "▁"
#: How much less an unknown character scores than the rarest piece.
UNKNOWN_PENALTY = 10
#: Shift of the ranks in Zipf's law.
ZIPF_SHIFT = 2.7
RESOLUTION = 1024
#: Distinct words that are encoded side by side.
BLOCK = 1 << 14


class Pieces(NamedTuple):
    """A vocabulary. ``texts`` holds the bytes that each id decodes to, with spaces as they are."""

    texts: list[bytes]
    scores: np.ndarray
    whole: np.ndarray
    bytes_from: int
    prefix: bool

    @property
    def unknown_score(self) -> float:
        return float(self.scores[self.whole].min()) - UNKNOWN_PENALTY


def read_pieces(path: str) -> Pieces:
    """Read a SentencePiece model file with byte fallback and without text normalisation.

    The scores of a unigram model are log probabilities.  Those of a BPE model
    only rank its pieces, so log probabilities are derived from the ranks by
    Zipf's law.
    """
    model = model_format.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    kind = model_format.ModelProto.SentencePiece
    if model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces:
        raise ValueError(f"{path} normalises texts, which is not supported")
    kinds = np.array([p.type for p in model.pieces])
    scores = np.array([p.score for p in model.pieces], dtype=np.float64)
    whole, coded = kinds == kind.NORMAL, np.flatnonzero(kinds == kind.BYTE)
    if len(coded) != 256 or coded[-1] - coded[0] != 255:
        raise ValueError(f"{path} has no byte fallback")
    if any(SPACE in p.piece.lstrip(SPACE) for p, w in zip(model.pieces, whole) if w):
        raise ValueError(f"{path} has pieces that span several words")
    if model.trainer_spec.model_type == model_format.TrainerSpec.BPE:
        rank = np.empty(whole.sum())
        rank[np.argsort(-scores[whole], kind="stable")] = np.arange(len(rank))
        share = 1 / (rank + ZIPF_SHIFT)
        scores[whole] = np.log(share / share.sum())
    texts = [p.piece.replace(SPACE, " ").encode() if w else b"" for p, w in zip(model.pieces, whole)]
    for i in range(256):
        texts[coded[0] + i] = bytes([i])
    return Pieces(texts, np.round(scores * RESOLUTION) / RESOLUTION, whole, int(coded[0]),
                  model.normalizer_spec.add_dummy_prefix)


class Trie(NamedTuple):
    """A double array: byte c leads from state s to t = base[s] + c if check[t] == s."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray


def double_array(pieces: Pieces) -> Trie:
    """Build the trie of all whole pieces; ``piece`` has the id that ends at a state, else -1."""
    children, ends = [{}], {}
    for i in np.flatnonzero(pieces.whole).tolist():
        node = 0
        for c in pieces.texts[i]:
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
            node = children[node][c]
        ends[node] = i
    size = 2 * len(children) + 1024
    used = bytearray(size)
    used[0] = 1
    base, check, piece = (np.full(size, fill, np.int32) for fill in (0, -1, -1))
    waiting = [(0, 0)]
    for node, state in waiting:
        codes = sorted(children[node])
        if node in ends:
            piece[state] = ends[node]
        if not codes:
            continue
        free = used.find(0, codes[0] + 1)
        while any(used[free - codes[0] + c] for c in codes):
            free = used.find(0, free + 1)
        base[state] = free - codes[0]
        for c in codes:
            target = free - codes[0] + c
            used[target], check[target] = 1, state
            waiting.append((children[node][c], target))
    return Trie(base, check, piece)


def spaced_words(texts: pa.Array, prefix: bool) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before each run of spaces: the words, and each text's first word.

    The words of a text, put together, are the text itself after the leading
    space that ``prefix`` adds.  The visible space character counts as a
    space.  NULL and empty texts have no words.
    """
    texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " ")
    if prefix:
        texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(
            pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string())))
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    blank = data == 32
    begins = blank.copy()
    begins[1:] &= ~blank[:-1]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data))
    return words, np.searchsorted(starts, offsets)


def _segment(pieces: Pieces, trie: Trie, words: pa.Array) -> pa.Array:
    """Best pieces of each word, as lists of ids."""
    offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1, 8 * words.offset)
    text = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets, n = offsets - offsets[0], len(text)
    if not n:
        return pa.array([[]] * len(words), pa.list_(pa.int32()))
    begins = np.flatnonzero((text & 0xC0) != 0x80)
    sizes = np.diff(np.append(begins, n))
    end_of_word = np.repeat(offsets[1:], np.diff(offsets))[begins]
    # All pieces that start at a character; `single` marks characters that are pieces themselves.
    single, found = np.zeros(len(begins), bool), []
    at, state, step = np.arange(len(begins)), np.zeros(len(begins), np.int32), 0
    while len(at):
        target = trie.base[state] + text[begins[at] + step]
        walks = trie.check[target] == state
        at, state, step = at[walks], target[walks], step + 1
        piece = trie.piece[state]
        ended = piece >= 0
        found.append((begins[at[ended]], np.full(ended.sum(), step), piece[ended]))
        single[at[ended & (sizes[at] == step)]] = True
        more = begins[at] + step < end_of_word[at]
        at, state = at[more], state[more]
    found.append((begins[~single], sizes[~single], np.full((~single).sum(), -1)))
    start, size, piece = (np.concatenate(x) for x in zip(*found))
    end = start + size
    # A position inside no piece separates the text into stretches that are solved by themselves.
    inside = np.cumsum(np.bincount(start + 1, minlength=n + 1) - np.bincount(end, minlength=n + 1)) > 0
    head = np.maximum.accumulate(np.where(inside, 0, np.arange(n + 1)))
    step = start - head[start]
    order = np.argsort(step, kind="stable")
    start, end, piece = start[order], end[order], piece[order]
    score = np.where(piece >= 0, pieces.scores[piece], pieces.unknown_score)
    best, last = np.where(inside, -np.inf, 0.0), np.zeros(n + 1, np.int64)
    total = np.full(n + 1, -np.inf)
    turns = np.append(np.flatnonzero(np.diff(step[order], prepend=-1)), len(order))
    for a, b in zip(turns[:-1].tolist(), turns[1:].tolist()):
        to, candidate = end[a:b], best[start[a:b]] + score[a:b]
        better = np.flatnonzero(candidate > total[to])
        to = to[better]
        total[to], last[to] = candidate[better], a + better
        best[to] = np.where(inside[to], total[to], 0.0)
    # Follow the best pieces back from the end of every stretch at once.
    chosen, at = [], np.flatnonzero(~inside[1:]) + 1
    while len(at):
        taken = last[at]
        chosen.append(taken)
        at = start[taken]
        at = at[inside[at]]
    chosen = np.concatenate(chosen)
    chosen = chosen[np.argsort(start[chosen])]
    ids, starts = piece[chosen], start[chosen]
    counts = np.where(ids >= 0, 1, end[chosen] - starts)
    first = np.repeat(np.cumsum(counts) - counts, counts)
    every = np.repeat(ids, counts)
    spelled = np.repeat(starts, counts) + np.arange(len(every)) - first
    every = np.where(every >= 0, every, pieces.bytes_from + text[spelled])
    cuts = np.searchsorted(np.repeat(starts, counts), offsets)
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(every, pa.int32()))


def _encode(pieces: Pieces, trie: Trie, texts: pa.Array) -> list:
    words, first = spaced_words(texts, pieces.prefix)
    coded = words.dictionary_encode()
    known = [_segment(pieces, trie, coded.dictionary[i:i + BLOCK]) for i in range(0, len(coded.dictionary), BLOCK)]
    lists = pc.take(pa.concat_arrays(known or [pa.array([], pa.list_(pa.int32()))]), coded.indices)
    offsets = lists.offsets.to_numpy()
    return [pa.ListArray.from_arrays(pa.array(offsets[first] - offsets[0], pa.int32()), lists.flatten(),
                                     mask=pc.is_null(texts) if texts.null_count else None)]


def encode(docs: DataFrame, model: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``piece_ids``, the ids of each text's best segmentation.

    Characters outside the vocabulary become one id per UTF-8 byte.  NULL
    gives NULL, an empty text an empty list.  ``model`` is a file that the
    driver can read.
    """
    pieces = read_pieces(model)
    shared = docs.sparkSession.sparkContext.broadcast((pieces, double_array(pieces)))
    return add_columns(docs, text, "piece_ids array<int>",
                       lambda: lambda column: _encode(*shared.value, column), keep)


def decoded(pieces: Pieces, ids: pa.Array) -> pa.Array:
    """Texts of lists of ids; bytes that form no character become the replacement character."""
    flat = pc.take(pa.array(pieces.texts, pa.large_binary()), pc.list_flatten(ids))
    ends = np.concatenate(([0], np.cumsum(pc.binary_length(flat).to_numpy())))
    data = (flat.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
    rows = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())))
    texts = []
    for a, b, there in zip(ends[rows[:-1]].tolist(), ends[rows[1:]].tolist(), ids.is_valid().to_pylist()):
        body = data[a:b].decode("utf-8", "replace")
        texts.append((body[1:] if pieces.prefix and body[:1] == " " else body) if there else None)
    return pa.array(texts, pa.string())


def encode_and_decode(docs: DataFrame, model: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``piece_ids`` and ``decoded``, as `encode` and `decode` do, in one pass over the texts."""
    pieces = read_pieces(model)
    shared = docs.sparkSession.sparkContext.broadcast((pieces, double_array(pieces)))

    def both(texts: pa.Array) -> list:
        ids = _encode(*shared.value, texts)
        return [*ids, decoded(shared.value[0], ids[0])]

    return add_columns(docs, text, "piece_ids array<int>, decoded string", lambda: both, keep)


def same_text(text: str = "text") -> Column:
    """Whether ``decoded`` is the text; a visible space character comes back as a space."""
    return F.col("decoded").eqNullSafe(F.replace(text, F.lit(SPACE), F.lit(" ")))


def decode(encoded: DataFrame, model: str, ids: str = "piece_ids") -> DataFrame:
    """Add ``decoded``, the text that the ids stand for, without the leading space that encoding adds.

    NULL gives NULL.  Decoding an encoded text returns it, but for visible
    space characters, which come back as spaces.
    """
    pieces = read_pieces(model)
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)
    names = [f"c{i}" for i in range(len(encoded.columns))]
    kept = [i for i, c in enumerate(encoded.columns) if c.lower() != "decoded"]

    @F.arrow_udf("string")
    def text_of(column: pa.Array) -> pa.Array:
        return decoded(shared.value, column)

    return encoded.toDF(*names).select(*(F.col(names[i]).alias(encoded.columns[i]) for i in kept),
                                       text_of(names[position(encoded, ids)]).alias("decoded"))
