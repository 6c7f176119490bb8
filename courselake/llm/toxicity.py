"""Toxic spans and document scores from a linear-chain conditional random field.

The field tags every token of a text as toxic or clean from hashed features of the token and from
its neighbours' tags. Token labels for training come from labelled documents: a word is a cue when
toxic documents use it in many different contexts and clean ones hardly ever, and a cue inside a
toxic document is a toxic token. Forward-backward marginals give the toxic tokens' offsets, and
their sum of squares a document score, calibrated on the documents' labels.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm.common import read_table

TOKEN = re.compile(r"\w+")
BUCKETS = 1 << 16
REMEMBERED = 400_000
_FLOOR = 1e-3


def token_features(token: str) -> list[int]:
    """Hashed features: bias, word, its first 4 and last 4 letters."""
    token = token.lower()
    return [0, *(1 + zlib.crc32(f.encode("utf-8", "surrogatepass")) % (BUCKETS - 1)
                 for f in ("w" + token, "p" + token[:4], "s" + token[-4:]))]


@dataclass
class ToxicityModel:
    weights: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS))
    #: Weight of following a token of the tag in the row by one of the tag in the column.
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    slope: float = 0.0
    offset: float = -5.0
    _odds: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_odds": {}}

    def _token_odds(self, token: str) -> float:
        odds = self._odds.get(token)
        if odds is None:
            odds = float(np.exp(np.clip(self.weights[token_features(token)].sum(), -30, 30)))
            if len(self._odds) >= REMEMBERED:
                self._odds.clear()
            if len(token) <= 64:
                self._odds[token] = odds
        return odds

    def marginals(self, tokens: list[str], first: np.ndarray) -> np.ndarray:
        """Probability of the toxic tag for every token; ``first`` marks where texts begin."""
        known = self._odds.get
        odds = np.array([o if (o := known(t)) is not None else self._token_odds(t) for t in tokens])
        return chain_marginals(odds, first, np.exp(self.moves))

    def judge(self, texts: list[str | None]) -> list[tuple[float, list[dict[str, int]]]]:
        """Score and toxic spans of every text."""
        lists = [TOKEN.findall(t or "") for t in texts]
        sizes = np.array([len(x) for x in lists], int)
        starts = np.concatenate([[0], np.cumsum(sizes)]).astype(int)
        first = np.zeros(starts[-1], bool)
        first[starts[:-1][sizes > 0]] = True
        toxic = self.marginals([t for x in lists for t in x], first) if starts[-1] else np.zeros(0)
        mass = np.diff(np.concatenate([[0], np.cumsum(toxic ** 2)])[starts])
        scores = 1 / (1 + np.exp(-(self.slope * np.log(_FLOOR + mass) + self.offset)))
        spans: list[list[dict[str, int]]] = [[] for _ in texts]
        hits = np.flatnonzero(toxic >= 0.5)
        for i in np.unique(np.searchsorted(starts, hits, "right") - 1):
            at = [m.span() for m in TOKEN.finditer(texts[i])]
            spans[i] = _runs(at, hits[(hits >= starts[i]) & (hits < starts[i + 1])] - starts[i])
        return [(float(s), found) for s, found in zip(scores, spans)]


def _runs(at: list[tuple[int, int]], hits: np.ndarray) -> list[dict[str, int]]:
    """Offsets of toxic tokens, neighbours joined."""
    runs = []
    for k, hit in enumerate(hits):
        if k and hit == hits[k - 1] + 1:
            runs[-1]["end"] = at[hit][1]
        else:
            runs.append({"start": at[hit][0], "end": at[hit][1]})
    return runs


def _sweep(odds: np.ndarray, edge: np.ndarray, step: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """Solve message[t] = (step01 + step11 x) / (step00 + step10 x), x = odds[t-1] message[t-1], from left to right.

    At an edge x is 0. All positions are updated at once; then only those whose left neighbour
    still moved. A change travels one position a sweep and fades, so few sweeps reach few positions.
    """
    def update(x: np.ndarray) -> np.ndarray:
        return (step[0, 1] + step[1, 1] * x) / (step[0, 0] + step[1, 0] * x)

    message = np.full(len(odds), step[0, 1] / step[0, 0])
    todo = np.flatnonzero(~edge)
    while len(todo):
        new = update(odds[todo - 1] * message[todo - 1])
        moved = np.abs(new - message[todo]) > tolerance * new
        message[todo] = new
        todo = todo[moved] + 1
        todo = todo[todo < len(odds)]
        todo = todo[~edge[todo]]
    return message


def chain_marginals(odds: np.ndarray, first: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Forward-backward marginals of the second tag for chains laid end to end, a clean token before and after each.

    ``odds`` are the tokens' own odds for the second tag, ``moves`` the weights between tags.
    """
    forward = _sweep(odds, first, moves)
    last = np.append(first[1:], True)
    backward = _sweep(odds[::-1], last[::-1], moves.T)[::-1]
    joint = odds * forward * backward
    return joint / (1 + joint)


def find_cues(texts: list[list[str]], toxic: np.ndarray, contexts: int = 12, lift: float = 20.0) -> set[str]:
    """Words that toxic texts use after many different words and clean texts hardly ever."""
    after: dict[str, set[str]] = defaultdict(set)
    used = defaultdict(lambda: [0, 0])
    for tokens, label in zip(texts, toxic):
        for word in set(tokens):
            used[word][label] += 1
        if label:
            for word, left in zip(tokens[1:], tokens):
                after[word].add(left)
    n = np.bincount(toxic, minlength=2)
    need = min(contexts, max(2, n[1] // 4))
    return {w for w, left in after.items() if len(left) >= need
            and used[w][1] / n[1] >= lift * (used[w][0] + 0.5) / (n[0] + 1)}


def fit_field(texts: list[str], toxic: np.ndarray, prior: float | None = None, steps: int = 60, reach: int = 7) -> ToxicityModel:
    """Fit the field on windows of ``2 * reach + 1`` tokens around cues and at random places, then calibrate it.

    ``prior`` is the share of toxic texts in the labelled data, where the sample has another. Texts
    without any word teach nothing but that share.
    """
    model = ToxicityModel()
    if len(texts) == 0 or toxic.min() == toxic.max():
        model.offset = 5.0 if len(texts) and toxic.min() else -5.0
        return model
    rng = np.random.default_rng(5)
    lists = [TOKEN.findall(t.lower()) for t in texts]
    cues = find_cues(lists, toxic)
    windows, marks = [], []
    for tokens, label in zip(lists, toxic):
        places = [i for i, t in enumerate(tokens) if t in cues][:5] + (rng.integers(0, len(tokens), 3).tolist() if tokens else [])
        for at in places:
            part = tokens[max(0, at - reach):at + reach + 1]
            windows.append(part)
            marks.append([label and t in cues for t in part])
    if not windows:
        share = prior or toxic.mean()
        model.offset = float(np.log(share / (1 - share)))
        return model
    number = {t: i for i, t in enumerate({t: None for w in windows for t in w})}
    table = np.array([token_features(t) for t in number]).reshape(-1, 4)
    which = np.array([number[t] for w in windows for t in w], int)
    truth = np.array([m for w in marks for m in w], float)
    first = np.zeros(len(which), bool)
    first[np.cumsum([0] + [len(w) for w in windows[:-1] if w])[:]] = True
    model.weights[0] = -3.0
    follows = ~first
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[:-1][follows[1:]].astype(int), truth[1:][follows[1:]].astype(int)), 1)
    squares, pair_squares = np.full(BUCKETS, 1e-6), np.full((2, 2), 1e-6)
    for _ in range(steps):
        odds = np.exp(np.clip(model.weights[table].sum(1), -30, 30))[which]
        moves = np.exp(model.moves)
        forward, last = _sweep(odds, first, moves), np.append(first[1:], True)
        backward = _sweep(odds[::-1], last[::-1], moves.T)[::-1]
        joint = odds * forward * backward
        slope = np.bincount(which, truth - joint / (1 + joint), len(number))
        grown = np.bincount(table.ravel(), np.repeat(slope, 4), BUCKETS) - 0.02 * model.weights
        squares += grown ** 2
        model.weights += 0.5 * grown / np.sqrt(squares)
        # Expected moves: weight of each pair of tags given the messages from both sides.
        left, right = (odds * forward)[:-1][follows[1:]], (odds * backward)[1:][follows[1:]]
        pairs = np.stack([moves[0, 0] * np.ones_like(left), moves[0, 1] * right, moves[1, 0] * left, moves[1, 1] * left * right])
        expected = (pairs / pairs.sum(0)).sum(1).reshape(2, 2)
        change = seen - expected - 0.1 * model.moves
        pair_squares += change ** 2
        model.moves += 0.1 * change / np.sqrt(pair_squares)
    _calibrate(model, texts, toxic, prior)
    return model


def _calibrate(model: ToxicityModel, texts: list[str], toxic: np.ndarray, prior: float | None) -> None:
    """Logistic regression of the label on the log of the toxic mass, by Newton steps."""
    model.slope, model.offset = 1.0, 0.0
    scores = np.clip([s for s, _ in model.judge(texts)], 1e-12, 1 - 1e-12)
    x = np.column_stack([np.log(scores / (1 - scores)), np.ones(len(texts))])
    share = toxic.mean()
    weight = np.where(toxic == 1, (prior or share) / share, (1 - (prior or share)) / (1 - share))
    line = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ line))
        slope = x.T @ (weight * (toxic - p)) - 1e-3 * line
        line += np.linalg.solve(x.T @ (x * (weight * p * (1 - p))[:, None]) + 1e-3 * np.eye(2), slope)
    model.slope, model.offset = max(0.0, float(line[0])), float(line[1])


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         label_col: str = "toxic", sample_rows: int = 3000, longest: int = 50_000) -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled documents, a third of them toxic if there are so many.

    Only documents of up to ``longest`` characters serve as examples, so the sample's size is
    bounded too; scoring has no such limit. Null labels, ids and texts are left out.
    """
    known = labels.select(labels[id_col].alias("doc_id"), labels[label_col].cast("int").alias("toxic")).where(
        "doc_id is not null and toxic in (0, 1)")
    sizes = dict(known.groupBy("toxic").count().collect())
    order = [F.xxhash64("doc_id", F.lit("toxicity")), "doc_id"]
    parts = [known.where(F.col("toxic") == tag).orderBy(*order).limit(rows)
             for tag, rows in ((1, sample_rows // 3), (0, sample_rows - sample_rows // 3))]
    sample = parts[0].unionByName(parts[1])
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text")).where(F.length("text") <= longest)
    rows = sorted(map(tuple, texts.join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic")
                      .limit(2 * sample_rows).collect()))
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    return fit_field([r[1] for r in rows], np.array([r[2] for r in rows], int), share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   keep: list[Column] | None = None) -> DataFrame:
    """``doc_id``, the ``keep`` columns, ``score`` and toxic ``spans`` (code-point offsets) of every whole text.

    Null texts count as empty and get the score of a text without toxic tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(docs[id_col].alias("doc_id"), *(keep or []), docs[text_col].alias("text"))
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    names = [*rows.columns[:-1], "score", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = shared.value.judge(part.column(part.num_columns - 1).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array([f[0] for f in found], pa.float64()),
                                                  pa.array([f[1] for f in found], spans)], names)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{schema}, score double, spans array<struct<start: int, end: int>>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is marked held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = train_toxicity_model(docs, labels.where(~held_out))
    return score_toxicity(docs, model, keep=[held_out.alias("held_out")]).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
