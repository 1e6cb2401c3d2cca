"""Document quality from a linear-chain conditional random field over lines.

The field labels every line good or bad from the form of the line and of its neighbours;
forward-backward marginals, weighted by line length, add up to the quality of a document.
It is fitted on a bounded sample of labelled documents, on the Spark driver; scoring reads
every line of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from attrition.session import bound_text_batches
from attrition.sources.tables import read_table

#: Labelled documents to fit on.
FIT_DOCUMENTS = 4000

SYMBOLS = b"#*$%&|<>{}[]=~^_\\"
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
OWN = 9


def own_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features and byte lengths of the lines that hold a word, each line by itself."""
    rows, lengths, seen = [], [], set()
    for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"):
        words = line.split()
        n = len(words)
        if not n:
            continue
        size = len(line)
        letters = size - len(line.translate(None, LETTERS))
        rows.append((
            min(1.0, (size - len(line.translate(None, SYMBOLS))) / n),
            (size - len(line.translate(None, UPPER))) / max(letters, 1),
            min(1.0, line.count(b"!") / n),
            sum(map(eq, words, words[1:])) / n,
            1 - len(set(words)) / n,
            letters / size,
            min(2.0, size / n / 10),
            np.log1p(n) / 5,
            float(line in seen),
        ))
        lengths.append(size)
        seen.add(line)
    return np.array(rows, np.float64).reshape(-1, OWN), np.array(lengths, np.float64)


def with_neighbours(own: np.ndarray) -> np.ndarray:
    """Features of lines in order: own, previous and next line's, at either end, bias."""
    pad = np.zeros((1, OWN))
    before, after = np.vstack([pad, own])[:-1], np.vstack([own, pad])[1:]
    ends = np.zeros((len(own), 3))
    ends[:1, 0], ends[-1:, 1], ends[:, 2] = 1, 1, 1
    return np.hstack([own, before, after, ends])


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """All features and the byte lengths of the lines that hold a word."""
    own, lengths = own_features(text)
    return with_neighbours(own), lengths


@F.pandas_udf(BinaryType())
def packed_features(texts: pd.Series) -> pd.Series:
    """Each text's own line features as 64-bit floats."""
    return pd.Series([own_features(t)[0].tobytes() for t in texts], dtype=object)


def marginals(score: np.ndarray, step: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``score[d, t]`` is the log-odds of good for line t of chain d, ``step`` the 2 x 2 log
    weights of neighbouring labels, ``length`` the lines per chain.  Returns P(label) per
    line and the expected label pairs summed over all chains.
    """
    chains, most = score.shape
    emit = np.stack([np.zeros_like(score), score], axis=2)
    emit = np.exp(emit - emit.max(axis=2, keepdims=True))
    move = np.exp(step - step.max())
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    inside = np.arange(most) < length[:, None]
    for t in range(most):
        now = emit[:, t] * (ahead[:, t - 1] @ move if t else 1.0)
        ahead[:, t] = now / now.sum(1, keepdims=True)
    for t in range(most - 2, -1, -1):
        now = (emit[:, t + 1] * back[:, t + 1]) @ move.T
        back[:, t] = np.where(inside[:, t + 1, None], now / now.sum(1, keepdims=True), 1.0)
    label = ahead * back
    label /= label.sum(2, keepdims=True)
    pairs = ahead[:, :-1, :, None] * move * (emit[:, 1:] * back[:, 1:])[:, :, None, :]
    pairs /= np.maximum(pairs.sum((2, 3), keepdims=True), 1e-300)
    return label, (pairs * inside[:, 1:, None, None]).sum((0, 1))


def fit_field(chains: list[np.ndarray], labels: np.ndarray, rounds: int = 400, penalty: float = 1e-4) -> dict[str, np.ndarray]:
    """Maximum-likelihood weights by Adam; every line of a chain bears its document's label.

    Chains are padded to the longest among those of up to twice their length, so a few long
    ones take no room in the others.
    """
    lengths = np.array([len(c) for c in chains])
    doublings = np.ceil(np.log2(lengths))
    batches, pairs = [], np.zeros((2, 2))
    for size in np.unique(doublings):
        own = np.flatnonzero(doublings == size)
        length = lengths[own]
        x = np.zeros((len(own), length.max(), chains[0].shape[1]))
        for row, k in zip(x, own):
            row[: lengths[k]] = chains[k]
        inside = (np.arange(x.shape[1]) < length[:, None]).astype(float)
        batches.append((x, length, inside, labels[own, None] * inside))
    for label in (0, 1):
        pairs[label, label] = (lengths[labels == label] - 1).sum()
    weights = np.zeros(chains[0].shape[1] + 4)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for k in range(1, rounds + 1):
        slope = np.append(np.zeros(len(weights) - 4), pairs.ravel())
        for x, length, inside, truth in batches:
            label, expected = marginals(x @ weights[:-4], weights[-4:].reshape(2, 2), length)
            slope[:-4] += np.einsum("dt,dtf->f", truth - label[:, :, 1] * inside, x)
            slope[-4:] -= expected.ravel()
        slope = slope / lengths.sum() - penalty * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights += 0.2 * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
    return {"line": weights[:-4], "step": weights[-4:].reshape(2, 2)}


def fit_quality(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS) -> dict[str, np.ndarray] | None:
    """Fit on up to ``documents`` rows of ``labels`` (doc_id, quality), chosen by a hash of the key.

    Tasks turn texts into line features; only these are collected.  Null labels teach nothing.
    Texts without a word teach how good such texts are; where few are labelled, that leans towards
    the share of good documents.  If all other texts are of one class, or there are none, there is
    no model.
    """
    bound_text_batches(docs.sparkSession)
    chosen = labels.dropna(subset=["doc_id", "quality"]).select("doc_id", "quality").distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "quality").limit(documents)
    rows = docs.join(F.broadcast(chosen), "doc_id").select(packed_features(F.coalesce("text", F.lit(""))).alias("lines"), "quality").collect()
    made = [(with_neighbours(np.frombuffer(r["lines"], np.float64).reshape(-1, OWN)), r["quality"]) for r in rows]
    blank = [y for x, y in made if not len(x)]
    lined = [(x, y) for x, y in made if len(x)]
    if len({y for _, y in lined}) < 2:
        return None
    share = np.mean([y for _, y in made])
    field = fit_field([x for x, _ in lined], np.array([y for _, y in lined]))
    return field | {"blank": (sum(blank) + share) / (len(blank) + 1)}


def score_text(text: str | None, model: dict[str, np.ndarray]) -> float:
    """Length-weighted probability that the lines are good; for a text without words, what such texts were labelled."""
    x, size = line_features(text)
    if not len(x):
        return float(model["blank"])
    label, _ = marginals((x @ model["line"])[None], model["step"], np.array([len(x)]))
    return float(np.clip(label[0, :, 1] @ size / size.sum(), 0, 1))


def quality_score(text: Column, model: dict[str, np.ndarray] | None) -> Column:
    """Column of scores from 0 (bad) to 1 (good); 0.5 throughout without a model."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([score_text(t, model) for t in texts], dtype="float64")

    return score(F.coalesce(text, F.lit("")))


def held_out(key: Column) -> Column:
    """A third of the keys, by checksum, never used for fitting."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def documents_by_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and prediction of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id")))
    model = fit_quality(docs, labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
