"""Quality rules under weak supervision.

Each rule votes good, bad or abstains on a document.  Expectation-maximisation over the
counts of all vote patterns in the corpus estimates how each rule votes on good and on bad
documents, and the posterior probability of being good replaces the demand that every rule
must pass.  Only vote patterns and their counts (at most 3 to the number of rules) reach
the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from attrition.llm.words import words_of
from attrition.session import bound_text_batches
from attrition.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
#: Bytes of ASCII letters and of all characters beyond ASCII.
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
#: First bytes of three-byte characters, as in all scripts that don't part words by spaces.
WIDE = bytes(range(224, 240))
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: What is believed of a rule before any vote, as counts of documents on which it abstains, votes bad
#: and votes good: first good documents, then bad ones.  A few real votes outweigh it.
BELIEF = np.array([[1.0, 0.1, 1.0], [1.0, 1.0, 1.0]])
#: Share of good documents assumed before any vote; fixed, so that a clean corpus isn't split in two.
GOOD_SHARE = 0.8

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_shouts", "n_word_bytes", "n_bare", "n_stutters", "n_wide")


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more in the text."""
    n = len(words)
    if n < 4:
        return 0
    ids: dict[bytes, int] = {}
    seq = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, n)
    pairs = np.unique(seq[:-1] * len(ids) + seq[1:], return_inverse=True)[1]
    _, inverse, counts = np.unique(pairs[:-1] * len(ids) + seq[2:], return_inverse=True, return_counts=True)
    at = np.flatnonzero(counts[inverse] > 1)
    covered = np.zeros(n, bool)
    for k in range(3):
        covered[at + k] = True
    return int(covered.sum())


def text_stats(text: str | None) -> tuple[int, ...]:
    """The fields of STATS for one text; a null text has no words."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = words_of(text)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    in_words = sum(map(len, words))
    return (
        len(words),
        len(text or "") - (len(raw) - in_words),
        sum(raw.count(c) for c in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(raw) - len(raw.translate(None, UPPER)),
        len(raw) - len(raw.translate(None, LETTERS)),
        raw.count(b"!!"),
        in_words,
        sum(len(w) == 1 and not w.isalnum() for w in words),
        sum(map(eq, words, words[1:])),
        len(raw) - len(raw.translate(None, WIDE)),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in STATS]))
def stats_of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame([text_stats(t) for t in texts], columns=STATS, dtype="int64")


def votes(s: Column) -> dict[str, Column]:
    """One vote per rule: 1 good, 0 bad, -1 abstains.  Shares of nothing abstain.

    A rule that looks for one kind of damage says nothing about texts without it, so it
    votes bad or abstains; only the rules on word forms also vote good.
    """
    words, letters, lines = (F.nullif(s[x], F.lit(0)) for x in ("n_words", "n_letters", "n_lines"))

    def bad_above(share: Column, limit: float, least_words: int = 20) -> Column:
        return F.when((share > limit) & (words >= least_words), 0).otherwise(-1)

    unparted = s["n_wide"] > 0.2 * s["word_chars"]  # its pieces are no words
    prose = s["n_letters"] / F.nullif(s["n_word_bytes"], F.lit(0))
    return {
        "symbols": bad_above(s["n_symbols"] / words, 0.1),
        "bare_symbols": bad_above(s["n_bare"] / words, 0.1),
        "repeats": bad_above(s["n_repeat_words"] / words, MAX_REPEAT_PERCENT / 100, MIN_WORDS),
        "stutters": bad_above(s["n_stutters"] / words, 0.2),
        "capitals": bad_above(s["n_upper"] / letters, 0.4),
        "shouting": bad_above(s["n_shouts"] / words, 0.1),
        "same_lines": bad_above(s["n_dup_lines"] / lines, 0.5, MIN_WORDS),
        "letters": F.when(prose > 0.7, 1).when((prose < 0.5) & (words >= 20), 0).otherwise(-1),
        "word_length": F.when((s["word_chars"] / words).between(3, 12), 1).when((words >= 20) & ~unparted, 0).otherwise(-1),
    }


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation on vote patterns (rows of -1, 0, 1) and how often each occurs.

    Returns the posterior probability of good per pattern and each rule's accuracy when it
    votes.  It starts from patterns without a bad vote as likely good, so "good" keeps its meaning.
    """
    onehot = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    good = np.where((patterns == 0).any(1), 0.2, 0.95)
    for _ in range(rounds):
        shares = []
        for weight, belief in zip((good * counts, (1 - good) * counts), BELIEF):
            total = np.einsum("p,prv->rv", weight, onehot) + belief
            shares.append(total / total.sum(1, keepdims=True))
        weight = np.log(shares[0] / shares[1])
        weight[:, 0] = 0  # who abstains says nothing
        weight[:, 1] = np.minimum(weight[:, 1], 0)
        weight[:, 2] = np.maximum(weight[:, 2], 0)
        odds = np.einsum("prv,rv->p", onehot, weight) + np.log(GOOD_SHARE / (1 - GOOD_SHARE))
        new = 1 / (1 + np.exp(-np.clip(odds, -60, 60)))
        done, good = np.abs(new - good).max(initial=0) < 1e-9, new
        if done:
            break
    right = np.einsum("p,pr->r", good * counts, patterns == 1) + np.einsum("p,pr->r", (1 - good) * counts, patterns == 0)
    return good, right / np.maximum(np.einsum("p,pr->r", counts, patterns >= 0), 1)


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``rule_stats`` (struct), ``p_good`` (posterior) and ``good`` (p_good >= 0.5) to ``docs``.

    Null and empty texts have no words: every rule abstains or votes on nothing, and they are
    not good.  An empty table stays empty; repeated rows are judged alike; other columns are
    kept, also when they bear a statistic's name.
    """
    bound_text_batches(docs.sparkSession)
    judged = docs.withColumn("rule_stats", stats_of(F.coalesce(F.col(text), F.lit(""))))
    rules = votes(F.col("rule_stats"))
    judged = judged.withColumn("rule_votes", F.concat_ws(",", *rules.values()))
    counted = judged.groupBy("rule_votes").count().collect()
    if not counted:
        return judged.withColumns({"p_good": F.lit(0.0), "good": F.lit(False)}).drop("rule_votes")
    keys = [r["rule_votes"] for r in counted]
    patterns = np.array([[int(v) for v in k.split(",")] for k in keys])
    posterior, _ = fit_votes(patterns, np.array([r["count"] for r in counted], float))
    table = F.create_map(*[F.lit(x) for k, p in zip(keys, posterior) for x in (k, float(p))])
    p_good = F.when(F.col("rule_stats.n_words") > 0, F.element_at(table, F.col("rule_votes"))).otherwise(0.0)
    return judged.withColumn("p_good", p_good).withColumn("good", F.col("p_good") >= 0.5).drop("rule_votes")


def documents_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics, hard limits and the weakly supervised verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    s = F.col("rule_stats")
    failed = (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])
    return judge_quality(docs).select(
        "doc_id",
        *[s[x].alias(x) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"),
        (~failed & F.col("good")).alias("kept"),
        "p_good",
    )
