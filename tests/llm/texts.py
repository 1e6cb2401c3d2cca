"""Small corpora made up for the tests."""

import random

SYLLABLES = "ka lo mi ren tas ul vo pre sin dor".split()


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)]


def frame(spark, texts, **extra):
    """Documents with ids from 0, in two partitions, and constant extra columns."""
    rows = [(i, t, *extra.values()) for i, t in enumerate(texts)]
    names = "".join(f", {k} string" for k in extra)
    return spark.createDataFrame(rows, f"doc_id long, text string{names}").repartition(2)
