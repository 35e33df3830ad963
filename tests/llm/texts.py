"""Small made-up tables for the tests of the text operators."""

import random

DOC_SCHEMA = "doc_id long, text string, lang string, batch string, row int"


def documents(spark, texts, ids=None):
    """Documents with extra columns whose names clash with working columns."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, None, "x", 1) for i, t in zip(ids, texts)], DOC_SCHEMA)


def random_words(rng: random.Random, n: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def shared_passage_texts(seed: int, n: int = 40) -> list[str | None]:
    """Made-up texts: shared passages in other surroundings, whole copies, runs, nulls and empty texts."""
    rng = random.Random(seed)
    passages = [random_words(rng, rng.randrange(30, 140)) for _ in range(6)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "é ü　ö \x0b x", "a " * 300, "b" * 900]
    for _ in range(n):
        parts = []
        for _ in range(rng.randrange(1, 4)):
            parts += random_words(rng, rng.randrange(0, 60))
            passage = rng.choice(passages)
            cut = rng.randrange(0, 12)
            parts += passage[cut:len(passage) - rng.randrange(0, 12)]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    return texts + texts[10:20] + [texts[12]] * 5
