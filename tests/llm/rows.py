"""Small documents that tests make up."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, ids=None):
    """A documents table of the given texts, one id per row."""
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, t, ["en", "de", None][k % 3], [None, "b", "a"][k % 3], None if t is None else len(t))
            for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, words, vocabulary=400):
    """Made-up text of random words."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


def edited(text, seed, changes):
    """``text`` with some words replaced by new ones."""
    draw, words = random.Random(seed), text.split(" ")
    for i in draw.sample(range(len(words)), changes):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)
