import random

import pytest


@pytest.fixture(scope="session")
def corpus():
    """Made-up documents: originals, exact and near copies, shared passages, blanks, nulls and one long text."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]

    def words(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    passage = words(70)
    rows = []
    for i in range(60):
        text = words(rng.choice([3, 20, 80, 150]))
        if i % 4 == 0:
            text = text[:10] + passage[:rng.choice([49, 50, 51, 70])] + text[10:]
        rows.append(text)
    base = words(200)
    for i in range(25):
        copy = list(base)
        for _ in range(i % 9):
            copy[rng.randrange(200)] = f"edit{rng.random()}"
        rows.append(copy)
    rows += [base] * 6 + [["a"], ["A"], ["a", "b"], ["a", "b"], ["x"] * 300, words(6000) + passage]
    texts = [" \t\n"[i % 3].join(r) for i, r in enumerate(rows)] + ["", None, "  \n ", "é É  ü"]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i, texts[j]) for i, j in enumerate(order)]
