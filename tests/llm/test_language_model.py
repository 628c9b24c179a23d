import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from isobar.llm import language_model
from isobar.llm.language_model import TrigramModel, _codes, _found, _handed_on, _kinds, _packed, _sorted, _unpacked, scored, train
from isobar.llm.words import blocks, mix


def tokens_of(text):
    return [*(text or "").encode().lower().split(), b""]


@pytest.mark.parametrize("bucket_pairs", [1_500_000, 500])
def test_scores_equal_a_dictionary_model(spark, corpus, monkeypatch, bucket_pairs):
    monkeypatch.setattr(language_model, "BUCKET_PAIRS", bucket_pairs)
    docs = spark.createDataFrame([(*r, "x") for r in corpus] + [(None, "new words W1 w2", "x")], "doc_id long, text string, score string")
    learned = [t for d, t in corpus if d % 3]
    model = train(docs.where("doc_id % 3 != 0"))
    count, triple = Counter(), Counter()
    for text in learned:
        tokens = [None, None, *tokens_of(text)]
        count.update(tokens[2:])
        triple.update(zip(tokens, tokens[1:], tokens[2:]))
    pair = Counter()
    for t, n in triple.items():
        pair[t[1:]] += n if t[1] is None else 1
    after, before = defaultdict(list), Counter(w for _, w in pair)
    for (*context, _), n in [*triple.items(), *pair.items()]:
        after[tuple(context)].append(n)
    total, words = sum(count.values()), len(count)
    assert (model.tokens, model.words, model.pairs[4], model.triples[4]) == (total, words, len(pair), len(triple))
    top, d, e = (TrigramModel.discounts([sum(v == n for v in c.values()) for n in (1, 2, 3, 4)]) for c in (triple, pair, before))

    def interpolated(seen, others, lost, lower):
        return (seen - lost[min(seen, 3)] + sum(lost[min(n, 3)] for n in others) * lower) / sum(others) if others else lower

    def chance(t, u, w):
        free = sum(e[min(n, 3)] for n in before.values()) / len(pair)
        low = max(before[w] - e[min(before[w], 3)], 0) / len(pair) + free / (words + 1)
        middle = interpolated(pair[u, w], after.get((u,)), d, low)
        return interpolated(triple[t, u, w], after.get((t, u)), top, middle)

    for context in (next(t[:2] for t in triple if t[0]), (b"unseen", b"w5"), (None, None)):
        assert math.isclose(sum(chance(*context, w) for w in [*count, b"unseen"]), 1)
    got = {r.doc_id: r for r in scored(docs, model).collect()}
    assert len(got) == len(corpus) + 1
    for doc, text in [*corpus, (None, "new words W1 w2")]:
        tokens = [None, None, *tokens_of(text)]
        row = got[doc]
        assert (row.n_tokens, row.n_known) == (len(tokens) - 2, sum(count[t] > 0 for t in tokens[2:]))
        base = sum(math.log10((count[t] + 0.1) / (total + 0.1 * (words + 1))) for t in tokens[2:])
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert math.isclose(row.score, sum(math.log10(chance(*t)) for t in zip(tokens, tokens[1:], tokens[2:])), rel_tol=1e-9)


def test_empty_tables(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, text string")
    model = train(docs.limit(0))
    assert scored(docs, model).where("score < 0").count() == len(corpus)
    assert scored(docs.limit(0), model).count() == 0


def test_folders_that_workers_cannot_map_are_refused(spark, corpus, monkeypatch):
    monkeypatch.setattr(language_model, "scratch_folder", lambda *_: "hdfs://store/model")
    with pytest.raises(ValueError, match="mounted"):
        train(spark.createDataFrame(corpus, "doc_id long, text string"))


def test_frequent_words_take_two_bytes_and_others_stay_whole():
    draw = np.random.default_rng(3)
    frequent = np.concatenate((np.array([2 ** 64 - 1], np.uint64), draw.integers(0, 2 ** 40, 2_000, np.uint64)))
    rare = draw.integers(0, 2 ** 40, 50, np.uint64)
    columns = [draw.choice(frequent[1:], 5_000), np.concatenate((rare, draw.choice(frequent[1:], 4_950))), draw.integers(1, 4, 5_000, np.uint64)]
    data = _packed(columns, frequent, _codes(frequent))
    assert all(np.array_equal(a, b) for a, b in zip(_unpacked(data, frequent), columns))
    assert len(data) < 5_000 * 4.5


def test_keys_are_found_by_their_cells():
    draw = np.random.default_rng(4)
    keys = np.unique(np.concatenate((draw.integers(0, 2 ** 40, 3_000, np.uint64), 77 * 2 ** 24 + draw.integers(0, 2 ** 10, 300, np.uint64))))
    cells = np.searchsorted(keys >> np.uint64(24), np.arange(2 ** 16 + 1, dtype=np.uint64)).astype(np.uint32)
    wanted = np.concatenate((keys, keys + np.uint64(1), [np.uint64(0), np.uint64(2 ** 40 - 1)]))
    at, same = _found(cells, (keys >> np.uint64(8)).astype(np.uint16), keys.astype(np.uint8), wanted << np.uint64(24))
    assert np.array_equal(same, np.isin(wanted, keys)) and np.array_equal(keys[at[same]], wanted[same])


@pytest.mark.parametrize("keys", [
    np.random.default_rng(5).integers(0, 2 ** 64, 5_000, np.uint64),
    np.random.default_rng(5).integers(0, 2 ** 40, 5_000, np.uint64) % np.uint64(700),
    np.uint64(2 ** 63) + np.random.default_rng(5).integers(0, 900, 5_000, np.uint64),
    np.zeros(3, np.uint64), np.zeros(0, np.uint64)])
def test_keys_are_sorted_with_their_places(keys):
    found, order = _sorted(keys)
    assert np.array_equal(found, np.sort(keys)) and np.array_equal(keys[order], found)
    assert np.array_equal(np.sort(order), np.arange(len(keys)))


def test_equal_rows_of_values_share_a_number():
    draw = np.random.default_rng(6)
    rows = np.concatenate((draw.integers(1, 5, 3_000, np.uint64), draw.integers(0, 2 ** 64, 100_000, np.uint64)))
    code, first = _kinds(rows)
    assert np.array_equal(rows[first][code], rows) and len(first) == len(np.unique(rows))


@pytest.mark.parametrize("bits", [0, 5])
def test_tasks_hand_on_equal_runs_once(bits):
    draw = np.random.default_rng(7)
    kinds = draw.integers(0, 2 ** 40, (3, 400), np.uint64)
    drawn = draw.integers(0, 400, 9_000)
    keys = draw.integers(0, 2 ** 64, 400, np.uint64)
    frequent = np.concatenate((np.array([2 ** 64 - 1], np.uint64), kinds[0, :50]))
    parts = _handed_on("triple", keys[drawn], list(kinds[:, drawn]), None, bits, frequent)
    got, rows = Counter(), 0
    for bucket, data in zip(parts.column("bucket").to_pylist(), parts.column("data").to_pylist()):
        *words, times = _unpacked(data, frequent)
        rows += len(times)
        for *run, n in zip(*(w.tolist() for w in words), times.tolist()):
            got[bucket, *run] += n
    wanted = Counter((int(keys[i]) >> 64 - bits, *kinds[:, i].tolist()) for i in drawn.tolist())
    assert got == wanted and rows == len(wanted)


def test_words_have_the_same_hash_wherever_they_stand():
    words = ["a", "Bc", "\u00fc" * 30_000, "def", "x" * 70_000]
    alone = [next(blocks(pa.array([w]))).hashes[0] for w in words]
    text = " ".join(w for _ in range(3_000) for w in words[:2]) + " " + " ".join(words)
    found = next(blocks(pa.array(["", text]))).hashes
    assert found.tolist() == alone[:2] * 3_000 + alone
    # the sum of (byte + 1) * base ** place and the length, mixed
    assert alone[1] == mix(np.array([99 + 100 * 0x9E3779B97F4A7C15 + 2 & 2 ** 64 - 1], np.uint64))[0]
