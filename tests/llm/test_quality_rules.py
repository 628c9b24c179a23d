import re

from isobar.llm.quality_rules import quality_verdicts


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_counts_equal_a_plain_count(spark, corpus):
    rows = [(d, t) for d, t in corpus if len(t or "") < 5000]
    rows += [(900, "a b c a b c a b\na b c\n\n \na b c # <|>"), (901, "é\x0b日本 x\x1fy z"), (902, "x " * 80), (None, "a"), (900, None)]
    docs = spark.createDataFrame([(*r, "en", 1) for r in rows], "doc_id long, text string, lang string, words int")
    got = quality_verdicts(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                        "base_failed").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((d, *expected(t))) for d, t in rows)
    assert quality_verdicts(docs.limit(0)).count() == 0


def test_plain_prose_is_kept_and_odd_text_is_not(spark):
    import random
    rng = random.Random(3)
    # made-up prose: common words between invented ones; junk has symbols at every word
    prose = [" ".join(rng.choice(["the", "of", *("".join(rng.choices("abcdefgh", k=6)) for _ in range(5))])
                      for _ in range(200)) for _ in range(30)]
    rows = [(i, t, "en") for i, t in enumerate(prose)] + [(99, " ".join(w + "%%%" for w in prose[0].split()), "en"),
                                                          (100, prose[1], None), (101, prose[2], "xx")]
    kept = {r.doc_id: r.kept for r in quality_verdicts(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_word_distance=0.5).collect()}
    assert [d for d, k in kept.items() if not k] == [99]
