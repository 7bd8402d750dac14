import random
import re

from quanta.llm.outliers import chi_square_quantile, quality_verdicts

SCHEMA = "doc_id long, text string, lang string, source string, words string"


def plain_statistics(text):
    text = text or ""
    words = [w for w in re.split("[\x20\x09-\x0D]+", text) if w]
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_statistics_match_plain_counts_and_junk_is_rejected(spark):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choice("aeioustrnlé") for _ in range(rng.randrange(1, 10))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", "", "", ".\n"]) for _ in range(n))
    rows = [(i, prose(rng.randrange(20, 200)), rng.choice(["en", "de"]), "s", "x") for i in range(300)]
    rows += [(i, re.sub(" ", "%%% ", prose(60)), "en", "s", "x") for i in range(1000, 1010)]
    part = prose(30)
    rows += [(2000, None, "en", "s", None), (2001, "", None, None, None), (2002, "a a a a a a a a a", "en", None, None),
             (2003, prose(200) + " " + part + " und " + part, "de", "s", None), (2004, "x\x0by\x1c z\n\nx\n x", "en", "s", None),
             (2005, "wort " * 9 + prose(3000), "de", "s", None), rows[0], rows[0]]
    texts = {r[0]: r[1] for r in rows}
    got = quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    kept = 0
    for r in got:
        n, chars, symbols, dup_lines, repeated = plain_statistics(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            n, chars, symbols, dup_lines, repeated), r
        assert r["base_failed"] == (n < 20 or 100 * repeated > 30 * n)
        assert not (r["base_failed"] and r["kept"])
        if r["doc_id"] < 1000:
            kept += r["kept"]
        elif r["doc_id"] < 2000:
            assert not r["kept"]
    assert kept >= 300


def test_chi_square_quantile():
    assert abs(chi_square_quantile(0.95, 4) - 9.4877) < 1e-3


def test_empty_table(spark):
    assert quality_verdicts(spark.createDataFrame([], SCHEMA)).count() == 0
