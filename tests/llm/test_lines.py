from collections import Counter, defaultdict

from pyspark.sql import functions as F

from quanta.llm.jobs import document_boilerplate_lines
from quanta.llm.lines import drop_site_boilerplate

SCHEMA = "doc_id long, text string, source string, lines string"


def plain(rows, max_share, min_pages):
    """Count pages per line and site, then filter, one page at a time."""
    pages, holding = Counter(), defaultdict(Counter)
    for _, text, site, _ in rows:
        pages[site] += 1
        holding[site].update({line.strip() for line in (text or "").split("\n") if line.strip()})
    result = []
    for i, text, site, _ in rows:
        keep = None if text is None else [
            x for x in text.split("\n")
            if not (holding[site][x.strip()] >= min_pages and holding[site][x.strip()] > max_share * pages[site])]
        result.append((i, site, None if keep is None else "\n".join(keep)))
    return sorted(result, key=str)


def test_drops_lines_that_a_site_repeats(spark):
    rows = [(i, f"Menu\n own {i}\n\n" + ("Terms \n" if i % 3 == 0 else "") + f"pair {i // 2}", "a", "x") for i in range(40)]
    rows += [(100 + i, f"Menu\nstory {i}", "b", None) for i in range(30)]
    rows += [(200 + i, "Menu\n" * 3 + f"text {i}", None, None) for i in range(6)]
    rows += [(300, None, "a", None), (301, "", "a", None), (302, "Menu", "small", None), rows[0], rows[0]]
    got = drop_site_boilerplate(spark.createDataFrame(rows, SCHEMA), F.col("source"), max_share=0.2).collect()
    assert sorted(((r["doc_id"], r["site"], r["text"]) for r in got), key=str) == plain(rows, 0.2, 5)
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[200]["n_dropped"] == 3 and by_id[302]["n_dropped"] == 0 and by_id[300]["n_lines"] == 0


def test_drops_boilerplate_of_every_language(spark, tmp_path):
    langs = ["en"] * 14 + ["fr", "de", "es"] * 2
    rows = []
    for i in range(6000):
        lang, source = langs[i % 20], "hot" if i // 20 % 3 == 0 else f"s{i // 20 % 5}"
        rows.append((i, f"own {i}" + (f"\nTerms in {lang}" if i // 20 % 11 < 2 else ""), lang, source))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = document_boilerplate_lines(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {i: f"own {i}" for i in range(6000)}


def test_empty_table(spark):
    assert drop_site_boilerplate(spark.createDataFrame([], SCHEMA), F.col("source")).count() == 0
