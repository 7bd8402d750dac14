import json

from quanta.sources.html import parse_cards
from quanta.sources.rates import lookup_rates

# Made-up search page for the tests: entities, a card without a company link,
# a card without a title, a card with the "new" date class, and a cut-off card.
PAGE = """
<ul><li><div class="base-card x"><h3 class="base-search-card__title"> Data  &amp; ML Engineer </h3>
<a class="hidden-nested-link">  Acme&nbsp;Co </a><span class="job-search-card__location">Austin, TX</span>
<span class="job-search-card__salary-info"> $1/hr </span><time class="job-search-card__listdate">2 days ago</time></div></li>
<li><div class="base-card"><div class="inner"><h3 class="base-search-card__title">Analyst</h3></div>
<span class="job-search-card__location">Remote</span>
<time class="job-search-card__listdate--new">1 hour ago</time></div></li>
<li><div class="base-card"><span class="job-search-card__location">Nowhere</span></div></li>
<li><div class="base-card"><h3 class="base-search-card__title">Cut off
"""


def test_cards_follow_the_extraction_rules():
    cards = parse_cards(PAGE)
    assert [p for p, _ in cards] == [1, 2]
    first, second = cards[0][1], cards[1][1]
    assert first == {"title": "Data  & ML Engineer", "company": "Acme\xa0Co", "location": "Austin, TX",
                     "date": "2 days ago", "salary": "$1/hr"}
    assert second == {"title": "Analyst", "company": None, "location": "Remote", "date": "New", "salary": ""}


def test_field_inside_another_field():
    """A made-up card whose date stands inside the title's element."""
    page = """<div class="base-card"><h3 class="base-search-card__title">Analyst <time class="job-search-card__listdate">3 days ago</time>
    </h3><h3 class="base-search-card__title">Second title</h3></div>"""
    (_, card), = parse_cards(page)
    assert (card["title"], card["date"]) == ("Analyst 3 days ago", "3 days ago")


def test_page_without_cards():
    assert parse_cards("<html><body>error</body></html>") == []


def test_rate_lookup_first_index_wins_and_misses_are_reported(spark):
    body = json.dumps({"Region": {"0": "West", "1": "West", "10": "East", "2": "East"},
                       "Month": {"0": 1, "1": "1", "10": 2, "2": "2"},
                       "Daylight_Frequency": {"0": 2.5, "1": 9.0, "10": 7.0, "2": None},
                       "Dark_Frequency": {"0": 3.5, "1": 1.0, "10": 1.0, "2": 4.0},
                       "Clear": {"0": 1, "1": 1, "10": 1, "2": 1}, "Rain": {"0": 1, "1": 1, "10": 1, "2": 1},
                       "Snow": {"0": 1, "1": 1, "10": 1, "2": 1}})
    files = spark.createDataFrame([("made_up_rates.json", body)], "file_name string, body string")
    out = {(r.location, r.month, r.measure): (r.rate, r.matched) for r in lookup_rates(files).collect()}
    assert len(out) == 2 * 12 * 5
    assert out[("West", 1, "Daylight_Frequency")] == (2, True)
    assert out[("West", 1, "Dark_Frequency")] == (4, True)
    assert out[("East", 2, "Daylight_Frequency")] == (None, True)
    assert out[("East", 2, "Dark_Frequency")] == (4, True)
    assert out[("West", 3, "Rain")] == (None, False)
