"""Record extraction from stored HTML pages.

Pages are parsed inside ``mapInPandas`` with the standard-library HTML
parser: each task streams its pages through Arrow batches, and a page that
fails to parse yields no rows instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

# A card is a div carrying this class; fields are (tag, class) inside it.
CARD = ("div", "base-card")
CARD_FIELDS = {
    "title": ("h3", "base-search-card__title"),
    "company": ("a", "hidden-nested-link"),
    "location": ("span", "job-search-card__location"),
    "date": ("time", "job-search-card__listdate"),
    "salary": ("span", "job-search-card__salary-info"),
}
# Values used when a field's element is absent from a card.
CARD_DEFAULTS = {"date": "New", "salary": ""}


class _CardParser(HTMLParser):
    """Collects complete cards: a card counts only once its div is closed."""

    def __init__(self, card, fields):
        super().__init__(convert_charrefs=True)
        self.card, self.fields = card, fields
        self.cards: list[tuple[int, dict]] = []
        self.position = 0
        self.depth = 0               # open divs inside the current card
        self.current: dict | None = None
        self.captures: list[list] = []     # [field, tag, nesting, parts] of the field elements now open

    @staticmethod
    def _has_class(attrs, wanted):
        for name, value in attrs:
            if name == "class" and value and wanted in value.split():
                return True
        return False

    def handle_starttag(self, tag, attrs):
        if self.current is None:
            if tag == self.card[0] and self._has_class(attrs, self.card[1]):
                self.position += 1
                self.current = {}
                self.depth = 1
            return
        if tag == "div":
            self.depth += 1
        for capture in self.captures:
            capture[2] += tag == capture[1]
        for field, (ftag, fclass) in self.fields.items():
            if field not in self.current and tag == ftag and self._has_class(attrs, fclass):
                self.current[field] = None
                self.captures.append([field, tag, 1, []])
                break

    def _finish(self, captures):
        for field, _, _, parts in captures:
            self.current[field] = "".join(parts).strip()
        self.captures = [c for c in self.captures if c not in captures]

    def handle_endtag(self, tag):
        if self.current is None:
            return
        for capture in self.captures:
            capture[2] -= tag == capture[1]
        self._finish([c for c in self.captures if c[2] == 0])
        if tag == "div":
            self.depth -= 1
            if self.depth == 0:
                self._finish(self.captures)
                self.cards.append((self.position, self.current))
                self.current = None

    def handle_data(self, data):
        for capture in self.captures:
            capture[3].append(data)


def parse_cards(html: str, card=CARD, fields: Mapping = CARD_FIELDS, defaults: Mapping = CARD_DEFAULTS):
    """(position, fields) for every complete card with a title; positions count every card."""
    parser = _CardParser(card, dict(fields))
    parser.feed(html)
    parser.close()
    out = []
    for position, values in parser.cards:
        if "title" not in values:
            continue
        row = {f: values.get(f, defaults.get(f)) for f in fields}
        out.append((position, row))
    return out


CARD_SCHEMA = "page_id bigint, position int, title string, company string, location string, date string, salary string"


def extract_cards(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per job card of every page: (page_id, position, title, company, location, date, salary)."""
    names = list(CARD_FIELDS)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for page_id, html in zip(pdf[id_col], pdf[html_col]):
                try:
                    cards = parse_cards(html or "")
                except Exception:
                    cards = []
                for position, values in cards:
                    rows.append([page_id, position] + [values[f] for f in names])
            yield pd.DataFrame(rows, columns=["page_id", "position"] + names).astype(
                {"page_id": "int64", "position": "int32"})

    return pages.select(id_col, html_col).mapInPandas(run, CARD_SCHEMA)
