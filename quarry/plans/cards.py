"""Property cards: listing cards cut out of stored HTML pages and parsed into
typed rows (address, city, postal code, listing id, broker, price, beds,
baths, area).

Cards are flat elements (``<section class="property-card">...</section>``):
``regexp_extract_all`` finds every one in a page and ``posexplode`` turns them
into rows, all inside the JVM.  Each field is then one regex extraction.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import extract

CARD_TAG = "section"
CARD_CLASS = "property-card"


def extract_cards(pages: DataFrame, tag: str = CARD_TAG, css_class: str = CARD_CLASS,
                  html_col: str = "html", id_col: str = "page_id") -> DataFrame:
    """One row per matching element: ``page_id, card_index, card_html, card_text``.

    The element must not nest another element of the same tag.
    """
    t, c = re.escape(tag), re.escape(css_class)
    pattern = rf"(?s)<{t}\b[^>]*\bclass=\"[^\"]*\b{c}\b[^\"]*\"[^>]*>.*?</{t}>"
    found = F.regexp_extract_all(F.col(html_col), F.lit(pattern), 0)
    rows = pages.select(id_col, F.posexplode(found).alias("card_index", "card_html"))
    text = F.trim(F.regexp_replace(F.regexp_replace("card_html", r"<[^>]+>", " "), r"\s+", " "))
    return rows.withColumn("card_text", text)


def _field(css: str) -> F.Column:
    return extract(F.col("card_html"), rf'(?s)class="{re.escape(css)}"[^>]*>\s*([^<]*?)\s*<')


def _number(text: F.Column) -> F.Column:
    return F.regexp_replace(text, r"[^0-9]", "").try_cast("bigint")


def parse_listing_cards(cards: DataFrame) -> DataFrame:
    """Card HTML to typed fields.

    Price ``$1,250,000`` to 1250000; ``3 bds`` / ``1 bd`` to beds; ``2 ba``
    to baths; ``1,850 sqft`` to the area; the address line
    ``12 Elm St, Springfield, ST 12345`` to street address, city and postal
    code; the listing id from ``data-mls``; the broker from its line.
    """
    address = _field("address")
    street = extract(address, r"^([^,]+),")
    city = extract(address, r"^[^,]+,\s*([^,]+),")
    postal = extract(address, r"(\d{5})(?:-\d{4})?\s*$")
    broker = F.regexp_replace(_field("broker"), r"^(?i)brokered by\s+", "")
    return cards.select(
        "page_id", "card_index",
        street.alias("address"), city.alias("city"), postal.alias("postal_code"),
        extract(F.col("card_html"), r'data-mls="([^"]+)"').alias("mls_id"),
        broker.alias("broker"),
        _number(_field("price")).alias("price"),
        extract(F.col("card_text"), r"(?i)(\d+)\s*bds?\b").try_cast("int").alias("beds"),
        extract(F.col("card_text"), r"(?i)(\d+)\s*ba\b").try_cast("int").alias("baths"),
        _number(extract(F.col("card_text"), r"(?i)([\d,]+)\s*sqft\b")).cast("int").alias("sqft"))


def property_cards(pages: DataFrame) -> DataFrame:
    """Cards of stored pages parsed into typed listing rows."""
    return parse_listing_cards(extract_cards(pages))
