"""HTML selectors (tags, classes and labels) for the marketplace's detail pages.

This is the only module to update when the site's markup changes. Each dictionary defines a group
of fields for ``select_from_html``.
"""

from listinglake.functions.markup import (
    Element,
    attribute,
    count,
    select_all,
    first,
    lines,
    text,
)

REF_NO_INPUT = "data[parts_list][1][ref_no]"
LOCATION_LABEL = "item location"
REVIEW_ID_PREFIX = "review-"
VERIFIED_WORD = "verified"

# Regex patterns for amounts, percentages and the label prefixes on shipping quote dates.
AMOUNT = r"[0-9,]+(?:\.[0-9]+)?"
PERCENT = r"\(([0-9]+) ?%\)"
ETD_LABEL = r"^ETD: ?"
ETA_LABEL = r"^ETA: ?"
ESTIMATE_LABEL = r"^Est\. ?delivery: ?"

_ROW_CELLS = {
    "key": text(Element("th", child=True)),
    "value": text(Element("td", child=True)),
    "value_cells": count(Element("td", child=True)),
}

HEADER = {
    "ref_input": attribute(
        "value", Element("input", attribute="name", equals=REF_NO_INPUT)
    ),
    "item_rows": select_all(
        Element("table", "table-item"), Element("tr"), **_ROW_CELLS
    ),
    "viewers": text(
        Element("div", "promotion-text"), Element("span", "num-text", child=True)
    ),
}

PRICES = {
    "price_box": first(
        Element("div", "price-box"),
        original=text(Element("p", "item-original-price"), Element("del")),
        current=text(Element("p", "item-price"), Element("b", child=True)),
        saving=text(Element("p", "item-save-price"), Element("span", "save-text")),
    ),
    "bargain_badges": count(
        Element("div", "discount-price-wrap"),
        Element("div", "exa-icon-text"),
        Element("div", child=True),
    ),
}

SPECIFICATIONS = {
    "spec_table": first(
        Element("table", "table-simple", class_lacks="table-item"),
        rows=select_all(Element("tr"), **_ROW_CELLS),
    ),
}

DESCRIPTION = {
    "description_text": lines(
        Element("div", "item-description"), Element("div", "description-text")
    ),
}

IMAGES = {
    "linked_photos": select_all(
        Element("ul", "fn-thumbnails"),
        Element("li", "thumb", child=True),
        Element("a", attribute="data-lightbox", equals="item-image", child=True),
        address=attribute("href"),
    ),
    "inline_photos": select_all(
        Element("li", "thumb"),
        Element("img", attribute="data-originalimage", child=True),
        address=attribute("data-originalimage"),
    ),
}

SHIPPING = {
    "country": text(
        Element("select", attribute="name", equals="delivery_country_select"),
        Element("option", attribute="selected"),
    ),
    "quotes": select_all(
        Element("div", "delivery-select-space"),
        Element("table", "table-shipping"),
        port=text(Element("td", "calculator-title")),
        method=text(Element("span", "text-freight")),
        price=text(Element("span", "text-price")),
        etd=text(Element("div", holding=Element("b", child=True, saying="ETD"))),
        eta=text(Element("div", holding=Element("b", child=True, saying="ETA"))),
        estimate=text(Element("b", saying="Est. delivery")),
    ),
}

SIMILAR_ITEMS = {
    "tiles": select_all(
        Element("div", "item-similar-and-related-items"),
        Element("section", "entry", class_lacks="fn-dammy-entry"),
        link=first(
            Element("a", "fn-image-resize-image-wrapper"),
            ref_no=attribute("data-ref"),
            address=attribute("href"),
            title=text(Element("h2")),
            image=attribute("src", Element("img", attribute="src")),
            condition=text(Element("span", "text-used-gray")),
            price=text(Element("span", "tile-price")),
            original=text(Element("del", "is-off-price")),
            label=text(Element("span", "text-save")),
        ),
        tag=text(Element("div", "text-thumbnail")),
    ),
}

REVIEWS = {
    "review_section": first(
        Element("section", "customer-reviews"),
        total=text(Element("a", "all-reviews")),
        stars=count(
            Element("div", "score-reviews"), Element("span", "score-star-total full")
        ),
        entries=select_all(
            Element("div", "review-item-wrap"),
            id=attribute("id"),
            stars=count(
                Element("div", "review-score"),
                Element("span", "score-star-review full"),
            ),
            byline=first(
                Element("div", "review-contents"),
                Element("div", "name", child=True),
                whole=text(),
                date=text(Element("span", "date")),
                buyer_type=text(Element("span", "type")),
            ),
            body=text(Element("p", "review-text")),
        ),
    ),
}

WHOLE_PAGE = (
    HEADER
    | PRICES
    | SPECIFICATIONS
    | DESCRIPTION
    | IMAGES
    | SHIPPING
    | SIMILAR_ITEMS
    | REVIEWS
)
