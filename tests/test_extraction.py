"""Tests for detail page extraction. All inline HTML is synthetic test data."""

import time
from urllib.parse import urljoin

import pytest

from listinglake.functions import markup
from listinglake.functions.markup import (
    Element,
    attribute,
    count,
    select_all,
    select_from_html,
    text,
)
from listinglake.functions.urls import resolve_url
from listinglake.ingest import extraction
from listinglake.schemas import STRING, struct
from listinglake.sources.literals import create_literal_df
from listinglake.sources.tables import read_table
from tests.support.frames import (
    assert_same_rows,
    make_timestamp,
    collect_dicts,
    select_columns,
    stored,
    table,
    drop_columns,
)
from tests.support.plain_pages import parse_distinct_pages
from tests.support.plain_warehouse import page_records

URL = "https://shop.example/item/A1/"


def rename_keys(row, **key_mapping):
    return {key_mapping.get(key, key): value for key, value in row.items()}


def add_positions(items, **key_mapping):
    return [
        {"pos": pos, **rename_keys(item, **key_mapping)}
        for pos, item in enumerate(items)
    ]


ROW_EXTRACTORS = {
    "extract_header": lambda r: select_columns(
        [r], "ref_no", "item_location", "people_viewing_now"
    ),
    "extract_prices": lambda r: drop_columns([r["price"]], "discount_price"),
    "extract_specifications": lambda r: [
        {"spec_key": key, "spec_value": value}
        for key, value in r["specifications"].items()
    ],
    "extract_descriptions": lambda r: select_columns([r], "description"),
    "extract_images": lambda r: add_positions(
        {"image_url": image} for image in r["images"]
    ),
    "extract_shipping": lambda r: add_positions(
        {"destination_country": r["shipping"]["destination_country"], **quote}
        for quote in r["shipping"]["options"]
    ),
    "extract_similar_items": lambda r: add_positions(
        r["similar_items"],
        ref_no="similar_ref_no",
        url="item_url",
        name="item_name",
        condition="item_condition",
    ),
    "extract_reviews": lambda r: add_positions(
        r["reviews"]["reviews"] if r["reviews"] else [],
        date="review_date",
        text="review_text",
    ),
    "extract_review_summary": lambda r: drop_columns(
        [r["reviews"]] if r["reviews"] else [], "reviews"
    ),
}


@pytest.fixture(scope="module")
def sample_records(data_dir):
    return [
        page.record for page in parse_distinct_pages(stored(data_dir, "detail_pages"))
    ]


def extract(spark, *html_bodies):
    pages = [
        {"url": URL, "scraped_at": make_timestamp(day), "html": html}
        for day, html in enumerate(html_bodies)
    ]
    return collect_dicts(
        extraction.extract_page_records(table(spark, "detail_pages", pages)).orderBy(
            "scraped_at"
        )
    )


def price_box(current="", saving=""):
    return (
        f'<div class="x price-box"><p class="item-price"><b>{current}</b>'
        f'<p class="item-save-price"><span class="save-text">{saving}</span></div>'
    )


@pytest.mark.parametrize("job", ROW_EXTRACTORS)
def test_each_extractor_matches_reference_parser(spark, data_dir, sample_records, job):
    expected = [
        {"url": record["url"], "scraped_at": record["scraped_at"], **row}
        for record in sample_records
        for row in ROW_EXTRACTORS[job](record)
    ]
    assert_same_rows(getattr(extraction, job)(spark, data_dir), expected)


def test_full_records_match_reference_parser(spark, data_dir):
    expected = page_records(stored(data_dir, "detail_pages"))
    records_df = extraction.extract_page_records(
        read_table(spark, data_dir, "detail_pages")
    )
    assert_same_rows(records_df.filter("reason IS NULL").drop("reason"), expected)
    valid_df = extraction.extract_listings(spark, data_dir).filter("reason IS NULL")
    assert valid_df.count() == len(expected)


def test_failed_blank_and_unparseable_pages_get_rejection_reason(spark):
    records = extract(
        spark, None, " \n\u3000", price_box("Sale, $5"), price_box("ASK"), "notice"
    )
    assert [record["reason"] is not None for record in records] == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert records[-1]["specifications"] == {} and records[-1]["reviews"] is None


def test_parses_amounts_percentages_and_bargain_badge(spark):
    badge = '<div class="discount-price-wrap"><div class="exa-icon-text"><div></div></div></div>'
    records = extract(
        spark,
        price_box("US$1,234.50", "$30 (20 %)") + badge,
        price_box("-$５", "$5 (12.5%)"),
        badge,
    )
    fields = [
        "current_price",
        "you_save_amount",
        "you_save_percent",
        "is_bargain_price",
    ]
    assert [[record["price"][field] for field in fields] for record in records] == [
        [1234.5, 30.0, 20, True],
        [5.0, 5.0, None, False],
        [None, None, None, False],
    ]


def test_parses_specifications_with_omitted_end_tags_and_duplicate_keys(spark):
    [record] = extract(
        spark,
        "<TABLE class=table-simple><tr><th>Make<td>A<tr><th> <td>skipped<tr><th>Heading"
        "<tr><th>Fuel<td>-<tr><th>Make<td><tr><th>Note<td>x <table><tr><td>y</table> z</table>",
    )
    assert record["specifications"] == {"Make": None, "Fuel": None, "Note": "x y z"}


def test_description_preserves_line_breaks_and_inner_non_breaking_spaces(spark):
    body = (
        "&nbsp;a\u3000\tb<BR><br/> c&nbsp;d <i>e</i>\r\n\n" + "long " * 20_000 + "end"
    )
    [record] = extract(
        spark,
        f'<div class="item-description"><div class="description-text">{body}</div>x</div>',
    )
    assert record["description"] == "a b\nc\u00a0d e\n" + "long " * 20_000 + "end"


def test_parses_review_bylines_and_totals(spark):
    reviews_html = "".join(
        f'<div class="review-item-wrap" id="{element_id}"><div class="review-contents">'
        f'<div class="name">{byline}</div></div></div>'
        for element_id, byline in [
            (
                "review-7review-",
                'Sam () ( Norland ) <span class="type">Unverified</span>',
            ),
            ("review-", "Sam"),
        ]
    )
    total_html = '<a class="all-reviews">1,234 reviews</a>'
    [record] = extract(
        spark, f'<section class="customer-reviews">{total_html}{reviews_html}</section>'
    )
    assert record["reviews"]["total_reviews_count"] == 1
    assert [tuple(review.values()) for review in record["reviews"]["reviews"]] == [
        ("7", None, "Sam ()", "Norland", None, True, None),
        (None, None, None, None, None, False, None),
    ]


def test_selectors_handle_tag_like_text_and_malformed_attributes(spark):
    html = (
        "<!-- <b>0</b> --><script>'<b>0</b>'</SCRIPT><p>1 < 2 <b>one</b></span><div>two</div>"
        "<ul><li>a<ul><li>b</ul><li>c</ul>"
        "<A TITLE='x > y' title=z HREF=?a=1&copy=2&amp;b><a href='http://[bad'>cut <b class=\""
    )
    selection = select_from_html(
        "html",
        bold=select_all(Element("p"), Element("b"), words=text()),
        paragraph=text(Element("p")),
        items=select_all(Element("li"), words=text()),
        nested=count(Element("li"), Element("li")),
        title=attribute("title", Element("a")),
        links=select_all(Element("a"), href=attribute("href")),
    )
    pages_df = table(spark, "detail_pages", [{"url": URL, "html": html}])
    assert collect_dicts(pages_df.select(selection.alias("found")))[0]["found"] == {
        "bold": [{"words": "one"}],
        "paragraph": "1 < 2 one",
        "items": [{"words": "ab"}, {"words": "b"}, {"words": "c"}],
        "nested": 1,
        "title": "x > y",
        "links": [{"href": "?a=1&copy=2&b"}, {"href": "http://[bad"}],
        "error": None,
    }


def test_page_truncated_at_any_offset_yields_no_partial_attributes(spark):
    tags = [
        '<a href="/item/PA000123">',
        "<A title='a > b' HREF='/x > y'>",
        "<a href=/bare/77 >",
    ]
    html = " text ".join(tags)
    expected_hrefs = ["/item/PA000123", "/x > y", "/bare/77"]
    pages_df = table(
        spark, "detail_pages", [{"html": html[:end]} for end in range(len(html) + 1)]
    )
    selection = select_from_html(
        "html", links=select_all(Element("a"), href=attribute("href"))
    )
    for truncated_html, hrefs in pages_df.select(
        "html", selection["links"]["href"]
    ).collect():
        assert hrefs == expected_hrefs[: sum(tag in truncated_html for tag in tags)]


def test_very_long_numeric_entities_decode_as_in_a_browser(spark):
    body = f"&#{'9' * 5000};&#{'0' * 5000}65;"
    [record] = extract(
        spark, f'<div class="item-description"><div class="description-text">{body}'
    )
    assert (record["description"], record["reason"]) == ("\ufffdA", None)


def test_unmatched_end_tags_parse_in_linear_time():
    start = time.process_time()
    markup.Page(
        "<b>" * 50_000 + "</i>" * 50_000, lambda token: markup._parse_token({}, token)
    )
    assert time.process_time() - start < 10


def test_well_formed_html_skips_search_for_omitted_end_tags(monkeypatch):
    close_calls = []
    monkeypatch.setattr(markup.Page, "_close", lambda *args: close_calls.append(args))
    row = "<tr><th>Make</th><td><div><p><a>Korvane</a></p></div></td></tr>"
    page = markup.Page(
        f"<table>{row * 3}</table>", lambda token: markup._parse_token({}, token)
    )
    assert page.text(1) == "MakeKorvane" and close_calls == []


def test_resolve_url_matches_urljoin(spark):
    base_urls = [
        "http://a/b/c/d;p?q#f",
        "https://a.example",
        URL,
        "https://a/b/?x=/../y",
    ]
    hrefs = (
        "g:h g ./g g/ /g //g ?y g?y #s g#s g?y#s ;x . ./ .. ../ ../g ../.. ../../g ../../../../g "
        "/./g /../g g. .g g.. ..g ./../g ./g/. g/./h g/../h g?y/../x g#s/../x https://b/.é"
    ).split()
    expected = {
        (base, href): urljoin(base, href)
        for base in base_urls
        for href in [*hrefs, "", None]
    }
    expected[URL, " /g\n"] = "https://shop.example/g"
    expected[URL, "http://[bad"] = "http://[bad"
    expected["/item/A1/", "../../g"] = "/g"
    pairs_df = create_literal_df(spark, expected, struct(base=STRING, address=STRING))
    resolved_rows = pairs_df.selectExpr("*", resolve_url("base", "address")).collect()
    assert {row[:2]: row[2] for row in resolved_rows} == expected


def test_images_and_similar_items_are_deduplicated_by_resolved_url(spark):
    thumb_template = '<li class="thumb"><a data-lightbox="item-image" {}></a>'
    tile_template = '<section class="entry {}"><a class="fn-image-resize-image-wrapper" {}></a></section>'
    links = ['href="/2"', 'href="../../2"', ""]
    inline_thumb = '<li class="thumb"><img data-originalimage="3">'
    tiles = [
        tile_template.format("fn-dammy-entry", 'href="/9"'),
        *(tile_template.format("", link) for link in links),
    ]
    linked_record, fallback_record = extract(
        spark,
        f'<ul class="fn-thumbnails">{"".join(map(thumb_template.format, links))}{inline_thumb}</ul>'
        f'<div class="item-similar-and-related-items">{"".join(tiles)}</div>',
        inline_thumb,
    )
    assert linked_record["images"] == [
        "https://shop.example/2",
        URL,
    ] and fallback_record["images"] == [f"{URL}3"]
    expected = [{"url": url, "image": URL} for url in linked_record["images"]]
    assert select_columns(linked_record["similar_items"], "url", "image") == expected
