"""Reference page parser that builds and traverses a DOM tree with the stdlib HTML parser."""

import re
from html.parser import HTMLParser
from urllib.parse import urljoin

SELF_CLOSING = {"br", "img", "input", "link", "meta"}
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


class Node:
    def __init__(self, tag, attrs=(), parent=None):
        self.tag = tag
        self.parent = parent
        self.contents = []
        self.attrs = {name: value or "" for name, value in attrs}
        self.classes = self.attrs.get("class", "")

    def below(self):
        for child in self.contents:
            if isinstance(child, Node):
                yield child
                yield from child.below()

    def raw(self, line_break=""):
        texts = (
            part if isinstance(part, str) else part.raw(line_break)
            for part in self.contents
        )
        return line_break if self.tag == "br" else "".join(texts)

    def ends(self, steps, root):
        """Return whether this node matches the selector ``steps``, scoped below ``root``."""
        tag, *classes = steps[-1].lstrip(">").split("~")
        if self.tag != tag or not all(name in self.classes for name in classes):
            return False
        ancestors = [self.parent]
        while ancestors[-1] is not root and not steps[-1].startswith(">"):
            ancestors.append(ancestors[-1].parent)
        if len(steps) == 1:
            return root in ancestors
        return any(
            node.ends(steps[:-1], root) for node in ancestors if node is not root
        )

    def all(self, selector):
        """Return the descendants that match a selector such as 'div~price >b'.

        Each step is a tag. '~' adds a class substring and a leading '>' requires a direct child.
        """
        return [node for node in self.below() if node.ends(selector.split(), self)]

    def one(self, selector):
        return next(iter(self.all(selector)), Node(None))

    def text(self, selector=None):
        return (
            " ".join((self.one(selector) if selector else self).raw().split()) or None
        )


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.here = Node("document")
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        while self.here.tag in IMPLICITLY_CLOSED_BY.get(tag, ()):
            self.here = self.here.parent
        self.here.contents.append(Node(tag, attrs, self.here))
        if tag not in SELF_CLOSING:
            self.here = self.here.contents[-1]

    def handle_endtag(self, tag):
        node = self.here
        while node and node.tag != tag:
            node = node.parent
        self.here = node.parent if node else self.here

    def handle_data(self, data):
        self.here.contents.append(data)


def extract_result_links(html):
    """Return the href of each result row on a search page, or None for rows without one."""
    links = []
    for row in TreeBuilder(html).root.all("tr"):
        classes = row.classes.split()
        if "list-link-position" in classes and "list-genuine" not in classes:
            cell = next(
                (n for n in row.below() if "td-name" in n.classes.split()), Node(None)
            )
            links.append(cell.one("a").attrs.get("href") or None)
    return links


def extract_match(pattern, text, convert=str):
    match = re.search(pattern, text or "")
    return convert(match[1]) if match else None


class DetailPage:
    """Parse a detail page into ``record``, setting ``unreadable`` if an amount is malformed."""

    def __init__(self, url, scraped_at, html):
        self.url = url
        self.root = TreeBuilder(html).root
        self.unreadable = False
        inputs = {
            n.attrs.get("name"): n.attrs for n in reversed(self.root.all("input"))
        }
        ref_no = inputs.get("data[parts_list][1][ref_no]", {}).get("value", "")
        item_rows = self.cells(self.root.all("table~table-item tr"))
        tables = [
            t
            for t in self.root.all("table~table-simple")
            if "table-item" not in t.classes
        ]
        viewers = self.root.text("div~promotion-text >span~num-text")
        self.record = {
            "url": url,
            "scraped_at": scraped_at,
            "ref_no": " ".join(ref_no.split()) or None,
            "item_location": next(
                (v for k, v in item_rows if k.lower() == "item location"), None
            ),
            "price": self.price(),
            "people_viewing_now": extract_match(r"^(\d+)$", viewers, int),
            "specifications": dict(self.cells(tables[0].all("tr") if tables else [])),
            "description": self.description(),
            "images": self.images(),
            "shipping": self.shipping(),
            "similar_items": self.similar_items(),
            "reviews": self.reviews(),
        }

    def amount(self, text):
        digits = extract_match(
            r"([\d,]+(\.\d+)?)", text, lambda value: value.replace(",", "")
        )
        self.unreadable |= digits == ""
        return float(digits) if digits else None

    @staticmethod
    def cells(rows):
        return [
            (r.text(">th"), r.text(">td"))
            for r in rows
            if r.text(">th") and r.all(">td")
        ]

    def price(self):
        price_box = self.root.one("div~price-box")
        savings_text = price_box.text("p~item-save-price span~save-text")
        badges = self.root.all("div~discount-price-wrap div~exa-icon-text >div")
        return {
            "currency": "$",
            "original_price": self.amount(price_box.text("p~item-original-price del")),
            "discount_price": None,
            "current_price": self.amount(price_box.text("p~item-price >b")),
            "you_save_amount": self.amount(savings_text),
            "you_save_percent": extract_match(r"\((\d+) ?%\)", savings_text, int),
            "is_bargain_price": bool(price_box.tag and badges),
        }

    def description(self):
        raw_text = self.root.one("div~item-description div~description-text").raw("\n")
        lines = map(str.strip, re.sub("[ \t\u3000]+", " ", raw_text).split("\n"))
        return "\n".join(filter(None, lines)) or None

    def images(self):
        links = [a.attrs for a in self.root.all("ul~fn-thumbnails >li~thumb >a")]
        linked_urls = [
            a.get("href", "") for a in links if a.get("data-lightbox") == "item-image"
        ]
        inline_urls = [
            img.attrs.get("data-originalimage")
            for img in self.root.all("li~thumb >img")
        ]
        raw_urls = linked_urls or [url for url in inline_urls if url is not None]
        return list(dict.fromkeys(urljoin(self.url, url) for url in raw_urls))

    def shipping(self):
        selected = [
            option.text()
            for option in self.root.all("select >option")
            if option.parent.attrs["name"] == "delivery_country_select"
            and "selected" in option.attrs
        ]
        tables = self.root.all("div~delivery-select-space table~table-shipping")
        return {
            "destination_country": [*selected, None][0],
            "options": list(map(self.quote, tables)),
        }

    def quote(self, table):
        def get_labeled_value(label, selector, use_parent):
            label_nodes = [b for b in table.all(selector) if label in b.raw()]
            text = (
                label_nodes
                and (label_nodes[0].parent if use_parent else label_nodes[0]).text()
            )
            return text.removeprefix(f"{label}:").strip() if label_nodes else None

        return {
            "destination_port": table.text("td~calculator-title"),
            "freight_method": table.text("span~text-freight"),
            "price": self.amount(table.text("span~text-price")),
            "currency": "$",
            "etd": get_labeled_value("ETD", "div >b", True),
            "eta": get_labeled_value("ETA", "div >b", True),
            "estimated_delivery": get_labeled_value("Est. delivery", "b", False),
        }

    def similar_items(self):
        tiles_by_url = {}
        for entry in self.root.all("div~item-similar-and-related-items section~entry"):
            link = entry.one("a~fn-image-resize-image-wrapper")
            if link.tag and "fn-dammy-entry" not in entry.classes:
                tiles_by_url.setdefault(
                    urljoin(self.url, link.attrs.get("href")), (entry, link)
                )
        return [
            {
                "ref_no": link.attrs.get("data-ref"),
                "url": url,
                "name": link.text("h2"),
                "image": urljoin(self.url, link.one("img").attrs.get("src")),
                "condition": link.text("span~text-used-gray"),
                "price": self.amount(link.text("span~tile-price")),
                "original_price": self.amount(link.text("del~is-off-price")),
                "currency": "$",
                "discount_label": link.text("span~text-save"),
                "tag": entry.text("div~text-thumbnail"),
            }
            for url, (entry, link) in tiles_by_url.items()
        ]

    def reviews(self):
        section = self.root.one("section~customer-reviews")
        scraped_reviews = [
            self.review(entry) for entry in section.all("div~review-item-wrap")
        ]
        stars = section.all("div~score-reviews span~score-star-total~full")
        return section.tag and {
            "total_reviews_text": section.text("a~all-reviews"),
            "total_reviews_count": extract_match(
                r"(\d+)", section.text("a~all-reviews"), int
            ),
            "average_rating": len(stars) or None,
            "reviews_scraped": len(scraped_reviews),
            "reviews": scraped_reviews,
        }

    @staticmethod
    def review(entry):
        byline = entry.one("div~review-contents >div~name")
        return {
            "review_id": "".join(entry.attrs.get("id", "").split("review-")) or None,
            "rating": len(entry.all("div~review-score span~score-star-review~full"))
            or None,
            "reviewer_name": extract_match(r"(.*?)\([^)]+\)", byline.text(), str.strip),
            "reviewer_country": extract_match(r"\(([^)]+)\)", byline.text(), str.strip),
            "date": byline.text("span~date"),
            "verified_buyer": bool(
                extract_match("(?i)(verified)", byline.text("span~type"))
            ),
            "text": entry.text("p~review-text"),
        }


def parse_distinct_pages(rows):
    """Deduplicate pages by (url, scraped_at) and parse those with a non-blank body."""
    pages = {(row["url"], row["scraped_at"]): row["html"] for row in rows}
    return [
        DetailPage(*key, html) for key, html in pages.items() if html and html.strip()
    ]
