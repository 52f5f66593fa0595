"""Fields of a stored product page.

A product page has a ``div`` with id ``productInfoContainer``.  Inside the
first such container, a ``div`` with class ``product_not_available`` marks a
stock-out, the first ``span`` with class ``atg_store_newPrice`` holds the
shelf price text and the first ``span`` with class ``unit`` holds the
per-kilo text.  Classes match as whole tokens; the texts include nested tags
and decoded entities.  Parsing uses the standard library's tolerant HTML
tokenizer and stops as soon as the first container closes.
"""

from __future__ import annotations

from html.parser import HTMLParser

CONTAINER_ID = "productInfoContainer"
UNAVAILABLE_CLASS = "product_not_available"
SHELF_CLASS = "atg_store_newPrice"
UNIT_CLASS = "unit"

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class _Done(Exception):
    pass


class _PageFields(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []
        self.container_depth: int | None = None
        self.has_container = False
        self.unavailable = False
        self.captures: dict[str, list[str] | None] = {SHELF_CLASS: None, UNIT_CLASS: None}
        self.open_captures: dict[str, int] = {}

    def handle_starttag(self, tag, attrs):
        attr = dict(attrs)
        classes = (attr.get("class") or "").split()
        inside = self.container_depth is not None
        if tag == "div" and not self.has_container and attr.get("id") == CONTAINER_ID:
            self.has_container = True
            inside = True
            if tag not in VOID_ELEMENTS:
                self.container_depth = len(self.stack)
        elif inside:
            if tag == "div" and UNAVAILABLE_CLASS in classes:
                self.unavailable = True
            if tag == "span":
                for cls in (SHELF_CLASS, UNIT_CLASS):
                    if self.captures[cls] is None and cls in classes:
                        self.captures[cls] = []
                        self.open_captures[cls] = len(self.stack)
        if tag not in VOID_ELEMENTS:
            self.stack.append(tag)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS and self.stack and self.stack[-1] == tag:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in self.stack:
            return
        depth = len(self.stack) - 1 - self.stack[::-1].index(tag)
        del self.stack[depth:]
        for cls, d in list(self.open_captures.items()):
            if d >= depth:
                del self.open_captures[cls]
        if self.container_depth is not None and depth <= self.container_depth:
            self.container_depth = None
            raise _Done

    def handle_data(self, data):
        for cls in self.open_captures:
            self.captures[cls].append(data)


def page_fields(html: str | None) -> tuple[bool, bool, str | None, str | None] | None:
    """(has_container, unavailable, shelf_text, unit_text) of one page; None for no page."""
    if html is None:
        return None
    if CONTAINER_ID not in html:
        return (False, False, None, None)
    parser = _PageFields()
    try:
        parser.feed(html)
        parser.close()
    except _Done:
        pass
    shelf = parser.captures[SHELF_CLASS]
    unit = parser.captures[UNIT_CLASS]
    return (
        parser.has_container,
        parser.unavailable,
        None if shelf is None else "".join(shelf),
        None if unit is None else "".join(unit),
    )
