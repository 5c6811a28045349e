"""Make fetched HTML queryable with Spark's XPath functions.

Spark's ``xpath*`` functions need well-formed XML, and fetched pages are not:
tags are left open, ``&nbsp;`` is an HTML-only entity, attributes go
unquoted.  ``normalize_html`` repairs one page into XHTML with the standard
library's lenient ``html.parser``; it runs as a vectorized pandas UDF, once per
page, and every selection afterwards is Spark's own ``xpath``.

Repair follows the usual HTML parsing rules that matter for selection: void
elements close themselves, a new ``td``/``th``/``tr``/``li``/``p`` closes the
open one it implies, an end tag closes everything opened after its start tag,
and no ``tbody`` is inserted (selectors rely on ``table/tr``).  Characters and
names that XML forbids are dropped.

Two details make selections exact:

* Spark's ``xpath`` returns text and attribute values only, not the string
  value of an element, so every anchor also carries its full descendant text
  in the ``data-anchor-text`` attribute.  Anchor lists are then two attribute
  lists taken from the same node set, which stay aligned.
* XPath strings must be literals, so selectors are parameters of the
  functions, not columns.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partsline.functions.text import col_, strip_text

ANCHOR_TEXT_ATTR = "data-anchor-text"
ANCHOR_HREF_FLAG_ATTR = "data-has-href"

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split())
# Start tags that close an open paragraph.
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul".split())
# Elements that bound the search for an implicitly closed element.
SCOPE_BOUNDARY = frozenset("applet caption html table td th marquee object template button".split())
_TABLE_PARTS = frozenset({"table", "tbody", "thead", "tfoot", "html"})
# For a start tag: (the open elements it closes, the elements that stop the
# search for them).  Everything opened after the closed element closes too.
IMPLIED_END = {
    "p": (frozenset({"p"}), SCOPE_BOUNDARY),
    "li": (frozenset({"li"}), SCOPE_BOUNDARY | {"ol", "ul"}),
    "dt": (frozenset({"dt", "dd"}), SCOPE_BOUNDARY | {"dl"}),
    "dd": (frozenset({"dt", "dd"}), SCOPE_BOUNDARY | {"dl"}),
    "td": (frozenset({"td", "th"}), _TABLE_PARTS | {"tr"}),
    "th": (frozenset({"td", "th"}), _TABLE_PARTS | {"tr"}),
    "tr": (frozenset({"tr"}), _TABLE_PARTS),
    "tbody": (frozenset({"tbody", "thead", "tfoot"}), frozenset({"table", "html"})),
    "thead": (frozenset({"tbody", "thead", "tfoot"}), frozenset({"table", "html"})),
    "tfoot": (frozenset({"tbody", "thead", "tfoot"}), frozenset({"table", "html"})),
    "option": (frozenset({"option"}), frozenset({"select", "html"})),
    "a": (frozenset({"a"}), SCOPE_BOUNDARY),
}
# Spark's XPath functions refuse longer names and more attributes on one element.
_XML_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9._-]{0,899}\Z")
MAX_ATTRIBUTES = 9_000
_XML_FORBIDDEN = re.compile("[^\t\n\r\x20-\ud7ff\ue000-\ufffd\U00010000-\U0010ffff]")


_CELLS = frozenset({"td", "th", "caption"})
_TABLE_TAGS = frozenset({"table", "tbody", "thead", "tfoot", "tr", "td", "th", "caption"})
_IN_ATTRIBUTE = {'"': "&quot;", "\r": "&#13;", "\n": "&#10;", "\t": "&#09;"}


def _clean(text: str) -> str:
    return _XML_FORBIDDEN.sub("", text)


class _StartTag:
    """A start tag: what it closes, and how it is written."""

    __slots__ = ("attributes", "closes", "empty", "head", "name")

    def __init__(self, name: str, attrs: list[tuple[str, str | None]], self_closing: bool):
        self.name = name
        self.attributes: dict[str, str] = {}
        for key, value in attrs:
            if _XML_NAME.match(key) and not key.startswith("xml") and key not in self.attributes:
                self.attributes[key] = _clean(value or "")
        if name == "a":
            has_href = "href" in self.attributes
            self.attributes[ANCHOR_TEXT_ATTR] = ""
            self.attributes[ANCHOR_HREF_FLAG_ATTR] = "1" if has_href else "0"
        self.closes = [IMPLIED_END[key] for key, wanted in (("p", name in CLOSES_PARAGRAPH), (name, name in IMPLIED_END)) if wanted]
        self.empty = self_closing or name in VOID_ELEMENTS
        self.head = _head(name, self.attributes)


def _head(name: str, attributes: dict[str, str]) -> str:
    return f"<{name}" + "".join(f' {key}="{escape(value, _IN_ATTRIBUTE)}"' for key, value in attributes.items())


class _XmlWriter:
    """Write XML from the tags and texts of a page, closing what HTML leaves implied."""

    def __init__(self) -> None:
        self.root: dict[str, str] = {}
        self.names = ["html"]
        # Of each open element: where its start tag stands in ``out``, and how many texts came before it.
        self.places = [(0, 0)]
        self.out = [""]
        self.texts: list[str] = []
        self.most_attributes = 0

    def text(self, data: str) -> None:
        if data:
            self.texts.append(data)
            self.out.append(escape(data))

    def start(self, tag: _StartTag) -> None:
        if tag.name == "html":
            self.root |= {key: value for key, value in tag.attributes.items() if key not in self.root}
            return
        for names, boundaries in tag.closes:
            for i in range(len(self.names) - 1, 0, -1):
                if self.names[i] in names:
                    self._close(i)
                    break
                if self.names[i] in boundaries:
                    break
        if len(tag.attributes) > self.most_attributes:
            self.most_attributes = len(tag.attributes)
        if tag.empty:
            self.out.append(tag.head + " />")
        else:
            self.names.append(tag.name)
            self.places.append((len(self.out), len(self.texts)))
            self.out.append(tag.head)

    def end(self, name: str) -> None:
        if name == "html" or name in VOID_ELEMENTS:
            return
        for i in range(len(self.names) - 1, 0, -1):
            if self.names[i] == name:
                self._close(i)
                return
            # A stray end tag inside a cell leaves the cell, its row and its table open.
            if self.names[i] in _CELLS and name not in _TABLE_TAGS:
                return

    def _close(self, depth: int) -> None:
        """Close the open element at ``depth`` and all inside it."""
        out = self.out
        while len(self.names) > depth:
            name = self.names.pop()
            at, first = self.places.pop()
            if name == "a" and len(self.texts) > first:
                text = escape("".join(self.texts[first:]), _IN_ATTRIBUTE)
                out[at] = out[at].replace(f' {ANCHOR_TEXT_ATTR}=""', f' {ANCHOR_TEXT_ATTR}="{text}"', 1)
            if len(out) == at + 1:
                out[at] += " />"
            else:
                out[at] += ">"
                out.append(f"</{name}>")

    def xml(self) -> str:
        if max(self.most_attributes, len(self.root)) > MAX_ATTRIBUTES:
            raise ValueError(f"more than {MAX_ATTRIBUTES} attributes on one element")
        self.out[0] = _head("html", self.root)
        self._close(0)
        return "".join(self.out)


class _LenientReader(HTMLParser):
    """Hands the tags and texts of any page to a writer."""

    def __init__(self, writer: _XmlWriter) -> None:
        super().__init__(convert_charrefs=True)
        self.writer = writer

    def handle_starttag(self, tag, attrs):
        if _XML_NAME.match(tag):
            self.writer.start(_StartTag(tag, attrs, self_closing=False))

    def handle_startendtag(self, tag, attrs):
        if _XML_NAME.match(tag):
            self.writer.start(_StartTag(tag, attrs, self_closing=True))

    def handle_endtag(self, tag):
        self.writer.end(tag)

    def handle_data(self, data):
        self.writer.text(_clean(data))


# Tags that can be read only one way.  Most pages hold no others, and their tags recur from page to page.
_BETWEEN_TAGS = re.compile("(<[^>]*>)")
_PLAIN_ATTRIBUTE = r"""[ \t\n\r\f]+([A-Za-z_][A-Za-z0-9_.-]*)(?:=(?:"([^"<>]*)"|'([^'<>]*)'|([^\s"'<>=`]+)))?(?=[ \t\n\r\f/>])"""
_PLAIN_ATTRIBUTES = re.compile(_PLAIN_ATTRIBUTE)
_PLAIN_START = re.compile(rf"<([A-Za-z][A-Za-z0-9]*)((?:{_PLAIN_ATTRIBUTE})*+)[ \t\n\r\f]*(/?)>")
_PLAIN_END = re.compile("</([A-Za-z][A-Za-z0-9]*)>")
_PLAIN_DECLARATION = re.compile("<!doctype[^<>]*>|<!--(?:[^<>-]|-(?!-))*-->", re.IGNORECASE)
_LONGEST_PLAIN_TAG = 2_000
# Elements whose content is read by rules of its own.
_OWN_RULES = frozenset("iframe noembed noframes plaintext script style textarea title xmp".split())


@lru_cache(maxsize=4_096)
def _plain_tag(tag: str) -> _StartTag | str | None:
    """A start tag, the name of an end tag, '' for what leaves no trace, or None if the tag needs the lenient reader."""
    if len(tag) > _LONGEST_PLAIN_TAG:
        return None
    if end := _PLAIN_END.fullmatch(tag):
        return end[1].lower()
    if start := _PLAIN_START.fullmatch(tag):
        if "&" in tag.replace("&amp;", ""):
            return None
        found = _PLAIN_ATTRIBUTES.finditer(tag, start.start(2), start.end(2) + 1)
        attrs = [(m[1].lower(), (m[2] or m[3] or m[4] or "").replace("&amp;", "&")) for m in found]
        return _StartTag(start[1].lower(), attrs, self_closing=start[start.re.groups] == "/")
    return "" if _PLAIN_DECLARATION.fullmatch(tag) else None


def _read_plain(html: str, writer: _XmlWriter) -> bool:
    """Hand a page with plain tags only to ``writer``; False, and nothing written, for all other pages."""
    parts = _BETWEEN_TAGS.split(html)
    texts, tags = parts[::2], [_plain_tag(tag) for tag in parts[1::2]]
    if None in tags or "<" in texts[-1]:
        return False
    for i, tag in enumerate(tags):
        if type(tag) is _StartTag and tag.name in _OWN_RULES:
            # Short of other tags and references, their content is plain text; references count in titles.
            if tags[i + 1:i + 2] != [tag.name] or ("&" in texts[i + 1] and tag.name != "title"):
                return False
    forbidden = _XML_FORBIDDEN.search(html) is not None
    tags.append("")
    for text, tag in zip(texts, tags, strict=True):
        if text:
            if "&" in text:
                text = _clean(unescape(text))
            elif forbidden:
                text = _clean(text)
            writer.text(text)
        if type(tag) is _StartTag:
            writer.start(tag)
        elif tag:
            writer.end(tag)
    return True


def html_to_xml(html: str) -> str:
    """Repair one HTML document into well-formed XHTML (see the module notes)."""
    writer = _XmlWriter()
    if not _read_plain(html, writer):
        reader = _LenientReader(writer)
        reader.feed(html)
        reader.close()
    return writer.xml()


NORMALIZED_TYPE = T.StructType([
    T.StructField("xml", T.StringType()),
    T.StructField("error", T.StringType()),
])


def _normalize_series(html: pd.Series) -> pd.DataFrame:
    xml_out, err_out = [], []
    for doc in html:
        if doc is None or (isinstance(doc, float) and pd.isna(doc)):
            xml_out.append(None)
            err_out.append(None)
            continue
        try:
            xml_out.append(html_to_xml(doc))
            err_out.append(None)
        except Exception as exc:  # one unrepairable page must not fail the job; it gets an error value
            xml_out.append(None)
            err_out.append(f"{type(exc).__name__}: {exc}")
    return pd.DataFrame({"xml": xml_out, "error": err_out})


# Marked non-deterministic so the optimizer evaluates it once per row instead
# of copying it into every filter and projection that reads its result.
_normalize_udf = F.pandas_udf(_normalize_series, NORMALIZED_TYPE).asNondeterministic()


def normalize_html(html: Column | str) -> Column:
    """struct(xml, error): the repaired page, or NULL and an error message.

    A NULL page gives NULL for both.
    """
    return _normalize_udf(col_(html))


# ---------------------------------------------------------------- selection --
def select_texts(xml: Column | str, path: str) -> Column:
    """All values selected by ``path`` (which must end in text() or an attribute)."""
    return F.xpath(col_(xml), F.lit(path))


def first_text(xml: Column | str, path: str, strip: bool = True) -> Column:
    """The first value selected by ``path``; NULL when nothing matches.

    With ``strip`` the value loses leading and trailing Unicode whitespace, so
    whitespace alone gives ''.
    """
    value = F.get(select_texts(xml, path), 0)
    return strip_text(value) if strip else value


def string_value(xml: Column | str, path: str) -> Column:
    """XPath string value (all descendant text) of the first node of ``path``; NULL if none."""
    c = col_(xml)
    # Each call parses the page.  Only an empty value leaves open whether there is a node, and the lambda reads the value once.
    value = F.array(F.xpath_string(c, F.lit(path)))
    return F.get(F.transform(value, lambda text: F.when((text != "") | F.xpath_boolean(c, F.lit(path)), text)), 0)


def has_node(xml: Column | str, path: str) -> Column:
    return F.xpath_boolean(col_(xml), F.lit(path))


def count_nodes(xml: Column | str, path: str) -> Column:
    return F.xpath_int(col_(xml), F.lit(f"count({path})"))


def anchors(xml: Column | str, path: str) -> Column:
    """array<struct<text, href>> of the anchors at ``path`` that have an href.

    ``path`` is a location path whose last step selects ``a`` elements.  Text is
    all descendant text, stripped; href is the attribute value, entities decoded.
    """
    c = col_(xml)
    texts = F.xpath(c, F.lit(f"{path}[@href]/@{ANCHOR_TEXT_ATTR}"))
    hrefs = F.xpath(c, F.lit(f"{path}[@href]/@href"))
    zipped = F.arrays_zip(texts.alias("text"), hrefs.alias("href"))
    return F.transform(zipped, lambda a: F.struct(strip_text(a["text"]).alias("text"),
                                                  a["href"].alias("href")))


def anchor_links(xml: Column | str, path: str) -> Column:
    """The ``href`` of each of the ``anchors`` at ``path``, for jobs that don't read their text."""
    return F.xpath(col_(xml), F.lit(f"{path}[@href]/@href"))


def anchors_without_href(xml: Column | str, path: str) -> Column:
    """1-based positions, among all matches of ``path``, of the anchors lacking href."""
    flags = F.xpath(col_(xml), F.lit(f"{path}/@{ANCHOR_HREF_FLAG_ATTR}"))
    positions = F.transform(flags, lambda f, i: F.when(f == "0", i + 1))
    return F.filter(positions, lambda p: p.isNotNull())


LOGIN_FAILED_PATH = '//span[text()[contains(., "Login failed")]]'


# What the repair drops, so that the text around it joins: comments, tags it has no place for, control characters.
_DROPPED = r"(?:<!--.*?-->|<[^>]*>|\p{Cntrl})*+"
_SPLIT_LOGIN_FAILED = "(?s)" + _DROPPED.join("Login failed")


def may_be_login_failure(html: Column | str) -> Column:
    """False only when the raw page can't hold the phrase, also not split by markup or with letters written as references."""
    page = col_(html)
    return F.coalesce((F.instr(page, "&#") > 0) | page.rlike(_SPLIT_LOGIN_FAILED), F.lit(False))


def may_be_unreadable(html: Column | str) -> Column:
    """False only when the repair of the raw page can't fail: it is too short for too many attributes and has no odd section."""
    page = col_(html)
    return F.coalesce((F.octet_length(page) > 2 * MAX_ATTRIBUTES) | (F.instr(page, "<![") > 0), F.lit(False))


def is_login_failure(xml: Column | str) -> Column:
    """True when the page has a span whose own text contains 'Login failed'.

    The text of the repaired page is checked first, so most pages never reach the XPath.
    """
    return F.coalesce(
        F.when(F.instr(col_(xml), "Login failed") > 0, has_node(xml, LOGIN_FAILED_PATH)),
        F.lit(False))
