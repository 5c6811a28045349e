"""Page repair and selection on the page shapes the jobs read."""
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from partsline.functions.html import (anchors, anchors_without_href, first_text, html_to_xml,
                                      is_login_failure, normalize_html, string_value)

PRODUCT = ("<table><tr><td>MSRP Price:<td><span>$12.00</span><tr><td>Our Price:</td><td><span> $11.00 </span>"
           "<tr><td>Your Price:</td><td>\n $10.00&nbsp;</td></tr><tr><td>4 In Stock</td></tr></table><p>x<br><p>y")
LISTING = ('<div class="Border"><a href="b?s=2&amp;page=1">First</a> <a href="b?s=2&amp;page=3">Last</a></div>'
           '<div class=ProductHeader><a href="p?pn=AB-1">Red <b>pad</b> </a></div>'
           '<div class="x ProductHeader"><a>no link</a></div><div class=ProductHeader><a href=p?pn=2></a></div>')


def test_repair_is_well_formed():
    for page in [PRODUCT, LISTING, "<ul><li>a<li>b</ul><td>stray", "<a href=x>unclosed", "\x01<b>ctl</b>"]:
        ET.fromstring(html_to_xml(page))


def test_implied_closes_keep_table_rows_flat():
    root = ET.fromstring(html_to_xml(PRODUCT))
    rows = root.findall("./table/tr")
    assert len(rows) == 4
    assert [len(r.findall("td")) for r in rows] == [2, 2, 2, 1]


def test_selection(spark):
    df = spark.createDataFrame([(PRODUCT, LISTING)], "p string, l string")
    df = df.select(normalize_html("p").xml.alias("p"), normalize_html("l").xml.alias("l"))
    row = df.select(
        first_text("p", '//td[contains(text(), "MSRP Price:")]/parent::tr/td[2]/span/text()'),
        first_text("p", '//td[contains(text(), "Our Price:")]/parent::tr/td[2]/span/text()'),
        first_text("p", '//td[contains(text(), "Your Price:")]/parent::tr/td[2]/text()'),
        first_text("p", '//td[contains(text(), "In Stock")]/text()'),
        first_text("p", '//td[contains(text(), "Nothing")]/text()'),
        anchors("l", "//*[contains(concat(' ', normalize-space(@class), ' '), ' ProductHeader ')]/a"),
        anchors_without_href("l", "//*[contains(concat(' ', normalize-space(@class), ' '), ' ProductHeader ')]/a"),
        string_value("l", "(//div[@class='Border']//a[contains(., 'Last')])[1]/@href"),
    ).first()
    assert row[:5] == ("$12.00", "$11.00", "$10.00", "4 In Stock", None)
    assert [tuple(a) for a in row[5]] == [("Red pad", "p?pn=AB-1"), ("", "p?pn=2")]
    assert row[6] == [2]
    assert row[7] == "b?s=2&page=3"


def test_login_failure(spark):
    # made-up login pages for the test
    pages = ["<span class=err>Login failed. Try again.</span>", "<p>Login failed</p>",
             "<span>ok</span>", None]
    df = spark.createDataFrame([(p,) for p in pages], "html string")
    got = [r[0] for r in df.select(is_login_failure(normalize_html("html").xml)).collect()]
    assert got == [True, False, False, False]


from hypothesis import given, settings
from hypothesis import strategies as st

TOKENS = ["<a href=x>", "<a>", "</a>", "<td>", "</td>", "<tr>", "<table>", "</table>", "<p>", "<br>", "<li>",
          "<span class='price'>", "</span>", "&nbsp;", "&amp;", "&#0;", "&#xD800;", "<!--", "-->", "<!DOCTYPE html>",
          "<![CDATA[", "]]>", "<?xml ?>", "<b", "<x:y>", "<a href='1' href='2'>", "<div id=\"a\" @click=z>", "\x00",
          "\x1f", "é", "<", ">", "&", "text", " ", "\n", "</html>", "<html lang=en>", "<script>if (a<b) {}</script>"]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(TOKENS), max_size=40))
def test_repair_never_breaks(parts):
    # made-up markup fragments, including broken and hostile ones
    doc = "".join(parts)
    out = _normalize_one(doc)
    if out["xml"] is not None:
        ET.fromstring(out["xml"])
    else:
        assert out["error"]


def _normalize_one(doc):
    import pandas as pd

    from partsline.functions.html import _normalize_series
    return _normalize_series(pd.Series([doc])).iloc[0].to_dict()


def test_whitespace_only_text_is_empty_not_null(spark):
    df = spark.createDataFrame([("<table><tr><td>Our Price:</td><td><span> \xa0\n</span></td></tr></table>",)], "h string")
    row = df.select(first_text(normalize_html("h").xml, '//td[contains(text(), "Our Price:")]/parent::tr/td[2]/span/text()'),
                    first_text(normalize_html("h").xml, '//td[contains(text(), "Our Price:")]/parent::tr/td[2]/span/text()',
                               strip=False)).first()
    assert row[0] == "" and row[1] == " \xa0\n"


def test_plain_pages_are_read_like_all_others():
    from partsline.functions import html as H

    # Made-up pages: the first ones hold plain tags only.
    plain = ["<!DOCTYPE html><html lang=en><title>A &amp; B</title><!-- x --><p class='a b'>1 > 0<p>2<br>3",
             '<table><tr><td><a HREF="x?a=1&amp;b=2">One <b>two</b></a><td><a>\x01</a></table>tail &eacute;',
             "<script>var x = 1</script><ul><li>a<li><img src=a/></div></ul>", "", "no tags &amp"]
    others = ["a < b", "<script>if (a < b) c()</script>", "<a title='>'>x</a>", "<p a:b=1>", "<title>a<b>c</b></title>"]
    for page in plain + others:
        assert H._read_plain(page, H._XmlWriter()) == (page in plain)
        writer = H._XmlWriter()
        reader = H._LenientReader(writer)
        reader.feed(page)
        reader.close()
        assert H.html_to_xml(page) == writer.xml()
