"""Column functions against Python's own string and URL handling."""
import urllib.parse

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from partsline.functions import text as T


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


WS = [" ", "\t", "\n", "\r", "\x0b", "\x0c", "\xa0", " ", "　", "\x1c", "\x1f", " "]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(WS + list("ab é½-")), max_size=12), min_size=1, max_size=20))
def test_strip_matches_python(spark, values):
    got = _one(spark, T.strip_text("v"), values)
    assert got == [v.strip() for v in values]


def test_product_number_examples(spark):
    urls = ["https://s/p?pn=A%252FB", "https://s/p?pn=A+B", "https://s/p?pn=A%2BB", "https://s/p?pn=&pn=Z",
            "https://s/p?pn=50%", "https://s/p?x=1", "https://s/p?pn=Q#pn=R", None]
    got = _one(spark, T.product_number_from_url("v"), urls)
    assert got == ["A/B", "A B", "A+B", "Z", "50%", "", "Q", ""]


def _python_pn(url):
    values = urllib.parse.parse_qs(urllib.parse.urlparse(url).query).get("pn", [])
    return urllib.parse.unquote(values[0]) if values else ""


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aZ09-+/ %2BFé")), min_size=1, max_size=10),
                min_size=1, max_size=10))
def test_product_number_matches_urllib(spark, values):
    quoted = [urllib.parse.quote(v, safe="+%") for v in values]
    urls = [f"https://parts.test/shop/product?pn={q}" for q in quoted]
    got = _one(spark, T.product_number_from_url("v"), urls)
    assert got == [_python_pn(u) for u in urls]


def test_parse_price_examples(spark):
    got = _one(spark, T.parse_price("v"), ["$1,299.99", "Call", "-5.00", "$5 - $7", "1.299,99",
                                           "$10.00 - $20.00", None, "", "."])
    assert got == [1299.99, None, 5.0, 57.0, 1.29999, None, None, None, None]


def test_normalize_sku_and_template(spark):
    df = spark.createDataFrame([("ab-12 x", "https://q/?s={}&t={}")], "v string, t string")
    row = df.select(T.normalize_sku("v"), T.fill_url_template("t", T.normalize_sku("v"))).first()
    assert tuple(row) == ("ab12x", "https://q/?s=ab12x&t=ab12x")


def test_disambiguate_name_nulls(spark):
    df = spark.createDataFrame([("p", "1", True), ("p", None, True), (None, "2", True), ("q", None, False)],
                               "d string, s string, dup boolean")
    got = [r[0] for r in df.select(T.disambiguate_name("d", "s", F.col("dup"))).collect()]
    assert got == ["p - 1", None, None, "q"]


def test_mojibake_repair(spark):
    # made-up names, garbled here on purpose by decoding their UTF-8 bytes as Latin-1
    good = ["Café Racer", "10–12 mm", "Ø 63.5", "plain"]
    garbled = [g.encode("utf-8").decode("latin-1") for g in good]
    values = garbled + ["Ã(", "naïve", "Ø"]
    got = [tuple(r) for r in spark.createDataFrame([(v,) for v in values], "v string")
           .select(T.repair_latin1_mojibake("v")["repaired"], T.repair_latin1_mojibake("v")["changed"]).collect()]
    assert got[:4] == [("Café Racer", True), ("10–12 mm", True), ("Ø 63.5", True), ("plain", False)]
    # invalid UTF-8 bytes, a Latin-1 word that is not mojibake, and a character above U+00FF stay as they are
    assert got[4:] == [("Ã(", False), ("naïve", False), ("Ø", False)]
