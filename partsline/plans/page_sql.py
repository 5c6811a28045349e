"""Reference SQL (DuckDB dialect) for the page-reading jobs, written with patterns on the raw HTML.

The jobs themselves repair each page and select with XPath; these statements
reach the same values by matching the fixed markup of the store and the
competitor sites with regular expressions, which makes them an independent
statement of what the jobs return.  They are used by the tests only.  Each
is one SELECT statement; the helpers below build its repeated expressions.
"""

# Unicode whitespace that stripping removes (Python's str.strip set).
_WS = (r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
       r"\x{202f}\x{205f}\x{3000}]")
# HTML entities that occur in these pages, and their characters.
_ENTITIES = [("&nbsp;", "chr(160)"), ("&lt;", "'<'"), ("&gt;", "'>'"), ("&quot;", "'\"'"),
             ("&#39;", "''''"), ("&amp;", "'&'")]

STORE = "https://parts.example.com/shop/"


def unent(x: str) -> str:
    """SQL expression: ``x`` with the HTML entities decoded."""
    for entity, char in _ENTITIES:
        x = f"replace({x}, '{entity}', {char})"
    return x


def strip_ws(x: str) -> str:
    """SQL expression: ``x`` without leading and trailing Unicode whitespace."""
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def login_failed(h: str) -> str:
    return f"coalesce(regexp_matches({h}, '<span[^>]*>[^<]*Login failed'), false)"


def decode_pn(u: str) -> str:
    """SQL expression: the first non-empty pn value of URL ``u``, decoded twice; '' if none."""
    query = f"regexp_extract({u}, '^[^?#]*[?]([^#]*)', 1)"
    raw = f"nullif(regexp_extract({query}, '(?:^|&)pn=([^&]+)', 1), '')"
    once = f"url_decode(replace({raw}, '+', ' '))"
    return f"coalesce(url_decode(replace({once}, '+', '%2B')), '')"


def latest(table: str, where: str = "true") -> str:
    """SQL query: the latest fetch of each URL of ``table`` (rows filtered by ``where`` first)."""
    return (f"SELECT * FROM {table} WHERE {where} QUALIFY row_number() OVER (PARTITION BY url "
            f"ORDER BY fetched_at DESC, status DESC, final_url DESC NULLS LAST, html DESC NULLS LAST) = 1")


def first_match(text: str, pattern: str, group_pattern: str) -> str:
    """SQL expression: the group of ``group_pattern`` when ``pattern`` matches ``text``, else NULL."""
    return f"CASE WHEN regexp_matches({text}, '{pattern}') THEN regexp_extract({text}, '{group_pattern}', 1) END"


def _cell(label: str, span: bool) -> str:
    inner = "<span>" if span else ""
    value = first_match("html", f"<td>{label}</td><td>{inner}[^<]", f"<td>{label}</td><td>{inner}([^<]+)")
    return strip_ws(unent(value))


PRODUCT_DETAILS_SQL = f"""
WITH p AS (SELECT * FROM ({latest("store_pages", f"starts_with(url, '{STORE}product?')")})
           WHERE status = 200 AND NOT {login_failed("html")})
SELECT url AS request_url, coalesce(final_url, url) AS url,
       {decode_pn("coalesce(final_url, url)")} AS product_number,
       {_cell("MSRP Price:", True)} AS msrp_price,
       {_cell("Our Price:", True)} AS our_price,
       {_cell("Your Price:", False)} AS your_price,
       {strip_ws(unent(first_match("html", "<td>[^<]*In Stock", "<td>([^<]*In Stock[^<]*)")))} AS in_stock_status
FROM p
"""

_PRODUCT_ANCHOR = '<div class=ProductHeader><a href="[^"]*">.*?</a>'
_ANCHOR_TEXT = strip_ws(unent("regexp_replace(regexp_extract(m, '<a href=\"[^\"]*\">(.*?)</a>', 1), '<[^>]*>', '', 'g')"))
_ANCHOR_HREF = unent("regexp_extract(m, '<a href=\"([^\"]*)\"', 1)")

PRODUCT_LISTING_SQL = f"""
WITH p AS (SELECT url, html FROM ({latest("store_pages", f"starts_with(url, '{STORE}browse?s=')")})
           WHERE status = 200 AND NOT {login_failed("html")}),
a AS (SELECT url, unnest(regexp_extract_all(html, '{_PRODUCT_ANCHOR}')) AS m,
             unnest(range(1, 1 + len(regexp_extract_all(html, '{_PRODUCT_ANCHOR}')))) AS position
      FROM p)
SELECT url AS listing_url, CAST(position AS INTEGER) AS position, {_ANCHOR_TEXT} AS product_name,
       '{STORE}' || {_ANCHOR_HREF} AS url
FROM a
"""

_QUOTE_SPAN = '<span class=(?:price|"(?:[^"]* )?price(?: [^"]*)?")>'
QUOTE_TEXT = f"regexp_replace(regexp_extract(html, '{_QUOTE_SPAN}(.*?)</span>', 1), '<[^>]*>', '', 'g')"

QUOTE_PAGE_PRICES_SQL = f"""
WITH s AS (SELECT site, split_part(quote_url_template, '{{}}', 1) AS prefix FROM competitor_sites),
p AS (SELECT s.site, c.* FROM competitor_pages c JOIN s ON starts_with(c.url, s.prefix)
      QUALIFY row_number() OVER (PARTITION BY s.site, c.url ORDER BY fetched_at DESC, status DESC,
                                 final_url DESC NULLS LAST, html DESC NULLS LAST) = 1),
t AS (SELECT site, url, status,
        CASE WHEN status = 200 AND regexp_matches(html, '{_QUOTE_SPAN}') THEN {unent(QUOTE_TEXT)} END AS price_text
      FROM p)
SELECT site, url, status, price_text,
       TRY_CAST(nullif(regexp_replace(price_text, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS price
FROM t
"""

_H5 = "regexp_extract(html, '<div id=variant-info-wrap><div><h5>(.*?)</h5>', 1)"

OFFER_PRICE = first_match("html", "</h5><div><div>[^<]*</div><div><div>[^<]", "</h5><div><div>[^<]*</div><div><div>([^<]+)")

OFFER_DETAILS_SQL = f"""
WITH s AS (SELECT search_base_url AS b FROM competitor_sites WHERE search_base_url IS NOT NULL),
p AS (SELECT l.url, l.html, {_H5} AS h5 FROM ({latest("competitor_pages")}) l, s
      WHERE starts_with(l.url, s.b || 'item/') AND l.status = 200 AND NOT {login_failed("l.html")})
SELECT url,
  {unent(first_match("h5", "^<span>[^<]*</span><span>[^<]", "^<span>[^<]*</span><span>([^<]+)"))} AS page_part_number,
  {unent(first_match("h5", "^(?:<span>[^<]*</span>){3}<span>[^<]", "^(?:<span>[^<]*</span>){3}<span>([^<]+)"))}
    AS page_sku,
  {unent(first_match("html", "<div id=maincontent><main><div><h1>[^<]", "<div id=maincontent><main><div><h1>([^<]+)"))}
    AS title,
  {unent(OFFER_PRICE)}
    AS price
FROM p
"""


def _counting(table: str, where: str) -> str:
    return f"SELECT * FROM ({latest(table, where)}) WHERE status = 200 AND NOT {login_failed('html')}"


_ANCHOR = '<a href="[^"]*">.*?</a>'
_CATEGORY_ROW = "regexp_extract(html, '<div id=ProductCategories><table><tr>.*?</tr><tr>(.*?)</tr>', 1)"
_SUB_ROW = '<tr><td>(?:[^<]|<img[^>]*>)*</td><td>' + _ANCHOR
_LAST = "regexp_extract(regexp_extract(html, '<div class=Border>(.*?)</div>', 1), '<a href=\"([^\"]*)\">[^<]*Last', 1)"

# Shared CTEs of the catalog walk: categories (c), sub-categories (s), page
# counts (n), listing pages (l) and product links (k).
_WALK = f"""
home AS ({_counting("store_pages", f"url = '{STORE}'")}),
c AS (SELECT unnest(regexp_extract_all({_CATEGORY_ROW}, '<li><div>{_ANCHOR}')) AS m,
             unnest(range(1, 1 + len(regexp_extract_all({_CATEGORY_ROW}, '<li><div>{_ANCHOR}')))) AS cat_pos
      FROM home),
cats AS (SELECT cat_pos, {_ANCHOR_TEXT} AS category, '{STORE}' || {_ANCHOR_HREF} AS url FROM c),
catpages AS ({_counting("store_pages", "true")}),
sa AS (SELECT cats.cat_pos, cats.category, unnest(regexp_extract_all(p.html, '{_SUB_ROW}')) AS row,
              unnest(range(1, 1 + len(regexp_extract_all(p.html, '{_SUB_ROW}')))) AS sub_pos
       FROM cats JOIN catpages p ON p.url = cats.url WHERE cats.category <> 'Other'),
s AS (SELECT cat_pos, 0 AS sub_pos, category, 'Other' AS sub_category, url FROM cats WHERE category = 'Other'
      UNION ALL
      SELECT cat_pos, sub_pos, category,
             {_ANCHOR_TEXT.replace("(m,", "(regexp_extract(row, '(<a .*)', 1),")} AS sub_category,
             '{STORE}' || {_ANCHOR_HREF.replace("(m,", "(row,")} AS url FROM sa),
n AS (SELECT p.url, coalesce(TRY_CAST(nullif(regexp_extract({unent(_LAST)}, 'page=([0-9]+)', 1), '') AS INTEGER), 1)
             AS n_pages
      FROM (SELECT DISTINCT url FROM s) u JOIN catpages p ON p.url = u.url),
l AS (SELECT url, CAST(i AS INTEGER) AS page_no,
             CASE WHEN n_pages > 1 THEN url || '&page=' || i ELSE url END AS page_url
      FROM (SELECT url, n_pages, unnest(generate_series(1, n_pages)) AS i FROM n WHERE n_pages >= 1)),
k AS (SELECT p.url AS page_url, unnest(regexp_extract_all(p.html, '{_PRODUCT_ANCHOR}')) AS m
      FROM catpages p WHERE p.url IN (SELECT page_url FROM l))
"""

CATEGORY_LINKS_SQL = f"WITH {_WALK} SELECT category, url FROM cats"

SUBCATEGORY_LINKS_SQL = f"WITH {_WALK} SELECT category, sub_category, url FROM s"

LISTING_PAGE_COUNT_SQL = f"WITH {_WALK} SELECT url, n_pages FROM n"

EXPAND_LISTING_PAGES_SQL = f"WITH {_WALK} SELECT url, page_no, page_url FROM l"

# A sub-category URL reached twice keeps the context of its first link in page order.
_CONTEXT = "ctx AS (SELECT url, first((category, sub_category) ORDER BY cat_pos, sub_pos) AS cs FROM s GROUP BY url)"

CATALOG_DISCOVERY_SQL = f"""WITH {_WALK},
{_CONTEXT}
SELECT ctx.cs[1] AS category, ctx.cs[2] AS sub_category, {_ANCHOR_TEXT} AS product_name,
       '{STORE}' || {_ANCHOR_HREF} AS url
FROM k JOIN l ON k.page_url = l.page_url JOIN ctx ON ctx.url = l.url
"""


# ------------------------------------------------------- competitor search --
_SEARCH = "'isearch3?searchterm='"
_HOLDER = "regexp_extract(html, '<div id=productholder><ul>(.*?)</ul></div>', 1)"


def _count_span(span_id: str) -> str:
    text = strip_ws(unent(f"regexp_extract(html, '<span id={span_id}>([^<]*)</span>', 1)"))
    return f"TRY_CAST(nullif({text}, '') AS INTEGER)"


_SEARCH_PAGES = f"""
sb AS (SELECT search_base_url AS b FROM competitor_sites WHERE search_base_url IS NOT NULL),
sp AS (SELECT l.url, l.html, sb.b FROM ({latest("competitor_pages")}) l, sb
       WHERE starts_with(l.url, sb.b || {_SEARCH}) AND l.status = 200 AND NOT {login_failed("l.html")}),
sr AS (SELECT url, substr(url, length(b || {_SEARCH}) + 1) AS sku,
              {_count_span("MaxResultsCount")} AS total_results, {_count_span("LastIndex")} AS shown,
              list_transform(regexp_extract_all({_HOLDER}, '<li><div><a href="([^"]*)"', 1),
                             lambda x: b || {unent("x")}) AS hit_urls,
              CAST(len(regexp_extract_all({_HOLDER}, '<li><div><a>')) AS INTEGER) AS hits_without_href
       FROM sp)"""

SEARCH_RESULTS_SQL = f"WITH {_SEARCH_PAGES} SELECT url, sku, total_results, shown, hit_urls, hits_without_href FROM sr"

SEARCH_TRUNCATION_REPORT_SQL = f"""WITH {_SEARCH_PAGES}
SELECT url, sku, total_results, shown, total_results - shown AS missing FROM sr
WHERE total_results > shown
"""

_OFFERS = f"""
op AS (SELECT l.url, l.html, {_H5} AS h5 FROM ({latest("competitor_pages")}) l, sb
       WHERE starts_with(l.url, sb.b || 'item/') AND l.status = 200 AND NOT {login_failed("l.html")}),
od AS (SELECT url,
  {unent(first_match("h5", "^<span>[^<]*</span><span>[^<]", "^<span>[^<]*</span><span>([^<]+)"))} AS page_part_number,
  {unent(first_match("h5", "^(?:<span>[^<]*</span>){3}<span>[^<]", "^(?:<span>[^<]*</span>){3}<span>([^<]+)"))}
    AS page_sku,
  {unent(first_match("html", "<div id=maincontent><main><div><h1>[^<]", "<div id=maincontent><main><div><h1>([^<]+)"))}
    AS title,
  {unent(OFFER_PRICE)}
    AS price
  FROM op),
hits AS (SELECT DISTINCT k.sku, unnest(sr.hit_urls) AS url
         FROM (SELECT DISTINCT sku FROM price_list WHERE sku IS NOT NULL) k, sb
         JOIN sr ON sr.url = sb.b || {_SEARCH} || k.sku),
m AS (SELECT h.sku, h.url, coalesce(h.sku = od.page_sku OR h.sku = od.page_part_number, false) AS matched,
             od.title, od.price, od.page_part_number, od.page_sku
      FROM hits h JOIN od ON od.url = h.url)"""

COMPETITOR_SEARCH_MATCH_SQL = f"""WITH {_SEARCH_PAGES}, {_OFFERS}
SELECT sku, url, matched, CASE WHEN matched THEN title END AS product_name,
       CASE WHEN matched THEN price END AS price, page_part_number, page_sku
FROM m
"""

UNMATCHED_OFFER_REVIEW_SQL = f"""WITH {_SEARCH_PAGES}, {_OFFERS}
SELECT sku, count(*) AS n_hits,
       coalesce(list_sort(list_distinct(list(page_sku) FILTER (WHERE page_sku IS NOT NULL))), []::VARCHAR[])
         AS page_skus,
       coalesce(list_sort(list_distinct(list(page_part_number) FILTER (WHERE page_part_number IS NOT NULL))),
                []::VARCHAR[]) AS page_part_numbers
FROM m GROUP BY sku HAVING NOT bool_or(matched)
"""

# ------------------------------------------------------------ quote matrix --
_SITE_PRICES = f"""
qs AS (SELECT site, quote_url_template, split_part(quote_url_template, '{{}}', 1) AS prefix FROM competitor_sites),
qp AS (SELECT qs.site, c.* FROM competitor_pages c JOIN qs ON starts_with(c.url, qs.prefix)
       QUALIFY row_number() OVER (PARTITION BY qs.site, c.url ORDER BY fetched_at DESC, status DESC,
                                  final_url DESC NULLS LAST, html DESC NULLS LAST) = 1),
qt AS (SELECT site, url, status,
         CASE WHEN status = 200 AND regexp_matches(html, '{_QUOTE_SPAN}') THEN {unent(QUOTE_TEXT)} END AS price_text
       FROM qp),
qprice AS (SELECT site, url, status,
                  TRY_CAST(nullif(regexp_replace(price_text, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS price FROM qt),
ks AS (SELECT DISTINCT sku FROM price_list WHERE sku IS NOT NULL),
ku AS (SELECT ks.sku, qs.site,
              replace(qs.quote_url_template, '{{}}', replace(replace(ks.sku, '-', ''), ' ', '')) AS url
       FROM ks CROSS JOIN qs),
skp AS (SELECT ku.sku, ku.site, qprice.price FROM ku JOIN qprice ON qprice.site = ku.site AND qprice.url = ku.url
        WHERE qprice.price IS NOT NULL)"""


def price_matrix_sql(site_names: list[str]) -> str:
    """Every price-list line with one '<site>_Price' column per site name."""
    cols = ",\n       ".join(
        "max(skp.price) FILTER (WHERE skp.site = '" + name + "') AS \"" + name + "_Price\"" for name in site_names)
    picked = ", ".join('wide."' + name + '_Price"' for name in site_names)
    return f"""WITH {_SITE_PRICES},
wide AS (SELECT sku, {cols} FROM skp GROUP BY sku)
SELECT p.row_id, p.brand, p.sku, p.description, p.list_price, p.upc, p.discontinued, p.source_file, p.loaded_at,
       {picked}
FROM price_list p LEFT JOIN wide ON wide.sku = p.sku
"""


COMPETITOR_COVERAGE_SQL = f"""WITH {_SITE_PRICES},
fetched AS (SELECT DISTINCT url FROM competitor_pages)
SELECT ku.site, count(DISTINCT ku.sku) AS n_skus,
       count(DISTINCT ku.sku) FILTER (WHERE f.url IS NOT NULL) AS n_fetched,
       count(DISTINCT ku.sku) FILTER (WHERE q.price IS NOT NULL) AS n_priced
FROM ku LEFT JOIN fetched f ON f.url = ku.url
LEFT JOIN qprice q ON q.site = ku.site AND q.url = ku.url
GROUP BY ku.site
"""


# --------------------------------------------------------- product reports --
_DETAILS = f"""
pd AS ({PRODUCT_DETAILS_SQL})"""

REDIRECTED_PRODUCT_PAGES_SQL = f"""WITH {_DETAILS}
SELECT request_url, url, {decode_pn("request_url")} AS requested_number, product_number,
       {decode_pn("request_url")} = product_number AS same_product
FROM pd WHERE url <> request_url
"""

_CATALOG = f"""{_WALK},
{_CONTEXT},
cat AS (SELECT ctx.cs[1] AS category, ctx.cs[2] AS sub_category, {_ANCHOR_TEXT} AS product_name,
               '{STORE}' || {_ANCHOR_HREF} AS url
        FROM k JOIN l ON k.page_url = l.page_url JOIN ctx ON ctx.url = l.url)"""

STOCK_STATUS_BY_CATEGORY_SQL = f"""WITH {_CATALOG}, {_DETAILS}
SELECT cat.category, cat.sub_category, pd.in_stock_status, count(*) AS n
FROM cat JOIN pd ON pd.request_url = cat.url
GROUP BY ALL
"""

STALE_CATALOG_URLS_SQL = f"""WITH {_CATALOG}
SELECT url, count(*) AS n_listed FROM crawled_urls
WHERE url IS NOT NULL AND url <> 'URL' AND url NOT IN (SELECT url FROM cat)
GROUP BY url
"""

NEW_CATALOG_URLS_SQL = f"""WITH {_CATALOG}
SELECT url, count(*) AS n_links FROM cat
WHERE url NOT IN (SELECT url FROM crawled_urls WHERE url IS NOT NULL)
GROUP BY url
"""

CATEGORY_TREE_SUMMARY_SQL = f"""WITH {_WALK},
kn AS (SELECT page_url, count(*) AS c FROM k GROUP BY page_url),
prod AS (SELECT l.url, sum(coalesce(kn.c, 0)) AS n FROM l LEFT JOIN kn ON kn.page_url = l.page_url GROUP BY l.url)
SELECT DISTINCT s.category, s.sub_category, s.url, n.n_pages, CAST(coalesce(prod.n, 0) AS BIGINT) AS n_products
FROM s LEFT JOIN n ON n.url = s.url LEFT JOIN prod ON prod.url = s.url
"""

STORE_VS_COMPETITOR_PRICES_SQL = f"""WITH {_DETAILS},
ds AS (SELECT direct_base_url || 'products/' AS b, direct_price_id AS i FROM competitor_sites
       WHERE direct_base_url IS NOT NULL),
ours AS (SELECT request_url, product_number,
                TRY_CAST(nullif(regexp_replace(our_price, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS our_price
         FROM pd WHERE product_number <> ''),
theirs AS (SELECT l.url,
             TRY_CAST(nullif(regexp_replace({unent("regexp_extract(l.html, '<div id=\"' || ds.i || '\"><span>([^<]*)', 1)")},
                                            '[^0-9.]', '', 'g'), '') AS DOUBLE) AS competitor_price
           FROM ({latest("competitor_pages")}) l, ds WHERE starts_with(l.url, ds.b) AND l.status = 200)
SELECT o.request_url, o.product_number, o.our_price, t.competitor_price, t.competitor_price - o.our_price AS difference
FROM ours o, ds JOIN theirs t ON t.url = ds.b || o.product_number
WHERE o.our_price IS NOT NULL AND t.competitor_price IS NOT NULL
"""

BEST_COMPETITOR_PRICE_PER_SKU_SQL = f"""WITH {_SEARCH_PAGES}, {_OFFERS}, {_SITE_PRICES},
ss AS (SELECT site FROM competitor_sites WHERE search_base_url IS NOT NULL),
cand AS (SELECT sku, site, price FROM skp
         UNION ALL
         SELECT m.sku, ss.site, TRY_CAST(nullif(regexp_replace(m.price, '[^0-9.]', '', 'g'), '') AS DOUBLE)
         FROM m, ss WHERE m.matched)
SELECT sku, min(price) AS best_price, arg_min(site, (price, site)) AS best_site, count(*) AS n_candidates
FROM cand WHERE price IS NOT NULL GROUP BY sku
"""

# ------------------------------------------------------------------ graphs --
REDIRECT_CHAIN_RESOLUTION_SQL = """
WITH RECURSIVE f AS (
  SELECT url, final_url FROM (SELECT url, final_url, fetched_at FROM store_pages
                              UNION ALL SELECT url, final_url, fetched_at FROM competitor_pages)
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, final_url DESC NULLS LAST) = 1),
nx AS (SELECT url, CASE WHEN final_url IS NOT NULL AND final_url <> url THEN final_url END AS nxt FROM f),
walk(url, cur, hops, path, done, terminal) AS (
  SELECT url, url, 0, [url], false, NULL::VARCHAR FROM nx
  UNION ALL
  SELECT w.url, n.nxt, w.hops + 1, list_append(w.path, n.nxt),
         n.nxt IS NULL OR list_contains(w.path, n.nxt) OR t.url IS NULL,
         CASE WHEN list_contains(w.path, n.nxt) THEN NULL ELSE n.nxt END
  FROM walk w JOIN nx n ON n.url = w.cur LEFT JOIN nx t ON t.url = n.nxt
  WHERE NOT w.done AND n.nxt IS NOT NULL)
SELECT w.url, CASE WHEN w.done THEN w.terminal ELSE w.cur END AS terminal_url, CAST(w.hops AS INTEGER) AS hops
FROM walk w LEFT JOIN nx n ON n.url = w.cur
WHERE w.done OR n.nxt IS NULL
"""

PART_NUMBER_EQUIVALENCE_GROUPS_SQL = f"""WITH RECURSIVE {_SEARCH_PAGES}, {_OFFERS},
e AS (SELECT sku AS a, page_part_number AS b FROM m WHERE matched
      UNION SELECT sku, page_sku FROM m WHERE matched),
e2 AS (SELECT a, b FROM e WHERE a IS NOT NULL AND a <> '' AND b IS NOT NULL AND b <> ''
       UNION SELECT b, a FROM e WHERE a IS NOT NULL AND a <> '' AND b IS NOT NULL AND b <> ''),
reach(node, other) AS (SELECT a, a FROM e2 UNION SELECT r.node, e2.b FROM reach r JOIN e2 ON e2.a = r.other),
g AS (SELECT node, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reach GROUP BY node)
SELECT node AS identifier, group_id, group_size FROM g
"""


# ------------------------------------------------------------ URL list jobs --
_NOT_HEADER = ("NOT (category IS NOT DISTINCT FROM 'Category Name' AND sub_category IS NOT DISTINCT FROM "
               "'Product Category' AND product_name IS NOT DISTINCT FROM 'Product Name' "
               "AND url IS NOT DISTINCT FROM 'URL')")
# One list row's context per URL: the smallest (category, sub_category, product_name), NULLs first.
_CONTEXT_ORDER = "ORDER BY category NULLS FIRST, sub_category NULLS FIRST, product_name NULLS FIRST"

DISTINCT_REQUESTS_SQL = f"""
SELECT url, count(*) AS n_listed, first(category {_CONTEXT_ORDER}) AS category,
       first(sub_category {_CONTEXT_ORDER}) AS sub_category, first(product_name {_CONTEXT_ORDER}) AS product_name
FROM crawled_urls WHERE {_NOT_HEADER} AND url IS NOT NULL GROUP BY url
"""

PRODUCT_NUMBER_FROM_URL_SQL = f"""
SELECT DISTINCT url, {decode_pn("url")} AS product_number
FROM crawled_urls WHERE {_NOT_HEADER} AND url IS NOT NULL
"""

_SCRAPE = f"""
todo AS (SELECT url, first(category {_CONTEXT_ORDER}) AS category, first(sub_category {_CONTEXT_ORDER}) AS sub_category,
                first(product_name {_CONTEXT_ORDER}) AS product_name
         FROM crawled_urls
         WHERE url IS NOT NULL AND url <> 'URL'
           AND url NOT IN (SELECT coalesce(request_url, url) FROM prior_products
                           WHERE coalesce(request_url, url) IS NOT NULL)
         GROUP BY url),
sp AS (SELECT * FROM ({latest("store_pages", "url IN (SELECT url FROM todo)")})
       WHERE status = 200 AND NOT {login_failed("html")}),
scraped AS (
  SELECT t.category, t.sub_category, t.product_name, {decode_pn("coalesce(sp.final_url, sp.url)")} AS product_number,
         {_cell("MSRP Price:", True)} AS msrp_price, {_cell("Our Price:", True)} AS our_price,
         {_cell("Your Price:", False)} AS your_price,
         {strip_ws(unent(first_match("html", "<td>[^<]*In Stock", "<td>([^<]*In Stock[^<]*)")))} AS in_stock_status,
         coalesce(sp.final_url, sp.url) AS url, sp.url AS request_url
  FROM todo t JOIN sp ON sp.url = t.url)"""

PRODUCT_SCRAPE_SQL = f"WITH {_SCRAPE} SELECT * FROM scraped"

INSIGHTS_OVER_PRODUCTS_SQL = f"""WITH {_SCRAPE},
products AS (SELECT category, sub_category FROM prior_products UNION ALL SELECT category, sub_category FROM scraped)
SELECT NULL::VARCHAR AS category, NULL::VARCHAR AS sub_category, count(*) AS n, true AS is_total FROM products
UNION ALL
SELECT category, sub_category, count(*), false FROM products
WHERE category IS NOT NULL AND sub_category IS NOT NULL GROUP BY category, sub_category
"""


# ------------------------------------------------------- all links, reach --
# Every anchor with an href, quoted or not, and its text with nested tags removed.
_ANY_ANCHOR = '<a href=(?:"[^"]*"|[^ >"]+)>.*?</a>'
_ANY_HREF = unent("coalesce(nullif(regexp_extract(m, '^<a href=\"([^\"]*)\"', 1), ''), "
                  "regexp_extract(m, '^<a href=([^ >\"]+)>', 1))")
_ANY_TEXT = strip_ws(unent("regexp_replace(regexp_extract(m, '^<a [^>]*>(.*)</a>$', 1), '<[^>]*>', '', 'g')"))

_LINKS = f"""
cp AS ({_counting("store_pages", "true")}),
al AS (SELECT url, unnest(regexp_extract_all(html, '{_ANY_ANCHOR}')) AS m,
              unnest(range(1, 1 + len(regexp_extract_all(html, '{_ANY_ANCHOR}')))) AS position FROM cp)"""

EXTRACT_LINKS_SQL = f"""WITH {_LINKS}
SELECT url, CAST(position AS INTEGER) AS position, {_ANY_TEXT} AS text, {_ANY_HREF} AS href FROM al
"""

ORPHAN_PRODUCT_PAGES_SQL = f"""WITH RECURSIVE {_LINKS},
edge AS (SELECT DISTINCT url AS src,
                CASE WHEN starts_with({_ANY_HREF}, 'http://') OR starts_with({_ANY_HREF}, 'https://')
                     THEN {_ANY_HREF} ELSE '{STORE}' || {_ANY_HREF} END AS dst FROM al),
reached(u) AS (SELECT '{STORE}' UNION SELECT edge.dst FROM reached JOIN edge ON edge.src = reached.u)
SELECT url FROM cp WHERE starts_with(url, '{STORE}product?') AND url NOT IN (SELECT u FROM reached)
"""

PRICE_CHANGE_LOG_SQL = f"""
WITH f AS (SELECT DISTINCT url, html, status, final_url, fetched_at FROM store_pages
           WHERE starts_with(url, '{STORE}product?') AND status = 200 AND NOT {login_failed("html")}),
p AS (SELECT url, fetched_at, {_cell("Our Price:", True)} AS our_price FROM f),
w AS (SELECT url, fetched_at, our_price,
             lag(fetched_at) OVER (PARTITION BY url ORDER BY fetched_at) AS previous_fetched_at,
             lag(our_price) OVER (PARTITION BY url ORDER BY fetched_at) AS previous_our_price,
             row_number() OVER (PARTITION BY url ORDER BY fetched_at) AS rn FROM p)
SELECT url, previous_fetched_at, fetched_at, previous_our_price, our_price FROM w
WHERE rn > 1 AND our_price IS DISTINCT FROM previous_our_price
"""

# ----------------------------------------------------- snapshots, streams --
LATEST_PAGE_SNAPSHOT_SQL = f"SELECT url, html, status, final_url, fetched_at FROM ({latest('store_pages')})"
COMPETITOR_SNAPSHOT_SQL = f"SELECT url, html, status, final_url, fetched_at FROM ({latest('competitor_pages')})"

RUNNING_CATEGORY_COUNTS_SQL = f"""
SELECT category, sub_category, count(*) AS n FROM crawled_urls
WHERE {_NOT_HEADER} AND category IS NOT NULL AND sub_category IS NOT NULL GROUP BY category, sub_category
"""

PRICE_SPREAD_PER_SKU_SQL = f"""WITH {_SITE_PRICES}
SELECT sku, count(*) AS n_sites, min(price) AS min_price, max(price) AS max_price,
       arg_min(site, (price, site)) AS lowest_site, arg_max(site, (price, site)) AS highest_site,
       max(price) - min(price) AS spread
FROM skp GROUP BY sku
"""

PRODUCT_SCRAPE_ERRORS_SQL = f"""WITH {_SCRAPE},
lf AS (SELECT url, status, {login_failed("html")} AS lf FROM ({latest("store_pages", "url IN (SELECT url FROM todo)")}))
SELECT 'product' AS stage, t.url AS key,
       CASE WHEN lf.url IS NULL THEN 'no fetched page'
            WHEN lf.status <> 200 THEN 'status ' || lf.status
            ELSE 'login failed' END AS message
FROM todo t LEFT JOIN lf ON lf.url = t.url
WHERE lf.url IS NULL OR lf.status <> 200 OR lf.lf
"""


def _no_page(stage: str, urls: str) -> str:
    return f"""SELECT '{stage}' AS stage, u.url AS key,
       CASE WHEN p.url IS NULL THEN 'not fetched' WHEN p.status <> 200 THEN 'status ' || p.status
            ELSE 'login failed' END AS message
FROM (SELECT DISTINCT url FROM {urls}) u LEFT JOIN allpages p ON p.url = u.url
WHERE p.url IS NULL OR p.status <> 200 OR {login_failed("p.html")}"""


def _no_href(stage: str, pages: str, region: str, anchor: str) -> str:
    found = f"regexp_extract_all({region}, '{anchor}')"
    return f"""SELECT '{stage}' AS stage, url || '#' || pos AS key, 'anchor without href' AS message
FROM (SELECT url, unnest({found}) AS m, unnest(range(1, 1 + len({found}))) AS pos FROM {pages})
WHERE NOT contains(m, 'href')"""


CATALOG_ERRORS_SQL = f"""WITH {_WALK},
allpages AS ({latest("store_pages")}),
homes AS (SELECT '{STORE}' AS url),
ordinary AS (SELECT url FROM cats WHERE category <> 'Other'),
ordinary_pages AS (SELECT p.* FROM catpages p WHERE p.url IN (SELECT url FROM ordinary)),
listing_pages AS (SELECT p.* FROM catpages p WHERE p.url IN (SELECT page_url FROM l)),
errors AS (
  {_no_page("category", "homes")}
  UNION ALL {_no_href("category", "home", _CATEGORY_ROW, '<li><div><a(?: href="[^"]*")?>')}
  UNION ALL {_no_page("sub_category", "ordinary")}
  UNION ALL {_no_href("sub_category", "ordinary_pages", "html", '<tr><td>(?:[^<]|<img[^>]*>)*</td><td><a(?: href="[^"]*")?>')}
  UNION ALL {_no_page("listing", "s")}
  UNION ALL {_no_page("product", "(SELECT page_url AS url FROM l)")}
  UNION ALL {_no_href("product", "listing_pages", "html", '<div class=ProductHeader><a(?: href="[^"]*")?>')})
SELECT DISTINCT stage, key, message FROM errors
"""


def sampled_price_matrix_sql(site_names: list[str], k: int = 5, seed: int = 1) -> str:
    """The price matrix over min(k, rows) lines per non-NULL brand, in the seeded hash order the job uses."""
    full = price_matrix_sql(site_names)
    picked = (f"SELECT row_id FROM price_list WHERE brand IS NOT NULL QUALIFY row_number() OVER "
              f"(PARTITION BY brand ORDER BY md5('{seed}:' || CAST(row_id AS VARCHAR)), row_id) <= {k}")
    return f"SELECT * FROM ({full}) m WHERE m.row_id IN ({picked})"


def direct_prices_sql(n: int = 2000, seed: int = 0) -> str:
    """The direct-site offers of the n product numbers first in the job's seeded hash order."""
    return f"""WITH ds AS (SELECT direct_base_url || 'products/' AS b, direct_price_id AS i FROM competitor_sites
            WHERE direct_base_url IS NOT NULL),
cand AS (SELECT DISTINCT product_number FROM prior_products WHERE product_number IS NOT NULL AND product_number <> ''),
drawn AS (SELECT product_number FROM cand ORDER BY md5('{seed}:' || product_number), product_number LIMIT {n}),
pages AS (SELECT l.* FROM ({latest("competitor_pages")}) l, ds
          WHERE starts_with(l.url, ds.b) AND l.status = 200 AND NOT {login_failed("l.html")}),
priced AS (SELECT d.product_number, ds.b || d.product_number AS url,
                  CASE WHEN regexp_matches(p.html, '<div id="' || ds.i || '"><span>[^<]') THEN
                    {unent("regexp_extract(p.html, '<div id=\"' || ds.i || '\"><span>([^<]*)', 1)")} END AS price
           FROM drawn d, ds JOIN pages p ON p.url = ds.b || d.product_number)
SELECT product_number, price, url FROM priced WHERE price <> ''
"""
