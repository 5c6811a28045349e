"""Where things are on the pages: base URLs and XPath selectors.

The store's markup is fixed by its shop software; these selectors and URL
pieces must stay exactly as they are for the extracted values to be right.
"""

from __future__ import annotations

from dataclasses import dataclass


def has_class(name: str) -> str:
    """XPath predicate body: the class attribute has the whitespace-separated token ``name``."""
    return f"contains(concat(' ', normalize-space(@class), ' '), ' {name} ')"


@dataclass(frozen=True)
class StoreProfile:
    """Our own web store: base URL and the selectors of each page level."""

    base_url: str = "https://parts.example.com/shop/"
    # Home page: category anchors in row 2 of the category table.
    category_anchors: str = "//div[@id='ProductCategories']//table/tr[2]/td/ul/li/div/a"
    # Category page: sub-category anchors in the second cell of each row.
    subcategory_anchors: str = f"//table[{has_class('BrowseContent')}]//tr/td[2]/a"
    # Listing page: the first 'Last' pagination link.
    last_page_link: str = f"(//div[{has_class('Border')}]//a[contains(., 'Last')])[1]"
    # Listing page: product anchors.
    product_anchors: str = f"//*[{has_class('ProductHeader')}]/a"
    # Product page: price cells and stock text.
    msrp_price: str = '//td[contains(text(), "MSRP Price:")]/parent::tr/td[2]/span/text()'
    our_price: str = '//td[contains(text(), "Our Price:")]/parent::tr/td[2]/span/text()'
    your_price: str = '//td[contains(text(), "Your Price:")]/parent::tr/td[2]/text()'
    in_stock: str = '//td/text()[contains(., "In Stock")]'
    # Name of the category that is itself a listing.
    direct_listing_category: str = "Other"

    @property
    def home_url(self) -> str:
        return self.base_url

    @property
    def listing_prefix(self) -> str:
        return self.base_url + "browse?s="

    @property
    def product_prefix(self) -> str:
        return self.base_url + "product?"


@dataclass(frozen=True)
class CompetitorProfile:
    """Selectors on competitor sites."""

    # Search site: path of a search, the hit anchors and the two result counts.
    search_path: str = "isearch3?searchterm="
    offer_path: str = "item/"
    search_hits: str = '//div[@id="productholder"]/ul/li/div[1]/a'
    total_results: str = '//span[@id="MaxResultsCount"]'
    shown_results: str = '//span[@id="LastIndex"]'
    # Offer page of the search site.
    offer_part_number: str = '//*[@id="variant-info-wrap"]/div/h5/span[2]/text()'
    offer_sku: str = '//*[@id="variant-info-wrap"]/div/h5/span[4]/text()'
    offer_title: str = '//div[@id="maincontent"]/main/div/h1/text()'
    offer_price: str = '//*[@id="variant-info-wrap"]/div[1]/div/div[2]/div/text()'
    # Quote pages of every site: the first span with class token 'price'.
    quote_price: str = f"(//span[{has_class('price')}])[1]"
    # Direct-URL site: path before the product number.
    direct_path: str = "products/"


STORE = StoreProfile()
COMPETITORS = CompetitorProfile()


def direct_price_path(element_id: str) -> str:
    """Text of the span child of the element with id ``element_id``."""
    if "'" in element_id:
        raise ValueError("element id must not contain a quote")
    return f"//*[@id='{element_id}']/span/text()"
