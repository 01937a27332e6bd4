from decimal import Decimal

import pytest

from tablewise.functions.html import flatten, flatten_pages
from tablewise.plans import listings as ls

# A made-up listing page with the awkward parts real saved pages have: an unclosed
# paragraph, a commented-out card, a card-like string inside a script, entities,
# no-break spaces, a card without an original price and one without features.
PAGE = """<html><body><h1>Results</h1>
<!-- <div class="card row"><div class="p-title">hidden</div></div> -->
<script>var s = '<div class="card row"><div class="p-title">fake</div></div>';</script>
<div class="card row ad"><div class="p-title">\t Alpha &amp; Co\n</div>
  <div class="p-spec"><ul class="spec-list"><li class="spec"> 8 GB </li><li class="spec">Blue</li></ul>
  <ul class="spec-list"><li class="spec">second</li></ul></div>
  <div class="p-mrp">$12,499</div><div class="p-now">\u00a0$9,999.50 </div><p>unclosed
</div>
<div class="card row"><div class="p-title">Beta</div><div class="p-now">$5</div></div>
<div class="card"><div class="p-title">Not a card</div></div>
</body></html>"""


@pytest.fixture()
def page_df(spark):
    return spark.createDataFrame([(1, "u", PAGE)], "page_id bigint, url string, html string")


def test_flatten_skips_comments_and_scripts():
    rows = flatten(1, PAGE)
    titles = [r[-1] for r in rows if r[4] == "div" and "p-title" in r[6]]
    assert titles == ["Alpha & Co", "Beta", "Not a card"]


def test_few_pages_are_held_at_once():
    read = []
    pages = ((i, PAGE) for i in range(500) if not read.append(i))
    size = len(flatten(0, PAGE))
    made = flatten_pages(pages, elements=10 * size)
    assert len(next(made)) == 10 * size and len(read) == 10
    assert sum(map(len, made)) == 490 * size
    assert [len(rows) for rows in flatten_pages([(1, PAGE), (2, None), (3, PAGE)], chars=1)] == [size, size]


def test_product_table_from_made_up_page(page_df):
    rows = sorted(ls.product_table(ls.elements(page_df)).collect(), key=lambda r: r["pos"])
    assert [r["product_name"] for r in rows] == ["Alpha & Co", "Beta"]
    assert rows[0]["features"] == ["8 GB", "Blue"] and rows[1]["features"] is None
    assert rows[0]["original_amount"] == Decimal("12499.00") and rows[0]["current_amount"] == Decimal("9999.50")
    assert rows[1]["original_price"] is None and rows[1]["current_price"] == "$5"


def test_zip_shortest_shifts_like_the_source(page_df):
    rows = ls.zip_shortest(ls.elements(page_df)).collect()
    # three names, two current prices, one original price, one feature list -> one row
    assert len(rows) == 1 and rows[0]["product_name"] == "Alpha & Co"


def _brute_catalog(pages):
    out = {}
    for pid, html in pages:
        rows = flatten(pid, html)
        cards = [r for r in rows if r[4] == "div" and {"card", "row"} <= set(r[6])]
        for pos, c in enumerate(cards):
            inside = [r for r in rows if c[1] < r[1] <= c[2]]

            def first(cls):
                hits = [r for r in inside if r[4] == "div" and cls in r[6]]
                return hits[0][-1] if hits else None

            out[(pid, pos)] = (first("p-title"), first("p-mrp"), first("p-now"))
    return out


def test_catalog_matches_python_walk(spark, sf001):
    pages = [(r["page_id"], r["html"]) for r in spark.read.parquet(f"{sf001}/product_pages.parquet").collect()]
    want = _brute_catalog(pages)
    got = {(r["page_id"], r["pos"]): (r["product_name"], r["original_price"], r["current_price"])
           for r in ls.product_catalog_query(spark, sf001).collect()}
    assert got == want
    missing = {(r["page_id"], r["pos"]) for r in ls.page_missing_prices_query(spark, sf001).collect()}
    assert missing == {k for k, v in want.items() if v[1] is None}


def test_offers_of_one_product_are_compared(spark):
    rows = [
        (2, 0, "Alpha  One", "10.00", "20.00"), (1, 3, "ALPHA\u00a0one", "10.00", None), (1, 4, "alpha\tone", "30.00", "0.00"),
        (1, 4, "alpha\tone", "30.00", "40.00"), (3, 0, "Beta", "5.00", "0.00"), (3, 1, "Beta", None, "9.00"),
        (3, 2, "", "1.00", "2.00"), (3, 3, None, "1.00", "2.00"),
    ]
    products = spark.createDataFrame(rows, "page_id long, pos int, product_name string, current_amount string, original_amount string")
    amounts = {c: products[c].cast("decimal(12,2)") for c in ("current_amount", "original_amount")}
    made = sorted(tuple(r) for r in ls.compare_offers(products.withColumns(amounts)).collect())
    assert made == [
        ("alpha one", 4, Decimal("10.00"), Decimal("30.00"), 1, 3, 0.5),
        ("beta", 1, Decimal("5.00"), Decimal("5.00"), 3, 0, None),
    ]


def test_offers_come_from_the_latest_save_of_each_page(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/product_pages.parquet").toPandas()
    latest = pages.groupby("url").page_id.max()
    want = {}
    for (page, pos), (name, mrp, now) in _brute_catalog(pages[pages.page_id.isin(latest)][["page_id", "html"]].values.tolist()).items():
        price = "".join(c for c in now or "" if c in "0123456789.")
        if name and price:
            want.setdefault(" ".join(name.lower().split()), []).append((Decimal(price), page, pos))
    made = ls.product_offers_query(spark, sf001).collect()
    assert {r["product"]: (r["n_offers"], (r["lowest"], r["page_id"], r["pos"]), r["highest"]) for r in made} == {
        name: (len(offers), min(offers), max(offers)[0]) for name, offers in want.items()
    }
