"""Saved listing pages to product tables.

Pages are flattened once into an element table (see ``tablewise.functions.html``);
everything else is Spark: elements are matched to their enclosing product cards
by pre-order intervals within the same page, "first" means the smallest pre-order
index, and positions are row numbers within a page (a page is small and bounded).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.session import cut_lineage, run_dir
from tablewise.sources.files import write_csv
from tablewise.sources.tables import read_table


def _ship_parser() -> None:
    from pyspark import cloudpickle

    import tablewise.functions.html as html_mod

    cloudpickle.register_pickle_by_value(html_mod)


def elements(pages: DataFrame) -> DataFrame:
    """One row per element of every page: (page_id, idx, last, depth, tag, cls, classes, text)."""
    _ship_parser()
    from tablewise.functions.html import ELEMENT_SCHEMA, flatten_pages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, number = pa.string(), pa.int32()
        types = {
            "page_id": pa.int64(), "idx": number, "last": number, "depth": number,
            "tag": text, "cls": text, "classes": pa.list_(text), "text": text,
        }
        for batch in batches:
            pages = ((pid.as_py(), html.as_py()) for pid, html in zip(*batch.columns))
            for rows in flatten_pages(pages):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], names=list(types))

    return pages.select("page_id", "html").mapInArrow(run, ELEMENT_SCHEMA)


def has_class(cls: str) -> Column:
    """One class token matches any token; a value with spaces must equal the whole attribute."""
    if " " in cls.strip():
        return F.col("cls") == F.lit(cls)
    return F.array_contains(F.col("classes"), F.lit(cls))


def select(els: DataFrame, tag: str, cls: str | None = None) -> DataFrame:
    cond = F.col("tag") == F.lit(tag)
    if cls is not None:
        cond = cond & has_class(cls)
    return els.filter(cond)


def numbered(df: DataFrame, out: str, partition: list[str]) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy("idx")
    return df.withColumn(out, (F.row_number().over(w) - 1).cast("int"))


def inside(inner: DataFrame, outer: DataFrame, prefix: str) -> DataFrame:
    """Pairs (outer, inner) where inner is a descendant of outer on the same page."""
    o = outer.select("page_id", *[F.col(c).alias(f"{prefix}{c}") for c in outer.columns if c != "page_id"])
    return inner.join(o, "page_id").filter((F.col("idx") > F.col(f"{prefix}idx")) & (F.col("idx") <= F.col(f"{prefix}last")))


def first_text(pairs: DataFrame, key: list[str], out: str) -> DataFrame:
    return pairs.groupBy(*key).agg(F.min(F.struct("idx", "text")).getField("text").alias(out))


def cards(els: DataFrame) -> DataFrame:
    c = els.filter((F.col("tag") == "div") & has_class("card") & has_class("row"))
    return numbered(c, "pos", ["page_id"]).select("page_id", "pos", "idx", "last")


def feature_lists(els: DataFrame) -> DataFrame:
    """Per div.p-spec block (numbered per page): li.spec texts of its first ul.spec-list."""
    blocks = numbered(select(els, "div", "p-spec"), "block_pos", ["page_id"]).select("page_id", "block_pos", "idx", "last")
    lists = select(els, "ul", "spec-list").select("page_id", "idx", "last")
    in_block = inside(lists, blocks, "b_")
    first_list = in_block.groupBy("page_id", "b_block_pos", "b_idx").agg(F.min(F.struct("idx", "last")).alias("l"))
    first_list = first_list.select("page_id", "b_block_pos", "b_idx", F.col("l.idx").alias("idx"), F.col("l.last").alias("last"))
    items = select(els, "li", "spec").select("page_id", "idx", "text")
    in_list = inside(items, first_list, "l_")
    feats = in_list.groupBy("page_id", "l_b_block_pos", "l_b_idx").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("idx", "text"))), lambda s: s["text"]).alias("features")
    )
    # Blocks whose first list has no items still get an (empty) list.
    return first_list.join(
        feats.withColumnRenamed("l_b_block_pos", "b_block_pos").withColumnRenamed("l_b_idx", "b_idx"),
        ["page_id", "b_block_pos", "b_idx"], "left",
    ).select(
        "page_id", F.col("b_block_pos").alias("block_pos"), F.col("b_idx").alias("block_idx"),
        F.coalesce("features", F.array().cast("array<string>")).alias("features"),
    )


def amount(text: Column) -> Column:
    """Digits and '.' of a price text as DECIMAL(12,2); NULL when absent or empty."""
    digits = F.regexp_replace(text, r"[^0-9.]", "")
    return F.when(F.length(digits) > 0, digits.try_cast("decimal(12,2)"))


def product_table(els: DataFrame) -> DataFrame:
    cs = cards(els)
    key = ["page_id", "c_pos"]

    def first_in_card(cls: str, out: str) -> DataFrame:
        return first_text(inside(select(els, "div", cls), cs, "c_"), key, out)

    names = first_in_card("p-title", "product_name")
    now = first_in_card("p-now", "current_price")
    mrp = first_in_card("p-mrp", "original_price")
    blocks = feature_lists(els)
    spec_in_card = inside(select(els, "div", "p-spec").select("page_id", "idx", "last"), cs, "c_")
    first_spec = spec_in_card.groupBy(*key).agg(F.min("idx").alias("block_idx"))
    feats = first_spec.join(blocks, ["page_id", "block_idx"], "inner").select(*key, "features")
    base = cs.select("page_id", F.col("pos").alias("c_pos"))
    out = base
    for part in (names, feats, mrp, now):
        out = out.join(part, key, "left")
    return out.select(
        "page_id", F.col("c_pos").alias("pos"), "product_name", "features", "original_price", "current_price",
        amount(F.col("original_price")).alias("original_amount"), amount(F.col("current_price")).alias("current_amount"),
    )


def card_prices(els: DataFrame) -> DataFrame:
    cs = cards(els)
    prices = els.filter((F.col("tag") == "div") & (has_class("p-now") | has_class("p-mrp")))
    pairs = inside(prices, cs, "c_")
    w = Window.partitionBy("page_id", "c_pos").orderBy("idx")
    return pairs.select(
        "page_id", F.col("c_pos").alias("card_pos"), (F.row_number().over(w) - 1).cast("int").alias("k"),
        F.when(has_class("p-now"), "current").otherwise("original").alias("kind"), "text",
    )


def zip_shortest(els: DataFrame) -> DataFrame:
    """The positional table: four per-page lists cut to the shortest and paired by position."""
    cs = cards(els)
    names = numbered(select(els, "div", "p-title"), "i", ["page_id"]).select("page_id", "i", F.col("text").alias("product_name"))
    now = numbered(inside(select(els, "div", "p-now"), cs, "c_").dropDuplicates(["page_id", "idx"]), "i", ["page_id"]).select(
        "page_id", "i", F.col("text").alias("current_price"))
    mrp = numbered(inside(select(els, "div", "p-mrp"), cs, "c_").dropDuplicates(["page_id", "idx"]), "i", ["page_id"]).select(
        "page_id", "i", F.col("text").alias("original_price"))
    blocks = feature_lists(els).withColumnRenamed("block_idx", "idx")
    feats = numbered(blocks, "i", ["page_id"]).select("page_id", "i", "features")
    lengths = [df.groupBy("page_id").agg(F.count(F.lit(1)).alias(f"n{j}")) for j, df in enumerate([names, now, mrp, feats])]
    shortest = lengths[0]
    for other in lengths[1:]:
        shortest = shortest.join(other, "page_id", "inner")
    shortest = shortest.select("page_id", F.least("n0", "n1", "n2", "n3").alias("L"))
    out = names.join(shortest, "page_id").filter(F.col("i") < F.col("L"))
    for df in (feats, mrp, now):
        out = out.join(df, ["page_id", "i"], "inner")
    return out.select("page_id", F.col("i").cast("int").alias("pos"), "product_name", "features", "original_price", "current_price")


def element_texts(els: DataFrame, tag: str = "div", cls: str | None = "p-title") -> DataFrame:
    return numbered(select(els, tag, cls), "pos", ["page_id"]).select("page_id", "pos", "text")


def latest_saves(pages: DataFrame) -> DataFrame:
    """Of pages saved from one url, the one with the largest page_id."""
    latest = pages.groupBy("url").agg(F.max("page_id").alias("page_id"))
    return pages.join(latest.select("page_id"), "page_id", "left_semi")


def compare_offers(products: DataFrame) -> DataFrame:
    """One row per product over all its offers: price span, where the cheapest is, and the best discount.

    Names that differ in case or white space alone are one product. Rows without a name or a current
    price are no offers; an original price that is missing or 0 gives no discount.
    """
    name = F.lower(F.regexp_replace("product_name", r"(?U)[\s\x{FEFF}]+", " "))
    discount = 1 - F.col("current_amount").cast("double") / F.col("original_amount").cast("double")
    offers = products.where((F.col("product_name") != "") & F.col("current_amount").isNotNull()).select(
        name.alias("product"), "current_amount", "page_id", "pos", F.when(F.col("original_amount") != 0, discount).alias("discount")
    )
    return (
        offers.groupBy("product")
        .agg(
            F.count("*").alias("n_offers"),
            F.min(F.struct("current_amount", "page_id", "pos")).alias("cheapest"),
            F.max("current_amount").alias("highest"),
            F.max("discount").alias("best_discount"),
        )
        .select("product", "n_offers", F.col("cheapest.current_amount").alias("lowest"), "highest", "cheapest.page_id", "cheapest.pos", "best_discount")
    )


# --- queries over a data folder --------------------------------------------------------


def page_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flattened pages, parsed once and checkpointed: every job reads the element
    table several times (cards, titles, prices, lists), and re-parsing is the costly part."""
    return cut_lineage(elements(read_table(spark, data_dir, "product_pages")))


def product_catalog_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product table, also written as CSV (features as JSON text) to a run folder."""
    table = product_table(page_elements(spark, data_dir))
    out = run_dir(spark, "exports", "product_catalog")
    table.write.parquet(f"{out}/table")
    saved = spark.read.parquet(f"{out}/table")
    write_csv(saved, f"{out}/csv")
    return saved


def page_element_texts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return element_texts(page_elements(spark, data_dir))


def page_card_prices_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_prices(page_elements(spark, data_dir))


def page_feature_lists_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_lists(page_elements(spark, data_dir)).select("page_id", "block_pos", "features")


def page_zip_shortest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return zip_shortest(page_elements(spark, data_dir))


def page_missing_prices_query(spark: SparkSession, data_dir: str) -> DataFrame:
    table = product_table(page_elements(spark, data_dir))
    return table.filter(F.col("original_price").isNull()).select("page_id", "pos", "product_name")


def product_offers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offers for each product over the latest saves of all pages."""
    pages = latest_saves(read_table(spark, data_dir, "product_pages"))
    return compare_offers(product_table(cut_lineage(elements(pages))))
