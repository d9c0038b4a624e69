"""Main text of web pages: the blocks that a recurrent labeller takes for the article."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelwise.llm.block_labeller import block_vectors, trained_labeller
from labelwise.llm.html_blocks import page_blocks
from labelwise.session import ship_package
from labelwise.tables import read_table, spread

#: Blocks that are labelled at once, padding included; a longer page is labelled alone.
BATCH_BLOCKS = 4096


def extract_text(pages: DataFrame, html_col: str = "html", out: str = "text") -> DataFrame:
    """Add the article's text to each page: its blocks, one per line, in page order.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are left out.
    The whole page is read.  A null or empty page, and one without an article, gives an
    empty text.  All rows are kept; the HTML column is dropped, and a column named
    like ``out`` is replaced.
    """
    ship_package(pages.sparkSession)
    labeller = trained_labeller()
    names = [n for n in pages.columns if n not in (html_col, out)]

    def texts(column: pd.Series) -> list[str]:
        blocks = [page_blocks(html) for html in column]
        found = [""] * len(blocks)
        order = sorted((i for i, b in enumerate(blocks) if b), key=lambda i: len(blocks[i]))
        while order:
            longest = len(blocks[order[-1]])
            batch = order[-max(1, BATCH_BLOCKS // longest):]
            del order[-len(batch):]
            for i, p in zip(batch, labeller.probabilities([block_vectors(blocks[i]) for i in batch])):
                found[i] = "\n".join(b.text for b, article in zip(blocks[i], p > 0.5) if article)
        return found

    @F.pandas_udf(T.StringType())
    def article(column: pd.Series) -> pd.Series:
        return pd.Series([t for i in range(0, len(column), 500) for t in texts(column.iloc[i:i + 500])], dtype=object)

    return pages.select(*(pages[n] for n in names), article(pages[html_col]).alias(out))


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = spread(read_table(spark, tables, "pages").select("page_id", "url", "html"))
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
