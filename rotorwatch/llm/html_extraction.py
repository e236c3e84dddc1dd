"""Extract the main text of web pages using wrappers (page templates) inferred per host."""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import StructType

from rotorwatch.cluster import materialize
from rotorwatch.llm.batches import Columns, annotate
from rotorwatch.llm.html_tokens import tokenize
from rotorwatch.llm.main_content import extract_articles
from rotorwatch.llm.wrappers import Term, infer_wrapper
from rotorwatch.operators.joins import lookup_join

GROUP_PAGES = 64
GROUP_BYTES = 8 << 20


def extract_main_text(
    pages: DataFrame,
    pages_per_group: int = GROUP_PAGES,
    bytes_per_group: int = GROUP_BYTES,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return each page's `key`, `url`, extracted article `text` and text length `n_chars`.

    The text has one line per block, in document order, with HTML entities decoded and whitespace
    collapsed to single spaces. Menus, site headers, footers, sidebars, notices, ads, forms, scripts
    and user comments are removed. Pages with no article or null HTML produce an empty string.
    Pages without a host are treated as a single site, and duplicate rows are preserved.

    Pages are tokenized map-side, so tokens are shuffled instead of raw HTML. Each host's pages are
    hash-partitioned into groups of up to roughly `pages_per_group` pages and `bytes_per_group`
    bytes of HTML. Each group infers a wrapper from all of its pages, so large hosts are spread
    across the cluster and the result does not depend on the input partitioning.
    """
    tokenized_df = _tokenize_and_group_pages(
        pages, pages_per_group, bytes_per_group, key, url, html
    )
    schema = StructType([tokenized_df.schema[name] for name in ("key", "url")]).add(
        "text", "string"
    )
    extracted_df = tokenized_df.groupBy("site", "group").applyInArrow(
        _extract_group_text, schema
    )
    return extracted_df.select(
        col("key").alias(key),
        col("url").alias(url),
        "text",
        length("text").cast("long").alias("n_chars"),
    )


def infer_host_wrappers(
    pages: DataFrame,
    pages_per_group: int = GROUP_PAGES,
    bytes_per_group: int = GROUP_BYTES,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return the `wrapper` expressions `extract_main_text` uses per `host`, with `n_pages`."""
    tokenized_df = _tokenize_and_group_pages(
        pages, pages_per_group, bytes_per_group, key, url, html
    )
    grouped = tokenized_df.withColumn("host", extract_host(col("url"))).groupBy(
        "host", "group"
    )
    wrappers_df = grouped.applyInArrow(
        _summarize_group_wrapper, "host string, wrapper string, n_pages long"
    )
    return wrappers_df.groupBy("host", "wrapper").agg(F.sum("n_pages").alias("n_pages"))


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without user info or port, or an empty string if absent."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)", 1
    )
    return lower(coalesce(host, lit("")))


def _tokenize_and_group_pages(
    pages: DataFrame,
    pages_per_group: int,
    bytes_per_group: int,
    key: str,
    url: str,
    html: str,
) -> DataFrame:
    """Compute each page's `tokens`, host hash (`site`) and `group` ID within that site."""
    pages_df = pages.select(
        col(key).alias("key"),
        col(url).cast("string").alias("url"),
        col(html).cast("string").alias("html"),
    ).withColumn("site", xxhash64(extract_host(col("url"))))
    size_ratio = greatest(
        count("*") / pages_per_group, F.sum(octet_length("html")) / bytes_per_group
    )
    large_sites_df = (
        pages_df.groupBy("site")
        .agg(ceil(size_ratio).alias("groups"))
        .filter("groups > 1")
    )
    joined_df = lookup_join(pages_df, materialize(large_sites_df), "site", "left")
    group_id = pmod(xxhash64("key", "url", "html"), coalesce("groups", lit(1)))
    tokenized_df = annotate(
        joined_df.withColumn("group", group_id),
        "html",
        _tokenize_pages,
        "tokens binary",
    )
    return tokenized_df.select("site", "group", "key", "url", "tokens")


def _tokenize_pages(pages: pa.Array) -> Columns:
    """Tokenize pages into zlib-compressed lines; the shuffle codec compresses prose poorly."""
    return [
        [
            zlib.compress("\n".join(tokenize(html)).encode(), 1)
            for html in pages.to_pylist()
        ]
    ]


def _decompress_token_streams(group: pa.Table) -> list[str]:
    return [zlib.decompress(tokens).decode() for tokens in group["tokens"].to_pylist()]


def _infer_group_wrapper(streams: list[str]) -> Term:
    """Infer a wrapper, splitting tokens on LF only as tag names may contain other line breaks."""
    return infer_wrapper(stream.split("\n") if stream else [] for stream in streams)


def _extract_group_text(group: pa.Table) -> pa.Table:
    streams = _decompress_token_streams(group)
    distinct = sorted(set(streams))
    texts = dict(
        zip(distinct, extract_articles(_infer_group_wrapper(distinct), len(distinct)))
    )
    text_array = pa.array([texts[stream] for stream in streams], group["url"].type)
    return group.select(["key", "url"]).append_column("text", text_array)


def _summarize_group_wrapper(group: pa.Table) -> pa.Table:
    wrapper = _infer_group_wrapper(sorted(set(_decompress_token_streams(group))))
    return pa.table(
        {"host": group["host"][:1], "wrapper": [str(wrapper)], "n_pages": [len(group)]}
    )
