"""Extract the main text of web pages using each host's most common content paths.

Scoring a page alone is unreliable: its comments may be longer than its article. So each page votes
for the DOM path of its best container, Spark counts the votes per host, and a second pass extracts
each page from the top-ranked path that it contains. Only pre-aggregated votes are shuffled, so skew
in the number of pages per host is not a problem.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    lit,
    lower,
    nullif,
    regexp_extract,
    row_number,
    sort_array,
    struct,
)

from adledger.llm.batches import streaming_udf
from adledger.llm.columns import unique_column_name
from adledger.llm.html_page import Page
from adledger.llm.side_table import SideTable

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_PAGES_PER_BATCH = 256


def select_content_paths(
    pages: DataFrame, min_votes: int = 2, templates: int = 4
) -> DataFrame:
    """Return each ``host`` with its top ``paths`` (lists of steps), in descending vote order.

    A host may use several templates, so up to ``templates`` paths are kept. Ties sort by path.
    """
    best_path_udf = streaming_udf(_find_best_paths, "array<string>")
    rank = row_number().over(Window.partitionBy("host").orderBy(desc("count"), "path"))
    return (
        pages.filter(_host().isNotNull())
        .select(_host().alias("host"), best_path_udf("html").alias("path"))
        .filter(col("path").isNotNull())
        .groupBy("host", "path")
        .count()
        .filter(col("count") >= min_votes)
        .withColumn("rank", rank)
        .filter(col("rank") <= templates)
        .groupBy("host")
        .agg(sort_array(collect_list(struct("rank", "path"))).path.alias("paths"))
    )


def extract_main_text(
    pages: DataFrame, min_votes: int = 2, templates: int = 4
) -> DataFrame:
    """Add ``text``: the article from the full ``html``, without menus, ads, comments or markup.

    Character references are decoded, and whitespace and block boundaries collapse to single spaces.
    A page falls back to its own best container if it has none of its host's paths (see
    :func:`select_content_paths`) or its ``url`` is null or has no host. Null or empty HTML, or a
    page without an article, yields an empty string. Every row, including duplicates, votes and is
    returned; empty input gives empty output. Other columns pass through unchanged, including nulls,
    but an existing ``text`` column is overwritten.
    """
    host_paths = SideTable(
        select_content_paths(pages, min_votes, templates), "host-paths"
    )
    temp_col = unique_column_name(pages, "winners")
    text = arrow_udf(_extract_batches, "string").asNondeterministic()(
        "html", col(temp_col).paths
    )
    return (
        host_paths.attach(pages, temp_col, host=_host())
        .withColumn("text", text)
        .drop(temp_col)
    )


def _host() -> Column:
    return nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))


def _find_best_paths(pages: pa.Array) -> pa.Array:
    containers = (Page(html or "").best() for html in pages.to_pylist())
    return pa.array(
        [best and best.steps() for best in containers], pa.list_(pa.string())
    )


def _extract_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for columns in batches:
        for start in range(0, len(columns[0]), _PAGES_PER_BATCH):
            chunk = (
                column.slice(start, _PAGES_PER_BATCH).to_pylist() for column in columns
            )
            yield pa.array(map(_extract_page_text, *chunk), pa.string())


def _extract_page_text(html: str | None, winners: list[list[str]] | None) -> str:
    page = Page(html or "")
    for path in map(page.find, winners or []):
        if path is not None:
            return page.text(path)
    best_container = page.best()
    return page.text(best_container.path) if best_container else ""
