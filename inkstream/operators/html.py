"""Article body extraction from fetched HTML.

Pages are parsed with the standard library's HTML parser inside an
Arrow-batched pandas UDF, so each task handles a batch of pages at a time.
Only the first ``<article>`` counts: each ``<p>`` inside it contributes its
text nodes (entities decoded, each node stripped, concatenated with no
separator), and paragraphs are joined with one space. Comments, scripts and
styles are skipped; a new ``<p>`` closes an open one and ``</article>``
closes everything.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from inkstream.session import ship_code

ship_code()

# Body text recorded for a page without an <article> element.
NOT_FOUND = "Article body not found."
BODY_SCHEMA = StructType([StructField("body", StringType()), StructField("body_status", StringType())])


class _ArticleParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.state = "before"  # before -> inside -> done
        self.paragraphs: list[list[str]] = []
        self.in_p = False
        self.skip = 0
        self.node = ""  # the text node read so far: a bare < does not end it

    def end_node(self):
        piece, self.node = self.node.strip(), ""
        if piece:
            self.paragraphs[-1].append(piece)

    def handle_comment(self, data):
        self.end_node()

    def close(self):
        super().close()
        self.end_node()

    def handle_starttag(self, tag, attrs):
        self.end_node()
        if self.state == "before":
            if tag == "article":
                self.state = "inside"
            return
        if self.state != "inside":
            return
        if tag in ("script", "style"):
            self.skip += 1
        elif tag == "p":
            self.paragraphs.append([])
            self.in_p = True

    def handle_endtag(self, tag):
        self.end_node()
        if self.state != "inside":
            return
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)
        elif tag == "p":
            self.in_p = False
        elif tag == "article":
            self.in_p = False
            self.state = "done"

    def handle_data(self, data):
        if self.state == "inside" and self.in_p and not self.skip:
            self.node += data


def extract_body(html: str | None) -> tuple[str | None, str | None]:
    """Body text and status ('ok', 'no_article', 'no_paragraphs') of one page."""
    if html is None:
        return None, None
    parser = _ArticleParser()
    parser.feed(html)
    parser.close()
    if parser.state == "before":
        return NOT_FOUND, "no_article"
    if not parser.paragraphs:
        return "", "no_paragraphs"
    return " ".join("".join(p) for p in parser.paragraphs), "ok"


@F.pandas_udf(BODY_SCHEMA)
def _extract_udf(html: pd.Series) -> pd.DataFrame:
    pairs = [extract_body(h) for h in html]
    return pd.DataFrame(pairs, columns=["body", "body_status"])


def article_body(html: str | Column) -> Column:
    """Struct of ``body`` and ``body_status`` for an HTML column."""
    return _extract_udf(F.col(html) if isinstance(html, str) else html)
