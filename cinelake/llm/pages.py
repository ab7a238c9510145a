"""Main text of web pages, with the template deduced from pages of the same host.

The tokens of a page are its elements, known by the elements around them, and the texts in
them.  A token's occurrence vector says how often each page of the host holds it.  Tokens
with equal vectors form a class.  Classes on most pages of a host, whose tokens keep their
order and nest in elements of the template, are its template; the slots between them are
what the single pages fill in.

The main text is what the slots outside menus, adverts, forms and other furniture hold.  An
article is one slot: its text is kept whole, also where other pages of the host repeat it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.llm.batches import sliced, texts_of
from cinelake.llm.lines import rising_pairs
from cinelake.llm.markup import ARTICLE, OUTSIDE, TEASER, key_of, read_page
from cinelake.session import ensure_checkpointing
from cinelake.sources.tables import read_table

#: Bytes of a host's pages that one partition takes; larger hosts are dealt to several.
PART_BYTES = 32 << 20
#: Only this many hosts, the largest ones, are dealt to several partitions.
DEALT_HOSTS = 100_000


def main_text(page: str, template: frozenset[int] = frozenset()) -> str:
    """The main text of a page: its blocks, one empty line apart.

    ``template`` holds the keys of the host's template texts.  They are left out, unless
    the page has nothing else.  If the page has an article, only articles count.
    """
    blocks, _ = read_page(page)
    for place in (ARTICLE, OUTSIDE, TEASER):
        if inside := [b for b in blocks if b.place == place]:
            if place == OUTSIDE:
                inside = [b for b in inside if key_of(b.path, b.text) not in template] or inside
            return "\n\n".join(b.text for b in inside)
    return ""


def page_tokens(page: str) -> list[tuple[int, int, bool, int, int]]:
    """The tokens of a page: key, key of the element around it, whether it is a text, how
    often it occurs, and its place among the page's tokens when it comes first.

    Texts in articles are never part of a template and have no token.
    """
    blocks, elements = read_page(page)
    found = [(path, parent, False) for path, parent in elements]
    found += [(key_of(b.path, b.text), b.path, True) for b in blocks if b.place == OUTSIDE]
    return [(*token, n, at) for at, (token, n) in enumerate(Counter(found).items())]


def template_texts(tokens: list[dict]) -> list[int]:
    """The keys of the texts in a host's template.

    ``tokens`` are those on most pages, with ``pages``, ``total`` and ``vector``, equal within
    a class, and ``first`` and ``last``, their places on two pages of the class.
    """
    classes = defaultdict(list)
    for token in tokens:
        classes[token["pages"], token["total"], token["vector"]].append(token)
    ordered = []
    for members in classes.values():
        by_place = {(t["first"], t["last"]): t for t in members}
        ordered += [by_place[place] for place in rising_pairs(sorted(by_place))]
    template, texts = {0}, []
    # An element is on all pages of what it holds, and comes first there.
    for token in sorted(ordered, key=lambda t: (-t["pages"], t["first"])):
        if token["parent"] in template:
            if token["is_text"]:
                texts.append(token["token"])
            else:
                template.add(token["token"])
    return texts


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")),
                                    r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))


def _host_parts(pages: DataFrame) -> DataFrame:
    """``host, parts`` of the largest hosts: the partitions that their pages need."""
    return (pages.groupBy("host").agg(F.sum(F.octet_length("html")).alias("bytes"))
            .filter(F.col("bytes") > PART_BYTES).orderBy(F.desc("bytes"), "host").limit(DEALT_HOSTS)
            .select("host", F.ceil(F.col("bytes") / PART_BYTES).cast("int").alias("parts")))


def _dealt(rows: DataFrame, parts: DataFrame, key: Column) -> DataFrame:
    """``rows`` with ``part``, by ``key``, so that no partition takes a whole large host."""
    return (rows.join(F.broadcast(parts), "host", "left")
            .withColumn("part", F.pmod(key, F.coalesce("parts", F.lit(1))).cast("int")).drop("parts"))


def _for_all_parts(hosts: DataFrame, parts: DataFrame) -> DataFrame:
    """Each row of ``hosts`` once for every part of its host."""
    return (hosts.join(F.broadcast(parts), "host", "left")
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
            .drop("parts"))


def host_templates(pages: DataFrame, parts: DataFrame) -> DataFrame:
    """``host, template``: the keys of the texts that belong to the template of each host.

    ``pages`` has ``host`` and ``html``, ``parts`` comes from :func:`_host_parts`.  Template
    tokens are on over half of a host's different pages, and on two at least, so a host has at
    most twice as many as an average page of it.  Repeated pages count once; pages without
    tokens do not count.
    """
    def tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "html"):
            rows = []
            for host, page, text in zip(batch.column("host").to_pylist(), batch.column("page").to_pylist(),
                                        texts_of(batch, "html")):
                if tokens := page_tokens(text):
                    # The row of token 0 stands for the page itself.
                    rows.append((host, page, 0, 0, False, 1, -1))
                    rows += [(host, page, *token) for token in tokens]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names=names)

    def templates_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), pa.array(map(template_texts, batch.column("tokens").to_pylist()),
                                                pa.list_(pa.int64()))], names=["host", "template"])

    names = ["host", "page", "token", "parent", "is_text", "n", "at"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()]
    tokens = (pages.filter("host != ''").select("host", F.xxhash64("html").alias("page"), "html")
              .mapInArrow(tokens_of, "host string, page long, token long, parent long, "
                                     "is_text boolean, n long, at long").distinct())
    vectors = tokens.groupBy("host", "token").agg(
        F.first("parent").alias("parent"), F.first("is_text").alias("is_text"),
        F.count(F.lit(1)).alias("pages"), F.sum("n").alias("total"),
        # A sum of 64-bit hashes needs more digits than a long has.
        F.sum(F.xxhash64("page", "n").cast("decimal(20,0)")).cast("string").alias("vector"),
        F.min_by("at", "page").alias("first"), F.max_by("at", "page").alias("last"),
    ).filter("pages > 1").checkpoint()
    sizes = vectors.filter("token = 0").select("host", F.col("pages").alias("host_pages"))
    # A host's tokens come together only after those on few pages are gone.
    frequent = (_dealt(vectors.filter("token != 0"), parts, F.col("token"))
                .join(_for_all_parts(sizes, parts), ["host", "part"])
                .filter(F.col("pages") * 2 > F.col("host_pages")))
    return (frequent.groupBy("host").agg(F.collect_list(F.struct(
        "token", "parent", "is_text", "pages", "total", "vector", "first", "last")).alias("tokens"))
        .mapInArrow(templates_of, "host string, template array<long>").filter(F.size("template") > 0))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages`` (``page_id, url, html``).

    Markup, scripts, menus, headers, footers, sidebars, notices, adverts, forms and reader
    comments go, and so do texts of the host's template outside articles.  Character
    references are decoded and white space in a block becomes one space.  A null page has an
    empty text.  Pages without a host, and the only page of a host, are read by their own
    markup alone.  Further columns are left out.
    """
    ensure_checkpointing(pages.sparkSession)
    pages = pages.select("page_id", "url", "html", _host(F.col("url")).alias("host"))
    parts = _host_parts(pages).checkpoint()
    templates = _for_all_parts(host_templates(pages, parts), parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "html"):
            texts = [main_text(page, frozenset(template or ())) for page, template in
                     zip(texts_of(batch, "html"), batch.column("template").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                names=["page_id", "url", "text"])

    schema = T.StructType([*pages.select("page_id", "url").schema.fields,
                           T.StructField("text", T.StringType())])
    return (_dealt(pages, parts, F.xxhash64("url", "page_id")).join(templates, ["host", "part"], "left")
            .select("page_id", "url", "html", "template").mapInArrow(run, schema))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length."""
    found = extract_main_text(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
