"""Extract the main text of web pages by inferring each host's templates (Arasu and Garcia-Molina 2003).

1. A token is a block element or a text block, identified by its path from the root. Its occurrence vector holds its
   count in each page of the host.
2. Frequent tokens with equal vectors form an equivalence class: they were generated by the same template fragment.
3. A class is valid if each of its tokens is nested under an element of the same class or of a valid class, and their
   order is consistent across pages. The nested valid classes form the template.
4. Non-template text fills the template's slots. The article is the branch whose slots hold most of the host's prose,
   so a short article is found even next to a long list of teasers. Unless the markup identifies the article, link-only
   blocks before and after its text are treated as navigation.

Pages of a host that have text in the same elements share a layout. Classes are inferred from distinct pages at two
levels: per layout, so that other pages cannot obscure its template, and per host, so that a page with a unique element
still matches the template fragments it shares with other pages.

Vectors are never materialized: Spark aggregates their hashes, so a layout of any size costs one row per distinct token.
A template holds at most one page's tokens, and pages are shuffled only if the template table is too large to broadcast.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bit_or,
    col,
    collect_list,
    inline,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.functions.bits import single_bit_mask
from halfstar.llm.frames import slice_by_bytes, make_text_udf
from halfstar.llm.html_blocks import HEADINGS, Block, Element, parse_page
from halfstar.operators.joins import lookup_join
from halfstar.sources.scratch import materialize

# A token is frequent if it occurs in at least this many pages with distinct text.
MIN_DISTINCT_PAGES = 4
# A branch is dominant if it holds more than this fraction of its parent's prose.
DOMINANT_BRANCH_SHARE = 0.6

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_SECTIONING_TAGS = frozenset(
    "article center div main section table tbody td tr".split()
)
_CONTENT_TAGS = HEADINGS | {"p"}
_TOKEN_TYPE = pa.struct(
    [
        ("token", pa.int64()),
        ("parent", pa.int64()),
        ("is_text", pa.bool_()),
        ("is_heading", pa.bool_()),
        ("times", pa.int64()),
        ("position", pa.int64()),
        ("prose", pa.int64()),
    ]
)
_PAGE_SCHEMA = pa.schema(
    [
        ("host", pa.string()),
        ("layout", pa.int64()),
        ("page", pa.int64()),
        ("title", pa.int64()),
        ("tokens", pa.list_(_TOKEN_TYPE)),
    ]
)
_TEMPLATE_SCHEMA = "array<struct<token: long, class_no: long, prose: double>>"
_ROOT_TOKEN = 0


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from ``html`` and return ``page_id``, ``url`` and ``text``, with one line per text block.

    Pages are parsed in full. Null or empty HTML, or a page with no article, yields empty text. Pages with a null URL,
    or whose host has too few distinct pages, rely on their own markup only. Duplicate rows are preserved, and duplicate
    pages are never mistaken for a template. Branches tied on prose length are all retained. Other columns are ignored.
    Empty input returns no rows.
    """
    with_host_df = pages.select(
        "page_id", "url", "html", extract_host(col("url")).alias("host")
    )
    deduplicated_df = _deduplicate_pages(with_host_df)
    layout_counts = materialize(
        deduplicated_df.groupBy("layout").agg(
            F.sum("n").alias("n"), F.count("*").alias("n_pages")
        )
    )
    with_layout_df = with_host_df.withColumn(
        "layout", make_text_udf(_compute_layouts, "long")("host", "html")
    )
    with_template_df = lookup_join(
        with_layout_df,
        "layout",
        _infer_templates(deduplicated_df, layout_counts),
        counts=layout_counts,
    )
    return with_template_df.select(
        "page_id",
        "url",
        make_text_udf(_extract_page_texts, "string")("html", "template").alias("text"),
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase host name, or null if the URL has none."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def _deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Return the tokens and row count ``n`` of each distinct page. ``layout`` is null if host or text is missing."""
    tokenized_df = pages.select("host", "html").mapInArrow(
        _tokenize_pages, from_arrow_schema(_PAGE_SCHEMA)
    )
    by_page = tokenized_df.groupBy("host", "layout", "page", "title")
    return materialize(
        by_page.agg(F.count("*").alias("n"), F.min("tokens").alias("tokens"))
    )


def _infer_templates(pages: DataFrame, layout_counts: DataFrame) -> DataFrame:
    """Infer a ``template`` per ``layout``: tokens of valid host-level classes, then layout-level ones, in page order.

    Each token carries its class number and mean ``prose`` length. All pages of a layout have the same elements, and a
    valid text token shares its vector with one of them, so a token missing from any of those pages cannot be valid.
    """
    token_cols = ["token", "parent", "is_text", "is_heading"]
    tokens_df = pages.select("host", "layout", "page", "title", inline("tokens"))
    token_stats_df = tokens_df.groupBy(
        "layout", xxhash64("host", "token").alias("host_token"), *token_cols
    ).agg(
        F.count("*").alias("support"),
        F.sum(xxhash64("page", "times").cast("decimal(19, 0)")).alias("vector"),
        F.sum("position").alias("position"),
        F.sum("prose").alias("prose"),
        bit_or(single_bit_mask(pmod("title", lit(64)))).alias("titles"),
    )
    with_counts_df = lookup_join(
        token_stats_df, "layout", layout_counts, counts=layout_counts
    )
    layout_tokens_df = materialize(
        with_counts_df.where(col("support") == col("n_pages")).drop("n", "n_pages")
    )

    frequent_token = when(
        col("support") >= MIN_DISTINCT_PAGES,
        struct(
            (col("position") / col("support")).alias("position"),
            *token_cols,
            col("vector").cast("string").alias("vector"),
            (col("prose") / col("support")).alias("prose"),
            bit_count("titles").alias("titles"),
        ),
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("support", "vector", "position", "prose")
    ]
    by_token = _exclude_template_prose(layout_tokens_df).groupBy(
        "host_token", *token_cols
    )
    host_stats_df = by_token.agg(*sum_exprs, bit_or("titles").alias("titles"))
    host_tokens_df = materialize(
        host_stats_df.select("host_token", frequent_token.alias("of_host")).where(
            col("of_host").isNotNull()
        )
    )
    joined_df = lookup_join(
        layout_tokens_df.withColumn("of_layout", frequent_token),
        "host_token",
        host_tokens_df,
        how="inner",
    )
    scopes = ["of_host", "of_layout"]
    token_lists_df = joined_df.groupBy("layout").agg(
        *(sort_array(collect_list(scope)).alias(scope) for scope in scopes)
    )
    return materialize(
        token_lists_df.select(
            "layout",
            arrow_udf(_build_templates, _TEMPLATE_SCHEMA)(*scopes).alias("template"),
        )
    )


def _exclude_template_prose(tokens: DataFrame) -> DataFrame:
    """Subtract text common to all articles of a layout from its ``prose`` counts to avoid biasing other layouts."""
    is_template_text = (
        col("is_text")
        & (col("support") >= MIN_DISTINCT_PAGES)
        & (bit_count("titles") > 1)
    )
    template_chars = when(is_template_text, col("prose")).otherwise(0)
    element_window = Window.partitionBy(
        "layout", when(col("is_text"), col("parent")).otherwise(col("token"))
    )
    excluded_chars = when(col("is_text"), template_chars).otherwise(
        F.sum(template_chars).over(element_window)
    )
    return tokens.withColumn("prose", col("prose") - excluded_chars)


def _hash_token(parent: int, content: str) -> int:
    digest = blake2b(
        f"{parent} {content}".encode(errors="replace"), digest_size=8
    ).digest()
    return int.from_bytes(digest, "little", signed=True)


@dataclass(frozen=True)
class _Tokens:
    """A page's elements and text blocks, each paired with its token."""

    elements: dict[Element, int]
    blocks: list[tuple[Block, int]]

    @classmethod
    def of(cls, html: str | None) -> "_Tokens":
        page = parse_page(html)
        elements = {page.elements[0]: _ROOT_TOKEN}
        for element in page.elements[1:]:
            elements[element] = _hash_token(
                elements[element.parent], f"\n{element.name}"
            )
        return cls(
            elements,
            [
                (block, _hash_token(elements[block.element], block.text))
                for block in page.blocks
            ],
        )

    def skeleton(self) -> dict[Element, int]:
        """Return the elements that contain text, directly or in a descendant, with their tokens."""
        non_empty = {block.element for block, _ in self.blocks}
        for element in reversed(self.elements):
            if element in non_empty:
                non_empty.add(element.parent)
        return {
            element: token
            for element, token in self.elements.items()
            if element in non_empty
        }

    def layout(self, host: str | None) -> int | None:
        """Return a hash of the host and the element paths that contain text, or None if either is missing."""
        paths = sorted({self.elements[block.element] for block, _ in self.blocks})
        return _hash_token(_ROOT_TOKEN, f"{host} {paths}") if host and paths else None

    def row(self, host: str | None) -> tuple:
        """Build the page's row. ``page`` hashes its text, so duplicates share a key; ``title`` hashes all headings."""
        if (layout := self.layout(host)) is None:
            return None, None, None, None, []
        page_hash = _hash_token(_ROOT_TOKEN, str([token for _, token in self.blocks]))
        title_hash = _hash_token(
            _ROOT_TOKEN,
            str(
                [token for block, token in self.blocks if block.element.tag in HEADINGS]
            ),
        )
        return host, layout, page_hash, title_hash, list(self._distinct())

    def _distinct(self) -> Iterator[tuple]:
        token_counts = Counter(token for _, token in self.blocks)
        prose_chars = Counter()
        for position, (block, token) in enumerate(self.blocks):
            prose_chars[block.element] += block.prose
            if count := token_counts.pop(token, 0):
                yield token, self.elements[
                    block.element
                ], True, False, count, position, count * block.prose
        for position, (element, token) in enumerate(self.skeleton().items()):
            parent = self.elements.get(element.parent)
            yield token, parent, False, element.tag in HEADINGS, element.count, position, prose_chars[
                element
            ]


def _tokenize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["html"]):
            pages = zip(
                batch["host"][row_slice].to_pylist(),
                batch["html"][row_slice].to_pylist(),
            )
            if rows := [_Tokens.of(html).row(host) for host, html in pages]:
                yield pa.record_batch(list(zip(*rows)), _PAGE_SCHEMA)


def _compute_layouts(hosts: pa.Array, htmls: pa.Array) -> pa.Array:
    pages = zip(hosts.to_pylist(), htmls.to_pylist())
    return pa.array([_Tokens.of(html).layout(host) for host, html in pages], pa.int64())


def _build_templates(of_hosts: pa.Array, of_layouts: pa.Array) -> pa.Array:
    fields = [("token", pa.int64()), ("class_no", pa.int64()), ("prose", pa.float64())]
    templates = [
        _build_template(host_tokens.as_py(), layout_tokens.as_py())
        for host_tokens, layout_tokens in zip(of_hosts, of_layouts)
    ]
    return pa.array(templates, pa.list_(pa.struct(fields)))


def _build_template(host_tokens: list[dict], layout_tokens: list[dict]) -> list[tuple]:
    """Build a template from host-level and layout-level tokens.

    If headings distinguish articles, tokens seen with only one title are dropped: they come from that article's versions.
    """
    if any(
        token["is_heading"] and token["titles"] >= MIN_DISTINCT_PAGES
        for token in host_tokens
    ):
        host_tokens, layout_tokens = (
            [token for token in tokens if token["titles"] > 1]
            for tokens in (host_tokens, layout_tokens)
        )
    return _nest_classes(host_tokens, 0) + _nest_classes(
        layout_tokens, len(host_tokens)
    )


def _nest_classes(tokens: list[dict], class_offset: int) -> list[tuple]:
    """Build the template top-down, including a text token only if it has an ancestor in the same equivalence class.

    This distinguishes a notice attached to every article from a sentence that many articles happen to share.
    """
    class_numbers, children = {}, defaultdict(list)
    for token in tokens:
        class_numbers.setdefault(token["vector"], class_offset + len(class_numbers))
        children[token["parent"]].append(token)

    prose_chars, stack = {}, [(root, frozenset()) for root in children[None]]
    while stack:
        element, ancestor_vectors = stack.pop()
        ancestor_vectors |= {element["vector"]}
        child_tokens = children[element["token"]]
        template_chars = {
            text["token"]: text["prose"]
            for text in child_tokens
            if text["is_text"] and text["vector"] in ancestor_vectors
        }
        prose_chars |= {
            **template_chars,
            element["token"]: max(element["prose"] - sum(template_chars.values()), 0.0),
        }
        stack += [
            (child, ancestor_vectors) for child in child_tokens if not child["is_text"]
        ]
    nested_tokens = (token for token in tokens if token["token"] in prose_chars)
    return [
        (entry["token"], class_numbers[entry["vector"]], prose_chars[entry["token"]])
        for entry in nested_tokens
    ]


def _extract_page_texts(htmls: pa.Array, templates: pa.Array) -> pa.Array:
    pages = zip(htmls.to_pylist(), templates)
    return pa.array(
        [
            _extract_page_text(_Tokens.of(html), template.as_py() or [])
            for html, template in pages
        ],
        pa.string(),
    )


def _extract_page_text(page: _Tokens, template: list[dict]) -> str:
    template_tokens = _find_template_texts(page, template)
    content_blocks = [
        block for block, token in page.blocks if token not in template_tokens
    ]
    mean_prose_chars = {entry["token"]: entry["prose"] for entry in template}

    prose_chars = Counter()
    headline_counts = Counter()
    for block in content_blocks:
        prose_chars[block.element] += block.prose
        headline_counts[block.element] += block.element.tag == "h1"
    for element in prose_chars:
        prose_chars[element] = mean_prose_chars.get(
            page.elements[element], prose_chars[element]
        )
    for element in reversed(page.elements):
        prose_chars[element.parent] += prose_chars[element]
        headline_counts[element.parent] += headline_counts[element]

    article = _find_article_element(list(page.elements), prose_chars, headline_counts)
    article_elements = {article}
    for element in page.elements:
        if element.parent in article_elements:
            article_elements.add(element)
    blocks = [block for block in content_blocks if block.element in article_elements]
    return "\n".join(
        block.text
        for block in (
            blocks if article.tag == "article" else _trim_navigation_blocks(blocks)
        )
    )


def _trim_navigation_blocks(blocks: list[Block]) -> list[Block]:
    """Drop leading and trailing blocks that have no prose and are neither paragraphs nor headings."""
    content_indices = [
        i
        for i, block in enumerate(blocks)
        if block.prose or block.element.tag in _CONTENT_TAGS
    ]
    return (
        blocks[content_indices[0] : content_indices[-1] + 1] if content_indices else []
    )


def _find_template_texts(page: _Tokens, template: list[dict]) -> set[int]:
    """Return the page's template text tokens: those of classes whose tokens appear in template order."""
    positions = {
        token: position
        for position, (_, token) in reversed(list(enumerate(page.blocks)))
    }
    tokens_by_class = defaultdict(list)
    for entry in template:
        if entry["token"] in positions:
            tokens_by_class[entry["class_no"]].append(entry["token"])
    return {
        token
        for tokens in tokens_by_class.values()
        if tokens == sorted(tokens, key=positions.get)
        for token in tokens
    }


def _find_article_element(
    elements: list[Element], prose_chars: Counter, headline_counts: Counter
) -> Element:
    """Descend through dominant branches, stopping at an ``article`` element or before losing the headline."""
    current = elements[0]
    for tag in ("main", "article"):
        candidate = max(
            (element for element in elements if element.tag == tag),
            key=prose_chars.__getitem__,
            default=None,
        )
        if candidate and (
            headline_counts[candidate]
            or prose_chars[candidate]
            > (1 - DOMINANT_BRANCH_SHARE) * prose_chars[current]
        ):
            current = candidate
    while current.tag != "article" and current.children:
        branch = max(current.children.values(), key=prose_chars.__getitem__)
        is_dominant = (
            branch.count == 1
            and branch.tag in _SECTIONING_TAGS
            and prose_chars[branch] > DOMINANT_BRANCH_SHARE * prose_chars[current]
        )
        if not is_dominant or headline_counts[branch] < min(
            headline_counts[current], 1
        ):
            break
        current = branch
    return current
