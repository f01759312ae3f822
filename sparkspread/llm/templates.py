"""Extract the main text of web pages by removing each site's template.

The first pass hashes the block subtrees of every page and counts the pages per host that contain each.
The second pass removes the recurring subtrees. Two safeguards keep this accurate on real crawls:

- Articles get reposted, so recurrence alone is not enough within an article. There a subtree is removed
  only if it is on nearly every page of the host, or is a container that recurs more than the surrounding text.
- Page counts cannot detect boilerplate that differs on every page, such as comments, or the template of a
  host with only two pages. Elements that the markup labels as menus, adverts and so on are therefore removed too.

A null or empty page yields empty text, and a page without a host has no template. Duplicate rows are
counted separately and each produce an output row. Pages are not truncated, and other columns are ignored.
"""

import re
from collections import Counter
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkspread.llm.joins import fits_broadcast
from sparkspread.llm.markup import BLOCK_BREAK, BLOCK_TAGS, BOX_TAGS, Element, Page
from sparkspread.llm.text import map_texts, encode_utf8
from sparkspread.llm.urls import extract_host
from sparkspread.operators.hot_keys import skew_join
from sparkspread.sinks.scratch import Checkpoint

# Added to every page's digests, so the same aggregation also counts the pages per host.
_PAGE_COUNT_SENTINEL = -1
_SITE_WIDE_MIN_PAGES = 5
_SITE_WIDE_MIN_FRACTION = 0.8
# Score multiplier for text next to a headline, so that a long comment thread does not outweigh it.
_HEADLINE_WEIGHT = 5

# Hashing the whole row distinguishes pages even when their page_id is null or duplicated.
_PAGE_KEY = ["host", "page_hash"]
_MAIN_TEXT_SCHEMA = "text string, template_chars long"

# Tags, and keywords in class names, ids and roles, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer iframe menu nav noscript select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
_LABEL_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?:=|\s*$|\s+[\w-]+=)|display\s*:\s*none""", re.IGNORECASE
)


def extract_main_text(pages: DataFrame, min_pages: int = 3) -> DataFrame:
    """Return each row's page_id, url, main `text` and `template_chars`, the number of characters removed as recurring.

    A subtree is recurring if it is on at least `min_pages` of its host's pages, regardless of the host's size.
    Whitespace within a block is collapsed to one space, and blocks are joined with newlines in document order.
    """
    keyed_pages = pages.select(
        "page_id", "url", "html", extract_host("url").alias("host")
    )
    keyed_pages = keyed_pages.withColumn(
        "page_hash", F.xxhash64("page_id", "url", "html")
    )
    digests = map_texts(_block_digests, "html", pa.list_(pa.int64()))
    parsed = Checkpoint(
        keyed_pages.filter("host IS NOT NULL").select(
            *_PAGE_KEY, digests.alias("digests")
        )
    )
    subtrees = parsed.rows.select(*_PAGE_KEY, F.explode("digests").alias("digest"))
    recurring = Checkpoint(
        subtrees.groupBy("host", "digest").count().filter(F.col("count") >= min_pages)
    )
    if fits_broadcast(recurring.rows, F.octet_length("host") + 16):
        extracted = _extract_by_lookup(keyed_pages, recurring.rows)
    else:
        extracted = _extract_by_join(keyed_pages, subtrees, recurring.rows)
    parsed.discard()
    recurring.discard()
    return extracted.select("page_id", "url", "main.*")


def _extract_by_lookup(keyed_pages: DataFrame, recurring: DataFrame) -> DataFrame:
    """Add `main` without shuffling the pages. The counts are broadcast, so they must fit in each worker's memory."""
    counts_by_host: dict[bytes, dict[int, int]] = {}
    for host, digest, count in zip(
        *recurring.select(encode_utf8("host"), "digest", "count")
        .toArrow()
        .to_pydict()
        .values()
    ):
        counts_by_host.setdefault(host, {})[digest] = count
    broadcast_counts = keyed_pages.sparkSession.sparkContext.broadcast(counts_by_host)

    def extract(markup: pa.Array, hosts: pa.Array) -> pa.Array:
        return _extract_text_batch(
            markup, (broadcast_counts.value.get(host, {}) for host in hosts.to_pylist())
        )

    return keyed_pages.withColumn(
        "main",
        F.arrow_udf(extract, _MAIN_TEXT_SCHEMA)(
            encode_utf8("html"), F.col("host").cast("binary")
        ),
    )


def _extract_by_join(
    keyed_pages: DataFrame, subtrees: DataFrame, recurring: DataFrame
) -> DataFrame:
    """Add `main` by joining each page to the counts of only its own recurring subtrees."""
    counts_by_page = Checkpoint(
        skew_join(subtrees, recurring, ["host", "digest"], "inner")
        .groupBy(*_PAGE_KEY)
        .agg(F.collect_set(F.struct("digest", "count")).alias("subtrees"))
        .selectExpr(
            *_PAGE_KEY, "subtrees.digest AS digests", "subtrees.count AS counts"
        )
    ).rows

    def extract(markup: pa.Array, digests: pa.Array, counts: pa.Array) -> pa.Array:
        templates = (
            dict(zip(_to_int_list(keys), _to_int_list(values)))
            for keys, values in zip(digests, counts)
        )
        return _extract_text_batch(markup, templates)

    main = F.arrow_udf(extract, _MAIN_TEXT_SCHEMA)(
        encode_utf8("html"), "digests", "counts"
    )
    return skew_join(keyed_pages, counts_by_page, _PAGE_KEY).withColumn("main", main)


def _extract_text_batch(
    markup: pa.Array, templates: Iterable[Mapping[int, int]]
) -> pa.Array:
    results = [
        extract_page_text(page.as_py(), counts, counts.get(_PAGE_COUNT_SENTINEL, 1))
        for page, counts in zip(markup, templates)
    ]
    return pa.array(
        results, pa.struct({"text": pa.string(), "template_chars": pa.int64()})
    )


def extract_page_text(
    markup: bytes, digest_counts: Mapping[int, int], host_page_count: int
) -> tuple[str, int]:
    """Return a page's main text and the number of template characters removed, given page counts per recurring digest."""
    page = Page(markup)
    boilerplate = _find_boilerplate_elements(page.elements)
    blocks = [
        element
        for element in page.elements
        if element.chars and element.tag in BLOCK_TAGS
    ]
    counts = {block: digest_counts.get(block.digest, 1) for block in blocks}
    site_wide_threshold = max(
        _SITE_WIDE_MIN_PAGES, _SITE_WIDE_MIN_FRACTION * host_page_count
    )
    content_blocks = [block for block in blocks if block not in boilerplate]
    container = _find_content_container(content_blocks, counts, site_wide_threshold)
    if container is None:
        return "", sum(
            block.chars
            for block in _find_outermost_elements(
                [block for block in blocks if counts[block] > 1]
            )
        )
    article = _find_enclosing_article(container, content_blocks)
    content_root = article or container
    median_count = _median_page_count(
        [block for block in content_blocks if content_root.holds(block)], counts
    )

    def is_template(block: Element) -> bool:
        if not content_root.holds(block):
            return counts[block] > 1
        is_site_wide = (
            counts[block] >= site_wide_threshold
            and counts[block] > counts[content_root]
        )
        return (
            is_site_wide
            or block.tag in ("div", "section")
            and counts[block] > 2 * median_count
        )

    removable_blocks = [block for block in blocks if not block.holds(container)]
    template_blocks = _find_outermost_elements(
        [block for block in removable_blocks if is_template(block)]
    )
    link_lists = [
        block
        for block in removable_blocks
        if _is_link_list(block, within_article=content_root.holds(block))
    ]
    for element in _find_outermost_elements(
        [*template_blocks, *link_lists, *boilerplate]
    ):
        page.pieces[element.first : element.end] = [""] * (element.end - element.first)
    output_root = article or page.elements[0]
    lines = (
        " ".join(block.split())
        for block in "".join(page.pieces[output_root.first : output_root.end]).split(
            BLOCK_BREAK
        )
    )
    return "\n".join(filter(None, lines)), sum(block.chars for block in template_blocks)


def _block_digests(markup: bytes) -> list[int]:
    blocks = (
        element
        for element in Page(markup).elements
        if element.chars and element.tag in BLOCK_TAGS
    )
    return [_PAGE_COUNT_SENTINEL, *{block.digest for block in blocks}]


def _find_boilerplate_elements(elements: list[Element]) -> set[Element]:
    """Return the elements that the markup labels as boilerplate, along with their descendants.

    A label such as 'has-sidebar' can also appear on a wrapper around the article; such wrappers are not boilerplate.
    """
    first_by_tag = {element.tag: element for element in reversed(elements)}
    main_element = first_by_tag.get("main") or first_by_tag.get("article")
    headline = first_by_tag.get("h1")
    boilerplate, article_elements = set(), set()
    for element in elements[1:]:
        if element.tag in ("article", "main") or element.parent in article_elements:
            article_elements.add(element)
        if (
            element.parent in boilerplate
            or element.tag in _BOILERPLATE_TAGS
            or _HIDDEN_PATTERN.search(element.attributes)
        ):
            boilerplate.add(element)
            continue
        words = {
            word.lower()
            for label in _LABEL_ATTRIBUTE_PATTERN.findall(element.attributes)
            for word in _LABEL_WORD_PATTERN.findall(label)
        }
        is_page_header = (
            "header" in (element.tag, *words)
            and element not in article_elements
            and not words & _ARTICLE_KEYWORDS
        )
        if is_page_header or element.tag == "form" or words & _BOILERPLATE_KEYWORDS:
            contains_headline = headline and element.holds(headline)
            wraps_article = (
                main_element
                and element.holds(main_element)
                and (contains_headline or not headline)
            )
            is_most_of_page = (
                contains_headline
                and 2 * element.chars > elements[0].chars
                and not is_page_header
            )
            if not (
                wraps_article
                or is_most_of_page
                or element.tag in ("html", "body", "main")
            ):
                boilerplate.add(element)
    return boilerplate


def _find_content_container(
    blocks: list[Element], counts: Mapping[Element, int], site_wide_threshold: float
) -> Element | None:
    """Return the container with the most body text, weighting each block by the inverse of its page count."""
    container_stack: list[tuple[Element, bool]] = []
    scores: Counter[Element] = Counter()
    article_scores: Counter[Element] = Counter()
    weights: dict[Element, int] = {}
    for block in blocks:
        while container_stack and not container_stack[-1][0].holds(block):
            container_stack.pop()
        if block.tag in BOX_TAGS:
            container_stack.append(
                (
                    block,
                    block.tag in ("article", "main")
                    or bool(container_stack)
                    and container_stack[-1][1],
                )
            )
        container, in_article = container_stack[-1]
        if block.own_chars and (in_article or counts[block] < site_wide_threshold):
            (article_scores if in_article else scores)[container] += (
                weights.get(container, 1) * block.own_chars / counts[block]
            )
            if block.tag == "h1":
                weights[container] = _HEADLINE_WEIGHT
    return next(
        (container for container, _ in (article_scores or scores).most_common(1)), None
    )


def _find_enclosing_article(
    container: Element, blocks: list[Element]
) -> Element | None:
    """Return the enclosing article element, else the main element, else the nearest ancestor containing the headline.

    A section is only part of an article, so that ancestor is expanded to include its sibling sections.
    """
    ancestors = [container]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    articles = [element for element in ancestors if element.tag == "article"]
    if semantic_roots := articles[-1:] + [
        element for element in ancestors if element.tag == "main"
    ]:
        return semantic_roots[0]
    headlines = [
        block for block in blocks if block.tag == "h1" and block.first < container.end
    ][-1:]
    headline_ancestors = [
        element for element in ancestors if any(map(element.holds, headlines))
    ]
    section_counts = Counter(block.parent for block in blocks if block.tag == "section")
    candidates = headline_ancestors[:1] + [
        element for element in headline_ancestors if element.tag == "section"
    ]
    section_parents = [
        element.parent
        for element in candidates
        if section_counts[element.parent] > (element.tag == "section")
    ]
    return next(iter(section_parents[-1:] + headline_ancestors), None)


def _median_page_count(blocks: list[Element], counts: Mapping[Element, int]) -> int:
    """Return the median page count of the blocks, weighted by character count."""
    chars_to_median = sum(block.own_chars for block in blocks) / 2
    for block in sorted(blocks, key=counts.get):
        chars_to_median -= block.own_chars
        if chars_to_median <= 0:
            return counts[block]
    return 1


def _is_link_list(block: Element, within_article: bool) -> bool:
    """Return whether a block is mostly links. In an article only divs and sections count, as a paragraph or heading may be a link."""
    return 2 * block.link_chars > block.chars and (
        not within_article or block.tag in ("div", "section")
    )


def _find_outermost_elements(elements: list[Element]) -> list[Element]:
    outermost: list[Element] = []
    for element in sorted(elements, key=lambda element: (element.first, -element.end)):
        if not outermost or not outermost[-1].holds(element):
            outermost.append(element)
    return outermost


def _to_int_list(values: pa.ListScalar) -> list[int]:
    return values.values.to_numpy().tolist() if values.is_valid else []
