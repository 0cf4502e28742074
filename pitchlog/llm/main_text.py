"""Extract the main article text from web pages, using a wrapper inferred from pages of the same host.

The wrapper identifies what a single page cannot: which text is static template text, which slots hold links, and
which element's text varies most. Every page is aligned. Large hosts are split into batches, each with its own wrapper.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchlog.llm.batches import map_texts
from pitchlog.llm.html_tokens import tokenize
from pitchlog.llm.joins import lookup
from pitchlog.llm.wrappers import TEXT_SLOT, Block, Term, infer_wrapper
from pitchlog.sources.scratch import materialize
from pitchlog.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate limits on the page count and HTML bytes per batch (``lot``).
LOT_PAGES = 128
PAGE_BATCH_BYTES = 32 << 20
_HOST = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"

# Tags, roles and class name keywords that mark the boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header hidden masthead menu nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar social sponsor sponsored subscribe widget""".split()
)
# Class names with these prefixes describe the layout or the topic, not the element itself.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-", "overflow-")
_ARTICLE_TAGS = ("article", "main")
_PROSE_TAGS = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre ul".split())

# A slot is template text if its text never varies and it appears on at least this many distinct pages.
MIN_TEMPLATE_PAGES = 2
MIN_TEMPLATE_PAGES_IN_ARTICLE = 5
# The article search descends into a child that holds at least this fraction of the page's remaining text.
DOMINANT_SHARE = 0.6
# The search down-weights text in record lists. Template text and links only matter when there is no other text.
RECORD_WEIGHT, TEMPLATE_WEIGHT = 0.1, 0.001


def _tag(term: Term) -> str:
    return "" if term.repeated else term.label.partition(" ")[0]


def _is_boilerplate(term: Term) -> bool:
    names = (
        ()
        if term.repeated
        else (
            name
            for name in term.label.split()[1:]
            if not name.startswith(_MODIFIER_PREFIXES)
        )
    )
    return _tag(term) in BOILERPLATE_TAGS or any(
        not BOILERPLATE_WORDS.isdisjoint(re.split("[-_]", name)) for name in names
    )


def _is_prose(term: Term) -> bool:
    return (
        any(map(_is_prose, term.parts)) if term.repeated else _tag(term) in _PROSE_TAGS
    )


def _is_record_list(term: Term) -> bool:
    """Return whether a term repeats a container with multiple fields, as in a list of comments or teasers."""
    return term.repeated and all(
        _tag(child) in ("div", "article") and len(child.parts) > 1
        for child in term.parts
    )


def _contains_any_tag(term: Term, *tags: str) -> bool:
    return any(_tag(node) in tags for node in term.walk())


def _find_headlines(term: Term) -> set[Term]:
    return {
        slot
        for node in term.walk()
        if _tag(node) == "h1"
        for slot in node.walk()
        if slot.blocks
    }


def _text_length(term: Term) -> int:
    return sum(len(block.text) for node in term.walk() for block in node.blocks)


def _is_article_container(term: Term, page_length: int) -> bool:
    """Return whether a term contains the article, even if its label suggests boilerplate."""
    return _contains_any_tag(term, "h1", "main") and (
        _tag(term) in _ARTICLE_TAGS or 2 * _text_length(term) > page_length
    )


def _strip_boilerplate(term: Term, page_length: int, in_article: bool = False) -> None:
    """Remove boilerplate subtrees in place, preserving article headlines and article containers."""
    in_article |= _tag(term) in _ARTICLE_TAGS
    content_children = []
    for child in term.parts:
        if not _is_boilerplate(child) or _is_article_container(child, page_length):
            _strip_boilerplate(child, page_length, in_article)
            content_children.append(child)
        elif in_article and "header" in child.label:
            content_children += (node for node in child.walk() if _tag(node) == "h1")
    term.parts = content_children


def _is_template(slot: Term, min_pages: int) -> bool:
    return (
        len({block.text for block in slot.blocks}) == 1
        and len({block.page for block in slot.blocks}) >= min_pages
    )


def _is_menu(slot: Term) -> bool:
    return sum(block.is_link for block in slot.blocks) > 0.8 * len(slot.blocks)


class _SiteTemplate:
    """A wrapper stripped of boilerplate, with the weighted text length per page under each of its terms."""

    def __init__(self, wrapper: Term):
        _strip_boilerplate(wrapper, _text_length(wrapper))
        self._wrapper = wrapper
        self._weights: dict[Term, Counter[int]] = {}
        self._marks: dict[Term, frozenset[str]] = {}
        self._weigh(wrapper)

    def _weigh(self, term: Term) -> None:
        weights, semantic_tags = Counter(), {_tag(term)} & {*_ARTICLE_TAGS, "h1"}
        factor = (
            TEMPLATE_WEIGHT
            if _is_template(term, MIN_TEMPLATE_PAGES) or _is_menu(term)
            else 1
        )
        for block in term.blocks:
            weights[block.page] += factor * len(block.text)
        for child in term.parts:
            self._weigh(child)
            weights.update(self._weights[child])
            semantic_tags |= self._marks[child]
        if _is_record_list(term):
            weights = Counter(
                {page: RECORD_WEIGHT * weight for page, weight in weights.items()}
            )
        self._weights[term], self._marks[term] = weights, frozenset(semantic_tags)

    def _step_down(self, term: Term, page: int) -> Term | None:
        """Return the child of ``term`` that contains the page's entire article, or None if there is none."""
        weights = {
            child: weight
            for child in term.parts
            if (weight := self._weights[child][page])
        }
        if _tag(term) == "article" or not weights:
            return None
        top_child = max(weights, key=weights.get)
        article_children = (child for child in weights if self._marks[child] - {"h1"})
        if (best := max(article_children, key=weights.get, default=None)) and (
            "h1" in self._marks[best] or "h1" not in self._marks[term]
        ):
            return best
        is_dominant = weights[top_child] >= DOMINANT_SHARE * self._weights[term][page]
        return (
            top_child
            if is_dominant
            and top_child.label != TEXT_SLOT
            and not any(map(_is_prose, weights))
            else None
        )

    def article_blocks(self) -> Iterator[Block]:
        pages_by_region = defaultdict(set)
        for page in self._weights[self._wrapper]:
            region = self._wrapper
            while child := self._step_down(region, page):
                region = child
            pages_by_region[region].add(page)
        titles = {
            slot
            for slot in _find_headlines(self._wrapper)
            if not _is_template(slot, MIN_TEMPLATE_PAGES)
        }
        for region, pages in pages_by_region.items():
            # The headline may be in a separate container from the article body.
            headlines = _find_headlines(region) or titles
            # Duplicates of one article are not evidence that its text belongs to the template.
            is_varied = (
                len({self._weights[region][page] for page in pages})
                >= MIN_TEMPLATE_PAGES_IN_ARTICLE
            )
            for slot in headlines.union(region.walk()):
                is_static = is_varied and _is_template(
                    slot, MIN_TEMPLATE_PAGES_IN_ARTICLE
                )
                if slot in headlines or not (is_static or _is_menu(slot)):
                    yield from (block for block in slot.blocks if block.page in pages)


def _tokenize_pages(pages: pa.StringArray) -> dict:
    return {"tokens": ["\n".join(tokenize(html)) for html in pages.to_pylist()]}


def _extract_page_batch(lot: pa.Table) -> pa.Table:
    streams = lot["tokens"].to_pylist()
    distinct_streams = sorted(set(streams))
    blocks = [[] for _ in distinct_streams]
    for block in sorted(
        _SiteTemplate(
            infer_wrapper(map(str.splitlines, distinct_streams))
        ).article_blocks()
    ):
        blocks[block.page].append(block.text)
    texts = dict(zip(distinct_streams, map(" ".join, blocks), strict=True))
    return lot.select(["page_id", "url"]).append_column(
        "text", pa.array(map(texts.get, streams), lot["tokens"].type)
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    The text is the article's headline and blocks in page order, joined by single spaces, with HTML entities decoded
    and whitespace collapsed. Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader
    comments are removed. If a host has only one page, extraction relies on that page's markup and text lengths.

    Null or empty HTML yields empty text. Pages whose URL has no host are grouped as one host. Rows with null or
    duplicate ids each get their own text, and duplicate pages are aligned once per batch. Ties in text length go to
    the first element. Empty input returns no rows, and other columns are ignored.
    """
    host = F.xxhash64(F.regexp_extract(F.lower("url"), _HOST, 1)).alias("host")
    load = F.greatest(F.octet_length("html") / PAGE_BATCH_BYTES, F.lit(1 / LOT_PAGES))
    batch_counts = pages.groupBy(host).agg(F.ceil(F.sum(load)).alias("lots"))
    large_hosts = materialize(batch_counts.filter(F.col("lots") > 1))

    tokenized = map_texts(
        pages,
        _tokenize_pages,
        "tokens string",
        keep=["page_id", "url", host],
        text="html",
    )
    batch_id = F.pmod(
        F.xxhash64("page_id", "url", "tokens"), F.coalesce("lots", F.lit(1))
    )
    batched = lookup(
        tokenized, large_hosts, ["host"], "left", spread_by=["page_id", "url"]
    ).withColumn("lot", batch_id)
    schema = StructType(tokenized.schema.fields[:2]).add("text", "string")
    return (
        batched.drop("lots")
        .groupBy("host", "lot")
        .applyInArrow(_extract_page_batch, schema)
    )
