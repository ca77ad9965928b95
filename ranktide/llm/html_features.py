"""Markup and text features for classifying the blocks of a page as content or boilerplate."""

import math
import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from ranktide.llm.html_blocks import AD_KEYWORDS, HEADING_TAGS, Block, Element

# Tags and class, id or role tokens that indicate boilerplate, an article, or the main content area.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = AD_KEYWORDS.union(
    "alert banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer discussion disqus foot footer gdpr head header login mainmenu mainnav masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup recommended related replies reply respond "
    "search share sharing side sidebar sidenav signup social submenu subnav subscribe toolbar topbar topnav "
    "widget".split()
)
# Subheadings that introduce reader comments or related articles, in English, German, French and Spanish.
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:reader )?comments?|kommentare?|commentaires?|comentarios?|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories))(?: \(\d+\))?:?",
    re.IGNORECASE,
)
_HEADER_KEYWORDS = frozenset({"head", "header"})
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
_MAIN_KEYWORDS = frozenset("content main".split())

_PAGE_TAGS = frozenset({"", "html", "body"})
# The name tokens of these elements describe the page or a topic, not a layout region.
_KEYWORD_EXEMPT_TAGS = HEADING_TAGS | _PAGE_TAGS
_SUBHEADINGS = HEADING_TAGS - {"h1"}
_PROSE_TAGS = frozenset("blockquote p pre".split())
_GROUPING_TAGS = _PROSE_TAGS.union("dl figure ol table tbody tfoot thead tr ul".split())
_ITEM_TAGS = frozenset("caption dd dt figcaption li td th".split())
# Maximum distance in blocks from a headline to its body text, allowing for a date and a byline.
_MAX_HEADLINE_DISTANCE = 3
_MAX_NAME_CHARS = 40
_MIN_THREAD_POSTS = 3
# Link density weights by tag: headlines often link to their own page, and menus rarely use paragraphs.
_LINK_RELEVANCE = {"h1": 0, "p": 0.5}
_SENTENCE_ENDS = tuple('.!?…。！？”"')


class BlockFeatures(NamedTuple):
    """A feature vector for the block classifier, or the corresponding weights."""

    # Markup features. ``in_furniture`` flags blocks inside boilerplate.
    in_furniture: float
    # Size of the enclosing article relative to the page's largest; 0 outside any article.
    in_article: float
    in_main: float
    # The page has an article or a main content area, and the block is outside it.
    beside_content: float
    # Text features.
    constant: float
    link_share: float
    log_length: float
    ends_sentence: float
    is_prose: float
    is_heading: float
    # Non-link text length of the block's container, relative to the page's largest container.
    family_share: float
    # ``family_share`` for headlines, list items and table cells, which are short in any context; otherwise 0.
    short_member_share: float
    # The container is outside any article and is one of several siblings starting with a name, as in a comment thread.
    in_thread: float


MARKUP_FEATURES = BlockFeatures._fields.index("constant")


class _ElementContext(NamedTuple):
    """The layout context of an element. An article header counts as boilerplate, except for its headings."""

    in_furniture: bool = False
    in_article_header: bool = False
    article: Element | None = None
    in_main: bool = False
    # Inside an article or an explicit main element, headers belong to the article rather than the site.
    owns_headers: bool = False


def extract_block_features(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> list[BlockFeatures]:
    """Return a feature vector for each block of a page."""
    contexts = _places(elements, blocks)
    containers = _find_text_containers(elements, blocks)
    thread_posts = _find_thread_posts(blocks, containers)
    article_chars, container_chars, has_main = Counter(), Counter(), False
    for text, link_share, element in blocks:
        if not (context := contexts[element]).in_furniture:
            article_chars[context.article] += len(text) * (1 - link_share)
            container_chars[containers[element]] += len(text) * (1 - link_share)
            has_main |= context.in_main
    del article_chars[None]
    max_article_chars = max(article_chars.values(), default=0)
    max_container_chars = max(container_chars.values(), default=0)

    if max_container_chars:
        ((body, _),) = (
            article_chars if max_article_chars else container_chars
        ).most_common(1)
        body_elements = [
            element
            for _, _, element in blocks
            if body in (contexts[element].article, containers[element])
        ]
        body_elements = [
            element for element in body_elements if not contexts[element].in_furniture
        ]
        if (
            headline := _find_outer_headline(body, body_elements, blocks)
        ) and not contexts[headline].in_furniture:
            contexts[headline], containers[headline] = (
                contexts[body_elements[0]],
                containers[body_elements[0]],
            )

    def build_features(text: str, link_share: float, element: Element) -> BlockFeatures:
        context = contexts[element]
        is_heading = element.tag in HEADING_TAGS
        container_share = (
            container_chars[containers[element]] / max_container_chars
            if max_container_chars
            else 0
        )
        return BlockFeatures(
            in_furniture=context.in_furniture
            or context.in_article_header
            and not is_heading,
            in_article=(
                article_chars[context.article] / max_article_chars
                if max_article_chars
                else 0
            ),
            in_main=context.in_main,
            beside_content=(
                context.article is None
                if max_article_chars
                else has_main and not context.in_main
            ),
            constant=1,
            link_share=link_share * _LINK_RELEVANCE.get(element.tag, 1),
            log_length=min(max(math.log(len(text) / 60), -1.5), 2),
            ends_sentence=text.endswith(_SENTENCE_ENDS),
            is_prose=element.tag in _PROSE_TAGS,
            is_heading=is_heading,
            family_share=container_share,
            short_member_share=container_share
            * (element.tag == "h1" or element.tag in _ITEM_TAGS),
            in_thread=context.article is None and containers[element] in thread_posts,
        )

    return [build_features(*block) for block in blocks]


def _find_text_containers(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> dict[Element, Element]:
    """Map each element that has text to its text container.

    An element with direct text alongside other blocks is its own container. Paragraphs, lists, tables of plain
    cells and sections under a headline belong to the enclosing element.
    """
    child_counts = Counter(element.parent for element in elements) + Counter(
        block.element for block in blocks
    )
    headline_parents = {element.parent for element in elements if element.tag == "h1"}
    containers = {None: elements[0]}
    for element in elements:
        is_plain_item = element.tag in _ITEM_TAGS and child_counts[element] == 1
        is_subsection = (
            element.tag == "section" and containers[element.parent] in headline_parents
        )
        inherits_container = (
            element.tag in _GROUPING_TAGS or is_plain_item or is_subsection
        )
        containers[element] = (
            containers[element.parent] if inherits_container else element
        )
    return {
        element: containers[element if child_counts[element] > 1 else element.parent]
        for _, _, element in blocks
    }


def _find_thread_posts(
    blocks: Sequence[Block], containers: dict[Element, Element]
) -> set[Element]:
    """Return containers that start with a short line (not a heading or sentence), if enough similar siblings do too."""
    first_blocks = {containers[block.element]: block for block in reversed(blocks)}
    candidates = [
        post
        for post, (text, _, element) in first_blocks.items()
        if len(text) <= _MAX_NAME_CHARS
        and element.tag not in HEADING_TAGS
        and not text.endswith(_SENTENCE_ENDS)
    ]
    sibling_counts = Counter((post.parent, post.tag, post.names) for post in candidates)
    return {
        post
        for post in candidates
        if sibling_counts[post.parent, post.tag, post.names] >= _MIN_THREAD_POSTS
    }


def _find_outer_headline(
    body: Element, body_elements: Sequence[Element], blocks: Sequence[Block]
) -> Element | None:
    """Return the ``h1`` just before an untitled body's text, if they share a close ancestor below the page level."""
    if body_elements[0].tag in HEADING_TAGS or any(
        element.tag == "h1" for element in body_elements
    ):
        return None
    ancestors = {
        element
        for element in (body, body.parent)
        if element and element.tag not in _PAGE_TAGS
    }
    body_start = next(
        index for index, block in enumerate(blocks) if block.element is body_elements[0]
    )
    for _, _, element in reversed(
        blocks[max(body_start - _MAX_HEADLINE_DISTANCE, 0) : body_start]
    ):
        if element.tag == "h1" and ancestors & {element.parent, element.parent.parent}:
            return element
    return None


def _places(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> dict[Element | None, _ElementContext]:
    wrappers = _find_page_wrappers(elements, blocks)
    boilerplate_sections = _find_boilerplate_by_heading(elements, blocks)
    contexts = {None: _ElementContext()}
    for element in elements:
        context = contexts[element.parent]
        tag = element.tag
        names = frozenset() if tag in _KEYWORD_EXEMPT_TAGS else element.names
        markers = names & _BOILERPLATE_KEYWORDS | _BOILERPLATE_TAGS & {tag}
        if (markers or element in boilerplate_sections) and element not in wrappers:
            is_article_header = (
                context.owns_headers
                and markers <= _HEADER_KEYWORDS
                and element not in boilerplate_sections
            )
            context = (
                context._replace(in_article_header=True)
                if is_article_header
                else context._replace(in_furniture=True)
            )
        elif context.article is None and (
            tag == "article" or names & _ARTICLE_KEYWORDS
        ):
            context = context._replace(article=element, owns_headers=True)
        elif _is_main(element):
            context = context._replace(in_main=True, owns_headers=True)
        elif names & _MAIN_KEYWORDS:
            context = context._replace(in_main=True)
        contexts[element] = context
    return contexts


def _is_main(element: Element) -> bool:
    return "main" in (element.tag, element.role)


def _find_boilerplate_by_heading(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> set[Element]:
    """Return the sections that start with a boilerplate subheading such as "3 comments"."""
    first_children = {element.parent: element for element in reversed(elements)}
    return {
        element.parent
        for text, _, element in blocks
        if element.tag in _SUBHEADINGS
        and element.parent.tag in ("div", "section")
        and first_children[element.parent] is element
        and _BOILERPLATE_HEADING.fullmatch(text)
    }


def _find_page_wrappers(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> set[Element]:
    """Return the elements that wrap the page content, even if their tag or class suggests boilerplate.

    Some sites wrap the whole page in a form, or in a layout named after its sidebar. A wrapper holds over a third of
    the page's text, and contains the main element, or a headline and mostly prose, or (for a form) an article.
    """
    total_chars, prose_chars = Counter(), Counter()
    for text, _, element in blocks:
        total_chars[element] += len(text)
        prose_chars[element] += len(text) * (element.tag in _PROSE_TAGS)
    with_main = set()
    with_headline = set()
    with_article = set()
    for element in reversed(elements[1:]):
        total_chars[element.parent] += total_chars[element]
        prose_chars[element.parent] += prose_chars[element]
        if _is_main(element) or element in with_main:
            with_main.update((element, element.parent))
        if element.tag == "h1" or element in with_headline:
            with_headline.add(element.parent)
        if element.tag == "article" or element in with_article:
            with_article.add(element.parent)
    candidates = with_main | {
        element
        for element in with_headline
        if 2 * prose_chars[element] > total_chars[element]
    }
    candidates |= {element for element in with_article if element.tag == "form"}
    return {
        element
        for element in candidates
        if 3 * total_chars[element] > total_chars[elements[0]]
    }
