"""Block classifier inputs: shallow text features (Kohlschütter et al., 2010) and position within the page."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

from quayside.llm.html_blocks import Block, Element, Page

FEATURE_NAMES = (
    *(
        "words",
        "link_density",
        "previous_words",
        "previous_link_density",
        "next_words",
        "next_link_density",
    ),
    *("is_stray", "has_copyright", "zone"),
)

# Page zones, ordered from least to most likely to contain main content.
_FURNITURE, _OUTSIDE, _STORY, _FLAT_BODY, _BODY = range(5)

# Tags and class, id or role tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs "
    "byline comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion "
    "foot footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice overlay pager pagination "
    "popup promo recommended related replies reply respond search share sharing side sidebar signup social sponsor "
    "sponsored subscribe tags toolbar topbar widget".split()
)
# Tokens that indicate an article, and header tokens, which indicate boilerplate only outside an article.
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
_HEADER_NAMES = frozenset("head header".split())

# Score multipliers for a container that starts with, or directly follows, one of these headings.
_HEADLINE_WEIGHTS = {"h1": 8, "h2": 2}

_SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset(["", *"article body center div main section td".split()])
_EMPTY_BLOCK = Block("", 0, 0.0, 0)


def block_features(page: Page) -> list[tuple[float, ...]]:
    """Compute the features listed in ``FEATURE_NAMES`` for each block.

    The *body* zone is the container with the most prose (non-link words) plus its matching siblings, or the enclosing
    ``article``. The *story* zone is the body plus its headline, and a page is flat if that spans the whole page.
    ``is_stray`` flags bare text directly inside a container on a page whose prose is mostly in paragraphs.
    """
    blocks = page.blocks
    elements = page.elements
    containers = _find_containers(page)
    prose_counts = [block.words * (1 - block.link_density) for block in blocks]
    in_boilerplate, in_article = _classify_regions(
        page, list(accumulate(prose_counts, initial=0))
    )
    content_indices = [
        i for i, block in enumerate(blocks) if not in_boilerplate[block.element]
    ]
    candidates = [
        i for i in content_indices if in_article[blocks[i].element]
    ] or content_indices
    tags = [elements[block.element].tag for block in blocks]
    headings = {i: tags[i] for i in content_indices if tags[i] in _HEADLINE_WEIGHTS}
    prose_totals = Counter({0: 0.0})
    for i in candidates:
        prose_totals[containers[blocks[i].element]] += prose_counts[i] * (
            tags[i] not in _SUBHEADINGS
        )
    body = _body(page, prose_totals, headings)
    article_root, article_start = _find_article_root(page, body, headings)
    bare_text_score = sum(
        prose_counts[i] * (1 if tags[i] in _CONTAINER_TAGS else -1)
        for i in candidates
        if i not in headings
    )

    def get_zone(i: int, block: Block) -> int:
        if in_boilerplate[block.element]:
            return _FURNITURE
        if not article_start <= i < article_root.stop:
            return _OUTSIDE
        if article_root.tag == "article" or (
            in_article[block.element] and i < body.stop
        ):
            return _BODY
        container = elements[containers[block.element]]
        is_section = (
            _sibling_group_key(container) == _sibling_group_key(body)
            and prose_totals[containers[block.element]] > 0
        )
        if not (i < body.stop or is_section or container is article_root):
            return _STORY
        return (
            _FLAT_BODY
            if any(elem.stop - elem.first == len(blocks) for elem in (container, body))
            else _BODY
        )

    def build_features(
        i: int, prev_block: Block, block: Block, next_block: Block
    ) -> tuple[float, ...]:
        return (
            *(block.words, block.link_density),
            *(
                prev_block.words,
                prev_block.link_density,
                next_block.words,
                next_block.link_density,
            ),
            *(
                tags[i] in _CONTAINER_TAGS and bare_text_score < 0,
                "©" in block.text,
                get_zone(i, block),
            ),
        )

    return list(
        map(
            build_features,
            range(len(blocks)),
            [_EMPTY_BLOCK, *blocks],
            blocks,
            [*blocks[1:], _EMPTY_BLOCK],
        )
    )


def _classify_regions(
    page: Page, prose_cumsum: list[float]
) -> tuple[list[bool], list[bool]]:
    """Return two lists of flags: whether each element is inside boilerplate, and whether it is inside an article.

    An element that contains the main content, or a headline and most of the prose, is treated as a layout wrapper
    rather than boilerplate, even with a name such as ``class="with-sidebar"``.
    """
    elements = page.elements
    has_headline = [elem.tag == "h1" for elem in elements]
    has_main = [elem.tag == "main" for elem in elements]
    for i in range(len(elements) - 1, 0, -1):
        has_headline[elements[i].parent] |= has_headline[i]
        has_main[i] |= has_headline[i] and elements[i].tag == "article"
        has_main[elements[i].parent] |= has_main[i]

    in_boilerplate, in_article = [False], [False]
    for i, elem in enumerate(elements[1:], 1):
        names = frozenset() if elem.tag == "body" else elem.names | {elem.tag}
        is_article = in_article[elem.parent] or not names.isdisjoint(_ARTICLE_NAMES)
        is_header = (
            not is_article
            and "page" not in names
            and not names.isdisjoint(_HEADER_NAMES)
        )
        has_boilerplate_hint = (
            is_header
            or elem.tag in _BOILERPLATE_TAGS
            or not names.isdisjoint(_BOILERPLATE_NAMES)
        )
        has_most_prose = (
            not is_header
            and 2 * (prose_cumsum[elem.stop] - prose_cumsum[elem.first])
            > prose_cumsum[-1]
        )
        is_wrapper = has_main[i] or (has_headline[i] and has_most_prose)
        in_boilerplate.append(
            in_boilerplate[elem.parent] or (has_boilerplate_hint and not is_wrapper)
        )
        in_article.append(is_article)
    return in_boilerplate, in_article


def _sibling_group_key(element: Element) -> tuple:
    return element.parent, element.tag, element.names


def _find_containers(page: Page) -> list[int]:
    """Return the index of each element's nearest multi-block container. Repeated sections belong to their parent."""
    containers: list[int] = []
    section_counts = Counter(
        _sibling_group_key(elem) for elem in page.elements if elem.tag == "section"
    )
    for i, elem in enumerate(page.elements):
        is_group = elem.tag in _CONTAINER_TAGS and elem.stop - elem.first > 1
        is_subsection = (
            is_group
            and section_counts[_sibling_group_key(elem)] > 1
            and page.elements[page.blocks[elem.first].element].tag != "h1"
        )
        is_container = elem.tag in ("", "article") or (is_group and not is_subsection)
        containers.append(i if is_container else containers[elem.parent])
    return containers


def _body(page: Page, prose_totals: Counter[int], headings: dict[int, str]) -> Element:
    def score_container(index: int) -> float:
        first = page.elements[index].first
        return prose_totals[index] * max(
            _HEADLINE_WEIGHTS.get(headings.get(i), 1) for i in (first - 1, first)
        )

    return page.elements[max(prose_totals, key=score_container)]


def _find_article_root(
    page: Page, body: Element, headings: dict[int, str]
) -> tuple[Element, int]:
    """Return the article's root element and the index of the block where the article starts.

    The root is the ``article`` enclosing the body, or else the smallest element containing the body and its headline.
    If that element spans the whole page and the body has its own heading, the headline is ignored as the site title.
    """
    ancestors = [body]
    while ancestors[-1] is not page.elements[0]:
        ancestors.append(page.elements[ancestors[-1].parent])
    h1_indices = [i for i, tag in headings.items() if tag == "h1" and i < body.stop]
    h1_index = min(
        (i for i in h1_indices if i >= body.first),
        default=max(h1_indices, default=body.first),
    )
    root = next(elem for elem in ancestors if elem.first <= h1_index)
    article = next((elem for elem in ancestors if elem.tag == "article"), None)
    if article and article.first <= h1_index:
        return article, article.first
    content = article or body
    if root.stop - root.first == len(page.blocks) and h1_index < content.first - (
        content.first not in headings
    ):
        return content, content.first
    return (
        page.elements[root.parent] if root.tag == "section" and not root.names else root
    ), h1_index
