"""Article extraction: select the wrapper slots that contain the article and read them per page.

The article is the element whose slots contain the most non-link text that varies between pages,
plus its sibling sections and the lead-in from the title. Markup hints (menu, advert, comments)
exclude or favor an element. Within the article, link lists and template text that repeats on every
page are removed.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from os.path import commonprefix

from xxhash import xxh64_intdigest

from framewell.llm.html_tokens import TEXT
from framewell.llm.wrappers import Term

# Tags, and words in classes, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav noscript object select svg"
    " template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies dialog discussion foot footer gdpr"
    " header hidden masthead menu modal nav navbar navigation newsletter notice pager pagination"
    " popup promo related replies reply respond share sharing side sidebar signup social sponsor"
    " sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())

# Matches comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*(?:(?:no|one|readers?'?|user) )?"
    r"(?:comments?|replies|responses|leave a (?:comment|reply)|kommentare?|commentaires?"
    r"|comentarios?)[\W\d]*",
    re.IGNORECASE,
)

# A name with one of these prefixes describes the element's context or topic, not its role.
_QUALIFIERS = frozenset("category has no tag with without".split())

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADINGS | set(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)

_HINT_WEIGHT = 4
_MAX_LINK_DENSITY = 0.7

# Minimum number of distinct articles needed to detect template text.
MIN_ARTICLES = 4

# Template detection thresholds: the fraction of articles that contain a constant text, and the
# fraction of a rotating slot's text that recurs.
MIN_TEMPLATE_SHARE = 0.9
RECURRING_SHARE = 0.8

OUTLINE_SCHEMA = (
    "rank int, title struct<slot bigint, text_hash bigint, body bigint, is_distant boolean>,"
    " layout bigint, article bigint, blocks array<struct<position int, path bigint,"
    " may_rotate boolean, ordinals array<int>, siblings array<int>, text_hash bigint, length int>>"
)


@dataclass(eq=False)
class _Part:
    """Statistics for one term across all pages. Sizes are character counts, summed over pages."""

    term: Term
    tag: str
    words: set[str]
    children: list["_Part"]
    size: int
    linked: int
    novel: int
    texts: int
    is_constant: bool
    has_title: bool
    is_furniture: bool = False
    is_paragraph: bool = False
    score: float = 0.0


# A (parent part, text token) pair.
_Block = tuple[_Part, list]

# A (parent part, text) pair, which can be compared across pages.
_SlotText = tuple[_Part, str]


def _has_comments_heading(token: list) -> bool:
    match token[1]:
        case [[label, [[_, str(text), _]]], *_]:
            tag = label.partition(".")[0]
            return (
                tag in _HEADINGS
                and tag != "h1"
                and bool(_COMMENTS_HEADING.fullmatch(text))
            )
    return False


def _compute_part_stats(term: Term, part_by_id: dict[int, _Part]) -> _Part:
    tag, *names = term.label.split(".")
    split_names = (re.split("[-_]+", name) for name in names)
    words = {
        word for name in split_names if name[0] not in _QUALIFIERS for word in name
    }
    children = [_compute_part_stats(child, part_by_id) for child in term.children]
    if tag == TEXT:
        size = sum(len(text) for _, text, _ in term.tokens)
        link_size = sum(link_size for _, _, link_size in term.tokens)
        size_by_text = {
            text: len(text) - link_size for _, text, link_size in term.tokens
        }
        unique_size = sum(size_by_text.values())
        text_count = len(term.tokens)
        is_constant = len(size_by_text) == 1 and text_count >= MIN_ARTICLES
    else:
        size = sum(child.size for child in children)
        link_size = sum(child.linked for child in children)
        unique_size = sum(child.novel for child in children)
        text_count = sum(child.texts for child in children)
        is_constant = all(child.is_constant for child in children)
        if all(map(_has_comments_heading, term.tokens)):
            words.add("comments")
    has_title = tag in ("h1", "main") or any(child.has_title for child in children)
    part = _Part(
        term,
        tag,
        words,
        children,
        size,
        link_size,
        unique_size,
        text_count,
        is_constant,
        has_title,
    )
    part_by_id.update(dict.fromkeys(map(id, term.tokens), part))
    return part


def _is_boilerplate(part: _Part, page: _Part) -> bool:
    if part.tag in _BOILERPLATE_TAGS - {"form"}:
        return True

    # Some sites wrap the whole page in a form, or in an element named after its sidebar.
    has_most_text = 2 * part.novel / len(part.term.tokens) > page.novel / len(
        page.term.tokens
    )
    if part.has_title and has_most_text:
        return False
    if part.tag == "form" or part.words & _BOILERPLATE_WORDS:
        return True
    is_link_list = part.linked > _MAX_LINK_DENSITY * part.size and not has_most_text
    return is_link_list and part.tag not in (TEXT, "p", "li", *_HEADINGS)


def _find_paragraph_divs(part: _Part) -> list[_Part]:
    """Find the child divs used as paragraphs: they repeat, and each contains one text node."""
    divs = [
        child
        for child in part.children
        if child.tag == "div" and not child.is_furniture
    ]
    counts = Counter(div.term.label for div in divs for _ in div.term.tokens)
    repeated = {
        label for label, count in counts.items() if count > len(part.term.tokens)
    }
    repeated -= {div.term.label for div in divs if div.texts > len(div.term.tokens)}
    return [div for div in divs if div.term.label in repeated]


def _score_candidates(
    part: _Part, page: _Part, weight: int = 1, in_article: bool = False
) -> int:
    """Score elements as article containers. Returns the unique prose size to add to the parent."""
    if part.tag == TEXT:
        return part.novel

    # By HTML convention, a nested article is a comment on the outer one.
    is_comment = in_article and part.tag == "article" and not part.has_title
    part.is_furniture = is_comment or _is_boilerplate(part, page)
    if part.is_furniture:
        return 0
    in_article |= part.tag == "article" and part.has_title
    if part.tag in ("article", "main") or part.words & _ARTICLE_WORDS:
        weight = _HINT_WEIGHT
    child_sizes = {
        child: _score_candidates(child, page, weight, in_article)
        for child in part.children
    }

    # A list of short records can look the same, so weight these divs less than real paragraphs.
    for div in _find_paragraph_divs(part):
        div.is_paragraph, child_sizes[div] = True, max(
            child_sizes[div], (div.novel + 1) // 2
        )
    prose_size = sum(child_sizes.values())
    if part.tag in _PROSE_TAGS:
        return prose_size
    title_weight = (
        _HINT_WEIGHT if any(child.tag == "h1" for child in part.children) else 1
    )
    part.score = weight * title_weight * prose_size / len(part.term.tokens)
    is_text_only = all(child.tag == TEXT for child in part.children)
    return prose_size if is_text_only and weight > 1 else 0


def _find_best_path(
    token: list, part_by_id: dict[int, _Part]
) -> tuple[float, list[list]]:
    """Return the highest score in a subtree and the path from that element up to `token`."""
    best_score, path = part_by_id[id(token)].score, []
    for child in token[1]:
        part = part_by_id[id(child)]
        if part.tag != TEXT and not part.is_furniture and not part.is_paragraph:
            score, child_path = _find_best_path(child, part_by_id)
            if score > best_score:
                best_score, path = score, child_path
    return best_score, [*path, token]


def _iter_text_blocks(
    token: list, part_by_id: dict[int, _Part], titles_only: bool = False
) -> Iterator[_Block]:
    """Yield an element's text blocks in document order, skipping boilerplate."""
    part = part_by_id[id(token)]
    if part.is_furniture and "header" not in (part.tag, *part.words):
        return
    titles_only = (titles_only or part.is_furniture) and part.tag != "h1"
    for child in token[1]:
        if child[0] != TEXT:
            yield from _iter_text_blocks(child, part_by_id, titles_only)
        elif not titles_only:
            yield part, child


def _sibling_index(token: list, parent: list) -> int:
    return next(i for i, sibling in enumerate(parent[1]) if sibling is token)


def _find_section_indices(path: list[list], part_by_id: dict[int, _Part]) -> list[int]:
    """Find an element and its same-label siblings. Unnamed ones must follow the same title."""
    best, parent, *ancestors = path
    best_part = part_by_id[id(best)]
    siblings = [part_by_id[id(token)] for token in parent[1]]
    same_label = [
        i for i, part in enumerate(siblings) if part.term.label == best_part.term.label
    ]
    if best_part.tag == "section" or best_part.words:
        return same_label
    best_index = _sibling_index(best, parent)
    title_indices = [i for i in range(best_index) if siblings[i].has_title]
    if ancestors and title_indices and not best_part.has_title:
        return [i for i in same_label if i > title_indices[-1] and siblings[i].score]
    return [best_index]


def _extract_lead_in(
    path: list[list], part_by_id: dict[int, _Part], min_pages: float
) -> list[_Block]:
    """Extract the blocks from the nearest preceding title up to an element."""
    blocks = []
    for child, parent in pairwise(path):
        preceding = [
            token
            for token in parent[1][: _sibling_index(child, parent)]
            if token[0] != TEXT
        ]

        # Treat a distant header as the site header, unless enough pages can show that it varies.
        is_ambiguous = (
            len(part_by_id[id(parent)].term.tokens) < min_pages
            and parent is not path[1]
        )
        if parent is path[-1] or is_ambiguous:
            preceding = [
                token for token in preceding if not part_by_id[id(token)].is_furniture
            ]
        blocks[:0] = [
            block
            for token in preceding
            for block in _iter_text_blocks(token, part_by_id)
        ]
        if title_indices := [
            i for i, (part, _) in enumerate(blocks) if part.tag == "h1"
        ]:
            return blocks[title_indices[-1] :]
    return []


def _extract_body(
    page: list, part_by_id: dict[int, _Part]
) -> tuple[list[_Block], list[list]]:
    """Return the blocks of the best element and its sibling sections, and their path if untitled."""
    score, path = _find_best_path(page, part_by_id)
    if not score:
        return [], []
    for token in path:
        if part_by_id[id(token)].tag == "article" or len(path) == 1:
            return list(_iter_text_blocks(token, part_by_id)), []

    parent = path[1]
    indices = _find_section_indices(path, part_by_id)
    sections = [
        token for token in parent[1][indices[0] : indices[-1] + 1] if token[0] != TEXT
    ]
    blocks = [
        block
        for section in sections
        for block in _iter_text_blocks(section, part_by_id)
    ]
    if any(part.tag == "h1" for part, _ in blocks):
        return blocks, []
    return blocks, [sections[0], *path[1:]]


def _extract_article_blocks(page: list, part_by_id: dict[int, _Part]) -> list[_Block]:
    """Extract a page's lead-in and body, dropping the lead-in if its title is the site name."""
    body, path = _extract_body(page, part_by_id)
    lead_in = _extract_lead_in(path, part_by_id, MIN_ARTICLES)
    return body if lead_in and lead_in[0][0].is_constant else lead_in + body


def _may_hold_rotating_content(part: _Part) -> bool:
    return bool(part.words or part.tag == "div") and part.tag not in _HEADINGS


def _find_template_blocks(articles: set[frozenset[_SlotText]]) -> set[_SlotText]:
    """Find the template blocks inside a set of distinct articles.

    These are texts that appear in the same slot of nearly all articles, and the texts of a
    dedicated slot that rotates through a few values, such as adverts. If they make up most of the
    text, the articles are treated as near-duplicates and no blocks are returned.
    """
    if len(articles) < MIN_ARTICLES:
        return set()
    doc_freq = Counter(block for article in articles for block in article)
    sizes = Counter()
    recurring_sizes = Counter()
    occurrences = Counter()
    for (part, text), count in doc_freq.items():
        sizes[part] += count * len(text)
        recurring_sizes[part] += count * len(text) * (count > 1)
        occurrences[part] += count
    rotating = {
        part
        for part, size in sizes.items()
        if _may_hold_rotating_content(part)
        if occurrences[part] >= MIN_ARTICLES
        and recurring_sizes[part] >= RECURRING_SHARE * size
    }
    template = {
        b
        for b, n in doc_freq.items()
        if b[0] in rotating or n > MIN_TEMPLATE_SHARE * len(articles)
    }
    template_size = sum(doc_freq[block] * len(block[1]) for block in template)
    return template if 2 * template_size < sizes.total() else set()


def _score_wrapper_parts(wrapper: Term) -> dict[int, _Part]:
    part_by_id: dict[int, _Part] = {}
    root = _compute_part_stats(wrapper, part_by_id)
    _score_candidates(root, root)
    return part_by_id


def read_articles(wrapper: Term) -> list[str]:
    """Return the article of each page that a wrapper was inferred from, in the same order.

    Template text is detected from these pages only. For a site that is too large for one wrapper,
    see `outline_articles`.
    """
    part_by_id = _score_wrapper_parts(wrapper)
    articles = [
        [(part, token[1]) for part, token in _extract_article_blocks(page, part_by_id)]
        for page in wrapper.tokens
    ]
    template = _find_template_blocks(
        {frozenset(article) for article in articles if article}
    )
    return [
        "\n\n".join(block[1] for block in article if block not in template)
        for article in articles
    ]


def _hash_strings(*parts: str) -> int:
    return xxh64_intdigest("\n".join(parts).encode()) - 2**63


def _iter_text_paths(token: list, path: tuple) -> Iterator[tuple[list, tuple]]:
    """Yield the text tokens in document order, each with the path to its parent element.

    Each path step is a label, the ordinal among the siblings with that label, and their count.
    """
    label_counts = Counter(child[0] for child in token[1])
    ordinals = {}
    for child in token[1]:
        if (label := child[0]) == TEXT:
            yield child, path
        else:
            ordinals[label] = ordinals.get(label, 0) + 1
            yield from _iter_text_paths(
                child, (*path, (label, ordinals[label], label_counts[label]))
            )


def _build_outline(
    host: str, article: list[_Block], text_index: dict[int, tuple]
) -> dict:
    # Pages share a layout if the same element contains the whole article.
    container = list(commonprefix([text_index[id(token)][1] for _, token in article]))
    while container and container[-1].partition(".")[0] in _PROSE_TAGS:
        container.pop()
    layout = _hash_strings(host, *container)

    blocks = []
    for part, token in article:
        position, labels, ordinals, sibling_counts = text_index[id(token)]
        may_rotate = _may_hold_rotating_content(part)
        blocks.append(
            {
                "position": position,
                "path": _hash_strings(str(layout), *labels),
                "may_rotate": may_rotate,
                "ordinals": ordinals if may_rotate else (),
                "siblings": sibling_counts if may_rotate else (),
                "text_hash": _hash_strings(token[1]),
                "length": len(token[1]),
            }
        )
    block_hashes = sorted({(block["path"], block["text_hash"]) for block in blocks})
    return {
        "layout": layout,
        "article": _hash_strings(str(block_hashes)),
        "blocks": blocks,
    }


def _build_candidate_outlines(
    host: str, page: list, part_by_id: dict[int, _Part]
) -> list[dict]:
    text_paths = enumerate(_iter_text_paths(page, ((page[0], 1, 1),)))
    text_index = {
        id(token): (position, *zip(*steps)) for position, (token, steps) in text_paths
    }
    body, path = _extract_body(page, part_by_id)
    untitled = _build_outline(host, body, text_index)

    def build_titled_outline(lead_in: list[_Block], is_distant: bool) -> dict:
        token = lead_in[0][1]
        position, labels, *_ = text_index[id(token)]
        ordinal = sum(
            i < position and other == labels for i, other, *_ in text_index.values()
        )
        slot = _hash_strings(host, str(ordinal), *labels)
        title = (slot, _hash_strings(token[1]), untitled["article"], is_distant)
        return {"title": title, **_build_outline(host, lead_in + body, text_index)}

    distant = _extract_lead_in(path, part_by_id, 0)
    near = _extract_lead_in(path, part_by_id, math.inf)
    candidates = [build_titled_outline(distant, True)] if distant != near else []
    candidates += [build_titled_outline(near, False)] if near else []
    return [
        {"rank": rank, **outline}
        for rank, outline in enumerate([*candidates, untitled])
    ]


def outline_articles(host: str, wrapper: Term) -> list[list[dict]]:
    """Return each page's candidate articles as `OUTLINE_SCHEMA` records, including template text.

    A page has several candidates, ordered by `rank`, if other pages are needed to tell whether a
    `title` is the site name. Blocks are identified by their own page's markup, so outlines from
    different wrappers can be aggregated. `position` is an index into the page's `html_tokens.texts`.
    """
    part_by_id = _score_wrapper_parts(wrapper)
    return [
        _build_candidate_outlines(host, page, part_by_id) for page in wrapper.tokens
    ]
