"""Locate the main article and the surrounding boilerplate in a page's DOM tree."""

import re
from collections import Counter
from itertools import dropwhile, takewhile

from wireloom.llm.html_blocks import Block, Element
from wireloom.llm.markup_names import extract_name_words, has_boilerplate_word

PARAGRAPH_CHARACTERS = 160

_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
# Matches headings that start a comment section within their parent element.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |readers?'? )?(comments?|replies|responses|kommentare|commentaires|comentarios)"
    r"( \(\d+\))?:?|leave a (comment|reply)",
    re.IGNORECASE,
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_HEADER_WORDS = frozenset(("hdr", "head", "header"))
# Tags that group content within an article but are not article containers themselves.
_GROUPING_TAGS = frozenset("blockquote dl figure li ol p pre table tbody tr ul".split())


class Layout:
    """Element features that depend on the page's entire DOM tree.

    ``chrome`` holds the elements marked up as boilerplate, such as menus, ads and comments.
    ``body`` is the region with the highest concentration of paragraphs, ``article`` is the nearest
    enclosing region marked up as an article, and ``headline`` is the body's main heading.
    """

    def __init__(self, elements: list[Element], blocks: list[Block]):
        self._elements, self._blocks = elements, blocks
        self._prose = Counter()
        self._size = Counter()
        self._titles = Counter()
        self._mains = Counter()
        self._articles = Counter()
        self._paragraphs = Counter()
        for block in blocks:
            self._prose[block.element] += len(block.text) * (1 - block.link_share)
            self._size[block.element] += 1
        for element in reversed(elements):
            self._titles[element] += element.tag in ("h1", "main")
            self._mains[element] += element.tag == "main"
            self._articles[element] += element.tag == "article"
            self._paragraphs[element.box] += element.tag == "p"
            for totals in (
                self._prose,
                self._size,
                self._titles,
                self._mains,
                self._articles,
            ):
                totals[element.box] += totals[element]

        self.chrome = set()
        self._article_around = {None: None}
        for element in elements:
            self._read_markup(element)
        self._mark_comments()
        self._mark_inner_articles()
        content_blocks = [block for block in blocks if block.element not in self.chrome]
        body_root, *sibling_parts = self._body_parts(content_blocks)
        self.body = self._subtrees({body_root, *sibling_parts})
        self.article = self._subtrees({self._article_around[body_root]})
        self.headline = self._headline(content_blocks, body_root)

    def _read_markup(self, element: Element) -> None:
        words = extract_name_words(element.tag, element.names)
        article = (
            element if words & _ARTICLE_WORDS else self._article_around[element.box]
        )
        self._article_around[element] = article
        flagged = has_boilerplate_word(words) or words & _HEADER_WORDS and not article
        is_boilerplate = (
            element.tag in _BOILERPLATE_TAGS
            or flagged
            and not self._wraps_page(element)
        )
        if is_boilerplate or element.box in self.chrome:
            self.chrome.add(element)

    def _mark_comments(self) -> None:
        """Mark a heading like "3 comments" and everything after it in its parent as boilerplate."""
        headings = {
            block.element
            for block in self._blocks
            if block.element.tag in ("h2", "h3", "h4")
            and _COMMENTS_HEADING.fullmatch(block.text)
        }
        comment_containers = set()
        for element in self._elements if headings else ():
            if element in headings or element.box in comment_containers:
                comment_containers.update((element.box, element))
                self.chrome.add(element)

    def _mark_inner_articles(self) -> None:
        """Mark nested articles as boilerplate once the outer article's text has started.

        These are comments or teasers.
        """
        nearest_article = {None: None}
        articles_with_text = set()
        for element in self._elements if self._articles[None] > 1 else ():
            is_article = element.tag == "article"
            ancestor = nearest_article[element.box]
            nearest_article[element] = element if is_article else ancestor
            if (
                is_article
                and ancestor in articles_with_text
                or element.box in self.chrome
            ):
                self.chrome.add(element)
            elif (
                ancestor
                and element.tag == "p"
                and self._prose[element] > PARAGRAPH_CHARACTERS / 2
            ):
                articles_with_text.add(ancestor)

    def _wraps_page(self, element: Element) -> bool:
        """Return whether the element wraps the page's main content.

        Some sites put the whole page in one form, or name a wrapper after its sidebar.
        """
        text_length = self._prose[element]
        total_length = self._prose[None]
        has_article = self._articles[element] > 0
        n_titles = self._titles[element]
        if self._mains[element] or has_article and n_titles == self._titles[None] == 1:
            return True
        if n_titles:
            return element.tag != "header" and text_length > max(
                total_length / 2, PARAGRAPH_CHARACTERS
            )
        may_wrap = has_article and not self._titles[None] or element.tag == "form"
        return may_wrap and text_length > max(
            0.9 * total_length, 3 * PARAGRAPH_CHARACTERS
        )

    def _body_parts(self, content_blocks: list[Block]) -> list[Element | None]:
        """Return the container with the most text of its own, then siblings that share its title.

        Containers that are in an article or have a title are weighted higher.
        """
        nearest_group = {None: self._elements[0]}
        for element in self._elements:
            is_group = self._size[element] > 1 and element.tag not in _GROUPING_TAGS
            is_semantic = element.tag in ("article", "main")
            nearest_group[element] = (
                element if is_group or is_semantic else nearest_group[element.box]
            )
        text_scores, titled_groups = Counter(), set()
        for block in content_blocks:
            text_scores[nearest_group[block.element]] += (
                len(block.text) * (1 - block.link_share) ** 2
            )
            if block.element.tag == "h1":
                titled_groups.add(nearest_group[block.element])

        def score_group(group: Element) -> float:
            return text_scores[group] * 5 ** (
                (group in titled_groups) + bool(self._article_around[group])
            )

        body_root = (
            self._widen(max(text_scores, key=score_group)) if text_scores else None
        )
        shares_title = (
            body_root and not self._titles[body_root] and body_root.box in titled_groups
        )
        return (
            [body_root, *self._parts_beside(body_root)] if shares_title else [body_root]
        )

    def _parts_beside(self, body_root: Element) -> list[Element]:
        """Return the siblings from the title onward that have substantial paragraph text.

        If the parent is marked up as an article, the lead is included too.
        """
        siblings = [
            element for element in self._elements if element.box is body_root.box
        ]
        preceding = set(takewhile(lambda element: element is not body_root, siblings))
        lead_elements = (
            preceding if self._article_around[body_root.box] is body_root.box else ()
        )
        return [
            element
            for element in dropwhile(
                lambda element: not self._titles[element], siblings
            )
            if element in lead_elements
            or self._paragraphs[element] > 1
            and self._article_around[element] is self._article_around[body_root]
            and self._prose[element] > self._prose[body_root] / 3
        ]

    def _headline(
        self, content_blocks: list[Block], body_root: Element | None
    ) -> Element | None:
        """Return the last h1 up to the body's first block, or else an h2 directly before it."""
        start = next(
            (i for i, block in enumerate(content_blocks) if block.element in self.body),
            0,
        )
        leading = [block.element for block in content_blocks[: start + 1]]
        if titles := [element for element in leading if element.tag == "h1"]:
            return titles[-1]
        has_leading_h2 = (
            start and leading[-2].tag == "h2" and leading[-2].box is body_root.box
        )
        return leading[-2] if has_leading_h2 else None

    def _widen(self, element: Element) -> Element:
        """Expand to the enclosing article, or to the parent of a repeated section, if any."""
        article = self._article_around[element]
        while article and article.tag != "article":
            article = self._article_around[article.box]
        if article:
            return article
        is_section = (
            element.tag == "section" or element.names and not self._titles[element]
        )
        signature = (element.box, element.tag, element.names)
        n_matches = sum(
            (other.box, other.tag, other.names) == signature for other in self._elements
        )
        return element.box if is_section and n_matches > 1 else element

    def _subtrees(self, roots: set[Element | None]) -> set[Element]:
        subtree_elements = set()
        for element in self._elements:
            if element in roots or element.box in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements
