"""Lenient, linear-time HTML parsing and element scoring for main content extraction."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from html import unescape
from itertools import filterfalse

# Tags grouped by their role in text extraction.
RAW_TEXT_TAGS = (
    "script style title textarea noscript iframe xmp noembed noframes".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
CONTAINER_TAGS = set("article body center div form main section table td".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
# Keywords in a class, id or role that identify boilerplate and article content.
BOILERPLATE_KEYWORDS = set("""
    ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies dialog
    disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo recommended related replies reply respond search share sharing sidebar signup social
    sponsor sponsored subscribe widget
    """.split())
ARTICLE_KEYWORDS = set("article entry post story".split())
CONTENT_KEYWORDS = ARTICLE_KEYWORDS | {"content", "main"}
# Boilerplate keywords that also appear on full-page wrappers, e.g. "content-sidebar-wrap".
NAVIGATION_KEYWORDS = set("menu nav navbar navigation sidebar widget".split())
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Fraction of a container's ``focus`` that propagates to the enclosing container.
_SCORE_DECAY = 0.6
# A page wrapper must contain more than this fraction of the page's text.
_FRAME_RATIO = 2 / 3
_GENERIC_TAGS = ("div", "table", "td")
# A generic container with at least this fraction of its best sibling's score is in the same article.
_PART_RATIO = 0.5

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_RE = re.compile(
    r"((?:[^<]++|<(?![a-z/!?]))++)"
    rf"|<({'|'.join(RAW_TEXT_TAGS)})(?=[\s>])[^<]*+(?:<(?!/\2[\s>])[^<]*+)*+"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    r"|<!--.*?(?:-->|\Z)|<[^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Python rejects integer strings with thousands of digits. Eight digits already exceed Unicode's range.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Matches the letters in "ad-300" and "sidebar2", but not those in a hash such as "3ad9f".
_NAME_LETTERS_RE = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]++(?=[0-9]?(?![A-Za-z0-9]))")
# Classes that describe one page or its state rather than the site's layout.
_TRANSIENT_CLASS_RE = re.compile(r"(?:has|no|with|is|tag|category)[-_]")
_DIGIT_RE = re.compile(r"\d")


class Element:
    """An HTML element with text statistics for its subtree.

    ``mass`` is the length of the content text, and ``linked`` is the portion inside links.
    ``focus`` is the length of the non-link text, decayed once per intervening container.
    """

    def __init__(self, tag: str, attributes: str, parent: "Element | None"):
        self.tag, self.parent = tag, parent
        classes, self.words, role, hidden = _describe_element(tag, attributes)
        self.literal_step = ".".join([tag, *classes])
        self.step = ".".join([tag, *filterfalse(_DIGIT_RE.search, classes)])
        self.is_main = "main" in (tag, role)
        self.article = self if tag == "article" else parent and parent.article
        self.in_article = self.is_main or bool(
            self.article or (parent and parent.in_article)
        )
        has_article_keyword = tag not in (
            "html",
            "body",
        ) and not ARTICLE_KEYWORDS.isdisjoint(self.words)
        self.in_story = (
            has_article_keyword or self.in_article or bool(parent and parent.in_story)
        )
        self.in_link = tag == "a" or bool(
            parent and parent.in_link and tag in INLINE_TAGS
        )
        self.unwanted = hidden or tag in BOILERPLATE_TAGS
        self.suspect = (
            bool(parent)
            and tag not in ("html", "body")
            and self._looks_like_furniture()
        )
        self.mass = self.linked = self.links = self.focus = 0
        self.has_title = self.has_heading = self.in_closed_link = False
        if tag in HEADING_TAGS and self.article:
            self.article.has_heading = True

    def _looks_like_furniture(self) -> bool:
        """Return whether the markup suggests that this element is boilerplate.

        A nested article that follows the outer article's heading is treated as a comment or teaser.
        """
        if (
            self.tag == "article"
            and self.parent.article
            and self.parent.article.has_heading
        ):
            return True
        if self.tag == "header" or "header" in self.words:
            is_content_header = self.in_story or not CONTENT_KEYWORDS.isdisjoint(
                self.words
            )
            if "site" in self.words or not is_content_header:
                return True
        return self.tag == "form" or not BOILERPLATE_KEYWORDS.isdisjoint(self.words)

    def may_be_frame(self) -> bool:
        """Return whether this boilerplate-like element could be a full-page wrapper."""
        keywords = self.words & BOILERPLATE_KEYWORDS
        return keywords <= NAVIGATION_KEYWORDS and (
            self.tag == "form" or bool(keywords and self.words - keywords)
        )

    def path(self, literal: bool = False) -> list[str]:
        """Return the tag-class path of containers from the root to this element.

        Classes with digits are often page-specific IDs, so they are omitted unless ``literal``.
        """
        steps, element = [], self
        while element:
            if element.tag in CONTAINER_TAGS:
                steps.append(element.literal_step if literal else element.step)
            element = element.parent
        return steps[::-1]

    def score(self) -> float:
        """Return the content score: ``focus``, boosted for article markup and for a title."""
        content_boost = (
            1.5
            if self.tag == "main" or not CONTENT_KEYWORDS.isdisjoint(self.words)
            else 1
        )
        return (
            self.focus
            * (3 if self.tag == "article" else content_boost)
            * (1 + 0.3 * self.has_title)
        )

    def is_link_list(self) -> bool:
        """Return whether link density indicates a menu, even without navigation markup."""
        is_candidate = (
            self.tag not in INLINE_TAGS
            and self.tag not in ("html", "body")
            and not self.in_article
        )
        return is_candidate and self.links >= 3 and self.linked > 0.8 * self.mass


class Layout:
    """A parsed page, with its elements and text fragments in document order."""

    def __init__(self, html: str):
        self.elements = [Element("", "", None)]
        self._pieces: list[tuple[Element, str]] = []
        self._parse(
            _LONG_CHAR_REF_RE.sub(r"&#0\1", html.removeprefix("\N{BYTE ORDER MARK}"))
        )
        self._mark_furniture()
        self._weigh()

    def best_container(self) -> Element:
        """Return the top-scoring container, expanded to its article or to include a nearby title."""
        containers = [
            self.elements[0],
            *(e for e in self.elements if e.tag in CONTAINER_TAGS),
        ]
        best = ancestor = max(reversed(containers), key=lambda e: (e.score(), e.mass))
        while ancestor:
            adds_title = (
                ancestor.has_title
                and not best.has_title
                and ancestor.mass < 1.25 * best.mass
            )
            if ancestor.tag == "article" or (
                ancestor.tag in CONTAINER_TAGS and adds_title
            ):
                return ancestor
            ancestor = ancestor.parent
        return best

    def at_path(self, path: Sequence[str]) -> list[Element]:
        """Return the non-empty containers matching an `Element.path`.

        If the path ends in a generic tag with no class, return only the parts of the article.
        """
        root = self.elements[0]
        matched_depths, matches = {root: 0}, [] if path else [root]
        for element in self.elements[1:]:
            depth = matched_depths.get(element.parent, len(path))
            if depth < len(path) and element.tag not in CONTAINER_TAGS:
                matched_depths[element] = depth
            elif depth < len(path) and path[depth] in (
                element.step,
                element.literal_step,
            ):
                matched_depths[element] = depth + 1
                if depth + 1 == len(path):
                    matches.append(element)
        matches = [element for element in matches if element.mass]
        is_generic = matches and path and path[-1] in _GENERIC_TAGS
        return self._article_parts(matches) if is_generic else matches

    def text(self, containers: Iterable[Element]) -> str:
        """Return the containers' content text, with single spaces within and between blocks."""
        included = self._within(containers)
        fragments = (
            unescape(fragment)
            for element, fragment in self._pieces
            if fragment.isspace() or (element in included and not element.unwanted)
        )
        return " ".join("".join(fragments).split())

    def _within(self, containers: Iterable[Element]) -> set[Element]:
        included = set(containers)
        for element in self.elements:
            if element.parent in included:
                included.add(element)
        return included

    def _article_parts(self, candidates: list[Element]) -> list[Element]:
        """Select the top-scoring candidate, any that share the page's best container with it, its
        siblings with comparable scores, and all candidates in between.
        """
        top = max(candidates, key=Element.score)
        best_subtree = self._within([self.best_container()])
        ancestor = top.parent
        while ancestor.parent and ancestor.tag not in CONTAINER_TAGS:
            ancestor = ancestor.parent
        siblings = self._within([ancestor])
        min_score = _PART_RATIO * top.score()
        part_indices = [
            i
            for i, element in enumerate(candidates)
            if (top in best_subtree and element in best_subtree)
            or (element in siblings and element.score() >= min_score)
        ]
        return candidates[part_indices[0] : part_indices[-1] + 1]

    def _parse(self, html: str) -> None:
        root = self.elements[0]
        stack = [root]
        open_tags = Counter()
        separator = (root, " ")

        def close_tag(tag: str) -> None:
            while open_tags[tag]:
                closed = stack.pop().tag
                open_tags[closed] -= 1
                if closed == tag:
                    return

        for text, _, slash, tag, attributes in _TOKEN_RE.findall(html):
            if text:
                self._pieces.append((stack[-1], text))
            if not tag:
                continue
            tag = tag.lower()
            if tag not in INLINE_TAGS:
                self._pieces.append(separator)
            if slash:
                if tag == stack[-1].tag == "a":
                    stack[-1].in_closed_link = True
                if tag not in INLINE_TAGS or stack[-1].tag in INLINE_TAGS:
                    close_tag(tag)
            elif tag not in VOID_TAGS and not (
                tag == "svg" and attributes.endswith("/")
            ):
                if tag not in INLINE_TAGS and tag not in BOILERPLATE_TAGS:
                    close_tag("p")
                while stack[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
                    close_tag(stack[-1].tag)
                stack.append(Element(tag, attributes, stack[-1]))
                open_tags[tag] += 1
                self.elements.append(stack[-1])

    def _mark_furniture(self) -> None:
        """Exclude suspected boilerplate unless it wraps the main content or the article title."""
        wrappers = {
            e for e in self.elements if e.is_main or (e.tag == "h1" and e.in_article)
        }
        wrappers.update(self._frames())
        for element in reversed(self.elements):
            if element in wrappers:
                wrappers.add(element.parent)
            elif element.suspect:
                element.unwanted = True

    def _frames(self) -> list[Element]:
        """Find page wrappers that look like boilerplate.

        These satisfy `Element.may_be_frame`, contain a title or article, and hold most of the text.
        """
        candidates = [e for e in self.elements if e.suspect and e.may_be_frame()]
        if not candidates:
            return []
        sizes = Counter()
        with_title_or_article = {e for e in self.elements if e.tag in ("h1", "article")}
        for element, fragment in self._pieces:
            sizes[element] += len(fragment.strip())
        for element in self.elements[:0:-1]:
            if not element.unwanted:
                sizes[element.parent] += sizes[element]
                if element in with_title_or_article:
                    with_title_or_article.add(element.parent)
        threshold = _FRAME_RATIO * sizes[self.elements[0]]
        return [
            element
            for element in candidates
            if element in with_title_or_article and sizes[element] > threshold
        ]

    def _weigh(self) -> None:
        """Aggregate text statistics up the tree, excluding boilerplate and link lists.

        Blocks inside a link count as link text only if it was explicitly closed, as in a teaser.
        """
        for element in self.elements[1:]:
            if element.parent.in_closed_link:
                element.in_link = element.in_closed_link = True
        for element, fragment in self._pieces:
            size = len(fragment.strip())
            element.mass += size
            element.linked += size * element.in_link
            element.focus += size * (not element.in_link)
        for element in self.elements[:0:-1]:
            element.unwanted = element.unwanted or element.is_link_list()
            if element.mass and not element.unwanted:
                parent = element.parent
                parent.mass += element.mass
                parent.linked += element.linked
                parent.links += element.links + (element.tag == "a")
                parent.focus += element.focus * (
                    _SCORE_DECAY if element.tag in CONTAINER_TAGS else 1
                )
                parent.has_title |= element.has_title or element.tag == "h1"
        for element in self.elements[1:]:
            if element.unwanted or element.parent.unwanted:
                element.unwanted, element.mass, element.focus = True, 0, 0


def _describe_element(
    tag: str, attributes: str
) -> tuple[list[str], frozenset[str], str, bool]:
    """Parse attributes into stable classes, class/id/role keywords, the role and a hidden flag."""
    if not attributes:
        return [], frozenset(), "", False
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    classes = sorted(
        filterfalse(_TRANSIENT_CLASS_RE.match, values.get("class", "").split())
    )
    element_id = "" if tag in HEADING_TAGS else values.get("id", "")
    role = values.get("role", "")
    names = " ".join(_NAME_LETTERS_RE.findall(" ".join([*classes, element_id, role])))
    hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_RE.search(values.get("style", ""))
    )
    return (
        classes,
        frozenset(word.lower() for word in _NAME_WORD_RE.findall(names)),
        role,
        hidden,
    )
