"""Parse an HTML page into scored text containers. Accepts any string, including malformed markup."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from html import unescape

from xxhash import xxh3_64_intdigest

# HTML tags grouped by structural role.
CONTAINER_TAGS = frozenset("body main article section div td form center".split())
LIST_TAGS = frozenset("ul ol dl table".split())
ITEM_TAGS = frozenset("li dd dt td th tr".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | LIST_TAGS
    | ITEM_TAGS
    | HEADING_TAGS
    | frozenset(
        """p blockquote pre address figure figcaption caption details summary fieldset br hr
    nav header footer aside menu dialog""".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "nav header footer aside menu dialog form button select label svg video audio iframe".split()
)

# Keywords in a class, id or role that indicate boilerplate or main content.
BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar header masthead
    footer contentinfo sidebar aside complementary widget related recommended ad ads advert adverts advertisement
    sponsor sponsored promo banner cookie cookies consent gdpr notice alert popup modal dialog overlay newsletter
    subscribe signup login search share sharing social comment comments reply replies disqus copyright
    topnav subnav sidenav advertising adsense adsbygoogle sharebar commentlist""".split()
)
CONTENT_WORDS = frozenset("article main content post entry story".split())
# Names that indicate boilerplate only on an exact match: "side" matches, "side-effects" does not.
BOILERPLATE_NAMES = frozenset("side rail foot crumbs respond".split())

# Headings that start a boilerplate section, regardless of its class or id.
_BOILERPLATE_HEADING = re.compile(
    r"(?:(?:\d+ |no |readers?'? )?comments?|\d+ (?:responses?|reply|replies)|(?:leave|add|post) a (?:comment|reply)"
    r"|(?:related|recent|popular) (?:articles|posts|stories)|advertisement|sponsored|share this)(?: ?\(\d+\))?:?",
    re.I,
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?][^>]*+>?)",
    re.I | re.S | re.A,
)
_ATTRIBUTE = re.compile(r"""([\w:-]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_STATE_CLASS = re.compile(
    r"^(?:has|with|no|is|tag|category)-|-(?:open|closed|enabled|disabled)$"
)
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TOKEN_WITH_DIGIT = re.compile(r"[^\W_]*\d[^\W_]*")

_ANCESTOR_DECAY = 0.7
# Score multipliers: one for a headline anywhere in a container, and another if it is not in a nested container.
_HEADLINE_BONUS, _OWN_HEADLINE_BONUS = 1.5, 2.0
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.75
# A heading with more text runs than this is either unclosed or too long to be a section label.
_HEADING_RUNS = 8


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element whose text is the slice ``[first:last]`` of the page's text runs."""

    tag: str
    parent: "Element | None" = None
    block: "Element | None" = None
    path: int = 0
    first: int = 0
    last: int = 0
    named: bool = False
    in_article: bool = False
    suspect: bool = False
    dropped: bool = False
    in_furniture: bool = False
    has_content: bool = False
    has_headline: bool = False
    owns_headline: bool = False
    prose: int = 0
    heading_prose: int = 0
    linked: int = 0
    links: int = 0
    score: float = 0.0
    bonus: float = 1.0

    def describe(self, attribute_text: str) -> str:
        """Update this element's flags and bonus from its attributes, and return its normalised path segment.

        The segment is the tag plus its classes, falling back to its id. Page-specific parts are masked or removed:
        numbers, generated suffixes, and state or topic classes.
        """
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attribute_text)
        }
        classes = [
            name
            for name in attributes.get("class", "").split()
            if not _STATE_CLASS.search(name)
        ]
        ids = attributes.get("id", "").split()
        names = " ".join([*classes, *ids, attributes.get("role", "")])
        words = set(map(str.lower, _NAME_TOKEN.findall(names))) - (
            {"header"} if self.in_article else set()
        )
        if words & BOILERPLATE_WORDS or not BOILERPLATE_NAMES.isdisjoint(
            names.lower().split()
        ):
            self.suspect = True
        elif words & CONTENT_WORDS:
            self.bonus = max(self.bonus, 1.3)
        hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        self.dropped |= hidden or bool(_INVISIBLE.search(attributes.get("style", "")))
        self.named |= bool(classes or ids)
        return ".".join(
            [
                self.tag,
                *sorted(
                    {
                        _TOKEN_WITH_DIGIT.sub("#", name[:64].lower())
                        for name in classes or ids
                    }
                ),
            ]
        )

    def merit(self) -> float:
        """Return this element's score as a main-content candidate.

        A container with its own headline and body text is preferred to a wrapper that adds other layout columns.
        """
        is_article = (
            self.owns_headline
            and self.prose > self.heading_prose
            and self.parent
            and not self.parent.in_article
        )
        headline_bonus = (_HEADLINE_BONUS if self.has_headline else 1) * (
            _OWN_HEADLINE_BONUS if is_article else 1
        )
        return self.score * self.bonus * headline_bonus


class Page:
    """A parsed page's text runs and elements. ``containers`` holds the main-content candidates."""

    def __init__(self, html: str):
        body = Element("body")
        self.elements = [body]
        self._open = [body]
        self._open_tags = Counter()
        self.runs: list[tuple[Element, str] | None] = []
        self._article_has_begun = False
        position = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            _, closing, tag, attribute_text = markup.groups()
            if tag and (tag := tag.lower()) not in ("html", "head", "body"):
                if closing:
                    self._end(tag)
                else:
                    self._start(tag, attribute_text)
        self._add_text(html[position:])
        for element in self._open:
            element.last = len(self.runs)
        self._score()
        self.containers = [
            node
            for node in self.elements
            if node.score and node.tag in CONTAINER_TAGS and not node.dropped
        ]

    def _add_text(self, text: str) -> None:
        if text:
            element = self._open[-1]
            self.runs.append((element, text))
            if self._open_tags.get("a"):
                element.linked += len(text.strip())
            else:
                element.prose += len(text.strip())
                element.score += len(text.strip())

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in BLOCK_TAGS:
            if tag != "br" and not self._open_tags.get("button"):
                self._close("p")
            innermost = (
                self._open[-1]
                if self._open[-1].tag in BLOCK_TAGS
                else self._open[-1].block
            )
            if (
                tag in ITEM_TAGS
                and innermost.tag in ITEM_TAGS
                and (tag == "tr" or innermost.tag != "tr")
            ):
                self._close("tr" if tag == "tr" else innermost.tag)
            self.runs.append(None)
        elif tag == "a":
            self._close("a")
        if (
            tag in VOID_TAGS
            or tag not in BLOCK_TAGS
            and attribute_text[-2:] in ("/", " /", '"/', "'/")
        ):
            return

        parent = self._open[-1]
        element = Element(
            tag,
            parent,
            parent if parent.tag in BLOCK_TAGS else parent.block,
            parent.path,
            len(self.runs),
        )
        element.in_article = parent.in_article or tag == "article"
        if tag in ("article", "main"):
            element.named, element.bonus = True, 2.0 if tag == "article" else 1.5
        element.has_headline = tag in ("h1", "main")
        element.owns_headline = tag == "h1"
        self._article_has_begun |= tag == "h1" and element.in_article
        element.links = int(tag == "a")
        # By HTML convention, user comments are marked up as nested <article> elements.
        element.suspect = (
            tag == "form"
            or tag == "article"
            and parent.in_article
            and self._article_has_begun
        )
        element.dropped = (
            tag in BOILERPLATE_TAGS
            and tag != "form"
            and not (tag == "header" and element.in_article)
        )
        path_segment = element.describe(attribute_text) if attribute_text else tag
        if (
            tag in HEADING_TAGS
            or self._open_tags.get("pre")
            or self._open_tags.get("code")
        ):
            # Names such as "related-work" on a heading, or "comment" in highlighted code, are not boilerplate.
            element.suspect = False
        element.in_furniture = parent.in_furniture or element.suspect or element.dropped
        if tag in BLOCK_TAGS:
            element.path = xxh3_64_intdigest(path_segment.encode(), parent.path) >> 1
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        """Handle an end tag. Unmatched tags close nothing, and formatting tags do not close the current block."""
        if tag in BLOCK_TAGS:
            self._close(tag)
            self.runs.append(None)
        elif (
            self._open[-1].tag not in BLOCK_TAGS
            or tag in BOILERPLATE_TAGS
            or tag == "a"
        ):
            self._close(tag)

    def _close(self, tag: str) -> None:
        while self._open_tags.get(tag):
            element = self._open.pop()
            element.last = len(self.runs)
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                break

    def _opens_furniture(self, heading: Element) -> bool:
        """Return whether this is a boilerplate heading, such as "3 comments", and the first text in its parent."""
        if heading.tag == "h1" or heading.last - heading.first > _HEADING_RUNS:
            return False
        preceding_runs = (
            self.runs[i] for i in range(heading.first - 1, heading.parent.first - 1, -1)
        )
        boilerplate_match = _BOILERPLATE_HEADING.fullmatch(
            " ".join(self._blocks(heading))
        )
        return bool(boilerplate_match) and not any(
            run and run[1].strip() for run in preceding_runs
        )

    def _score(self) -> None:
        """Drop boilerplate and score each container by its non-link text length, decayed by nesting depth.

        Suspected boilerplate is kept if it contains the headline and more body text than the page has outside all
        boilerplate, because forms and layout classes such as "content-sidebar" may wrap the whole article.
        """
        content_length = sum(
            element.prose for element in self.elements if not element.in_furniture
        )
        for node in reversed(self.elements[1:]):
            if node.tag in HEADING_TAGS:
                node.heading_prose = node.prose
                node.parent.suspect |= self._opens_furniture(node)
            is_menu = node.links >= _MENU_LINKS and node.linked > _MENU_LINK_SHARE * (
                node.linked + node.prose
            )
            if (
                node.suspect
                or is_menu
                and (node.tag in CONTAINER_TAGS or node.tag in LIST_TAGS)
            ):
                outside_length = content_length - (
                    0 if node.in_furniture else node.prose
                )
                wraps_article = (
                    node.has_headline or node.tag == "form" and node.has_content
                )
                node.dropped |= not (
                    wraps_article and node.prose - node.heading_prose > outside_length
                )
            if not node.dropped:
                parent = node.parent
                parent.prose += node.prose
                parent.heading_prose += node.heading_prose
                parent.linked += node.linked
                parent.links += node.links
                parent.has_content |= node.has_content or node.bonus > 1
                parent.has_headline |= node.has_headline
                parent.owns_headline |= (
                    node.owns_headline and node.tag not in CONTAINER_TAGS
                )
                parent.score += node.score * (
                    _ANCESTOR_DECAY
                    if node.tag in CONTAINER_TAGS and not parent.in_article
                    else 1
                )
        for node in self.elements[1:]:
            node.dropped |= node.parent.dropped

    @staticmethod
    def _best(containers: Iterable[Element]) -> Element | None:
        return max(containers, key=Element.merit, default=None)

    def best_path(self) -> int | None:
        """Return the top-scoring container's path hash (outermost or first on a tie), or None if there is none."""
        best = self._best(self.containers)
        return best.path if best else None

    def text_at(self, paths: Sequence[int] | None) -> str:
        """Extract the text at the first of ``paths`` with content on this page, falling back to :meth:`best_path`.

        A path ending in a bare tag cannot distinguish siblings, so only the highest-scoring match is used.
        """
        for path in [*(paths or ()), self.best_path()]:
            if matches := [node for node in self.containers if node.path == path]:
                selected = matches if matches[0].named else [self._best(matches)]
                return "\n".join(
                    block for node in selected for block in self._blocks(node) if block
                )
        return ""

    def _blocks(self, container: Element) -> Iterable[str]:
        buffer = []
        for run in [*self.runs[container.first : container.last], None]:
            if run is None and buffer:
                yield " ".join("".join(buffer).split())
                buffer = []
            elif run and not run[0].dropped:
                buffer.append(unescape(run[1]))
