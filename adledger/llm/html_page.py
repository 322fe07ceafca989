"""Parse an HTML page into containers with DOM paths, text and main-content scores."""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from string import digits

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article center div main ol section table td ul".split())
_BLOCK_TAGS = frozenset(
    "address aside blockquote body br caption dd details dialog dl dt fieldset figcaption figure"
    " footer form header hr li menu nav p pre summary th tr".split()
).union(_CONTAINER_TAGS, _HEADING_TAGS)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav noembed noframes noscript"
    " object script select style svg template textarea title video".split()
)
_GENERIC_TAGS = ("div", "td")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "a": ("a",),
}

# Keywords in class, id and role attributes that indicate boilerplate or article content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs"
    " comment commentlist comments complementary consent contentinfo cookie cookies copyright"
    " discussion disqus foot footer gdpr header masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo related replies reply respond share side sidebar"
    " social sponsor sponsored subscribe topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())

_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_LAYOUT_FLAG = re.compile(r"(?<!\S)(?:has|no|with|without)[-_]\S+")
_PAGE_SPECIFIC = re.compile(
    r"\b((?:post|page|entry|article|node|story|item)[-_]?)\d+|[-_]\d{3,}\b"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Python rejects integer strings with thousands of digits. Truncating to eight significant digits
# is safe because the value is still outside the Unicode range.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{100})0*([0-9]{1,8})[0-9]*")

# A container's score is its own non-link text length plus this fraction of its children's scores.
_INHERITED_SHARE = 0.5
_ARTICLE_BONUS = 1.5
_TITLE_BONUS = 1.5
_NAMED_BONUS = 1.25
_BURIED_PENALTY = 0.25
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8


@dataclass(slots=True, eq=False)
class Container:
    """An element that groups text blocks. Containers with the same DOM path share a ``path`` id."""

    parent: "Container | None"
    tag: str
    step: str
    path: int
    is_furniture: bool = False
    bonus: float = 1.0
    in_furniture: bool = False
    has_title: bool = False
    has_blocks: bool = False
    score: float = 0.0
    chars: int = 0
    heading_chars: int = 0
    link_chars: int = 0
    links: int = 0

    def steps(self) -> list[str]:
        """Return the normalised selectors on the path from the root to this container."""
        selectors, container = [], self
        while container.parent:
            selectors.append(container.step)
            container = container.parent
        return selectors[::-1]


class Page(HTMLParser):
    """A parsed HTML page. Tolerates unclosed and unmatched tags at any nesting depth."""

    def __init__(self, html: str):
        super().__init__()
        self._containers = [Container(None, "", "", 0)]
        self._paths: dict[tuple[int, str], int] = {}
        self._open = [("", self._containers[0])]
        self._depths: Counter[str] = Counter()
        self._texts: list[tuple[Container | None, str]] = []
        self.feed(_OVERLONG_CHAR_REFERENCE.sub(r"&#\1", html))
        self.close()
        self._total_up()

    def best(self) -> Container | None:
        """Return the highest-scoring container, or an ancestor that only adds heading text."""
        best = max(reversed(self._containers), key=_score_container)
        if _score_container(best) <= 0:
            return None
        ancestor = best.parent
        while ancestor and ancestor.chars == best.chars:
            ancestor = ancestor.parent
        if not ancestor or ancestor.is_furniture or best.tag == "article":
            return best
        only_adds_title = (
            ancestor.chars - ancestor.heading_chars == best.chars - best.heading_chars
        )
        return ancestor if only_adds_title else best

    def find(self, selectors: Sequence[str]) -> int | None:
        """Return the path id for ``selectors``, or None if the page has no such path."""
        path_id = 0
        for selector in selectors:
            path_id = self._paths.get((path_id, selector))
        return path_id

    def text(self, path_id: int) -> str:
        """Extract the text at a path, excluding boilerplate and link-only containers.

        Unrelated ``div`` or ``td`` elements with no class or id can share a path, so only the
        highest-scoring one is used.
        """
        matches = [
            c
            for c in self._containers
            if c.path == path_id and c.score and not c.is_furniture
        ]
        selected = (
            {max(matches, key=_score_container)}
            if matches and matches[0].step in _GENERIC_TAGS
            else set(matches)
        )
        for container in self._containers:
            if container.parent in selected and not container.is_furniture:
                selected.add(container)
        parts = (
            text for owner, text in self._texts if owner is None or owner in selected
        )
        return " ".join("".join(parts).split())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._texts.append((None, " "))
            if tag != "br":
                self._close("p")
            self._open[-1][1].has_blocks = True
        if self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._open[-1][0])
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        container = self._open[-1][1]
        if tag in _HEADING_TAGS:
            # Keep an article's title even when it is inside the article's own <header>.
            in_article_header = container.tag == "header" and self._depths["article"]
            if in_article_header and not container.parent.heading_chars:
                container = container.parent
            container.has_title |= tag == "h1"
            tag = "h1"
        if tag == "a":
            container.links += 1
        elif attrs or tag in _CONTAINER_TAGS or tag in _BOILERPLATE_TAGS:
            container = self._entered(container, tag, dict(attrs))
        self._open.append((tag, container))
        self._depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._texts.append((None, " "))
        self._close("h1" if tag in _HEADING_TAGS else tag)

    def handle_data(self, data: str) -> None:
        container = self._open[-1][1]
        n_chars = len(data.strip())
        self._texts.append((container, data))
        container.chars += n_chars
        if self._depths["h1"]:
            container.heading_chars += n_chars
        if self._depths["a"]:
            container.link_chars += n_chars
        else:
            container.score += n_chars

    def _close(self, tag: str) -> None:
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            self._depths[self._open.pop()[0]] -= 1

    def _entered(
        self, parent: Container, tag: str, attrs: dict[str, str | None]
    ) -> Container:
        """Create a container for the element, or return ``parent`` if it does not need one."""
        classes, id_, role, style = (
            attrs.get(a) or "" for a in ("class", "id", "role", "style")
        )
        names = _LAYOUT_FLAG.sub("", f"{classes} {id_} {role}")
        words = {word.lower().rstrip(digits) for word in _NAME_WORD.findall(names)}
        is_hidden = "hidden" in attrs or _HIDDEN_STYLE.search(style) is not None
        has_boilerplate_name = tag not in (
            "article",
            "main",
            "h1",
        ) and not words.isdisjoint(_BOILERPLATE_WORDS)
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or is_hidden
            or has_boilerplate_name
            or "comment" in words
        )
        if not is_boilerplate and tag not in _CONTAINER_TAGS:
            return parent

        selector = ".".join([tag, *sorted(classes.split())]) + (
            f"#{id_}" if id_ else ""
        )
        selector = _PAGE_SPECIFIC.sub(r"\1*", selector)
        path_id = self._paths.setdefault((parent.path, selector), len(self._paths) + 1)
        container = Container(parent, tag, selector, path_id, is_boilerplate)
        container.in_furniture = parent.in_furniture or parent.is_furniture
        if tag == "article":
            container.bonus = _ARTICLE_BONUS
        elif tag == "main" or not words.isdisjoint(_ARTICLE_WORDS):
            container.bonus = _NAMED_BONUS
        self._containers.append(container)
        return container

    def _total_up(self) -> None:
        """Aggregate counts and scores bottom-up, marking link-dense menus as boilerplate."""
        for child in self._containers[:0:-1]:
            if (
                child.links >= _MENU_LINKS
                and child.link_chars > _MENU_LINK_SHARE * child.chars
            ):
                child.is_furniture = True
            if not child.is_furniture:
                parent = child.parent
                is_paragraph = child.step == "div" and not child.has_blocks
                has_full_weight = is_paragraph or parent.tag == "article"
                parent.score += child.score * (
                    1 if has_full_weight else _INHERITED_SHARE
                )
                parent.chars += child.chars
                parent.heading_chars += child.heading_chars
                parent.link_chars += child.link_chars
                parent.links += child.links


def _score_container(container: Container) -> float:
    """Score how likely a container is to hold the main content.

    Article-like containers inside boilerplate are penalised rather than excluded, because the
    wrapper may have a misleading name.
    """
    if container.is_furniture or (container.in_furniture and container.bonus == 1):
        return 0.0
    score = (
        container.score * container.bonus * (_TITLE_BONUS if container.has_title else 1)
    )
    return score * _BURIED_PENALTY if container.in_furniture else score
