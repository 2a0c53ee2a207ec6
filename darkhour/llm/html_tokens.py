"""Tokenise HTML into the tags and text runs that content extraction scores.

The tokeniser accepts any input, including malformed markup, and runs in linear time. Scripts, styles and comments
are skipped. An element's name or attributes may hint that it is boilerplate. Its words then get a separate token
kind, whose weight determines whether they are extracted.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML elements grouped by their role in a page.
INLINE_TAGS = set(
    "a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span".split()
)
INLINE_TAGS |= set("strike strong sub sup time tt u var wbr".split())
PROSE_TAGS = set(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hr li ol p pre table".split()
)
PROSE_TAGS |= set("tbody td tfoot th thead tr ul".split())
LAYOUT_TAGS = set("article body center div html main section".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Keywords in a class, id or role that suggest boilerplate, followed by those that only describe position or layout.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sidebar social sponsor sponsored subscribe""".split()
)
_LAYOUT_KEYWORDS = set(
    """area articles bar block body bottom box buttons container form inline inner item left links list main page panel
    posts primary reader right secondary section site slot stories text top unit user widget wrap wrapper""".split()
)

WORD = "word"
LINK_WORD = "link word"
TITLE_WORD = "title word"
HINTED_WORD_KINDS = {
    hint: f"word in {hint}"
    for hint in sorted(_BOILERPLATE_TAGS | _BOILERPLATE_KEYWORDS | {"hidden"})
}
WORD_KINDS = (WORD, LINK_WORD, TITLE_WORD, *HINTED_WORD_KINDS.values())
FURNITURE = "furniture"
INNER_LAYOUT = "layout within an article"
OTHER_TAG = "other tag"
TOKEN_KINDS = (
    *WORD_KINDS,
    FURNITURE,
    INNER_LAYOUT,
    OTHER_TAG,
    *sorted(INLINE_TAGS | PROSE_TAGS | LAYOUT_TAGS),
)

_KNOWN_TAGS = INLINE_TAGS | PROSE_TAGS | LAYOUT_TAGS
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>iframe|noscript|script|style|template|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*"|=\s*+'[^']*'|[^>])*+)>?
      | <[!?/][^>]*>?
      | \Z""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_SELF_CLOSING_PATTERN = re.compile(r"""(?:^|[\s"'])/$""")
_LEADING_H1_PATTERN = re.compile(r"(?:\s*+<[^<>]*+>){0,5}?\s*+<h1[\s>]", re.IGNORECASE)
_CAMEL_CASE_BOUNDARY_PATTERN = re.compile(r"(?<=[a-z])(?=[A-Z])")
# Modifier classes such as has-sidebar or tag-cookies describe a property of the element, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
# Matches numeric character references with more digits than any valid code point.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{16,};?")


class BoilerplateHint(NamedTuple):
    """A boilerplate keyword and its element's start offset. A ``vague`` hint may belong to a whole-page wrapper."""

    word: str
    start: int
    vague: bool


class Token(NamedTuple):
    """A tag or a text run. ``text`` is None at block boundaries; ``within`` is "article", "main" or None."""

    kind: str
    amount: int
    text: str | None
    within: str | None
    hint: BoilerplateHint | None


class _OpenElementStack:
    """A stack of the currently open elements, each with the boilerplate hint that applies to its contents."""

    def __init__(self):
        self.stack: list[tuple[str, BoilerplateHint | None]] = []
        self.counts = Counter()

    def hint(self) -> BoilerplateHint | None:
        return self.stack[-1][1] if self.stack else None

    def within(self) -> str | None:
        return (
            "article"
            if self.counts["article"]
            else "main" if self.counts["main"] else None
        )

    def open(self, name: str, hint: BoilerplateHint | None) -> None:
        self.stack.append((name, hint))
        self.counts[name] += 1

    def close(self, name: str) -> None:
        """Close the innermost element with this name, if any, along with its unclosed descendants."""
        remaining = self.counts[name] - 1
        while self.counts[name] > max(remaining, 0):
            self.counts[self.stack.pop()[0]] -= 1

    def close_implied(self, name: str) -> None:
        """Apply implied end tags: a block closes an open paragraph, and an item or cell closes the previous one."""
        if name in PROSE_TAGS or name in LAYOUT_TAGS:
            self.close("p")
        if (
            name in ("li", "dd", "dt", "td", "th")
            and self.stack
            and self.stack[-1][0] == name
        ):
            self.close(name)


def tokenise(html: str) -> list[Token]:
    """Return the page's tokens in document order, with character references decoded.

    If the page has no labelled content, an element with a ``vague`` hint that contains prose tags and most of the
    words is treated as the page wrapper rather than boilerplate.
    """
    tokens, word_counts = _tokens(html), Counter()
    for token in tokens:
        if token.amount and token.text and (not token.hint or token.hint.vague):
            if token.within and not token.hint:
                return tokens
            word_counts[token.hint] += token.amount
    dominant_hint = max(word_counts, key=word_counts.get, default=None)
    if (
        dominant_hint
        and 2 * word_counts[dominant_hint] > word_counts.total()
        and any(t.hint == dominant_hint and t.kind in PROSE_TAGS for t in tokens)
    ):
        return _tokens(html, dominant_hint.start)
    return tokens


def _tokens(html: str, wrapper_start: int | None = None) -> list[Token]:
    tokens = []
    open_elements = _OpenElementStack()
    text_start = 0
    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > text_start:
            tokens.append(
                _build_text_token(html[text_start : markup.start()], open_elements)
            )
        text_start = markup.end()
        if markup["name"]:
            tokens.append(
                _process_tag(
                    markup, open_elements, is_frame=markup.start() == wrapper_start
                )
            )
    return tokens


def _build_text_token(raw_text: str, open_elements: _OpenElementStack) -> Token:
    text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", raw_text))
    hint = open_elements.hint()
    unhinted_kind = (
        TITLE_WORD
        if open_elements.counts["h1"]
        else LINK_WORD if open_elements.counts["a"] else WORD
    )
    # Estimate the word count from the text length for languages written without spaces.
    n_words = max(len(words := text.split()), len("".join(words)) // 20)
    return Token(
        HINTED_WORD_KINDS[hint.word] if hint else unhinted_kind,
        n_words,
        text,
        open_elements.within(),
        hint,
    )


def _process_tag(
    markup: re.Match, open_elements: _OpenElementStack, is_frame: bool
) -> Token:
    """Open or close an element and return the tag's token.

    Tags inside a hinted element get an ``amount`` of zero, so the whole element incurs only one tag penalty.
    """
    name, own_hint = markup["name"].lower(), None
    if markup["closing"]:
        inherited_hint = open_elements.hint()
        open_elements.close(name)
    else:
        open_elements.close_implied(name)
        inherited_hint, own_hint = open_elements.hint(), _detect_boilerplate_hint(
            name, markup, open_elements.within()
        )
        is_article = name == "article" and (
            _LEADING_H1_PATTERN.match(markup.string, markup.end())
            or all(hint.vague for hint in (inherited_hint, own_hint) if hint)
        )
        if is_frame or is_article or name == "main":
            inherited_hint = own_hint = None
        if name not in _VOID_TAGS and not _SELF_CLOSING_PATTERN.search(
            markup["attributes"][-2:]
        ):
            open_elements.open(
                name,
                (
                    inherited_hint
                    if inherited_hint and not inherited_hint.vague
                    else own_hint or inherited_hint
                ),
            )

    kind = FURNITURE if own_hint else name if name in _KNOWN_TAGS else OTHER_TAG
    if (
        kind in ("center", "div", "section", OTHER_TAG)
        and open_elements.counts["article"]
    ):
        kind = INNER_LAYOUT
    is_inline = name in INLINE_TAGS or (
        open_elements.counts["p"] > 0 and name not in _KNOWN_TAGS
    )
    return Token(
        kind,
        int(not inherited_hint),
        " " if name == "br" else "" if is_inline else None,
        open_elements.within(),
        inherited_hint,
    )


def _detect_boilerplate_hint(
    name: str, markup: re.Match, content_ancestor: str | None
) -> BoilerplateHint | None:
    """Return the boilerplate hint suggested by an element's tag name or attributes, if any.

    A name like ``ad-slot`` identifies the element's role, while ``social-policy`` merely contains a keyword
    and is ambiguous.
    """
    if name in ("html", "body"):
        return None
    candidates = [(name == "form", name)] if name in _BOILERPLATE_TAGS else []
    if markup["attributes"]:
        normalised_attrs = _CAMEL_CASE_BOUNDARY_PATTERN.sub(
            "-", markup["attributes"]
        ).lower()
        attrs = {
            key: value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(normalised_attrs)
        }
        if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
            " ", ""
        ):
            candidates.append((False, "hidden"))
        # Ignore heading ids, since they are generated from the heading text.
        for key in (
            ("class", "role") if name in _HEADING_TAGS else ("class", "id", "role")
        ):
            for identifier in _MODIFIER_CLASS_PATTERN.sub(
                "", attrs.get(key, "")
            ).split():
                words = set(re.findall("[a-z]+", identifier))
                has_unknown_words = bool(
                    words - _BOILERPLATE_KEYWORDS - _LAYOUT_KEYWORDS
                )
                if not has_unknown_words or not (content_ancestor or name == "section"):
                    candidates += [
                        (has_unknown_words, keyword)
                        for keyword in words & _BOILERPLATE_KEYWORDS
                    ]
    # Ignore header hints inside the content, since an article's header contains its title.
    is_vague, keyword = min(
        (
            candidate
            for candidate in candidates
            if not content_ancestor or candidate[1] != "header"
        ),
        default=(False, None),
    )
    return BoilerplateHint(keyword, markup.start(), is_vague) if keyword else None
