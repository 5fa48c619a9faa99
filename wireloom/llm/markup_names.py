"""Detect boilerplate from an element's tag, classes, id and role."""

import re

# Words in a class, id or role that indicate boilerplate around the article.
_BOILERPLATE_WORD = re.compile(
    r"""ads?|ad(box|sby\w+|sense|slot|unit)|alert|aside|byline|cmts?|complementary|contentinfo|cta
    |dialog|disclaimer|discuss(ion)?|disqus|feedback|foot|form|ftr|gdpr|legal|login|masthead|meta
    |modal|overlay|pager|pagination|rail|repl(y|ies)|respon(d|ses)|search|shar(e|ing)|side|signup
    |tags|teasers?|toolbar|topbar|trending|\w*nav|nav(bar|box|i|igation|links)
    |\w*(advert|banner|breadcrumb|comment(?!ary)|consent|cookie|copyright|footer|menu|newsletter
    |notice|popup|promo|recommend|related|sidebar|social|sponsor|subscribe|widget)\w*""",
    re.VERBOSE,
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Modifier classes like has-sidebar, tag-ads or comments-open do not identify an element's role.
_MODIFIER = re.compile(
    r"(?<!\S)(?:category|tag)-\S+|(?<![^\s_-])(?:has|no|with)[_-]\S+"
    r"|comments?-(?:open|closed|enabled|disabled)"
)


def extract_name_words(tag: str, names: str) -> set[str]:
    """Tokenize an element's tag and names into lowercase words.

    ``html`` and ``body`` yield no words, since page-level names carry no signal.
    """
    if tag in ("html", "body"):
        return set()
    words = _NAME_WORD.findall(_MODIFIER.sub("", names)) if names else ()
    return {*tag.split("-"), *map(str.lower, words)}


def has_boilerplate_word(words: set[str]) -> bool:
    return any(map(_BOILERPLATE_WORD.fullmatch, words))
