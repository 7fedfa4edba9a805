"""Parse the block structure of HTML pages into flat arrays and extract node features.

Nodes are block-level elements, inline and custom elements with boilerplate names, and the runs of text between
them, numbered in document order. Each subtree is therefore a contiguous index range, so subtree totals and
inherited values can be computed from prefix sums.
"""

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache

import numpy as np

from herdstats.llm.arrays import sizes_to_offsets, runs

BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
# Elements whose content is never prose: those containing raw text, and those containing markup. If unclosed, the
# latter end with their parent or at the next landmark start tag.
RAW_TEXT_TAGS = "script style title noscript iframe textarea".split()
IGNORED_TEXT_TAGS = frozenset(("template", "svg", "select", "button"))
LANDMARK_TAGS = frozenset("article main section header footer nav aside h1".split())
# Void elements and document-level wrappers.
UNNESTED_TAGS = frozenset(
    "area base col embed img input link meta source track wbr html head body".split()
)
CONTROL_TAGS = frozenset(("input", "textarea", "select", "button"))
# The open elements that each start tag implicitly closes, in addition to a paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Semantic roles usually indicated by tags and by words in class, id and role attributes.
ROLE_TAGS = {
    "content": "article main",
    "menu": "nav menu",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "notice": "dialog",
    "form": "form fieldset",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p pre blockquote",
    "list": "ul ol dl li dt dd",
    "table": "table tbody thead tr td th",
}
ROLE_WORDS = {
    "content": "article content entry main post story text body prose",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar",
    "header": "header masthead topbar head hdr",
    "footer": "footer foot ftr copyright contentinfo colophon legal",
    "sidebar": "sidebar side aside widget rail related recommended popular trending complementary",
    "notice": "cookie cookies consent gdpr notice alert banner popup modal overlay disclaimer",
    "advert": "ad ads advert advertisement advertising adsbygoogle sponsor sponsored promo",
    "comment": "comment comments reply replies respond responses discussion disqus",
    "social": "share sharing social tags follow",
    "form": "form newsletter subscribe signup login search",
}
BOILERPLATE_ROLES = (
    "menu",
    "header",
    "footer",
    "sidebar",
    "notice",
    "advert",
    "comment",
    "social",
    "form",
    "hidden",
)
# Role words that also appear in article section names, and name prefixes that indicate a topic or state.
AMBIGUOUS_WORDS = frozenset(
    "related recommended popular trending complementary legal copyright disclaimer notice alert consent discussion "
    "responses social sharing follow search form head foot side rail navigation advertising popup modal overlay".split()
)
MODIFIER_PREFIXES = ("tag", "category", "topic", "author", "has", "with", "no")
# Feature-hashing buckets for the words in names, so site-specific names can be learned from labelled pages.
NAME_BUCKETS = 24

_OTHER_ROLES = dict.fromkeys(("hidden", "text", "inline", "doubtful"))
ROLES = {
    role: 1 << bit for bit, role in enumerate(ROLE_TAGS | ROLE_WORDS | _OTHER_ROLES)
}
_BOILERPLATE_MASK = sum(ROLES[role] for role in BOILERPLATE_ROLES)
_INTRUSIVE_MASK = ROLES["advert"] | ROLES["notice"] | ROLES["hidden"]
_TAG_ROLES = {
    tag: ROLES[role] for role, tags in ROLE_TAGS.items() for tag in tags.split()
}
_WORD_ROLES = {
    word: ROLES[role] for role, words in ROLE_WORDS.items() for word in words.split()
}

# Every alternative also terminates at end of input, so malformed markup cannot cause quadratic matching time.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:({"|".join(RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"""
    rf"""|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?|!--.*?(?:-->|\Z)|[!?][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_NAME_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_ATTRIBUTE = re.compile(
    r"""\shidden(?:\s*=|\s*$|\s+[\w-]+=)|display\s*:\s*none|aria-hidden=["']?true""",
    re.IGNORECASE,
)


def _split_identifier(name: str) -> list[str]:
    return [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]


@lru_cache(maxsize=1 << 12)
def _classify_element(tag: str, attributes: str) -> tuple[int, int]:
    """Return bitmasks of an element's roles and the hash buckets of the words in its names.

    A boilerplate word is downgraded to ``doubtful`` in names such as tag-social and in IDs that may be section anchors.
    """
    roles = _TAG_ROLES.get(tag, 0) | (
        ROLES["hidden"] if _HIDDEN_ATTRIBUTE.search(attributes) else 0
    )
    buckets = 0
    is_heading = roles & (ROLES["title"] | ROLES["heading"])
    for attribute, names in _NAME_ATTRIBUTE.findall(attributes) + [("", tag)] * (
        "-" in tag
    ):
        for words in map(_split_identifier, names.split()):
            for word in words:
                role = _WORD_ROLES.get(word, 0)
                is_anchor = attribute == "id" and (
                    is_heading or word in AMBIGUOUS_WORDS
                )
                is_ambiguous = role & _BOILERPLATE_MASK and (
                    is_anchor or words[0] in MODIFIER_PREFIXES
                )
                roles |= ROLES["doubtful"] if is_ambiguous else role
                buckets |= 1 << zlib.crc32(word.encode()) % NAME_BUCKETS
    return roles, buckets


class _PageParser:
    """Appends a page's nodes to a forest, recovering from unclosed and unmatched tags as browsers commonly do."""

    def __init__(self, nodes: list[list[int]], forest: "Forest"):
        self.nodes, self.forest = nodes, forest
        self.open = []
        self.open_tags = Counter()
        self.muted = None
        self.muted_tags = Counter()
        self.pieces = []
        self.in_link = False
        self.link_chars = 0
        self.tags = 0
        self.block = 0
        self.gaps = 0

    def _add(
        self, roles=0, buckets=0, chars=0, link_chars=0, punct=0, tags=1, controls=0
    ) -> int:
        node = len(self.nodes)
        parent = self.open[-1][1] if self.open else node
        self.nodes.append(
            [
                node + 1,
                parent,
                len(self.open),
                roles,
                buckets,
                chars,
                link_chars,
                punct,
                tags,
                controls,
            ]
        )
        return node

    def _end_text(self, ends_block: bool = True) -> None:
        if self.pieces:
            raw = "".join(self.pieces)
            self.gaps += raw[:1].isspace()
            if text := " ".join(raw.split()):
                link_chars = min(self.link_chars, len(text))
                punct = text.count(".") + text.count(",")
                node = self._add(
                    ROLES["text"], 0, len(text), link_chars, punct, self.tags
                )
                self.forest.texts[node], self.forest.places[node] = text, (
                    self.block,
                    self.gaps,
                )
            self.gaps += raw[-1:].isspace()
            self.pieces, self.link_chars, self.tags = [], 0, 0
        self.block += ends_block

    def _close(self) -> str:
        self._end_text(self.open[-1][0] in BLOCK_TAGS)
        tag, node = self.open.pop()
        self.open_tags[tag] -= 1
        self.nodes[node][0] = len(self.nodes)
        return tag

    def _start(self, tag: str, roles: int, buckets: int) -> None:
        self._end_text(tag in BLOCK_TAGS)
        while tag in BLOCK_TAGS and (
            self.open_tags["p"] or self.open[-1][0] in IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close()
        self.open.append((tag, self._add(roles, buckets)))
        self.open_tags[tag] += 1

    def _is_muted(self, name: str, tag: str, is_empty: bool) -> bool:
        """Update the nesting state of an ignored element and return whether the tag still belongs to it."""
        if tag != name and self.muted_tags[tag]:
            self.muted_tags[tag] -= 1
            self.muted = self.muted if self.muted_tags[self.muted] else None
            return True
        if (
            self.open_tags[tag]
            if tag != name
            else tag in LANDMARK_TAGS and self.muted != "template"
        ):
            self.muted = None
            return False
        self.muted_tags[tag] += tag == name and not is_empty
        return True

    def _tag(self, name: str, attributes: str) -> None:
        tag = name.lstrip("/")
        is_empty = tag in UNNESTED_TAGS or attributes.endswith("/")
        if self.muted and self._is_muted(name, tag, is_empty):
            return
        self.in_link = (
            name == "a"
            or self.in_link
            and name != "/a"
            and (tag == name or tag not in BLOCK_TAGS)
        )
        if name in CONTROL_TAGS:
            self._add(controls=1)
        if tag != name and self.open_tags[tag]:
            while self._close() != tag:
                pass
        elif name in BLOCK_TAGS:
            self._start(tag, *_classify_element(tag, attributes))
        elif tag in BLOCK_TAGS or tag in ("br", "hr"):
            self._end_text()
        else:
            self.tags += 1
            if tag == name and not is_empty:
                self._start_inline(tag, attributes)

    def _start_inline(self, tag: str, attributes: str) -> None:
        roles, buckets = _classify_element(tag, attributes)
        if tag in IGNORED_TEXT_TAGS:
            self.muted, self.muted_tags = tag, Counter([tag])
        elif (
            roles & (_BOILERPLATE_MASK if "-" in tag else _INTRUSIVE_MASK)
            or self.open_tags[tag]
        ):
            self._start(tag, roles | ROLES["inline"], buckets)

    def read(self, page: str) -> None:
        self.open.append(("", self._add()))
        parts = _MARKUP.split(page.removeprefix("\N{BYTE ORDER MARK}")) + [None] * 3
        for text, raw_text_tag, name, attributes in zip(
            parts[0::4], parts[1::4], parts[2::4], parts[3::4]
        ):
            if text and not self.muted:
                self.pieces.append(_unescape(text) if "&" in text else text)
                self.link_chars += len(text) * self.in_link
            if name or raw_text_tag:
                self._tag(
                    (name or raw_text_tag).lower(), "/" if raw_text_tag else attributes
                )
        while self.open:
            self._close()


def _unescape(text: str) -> str:
    # Truncate numeric entities: Python rejects integers with thousands of digits, and eight is already out of range.
    return html.unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )


class Forest:
    """The DOM nodes of multiple pages. Each page has a root, which is its own parent.

    ``texts`` maps text nodes to their text, and ``places`` to the page's preceding block and whitespace gap counts.
    """

    def __init__(self, pages: Iterable[str]):
        nodes, self.texts, self.places = [], {}, {}
        for page in pages:
            _PageParser(nodes, self).read(page)
        self.ends, self.parents, self.depths, self.roles, self.buckets, *self._own = (
            np.array(nodes).T.copy()
        )
        self.roots = np.flatnonzero(self.depths == 0)
        self.pages = np.cumsum(self.depths == 0) - 1

    def __len__(self) -> int:
        return len(self.ends)

    def joined(self, keep_mask: np.ndarray) -> list[str]:
        """Concatenate the selected text nodes of each page, with one block per line."""
        parts = [[] for _ in self.roots]
        page_ids = self.pages.tolist()
        keep_mask = keep_mask.tolist()
        last_block = last_gaps = 0
        for node, text in self.texts.items():
            if keep_mask[node]:
                block, gaps = self.places[node]
                parts[page_ids[node]] += (
                    "\n" if block != last_block else " " * (gaps != last_gaps)
                ), text
                last_block, last_gaps = block, gaps
        return ["".join(page[1:]) for page in parts]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum values over each node's subtree."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum integer values over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(self) + 1)[:-1])

    def _has(self, *roles: str) -> np.ndarray:
        return self.roles & sum(ROLES[role] for role in roles) > 0

    def _best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of each page's first top-scoring node, provided its score is positive."""
        best = np.flatnonzero(
            (scores == np.maximum.reduceat(scores, self.roots)[self.pages])
            & (scores > 0)
        )
        return np.bincount(best[runs(self.pages[best])[0]], minlength=len(self)) > 0

    def _siblings(self, chars: np.ndarray, blocks: np.ndarray) -> list[np.ndarray]:
        """Compute each node's sibling position, adjacent sibling sizes and count of structurally similar siblings."""
        group_ids = np.where(self.depths > 0, self.parents, -1 - self.pages)
        order = np.argsort(group_ids, kind="stable")
        starts, sizes = runs(group_ids[order])
        n_before = np.arange(len(self)) - np.repeat(starts, sizes)
        n_after = np.repeat(sizes, sizes) - n_before - 1
        neighbour_chars = np.roll(chars[order], 1) * (n_before > 0), np.roll(
            chars[order], -1
        ) * (n_after > 0)
        signatures = (group_ids << len(ROLES) | self.roles) << 2 | np.minimum(blocks, 2)
        _, signature_ids, counts = np.unique(
            signatures, return_inverse=True, return_counts=True
        )
        return [
            *np.array([n_before, n_after, *neighbour_chars])[:, np.argsort(order)],
            counts[signature_ids],
        ]

    def _landmarks(
        self, prose: np.ndarray, in_boilerplate: np.ndarray
    ) -> list[np.ndarray]:
        """Compute each node's position relative to the page headline and the element with the most direct prose."""
        has_single_text = self.below(self._has("text"))[self.parents] == 1
        in_paragraph = has_single_text | self._has("paragraph")[self.parents]
        own_prose = np.bincount(
            np.where(in_paragraph, self.parents[self.parents], self.parents),
            prose,
            len(self),
        )
        headline = self._best_of_page(
            self._has("title") * (self.below(prose) + ~in_boilerplate + 1)
        )
        features = [own_prose]
        for landmark in (self._best_of_page(own_prose), headline):
            n_before = np.cumsum(landmark) - landmark
            contains = self.below(landmark)
            features += [
                contains,
                contains[self.parents],
                self.above(landmark),
                n_before - n_before[self.roots][self.pages],
            ]
        return features

    def features(self) -> np.ndarray:
        """Build the (n_features, n_nodes) matrix of roles, names, depth, subtree densities, siblings and landmarks."""
        chars, link_chars, punct, tags, controls = map(self.below, self._own)
        blocks = self.below(self._has("text"))
        titles = self.below(self._has("title"))
        content = self._has("content")
        # A wrapper such as class="with-sidebar" that contains the headline does not make its content boilerplate.
        in_boilerplate = self.above(self._has(*BOILERPLATE_ROLES) & (titles == 0)) > 0
        own_prose = (self._own[0] - self._own[1]) * ~in_boilerplate
        prose = self.below(own_prose)
        root = self.roots[self.pages]
        link_density = link_chars / (chars + 1)
        prose_before = sizes_to_offsets(own_prose)[:-1]
        columns = [
            *map(self._has, ROLES),
            *(self.buckets >> bucket & 1 for bucket in range(NAME_BUCKETS)),
            *(
                self._has(*BOILERPLATE_ROLES),
                in_boilerplate,
                self.above(content),
                self.below(content),
            ),
            *(
                self.depths,
                chars,
                blocks,
                titles,
                controls,
                np.bincount(self.parents, minlength=len(self)),
            ),
            *(
                link_density,
                link_density[self.parents],
                punct / (chars + 1),
                chars / (tags + 1),
                chars / (blocks + 1),
            ),
            *(
                prose / (chars + 1),
                prose / (prose[root] + 1),
                prose / (prose[self.parents] + 1),
            ),
            *(
                (prose_before - prose_before[root]) / (prose[root] + 1),
                self.below(self._has("paragraph")) / (blocks + 1),
            ),
            *self._siblings(chars, blocks),
            *self._landmarks(own_prose, in_boilerplate),
        ]
        return np.array(columns, np.float32)
