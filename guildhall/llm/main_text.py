"""Extract the main text of web pages as the maximum-scoring subsequence of their words and tags.

Based on Pasternack and Roth, "Extracting article text from the web with maximum subsequence segmentation" (WWW 2009).
A word's score is the fraction of words of its kind that are main text in labelled pages. A tag's penalty is
proportional to the fraction of its kind outside the main text. One linear scan then finds the highest-scoring span.

Tokens are classified by tag and zone. The zone indicates whether a token is inside the page's declared article element
or, if there is none, how close it is to the densest prose. Pages with a declared article supply their own training
labels, and the learned weights also apply to pages without one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildhall.llm.markup import (
    BLOCKS,
    CONTAINERS,
    HEADINGS,
    Element,
    Token,
    tokenize_page,
    render_text,
)
from guildhall.llm.steps import batch_to_columns, slice_batches
from guildhall.llm.words import to_strings
from guildhall.tasks import Batches, Columns, map_batches

TAG_COST = 8.0
PRIOR_TOKENS = 50
CONTENT_FACTOR = 2
LEAD_FACTOR = 4
LEAD_WORDS = 8
# Prior probability that a token is main text, by zone and token group.
TOKEN_GROUPS = (
    "word",
    "headline word",
    "link word",
    "a",
    "container",
    "furniture",
    "other tag",
)
PRIOR_SHARES = {
    "declared": (0.99, 0.99, 0.9, 0.99, 0.99, 0.99, 0.999),
    "beyond declared": (0.01, 0.01, 0.01, 0.1, 0.01, 0.01, 0.1),
    "core": (0.95, 0.99, 0.3, 0.98, 0.98, 0.95, 0.995),
    "near core": (0.005, 0.99, 0.005, 0.97, 0.92, 0.9, 0.95),
    "beyond core": (0.02, 0.5, 0.01, 0.5, 0.05, 0.01, 0.7),
}


class TokenKind(NamedTuple):
    zone: str
    is_word: bool
    tag: str


class TokenWeights(dict[TokenKind, float]):
    """Scores by token kind, computed lazily from (main text count, total count) pairs.

    Word scores are always positive and tag scores negative. Without counts, weights are derived from `PRIOR_SHARES`.
    """

    def __init__(self, counts: Mapping[TokenKind, tuple[int, int]] | None = None):
        self.counts = dict(counts or {})

    def __missing__(self, kind: TokenKind) -> float:
        if kind.is_word:
            group = {"a": "link word", "h1": "headline word"}.get(kind.tag, "word")
        else:
            group = (
                kind.tag
                if kind.tag in TOKEN_GROUPS
                else "container" if kind.tag in CONTAINERS else "other tag"
            )
        n_content, n_total = self.counts.get(kind, (0, 0))
        probability = (
            n_content
            + PRIOR_TOKENS * PRIOR_SHARES[kind.zone][TOKEN_GROUPS.index(group)]
        ) / (n_total + PRIOR_TOKENS)
        self[kind] = probability if kind.is_word else TAG_COST * (probability - 1)
        return self[kind]


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return `page_id`, `url` and the `text` of the highest-scoring span for each page. Requires no shuffle.

    Boilerplate such as menus, adverts, forms and comments is removed, even inside the article. Character references
    are decoded, and blocks are separated by a blank line. Null, empty and boilerplate-only pages produce empty text.
    Ties go to the earliest span. Null ids and duplicate rows are preserved.
    """

    def extract_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "html"):
            yield batch_to_columns(batch) | {
                "text": [
                    extract_page_text(html or "", weights)
                    for html in to_strings(batch["html"])
                ]
            }

    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    return map_batches(pages, extract_batches, "page_id long, url string, text string")


def fit_weights(
    pages: DataFrame, label_column: str | None = None, max_pages: int = 2_000
) -> TokenWeights:
    """Fit token weights on a sample of about `max_pages` pages whose expected main text is in `label_column`.

    If `label_column` is omitted, each page's declared article is used as its label. Unlabelled pages are ignored.
    """
    sample_bucket = F.pmod(F.xxhash64("page_id", "url"), F.lit(max(1, pages.count())))
    sample = pages.filter(sample_bucket < max_pages).select(
        "html", (F.col(label_column) if label_column else F.lit("")).alias("label")
    )
    schema = "zone string, is_word boolean, tag string, content long, seen long"
    partial_counts = map_batches(
        sample, partial(_count_token_kinds, label_column is None), schema
    )
    totals = (
        partial_counts.groupBy(*TokenKind._fields)
        .agg(F.sum("content"), F.sum("seen"))
        .collect()
    )
    return TokenWeights(
        {TokenKind(*kind): (n_content, n_total) for *kind, n_content, n_total in totals}
    )


def extract_page_text(html: str, weights: TokenWeights) -> str:
    tokens = tokenize_page(html)
    kinds = _classify_tokens(tokens, _find_declared_article(tokens))
    start, end = find_max_subarray(
        [weights[kind] * _size(token) for token, kind in zip(tokens, kinds)]
    )
    # Expand to block boundaries so a link or emphasis tag at the edge of the span does not truncate a block.
    while start < end and not _is_block_boundary(tokens[start - 1]):
        start -= 1
    while start < end and not _is_block_boundary(tokens[end]):
        end += 1
    return render_text(tokens[start:end])


def find_max_subarray(scores: list[float]) -> tuple[int, int]:
    """Return (start, end) of the first maximum-sum slice using Kadane's algorithm. Empty if no score is positive."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_span, best_sum = (start, end), running_sum
    return best_span


def _size(token: Token) -> int:
    return 1 if token.text is None else token.n_words


def _is_block_boundary(token: Token) -> bool:
    return token.text is None and (
        token.element.tag in BLOCKS or token.element.tag == "br"
    )


def _classify_tokens(
    tokens: list[Token], declared_article: Element | None
) -> list[TokenKind]:
    """Return the kind of each token. An element's opening and closing tags belong to its parent's zone."""
    zones = (
        {declared_article: "declared", None: "beyond declared"}
        if declared_article
        else _infer_zones(tokens)
    )
    kinds = []
    for element, text, _ in tokens:
        inner_zone = zones.setdefault(element, zones[element.parent])
        kinds.append(
            TokenKind(
                zones[element.parent] if text is None else inner_zone,
                text is not None,
                _normalize_tag(element),
            )
        )
    return kinds


def _normalize_tag(element: Element) -> str:
    if element.furniture:
        return "furniture"
    return (
        "a" if element.in_link else element.tag if element.tag in BLOCKS else "inline"
    )


def _inner_token_range(tokens: list[Token], element: Element) -> range:
    """Return the token indices between the element's opening and closing tags."""
    start = tokens.index(Token(element)) + 1
    return range(start, tokens.index(Token(element), start))


def _find_declared_article(tokens: list[Token]) -> Element | None:
    """Return the page's declared article element, if any.

    Articles with no headline and at most a third of the page's prose are treated as teasers and skipped.
    """
    total_prose = tokens[0].element.prose
    articles = (
        element
        for element, _, _ in tokens
        if element.declares == "article" and not element.furniture
    )
    return max(
        (
            element
            for element in articles
            if element.holds_headline or 3 * element.prose > total_prose
        ),
        key=lambda element: (element.holds_headline, element.prose),
        default=None,
    )


def _infer_zones(tokens: list[Token]) -> dict[Element | None, str]:
    """Map each zone's root elements to the zone name, for a page without a declared article.

    The "core" zone is the highest-scoring container and its siblings of the same class. The "near core" zone covers
    its child `div` containers and the rest of the lowest common ancestor of the core and the headline.
    """
    headline = _find_headline(tokens)
    scores = _score_containers(tokens, headline)
    core = max(scores, key=scores.get)
    matching_siblings = {
        other
        for other in scores
        if (other.parent, other.classes) == (core.parent, core.classes)
    }
    core_elements = (
        matching_siblings if core.classes or core.tag == "section" else {core}
    )
    child_divs = [
        element
        for element in scores
        if element.tag == "div" and element.parent in core_elements
    ]
    core_ancestors = set(
        _iter_self_and_ancestors(core if len(core_elements) == 1 else core.parent)
    )
    common_ancestor = next(
        element
        for element in _iter_self_and_ancestors(headline or core)
        if element in core_ancestors
    )
    return (
        {None: "beyond core"}
        | dict.fromkeys([common_ancestor, *child_divs], "near core")
        | dict.fromkeys(core_elements, "core")
    )


def _find_headline(tokens: list[Token]) -> Element | None:
    """Return the longest `h1`, falling back to the first `h2`.

    An `h1` of one or two words may be the site name, so the first `h2` takes precedence if it has more than two.
    """
    headings = [
        element
        for element, _, _ in tokens
        if element.tag in ("h1", "h2") and not element.furniture
    ]
    first_h2 = next((heading for heading in headings if heading.tag == "h2"), None)
    candidates = (
        heading for heading in headings if heading.tag == "h1" or heading is first_h2
    )
    return max(
        candidates,
        key=lambda heading: (heading.prose > 2, heading.tag == "h1", heading.prose),
        default=None,
    )


def _score_containers(
    tokens: list[Token], headline: Element | None
) -> Counter[Element]:
    """Score each container by the word count of its own paragraphs.

    A container without child blocks is treated as a paragraph. Scores are boosted in sections marked as content and
    for the first container with prose after the headline.
    """
    block_parents = {
        token.element.parent for token in tokens if _is_block_boundary(token)
    }
    scores = Counter()
    container_by_element = {None: tokens[0].element}
    lead_container, after_headline = None, False
    for element, _, n_words in tokens:
        is_container = element.tag in CONTAINERS and element in block_parents
        container = container_by_element[element] = (
            element if is_container else container_by_element[element.parent]
        )
        after_headline |= element is headline
        if not element.in_link and element.tag not in HEADINGS:
            scores[container] += n_words * (
                CONTENT_FACTOR if container.in_content else 1
            )
            lead_container = lead_container or (
                container if after_headline and n_words >= LEAD_WORDS else None
            )
    if lead_container:
        scores[lead_container] *= LEAD_FACTOR
    return scores


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _count_token_kinds(self_labelled: bool, batches: Batches) -> Iterator[Columns]:
    """Count main text tokens and total tokens by kind.

    Pages with a declared article are counted twice: once with the declared zones and once with inferred zones.
    """
    content_counts = Counter()
    total_counts = Counter()
    for batch in slice_batches(batches, "html"):
        for html, label in zip(to_strings(batch["html"]), to_strings(batch["label"])):
            tokens = tokenize_page(html or "")
            declared_article = _find_declared_article(tokens)
            content_span = (
                _inner_token_range(tokens, declared_article)
                if self_labelled and declared_article
                else _locate(tokens, label or "")
            )
            for article in {declared_article, None} if content_span else ():
                for i, (token, kind) in enumerate(
                    zip(tokens, _classify_tokens(tokens, article))
                ):
                    total_counts[kind] += _size(token)
                    content_counts[kind] += _size(token) * (i in content_span)
    yield {
        **{
            field: [getattr(kind, field) for kind in total_counts]
            for field in TokenKind._fields
        },
        "content": [content_counts[kind] for kind in total_counts],
        "seen": list(total_counts.values()),
    }


def _locate(tokens: list[Token], label: str) -> range:
    """Return the token span that best matches `label`, extended up to the nearest word, container or boilerplate."""
    label = " ".join(label.split())
    match_scores = [
        n_words and (n_words if " ".join(text.split()) in label else -n_words)
        for _, text, n_words in tokens
    ]
    start, end = find_max_subarray(match_scores)

    def is_span_boundary(element: Element, text: str | None, n_words: int) -> bool:
        return (
            n_words > 0
            or text is None
            and (element.furniture or element.tag in CONTAINERS)
        )

    while start < end and not is_span_boundary(*tokens[start - 1]):
        start -= 1
    while start < end and not is_span_boundary(*tokens[end]):
        end += 1
    return range(start, end)
