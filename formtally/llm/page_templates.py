"""Extracts the main text of web pages by inferring each host's template (after Arasu and Garcia-Molina, 2003).

A *token* is an element or text block together with its location in the page. Tokens with the same occurrence count
on each page of a host were most likely generated by the same part of its template, and form an *equivalence class*.
A class is valid on a page if its tokens appear in order and nest within the enclosing classes. The regions that the
valid classes leave open are the *slots*, and the article is the slot that contains most of the host's prose.

Duplicates of an article also form a class, so text is boilerplate only if it appears with several distinct articles:
duplicates count once, and a class stays in the article if its pages share most of that slot's content.

Occurrence vectors are compared by an order-independent fingerprint computed as a plain aggregate, so no task has to
hold all of a host's pages.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from formtally.llm.frames import map_batches, stored, text_or_empty, with_arrow_columns
from formtally.llm.markup import CONTAINER_ELEMENTS, Node, parse
from formtally.llm.urls import extract_host
from formtally.operators.joins import lookup_join
from formtally.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# Minimum fraction of a host's pages that must contain a class. This also bounds template size by average page size.
MIN_SUPPORT = 0.2

# Below these page counts, matching structure or text may be coincidental. For text, duplicates count as one page.
MIN_PAGES_FOR_STRUCTURE = 2
MIN_PAGES_FOR_TEXT = 5

# The article search descends into a slot that contains at least this fraction of its parent's prose.
MAIN_CONTENT_FRACTION = 0.6

# An ``article`` element is treated as a teaser if its slot contains less than this fraction of the host's prose.
TEASER_FRACTION = 0.1

_HEADING_ELEMENTS = frozenset("h1 h2 h3 h4 h5 h6".split())


def extract_articles(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Text blocks are joined with newlines, with character references decoded and whitespace collapsed. A line break
    ends a block. ``templates`` may come from ``infer_templates`` on other pages; by default they are inferred from
    ``pages``.

    A page with no host or no template is extracted from its own markup alone. Null or empty HTML yields ''. Duplicate
    rows and null ids are preserved. Long pages are not truncated, and other columns are ignored.
    """
    templates = stored(infer_templates(pages)) if templates is None else templates
    joined = lookup_join(
        pages.select("page_id", "url", "html", extract_host("url").alias("host")),
        templates,
        ["host"],
    )
    texts = with_arrow_columns(
        joined,
        _extract_article_texts,
        "text string",
        text_or_empty("html"),
        col("host"),
        col("template"),
    )
    return texts.select("page_id", "url", "text")


def infer_templates(pages: DataFrame) -> DataFrame:
    """Return each ``host`` with its ``template``: the tokens of its ``frequent`` classes, outer classes first.

    Each token has its class's ``vector``, its ``support`` (the number of pages containing it) and its average
    ``prose``. ``articles`` counts the distinct articles on those pages, and ``article_prose`` is their average size.
    Tokens with at least half the minimum support are included too, since they may be on most pages of a frequent class.
    """
    host_pages = pages.select(
        extract_host("url").alias("host"), xxhash64("page_id", "url", "html"), "html"
    ).dropna()
    schema = """host string, page bigint, token bigint, count int, position int, prose bigint,
        article bigint, article_prose bigint"""
    token_stats = (
        map_batches(host_pages, _extract_token_occurrences, schema)
        .groupBy("host", "token")
        .agg(
            count("*").alias("support"),
            F.sum(xxhash64("page", "count").cast("decimal(28)")).alias("vector"),
            avg("count").alias("per_page"),
            avg("position").alias("position"),
            (F.sum("prose") / F.sum("count")).alias("prose"),
            count_distinct("article").alias("articles"),
            avg("article_prose").alias("article_prose"),
        )
    )
    shared_tokens = stored(token_stats.where(col("support") >= MIN_PAGES_FOR_STRUCTURE))
    hosts = stored(shared_tokens.groupBy("host").agg(F.max("support").alias("pages")))
    min_pages = MIN_SUPPORT * col("pages")
    candidates = shared_tokens.join(hosts, "host").where(
        2 * col("support") >= min_pages
    )
    is_frequent = (col("support") >= min_pages).alias("frequent")
    missing = (col("pages") - col("support")).alias("missing")
    vector = xxhash64("vector").alias("vector")
    token_fields = "token", "support", "prose", "articles", "article_prose", is_frequent
    entry = struct("per_page", missing, vector, "position", *token_fields)
    sorted_entries = sort_array(collect_list(entry))
    template = transform(
        sorted_entries,
        lambda token: token.dropFields("per_page", "missing", "position"),
    )
    return candidates.groupBy("host").agg(template.alias("template"))


def _extract_token_occurrences(
    hosts: pa.Array, pages: pa.Array, markups: pa.Array
) -> list:
    """Return one row per distinct token of each page."""
    rows = []
    for row_index, nodes in enumerate(map(parse, markups.to_pylist())):
        slot = _find_main_slot(nodes, {}, set())
        article_fields = _article_fingerprint(nodes, slot), slot.prose
        for token, positions in _places(nodes).items():
            rows.append(
                (
                    row_index,
                    token,
                    len(positions),
                    positions[0],
                    sum(nodes[pos].prose for pos in positions),
                    *article_fields,
                )
            )
    row_indices, *columns = map(list, zip(*rows, strict=True))
    return [hosts.take(row_indices), pages.take(row_indices), *columns]


def _article_fingerprint(nodes: list[Node], slot: Node) -> int:
    """Compute a deduplication key from the headings and the longest blocks that make up most of ``slot``'s prose.

    A slot that does not start with a headline may be boilerplate, so in that case the key covers all content blocks.
    """
    blocks = _content_blocks(nodes)
    slot_nodes = _subtree_nodes(slot, nodes)
    slot_blocks = [block for block in blocks if block in slot_nodes]
    first = blocks.index(slot_blocks[0]) if slot_blocks else 0
    key_blocks = set(blocks)
    if slot_blocks and any(
        block.parent.tag == "h1" for block in blocks[max(first - 1, 0) : first + 1]
    ):
        key_blocks, covered_prose = {
            block for block in blocks if block.parent.tag in _HEADING_ELEMENTS
        }, 0
        for block in sorted(slot_blocks, key=lambda block: -block.prose):
            key_blocks.add(block)
            if 2 * (covered_prose := covered_prose + block.prose) > slot.prose:
                break
    return sum(block.token for block in key_blocks) % (1 << 63)


def _extract_article_texts(
    markups: pa.Array, hosts: pa.Array, templates: pa.Array
) -> list[list[str]]:
    template_cache, texts = {}, []
    for markup, host, template in zip(
        markups.to_pylist(), hosts.to_pylist(), templates, strict=True
    ):
        if host not in template_cache:
            entries = template.as_py() or ()
            classes = groupby(
                (token for token in entries if token["frequent"]),
                lambda token: token["vector"],
            )
            template_cache[host] = [list(tokens) for _, tokens in classes], {
                token["token"]: token for token in entries
            }
        nodes, (classes, token_stats) = parse(markup), template_cache[host]
        texts.append(
            "\n".join(
                block.text
                for block in _select_article_blocks(
                    nodes, dict(_match_template_classes(nodes, classes)), token_stats
                )
            )
        )
    return [texts]


def _places(nodes: list[Node]) -> dict[int, list[int]]:
    positions = defaultdict(list)
    for pos, node in enumerate(nodes):
        positions[node.token].append(pos)
    return positions


def _content_blocks(nodes: list[Node]) -> list[Node]:
    return [node for node in nodes if node.text and not node.furniture]


def _subtree_nodes(slot: Node, nodes: list[Node]) -> set[Node]:
    subtree = {slot}
    for node in nodes:
        if node.parent in subtree:
            subtree.add(node)
    return subtree


def _match_template_classes(
    nodes: list[Node], classes: list[list[dict]]
) -> Iterator[tuple[Node, dict]]:
    """Yield each node whose class is valid on this page, paired with its template entry.

    A class is ordered if its tokens occur in complete repetitions, each in template order. It is nested if no
    repetition is split by a token of an outer class. A single text block does not count as a class.
    """
    token_positions, matched = _places(nodes), []
    for tokens in classes:
        positions = sorted(
            pos for token in tokens for pos in token_positions.get(token["token"], ())
        )
        expected = tokens * (len(positions) // len(tokens))
        if not positions or [nodes[pos].token for pos in positions] != [
            token["token"] for token in expected
        ]:
            continue
        is_nested = all(
            bisect_left(matched, run[0]) == bisect_left(matched, run[-1])
            for run in batched(positions, len(tokens))
        )
        if is_nested and (len(tokens) > 1 or nodes[positions[0]].tag):
            matched = sorted(matched + positions)
            yield from zip((nodes[pos] for pos in positions), expected, strict=True)


def _select_article_blocks(
    nodes: list[Node], template: dict[Node, dict], token_stats: dict[int, dict]
) -> list[Node]:
    """Return the main slot's blocks and their headline, excluding template boilerplate and ``furniture`` nodes."""
    blocks = _content_blocks(nodes)
    boilerplate = {
        block
        for block in blocks
        if block in template and template[block]["articles"] >= MIN_PAGES_FOR_TEXT
    }
    if len(boilerplate) == len(blocks):
        # Every block looks like boilerplate, so removing them would leave no article.
        boilerplate = set()
    slot = _find_main_slot(nodes, template, boilerplate)
    slot_nodes = _subtree_nodes(slot, nodes)
    boilerplate -= _find_same_headline_blocks(blocks, boilerplate, token_stats)
    boilerplate -= _find_near_duplicate_blocks(
        nodes,
        slot,
        [block for block in blocks if block in slot_nodes],
        boilerplate,
        token_stats,
    )
    content = [block for block in blocks if block not in boilerplate]
    article = [block for block in content if block in slot_nodes]
    if not article or any(block.parent.tag == "h1" for block in article):
        return article
    return [
        block
        for block in content[: content.index(article[0])]
        if block.parent.tag == "h1"
    ][-1:] + article


def _find_same_headline_blocks(
    blocks: list[Node], boilerplate: set[Node], token_stats: dict[int, dict]
) -> set[Node]:
    """Return the ``boilerplate`` blocks seen with too few articles once pages with this page's headings count as one.

    An ``h1`` is a headline rather than the site name if other pages have different text in the same element.
    """
    headings = [block for block in blocks if block.parent.tag in _HEADING_ELEMENTS]
    if not all(block.token in token_stats for block in headings):
        return set()
    titles = (block for block in headings if block.parent.tag == "h1")
    if all(
        token_stats[title.token]["support"]
        == token_stats[title.parent.token]["support"]
        for title in titles
    ):
        return set()
    n_duplicates = min(token_stats[block.token]["articles"] for block in headings) - 1
    return {
        block
        for block in boilerplate
        if token_stats[block.token]["articles"] - n_duplicates < MIN_PAGES_FOR_TEXT
    }


def _find_near_duplicate_blocks(
    nodes: list[Node],
    slot: Node,
    slot_blocks: list[Node],
    boilerplate: set[Node],
    token_stats: dict[int, dict],
) -> set[Node]:
    """Return the ``boilerplate`` blocks whose pages are mostly near-duplicates, sharing most of ``slot``'s prose."""
    classes = {
        token_stats[block.token]["vector"]: token_stats[block.token]
        for block in slot_blocks
        if block in boilerplate
    }
    if not classes:
        return set()
    repeated = [
        (token_stats[block.token], block.prose)
        for block in slot_blocks
        if block.token in token_stats
    ]
    is_default_slot = slot is _find_main_slot(nodes, {}, set())
    duplicate_vectors = set()
    for vector, token in classes.items():
        # Use the slot's average prose on pages with this class, falling back to this page's when that is unknown.
        expected_prose, count_fields = (
            token["article_prose"] if is_default_slot else slot.prose
        ), ("articles", "support")
        if token_stats[slot.token]["support"] == token["support"]:
            # For text that is always in the slot, the number of duplicates alone does not make it article content.
            expected_prose, count_fields = token_stats[slot.token]["prose"], (
                "articles",
            )
        shared_prose = sum(
            prose
            for other, prose in repeated
            if any(2 * other[field] > token[field] for field in count_fields)
        )
        if 2 * shared_prose >= expected_prose:
            duplicate_vectors.add(vector)
    return {
        block
        for block in boilerplate
        if token_stats[block.token]["vector"] in duplicate_vectors
    }


def _find_main_slot(
    nodes: list[Node], template: dict[Node, dict], boilerplate: set[Node]
) -> Node:
    """Find the element containing the article. Slots are weighted by prose across the host, not just on this page."""
    page_boilerplate = defaultdict(int, {block: block.prose for block in boilerplate})
    host_boilerplate = defaultdict(
        int, {block: block.prose * template[block]["support"] for block in boilerplate}
    )
    for node in reversed(nodes[1:] if boilerplate else ()):
        page_boilerplate[node.parent] += page_boilerplate[node]
        host_boilerplate[node.parent] += host_boilerplate[node]

    def weight(node: Node) -> tuple[float, int]:
        if node in template:
            return (
                template[node]["prose"]
                - host_boilerplate[node] / template[node]["support"],
                node.prose,
            )
        return node.prose - page_boilerplate[node], node.prose

    def find_best_node(candidates: list[Node], tags) -> Node | None:
        return max(
            (node for node in candidates if node.tag in tags and not node.furniture),
            key=weight,
            default=None,
        )

    root = nodes[0]
    article_node = find_best_node(nodes, ("article",))
    is_teaser = (
        article_node in template
        and root in template
        and weight(article_node)[0] < TEASER_FRACTION * weight(root)[0]
    )
    if article_node and not is_teaser:
        return article_node
    slot = find_best_node(nodes, ("main",)) or root
    while (child := find_best_node(slot.children, CONTAINER_ELEMENTS)) and weight(
        child
    )[0] >= MAIN_CONTENT_FRACTION * weight(slot)[0]:
        if any(
            sibling is not child and sibling.token == child.token
            for sibling in slot.children
        ):
            break
        slot = child
    return slot
