"""Extract the main text of web pages using site style trees (Yi, Liu and Li, "Eliminating noisy information in web
pages for data mining", 2003).

The DOM trees of a host's pages are merged into one style tree, where a node is identified by its path from the root.
Anything repeated across a site is boilerplate, so a node's importance grows with how much it varies between pages:

- *Presentation importance* is the entropy of the node's styles, i.e. its distinct sequences of children.
- *Content importance* is one minus the mean entropy of its text blocks' distribution across pages.
- *Composite importance* is a weighted mean of its presentation importance and the composite importance of its contents.

The style tree is a table of nodes built by aggregation, so a host's pages are never collected. Pages from one host with
the same tree share a *layout*, and pruning is computed once per layout. Entropy cannot detect reader comments, rotating
ads or the boilerplate of a single-page host. Those are removed because they fall outside the most important subtree,
have a high link density, or are identified by their markup.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    log,
    log1p,
    make_valid_utf8,
    try_divide,
)

from barlake.llm.arrays import find_runs
from barlake.llm.batches import column, map_groups, map_pieces, sanitize_text
from barlake.llm.html_tree import (
    ARTICLE,
    NOISE,
    PARAGRAPH_TAGS,
    REGION,
    REPEATING_TAGS,
    SUSPECT,
    Page,
    digest,
    parse_html,
)
from barlake.operators.lookup import LookupTable
from barlake.workspace import materialize

# The weight of a node's children in its composite importance decays by this factor with each additional style.
ATTENUATION = 0.9
# A subtree whose link density exceeds this threshold is treated as a menu.
MAX_LINK_SHARE = 0.66
# Score multiplier for main container candidates: applied for containing the headline, and again for being in a marked article.
CUE_WEIGHT = 4
# Elements that structure body text. Any other element is a container.
PROSE_TAGS = REPEATING_TAGS | set(
    "ul ol dl table thead tbody tfoot tr caption figure figcaption hgroup".split()
)

HOST_PATTERN = re.compile(r"\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?([^/?#:]*)")
NODE_FIELDS = "layout long, number int, parent int, tag string, signature string, mark int, node long, style long"
SIZE_COLUMNS = ("chars", "link_chars")
# Matches short labels such as "3 comments", so they hash the same regardless of the count.
COUNT_LABEL_PATTERN = re.compile(r"\d+( [^\W\d_]+)|([^\W\d_]+ )\(\d+\)")


def extract_main_text(
    pages: DataFrame,
    min_importance: float = 0.3,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return the ID, URL and `text` (article blocks joined by a space) of every input row, including duplicates.

    Within the main subtree, a branch is pruned if its importance is below `min_importance` times that of the main text.
    Empty and boilerplate-only pages yield empty text. Pages without a URL are grouped as one host. Malformed HTML is
    parsed on a best-effort basis, and there is no limit on page length or nesting depth.
    """
    sanitized = pages.select(
        column(id_column).cast("long").alias("id"),
        make_valid_utf8(column(url_column)).alias("url"),
        sanitize_text(html_column).alias("html"),
    )
    schema = (
        f"nodes array<struct<{NODE_FIELDS}, pages long, chars long, link_chars long>>, "
        "contents array<struct<node long, content long, pages long>>"
    )
    batch_counts = materialize(
        map_pieces(sanitized.drop("id"), _aggregate_page_counts, schema)
    )
    nodes = batch_counts.select(inline("nodes"))
    style_tree = materialize(
        _build_style_tree(nodes, batch_counts.select(inline("contents")))
    )

    mean_sizes = ((F.sum(name) / F.sum("pages")).alias(name) for name in SIZE_COLUMNS)
    layouts = nodes.groupBy(nodes.drop("pages", *SIZE_COLUMNS).columns).agg(*mean_sizes)
    layouts = layouts.join(style_tree, "node").withColumnRenamed("layout", "group")
    prune = partial(_prune_layouts, min_importance=min_importance)
    keep_masks = LookupTable(
        map_groups(
            layouts, prune, "layout long, kept array<boolean>", order=["number"]
        ),
        ["layout"],
    )

    schema = "id long, url string, layout long, blocks array<struct<number: int, text: string, link_chars: int>>"
    content_blocks = F.filter("blocks", lambda block: get("kept", block["number"]))
    # Use the root nodes' page counts to detect skewed layout keys without parsing the pages again.
    layout_per_page = explode(array_repeat("layout", col("pages").cast("int"))).alias(
        "layout"
    )
    page_layouts = nodes.filter("number = 0").select(layout_per_page)
    joined = keep_masks.join(
        map_pieces(sanitized, _extract_blocks, schema), "left", same_keys=page_layouts
    )
    return joined.select("id", "url", array_join(content_blocks["text"], " ")).toDF(
        id_column, url_column, "text"
    )


def _build_style_tree(nodes: DataFrame, contents: DataFrame) -> DataFrame:
    """Compute each node's `styles` count, both importance scores and `usual_chars` (mean direct text length per page)."""
    page_count = F.sum("pages")
    entropy = try_divide(
        log(page_count) - F.sum(col("pages") * log("pages")) / page_count,
        log(page_count),
    )
    styles = nodes.groupBy("node", "style").agg(
        page_count.alias("pages"), F.sum("chars").alias("chars")
    )
    presentation = styles.groupBy("node").agg(
        page_count.alias("pages"),
        count("*").alias("styles"),
        coalesce(entropy, lit(1.0)).alias("presentation"),
        (F.sum("chars") / page_count).alias("usual_chars"),
    )
    blocks = contents.groupBy("node", "content").agg(page_count.alias("pages"))
    content_entropy = blocks.groupBy("node").agg(avg(log("pages")).alias("entropy"))
    # Add-one smoothing of the page count keeps two coincidentally matching pages from being treated as boilerplate.
    content_score = coalesce(1 - col("entropy") / log1p("pages"), lit(0.0))
    return (
        presentation.join(content_entropy, "node", "left")
        .withColumn("content", content_score)
        .drop("pages", "entropy")
    )


def _parse_pages(batch: pa.RecordBatch) -> list[tuple[str, int, Page]]:
    """Return the host, layout hash and parsed tree of each page."""
    parsed = []
    for url, markup in zip(batch["url"].to_pylist(), batch["html"].to_pylist()):
        host = HOST_PATTERN.match((url or "").lower())[1]
        page = parse_html(markup)
        parsed.append((host, digest(f"{host} {page.nodes}"), page))
    return parsed


def _extract_blocks(batch: pa.RecordBatch) -> tuple:
    _, layouts, pages = zip(*_parse_pages(batch))
    return batch["id"], batch["url"], layouts, [page.blocks for page in pages]


def _aggregate_page_counts(batch: pa.RecordBatch) -> tuple:
    """Aggregate a batch into one row holding the page counts for each layout node and each of a node's text blocks."""
    layouts = {}
    layout_counts = Counter()
    chars = Counter()
    link_chars = Counter()
    content_counts = Counter()
    for host, layout, page in _parse_pages(batch):
        if layout not in layouts:
            layouts[layout] = (page.nodes, *_hash_paths_and_styles(host, page))
        layout_counts[layout] += 1
        for idx, text, block_link_chars in page.blocks:
            chars[layout, idx] += len(text)
            link_chars[layout, idx] += block_link_chars
        paths = layouts[layout][1]
        content_counts.update(
            {(paths[idx], _hash_content(text)) for idx, text, _ in page.blocks}
        )
    nodes = [
        (
            layout,
            idx,
            *attrs,
            paths[idx],
            styles[idx],
            layout_counts[layout],
            chars[layout, idx],
            link_chars[layout, idx],
        )
        for layout, (elements, paths, styles) in layouts.items()
        for (*attrs, _), idx in elements.items()
    ]
    return [nodes], [[(*key, page_count) for key, page_count in content_counts.items()]]


def _hash_content(text: str) -> int:
    label_match = COUNT_LABEL_PATTERN.fullmatch(text)
    return digest(label_match[1] or label_match[2] if label_match else text)


def _hash_paths_and_styles(host: str, page: Page) -> tuple[list[int], list[int]]:
    paths = [digest(host)]
    children = [[] for _ in page.nodes]
    for parent, *segment in list(page.nodes)[1:]:
        paths.append(digest(f"{paths[parent]} {segment}"))
        children[parent].append(paths[-1])
    return paths, [digest(str(child_paths)) for child_paths in children]


@dataclass(eq=False)
class _Node:
    """A layout node with its site-level statistics, followed by fields derived for its subtree.

    `opening` is the content importance of the subtree's first text, and `landmarks` counts its headlines and regions.
    """

    parent: int
    tag: str
    signature: str
    mark: int
    styles: int
    presentation: float
    content: float
    usual_chars: float
    chars: float
    link_chars: float

    children: list["_Node"] = field(default_factory=list)
    container: "_Node | None" = None
    all_chars: float = 0.0
    all_link_chars: float = 0.0
    importance: float = 0.0
    opening: float = 1.0
    landmarks: int = 0
    is_noise: bool = False
    in_article: bool = False
    in_region: bool = False


def _prune_layouts(batch: pa.RecordBatch, min_importance: float) -> tuple:
    nodes = [
        _Node(**row)
        for row in batch.drop_columns(["group", "number", "node", "style"]).to_pylist()
    ]
    starts, lengths = find_runs(batch["group"].to_numpy())
    keep_masks = [
        _prune(nodes[start : start + length], min_importance)
        for start, length in zip(starts, lengths)
    ]
    return batch["group"].take(starts), keep_masks


def _prune(nodes: list[_Node], min_importance: float) -> list[bool]:
    """Return a mask of the nodes whose direct text is retained. Parents must precede their children in `nodes`."""
    _aggregate_subtrees(nodes)
    _mark_boilerplate(nodes)
    candidates = [node for node in nodes if not node.is_noise]
    headlines = [
        node
        for node in candidates
        if node.tag == "h1" and (node.in_article or node.importance >= min_importance)
    ]
    headline = max(
        headlines,
        key=lambda node: (node.in_article, node.importance, node.all_chars),
        default=None,
    )
    headline_path = set(_iter_path_to_root(headline, nodes))

    scores = Counter()
    for node in candidates:
        # The site-wide mean length handles very short articles; the layout mean handles pages where a section has moved.
        scores[node.container] += (
            math.sqrt((node.chars - node.link_chars / 2) * node.usual_chars)
            * node.content
        )
    cue_counts = {
        node: (node in headline_path and node.parent >= 0) + node.in_region
        for node in scores
    }
    best = max(scores, key=lambda node: scores[node] * CUE_WEIGHT ** cue_counts[node])
    if not scores[best] or (
        best.importance < min_importance and not best.in_region and not best.landmarks
    ):
        return [False] * len(nodes)
    threshold = min_importance * best.importance

    main = best
    while main.parent >= 0 and main.mark != ARTICLE:
        is_complete = main in headline_path and main.tag != "section"
        if not main.in_article and (
            is_complete or not _has_similar_sibling(main, nodes[main.parent], threshold)
        ):
            break
        main = nodes[main.parent].container
    retained = {main, headline}
    required = headline_path.union(_iter_path_to_root(best, nodes))
    for node in candidates[1:]:
        # A container that starts with boilerplate, such as "Your opinions", is a site widget regardless of what follows.
        is_widget = node.container is node and node.opening < threshold
        if nodes[node.parent] in retained and (
            node in required or (node.importance >= threshold and not is_widget)
        ):
            retained.add(node)
    if main.parent >= 0 and not main.in_article and main not in headline_path:
        # If the article body lacks the headline, its heading and lead paragraph may be in the parent container.
        outer = nodes[main.parent].container
        retained.update(
            node
            for node in candidates
            if node.container is outer is not node and node.importance >= threshold
        )
    return [node in retained for node in nodes]


def _aggregate_subtrees(nodes: list[_Node]) -> None:
    for node in reversed(nodes):
        node.all_chars = node.chars + sum(child.all_chars for child in node.children)
        node.all_link_chars = node.link_chars + sum(
            child.all_link_chars for child in node.children
        )
        node.landmarks = (node.tag == "h1" or node.mark == REGION) + sum(
            child.landmarks for child in node.children
        )
        weighted_sum = node.chars * node.content + sum(
            child.all_chars * child.importance for child in node.children
        )
        weight = ATTENUATION**node.styles if node.children else 1
        node.importance = (1 - weight) * node.presentation + weight * weighted_sum / (
            node.all_chars or 1
        )
        if node.chars:
            node.opening = node.content
        if node.parent >= 0:
            nodes[node.parent].children.append(node)
            if node.all_chars:
                nodes[node.parent].opening = node.opening


def _mark_boilerplate(nodes: list[_Node]) -> None:
    root = nodes[0].container = nodes[0]
    has_landmarks = root.landmarks or any(node.mark == ARTICLE for node in nodes)
    for node in nodes[1:]:
        parent = nodes[node.parent]
        node.container = parent.container if node.tag in PROSE_TAGS else node
        node.in_article = parent.in_article or node.mark == ARTICLE
        node.in_region = parent.in_region or node.mark in (ARTICLE, REGION)
        # A page-level wrapper can look like boilerplate: it may be a form, be named after its sidebar, or be mostly links.
        has_most_text = node.all_chars - node.all_link_chars > 0.8 * (
            root.all_chars - root.all_link_chars
        )
        is_wrapper = node.landmarks > 0 or (
            has_most_text and bool(node.children) and not has_landmarks
        )
        is_menu = (
            node.all_link_chars > MAX_LINK_SHARE * node.all_chars
            and node.tag not in PARAGRAPH_TAGS
        )
        is_site_header = node.tag == "header" and parent is root
        is_suspect = (
            node.mark == SUSPECT or is_menu and not has_most_text
        ) and not is_wrapper
        node.is_noise = (
            parent.is_noise or node.mark == NOISE or is_site_header or is_suspect
        )


def _has_similar_sibling(node: _Node, parent: _Node, threshold: float) -> bool:
    """Check for an important sibling with the same style, as with article sections. Unstyled containers do not count."""
    siblings = [
        other
        for other in parent.children
        if other is not node and other.signature == node.signature
    ]
    is_styled = node.signature != node.tag or node.tag == "section"
    similar = (
        other
        for other in siblings
        if is_styled or not (other.children or node.children)
    )
    return any(
        min(other.importance, other.opening) >= threshold and not other.is_noise
        for other in similar
    )


def _iter_path_to_root(node: _Node | None, nodes: list[_Node]) -> Iterator[_Node]:
    while node is not None:
        yield node
        node = nodes[node.parent] if node.parent >= 0 else None
