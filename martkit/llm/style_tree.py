"""Extract each page's main text with a site style tree.

See Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (KDD 2003).

The pages of a host are merged into one tree, whose nodes are label paths. Content repeated across
a site is boilerplate, so a node's importance depends on the entropy across pages of its
presentation (the sequence of its children) and its content (its text blocks). The tree is a table
with one row per node, built by aggregation; a whole site is never collected in one place.

Entropy can't detect reader comments, rotating ads or any boilerplate on a single-page site, so an
element's importance is also weighted by markup hints where they are available.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.batches import make_batch_udf
from martkit.llm.documents import string
from martkit.llm.dom import BOILERPLATE_TAGS, BOILERPLATE_WORDS, Node, Page
from martkit.llm.urls import url_host
from martkit.operators.joins import join
from martkit.sources.scratch import materialize, workspace

THRESHOLD = 0.35
# Decay factor, per additional style, for the share of a node's importance taken from its subtree.
ATTENUATION = 0.9
# Minimum share of a page's text that an article must contain, unless it is explicitly marked up.
ARTICLE_SHARE = 1 / 3
# Markup classes of a node: no hint, boilerplate, article text, or ambiguous (inside the article
# but with a name that is typical of boilerplate).
UNMARKED, FURNITURE, ARTICLE, DOUBTFUL = range(4)
MARKUP_WEIGHTS = {UNMARKED: 1.0, FURNITURE: 0.0, ARTICLE: 1.0, DOUBTFUL: 0.5}
# Boilerplate that differs on every page, so high entropy is not evidence of main content.
DYNAMIC_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts comment comments hidden promo replies reply "
    "sponsor sponsored".split()
)
# Scores for candidate article elements, from weakest to strongest.
NO_CLAIM, UNTITLED_MAIN, UNTITLED_ARTICLE, TITLED_MAIN, TITLED_ARTICLE = range(5)

OUTLINE_SCHEMA = (
    "layout bigint, fingerprint bigint, "
    "nodes array<struct<node bigint, parent int, mark int, is_title boolean>>, "
    "features array<struct<node bigint, is_style boolean, feature bigint, chars int, links int>>"
)
BLOCKS_SCHEMA = "layout bigint, blocks array<struct<place int, text string>>"
NODE_BYTES = 200


def site_style_tree(pages_df: DataFrame) -> DataFrame:
    """Build the style tree: one row of statistics per `node` (a hash of its host and path).

    `presentation` and `content` are entropies from 0 (identical on all its `pages`) to 1 (different
    on each, or seen once). Also returns the number of `styles`, the mean `chars` of the node's own
    text and that text's `link_share`. Pages of a host with identical trees and texts are
    deduplicated.
    """
    return _aggregate_outline_features(
        materialize(_parse_outlines(pages_df, use_markup=False))
    )


def extract_main_text(
    pages_df: DataFrame, threshold: float = THRESHOLD, use_markup: bool = True
) -> DataFrame:
    """Prune each page's low-importance subtrees and return `page_id`, `url`, `text` and `n_chars`.

    A subtree is pruned if its importance is below `threshold` times that of the page's main body
    of text. Anything outside the subtree containing both that body and the title is also pruned.
    If `use_markup` is false, boilerplate and article hints in the markup are ignored. In the
    remaining blocks, character references are decoded and whitespace is collapsed; the blocks are
    then joined with newlines.

    Returns one row per input row, even for null or duplicate IDs. Null or empty HTML yields empty
    text, and pages are never truncated. Pages without a host are treated as a single site. Other
    columns are ignored, and empty input yields an empty result.
    """
    keep_mask_udf = make_batch_udf(
        lambda trees: [
            _compute_keep_mask(nodes, threshold) for nodes in trees.to_pylist()
        ],
        "array<boolean>",
        lambda trees: NODE_BYTES * trees.value_lengths().to_numpy().astype(np.int64),
    )
    with workspace(pages_df.sparkSession) as store:
        outlines_df = store(_parse_outlines(pages_df, use_markup))
        # Pages with the same nodes share a layout, so pruning is computed once per layout.
        layouts_df = outlines_df.select("layout", "nodes").dropDuplicates(["layout"])
        nodes_df = layouts_df.select(
            "layout", F.posexplode("nodes").alias("place", "entry")
        )
        node_stats_df = join(
            nodes_df.select("layout", "place", "entry.*"),
            _aggregate_outline_features(outlines_df),
            "node",
        )
        node_struct = F.struct(
            "place", *node_stats_df.drop("layout", "place", "node").columns
        )
        keep_masks_df = materialize(
            node_stats_df.groupBy("layout")
            .agg(F.sort_array(F.collect_list(node_struct)).alias("nodes"))
            .select("layout", keep_mask_udf("nodes").alias("kept"))
        )
    parsed_df = pages_df.select(
        "page_id",
        "url",
        _parse(_extract_blocks, BLOCKS_SCHEMA, use_markup).alias("page"),
    )
    content_blocks = F.filter("blocks", lambda block: F.col("kept")[block["place"]])
    return (
        join(
            parsed_df.select("page_id", "url", "page.*"),
            keep_masks_df,
            "layout",
            "left",
        )
        .select(
            "page_id", "url", F.array_join(content_blocks["text"], "\n").alias("text")
        )
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def _parse(extract_fn, return_type: str, use_markup: bool) -> Column:
    def parse_pages(htmls: pa.Array, hosts: pa.Array) -> list[tuple]:
        pages = (Page(html or "") for html in htmls.to_pylist())
        return [
            extract_fn(
                page,
                host,
                (
                    _classify_nodes(page.nodes)
                    if use_markup
                    else [UNMARKED] * len(page.nodes)
                ),
            )
            for page, host in zip(pages, hosts.to_pylist(), strict=True)
        ]

    return make_batch_udf(parse_pages, return_type)(
        string("html"), url_host(F.col("url"))
    )


def _parse_outlines(pages_df: DataFrame, use_markup: bool) -> DataFrame:
    return pages_df.select(
        _parse(_build_outline, OUTLINE_SCHEMA, use_markup).alias("page")
    ).select("page.*")


def _aggregate_outline_features(outlines_df: DataFrame) -> DataFrame:
    deduplicated_df = outlines_df.select(
        "layout", "fingerprint", "features"
    ).dropDuplicates(["layout", "fingerprint"])
    uses, is_style = F.col("uses"), F.col("is_style")
    page_count = F.sum(F.when(is_style, uses))

    def entropy(condition: Column) -> Column:
        """Average -log(p) in base `page_count` over all occurrences, where p = uses / page_count."""
        mean_log_uses = F.sum(F.when(condition, uses * F.log(uses))) / F.sum(
            F.when(condition, uses)
        )
        return F.round(
            1 - F.coalesce(F.try_divide(mean_log_uses, F.log(page_count)), F.lit(0.0)),
            9,
        )

    return (
        deduplicated_df.select(F.inline("features"))
        .groupBy("node", "is_style", "feature")
        .agg(
            F.count("*").alias("uses"),
            *[F.sum(name).alias(name) for name in ("chars", "links")]
        )
        .groupBy("node")
        .agg(
            page_count.alias("pages"),
            F.count_if(is_style).alias("styles"),
            entropy(is_style).alias("presentation"),
            entropy(~is_style).alias("content"),
            (F.sum("chars") / page_count).alias("chars"),
            F.least(F.try_divide(F.sum("links"), F.sum("chars")), F.lit(1.0)).alias(
                "link_share"
            ),
        )
    )


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _layout_hash(page: Page, host: str, marks: list[int]) -> int:
    structure = [
        (node.parent.index, node.label, not node.texts) for node in page.nodes[1:]
    ]
    return _hash(repr((host, structure, marks)))


def _extract_blocks(page: Page, host: str, marks: list[int]) -> tuple:
    return _layout_hash(page, host, marks), page.blocks


def _build_outline(page: Page, host: str, marks: list[int]) -> tuple:
    nodes, features = [], []
    for node, mark in zip(page.nodes, marks, strict=True):
        parent_idx = node.parent.index if node.parent else -1
        key = _hash(node.label, nodes[parent_idx][0]) if node.parent else _hash(host)
        nodes.append((key, parent_idx, mark, node.tag == "h1"))
        char_count = sum(map(len, node.texts))
        features.append(
            (key, True, _hash(" ".join(node.style)), char_count, node.link_chars)
        )
        features += [
            (key, False, text_hash, 0, 0) for text_hash in set(map(_hash, node.texts))
        ]
    fingerprint = sum(feature[0] * feature[2] for feature in features) % 2**63
    return _layout_hash(page, host, marks), fingerprint, nodes, features


def _classify_nodes(nodes: list[Node]) -> list[int]:
    """Classify nodes by markup. If a page marks up its article, everything else is boilerplate."""
    char_counts = [sum(map(len, node.texts)) for node in nodes]
    contains_title = [node.tag in ("h1", "main") for node in nodes]
    for node in reversed(nodes[1:]):
        char_counts[node.parent.index] += char_counts[node.index]
        contains_title[node.parent.index] |= contains_title[node.index]

    marks, scores = [UNMARKED], [NO_CLAIM]
    for node in nodes[1:]:
        parent_mark = marks[node.parent.index]
        parent_score = scores[node.parent.index]
        has_title = contains_title[node.index]
        text_share = char_counts[node.index] / max(char_counts[0], 1)
        score = _article_score(node, has_title, text_share)
        is_article_header = has_title and parent_score > NO_CLAIM
        is_page_wrapper = has_title and (score > NO_CLAIM or text_share > 0.5)
        is_reply = (
            node.tag == "article" and not has_title and parent_score == TITLED_ARTICLE
        )
        if parent_mark == FURNITURE or is_reply:
            marks.append(FURNITURE)
        elif _is_boilerplate(node, is_article_header, is_page_wrapper):
            is_unambiguous = (
                node.tag in BOILERPLATE_TAGS
                or not DYNAMIC_BOILERPLATE_WORDS.isdisjoint(node.names)
            )
            marks.append(
                FURNITURE if is_unambiguous or parent_score == NO_CLAIM else DOUBTFUL
            )
        elif parent_mark == DOUBTFUL:
            marks.append(DOUBTFUL)
        else:
            inherits_article = (
                parent_mark == ARTICLE and not node.names and node.tag != "div"
            )
            marks.append(ARTICLE if score > NO_CLAIM or inherits_article else UNMARKED)
        scores.append(
            {FURNITURE: NO_CLAIM, DOUBTFUL: parent_score}.get(
                marks[-1], max(parent_score, score)
            )
        )
    best_score = max(scores)
    return [
        mark if score == best_score else FURNITURE for mark, score in zip(marks, scores)
    ]


def _article_score(node: Node, has_title: bool, text_share: float) -> int:
    """Score an element as an article candidate. Small untitled elements are ignored as teasers."""
    if not has_title and text_share < ARTICLE_SHARE:
        return NO_CLAIM
    if node.tag == "article":
        return TITLED_ARTICLE if has_title else UNTITLED_ARTICLE
    if node.tag == "main" or node.names == ("main",):
        return TITLED_MAIN if has_title else UNTITLED_MAIN
    return NO_CLAIM


def _is_boilerplate(node: Node, is_article_header: bool, is_page_wrapper: bool) -> bool:
    if "hidden" in node.names:
        return True
    if is_article_header:
        return False
    if node.tag in BOILERPLATE_TAGS:
        return not (node.tag == "form" and is_page_wrapper)
    return not is_page_wrapper and not BOILERPLATE_WORDS.isdisjoint(node.names)


def _node_importance(node: dict) -> float:
    """Return content entropy weighted by markup class, discounting link text in non-article nodes."""
    text_share = 1.0 if node["mark"] == ARTICLE else 1 - node["link_share"]
    return MARKUP_WEIGHTS[node["mark"]] * node["content"] * text_share


def _resolve_ambiguous_node(node: dict, threshold: float) -> dict:
    """Reclassify an ambiguous node as boilerplate unless its text varies across multiple pages."""
    if node["mark"] == DOUBTFUL and (
        node["pages"] < 2 or _node_importance(node) < threshold
    ):
        return node | {"mark": FURNITURE}
    return node


def _compute_keep_mask(nodes: list[dict], threshold: float) -> list[bool]:
    """Return a layout's keep mask by scoring subtrees bottom-up, then pruning them top-down."""
    nodes = [_resolve_ambiguous_node(node, threshold) for node in nodes]
    node_scores = [_node_importance(node) for node in nodes]
    char_counts = [0 if node["mark"] == FURNITURE else node["chars"] for node in nodes]
    # A small bonus for length identifies the body even when all pages are near-duplicates.
    body_idx = max(
        range(len(nodes)), key=lambda i: char_counts[i] * (node_scores[i] + 0.05)
    )
    weights = [length * score for length, score in zip(char_counts, node_scores)]
    is_protected = [
        i == body_idx or node["mark"] == ARTICLE for i, node in enumerate(nodes)
    ]
    contains_title = [
        node["is_title"] and node_scores[i] > threshold for i, node in enumerate(nodes)
    ]
    subtree_scores = [0.0] * len(nodes)
    for i, node in reversed(list(enumerate(nodes))[1:]):
        if char_counts[i]:
            attenuation = ATTENUATION ** (node["styles"] - 1)
            subtree_scores[i] = attenuation * weights[i] / char_counts[i]
            subtree_scores[i] += (1 - attenuation) * node["presentation"]
        char_counts[node["parent"]] += char_counts[i]
        weights[node["parent"]] += char_counts[i] * subtree_scores[i]
        is_protected[node["parent"]] |= is_protected[i]
        contains_title[node["parent"]] |= contains_title[i]

    # The article is the smallest subtree with both body and title, unless that is only an intro.
    article_root = body_idx
    while article_root and not (
        contains_title[article_root]
        and weights[article_root] >= ARTICLE_SHARE * weights[0]
    ):
        article_root = nodes[article_root]["parent"]
    if any(node["mark"] == ARTICLE for node in nodes):
        article_root = 0

    min_score = threshold * node_scores[body_idx]
    is_retained = [article_root == 0]
    for i, node in list(enumerate(nodes))[1:]:
        is_important = is_protected[i] or subtree_scores[i] >= min_score
        is_retained.append(
            i == article_root or is_retained[node["parent"]] and is_important
        )
    return [
        is_retained[i] and node["mark"] != FURNITURE and node_scores[i] >= min_score
        for i, node in enumerate(nodes)
    ]
