"""Main-text extraction with site style trees (Yi, Liu and Li 2003).

Each host's pages are merged into one tree by element path. Nodes whose text or layout is constant across pages are
treated as boilerplate, and nodes that vary as content. The merge runs as two aggregations over hashes, so even a very
large host is distributed across the cluster. The full tree is never collected: pages with the same node set share a
`shape` hash, and each shape is joined only to the importance scores of its own nodes.
"""

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.corpus import null_to_empty, use_small_batches
from slotcast.llm.dom import Page, hash_text
from slotcast.llm.joins import BROADCAST_KEYS, Salting, salted_join, materialize
from slotcast.llm.page_pruning import NodeImportance, extract_article_text
from slotcast.llm.urls import extract_host

# Subtrees with an importance score below this threshold are pruned.
MIN_IMPORTANCE = 0.5
# The entropy log base is the node's page count, clamped to this range: text on two pages may be a reposted
# article, while text on sixteen pages is boilerplate even on a large site.
MIN_BASE, MAX_BASE = 4, 16

_OUTLINE = (
    "story long, shape long, nodes array<long>, layouts int, features array<long>"
)


def extract_main_text(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Extract each page's article text, removing site boilerplate, adverts, forms and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank
    line. Null or empty HTML yields an empty string. Long or deeply nested pages are not truncated. Duplicate pages
    count once in the site style tree. A page with no host, or the only page on its host, is pruned using only its
    own markup.

    Returns `page_id, url, text` with one row per input row, including null and duplicate ids. Empty input gives an
    empty result. Other columns are ignored.
    """

    @F.arrow_udf("long")
    def hash_shapes(html: pa.Array) -> pa.Array:
        return pa.array(
            [_hash_page_shape(page) for page in _parse_pages(html)], pa.int64()
        )

    @F.arrow_udf("string")
    def remove_boilerplate(html: pa.Array, trees: pa.Array) -> pa.Array:
        texts = []
        for page, tree in zip(_parse_pages(html), trees):
            entries = (
                zip(*(field.to_pylist() for field in tree.values.flatten()))
                if tree.is_valid
                else []
            )
            importance_by_node = {
                node: NodeImportance(*importance) for node, *importance in entries
            }
            texts.append(extract_article_text(page, importance_by_node, min_importance))
        return pa.array(texts, pa.string())

    trees = _trees_by_shape(_build_outlines(pages))
    with_shape = _with_host(pages).withColumn("shape", hash_shapes("html"))
    join_keys = ["host", "shape"]
    salt_by = F.struct("page_id", "url")
    # Nodes repeat across a host's shapes and compress very well, so on-disk size underestimates the broadcast size.
    if (trees.agg(F.sum(F.size("tree"))).first()[0] or 0) <= BROADCAST_KEYS:
        with_trees = salted_join(with_shape, trees, join_keys, "pages", salt_by, "left")
    else:
        with_trees = Salting.of(trees, join_keys, "pages").join(
            with_shape, trees, salt_by, "left", hint="merge"
        )
    return with_trees.select(
        "page_id", "url", remove_boilerplate("html", "tree").alias("text")
    )


def build_site_style_trees(pages: DataFrame) -> DataFrame:
    """Compute importance scores for nodes that appear on more than one distinct page of a host.

    Returns `host, node, seen, content, presentation, layouts`, where `seen` is the number of pages with the node.
    `presentation` is the entropy of the node's `layouts` (child sequences) across those pages. `content` is 1 minus
    the mean entropy of each of its texts' distribution over those pages.
    """
    return _shared_nodes(_build_outlines(pages))


def _build_outlines(pages: DataFrame) -> DataFrame:
    pages_with_host = _with_host(pages).filter("host != ''").select("host", "html")
    return materialize(
        pages_with_host.mapInArrow(_outline_pages, f"host string, {_OUTLINE}")
    )


def _trees_by_shape(outlines: DataFrame) -> DataFrame:
    """Return `host, shape, pages, tree`: each shape's page count and its subset of the host's style tree."""
    node_stats = materialize(_shared_nodes(outlines))
    page_nodes = outlines.select(
        "host", "shape", F.expr("sort_array(slice(nodes, 1, layouts)) AS nodes")
    )
    shapes = page_nodes.groupBy("host", "shape", "nodes").agg(
        F.count("*").alias("pages")
    )
    shape_nodes = shapes.select(
        "host", "shape", "pages", F.explode("nodes").alias("node")
    )
    scored_nodes = salted_join(
        shape_nodes, node_stats, ["host", "node"], "seen", "shape", "left"
    )
    entry = F.when(F.col("seen").isNotNull(), F.struct("node", *NodeImportance._fields))
    return materialize(
        scored_nodes.groupBy("host", "shape", "pages").agg(
            F.collect_list(entry).alias("tree")
        )
    )


def _shared_nodes(outlines: DataFrame) -> DataFrame:
    canonical_outline = F.min(F.struct("nodes", "layouts", "features")).alias("outline")
    deduplicated = materialize(
        outlines.groupBy("host", "story")
        .agg(canonical_outline)
        .select("host", "outline.*")
    )
    features = deduplicated.select("*", F.posexplode("nodes").alias("k", "node"))
    feature_counts = features.groupBy(
        "host", "node", F.expr("k < layouts AS is_layout"), F.expr("features[k]")
    ).count()
    node_stats = feature_counts.groupBy("host", "node").agg(
        F.expr("sum(count) FILTER (WHERE is_layout) AS seen"),
        F.expr("sum(count * ln(count)) FILTER (WHERE is_layout) AS layout_logs"),
        F.expr("int(least(count_if(is_layout), 1000000)) AS layouts"),
        F.expr(
            f"avg(ln(least(count, {MAX_BASE}))) FILTER (WHERE NOT is_layout) AS text_spread"
        ),
    )
    return node_stats.filter("seen > 1").selectExpr(
        "host",
        "node",
        "seen",
        f"1 - nvl(text_spread, 0) / ln(least(greatest(seen, {MIN_BASE}), {MAX_BASE})) AS content",
        "1 - layout_logs / seen / ln(seen) AS presentation",
        "layouts",
    )


def _with_host(pages: DataFrame) -> DataFrame:
    use_small_batches(pages.sparkSession)
    html = null_to_empty("html").cast("binary").alias("html")
    return pages.select(
        "page_id", "url", extract_host(F.col("url")).alias("host"), html
    )


def _parse_pages(html: pa.Array) -> Iterator[Page]:
    return (Page(source.as_py().decode(errors="replace")) for source in html)


def _outline_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hash_list = pa.list_(pa.int64())
    schema = pa.schema(
        {
            "story": pa.int64(),
            "shape": pa.int64(),
            "nodes": hash_list,
            "layouts": pa.int32(),
            "features": hash_list,
        }
    )
    for batch in batches:
        outlines = pa.RecordBatch.from_pylist(
            [_outline_page(page) for page in _parse_pages(batch["html"])], schema
        )
        yield outlines.add_column(0, "host", batch["host"])


def _outline_page(page: Page) -> dict:
    """Build a page's (node, feature) pairs: one layout hash per node first, then each node's distinct text hashes.

    `story` is the deduplication key, a hash of the page's titles and its longest block.
    """
    layouts = {
        element.node: (
            hash_text(
                ",".join(
                    label
                    for label, _ in groupby(child.label for child in element.children)
                )
            )
            if element.children
            else 0
        )
        for element in page.elements
    }
    pairs = [
        *layouts.items(),
        *{(block.element.node, hash_text(block.text)) for block in page.blocks},
    ]
    titles = [block.text for block in page.blocks if block.element.tag in ("h1", "h2")]
    dedup_key = hash_text(
        "\n".join(
            [*titles, max((block.text for block in page.blocks), key=len, default="")]
        )
    )
    nodes, features = zip(*pairs)
    return {
        "story": dedup_key,
        "shape": _hash_page_shape(page),
        "nodes": nodes,
        "layouts": len(layouts),
        "features": features,
    }


def _hash_page_shape(page: Page) -> int:
    return hash_text(str(sorted({element.node for element in page.elements})))
