"""Main-text extraction with a site style tree (Yi, Liu and Li, KDD 2003).

The layout trees of all pages of a host are merged by node key. A node with the same text on many pages has high
entropy across those pages and low importance; a node whose text and child structure vary has high importance.
Low-importance subtrees are then pruned from each page.

The merge uses two aggregations with partial sums, so a host with a third of all pages causes no skew. Pruning
runs once per distinct layout, and only the resulting keep masks are joined back to the text.

Entropy cannot distinguish rotating adverts or reader comments from an article, and gives no signal for a host
with one page. Markup is therefore also used to down-weight asides, links and text outside the article.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    avg,
    ceil,
    col,
    collect_list,
    count,
    get,
    inline,
    length,
    lit,
    ln,
    log1p,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillwatch.llm.batches import to_utf8_bytes, with_computed_columns
from tillwatch.llm.page_layout import parse_layout
from tillwatch.operators.joins import join_lookup
from tillwatch.runtime import materialize, new_scratch_path, register_pickle_by_value

register_pickle_by_value(__name__)

# A subtree is pruned if its importance is below this fraction of the importance of the page's main content.
IMPORTANCE_THRESHOLD = 0.4
# For a node with s styles, child importance has weight ATTENUATION ** (s - 1) and presentation has the remainder.
ATTENUATION = 0.9
OUTSIDE_ARTICLE_WEIGHT = 0.25

_PARSED_SCHEMA = (
    "nodes array<struct<node: bigint, parent: int, style: bigint, aside: boolean, in_article: boolean, "
    "n_chars: bigint, n_link_chars: bigint>>, blocks array<struct<number: int, feature: bigint, text: string>>"
)


def extract_main_text(
    pages: DataFrame,
    threshold: float = IMPORTANCE_THRESHOLD,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return one row per page with `page_id`, `url` and `text` (the retained blocks in order, joined by newlines).

    Character references are decoded and whitespace within a block is collapsed to one space. A null page, or one
    containing only asides, yields empty text. A page whose URL has no host is scored independently.
    Pages that are all duplicates of each other keep their content, since importance is relative within a page.
    """
    parsed_df = parse_pages(pages, key, url, html)
    masks_df = materialize(
        _prune_layouts(parsed_df, build_site_style_tree(parsed_df), threshold)
    )
    mean_nodes = masks_df.agg(zeroifnull(ceil(avg(F.size("kept"))))).first()[0]
    joined_df = join_lookup(
        parsed_df, masks_df, ["layout"], row_bytes=96 + 2 * mean_nodes
    )
    main_blocks = F.filter("blocks", lambda block: col("kept")[block["number"]])
    return joined_df.select(
        "page_id", "url", array_join(main_blocks["text"], "\n").alias("text")
    )


def parse_pages(
    pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Parse each page once into `site`, `layout`, `nodes` and `blocks`, persisted to the shared scratch folder."""
    spark = pages.sparkSession
    raw_df = pages.select(
        col(key).alias("page_id"),
        col(url).cast("string").alias("url"),
        to_utf8_bytes(html).alias("html"),
    )

    def parse_batch(values: pa.Array) -> list[tuple]:
        return list(
            zip(
                *(
                    parse_layout(page.decode(errors="replace"))
                    for page in values.to_pylist()
                )
            )
        )

    host = lower(
        regexp_extract(
            "url",
            r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)",
            1,
        )
    )
    site = when(host != "", xxhash64(host)).otherwise(
        xxhash64("page_id", "url", "blocks.feature")
    )
    has_text = transform("nodes.n_chars", lambda n_chars: n_chars > 0)
    layout = xxhash64("site", "nodes.node", "nodes.aside", "nodes.in_article", has_text)
    parsed_df = with_computed_columns(
        raw_df, col("html"), _PARSED_SCHEMA, parse_batch
    ).drop("html")
    parsed_df = parsed_df.withColumn("site", site).withColumn("layout", layout)

    scratch_path = new_scratch_path(spark, "pages")
    parsed_df.write.parquet(scratch_path, compression="zstd")
    return spark.read.parquet(scratch_path)


def build_site_style_tree(parsed_df: DataFrame) -> DataFrame:
    """Return one row per `site` and `node`, with `presentation` and `content` importance scores from 0 to 1.

    Entropies use the node's page count plus one as the log base, so a node seen once has full content importance
    and a few matching pages count as weaker evidence than many.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_pages", "n_chars", "n_link_chars")
    ]
    occurrences_df = parsed_df.select("site", inline("nodes")).withColumn(
        "n_pages", lit(1)
    )
    styles_df = occurrences_df.groupBy("site", "node", "style").agg(*sum_exprs)
    nodes_df = styles_df.groupBy("site", "node").agg(
        *sum_exprs,
        count("*").alias("n_styles"),
        F.sum(col("n_pages") * ln("n_pages")).alias("style_agreement")
    )

    block_features = transform(
        "blocks",
        lambda block: struct(
            col("nodes")[block["number"]]["node"].alias("node"),
            block["feature"].alias("feature"),
            length(block["text"]).alias("weight"),
        ),
    )
    features_df = parsed_df.select(
        "site", sort_array(block_features).alias("features")
    ).select(
        "site",
        inline(
            F.filter(
                "features",
                lambda feature, i: ~feature.eqNullSafe(get("features", i - 1)),
            )
        ),
    )
    counts_df = features_df.groupBy("site", "node", "feature").agg(
        count("*").alias("n"), F.sum("weight").alias("weight")
    )
    repeated_by_node = counts_df.filter(col("n") > 1).groupBy("site", "node")
    entropy_df = repeated_by_node.agg(
        F.sum(col("weight") * ln("n")).alias("text_entropy")
    )

    log_base = log1p("n_pages")
    return nodes_df.join(entropy_df, ["site", "node"], "left").select(
        "site",
        "node",
        "n_pages",
        "n_styles",
        (col("n_chars") / col("n_pages")).alias("mean_chars"),
        zeroifnull(try_divide("n_link_chars", "n_chars")).alias("link_share"),
        F.round(
            (ln("n_pages") - col("style_agreement") / col("n_pages")) / log_base, 9
        ).alias("presentation"),
        F.round(
            1 - zeroifnull(try_divide("text_entropy", "n_chars")) / log_base, 9
        ).alias("content"),
    )


def prune(nodes: Sequence[Mapping], threshold: float) -> list[bool]:
    """Return a keep mask for one layout's nodes, which must be ordered parents first and include style tree stats."""
    direct_scores, text_sizes = _compute_direct_importance(nodes)
    main_idx = max(
        range(len(nodes)), key=lambda idx: direct_scores[idx] * text_sizes[idx]
    )
    cutoff = threshold * direct_scores[main_idx]

    composite_scores = [0.0] * len(nodes)
    weighted_sums = [score * size for score, size in zip(direct_scores, text_sizes)]
    for idx, node in reversed(list(enumerate(nodes))):
        subtree_score = weighted_sums[idx] / text_sizes[idx] if text_sizes[idx] else 0.0
        subtree_weight = ATTENUATION ** (node["n_styles"] - 1)
        composite_scores[idx] = (
            subtree_weight * subtree_score + (1 - subtree_weight) * node["presentation"]
        )
        if idx:
            weighted_sums[node["parent"]] += composite_scores[idx] * text_sizes[idx]
            text_sizes[node["parent"]] += text_sizes[idx]

    keep_mask = [False] * len(nodes)
    while main_idx >= 0:
        keep_mask[main_idx], main_idx = True, nodes[main_idx]["parent"]
    for idx, node in enumerate(nodes):
        keep_mask[idx] = keep_mask[idx] or (
            keep_mask[node["parent"]] and composite_scores[idx] >= cutoff
        )
    return [
        keep and score > 0 and score >= cutoff
        for keep, score in zip(keep_mask, direct_scores)
    ]


def _compute_direct_importance(
    nodes: Sequence[Mapping],
) -> tuple[list[float], list[float]]:
    """Return the importance and size of the text directly within each node. Both are zero inside asides."""
    aside_mask = []
    for node in nodes:
        aside_mask.append(
            node["aside"] or (node["parent"] >= 0 and aside_mask[node["parent"]])
        )
    text_sizes = [
        node["mean_chars"] if node["has_text"] and not is_aside else 0.0
        for node, is_aside in zip(nodes, aside_mask)
    ]
    has_article = any(
        node["in_article"] and size for node, size in zip(nodes, text_sizes)
    )
    outside_weight = OUTSIDE_ARTICLE_WEIGHT if has_article else 1
    direct_scores = [
        (
            node["content"]
            * (1 - node["link_share"])
            * (1 if node["in_article"] else outside_weight)
            if size
            else 0.0
        )
        for node, size in zip(nodes, text_sizes)
    ]
    return direct_scores, text_sizes


def _prune_layouts(
    parsed_df: DataFrame, style_tree_df: DataFrame, threshold: float
) -> DataFrame:
    """Return one row per distinct `layout`, with a per-node keep mask in `kept`."""
    layout_nodes = transform(
        "nodes",
        lambda node: node.withField("has_text", node["n_chars"] > 0).dropFields(
            "style", "n_chars", "n_link_chars"
        ),
    )
    layouts_df = parsed_df.select(
        "layout", "site", layout_nodes.alias("shape")
    ).distinct()
    nodes_df = layouts_df.select(
        "layout", "site", posexplode("shape").alias("number", "it")
    ).select("*", "it.*")
    scored_df = join_lookup(nodes_df.drop("it"), style_tree_df, ["site", "node"])
    node_struct = struct(
        "number",
        *(
            name
            for name in scored_df.columns
            if name not in ("number", "layout", "site", "node")
        )
    )

    @arrow_udf("array<boolean>")
    def compute_keep_masks(trees: pa.Array) -> pa.Array:
        return pa.array(
            [prune(tree.as_py(), threshold) for tree in trees], pa.list_(pa.bool_())
        )

    trees_df = scored_df.groupBy("layout").agg(
        sort_array(collect_list(node_struct)).alias("nodes")
    )
    return trees_df.select("layout", compute_keep_masks("nodes").alias("kept"))
