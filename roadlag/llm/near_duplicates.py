"""Find and cluster near-duplicate documents with an exact grouped prefix-filter join (Bouros et al., 2012).

When shingles are sorted by ascending frequency, two similar sets must share a shingle within their
short prefixes. Sets with the same size and prefix form one group. Group pairs are pruned by the position
of their shared prefix shingle before being expanded into member pairs and verified.

Thousands of near duplicates still produce millions of edges, nearly all redundant for connectivity.
When only connected components are needed, members are first verified against a few hubs, and the full
join then skips pairs that are already connected. The components are identical to those of the full graph.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by, struct

from roadlag.functions import exprs
from roadlag.llm.shingles import compute_shingle_sets
from roadlag.llm.sieve import apply_bloom_filter
from roadlag.llm.tables import KEY_COLUMNS, build_key_exprs, to_keyed_rows, settle
from roadlag.operators.components import component_labels
from roadlag.operators.skew import lookup
from roadlag.storage.paths import scratch_scope

# The prefilter counts frequencies on a sample of shingles. The sample fraction is this margin times (1 - threshold).
PREFILTER_MARGIN = 1.6

# Before the full join, each group is compared with the hubs of this many of its rarest shingles.
HUB_SHINGLES = 3

PARITY_WORDS = 8


@dataclass(frozen=True)
class _Threshold:
    """A minimum Jaccard similarity, with SQL expression builders that use exact integer arithmetic."""

    ratio: Fraction

    @classmethod
    def of(cls, threshold: float) -> "_Threshold":
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        return cls(Fraction(threshold).limit_denominator(10**6))

    def spare(self, size: str) -> str:
        """Return SQL for the maximum number of a set's shingles that can be missing from a similar set."""
        return f"({size} * {self.ratio.denominator - self.ratio.numerator} div {self.ratio.denominator})"

    def largest_partner(self, overlap: str, size: str) -> str:
        """Return SQL for the maximum size of a set similar to one of `size` shingles, given their `overlap`."""
        return f"({overlap} * {self.ratio.denominator + self.ratio.numerator} div {self.ratio.numerator} - {size})"

    def reached(self, overlap: str, sizes: str = "a.size + b.size") -> str:
        """Return a SQL predicate that checks whether two sets with this overlap and total size meet the threshold."""
        return f"({overlap}) * {self.ratio.denominator + self.ratio.numerator} >= ({sizes}) * {self.ratio.numerator}"


class JaccardJoinResult(NamedTuple):
    """Classes of documents with identical shingle sets, identified by minimum doc_id, and the edges between them.

    `documents` has doc_id, n_shingles, class_id and n_links (the number of other similar rows, including duplicates).
    `links` has one row per similar pair, with class_id, other_class_id (the greater id), n_common and similarity.
    """

    documents: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> JaccardJoinResult:
    """Find all pairs of (doc_id, text) rows whose `width`-word shingle sets meet the Jaccard `threshold`.

    Exact duplicates add no pairs, but n distinct near duplicates of one text produce about n * n / 2 edges, and all
    are returned. For deduplication, `near_duplicate_components` needs far fewer.

    A null or blank text forms its own class with no edges. Long texts are not truncated. Repeated rows count as
    exact duplicates. Rows that share an id are not merged, and a class with only null ids has a null class_id.
    Other columns are ignored, and empty input returns no rows.
    """
    limit = _Threshold.of(threshold)
    rows, nodes, members = _build_shingle_index(docs, width, limit)
    classes, edges = _link_duplicate_classes(rows, nodes, members, limit)
    return JaccardJoinResult(
        lookup(rows.drop("shingles"), classes, ["digest"], "left").selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(class.id, doc_id) AS class_id",
            "coalesce(n_links, 0) AS n_links",
        ),
        edges.selectExpr("*", "array_sort(array(a.id, b.id)) AS ids").selectExpr(
            "ids[0] AS class_id", "ids[1] AS other_class_id", "n_common", "similarity"
        ),
    )


def near_duplicate_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Assign each (doc_id, text) row to a connected component of near duplicates.

    Returns doc_id, n_shingles, component_id, component_size, linked_to, is_first and the key columns.
    Documents share an edge if their `width`-word shingle sets have a Jaccard similarity of at least `threshold`.
    component_id is the component's minimum doc_id, and is_first marks one row with that id. linked_to is the
    doc_id of one verified neighbour, as evidence of the match, or null if the row has no neighbours.

    Null and blank texts have no shingles and match nothing. Long texts are not truncated. Repeated
    rows count as exact duplicates, rows that share an id are not merged, and null ids sort last.
    Other columns are ignored, and empty input returns no rows.
    """
    limit = _Threshold.of(threshold)
    rows, nodes, members = _build_shingle_index(docs, width, limit)
    labels, edges = _find_connected_components(members, limit)
    neighbours = (
        edges.selectExpr(
            "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
        )
        .groupBy("node")
        .agg(F.min("neighbour").alias("neighbour"))
        .transform(
            lookup,
            nodes.selectExpr("node AS neighbour", "first_id AS similar_id"),
            ["neighbour"],
        )
    )
    classes = (
        nodes.join(labels, "node", "left")
        .join(neighbours, "node", "left")
        .drop(*KEY_COLUMNS)
    )
    labelled_rows = lookup(
        rows.drop("shingles"), classes, ["digest"], "left"
    ).selectExpr(
        "doc_id",
        *KEY_COLUMNS,
        "row_id",
        "size",
        "coalesce(label, node, row_id) AS label",
        "IF(row_id != node, first_id, IF(last.row_id != node, last.doc_id, similar_id)) AS linked_to",
    )
    labelled_rows = settle(labelled_rows, "placed")
    components = labelled_rows.groupBy("label").agg(
        *exprs("min(doc_id) AS component_id", "count(*) AS component_size"),
        min_by("row_id", struct(*KEY_COLUMNS, "row_id")).alias("first_row"),
    )
    return lookup(labelled_rows, components, ["label"]).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "component_id",
        "component_size",
        "linked_to",
        "row_id = first_row AS is_first",
        *KEY_COLUMNS,
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep exactly one copy of each component's first row, preserving all input columns regardless of name."""
    with scratch_scope():
        duplicates = near_duplicate_components(docs, width, threshold).filter(
            "component_size > 1"
        )
        key_stats = duplicates.groupBy(*KEY_COLUMNS).agg(
            *exprs("any(is_first) AS stays", "count(*) AS n_rows")
        )
        # Materialize only dropped or repeated keys, so that only repeated rows need to go through dropDuplicates.
        affected_keys = settle(
            key_stats.filter("NOT stays OR n_rows > 1").drop("n_rows"),
            "copies",
            outlives_scope=True,
        )
    rows = to_keyed_rows(docs)
    deduplicated = rows.join(affected_keys, KEY_COLUMNS, "left_anti")
    if not (repeated_keys := affected_keys.filter("stays")).isEmpty():
        deduplicated = deduplicated.unionByName(
            rows.join(repeated_keys, KEY_COLUMNS, "left_semi").dropDuplicates(
                KEY_COLUMNS
            )
        )
    return deduplicated.select("row.*")


def _build_shingle_index(
    docs: DataFrame, width: int, limit: _Threshold
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all rows with their set size and digest, the candidate sets, and those sets grouped by prefix."""
    texts = docs.selectExpr("doc_id", *build_key_exprs(), "text")
    rows = compute_shingle_sets(texts, width, PREFILTER_MARGIN * (1 - limit.ratio))
    rows = settle(
        rows.selectExpr("*", "monotonically_increasing_id() AS row_id"), "shingles"
    )
    nodes = settle(_find_candidate_sets(rows, limit), "sets")
    candidate_texts = apply_bloom_filter(
        texts, nodes, "xxhash64(doc_key, text_key)"
    ).join(nodes.select(*KEY_COLUMNS, "node"), KEY_COLUMNS)
    shingle_sets = settle(
        compute_shingle_sets(
            candidate_texts.dropDuplicates(KEY_COLUMNS).select("node", "text"), width
        ),
        "sets",
    )
    return rows, nodes, settle(_group_by_prefix(shingle_sets, limit), "groups")


def _find_candidate_sets(rows: DataFrame, limit: _Threshold) -> DataFrame:
    """Return the digest, first row (node, key, id) and last row of each distinct set that may have a match.

    A set has no exact or near duplicate if every shingle in its prefix is unique to its row. Counting only the low
    hashes is enough to rule out most documents. The rest are then processed with their full shingle sets.
    """
    unique_counts = (
        rows.selectExpr("row_id", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(*exprs("min(row_id) AS row_id", "count(*) AS n_rows"))
        .filter("n_rows = 1")
        .groupBy("row_id")
        .agg(expr("count(*) AS n_unique"))
    )
    return (
        rows.join(unique_counts, "row_id", "left")
        .filter(f"size > 0 AND coalesce(n_unique, 0) <= {limit.spare('size')}")
        .groupBy("digest")
        .agg(
            F.min(
                struct(*exprs("row_id AS node", *KEY_COLUMNS, "doc_id AS first_id"))
            ).alias("first"),
            F.max(struct("row_id", "doc_id")).alias("last"),
        )
        .select("digest", "first.*", "last")
    )


def _group_by_prefix(shingle_sets: DataFrame, limit: _Threshold) -> DataFrame:
    """Return each set's size, n_unique, shared shingles (rarest first), prefix, group and parity bitmap.

    Unique shingles sort first and cannot match, so only their count is kept. The Hamming distance between two
    parity bitmaps is a lower bound on the size of the sets' symmetric difference (Sandes et al., 2020).
    """
    postings = shingle_sets.selectExpr("node", "size", "explode(shingles) AS shingle")
    frequencies = settle(
        postings.groupBy("shingle").count().filter("count > 1"), "frequencies"
    )
    parity_expr = ", ".join(
        f"bit_xor(IF(shiftright(shingle, 6) % {PARITY_WORDS} = {word}, shiftleft(1L, int(shingle & 63)), 0))"
        for word in range(PARITY_WORDS)
    )
    return (
        postings.join(frequencies, "shingle")
        .repartition("node")
        .groupBy("node", "size")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(count, shingle))).shingle AS shared",
                f"array({parity_expr}) AS parity",
            )
        )
        .selectExpr("*", "size - size(shared) AS n_unique")
        .filter(f"n_unique <= {limit.spare('size')}")
        .selectExpr(
            "*",
            f"slice(shared, 1, int({limit.spare('size')} + 1 - n_unique)) AS prefix",
        )
        .selectExpr("*", "xxhash64(size, prefix) AS group")
    )


def _build_postings(members: DataFrame) -> DataFrame:
    """Build an inverted index of group prefixes, with each shingle's position (`place`) and suffix length (`rest`)."""
    groups = members.groupBy("group", "size", "n_unique", "prefix").agg(
        F.min("node").alias("centre")
    )
    return (
        settle(groups, "prefixes")
        .selectExpr("*", "posexplode(prefix) AS (place, shingle)")
        .selectExpr(
            "* EXCEPT (prefix)",
            "size - n_unique - place AS rest",
            "get(prefix, place - 1) AS previous",
        )
    )


def _link_duplicate_classes(
    rows: DataFrame, nodes: DataFrame, members: DataFrame, limit: _Threshold
) -> tuple[DataFrame, DataFrame]:
    """Return the digest, node, class and n_links of each candidate set, and all edges between those sets."""
    singletons = members.selectExpr(
        "node", "group", "size", "n_unique", "parity", "node AS label"
    )
    pairs = _member_pairs(
        singletons,
        _find_candidate_group_pairs(singletons, _build_postings(members), limit),
        limit,
    )
    pairs = pairs.selectExpr(
        "least(node, neighbour) AS node", "greatest(node, neighbour) AS neighbour"
    ).distinct()
    classes = rows.groupBy("digest").agg(
        expr("struct(min(doc_id) AS id, count(*) AS n_rows) AS class")
    )
    classes = settle(nodes.select("digest", "node").join(classes, "digest"), "classes")
    edges = (
        _verify_pairs(pairs, members, limit)
        .transform(lookup, classes.selectExpr("node", "class AS a"), ["node"])
        .transform(
            lookup, classes.selectExpr("node AS neighbour", "class AS b"), ["neighbour"]
        )
        .transform(settle, "links")
    )
    endpoints = edges.selectExpr(
        "stack(2, node, b.n_rows, neighbour, a.n_rows) AS (node, n_rows)"
    )
    classes = classes.join(
        endpoints.groupBy("node").agg(expr("sum(n_rows) AS n_similar")), "node", "left"
    )
    n_links_expr = "class.n_rows - 1 + coalesce(n_similar, 0) AS n_links"
    return classes.selectExpr("digest", "node", "class", n_links_expr), edges


def _find_connected_components(
    members: DataFrame, limit: _Threshold
) -> tuple[DataFrame, DataFrame]:
    """Return the component label of each connected node, and the verified edges that connect each component."""

    def find_edges(pairs: DataFrame) -> DataFrame:
        return settle(
            _verify_pairs(pairs, members, limit).select("node", "neighbour"), "links"
        )

    postings = _build_postings(members)
    hub_edges = find_edges(_hub_pairs(members, postings, limit))
    labelled = members.join(component_labels(hub_edges), "node", "left").selectExpr(
        "node", "group", "size", "n_unique", "parity", "coalesce(label, node) AS label"
    )
    labelled = settle(labelled, "labelled")
    cross_component_edges = find_edges(
        _member_pairs(
            labelled, _find_candidate_group_pairs(labelled, postings, limit), limit
        )
    )
    return component_labels(
        labelled.selectExpr("node", "label AS neighbour").union(cross_component_edges)
    ), hub_edges.union(cross_component_edges)


def _hub_pairs(members: DataFrame, postings: DataFrame, limit: _Threshold) -> DataFrame:
    """Pair each member with its group's representative (`centre`) and with the hubs of its rarest shingles.

    A shingle's hub is the representative with the fewest unique shingles, out of those that have it among their rarest.
    """
    rarest_postings = postings.filter(f"place < {HUB_SHINGLES}")
    hubs = rarest_postings.groupBy("shingle").agg(
        expr(
            "min(struct(n_unique, xxhash64(shingle, centre) AS lot, centre, size, rest)) AS b"
        )
    )
    positional_filter = limit.reached("least(rest, b.rest)", "size + b.size")
    representatives = (
        lookup(rarest_postings, hubs, ["shingle"])
        .selectExpr(
            "group",
            f"explode(array(centre, IF({positional_filter}, b.centre, centre))) AS neighbour",
        )
        .distinct()
    )
    return (
        members.select("group", "node")
        .join(representatives, "group")
        .filter("node != neighbour")
    )


def _find_candidate_group_pairs(
    labelled: DataFrame, postings: DataFrame, limit: _Threshold
) -> DataFrame:
    """Return the group pairs (a, b), including self-pairs, that may contain an edge between components.

    A match is skipped if both groups also share the previous shingle, since the pair was already considered there.
    """
    return (
        _meetings(labelled, postings, limit)
        .filter(
            "(a.is_mixed OR b.is_mixed OR a.label != b.label) AND (a.group <= b.group OR NOT b.seeks)"
        )
        .filter(
            f"(a.previous = b.previous) IS NOT TRUE AND {limit.reached('least(a.rest, b.rest)')}"
        )
        .selectExpr("struct(a.group, a.label) AS a", "struct(b.group, b.label) AS b")
        .distinct()
    )


def _meetings(labelled: DataFrame, postings: DataFrame, limit: _Threshold) -> DataFrame:
    """Self-join postings on shingle and return the pairs (a, b) that need to be compared.

    Each group takes the most common `label` of its members, and each shingle's postings are blocked by label.
    Groups entirely within the largest block are left off the probe side. The rest are checked against each block's
    bounds, and joined to its postings only if those bounds allow a match. This avoids pairing dissimilar blocks.
    """
    group_labels = (
        labelled.groupBy("group", "label")
        .count()
        .groupBy("group")
        .agg(
            *exprs(
                "max(struct(count, label)).label AS label", "count(*) > 1 AS is_mixed"
            )
        )
    )
    postings = settle(
        lookup(postings, group_labels, ["group"]).drop("place", "centre", "n_unique"),
        "postings",
    )
    block_stats = postings.groupBy("shingle", "label", "is_mixed").agg(
        *exprs(
            "count(*) AS count",
            "min(size) AS least_size",
            f"max({limit.largest_partner('rest', 'size')}) AS reach",
            "IF(count(previous) = count(*) AND min(previous) = max(previous), min(previous), NULL) AS previous",
        )
    )
    cross_component_shingles = (
        block_stats.groupBy("shingle")
        .agg(
            *exprs(
                "max(struct(count, label)).label AS commonest",
                "count(*) > 1 OR any(is_mixed) AS is_open",
            )
        )
        .filter("is_open")
    )
    posting_expr = "struct(group, label, is_mixed, size, rest, previous, is_mixed OR label != commonest AS seeks) AS side"
    candidate_postings = settle(
        lookup(postings, cross_component_shingles, ["shingle"]).selectExpr(
            "shingle", posting_expr
        ),
        "open-postings",
    )
    block_keys = ["shingle", "label", "is_mixed"]
    return (
        candidate_postings.filter("side.seeks")
        .withColumnRenamed("side", "a")
        .transform(lookup, block_stats, ["shingle"])
        .filter(
            "(a.is_mixed OR is_mixed OR a.label != label) AND (a.previous = previous) IS NOT TRUE"
        )
        .filter(
            f"a.size <= reach AND least_size <= {limit.largest_partner('a.rest', 'a.size')}"
        )
        .select(*block_keys, "a")
        .transform(
            lookup,
            candidate_postings.selectExpr(
                "shingle", "side.label", "side.is_mixed", "side AS b"
            ),
            block_keys,
        )
    )


def _member_pairs(
    labelled: DataFrame, group_pairs: DataFrame, limit: _Threshold
) -> DataFrame:
    """Expand group pairs into member pairs that are not yet connected and pass the parity bitmap filter."""
    member_expr = "struct(node, label, size, n_unique, parity)"
    hamming_distance_expr = " + ".join(
        f"bit_count(a.parity[{word}] ^ b.parity[{word}])"
        for word in range(PARITY_WORDS)
    )
    forward_expr = "struct(a AS own, b AS other)"
    reverse_expr = "struct(b AS own, a AS other)"
    directed_pairs_expr = f"inline(IF(a.label = b.label AND a.group != b.group, array({forward_expr}, {reverse_expr}), array({forward_expr})))"
    return (
        # If both groups have the same label, its members do not probe. The other members probe in both directions.
        group_pairs.selectExpr(
            directed_pairs_expr, "IF(a.label = b.label, a.label, NULL) AS passive"
        )
        .selectExpr("own.group", "other", "passive")
        .join(labelled.selectExpr("group", f"{member_expr} AS a"), "group")
        .filter("NOT a.label <=> passive")
        .selectExpr("other.group", "a", "passive")
        .join(labelled.selectExpr("group", f"{member_expr} AS b"), "group")
        .filter(
            "a.label != b.label AND (a.label < b.label OR b.label = passive) IS NOT FALSE"
        )
        .filter(
            limit.reached(
                f"(a.size + b.size - a.n_unique - b.n_unique - ({hamming_distance_expr})) div 2"
            )
        )
        .selectExpr("a.node AS node", "b.node AS neighbour")
    )


def _verify_pairs(pairs: DataFrame, members: DataFrame, limit: _Threshold) -> DataFrame:
    """Return the (node, neighbour) pairs that meet the threshold, with their exact n_common and similarity."""
    return (
        pairs.join(members.selectExpr("node", "struct(size, shared) AS a"), "node")
        .join(
            members.selectExpr("node AS neighbour", "struct(size, shared) AS b"),
            "neighbour",
        )
        .selectExpr(
            "*", "bigint(size(array_intersect(a.shared, b.shared))) AS n_common"
        )
        .filter(limit.reached("n_common"))
        .selectExpr(
            "node",
            "neighbour",
            "n_common",
            "n_common / (a.size + b.size - n_common) AS similarity",
        )
    )
