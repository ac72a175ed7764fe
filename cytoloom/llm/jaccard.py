"""Exact Jaccard self-join on word shingles, using adaptive prefix filtering (Wang, Li and Feng, 2012).

With every set sorted by ascending shingle frequency, two similar sets must share a shingle in their prefixes.
Extending both prefixes by one shingle raises the required overlap by one. A longer prefix means more postings to
join but fewer candidates to verify, so each document uses the prefix length with the lowest estimated cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    greatest,
    least,
    monotonically_increasing_id,
    posexplode,
)

from cytoloom.llm.frames import keep_rows, stored, store_with_cleanup
from cytoloom.llm.prefixes import adaptive_prefixes
from cytoloom.llm.shingles import shingle_sets
from cytoloom.operators.components import connected_components


class JaccardJoin:
    """A self-join linking documents whose shingle sets have a Jaccard similarity of at least ``threshold_pct`` percent.

    A shingle is ``shingle_size`` consecutive words; a shorter text is a single shingle. Words are split on ASCII
    whitespace, with A-Z lowercased. Shingles are compared by 64-bit hashes. Texts are never truncated, and columns
    other than ``doc_id`` and ``text`` are ignored.

    A null, empty or blank text has no shingles and no links. A row with a null id has no links and a null
    component. Rows that share an id are compared separately but belong to the same component. The threshold is
    inclusive. Empty input returns empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_size: int = 5,
        threshold_pct: int = 75,
        max_matches: int = 6,
    ):
        """Build the prefix index. A document may require up to ``max_matches`` shared prefix shingles."""
        if shingle_size < 1 or max_matches < 1 or not 0 < threshold_pct <= 100:
            raise ValueError(
                "words and max_matches must be positive, and percent between 1 and 100."
            )
        self._percent = threshold_pct
        self._documents = shingle_sets(docs, shingle_size, threshold_pct)
        by_digest = self._documents.filter("digest IS NOT NULL").groupBy("digest")
        distinct_sets = by_digest.agg(
            F.min("doc_id").alias("doc_id"), first("shingles").alias("shingles")
        )
        self._sets = stored(
            distinct_sets.withColumn("node", monotonically_increasing_id())
        )
        self.prefixes = stored(
            adaptive_prefixes(self._sets, threshold_pct, max_matches)
        )

    def members(self) -> DataFrame:
        """Map each ``doc_id`` that may have links to its ``representative``, the smallest id with the same set."""
        representatives = self._sets.select(
            "digest", col("doc_id").alias("representative")
        )
        return self._documents.join(representatives, "digest").select(
            "doc_id", "representative"
        )

    def links(self) -> DataFrame:
        """Return every linked pair of representatives as ``doc_id``, ``other_id``, ``n_common`` and ``jaccard``.

        The result is quadratic in the size of a near-duplicate cluster. :meth:`components` avoids this.
        """
        postings = _build_postings(self.prefixes)
        return self._verify(
            self._candidates(postings, postings, expr("a.node < b.node"))
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``text_hash`` per row.

        The first pass probes each posting list with only its most typical document, which connects a near-duplicate
        cluster with one link per member. The second pass checks all candidate pairs still in different components.
        """
        postings = _build_postings(self.prefixes)
        hubs = postings.groupBy("shingle").agg(
            expr("max_by(struct(*), (typicality, -doc_id)) AS hub")
        )
        hub_pairs = self._candidates(
            stored(hubs.select("hub.*")), postings, expr("a.node != b.node")
        )
        roots = connected_components(
            self._verify(hub_pairs).select("doc_id", "other_id").union(self.members())
        )

        postings = _build_postings(_with_component(self.prefixes, roots))
        pair_filter = expr(
            "a.component_id != b.component_id AND (b.component_id = a.largest OR a.node < b.node)"
        )
        cross_component_links = self._verify(
            self._candidates(self._outsiders(postings), postings, pair_filter)
        )
        roots = connected_components(
            cross_component_links.select("doc_id", "other_id").union(roots)
        )
        return _with_component(self._documents, roots).select(
            "doc_id", "n_shingles", "component_id", "text_hash"
        )

    def _outsiders(self, postings: DataFrame) -> DataFrame:
        """Return the postings outside their list's ``largest`` component. Every unconnected pair includes one.

        A posting is pruned if it occurs too late in its set to meet the threshold even with the list's smallest set.
        """
        component_stats = postings.groupBy("shingle", "component_id").agg(
            count("*").alias("n"), F.min("size").alias("size")
        )
        list_stats = component_stats.groupBy("shingle").agg(
            expr("max_by(component_id, n) AS largest"),
            F.min("size").alias("smallest"),
            count("*").alias("n"),
        )
        probes = postings.join(
            stored(list_stats.filter("n > 1").drop("n")), "shingle"
        ).filter("component_id != largest")
        return stored(
            probes.filter(
                self._suffices(expr("remaining + matches - 1"), expr("size + smallest"))
            )
        )

    def _candidates(
        self, probes: DataFrame, postings: DataFrame, pair_filter: Column
    ) -> DataFrame:
        """Return pairs of a probe ``a`` and a posting ``b`` whose prefix overlap meets the lower required count."""
        required_matches = least("a.matches", "b.matches")
        # Upper bound on the overlap, provided this shingle is among the pair's first required matches.
        max_overlap = least(
            least("a.remaining", "b.remaining") + required_matches - 1,
            "a.n_shared",
            "b.n_shared",
        )
        can_match = self._suffices(max_overlap, col("a.size") + col("b.size"))
        shared_shingles = probes.alias("a").join(
            postings.alias("b"), expr("a.shingle = b.shingle") & pair_filter & can_match
        )
        pair_key = least("a.node", "b.node").alias("node"), greatest(
            "a.node", "b.node"
        ).alias("other_node")
        match_counts = shared_shingles.groupBy(
            *pair_key, required_matches.alias("matches")
        ).count()
        return match_counts.filter("count >= matches").select("node", "other_node")

    def _verify(self, candidates: DataFrame) -> DataFrame:
        sets = self.prefixes.selectExpr(
            "node", "doc_id", "size", "concat(prefix, rest) AS shingles"
        )
        other_sets = sets.toDF("other_node", "other_id", "other_size", "other_shingles")
        pairs = (
            candidates.join(sets, "node")
            .join(other_sets, "other_node")
            .selectExpr(
                "least(doc_id, other_id) AS doc_id",
                "greatest(doc_id, other_id) AS other_id",
                "bigint(size(array_intersect(shingles, other_shingles))) AS n_common",
                "size + other_size AS sizes",
            )
        )
        verified = pairs.filter(self._suffices(col("n_common"), col("sizes")))
        return verified.selectExpr(
            "doc_id", "other_id", "n_common", "n_common / (sizes - n_common) AS jaccard"
        )

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        return (100 + self._percent) * overlap >= self._percent * total_size


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold_pct: int = 75
) -> DataFrame:
    """Return the document with the smallest id in each component, with all its columns.

    Rows with the same id and text are deduplicated. Rows with a null id have no links, so they are kept.
    """

    def find_kept_keys() -> DataFrame:
        return (
            JaccardJoin(docs, shingle_size, threshold_pct)
            .components()
            .filter("doc_id <=> component_id")
        )

    return keep_rows(docs, store_with_cleanup(docs.sparkSession, find_kept_keys))


def _build_postings(prefixes: DataFrame) -> DataFrame:
    """Explode prefixes into one row per ``shingle``, with the count ``remaining`` from it to the end of the set."""
    postings = prefixes.select("*", posexplode("prefix").alias("position", "shingle"))
    return postings.withColumn("remaining", expr("n_shared - position")).drop(
        "prefix", "rest", "position"
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("root", "doc_id")).drop("root")
