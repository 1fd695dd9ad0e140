"""Cluster near-duplicates with MinHash LSH, at a cost that scales with the number of documents rather than pairs.

1. Compute a MinHash signature for each text. Documents with identical shingle sets are linked
   to one representative, and only that one goes on to the later steps.
2. Split signatures into bands and bucket by band. Each member is paired only with its bucket's
   hub: the member with the most collisions across all its bands, and therefore the most central.
3. Filter candidate pairs by signature agreement, then verify them on the full shingle sets.
4. Compute connected components from the links with the large-star/small-star algorithm.
5. If a bucket still spans several components, its members may be similar to each other but not to the hub.
   An exact prefix filter on their rarest shingles finds those candidates, and steps 3 and 4 run on them.
6. Pages from the same template would all pass that filter. So large buckets are first sorted by their next bands to
   pair similar neighbours, then compared within small cells. This merges most members before the exhaustive search.

Buckets are never capped in size or collected into a single task.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallypress.functions.evaluation import evaluate_once
from tallypress.llm.batches import sanitize_utf8, with_computed_columns
from tallypress.llm.components import connected_components
from tallypress.llm.groups import with_group_aggregates
from tallypress.llm.shingles import Shingler
from tallypress.operators.joins import KeySalter, join_lookup, equi_join
from tallypress.operators.sieve import KeyBitmapFilter
from tallypress.storage.scratch import materialise

# Upper bound on the probability that signature verification rejects a pair that meets the threshold.
VERIFICATION_MISS_RATE = 1e-7

# How many documents from other components an entry is compared with in the first pass, and the growth factor per pass.
FIRST_CELL = 24
CELL_GROWTH_FACTOR = 16

# Large buckets are sorted in random shards of about this many members.
SORTED_SHARE = 4096

_SIGNATURE_SCHEMA = "digest binary, n_shingles long, signature array<int>"
_INDEX_ENTRY_COLS = ["shingle", "id", "size", "depth"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard index of at least ``threshold``.

    A pair exactly at the threshold shares no bucket with probability ``(1 - threshold ** band_rows) ** bands``:
    by default 3 in a million at 0.8, and 7 in a billion at 0.85. Lower thresholds need fewer rows per band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and shingles and bands can't be empty"
            )

    @property
    def shingler(self) -> Shingler:
        """The shingler that builds shingle sets and MinHash signatures for this configuration."""
        return Shingler(self.shingle_words, self.bands * self.band_rows, self.seed)

    @property
    def min_agreement(self) -> int:
        """The number of matching MinHash values that signature verification requires (a binomial quantile)."""
        n, p = self.shingler.n_minima, self.threshold
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k
            for k, probability in enumerate(cdf)
            if probability > VERIFICATION_MISS_RATE
        )

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets with this overlap meet the threshold, using integer arithmetic so ties are exact."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        overlap = overlap.cast("long")
        return ratio.denominator * overlap >= ratio.numerator * (
            size + other_size - overlap
        )


def _lsh_band_keys(signature: Column, similarity: SimilarityConfig) -> Column:
    band_rows = similarity.band_rows
    return F.array(
        *(
            F.xxhash64(F.lit(band), F.slice(signature, band * band_rows + 1, band_rows))
            for band in range(similarity.bands)
        )
    )


def _find_shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return ``id``, ``bucket`` and the bucket size (``crowd``) for buckets with more than one member."""
    banded = representatives.select("id", F.explode("buckets").alias("bucket"))
    bucket = F.col("bucket")
    candidates, _ = KeyBitmapFilter(
        banded.groupBy(bucket).count().filter("count > 1"), bucket
    ).split(banded, bucket)
    return with_group_aggregates(
        candidates, ["bucket"], "id", crowd=(F.sum, F.lit(1))
    ).filter("crowd > 1")


def _generate_hub_pairs(members: DataFrame) -> DataFrame:
    scored = members.withColumn(
        "collisions", F.sum("crowd").over(Window.partitionBy("id"))
    )
    with_hub = with_group_aggregates(
        scored, ["bucket"], "id", hub=(F.min, F.struct(-F.col("collisions"), "id"))
    )
    return with_hub.selectExpr("id", "hub.id AS other")


def _confirmed(
    pairs: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (``id``, ``other``) pairs that pass signature verification and the exact Jaccard check."""

    def join_profile_column(rows: DataFrame, column: str) -> DataFrame:
        lookup = profiles.select("id", F.col(column).alias("mine"))
        return salter.join(
            salter.spread(rows, F.xxhash64("id")), lookup.toDF("other", "theirs")
        ).join(lookup, "id")

    candidates = materialise(pairs.filter("id <> other").distinct(), "candidates")
    salter = KeySalter(candidates, ["other"])
    agreement = F.size(
        F.array_remove(F.zip_with("mine", "theirs", lambda a, b: a == b), False)
    )
    verified = (
        join_profile_column(candidates, "signature")
        .filter(agreement >= similarity.min_agreement)
        .select("id", "other")
    )
    with_overlap = join_profile_column(verified, "shingles").withColumn(
        "overlap", evaluate_once(F.size(F.array_intersect("mine", "theirs")))
    )
    meets_threshold = similarity.is_reached(
        F.col("overlap"), F.size("mine"), F.size("theirs")
    )
    return with_overlap.filter(meets_threshold).select("id", "other")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "id"), "id", "left")
    return joined.withColumn("component", F.coalesce("component", "id"))


def _find_unresolved_ids(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the ids in buckets that contain an untested pair from different components."""
    labelled = _with_component(members.filter("crowd > 2"), components)
    component = F.col("component")
    component_ranges = with_group_aggregates(
        labelled,
        ["bucket"],
        "id",
        lowest=(F.min, component),
        highest=(F.max, component),
    )
    return component_ranges.filter("lowest <> highest").select("id").distinct()


def _generate_neighbour_pairs(
    members: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair members of different components that are adjacent when their bucket is sorted by the next eight bands."""
    banded = members.join(
        profiles.select(
            "id", _lsh_band_keys(F.col("signature"), similarity).alias("buckets")
        ),
        "id",
    )
    band_position = F.array_position("buckets", F.col("bucket")).cast("int")
    next_bands = F.slice(F.concat("buckets", "buckets"), band_position + 1, 8)
    sort_key = F.aggregate(
        next_bands,
        F.lit(0).cast("long"),
        lambda acc, band: F.shiftleft(acc, 7) + F.pmod(band, 128),
    )
    shard = F.pmod(F.xxhash64("id", "bucket"), F.ceil(F.col("crowd") / SORTED_SHARE))
    sharded = banded.select(
        "id", "component", "bucket", shard.alias("share"), sort_key.alias("trail")
    )
    previous = F.lag(F.struct("id", "component")).over(
        Window.partitionBy("bucket", "share").orderBy("trail", "id")
    )
    cross_component = sharded.withColumn("before", previous).filter(
        "before.component <> component"
    )
    return cross_component.selectExpr(
        "greatest(id, before.id) AS id", "least(id, before.id) AS other"
    )


def _build_prefix_index(profiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index by shingle in which any two sets that meet the threshold share a key.

    With shingles ordered from most to least frequent, the overlap of two sets is at most the rank (``depth``) of
    their rarest common shingle in either set. So each set is indexed only under its rarest few shared shingles,
    and a set with too many unique shingles is not indexed at all.
    """
    size, depth = F.col("size"), F.col("depth")
    exploded = profiles.selectExpr(
        "id", "digest", "n_shingles AS size", "explode(shingles) AS shingle"
    )
    shared = join_lookup(
        exploded, exploded.groupBy("shingle").count().filter("count > 1"), ["shingle"]
    )
    frequency_window = Window.partitionBy("id", "digest").orderBy(
        F.desc("count"), "shingle"
    )
    entries = shared.withColumn("depth", F.row_number().over(frequency_window)).filter(
        similarity.is_reached(depth, size, depth)
    )
    return entries.select(_INDEX_ENTRY_COLS)


def _find_cross_component_entries(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the index entries that could link two components.

    Each gets its shingle's ``largest`` component and the number of entries outside it (``seekers``). Only those
    entries probe for matches, so a cluster of duplicates is never paired with itself.
    """
    component_stats = entries.groupBy("shingle", "component").agg(
        F.count("*").alias("members"), F.min("size").alias("least")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max(F.struct("members", "component"))["component"].alias("largest"),
        F.min("least").alias("least"),
        F.count("*").alias("camps"),
    )
    candidates = join_lookup(entries, shingle_stats.filter("camps > 1"), ["shingle"])
    candidates = candidates.filter(
        similarity.is_reached(F.col("depth"), F.col("size"), F.col("least"))
    )
    is_probe = (F.col("component") != F.col("largest")).cast("int")
    return with_group_aggregates(
        candidates, ["shingle"], "id", seekers=(F.sum, is_probe)
    ).filter("seekers > 0")


def _generate_probe_pairs(
    entries: DataFrame, similarity: SimilarityConfig, probes_per_cell: int
) -> DataFrame:
    """Generate candidate pairs. For a shingle with many probes, entries are paired only within random cells.

    Each document has one hash per pass and cell counts are powers of two, so cells nest and a document is paired
    with the same few others under all its shingles.
    """
    n_cells = F.pow(2, F.ceil(F.log2(F.ceil(F.col("seekers") / probes_per_cell)))).cast(
        "long"
    )
    cell = F.pmod(F.xxhash64("id", F.lit(probes_per_cell)), n_cells)
    with_cell = entries.withColumn("cell", cell)
    probe = F.col("seeker")
    probes = with_cell.filter("component <> largest").select(
        "shingle", "cell", F.struct("*").alias("seeker")
    )
    is_canonical_order = (F.col("component") == F.col("largest")) | (
        F.col("component") < probe["component"]
    )
    can_meet_threshold = similarity.is_reached(
        F.least("depth", probe["depth"]), F.col("size"), probe["size"]
    )
    pairs = join_lookup(
        with_cell,
        probes,
        ["shingle", "cell"],
        condition=is_canonical_order & can_meet_threshold,
    )
    return pairs.select("id", probe["id"].alias("other"))


def _complete_components(
    components: DataFrame,
    members: DataFrame,
    profiles: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Merge all remaining links among ``profiles`` into the components. Cells grow until every shingle is fully searched."""

    def find_unresolved_entries(entries: DataFrame) -> tuple[DataFrame, int]:
        remaining = materialise(
            _find_cross_component_entries(
                _with_component(entries.select(_INDEX_ENTRY_COLS), components),
                similarity,
            ),
            "contested",
        )
        return remaining, remaining.agg(F.max("seekers")).first()[0] or 0

    def merge_components(pairs: DataFrame) -> DataFrame:
        return connected_components(
            components.union(_confirmed(pairs, profiles, similarity))
        )

    unresolved, max_probes = find_unresolved_entries(
        materialise(_build_prefix_index(profiles, similarity), "rare-shingles")
    )
    # Sorting is only worthwhile when a document shares a shingle with more probes than it would have sorted neighbours.
    if max_probes > (n_neighbours := 2 * similarity.bands):
        high_fanout_docs = (
            unresolved.filter(F.col("seekers") > n_neighbours)
            .select("id", "component")
            .distinct()
        )
        components = merge_components(
            _generate_neighbour_pairs(
                members.join(high_fanout_docs, "id"), profiles, similarity
            )
        )
        unresolved, max_probes = find_unresolved_entries(unresolved)

    probes_per_cell = FIRST_CELL
    while max_probes:
        components = merge_components(
            _generate_probe_pairs(unresolved, similarity, probes_per_cell)
        )
        if max_probes <= probes_per_cell:
            break
        unresolved, max_probes = find_unresolved_entries(
            unresolved.filter(F.col("seekers") > probes_per_cell)
        )
        probes_per_cell *= CELL_GROWTH_FACTOR
    return components


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept. Null, empty
    and blank texts are never linked. Rows that share an id are treated as one document, with the links of all
    its texts. A row with a null id can't be linked: it is kept and has no component. Other columns are ignored.
    Empty input gives empty output.
    """
    shingler = similarity.shingler
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_utf8(text_col).alias("text")
    )
    signatures = with_computed_columns(
        texts, F.col("text"), _SIGNATURE_SCHEMA, lambda: shingler.signatures
    )
    buckets = _lsh_band_keys(F.col("signature"), similarity).alias("buckets")
    signatures = materialise(
        signatures.select("id", "digest", "n_shingles", buckets), "bands"
    )

    linkable = signatures.filter("n_shingles > 0 AND id IS NOT NULL")
    representatives = linkable.groupBy("digest").agg(
        F.min("id").alias("id"), F.first("buckets").alias("buckets")
    )
    representatives = materialise(representatives, "representatives")
    exact_match_pairs = with_group_aggregates(
        linkable, ["digest"], "id", other=(F.min, F.col("id"))
    ).select("id", "other")
    members = materialise(_find_shared_buckets(representatives), "buckets")

    # Shingle sets and signatures are larger than their texts, so recompute them only for documents that collide.
    candidate_texts, _ = KeyBitmapFilter(members, F.col("id")).split(texts, F.col("id"))
    colliding_texts = candidate_texts.join(
        members.select("id").distinct(), "id", "left_semi"
    ).distinct()
    profiles = with_computed_columns(
        colliding_texts,
        F.col("text"),
        f"{_SIGNATURE_SCHEMA}, shingles array<long>",
        lambda: shingler.profiles,
    )
    profiles = materialise(profiles.drop("text"), "sets")

    components = connected_components(
        exact_match_pairs.union(
            _confirmed(_generate_hub_pairs(members), profiles, similarity)
        )
    )
    unresolved_profiles = materialise(
        profiles.join(_find_unresolved_ids(members, components), "id", "left_semi"),
        "unsettled",
    )
    if not unresolved_profiles.isEmpty():
        components = _complete_components(
            components, members, unresolved_profiles, similarity
        )

    labelled = _with_component(signatures.select("id", "n_shingles"), components)
    return labelled.selectExpr(
        "id AS doc_id",
        "n_shingles",
        "component AS component_id",
        "id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all columns unchanged regardless of their names."""
    clusters = find_near_duplicates(docs, similarity, id_col=id_col, text_col=text_col)
    duplicate_ids = materialise(
        clusters.filter("NOT kept").select(F.col("doc_id").alias(id_col)), "near-copies"
    )
    possible_duplicates, non_duplicates = KeyBitmapFilter(
        duplicate_ids, F.col(id_col)
    ).split(docs, F.col(id_col))
    return non_duplicates.union(
        equi_join(possible_duplicates, duplicate_ids, [id_col], "left_anti")
    )
