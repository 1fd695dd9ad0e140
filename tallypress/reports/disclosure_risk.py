"""Disclosure risk to masked counts if true totals were also published, and suppression to prevent it.

Within a date and indicator, a *margin* (the ``line`` column) is a set of cells whose total might be
published: one network's cells for one measure, or one organisation's PCA cells. Margins are only
aggregated and joined, so a network of any size is distributed across many tasks.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallypress.functions.dates import month_index
from tallypress.keys import CELL_KEY, PEER_KEY, RETURN_KEY, SERIES_KEY
from tallypress.operators import feeds, masking
from tallypress.operators.geography import resolve_geography
from tallypress.operators.joins import join_lookup
from tallypress.storage.scratch import IterationState, materialise
from tallypress.vocabulary import DENOMINATOR, NUMERATOR, UNALLOCATED

MEASURE_CELL_KEYS = [*CELL_KEY, "measure"]
NETWORK_TOTAL_KEYS = ["ach_date", "network_code", "ind_code", "measure"]


def _get_cells_with_network(
    facts: DataFrame, metadata: DataFrame, members: DataFrame
) -> DataFrame:
    networks = resolve_geography(facts, members).select(*RETURN_KEY, "network_code")
    return masking.compute_masked_cells(facts, metadata).join(
        networks, RETURN_KEY, "left"
    )


def find_differencing_risks(
    facts: DataFrame, metadata: DataFrame, members: DataFrame
) -> DataFrame:
    """Find counts recoverable by subtraction because they are the only masked cell in a network total."""
    is_masked = F.col("masked")
    return (
        feeds.filter_not_null(
            _get_cells_with_network(facts, metadata, members), "network_code"
        )
        .groupBy(NETWORK_TOTAL_KEYS)
        .agg(
            F.count_if(is_masked).alias("masked_orgs"),
            F.max(F.when(is_masked, F.col("org_code"))).alias("org_code"),
            F.sum(F.when(is_masked, F.col("total"))).alias("recovered_value"),
            F.count("*").alias("org_count"),
        )
        .filter(F.col("masked_orgs") == 1)
        .drop("masked_orgs")
    )


def find_adjacent_month_risks(facts: DataFrame, metadata: DataFrame) -> DataFrame:
    """Find masked counts whose series has a published value in the previous or next month.

    Months are masked independently, but counts change slowly, so a reader could infer a masked value
    from an adjacent month. ``guess_is_right`` flags the cells where that inference would be correct.
    """
    ach_date = F.col("ach_date")
    series_window = Window.partitionBy(*SERIES_KEY, "measure").orderBy("ach_date")

    def get_published_value(offset: int):
        is_adjacent = (
            month_index(F.lead(ach_date, offset).over(series_window))
            == month_index(ach_date) + offset
        )
        return F.when(
            is_adjacent,
            F.lead(F.when(~F.col("masked"), F.col("total")), offset).over(
                series_window
            ),
        )

    hidden_value = F.col("hidden_value")
    value_before = F.col("value_before")
    value_after = F.col("value_after")
    return (
        masking.compute_masked_cells(facts, metadata)
        .withColumns(
            {
                "hidden_value": F.col("total"),
                "value_before": get_published_value(-1),
                "value_after": get_published_value(1),
            }
        )
        .filter(F.col("masked") & F.coalesce(value_before, value_after).isNotNull())
        .select(*MEASURE_CELL_KEYS, hidden_value, value_before, value_after)
        .withColumn(
            "guess_is_right",
            hidden_value.eqNullSafe(value_before)
            | hidden_value.eqNullSafe(value_after),
        )
    )


def _explode_by_margin(cells: DataFrame) -> DataFrame:
    """Explode each PCA cell into two rows, with ``line`` identifying its organisation or network margin."""
    return cells.withColumn(
        "line",
        F.explode(F.array(F.array("org_code"), F.array("network_code", "measure"))),
    )


def _select_complementary_cells(
    cells: DataFrame, masked_cells: DataFrame, round_no: int
) -> DataFrame:
    """Select the smallest unmasked cell of each margin whose only masked cell is from the previous iteration."""
    margin_keys = [*PEER_KEY, "line"]
    cell_id = F.struct("org_code", "measure")
    exposed_margins = (
        _explode_by_margin(masked_cells)
        .groupBy(margin_keys)
        .agg(
            F.count("*").alias("masked_cells"),
            F.max("round_no").alias("round_no"),
            F.max(cell_id).alias("lone_cell"),
        )
        .filter((F.col("masked_cells") == 1) & (F.col("round_no") == round_no - 1))
        .select(*margin_keys, "lone_cell")
    )
    return (
        join_lookup(
            _explode_by_margin(cells),
            exposed_margins,
            margin_keys,
            condition=cell_id != F.col("lone_cell"),
        )
        .groupBy(margin_keys)
        .agg(
            F.min(F.struct("total", "org_code", "measure", "network_code")).alias(
                "lowest"
            )
        )
        .select(*PEER_KEY, "lowest.*", F.lit(round_no).alias("round_no"))
        .distinct()
    )


def apply_secondary_suppression(
    facts: DataFrame, metadata: DataFrame, members: DataFrame
) -> DataFrame:
    """Mask additional PCA cells until no multi-cell margin has exactly one masked cell.

    Each iteration masks the smallest unmasked cell of every such margin. Returns all masked cells with
    the ``round_no`` of the iteration that masked them, where 0 means primary masking.
    """
    pca_cells = _get_cells_with_network(facts, metadata, members).filter("is_pca")
    cells = materialise(
        pca_cells.select(*MEASURE_CELL_KEYS, "network_code", "total", "masked"),
        "pca-cells",
    )
    masked_cells = (
        cells.filter("masked").drop("masked").withColumn("round_no", F.lit(0))
    )
    # Primary masking covers all of an organisation's PCAs, so suppression only propagates within its network.
    network_keys = [*PEER_KEY, "network_code"]
    candidates = materialise(
        join_lookup(
            cells,
            masked_cells.select(network_keys).distinct(),
            network_keys,
            "left_semi",
        ),
        "in-reach",
    )
    active_masks = masked_cells
    for round_no in count(1):
        new_masks = materialise(
            _select_complementary_cells(candidates, active_masks, round_no),
            "secondary-masks",
        )
        if new_masks.isEmpty():
            break
        masked_cells = masked_cells.unionByName(new_masks)
        active_masks = join_lookup(
            masked_cells, new_masks.select(network_keys), network_keys, "left_semi"
        )
    return masked_cells.select(*MEASURE_CELL_KEYS, "round_no")


def compute_masked_value_bounds(
    facts: DataFrame, metadata: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute the ``lower_bound`` and ``upper_bound`` that an attacker can prove for each masked cell.

    Assumes a worst-case attacker who knows the masking rules, every visible value, the true total of
    each network and measure (organisations without a network form one group, the remainder of the
    national total), each organisation's total where an indicator has multiple PCAs, and any negative
    reversals. The bounds always contain the cell's ``true_value``. Two constraints are applied
    alternately until the bounds converge:

    * a cell equals its margin's masked total minus the values of the other masked cells;
    * under the multiple-PCA rule, one cell equals the organisation's total and the rest are 0.

    A Denominator is also at least its ``visible_numerator``, which may in turn tighten the bounds of
    other cells in its network. Invalid rows can violate this constraint, so the resulting bounds are
    reported separately as ``likely_lower_bound`` and ``likely_upper_bound``.
    """
    value = F.col("true_value")
    lower = F.col("lower_bound")
    upper = F.col("upper_bound")
    org_total = F.col("whole")
    reversals = F.col("reversals")
    org_window = Window.partitionBy(CELL_KEY)
    has_multiple_pcas = org_total.isNotNull()
    # With multiple Denominator rows only one has to be small, so the upper bound applies to single-row cells only.
    is_single_row_denominator = masking.PER_DATE_COLUMNS.is_denominator() & (
        F.col("row_count") == 1
    )
    initial_bounds = (
        _get_cells_with_network(facts, metadata, members)
        .filter("masked")
        .fillna(UNALLOCATED, ["network_code"])
        .withColumnRenamed("total", "true_value")
        .withColumn(
            "whole",
            F.when(
                F.col("masking_rule") == masking.MULTIPLE, F.sum(value).over(org_window)
            ),
        )
        .select(
            *MEASURE_CELL_KEYS,
            "network_code",
            "true_value",
            "whole",
            F.when(has_multiple_pcas, F.least(org_total, F.lit(0)))
            .otherwise(reversals + F.col("is_pca").cast("long"))
            .alias("lower_bound"),
            F.when(has_multiple_pcas, F.greatest(org_total, F.lit(0)))
            .when(is_single_row_denominator, masking.SMALL_DENOMINATOR_THRESHOLD - 1)
            .alias("upper_bound"),
        )
    )
    state = IterationState("bounds")
    bounds = state.store(initial_bounds)
    converged = False
    while not converged:
        tightened = _tighten_bounds_by_organisation(
            _tighten_bounds_by_network(bounds.withColumn("width", upper - lower))
        )
        bounds = state.store(tightened)
        converged = bounds.filter(~F.col("width").eqNullSafe(upper - lower)).isEmpty()
    proven_bounds = bounds.select(
        *MEASURE_CELL_KEYS, "network_code", "lower_bound", "upper_bound", "true_value"
    )
    return _with_numerator_bounds(proven_bounds, facts)


def _with_numerator_bounds(proven_bounds: DataFrame, facts: DataFrame) -> DataFrame:
    """Add likely bounds from visible Numerators, ignoring any that contradict the cell's or network's proven bounds."""
    lower = F.col("lower_bound")
    upper = F.col("upper_bound")
    numerator = F.col("visible_numerator")
    numerators = (
        facts.filter(F.col("measure") == NUMERATOR)
        .groupBy(CELL_KEY)
        .agg(F.max("value").alias("visible_numerator"))
    )
    joined = proven_bounds.join(
        numerators.withColumn("measure", F.lit(DENOMINATOR)), MEASURE_CELL_KEYS, "left"
    )
    valid_numerator = F.when(upper.isNull() | (numerator <= upper), numerator)
    assumed_bounds = joined.withColumns(
        {
            "proven": F.struct(lower, upper),
            "lower_bound": F.greatest(lower, valid_numerator),
        }
    )
    tightened = _tighten_bounds_by_network(materialise(assumed_bounds, "bounds"))
    likely_bounds = F.when(
        upper.isNull() | (lower <= upper), F.struct(lower, upper)
    ).otherwise(F.col("proven"))
    return tightened.select(
        *MEASURE_CELL_KEYS,
        "network_code",
        "proven.*",
        "true_value",
        numerator,
        likely_bounds["lower_bound"].alias("likely_lower_bound"),
        likely_bounds["upper_bound"].alias("likely_upper_bound"),
    )


def _tighten_bounds_by_network(bounds: DataFrame) -> DataFrame:
    """Tighten bounds using network totals. A null upper bound means unbounded; ``least`` and ``greatest`` skip it."""
    value = F.col("true_value")
    lower = F.col("lower_bound")
    upper = F.col("upper_bound")
    network_slack = bounds.groupBy(NETWORK_TOTAL_KEYS).agg(
        F.sum(value - lower).alias("above_floors"),
        F.when(F.every(upper.isNotNull()), F.sum(upper - value)).alias(
            "below_ceilings"
        ),
    )
    bound_exprs = {
        "lower_bound": F.greatest(lower, upper - F.col("below_ceilings")),
        "upper_bound": F.least(upper, lower + F.col("above_floors")),
    }
    return (
        join_lookup(bounds, network_slack, NETWORK_TOTAL_KEYS)
        .withColumns(bound_exprs)
        .drop("above_floors", "below_ceilings")
    )


def _tighten_bounds_by_organisation(bounds: DataFrame) -> DataFrame:
    lower = F.col("lower_bound")
    upper = F.col("upper_bound")
    org_total = F.col("whole")
    can_equal_total = org_total.between(lower, upper)
    can_be_zero = F.lit(0).between(lower, upper)
    org_window = Window.partitionBy(CELL_KEY)
    must_equal_total = can_equal_total & (
        ~can_be_zero | (F.count_if(can_equal_total).over(org_window) == 1)
    )
    must_be_zero = org_total.isNotNull() & (
        ~can_equal_total | F.bool_or(~can_be_zero).over(org_window)
    )
    return (
        bounds.withColumn(
            "pinned", F.when(must_equal_total, org_total).when(must_be_zero, 0)
        )
        .withColumns(
            {
                "lower_bound": F.coalesce("pinned", lower),
                "upper_bound": F.coalesce("pinned", upper),
            }
        )
        .drop("pinned")
    )


def filter_tightly_bounded(
    bounds: DataFrame, protection_width: int = masking.SMALL_DENOMINATOR_THRESHOLD
) -> DataFrame:
    """Filter :func:`compute_masked_value_bounds` output to likely bounds less than ``protection_width`` apart."""
    width = F.col("likely_upper_bound") - F.col("likely_lower_bound")
    return bounds.filter(width < protection_width).withColumn(
        "exposure", F.when(width == 0, "exact").otherwise("narrow")
    )
