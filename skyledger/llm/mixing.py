"""Sample a corpus to match target source, language and topic proportions simultaneously.

Documents are aggregated into cells, one per combination of dimension values. Iterative proportional
fitting (Deming and Stephan, 1940) scales each cell's sampling probability, one dimension at a time,
until the expected token counts match every marginal. Documents are then sampled by id hash with
their cell's probability. Only built-in Spark functions are used, and fitting runs on the cells
alone, so its cost is independent of the number of documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.columns import let, extract_terms, with_columns_evaluated_once
from skyledger.sources.folders import materialize

SWEEPS_PER_CHECK = 3
DEFAULT_TOPIC = "general"
# Keywords used to infer a topic for corpora without a topic column.
TOPIC_WORDS = {
    "commerce": ("buy", "cart", "discount", "price", "sale", "shipping"),
    "legal": ("copyright", "court", "licence", "license", "licensed", "rights"),
    "science": ("experiment", "hypothesis", "molecule", "protein", "theorem"),
    "software": ("api", "compiler", "function", "key", "password", "server", "token"),
    "weather": ("forecast", "frost", "rain", "snow", "temperature", "wind"),
}


@dataclass(frozen=True)
class Mixture:
    """Target distribution for a sample containing `fraction` of all tokens.

    `weights` sets the relative weight of each value for any of the `dimensions`; omitted values get
    zero weight. In the other dimensions, a value's weight is its token count raised to the power
    `flattening`, which upweights rare values. Sampling is without replacement, so each value's
    target is capped at `ceiling` of its tokens (or `fraction`, if larger), and the excess is
    redistributed to the other values.
    """

    dimensions: tuple[str, ...] = ("source", "lang", "topic")
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    fraction: float = 0.5
    flattening: float = 0.7
    ceiling: float = 0.9
    tolerance: float = 1e-3
    max_sweeps: int = 30
    cells_per_task: int = 200_000
    seed: int = 0


def _select_topic(
    matched_terms: Column, topic_words: Mapping[str, Sequence[str]]
) -> Column:
    def score_topic(topic: str, keywords: Sequence[str]) -> Column:
        n_matches = F.size(F.filter(matched_terms, lambda term: term.isin(*keywords)))
        return F.struct((-n_matches).alias("order"), F.lit(topic).alias("topic"))

    best = F.array_min(F.array(*(score_topic(*entry) for entry in topic_words.items())))
    return F.when(F.size(matched_terms) > 0, best["topic"]).otherwise(DEFAULT_TOPIC)


def _add_profile_columns(
    df: DataFrame, topic_words: Mapping[str, Sequence[str]]
) -> DataFrame:
    keywords = sorted(set().union(*topic_words.values()))
    matched_terms = F.filter("terms", lambda term: term.isin(keywords))
    return with_columns_evaluated_once(df, terms=extract_terms(F.col("text"))).select(
        *df.drop("text").columns,
        let(matched_terms, lambda matches: _select_topic(matches, topic_words)).alias(
            "topic"
        ),
        F.size("terms").cast("long").alias("n_tokens"),
    )


def profile_documents(
    documents: DataFrame, topic_words: Mapping[str, Sequence[str]] = TOPIC_WORDS
) -> DataFrame:
    """Return each row's `doc_id`, `source`, `lang`, inferred `topic` and word count (`n_tokens`).

    The topic is the one with the most keyword matches in the full text, with ties broken
    alphabetically, or `general` if nothing matches. A null or empty text has no tokens.
    """
    return _add_profile_columns(
        documents.select("doc_id", "source", "lang", "text"), topic_words
    )


def _compute_targets(cells: DataFrame, config: Mixture) -> DataFrame:
    """Compute the `target` token count for each `value` of each `axis` (dimension index).

    Uses water-filling: each target is its weight times a common level, capped at the value's
    ceiling. With values sorted by the level at which they reach their cap, each gives a candidate
    level that spreads the remaining budget over it and all later values. The highest is used.
    """
    marginals = (
        cells.select("tokens", F.posexplode("cell").alias("axis", "value"))
        .groupBy("axis", "value")
        .agg(F.sum("tokens").alias("tokens"))
    )
    weight = F.pow("tokens", F.lit(config.flattening))
    for dimension, weights in config.weights.items():
        lookup = F.map_from_arrays(
            F.lit(list(weights)), F.lit(list(map(float, weights.values())))
        )
        is_dimension = F.col("axis") == config.dimensions.index(dimension)
        weight = F.when(is_dimension, F.zeroifnull(lookup[F.col("value")])).otherwise(
            weight
        )
    cap = F.col("tokens") * max(config.ceiling, config.fraction)
    axis_window = Window.partitionBy("axis")
    cumulative_window = axis_window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "value"
    )
    budget = F.sum("tokens").over(axis_window) * config.fraction
    remaining = budget - F.sum(cap).over(cumulative_window) + cap
    level = F.try_divide(
        remaining,
        F.sum(weight).over(axis_window)
        - F.sum(weight).over(cumulative_window)
        + weight,
    )
    target = F.least(cap, weight * F.zeroifnull(F.max("level").over(axis_window)))
    return marginals.withColumn("level", F.when(weight > 0, level)).select(
        "axis", "value", target.alias("target")
    )


def _with_targets(cells: DataFrame, config: Mixture) -> DataFrame:
    """Add a `targets` array holding each cell's marginal targets, ordered by axis."""
    exploded = cells.select("*", F.posexplode("cell").alias("axis", "value"))
    targets = _compute_targets(cells, config).toDF(
        "target_axis", "target_value", "target"
    )
    join_condition = F.expr("axis = target_axis AND value <=> target_value")
    sorted_targets = F.sort_array(F.collect_list(F.struct("axis", "target")))["target"]
    return (
        exploded.join(targets, join_condition)
        .groupBy("cell", "tokens")
        .agg(sorted_targets.alias("targets"))
    )


def rake(cells: DataFrame, config: Mixture) -> DataFrame:
    """Fit a sampling `probability` for each `cell` (array of dimension values) from its `tokens`.

    Probabilities are capped at 1. `target_error` is the largest relative error among the cell's
    marginals; it stays above the tolerance only if the targets are inconsistent.
    """
    axes = range(len(config.dimensions))
    probability = F.col("probability")

    def compute_scale_factor(axis: int) -> Column:
        marginal_window = Window.partitionBy(F.col("cell")[axis])
        expected = F.sum(probability * F.col("tokens")).over(marginal_window)
        target = F.col("targets")[axis]
        return (
            F.when(expected > 0, target / expected).when(target > 0, 2.0).otherwise(1.0)
        )

    error = F.array_max(
        F.array(*(F.abs(compute_scale_factor(axis) - 1) for axis in axes))
    )
    n_partitions = cells.count() // config.cells_per_task + 1
    cells = _with_targets(cells, config).withColumn(
        "probability", F.lit(float(config.fraction))
    )
    cells = materialize(cells)
    for _ in range(0, config.max_sweeps, SWEEPS_PER_CHECK):
        cells = cells.coalesce(n_partitions)
        for axis in [*axes] * SWEEPS_PER_CHECK:
            scaled = F.least(probability * compute_scale_factor(axis), F.lit(1.0))
            cells = cells.withColumn("probability", scaled)
        cells = materialize(cells.withColumn("target_error", error))
        if cells.filter(F.col("target_error") > config.tolerance).isEmpty():
            break
    # Round off floating-point noise that depends on summation order.
    rounded = (F.round(name, 9).alias(name) for name in ("probability", "target_error"))
    return cells.select("cell", *rounded)


def _draw_sample(df: DataFrame, config: Mixture) -> DataFrame:
    """Return each `row` with its cell's `probability` and `target_error`, and a `sampled` flag."""
    if not 0 < config.fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    cell = F.array(
        *(F.col(dimension).cast("string") for dimension in config.dimensions)
    )
    keyed = df.select(cell.alias("cell"), F.struct("*").alias("row"))
    cells = df.groupBy(cell.alias("cell")).agg(
        F.zeroifnull(F.sum("n_tokens")).alias("tokens")
    )
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64("row.doc_id", F.lit(config.seed)), 11) / 2.0**53
    )
    calibrated = keyed.join(rake(materialize(cells), config), "cell")
    return calibrated.withColumn("sampled", uniform_hash < F.col("probability"))


def mix(df: DataFrame, config: Mixture = Mixture()) -> DataFrame:
    """Add a `probability` and a `sampled` flag to each (`doc_id`, dimensions, `n_tokens`) row.

    Null is treated as its own value in each dimension, and null token counts as zero. The sampling
    hash depends only on the id and seed, so rows with the same id, including null, share a hash.
    Other columns are ignored. Empty input gives empty output.
    """
    columns = "doc_id", *config.dimensions, "n_tokens"
    flagged = _draw_sample(materialize(df.select(*columns)), config)
    return flagged.select("row.*", "probability", "target_error", "sampled")


def sample_mixture(documents: DataFrame, config: Mixture = Mixture()) -> DataFrame:
    """Return the rows that `mix` samples based on `profile_documents`, keeping all columns.

    Texts are profiled twice, once for fitting and once for sampling, to avoid shuffling them.
    """
    df = documents.select(
        "doc_id", "source", "lang", "text", F.struct("*").alias("document")
    )
    return (
        _draw_sample(_add_profile_columns(df, TOPIC_WORDS), config)
        .filter("sampled")
        .select("row.document.*")
    )
