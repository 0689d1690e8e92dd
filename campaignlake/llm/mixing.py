"""Sample a corpus to target weights by iterative proportional fitting, using only built-in DataFrame functions.

A document's sampling probability is the product of its source, language and topic factors, capped
at 1. The factors are raked in turn until the expected token counts match all three marginals.
Source cardinality is unbounded, so source factors are solved in Spark; languages and topics have
low cardinality, so their factors are passed to each iteration as literals.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from campaignlake.llm.corpus import draw, deduplicate_by_id
from campaignlake.operators.joins import lookup_join, stack
from campaignlake.storage.scratch import materialize

# A text is assigned the first topic with a matching keyword, or "general" if none matches.
TOPIC_KEYWORDS = {
    "legal": ("License", "Copyright", "rights reserved"),
    "listing": (" | ",),
    "contact": ("@",),
}

_CATEGORY_COLUMNS = ("lang", "topic")
_MIN_FACTOR = 1e-12


@dataclass(frozen=True)
class Marginal:
    """Target distribution of sampled tokens over the values of one dimension.

    Values in ``shares`` get that share. The others, including null, split the remainder in proportion
    to their token counts raised to ``exponent``: 1 keeps their proportions and 0 makes them uniform.
    Values without tokens get no share, and the remaining shares are normalized to sum to 1.
    """

    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self):
        if (
            min(self.shares.values(), default=0) < 0
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError("shares must not be negative or add up to more than 1")


@dataclass(frozen=True)
class MixConfig:
    """Target mix and fraction of corpus tokens to sample. The defaults downweight large sources and topics.

    A document's topic is read from ``topic_column`` if set, and otherwise inferred from the keywords in ``topic_cues``.
    """

    source: Marginal = Marginal(exponent=0.5)
    lang: Marginal = Marginal({"en": 0.5})
    topic: Marginal = Marginal(exponent=0.9)
    token_share: float = 0.5
    topic_cues: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: TOPIC_KEYWORDS
    )
    seed: int = 0
    tolerance: float = 1e-4
    max_sweeps: int = 30
    topic_column: str | None = None


def compute_sampling_decisions(
    docs: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return (doc_id, source, lang, topic, n_tokens, probability, kept) for each (doc_id, text, source, lang) document.

    Tokens are runs of non-whitespace characters; a null text has none, and is sampled like any other
    document in its stratum. A null source, language or topic is a separate category. Sampling is without
    replacement, so a value with fewer tokens than its target is kept in full; ``build_mix_report`` shows
    such shortfalls. The random draw depends only on the id and the seed. Null and duplicate ids are handled
    by ``deduplicate_by_id``, other columns are ignored, and empty input returns no rows.
    """
    profile = materialize(
        _profile_documents(deduplicate_by_id(docs), config).drop("doc")
    )
    decisions = _sample_documents(
        profile, calibrate_sampling_rates(profile, config), config
    )
    return decisions.select("doc_id", "cell.*", "n_tokens", "probability", "kept")


def mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the documents selected by ``compute_sampling_decisions``, with all their columns."""
    profile = _profile_documents(deduplicate_by_id(docs), config)
    return (
        _sample_documents(profile, calibrate_sampling_rates(profile, config), config)
        .filter("kept")
        .select("doc.*")
    )


def build_mix_report(
    decisions: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Report token counts per source, language and topic as (dimension, value, available, wanted, expected, drawn)."""
    tokens = F.col("n_tokens")
    aggregations = [
        F.sum(tokens * F.col("probability")).alias("expected"),
        F.expr("sum(IF(kept, n_tokens, 0)) AS drawn"),
    ]
    return stack(
        _compute_token_targets(decisions, name, config, aggregations).select(
            F.lit(name).alias("dimension"), "*"
        )
        for name in ("source", *_CATEGORY_COLUMNS)
    )


def calibrate_sampling_rates(profile: DataFrame, config: MixConfig) -> DataFrame:
    """Fit (cell, probability) from rows of (cell, n_tokens). A cell is a stratum: a struct of source, lang and topic."""
    cells = materialize(
        profile.groupBy("cell")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select("cell.*", "n_tokens")
    )
    targets = {
        name: dict(
            _compute_token_targets(cells, name, config)
            .select("value", "wanted")
            .collect()
        )
        for name in _CATEGORY_COLUMNS
    }
    factors = {
        name: {value: float(tokens > 0) for value, tokens in targets[name].items()}
        for name in _CATEGORY_COLUMNS
    }
    source_cells = F.collect_list(F.struct(*_CATEGORY_COLUMNS, "n_tokens")).alias(
        "cells"
    )
    sources = materialize(
        _compute_token_targets(cells, "source", config, [source_cells])
    )
    previous = Counter()
    for _ in range(config.max_sweeps):
        expected = F.sum(F.col("n_tokens") * F.col("probability")).alias("tokens")
        category_totals = (
            _rake_sources(sources, factors)
            .groupBy(*_CATEGORY_COLUMNS)
            .agg(expected)
            .collect()
        )
        fitted = Counter({(row.lang, row.topic): row.tokens for row in category_totals})
        if (
            sum(abs(fitted[pair] - previous[pair]) for pair in fitted)
            <= config.tolerance * fitted.total()
        ):
            break
        previous, factors = fitted, _rake_categories(category_totals, factors, targets)
    rates = _rake_sources(sources, factors)
    return materialize(
        rates.select(
            F.struct("source", *_CATEGORY_COLUMNS).alias("cell"), "probability"
        )
    )


def classify_topic(text: Column, topic_keywords: Mapping[str, Sequence[str]]) -> Column:
    matches = [
        F.when(reduce(or_, map(text.contains, keywords)), topic)
        for topic, keywords in topic_keywords.items()
    ]
    return F.coalesce(*matches, F.lit("general"))


def _profile_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    source, lang = (
        F.col(name).cast("string").alias(name) for name in ("source", "lang")
    )
    topic = (
        F.col(config.topic_column)
        if config.topic_column
        else classify_topic(F.col("text"), config.topic_cues)
    )
    cell = F.struct(source, lang, topic.cast("string").alias("topic"))
    n_tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    return docs.select(
        "doc_id",
        cell.alias("cell"),
        n_tokens.alias("n_tokens"),
        F.struct("*").alias("doc"),
    )


def _sample_documents(
    profile: DataFrame, rates: DataFrame, config: MixConfig
) -> DataFrame:
    is_sampled = draw("doc_id", f"mix {config.seed}") < F.col("probability")
    return lookup_join(profile, rates, ["cell"], "inner").withColumn("kept", is_sampled)


def _compute_token_targets(
    df: DataFrame,
    dimension: str,
    config: MixConfig,
    aggregations: Sequence[Column] = (),
) -> DataFrame:
    """Return (value, available, wanted) token counts, plus any ``aggregations``, for each value of a dimension."""
    marginal = getattr(config, dimension)
    available = F.col("available")
    totals = df.groupBy(F.col(dimension).alias("value")).agg(
        F.sum("n_tokens").alias("available"), *aggregations
    )
    share_cases = [
        F.when(F.col("value") == value, float(share))
        for value, share in marginal.shares.items()
    ]
    explicit_share = F.when(
        available > 0, F.coalesce(*share_cases, F.lit(None).cast("double"))
    )
    weight = F.when(
        (available > 0) & explicit_share.isNull(), F.pow(available, marginal.exponent)
    )
    total_explicit, total_weight = (
        total or 0.0
        for total in totals.agg(F.sum(explicit_share), F.sum(weight)).first()
    )
    remainder = (
        max(0.0, round(1 - sum(marginal.shares.values()), 9)) if total_weight else 0.0
    )
    share = F.coalesce(
        explicit_share, weight * (remainder / (total_weight or 1)), F.lit(0.0)
    ) / (total_explicit + remainder or 1)
    budget = df.agg(F.sum("n_tokens") * config.token_share).scalar()
    return totals.select(
        "value", available, (share * budget).alias("wanted"), *totals.columns[2:]
    )


def _rake_sources(sources: DataFrame, factors: dict[str, dict]) -> DataFrame:
    """Scale each source to its target given the other factors, returning (source, lang, topic, n_tokens, probability).

    The cells with the largest factors may be capped at probability 1. Each possible number of capped
    cells gives a linear equation whose solution underestimates the scale unless that number is
    correct, so the scale is the maximum of those solutions.
    """

    def attach_factor(cell: Column) -> Column:
        factor = _lookup_factor(cell["lang"], factors["lang"]) * _lookup_factor(
            cell["topic"], factors["topic"]
        )
        return F.struct(factor.alias("factor"), cell.alias("cell"))

    def uncap_next_cell(acc: Column, entry: Column) -> Column:
        tokens = entry["cell"]["n_tokens"]
        uncapped_target = acc[0] + tokens
        weighted_tokens = acc[1] + tokens * entry["factor"]
        return F.array(
            uncapped_target,
            weighted_tokens,
            F.greatest(acc[2], F.try_divide(uncapped_target, weighted_tokens)),
        )

    with_sorted_cells = sources.withColumn(
        "cells", F.sort_array(F.transform("cells", attach_factor))
    )
    scale = F.aggregate(
        "cells",
        F.array(F.col("wanted") - F.col("available"), F.lit(0.0), F.lit(0.0)),
        uncap_next_cell,
    )[2]
    cells = with_sorted_cells.withColumn("scale", scale).select(
        F.col("value").alias("source"), "scale", F.inline("cells")
    )
    return cells.selectExpr(
        "source", "cell.*", "least(1D, round(scale * factor, 10)) AS probability"
    )


def _lookup_factor(value: Column, factors: dict) -> Column:
    map_literals = [
        F.lit(part)
        for entry in factors.items()
        if entry[0] is not None
        for part in entry
    ]
    return F.coalesce(
        F.create_map(*map_literals).cast("map<string,double>")[value],
        F.lit(factors.get(None, 0.0)),
    )


def _rake_categories(
    category_totals: list[Row], factors: dict[str, dict], targets: dict[str, dict]
) -> dict[str, dict]:
    """Return updated factors that scale (lang, topic, tokens) rows to the language targets, then the topic targets."""
    tokens, updated_factors = [row.tokens for row in category_totals], {}
    for name in _CATEGORY_COLUMNS:
        fitted = Counter()
        for row, count in zip(category_totals, tokens, strict=True):
            fitted[row[name]] += count
        ratios = {
            value: targets[name][value] / count if count else 1.0
            for value, count in fitted.items()
        }
        tokens = [
            count * ratios[row[name]]
            for row, count in zip(category_totals, tokens, strict=True)
        ]
        scaled = {
            value: factor * ratios[value] for value, factor in factors[name].items()
        }
        # The factor of a value that cannot reach its target grows without bound, so normalize by the maximum.
        max_factor = max(scaled.values())
        updated_factors[name] = {
            value: factor and max(factor / max_factor, _MIN_FACTOR)
            for value, factor in scaled.items()
        }
    return updated_factors
