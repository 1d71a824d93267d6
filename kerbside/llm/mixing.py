"""Mixing a corpus to target token shares, by iterative proportional fitting.

Tokens are summed into *cells*, one for each combination of source, language and topic that occurs.
Raking then scales the cells' weights to each dimension's targets in turn until they settle. A
weight is the probability with which the cell's documents are drawn, so no more than 1 of it counts
and no document is repeated. All of it is done with built-in functions, and no text is shuffled.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    greatest,
    least,
    lit,
    lower,
    md5,
    posexplode,
    regexp_count,
    to_json,
    try_divide,
    unhex,
    when,
)

from kerbside.errors import ConfigurationError
from kerbside.functions.frames import build_struct
from kerbside.llm.frames import (
    MAX_BROADCAST_ROWS,
    WORD_PATTERN,
    bind,
    broadcast_if_small,
    deduplicate_by_id,
    text_or_empty,
    deterministic_uniform,
    temp_column_name,
)
from kerbside.runtime import checkpoint

# Words that place a text under a topic, for corpora that come without topic labels.
TOPIC_KEYWORDS = {
    "legal": ("license", "copyright", "rights reserved"),
    "technical": ("http", "api_key", "password", "token"),
    "contact": ("@", "phone", "address"),
}
OTHER_TOPIC = "general"

_SWEEPS_PER_CHECK = 4
_MAX_WEIGHT = 1e6
_DEVIATION_WARNING_THRESHOLD = 0.002

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class Marginal:
    """The token shares wanted for the values of a column or expression.

    A value's share is in proportion to its weight times its tokens to the power ``exponent``.
    Fixed targets are thus ``weights`` alone, and an exponent between 0 and 1 alone flattens the
    corpus's own shares. If weights are given, values without one are left out of the mixture.
    """

    value: Column | str
    weights: Mapping[str | None, float] | None = None
    exponent: float = 0.0

    @property
    def column(self) -> Column:
        return (col(self.value) if isinstance(self.value, str) else self.value).cast(
            "string"
        )

    def claim(self, value: Column, tokens: Column) -> Column:
        """What a value with so many tokens asks for, relative to the other values."""
        weight = when(lit(self.weights is None), 1.0)
        for name, given in (self.weights or {}).items():
            if given < 0:
                raise ConfigurationError(f"the target weight of {name} is negative")
            weight = weight.when(value.eqNullSafe(name), float(given))
        return when(
            tokens > 0, weight.otherwise(0.0) * F.pow(tokens, self.exponent)
        ).otherwise(0)


def classify_topic(
    text_col: str = "text", keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """The topic with most of its lower-case keywords in the text; of equals, the first listed."""

    def best_topic(text: Column) -> Column:
        votes = [build_struct(hits=0, rank=1, topic=OTHER_TOPIC)]
        for place, (topic, words) in enumerate(keywords.items()):
            hits = sum(text.contains(word).cast("int") for word in words)
            votes.append(build_struct(hits=hits, rank=-place, topic=topic))
        return array_max(array(*votes))["topic"]

    return bind(lower(text_or_empty(text_col)), best_topic)


def balanced_marginals(text_col: str = "text") -> dict[str, Marginal]:
    """Targets that suit any corpus: large sources, languages and topics give way to small ones."""
    return {
        "source": Marginal("source", exponent=0.5),
        "lang": Marginal("lang", exponent=0.7),
        "topic": Marginal(classify_topic(text_col), exponent=0.9),
    }


def plan_mixture(
    docs: DataFrame,
    marginals: Mapping[str, Marginal],
    token_share: float,
    tokens: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
) -> DataFrame:
    """One row a document: id, each marginal's value, ``n_tokens``, ``probability``, ``selected``.

    The mixture is to hold ``token_share`` of the corpus's tokens, which are the words of the whole
    text unless ``tokens`` counts them otherwise. A value with fewer tokens than its target gives
    all that it has, and the others make up the rest. Null is a value like any other. A null or
    empty text has no tokens and is drawn like the rest of its cell. Rows without an id are left
    out, a repeated id counts once, and an empty table gives no rows. The draw depends only on the
    id and the seed.
    """
    docs = deduplicate_by_id(docs, id_col, text_col)
    described = checkpoint(
        _select_mixture_inputs(docs, marginals, tokens, id_col, text_col)
    )
    probabilities = broadcast_if_small(
        _compute_cell_probabilities(described, marginals, token_share)
    )
    return described.join(
        probabilities, _cell_key(col("values")) == col("cell")
    ).select(
        col("id").alias(id_col),
        *(col("values")[place].alias(name) for place, name in enumerate(marginals)),
        "n_tokens",
        "probability",
        (deterministic_uniform("id", seed) < col("probability")).alias("selected"),
    )


def sample_mixture(
    docs: DataFrame,
    marginals: Mapping[str, Marginal],
    token_share: float,
    tokens: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
) -> DataFrame:
    """The rows that :func:`plan_mixture` selects, with all their columns."""
    docs = deduplicate_by_id(docs, id_col, text_col)
    described = _select_mixture_inputs(docs, marginals, tokens, id_col, text_col)
    cell = temp_column_name()
    probability = temp_column_name()
    probabilities = _compute_cell_probabilities(described, marginals, token_share).toDF(
        cell, probability
    )
    is_own = _cell_key(_marginal_values(marginals)) == col(cell)
    is_drawn = deterministic_uniform(id_col, seed) < col(probability)
    return docs.join(broadcast_if_small(probabilities), is_own & is_drawn, "semi")


def rake(
    cells: DataFrame,
    marginals: Sequence[Marginal],
    token_share: float,
    tolerance: float = 1e-4,
    max_sweeps: int = 60,
) -> DataFrame:
    """Add a ``probability`` to cells, which have ``tokens`` and one of ``values`` a marginal.

    Raking ends when a few sweeps move less than ``tolerance`` of the tokens. Targets that
    contradict each other, or that together ask a cell for more than it has, end in a compromise
    that favours the last marginal. A warning then says how far each marginal is missed.
    """
    if not 0 < token_share <= 1:
        raise ConfigurationError(
            "the share of tokens to keep must be above 0 and at most 1"
        )
    cells = checkpoint(cells)
    count, total = cells.agg(F.count("*"), F.sum("tokens")).first()

    def gathered(frame: DataFrame) -> DataFrame:
        """A measured few cells in one partition, where the sweeps need no shuffle."""
        return frame.coalesce(1) if count <= MAX_BROADCAST_ROWS else frame

    weighted = cells.withColumn("weight", lit(token_share))
    for place, marginal in enumerate(marginals):
        targets = _compute_token_targets(
            gathered(cells), place, marginal, token_share * (total or 0)
        )
        is_own = col("values")[place].eqNullSafe(col("value"))
        start = when(col("scarce"), _MAX_WEIGHT).otherwise(col("weight"))
        weighted = weighted.join(targets, is_own).withColumn("weight", start)
        weighted = weighted.drop("value", "scarce")
    weighted = checkpoint(weighted)

    probability = least(col("weight"), lit(1.0))
    for _ in range(0, max_sweeps, _SWEEPS_PER_CHECK):
        weighted = gathered(weighted).withColumn("before", probability)
        for place in list(range(len(marginals))) * _SWEEPS_PER_CHECK:
            same_value = Window.partitionBy(col("values")[place])
            drawn = F.sum(col("tokens") * probability).over(same_value)
            factor = coalesce(try_divide(col(f"target_{place}"), drawn), lit(1.0))
            scaled = least(col("weight") * factor, lit(_MAX_WEIGHT))
            weighted = weighted.withColumn("weight", scaled)
        weighted = checkpoint(weighted)
        change = F.abs(probability - col("before"))
        (moved,) = weighted.agg(F.sum(change * col("tokens"))).first()
        if not moved or moved <= tolerance * total:
            break
    else:
        log.warning("raking had not settled after %d sweeps", max_sweeps)
    raked = weighted.withColumn("probability", F.round(probability, 9))
    for place, missed in _max_target_deviations(gathered(raked), len(marginals)):
        if missed > _DEVIATION_WARNING_THRESHOLD * token_share * total:
            percent = 100 * missed / (token_share * total)
            log.warning(
                "marginal %d misses a target by %.1f%% of the mixture", place, percent
            )
    return raked.select("values", "tokens", "probability")


def _max_target_deviations(
    raked: DataFrame, n_marginals: int
) -> list[tuple[int, float]]:
    """For each marginal, the widest gap between the tokens drawn of a value and its target."""
    targets = array(*(f"target_{place}" for place in range(n_marginals))).cast(
        "array<double>"
    )
    drawn = col("tokens") * col("probability")
    gaps = (
        raked.select("*", posexplode("values").alias("place", "value"))
        .groupBy("place", "value")
        .agg(F.abs(F.sum(drawn) - F.max(targets[col("place")])).alias("gap"))
    )
    return sorted(gaps.groupBy("place").agg(F.max("gap")).collect())


def _marginal_values(marginals: Mapping[str, Marginal]) -> Column:
    return array(*(marginal.column for marginal in marginals.values()))


def _cell_key(values: Column) -> Column:
    """A digest has a fixed width, so the number of cells bounds what may be broadcast."""
    return unhex(md5(to_json(values)))


def _select_mixture_inputs(
    docs: DataFrame,
    marginals: Mapping[str, Marginal],
    tokens: Column | None,
    id_col: str,
    text_col: str,
) -> DataFrame:
    tokens = regexp_count(text_col, lit(WORD_PATTERN)) if tokens is None else tokens
    return docs.select(
        col(id_col).alias("id"),
        _marginal_values(marginals).alias("values"),
        greatest(tokens.cast("long"), lit(0)).alias("n_tokens"),
    )


def _compute_cell_probabilities(
    described: DataFrame, marginals: Mapping[str, Marginal], token_share: float
) -> DataFrame:
    cells = described.groupBy("values").agg(F.sum("n_tokens").alias("tokens"))
    raked = rake(cells, list(marginals.values()), token_share)
    return raked.select(_cell_key(col("values")).alias("cell"), "probability")


def _compute_token_targets(
    cells: DataFrame, place: int, marginal: Marginal, budget: float
) -> DataFrame:
    """The tokens wanted of each value of a marginal. What a ``scarce`` one lacks, others give."""
    totals = cells.groupBy(col("values")[place].alias("value")).agg(
        F.sum("tokens").alias("own")
    )
    own = col("own")
    claim = marginal.claim(col("value"), col("own"))
    level, raised = -1.0, 0.0
    while raised > level:
        level = raised
        scarce = (claim > 0) & (own <= claim * level)
        sums = F.sum(when(scarce, own)), F.sum(when(~scarce, claim))
        given, claims = totals.agg(*sums).first()
        raised = (budget - (given or 0)) / claims if claims else level
    target = least(claim * level, own)
    return totals.select(
        "value", scarce.alias("scarce"), target.alias(f"target_{place}")
    )
