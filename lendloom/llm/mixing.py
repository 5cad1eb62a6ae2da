"""Source mixing to target weights by weighted fair queueing, using native Spark expressions.

Each source is a queue of its documents in shuffled order, repeated once per epoch. A document's
virtual finish time is its source's cumulative word count divided by the source's weight. Sorting
all queues by that time gives a single stream in which sources are interleaved in proportion to
their weights until one is exhausted. The stream is truncated at the budget.

Cumulative sums and the global sort both use range partitioning, so no task has to collect an entire
source, however large. Only a few numeric values per document are shuffled, never the text.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendloom.llm.documents import join_to_corpus, unique_column_name, word_count
from lendloom.operators.grouping import summarize
from lendloom.operators.joins import lookup_join
from lendloom.operators.running import running_totals
from lendloom.scratch import materialize

MAX_EPOCHS = 3

# Maps a source's name and zero-based index (in code point order, nulls last) to its weight.
Weighting = Callable[[Column, Column], Column]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up sources by name, falling back to ``default``."""

    def get_weight(source: Column, index: Column) -> Column:
        cases = (
            F.when(source.eqNullSafe(name), weight) for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(default))

    return get_weight


def round_robin_weights(*weights: float) -> Weighting:
    """Return a weighting that assigns ``weights`` to sources in round-robin order."""
    return lambda source, index: F.array(*map(F.lit, weights))[
        (index % len(weights)).cast("int")
    ]


def _source_key() -> Column:
    return F.xxhash64("source", F.isnull("source"))


def _shuffle_sort_key(seed: int) -> Column:
    """Return a pseudorandom sort key. It depends only on the row and seed, so it is reproducible."""
    return F.xxhash64(F.lit(seed), _source_key(), "doc_id", "text")


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix.

    ``sources`` has each source's ``source_size``, ``weight`` and ``target``. ``stream`` has one row
    per use of a document, with its ``epoch``, ``finish_time`` and ``start`` offset in words.
    """

    sources: DataFrame
    stream: DataFrame
    sizes: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return each input row's ``size``, source statistics and sampled words (``taken``)."""
        copy_counts = summarize(
            self.stream, ["source_key", "ticket"], copies=F.count("*")
        )
        doc_stats = lookup_join(
            self.sizes, copy_counts, ["source_key", "ticket"]
        ).fillna({"copies": 0})
        return lookup_join(doc_stats.drop("source"), self.sources, "source_key").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("copies")).alias("taken"),
            "copies",
            "source",
            "weight",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled documents with all their columns, repeated according to the plan.

        The stream contains a prefix of each queue, so only each source's last entry is needed.
        """
        cutoff_col = unique_column_name(docs, "_cut")
        epoch_col = unique_column_name(docs, "_epoch")
        cutoffs = summarize(
            self.stream,
            "source_key",
            **{cutoff_col: F.max(F.struct("epoch", "ticket"))},
        )
        in_last_epoch = _shuffle_sort_key(self.seed) <= F.col(cutoff_col)["ticket"]
        copies = F.col(cutoff_col)["epoch"] + in_last_epoch.cast("int")
        with_cutoffs = join_to_corpus(docs, _source_key(), cutoffs, "inner")
        repeated = with_cutoffs.withColumn(
            epoch_col, F.explode(F.array_repeat(F.lit(0), copies))
        )
        return repeated.drop(cutoff_col, epoch_col)


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` words by ``source``. The budget defaults to the corpus word count.

    The budget is allocated by weight. Each target is capped at ``max_epochs`` times the source's
    size, and the excess is redistributed to the other sources. Documents are never split, so each
    source ends within one document of its target, and the total never exceeds the budget.

    Null is treated as its own source. Null and blank texts have size 0 and are excluded, as are
    sources without a positive weight. Duplicate rows all count, and are kept or dropped together.
    """
    if max_epochs < 1 or (budget or 0) < 0:
        raise ValueError(
            "A mix needs at least one epoch, and a budget that is not negative"
        )
    sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            _source_key().alias("source_key"),
            _shuffle_sort_key(seed).alias("ticket"),
            word_count().alias("size"),
        )
    )
    if budget is None:
        budget = sizes.agg(F.sum("size")).first()[0] or 0
    sources = materialize(_allocate_budget(sizes, weighting, budget, max_epochs))

    entries = summarize(
        sizes.where("size > 0"), ["source_key", "ticket", "doc_id"], words=F.sum("size")
    )
    queues = running_totals(entries, "source_key", ["ticket"], {"words": "sum"})
    cumulative = F.col("epoch") * F.col("source_size") + F.col("running_words")
    candidates = (
        lookup_join(queues, sources, "source_key")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        # Truncate each queue at its target so one long document cannot make the others overshoot.
        .where(cumulative - F.col("words") < F.col("target"))
        .select(
            *entries.columns,
            "epoch",
            (cumulative / F.col("weight")).alias("finish_time"),
        )
    )
    sort_keys = ["finish_time", "source_key", "epoch", "ticket"]
    scheduled = running_totals(candidates, [], sort_keys, {"words": "sum"})
    stream = scheduled.where(F.col("running_words") <= budget).select(
        *candidates.columns, (F.col("running_words") - F.col("words")).alias("start")
    )
    return MixPlan(sources, materialize(stream), sizes, seed)


def _allocate_budget(
    sizes: DataFrame, weighting: Weighting, budget: int, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weighted water-filling, capping each source at its capacity.

    With sources in order of exhaustion, compute the remaining budget per unit of remaining weight
    at each one. The maximum of these ratios is the fill level for all unsaturated sources.
    """
    totals = summarize(sizes, ["source_key", "source"], source_size=F.sum("size"))
    counted = totals.withColumns({"unnamed": F.isnull("source"), "sources": F.lit(1)})
    ranked = running_totals(counted, [], ["unnamed", "source"], {"sources": "sum"})
    weight = F.greatest(
        weighting(F.col("source"), F.col("running_sources") - 1), F.lit(0.0)
    )
    capacity = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0)
    weighted = ranked.select(
        *totals.columns,
        weight.alias("weight"),
        capacity.alias("capacity"),
        F.try_divide(capacity, weight).alias("runs_out"),
    )
    cumulative = running_totals(
        weighted, [], ["runs_out", "source_key"], {"capacity": "sum", "weight": "sum"}
    )
    remaining_words = budget - (F.col("running_capacity") - F.col("capacity"))
    remaining_weight = F.col("total_weight") - F.col("running_weight") + F.col("weight")
    fill_level = (
        cumulative.agg(F.max(F.try_divide(remaining_words, remaining_weight))).first()[
            0
        ]
        or 0.0
    )
    target = F.least(F.col("capacity").cast("double"), F.col("weight") * fill_level)
    return cumulative.select(*totals.columns, "weight", target.alias("target"))
