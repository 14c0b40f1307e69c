"""Mix sources to target weights on a low-discrepancy schedule, using only built-in DataFrame operations.

Each source's documents are reshuffled every epoch, concatenated and split into blocks of equal word count. The
van der Corput sequence, mapped through the sources' cumulative shares, assigns a source to every slot of the mix,
and a source's n-th slot receives its n-th block. This keeps every contiguous range of the mix close to the weights,
not just the mix as a whole. Sums and ranks are computed over sorted ranges, so no source has to fit in a single
task and the number of sources is unbounded.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.rows import DOCUMENT_KEY, pack_documents, unpack
from tallyhouse.llm.words import word_count
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import with_row_number
from tallyhouse.operators.windows import SplitWindow, group_sum, running_sum
from tallyhouse.sources.scratch import materialize

# Points are matched to sources by a binned range join: one bin per source, plus this many for parallelism.
_EXTRA_BINS = 16_384
_ROW_KEY = [*DOCUMENT_KEY, "source_key"]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    `weights` is either a mapping by source name, where unlisted sources get weight 0, or a sequence that is cycled
    over the sources in code point order, nulls last. The word budget is `total_share` times the total word count.
    No source is read more than `max_epochs` times; any shortfall is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_epochs: int = 1
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.total_share) < 0
            or min(self.max_epochs, self.block_words) < 1
        ):
            raise ValueError(
                "weights and total_share must be 0 or more, max_epochs and block_words 1 or more"
            )


@dataclass(frozen=True)
class MixPlan:
    """The result of `plan_mix`.

    `sources` lists each `source` with its `source_size`, `weight` and `target`. `pieces` is the mix itself: each row
    places `n_words` words of `doc_id`, starting at `first_word`, at `offset` in the block at `slot`. Slots are
    increasing but not consecutive. Every block is full except the last of each source.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return each input row's `doc_id`, `size`, `source_size`, `target` and words `taken` across all epochs."""
        words_taken = self.pieces.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
        joined = lookup(self.documents, self.sources, ["source_key"], "inner").join(
            words_taken, "row_no", "left"
        )
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "source",
        )


def _pack_with_source_key(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack documents with a non-null `source_key` that sorts in source order, nulls last."""
    source_key = F.coalesce(
        F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("-")
    )
    return pack_documents(docs, source_key=source_key, **extra_columns)


def _div(dividend: Column | str, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    weight = F.get(
        F.lit([float(w) for w in weights]), (F.col("place") % len(weights)).cast("int")
    )
    return (
        with_row_number(sources, ["source_key"], "place", first=0)
        .withColumn("weight", weight)
        .drop("place")
    )


def _words_per_weight(sources: DataFrame, config: MixConfig) -> float:
    """Return the number of words allocated per unit of weight to sources that are not exhausted.

    Sources are exhausted in order of their size-to-weight ratio. Assuming that only a given prefix is exhausted
    never overestimates what remains for the others, so the maximum over all prefixes is the true value.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    sums = SplitWindow([], [size / weight, "source_key"]).with_columns(
        sources.filter(weight > 0),
        {
            "size_so_far": running_sum(size),
            "weight_so_far": running_sum(weight),
            "all_weight": group_sum(weight),
        },
    )
    word_budget = config.total_share * sources.agg(F.sum(size)).scalar()
    remaining = word_budget - config.max_epochs * (F.col("size_so_far") - size)
    return (
        sums.agg(
            F.max(remaining / (F.col("all_weight") - F.col("weight_so_far") + weight))
        ).first()[0]
        or 0.0
    )


def _plan_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `target`, rounded `quota`, number of `blocks` and cumulative block count `end_block`."""
    sizes = documents.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = _with_weights(sizes, config.weights)
    target = F.least(
        F.col("weight") * _words_per_weight(sources, config),
        config.max_epochs * F.col("source_size"),
    )
    quota = F.round(target).cast("long")
    num_blocks = _div(quota + config.block_words - 1, config.block_words)
    sources = sources.withColumns(
        {"target": target, "quota": quota, "blocks": num_blocks}
    )
    block_ends = SplitWindow([], ["source_key"]).with_columns(
        sources, {"end_block": running_sum(F.col("blocks"))}
    )
    return materialize(
        block_ends.withColumn("first_block", F.col("end_block") - F.col("blocks"))
    )


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign a `slot` to each `block`, with blocks numbered consecutively in source order.

    The first 2^k van der Corput points, scaled by 2^k, are a permutation of the integers below 2^k. Each source
    therefore gets exactly one slot per block in its block range. Points beyond the last source are skipped.
    """
    num_blocks, num_sources = sources.agg(
        F.zeroifnull(F.max("end_block")), F.count("*")
    ).first()
    bits = max(num_blocks - 1, 1).bit_length()
    bin_width = num_blocks // (num_sources + _EXTRA_BINS) + 2
    point = sum(
        F.getbit("slot", F.lit(bit)).cast("long") * (1 << bits - 1 - bit)
        for bit in range(bits)
    )
    points = (
        sources.sparkSession.range(1 << bits).toDF("slot").withColumn("point", point)
    )

    first_block = F.col("first_block")
    last_block = F.col("end_block") - 1
    bins = F.explode(
        F.sequence(_div(first_block, bin_width), _div(last_block, bin_width))
    )
    block_ranges = sources.filter(F.col("blocks") > 0).select(
        "first_block", "end_block", bins.alias("bin")
    )
    join_condition = (_div("point", bin_width) == F.col("bin")) & F.col(
        "point"
    ).between(first_block, last_block)
    slots = points.join(block_ranges, join_condition).select("first_block", "slot")
    return with_row_number(slots, ["first_block", "slot"], "block", first=0).select(
        "block", "slot"
    )


def _split_into_blocks(
    documents: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Split documents at `block` boundaries, returning one row per piece within the source's quota."""
    size = F.col("size")
    quota = F.col("quota")
    block_words = config.block_words
    active_sources = sources.filter(quota > 0).select(
        "source_key", "source", "source_size", "quota", "first_block"
    )
    epochs = F.explode(
        F.sequence(F.lit(0), _div(quota - 1, F.col("source_size")).cast("int"))
    )
    epoch_docs = lookup(
        documents.filter(size > 0), active_sources, ["source_key"], "inner"
    ).withColumn("epoch", epochs)
    sort_keys = [
        "epoch",
        F.xxhash64(F.lit(config.seed), "epoch", *DOCUMENT_KEY),
        "row_no",
    ]
    positioned = SplitWindow(["source_key"], sort_keys).with_columns(
        epoch_docs, {"words_so_far": running_sum(size)}
    )

    start = F.col("words_so_far") - size
    end = F.least("words_so_far", quota)
    spanned_blocks = F.sequence(_div(start, block_words), _div(end - 1, block_words))
    pieces = positioned.filter(start < quota).withColumn("n", F.explode(spanned_blocks))
    block_start = F.col("n") * block_words
    piece_start = F.greatest(start, block_start)
    return pieces.select(
        (F.col("first_block") + F.col("n")).alias("block"),
        (piece_start - block_start).alias("offset"),
        "source",
        "doc_id",
        "epoch",
        (piece_start - start).alias("first_word"),
        (F.least(end, block_start + block_words) - piece_start).alias("n_words"),
        (2 * (end - start) >= size).alias("mostly_taken"),
        "row_no",
        *_ROW_KEY,
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan the mix of `docs` by `source`. Each source contributes its target, rounded to a whole word.

    A document's size is its word count, so null or blank texts are never selected. Null is a separate source.
    Every row counts, including duplicates and rows without an id. The plan depends on the rows and the seed, not on
    row order or partitioning. Other columns are ignored, and empty input produces an empty mix.
    """
    packed = _pack_with_source_key(
        docs, size=word_count("text"), row_no=F.monotonically_increasing_id()
    )
    documents = materialize(
        packed.select("row_no", *_ROW_KEY, "row.doc_id", "row.source", "size")
    )
    sources = _plan_sources(documents, config)
    documents = documents.drop("source")
    pieces = (
        _schedule_blocks(sources)
        .join(_split_into_blocks(documents, sources, config), "block")
        .drop("block")
    )
    return MixPlan(documents, sources, pieces)


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix from `plan_mix` as whole documents ordered by start position, once per epoch that selects them.

    The document that crosses a source's target is included if at least half of it fits. Rows with the same id,
    text and source are interchangeable.
    """
    first_pieces = plan_mix(docs, config).pieces.filter(
        (F.col("first_word") == 0) & F.col("mostly_taken")
    )
    order = materialize(first_pieces.select(*_ROW_KEY, "slot", "offset"))
    return unpack(
        lookup(
            order,
            _pack_with_source_key(docs).dropDuplicates(_ROW_KEY),
            _ROW_KEY,
            "inner",
        ).orderBy("slot", "offset")
    )
