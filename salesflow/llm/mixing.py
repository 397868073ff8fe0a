"""Mixing sources to target weights, in blocks of a fixed number of tokens. Built-in functions only.

Each source's documents are laid end to end and cut into blocks. Every output shard draws how many
of its slots each source fills. A source's slots are numbered through the shards, a pseudorandom
permutation turns each number into a block index, and a join by that index fetches the blocks.
A token is a run of characters other than ASCII white space.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from salesflow.concurrency import run_concurrently
from salesflow.operators.joins import lookup_join
from salesflow.operators.windows import (
    SLICE,
    running_sum,
    slice_by_range,
    sliced_window,
)
from salesflow.settings import shuffle_partitions
from salesflow.storage.scratch import release, stage, stage_and_measure, stage_result

_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
_TOKEN_AND_SPACE_PATTERN = _TOKEN_PATTERN + r"[\x20\x09-\x0D]*"

# Each pass moves an index with probability one half.
_SWAP_PASSES = 32
_SHARDS_PER_SLICE = 4096
_TICKETS_PER_BUCKET = 1024


@dataclass(frozen=True)
class SourceMixture:
    """A mix as three tables, none of which holds text.

    `sources` has source, source_no, weight, source_size and target. `sizes` has doc_id, source_no
    and size for each input row, which `first_token`, its place in its source, tells from equal
    rows. `spans` says what fills each `slot` of each `shard`: from `block_offset` on, the `length`
    tokens that begin at token `start` of a row, in its source's `epoch`.
    """

    sources: DataFrame
    sizes: DataFrame
    spans: DataFrame

    def taken_per_document(self) -> DataFrame:
        """Each input row's doc_id, size, source_size, target, `taken` tokens and source."""
        row = ["source_no", "first_token", "size"]
        taken = self.spans.groupBy(*row).agg(F.sum("length").alias("taken"))
        sizes = lookup_join(self.sizes, self.sources, ["source_no"], "inner")
        return sizes.join(taken, row, "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def blocks(self, documents: DataFrame) -> DataFrame:
        """The mix itself: shard, slot, source_no and the `tokens` of each block.

        Only the block that ends an epoch or a source's quota can be short.
        """
        texts = documents.select("doc_id", "source", "text")
        place = struct("shard", "slot", "source_no", "block_offset", "start", "length")
        wanted = self.spans.groupBy("identity", "source_no", "first_token")
        pieces = (
            _join_documents(wanted.agg(collect_list(place).alias("spans")), texts)
            .select(
                inline(
                    _slice_token_spans(col("row.text"), col("spans"), _TOKEN_PATTERN)
                )
            )
            .select("span.*", "tokens")
        )
        ordered = array_sort(collect_list(struct("block_offset", "tokens")))
        return pieces.groupBy("shard", "slot", "source_no").agg(
            flatten(ordered["tokens"]).alias("tokens")
        )

    def documents(self, documents: DataFrame) -> DataFrame:
        """The mix as rows of `documents`: one for each epoch in which a document is drawn.

        A document that lies partly in blocks that were not drawn keeps only the drawn tokens.
        """
        draws = self.spans.groupBy(
            "identity", "source_no", "first_token", "size", "epoch"
        ).agg(
            array_sort(collect_list(struct("start", "length"))).alias("spans"),
            F.sum("length").alias("taken"),
        )
        pieces = _slice_token_spans(
            col("row.text"), col("spans"), _TOKEN_AND_SPACE_PATTERN
        )
        text = when(
            col("taken") < col("size"), array_join(flatten(pieces["tokens"]), "")
        )
        cut = col("row").withField("text", text.otherwise(col("row.text")))
        return (
            _join_documents(draws, documents).select(cut.alias("row")).select("row.*")
        )


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    total_share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 2048,
    shard_slots: int = 1024,
    seed: int = 0,
) -> SourceMixture:
    """Mix documents (doc_id, source, text) so that the sources share the tokens by `weights`.

    `weights` is a weight per source, where unnamed sources weigh nothing, or a sequence that is
    dealt out again and again to the sources in code point order, null last. The targets add up to
    `total_share` of all tokens. None exceeds `max_epochs` times its source; the excess goes to the
    others by weight. Each source gives exactly its target, to the nearest token.

    A null source is a source. Null and empty texts have size 0 and are never drawn. Repeated rows
    and rows with a null doc_id count as documents of their own. Without tokens the mix is empty.
    The result depends on the rows and the seed, not on their order or partitioning.
    """
    given = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not given
        or min(*given, total_share) < 0
        or min(max_epochs, block_tokens, shard_slots) < 1
    ):
        raise ValueError(
            "expected weights and a share of at least 0, and sizes of at least 1"
        )
    size = coalesce(regexp_count("text", lit(_TOKEN_PATTERN)), lit(0)).cast("bigint")
    source_key = struct(col("source").isNull(), coalesce("source", lit("")))
    sized = stage(
        documents.select(
            "doc_id",
            "source",
            source_key.cast("struct<missing: boolean, name: string>").alias(
                "source_key"
            ),
            _document_key().alias("identity"),
            size.alias("size"),
        )
    )
    targets = _with_targets(
        _compute_source_weights(sized, weights), total_share, max_epochs
    )
    sources, found = stage_and_measure(
        _with_quotas(targets, block_tokens), slots=F.sum("draws")
    )
    fill_slots = partial(
        _fill_slots, sources, found["slots"] or 0, block_tokens, shard_slots, seed
    )
    sizes, slots = run_concurrently(
        documents.sparkSession,
        lambda: stage_result(partial(_with_token_offsets, sized, sources)),
        lambda: stage_result(fill_slots),
    )
    release(sized)
    spans = (
        _pack_into_blocks(sizes, block_tokens)
        .join(slots, ["source_no", "block"])
        .withColumn(
            "length", least("length", col("block_length") - col("block_offset"))
        )
        .filter("length > 0")
        .drop("block_length")
    )
    described = sources.select("source", "source_no", "weight", "source_size", "target")
    return SourceMixture(described, sizes, spans)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """The image of `index` under the pseudorandom permutation of `range(size)` that `key` names.

    This is the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), a bijection for any size.
    """

    def swap_or_not(value: Column, step: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, step), size) - value, size)
        swaps = xxhash64(key, step, greatest(value, partner)) < 0
        return when(swaps, partner).otherwise(value)

    return aggregate(lit(list(range(_SWAP_PASSES))), index.cast("bigint"), swap_or_not)


def _document_key() -> Column:
    """What finds a row's text again, even if its doc_id is null or not unique."""
    return struct("doc_id", "source", xxhash64("text").alias("text_hash"))


def _join_documents(wanted: DataFrame, documents: DataFrame) -> DataFrame:
    """Add the `row` of `documents` that each `identity` names, in one shuffle of the texts.

    The key is a string because a struct would be cast for the join, and so be shuffled again.
    """
    rows = documents.select(
        to_json(_document_key()).alias("identity"), struct("*").alias("row")
    )
    first = row_number().over(Window.partitionBy("identity").orderBy("row.doc_id")) == 1
    distinct = rows.withColumn("first", first).filter("first").drop("first")
    return distinct.join(wanted.withColumn("identity", to_json("identity")), "identity")


def _slice_token_spans(text: Column, spans: Column, token: str) -> Column:
    """An array of each `span` with its `tokens`. The text is split once, however many there are."""

    def cut(tokens: Column) -> Column:
        return transform(
            spans,
            lambda span: struct(
                span.alias("span"),
                F.slice(tokens, span.start + 1, span.length).alias("tokens"),
            ),
        )

    return transform(array(regexp_extract_all(text, lit(token), 0)), cut)[0]


def _compute_source_weights(
    sized: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    """One row per source. Only these rows ever pass through a window without partitions."""
    if isinstance(weights, Mapping):
        named = (
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        weight = coalesce(*named, lit(0.0))
    else:
        weight = get(lit([float(w) for w in weights]), col("source_no") % len(weights))
    return (
        sized.groupBy("source_key", "source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", row_number().over(Window.orderBy("source_key")) - 1)
        .withColumn("weight", weight)
    )


def _with_targets(sources: DataFrame, total_share: float, max_epochs: int) -> DataFrame:
    """Water-filling in closed form.

    Sources reach their cap in the order of cap per weight. Supposing that all before a source are
    capped gives a level of tokens per weight for the rest, and the true level is the highest.
    """
    cap = col("source_size") * float(max_epochs)
    by_cap = Window.orderBy(try_divide(cap, "weight").asc_nulls_last(), "source_no")
    everything = by_cap.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_tokens = F.sum(cap).over(by_cap) - cap
    capped_weight = F.sum("weight").over(by_cap) - col("weight")
    level = try_divide(
        F.sum("source_size").over(everything) * total_share - capped_tokens,
        F.sum("weight").over(everything) - capped_weight,
    )
    highest = coalesce(F.max("level").over(everything), lit(0.0))
    levelled = sources.withColumn("level", level)
    return levelled.withColumn("target", least(cap, highest * col("weight"))).drop(
        "level"
    )


def _with_quotas(sources: DataFrame, block_tokens: int) -> DataFrame:
    """Add the blocks of an epoch, the `draws` that reach the target, and their first ticket."""

    def blocks_for(tokens: str) -> str:
        return f"(({tokens}) + {block_tokens - 1}) div {block_tokens}"

    whole_epochs = "(quota div source_size) * epoch_blocks"
    draws = f"if(quota = 0, 0, {whole_epochs} + {blocks_for('quota % source_size')})"
    tickets_so_far = F.sum("draws").over(Window.orderBy("source_no"))
    return (
        sources.withColumn("quota", F.round("target").cast("bigint"))
        .withColumn("epoch_blocks", expr(blocks_for("source_size")))
        .withColumn("draws", expr(draws))
        .withColumn("first_ticket", tickets_so_far - col("draws"))
    )


def _with_token_offsets(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Add `first_token` by a prefix sum in slices, so that no task sorts a whole source."""
    numbered = lookup_join(
        sized, sources.select("source_key", "source_no"), ["source_key"]
    )
    rows = numbered.select("doc_id", "identity", "source_no", "size")
    sliced = slice_by_range(rows, ["source_no", "identity"])
    summed = sliced_window(sliced, ["source_no"], ["identity"], end=running_sum("size"))
    return summed.withColumn("first_token", col("end") - col("size")).drop("end", SLICE)


def _pack_into_blocks(sizes: DataFrame, block_tokens: int) -> DataFrame:
    """One row for each part of a document that lies in one block."""
    first = f"first_token div {block_tokens}"
    last = f"(first_token + size - 1) div {block_tokens}"
    touched = sequence(expr(first), expr(last))
    block_start = col("block") * block_tokens
    begin = greatest("first_token", block_start)
    end = least(col("first_token") + col("size"), block_start + block_tokens)
    parts = sizes.filter("size > 0").withColumn("block", explode(touched))
    return parts.withColumns(
        {
            "block_offset": begin - block_start,
            "start": begin - col("first_token"),
            "length": end - begin,
        }
    )


def _sample_shard_counts(
    sources: DataFrame, slots: int, shard_slots: int, seed: int
) -> DataFrame:
    """Multinomial source counts per shard, conditioned on the sources' totals.

    Every slot draws a ticket, and each source owns as many tickets as it has draws. No ticket is
    drawn twice, since independent draws would miss the targets and overrun the epoch limit.
    """
    ticket = permute_index(col("id"), lit(slots), lit(seed))
    tickets = sources.sparkSession.range(slots).select(
        expr(f"id div {shard_slots}").alias("shard"),
        explode(array(ticket)).alias("ticket"),
    )
    step = _TICKETS_PER_BUCKET
    holders = sources.filter("draws > 0").selectExpr(
        "source_no",
        "first_ticket",
        "draws",
        f"explode(sequence(first_ticket div {step}, (first_ticket + draws - 1) div {step})) bucket",
    )
    return (
        tickets.withColumn("bucket", expr(f"ticket div {step}"))
        .join(holders, "bucket")
        .filter("ticket >= first_ticket AND ticket < first_ticket + draws")
        .groupBy("shard", "source_no")
        .agg(count("*").alias("slots"))
    )


def _fill_slots(
    sources: DataFrame, slots: int, block_tokens: int, shard_slots: int, seed: int
) -> DataFrame:
    """The source, epoch, block and `block_length` of every slot of every shard."""
    counts = stage(_sample_shard_counts(sources, slots, shard_slots, seed))
    counts = counts.withColumn(SLICE, expr(f"shard div {_SHARDS_PER_SLICE}"))
    counts = sliced_window(counts, ["source_no"], ["shard"], end=running_sum("slots"))
    quotas = sources.select("source_no", "source_size", "quota", "epoch_blocks")
    # Each count stands for many slots, so the number of partitions is not left to its size.
    draws = (
        lookup_join(counts, quotas, ["source_no"], "inner")
        .repartition(shuffle_partitions(sources.sparkSession), "shard")
        .withColumn("draw", explode(expr("sequence(end - slots, end - 1)")))
        .selectExpr(
            "*", "draw div epoch_blocks AS epoch", "draw % epoch_blocks AS turn"
        )
    )
    # A source's short last block ends every epoch, so the tokens drawn before any turn are known.
    turn = col("turn")
    full_blocks = expr(f"source_size div {block_tokens}")
    shuffled = permute_index(
        turn, full_blocks, xxhash64(lit(seed), "source_no", "epoch")
    )
    epoch_tokens = least(
        "source_size", col("quota") - col("epoch") * col("source_size")
    )
    order = [xxhash64(lit(seed), "source_no", "draw"), "source_no", "draw"]
    return draws.select(
        "shard",
        (row_number().over(Window.partitionBy("shard").orderBy(*order)) - 1).alias(
            "slot"
        ),
        "source_no",
        "epoch",
        when(turn < full_blocks, shuffled).otherwise(turn).alias("block"),
        least(lit(block_tokens), epoch_tokens - turn * block_tokens).alias(
            "block_length"
        ),
    )
